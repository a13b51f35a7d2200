"""Severity classification heads trained with ``pyspark.ml`` on embeddings from a frozen image backbone."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.functions.severity import NUM_SEVERITIES
from carestrata.functions.vectors import argmax, is_finite_vector
from carestrata.operators.frames import local_frame
from carestrata.operators.perceptron import (
    OptimizerState,
    class_probabilities,
    cross_entropy_of,
    minimize_lbfgs,
    mean_loss_of,
)
from carestrata.operators.risk_models import class_label, repartition_for_training
from carestrata.schema import SEED

EMBEDDING_DIM = 64
HIDDEN_UNITS = 256

_STEPS_PER_CHECK = 15
_MIN_IMPROVEMENT = 1e-4


def filter_valid_embeddings(images: DataFrame) -> DataFrame:
    """Keep images whose embedding has the expected dimension and only finite values."""
    return images.filter(is_finite_vector("embedding", EMBEDDING_DIM))


def filter_graded_images(images: DataFrame, *splits: str) -> DataFrame:
    return images.filter(
        F.col("split").isin(*splits) & F.col("severity").between(0, NUM_SEVERITIES - 1)
    )


def _training_rows(images: DataFrame, min_rows_per_task: int) -> tuple[DataFrame, int]:
    train = filter_graded_images(images, "train")
    if not (n_train := train.count()):
        raise ValueError("There are no graded train images with a usable embedding.")
    return (
        repartition_for_training(train, "image_id", n_train, min_rows_per_task).select(
            "embedding", "severity"
        ),
        n_train,
    )


def _as_vectors(rows: DataFrame) -> DataFrame:
    return rows.select(
        array_to_vector("embedding").alias("vector"),
        class_label("severity", NUM_SEVERITIES),
    )


def predict_severity(model: PipelineModel, images: DataFrame) -> DataFrame:
    """Return the four class ``probabilities`` and the ``prediction`` for each image."""
    head = model.stages[-1]
    if isinstance(head, MultilayerPerceptronClassificationModel):
        probabilities = class_probabilities(
            head.getLayers(), head.weights.toArray(), "embedding"
        )
    else:
        images = model.transform(
            images.withColumn("vector", array_to_vector("embedding"))
        )
        probabilities = vector_to_array("probability")
    scored = images.select(
        "image_id", "split", "severity", probabilities.alias("probabilities")
    )
    return scored.withColumn("prediction", argmax("probabilities"))


def loss_and_accuracy(
    model: PipelineModel, images: DataFrame, *splits: str
) -> dict[str, dict[str, float]]:
    """Return the row count, mean cross-entropy and accuracy for each of the ``splits`` that has graded images."""
    metrics = (
        predict_severity(model, filter_graded_images(images, *splits))
        .groupBy("split")
        .agg(
            F.struct(
                F.count("*").alias("n"),
                F.expr("avg(-ln(greatest(probabilities[severity], 1e-300))) AS loss"),
                F.expr("avg(IF(prediction = severity, 1D, 0D)) AS accuracy"),
            )
        )
    )
    return {split: values.asDict() for split, values in sorted(metrics.collect())}


def fit_linear_head(images: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression with a weak L2 penalty, inversely proportional to the training set size."""
    train, n_train = _training_rows(images, min_rows_per_task=5000)
    estimator = LogisticRegression(
        featuresCol="vector", family="multinomial", regParam=10 / n_train
    )
    vectors = _as_vectors(train).persist()
    try:
        return PipelineModel([estimator.fit(vectors)])
    finally:
        vectors.unpersist()


def fit_perceptron(images: DataFrame) -> PipelineModel:
    """Fit a multilayer perceptron with one hidden layer, using early stopping on the validation loss.

    The loss must improve by more than 0.0001 between checks. Without validation images, the training loss is used.
    """
    layers = [EMBEDDING_DIM, HIDDEN_UNITS, NUM_SEVERITIES]
    # With maxIter=0, fit() learns nothing from the dummy row: it initialises weights or wraps given ones in a model.
    estimator = MultilayerPerceptronClassifier(
        featuresCol="vector", layers=layers, maxIter=0, seed=SEED
    )
    train, n_train = _training_rows(images, min_rows_per_task=500)
    dummy_data = _as_vectors(
        local_frame(images.sparkSession, [([0.0] * EMBEDDING_DIM, 0)], train.schema)
    )
    initial_weights = estimator.fit(dummy_data).weights.toArray()
    val = filter_graded_images(images, "val").select(*train.columns)
    eval_set = (val, n_val) if (n_val := val.count()) else (train, n_train)
    best_state, best_loss = None, float("inf")
    with cross_entropy_of(train, n_train, layers) as objective, mean_loss_of(
        *eval_set, layers
    ) as evaluate_loss:
        state = OptimizerState(initial_weights, *objective(initial_weights))
        while True:
            state = minimize_lbfgs(objective, state, _STEPS_PER_CHECK)
            loss = evaluate_loss(state.weights)
            if best_state is not None and not loss < best_loss - _MIN_IMPROVEMENT:
                break
            best_state, best_loss = state, loss
    return PipelineModel(
        [
            estimator.setInitialWeights(
                (state if loss < best_loss else best_state).weights
            ).fit(dummy_data)
        ]
    )


SEVERITY_HEADS = {"linear_head": fit_linear_head, "perceptron": fit_perceptron}
