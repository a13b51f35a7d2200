"""Tests comparing the severity MLP with the ``pyspark.ml`` implementation on synthetic embeddings."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector

from carestrata.operators import perceptron, severity_heads
from carestrata.operators.frames import local_frame
from carestrata.operators.risk_models import class_label, repartition_for_training

NUM_ROWS = 900


@pytest.fixture(scope="module")
def images(spark):
    rng = np.random.default_rng(2)
    grades = rng.integers(4, size=NUM_ROWS)
    embeddings = (
        rng.normal(size=(NUM_ROWS, 64)) + 0.4 * rng.normal(size=(4, 64))[grades]
    )
    rows = [
        (i, "train" if i % 4 else "val", int(grades[i]), embeddings[i].tolist())
        for i in range(NUM_ROWS)
    ]
    return local_frame(
        spark,
        rows,
        "image_id bigint, split string, severity int, embedding array<float>",
    )


def test_lbfgs_weights_match_spark_mlp(images, monkeypatch):
    monkeypatch.setattr(perceptron, "_BLOCK_ROWS", 384)
    layers = [64, 256, 4]
    train_df = repartition_for_training(images, "image_id", NUM_ROWS, 500)
    initial_weights = np.random.default_rng(0).uniform(-0.3, 0.3, 65 * 256 + 257 * 4)
    estimator = MultilayerPerceptronClassifier(
        layers=layers, maxIter=15, initialWeights=initial_weights
    )
    spark_model = estimator.fit(
        train_df.select(
            array_to_vector("embedding").alias("features"), class_label("severity", 4)
        )
    )
    with perceptron.cross_entropy_of(
        train_df.select("embedding", "severity"), NUM_ROWS, layers
    ) as objective:
        final_state = perceptron.minimize_lbfgs(
            objective,
            perceptron.OptimizerState(initial_weights, *objective(initial_weights)),
            15,
        )
    np.testing.assert_allclose(
        final_state.weights, spark_model.weights.toArray(), atol=1e-8
    )


def test_no_training_iterations_run_in_jvm(images, monkeypatch):
    max_iters = []
    original_fit = MultilayerPerceptronClassifier.fit
    monkeypatch.setattr(
        MultilayerPerceptronClassifier,
        "fit",
        lambda self, df: max_iters.append(self.getMaxIter()) or original_fit(self, df),
    )
    model = severity_heads.fit_perceptron(images)
    assert (
        set(max_iters) == {0}
        and severity_heads.loss_and_accuracy(model, images, "val")["val"]["accuracy"]
        > 0.85
    )


def test_validation_loss_uses_cached_rows_and_matches_spark(images, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(
            severity_heads,
            "predict_severity",
            lambda *_: pytest.fail("The table was read again."),
        )
        model = severity_heads.fit_perceptron(images)
    val_df = images.filter("split = 'val'").select("embedding", "severity")
    scored = model.transform(
        val_df.withColumn("vector", array_to_vector("embedding"))
    ).collect()
    with perceptron.mean_loss_of(val_df, len(scored), [64, 256, 4]) as loss_fn:
        loss = loss_fn(model.stages[0].weights.toArray())
    assert loss == pytest.approx(
        -np.log([row.probability[row.severity] for row in scored]).mean(), rel=1e-10
    )


def test_batch_inference_on_reloaded_model_matches_spark_transform(
    images, tmp_path, monkeypatch
):
    vectors_df = images.select(
        "*", array_to_vector("embedding").alias("vector"), class_label("severity", 4)
    )
    model = MultilayerPerceptronClassifier(
        featuresCol="vector", layers=[64, 256, 4], maxIter=3
    ).fit(vectors_df)
    expected = dict(
        model.transform(vectors_df).select("image_id", "probability").collect()
    )
    PipelineModel([model]).save(f"{tmp_path}/network")
    monkeypatch.setattr(
        PipelineModel,
        "transform",
        lambda *_: pytest.fail("The images were graded one by one."),
    )
    duplicated_df = images.union(images.repartition(1))
    scored = severity_heads.predict_severity(
        PipelineModel.load(f"{tmp_path}/network"), duplicated_df
    ).collect()
    actual = [tuple(row.probabilities) for row in scored]
    np.testing.assert_allclose(
        actual, [expected[row.image_id].toArray() for row in scored], rtol=1e-10
    )
    assert len(actual) == 2 * NUM_ROWS and len(set(actual)) == NUM_ROWS
