"""Class-balanced risk classifiers built on ``pyspark.ml``."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.functions.classification import predict_label
from carestrata.operators.frames import local_frame
from carestrata.operators.tree_growth import BinnedRows
from carestrata.schema import PATIENT_ID, SEED

FIT_COLUMNS = {"featuresCol": "vector", "weightCol": "weight"}

# Maps each estimator to a callable that returns its fitted model.
TreeFitter = Callable[[Sequence[Estimator]], list[Callable[[], Model]]]

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 1_000_000
# A ``BinnedRows`` pass is much cheaper per row than a ``pyspark.ml`` pass, but has more startup overhead.
_BINNED_FROM_ROWS = {
    RandomForestClassifier: 100_000,
    GBTClassifier: 1_000_000,
}


def class_label(column: str, n_classes: int) -> Column:
    """Return a ``label`` column with the number of classes in its metadata, so training data needn't contain them all."""
    return (
        F.col(column)
        .cast("double")
        .alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": n_classes}}
        )
    )


def repartition_for_training(
    rows: DataFrame, key: str, n_rows: int, min_rows_per_task: int = _MIN_ROWS_PER_TASK
) -> DataFrame:
    """Repartition rows evenly by ``key`` and sort within partitions for a deterministic order.

    Estimators sample by row position. The partitioning depends only on the data, so a rerun, a different
    cluster size, or a partition recomputed after executor loss samples the same rows.
    """
    # Each task adds overhead to every pass, so the partition count grows with the square root of the row count
    # until partitions reach ``_MAX_ROWS_PER_TASK``.
    max_partitions = n_rows / min_rows_per_task
    n_partitions = math.ceil(
        max(
            min(max_partitions, 2 * math.sqrt(max_partitions)),
            n_rows / _MAX_ROWS_PER_TASK,
            1,
        )
    )
    return rows.repartition(n_partitions, key).sortWithinPartitions(key)


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed rows with ``label`` and ``features``, and the row count of each class."""

    rows: DataFrame
    class_sizes: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame) -> TrainingSet:
        class_sizes = dict(rows.groupBy("label").count().collect())
        if not class_sizes:
            raise ValueError("There are no rows to train on.")
        return cls(rows, class_sizes)

    @property
    def size(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def class_weights(self) -> tuple[float, float]:
        """The sample weight for each class, balanced so that each class has half of the total weight."""
        return tuple(
            self.size / (2 * self.class_sizes.get(label, 1)) for label in (0, 1)
        )

    def _with_weights(self, rows: DataFrame) -> DataFrame:
        negative_weight, positive_weight = self.class_weights
        return rows.select(
            array_to_vector("features").alias("vector"),
            class_label("label", 2),
            F.when(F.col("label") == 1, positive_weight)
            .otherwise(negative_weight)
            .alias("weight"),
        )

    @contextmanager
    def weighted(
        self, min_rows_per_task: int = _MIN_ROWS_PER_TASK
    ) -> Iterator[DataFrame]:
        """Yield the cached training data, with a ``weight`` column that gives each class half of the total weight."""
        weighted_df = self._with_weights(
            repartition_for_training(
                self.rows, PATIENT_ID, self.size, min_rows_per_task
            )
        )
        try:
            yield weighted_df.persist()
        finally:
            weighted_df.unpersist()

    @contextmanager
    def tree_fitter(
        self, min_rows_per_task: int = _MIN_ROWS_PER_TASK
    ) -> Iterator[TreeFitter]:
        """Yield a ``TreeFitter`` that fits any number of tree ensembles on one cached copy of the class-balanced rows.

        On a large cohort, estimators passed in the same call are trained together and share passes over the data.
        """
        train_df = repartition_for_training(
            self.rows, PATIENT_ID, self.size, min_rows_per_task
        ).select("features", "label")
        binned_rows = BinnedRows(
            train_df.persist(), self.size, self.class_weights, SEED
        )

        def build_fit_fns(estimators: Sequence[Estimator]) -> list[Callable[[], Model]]:
            binned_estimators = [
                estimator
                for estimator in estimators
                if self.size >= _BINNED_FROM_ROWS[type(estimator)]
            ]
            binned_fit_fns = (
                dict(zip(binned_estimators, binned_rows.grow(binned_estimators)))
                if binned_estimators
                else {}
            )
            return [
                binned_fit_fns.get(estimator)
                or partial(estimator.fit, self._with_weights(train_df))
                for estimator in estimators
            ]

        try:
            yield build_fit_fns
        finally:
            train_df.unpersist()


def fit_weighted(
    estimator: Estimator,
    train: TrainingSet,
    min_rows_per_task: int = _MIN_ROWS_PER_TASK,
) -> PipelineModel:
    """Fit an estimator configured with ``FIT_COLUMNS`` on the class-balanced rows."""
    if type(estimator) in _BINNED_FROM_ROWS:
        with train.tree_fitter(min_rows_per_task) as build_fit_fns:
            return PipelineModel([fit() for fit in build_fit_fns([estimator])])
    with train.weighted(min_rows_per_task) as rows:
        return PipelineModel([estimator.fit(rows)])


def fit_logistic_regression(train: TrainingSet) -> PipelineModel:
    """Fit a logistic regression that minimizes the weighted sum of log losses plus half the squared L2 norm.

    Spark averages the loss instead, so reaching the same optimum needs a ``regParam`` of one over the total weight.
    """
    estimator = LogisticRegression(
        regParam=1 / train.size, standardization=False, maxIter=1000, **FIT_COLUMNS
    )
    return fit_weighted(estimator, train)


def fit_random_forest(train: TrainingSet) -> PipelineModel:
    """Fit 200 bootstrapped trees of depth 10. The ``pyspark.ml`` path uses smaller tasks, as its passes are expensive."""
    estimator = RandomForestClassifier(
        numTrees=200,
        maxDepth=10,
        minInstancesPerNode=5,
        featureSubsetStrategy="sqrt",
        seed=SEED,
        **FIT_COLUMNS,
    )
    uses_binned_rows = train.size >= _BINNED_FROM_ROWS[RandomForestClassifier]
    return fit_weighted(
        estimator,
        train,
        min_rows_per_task=_MIN_ROWS_PER_TASK if uses_binned_rows else 1000,
    )


def fit_gradient_boosting(train: TrainingSet) -> PipelineModel:
    """Fit 200 gradient-boosted trees of depth 4 with log loss, each on a random 80% of the rows."""
    estimator = GBTClassifier(
        maxIter=200,
        stepSize=0.05,
        maxDepth=4,
        subsamplingRate=0.8,
        seed=SEED,
        **FIT_COLUMNS,
    )
    return fit_weighted(estimator, train)


RISK_MODELS: Mapping[str, Callable[[TrainingSet], PipelineModel]] = {
    "logistic_regression": fit_logistic_regression,
    "random_forest": fit_random_forest,
    "gradient_boosting": fit_gradient_boosting,
}


def score_risk(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the ``probability`` of a complication and the ``prediction`` to rows that have ``features``."""
    scored_df = model.transform(rows.withColumn("vector", array_to_vector("features")))
    scored_df = scored_df.select(
        *rows.columns, vector_to_array("probability")[1].alias("probability")
    )
    return scored_df.withColumn("prediction", predict_label(F.col("probability")))


def feature_weights(model: PipelineModel) -> list[float]:
    """Return the coefficients of a linear model, or the feature importances of a tree model."""
    classifier = model.stages[-1]
    is_linear = isinstance(classifier, LogisticRegressionModel)
    return (
        (classifier.coefficients if is_linear else classifier.featureImportances)
        .toArray()
        .tolist()
    )


def absolute_feature_weights(model: PipelineModel) -> list[float]:
    return [abs(weight) for weight in feature_weights(model)]


def top_and_bottom_coefficients(
    spark: SparkSession, weights: Sequence[tuple[str, float]], count: int = 10
) -> DataFrame:
    """Return the largest and smallest signed coefficients. Ties are broken by feature order."""
    rows = [
        (side, position, *weight)
        for side, sign in (("top", -1), ("bottom", 1))
        for position, weight in enumerate(
            sorted(weights, key=lambda item: sign * item[1])[:count], start=1
        )
    ]
    return local_frame(
        spark, rows, "side string, position int, feature string, coefficient double"
    )


def top_feature_importances(
    spark: SparkSession, weights: Sequence[tuple[str, float]], count: int = 20
) -> DataFrame:
    """Return the most important features. Ties are broken by feature order."""
    top_features = sorted(weights, key=lambda item: -item[1])[:count]
    rows = [
        (position, *weight) for position, weight in enumerate(top_features, start=1)
    ]
    return local_frame(spark, rows, "position int, feature string, importance double")
