"""A ``pyspark.ml`` stage that converts raw records to model features, shared by training and serving."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.clinical import activity_value_sql, one_hot_sql
from carestrata.functions.literals import array, number
from carestrata.operators.cleaning import CleaningRules, clean
from carestrata.operators.column_stats import (
    MAX_LEVELS,
    NumericSummary,
    distinct_levels,
    summarize_numeric_columns,
)
from carestrata.schema import ACTIVITY, ACTIVITY_LEVELS, FLAGS, ONE_HOT, SCALED
from carestrata.session import run_concurrently


class Feature(NamedTuple):
    """One entry of the feature vector, with the SQL that computes it from a cleaned record."""

    name: str
    source_column: str
    kind: str
    sql: str
    center: float | None = None
    spread: float | None = None


def is_encodable() -> Column:
    """Return a predicate that is true for cleaned records whose activity level can be ordinal-encoded."""
    return F.coalesce(F.col(ACTIVITY).isin(*ACTIVITY_LEVELS), F.lit(False))


def _get_scaling_params(summary: NumericSummary) -> tuple[float, float]:
    return summary.mean or 0.0, (
        1.0 if summary.low == summary.high else summary.population_std
    )


class CohortPreprocessor(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns imputation values, outlier bounds, scaling parameters and categorical levels from a cohort."""

    maxLevels = Param(
        Params._dummy(),
        "maxLevels",
        "most one-hot levels in all; more are refused as free text",
    )

    def __init__(self, maxLevels: int = MAX_LEVELS):
        super().__init__()
        self._set(maxLevels=maxLevels)

    def _fit(self, dataset: DataFrame) -> CohortPreprocessorModel:
        rules = CleaningRules.fit(dataset)
        cleaned_df = rules.apply(dataset)
        summaries, levels = run_concurrently(
            dataset.sparkSession,
            lambda: summarize_numeric_columns(cleaned_df, SCALED),
            lambda: distinct_levels(
                cleaned_df, ONE_HOT, self.getOrDefault(self.maxLevels)
            ),
        )
        scaling = {
            name: _get_scaling_params(summary) for name, summary in summaries.items()
        }
        return CohortPreprocessorModel()._set(
            fills=rules.fills, fences=rules.fences, scaling=scaling, levels=levels
        )


class CohortPreprocessorModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Cleans records and adds an ``array<double>`` ``features`` column. Records that can't be encoded are dropped."""

    fills = Param(Params._dummy(), "fills", "stand-in for a missing value, by column")
    fences = Param(
        Params._dummy(), "fences", "lower and upper outlier fence, by column"
    )
    scaling = Param(
        Params._dummy(), "scaling", "mean and population standard deviation, by column"
    )
    levels = Param(
        Params._dummy(), "levels", "one-hot levels in vector order, by column"
    )

    @property
    def features(self) -> list[Feature]:
        """The feature vector layout: scaled numeric columns, then one-hot levels, then the ordinal activity code."""
        layout = []
        for name in SCALED:
            mean, std = self.getOrDefault(self.scaling)[name]
            sql = f"coalesce(({name} - {number(mean)}) / {number(std)}, 0D)"
            layout.append(Feature(name, name, "scaled", sql, mean, std))
        for name in ONE_HOT:
            for level in self.getOrDefault(self.levels)[name]:
                layout.append(
                    Feature(
                        f"{name}_{level}", name, "one_hot", one_hot_sql(name, level)
                    )
                )
        return [*layout, Feature(ACTIVITY, ACTIVITY, "ordinal", activity_value_sql())]

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def stand_in(self, feature: Feature) -> float:
        """Return a feature's unscaled imputation value: the column's fill value, falling back to its mean, then 0."""
        fill_value = self.getOrDefault(self.fills).get(feature.name)
        if feature.name == ACTIVITY:
            return (
                float(ACTIVITY_LEVELS.index(fill_value))
                if fill_value in ACTIVITY_LEVELS
                else 0.0
            )
        if fill_value is not None:
            return fill_value
        return 0.0 if feature.name in FLAGS else feature.center or 0.0

    def clean(self, df: DataFrame) -> DataFrame:
        """Impute missing values, cap outliers and add derived columns, without scaling or dropping records."""
        return clean(df, self.getOrDefault(self.fills), self.getOrDefault(self.fences))

    def encode(self, cleaned_df: DataFrame) -> DataFrame:
        """Filter cleaned records to those that can be encoded and add the ``features`` column."""
        feature_vector = F.expr(array(feature.sql for feature in self.features))
        return cleaned_df.filter(is_encodable()).withColumn("features", feature_vector)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encode(self.clean(dataset))
