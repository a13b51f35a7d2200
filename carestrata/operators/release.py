"""Model releases: the saved feature encoding, risk models and segments used to score raw records row by row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from carestrata.functions.clinical import (
    activity_value_sql,
    derived_features,
    one_hot_sql,
)
from carestrata.functions.literals import array, number
from carestrata.functions.numeric import logistic, present_sql
from carestrata.functions.trees import TreeEnsemble, tree_score
from carestrata.functions.vectors import linear_score, without_whole_stage_codegen
from carestrata.operators.segments import Segmentation
from carestrata.schema import ACTIVITY, ONE_HOT


def _raw_feature_sql(name: str) -> str:
    if name == ACTIVITY:
        return activity_value_sql()
    for column in ONE_HOT:
        if name.startswith(f"{column}_"):
            return one_hot_sql(column, name.removeprefix(f"{column}_"))
    return present_sql(name)


@dataclass(frozen=True)
class Release:
    """One row of ``model_releases``. Its parameters become literals in the query plan, so scoring needs no join."""

    release_id: int
    feature_names: Sequence[str]
    fills: Sequence[float]
    centers: Sequence[float]
    spreads: Sequence[float]
    intercept: float
    coefficients: Sequence[float]
    segments: Segmentation
    trees: TreeEnsemble | None
    importances: Sequence[float] | None

    @classmethod
    def from_row(cls, row: Row) -> Release:
        trees = None if row.trees is None else TreeEnsemble.from_nodes(row.trees)
        return cls(
            **{
                **row.asDict(),
                "segments": Segmentation.from_records(row.segments),
                "trees": trees,
            }
        )

    @property
    def kinds(self) -> tuple[str, ...]:
        """The kinds of risk model included in this release."""
        return ("linear",) if self.trees is None else ("linear", "trees")

    @property
    def coefficient_sizes(self) -> list[float]:
        return [abs(coefficient) for coefficient in self.coefficients]

    def driver_weights(self, kind: str) -> Sequence[float]:
        """Return the feature weights for a model kind. Trees without importances use uniform weights."""
        return (
            self.coefficient_sizes
            if kind == "linear"
            else self.importances or [1.0] * len(self.feature_names)
        )

    def encode(self, df: DataFrame, vector_col: str = "vector") -> DataFrame:
        """Add the scaled feature vector. Missing values are imputed from ``fills``; outliers are not capped."""
        feature_params = zip(
            self.feature_names, self.fills, self.centers, self.spreads, strict=True
        )
        scaled_exprs = (
            f"(coalesce({_raw_feature_sql(name)}, {number(fill_value)}) - {number(center)}) / {number(scale)}"
            for name, fill_value, center, scale in feature_params
        )
        feature_vector = without_whole_stage_codegen(array(scaled_exprs)).alias(
            vector_col
        )
        return df.withColumns(derived_features()).select(*df.columns, feature_vector)

    def log_odds(self, kind: str, vector_col: str = "vector") -> Column:
        """Return the log-odds from the ``linear`` or ``trees`` model, or null if the release has no such model."""
        if kind not in self.kinds:
            return F.lit(None).cast("double")
        return (
            linear_score(vector_col, self.coefficients, self.intercept)
            if kind == "linear"
            else tree_score(self.trees, vector_col)
        )

    def probability(self, kind: str, vector_col: str = "vector") -> Column:
        return logistic(self.log_odds(kind, vector_col))


def score_with_releases(
    df: DataFrame, releases: Sequence[Release], *passthrough_columns: str | Column
) -> DataFrame:
    """Return one row per record and saved model, with ``release_id``, ``kind`` and ``probability``, in a single scan."""
    scores = []
    for index, release in enumerate(releases):
        df = release.encode(df, f"vector_{index}")
        scores += [
            F.struct(
                F.lit(release.release_id).cast("bigint").alias("release_id"),
                F.lit(kind).alias("kind"),
                release.probability(kind, f"vector_{index}").alias("probability"),
            )
            for kind in release.kinds
        ]
    # With plain ``inline``, Spark would evaluate all scores a second time to check that the array isn't empty.
    return (
        df.select(*passthrough_columns, F.array(*scores).alias("scores"))
        .select("*", F.inline_outer("scores"))
        .drop("scores")
    )
