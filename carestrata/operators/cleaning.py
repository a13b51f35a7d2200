"""Impute missing values by column role, cap outliers and add derived clinical features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.functions.clinical import derived_features
from carestrata.functions.literals import number, text
from carestrata.functions.numeric import present_sql
from carestrata.operators.column_stats import exact_quantiles, summarize_text_columns
from carestrata.operators.frames import local_frame
from carestrata.schema import CATEGORIES, FLAGS, LABS, LIFESTYLE, WINSORIZED
from carestrata.session import run_concurrently

FENCE_IQRS = 1.5
_FENCE_TOLERANCE = 1e-9


class Imputation(NamedTuple):
    method: str
    fill: float | str | None
    n_filled: int


def tukey_fences(q1, q3):
    """Return the lower and upper Tukey fences for outlier detection. Accepts numbers or Columns."""
    return q1 - FENCE_IQRS * (q3 - q1), q3 + FENCE_IQRS * (q3 - q1)


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning parameters fitted on a cohort. Columns with only missing values have no fill value or quartiles."""

    imputations: Mapping[str, Imputation]
    quartiles: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, patients: DataFrame) -> CleaningRules:
        """Compute fill values: the median for labs, the mean for lifestyle scores and the mode for categoricals.

        Quartiles reflect the imputed columns, but are computed in the same passes as the medians.
        """
        numeric_stats, text_stats = run_concurrently(
            patients.sparkSession,
            lambda: exact_quantiles(patients, (*WINSORIZED, *LIFESTYLE)),
            lambda: summarize_text_columns(patients, CATEGORIES),
        )
        strategies = {
            **{
                name: (
                    "median",
                    numeric_stats[name].at(0.5),
                    numeric_stats[name].summary,
                )
                for name in LABS
            },
            **{
                name: (
                    "mean",
                    numeric_stats[name].summary.mean,
                    numeric_stats[name].summary,
                )
                for name in LIFESTYLE
            },
            **{
                name: ("mode", text_stats[name].top_value, text_stats[name])
                for name in CATEGORIES
            },
        }
        imputations = {
            name: Imputation(method, fill, counts.n_rows - counts.n_present)
            for name, (method, fill, counts) in strategies.items()
        }
        quartiles = {
            name: (
                numeric_stats[name].at(0.25, fill=median),
                numeric_stats[name].at(0.75, fill=median),
            )
            for name in WINSORIZED
            if (median := numeric_stats[name].at(0.5)) is not None
        }
        return cls(imputations, quartiles)

    @property
    def fills(self) -> dict[str, float | str | None]:
        return {name: imputation.fill for name, imputation in self.imputations.items()}

    @property
    def fences(self) -> dict[str, tuple[float, float]]:
        return {
            name: tukey_fences(*quartiles) for name, quartiles in self.quartiles.items()
        }

    def apply(self, df: DataFrame) -> DataFrame:
        return clean(df, self.fills, self.fences)


def impute_missing(
    df: DataFrame, fill_values: Mapping[str, float | str | None]
) -> DataFrame:
    """Replace null and NaN with the given fill values, and null flags with 0."""
    impute_exprs = {flag: f"coalesce({flag}, 0)" for flag in FLAGS}
    for name, fill in fill_values.items():
        value_sql, fill_sql = (
            (name, text(fill))
            if name in CATEGORIES
            else (present_sql(name), number(fill))
        )
        impute_exprs[name] = f"coalesce({value_sql}, {fill_sql})"
    return df.withColumns(
        {name: F.expr(expression) for name, expression in impute_exprs.items()}
    )


def cap_outliers(df: DataFrame, fences: Mapping[str, Sequence[float]]) -> DataFrame:
    """Clip each column to its lower and upper fences. Missing values stay missing."""
    capped = {
        name: F.expr(
            f"IF({present_sql(name)} IS NULL, NULL, least(greatest({name}, {number(low)}), {number(high)}))"
        )
        for name, (low, high) in fences.items()
    }
    return df.withColumns(capped)


def clean(
    df: DataFrame,
    fill_values: Mapping[str, float | str | None],
    fences: Mapping[str, Sequence[float]],
) -> DataFrame:
    """Impute missing values, cap outliers and add derived features, in that order. No rows are dropped."""
    return cap_outliers(impute_missing(df, fill_values), fences).withColumns(
        derived_features()
    )


def imputation_report(patients: DataFrame) -> DataFrame:
    """Report the imputation method, fill value and number of imputed values for each imputed column."""
    rows = [
        (
            name,
            method,
            *((None, fill) if name in CATEGORIES else (fill, None)),
            n_filled,
        )
        for name, (method, fill, n_filled) in CleaningRules.fit(
            patients
        ).imputations.items()
    ]
    schema = "column_name string, method string, fill_number double, fill_text string, n_filled bigint"
    return local_frame(patients.sparkSession, rows, schema)


def fence_report(patients: DataFrame) -> DataFrame:
    """Report the quartiles, Tukey fences and low and high outlier counts for each capped column."""
    rules = CleaningRules.fit(patients)

    def build_row_sql(name: str) -> str:
        q1, q3 = map(number, rules.quartiles.get(name, (None, None)))
        low, high = map(number, rules.fences.get(name, (None, None)))
        return (
            f"struct({text(name)} AS column_name, {q1} AS q1, {q3} AS q3, {low} AS lower_fence, {high} AS upper_fence, "
            f"count_if({low} - {present_sql(name)} > {number(_FENCE_TOLERANCE)}) AS n_below, "
            f"count_if({present_sql(name)} - {high} > {number(_FENCE_TOLERANCE)}) AS n_above)"
        )

    # The median lies between the fences, so imputed values don't affect either outlier count.
    return patients.selectExpr(
        f"inline(array({', '.join(map(build_row_sql, WINSORIZED))}))"
    )
