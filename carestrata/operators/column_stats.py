"""Exact statistics for multiple columns at once: moments, quantiles, modes and categorical levels.

Spark's ``percentile`` collects every distinct value of a column in a single task. This module uses iterative
histogram refinement instead: each pass builds a fixed-size histogram and keeps only the bin that contains
the target rank. Only partial histograms are shuffled. Values recorded to a few decimal places need one
pass, and a trillion distinct values need about three.
"""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestrata.functions.literals import array
from carestrata.functions.numeric import present_sql
from carestrata.operators.frames import collect_if_small, local_frame

HISTOGRAM_CELLS = 1 << 16
MAX_LEVELS = 10_000
QUARTILES = (0.25, 0.5, 0.75)


class NumericSummary(NamedTuple):
    """Counts and moments of a numeric column. A statistic is None if there are too few values to compute it."""

    n_rows: int = 0
    n_present: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    sample_std: float | None = None
    population_std: float | None = None


# Summaries keyed by column name, then by class label.
ClassSummaries = Mapping[str, Mapping[int, NumericSummary]]


class TextSummary(NamedTuple):
    """Counts and mode of a text column. Ties resolve to the smallest value in code-point order."""

    n_rows: int = 0
    n_present: int = 0
    n_unique: int = 0
    top_value: str | None = None
    top_count: int | None = None


class RankBracket(NamedTuple):
    """A key's value range [``low``, ``high``] containing the target ``ranks``; ``before`` counts values below it."""

    key: int
    low: float
    high: float
    before: int
    ranks: Sequence[int]


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], *id_exprs: str
) -> DataFrame:
    """Unpivot numeric ``columns`` to long format: ``key`` is the column index and ``value`` is null if missing."""
    return df.selectExpr(
        *id_exprs, f"posexplode({array(map(present_sql, columns))}) AS (key, value)"
    )


def _unpivot_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(F.posexplode(F.array(*columns)).alias("key", "value"))


def _aggregate_statistics(values_df: DataFrame, *group_cols: str) -> DataFrame:
    agg_exprs = (
        "count(*)",
        "count(value)",
        "min(value)",
        "max(value)",
        "least(greatest(avg(value), min(value)), max(value))",
        "stddev_samp(value)",
        "stddev_pop(value)",
    )
    return values_df.groupBy(*group_cols).agg(*map(F.expr, agg_exprs))


def summarize_numeric_columns(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, NumericSummary]:
    """Compute the counts, range and moments of each column in a single pass."""
    rows = _aggregate_statistics(unpivot_numeric_columns(df, columns), "key").collect()
    summaries = {key: NumericSummary(*stats) for key, *stats in rows}
    return {
        column: summaries.get(key, NumericSummary())
        for key, column in enumerate(columns)
    }


def summarize_by_class(
    df: DataFrame, label_col: str, columns: Sequence[str], max_classes: int = 100
) -> ClassSummaries:
    """Compute the ``summarize_numeric_columns`` statistics per class of an integer ``label_col`` in a single pass."""
    values_df = unpivot_numeric_columns(df, columns, f"{label_col} AS label")
    rows = collect_if_small(
        _aggregate_statistics(values_df, "key", "label"), max_classes * len(columns)
    )
    if rows is None:
        raise ValueError(
            f"{label_col} has more than max_classes={max_classes} classes."
        )
    summaries = {column: {} for column in columns}
    for key, label, *stats in rows:
        summaries[columns[key]][label] = NumericSummary(*stats)
    return summaries


def merge_summaries(summaries: Collection[NumericSummary]) -> NumericSummary:
    """Merge partial summaries into a summary of the whole column."""
    n_rows, summaries = sum(s.n_rows for s in summaries), [
        s for s in summaries if s.n_present
    ]
    if not summaries:
        return NumericSummary(n_rows)
    n = sum(s.n_present for s in summaries)
    low = min(s.low for s in summaries)
    high = max(s.high for s in summaries)
    mean = min(max(sum(s.n_present / n * s.mean for s in summaries), low), high)
    sum_of_squares = sum(
        s.n_present * (s.population_std**2 + (s.mean - mean) ** 2) for s in summaries
    )
    sample_std = math.sqrt(sum_of_squares / (n - 1)) if n > 1 else None
    return NumericSummary(
        n_rows, n, low, high, mean, sample_std, math.sqrt(sum_of_squares / n)
    )


def summarize_text_columns(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, TextSummary]:
    """Compute the counts and mode of each text column in a single pass."""
    mode = (
        "min(IF(value IS NULL, NULL, named_struct('rarity', -count, 'value', value)))"
    )
    agg_exprs = (
        "sum(count)",
        "sum(IF(value IS NULL, 0, count))",
        "count(value)",
        f"{mode}.value",
        f"-{mode}.rarity",
    )
    counts_df = _unpivot_text_columns(df, columns).groupBy("key", "value").count()
    summaries = {
        key: TextSummary(*stats)
        for key, *stats in counts_df.groupBy("key")
        .agg(*map(F.expr, agg_exprs))
        .collect()
    }
    return {
        column: summaries.get(key, TextSummary()) for key, column in enumerate(columns)
    }


def distinct_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
) -> dict[str, list[str]]:
    """Return each column's non-null levels in code-point order. Raise if the total exceeds ``max_levels``."""
    rows = collect_if_small(
        _unpivot_text_columns(df, columns).dropna().distinct(), max_levels
    )
    if rows is None:
        raise ValueError(
            f"The columns {', '.join(columns)} hold more than max_levels={max_levels} levels in all."
        )
    return {
        column: sorted(row.value for row in rows if row.key == key)
        for key, column in enumerate(columns)
    }


def values_at_ranks(
    values_df: DataFrame, brackets: Iterable[RankBracket], cells: int = HISTOGRAM_CELLS
) -> dict[tuple[int, int], float]:
    """Return the exact ``value`` at each requested zero-based rank within its ``key``, indexed by (key, rank)."""
    resolved = {}
    while True:
        unresolved = []
        for bracket in brackets:
            if bracket.low == bracket.high:
                resolved.update(
                    {(bracket.key, rank): bracket.low for rank in bracket.ranks}
                )
            elif bracket.ranks:
                unresolved.append(bracket)
        if not unresolved:
            return resolved
        brackets = _narrow_brackets(values_df, unresolved, cells)


def _narrow_brackets(
    values_df: DataFrame, brackets: Sequence[RankBracket], cells: int
) -> list[RankBracket]:
    """Run one refinement pass. Each target rank has at most one bracket, bounding the broadcast and result sizes."""
    value_type = values_df.schema["value"].dataType.simpleString()
    bounds_df = local_frame(
        values_df.sparkSession,
        [(index, *bracket[:4]) for index, bracket in enumerate(brackets)],
        f"bracket int, key int, low {value_type}, high {value_type}, before bigint",
    )
    # Each endpoint gets its own bin, so every pass makes progress regardless of the value distribution.
    bin_expr = F.expr(
        f"CASE WHEN value = low THEN -1 WHEN value = high THEN {cells + 1} "
        f"ELSE coalesce(floor(try_divide(value / 2 - low / 2, high / 2 - low / 2) * {cells}), 0) END AS cell"
    )
    histograms_df = (
        values_df.join(F.broadcast(bounds_df), "key")
        .filter("value >= low AND value <= high")
        .groupBy("bracket", "before", bin_expr)
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn(
            "stop",
            F.col("before")
            + F.sum("n").over(Window.partitionBy("bracket").orderBy("cell")),
        )
    )
    ranks_sql = array(
        array(f"{rank}L" for rank in bracket.ranks) for bracket in brackets
    )
    narrowed = []
    for row in histograms_df.filter(
        f"exists({ranks_sql}[bracket], rank -> rank >= stop - n AND rank < stop)"
    ).collect():
        parent, start = brackets[row.bracket], row.stop - row.n
        ranks = [rank for rank in parent.ranks if start <= rank < row.stop]
        narrowed.append(RankBracket(parent.key, row.low, row.high, start, ranks))
    return narrowed


def _interpolation_ranks(n: int, probability: float) -> tuple[int, int, float]:
    """Return the two ranks around ``(n - 1) * probability`` and the upper rank's weight, using exact arithmetic."""
    position = (n - 1) * Fraction(str(probability))
    return math.floor(position), math.ceil(position), float(position % 1)


@dataclass(frozen=True)
class Quantiles:
    """Linearly interpolated quantiles of a column, optionally with missing values imputed by a constant."""

    summary: NumericSummary
    ranked: Mapping[int, float]

    def at(self, probability: float, fill: float | None = None) -> float | None:
        if not self.summary.n_present:
            return None
        n = self.summary.n_present if fill is None else self.summary.n_rows
        lower_rank, upper_rank, weight = _interpolation_ranks(n, probability)
        low = self._value(lower_rank, fill)
        high = self._value(upper_rank, fill)
        return low if low == high else low + (high - low) * weight

    def at_or_above(self, probability: float) -> float | None:
        """Return the smallest column value greater than or equal to the quantile."""
        return self.ranked.get(
            _interpolation_ranks(self.summary.n_present, probability)[1]
        )

    def _value(self, rank: int, fill: float | None) -> float:
        if fill is None:
            return self.ranked[rank]
        # Values below the fill value keep their rank; values above it shift up by the number of missing values.
        n_missing = self.summary.n_rows - self.summary.n_present
        return min(
            max(fill, self.ranked.get(rank - n_missing, -math.inf)),
            self.ranked.get(rank, math.inf),
        )


def _required_ranks(
    summary: NumericSummary, probabilities: Sequence[float]
) -> list[int]:
    ranks = set()
    n_missing = summary.n_rows - summary.n_present
    for probability in probabilities:
        ranks.update(_interpolation_ranks(summary.n_present, probability)[:2])
        for rank in _interpolation_ranks(summary.n_rows, probability)[:2]:
            ranks.update((rank, rank - n_missing))
    return sorted(rank for rank in ranks if 0 <= rank < summary.n_present)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> dict[str, Quantiles]:
    """Compute each column's summary and exact quantiles at ``probabilities``. Null and NaN are treated as missing."""
    return quantiles_from_summaries(
        df, summarize_numeric_columns(df, columns), probabilities
    )


def quantiles_from_summaries(
    df: DataFrame,
    summaries: Mapping[str, NumericSummary],
    probabilities: Sequence[float] = QUARTILES,
) -> dict[str, Quantiles]:
    """Compute the same result as ``exact_quantiles``, reusing precomputed column summaries."""
    brackets = [
        RankBracket(
            key, summary.low, summary.high, 0, _required_ranks(summary, probabilities)
        )
        for key, summary in enumerate(summaries.values())
    ]
    rank_values = values_at_ranks(
        unpivot_numeric_columns(df, list(summaries)), brackets
    )
    return {
        column: Quantiles(
            summary, {rank: rank_values[bracket.key, rank] for rank in bracket.ranks}
        )
        for (column, summary), bracket in zip(summaries.items(), brackets)
    }
