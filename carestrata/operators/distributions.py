"""Per-class histograms and kernel density estimates of numeric columns.

Both require per-class column summaries. Pass them as ``known`` if another job has already computed them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.operators.column_stats import (
    ClassSummaries,
    unpivot_numeric_columns,
    summarize_by_class,
)
from carestrata.operators.frames import local_frame, name_at

_CURVE_KEYS = ["key", "label"]
_CELLS_PER_BANDWIDTH = 32
_KERNEL_RADIUS = 6


def _values_and_ranges(
    df: DataFrame, label_col: str, columns: Sequence[str], known: ClassSummaries | None
) -> tuple[DataFrame, DataFrame]:
    known = known or summarize_by_class(df, label_col, columns)
    rows = [
        (key, label, summary.n_present, summary.low, summary.high, summary.sample_std)
        for key, column in enumerate(columns)
        for label, summary in known[column].items()
        if summary.n_present
    ]
    schema = "key int, label int, total bigint, low double, high double, std double"
    values_df = unpivot_numeric_columns(df, columns, f"{label_col} AS label").filter(
        "value IS NOT NULL"
    )
    return values_df, F.broadcast(local_frame(df.sparkSession, rows, schema))


def histograms(
    df: DataFrame,
    label_col: str,
    columns: Sequence[str],
    bins: int = 35,
    known: ClassSummaries | None = None,
) -> DataFrame:
    """Compute equal-width histograms with unit area, including empty bins. Constant columns get a range of width 1."""
    values_df, ranges_df = _values_and_ranges(df, label_col, columns, known)
    ranges_df = ranges_df.selectExpr(
        *_CURVE_KEYS,
        "total",
        "IF(low = high, low - 0.5D, low) AS low",
        "IF(low = high, high + 0.5D, high) AS high",
    )
    bin_expr = F.expr(
        f"CAST(least(floor(((value - low) / (high - low)) * {bins}), {bins - 1}) AS INT) AS bin"
    )
    counts_df = (
        values_df.join(ranges_df, _CURVE_KEYS).groupBy(*_CURVE_KEYS, bin_expr).count()
    )
    grid_df = ranges_df.selectExpr(
        "*",
        f"(high - low) / {bins} AS width",
        f"explode(sequence(0, {bins - 1})) AS bin",
    )
    return grid_df.join(counts_df, [*_CURVE_KEYS, "bin"], "left").select(
        name_at(columns, "key").alias("feature"),
        "label",
        "bin",
        F.expr("low + bin * width AS bin_low"),
        F.expr("low + (bin + 1) * width AS bin_high"),
        F.expr("coalesce(count, 0) AS n"),
        F.expr("coalesce(count, 0) / (total * width) AS density"),
    )


def density_curves(
    df: DataFrame,
    label_col: str,
    columns: Sequence[str],
    n_points: int = 1000,
    known: ClassSummaries | None = None,
) -> DataFrame:
    """Compute Gaussian kernel density estimates with Scott's bandwidth on a grid spanning twice the data range.

    Values are first aggregated into bins much narrower than the bandwidth. Each bin then contributes its weight
    to the grid points within the kernel radius, so the per-row cost is independent of the grid size.
    """
    values_df, ranges_df = _values_and_ranges(df, label_col, columns, known)
    kde_params_df = ranges_df.filter("low < high").selectExpr(
        *_CURVE_KEYS,
        "total",
        "std * pow(total, -0.2D) AS bandwidth",
        "low - (high - low) / 2 AS start",
        f"2 * (high - low) / {n_points - 1} AS step",
    )
    bins_df = (
        values_df.join(kde_params_df, _CURVE_KEYS)
        .groupBy(
            *_CURVE_KEYS,
            F.expr(f"floor((value - start) / bandwidth * {_CELLS_PER_BANDWIDTH})"),
        )
        .agg(F.count("*").alias("n"), F.avg("value").alias("center"))
    )
    first_point_sql = (
        f"greatest(floor((center - {_KERNEL_RADIUS} * bandwidth - start) / step), 0)"
    )
    last_point_sql = f"least(ceil((center + {_KERNEL_RADIUS} * bandwidth - start) / step), {n_points - 1})"
    weights_df = (
        bins_df.join(kde_params_df, _CURVE_KEYS)
        .withColumn(
            "point",
            F.expr(
                f"explode(sequence(CAST({first_point_sql} AS INT), CAST({last_point_sql} AS INT)))"
            ),
        )
        .groupBy(*_CURVE_KEYS, "point")
        .agg(
            F.expr(
                "sum(n * exp(-pow((start + point * step - center) / bandwidth, 2) / 2)) AS weight"
            )
        )
    )
    grid_df = kde_params_df.selectExpr(
        "*", f"explode(sequence(0, {n_points - 1})) AS point"
    )
    return grid_df.join(weights_df, [*_CURVE_KEYS, "point"], "left").select(
        name_at(columns, "key").alias("feature"),
        "label",
        "point",
        F.expr("start + point * step AS x"),
        (
            F.expr("coalesce(weight, 0) / (total * bandwidth)") / math.sqrt(2 * math.pi)
        ).alias("density"),
    )
