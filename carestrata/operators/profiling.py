"""Exploratory statistics for a DataFrame and its classes. Null and NaN are treated as missing throughout."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.functions.literals import array, text
from carestrata.functions.numeric import present_sql
from carestrata.operators.cleaning import tukey_fences
from carestrata.operators.column_stats import (
    QUARTILES,
    ClassSummaries,
    NumericSummary,
    quantiles_from_summaries,
    unpivot_numeric_columns,
    summarize_text_columns,
)
from carestrata.operators.frames import (
    local_frame,
    name_at,
    global_row_number,
    global_window,
)
from carestrata.session import run_concurrently

_COLUMN_SUMMARY_SCHEMA = (
    "column_name string, data_type string, n_rows bigint, n_present bigint, mean double, std double, "
    "min_value double, q25 double, median double, q75 double, max_value double, "
    "n_unique bigint, top_value string, top_count bigint"
)


def describe_columns(
    df: DataFrame, summaries: Mapping[str, NumericSummary]
) -> DataFrame:
    """Return one row of statistics per column.

    Numeric columns get their ``summaries`` and exact quartiles. String columns get a distinct count and mode.
    """
    dtypes = dict(df.dtypes)
    numeric_stats, text_stats = run_concurrently(
        df.sparkSession,
        lambda: quantiles_from_summaries(df, summaries),
        lambda: summarize_text_columns(
            df, [name for name in dtypes if dtypes[name] == "string"]
        ),
    )

    def get_column_stats(name: str) -> tuple:
        if name in text_stats:
            n_rows, n_present, n_unique, top_value, top_count = text_stats[name]
            return n_rows, n_present, *[None] * 7, n_unique, top_value, top_count
        summary = numeric_stats[name].summary
        five_number_summary = (
            summary.low,
            *map(numeric_stats[name].at, QUARTILES),
            summary.high,
        )
        return (
            summary.n_rows,
            summary.n_present,
            summary.mean,
            summary.sample_std,
            *five_number_summary,
            None,
            None,
            None,
        )

    rows = [
        (name, data_type, *get_column_stats(name)) for name, data_type in dtypes.items()
    ]
    return local_frame(df.sparkSession, rows, _COLUMN_SUMMARY_SCHEMA)


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Estimate quartiles and outlier fences in a single pass, with a rank error of about ``1 / accuracy``."""
    sketches = (
        unpivot_numeric_columns(df, columns)
        .groupBy("key")
        .agg(
            F.count("value").alias("n"),
            F.percentile_approx("value", list(QUARTILES), accuracy).alias("quartiles"),
        )
    )
    q25, median, q75 = (F.col("quartiles")[i] for i in range(len(QUARTILES)))
    lower, upper = tukey_fences(q25, q75)
    return _add_missing_keys(sketches, len(columns)).select(
        name_at(columns, "key").alias("column_name"),
        F.coalesce("n", F.lit(0)).alias("n"),
        q25.alias("q25"),
        median.alias("median"),
        q75.alias("q75"),
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
    )


def _add_missing_keys(summary_df: DataFrame, n_keys: int) -> DataFrame:
    """Add a null row to a per-``key`` summary for each key that had no input."""
    return local_frame(summary_df.sparkSession, zip(range(n_keys)), "key int").join(
        summary_df, "key", "left"
    )


def summarize_missing_values(df: DataFrame) -> DataFrame:
    """Return the columns that have missing values, ranked by missing count."""
    missing_count_exprs = (
        f"struct({text(name)} AS column_name, "
        f"count_if({present_sql(name) if data_type in ('float', 'double') else f'`{name}`'} IS NULL) AS n_missing)"
        for name, data_type in df.dtypes
    )
    return rank_missing_counts(
        df.selectExpr(
            "count(*) AS n_rows", f"{array(missing_count_exprs)} AS gaps"
        ).selectExpr("*", "inline(gaps)")
    )


def rank_missing_counts(counts: DataFrame) -> DataFrame:
    """Build the ``summarize_missing_values`` output from rows of ``column_name``, ``n_rows`` and ``n_missing``."""
    return counts.filter("n_missing > 0").select(
        "column_name",
        global_row_number(F.desc("n_missing"), "column_name").alias("position"),
        "n_missing",
        (100.0 * F.col("n_missing") / F.col("n_rows")).alias("missing_pct"),
        F.sum("n_missing").over(global_window()).alias("total_missing_cells"),
    )


def add_class_balance(class_counts: DataFrame) -> DataFrame:
    """Add the class percentage, balanced weight and negative-to-positive ratio to rows of ``label`` and count ``n``."""
    n = F.col("n")
    label = F.col("label")
    window = global_window()
    total = F.sum(n).over(window)
    negatives, positives = (
        F.sum(F.when(label == value, n).otherwise(0)).over(window) for value in (0, 1)
    )
    return class_counts.withColumns(
        {
            "pct": 100.0 * n / total,
            "balanced_weight": total / (F.count("*").over(window) * n),
            "imbalance_ratio": F.try_divide(negatives, positives),
        }
    )


def mean_differences(
    spark: SparkSession, class_summaries: ClassSummaries, columns: Sequence[str]
) -> DataFrame:
    """Return each column's mean in class 0 and class 1, and the difference between them."""
    rows = [
        (
            name,
            *(
                class_summaries[name].get(label, NumericSummary()).mean
                for label in (0, 1)
            ),
        )
        for name in columns
    ]
    delta = F.col("mean_high") - F.col("mean_low")
    return local_frame(
        spark, rows, "feature string, mean_low double, mean_high double"
    ).withColumns(
        {"delta": delta, "delta_pct": F.try_divide(100.0 * delta, F.col("mean_low"))}
    )


def prevalence_by_class(
    spark: SparkSession, class_summaries: ClassSummaries, flags: Sequence[str]
) -> DataFrame:
    """Return the prevalence of each 0/1 flag per class, excluding rows where the flag is missing."""
    rows = [
        (label, flag, summary.n_present, summary.mean)
        for flag in flags
        for label, summary in class_summaries[flag].items()
    ]
    prevalence_df = local_frame(
        spark, rows, "label int, flag string, n_known bigint, prevalence_pct double"
    )
    return prevalence_df.withColumn("prevalence_pct", 100.0 * F.col("prevalence_pct"))


def ordered_crosstab(
    df: DataFrame, target: str, column: str, levels: Sequence[str]
) -> DataFrame:
    """Return class counts and row percentages for exactly the given levels, with each level's position."""
    level_exprs = (
        f"struct({text(level)} AS {column}, {position} AS position, "
        f"count_if({column} = {text(level)} AND {target} = 0) AS n_low, "
        f"count_if({column} = {text(level)} AND {target} = 1) AS n_high)"
        for position, level in enumerate(levels)
    )
    return df.selectExpr(f"inline({array(level_exprs)})").selectExpr(
        "*",
        "try_divide(100D * n_low, n_low + n_high) AS pct_low",
        "try_divide(100D * n_high, n_low + n_high) AS pct_high",
    )


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute Pearson's ``r`` for each column pair over its ``n`` complete rows; null if either column is constant.

    Grouping by pair keeps the aggregate narrow enough for codegen, unlike a single aggregate with one
    expression per pair. Each task still shuffles only one partial result per pair.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    left_columns, right_columns = zip(*pairs)
    pair_indices_sql = array(
        f"struct({key} AS key, {columns.index(a)} AS i, {columns.index(b)} AS j)"
        for key, (a, b) in enumerate(pairs)
    )
    correlations_df = (
        df.selectExpr(f"{array(map(present_sql, columns))} AS numbers")
        .selectExpr("numbers", f"inline({pair_indices_sql})")
        .selectExpr("key", "numbers[i] AS a", "numbers[j] AS b")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("key")
        .agg(
            F.count("*").alias("n"),
            F.expr("try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) AS r"),
        )
    )
    return _add_missing_keys(correlations_df, len(pairs)).select(
        name_at(left_columns, "key").alias("column_a"),
        name_at(right_columns, "key").alias("column_b"),
        F.coalesce("n", F.lit(0)).alias("n"),
        "r",
    )


def rank_by_correlation(correlations_df: DataFrame, target: str) -> DataFrame:
    """Rank the features paired with ``target`` by ``correlations``, from most protective to most risk-increasing."""
    r = F.col("r")
    return correlations_df.filter(F.col("column_a") == target).select(
        F.col("column_b").alias("feature"),
        global_row_number(r.asc_nulls_last(), "column_b").alias("position"),
        r,
        F.when(r > 0, "risk").when(r <= 0, "protective").alias("direction"),
    )
