"""Exact ROC and precision-recall analysis of score logs of any size.

Curves need running counts in score order. A window partitioned by model would sort all of a model's scores
in one task, so scores are first counted per distinct value, which handles ties, and then split into buckets
of similar size (the ``band`` column). Running counts are computed within each bucket, then offset by the
totals of the higher buckets.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.functions.classification import (
    CONFUSION_CELLS,
    confusion_counts,
    confusion_total,
    has_label_and_probability,
    rates,
)
from carestrata.functions.literals import array, number
from carestrata.operators.frames import broadcast_if_small
from carestrata.operators.keyed import shuffle_parallelism
from carestrata.session import checkpoint

_BUCKETS_PER_TASK = 4
_BINS_PER_LOG_ODD = 256
_CLASSES = ("positives", "negatives")

# Concordant pairs (a positive scored above a negative) contributed by one row of counts; ties count as half.
_CONCORDANT_PAIRS = "negatives * (running_positives - positives / 2)"
_PRECISION = "try_divide(running_positives, running_positives + running_negatives)"


def compute_bucket_boundaries(scores: DataFrame) -> list[float]:
    """Return probabilities that split the scores into similar-sized buckets. They affect skew only, never results."""
    n_buckets = _BUCKETS_PER_TASK * shuffle_parallelism(scores)
    quantile_levels = [bucket / n_buckets for bucket in range(1, n_buckets)]
    return sorted(
        set(
            scores.filter(has_label_and_probability()).approxQuantile(
                "probability", quantile_levels, 0.25 / n_buckets
            )
        )
    )


def _running_sum_in_bucket(column: str, groups: Sequence[str]) -> Column:
    """Return a column's running sum within each bucket, in descending threshold order."""
    window = Window.partitionBy(*groups, "band").orderBy(F.desc("threshold"))
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _sum_over_higher_buckets(column: Column | str, groups: Sequence[str]) -> Column:
    """Sum a column over the group's higher buckets. Expects one row per group and bucket."""
    window = (
        Window.partitionBy(*groups)
        .orderBy(F.desc("band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def _compute_bucket_totals(
    counts: DataFrame, groups: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Return per-bucket sums (``band_*``), with class counts in higher buckets (``above_*``) and overall (``total_*``)."""
    bucket_totals = counts.groupBy(*groups, "band").agg(
        *(F.sum(name).alias(f"band_{name}") for name in (*_CLASSES, *extra_columns))
    )
    return bucket_totals.select(
        "*",
        *(
            _sum_over_higher_buckets(f"band_{name}", groups).alias(f"above_{name}")
            for name in _CLASSES
        ),
        *(
            F.sum(f"band_{name}")
            .over(Window.partitionBy(*groups))
            .alias(f"total_{name}")
            for name in _CLASSES
        ),
    )


def _running_in_band(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    return counts.withColumns(
        {f"running_{name}": _running_sum_in_bucket(name, groups) for name in _CLASSES}
    )


def _add_bucket_offsets(joined_df: DataFrame) -> DataFrame:
    return joined_df.withColumns(
        {
            f"running_{name}": F.expr(f"running_{name} + above_{name}")
            for name in _CLASSES
        }
    )


def count_scores(
    scores: DataFrame,
    groups: Sequence[str],
    boundaries: Sequence[float],
    *extra_aggs: Column,
) -> DataFrame:
    """Count each class per group and distinct ``probability`` (as ``threshold``), and assign a bucket in ``band``.

    Rows that can't be ranked share a null threshold and count as neither class. They are still included
    in ``extra_aggs``, which avoids a second pass over the scores.
    """
    counts = scores.groupBy(
        *groups,
        F.when(has_label_and_probability(), F.col("probability")).alias("threshold"),
    ).agg(
        F.count_if(has_label_and_probability() & (F.col("label") == 1)).alias(
            "positives"
        ),
        F.count_if(has_label_and_probability() & (F.col("label") == 0)).alias(
            "negatives"
        ),
        *extra_aggs,
    )
    splits = [
        -math.inf,
        0.0,
        *(boundary for boundary in boundaries if boundary > 0),
        math.inf,
    ]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="threshold", outputCol="band"
    ).transform(counts)
    return bucketed_df.fillna({"band": 0.0})


def rank_scores(
    scores: DataFrame,
    groups: Sequence[str],
    boundaries: Sequence[float],
    *extra_aggs: Column,
) -> DataFrame:
    """Extend ``count_scores`` with each class's ``running_*`` count by descending threshold and its ``total_*``."""
    counts = count_scores(scores, groups, boundaries, *extra_aggs)
    joined_df = _running_in_band(counts, groups).join(
        _compute_bucket_totals(counts, groups), [*groups, "band"]
    )
    return _add_bucket_offsets(joined_df).drop(
        *(f"{prefix}_{name}" for prefix in ("band", "above") for name in _CLASSES)
    )


def _area_aggregates() -> list[Column]:
    pair_count_sql = "CAST(sum(positives) AS DOUBLE) * sum(negatives)"
    return [
        F.expr(f"try_divide(sum({_CONCORDANT_PAIRS}), {pair_count_sql}) AS roc_auc"),
        F.expr(
            f"IF({pair_count_sql} > 0, sum(positives * {_PRECISION}) / sum(positives), NULL) AS pr_auc"
        ),
    ]


def compute_auc_metrics(
    ranked_df: DataFrame, groups: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute class counts, ROC-AUC and average precision per group. The AUCs are null unless both classes occur."""
    counts = [
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
    ]
    return ranked_df.groupBy(*groups).agg(*counts, *_area_aggregates(), *extra_aggs)


def _rank_with_concordant_pairs(
    counts: DataFrame,
    groups: Sequence[str],
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rank ``count_scores`` output and add ``running_pairs_won``, sorting once and saving with ``materialize``.

    The running count of concordant pairs has three terms: pairs within the bucket, pairs between the bucket's
    running negatives and all positives in higher buckets, and pairs among the higher buckets.
    """
    within_bucket_df = _running_in_band(counts, groups).withColumn(
        "won", F.expr(_CONCORDANT_PAIRS)
    )
    within_bucket_df = materialize(
        within_bucket_df.withColumn(
            "running_won", _running_sum_in_bucket("won", groups)
        )
    )
    concordant_offset = _sum_over_higher_buckets(
        F.expr("band_won + double(band_negatives) * above_positives"), groups
    )
    bucket_totals = broadcast_if_small(
        _compute_bucket_totals(within_bucket_df, groups, "won").withColumn(
            "above_won", concordant_offset
        )
    )
    concordant_pairs = F.expr(
        "running_won + double(running_negatives) * above_positives + above_won"
    )
    return _add_bucket_offsets(
        within_bucket_df.join(bucket_totals, [*groups, "band"]).withColumn(
            "running_pairs_won", concordant_pairs
        )
    )


def roc_points(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return every ROC curve point with its cumulative trapezoidal area. Groups missing a class are excluded.

    ``count_scores`` output is sorted once; materialized ``rank_predictions`` output needs no sort.
    """
    points = counts
    if "running_pairs_won" not in counts.columns:
        points = _rank_with_concordant_pairs(
            counts.select(*groups, "band", "threshold", *_CLASSES), groups, checkpoint
        )
    return points.filter(
        "positives + negatives > 0 AND total_positives > 0 AND total_negatives > 0"
    ).selectExpr(
        *groups,
        "threshold",
        "running_positives AS tp",
        "running_negatives AS fp",
        "running_positives / total_positives AS tpr",
        "running_negatives / total_negatives AS fpr",
        "running_pairs_won / (CAST(total_positives AS DOUBLE) * total_negatives) AS area",
    )


def precision_recall_points(ranked_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return every precision-recall curve point, with the positive class prevalence as the ``no_skill`` baseline."""
    return ranked_df.filter(
        "positives + negatives > 0 AND total_positives > 0"
    ).selectExpr(
        *groups,
        "threshold",
        "running_positives + running_negatives AS n_flagged",
        f"{_PRECISION} AS precision",
        "running_positives / total_positives AS recall",
        "total_positives / (total_positives + total_negatives) AS no_skill",
    )


def rank_predictions(
    scores: DataFrame,
    groups: Sequence[str],
    boundaries: Sequence[float],
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Rank rows that also have a ``prediction`` as ``rank_scores`` does, and include the confusion counts.

    If given, ``materialize`` saves a DataFrame and returns the saved copy, so the metrics and both curves
    share one sort.
    """
    if materialize:
        return _rank_with_concordant_pairs(
            count_scores(scores, groups, boundaries, *confusion_counts()),
            groups,
            materialize,
        )
    return rank_scores(scores, groups, boundaries, *confusion_counts())


def classifier_metrics(
    ranked_predictions: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Compute confusion counts, derived rates, ROC-AUC and PR-AUC per group."""
    totals = compute_auc_metrics(
        ranked_predictions,
        groups,
        *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS),
    )
    n_ranked = F.expr("n_positive + n_negative AS n_ranked")
    return totals.select(
        *groups,
        *CONFUSION_CELLS,
        confusion_total().alias("n_judged"),
        *rates(),
        n_ranked,
        "roc_auc",
        "pr_auc",
    )


def estimate_auc_metrics(
    scores: DataFrame,
    groups: Sequence[str],
    roc_tolerance: float = 0.002,
    pr_tolerance: float = 0.005,
) -> DataFrame:
    """Approximate ``compute_auc_metrics`` within a guaranteed tolerance, using a fixed log-odds histogram.

    This avoids sorting the scores. Treating a bin as tied only affects the pairs within it, which bounds the
    error. The rare group whose error bound exceeds the tolerance falls back to exact ranking.
    """
    odds_sql = "greatest(probability, 1e-12) / greatest(1 - probability, 1e-12)"
    scores = scores.filter(has_label_and_probability())
    histogram_df = scores.groupBy(
        *groups, F.expr(f"floor(ln({odds_sql}) * {_BINS_PER_LOG_ODD}) AS bin")
    ).agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
        F.expr("min(probability) < max(probability) AS mixed"),
    )
    window = Window.partitionBy(*groups).orderBy(F.desc("bin"))
    running_counts = histogram_df.withColumns(
        {
            f"running_{name}": F.sum(name).over(window)
            for name in ("positives", "negatives")
        }
    )
    max_precision_sql = (
        "running_positives / (running_positives + running_negatives - negatives)"
    )
    min_precision_sql = "(running_positives - positives + 1) / (running_positives - positives + 1 + running_negatives)"
    exceeds_tolerance_sql = (
        f"sum(IF(mixed, positives / 2 * negatives, 0)) > {number(roc_tolerance)} * sum(positives) * sum(negatives) OR "
        f"sum(IF(mixed AND positives > 0, positives * ({max_precision_sql} - {min_precision_sql}), 0)) > {number(pr_tolerance)} * sum(positives)"
    )
    estimates = checkpoint(
        compute_auc_metrics(
            running_counts, groups, F.expr(exceeds_tolerance_sql).alias("in_doubt")
        )
    )
    accepted_estimates = estimates.filter("NOT in_doubt").drop("in_doubt")
    fallback_groups = estimates.filter("in_doubt").select(*groups)
    if fallback_groups.isEmpty():
        return accepted_estimates
    fallback_scores = scores.join(
        broadcast_if_small(fallback_groups), list(groups), "left_semi"
    )
    return accepted_estimates.unionByName(
        compute_auc_metrics(
            rank_scores(
                fallback_scores, groups, compute_bucket_boundaries(fallback_scores)
            ),
            groups,
        )
    )


def sweep_thresholds(
    scores: DataFrame,
    groups: Sequence[str],
    threshold_pcts: Sequence[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute confusion counts and rates per threshold, predicting positive for scores at or above it."""
    threshold_counts_sql = array(
        f"struct({percent} AS threshold_pct, "
        f"count_if(label = 1 AND probability >= {number(percent / 100)}) AS tp, "
        f"count_if(label = 0 AND probability >= {number(percent / 100)}) AS fp)"
        for percent in threshold_pcts
    )
    totals = (
        scores.filter(has_label_and_probability())
        .groupBy(*groups)
        .agg(
            F.expr("count_if(label = 1) AS positives"),
            F.expr("count_if(label = 0) AS negatives"),
            F.expr(threshold_counts_sql).alias("cuts"),
        )
    )
    confusion_df = totals.select("*", F.inline("cuts")).selectExpr(
        *groups,
        "threshold_pct",
        "tp",
        "fp",
        "positives - tp AS fn",
        "negatives - fp AS tn",
    )
    return confusion_df.select("*", *rates("precision", "recall", "f1"))
