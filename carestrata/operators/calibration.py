"""Platt scaling for multiple models in parallel.

The loss depends on the scores only through a smooth function of their log-odds, so one pass aggregates each
model's scores into a fine-grained histogram of bounded size, and Newton's method then runs on that histogram.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.functions.classification import has_label_and_probability
from carestrata.operators.frames import broadcast_if_small
from carestrata.session import checkpoint

PROBABILITY_RANGE = (0.000001, 0.999999)

_BINS_PER_UNIT = 512
_LINEAR_BEYOND = 40
_RESOLVED_SLOPE = 4
_MAX_NEWTON_STEPS = 100
_FIT_COLUMNS = (
    "n bigint, slope double, intercept double, loss_before double, loss_after double"
)


def _fit_histogram(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
    """Minimize one model's loss, approximating each bin by two points with the same mean and variance."""
    n = bins["n"].sum()
    positives = bins["positives"].sum()
    positive_target = (positives + 1) / (positives + 2)
    negative_target = 1 / (n - positives + 2)
    z = np.concatenate([bins["mean"] - bins["std"], bins["mean"] + bins["std"]])
    weight = np.tile(bins["n"] / (2 * n), 2)
    center = weight @ z
    scale = np.sqrt(weight @ (z - center) ** 2) or 1.0
    design = np.stack([(z - center) / scale, np.ones_like(z)])
    positive_moment = (bins["positive_sum"].sum() - positives * center) / scale
    target = (positive_target - negative_target) * np.array(
        [positive_moment, positives]
    ) / n + [0.0, negative_target]

    def loss(params: np.ndarray) -> float:
        return weight @ np.logaddexp(0.0, params @ design) - params @ target

    identity = np.array([scale, center])
    params = min(identity, np.zeros(2), key=loss)
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0.0, -params @ design))
        hessian = (design * weight * probabilities * (1 - probabilities)) @ design.T
        step = np.linalg.lstsq(
            hessian, design @ (weight * probabilities) - target, rcond=0
        )[0]
        while loss(params - step) > loss(params):
            step /= 2
        params = params - step
        if np.abs(step).max() < 1e-11:
            break
    slope = params[0] / scale
    return pd.DataFrame(
        [(*key, n, slope, params[1] - slope * center, loss(identity), loss(params))]
    )


def _fit(log_odds: DataFrame, group_col: str) -> DataFrame:
    """Fit every group that has both classes and at least two distinct values of ``z``."""

    def fit_group(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        can_fit = (
            0 < bins["positives"].sum() < bins["n"].sum()
            and bins["low"].min() < bins["high"].max()
        )
        return (
            _fit_histogram(key, bins.sort_values("bin")) if can_fit else pd.DataFrame()
        )

    # The loss is linear in z far from zero, so the two outermost bins only need their means.
    clipped_z = f"least(greatest(z, -{_LINEAR_BEYOND}), {_LINEAR_BEYOND})"
    bins = log_odds.groupBy(
        group_col, F.expr(f"floor({clipped_z} * {_BINS_PER_UNIT}) AS bin")
    ).agg(
        F.count("*").alias("n"),
        F.sum("label").alias("positives"),
        F.expr("sum(label * z) AS positive_sum"),
        F.min("z").alias("low"),
        F.max("z").alias("high"),
        F.avg("z").alias("mean"),
        F.expr(f"stddev_pop({clipped_z}) AS std"),
    )
    return bins.groupBy(group_col).applyInPandas(
        fit_group, f"{group_col} string, {_FIT_COLUMNS}"
    )


def platt_scaling(scores: DataFrame, group_col: str) -> DataFrame:
    """Fit a slope and intercept on the log-odds of each group, using Platt's smoothed labels (Platt, 1999)."""
    low, high = PROBABILITY_RANGE
    clipped = F.least(F.greatest("probability", F.lit(low)), F.lit(high))
    log_odds = scores.where(has_label_and_probability()).select(
        group_col, "label", F.log(clipped / (1.0 - clipped)).alias("z")
    )
    return _fit_with_rebinning(log_odds, group_col)


def _fit_with_rebinning(log_odds: DataFrame, group_col: str) -> DataFrame:
    """Fit each group, then rebin on the calibrated scale and refit where a steep slope makes the bins too coarse."""
    fits = checkpoint(_fit(log_odds, group_col))
    is_steep = F.abs("slope") > _RESOLVED_SLOPE
    if fits.where(is_steep).isEmpty():
        return fits
    coarse_fits = broadcast_if_small(
        fits.where(is_steep).selectExpr(
            group_col, "slope AS a", "intercept AS b", "loss_before AS raw"
        )
    )
    rescaled = log_odds.join(coarse_fits, group_col).selectExpr(
        group_col, "label", "a * z + b AS z"
    )
    refined_fits = (
        _fit_with_rebinning(rescaled, group_col)
        .join(coarse_fits, group_col)
        .selectExpr(
            group_col,
            "n",
            "slope * a AS slope",
            "slope * b + intercept AS intercept",
            "raw AS loss_before",
            "loss_after",
        )
    )
    return fits.where(~is_steep).unionByName(refined_fits)
