"""Arithmetic between an ``array<double>`` column and model constants, executed as generated JVM code."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestrata.functions.literals import array, number
from carestrata.functions.numeric import is_finite_sql


def is_finite_vector(vector: str, width: int) -> Column:
    """Return true where the array contains exactly ``width`` finite numbers."""
    complete = f"size({vector}) = {width} AND array_contains({vector}, CAST('nan' AS FLOAT)) IS NOT NULL"
    return F.expr(
        f"{complete} AND {is_finite_sql(f'array_min({vector})')} AND {is_finite_sql(f'array_max({vector})')}"
    )


def without_whole_stage_codegen(expression: str) -> Column:
    """Wrap a long expression so that Spark compiles it into many small methods.

    Whole-stage code generation would put all its terms into one method, too large for the JIT compiler
    and several times slower. It skips any projection that contains a lambda, so this adds an always-true one.
    """
    return F.expr(f"IF(forall(array(), nothing -> true), {expression}, NULL)")


def linear_score(vector: str, weights: Sequence[float], intercept: float) -> Column:
    """Compute the dot product of the vector and ``weights``, plus the intercept."""
    terms = " + ".join(
        f"{vector}[{i}] * {number(weight)}" for i, weight in enumerate(weights)
    )
    return without_whole_stage_codegen(f"{number(intercept)} + ({terms})")


def squared_distance_sql(vector: str, point: Sequence[float]) -> str:
    """Build SQL for the squared Euclidean distance to a fixed point."""
    return (
        "("
        + " + ".join(
            f"pow({vector}[{i}] - {number(x)}, 2)" for i, x in enumerate(point)
        )
        + ")"
    )


def nearest_centroid(vector: str, centroids: Mapping[int, Sequence[float]]) -> Column:
    """Return ``struct<squared_distance, cluster_id>`` for the nearest centroid, breaking ties by lowest id."""
    candidates = (
        f"named_struct('squared_distance', {squared_distance_sql(vector, centroid)}, 'cluster_id', {cluster_id})"
        for cluster_id, centroid in centroids.items()
    )
    return without_whole_stage_codegen(f"array_min({array(candidates)})")


def argmax(vector: str) -> Column:
    """Return the zero-based index of the first maximum."""
    return F.expr(f"CAST(array_position({vector}, array_max({vector})) - 1 AS INT)")


def _shifted_exponentials(logits: str, n_classes: int) -> list[str]:
    return [f"exp(get({logits}, {i}) - array_max({logits}))" for i in range(n_classes)]


def softmax(logits: str, n_classes: int) -> Column:
    """Convert logits to class probabilities, subtracting the largest logit first to avoid overflow."""
    exp_terms = _shifted_exponentials(logits, n_classes)
    total = " + ".join(exp_terms)
    return F.expr(array(f"{term} / ({total})" for term in exp_terms))


def cross_entropy(logits: str, label: str, n_classes: int) -> Column:
    """Compute the negative log-softmax at ``label``. The result stays finite even if the probability underflows."""
    total = " + ".join(_shifted_exponentials(logits, n_classes))
    return F.expr(f"ln({total}) + (array_max({logits}) - get({logits}, {label}))")
