"""Feature attribution for patient scores. Inputs must include the model's feature vector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.functions.literals import array, number
from carestrata.functions.trees import TreeEnsemble, tree_score, tree_shapley_values
from carestrata.functions.vectors import linear_score, without_whole_stage_codegen
from carestrata.operators.frames import local_frame, name_at, global_row_number
from carestrata.operators.release import Release
from carestrata.schema import PATIENT_ID

TOP_DRIVERS = 3
TOP_FEATURES = 15
_EXPLANATION_SCHEMA = (
    "patient_id string, base_value double, attributions array<double>, log_odds double"
)


def explain_linear(
    df: DataFrame, coefficients: Sequence[float], intercept: float, vector_col: str
) -> DataFrame:
    """Add the linear ``score``, its mean over all rows as ``base_value``, and per-feature ``attributions``."""
    means = df.selectExpr(
        *(f"coalesce(avg({vector_col}[{i}]), 0D)" for i in range(len(coefficients)))
    ).first()
    terms = list(zip(coefficients, means))
    contributions = (
        f"{number(weight)} * ({vector_col}[{i}] - {number(mean)})"
        for i, (weight, mean) in enumerate(terms)
    )
    return df.withColumns(
        {
            "score": linear_score(vector_col, coefficients, intercept),
            "base_value": F.lit(
                intercept + sum(weight * mean for weight, mean in terms)
            ),
            "attributions": F.expr(array(contributions)),
        }
    )


def explain_trees(df: DataFrame, trees: TreeEnsemble, vector_col: str) -> DataFrame:
    """Add the tree ensemble's ``score``, its ``base_value``, and exact Shapley values as ``attributions``."""
    return df.withColumns(
        {
            "score": tree_score(trees, vector_col),
            "base_value": F.lit(trees.base_value),
            "attributions": tree_shapley_values(trees, vector_col),
        }
    )


def explain_release(encoded: DataFrame, release: Release, kind: str) -> DataFrame:
    """Decompose each patient's log-odds by feature. Return no rows if the release has no model of this ``kind``."""
    if kind not in release.kinds:
        return local_frame(encoded.sparkSession, [], _EXPLANATION_SCHEMA)
    if kind == "linear":
        explained = explain_linear(
            encoded, release.coefficients, release.intercept, "vector"
        )
    else:
        explained = explain_trees(encoded, release.trees, "vector")
    return explained.selectExpr(
        PATIENT_ID, "base_value", "attributions", "score AS log_odds"
    )


def rank_features(
    explained: DataFrame, feature_names: Sequence[str], top_k: int = TOP_FEATURES
) -> DataFrame:
    """Return the top features by mean absolute attribution, with their minimum and maximum attributions."""
    # With plain ``posexplode``, Spark would evaluate the attributions a second time to filter out empty arrays.
    exploded = explained.select(
        F.posexplode_outer("attributions").alias("index", "value")
    ).filter("index IS NOT NULL")
    feature_stats = exploded.groupBy("index").agg(
        F.avg(F.abs("value")).alias("mean_abs_attribution"),
        F.min("value").alias("min_attribution"),
        F.max("value").alias("max_attribution"),
    )
    return feature_stats.select(
        global_row_number(F.desc("mean_abs_attribution"), "index").alias("position"),
        name_at(feature_names, "index").alias("feature"),
        *feature_stats.columns[1:],
    ).filter(F.col("position") <= top_k)


def with_top_impacts(
    encoded: DataFrame,
    weights: Sequence[float],
    vector_col: str,
    top_k: int = TOP_DRIVERS,
) -> DataFrame:
    """Add ``strongest``: the top ``struct<impact, index>`` entries, sorted descending by impact and then index.

    Impact is the absolute feature value times its weight. Sorting the raw values and then looking up their
    indices is several times faster than sorting structs.
    """
    n_features = len(weights)
    reversed_impacts = array(
        f"coalesce(abs({vector_col}[{i}]) * {number(weights[i])}, 0D)"
        for i in reversed(range(n_features))
    )
    ranked = encoded.withColumn(
        "backwards", without_whole_stage_codegen(reversed_impacts)
    ).withColumn("ranked", F.sort_array("backwards"))
    entries = []
    for rank in range(top_k):
        impact = f"ranked[{n_features - 1 - rank}]"
        offset = (
            f"IF({impact} = ranked[{n_features - rank}], at_{rank - 1}, 0)"
            if rank
            else "0"
        )
        position = f"{offset} + array_position(slice(backwards, {offset} + 1, {n_features}), {impact})"
        ranked = ranked.withColumn(f"at_{rank}", F.expr(position).cast("int"))
        entries.append(f"struct({impact} AS impact, {n_features} - at_{rank} AS index)")
    return ranked.select(*encoded.columns, F.expr(array(entries)).alias("strongest"))


def with_top_drivers(
    encoded: DataFrame,
    feature_names: Sequence[str],
    weights: Sequence[float],
    vector_col: str,
) -> DataFrame:
    """Add ``top_drivers``, the names of the features selected by ``with_top_impacts``."""
    drivers = F.array(
        *(
            name_at(feature_names, f"strongest[{rank}].index")
            for rank in range(TOP_DRIVERS)
        )
    )
    return (
        with_top_impacts(encoded, weights, vector_col)
        .withColumn("top_drivers", drivers)
        .drop("strongest")
    )


def rank_patient_drivers(encoded: DataFrame, release: Release) -> DataFrame:
    """Rank each patient's most extreme features, weighted by importance or, if unavailable, coefficient magnitude."""
    weights = (
        release.coefficient_sizes
        if release.importances is None
        else release.importances
    )
    drivers = with_top_impacts(encoded, weights, "vector").select(
        "*", F.posexplode("strongest").alias("rank", "entry")
    )
    return drivers.select(
        PATIENT_ID,
        (F.col("rank") + 1).alias("position"),
        name_at(release.feature_names, "entry.index").alias("feature"),
        F.expr("round(vector[entry.index], 2) AS scaled_value"),
        F.round("entry.impact", 3).alias("impact"),
    ).withColumn("value_text", F.format_string("%+.2f", "scaled_value"))
