"""Build care plans from submitted assessments using only projections, so batch and streaming jobs share the logic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.functions.care_rules import recommend_care_actions, risk_tier
from carestrata.functions.clinical import form_violations, is_valid_form
from carestrata.operators.attribution import with_top_drivers
from carestrata.operators.release import Release

PLAN_COLUMNS = (
    "assessment_id",
    "patient_id",
    "risk_prob",
    "risk_tier",
    "cluster_id",
    "cluster_label",
    "top_drivers",
    "actions",
)


def accepted(assessments: DataFrame) -> DataFrame:
    """Return the assessments whose 21 inputs pass form validation, unchanged."""
    return assessments.filter(is_valid_form())


def rejected(assessments: DataFrame) -> DataFrame:
    """Return the assessments that fail form validation, with the invalid inputs listed in ``violations``."""
    return assessments.filter(~F.coalesce(is_valid_form(), F.lit(False))).withColumn(
        "violations", form_violations()
    )


def with_tier_and_actions(scored: DataFrame) -> DataFrame:
    """Add ``risk_tier`` and ``actions`` based on the submitted values, ``risk_prob`` and ``cluster_label``."""
    return scored.withColumn("risk_tier", risk_tier(F.col("risk_prob"))).withColumn(
        "actions", recommend_care_actions()
    )


def build_care_plans(
    assessments: DataFrame, release: Release, kind: str = "linear"
) -> DataFrame:
    """Add care plan columns to accepted assessments, using the release's risk model of the given ``kind``."""
    segmented = release.segments.assign(release.encode(assessments), "vector")
    explained = with_top_drivers(
        segmented, release.feature_names, release.driver_weights(kind), "vector"
    )
    return with_tier_and_actions(
        explained.withColumn("risk_prob", release.probability(kind))
    ).drop("vector", "squared_distance")


def action_workload(plans: DataFrame) -> DataFrame:
    """Return the assessment count, distinct patient count and mean risk per segment, tier and action."""
    plan_actions = plans.withColumn("action", F.explode_outer("actions")).fillna(
        {"action": "no_action"}
    )
    return plan_actions.groupBy(
        "cluster_id", "risk_tier", "action", "cluster_label"
    ).agg(
        F.count("*").alias("n_assessments"),
        F.count_distinct("patient_id").alias("n_patients"),
        F.avg("risk_prob").alias("mean_risk_prob"),
    )
