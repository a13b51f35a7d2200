"""Streaming scoring, screening and monitoring jobs that reuse the batch operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.functions.care_rules import risk_tier
from carestrata.functions.classification import (
    confusion_counts,
    has_label_and_prediction,
    rates,
)
from carestrata.functions.clinical import is_valid_form
from carestrata.operators import screening
from carestrata.operators.care_plans import (
    PLAN_COLUMNS,
    accepted,
    build_care_plans,
    rejected,
)
from carestrata.operators.keyed import latest_per_key
from carestrata.plans.imaging import load_image_model, train_image_classifier
from carestrata.schema import PATIENT_ID
from carestrata.sources.releases import load_latest_release
from carestrata.sources.tables import stream_table
from carestrata.sources.workspace import Workspace
from carestrata.streaming import sinks

__all__ = [
    "stream_care_plans",
    "stream_daily_risk_tiers",
    "stream_latest_risk",
    "stream_model_confusion",
    "stream_rejected_assessments",
    "stream_screen_uploads",
    "train_and_stream_uploads",
]


def stream_care_plans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Append one care plan per valid assessment, scored with the latest release available at startup."""
    release = load_latest_release(spark, release_dir or data_dir)
    assessments_df = accepted(
        stream_table(spark, data_dir, "assessments")
    ).dropDuplicates(["assessment_id"])
    plans_df = build_care_plans(assessments_df, release).select(*PLAN_COLUMNS)
    return sinks.append(
        plans_df,
        Workspace.open(spark, out_dir) / "stream_care_plans",
        "care_plans",
        every,
    )


def stream_rejected_assessments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Route each assessment to the accepted or rejected table, and return rejected rows with their violations."""
    assessments_df = stream_table(spark, data_dir, "assessments").dropDuplicates(
        ["assessment_id"]
    )
    workspace = Workspace.open(spark, out_dir) / "stream_rejected_assessments"
    tables = sinks.route_stream(
        assessments_df, workspace, {"accepted": accepted, "rejected": rejected}, every
    )
    return tables["rejected"].select(
        "assessment_id", PATIENT_ID, "submitted_at", "violations"
    )


def stream_latest_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each patient's current risk, segment and actions. A late, older assessment never replaces a newer one."""
    assessments_df = accepted(stream_table(spark, data_dir, "assessments")).filter(
        F.col(PATIENT_ID).isNotNull()
    )
    plans_df = build_care_plans(
        assessments_df, load_latest_release(spark, data_dir)
    ).select(
        PATIENT_ID,
        "assessment_id",
        "submitted_at",
        "risk_prob",
        "risk_tier",
        "cluster_id",
        "actions",
    )
    latest_df = latest_per_key(
        plans_df, [PATIENT_ID], ["submitted_at", "assessment_id"]
    )
    return sinks.upsert(
        latest_df,
        Workspace.open(spark, out_dir) / "stream_latest_risk",
        "current_risk",
        [PATIENT_ID],
        every,
    )


def stream_daily_risk_tiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count assessments per UTC day and outcome (HIGH, LOW or REJECTED), to monitor the scoring service."""
    release = load_latest_release(spark, data_dir)
    scored_df = release.encode(stream_table(spark, data_dir, "assessments")).select(
        "assessment_id",
        F.expr(
            "date_from_unix_date(CAST(floor(unix_seconds(submitted_at) / 86400) AS INT)) AS day"
        ),
        F.when(is_valid_form(), release.probability("linear")).alias("risk_prob"),
    )
    outcome = F.coalesce(risk_tier(F.col("risk_prob")), F.lit("REJECTED")).alias(
        "outcome"
    )
    totals_df = (
        scored_df.dropDuplicates(["assessment_id"])
        .groupBy("day", outcome)
        .agg(
            F.count("*").alias("n_assessments"),
            F.avg("risk_prob").alias("mean_risk_prob"),
        )
    )
    workspace = Workspace.open(spark, out_dir) / "stream_daily_risk_tiers"
    return sinks.upsert(totals_df, workspace, "daily_totals", ["day", "outcome"], every)


def stream_model_confusion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running confusion counts, precision and recall for each deployed risk model as outcomes arrive."""
    outcomes_df = stream_table(spark, data_dir, "risk_scores").filter(
        has_label_and_prediction()
    )
    outcomes_df = outcomes_df.select(
        "score_id", "model", "label", "prediction"
    ).dropDuplicates(["score_id"])
    totals_df = (
        outcomes_df.groupBy("model")
        .agg(*confusion_counts())
        .select("*", *rates("precision", "recall"))
    )
    return sinks.upsert(
        totals_df,
        Workspace.open(spark, out_dir) / "stream_model_confusion",
        "totals",
        ["model"],
        every,
    )


def stream_screen_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Screen and deduplicate uploads, write graded and rejected rows to separate tables, and return their union."""
    workspace = Workspace.open(spark, out_dir)
    model = load_image_model(Workspace.open(spark, model_dir or workspace.root))
    results_df = screening.screen(
        stream_table(spark, data_dir, "fundus_uploads"), model
    ).dropDuplicates(["upload_id"])
    tables = sinks.route_stream(
        results_df, workspace / "stream_screen_uploads", screening.OUTPUTS, every
    )
    return tables["graded"].unionByName(tables["rejected"], allowMissingColumns=True)


def train_and_stream_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Train the image classifier on the graded images, then use it to screen incoming uploads."""
    root = Workspace.open(spark, out_dir).root
    train_image_classifier(spark, data_dir, root)
    return stream_screen_uploads(spark, data_dir, root, every=every)
