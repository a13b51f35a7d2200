"""Risk scoring jobs for patients and assessments, with the resulting care plans and outreach lists.

Jobs load the latest model release from ``release_dir`` if given, otherwise from the input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.functions.care_rules import (
    HIGH_RISK_THRESHOLD,
    composite_index,
    risk_tier,
)
from carestrata.functions.clinical import (
    comorbidity_count,
    form_violations,
    formula_log_odds,
)
from carestrata.functions.numeric import logistic
from carestrata.functions.severity import NUM_SEVERITIES, referral_probability
from carestrata.functions.vectors import is_finite_vector, softmax
from carestrata.operators import attribution
from carestrata.operators.care_plans import (
    PLAN_COLUMNS,
    accepted,
    action_workload,
    build_care_plans,
    rejected,
)
from carestrata.operators.cleaning import CleaningRules, impute_missing
from carestrata.operators.column_stats import exact_quantiles
from carestrata.operators.frames import spread
from carestrata.operators.keyed import latest_per_key, top_k_per_key
from carestrata.operators.release import Release
from carestrata.schema import PATIENT_ID
from carestrata.session import run_concurrently
from carestrata.sources.releases import load_latest_release
from carestrata.sources.tables import read_table
from carestrata.sources.workspace import Workspace

__all__ = [
    "care_action_workload",
    "composite_risk_index",
    "encode_patients",
    "flag_top_risk_scores",
    "linear_attributions",
    "outreach_top_patients",
    "score_care_plans",
    "score_cohort_risk",
    "top_attributions",
    "top_risk_drivers",
    "tree_attributions",
    "validate_assessments",
]

FLAGGED_FROM_QUANTILE = 0.7
SCORE_DECIMALS = 6
OUTREACH_LIST_LENGTH = 100


def encode_cohort(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    costly: bool = False,
) -> tuple[DataFrame, Release]:
    """Return the raw patients with a feature ``vector`` column, and the latest release used to encode them.

    Set ``costly`` for expensive per-row work, to first repartition a cohort with few files across all cores.
    """
    patients = read_table(spark, data_dir, "patients")
    release = load_latest_release(spark, release_dir or data_dir)
    return release.encode(spread(patients, PATIENT_ID) if costly else patients), release


def read_accepted_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the assessments that pass entry form validation."""
    return accepted(
        spread(read_table(spark, data_dir, "assessments"), "assessment_id")
    ).distinct()


def encode_patients(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Encode the raw cohort as feature vectors using the latest release's preprocessing."""
    encoded, _ = encode_cohort(spark, data_dir, release_dir)
    return encoded.select(PATIENT_ID, "vector")


def score_cohort_risk(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Compute each patient's risk probability and tier with both the linear and boosted-tree models."""
    encoded, release = encode_cohort(spark, data_dir, release_dir)
    scored = encoded.withColumns(
        {
            "linear_prob": release.probability("linear"),
            "tree_prob": release.probability("trees"),
        }
    )
    return scored.select(
        PATIENT_ID,
        "linear_prob",
        risk_tier(F.col("linear_prob")).alias("linear_tier"),
        "tree_prob",
        risk_tier(F.col("tree_prob")).alias("tree_tier"),
    )


def top_risk_drivers(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Return the top three features driving each patient's risk, with their values and impacts."""
    return attribution.rank_patient_drivers(
        *encode_cohort(spark, data_dir, release_dir)
    )


def linear_attributions(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Decompose each patient's linear score into feature contributions relative to the cohort mean."""
    return attribution.explain_release(
        *encode_cohort(spark, data_dir, release_dir), "linear"
    )


def top_attributions(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Return the linear model's top 15 features by mean absolute attribution across the cohort."""
    encoded, release = encode_cohort(spark, data_dir, release_dir)
    return attribution.rank_features(
        attribution.explain_release(encoded, release, "linear"), release.feature_names
    )


def tree_attributions(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Compute exact Shapley values for each patient's boosted-tree score."""
    return attribution.explain_release(
        *encode_cohort(spark, data_dir, release_dir, costly=True), "trees"
    )


def outreach_top_patients(
    spark: SparkSession, data_dir: str, per_segment: int = OUTREACH_LIST_LENGTH
) -> DataFrame:
    """Return the top high-risk patients in each segment, ranked by risk for care coordinator outreach."""
    encoded, release = encode_cohort(spark, data_dir)
    scored = release.segments.assign(encoded, "vector").select(
        "cluster_id", PATIENT_ID, release.probability("linear").alias("risk_prob")
    )
    top_patients = top_k_per_key(
        scored, "cluster_id", [F.desc("risk_prob"), F.col(PATIENT_ID)], per_segment
    )
    return top_patients.filter(F.col("risk_prob") >= HIGH_RISK_THRESHOLD).select(
        "cluster_id",
        "position",
        release.segments.label().alias("cluster_label"),
        PATIENT_ID,
        "risk_prob",
    )


def validate_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each assessment against the entry form's ranges and allowed values, and list the invalid fields."""
    checked = read_table(spark, data_dir, "assessments").select(
        "assessment_id", form_violations().alias("violations")
    )
    return checked.distinct().select(
        "assessment_id", (F.size("violations") == 0).alias("valid"), "violations"
    )


def write_care_plans(
    workspace: Workspace, data_dir: str, plans: DataFrame
) -> DataFrame:
    """Write the care plans and the rejected assessments with their violations, and return the saved plans."""
    rejected_assessments = rejected(
        read_table(workspace.spark, data_dir, "assessments")
    ).distinct()
    saved_plans, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.write_table("care_plans", plans),
        lambda: workspace.write_table("rejected", rejected_assessments),
    )
    return saved_plans


def score_care_plans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Compute the risk, tier, segment, top drivers and care actions for each valid assessment.

    Writes the care plans and the rejected assessments with their violations to ``scoring/``.
    """
    plans = build_care_plans(
        read_accepted_assessments(spark, data_dir),
        load_latest_release(spark, release_dir or data_dir),
    )
    return write_care_plans(
        Workspace.open(spark, out_dir) / "scoring",
        data_dir,
        plans.select(*PLAN_COLUMNS),
    )


def care_action_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the care actions due in each segment and risk tier, for staffing."""
    return action_workload(
        build_care_plans(
            read_accepted_assessments(spark, data_dir),
            load_latest_release(spark, data_dir),
        )
    )


def flag_top_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every patient with the fixed clinical formula (no model required) and flag the top 30%."""
    patients = read_table(spark, data_dir, "patients")
    scores = impute_missing(patients, CleaningRules.fit(patients).fills).select(
        PATIENT_ID, formula_log_odds().alias("score")
    )
    # The percentile is interpolated between two adjacent scores, and rounding preserves their order. Using the
    # rounded upper score as the cutoff is therefore equivalent to using the percentile of the rounded scores.
    cutoff = exact_quantiles(scores, ["score"], [FLAGGED_FROM_QUANTILE])[
        "score"
    ].at_or_above(FLAGGED_FROM_QUANTILE)
    is_flagged = F.col("score") >= F.round(F.lit(cutoff).cast("double"), SCORE_DECIMALS)
    rounded = scores.withColumn("score", F.round("score", SCORE_DECIMALS))
    return rounded.withColumns(
        {"probability": logistic(F.col("score")), "flagged": is_flagged.cast("int")}
    )


def composite_risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each patient's latest risk score, latest retinal reading and comorbidity burden into one index."""
    scores = read_table(spark, data_dir, "risk_scores").filter(
        "probability >= 0 AND probability <= 1"
    )
    scores = scores.selectExpr(
        PATIENT_ID, "scored_at", "score_id", "probability AS p_tabular"
    )
    readings = (
        read_table(spark, data_dir, "severity_logits")
        .filter(is_finite_vector("logits", NUM_SEVERITIES))
        .withColumn("probabilities", softmax("logits", NUM_SEVERITIES))
        .select(
            PATIENT_ID,
            "read_at",
            "reading_id",
            referral_probability("probabilities").alias("p_imaging"),
        )
    )
    burden = (comorbidity_count() * F.col("genetic_risk_score")).alias("burden")
    signals = (
        read_table(spark, data_dir, "patients")
        .select(PATIENT_ID, burden)
        .join(
            latest_per_key(readings, [PATIENT_ID], ["read_at", "reading_id"]),
            PATIENT_ID,
        )
        .join(
            latest_per_key(scores, [PATIENT_ID], ["scored_at", "score_id"]), PATIENT_ID
        )
    )
    return signals.select(
        PATIENT_ID,
        "p_tabular",
        "p_imaging",
        "burden",
        composite_index().alias("composite"),
    )
