"""The programme's decision rules: risk tiers, segment labels, care actions and the composite index."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestrata.functions.literals import array, text

# The outreach threshold is below 0.5 because missing a high-risk patient costs more than a false positive.
HIGH_RISK_THRESHOLD = 0.45

# (segment label, care priority, SQL condition on the segment profile). The first matching rule applies.
SEGMENT_RULES = (
    (
        "High-Risk Low-Adherence",
        "Urgent",
        "round(risk_rate, 3) > 0.5D AND round(avg_adherence, 3) < 70",
    ),
    ("High-Risk Well-Managed", "Intensive", "round(risk_rate, 3) > 0.5D"),
    ("Moderate-Risk Metabolic", "Preventive", "round(risk_rate, 3) > 0.3D"),
    ("Young Low-Risk", "Education", "round(avg_age, 3) < 45"),
    ("Low-Risk Well-Managed", "Maintenance", "true"),
)

# Care-plan actions in output order, each mapped to the SQL condition that triggers it.
CARE_ACTIONS = {
    "adherence_coaching": "contains(cluster_label, 'Low-Adherence') OR medication_adherence_pct < 70",
    "metabolic_review": "contains(cluster_label, 'Metabolic') OR hba1c >= 8 OR systolic_bp >= 140",
    "renal_safeguard": "ckd_flag = 1 OR creatinine >= 1.5D",
    "maintenance_plan": "risk_tier = 'LOW'",
}

# Weights of the three signals in the composite risk index.
COMPOSITE_WEIGHTS = {"p_tabular": 0.55, "p_imaging": 0.35, "burden": 0.10}


def risk_tier(probability: Column, threshold: float = HIGH_RISK_THRESHOLD) -> Column:
    """Return HIGH at or above the threshold, LOW below it, and null for a null probability."""
    return F.when(probability >= threshold, "HIGH").when(probability < threshold, "LOW")


def risk_band(risk_rate: Column) -> Column:
    """Bucket a segment's risk rate into the colour band used in charts."""
    return (
        F.when(risk_rate > 0.5, "high")
        .when(risk_rate > 0.3, "moderate")
        .otherwise("low")
    )


def classify_segment() -> Column:
    """Return ``struct<cluster_label, care_priority>`` for a row of segment means."""
    branches = " ".join(
        f"WHEN {condition} THEN named_struct('cluster_label', {text(label)}, 'care_priority', {text(priority)})"
        for label, priority, condition in SEGMENT_RULES
    )
    return F.expr(f"CASE {branches} END")


def recommend_care_actions() -> Column:
    """Return the care actions triggered by a record's submitted values, ``cluster_label`` and ``risk_tier``."""
    action_exprs = (
        f"IF({condition}, {text(action)}, NULL)"
        for action, condition in CARE_ACTIONS.items()
    )
    return F.expr(f"array_except({array(action_exprs)}, array({text(None)}))")


def composite_index() -> Column:
    """Return the weighted sum of tabular risk, imaging risk and comorbidity burden."""
    return sum(weight * F.col(signal) for signal, weight in COMPOSITE_WEIGHTS.items())
