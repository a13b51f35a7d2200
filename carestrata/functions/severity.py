"""Retinopathy severity grades and the referral rule."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestrata.functions.literals import array, text

# The four severities, indexed by class id: display names for clinicians, and keys used in column names.
SEVERITY_NAMES = ("No DR (Healthy)", "Mild DR", "Moderate DR", "Severe DR")
SEVERITY_KEYS = ("no_dr", "mild", "moderate", "severe")
NUM_SEVERITIES = len(SEVERITY_NAMES)

# Moderate and severe cases are referred to a specialist. Each result includes one of these two recommendations.
MIN_REFERRAL_SEVERITY = 2
REFERRAL_ADVICE = (
    "URGENT: Refer patient to an ophthalmologist for detailed retinal examination."
)
ROUTINE_ADVICE = "Routine annual diabetic eye screening recommended."


def severity_name(class_id: Column) -> Column:
    """Return the display name for a class id."""
    return F.get(F.expr(array(map(text, SEVERITY_NAMES))), class_id)


def referral_probability(probabilities: str) -> Column:
    """Sum the probabilities of the severities that require a referral."""
    return F.expr(
        " + ".join(
            f"{probabilities}[{i}]"
            for i in range(MIN_REFERRAL_SEVERITY, NUM_SEVERITIES)
        )
    )


def grading_columns(class_id: Column, probabilities: str) -> list[Column]:
    """Return the five screening result columns. All are null where ``class_id`` is null."""
    scores = ", ".join(
        f"{text(name)}, round(get({probabilities}, {i}), 4)"
        for i, name in enumerate(SEVERITY_NAMES)
    )
    needs_referral = class_id >= MIN_REFERRAL_SEVERITY
    return [
        class_id.alias("predicted_class_id"),
        severity_name(class_id).alias("predicted_class_name"),
        F.when(class_id.isNotNull(), F.expr(f"map({scores})")).alias(
            "confidence_scores"
        ),
        needs_referral.alias("refer_to_specialist"),
        F.when(needs_referral, REFERRAL_ADVICE)
        .when(~needs_referral, ROUTINE_ADVICE)
        .alias("recommendation"),
    ]
