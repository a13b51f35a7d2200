"""Row-level clinical features and validation checks."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestrata.functions.literals import array, number, text
from carestrata.functions.numeric import is_present, present_sql
from carestrata.schema import (
    ACTIVITY,
    ACTIVITY_LEVELS,
    COMORBIDITIES,
    FORM_FIELDS,
    FormField,
)

# BMI categories with their inclusive lower bounds.
BMI_CATEGORIES = {"underweight": 0.0, "normal": 18.5, "overweight": 25.0, "obese": 30.0}

# Metabolic syndrome criteria, and how many must be met to set the flag.
METABOLIC_CRITERIA = {
    "bmi": ">= 30",
    "fasting_glucose": ">= 100",
    "systolic_bp": ">= 130",
    "cholesterol_ldl": ">= 130",
    "cholesterol_hdl": "< 40",
}
MIN_METABOLIC_CRITERIA = 3

# The fixed clinical risk formula in log-odds: (weight, baseline) per column, followed by the physical
# activity weight and its per-level penalties, ordered from sedentary to high.
FORMULA_INTERCEPT = -5.0
FORMULA_TERMS = {
    "hba1c": (0.6, 6.5),
    "fasting_glucose": (0.02, 100),
    "systolic_bp": (0.03, 120),
    "bmi": (0.08, 25),
    "creatinine": (1.2, 0),
    "genetic_risk_score": (2.0, 0),
    "hypertension_flag": (0.5, 0),
    "diabetes_flag": (0.8, 0),
    "ckd_flag": (0.6, 0),
    "family_history_flag": (0.3, 0),
    "medication_adherence_pct": (-0.02, 0),
    "diet_score": (-0.2, 0),
}
FORMULA_ACTIVITY_WEIGHT = 0.4
FORMULA_ACTIVITY_PENALTIES = (0.9, 0.4, -0.2, -0.7)


def bmi_category() -> Column:
    """Return the BMI category, or null for a missing or negative BMI."""
    branches = " ".join(
        f"WHEN {present_sql('bmi')} >= {number(lower_bound)} THEN {text(name)}"
        for name, lower_bound in reversed(BMI_CATEGORIES.items())
    )
    return F.expr(f"CASE {branches} END")


def comorbidity_count() -> Column:
    """Count the recorded comorbidities: hypertension, diabetes and kidney disease."""
    return F.expr(" + ".join(f"coalesce({flag}, 0)" for flag in COMORBIDITIES))


def metabolic_syndrome_proxy() -> Column:
    """Return 1 where at least ``MIN_METABOLIC_CRITERIA`` criteria are met, else 0. Missing values count as unmet."""
    count_sql = " + ".join(
        f"IF({present_sql(name)} {check}, 1, 0)"
        for name, check in METABOLIC_CRITERIA.items()
    )
    return F.expr(f"IF({count_sql} >= {MIN_METABOLIC_CRITERIA}, 1, 0)")


def derived_features() -> dict[str, Column]:
    """Return the four derived columns keyed by name, for use with ``withColumns``."""
    return {
        "bmi_category": bmi_category(),
        "comorbidity_count": comorbidity_count(),
        "risk_adjusted_adherence": is_present("medication_adherence_pct")
        * (1.0 - is_present("genetic_risk_score")),
        "metabolic_syndrome_proxy": metabolic_syndrome_proxy(),
    }


def activity_value_sql(values: Sequence[float] = range(len(ACTIVITY_LEVELS))) -> str:
    """Build SQL that maps activity levels to ``values`` (ordinal codes by default) and unknown levels to null."""
    branches = " ".join(
        f"WHEN {text(level)} THEN {number(value)}"
        for level, value in zip(ACTIVITY_LEVELS, values)
    )
    return f"CASE {ACTIVITY} {branches} END"


def one_hot_sql(column: str, level: str) -> str:
    """Build SQL for a one-hot indicator: 1 where the column equals ``level`` exactly, else 0."""
    return f"IF({column} = {text(level)}, 1D, 0D)"


def formula_log_odds() -> Column:
    """Compute the log-odds of a complication using the fixed clinical formula."""
    terms = [
        number(FORMULA_INTERCEPT),
        *(
            f"{number(weight)} * ({name} - {number(baseline)})"
            for name, (weight, baseline) in FORMULA_TERMS.items()
        ),
        f"{number(FORMULA_ACTIVITY_WEIGHT)} * {activity_value_sql(FORMULA_ACTIVITY_PENALTIES)}",
    ]
    return F.expr(" + ".join(terms))


def _field_validation_sql(name: str, field: FormField) -> str:
    if field.levels:
        return f"{name} IN ({', '.join(map(text, field.levels))})"
    lower_bound, upper_bound = field.bounds
    return f"{name} >= {number(lower_bound)} AND {name} <= {number(upper_bound)}"


def is_valid_form() -> Column:
    """Return a filter for records that pass form validation. It is simple enough for predicate pushdown."""
    return F.expr(
        " AND ".join(
            _field_validation_sql(name, field) for name, field in FORM_FIELDS.items()
        )
    )


def form_violations() -> Column:
    """Return the names of the fields that fail validation, in form order. Null, NaN and infinity are invalid."""
    checks = (
        f"IF({_field_validation_sql(name, field)}, NULL, {text(name)})"
        for name, field in FORM_FIELDS.items()
    )
    return F.expr(f"array_except({array(checks)}, array({text(None)}))")
