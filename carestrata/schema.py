"""Column groups, entry form validation rules and table schemas for the chronic-care cohort."""

from typing import NamedTuple

SEED = 42

PATIENT_ID = "patient_id"
TARGET = "high_risk_complication"
ACTIVITY = "physical_activity_level"

# Physical activity levels in ascending order; each level's index is its ordinal encoding.
ACTIVITY_LEVELS = ("sedentary", "low", "moderate", "high")


class FormField(NamedTuple):
    """An entry form field, with its SQL type and either inclusive bounds or allowed values."""

    sql_type: str
    bounds: tuple[float, float] | None = None
    levels: tuple[str, ...] | None = None


# The 21 input fields and their validation rules, in column order.
FORM_FIELDS = {
    "age": FormField("int", (18, 85)),
    "sex": FormField("string", levels=("M", "F")),
    "bmi": FormField("double", (16, 45)),
    "smoking_status": FormField("string", levels=("never", "former", "current")),
    "alcohol_use": FormField("string", levels=("none", "moderate", "heavy")),
    "years_since_diagnosis": FormField("double", (0, 30)),
    "hypertension_flag": FormField("int", (0, 1)),
    "diabetes_flag": FormField("int", (0, 1)),
    "ckd_flag": FormField("int", (0, 1)),
    "family_history_flag": FormField("int", (0, 1)),
    "hba1c": FormField("double", (4, 14)),
    "fasting_glucose": FormField("double", (70, 400)),
    "systolic_bp": FormField("double", (90, 200)),
    "diastolic_bp": FormField("double", (60, 130)),
    "cholesterol_ldl": FormField("double", (50, 250)),
    "cholesterol_hdl": FormField("double", (20, 100)),
    "creatinine": FormField("double", (0.4, 10)),
    ACTIVITY: FormField("string", levels=ACTIVITY_LEVELS),
    "diet_score": FormField("double", (0, 10)),
    "medication_adherence_pct": FormField("double", (0, 100)),
    "genetic_risk_score": FormField("double", (0, 1)),
}

INPUT_TYPES = {name: field.sql_type for name, field in FORM_FIELDS.items()}
PATIENT_TYPES = {PATIENT_ID: "string", **INPUT_TYPES, TARGET: "int"}

# Columns required in every stored patient record.
REQUIRED = (
    PATIENT_ID,
    "age",
    "bmi",
    "years_since_diagnosis",
    "systolic_bp",
    "diastolic_bp",
    "cholesterol_ldl",
    "cholesterol_hdl",
    "genetic_risk_score",
    TARGET,
)

# Column groups that determine how each column is imputed, winsorized and encoded.
LABS = ("hba1c", "fasting_glucose", "creatinine")
LIFESTYLE = ("diet_score", "medication_adherence_pct")
CATEGORIES = ("sex", "smoking_status", "alcohol_use", ACTIVITY)
COMORBIDITIES = ("hypertension_flag", "diabetes_flag", "ckd_flag")
FLAGS = (*COMORBIDITIES, "family_history_flag")
WINSORIZED = (*LABS, "systolic_bp", "diastolic_bp", "bmi")
ONE_HOT = ("sex", "smoking_status", "alcohol_use", "bmi_category")

# Standardized features, in the order they appear at the start of the feature vector.
SCALED = (
    *LABS,
    *LIFESTYLE,
    "age",
    "bmi",
    "years_since_diagnosis",
    "systolic_bp",
    "diastolic_bp",
    "cholesterol_ldl",
    "cholesterol_hdl",
    "genetic_risk_score",
    "comorbidity_count",
    "risk_adjusted_adherence",
    "metabolic_syndrome_proxy",
    *FLAGS,
)


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())


TABLE_SCHEMAS = {
    "patients": to_ddl(PATIENT_TYPES),
    "patient_lines": "line_id bigint, file_name string, exported_at timestamp, line string",
    "assessments": f"assessment_id bigint, patient_id string, submitted_at timestamp, {to_ddl(INPUT_TYPES)}",
    "risk_scores": (
        "score_id bigint, model string, patient_id string, scored_at timestamp, "
        "label int, prediction int, probability double"
    ),
    "fundus_files": "path string, modified_at timestamp, content binary",
    "fundus_uploads": (
        "upload_id bigint, patient_id string, uploaded_at timestamp, "
        "file_name string, content_type string, content binary"
    ),
    "fundus_features": "image_id bigint, split string, severity int, embedding array<float>",
    "severity_logits": (
        "reading_id bigint, model string, patient_id string, read_at timestamp, grade int, logits array<double>"
    ),
    "training_batches": (
        "batch_id bigint, run_id bigint, model string, epoch int, phase string, "
        "split string, batch_size int, mean_loss double, n_correct int"
    ),
    "run_files": "file_id bigint, run_id bigint, file_name string, content string",
    "model_releases": (
        "release_id bigint, feature_names array<string>, "
        "fills array<double>, centers array<double>, spreads array<double>, "
        "intercept double, coefficients array<double>, "
        "segments array<struct<cluster_id: int, label: string, centroid: array<double>>>, "
        "trees array<struct<tree: int, node: int, feature: int, threshold: double, leaf: double, cover: int>>, "
        "importances array<double>"
    ),
}
