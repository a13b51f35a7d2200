"""DuckDB SQL equivalents of the scoring jobs."""

from carestrata.plans.preparation_sql import (
    DERIVED_COLUMNS,
    FILLED_PATIENTS,
    PATIENTS_WITHOUT_NAN,
)
from carestrata.schema import ONE_HOT, SCALED

LATEST_RELEASE = "SELECT * FROM model_releases ORDER BY release_id DESC LIMIT 1"


def encoded_entries(
    records_sql: str, id_col: str, releases_sql: str = LATEST_RELEASE
) -> str:
    """Build a query returning the scaled value ``x`` per release, record ``id`` and 1-based feature index ``i``."""
    one_hot_cases = " ".join(
        f"WHEN starts_with(name, '{column}_') THEN coalesce(name = '{column}_' || {column}, false)::DOUBLE"
        for column in ONE_HOT
    )
    numeric_cases = " ".join(
        f"WHEN name = '{column}' THEN {column}" for column in SCALED
    )
    return f"""
    SELECT release_id, {id_col} AS id, i, name, intercept, coefficient, coalesce(importance, abs(coefficient)) AS weight,
           (coalesce(CASE {numeric_cases} {one_hot_cases}
                     ELSE list_position(['sedentary', 'low', 'moderate', 'high'], physical_activity_level) - 1 END,
                     fill) - center) / spread AS x
    FROM (SELECT *, {DERIVED_COLUMNS} FROM ({records_sql})),
         (SELECT release_id, intercept, generate_subscripts(feature_names, 1) AS i, unnest(feature_names) AS name,
                 unnest(fills) AS fill, unnest(centers) AS center, unnest(spreads) AS spread,
                 unnest(coefficients) AS coefficient, unnest(importances) AS importance
          FROM ({releases_sql}))
    """


PATIENT_ENTRIES = encoded_entries(PATIENTS_WITHOUT_NAN, "patient_id")

# The next three queries expect a table named entries containing the output of encoded_entries.
LINEAR_SCORES = """
SELECT release_id, id, 1 / (1 + exp(-(intercept + sum(coefficient * x ORDER BY i)))) AS probability
FROM entries GROUP BY release_id, id, intercept
"""

TREE_SCORES = """
WITH RECURSIVE nodes AS (SELECT release_id, unnest(trees, recursive := true) FROM model_releases),
walk AS (
    SELECT release_id, id, tree, node FROM entries JOIN nodes USING (release_id) WHERE i = 1 AND node = 0
    UNION ALL
    SELECT release_id, id, tree, 2 * node + CASE WHEN x <= threshold THEN 1 ELSE 2 END
    FROM walk JOIN nodes USING (release_id, tree, node) JOIN entries USING (release_id, id) WHERE i = feature + 1)
SELECT release_id, id, 1 / (1 + exp(-sum(leaf ORDER BY tree))) AS probability
FROM walk JOIN nodes USING (release_id, tree, node) WHERE leaf IS NOT NULL GROUP BY release_id, id
"""

NEAREST_SEGMENTS = f"""
SELECT id, cluster_id, coalesce(label, 'Cluster ' || cluster_id) AS cluster_label,
       sum(pow(x - centroid[i], 2) ORDER BY i) AS squared_distance
FROM entries JOIN (SELECT release_id, unnest(segments, max_depth := 2) FROM ({LATEST_RELEASE})) USING (release_id)
GROUP BY id, cluster_id, label
QUALIFY row_number() OVER (PARTITION BY id ORDER BY squared_distance, cluster_id) = 1
"""

ENCODED_PATIENTS = f"SELECT id AS patient_id, list(x ORDER BY i) AS vector FROM ({PATIENT_ENTRIES}) GROUP BY id"

COHORT_RISK = f"""
WITH entries AS MATERIALIZED ({PATIENT_ENTRIES})
SELECT id AS patient_id, linear.probability AS linear_prob,
       CASE WHEN linear_prob >= 0.45 THEN 'HIGH' ELSE 'LOW' END AS linear_tier, trees.probability AS tree_prob,
       CASE WHEN tree_prob >= 0.45 THEN 'HIGH' WHEN tree_prob < 0.45 THEN 'LOW' END AS tree_tier
FROM ({LINEAR_SCORES}) linear LEFT JOIN ({TREE_SCORES}) trees USING (id)
"""

TOP_RISK_DRIVERS = f"""
SELECT id AS patient_id, (row_number() OVER (PARTITION BY id ORDER BY abs(x) * weight DESC, i DESC))::INT AS position,
       name AS feature, round(x, 2) + 0.0 AS scaled_value, round(abs(x) * weight, 3) AS impact,
       CASE WHEN scaled_value < 0 THEN '-' ELSE '+' END || printf('%.2f', abs(scaled_value)) AS value_text
FROM ({PATIENT_ENTRIES}) QUALIFY position <= 3
"""

_CONTRIBUTIONS = f"""
SELECT *, avg(x) OVER (PARTITION BY i) AS mean, coefficient * (x - mean) AS contribution FROM ({PATIENT_ENTRIES})
"""

LINEAR_ATTRIBUTIONS = f"""
SELECT id AS patient_id, intercept + sum(coefficient * mean) AS base_value,
       list(contribution ORDER BY i) AS attributions,
       intercept + sum(coefficient * x) AS log_odds
FROM ({_CONTRIBUTIONS}) GROUP BY id, intercept
"""

TOP_ATTRIBUTIONS = f"""
SELECT (row_number() OVER (ORDER BY avg(abs(contribution)) DESC, i))::INT AS position, name AS feature,
       avg(abs(contribution)) AS mean_abs_attribution, min(contribution) AS min_attribution,
       max(contribution) AS max_attribution
FROM ({_CONTRIBUTIONS}) GROUP BY i, name QUALIFY position <= 15
"""

OUTREACH_LISTS = f"""
WITH entries AS MATERIALIZED ({PATIENT_ENTRIES})
SELECT cluster_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY probability DESC, id))::INT AS position,
       cluster_label, id AS patient_id, probability AS risk_prob
FROM ({LINEAR_SCORES}) JOIN ({NEAREST_SEGMENTS}) USING (id) WHERE probability >= 0.45 QUALIFY position <= 100
"""

# Entry form validation rules, in field order.
_VALIDATION_RULES = {
    "age": "BETWEEN 18 AND 85",
    "sex": "IN ('M', 'F')",
    "bmi": "BETWEEN 16 AND 45",
    "smoking_status": "IN ('never', 'former', 'current')",
    "alcohol_use": "IN ('none', 'moderate', 'heavy')",
    "years_since_diagnosis": "BETWEEN 0 AND 30",
    "hypertension_flag": "IN (0, 1)",
    "diabetes_flag": "IN (0, 1)",
    "ckd_flag": "IN (0, 1)",
    "family_history_flag": "IN (0, 1)",
    "hba1c": "BETWEEN 4 AND 14",
    "fasting_glucose": "BETWEEN 70 AND 400",
    "systolic_bp": "BETWEEN 90 AND 200",
    "diastolic_bp": "BETWEEN 60 AND 130",
    "cholesterol_ldl": "BETWEEN 50 AND 250",
    "cholesterol_hdl": "BETWEEN 20 AND 100",
    "creatinine": "BETWEEN 0.4 AND 10",
    "physical_activity_level": "IN ('sedentary', 'low', 'moderate', 'high')",
    "diet_score": "BETWEEN 0 AND 10",
    "medication_adherence_pct": "BETWEEN 0 AND 100",
    "genetic_risk_score": "BETWEEN 0 AND 1",
}
_VIOLATION_CHECKS = ", ".join(
    f"CASE WHEN {name} {rule} AND {name}::VARCHAR NOT LIKE '%nan' THEN NULL ELSE '{name}' END"
    for name, rule in _VALIDATION_RULES.items()
)

CHECKED_ASSESSMENTS = f"""
SELECT *, [name FOR name IN [{_VIOLATION_CHECKS}] IF name IS NOT NULL] AS violations FROM (SELECT DISTINCT * FROM assessments)
"""

ASSESSMENT_VALIDITY = f"SELECT assessment_id, len(violations) = 0 AS valid, violations FROM ({CHECKED_ASSESSMENTS})"

CARE_PLANS = f"""
WITH accepted AS MATERIALIZED (FROM ({CHECKED_ASSESSMENTS}) WHERE len(violations) = 0),
entries AS MATERIALIZED ({encoded_entries("FROM accepted", "assessment_id")}),
strongest AS (
    SELECT id, list(name ORDER BY abs(x * coefficient) DESC, i DESC)[1:3] AS top_drivers FROM entries GROUP BY id),
scored AS (
    SELECT *, [CASE WHEN cluster_label LIKE '%Low-Adherence%' OR medication_adherence_pct < 70
                    THEN 'adherence_coaching' END,
               CASE WHEN cluster_label LIKE '%Metabolic%' OR hba1c >= 8 OR systolic_bp >= 140
                    THEN 'metabolic_review' END,
               CASE WHEN ckd_flag = 1 OR creatinine >= 1.5 THEN 'renal_safeguard' END,
               CASE WHEN probability < 0.45 THEN 'maintenance_plan' END] AS due
    FROM ({LINEAR_SCORES}) JOIN ({NEAREST_SEGMENTS}) USING (id)
    JOIN strongest USING (id) JOIN accepted ON assessment_id = id)
SELECT assessment_id, patient_id, probability AS risk_prob,
       CASE WHEN probability >= 0.45 THEN 'HIGH' ELSE 'LOW' END AS risk_tier, cluster_id, cluster_label, top_drivers,
       [name FOR name IN due IF name IS NOT NULL] AS actions
FROM scored
"""

CARE_ACTION_WORKLOAD = f"""
SELECT cluster_id, risk_tier, action, cluster_label, count(*) AS n_assessments,
       count(DISTINCT patient_id) AS n_patients, avg(risk_prob) AS mean_risk_prob
FROM (SELECT *, unnest(CASE WHEN len(actions) = 0 THEN ['no_action'] ELSE actions END) AS action FROM ({CARE_PLANS}))
GROUP BY ALL
"""

FORMULA_RISK_FLAGS = f"""
WITH scores AS (
    SELECT patient_id,
           round(-5 + 0.6 * (hba1c - 6.5) + 0.02 * (fasting_glucose - 100) + 0.03 * (systolic_bp - 120)
                 + 0.08 * (bmi - 25) + 1.2 * creatinine + 2 * genetic_risk_score + 0.5 * hypertension_flag
                 + 0.8 * diabetes_flag + 0.6 * ckd_flag + 0.3 * family_history_flag
                 - 0.02 * medication_adherence_pct - 0.2 * diet_score
                 + 0.4 * CASE physical_activity_level WHEN 'sedentary' THEN 0.9 WHEN 'low' THEN 0.4
                                                      WHEN 'moderate' THEN -0.2 WHEN 'high' THEN -0.7 END, 6) AS score
    FROM ({FILLED_PATIENTS}))
SELECT patient_id, score, 1 / (1 + exp(-score)) AS probability,
       (score >= (SELECT quantile_cont(score, 0.7) FROM scores))::INT AS flagged
FROM scores
"""

VALID_LOGITS = "len(logits) = 4 AND " + " AND ".join(
    f"isfinite(logits[{i}])" for i in range(1, 5)
)

COMPOSITE_RISK_INDEX = f"""
WITH tabular AS (
    SELECT patient_id, probability AS p_tabular FROM risk_scores
    WHERE probability BETWEEN 0 AND 1 AND isfinite(probability)
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY scored_at DESC, score_id DESC) = 1),
imaging AS (
    SELECT patient_id, [exp(logit - list_max(logits)) FOR logit IN logits] AS odds
    FROM severity_logits WHERE {VALID_LOGITS}
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY read_at DESC, reading_id DESC) = 1)
SELECT patient_id, p_tabular, (odds[3] + odds[4]) / list_sum(odds) AS p_imaging,
       (coalesce(hypertension_flag, 0) + coalesce(diabetes_flag, 0) + coalesce(ckd_flag, 0))
           * genetic_risk_score AS burden,
       0.55 * p_tabular + 0.35 * p_imaging + 0.10 * burden AS composite
FROM patients JOIN tabular USING (patient_id) JOIN imaging USING (patient_id)
"""
