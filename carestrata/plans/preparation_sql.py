"""DuckDB SQL equivalents of the cleaning and feature preparation plans."""

from carestrata.schema import (
    CATEGORIES,
    FLAGS,
    LABS,
    LIFESTYLE,
    ONE_HOT,
    SCALED,
    WINSORIZED,
)

# Use isfinite because DuckDB constant-folds isnan to false when Parquet statistics show a finite range.
PATIENTS_WITHOUT_NAN = (
    "SELECT * REPLACE ("
    + ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        for name in (*LABS, *LIFESTYLE)
    )
    + ") FROM patients"
)

DERIVED_COLUMNS = """
    CASE WHEN bmi < 0 THEN NULL WHEN bmi < 18.5 THEN 'underweight' WHEN bmi < 25 THEN 'normal'
         WHEN bmi < 30 THEN 'overweight' WHEN bmi >= 30 THEN 'obese' END AS bmi_category,
    coalesce(hypertension_flag, 0) + coalesce(diabetes_flag, 0) + coalesce(ckd_flag, 0) AS comorbidity_count,
    medication_adherence_pct * (1 - genetic_risk_score) AS risk_adjusted_adherence,
    (list_sum([(bmi >= 30)::INT, (fasting_glucose >= 100)::INT, (systolic_bp >= 130)::INT,
               (cholesterol_ldl >= 130)::INT, (cholesterol_hdl < 40)::INT, 0]) >= 3)::INT AS metabolic_syndrome_proxy
"""

_IMPUTATION_METHODS = {
    **dict.fromkeys(LABS, "median"),
    **dict.fromkeys(LIFESTYLE, "mean"),
    **dict.fromkeys(CATEGORIES, "mode"),
}


def _fill_value_sql(name: str) -> str:
    if _IMPUTATION_METHODS[name] == "mode":
        return f"(SELECT {name} FROM raw WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
    return f"(SELECT {_IMPUTATION_METHODS[name]}({name}) FROM raw)"


def _winsorize_sql(name: str) -> str:
    lower, upper = (
        f"(SELECT {bound}_fence FROM fences WHERE column_name = '{name}')"
        for bound in ("lower", "upper")
    )
    return f"CASE WHEN {name} < {lower} THEN {lower} WHEN {name} > {upper} THEN {upper} ELSE {name} END AS {name}"


FILLED_PATIENTS = f"""
WITH raw AS ({PATIENTS_WITHOUT_NAN})
SELECT * REPLACE (
    {", ".join(f"coalesce({name}, {_fill_value_sql(name)}) AS {name}" for name in _IMPUTATION_METHODS)},
    {", ".join(f"coalesce({name}, 0) AS {name}" for name in FLAGS)})
FROM raw
"""

OUTLIER_FENCES = f"""
WITH filled AS ({FILLED_PATIENTS}),
cells AS ({" UNION ALL ".join(f"SELECT '{name}' AS column_name, {name} AS x FROM filled" for name in WINSORIZED)}),
quartiles AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM cells GROUP BY column_name)
SELECT quartiles.*, count(*) FILTER (lower_fence - x > 1e-9) AS n_below,
       count(*) FILTER (x - upper_fence > 1e-9) AS n_above
FROM quartiles JOIN cells USING (column_name) GROUP BY ALL
"""

CLEANED_PATIENTS = f"""
WITH fences AS ({OUTLIER_FENCES})
SELECT *, {DERIVED_COLUMNS} FROM (SELECT * REPLACE ({", ".join(map(_winsorize_sql, WINSORIZED))}) FROM ({FILLED_PATIENTS}))
"""

IMPUTATION_SUMMARY = f"WITH raw AS ({PATIENTS_WITHOUT_NAN}) " + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, '{method}' AS method, "
    f"{'NULL' if method == 'mode' else _fill_value_sql(name)}::DOUBLE AS fill_number, "
    f"{_fill_value_sql(name) if method == 'mode' else 'NULL'}::VARCHAR AS fill_text, "
    f"count(*) - count({name}) AS n_filled FROM raw"
    for name, method in _IMPUTATION_METHODS.items()
)

CLINICAL_FEATURES = (
    f"SELECT patient_id, {DERIVED_COLUMNS} FROM ({PATIENTS_WITHOUT_NAN})"
)

BMI_CATEGORY_PROFILE = f"""
SELECT category AS bmi_category,
       list_position(['underweight', 'normal', 'overweight', 'obese', 'unknown'], category) - 1 AS position,
       count(*) AS n_patients, avg(hba1c) AS avg_hba1c, avg(medication_adherence_pct) AS avg_adherence,
       avg(comorbidity_count) AS avg_comorbidity_count, avg(metabolic_syndrome_proxy) AS metabolic_rate,
       avg(high_risk_complication) AS risk_rate
FROM (SELECT *, coalesce(bmi_category, 'unknown') AS category FROM ({CLEANED_PATIENTS})) GROUP BY category
"""

_SCALED_ENTRIES = " UNION ALL ".join(
    f"SELECT {position} AS place, '{name}' AS feature, '{name}' AS source_column, 'scaled' AS kind, "
    f"coalesce(avg({name}), 0) AS center, "
    f"CASE WHEN min({name}) < max({name}) THEN stddev_pop({name}) ELSE 1 END AS spread FROM cleaned"
    for position, name in enumerate(SCALED)
)
_LEVEL_ENTRIES = " UNION ALL ".join(
    f"SELECT DISTINCT {position}, '{name}_' || {name}, '{name}', 'one_hot', NULL, NULL "
    f"FROM cleaned WHERE {name} IS NOT NULL"
    for position, name in enumerate(ONE_HOT, start=len(SCALED))
)

FEATURE_CATALOG = f"""
WITH cleaned AS MATERIALIZED ({CLEANED_PATIENTS})
SELECT (row_number() OVER (ORDER BY place, feature) - 1)::INT AS position, feature, source_column, kind, center, spread
FROM ({_SCALED_ENTRIES} UNION ALL {_LEVEL_ENTRIES}
      UNION ALL SELECT 99, 'physical_activity_level', 'physical_activity_level', 'ordinal', NULL, NULL)
"""

EXPORT_IDS = """
SELECT patient_id, row_number() OVER (ORDER BY patient_id) AS position, printf('P%05d', position) AS export_id
FROM patients
"""
