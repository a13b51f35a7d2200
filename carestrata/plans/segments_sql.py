"""DuckDB SQL equivalents of the jobs that use saved segments."""

from carestrata.plans.preparation_sql import CLEANED_PATIENTS
from carestrata.plans.scoring_sql import (
    NEAREST_SEGMENTS,
    LATEST_RELEASE,
    PATIENT_ENTRIES,
)

_MEMBERS = f"WITH entries AS ({PATIENT_ENTRIES}) {NEAREST_SEGMENTS}"

SEGMENT_ASSIGNMENTS = f"""
SELECT id AS patient_id, cluster_id, cluster_label, sqrt(squared_distance) AS distance FROM ({_MEMBERS})
"""

SEGMENT_PROFILES = f"""
SELECT cluster_id, count(*) AS n_patients, avg(age) AS avg_age, avg(bmi) AS avg_bmi, avg(hba1c) AS avg_hba1c,
       avg(fasting_glucose) AS avg_fasting_glucose, avg(systolic_bp) AS avg_systolic_bp,
       avg(medication_adherence_pct) AS avg_adherence, avg(genetic_risk_score) AS avg_genetic_risk,
       avg(high_risk_complication) AS risk_rate,
       CASE WHEN round(risk_rate, 3) > 0.5 AND round(avg_adherence, 3) < 70 THEN 'High-Risk Low-Adherence'
            WHEN round(risk_rate, 3) > 0.5 THEN 'High-Risk Well-Managed'
            WHEN round(risk_rate, 3) > 0.3 THEN 'Moderate-Risk Metabolic'
            WHEN round(avg_age, 3) < 45 THEN 'Young Low-Risk' ELSE 'Low-Risk Well-Managed' END AS cluster_label,
       CASE cluster_label WHEN 'High-Risk Low-Adherence' THEN 'Urgent' WHEN 'High-Risk Well-Managed' THEN 'Intensive'
            WHEN 'Moderate-Risk Metabolic' THEN 'Preventive' WHEN 'Young Low-Risk' THEN 'Education'
            ELSE 'Maintenance' END AS care_priority
FROM ({CLEANED_PATIENTS}) JOIN (SELECT id, cluster_id FROM ({_MEMBERS})) ON patient_id = id
GROUP BY cluster_id
"""

SEGMENT_HEATMAP = f"""
WITH profiles AS (
    SELECT *, CASE WHEN risk_rate > 0.5 THEN 'high' WHEN risk_rate > 0.3 THEN 'moderate' ELSE 'low' END AS risk_band
    FROM ({SEGMENT_PROFILES}))
SELECT cluster_id, measure, raw_value,
       (raw_value - min(raw_value) OVER across) / (max(raw_value) OVER across - min(raw_value) OVER across + 1e-9)
           AS scaled_value,
       risk_band
FROM profiles UNPIVOT INCLUDE NULLS (raw_value FOR measure IN (
    avg_age, avg_bmi, avg_hba1c, avg_fasting_glucose, avg_systolic_bp, avg_adherence, avg_genetic_risk, risk_rate))
WINDOW across AS (PARTITION BY measure)
"""

SEGMENT_INERTIA = f"""
SELECT *, sum(inertia) OVER () AS total_inertia
FROM (SELECT cluster_id, count(id) AS n_patients, coalesce(sum(squared_distance), 0) AS inertia
      FROM (SELECT unnest(segments).cluster_id AS cluster_id FROM ({LATEST_RELEASE}))
      LEFT JOIN ({_MEMBERS}) USING (cluster_id) GROUP BY cluster_id)
"""

SQUARED_SILHOUETTES = f"""
WITH entries AS MATERIALIZED ({PATIENT_ENTRIES}),
members AS MATERIALIZED ({NEAREST_SEGMENTS}),
moments AS (
    SELECT cluster_id AS other, i, count(*) AS size, avg(x) AS mean, avg(x * x) AS mean_square
    FROM entries JOIN members USING (id) GROUP BY ALL),
reaches AS (
    SELECT id, other, size, sum(x * x - 2 * x * mean + mean_square) AS reach
    FROM entries JOIN moments USING (i) GROUP BY ALL),
sides AS (
    SELECT id, cluster_id, min(reach * size / nullif(size - 1, 0)) FILTER (other = cluster_id) AS a,
           min(reach) FILTER (other != cluster_id) AS b,
           first(other ORDER BY reach, other) FILTER (other != cluster_id) AS neighbor_cluster_id
    FROM members JOIN reaches USING (id) GROUP BY ALL)
SELECT id AS patient_id, cluster_id, neighbor_cluster_id,
       CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS silhouette
FROM sides
"""
