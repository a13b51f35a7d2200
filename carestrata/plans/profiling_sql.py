"""DuckDB SQL equivalents of the profiling plans."""

from carestrata.plans.profiling import KEY_MEASURES, MEASURES
from carestrata.schema import FLAGS, PATIENT_TYPES, TARGET


def _unpivot_numeric_sql(columns) -> str:
    """Build SQL that unpivots ``columns`` to one row per patient and column, with non-finite values as null."""
    return " UNION ALL ".join(
        f"SELECT patient_id, {TARGET} AS label, '{name}' AS name, {position} AS place, "
        f"CASE WHEN isfinite({name}) THEN {name}::DOUBLE END AS x FROM patients"
        for position, name in enumerate(columns)
    )


_NUMERIC = [name for name, sql_type in PATIENT_TYPES.items() if sql_type != "string"]
_UNPIVOTED_STRINGS = " UNION ALL ".join(
    f"SELECT '{name}' AS name, {name} AS x FROM patients"
    for name in PATIENT_TYPES
    if name not in _NUMERIC
)
_TYPES = ", ".join(
    f"('{name}', '{sql_type}')" for name, sql_type in PATIENT_TYPES.items()
)

COLUMN_SUMMARY = f"""
WITH numbers AS (
    SELECT name, count(*) AS n_rows, count(x) AS n_present, avg(x) AS mean, stddev_samp(x) AS std,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    FROM ({_unpivot_numeric_sql(_NUMERIC)}) GROUP BY name),
texts AS (
    SELECT name, sum(n)::BIGINT AS n_rows, coalesce(sum(n) FILTER (x IS NOT NULL), 0)::BIGINT AS n_present,
           count(x) AS n_unique, first(x ORDER BY n DESC, x) FILTER (x IS NOT NULL) AS top_value,
           max(n) FILTER (x IS NOT NULL) AS top_count
    FROM (SELECT name, x, count(*) AS n FROM ({_UNPIVOTED_STRINGS}) GROUP BY ALL) GROUP BY name)
SELECT name AS column_name, data_type, summaries.* EXCLUDE (name)
FROM (FROM numbers UNION ALL BY NAME FROM texts) summaries JOIN (VALUES {_TYPES}) types(name, data_type) USING (name)
"""

MISSING_VALUES = f"""
WITH cells AS (
    SELECT name, x IS NULL AS missing FROM ({_unpivot_numeric_sql(_NUMERIC)}) UNION ALL SELECT name, x IS NULL FROM ({_UNPIVOTED_STRINGS})),
counts AS (SELECT name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing FROM cells GROUP BY name)
SELECT name AS column_name, (row_number() OVER (ORDER BY n_missing DESC, name))::INT AS position, n_missing,
       100 * n_missing / n_rows AS missing_pct, (sum(n_missing) OVER ())::BIGINT AS total_missing_cells
FROM counts WHERE n_missing > 0
"""

CLASS_BALANCE = f"""
WITH classes AS (SELECT {TARGET} AS label, count(*) AS n FROM patients GROUP BY ALL)
SELECT label, n, 100 * n / sum(n) OVER () AS pct, sum(n) OVER () / (count(*) OVER () * n) AS balanced_weight,
       coalesce((SELECT n FROM classes WHERE label = 0), 0) / (SELECT n FROM classes WHERE label = 1) AS imbalance_ratio
FROM classes
"""

CLASS_MEAN_DIFFERENCES = f"""
SELECT name AS feature, avg(x) FILTER (label = 0) AS mean_low, avg(x) FILTER (label = 1) AS mean_high,
       mean_high - mean_low AS delta, 100 * delta / nullif(mean_low, 0) AS delta_pct
FROM ({_unpivot_numeric_sql(MEASURES)}) GROUP BY name
"""

FLAG_PREVALENCE = f"""
SELECT label, name AS flag, count(x) AS n_known, 100 * avg(x) AS prevalence_pct FROM ({_unpivot_numeric_sql(FLAGS)}) GROUP BY ALL
"""

ACTIVITY_CROSSTAB = f"""
SELECT name AS physical_activity_level, place AS position,
       count(*) FILTER ({TARGET} = 0) AS n_low, count(*) FILTER ({TARGET} = 1) AS n_high,
       100 * n_low / nullif(n_low + n_high, 0) AS pct_low, 100 * n_high / nullif(n_low + n_high, 0) AS pct_high
FROM (VALUES ('sedentary', 0), ('low', 1), ('moderate', 2), ('high', 3)) levels(name, place)
LEFT JOIN patients ON patients.physical_activity_level = name
GROUP BY name, place
"""

CORRELATION_MATRIX = f"""
WITH cells AS ({_unpivot_numeric_sql((*MEASURES, TARGET))})
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n, nullif(corr(a.x, b.x), 'nan'::DOUBLE) AS r
FROM cells a JOIN cells b ON a.patient_id = b.patient_id AND a.place > b.place
GROUP BY ALL
"""

TARGET_CORRELATIONS = f"""
SELECT feature, (row_number() OVER (ORDER BY r NULLS LAST, feature))::INT AS position, r,
       CASE WHEN r > 0 THEN 'risk' WHEN r <= 0 THEN 'protective' END AS direction
FROM (SELECT name AS feature, nullif(corr(x, label), 'nan'::DOUBLE) AS r FROM ({_unpivot_numeric_sql(MEASURES)}) GROUP BY name)
"""

CLASS_HISTOGRAMS = f"""
WITH cells AS (FROM ({_unpivot_numeric_sql(KEY_MEASURES)}) WHERE x IS NOT NULL),
ranges AS (
    SELECT name, label, count(*) AS total, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS margin,
           min(x) - margin AS lo, max(x) + margin AS hi, (hi - lo) / 35 AS width
    FROM cells GROUP BY name, label),
counts AS (
    SELECT name, label, least(floor(((x - lo) / (hi - lo)) * 35), 34)::INT AS bin, count(*) AS found
    FROM cells JOIN ranges USING (name, label) GROUP BY ALL)
SELECT name AS feature, label, bin, lo + bin * width AS bin_low, bin_low + width AS bin_high,
       coalesce(found, 0) AS n, n / (total * width) AS density
FROM (SELECT *, unnest(range(35))::INT AS bin FROM ranges) LEFT JOIN counts USING (name, label, bin)
"""
