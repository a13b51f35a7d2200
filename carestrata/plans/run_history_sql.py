"""DuckDB SQL equivalents of the run history plans. The JSON queries assume valid JSON matches the expected schema."""

from carestrata.plans.evaluation_sql import CONFUSION_RATES
from carestrata.plans.scoring_sql import LATEST_RELEASE


def _json_members(file_name: str, value_type: str) -> str:
    return f"""
    SELECT file_id, run_id, unnest(map_keys(members)) AS model, unnest(map_values(members)) AS value
    FROM (SELECT *, CASE WHEN json_valid(content) THEN content::JSON::MAP(VARCHAR, {value_type}) END AS members
          FROM run_files WHERE file_name = '{file_name}')
    """


def _lines(file_name: str) -> str:
    return f"""
    SELECT file_id, run_id, generate_subscripts(parts, 1) AS line_no, rtrim(unnest(parts), chr(13)) AS line
    FROM (SELECT *, string_split(content, chr(10)) AS parts FROM run_files WHERE file_name = '{file_name}')
    """


LEARNING_CURVES = f"""
SELECT *, val_acc IS NOT NULL
          AND row_number() OVER (PARTITION BY file_id, model ORDER BY val_acc DESC NULLS LAST, position) = 1 AS is_best
FROM (SELECT file_id, model, position, run_id, (entry->>'epoch')::INT AS epoch, entry->>'phase' AS phase,
             (entry->>'train_loss')::DOUBLE AS train_loss, (entry->>'train_acc')::DOUBLE AS train_acc,
             (entry->>'val_loss')::DOUBLE AS val_loss, (entry->>'val_acc')::DOUBLE AS val_acc
      FROM (SELECT *, (generate_subscripts(value, 1) - 1)::INT AS position, unnest(value) AS entry
            FROM ({_json_members("training_logs.json", "JSON[]")})))
"""

CONFUSION_FILE_METRICS = f"""
SELECT *, {CONFUSION_RATES}
FROM (SELECT file_id, model, run_id, value[1][1] AS tn, value[1][2] AS fp, value[2][1] AS fn, value[2][2] AS tp
      FROM ({_json_members("confusion_matrices.json", "BIGINT[][]")})
      WHERE len(value) = 2 AND len(value[1]) = 2 AND len(value[2]) = 2)
"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'

TUNED_SETTINGS = f"""
WITH records AS (
    SELECT file_id, line_no,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN [parts.a, parts.b, parts.c, parts.d]] AS fields
    FROM (SELECT *, regexp_extract(line, '^{",".join([_CSV_FIELD] * 4)}$', ['a', 'b', 'c', 'd']) AS parts
          FROM ({_lines("tuning_summary.csv")}) WHERE line_no > 1)),
settings AS (
    SELECT *, unnest(map_keys(members)) AS param, unnest(map_values(members)) AS value
    FROM (SELECT *, CASE WHEN json_valid(fields[4]) THEN try_cast(fields[4]::JSON AS MAP(VARCHAR, JSON)) END AS members
          FROM records))
SELECT file_id, line_no::INT AS line_no, param, fields[1] AS model,
       CASE WHEN isfinite(try_cast(fields[2] AS DOUBLE)) THEN fields[2]::DOUBLE END AS best_cv_roc_auc,
       CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value::DOUBLE END AS number_value,
       CASE WHEN json_type(value) = 'VARCHAR' THEN value->>'$' END AS text_value
FROM settings
"""

BEST_SWEEP_LINES = f"""
SELECT file_id, run_id, (count(*) OVER (PARTITION BY file_id))::INT AS n_candidates, best_k, inertia, silhouette
FROM (SELECT *, string_split(line, ',') AS fields, try_cast(fields[1] AS INT) AS best_k,
             try_cast(fields[2] AS DOUBLE) AS inertia, try_cast(fields[3] AS DOUBLE) AS silhouette
      FROM ({_lines("elbow_data.csv")}) WHERE line_no > 1)
WHERE len(fields) = 3 AND regexp_full_match(trim(fields[1]), '[+-]?[0-9]+')
  AND isfinite(inertia) AND isfinite(silhouette)
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY silhouette DESC, line_no) = 1
"""

FEATURE_NAME_CHECKS = f"""
WITH lists AS (
    SELECT file_id, (SELECT feature_names FROM ({LATEST_RELEASE})) AS expected,
           [name FOR name IN [trim(line, ' ' || chr(9) || chr(13))
                              FOR line IN string_split(coalesce(content, ''), chr(10))]
            IF name != ''] AS names
    FROM run_files WHERE file_name = 'feature_names.txt')
SELECT file_id, len(names)::INT AS n_names, names = expected AS matches, first_difference,
       names[first_difference + 1] AS found_name
FROM (SELECT *, list_min([i FOR i IN range(len(names) + 1) IF names[i + 1] IS DISTINCT FROM expected[i + 1]])::INT
                    AS first_difference
      FROM lists)
"""

_EPOCH_METRICS = ", ".join(
    f"sum({numerator}) FILTER (usable AND split = '{split}') / sum(batch_size) FILTER (usable AND split = '{split}') "
    f"AS {split}_{metric}"
    for split in ("train", "val")
    for metric, numerator in (("loss", "mean_loss * batch_size"), ("acc", "n_correct"))
)

EPOCH_SUMMARIES = f"""
SELECT run_id, model, epoch, min(phase) AS phase, {_EPOCH_METRICS}
FROM (SELECT DISTINCT *, batch_size > 0 AND isfinite(mean_loss) AND n_correct IS NOT NULL AS usable
      FROM training_batches)
GROUP BY ALL
"""
