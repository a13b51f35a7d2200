"""DuckDB SQL equivalents of the retinal severity grading and evaluation plans."""

from carestrata.plans.scoring_sql import VALID_LOGITS

_CLASS_NAMES = "['No DR (Healthy)', 'Mild DR', 'Moderate DR', 'Severe DR']"

_VALID_READINGS = f"""
SELECT *, [part / list_sum(odds) FOR part IN odds] AS shares, list_position(logits, list_max(logits)) - 1 AS predicted
FROM (SELECT DISTINCT *, [exp(logit - list_max(logits)) FOR logit IN logits] AS odds
      FROM severity_logits WHERE {VALID_LOGITS})
"""
_GRADED = f"FROM ({_VALID_READINGS}) WHERE grade BETWEEN 0 AND 3"

SEVERITY_GRADES = f"""
SELECT reading_id, CASE WHEN predicted IS NULL THEN 'bad_logits' ELSE 'graded' END AS status,
       predicted AS predicted_class_id, {_CLASS_NAMES}[predicted + 1] AS predicted_class_name,
       map({_CLASS_NAMES}, [round(part, 4) FOR part IN shares]) AS confidence_scores, predicted >= 2 AS refer_to_specialist,
       CASE WHEN predicted >= 2 THEN 'URGENT: Refer patient to an ophthalmologist for detailed retinal examination.'
            WHEN predicted < 2 THEN 'Routine annual diabetic eye screening recommended.' END AS recommendation
FROM (SELECT DISTINCT reading_id FROM severity_logits) LEFT JOIN ({_VALID_READINGS}) USING (reading_id)
"""

CONFIDENCE_ROWS = f"""
SELECT reading_id, class_id, {_CLASS_NAMES}[class_id + 1] AS class_name, shares[class_id + 1] AS probability,
       (100 * probability)::DECIMAL(4, 1) || '%' AS percent_text,
       'PREDICTED SEVERITY: ' || upper({_CLASS_NAMES}[predicted + 1]) AS badge
FROM (SELECT *, unnest([0, 1, 2, 3]) AS class_id FROM ({_VALID_READINGS}))
"""

SEVERITY_CONFUSION = f"""
WITH counts AS (SELECT model, grade, predicted, count(*) AS found FROM ({_GRADED}) GROUP BY ALL),
cells AS (
    SELECT *, unnest([0, 1, 2, 3]) AS predicted
    FROM (SELECT model, unnest([0, 1, 2, 3]) AS grade FROM (SELECT DISTINCT model FROM counts)))
SELECT model, grade, predicted, coalesce(found, 0) AS n,
       n / sum(found) OVER (PARTITION BY model, grade) AS share_of_grade
FROM cells LEFT JOIN counts USING (model, grade, predicted)
"""

SEVERITY_CROSS_ENTROPY = f"""
SELECT model, grade, count(*) AS n, avg(loss) AS cross_entropy, any_value(model_loss) AS model_cross_entropy
FROM (SELECT *, ln(list_sum(odds)) + (list_max(logits) - logits[grade + 1]) AS loss,
             avg(loss) OVER (PARTITION BY model) AS model_loss
      FROM ({_GRADED}))
GROUP BY ALL
"""

SEVERITY_MODEL_COMPARISON = f"""
WITH classes AS (
    SELECT model, class, count(*) FILTER (grade = class AND predicted = class) AS tp,
           count(*) FILTER (grade = class) AS graded, count(*) FILTER (predicted = class) AS called,
           coalesce(tp / nullif(graded, 0), 0) AS recall
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS class FROM ({_GRADED})) GROUP BY model, class)
SELECT model, sum(graded)::BIGINT AS n, sum(tp) / n AS accuracy, avg(2 * tp / nullif(graded + called, 0)) AS macro_f1,
       max(recall) FILTER (class = 0) AS recall_no_dr, max(recall) FILTER (class = 1) AS recall_mild,
       max(recall) FILTER (class = 2) AS recall_moderate, max(recall) FILTER (class = 3) AS recall_severe,
       row_number() OVER (ORDER BY macro_f1 DESC, model DESC) = 1 AS is_champion
FROM classes GROUP BY model
"""
