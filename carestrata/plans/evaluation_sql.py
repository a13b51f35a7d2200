"""DuckDB reference queries for the risk model evaluation jobs."""

from carestrata.plans.preparation_sql import PATIENTS_WITHOUT_NAN
from carestrata.plans.scoring_sql import LINEAR_SCORES, TREE_SCORES, encoded_entries
from carestrata.plans.segments_sql import SEGMENT_ASSIGNMENTS

CONFUSION_AGGREGATES = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp
"""
PRECISION_AND_RECALL = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall
"""
_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"
CONFUSION_RATES = f"coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy, {PRECISION_AND_RECALL}, {_F1}"

_LABELLED = "SELECT DISTINCT * FROM risk_scores WHERE label IN (0, 1)"
_VALID_SCORES = f"{_LABELLED} AND probability BETWEEN 0 AND 1 AND isfinite(probability)"


def _auc_metrics_sql(scores_sql: str, group_keys: str) -> str:
    """Build SQL for ROC-AUC, from the positives' mid-ranks, and average precision, the mean precision over positives."""
    return f"""
    SELECT {group_keys}, count(*) AS n_ranked, sum(label) * nullif(sum(1 - label), 0) AS pairs,
           (sum(mid_rank) FILTER (label = 1) - sum(label) * (sum(label) + 1) / 2) / pairs AS roc_auc,
           CASE WHEN pairs > 0 THEN avg(precision_here) FILTER (label = 1) END AS pr_auc
    FROM (SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank,
                 avg(label) OVER (PARTITION BY {group_keys} ORDER BY probability DESC) AS precision_here
          FROM ({scores_sql}) WINDOW upwards AS (PARTITION BY {group_keys} ORDER BY probability))
    GROUP BY {group_keys}
    """


CONFUSION_COUNTS = f"SELECT model, {CONFUSION_AGGREGATES} FROM ({_LABELLED} AND prediction IN (0, 1)) GROUP BY model"

CONFUSION_MATRICES = f"SELECT model, [[tn, fp], [fn, tp]] AS matrix, tn + fp + fn + tp AS n FROM ({CONFUSION_COUNTS})"

MODEL_METRICS = f"""
SELECT model, tn + fp + fn + tp AS n_judged, {CONFUSION_RATES}, coalesce(n_ranked, 0) AS n_ranked, roc_auc, pr_auc
FROM (SELECT model, {CONFUSION_AGGREGATES} FROM ({_LABELLED}) GROUP BY model)
LEFT JOIN ({_auc_metrics_sql(_VALID_SCORES, "model")}) USING (model)
"""

_THRESHOLDS = f"""
SELECT DISTINCT model, probability AS threshold,
       (sum(label) OVER flagged)::BIGINT AS tp, (sum(1 - label) OVER flagged)::BIGINT AS fp,
       sum(label) OVER (PARTITION BY model) AS positives, sum(1 - label) OVER (PARTITION BY model) AS negatives
FROM ({_VALID_SCORES}) WINDOW flagged AS (PARTITION BY model ORDER BY probability DESC)
"""

ROC_POINTS = f"""
SELECT model, threshold, tp, fp, tpr, fpr, sum(trapezoid) OVER (PARTITION BY model ORDER BY threshold DESC) AS area
FROM (SELECT *, (fpr - lag(fpr, 1, 0) OVER curve) * (tpr + lag(tpr, 1, 0) OVER curve) / 2 AS trapezoid
      FROM (SELECT *, tp / positives AS tpr, fp / negatives AS fpr FROM ({_THRESHOLDS}) WHERE positives * negatives > 0)
      WINDOW curve AS (PARTITION BY model ORDER BY threshold DESC))
"""

PRECISION_RECALL_POINTS = f"""
SELECT model, threshold, tp + fp AS n_flagged, tp / (tp + fp) AS precision, tp / positives AS recall,
       positives / (positives + negatives) AS no_skill
FROM ({_THRESHOLDS}) WHERE positives > 0
"""

THRESHOLD_SWEEP = f"""
SELECT model, threshold_pct, tp, fp, fn, tn, {PRECISION_AND_RECALL}, {_F1}
FROM (SELECT model, threshold_pct, {CONFUSION_AGGREGATES}
      FROM (SELECT model, label, threshold_pct, (probability >= threshold_pct / 100)::INT AS prediction
            FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM ({_VALID_SCORES})))
      GROUP BY ALL)
"""

SEGMENT_MODEL_METRICS = f"""
WITH scores AS MATERIALIZED (
    SELECT model, coalesce(cluster_id, -1) AS cluster_id, patient_id, label, probability
    FROM ({_VALID_SCORES}) LEFT JOIN ({SEGMENT_ASSIGNMENTS}) USING (patient_id))
SELECT model, cluster_id, count(*) AS n, count(DISTINCT patient_id) AS n_patients, avg(label) AS positive_rate,
       avg(probability) AS mean_probability, count(*) FILTER (label = 1 AND probability < 0.45) AS n_missed, roc_auc
FROM scores JOIN ({_auc_metrics_sql("FROM scores", "model, cluster_id")}) USING (model, cluster_id)
GROUP BY ALL
"""

_FORMATTED_METRICS = ", ".join(
    f"coalesce({name}::DECIMAL(5, 4)::VARCHAR, 'n/a')"
    for name in ("accuracy", "precision", "recall", "f1", "roc_auc")
)

METRICS_REPORT_LINES = f"""
WITH metrics AS MATERIALIZED ({MODEL_METRICS})
SELECT 1 AS line_no, '| model | accuracy | precision | recall | f1 | roc_auc |' AS line
UNION ALL SELECT 2, '|---|---|---|---|---|---|'
UNION ALL SELECT (2 + row_number() OVER (ORDER BY model))::INT, '| ' || concat_ws(' | ', model, {_FORMATTED_METRICS}) || ' |'
          FROM metrics
UNION ALL SELECT (3 + count(*))::INT,
                 'Best model: ' || coalesce(first(model ORDER BY round(roc_auc, 4) DESC, model)
                                            FILTER (roc_auc IS NOT NULL), 'n/a')
          FROM metrics
"""

SAVED_MODEL_COMPARISON = f"""
WITH entries AS MATERIALIZED ({encoded_entries(PATIENTS_WITHOUT_NAN, "patient_id", "FROM model_releases")}),
scores AS MATERIALIZED (
    SELECT release_id, kind, high_risk_complication AS label, probability, (probability > 0.5)::INT AS prediction
    FROM (SELECT *, 'linear' AS kind FROM ({LINEAR_SCORES}) UNION ALL SELECT *, 'trees' FROM ({TREE_SCORES}))
    JOIN patients ON patient_id = id)
SELECT *, row_number() OVER (ORDER BY round(roc_auc, 4) DESC, round(pr_auc, 4) DESC, round(recall, 4) DESC,
                                      release_id, kind) = 1 AS is_champion
FROM (SELECT release_id, kind, {CONFUSION_RATES}, roc_auc, pr_auc
      FROM (SELECT release_id, kind, {CONFUSION_AGGREGATES} FROM scores GROUP BY ALL)
      JOIN ({_auc_metrics_sql("FROM scores", "release_id, kind")}) USING (release_id, kind))
"""
