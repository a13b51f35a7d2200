"""DuckDB SQL queries that compute the final results of the streaming jobs."""

from carestrata.plans.evaluation_sql import CONFUSION_COUNTS, PRECISION_AND_RECALL
from carestrata.plans.scoring_sql import CARE_PLANS, CHECKED_ASSESSMENTS

_SUBMISSIONS = "SELECT DISTINCT assessment_id, submitted_at FROM assessments"

REJECTED_ASSESSMENTS = f"""
SELECT assessment_id, patient_id, submitted_at, violations FROM ({CHECKED_ASSESSMENTS}) WHERE len(violations) > 0
"""

LATEST_RISK = f"""
SELECT patient_id, assessment_id, submitted_at, risk_prob, risk_tier, cluster_id, actions
FROM ({CARE_PLANS}) JOIN ({_SUBMISSIONS}) USING (assessment_id) WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY submitted_at DESC, assessment_id DESC) = 1
"""

DAILY_RISK_TIERS = f"""
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS day, coalesce(risk_tier, 'REJECTED') AS outcome,
       count(*) AS n_assessments, avg(risk_prob) AS mean_risk_prob
FROM ({_SUBMISSIONS}) LEFT JOIN ({CARE_PLANS}) USING (assessment_id) GROUP BY ALL
"""

MODEL_CONFUSION_TOTALS = f"SELECT *, {PRECISION_AND_RECALL} FROM ({CONFUSION_COUNTS})"
