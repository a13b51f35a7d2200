"""Tests that streaming jobs match batch results after incremental input, restarts and micro-batch replay."""

import pytest

from carestrata.plans import scoring_sql
from carestrata.streaming import jobs, jobs_sql
from tests import samples
from tests.support import (
    assert_same_rows,
    run_stream_with_replay,
    run_sql,
    write_tables,
)

CASES = [
    (jobs.stream_care_plans, "assessments", scoring_sql.CARE_PLANS, "assessment_id"),
    (
        jobs.stream_rejected_assessments,
        "assessments",
        jobs_sql.REJECTED_ASSESSMENTS,
        "assessment_id",
    ),
    (jobs.stream_latest_risk, "assessments", jobs_sql.LATEST_RISK, "patient_id"),
    (
        jobs.stream_daily_risk_tiers,
        "assessments",
        jobs_sql.DAILY_RISK_TIERS,
        "day outcome",
    ),
    (
        jobs.stream_model_confusion,
        "risk_scores",
        jobs_sql.MODEL_CONFUSION_TOTALS,
        "model",
    ),
]


@pytest.fixture(autouse=True)
def far_from_utc_with_little_state(spark):
    saved_conf = {
        key: spark.conf.get(key)
        for key in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions")
    }
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    for key, value in saved_conf.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize(
    ("job", "table", "statement", "keys"),
    CASES,
    ids=[job.__name__ for job, *_ in CASES],
)
def test_stream_matches_batch_with_late_duplicate_and_replayed_rows(
    spark, tmp_path, job, table, statement, keys
):
    data_dir = write_tables(tmp_path / "data", model_releases=[samples.make_release(3)])
    out_dir = tmp_path / "out"
    rows = getattr(samples, table)(300)
    result = run_stream_with_replay(
        data_dir, table, rows, out_dir, lambda: job(spark, data_dir, out_dir)
    )
    assert_same_rows(result, run_sql(data_dir, statement), keys)
    assert "RocksDB" in next(out_dir.glob("*/checkpoint/offsets/0")).read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )

    if job is jobs.stream_rejected_assessments:
        accepted_df = spark.read.parquet(
            str(out_dir / "stream_rejected_assessments/accepted")
        ).drop("batch")
        valid_sql = f"SELECT * EXCLUDE (violations) FROM ({scoring_sql.CHECKED_ASSESSMENTS}) WHERE len(violations) = 0"
        assert_same_rows(accepted_df, run_sql(data_dir, valid_sql), keys)
