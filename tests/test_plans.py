"""Tests for physical plan properties that affect cluster performance, and for recovery from cache loss."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from carestrata.operators import ranking
from carestrata.operators.blocks import VectorBlocks
from carestrata.plans import (
    evaluation,
    preparation,
    profiling,
    readings,
    run_history,
    scoring,
    segments,
)
from carestrata.session import checkpoint
from carestrata.sources.tables import read_table


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def names(jobs: list) -> list[str]:
    return [job.__name__ for job in jobs]


ROW_WISE_JOBS = [
    preparation.clean_patients,
    preparation.stratified_folds,
    scoring.encode_patients,
    scoring.top_risk_drivers,
    scoring.linear_attributions,
    segments.assign_segments,
    segments.patient_silhouette_squared,
    run_history.flatten_training_logs,
    run_history.tuning_best_params,
]

AGGREGATION_JOBS = [
    evaluation.binary_model_metrics,
    evaluation.roc_curve_points,
    evaluation.segment_model_metrics,
    profiling.class_density_curves,
    scoring.outreach_top_patients,
    scoring.care_action_workload,
    scoring.composite_risk_index,
    readings.severity_confusion,
]


@pytest.mark.parametrize("job", ROW_WISE_JOBS, ids=names(ROW_WISE_JOBS))
def test_row_wise_jobs_avoid_shuffles_joins_and_python_udfs(spark, cohort_dir, job):
    assert not re.search(
        "Exchange|Join|Python|InArrow", get_executed_plan(job(spark, cohort_dir))
    )


@pytest.mark.parametrize("job", AGGREGATION_JOBS, ids=names(AGGREGATION_JOBS))
def test_aggregation_jobs_avoid_cross_joins_and_single_partition_stages(
    spark, cohort_dir, job
):
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian|Python|collect_list",
        get_executed_plan(job(spark, cohort_dir)),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, cohort_dir):
    plan = get_executed_plan(evaluation.threshold_sweep(spark, cohort_dir))
    assert (
        "ReadSchema: struct<score_id:bigint,model:string,label:int,probability:double>"
        in plan
    )
    assert re.search(r"PushedFilters: \[[^\n]*In\(label", plan)
    assert "ReadSchema: struct<high_risk_complication:int>" in get_executed_plan(
        profiling.class_balance(spark, cohort_dir)
    )


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


def test_roc_curve_scans_and_sorts_score_log_once(spark, cohort_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        ranking,
        "checkpoint",
        lambda df: plans.append(get_final_plan(df)) or checkpoint(df),
    )
    plans.append(get_final_plan(evaluation.roc_curve_points(spark, cohort_dir)))
    assert [
        " ".join(plans).count(node)
        for node in ("FileScan", " Sort [", "Window [", "Join")
    ] == [1, 1, 2, 1]


def test_segment_metrics_scan_score_log_once(spark, cohort_dir):
    assert (
        get_final_plan(evaluation.segment_model_metrics(spark, cohort_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_profile_sections_share_table_scans(spark, awkward_dir, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = F.udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        profiling,
        "read_table",
        lambda *args: read_table(*args).filter(count_rows_udf("age")),
    )
    profiling.profile_cohort(spark, awkward_dir)
    # Seven scans produce eleven tables. The extreme outliers in this dataset require two more to refine the quartiles.
    assert rows_read.value <= (7 + 2) * 240


def test_long_expressions_are_excluded_from_whole_stage_codegen(spark, cohort_dir):
    plan = get_final_plan(segments.assign_segments(spark, cohort_dir))
    (node,) = (line for line in plan.splitlines() if "array_min(" in line)
    assert "Project" in node and "*(" not in node.partition("Project")[0]


def test_top_k_limit_is_applied_before_shuffle(spark, cohort_dir):
    assert re.search(
        r"WindowGroupLimit .* 100, Partial",
        get_executed_plan(scoring.outreach_top_patients(spark, cohort_dir)),
    )


def test_vector_blocks_are_recomputed_after_cache_loss(spark):
    with VectorBlocks(
        spark.range(10_000, numPartitions=40).selectExpr("array(id, 1D) AS vector"),
        "vector",
    ) as blocks:
        initial_sums = blocks.aggregate(lambda block: block.sum(axis=0))
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().master().removeRdd(
                rdd_id, True
            )
        np.testing.assert_array_equal(
            blocks.aggregate(lambda block: block.sum(axis=0)), initial_sums
        )
    assert initial_sums.tolist() == [49_995_000, 10_000]
