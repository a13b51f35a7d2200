"""Tests comparing each job expressible in SQL with its reference query, run by DuckDB on the same files."""

import pytest

from carestrata.plans import (
    evaluation,
    evaluation_sql,
    imaging,
    imaging_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    readings,
    readings_sql,
    run_history,
    run_history_sql,
    scoring,
    scoring_sql,
    segments,
    segments_sql,
)
from carestrata.streaming import jobs, jobs_sql
from tests import samples
from tests.support import assert_same_rows, run_sql, write_tables

COHORT_STATISTICS_JOBS = [
    (profiling.profile_cohort, profiling_sql.COLUMN_SUMMARY, "column_name"),
    (profiling.missing_value_profile, profiling_sql.MISSING_VALUES, "column_name"),
    (profiling.class_balance, profiling_sql.CLASS_BALANCE, "label"),
    (profiling.class_mean_differences, profiling_sql.CLASS_MEAN_DIFFERENCES, "feature"),
    (profiling.flag_prevalence, profiling_sql.FLAG_PREVALENCE, "label flag"),
    (profiling.activity_risk_crosstab, profiling_sql.ACTIVITY_CROSSTAB, "position"),
    (
        profiling.correlation_matrix,
        profiling_sql.CORRELATION_MATRIX,
        "column_a column_b",
    ),
    (profiling.target_correlations, profiling_sql.TARGET_CORRELATIONS, "feature"),
    (profiling.class_histograms, profiling_sql.CLASS_HISTOGRAMS, "feature label bin"),
    (preparation.clean_patients, preparation_sql.CLEANED_PATIENTS, "patient_id"),
    (preparation.imputation_summary, preparation_sql.IMPUTATION_SUMMARY, "column_name"),
    (preparation.outlier_fences, preparation_sql.OUTLIER_FENCES, "column_name"),
    (
        preparation.bmi_category_profile,
        preparation_sql.BMI_CATEGORY_PROFILE,
        "position",
    ),
    (preparation.feature_catalog, preparation_sql.FEATURE_CATALOG, "position"),
    (scoring.flag_top_risk_scores, scoring_sql.FORMULA_RISK_FLAGS, "patient_id"),
    (scoring.score_cohort_risk, scoring_sql.COHORT_RISK, "patient_id"),
    (scoring.top_risk_drivers, scoring_sql.TOP_RISK_DRIVERS, "patient_id position"),
    (segments.segment_heatmap, segments_sql.SEGMENT_HEATMAP, "cluster_id measure"),
    (
        segments.patient_silhouette_squared,
        segments_sql.SQUARED_SILHOUETTES,
        "patient_id",
    ),
    (
        evaluation.select_champion_model,
        evaluation_sql.SAVED_MODEL_COMPARISON,
        "release_id kind",
    ),
]

OTHER_TABLE_JOBS = [
    (
        preparation.derive_clinical_features,
        preparation_sql.CLINICAL_FEATURES,
        "patient_id",
    ),
    (preparation.number_patients, preparation_sql.EXPORT_IDS, "patient_id"),
    (scoring.encode_patients, scoring_sql.ENCODED_PATIENTS, "patient_id"),
    (scoring.linear_attributions, scoring_sql.LINEAR_ATTRIBUTIONS, "patient_id"),
    (scoring.top_attributions, scoring_sql.TOP_ATTRIBUTIONS, "position"),
    (scoring.outreach_top_patients, scoring_sql.OUTREACH_LISTS, "cluster_id position"),
    (scoring.validate_assessments, scoring_sql.ASSESSMENT_VALIDITY, "assessment_id"),
    (scoring.score_care_plans, scoring_sql.CARE_PLANS, "assessment_id"),
    (
        scoring.care_action_workload,
        scoring_sql.CARE_ACTION_WORKLOAD,
        "cluster_id risk_tier action",
    ),
    (scoring.composite_risk_index, scoring_sql.COMPOSITE_RISK_INDEX, "patient_id"),
    (segments.assign_segments, segments_sql.SEGMENT_ASSIGNMENTS, "patient_id"),
    (segments.segment_profiles, segments_sql.SEGMENT_PROFILES, "cluster_id"),
    (segments.segment_inertia, segments_sql.SEGMENT_INERTIA, "cluster_id"),
    (evaluation.binary_model_metrics, evaluation_sql.MODEL_METRICS, "model"),
    (evaluation.binary_confusion_matrices, evaluation_sql.CONFUSION_MATRICES, "model"),
    (evaluation.roc_curve_points, evaluation_sql.ROC_POINTS, "model threshold"),
    (
        evaluation.precision_recall_points,
        evaluation_sql.PRECISION_RECALL_POINTS,
        "model threshold",
    ),
    (evaluation.threshold_sweep, evaluation_sql.THRESHOLD_SWEEP, "model threshold_pct"),
    (
        evaluation.segment_model_metrics,
        evaluation_sql.SEGMENT_MODEL_METRICS,
        "model cluster_id",
    ),
    (evaluation.evaluation_report, evaluation_sql.METRICS_REPORT_LINES, "line_no"),
    (readings.grade_severity_readings, readings_sql.SEVERITY_GRADES, "reading_id"),
    (
        readings.severity_confidence_rows,
        readings_sql.CONFIDENCE_ROWS,
        "reading_id class_id",
    ),
    (
        readings.severity_confusion,
        readings_sql.SEVERITY_CONFUSION,
        "model grade predicted",
    ),
    (
        readings.severity_cross_entropy,
        readings_sql.SEVERITY_CROSS_ENTROPY,
        "model grade",
    ),
    (
        readings.evaluate_severity_models,
        readings_sql.SEVERITY_MODEL_COMPARISON,
        "model",
    ),
    (
        run_history.epoch_training_log,
        run_history_sql.EPOCH_SUMMARIES,
        "run_id model epoch",
    ),
]

FILE_AND_STREAM_JOBS = [
    (imaging.index_image_folder, imaging_sql.IMAGE_INDEX, "path"),
    (imaging.list_test_images, imaging_sql.TEST_IMAGE_LIST, "path"),
    (
        run_history.flatten_training_logs,
        run_history_sql.LEARNING_CURVES,
        "file_id model position",
    ),
    (
        run_history.confusion_file_metrics,
        run_history_sql.CONFUSION_FILE_METRICS,
        "file_id model",
    ),
    (
        run_history.tuning_best_params,
        run_history_sql.TUNED_SETTINGS,
        "file_id line_no param",
    ),
    (run_history.elbow_best_k, run_history_sql.BEST_SWEEP_LINES, "file_id"),
    (run_history.check_feature_names, run_history_sql.FEATURE_NAME_CHECKS, "file_id"),
    (jobs.stream_care_plans, scoring_sql.CARE_PLANS, "assessment_id"),
    (jobs.stream_rejected_assessments, jobs_sql.REJECTED_ASSESSMENTS, "assessment_id"),
    (jobs.stream_latest_risk, jobs_sql.LATEST_RISK, "patient_id"),
    (jobs.stream_daily_risk_tiers, jobs_sql.DAILY_RISK_TIERS, "day outcome"),
    (jobs.stream_model_confusion, jobs_sql.MODEL_CONFUSION_TOTALS, "model"),
]


def parametrize_jobs(cases):
    return pytest.mark.parametrize(
        ("job", "statement", "keys"), cases, ids=[job.__name__ for job, *_ in cases]
    )


@pytest.fixture(scope="module")
def barren_dir(tmp_path_factory):
    """Write three patients that differ only by ID and have all-null columns, plus releases with and without trees."""
    null_fields = dict.fromkeys(
        ["hba1c", "medication_adherence_pct", "sex", "ckd_flag"]
    )
    base_patient = {
        **samples.patients(1, dirt=0)[0],
        **null_fields,
        "bmi": -1.0,
        "diet_score": 0.1,
        "high_risk_complication": 0,
    }
    rows = [{**base_patient, "patient_id": patient_id} for patient_id in "abc"]
    releases = [samples.make_release(1), samples.make_release(2, with_trees=False)]
    return write_tables(
        tmp_path_factory.mktemp("barren"), patients=rows, model_releases=releases
    )


@parametrize_jobs(COHORT_STATISTICS_JOBS + OTHER_TABLE_JOBS + FILE_AND_STREAM_JOBS)
def test_matches_sql_on_sample_data(spark, cohort_dir, job, statement, keys):
    expected = run_sql(cohort_dir, statement)
    assert expected
    assert_same_rows(job(spark, cohort_dir), expected, keys)


@parametrize_jobs(COHORT_STATISTICS_JOBS + OTHER_TABLE_JOBS)
def test_matches_sql_on_edge_cases(spark, awkward_dir, job, statement, keys):
    expected = run_sql(awkward_dir, statement)
    assert expected
    assert_same_rows(job(spark, awkward_dir), expected, keys)


@parametrize_jobs(COHORT_STATISTICS_JOBS)
def test_matches_sql_on_all_null_columns(spark, barren_dir, job, statement, keys):
    assert_same_rows(job(spark, barren_dir), run_sql(barren_dir, statement), keys)
