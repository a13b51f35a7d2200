"""Tests against hand-calculated results, mostly for ties and boundary values. All records are synthetic."""

import json
import math

import pytest
from pytest import approx

from carestrata.functions.care_rules import classify_segment
from carestrata.operators.frames import local_frame
from carestrata.plans import (
    evaluation,
    imaging,
    preparation,
    profiling,
    readings,
    run_history,
    scoring,
    segments,
)
from carestrata.streaming import jobs
from tests import samples
from tests.samples import START, baseline_form_inputs
from tests.support import write_tables

# The small release encodes these patients as feature vectors (-2, -1, 0), (0, 0, 0), (1, 1, 1) and (12, 2, 0).
# Patient b is equidistant from both centroids, so the tie-break assigns it to the first segment.
PATIENTS = {
    "a": (0, {"hba1c": 6.0, "age": 40, "bmi": 18.5, "sex": "M"}),
    "b": (0, {"hba1c": math.nan, "age": 50, "ckd_flag": None, "sex": None}),
    "c": (
        1,
        {
            "hba1c": 9.0,
            "age": 60,
            "ckd_flag": 1,
            "bmi": 30.0,
            "systolic_bp": 130.0,
            "sex": None,
        },
    ),
    "d": (0, {"hba1c": 20.0, "age": 70, "physical_activity_level": "high"}),
}
# (patient ID, label, prediction, probability). One positive and one negative tie at the risk tier threshold.
SCORES = [
    ("c", 1, 1, 0.9),
    ("c", 1, 0, 0.45),
    ("d", 0, 0, 0.45),
    ("nobody", 0, 1, 0.1),
    ("a", 1, 0, 0.4499),
]
# (true severity grade, logits)
LABELED_LOGITS = [
    (1, [0.0, 5.0, 5.0, -900.0]),
    (0, [900.0] * 4),
    (3, [0.0, 0.0, math.log(2), 0.0]),
    (0, [0, 0, 0, 0, 900.0]),
]
ASSESSMENTS = [
    {"hba1c": 8.0, "medication_adherence_pct": 70.0, "age": 18},
    {"creatinine": 1.5, "medication_adherence_pct": 69.9, "age": 85},
    {"age": 86, "sex": "f", "hba1c": math.nan},
]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a helper that runs a job on the data above and collects the selected columns as sorted tuples.

    Every event log record is written twice to exercise deduplication.
    """
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        patients=[
            {
                "patient_id": patient_id,
                **baseline_form_inputs(**overrides),
                "high_risk_complication": label,
            }
            for patient_id, (label, overrides) in PATIENTS.items()
        ],
        risk_scores=2
        * [
            (i, "m", patient_id, START, *score)
            for i, (patient_id, *score) in enumerate(SCORES)
        ],
        severity_logits=2
        * [(i, "m", "c", START, *reading) for i, reading in enumerate(LABELED_LOGITS)],
        assessments=2
        * [
            {
                "assessment_id": i,
                "patient_id": "a",
                "submitted_at": START,
                **baseline_form_inputs(**overrides),
            }
            for i, overrides in enumerate(ASSESSMENTS)
        ],
        training_batches=2
        * [
            (1, 1, "m", 1, None, "train", 3, 1.0, 3),
            (2, 1, "m", 1, None, "train", 1, 5.0, 0),
        ],
        fundus_files=[
            (f"images/test/{name}", START, b"x" * 1500)
            for name in ("b/1.png", "B/2.PNG", "3.png")
        ],
        model_releases=[samples.make_small_release(1, importances=[0.5, 0.5, 0.0])],
    )

    def run_job(job, columns: str, where: str = "true") -> list[tuple]:
        rows = job(spark, data_dir).filter(where).select(*columns.split()).collect()
        return sorted(
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    return run_job


CASES = [
    (
        profiling.missing_value_profile,
        "position column_name missing_pct",
        "true",
        [(1, "sex", 50), (2, "ckd_flag", 25), (3, "hba1c", 25)],
    ),
    (
        profiling.class_balance,
        "label balanced_weight imbalance_ratio",
        "true",
        [(0, 0.6667, 3), (1, 2, 3)],
    ),
    (
        profiling.class_mean_differences,
        "mean_low delta delta_pct",
        "feature = 'hba1c'",
        [(13, -4, -30.7692)],
    ),
    (
        profiling.flag_prevalence,
        "label n_known prevalence_pct",
        "flag = 'ckd_flag'",
        [(0, 2, 0), (1, 1, 100)],
    ),
    (
        profiling.activity_risk_crosstab,
        "position n_low pct_high",
        "position < 2",
        [(0, 0, None), (1, 2, 33.3333)],
    ),
    (
        profiling.correlation_matrix,
        "n r",
        "column_a = 'hba1c' AND column_b = 'age'",
        [(3, 0.8733)],
    ),
    (
        profiling.target_correlations,
        "feature r direction",
        "position = 13",
        [("years_since_diagnosis", None, None)],
    ),
    (
        profiling.class_histograms,
        "label bin",
        "feature = 'hba1c' AND n > 0",
        [(0, 0), (0, 34), (1, 17)],
    ),
    (
        profiling.profile_cohort,
        "n_present q25 median q75",
        "column_name = 'hba1c'",
        [(3, 7.5, 9, 14.5)],
    ),
    (
        preparation.imputation_summary,
        "fill_text n_filled",
        "column_name = 'sex'",
        [("F", 2)],
    ),
    (
        preparation.outlier_fences,
        "q1 q3 upper_fence n_above",
        "column_name = 'hba1c'",
        [(8.25, 11.75, 17, 1)],
    ),
    (
        preparation.clean_patients,
        "patient_id hba1c ckd_flag",
        "age IN (50, 70)",
        [("b", 9, 0), ("d", 17, 0)],
    ),
    (
        preparation.derive_clinical_features,
        "bmi_category metabolic_syndrome_proxy",
        "patient_id < 'd'",
        [("normal", 0), ("obese", 1), ("overweight", 0)],
    ),
    (
        preparation.bmi_category_profile,
        "n_patients avg_hba1c",
        "bmi_category = 'overweight'",
        [(2, 13)],
    ),
    (
        preparation.feature_catalog,
        "position center spread",
        "feature = 'age'",
        [(5, 55, 11.1803)],
    ),
    (preparation.number_patients, "export_id", "patient_id = 'c'", [("P00003",)]),
    (
        scoring.encode_patients,
        "vector",
        "patient_id < 'c'",
        [([-2, -1, 0],), ([0, 0, 0],)],
    ),
    (
        scoring.score_cohort_risk,
        "linear_prob linear_tier tree_tier",
        "patient_id = 'b'",
        [(0.5, "HIGH", None)],
    ),
    (
        scoring.top_risk_drivers,
        "position feature impact value_text",
        "patient_id = 'c' AND position < 3",
        [(1, "age", 0.5, "+1.00"), (2, "hba1c", 0.5, "+1.00")],
    ),
    (
        scoring.linear_attributions,
        "base_value attributions log_odds",
        "patient_id = 'c'",
        [(2.75, [-1.75, 0, 0], 1)],
    ),
    (
        scoring.top_attributions,
        "position feature mean_abs_attribution",
        "position < 3",
        [(1, "hba1c", 4.625), (2, "age", 0)],
    ),
    (
        scoring.outreach_top_patients,
        "cluster_id position patient_id",
        "true",
        [(0, 1, "b"), (1, 1, "d"), (1, 2, "c")],
    ),
    (
        scoring.validate_assessments,
        "assessment_id violations",
        "true",
        [(0, []), (1, []), (2, ["age", "sex", "hba1c"])],
    ),
    (
        scoring.score_care_plans,
        "risk_tier actions",
        "true",
        [
            ("HIGH", ["metabolic_review"]),
            ("LOW", ["adherence_coaching", "renal_safeguard", "maintenance_plan"]),
        ],
    ),
    (
        scoring.care_action_workload,
        "action n_assessments mean_risk_prob",
        "cluster_id = 0",
        [("metabolic_review", 1, 0.5)],
    ),
    (scoring.flag_top_risk_scores, "patient_id score", "flagged = 1", [("d", 2.42)]),
    (
        scoring.composite_risk_index,
        "patient_id p_tabular p_imaging composite",
        "true",
        [("c", 0.45, 0.6, 0.5075)],
    ),
    (
        segments.assign_segments,
        "cluster_label distance",
        "patient_id IN ('b', 'c')",
        [("Cluster 1", 1.4142), ("Younger", 1)],
    ),
    (
        segments.segment_profiles,
        "avg_age risk_rate cluster_label",
        "true",
        [(45, 0, "Low-Risk Well-Managed"), (65, 0.5, "Moderate-Risk Metabolic")],
    ),
    (
        segments.segment_heatmap,
        "scaled_value risk_band",
        "measure = 'risk_rate'",
        [(0, "low"), (1, "moderate")],
    ),
    (segments.segment_inertia, "inertia total_inertia", "true", [(5, 152), (147, 152)]),
    (
        segments.patient_silhouette_squared,
        "neighbor_cluster_id silhouette",
        "patient_id = 'b'",
        [(1, 0.9338)],
    ),
    (
        evaluation.binary_model_metrics,
        "accuracy f1 roc_auc pr_auc",
        "true",
        [(0.4, 0.4, 0.75, 0.8056)],
    ),
    (evaluation.binary_confusion_matrices, "matrix", "true", [([[1, 1], [2, 1]],)]),
    (
        evaluation.roc_curve_points,
        "tp fp area",
        "true",
        [(1, 0, 0), (2, 1, 0.25), (3, 1, 0.25), (3, 2, 0.75)],
    ),
    (
        evaluation.precision_recall_points,
        "n_flagged precision no_skill",
        "threshold = 0.45",
        [(3, 0.6667, 0.6)],
    ),
    (
        evaluation.threshold_sweep,
        "threshold_pct tp fp fn",
        "threshold_pct IN (45, 50)",
        [(45, 2, 1, 1), (50, 1, 0, 2)],
    ),
    (
        evaluation.segment_model_metrics,
        "cluster_id n n_patients n_missed roc_auc",
        "true",
        [(-1, 1, 1, 0, None), (0, 1, 1, 1, None), (1, 3, 2, 0, 0.75)],
    ),
    (
        evaluation.evaluation_report,
        "line",
        "line_no = 3",
        [("| m | 0.4000 | 0.5000 | 0.3333 | 0.4000 | 0.7500 |",)],
    ),
    (
        readings.grade_severity_readings,
        "reading_id status predicted_class_id refer_to_specialist",
        "true",
        [
            (0, "graded", 1, False),
            (1, "graded", 0, False),
            (2, "graded", 2, True),
            (3, "bad_logits", None, None),
        ],
    ),
    (
        readings.severity_confidence_rows,
        "reading_id percent_text",
        "class_id = 2",
        [(0, "49.8%"), (1, "25.0%"), (2, "40.0%")],
    ),
    (
        readings.severity_confusion,
        "grade predicted n",
        "n > 0",
        [(0, 0, 1), (1, 1, 1), (3, 2, 1)],
    ),
    (
        readings.severity_cross_entropy,
        "grade cross_entropy",
        "true",
        [(0, 1.3863), (1, 0.6965), (3, 1.6094)],
    ),
    (
        run_history.epoch_training_log,
        "train_loss train_acc val_loss",
        "true",
        [(2, 0.75, None)],
    ),
    (
        imaging.index_image_folder,
        "label file_name",
        "true",
        [(0, "2.PNG"), (1, "1.png")],
    ),
    (
        imaging.list_test_images,
        "position file_name size_kb",
        "true",
        [(1, "3.png", 1.5), (2, "1.png", 1.5)],
    ),
    (
        jobs.stream_rejected_assessments,
        "assessment_id violations",
        "true",
        [(2, ["age", "sex", "hba1c"])],
    ),
    (
        jobs.stream_latest_risk,
        "patient_id assessment_id risk_prob",
        "true",
        [("a", 1, 0.1824)],
    ),
    (
        jobs.stream_daily_risk_tiers,
        "outcome n_assessments",
        "true",
        [("HIGH", 1), ("LOW", 1), ("REJECTED", 1)],
    ),
    (jobs.stream_model_confusion, "tn fp fn tp recall", "true", [(1, 1, 2, 1, 0.3333)]),
]


@pytest.mark.parametrize(
    "job, columns, where, expected", CASES, ids=[job.__name__ for job, *_ in CASES]
)
def test_job_output_matches_hand_calculated_result(
    result, job, columns, where, expected
):
    assert result(job, columns, where) == expected


def test_run_history_jobs_match_known_values(spark, tmp_path):
    accuracies = [0.6, 0.7, 0.8, 0.85, 0.9, 0.98, 0.995, 0.99, 0.995, 0.99]
    epochs = [
        {"epoch": epoch, "val_acc": accuracy}
        for epoch, accuracy in enumerate(accuracies, start=1)
    ]
    files = {
        "confusion_matrices.json": '{"linear": [[766, 74], [19, 341]]}',
        "elbow_data.csv": "k,inertia,silhouette\n2,125836.28,0.1079\n3,117073.19,0.1146\n10,96768.86,0.0746",
        "training_logs.json": json.dumps(
            {"scratch": epochs, "transfer": epochs}, indent=2
        ),
        "tuning_summary.csv": 'header\nforest,0.97,30,"{""n_estimators"": 250, ""max_features"": ""log2""}"',
    }
    data_dir = write_tables(
        tmp_path, run_files=[(i, 1, *file) for i, file in enumerate(files.items())]
    )
    assert run_history.confusion_file_metrics(spark, data_dir).first()[-4:] == approx(
        (0.9225, 0.8217, 0.9472, 0.88), abs=5e-5
    )
    assert run_history.elbow_best_k(spark, data_dir).first().best_k == 3
    curves = run_history.flatten_training_logs(spark, data_dir).collect()
    assert len(curves) == 20 and {
        (row.epoch, row.val_acc) for row in curves if row.is_best
    } == {(7, 0.995)}
    best_params = {
        row.param: row[-2:]
        for row in run_history.tuning_best_params(spark, data_dir).collect()
    }
    assert best_params == {"n_estimators": (250, None), "max_features": (None, "log2")}


def test_champion_is_selected_by_rounded_roc_auc_then_pr_auc_then_recall(spark):
    def select_champion(*rows) -> str:
        metrics_df = local_frame(
            spark, rows, "model string, roc_auc double, pr_auc double, recall double"
        )
        return (
            evaluation.with_champion(metrics_df, "model")
            .filter("is_champion")
            .first()
            .model
        )

    linear = ("linear", 0.9814, 0.9578, 0.9472)
    assert (
        select_champion(
            linear,
            ("forest", 0.9718, 0.9422, 0.9083),
            ("boosted", 0.9796, 0.9568, 0.8833),
        )
        == "linear"
    )
    assert (
        select_champion(
            linear, ("rival", 0.98136, 0.95784, 0.9473), ("blind", None, None, 1.0)
        )
        == "rival"
    )


def test_split_sizes_class_balance_and_features_for_imbalanced_cohort(spark, tmp_path):
    cohort = [
        row | {"high_risk_complication": int(i < 1800)}
        for i, row in enumerate(samples.patients(6000, dirt=0))
    ]
    data_dir = write_tables(tmp_path, patients=cohort)
    split_counts = sorted(
        preparation.stratified_split(spark, data_dir)
        .groupBy("split", "label")
        .count()
        .collect()
    )
    assert split_counts == [
        ("test", 0, 840),
        ("test", 1, 360),
        ("train", 0, 3360),
        ("train", 1, 1440),
    ]
    assert profiling.class_balance(spark, data_dir).first().imbalance_ratio == approx(
        7 / 3
    )
    names = [
        row.feature
        for row in sorted(preparation.feature_catalog(spark, data_dir).collect())
    ]
    assert names == samples.FEATURE_NAMES and (len(names), names[0], names[20]) == (
        33,
        "hba1c",
        "sex_F",
    )


def test_segment_label_thresholds_are_exclusive(spark):
    profiles = [
        (0.501, 69.999, 60.0),
        (0.501, 70.0, 60.0),
        (0.5004, 50.0, 60.0),
        (0.3, 50.0, 44.999),
        (0.3, 50.0, 45.0),
    ]
    labeled_df = local_frame(
        spark, profiles, "risk_rate double, avg_adherence double, avg_age double"
    ).select(classify_segment())
    assert [tuple(segment) for (segment,) in labeled_df.collect()] == [
        ("High-Risk Low-Adherence", "Urgent"),
        ("High-Risk Well-Managed", "Intensive"),
        ("Moderate-Risk Metabolic", "Preventive"),
        ("Young Low-Risk", "Education"),
        ("Low-Risk Well-Managed", "Maintenance"),
    ]


def test_macro_f1_when_healthy_eyes_are_misclassified_as_mild(spark, tmp_path):
    rows = [
        (grade, "m", None, START, grade, [float(c == max(grade, 1)) for c in range(4)])
        for grade in range(4)
    ]
    metrics = readings.evaluate_severity_models(
        spark, write_tables(tmp_path, severity_logits=rows)
    ).first()
    assert metrics[2:8] == approx((0.75, 2 / 3, 0, 1, 1, 1))
