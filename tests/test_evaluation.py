"""Tests for AUC metrics, calibration and the outputs of the evaluation jobs."""

import json
import math

import numpy as np
import pytest

from carestrata.operators import ranking
from carestrata.operators.calibration import platt_scaling
from carestrata.operators.frames import local_frame
from carestrata.plans import evaluation, evaluation_sql, readings
from tests import samples
from tests.support import (
    collect_by_key,
    pairwise_auc,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def logs() -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return labels and probabilities per model, covering a wide range of score distributions."""
    rng = np.random.default_rng(3)
    labels = (rng.random(3000) < 0.3).astype(int)
    signal = labels * 1.5 + rng.normal(size=len(labels))
    smooth = 1 / (1 + np.exp(1 - 2 * signal))
    return {
        "smooth": (labels, smooth),
        "coarse": (labels, smooth.round(1)),
        "reversed": (labels, 1 - smooth),
        "crowded": (labels, 0.5 + 1e-5 * signal),
        "crowded with extremes": (
            np.append(labels, [0, 1]),
            np.append(0.3 + 1e-4 * signal, [0.0, 1.0]),
        ),
        "separable": (labels, labels.astype(float)),
        "two rows": (np.array([0, 1]), np.array([0.2, 0.7])),
        "constant": (labels, np.full(len(labels), 0.4)),
        "clipped to one value": (np.array([0, 1]), np.array([0.0, 1e-7])),
        "one class": (np.zeros(50, int), smooth[:50]),
    }


@pytest.fixture(scope="module")
def scores(spark, logs):
    rows = [
        (model, int(y), float(p)) for model, log in logs.items() for y, p in zip(*log)
    ]
    rows += [
        ("smooth", 1, math.nan),
        ("smooth", None, 0.5),
        ("smooth", 0, 45.0),
        ("unusable", 1, None),
    ]
    return local_frame(spark, rows, "model string, label int, probability double")


def average_precision(labels: np.ndarray, probabilities: np.ndarray) -> float:
    return np.mean(
        [
            labels[probabilities >= threshold].mean()
            for threshold in probabilities[labels == 1]
        ]
    )


@pytest.mark.parametrize(
    "edges", [[], [0.0, 0.4, 0.5, 1.0], np.linspace(0.01, 0.99, 200).tolist()]
)
def test_exact_auc_is_independent_of_bucket_edges(scores, logs, edges):
    metrics = collect_by_key(
        ranking.compute_auc_metrics(
            ranking.rank_scores(scores, ["model"], edges), ["model"]
        ),
        "model",
    )
    for model in logs.keys() - {"one class"}:
        assert metrics[model]["roc_auc"] == pytest.approx(
            pairwise_auc(*logs[model]), abs=1e-12
        )
        assert metrics[model]["pr_auc"] == pytest.approx(
            average_precision(*logs[model]), abs=1e-12
        )


def test_approximate_auc_is_within_tolerance_even_for_concentrated_scores(scores, logs):
    estimates = collect_by_key(ranking.estimate_auc_metrics(scores, ["model"]), "model")
    assert estimates.pop("one class") == {
        "model": "one class",
        "n_positive": 0,
        "n_negative": 50,
        "roc_auc": None,
        "pr_auc": None,
    }
    assert estimates.keys() == logs.keys() - {"one class"}
    for model, row in estimates.items():
        assert row["n_positive"] == logs[model][0].sum()
        assert row["roc_auc"] == pytest.approx(pairwise_auc(*logs[model]), abs=0.002)
        assert row["pr_auc"] == pytest.approx(
            average_precision(*logs[model]), abs=0.005
        )


def test_approximate_metrics_and_calibration_count_each_score_once(spark, cohort_dir):
    exact_metrics = collect_by_key(
        run_sql(cohort_dir, evaluation_sql.MODEL_METRICS), "model"
    )
    for row in collect_rows(evaluation.approx_ranking_metrics(spark, cohort_dir)):
        assert (
            row["n_positive"] + row["n_negative"]
            == exact_metrics[row["model"]]["n_ranked"]
        )
        assert row["roc_auc"] == pytest.approx(
            exact_metrics[row["model"]]["roc_auc"], abs=0.002
        )
    calibration_counts = {
        row["model"]: row["n"]
        for row in collect_rows(evaluation.calibrate_risk_scores(spark, cohort_dir))
    }
    assert calibration_counts == {
        model: row["n_ranked"]
        for model, row in exact_metrics.items()
        if row["roc_auc"] is not None
    }


def test_platt_scaling_minimizes_exact_loss(scores, logs):
    fits = collect_by_key(platt_scaling(scores, "model"), "model")
    assert fits.keys() == logs.keys() - {
        "constant",
        "clipped to one value",
        "one class",
    }
    for model, fit in fits.items():
        labels, probabilities = logs[model]
        clipped = probabilities.clip(0.000001, 0.999999)
        design = np.column_stack(
            [np.log(clipped / (1 - clipped)), np.ones(len(labels))]
        )
        targets = np.where(
            labels == 1,
            (labels.sum() + 1) / (labels.sum() + 2),
            1 / ((labels == 0).sum() + 2),
        )
        log_odds = design @ [fit["slope"], fit["intercept"]]
        fitted = np.exp(-np.logaddexp(0, -log_odds))
        newton_step = np.linalg.solve(
            design.T * fitted * (1 - fitted) @ design, design.T @ (fitted - targets)
        )
        assert np.abs(newton_step).max() < 1e-3, model
        assert fit["loss_after"] == pytest.approx(
            np.mean(np.logaddexp(0, log_odds) - targets * log_odds), abs=1e-9
        )
        assert fit["loss_before"] == pytest.approx(
            np.mean(np.logaddexp(0, design[:, 0]) - targets * design[:, 0]), abs=1e-9
        )
        assert fit["loss_after"] <= fit["loss_before"]


def test_confusion_matrices_round_trip_through_json(spark, awkward_dir, tmp_path):
    matrices = {
        row.model: row.matrix
        for row in evaluation.binary_confusion_matrices(
            spark, awkward_dir, tmp_path
        ).collect()
    }
    assert (
        json.loads((tmp_path / "evaluation/confusion_matrices.json").read_text())
        == matrices
    )


def test_evaluation_report_overwrites_existing_report(spark, awkward_dir, tmp_path):
    (tmp_path / "evaluation").mkdir()
    (tmp_path / "evaluation/report.md").write_text("stale\n" * 1000)
    lines = [
        row.line
        for row in evaluation.evaluation_report(spark, awkward_dir, tmp_path)
        .orderBy("line_no")
        .collect()
    ]
    report = (tmp_path / "evaluation/report.md").read_text()
    assert "\n".join(lines) in report and "stale" not in report
    assert (
        "| model | tn | fp | fn | tp |" in report
        and "| cluster_label | care_priority |" in report
    )
    assert len(read_rows(tmp_path / "evaluation/roc_points")) == len(
        run_sql(awkward_dir, evaluation_sql.ROC_POINTS)
    )


def test_champion_selection_promotes_release_and_writes_reports(
    spark, awkward_dir, tmp_path
):
    comparison_df = evaluation.select_champion_model(spark, awkward_dir, tmp_path)
    champion = comparison_df.filter("is_champion").first()
    current_model = json.loads((tmp_path / "current_risk_model.json").read_text())
    assert (current_model["release_id"], current_model["kind"]) == (
        champion.release_id,
        champion.kind,
    )
    assert len(read_rows(tmp_path / "champion/top_features")) == 15
    for curve_table in ("roc_points", "precision_recall_points"):
        assert (
            len(
                {
                    (row["release_id"], row["kind"])
                    for row in read_rows(tmp_path / "champion" / curve_table)
                }
            )
            == 5
        )
    assert (
        f"of release {champion.release_id}."
        in (tmp_path / "champion/report.md").read_text()
    )


def test_champion_selection_handles_many_releases(spark, tmp_path):
    releases = [
        samples.make_small_release(release_id, coefficients=[-1.0, 0.0, 0.0])
        for release_id in range(1, 101)
    ]
    data_dir = write_tables(
        tmp_path,
        patients=samples.patients(40),
        model_releases=[*releases, samples.make_small_release(101)],
    )
    comparison = collect_by_key(
        evaluation.select_champion_model(spark, data_dir), "release_id"
    )
    assert [row["is_champion"] for row in comparison.values()] == [False] * 100 + [True]


def test_severity_evaluation_records_champion_model(spark, awkward_dir, tmp_path):
    champion = (
        readings.evaluate_severity_models(spark, awkward_dir, tmp_path)
        .filter("is_champion")
        .first()
    )
    evaluation_dir = tmp_path / "severity_evaluation"
    assert (
        json.loads((evaluation_dir / "current_image_model.json").read_text())
        == champion.asDict()
    )
    assert len(read_rows(evaluation_dir / "confusion_matrices")) == 3
    assert (
        f"{champion.model} has the best macro F1."
        in (evaluation_dir / "report.md").read_text()
    )
