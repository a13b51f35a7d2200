"""Tests for serving the latest promoted model release. All patients and releases are synthetic."""

import math

import pytest

from carestrata.operators import attribution, ranking
from carestrata.operators.release import score_with_releases
from carestrata.plans import evaluation
from carestrata.sources.releases import load_latest_release
from carestrata.sources.tables import read_table
from tests import samples
from tests.support import read_rows, write_tables

# A single split on age, which is not predictive of the label for these patients.
STUMP = [
    {"tree": 0, "node": 0, "feature": 1, "threshold": 1.0, "cover": 2},
    {"tree": 0, "node": 1, "leaf": -math.log(3), "cover": 1},
    {"tree": 0, "node": 2, "leaf": 5.0, "cover": 1},
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    patients = [
        {
            "patient_id": f"P{i}",
            **samples.baseline_form_inputs(hba1c=6.0 + i),
            "high_risk_complication": i // 2,
        }
        for i in range(4)
    ]
    form = {
        "assessment_id": 1,
        "submitted_at": samples.START,
        **samples.baseline_form_inputs(hba1c=9.0, age=60),
    }
    releases = [
        samples.make_small_release(1),
        samples.make_small_release(2, coefficients=[-1.0, 0.0, 0.0], trees=STUMP),
    ]
    assessments = [form, form, form | {"assessment_id": 2, "age": 17}]
    return write_tables(
        tmp_path / "data",
        patients=patients,
        assessments=assessments,
        model_releases=releases,
    )


def test_champion_selection_sorts_scores_once(spark, data_dir, tmp_path, monkeypatch):
    sort_calls = []
    original_sort = ranking._running_in_band
    monkeypatch.setattr(
        ranking,
        "_running_in_band",
        lambda *args: sort_calls.append(1) or original_sort(*args),
    )
    metrics = evaluation.select_champion_model(spark, data_dir, tmp_path).collect()
    expected_aucs = {(1, "linear"): 1.0, (2, "linear"): 0.0, (2, "trees"): 0.5}
    assert (
        len(sort_calls) == 1
        and {(row.release_id, row.kind): row.roc_auc for row in metrics}
        == expected_aucs
    )
    roc_endpoints = [
        row
        for row in read_rows(tmp_path / "champion/roc_points")
        if row["tpr"] == row["fpr"] == 1
    ]
    assert {
        (row["release_id"], row["kind"]): row["area"] for row in roc_endpoints
    } == expected_aucs


def test_scoring_and_attribution_each_evaluate_trees_once(spark, data_dir, capsys):
    patients_df = read_table(spark, data_dir, "patients")
    release = load_latest_release(spark, data_dir)
    attributions_df = attribution.explain_release(
        release.encode(patients_df), release, "trees"
    )
    scores_df = score_with_releases(patients_df, [release], "patient_id")
    ranked_features_df = attribution.rank_features(
        attributions_df, release.feature_names
    )
    for df, expected_count in ((scores_df, 8), (ranked_features_df, 3)):
        df.explain()
        assert capsys.readouterr().out.count("ArrowEvalPython") == 1
        assert len(df.collect()) == expected_count
