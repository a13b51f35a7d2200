"""Tests for tree ensemble hyperparameter search and comparison of the best models with the baseline."""

import json

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from carestrata.operators import risk_models
from carestrata.operators.risk_models import score_risk
from carestrata.operators.search import (
    FULL_SEARCH,
    build_estimator,
    sample_hyperparameters,
)
from carestrata.plans import tuning
from carestrata.plans.preparation import prepare_cohort
from carestrata.sources.workspace import Workspace
from tests.support import column, pairwise_auc, collect_rows


def compute_auc(model, df) -> float:
    predictions = collect_rows(score_risk(model, df))
    return pairwise_auc(
        column(predictions, "label"), column(predictions, "probability")
    )


@pytest.mark.parametrize("family", FULL_SEARCH)
def test_sampled_trials_are_distinct_and_span_search_space(spark, family):
    trials = sample_hyperparameters(FULL_SEARCH, family, tuning.TRIALS)
    assert trials == sample_hyperparameters(FULL_SEARCH, family, tuning.TRIALS)
    assert len({json.dumps(params | {"n_estimators": None}) for params in trials}) == 30
    assert set(column(trials, "n_estimators")) == set(range(100, 401, 50))
    min_depth, max_depth = {
        "random_forest": (5, 20),
        "boosted_depthwise": (3, 10),
        "boosted_leafwise": (3, 12),
    }[family]
    assert (column(trials, "max_depth").min(), column(trials, "max_depth").max()) == (
        min_depth,
        max_depth,
    )
    for params in trials:
        estimator = build_estimator(family, params, 1000)
        n_trees = (
            estimator.getNumTrees()
            if family == "random_forest"
            else estimator.getMaxIter()
        )
        assert n_trees == params["n_estimators"]
        assert 2 ** estimator.getMaxDepth() <= min(
            2 ** params["max_depth"], params.get("num_leaves", np.inf)
        )


def test_compare_tuned_models_uses_full_search_space(
    spark, awkward_dir, workspace, monkeypatch
):
    monkeypatch.setattr(tuning, "search_ensembles", lambda *args: args[2:])
    monkeypatch.setattr(tuning, "judge_winners", lambda *args: args[2])
    assert tuning.compare_tuned_models(spark, awkward_dir, workspace.root) == (
        FULL_SEARCH,
        30,
    )


@pytest.fixture(scope="module")
def workspace(spark, tmp_path_factory) -> Workspace:
    return Workspace.open(spark, tmp_path_factory.mktemp("tuning"))


@pytest.fixture(scope="module")
def tried(spark, awkward_dir, workspace) -> list[dict]:
    return collect_rows(
        tuning.tune_compact_ensembles(spark, awkward_dir, workspace.root, trials=2)
    )


def test_large_cohort_trials_use_histogram_based_training(
    spark, awkward_dir, workspace, tmp_path, monkeypatch
):
    monkeypatch.setitem(risk_models._BINNED_FROM_ROWS, RandomForestClassifier, 0)
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("The rows were counted one by one."),
    )
    (params,) = sample_hyperparameters(FULL_SEARCH, "random_forest", 1)
    trial = tuning.Trial(
        "random_forest", 1, params | {"n_estimators": 30, "max_depth": 3}
    )
    (aucs,) = tuning.cross_validate(
        Workspace.open(spark, tmp_path), prepare_cohort(workspace, awkward_dir), [trial]
    )
    assert len(aucs) == 5 and np.mean(aucs) > 0.8
