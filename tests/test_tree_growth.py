"""Tests for histogram-based training of ``pyspark.ml`` tree ensembles. All patients are synthetic."""

import tracemalloc

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from carestrata.operators import risk_models
from carestrata.operators.frames import local_frame
from carestrata.operators.risk_models import (
    FIT_COLUMNS,
    TrainingSet,
    fit_weighted,
    score_risk,
)
from tests.support import collect_by_key, column

NUM_ROWS = 12_000
ROWS_PER_TASK = 6000


@pytest.fixture(autouse=True)
def every_cohort_is_large(monkeypatch):
    monkeypatch.setattr(
        risk_models,
        "_BINNED_FROM_ROWS",
        dict.fromkeys(risk_models._BINNED_FROM_ROWS, 0),
    )


@pytest.fixture(scope="module")
def train(spark) -> TrainingSet:
    rng = np.random.default_rng(5)
    features = np.column_stack(
        [rng.normal(size=(NUM_ROWS, 3)), rng.integers(0, [2, 2, 5, 1], (NUM_ROWS, 4))]
    )
    labels = (
        features[:, 0] * features[:, 1]
        + features[:, 2]
        + features[:, 3]
        + rng.normal(size=NUM_ROWS)
        > 1.5
    )
    rows = [
        (f"P{i}", vector.tolist(), int(label))
        for i, (vector, label) in enumerate(zip(features, labels))
    ]
    return TrainingSet.of(
        local_frame(spark, rows, "patient_id string, features array<double>, label int")
    )


def predict_probabilities(model, training_set) -> np.ndarray:
    return column(
        collect_by_key(score_risk(model, training_set.rows), "patient_id"),
        "probability",
    )


def test_each_tree_uses_independent_bootstrap_sample_of_all_rows(
    spark, train, tmp_path
):
    forest = fit_weighted(
        RandomForestClassifier(numTrees=60, maxDepth=2, seed=1, **FIT_COLUMNS),
        train,
        ROWS_PER_TASK,
    )
    forest.stages[0].save(f"{tmp_path}/forest")
    root_nodes = (
        spark.read.parquet(f"{tmp_path}/forest/data")
        .select("nodeData.*")
        .where("id = 0")
        .toPandas()
    )
    assert root_nodes.rawCount.mean() == pytest.approx(train.size, rel=0.01)
    assert root_nodes.rawCount.std() == pytest.approx(train.size**0.5, rel=0.3)
    assert len({split["featureIndex"] for split in root_nodes.split}) > 2


def test_forest_trained_on_single_class_predicts_that_class(train):
    positives = TrainingSet.of(train.rows.where("label = 1"))
    assert (
        predict_probabilities(
            fit_weighted(RandomForestClassifier(numTrees=3, **FIT_COLUMNS), positives),
            train,
        )
        == 1
    ).all()


def test_boosting_does_not_persist_new_rdd_per_iteration(train, monkeypatch):
    persisted_rdds, original_persist = [], RDD.persist
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: persisted_rdds.append(rdd) or original_persist(rdd, level),
    )
    model = fit_weighted(
        GBTClassifier(maxIter=10, maxDepth=1, **FIT_COLUMNS), train, ROWS_PER_TASK
    )
    assert model.stages[0].getNumTrees == 10
    assert len(persisted_rdds) == 3 and not any(rdd.is_cached for rdd in persisted_rdds)
