"""Tests for Shapley values, checked against a brute-force reference, and for the care plan job outputs."""

import math
from itertools import combinations

import numpy as np
import pytest

from carestrata.plans import scoring, scoring_sql
from carestrata.sources.workspace import MissingModelError
from carestrata.streaming.jobs import stream_care_plans
from tests import samples
from tests.support import collect_by_key, read_rows, run_sql, write_tables


def expected_score(
    nodes: dict, vector: list[float], known_features: tuple[int, ...]
) -> float:
    def score_subtree(tree_id: int, node_id: int) -> float:
        node = nodes[tree_id, node_id]
        if "leaf" in node:
            return node["leaf"]
        if node["feature"] in known_features:
            return score_subtree(
                tree_id,
                2 * node_id
                + (1 if vector[node["feature"]] <= node["threshold"] else 2),
            )
        return (
            sum(
                score_subtree(tree_id, child_id) * nodes[tree_id, child_id]["cover"]
                for child_id in (2 * node_id + 1, 2 * node_id + 2)
            )
            / node["cover"]
        )

    return sum(score_subtree(tree_id, 0) for tree_id, node_id in nodes if node_id == 0)


@pytest.mark.parametrize("n_patients", [2, 60])
def test_tree_attributions_match_brute_force_shapley_values(
    spark, tmp_path, n_patients
):
    release = samples.make_release(9)
    nodes = {(node["tree"], node["node"]): node for node in release["trees"]}
    split_features = sorted(
        {node["feature"] for node in release["trees"] if "feature" in node}
    )
    subsets = [
        subset
        for size in range(len(split_features) + 1)
        for subset in combinations(split_features, size)
    ]
    data_dir = write_tables(
        tmp_path, patients=samples.patients(n_patients), model_releases=[release]
    )
    attributions = collect_by_key(
        scoring.tree_attributions(spark, data_dir), "patient_id"
    )
    assert len(attributions) == n_patients
    for patient in run_sql(data_dir, scoring_sql.ENCODED_PATIENTS):
        payoff = {
            subset: expected_score(nodes, patient["vector"], subset)
            for subset in subsets
        }
        shapley_values = np.zeros(33)
        for subset in subsets:
            for feature in set(split_features) - set(subset):
                contribution = (
                    payoff[tuple(sorted((*subset, feature)))] - payoff[subset]
                )
                shapley_values[feature] += (
                    contribution
                    / len(split_features)
                    / math.comb(len(split_features) - 1, len(subset))
                )
        row = attributions[patient["patient_id"]]
        np.testing.assert_allclose(row["attributions"], shapley_values, atol=1e-12)
        assert (row["base_value"], row["log_odds"]) == pytest.approx(
            (payoff[()], payoff[tuple(split_features)])
        )


def test_tree_attributions_are_empty_for_release_without_trees(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        patients=samples.patients(3),
        model_releases=[samples.make_release(1, with_trees=False)],
    )
    assert scoring.tree_attributions(spark, data_dir).isEmpty()


def test_each_assessment_is_scored_or_rejected_exactly_once_after_rerun(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        scoring.score_care_plans(spark, awkward_dir, tmp_path)
    care_plans, rejected = (
        collect_by_key(read_rows(tmp_path / "scoring" / name), "assessment_id")
        for name in ("care_plans", "rejected")
    )
    assert sorted([*care_plans, *rejected]) == list(range(300))
    assert all(row["violations"] for row in rejected.values())


@pytest.mark.parametrize("job", [scoring.score_care_plans, stream_care_plans])
@pytest.mark.parametrize(
    "tables", [{}, {"model_releases": []}], ids=["no table", "empty table"]
)
def test_scoring_raises_without_model_release(spark, tmp_path, job, tables):
    with pytest.raises(MissingModelError, match="no saved model release"):
        job(spark, write_tables(tmp_path, assessments=samples.assessments(3), **tables))
