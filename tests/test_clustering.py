"""Test segmentation against exact NumPy reference implementations."""

import json

import numpy as np
import pytest
from carestrata.plans import preparation, scoring_sql, segments
from tests.support import collect_by_key, column, run_sql


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.stack(
        [((points - center) ** 2).sum(axis=1) for center in centers], axis=1
    )


def lloyd(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, int]:
    for n_iter in range(1, 301):
        labels = (
            ((centers**2).sum(axis=1) - 2 * points @ centers.T).round(9).argmin(axis=1)
        )
        new_centers = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else center
                for i, center in enumerate(centers)
            ]
        )
        centers, center_shift = new_centers, ((new_centers - centers) ** 2).sum()
        if center_shift <= 1e-4:
            break
    return centers, n_iter


def sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    squared_norms = (points**2).sum(axis=1)
    membership = labels[:, None] == np.unique(labels)
    distance_sums = (
        np.sqrt(
            np.maximum(
                squared_norms[:, None] + squared_norms - 2 * points @ points.T, 0
            )
        )
        @ membership
    )
    n_other_members = membership @ membership.sum(axis=0) - 1
    intra_dist = distance_sums[membership] / np.maximum(n_other_members, 1)
    inter_dist = np.where(
        membership, np.inf, distance_sums / membership.sum(axis=0)
    ).min(axis=1)
    return np.where(
        n_other_members > 0,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("clustering")


@pytest.fixture(scope="module")
def points(spark, cohort_dir, out_dir) -> np.ndarray:
    return column(
        collect_by_key(
            preparation.prepare_features(spark, cohort_dir, out_dir), "patient_id"
        ),
        "features",
    )


@pytest.fixture(scope="module")
def best_inertia(points) -> dict[int, float]:
    """The lowest inertia over ten converged k-means restarts for each k."""
    rng = np.random.default_rng(4)

    def run_kmeans(k: int) -> float:
        centers, _ = lloyd(points, rng.choice(points, k, replace=False))
        return squared_distances(points, centers).min(axis=1).sum()

    return {k: min(run_kmeans(k) for _ in range(10)) for k in range(2, 11)}


@pytest.mark.parametrize("tables", ["awkward_dir", "cohort_dir"])
def test_refined_centroids_and_silhouettes_match_numpy_reference(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    points = column(run_sql(data_dir, scoring_sql.ENCODED_PATIENTS), "vector")
    saved_centers = column(
        collect_by_key(
            run_sql(data_dir, scoring_sql.LATEST_RELEASE)[0]["segments"], "cluster_id"
        ),
        "centroid",
    )

    centers, n_iter = lloyd(points, saved_centers)
    distances = squared_distances(points, centers)
    refined = collect_by_key(
        segments.refine_segment_centroids(spark, data_dir), "cluster_id"
    )
    np.testing.assert_allclose(column(refined, "centroid"), centers, atol=1e-9)
    np.testing.assert_allclose(
        column(refined, "inertia"),
        np.bincount(
            distances.argmin(axis=1), distances.min(axis=1), len(saved_centers)
        ),
    )
    assert set(column(refined, "rounds")) == {n_iter}

    labels = squared_distances(points, saved_centers).argmin(axis=1)
    expected = silhouettes(points, labels)
    actual = collect_by_key(segments.segment_silhouette(spark, data_dir), "cluster_id")
    assert list(actual) == np.unique(labels).tolist()
    for cluster_id, row in actual.items():
        assert row["n_patients"] == (labels == cluster_id).sum()
        assert row["silhouette"] == pytest.approx(
            expected[labels == cluster_id].mean(), abs=0.005
        )
        assert row["overall_silhouette"] == pytest.approx(expected.mean(), abs=0.005)
