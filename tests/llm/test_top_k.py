import math

import numpy as np
import pytest
from carestrata.llm.top_k import quantize, top_k_search
from carestrata.operators.frames import local_frame
from tests.llm.corpus import add_conflicting_columns_and_null_row

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force(vectors: dict, query_stride: int, k: int) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(256 * float(np.float32(x))) for x in vector]
        for vec_id, vector in vectors.items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    hits = []
    for query_id in sorted(
        vec_id for vec_id in quantized if vec_id % query_stride == 0
    ):
        candidate_ids = quantized.keys() - {query_id}
        scored = sorted(
            (
                -sum(a * b for a, b in zip(quantized[query_id], quantized[vec_id])),
                vec_id,
            )
            for vec_id in candidate_ids
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return hits


def search(spark, rows, query_stride: int, k: int, **options) -> list[tuple]:
    sparse_df = quantize(
        add_conflicting_columns_and_null_row(
            local_frame(spark, rows, VECTORS_SCHEMA), "vec_id"
        )
    )
    return sorted(
        map(
            tuple,
            top_k_search(
                sparse_df.filter(f"vec_id % {query_stride} = 0"),
                sparse_df,
                k,
                **options,
            ).collect(),
        )
    )


@pytest.mark.parametrize("density", [0.04, 1.0])
def test_sharded_search_matches_brute_force_with_ties_and_edge_cases(spark, density):
    rng = np.random.default_rng(5)
    vectors = dict(
        enumerate(
            (
                rng.integers(-2, 3, (150, 30)) * (rng.random((150, 30)) < density) / 4
            ).tolist(),
            -30,
        )
    )
    edge_cases = [
        None,
        [],
        [0.0] * 30,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [-0.001],
        [1e6] * 30,
        [0.5] * 40,
    ]
    vectors |= dict(zip(range(120, 200, 3), edge_cases))
    rows = [*vectors.items(), (0, vectors[0]), (1, vectors[1])]
    assert search(spark, rows, 3, 4, block_rows=20) == brute_force(vectors, 3, 4)


def test_large_components_do_not_lose_precision(spark):
    vectors = {0: [1e12, 1.0], 1: [0.5, 0.25], 2: [0.5, 0.5]}
    assert search(spark, vectors.items(), 50, 5) == brute_force(vectors, 50, 5)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_hits_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 50, 5) == []
