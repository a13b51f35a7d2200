import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carestrata.llm.cliques import matches_template
from carestrata.llm.components import connected_components
from carestrata.llm.jaccard_join import jaccard_join
from carestrata.llm.lsh_forest import choose_depth, compute_leaves, match_probability
from carestrata.llm.shingles import minhash_bytes, shingle_sets
from carestrata.operators.frames import local_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    add_conflicting_columns_and_null_row,
    random_words,
)


def brute_force(rows: list[tuple], threshold: float = 0.8) -> list[tuple]:
    """Compute the expected ``doc_id``, ``class_id`` and ``n_links`` from exact pairwise Jaccard similarity."""
    row_shingles = []
    inverted_index = defaultdict(list)
    for i, (_, text) in enumerate(rows):
        words = (text or "").lower().split()
        row_shingles.append(
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        )
        for shingle in row_shingles[-1]:
            inverted_index[shingle].append(i)
    adjacency = []
    for shingles in row_shingles:
        overlap_counts = Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        )
        adjacency.append(
            [
                j
                for j, n in overlap_counts.items()
                if n / (len(shingles) + len(row_shingles[j]) - n) >= threshold
            ]
        )
    class_ids = [doc_id for doc_id, _ in rows]
    while class_ids != (
        next_class_ids := [
            min(class_ids[j] for j in neighbors) for neighbors in adjacency
        ]
    ):
        class_ids = next_class_ids
    return sorted(
        (doc_id, class_id, len(neighbors) - 1)
        for (doc_id, _), class_id, neighbors in zip(rows, class_ids, adjacency)
    )


def collect_sorted_rows(result_df) -> list[tuple]:
    return sorted(row[:3] for row in result_df.collect())


def make_near_duplicate(base_words: list[str], seed: int, n_edits: int) -> str:
    edit_positions = set(random.Random(seed).sample(range(len(base_words)), n_edits))
    return " ".join(
        f"edit{seed}" if position in edit_positions else word
        for position, word in enumerate(base_words)
    )


def test_matches_brute_force_on_dense_clusters_chains_and_edge_cases(spark):
    cluster_words = random_words(1, 150)
    chain_words = random_words(2, 400)
    long_doc_words = random_words(3, 60_000)
    distinct_words = [f"w{i}" for i in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_near_duplicate(cluster_words, seed, seed % 4) for seed in range(240)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(f"{random_text(4, 60)} {random_text(seed, 12)}" for seed in range(10, 50)),
        *(" ".join(distinct_words[:size]) for size in (104, 84, 83)),
        make_near_duplicate(long_doc_words, 1, 50),
        make_near_duplicate(long_doc_words, 2, 50),
        "ONE\n",
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts, -5), (7, texts[12])]
    docs = add_conflicting_columns_and_null_row(
        local_frame(spark, rows, "doc_id bigint, text string").repartition(3)
    )
    assert collect_sorted_rows(jaccard_join(docs, block_texts=30)) == brute_force(rows)


def test_matches_brute_force_on_connected_cliques_and_their_neighbors(spark):
    first_base = random_words(5, 200)
    bases = first_base, [*first_base[:180], *random_words(6, 20)], random_words(7, 200)
    texts = [
        make_near_duplicate(bases[seed // 130], seed, 1 + seed % 3)
        for seed in range(390)
    ]
    rows = list(enumerate([*texts, *texts[::7]]))
    docs = local_frame(spark, rows, "doc_id bigint, text string").repartition(3)
    assert collect_sorted_rows(jaccard_join(docs, block_texts=40)) == brute_force(rows)


def test_links_template_variants_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("Two texts were compared.")

    monkeypatch.setitem(jaccard_join.__globals__, "_verify", fail_if_called)
    templated_text = F.concat_ws(
        " ", F.lit(random_text(1, 100)), "id", F.lit(random_text(2, 100))
    )
    docs = spark.range(25_000, numPartitions=8).select(
        F.col("id").alias("doc_id"), templated_text.alias("text")
    )
    assert jaccard_join(docs).groupBy("class_id", "n_links").count().collect() == [
        (0, 24_999, 25_000)
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_sets_matching_a_template_meet_pairwise_similarity_threshold(threshold):
    subsets = (
        np.array(subset)
        for size in range(1, 12)
        for subset in combinations(range(11), size)
    )
    matching_sets = [
        set(subset)
        for subset in subsets
        if matches_template(subset, np.arange(8), threshold)
    ]
    assert (
        threshold
        <= min(len(a & b) / len(a | b) for a, b in combinations(matching_sets, 2))
        < threshold + 0.1
    )


def test_different_texts_with_same_doc_id_share_one_link_count(spark):
    rows = [
        (doc_id, make_near_duplicate(random_words(1, 200), seed, 1))
        for seed, doc_id in enumerate([1, 2, 2])
    ]
    assert collect_sorted_rows(
        jaccard_join(local_frame(spark, rows, "doc_id bigint, text string"))
    ) == [(1, 1, 1), *[(2, 1, 1)] * 2]


def test_minhash_signatures_estimate_jaccard_similarity():
    distinct_words = [f"w{i}" for i in range(504)]
    signature_a, signature_b = minhash_bytes(
        shingle_sets(
            pa.array([" ".join(distinct_words), " ".join(distinct_words[:404])]), 5
        ),
        4000,
        1,
    )
    assert (signature_a == signature_b).mean() == pytest.approx(0.8, abs=0.025)


def test_lsh_depth_is_reduced_only_as_needed_for_target_recall(spark):
    def compute_depth(n_edits: int) -> int:
        texts = pa.array(
            [
                make_near_duplicate(random_words(1, 1000), seed, n_edits)
                for seed in range(600)
            ]
        )
        table = pa.table(
            {
                "text_id": range(len(texts)),
                "leaves": compute_leaves(shingle_sets(texts, 5), 32, 1),
            }
        )
        return choose_depth(spark.createDataFrame(table), 0.8, 0.99999, 32)

    assert (compute_depth(n_edits=1), compute_depth(n_edits=10)) == (7, 5)
    assert match_probability(0.8, 5, 32) >= 0.99999 > match_probability(0.8, 6, 32)


def test_dense_cluster_does_not_increase_lsh_depth_for_less_similar_pairs(spark):
    cluster_texts = [
        make_near_duplicate(random_words(1, 1000), seed, 1) for seed in range(2000)
    ]
    pair_texts = [
        random_text(seed, size) for seed in range(2, 22) for size in (204, 168)
    ]
    texts = pa.array(cluster_texts + pair_texts)
    table = pa.table(
        {
            "text_id": range(len(texts)),
            "leaves": compute_leaves(shingle_sets(texts, 5), 32, 1),
        }
    )
    assert choose_depth(spark.createDataFrame(table), 0.8, 0.99999, 32) == 5


def test_connected_components_on_long_path_and_star_graph(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (700, 700),
    ]
    components = dict(
        connected_components(local_frame(spark, edges, "a bigint, b bigint")).collect()
    )
    assert components == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )


@pytest.mark.parametrize("texts", [[], ["alone"]])
def test_handles_empty_and_single_document_corpora(spark, texts):
    assert collect_sorted_rows(jaccard_join(documents(spark, texts))) == brute_force(
        list(enumerate(texts))
    )
