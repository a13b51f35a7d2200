"""Self-join documents on the Jaccard similarity of their word shingles.

Exact duplicates are collapsed into one text first. An LSH forest then generates candidates, which are verified
exactly. Pairs are never materialized as rows: texts that are close in the forest form blocks of bounded size, and
each task compares two blocks and returns only link counts and one edge per text. Large groups of near-duplicates
are checked against a shared template instead, which proves all links among the texts that match it.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.llm import lsh_forest
from carestrata.llm.cliques import clique_links, find_cliques
from carestrata.llm.components import connected_components
from carestrata.llm.shingles import intersection_sizes, shingle_sets
from carestrata.llm.tables import select_document_texts, limit_arrow_batch_size
from carestrata.llm.words import slice_text_batches
from carestrata.operators.keyed import salted_join, shuffle_parallelism
from carestrata.session import checkpoint

_SLICE_BYTES = 1 << 20
# Shingles per unit of block capacity. Each text uses at least one unit.
_SHINGLES_PER_PLACE = 1024
_MIN_SPLIT_SIZE = 64


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    n_words: int = 5,
    target_recall: float = 0.99999,
    n_trees: int = 32,
    block_texts: int = 512,
    seed: int = 42,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``n_links`` and ``text_id`` for each row.

    Two documents are linked if the Jaccard similarity of their shingle sets (``n_words`` lower-cased words per
    shingle) is at least ``threshold``. ``n_links`` counts the other rows linked to a row, including duplicates.
    ``class_id`` is the minimum ``doc_id`` in the connected component, and ``text_id`` the minimum with an identical
    shingle set. There are no false positives, and the expected recall is at least ``target_recall``.

    A text of fewer than ``n_words`` words is a single shingle, so it links only to exact duplicates; null and blank
    texts are duplicates of each other. A repeated row counts as another duplicate, and different texts with the
    same id get the links of one of them. Long texts are not truncated. Rows with a null id and extra columns are
    ignored. Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or not 0 < n_trees <= lsh_forest.MAX_TREES:
        raise ValueError(
            f"threshold must be above 0 and at most 1, and n_trees from 1 to {lsh_forest.MAX_TREES}."
        )
    documents = select_document_texts(docs)
    with limit_arrow_batch_size(docs.sparkSession):
        signatures = checkpoint(_compute_signatures(documents, n_words, n_trees, seed))
    texts = checkpoint(
        signatures.groupBy("digest").agg(
            F.min("doc_id").alias("text_id"),
            F.count("*").alias("n_rows"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("leaves").alias("leaves"),
        )
    )
    depth = lsh_forest.choose_depth(texts, threshold, target_recall, n_trees)
    nodes = checkpoint(lsh_forest.shared_nodes(texts, depth))
    with_leaders = _assign_leaders(nodes, texts)
    candidates = checkpoint(
        with_leaders.join(documents.toDF("text_id", "text"), "text_id").dropDuplicates(
            ["text_id"]
        )
    )
    with limit_arrow_batch_size(docs.sparkSession):
        cliques = checkpoint(find_cliques(candidates, n_words, threshold, seed))
    blocks = checkpoint(_assign_blocks(candidates.drop("text"), cliques, block_texts))

    probes = (
        _find_candidate_blocks(nodes, blocks)
        .join(blocks, "text_id")
        .join(candidates.select("text_id", "text"), "text_id")
    )
    block_pairs = probes.withColumns(
        {"low": F.least("block", "host"), "high": F.greatest("block", "host")}
    )
    verified_links = block_pairs.groupBy("low", "high").applyInArrow(
        lambda block_pair: _verify(block_pair, n_words, threshold),
        "text_id bigint, partner bigint, n_links bigint",
    )
    links = checkpoint(verified_links.unionByName(clique_links(cliques)))
    components = connected_components(links.select("text_id", "partner")).toDF(
        "text_id", "class_id"
    )
    degrees = links.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    text_results = (
        texts.join(components, "text_id", "left")
        .join(degrees, "text_id", "left")
        .selectExpr(
            "digest",
            "coalesce(class_id, text_id) AS class_id",
            "coalesce(n_links, 0) + n_rows - 1 AS n_links",
            "text_id",
        )
    )
    doc_results = salted_join(
        signatures.select("doc_id", "digest"), text_results, "digest", "doc_id"
    )
    return doc_results.select("doc_id", "class_id", "n_links", "text_id")


def _compute_signatures(
    documents: DataFrame, n_words: int, n_trees: int, seed: int
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            sets = shingle_sets(batch["text"], n_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": [
                        hashlib.blake2b(shingles, digest_size=16).digest()
                        for shingles in sets
                    ],
                    "n_shingles": list(map(len, sets)),
                    "leaves": lsh_forest.compute_leaves(sets, n_trees, seed),
                }
            )

    return documents.mapInArrow(
        hash_batches,
        "doc_id bigint, digest binary, n_shingles bigint, leaves array<bigint>",
    )


def _assign_leaders(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Assign each candidate a ``leader``: the minimum ``text_id`` across its LSH nodes.

    ``n_followers`` is the size of the leader's group. Near-duplicates usually get the same leader.
    """
    leaders = nodes.groupBy("node").agg(F.min("text_id").alias("leader"))
    members = (
        salted_join(nodes, leaders, "node", "text_id")
        .groupBy("text_id")
        .agg(F.min("leader").alias("leader"))
    )
    members = checkpoint(
        members.join(texts.select("text_id", "n_rows", "n_shingles"), "text_id")
    )
    group_sizes = members.groupBy("leader").agg(F.count("*").alias("n_followers"))
    return salted_join(members, group_sizes, "leader", "text_id")


def _assign_blocks(
    candidates: DataFrame, cliques: DataFrame, block_texts: int
) -> DataFrame:
    """Assign each candidate to one block, returning ``text_id``, ``n_rows``, ``clique`` (nullable) and ``block``.

    Each clique, and the remainder of each leader's group, is split into blocks of ``block_texts``. Smaller blocks
    are used if comparing two full ones would exceed the average work per task.
    """
    members = candidates.join(cliques.select("text_id", "clique"), "text_id", "left")
    members = checkpoint(members.withColumn("crowd", F.coalesce("clique", "leader")))
    weighted_size = F.sum(
        F.greatest(F.col("n_shingles") / _SHINGLES_PER_PLACE, F.lit(1))
    )
    groups = members.groupBy("crowd").agg(weighted_size.alias("size"))
    size = F.col("size")
    work_per_task = (
        groups.agg(F.sum(size * size / 2)).first()[0] or 1
    ) / shuffle_parallelism(members)
    block_size = min(block_texts, max(math.sqrt(work_per_task), _MIN_SPLIT_SIZE))
    groups = groups.select("crowd", F.ceil(size / block_size).alias("n_blocks"))
    block = F.xxhash64("crowd", F.pmod(F.xxhash64("text_id"), F.col("n_blocks")))
    return salted_join(members, groups, "crowd", "text_id").select(
        "text_id", "n_rows", "clique", block.alias("block")
    )


def _find_candidate_blocks(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each ``text_id`` with every block (``host``), including its own, where another text shares a node with it.

    Pairs within a node are generated between blocks rather than texts, skipping blocks of the same clique: each
    node has one ``side`` key per clique and one for all other blocks. Every collected list holds texts from a
    single block, so its size is bounded.
    """
    node_blocks = nodes.join(blocks, "text_id").groupBy("node", "block", "clique")
    node_blocks = checkpoint(
        node_blocks.agg(F.collect_list("text_id").alias("text_ids"))
    )
    side_key = F.xxhash64("node", "clique")
    target_blocks = node_blocks.select(
        "node", side_key.alias("side"), F.col("block").alias("host")
    )
    block_sides = salted_join(
        node_blocks, target_blocks.select("node", "side").distinct(), "node", "block"
    )
    block_sides = block_sides.filter(
        F.col("clique").isNull() | (F.col("side") != side_key)
    )
    block_pairs = salted_join(block_sides, target_blocks.drop("node"), "side", "block")
    probes = block_pairs.filter("host != block OR size(text_ids) > 1").groupBy(
        "block", "host"
    )
    probes = probes.agg(
        F.array_distinct(F.flatten(F.collect_set("text_ids"))).alias("text_ids")
    )
    return probes.select(F.explode("text_ids").alias("text_id"), "host")


def _verify(block_pair: pa.Table, n_words: int, threshold: float) -> pa.Table:
    """Find links between two blocks, or within one, using exact Jaccard similarity.

    Each pair of texts is compared in at most one block pair, so link counts can be summed.
    """
    ids, first_indices = np.unique(block_pair["text_id"].to_numpy(), return_index=True)
    block, low, high, n_rows = (
        block_pair[name].to_numpy()[first_indices]
        for name in ("block", "low", "high", "n_rows")
    )
    sets = shingle_sets(
        block_pair["text"].take(first_indices).combine_chunks(), n_words
    )
    sizes = np.array(list(map(len, sets)))
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    n_shared = intersection_sizes(sets, left, right)
    is_linked = np.zeros((len(ids), len(ids)), bool)
    is_linked[np.ix_(left, right)] = (
        n_shared / (sizes[left, None] + sizes[right] - n_shared) >= threshold
    )
    is_linked |= is_linked.T
    np.fill_diagonal(is_linked, False)
    n_links = is_linked @ n_rows
    has_links = n_links > 0
    return pa.table(
        {
            "text_id": ids[has_links],
            "partner": ids[_component_roots(is_linked)][has_links],
            "n_links": n_links[has_links],
        }
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum row index in each row's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
