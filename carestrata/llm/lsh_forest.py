"""MinHash LSH forest (Bawa, Condie and Ganesan, 2005) stored as a single sorted table.

Each text has one leaf per tree: a 64-bit integer made of the tree index and seven MinHash bytes. The sorted leaves
represent the prefix tries, and a node at depth d is a run of leaves in one tree that share d leading MinHash bytes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.llm.shingles import minhash_bytes

MAX_DEPTH = 7
MAX_TREES = 256
# Pseudo-count of links at the threshold, added to the observed links so a small sample can't justify a long prefix.
_ASSUMED_LINKS = 100
# Pairs whose estimated similarity is up to this far below the threshold may still be links.
_ESTIMATE_MARGIN = 0.05


def compute_leaves(sets: Sequence[np.ndarray], n_trees: int, seed: int) -> pa.Array:
    """Return a list of leaves, one per tree, for each shingle set."""
    signatures = minhash_bytes(sets, n_trees * MAX_DEPTH, seed).reshape(
        len(sets), n_trees, MAX_DEPTH
    )
    paths = np.insert(signatures, 0, np.arange(n_trees), axis=2)
    leaves = np.ascontiguousarray(paths).view(">i8").astype(np.int64).ravel()
    return pa.ListArray.from_arrays(
        np.arange(len(sets) + 1, dtype=np.int32) * n_trees, leaves
    )


def match_probability(
    similarity: float | np.ndarray, depth: int, n_trees: int
) -> float | np.ndarray:
    """Return the probability that two sets with this Jaccard similarity share a node at ``depth`` in any tree."""
    return 1 - (1 - similarity**depth) ** n_trees


def choose_depth(
    texts: DataFrame, threshold: float, target_recall: float, n_trees: int
) -> int:
    """Return the longest prefix length whose estimated recall on this corpus meets ``target_recall``.

    Recall at each depth is estimated from the similarity distribution of the links observed in the first tree.
    Highly similar duplicates allow long prefixes, which produce few false candidates. Both the average recall and
    that of the least similar observed link must meet the target, so a large near-duplicate group can't mask that link.
    The search always stops at the depth where a pair exactly at the threshold meets the target.
    """
    depths = range(MAX_DEPTH, 0, -1)
    safe_depth = next(
        (
            d
            for d in depths
            if match_probability(threshold, d, n_trees) >= target_recall
        ),
        None,
    )
    if safe_depth is None:
        raise ValueError(
            f"{n_trees} trees can't reach a recall of {target_recall} at a similarity of {threshold}."
        )
    similarities, n_pairs = _estimate_similarity_distribution(texts, safe_depth)
    is_link = similarities >= threshold - _ESTIMATE_MARGIN
    similarities = np.append(
        np.maximum(similarities[is_link] - _ESTIMATE_MARGIN, threshold), threshold
    )
    # A single tree finds a link with probability similarity ** depth, so apply inverse probability weighting.
    n_links = np.append(n_pairs[is_link], _ASSUMED_LINKS) / similarities**safe_depth
    for depth in range(MAX_DEPTH, safe_depth, -1):
        recalls = match_probability(similarities, depth, n_trees)
        min_observed_recall = recalls[:-1].min(initial=1)
        if (
            min(min_observed_recall, np.average(recalls, weights=n_links))
            >= target_recall
        ):
            return depth
    return safe_depth


def shared_nodes(texts: DataFrame, depth: int) -> DataFrame:
    """Return ``text_id`` and ``node`` for every node at ``depth`` with multiple texts, plus a few singleton nodes.

    Range partitioning spreads a skewed node across many tasks.
    """

    def filter_shared_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, sizes = _find_runs(batch["node"].to_numpy())
            is_shared = sizes > 1
            # Always keep the first and last nodes, since they may continue in another batch.
            is_shared[[0, -1]] = True
            yield batch.filter(np.repeat(is_shared, sizes))

    leaves = texts.select("text_id", F.explode("leaves").alias("leaf"))
    nodes = leaves.select(
        "text_id", F.shiftright("leaf", 8 * (MAX_DEPTH - depth)).alias("node")
    )
    return _range_partition_and_sort(nodes, "node").mapInArrow(
        filter_shared_nodes, "text_id bigint, node bigint"
    )


def _range_partition_and_sort(df: DataFrame, key: str) -> DataFrame:
    return df.repartitionByRange(key, "text_id").sortWithinPartitions(key, "text_id")


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return starts, np.diff(starts, append=len(values))


def _estimate_similarity_distribution(
    texts: DataFrame, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return estimated similarities and their pair counts for texts that share a node in the first tree.

    Each leaf is compared with the leaf offset by half the node's size, and weighted by its share of the node's pairs.
    """

    def compare_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = _find_runs(batch["leaf"].to_numpy() >> 8 * (MAX_DEPTH - depth))
            starts, sizes = (np.repeat(values, runs[1]) for values in runs)
            rows = np.flatnonzero(sizes > 1)
            starts, sizes = starts[rows], sizes[rows]
            paired_rows = starts + (rows - starts + sizes // 2) % sizes
            paths = batch["leaves"].flatten().to_numpy().astype(">i8").view(np.uint8)
            signatures = paths.reshape(batch.num_rows, -1, 1 + MAX_DEPTH)[:, :, 1:]
            match_rate = (signatures[rows] == signatures[paired_rows]).mean(axis=(1, 2))
            yield pa.record_batch(
                {"similarity": match_rate, "n_pairs": (sizes - 1) / 2}
            )

    first_tree = _range_partition_and_sort(
        texts.select("text_id", "leaves", F.col("leaves")[0].alias("leaf")), "leaf"
    )
    estimates = first_tree.mapInArrow(
        compare_signatures, "similarity double, n_pairs double"
    )
    similarities, n_pairs = (
        estimates.groupBy("similarity").sum("n_pairs").toArrow().columns
    )
    return similarities.to_numpy(), n_pairs.to_numpy()
