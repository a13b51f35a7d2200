"""Exact top-k inner product search with term-at-a-time scoring.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. For each (block, shard)
pair, a task builds an inverted index of the shard, accumulates each query's weighted postings into a dense score
array, and selects the top k with a partial sort. The results from all shards are then merged per query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestrata.session import run_concurrently

_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_INT64_LIMITS = np.iinfo(np.int64)
_MIN_SHARD_ROWS = 1024
# Terms in more than this fraction of a shard's rows use dense arrays, which are faster to add than indexed writes.
_DENSITY_THRESHOLD = 1 / 8


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` to a sparse vector of floor(scale * x).

    Returns ``vec_id``, ``terms`` (indices) and ``weights``. Rows with a null ID, a null vector, or a null or
    non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    entries = F.transform(
        "embedding",
        lambda x, term: F.struct(
            term.alias("term"), F.floor(x.cast("double") * scale).alias("weight")
        ),
    )
    sparse = vectors.filter(F.col("vec_id").isNotNull() & is_finite).select(
        "vec_id", F.filter(entries, lambda entry: entry["weight"] != 0).alias("entries")
    )
    return sparse.select(
        "vec_id",
        F.col("entries.term").alias("terms"),
        F.col("entries.weight").alias("weights"),
    )


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 32_768
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank`` (1-based), ``vec_id`` and integer ``score``.

    Both inputs are sparse vectors: ``vec_id``, distinct integer ``terms`` and matching integer ``weights``. Every
    candidate is scored except the one with the query's own ID; those with no shared terms score 0. Ties are broken
    by ascending ``vec_id``, and all candidates are returned if there are fewer than ``k``. Rows with a null are
    dropped, duplicate rows count once, and scores are clamped to the int64 range. Extra columns are ignored, and
    the result is empty if either input is. Each task holds about ``block_rows`` rows from each input.
    """
    queries, candidates = (
        df.select("vec_id", "terms", "weights").dropna() for df in (queries, candidates)
    )
    spark = candidates.sparkSession
    n_queries, n_candidates = run_concurrently(spark, queries.count, candidates.count)
    n_blocks = max(math.ceil(n_queries / block_rows), 1)
    min_shards = min(
        spark.sparkContext.defaultParallelism // n_blocks,
        n_candidates // _MIN_SHARD_ROWS,
    )
    n_partitions = {
        "block": n_blocks,
        "shard": max(math.ceil(n_candidates / block_rows), min_shards, 1),
    }

    def partition_and_replicate(
        df: DataFrame, partition_col: str, replication_col: str
    ):
        return df.select(
            F.col("vec_id").cast("bigint").alias("id"),
            F.col("terms").alias("term_list"),
            F.col("weights").cast("array<bigint>").alias("weight_list"),
            F.pmod(F.hash("vec_id"), F.lit(n_partitions[partition_col])).alias(
                partition_col
            ),
            F.explode(
                F.sequence(F.lit(0), F.lit(n_partitions[replication_col] - 1))
            ).alias(replication_col),
        ).groupBy("block", "shard")

    hits = (
        partition_and_replicate(queries, "block", "shard")
        .cogroup(partition_and_replicate(candidates, "shard", "block"))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class _SparseRows:
    """Sparse vectors in COO format (parallel row index, term and weight arrays), deduplicated and sorted by ID."""

    def __init__(self, table: pa.Table):
        self.ids, first_indices = np.unique(table["id"].to_numpy(), return_index=True)
        terms, weights = (
            table[name].take(first_indices).combine_chunks()
            for name in ("term_list", "weight_list")
        )
        self.rows = pc.list_parent_indices(terms).to_numpy()
        self.terms = terms.flatten().to_numpy()
        self.weights = weights.flatten().to_numpy()

    def norm_bound(self) -> int:
        """Return a strict upper bound on the L2 norm of any row."""
        return (
            int(
                1.01
                * np.sqrt(
                    np.bincount(self.rows, self.weights.astype(float) ** 2).max(
                        initial=0
                    )
                )
            )
            + 1
        )

    def postings(
        self, score_dtype: np.dtype
    ) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
        """Build an inverted index that maps each term to its row indices and weights."""
        order = np.argsort(self.terms, kind="stable")
        terms, starts = np.unique(self.terms[order], return_index=True)
        postings = {}
        for term, entry_indices in zip(terms.tolist(), np.split(order, starts[1:])):
            rows = self.rows[entry_indices]
            weights = self.weights[entry_indices].astype(score_dtype)
            if len(rows) > _DENSITY_THRESHOLD * len(self.ids):
                dense = np.zeros(len(self.ids), score_dtype)
                dense[rows] = weights
                rows, weights = slice(None), dense
            postings[term] = rows, weights
        return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, highest score first, breaking ties by lower index."""
    cutoff_index = max(len(scores) - k, 0)
    candidate_indices = np.flatnonzero(
        scores >= np.partition(scores, cutoff_index)[cutoff_index]
    )
    return candidate_indices[np.argsort(-scores[candidate_indices], kind="stable")[:k]]


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return _HIT_SCHEMA.empty_table()
    queries = _SparseRows(block)
    candidates = _SparseRows(shard)
    # Partial sums are bounded by the product of the two norms, so the narrowest dtype that fits it can't overflow.
    score_dtype = np.min_scalar_type(-queries.norm_bound() * candidates.norm_bound())
    postings = candidates.postings(score_dtype)
    offsets = np.searchsorted(queries.rows, np.arange(len(queries.ids) + 1))
    hits = {name: [] for name in _HIT_SCHEMA.names}
    for query_id, start, stop in zip(queries.ids.tolist(), offsets, offsets[1:]):
        scores = np.zeros(len(candidates.ids), score_dtype)
        for term, weight in zip(
            queries.terms[start:stop].tolist(), queries.weights[start:stop].tolist()
        ):
            if term in postings:
                rows, weights = postings[term]
                scores[rows] += weight * weights
        top_rows = _top_k_indices(scores, k + 1)
        top_rows = top_rows[candidates.ids[top_rows] != query_id][:k]
        hits["query_id"] += [query_id] * len(top_rows)
        hits["vec_id"] += candidates.ids[top_rows].tolist()
        hits["score"] += [
            min(max(score, _INT64_LIMITS.min), _INT64_LIMITS.max)
            for score in scores[top_rows].tolist()
        ]
    return pa.table(hits, _HIT_SCHEMA)
