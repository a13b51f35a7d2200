"""Multi-pass aggregation over a vector column, for iterative algorithms that ``pyspark.ml`` doesn't provide."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from carestrata.functions.matrices import to_matrix

BLOCK_ROWS = 2048
_MERGE_FAN_IN = 32
_MAX_ROWS_PER_TASK = 2_500_000


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            block = to_matrix(batch.column(0).slice(start, BLOCK_ROWS)).astype(
                np.float64
            )
            yield pa.record_batch({"rows": [len(block)], "values": [block.tobytes()]})


def _unpack(packed: Row) -> np.ndarray:
    return np.frombuffer(packed["values"]).reshape(packed["rows"], -1)


def add_up(left, right):
    """Add two arrays, or two identically nested lists of arrays, element-wise."""
    if isinstance(left, (list, tuple)):
        return [add_up(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


def tree_reduce(partials: RDD, merge: Callable = add_up):
    """Tree-reduce fixed-size partial aggregates so no single node receives them all. Return None for an empty RDD."""

    def merge_nullable(left, right):
        return right if left is None else left if right is None else merge(left, right)

    depth = math.ceil(math.log(max(partials.getNumPartitions(), 2), _MERGE_FAN_IN))
    return partials.treeAggregate(None, merge_nullable, merge_nullable, depth)


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of exactly ``batch_size``. The last batch may be smaller."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows >= batch_size:
            yield from buffer.slice(0, batch_size).combine_chunks().to_batches()
            buffer = buffer.slice(batch_size)
    if buffer is not None and buffer.num_rows:
        yield from buffer.combine_chunks().to_batches()


@contextmanager
def cached_blocks(
    rows: DataFrame, n_rows: int, block_rows: int, convert: Callable
) -> Iterator[RDD]:
    """Yield a cached RDD of ``convert(batch, block_id)`` for every ``block_rows`` consecutive rows of a partition.

    ``block_id`` is ``(partition ID, block index)``. Blocks depend only on the partitioning and order of ``rows``.
    They are then coalesced to one task per core (more for large inputs), since every pass incurs per-task overhead.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, batch in enumerate(_rebatch(batches, block_rows)):
            block = convert(batch, (batch["partition"][0].as_py(), block_index))
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    packed = rows.withColumn("partition", F.spark_partition_id()).mapInArrow(
        serialize_blocks, "block binary"
    )
    packed = packed.coalesce(
        n_cores * math.ceil(n_rows / (n_cores * _MAX_ROWS_PER_TASK))
    )
    blocks = packed.rdd.map(lambda row: pickle.loads(row.block))
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


class VectorBlocks:
    """Context manager that caches vectors on the executors as small matrices and unpersists them on exit.

    Lost blocks are recomputed from the source DataFrame. Each pass tree-reduces the partial aggregates
    into a result whose size is independent of the row count.
    """

    def __init__(self, df: DataFrame, vector_col: Column | str):
        packed = df.select(vector_col).mapInArrow(_pack, "rows bigint, values binary")
        self._blocks = packed.rdd.map(_unpack).persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> VectorBlocks:
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def aggregate(
        self, summarize: Callable[[np.ndarray], object], merge: Callable = add_up
    ):
        """Apply ``summarize`` to each block and merge the results in one pass. Return None if there are no rows."""
        return tree_reduce(self._blocks.map(summarize), merge)
