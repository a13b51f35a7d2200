"""Best-fit bin packing of documents into training sequences, in bulk-synchronous passes.

Each pass range-sorts the pending pieces and the gaps (free space in sequences) by descending size, then applies
bracket matching: a gap is an opening bracket and a piece is a closing one. This assigns each piece the smallest
gap that fits it and is not taken by a higher-ranked piece. Matching pairs are adjacent at the same nesting depth,
so a prefix sum and a window function find them all at once. Gap sizes are then updated, and unmatched pieces
carry over to the next pass.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestrata.llm.tables import select_document_texts
from carestrata.llm.vocabulary import Vocabulary
from carestrata.llm.words import slice_text_batches
from carestrata.operators.frames import local_frame
from carestrata.session import checkpoint

SEQUENCE_TOKENS = 4096
_SLICE_BYTES = 8 << 20


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split only those longer than ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Null or empty text yields only ``eos_id``, and duplicate rows yield
    duplicate pieces. Extra columns and rows with a null ID are ignored, and empty input yields no rows.
    See ``Vocabulary.encoder`` for ``by_word``.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            encode = encode or vocabulary.encoder(by_word)
            ids, counts = encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), eos_id).astype("<u4", copy=False)
            n_pieces = counts // capacity + 1
            rows = np.repeat(np.arange(len(counts)), n_pieces)
            piece_indices = (
                np.arange(len(rows)) - (np.cumsum(n_pieces) - n_pieces)[rows]
            )
            lengths = np.minimum(counts[rows] + 1 - piece_indices * capacity, capacity)
            offsets = (np.r_[0, np.cumsum(lengths)] * ids.itemsize).astype(np.int32)
            id_bytes = pa.Array.from_buffers(
                pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": id_bytes,
                }
            )

    return select_document_texts(docs).mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``pieces`` by ``length``, assigning each row a ``sequence_id`` and a contiguous ``offset`` within it.

    All columns are shuffled in each pass, so pass keys rather than token IDs. They also break ties between equal
    lengths, which makes the result independent of partitioning. Duplicate rows are placed separately, and existing
    ``sequence_id`` or ``offset`` columns are replaced. Rows whose length is null or below 1 are dropped, and a
    length above ``capacity`` raises ValueError. Empty input yields no rows. Only counts per size and per range
    partition are collected to the driver.
    """
    pieces = pieces.drop("sequence_id", "offset").filter(F.col("length") > 0)
    null_bigint = F.lit(None).cast("bigint")
    # Each state row is a pending piece (null sequence_id), a placed piece, or a gap (null piece).
    state = checkpoint(
        pieces.select(
            F.struct("*").alias("piece"),
            F.col("length").cast("bigint").alias("size"),
            null_bigint.alias("sequence_id"),
            null_bigint.alias("offset"),
        )
    )
    states, n_sequences = [state.limit(0)], 0
    while True:
        piece_hist, gap_hist = _size_histograms(state, capacity)
        if not piece_hist.any():
            placed = reduce(DataFrame.unionByName, states).filter(
                F.col("offset").isNotNull()
            )
            return placed.select("piece.*", "sequence_id", "offset")
        n_new = _min_new_sequences(piece_hist, gap_hist)
        gap_hist[capacity] += n_new
        entries = _pieces_and_slots(
            state, range(n_sequences, n_sequences + n_new), piece_hist, gap_hist
        )
        state = checkpoint(_update_gaps(_assign_slots(entries), capacity))
        states.append(state)
        n_sequences += n_new


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Concatenate placed pieces into training sequences: ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    join_keys = ["doc_id", "piece"]
    piece_tokens = pieces.select(*join_keys, "ids").dropDuplicates(join_keys)
    placed = placements.select(*join_keys, "sequence_id", "offset").join(
        piece_tokens, join_keys
    )
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        placed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _size_histograms(state: DataFrame, capacity: int) -> np.ndarray:
    """Return two size histograms: one for pending pieces and one for gaps."""
    histograms = np.zeros((2, capacity + 1), np.int64)
    size_counts = (
        state.filter(F.col("offset").isNull())
        .groupBy(F.col("piece").isNull().cast("int"), "size")
        .count()
    )
    for is_gap, size, count in size_counts.collect():
        if size > capacity:
            raise ValueError(
                f"A piece of {size} tokens can't fit a sequence of {capacity}."
            )
        histograms[is_gap, size] = count
    return histograms


def _reverse_cumsum(histogram: np.ndarray) -> np.ndarray:
    return np.cumsum(histogram[::-1])[::-1]


def _min_new_sequences(piece_hist: np.ndarray, gap_hist: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, to avoid over-allocating.

    For every size, the pieces at least that large need enough token capacity and slots in gaps at least that large.
    """
    capacity = len(piece_hist) - 1
    excess_tokens = _reverse_cumsum(
        (piece_hist - gap_hist) * np.arange(capacity + 1)
    ).max()
    n_pieces = _reverse_cumsum(piece_hist)
    n_gaps = _reverse_cumsum(gap_hist)
    slot_bounds = (
        -((n_gaps[size::size].sum() - n_pieces[size]) // (capacity // size))
        for size in piece_hist.nonzero()[0]
    )
    return int(max(0, -(-excess_tokens // capacity), *slot_bounds))


def _pieces_and_slots(
    state: DataFrame, new_ids: range, piece_hist: np.ndarray, gap_hist: np.ndarray
) -> DataFrame:
    """Split usable gaps into slots and union them with the pending pieces. ``room`` is the size of the whole gap.

    A gap that fits the longest piece several times is split into that many slots, so short pieces don't need
    one pass each. To bound the slot count, the width is doubled as long as there is still a slot for every piece.
    """
    capacity = len(piece_hist) - 1
    n_gaps = _reverse_cumsum(gap_hist)
    min_length, slot_width = map(int, piece_hist.nonzero()[0][[0, -1]])
    while n_gaps[2 * slot_width :: 2 * slot_width].sum() >= piece_hist.sum():
        slot_width *= 2
    new_gaps = state.sparkSession.range(new_ids.start, new_ids.stop).select(
        "id", F.lit(capacity)
    )
    usable_gaps = state.filter(F.col("piece").isNull() & (F.col("size") >= min_length))
    gaps = usable_gaps.select("sequence_id", F.col("size").alias("room")).union(
        new_gaps
    )
    last_slot = F.greatest(F.floor(F.col("room") / slot_width) - 1, F.lit(0))
    slots = gaps.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), last_slot))
    ).withColumn(
        "size",
        F.when(F.col("slot") == 0, F.col("room") - last_slot * slot_width).otherwise(
            slot_width
        ),
    )
    pending = state.filter(F.col("sequence_id").isNull()).drop("offset")
    return pending.unionByName(slots, allowMissingColumns=True)


def _assign_slots(entries: DataFrame) -> DataFrame:
    """Match pieces to slots, copying the slot's ``sequence_id`` and ``room`` to each matched piece."""
    step = F.when(F.col("piece").isNull(), 1).otherwise(-1)
    sort_keys = [F.desc("size"), F.desc("step"), "room", "sequence_id", "slot", "piece"]
    partitioned = (
        entries.withColumn("step", step)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # Checkpoint to freeze the range partition boundaries, which Spark picks by sampling.
    partitioned = checkpoint(
        partitioned.selectExpr(
            "*", "spark_partition_id() range", "monotonically_increasing_id() serial"
        )
    )

    run_keys = ["range", "size", "step"]
    runs = (
        partitioned.groupBy(*run_keys)
        .agg(F.min("serial").alias("first"), F.count("*"))
        .collect()
    )
    depth, run_starts = 0, []
    for partition_id, size, sign, first_serial, count in sorted(
        runs, key=lambda row: row.first
    ):
        run_starts.append((partition_id, size, sign, first_serial, depth + (sign > 0)))
        depth += sign * count
    run_starts = local_frame(
        entries.sparkSession,
        run_starts,
        "range int, size bigint, step int, first bigint, depth bigint",
    )
    with_depth = partitioned.join(F.broadcast(run_starts), run_keys).withColumn(
        "depth", F.expr("depth + step * (serial - first)")
    )

    # At any given depth, slots and pieces alternate, with at most one of each per size.
    depth_window = Window.partitionBy("depth").orderBy("serial")
    return with_depth.withColumns(
        {
            name: F.coalesce(name, F.lag(name).over(depth_window))
            for name in ("sequence_id", "room")
        }
    )


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Build the next state by assigning offsets to matched pieces and subtracting their sizes from the gaps."""
    is_piece = F.col("piece").isNotNull()
    # Unmatched pieces have a null sequence_id, so partition them by depth to avoid skew.
    sequence_window = Window.partitionBy(
        "sequence_id", F.when(F.col("sequence_id").isNull(), F.col("depth"))
    )
    pieces_first = sequence_window.orderBy("step", "serial").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_space = F.col("room") - F.sum(
        F.when(is_piece, F.col("size")).otherwise(0)
    ).over(pieces_first)
    return (
        matched.withColumn("left", remaining_space)
        .filter(is_piece | ((F.col("slot") == 0) & (F.col("left") > 0)))
        .select(
            "piece",
            F.when(is_piece, F.col("size")).otherwise(F.col("left")).alias("size"),
            "sequence_id",
            F.when(is_piece, capacity - F.col("left") - F.col("size")).alias("offset"),
        )
    )
