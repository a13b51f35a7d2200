import bisect
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from tokenizers import Tokenizer
from carestrata.llm.packing import pack_best_fit
from carestrata.llm.vocabulary import Vocabulary
from carestrata.operators.frames import local_frame

FRAGMENTS = [
    " ",
    "\x0b",
    "\u0301",
    "'s",
    "<|endoftext|>",
    "Word",
    "é",
    "İ",
    "\u0958",
    ".",
    "!!",
    "7",
    " many words" * 300,
]


def group_and_check_sequences(rows, capacity: int) -> dict:
    """Group rows by sequence ID, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            prev_row.length for prev_row in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_idx = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(best_idx) if best_idx < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def pack(spark, lengths, capacity: int, partitions: int = 3):
    items_df = local_frame(
        spark, enumerate(lengths), "item int, length int"
    ).repartition(partitions)
    return pack_best_fit(items_df, capacity).collect()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_whitespace_preserving_tokenizers_reject_by_word_encoding(name):
    with pytest.raises(ValueError, match="white space"):
        Vocabulary.load(name).encoder(by_word=True)


def test_assigns_items_to_best_fit_bin_and_resolves_conflicts_by_rank(spark):
    sequences = group_and_check_sequences(pack(spark, [8, 7, 6, 3, 3, 2], 10), 10)
    assert sorted([row.item for row in rows] for rows in sequences.values()) == [
        [0, 5],
        [1, 3],
        [2, 4],
    ]


def test_packing_efficiency_matches_sequential_best_fit_on_skewed_lengths(spark):
    rng = random.Random(1)
    lengths = [min(int(rng.lognormvariate(4, 1)) + 1, 512) for _ in range(4000)] + [
        100
    ] * 2000
    rows = pack(spark, lengths, 512)
    assert sorted((row.item, row.length) for row in rows) == list(enumerate(lengths))
    assert len(group_and_check_sequences(rows, 512)) <= 1.005 * sequential_best_fit(
        lengths, 512
    )


def test_packing_does_not_depend_on_partitions(spark):
    lengths = [34] * 40 + [16] * 30
    assert sorted(pack(spark, lengths, 100, partitions=1)) == sorted(
        pack(spark, lengths, 100, partitions=7)
    )


def test_skips_null_and_zero_lengths_and_rejects_oversized_items(spark):
    assert [row.item for row in pack(spark, [None, 0, 5], 5)] == [2]
    with pytest.raises(ValueError, match="can't fit"):
        pack(spark, [6], 5)
