"""Vectorized tokenization and hashing of text batches within a task, avoiding per-word Python loops."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """The words of a batch of texts, flattened in order and dictionary-encoded as indices into ``distinct``."""

    distinct: pa.Array
    indices: np.ndarray
    per_text: np.ndarray


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``, not counting each slice's first row."""
    for batch in batches:
        slice_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // max_bytes
        _, starts, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, sizes)
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain everything it allocates.
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, ascii_only: bool = False) -> Words:
    """Split texts on Unicode whitespace, or on ASCII whitespace if ``ascii_only`` is set."""
    tokens = (
        pc.ascii_split_whitespace(texts)
        if ascii_only
        else pc.utf8_split_whitespace(texts)
    )
    encoded = tokens.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_word = indices != pc.index(encoded.dictionary, "").as_py()
    return Words(
        encoded.dictionary,
        indices[is_word],
        segment_sums(is_word, tokens.value_lengths().to_numpy()),
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with the given ``lengths``. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[non_empty], dtype=sums.dtype
    )
    return sums


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values without collisions."""
    return pd.util.hash_array(values.astype(np.uint64, copy=False).ravel()).reshape(
        values.shape
    )
