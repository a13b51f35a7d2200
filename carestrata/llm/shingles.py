"""Executor-side helpers for computing word shingle sets, MinHash signatures and exact intersection sizes."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carestrata.llm.words import hash_strings, hash_integers, split_words

_COLUMNS_PER_PRODUCT = 4096


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``n_words`` lowercased words.

    A text with fewer words, including an empty one, produces a single shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    # Zero-pad each text so that shingles don't cross text boundaries.
    padded = np.insert(
        hash_strings(words.distinct)[words.indices],
        np.repeat(np.cumsum(words.per_text), n_words),
        0,
    )
    ngram_hashes = padded
    for shift in range(1, n_words):
        ngram_hashes = hash_integers(ngram_hashes[:-1]) + padded[shift:]
    starts = np.cumsum(words.per_text + n_words) - (words.per_text + n_words)
    stops = starts + np.maximum(words.per_text - n_words + 1, 1)
    sorted_hashes = (
        np.sort(ngram_hashes[start:stop]) for start, stop in zip(starts, stops)
    )
    return [
        hashes[np.append(True, hashes[1:] != hashes[:-1])] for hashes in sorted_hashes
    ]


def minhash_bytes(sets: Sequence[np.ndarray], n_hashes: int, seed: int) -> np.ndarray:
    """Compute each set's MinHash signature of ``n_hashes`` values, reduced to one byte per value."""
    multipliers = (
        np.random.default_rng(seed).integers(1 << 32, size=n_hashes, dtype=np.uint32)
        | 1
    )
    values = hash_integers(np.concatenate(sets)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    permuted = np.empty_like(values)
    min_hashes = [
        np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
        for factor in multipliers
    ]
    return hash_integers(np.column_stack(min_hashes)).astype(np.uint8)


def intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles that each set indexed by ``left`` shares with each other set indexed by ``right``."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_duplicate = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order[is_shared]]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    counts = np.zeros((len(left), len(right)))
    for first_column in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_PRODUCT):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + _COLUMNS_PER_PRODUCT]
        )
        incidence = np.zeros(
            (len(sets), columns[stop - 1] - first_column + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - first_column] = 1
        counts += incidence[left] @ incidence[right].T
    return counts.astype(np.int64)
