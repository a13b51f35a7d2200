"""Learn the terms that distinguish the quality classifier's toxic examples from its non-toxic ones.

Abuse is usually a few words in otherwise fluent text, so it barely affects a document-level importance weight.
This module therefore computes the likelihood ratio of hashed toxic and non-toxic models per word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.llm.arrays import rolling_hashes
from carestrata.llm.words import (
    Words,
    hash_strings,
    segment_sums,
    split_words,
    slice_text_batches,
)

_NUM_BUCKETS = 1 << 22
# An extra final bucket, incremented once per text, holds the total text count.
_TEXT_COUNT_BUCKET = _NUM_BUCKETS
# Word prefixes of these lengths are also counted, so that forms of the same stem share their counts.
_STEM_LENGTHS = (3, 4, 5, 6)
_PUNCTUATION = "!\"'(),.:;?[]«»“”„‘’"
# Thresholds for an abusive term: count in toxic examples, count per toxic example, and likelihood ratio.
_MIN_COUNT = 5
_MIN_SHARE = 0.01
_MIN_RATIO = 20
_SHINGLE_WORDS = 5
_SLICE_BYTES = 1 << 20


def fit_abusive_terms(examples_df: DataFrame) -> np.ndarray:
    """Learn the hash buckets of abusive words and stems from the ``text`` and ``is_toxic`` columns.

    A term is counted once per distinct word form in each example. Toxic texts are deduplicated first, or the rare
    words of a repeated text would be flagged as abusive. The result is empty unless both classes have examples.
    """
    terms, toxic_counts = _count_terms(
        _drop_near_duplicates(examples_df.filter("is_toxic")), at_least=_MIN_COUNT
    )
    if not len(terms):
        return terms
    benign_terms, counts = _count_terms(examples_df.filter("NOT is_toxic"), among=terms)
    if not len(benign_terms):
        return benign_terms
    benign_counts = (
        np.bincount(np.searchsorted(terms, benign_terms), counts, len(terms)) + 1
    )
    return terms[
        toxic_counts / toxic_counts[-1]
        >= np.maximum(_MIN_RATIO * benign_counts / benign_counts[-1], _MIN_SHARE)
    ]


def count_abusive_words(words: Words, terms: np.ndarray) -> np.ndarray:
    """Count the words in each text that match or start with one of the ``terms`` from ``fit_abusive_terms``."""
    is_abusive = np.isin(_term_buckets(words), terms, kind="table").any(axis=0)
    return segment_sums(is_abusive[words.indices], words.per_text)


def _count_terms(
    texts_df: DataFrame, at_least: int = 1, among: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the sorted buckets with a count >= ``at_least``, and their counts, optionally restricted to ``among``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_TEXT_COUNT_BUCKET + 1, np.int32)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            words = split_words(batch["text"])
            buckets = _term_buckets(words)
            for indices in np.split(words.indices, np.cumsum(words.per_text)[:-1]):
                np.add.at(counts, buckets[:, np.unique(indices)].ravel(), np.int32(1))
            counts[_TEXT_COUNT_BUCKET] += batch.num_rows
        nonzero_buckets = (
            np.flatnonzero(counts) if among is None else among[counts[among] > 0]
        )
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition, "bucket bigint, n int"
    )
    totals_df = (
        partial_counts_df.groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= at_least)
    )
    return [
        column.to_numpy() for column in totals_df.toArrow().sort_by("bucket").columns
    ]


def _drop_near_duplicates(texts_df: DataFrame) -> DataFrame:
    """Deduplicate ``text`` by minimum shingle hash, then by maximum. Near-duplicates usually share both."""
    shingles = rolling_hashes(F.split("text", r"\s+"), _SHINGLE_WORDS)
    for extremum_fn in (F.array_min, F.array_max):
        texts_df = (
            texts_df.withColumn("key", extremum_fn(shingles))
            .groupBy("key")
            .agg(F.min("text").alias("text"))
        )
    return texts_df


def _term_buckets(words: Words) -> np.ndarray:
    """Return a matrix with one column per distinct word, holding the hash buckets of its stems and the full word."""
    tokens = pc.utf8_lower(pc.utf8_trim(words.distinct, _PUNCTUATION))
    stems = (
        pc.utf8_slice_codeunits(tokens, 0, length).dictionary_encode()
        for length in _STEM_LENGTHS
    )
    hashes = [
        *(hash_strings(stem.dictionary)[stem.indices.to_numpy()] for stem in stems),
        hash_strings(tokens),
    ]
    return np.stack(
        [(values + salt) % _NUM_BUCKETS for salt, values in enumerate(hashes)]
    ).astype(np.int32)
