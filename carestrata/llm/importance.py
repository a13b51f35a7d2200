"""Quality classifier based on importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted on hashed features: a target model on the documents labelled as good,
and a raw model on the whole corpus. A document's importance weight is its likelihood ratio under the two.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement.
Documents flagged by the abusive terms learned from toxic examples are excluded from sampling.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.llm.abuse import count_abusive_words, fit_abusive_terms
from carestrata.llm.draws import uniform_draw
from carestrata.llm.tables import select_document_texts, limit_arrow_batch_size
from carestrata.llm.words import (
    Words,
    hash_strings,
    segment_sums,
    hash_integers,
    split_words,
    slice_text_batches,
)
from carestrata.operators.column_stats import (
    RankBracket,
    unpivot_numeric_columns,
    values_at_ranks,
)
from carestrata.session import checkpoint

# A word shape keeps punctuation and collapses each run of capitals, other letters or digits to one symbol.
_WORD_SHAPE_PATTERNS = (
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{Lu}+", "A"),
    (r"\p{N}+", "0"),
)
_REPEATED_WORD = 1
_PSEUDO_COUNT = 16
# Log weights of longer documents are normalized to this many words, so length alone doesn't dominate the score.
_PASSAGE_WORDS = 128
_SLICE_BYTES = 1 << 20
# Languages are hashed into this many strata.
_NUM_STRATA = 61
# Very short texts have log weights near 0. Cap the threshold so a few mislabelled ones can't raise it that far.
_MAX_LOG_WEIGHT_THRESHOLD = -15.0
# A single abusive word may be a quotation, or a harmless word with the same stem.
_MIN_ABUSIVE_WORDS = 2
_LABEL_SCHEMA = "doc_id bigint, is_good boolean, is_toxic boolean"


def resample_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    n_buckets: int = 1 << 14,
    max_labels: int = 50_000,
    abusive_share: float = 0.005,
    seed: int = 42,
) -> DataFrame:
    """Score documents by importance weight and flag the top k by Gumbel key.

    Returns ``doc_id``, ``n_words``, ``log_weight``, ``is_toxic``, ``gumbel_key`` and ``keep`` for each document.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for poor, null for unlabelled). Conflicting labels
    resolve to poor. A deterministic sample of at most ``max_labels`` labels is used, while the raw model and the
    selection cover all documents. If ``k`` is omitted, half of the good labels are held out of the target model,
    and k is the number of documents above the log weight threshold that best separates them from the poor ones.
    The threshold is capped at -15. If either label class is missing, k covers all documents.

    If the sampled labels also have a ``toxic`` column (1 or 0, null if unknown), abusive terms are learned from
    them. A text is toxic if it has two or more abusive words and they make up at least ``abusive_share`` of its
    words. Toxic texts get a null key and are never kept. Without toxicity labels, no text is flagged.

    If there is a ``lang`` column, the raw model is reweighted to the target's language distribution, so that no
    language is rejected for having few labels; null is treated as a separate language. Null or blank texts get a
    null weight and are never kept. Duplicate rows get equal keys, and all ties with the k-th key are kept. Long
    texts are not truncated. Rows with a null id and extra columns are ignored. Empty input returns no rows.
    """
    stratum = (
        F.pmod(F.hash("lang"), F.lit(_NUM_STRATA))
        if "lang" in docs.columns
        else F.lit(0)
    )
    texts = select_document_texts(docs, stratum.alias("stratum"))
    label_sample = _sample_labels(labels, max_labels, seed)
    is_good = label_sample["is_good"].to_numpy()
    in_target = is_good if k is not None else is_good & (np.cumsum(is_good) % 2 == 1)
    noise = -F.log(-F.log(uniform_draw("doc_id", "importance", seed)))
    is_non_toxic = ~F.col("is_toxic")
    with limit_arrow_batch_size(docs.sparkSession):
        log_ratios = _fit_log_ratios(
            texts, label_sample["doc_id"].to_numpy()[in_target], n_buckets
        )
        abusive_terms = fit_abusive_terms(_join_labels(texts, label_sample.drop_null()))
        scored = _score_documents(texts, log_ratios, abusive_terms, abusive_share)
        scored = checkpoint(
            scored.withColumn(
                "gumbel_key", F.when(is_non_toxic, F.col("log_weight") + noise)
            )
        )

    threshold = (
        _find_weight_threshold(scored, label_sample.filter(~in_target))
        if k is None
        else -math.inf
    )
    n_keys, n_above, min_key, max_key = (
        scored.filter(is_non_toxic)
        .agg(
            F.count("gumbel_key"),
            F.count_if(F.col("log_weight") >= threshold),
            F.min("gumbel_key"),
            F.max("gumbel_key"),
        )
        .first()
    )
    rank = n_keys - (n_above if k is None else min(k, n_keys))
    if rank >= n_keys:
        return scored.withColumn("keep", F.lit(False))
    keys = unpivot_numeric_columns(scored, ["gumbel_key"])
    kth_key = values_at_ranks(keys, [RankBracket(0, min_key, max_key, 0, [rank])])[
        0, rank
    ]
    return scored.withColumn(
        "keep", F.coalesce(F.col("gumbel_key") >= kth_key, F.lit(False))
    )


def _sample_labels(labels: DataFrame, max_labels: int, seed: int) -> pa.Table:
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    by_document = valid_labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
    is_toxic = (
        F.max("toxic") == 1
        if "toxic" in labels.columns
        else F.lit(None).cast("boolean")
    )
    doc_labels = by_document.agg(
        (F.min("quality") == 1).alias("is_good"), is_toxic.alias("is_toxic")
    )
    return (
        doc_labels.orderBy(uniform_draw("doc_id", "labels", seed), "doc_id")
        .limit(max_labels)
        .toArrow()
    )


def _join_labels(df: DataFrame, label_sample: pa.Table) -> DataFrame:
    """Inner-join ``df`` to the sampled labels on ``doc_id``. The sample is bounded, so it is safe to broadcast."""
    return df.join(
        F.broadcast(df.sparkSession.createDataFrame(label_sample, _LABEL_SCHEMA)),
        "doc_id",
    )


def _hash_ngram_features(words: Words, n_buckets: int) -> np.ndarray:
    """Return four bucket indices per word: the unigram and bigram of both the word and its shape.

    A word that repeats the previous word gets a dedicated shape. Shapes are few and frequent, so they stay
    informative in large corpora, where hash collisions mask the signal from rare words.
    """
    shapes = words.distinct
    for pattern, symbol in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    word_hashes = hash_strings(words.distinct)[words.indices]
    shapes = shapes.dictionary_encode()
    shape_hashes = hash_integers(hash_strings(shapes.dictionary))[
        shapes.indices.to_numpy()
    ][words.indices]
    text_starts = (np.cumsum(words.per_text) - words.per_text)[words.per_text > 0]

    def lag(hashes: np.ndarray) -> np.ndarray:
        shifted = np.roll(hashes, 1)
        shifted[text_starts] = 0
        return shifted

    shape_hashes[word_hashes == lag(word_hashes)] = _REPEATED_WORD
    ngrams = [
        ngram
        for hashes in (word_hashes, shape_hashes)
        for ngram in (hashes, hash_integers(~lag(hashes)) + hashes)
    ]
    return np.stack([(ngram % n_buckets).astype(np.int32) for ngram in ngrams])


def _fit_log_ratios(
    texts: DataFrame, target_ids: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return the log ratio of target to raw model probability for each bucket."""
    n_cells = _NUM_STRATA * n_buckets

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, n_cells), np.int64)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            words = split_words(batch["text"])
            cells = _hash_ngram_features(words, n_buckets) + np.repeat(
                batch["stratum"].to_numpy() * n_buckets, words.per_text
            )
            is_target = np.repeat(
                np.isin(batch["doc_id"].to_numpy(), target_ids), words.per_text
            )
            np.add.at(raw_counts, cells.ravel(), 1)
            np.add.at(target_counts, cells[:, is_target].ravel(), 1)
        cell_ids = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "cell": cell_ids,
                "raw": raw_counts[cell_ids],
                "target": target_counts[cell_ids],
            }
        )

    partial_counts = texts.mapInArrow(
        count_features, "cell bigint, raw bigint, target bigint"
    )
    cell_ids, *totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("cell")
        .sum("raw", "target")
        .toArrow()
        .columns
    )
    raw_counts, target_counts = (
        np.bincount(cell_ids, total, n_cells).reshape(_NUM_STRATA, n_buckets)
        for total in totals
    )
    expected_counts = (
        target_counts.sum(axis=1) / np.maximum(raw_counts.sum(axis=1), 1) @ raw_counts
    )
    # Both models are smoothed on the target's scale, so a bucket with few observations has a ratio near 1.
    return np.log(
        (target_counts.sum(axis=0) + _PSEUDO_COUNT) / (expected_counts + _PSEUDO_COUNT)
    )


def _score_documents(
    texts: DataFrame,
    log_ratios: np.ndarray,
    abusive_terms: np.ndarray,
    abusive_share: float,
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            words = split_words(batch["text"])
            buckets = _hash_ngram_features(words, len(log_ratios))
            n_words = words.per_text
            weights = segment_sums(
                log_ratios[buckets].sum(axis=0), n_words
            ) / np.maximum(n_words / _PASSAGE_WORDS, 1)
            toxicity_threshold = np.maximum(abusive_share * n_words, _MIN_ABUSIVE_WORDS)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": n_words,
                    "log_weight": pa.array(weights, mask=n_words == 0),
                    "is_toxic": count_abusive_words(words, abusive_terms)
                    >= toxicity_threshold,
                }
            )

    return texts.mapInArrow(
        score_batches,
        "doc_id bigint, n_words bigint, log_weight double, is_toxic boolean",
    )


def _find_weight_threshold(scored: DataFrame, held_out: pa.Table) -> float:
    """Return the lowest log weight threshold that minimizes held-out errors, midway between adjacent weights."""
    validation = (
        _join_labels(scored, held_out)
        .select("doc_id", "log_weight", "is_good")
        .dropna()
        .distinct()
    )
    validation = validation.toArrow().sort_by(
        [("log_weight", "ascending"), ("is_good", "descending")]
    )
    weights = validation["log_weight"].to_numpy()
    is_good = validation["is_good"].to_numpy()
    if not is_good.any():
        return -math.inf
    n_rejected = np.argmin(np.r_[0, np.cumsum(np.where(is_good, 1, -1))[:-1]])
    if not n_rejected:
        return -math.inf
    # Log weights span orders of magnitude, so take the midpoint on a signed logarithmic scale.
    return min(
        float(np.sinh(np.arcsinh(weights[n_rejected - 1 : n_rejected + 1]).mean())),
        _MAX_LOG_WEIGHT_THRESHOLD,
    )
