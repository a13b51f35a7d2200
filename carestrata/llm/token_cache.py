"""Cache token counts to avoid re-encoding the same content with the same tokenizer."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.llm.tables import select_document_texts
from carestrata.llm.vocabulary import Vocabulary
from carestrata.llm.words import slice_text_batches
from carestrata.operators.frames import broadcast_if_small, local_frame
from carestrata.operators.keyed import salted_join
from carestrata.session import checkpoint
from carestrata.sources.workspace import Workspace

_CACHE_SCHEMA = "digest binary, n_tokens bigint"
_SLICE_BYTES = 8 << 20


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, cache: Workspace
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (without added special tokens) for each row.

    Entries in ``cache`` are keyed by tokenizer version and the SHA-256 of the sanitized text. Sanitizing replaces
    null with an empty string and repairs invalid UTF-8; it preserves case and whitespace because they affect the
    count. Each distinct cache miss is encoded once and appended. A failed run appends nothing, and duplicate
    cache entries, from concurrent runs or duplicate rows, are harmless.

    Empty texts have 0 tokens, long texts are not truncated, and duplicate rows are preserved. Extra columns and
    rows with a null ID are ignored, and empty input yields no rows.
    """
    spark = docs.sparkSession
    texts = select_document_texts(docs)
    partition = f"tokenizer_version={vocabulary.version()}"

    def read_cache() -> DataFrame:
        return (
            cache.read_table(partition, _CACHE_SCHEMA)
            if cache.exists(partition)
            else local_frame(spark, [], _CACHE_SCHEMA)
        )

    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = checkpoint(
        texts.select(
            "doc_id", digest, F.octet_length("text").cast("bigint").alias("n_bytes")
        )
    )
    distinct_digests = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    cache_misses = checkpoint(
        distinct_digests.join(read_cache(), "digest", "left_anti").select("doc_id")
    )
    if not cache_misses.isEmpty():
        # Join on doc_id rather than digest to avoid skew from duplicate texts. Recompute the digest so the
        # cache stays correct even if one ID maps to two different texts.
        uncached_texts = texts.join(
            broadcast_if_small(cache_misses), "doc_id", "left_semi"
        ).select(digest, "text")
        _compute_token_counts(uncached_texts, vocabulary).write.mode("append").parquet(
            cache.path(partition)
        )
    counts = read_cache().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    return salted_join(digests, counts, "digest", "doc_id").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _compute_token_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": encode(batch["text"])[1]}
            )

    return texts.mapInArrow(count_batch_tokens, _CACHE_SCHEMA)
