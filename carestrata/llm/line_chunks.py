"""Deduplicate spans of lines using content-defined chunking.

A rolling hash over adjacent line hashes determines chunk boundaries. Each boundary depends on only three lines, so
a shared passage is split the same way regardless of its position in a document. These chunks can miss short
passages and the edges of long ones, so overlapping paragraph-length spans are also treated as chunks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.llm.arrays import bind_once, array_indices, rolling_hashes
from carestrata.llm.tables import select_document_texts

_HASHED_LINES = 2


def line_chunks(
    lines: Column, divisor: int = 2, paragraph_words: int | None = 50
) -> Column:
    """Return the zero-based ``first`` and ``last`` line of each distinct chunk in ``lines``, sorted by position.

    Blank lines are skipped. A chunk ends where the rolling hash of two lines is divisible by ``divisor`` and
    the previous hash is not, so chunks have at least two lines (four on average for a divisor of 2).

    The shortest spans of more than ``paragraph_words`` words that start or end at each line are also included.
    Any span of whole lines with that many words is fully covered by the minimal spans it contains.
    """

    # Encode spans as integers until they are deduplicated: Spark compares structs pairwise instead of hashing them.
    def encode_span(first: Column, last: Column) -> Column:
        return first.cast("bigint") * F.size(lines) + last

    def decode_span(encoded: Column) -> Column:
        first = F.call_function("div", encoded, F.size(lines))
        last = encoded % F.size(lines)
        return F.struct(
            first.cast("int").alias("first"), last.cast("int").alias("last")
        )

    def build_chunks(non_blank: Column, hashes: Column) -> Column:
        def is_boundary_candidate(index: Column) -> Column:
            return F.coalesce(
                F.pmod(F.get(hashes, index - _HASHED_LINES), F.lit(divisor)) == 0,
                F.lit(False),
            )

        def is_chunk_start(index: Column) -> Column:
            return (index < F.size(non_blank) - 1) & (
                (index == 0)
                | (is_boundary_candidate(index) & ~is_boundary_candidate(index - 1))
            )

        def build_spans(starts: Column) -> Column:
            return F.transform(
                starts,
                lambda start, index: encode_span(
                    F.get(non_blank, start),
                    F.get(
                        non_blank,
                        F.coalesce(F.get(starts, index + 1), F.size(non_blank)) - 1,
                    ),
                ),
            )

        chunks = bind_once(
            F.filter(array_indices(non_blank), is_chunk_start), build_spans
        )
        if paragraph_words is not None:
            chunks = F.array_union(
                chunks, _minimal_line_spans(lines, paragraph_words + 1, encode_span)
            )
        return F.transform(F.sort_array(chunks), decode_span)

    return bind_once(
        F.filter(array_indices(lines), lambda index: F.get(lines, index).rlike(r"\S")),
        lambda non_blank: bind_once(
            rolling_hashes(_take_elements(lines, non_blank), _HASHED_LINES),
            lambda hashes: build_chunks(non_blank, hashes),
        ),
    )


def remove_repeated_chunks(
    docs: DataFrame, divisor: int = 2, paragraph_words: int | None = 50
) -> DataFrame:
    """Remove duplicate chunks across the corpus.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed_lines`` and ``removed`` chunks per document.

    Among byte-identical ``line_chunks``, only the first by ``doc_id`` and position is kept, so a repeated span of
    lines with more than ``paragraph_words`` words is removed entirely. A retained chunk loses only the lines that
    overlap a removed chunk, and the first occurrence of every line stays in the corpus.
    Hashes are only used to rule out chunks that occur once; all others are compared byte for byte. Both steps are
    aggregations, so a very frequent chunk does not create a hot key.

    Lines are split on line feeds, and remaining lines are unchanged. A null text becomes empty, and a text may
    lose all its lines. Duplicate rows produce a single result. If different texts share an id, only the greatest
    in sort order is used. Long texts are not truncated. Rows with a null id and extra columns are ignored.
    Empty input returns no rows.
    """
    texts = select_document_texts(docs)
    empty_array = F.array().cast("array<int>")
    unique_indices, original_indices = (
        F.coalesce(name, empty_array) for name in ("unique", "original")
    )

    def flat_map_chunks(
        df: DataFrame, excluded: Column, build_rows: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Explode ``build_rows(lines, chunks)`` for each text, skipping chunks whose indices are in ``excluded``."""

        def apply(lines: Column) -> Column:
            return bind_once(
                _enumerate_chunks_except(F.col("chunks"), excluded),
                lambda remaining: build_rows(lines, remaining),
            )

        return df.select("doc_id", F.inline(bind_once(F.split("text", "\n"), apply)))

    chunks = bind_once(
        F.split("text", "\n"),
        lambda lines: line_chunks(lines, divisor, paragraph_words),
    )
    # Chunk and shuffle the texts only once. Spark reuses this exchange for hashing, comparing and rebuilding.
    by_id = texts.withColumn("chunks", chunks).repartition("doc_id").groupBy("doc_id")
    documents = by_id.agg(F.max(F.struct("text", "chunks")).alias("greatest")).select(
        "doc_id", "greatest.*"
    )

    by_hash = flat_map_chunks(documents, empty_array, _with_chunk_content).groupBy(
        F.xxhash64("content")
    )
    hash_counts = by_hash.agg(
        F.count("*").alias("n"),
        F.min("doc_id").alias("doc_id"),
        F.min("number").alias("number"),
    )
    documents = documents.join(
        _collect_chunk_numbers(hash_counts.filter("n = 1"), "unique"), "doc_id", "left"
    )

    by_content = flat_map_chunks(
        documents, unique_indices, _with_chunk_content
    ).groupBy(F.xxhash64("content"), "content")
    first_occurrences = by_content.agg(
        F.min(F.struct("doc_id", "number")).alias("earliest")
    ).select("earliest.*")
    annotated_docs = documents.join(
        _collect_chunk_numbers(first_occurrences, "original"), "doc_id", "left"
    )
    return flat_map_chunks(
        annotated_docs, F.concat(unique_indices, original_indices), _remove_chunks
    )


def _minimal_line_spans(
    lines: Column, n_words: int, encode_span: Callable[[Column, Column], Column]
) -> Column:
    """Return the encoded line span of each window of ``n_words`` words that starts or ends at a line boundary."""

    def repeat_line_index(line: Column, index: Column) -> Column:
        # Cap at n_words: such a line is a span by itself, so extra words would only produce duplicate spans.
        return F.array_repeat(
            index, F.least(F.regexp_count(line, F.lit(r"\S+")), F.lit(n_words))
        )

    def build_spans(word_to_line: Column) -> Column:
        def encode_windows(boundaries: Column) -> Column:
            starts = F.concat(
                boundaries, F.transform(boundaries, lambda boundary: boundary - n_words)
            )
            valid_starts = F.filter(
                starts, lambda start: start.between(0, F.size(word_to_line) - n_words)
            )
            return F.transform(
                valid_starts,
                lambda start: encode_span(
                    F.get(word_to_line, start), F.get(word_to_line, start + n_words - 1)
                ),
            )

        positions = F.sequence(F.lit(0), F.size(word_to_line))
        return bind_once(
            F.filter(
                positions,
                lambda pos: ~F.get(word_to_line, pos).eqNullSafe(
                    F.get(word_to_line, pos - 1)
                ),
            ),
            encode_windows,
        )

    return bind_once(F.flatten(F.transform(lines, repeat_line_index)), build_spans)


def _enumerate_chunks_except(chunks: Column, excluded: Column) -> Column:
    numbered = F.transform(
        chunks, lambda chunk, index: chunk.withField("number", index)
    )
    return bind_once(
        numbered,
        lambda all_chunks: _take_elements(
            all_chunks, F.array_except(array_indices(all_chunks), excluded)
        ),
    )


def _collect_chunk_numbers(chunks: DataFrame, output_col: str) -> DataFrame:
    return chunks.groupBy("doc_id").agg(F.collect_list("number").alias(output_col))


def _with_chunk_content(lines: Column, chunks: Column) -> Column:
    def with_content(chunk: Column) -> Column:
        content = F.array_join(_take_elements(lines, _line_numbers(chunk)), "\n")
        return F.struct(chunk["number"].alias("number"), content.alias("content"))

    return F.transform(chunks, with_content)


def _remove_chunks(lines: Column, removed: Column) -> Column:
    """Drop the ``removed`` chunks and return a single-element array with the remaining text and removal details."""
    retained_indices = F.array_except(
        array_indices(lines), F.flatten(F.transform(removed, _line_numbers))
    )
    return F.transform(
        F.array(retained_indices),
        lambda indices: F.struct(
            F.array_join(_take_elements(lines, indices), "\n").alias("text"),
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(indices)).alias("n_removed_lines"),
            F.sort_array(
                F.transform(removed, lambda chunk: chunk.dropFields("number"))
            ).alias("removed"),
        ),
    )


def _take_elements(array: Column, indices: Column) -> Column:
    return F.transform(indices, lambda index: F.get(array, index))


def _line_numbers(chunk: Column) -> Column:
    return F.sequence(chunk["first"], chunk["last"])
