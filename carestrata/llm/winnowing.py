"""Column expressions for document fingerprinting with winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.llm.arrays import bind_once, rolling_hashes
from carestrata.llm.tables import select_document_texts

GRAM_WORDS = 5
WINDOW_GRAMS = 8
# A word is a single kana or Chinese character, or up to 32 other non-whitespace characters.
_WORD_PATTERN = r"[^\s\x{3040}-\x{9fff}]{1,32}|\S"
_POSITION_MASK = (1 << 31) - 1


def winnow(text: Column, k: int = GRAM_WORDS, window: int = WINDOW_GRAMS) -> Column:
    """Return a text's fingerprint: an array of ``hash`` and ``position`` (0-based word offset), sorted by position.

    Hashes each k-gram of lowercased words and selects the minimum in every sliding window of ``window`` hashes,
    comparing the upper 33 bits and taking the rightmost on ties. Texts that share ``k + window - 1`` consecutive
    words are guaranteed to share a hash, whose positions locate the match. Shorter texts produce one entry, and
    null or blank texts produce none.
    """

    def select_hashes(hashes: Column) -> Column:
        # Replace each hash's low bits with its inverted position, so the minimum is the rightmost on ties.
        keys = F.transform(
            hashes,
            lambda gram_hash, position: gram_hash.bitwiseOR(_POSITION_MASK) - position,
        )
        n_windows = F.greatest(F.size(hashes) - (window - 1), F.lit(1))
        minima = F.array_distinct(F.slice(_sliding_minima(keys, window), 1, n_windows))
        positions = F.transform(
            minima,
            lambda key: (_POSITION_MASK - key.bitwiseAND(_POSITION_MASK)).cast("int"),
        )
        return F.transform(
            positions,
            lambda pos: F.struct(
                F.get(hashes, pos).alias("hash"), pos.alias("position")
            ),
        )

    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    return bind_once(rolling_hashes(words, k), select_hashes)


def _sliding_minima(values: Column, window: int) -> Column:
    """Return the minimum of the window starting at each position. Each array pass doubles the window size."""
    if window == 1:
        return values
    step = window // 2
    return bind_once(
        _sliding_minima(values, window - step),
        lambda minima: F.zip_with(
            minima,
            F.slice(minima, step + 1, F.size(minima)),
            lambda a, b: F.least(a, b),
        ),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' hashes, or 1 if both are empty."""
    hashes = left["hash"], right["hash"]
    intersection_size = F.size(F.array_intersect(*hashes))
    union_size = F.size(F.array_union(*hashes))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``HASH:position`` pairs, with the hash in hexadecimal."""
    entries = F.transform(
        fingerprint,
        lambda entry: F.concat(F.hex(entry["hash"]), F.lit(":"), entry["position"]),
    )
    return F.array_join(entries, ",")


def winnow_documents(
    docs: DataFrame, k: int = GRAM_WORDS, window: int = WINDOW_GRAMS
) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` from ``winnow`` for each row, without deduplicating or shuffling.

    Texts are never truncated. Rows with a null ID are dropped, other columns are ignored, and an empty input
    produces no rows.
    """
    return select_document_texts(docs).select(
        "doc_id", winnow(F.col("text"), k, window).alias("fingerprint")
    )
