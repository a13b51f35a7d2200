import re

import pytest
import xxhash
from pyspark.sql import functions as F
from carestrata.llm.winnowing import (
    format_fingerprint,
    fingerprint_similarity,
    winnow,
    winnow_documents,
)
from carestrata.operators.frames import local_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    uses_python_udf,
    add_conflicting_columns_and_null_row,
    random_words,
)

UINT64_MASK = (1 << 64) - 1


def rotate_left(value: int, bits: int) -> int:
    return (value << bits % 64 | value >> 64 - bits % 64) & UINT64_MASK


def sequential_winnow(text: str | None, k: int, window: int) -> list[tuple[int, int]]:
    """Compute a reference fingerprint by selecting the minimum rolling k-gram hash in each window."""
    tokens = re.findall(r"[^\s぀-鿿]{1,32}|\S", (text or "").lower(), re.ASCII)
    hashes = [xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens]
    rolling_hash = 0
    gram_hashes = []
    for idx, token_hash in enumerate(hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 13)
            ^ token_hash
            ^ (rotate_left(hashes[idx - k], 13 * k) if idx >= k else 0)
        )
        if idx >= min(k, len(hashes)) - 1:
            gram_hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    windows = (
        range(start, min(start + window, len(gram_hashes)))
        for start in range(max(len(gram_hashes) - window + 1, 1))
    )
    selected = {
        min(positions, key=lambda pos: (gram_hashes[pos] >> 31, -pos))
        for positions in windows
        if positions
    }
    return [(gram_hashes[pos], pos) for pos in sorted(selected)]


@pytest.mark.parametrize("k, window", [(5, 8), (2, 5), (1, 1)])
def test_fingerprints_match_sequential_winnowing(spark, k, window):
    texts = [
        *EDGE_CASE_TEXTS,
        "same " * 40,
        "a b " * 30,
        random_text(0, 50_000),
        *(random_text(size, size) for size in range(1, 30)),
    ]
    fingerprints_df = winnow_documents(
        add_conflicting_columns_and_null_row(documents(spark, texts)), k, window
    )
    assert not uses_python_udf(fingerprints_df)
    actual = [
        list(map(tuple, row.fingerprint)) for row in sorted(fingerprints_df.collect())
    ]
    assert actual == [sequential_winnow(text, k, window) for text in texts]


def test_detects_and_locates_shared_twelve_word_passage_at_any_offset(spark):
    passage = random_words(99, 12)
    texts = [
        " ".join(
            [*random_words(offset, offset), *passage, *random_words(-offset - 100, 20)]
        )
        for offset in range(30)
    ]
    rows = winnow_documents(documents(spark, texts)).collect()
    assert set.intersection(
        *(
            {(gram_hash, pos - row.doc_id) for gram_hash, pos in row.fingerprint}
            for row in rows
        )
    )


def test_similarity_reflects_text_overlap(spark):
    base_text = random_text(1, 2000)
    other_text = random_text(2, 1000)
    pairs = [
        (base_text, base_text.upper()),
        (None, ""),
        (base_text, ""),
        (base_text, other_text),
        (f"{base_text} {other_text}", f"{base_text} {random_text(3, 1000)}"),
    ]
    similarity_df = local_frame(spark, pairs, "a string, b string").select(
        fingerprint_similarity(winnow(F.col("a")), winnow(F.col("b")))
    )
    assert [row[0] for row in similarity_df.collect()] == [
        1,
        1,
        0,
        0,
        pytest.approx(0.5, abs=0.05),
    ]


def test_duplicate_rows_have_same_formatted_fingerprint(spark):
    docs = documents(spark, ["one"])
    formatted_df = winnow_documents(docs.union(docs)).select(
        format_fingerprint(F.col("fingerprint"))
    )
    assert [row[0] for row in formatted_df.collect()] == [
        f"{xxhash.xxh64_intdigest(b'one', 42):X}:0"
    ] * 2
