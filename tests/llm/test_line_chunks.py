import random
from collections.abc import Iterator
from itertools import combinations

import xxhash
from pyspark.sql import functions as F
from carestrata.llm.line_chunks import remove_repeated_chunks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_lines,
    random_text,
    add_conflicting_columns_and_null_row,
)


def iter_minimal_chunks(lines: list[bytes], line_indices: list[int]) -> Iterator[range]:
    """Yield the shortest range of over 50 words from each starting line, scanning in ``line_indices`` order."""
    for position, start in enumerate(line_indices):
        n_words = 0
        for idx in line_indices[position : position + 51]:
            n_words += len(lines[idx].split())
            if n_words > 50:
                yield range(min(start, idx), max(start, idx) + 1)
                break


def sequential_dedup(texts: list[str | None]) -> list[str]:
    """Deduplicate chunks by exact bytes in a single pass, as a reference implementation."""
    seen, results = set(), []
    for text in texts:
        lines = (text or "").encode().split(b"\n")
        nonblank = [idx for idx, line in enumerate(lines) if line.strip()]
        hashes = [xxhash.xxh64_intdigest(lines[idx], 42) for idx in nonblank]
        is_candidate = [
            False,
            False,
            *((prev >> 51 ^ curr) % 2 == 0 for prev, curr in zip(hashes, hashes[1:])),
        ]
        starts = [
            idx
            for idx in range(len(nonblank) - 1)
            if idx == 0 or is_candidate[idx] and not is_candidate[idx - 1]
        ]
        spans = [
            range(nonblank[start], nonblank[stop - 1] + 1)
            for start, stop in zip(starts, [*starts[1:], len(nonblank)])
        ]
        removed = set()
        for span in sorted(
            {
                *spans,
                *iter_minimal_chunks(lines, nonblank),
                *iter_minimal_chunks(lines, nonblank[::-1]),
            },
            key=tuple,
        ):
            content = tuple(lines[idx] for idx in span)
            removed.update(span if content in seen else ())
            seen.add(content)
        results.append(
            b"\n".join(
                line for idx, line in enumerate(lines) if idx not in removed
            ).decode()
        )
    return results


def collect_texts(df) -> list[str]:
    return [row.text for row in sorted(df.collect())]


def test_edge_cases_match_sequential_dedup(spark):
    rng = random.Random(4)
    pool = [
        *random_lines(1, 4),
        "",
        " ",
        "end\r",
        random_text(2, 50),
        random_text(3, 51),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(pool, k=size)) for size in [*range(40), 50_000]),
    ]
    docs = documents(spark, texts)
    docs = add_conflicting_columns_and_null_row(docs.union(docs.filter("doc_id = 30")))
    assert collect_texts(remove_repeated_chunks(docs)) == sequential_dedup(texts)


def test_removes_only_duplicate_passage_at_any_offset(spark):
    passage = random_lines(1, 60)
    contexts = [
        (random_lines(10 + offset, offset), random_lines(50 + offset, 3))
        for offset in range(8)
    ]
    texts = ["\n".join([*before, *passage, *after]) for before, after in contexts]
    first, *others = sorted(remove_repeated_chunks(documents(spark, texts)).collect())
    assert (first.text, first.removed) == (texts[0], [])
    for row, (before, after) in zip(others, contexts[1:]):
        assert row.n_removed_lines >= 45
        assert [
            line for line in row.text.split("\n") if line not in passage
        ] == before + after


def test_fully_removes_short_duplicate_over_50_words_between_unique_lines(spark):
    cases = [[50 // n_lines + 1] * n_lines for n_lines in range(2, 7)]
    cases += [
        [50, 1],
        [1, 50],
        [60, 2, 3],
        [3, 2, 60],
        [2, 200, 2],
        [30, 0, 30, 4],
        [1] * 51,
    ]
    texts, expected = [], []
    for case_id, word_counts in enumerate(cases):
        passage = [
            f"{case_id}.{idx}{random_text(idx, size)}" if size else ""
            for idx, size in enumerate(word_counts)
        ]
        first, second = random_lines(100 + case_id, 4), random_lines(200 + case_id, 4)
        texts += [
            "\n".join([*lines[:2], *passage, *lines[2:]]) for lines in (first, second)
        ]
        expected += [texts[-2], "\n".join(second)]
    assert collect_texts(remove_repeated_chunks(documents(spark, texts))) == expected


def test_removes_all_duplicate_spans_over_50_words_and_keeps_first_occurrences(spark):
    rng = random.Random(7)
    pool = [random_text(size, size) for size in (1, 3, 9, 17, 25, 26, 40, 50, 51, 80)]
    doc_lines = [
        [pool[6]] * 3,
        *(rng.choices(pool, k=rng.randint(1, 12)) for _ in range(40)),
    ]
    rows = sorted(
        remove_repeated_chunks(documents(spark, map("\n".join, doc_lines))).collect()
    )
    seen = set()
    for row, lines in zip(rows, doc_lines, strict=True):
        removed = {idx for first, last in row.removed for idx in range(first, last + 1)}
        for start, stop in combinations(range(len(lines) + 1), 2):
            span_text = "\n".join(lines[start:stop])
            if span_text in seen and len(span_text.split()) > 50:
                assert removed.issuperset(range(start, stop))
            if span_text not in seen and stop == start + 1:
                assert start not in removed
            seen.add(span_text)


def test_empties_duplicate_document_but_keeps_single_repeated_line(spark):
    texts = [
        "a\nb\nc\nd\ne",
        "a\nb\nc\nd\ne",
        "Home\nfirst",
        "Home\nsecond",
        "Home",
        "Home",
    ]
    assert collect_texts(remove_repeated_chunks(documents(spark, texts))) == [
        texts[0],
        "",
        *texts[2:],
    ]


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda value: F.length(value).cast("bigint"))
    assert collect_texts(
        remove_repeated_chunks(documents(spark, ["a\nb", "c\nd", "c\nd"]))
    ) == ["a\nb", "c\nd", ""]


def test_duplicate_doc_id_resolves_to_max_text(spark):
    docs = documents(spark, ["a\nb", "e\nf"]).union(documents(spark, ["c\nd"]))
    assert collect_texts(remove_repeated_chunks(docs)) == ["c\nd", "e\nf"]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()
