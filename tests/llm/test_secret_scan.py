"""Secret scanning tests. All credentials in this file are fake."""

import hashlib
import random
import re
from carestrata.llm.secret_scan import scan_secrets
from carestrata.operators.frames import local_frame
from tests.llm.corpus import documents

PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
FRAGMENTS = [
    "token",
    "Api_Key",
    "PASSWD",
    "ſecret",
    ": ",
    "=",
    '"',
    " ",
    "AKIA",
    "Q7W8E9R",
    "0a1b2c3d",
    "😀",
    "é",
    "\n",
    "-x.",
]
HIGH_ENTROPY_TOKEN = "zq_9Hk2LmP0wXr7TtYv41Nn"


def reference_span_labels(text: str | None) -> list[str]:
    matches = [
        (match.start(), pattern_idx, f"{kind}:{match.start()}:{match.end()}")
        for pattern_idx, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [label for *_, label in sorted(matches)]


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_text = "token=Zx81kQp0LmW4 and yy_3Hk2LmP0wXr7TtYv41Nn"
    rows = [
        (doc_id, example_text, f"owner{doc_id % 5}", f"repo{doc_id % 10}")
        for doc_id in range(300)
    ]
    rows += [
        (300, f"token=Ab93kQp0LmW4 {HIGH_ENTROPY_TOKEN}", "ada", "app"),
        (301, f"see {HIGH_ENTROPY_TOKEN}", "ada", "site"),
        (302, "password=aaaaaaaaaaaaaaa", None, None),
        (303, "secret=Qw12Er34Ty56Ui78Op90As", "bo", "app"),
    ]
    docs = local_frame(
        spark, rows, "doc_id bigint, text string, account string, repo string"
    )
    findings = sorted(
        scan_secrets(docs, owner="account", repository="repo")
        .filter("doc_id >= 299")
        .collect()
    )
    assert [
        (row.doc_id, row.kind, row.start, row.n_repositories, row.n_owners, row.verdict)
        for row in findings
    ] == [
        (299, "assign", 6, 10, 5, "example"),
        (300, "assign", 6, 1, 1, "live"),
        (300, "opaque", 19, 2, 1, "live"),
        (301, "opaque", 4, 2, 1, "live"),
        (302, "assign", 9, 1, 1, "weak"),
        (303, "assign", 7, 1, 1, "live"),
    ]
    assert (
        findings[2].secret_sha256
        == hashlib.sha256(HIGH_ENTROPY_TOKEN.encode()).hexdigest()
    )


def test_single_owner_secret_above_max_repositories_is_classified_as_example(spark):
    docs = documents(spark, ["token=Zx81kQp0LmW4"] * 4)
    assert {
        row.verdict for row in scan_secrets(docs, max_repositories=3).collect()
    } == {"example"}


def test_texts_with_duplicate_doc_id_keep_separate_offsets(spark):
    docs = documents(spark, ["a" * 16]).union(documents(spark, ["xyz " + "b" * 16]))
    assert sorted(scan_secrets(docs).select("start", "end").collect()) == [
        (0, 16),
        (4, 20),
    ]


def test_empty_corpus_has_no_secrets(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()
