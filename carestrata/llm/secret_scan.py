"""Detect credentials, using owner and repository counts to separate likely live secrets from copied examples."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.llm.arrays import bind_once
from carestrata.llm.tables import select_document_texts
from carestrata.operators.keyed import salted_join
from carestrata.session import checkpoint


class SecretRule(NamedTuple):
    """A regex rule whose capture ``group`` holds the secret and must end the match.

    Secrets shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0


# Password and key assignments, cloud access key IDs and long hexadecimal strings. These are always reported.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, 12, group=2),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 16),
)
BASE_KINDS = [rule.kind for rule in BASE_RULES]
# Any other long token. The pattern alone is weak evidence, so a match is reported only if it isn't widely shared.
OPAQUE_RULE = SecretRule("opaque", r"[A-Za-z0-9+_-]{20,}", 20)
RULES = (*BASE_RULES, OPAQUE_RULE)

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxx|12345678"
)
_MIN_DISTINCT_CHARACTERS = 8


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    max_owners: int = 2,
    max_repositories: int = 100,
) -> DataFrame:
    """Return one row per detected secret, classified by how many owners and repositories share its value.

    The output columns are ``doc_id``, ``kind``, the secret's ``start`` and ``end`` (code points, end exclusive),
    ``match_start`` (start of the full match, which for an assignment is its keyword), ``secret_sha256``,
    ``n_repositories``, ``n_owners`` and ``verdict``. The verdict is ``example`` if either count exceeds its limit,
    otherwise ``live`` if the value looks like a generated credential, otherwise ``weak``. Matches are leftmost and
    non-overlapping per kind. All ``BASE_RULES`` matches are reported; an opaque token is reported only if it is
    live and overlaps none of them. Secrets are hashed map-side, so their plaintext is never shuffled.

    Null and empty texts yield no rows, and duplicate rows count once. Null owners count as a single owner, and
    null repositories as a single repository per owner. Texts are never truncated. Extra columns and rows with a
    null ID are ignored, and empty input yields no rows.
    """
    ownership_cols = [
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
    ]
    candidates = checkpoint(
        _extract_candidates(select_document_texts(docs, *ownership_cols))
    )
    per_owner = (
        candidates.select("secret_sha256", "owner", "repository")
        .distinct()
        .groupBy("secret_sha256", "owner")
    )
    ownership_counts = (
        per_owner.count()
        .groupBy("secret_sha256")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
    is_example = (F.col("n_owners") > max_owners) | (
        F.col("n_repositories") > max_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("weak")
    )
    classified = salted_join(
        candidates, ownership_counts, "secret_sha256", "doc_id"
    ).withColumns({"verdict": verdict, "is_covered": _overlaps_base_span()})
    should_report = F.col("kind").isin(BASE_KINDS) | (
        (F.col("verdict") == "live") & ~F.col("is_covered")
    )
    return classified.filter(should_report).select(
        "doc_id",
        "kind",
        "start",
        "end",
        "match_start",
        "secret_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
    )


def _find_rule_matches(rule: SecretRule) -> Column:
    """Find a rule's matches in ``text``. ``advance`` is the distance between consecutive match ends in code points."""

    def to_structs(matches: Column, segments: Column) -> Column:
        return F.transform(
            matches,
            lambda match, index: F.struct(
                F.lit(rule.kind).alias("kind"),
                index.alias("index"),
                (F.length(F.get(segments, index)) + F.length(match)).alias("advance"),
                F.length(match).alias("match_length"),
                F.lit(rule.min_length).alias("min_length"),
                (
                    F.regexp_extract(match, rule.pattern, rule.group)
                    if rule.group
                    else match
                ).alias("secret"),
            ),
        )

    return bind_once(
        F.regexp_extract_all("text", F.lit(rule.pattern), 0),
        lambda matches: bind_once(
            F.when(F.size(matches) > 0, F.split("text", rule.pattern)),
            lambda segments: to_structs(matches, segments),
        ),
    )


def _is_plausible_secret(secret: Column) -> Column:
    """Check that a value has both letters and digits, enough distinct characters, and no placeholder text."""
    is_varied = (
        F.size(F.array_distinct(F.split(secret, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        secret.rlike("[0-9]")
        & secret.rlike("[A-Za-z]")
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
        & is_varied
    )


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """Extract the span and hash of matches that meet ``min_length``. Offsets are a running sum of ``advance``."""
    doc_keys = ["doc_id", "owner", "repository"]
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    matches = hashed.select(
        *doc_keys, "text_hash", F.inline(F.concat(*map(_find_rule_matches, RULES)))
    ).withColumns(
        {
            "length": F.length("secret"),
            "secret_sha256": F.sha2("secret", 256),
            "looks_live": _is_plausible_secret(F.col("secret")),
        }
    )
    with_offsets = (
        matches.drop("secret")
        .repartition("doc_id")
        .distinct()
        .withColumn(
            "end",
            F.sum("advance").over(
                Window.partitionBy(*doc_keys, "text_hash", "kind").orderBy("index")
            ),
        )
    )
    is_candidate = F.col("kind").isin(BASE_KINDS) | F.col("looks_live")
    return with_offsets.filter(
        (F.col("length") >= F.col("min_length")) & is_candidate
    ).select(
        *doc_keys,
        "kind",
        (F.col("end") - F.col("length")).alias("start"),
        "end",
        (F.col("end") - F.col("match_length")).alias("match_start"),
        "secret_sha256",
        "looks_live",
    )


def _overlaps_base_span() -> Column:
    doc_window = Window.partitionBy("doc_id")
    is_base = F.col("kind").isin(BASE_KINDS)
    max_preceding_end = F.max(F.when(is_base, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    min_following_start = F.min(F.when(is_base, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    return F.coalesce(
        (max_preceding_end > F.col("start")) | (min_following_start < F.col("end")),
        F.lit(False),
    )
