"""Find cliques of near-duplicate texts, in which every pair is provably linked, without pairwise comparison.

A candidate group's template is the set of shingles present in most of its texts. If the template has c shingles,
and two texts are missing m1 and m2 of them and add a1 and a2, their Jaccard similarity is at least
(c - m1 - m2) / (c + a1 + a2). All texts with (c - 2m) / (c + 2a) at or above the threshold are therefore linked to
each other. The bound holds for any template; a poor one only leaves more texts for pairwise verification.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.llm.draws import uniform_draw
from carestrata.llm.shingles import shingle_sets
from carestrata.llm.words import slice_text_batches
from carestrata.operators.keyed import salted_join

_SLICE_BYTES = 1 << 20
# For smaller groups, pairwise verification is just as fast.
_MIN_GROUP_SIZE = 64
# Approximate number of texts sampled from each group to build its template.
_TEMPLATE_SAMPLE_SIZE = 24


def find_cliques(
    candidates: DataFrame, n_words: int, threshold: float, seed: int
) -> DataFrame:
    """Return ``text_id``, ``n_rows`` and ``clique`` for each text that matches its group's template.

    ``candidates`` has one row per ``text_id``, with its ``text``, ``n_rows``, group key (``leader``) and group
    size (``n_followers``). Groups with identical templates form a single clique.
    """

    def build_template(sample: pa.Table) -> pa.Table:
        slices = slice_text_batches(sample.to_batches(), _SLICE_BYTES)
        sets = [
            shingles
            for batch in slices
            for shingles in shingle_sets(batch["text"], n_words)
        ]
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        template = shingles[2 * counts > len(sets)].tobytes()
        clique_id = int.from_bytes(
            hashlib.blake2b(template, digest_size=8).digest(), signed=True
        )
        return pa.table(
            {
                "leader": sample["leader"][:1],
                "clique": [clique_id],
                "template": [template],
            }
        )

    def filter_by_template(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            pairs = zip(
                shingle_sets(batch["text"], n_words), batch["template"].to_pylist()
            )
            is_match = [
                matches_template(
                    shingles, np.frombuffer(template, np.uint64), threshold
                )
                for shingles, template in pairs
            ]
            yield batch.select(["text_id", "n_rows", "clique"]).filter(is_match)

    large_groups = candidates.filter(F.col("n_followers") >= _MIN_GROUP_SIZE)
    sampled = large_groups.filter(
        uniform_draw("text_id", "voters", seed) * F.col("n_followers")
        < _TEMPLATE_SAMPLE_SIZE
    )
    templates = sampled.groupBy("leader").applyInArrow(
        build_template, "leader bigint, clique bigint, template binary"
    )
    with_templates = salted_join(large_groups, templates, "leader", "text_id")
    return with_templates.mapInArrow(
        filter_by_template, "text_id bigint, n_rows bigint, clique bigint"
    )


def matches_template(
    shingles: np.ndarray, template: np.ndarray, threshold: float
) -> bool:
    """Return whether a shingle set is guaranteed to meet the threshold with every other set matching the template."""
    n_shared = len(np.intersect1d(shingles, template, assume_unique=True))
    n_missing = len(template) - n_shared
    n_added = len(shingles) - n_shared
    return (len(template) - 2 * n_missing) / (len(template) + 2 * n_added) >= threshold


def clique_links(cliques: DataFrame) -> DataFrame:
    """Link each ``text_id`` to its clique's minimum id (``partner``) and count the other texts' rows (``n_links``)."""
    totals = cliques.groupBy("clique").agg(
        F.min("text_id").alias("partner"), F.sum("n_rows").alias("total")
    )
    with_totals = salted_join(cliques, totals, "clique", "text_id")
    return with_totals.selectExpr("text_id", "partner", "total - n_rows AS n_links")
