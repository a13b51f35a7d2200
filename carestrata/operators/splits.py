"""Deterministic train/test splits, cross-validation folds and samples.

Patients are ordered by a seeded hash of their ID. Only the hash boundaries of each class's test set and folds
are computed. Rows are assigned by comparing against them, so the cohort itself is never shuffled or sorted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.operators.column_stats import RankBracket, values_at_ranks
from carestrata.schema import PATIENT_ID, SEED, TARGET

TEST_SHARE = 0.2
FOLDS = 5


def _random_hash_sql(salt: str, seed: int) -> str:
    """Return SQL for a seeded 64-bit hash of the patient ID. Different salts give independent hashes."""
    return f"xxhash64({seed}L, '{salt}', {PATIENT_ID})"


@dataclass(frozen=True)
class StratifiedSplit:
    """Per-class lower hash bounds of the non-empty folds. Hashes below the first bound belong to the test set."""

    fold_starts: Mapping[int, Sequence[tuple[int, int]]]
    seed: int

    @classmethod
    def fit(
        cls,
        patients: DataFrame,
        test_fraction: float = TEST_SHARE,
        n_folds: int = FOLDS,
        seed: int = SEED,
    ) -> StratifiedSplit:
        """Hold out ``test_fraction`` of each class, rounded to the nearest row, and split the rest evenly into folds."""
        hashes = patients.selectExpr(
            f"{TARGET} AS key", f"{_random_hash_sql('split', seed)} AS value"
        )
        class_stats = (
            hashes.groupBy("key")
            .agg(F.count("*"), F.min("value"), F.max("value"))
            .collect()
        )
        start_ranks, brackets = {}, []
        for label, n_rows, min_hash, max_hash in class_stats:
            n_test = math.floor(n_rows * test_fraction + 0.5)
            bounds = [
                n_test + (n_rows - n_test) * fold // n_folds
                for fold in range(n_folds + 1)
            ]
            start_ranks[label] = {
                fold: bounds[fold]
                for fold in range(n_folds)
                if bounds[fold] < bounds[fold + 1]
            }
            brackets.append(
                RankBracket(
                    label, min_hash, max_hash, 0, list(start_ranks[label].values())
                )
            )
        hash_by_rank = values_at_ranks(hashes, brackets)
        fold_starts = {
            label: [(fold, hash_by_rank[label, rank]) for fold, rank in ranks.items()]
            for label, ranks in start_ranks.items()
        }
        return cls(fold_starts, seed)

    def fold(self) -> Column:
        """Return a column with the zero-based fold index for training rows and null for test rows."""
        when_clauses = " ".join(
            f"WHEN {TARGET} = {label} AND {_random_hash_sql('split', self.seed)} >= {start}L THEN {fold}"
            for label, starts in self.fold_starts.items()
            for fold, start in reversed(starts)
        )
        return F.expr(
            f"CASE {when_clauses} END" if when_clauses else "CAST(NULL AS INT)"
        )

    def assign(self, patients: DataFrame) -> DataFrame:
        """Add the ``label``, ``fold`` and ``split`` (train or test) columns."""
        with_folds = patients.withColumns({"label": F.col(TARGET), "fold": self.fold()})
        return with_folds.withColumn(
            "split", F.expr("IF(fold IS NULL, 'test', 'train')")
        )


def sample_exactly(
    patients: DataFrame, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``sample_size`` patients uniformly without replacement by taking those with the smallest hashes."""
    hash_col = F.expr(_random_hash_sql("sample", seed))
    # Hashes are uniform, so large ones can be filtered out during the scan. The filter keeps about twice the
    # sample size plus 200 rows, so the probability of keeping too few is far below 1e-40.
    fraction = (2 * sample_size + 200) / max(patients.count(), 1)
    candidates = (
        patients.filter(hash_col < int((fraction - 0.5) * 2**64))
        if fraction < 1
        else patients
    )
    return candidates.orderBy(hash_col, PATIENT_ID).limit(sample_size)
