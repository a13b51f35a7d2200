"""Resample a corpus to target mixture weights using iterative proportional fitting (raking).

Token counts are aggregated into cells, one per combination of source, language, topic or other dimensions, and
each cell is split into kept and dropped tokens. Raking rescales both parts to each dimension's targets in turn
while preserving the cell totals, so a cell's kept fraction is always a sampling probability between 0 and 1.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from carestrata.llm.arrays import bind_once
from carestrata.llm.draws import uniform_draw
from carestrata.llm.vocabulary import Vocabulary
from carestrata.llm.words import slice_text_batches
from carestrata.operators.frames import SMALL_TABLE_ROWS, collect_if_small, local_frame
from carestrata.operators.keyed import salted_join
from carestrata.session import checkpoint

_LEVEL_KEYS = ["dimension", "level"]
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class Dimension:
    """A stratification dimension and the target token share of each of its levels.

    ``weights`` maps levels to relative weights; omitted levels get weight 0. If it is not set, each level is
    weighted by its token count raised to ``flattening``: 1 keeps the original distribution, and 0 makes it uniform.
    A null level is treated as "".
    """

    level: Column
    weights: Mapping[str, float] | None = None
    flattening: float = 0.7


@dataclass(frozen=True)
class Mixture:
    """A fitted sampling ``probability`` for each ``cell`` (the array of a document's levels).

    ``targets`` holds the fitting targets: one row per ``dimension`` (0-based) and ``level``, with its total
    ``tokens`` and target sampling ``rate``.
    """

    cell: Column
    targets: DataFrame
    probabilities: DataFrame
    is_small: bool
    seed: int

    def decide(self, docs: DataFrame, *columns: Column | str) -> DataFrame:
        """Return the given columns as a ``row`` struct, with its ``cell``, ``probability`` and ``keep`` flag."""
        rows = docs.filter(F.col("doc_id").isNotNull()).select(
            F.struct(*columns).alias("row"),
            self.cell.alias("cell"),
            uniform_draw("doc_id", "mixing", self.seed).alias("draw"),
        )
        if self.is_small:
            joined = rows.join(F.broadcast(self.probabilities), "cell", "left")
        else:
            joined = salted_join(rows, self.probabilities, "cell", "draw", "left")
        return joined.fillna({"probability": 0.0}).selectExpr(
            "row", "cell", "probability", "draw < probability AS keep"
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows with all input columns, regardless of their names. Empty input yields no rows.

        Sampling is keyed on ``doc_id``, so duplicates are kept or dropped together. Rows with a null ID are dropped.
        """
        return self.decide(docs, "*").filter("keep").select("row.*")


def fit_mixture(
    docs: DataFrame,
    tokens: Column,
    dimensions: Sequence[Dimension],
    token_share: float = 0.5,
    tolerance: float = 1e-4,
    max_iterations: int = 200,
    max_local_cells: int = SMALL_TABLE_ROWS,
    seed: int = 42,
) -> Mixture:
    """Fit sampling probabilities that retain ``token_share`` of all ``tokens`` and meet each dimension's targets.

    Documents are never upsampled: a level with fewer tokens than its target is kept in full, and the shortfall is
    redistributed proportionally to the other levels. Raking converges when every level's sampling rate is within
    ``tolerance`` of its target. If the targets conflict, it stops with a warning after ``max_iterations``, and the
    first dimension takes precedence. Null and negative token counts are treated as 0, and a level with no tokens
    is kept in full.

    Up to ``max_local_cells`` cells are fitted on the driver and broadcast. Larger tables use a distributed fit
    and join, with the same result.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1.")
    spark = docs.sparkSession
    cell = F.array(
        *(
            F.coalesce(dimension.level.cast("string"), F.lit(""))
            for dimension in dimensions
        )
    )
    doc_tokens = docs.filter("doc_id IS NOT NULL").select(
        cell.alias("cell"), F.greatest(tokens, F.lit(0)).alias("n")
    )
    cells = checkpoint(
        doc_tokens.groupBy("cell").agg(F.sum("n").cast("double").alias("tokens"))
    )
    rates = _target_rates(cells, dimensions, token_share)

    local_cells = collect_if_small(cells, max_local_cells)
    if local_cells is None:
        table = _DistributedTable(cells, rates, token_share)
    else:
        table = _LocalTable(local_cells, rates.collect(), len(dimensions), token_share)
    for _ in range(max_iterations):
        if (
            max([table.rake(index) for index in reversed(range(len(dimensions)))])
            <= tolerance
        ):
            break
    else:
        warnings.warn(
            "The target weights can't all be met. Try a lower token_share.",
            stacklevel=2,
        )

    if local_cells is None:
        return Mixture(
            cell, rates, table.cells.select("cell", "probability"), False, seed
        )
    fitted = zip((row.cell for row in local_cells), table.probabilities.tolist())
    return Mixture(
        cell,
        rates,
        local_frame(spark, fitted, "cell array<string>, probability double"),
        True,
        seed,
    )


def token_count(text: Column, vocabulary: Vocabulary, by_word: bool = False) -> Column:
    """Count tokens in a ``sanitize_text`` column, without truncation or special tokens.

    See ``Vocabulary.encoder`` for ``by_word``.
    """

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = None
        for batch in slice_text_batches(
            (pa.record_batch({"text": texts}) for texts in batches), _SLICE_BYTES
        ):
            encode = encode or vocabulary.encoder(by_word)
            yield pa.array(encode(batch["text"])[1], pa.int64())

    return count(text)


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def keyword_topic(
    text: Column, keywords: Mapping[str, Sequence[str]], default: str = "general"
) -> Column:
    """Return the first topic with a keyword that is a substring of the lowercased text, or ``default``."""

    def match_topic(lowercased: Column) -> Column:
        matches = (
            F.when(lowercased.contains(word), topic)
            for topic, words in keywords.items()
            for word in words
        )
        return F.coalesce(*matches, F.lit(default))

    return bind_once(F.lower(text), match_topic)


def _target_rates(
    cells: DataFrame, dimensions: Sequence[Dimension], token_share: float
) -> DataFrame:
    """Compute the target ``rate`` (fraction of tokens to keep) for each ``dimension`` and ``level``."""
    weights = [
        (index, *entry)
        for index, dim in enumerate(dimensions)
        for entry in (dim.weights or {}).items()
    ]
    weights = local_frame(
        cells.sparkSession, weights, "dimension int, level string, named double"
    )
    exponents = F.array(
        *(F.lit(dim.flattening if dim.weights is None else None) for dim in dimensions)
    )
    smoothed_weight = F.pow(
        F.greatest("tokens", F.lit(1)), F.get(exponents, F.col("dimension"))
    )
    weight = F.coalesce("named", smoothed_weight, F.lit(0.0))
    totals = cells.select(F.posexplode("cell").alias(*_LEVEL_KEYS), "tokens").groupBy(
        *_LEVEL_KEYS
    )
    totals = totals.agg(F.sum("tokens").alias("tokens")).join(
        F.broadcast(weights), _LEVEL_KEYS, "left"
    )
    levels = checkpoint(totals.select(*_LEVEL_KEYS, "tokens", weight.alias("weight")))

    # Scales are tokens per unit of weight. Raising a scale can exhaust more levels, whose shortfall raises it again.
    scales = [0.0] * len(dimensions)
    n_exhausted = None
    while True:
        target = F.col("weight") * F.get(F.lit(scales), F.col("dimension"))
        is_exhausted = (F.col("weight") > 0) & (target >= F.col("tokens"))
        remaining_budget = F.sum("tokens") * token_share - F.sum(
            F.when(is_exhausted, F.col("tokens")).otherwise(0)
        )
        scale = F.try_divide(
            remaining_budget, F.sum(F.when(~is_exhausted, F.col("weight")))
        )
        stats = (
            levels.groupBy("dimension")
            .agg(scale.alias("scale"), F.count_if(is_exhausted).alias("n"))
            .collect()
        )
        if n_exhausted == (n_exhausted := sum(row.n for row in stats)):
            rate = F.when(is_exhausted, 1.0).otherwise(
                F.coalesce(F.try_divide(target, F.col("tokens")), F.lit(0.0))
            )
            return levels.select(*_LEVEL_KEYS, "tokens", rate.alias("rate"))
        for row in stats:
            scales[row.dimension] = max(scales[row.dimension], row.scale or 0.0)


def _rake_probability(probability, target, current):
    """Rescale a cell's kept and dropped fractions from the ``current`` to the ``target`` rate, then renormalize.

    Accepts NumPy arrays or Spark columns.
    """
    eps = 1e-30
    kept = probability * target / (current + eps)
    dropped = (1 - probability) * (1 - target) / (1 - current + eps)
    return kept / (kept + dropped + eps)


class _LocalTable:
    """A contingency table stored as NumPy arrays on the driver."""

    def __init__(
        self, cells: list[Row], rates: list[Row], n_dimensions: int, start: float
    ):
        level_ids = {
            (row.dimension, row.level): index for index, row in enumerate(rates)
        }
        self.levels = [
            np.array([level_ids[i, row.cell[i]] for row in cells], int)
            for i in range(n_dimensions)
        ]
        self.rates = np.array([row.rate for row in rates])
        self.tokens = np.array([row.tokens for row in cells])
        self.probabilities = np.full(len(cells), start / 2)

    def rake(self, dimension: int) -> float:
        """Rake one dimension and return its maximum absolute rate error before the update."""
        levels = self.levels[dimension]
        target_rate = self.rates[levels]
        tokens = np.bincount(levels, self.tokens)[levels]
        kept_tokens = np.bincount(levels, self.tokens * self.probabilities)[levels]
        current_rate = np.divide(
            kept_tokens, tokens, out=target_rate.copy(), where=tokens > 0
        )
        self.probabilities = _rake_probability(
            self.probabilities, target_rate, current_rate
        )
        return np.abs(current_rate - target_rate).max(initial=0)


class _DistributedTable:
    """A contingency table stored as a DataFrame, used when there are too many cells to collect."""

    def __init__(self, cells: DataFrame, rates: DataFrame, start: float):
        self.cells = cells.withColumn("probability", F.lit(start / 2))
        self.rates = rates.drop("tokens")

    def rake(self, dimension: int) -> float:
        """Rake one dimension and return its maximum absolute rate error before the update."""
        cells = self.cells.withColumn("level", F.col("cell")[dimension])
        current_rate = F.try_divide(
            F.sum(F.col("tokens") * F.col("probability")), F.sum("tokens")
        )
        levels = cells.groupBy("level").agg(current_rate.alias("current"))
        levels = levels.join(
            self.rates.filter(F.col("dimension") == dimension), "level"
        )
        levels = checkpoint(
            levels.withColumn(
                "current", F.least(F.coalesce("current", "rate"), F.lit(1.0))
            )
        )
        raked = _rake_probability(
            F.col("probability"), F.col("rate"), F.col("current")
        ).alias("probability")
        self.cells = checkpoint(
            salted_join(cells, levels, "level", "cell").select("cell", "tokens", raked)
        )
        return levels.agg(F.max(F.abs(F.col("current") - F.col("rate")))).first()[0]
