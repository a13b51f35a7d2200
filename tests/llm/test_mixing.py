import pytest
import tokenizers
from pyspark.sql import functions as F
from carestrata.llm.mixing import Dimension, fit_mixture, keyword_topic, word_count
from tests.llm.corpus import documents

SOURCES = {"web": 0.4, "books": 0.3, "news": 0.3}
LANGUAGES = {"en": 0.6, "": 0.4}
TOPICS = {"0": 0.5, "1": 0.25, "2": 0.25}


@pytest.fixture(scope="module")
def corpus(spark):
    """A skewed corpus whose dominant source has a different language distribution from the others."""
    return spark.range(0, 60_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 8 THEN 'books' ELSE 'news' END AS source",
        "if(id % 7 < if(id % 10 < 6, 5, 3), 'en', null) AS lang",
        "id % 3 AS topic",
        "10 + id % 101 AS tokens",
    )


def fit(corpus, token_share: float, weights: dict, **options):
    dimensions = [Dimension(F.col(name), shares) for name, shares in weights.items()]
    return fit_mixture(corpus, F.col("tokens"), dimensions, token_share, **options)


def compute_proportions(df, group_col: str, weight_expr: str) -> dict:
    totals = dict(
        df.groupBy(F.expr(f"coalesce(string({group_col}), '')"))
        .agg(F.expr(f"sum({weight_expr})"))
        .collect()
    )
    return {name: total / sum(totals.values()) for name, total in totals.items()}


def test_expected_and_sampled_tokens_match_target_marginals(corpus):
    targets = {"source": SOURCES, "lang": LANGUAGES, "topic": TOPICS}
    mixture = fit(corpus, 0.4, targets)
    decisions_df = mixture.decide(corpus, "*").select("row.*", "probability")
    sample_df = mixture.sample(corpus)
    for name, target in targets.items():
        assert compute_proportions(
            decisions_df, name, "tokens * probability"
        ) == pytest.approx(target, abs=2e-4)
        assert compute_proportions(sample_df, name, "tokens") == pytest.approx(
            target, abs=0.012
        )
    assert decisions_df.selectExpr("sum(tokens * probability) / sum(tokens)").first()[
        0
    ] == pytest.approx(0.4)
    assert sample_df.exceptAll(mixture.sample(corpus.repartition(7))).isEmpty()


def test_fully_samples_underrepresented_level_and_drops_unlisted_level(corpus):
    probabilities = {
        row.cell[0]: row.probability
        for row in fit(
            corpus, 0.5, {"source": {"web": 1, "books": 9}}
        ).probabilities.collect()
    }
    assert probabilities == pytest.approx({"books": 1, "web": 0.5, "news": 0}, abs=1e-3)


def test_distributed_raking_above_cell_limit_matches_local_raking(corpus):
    targets = {"source": SOURCES, "lang": LANGUAGES}
    local, distributed = (
        fit(corpus, 0.4, targets, tolerance=0.01, max_local_cells=limit)
        for limit in (100, 2)
    )
    assert local.is_small and not distributed.is_small
    actual, expected = (
        {tuple(cell): value for cell, value in mixture.probabilities.collect()}
        for mixture in (distributed, local)
    )
    assert actual == pytest.approx(expected)
    assert distributed.sample(corpus).count() == local.sample(corpus).count()


def test_conflicting_targets_warn_and_prioritize_first_dimension(corpus):
    correlated_df = corpus.withColumn("lang", F.expr("if(source = 'web', 'en', null)"))
    with pytest.warns(UserWarning, match="can't all be met"):
        mixture = fit(correlated_df, 0.3, {"source": SOURCES, "lang": LANGUAGES})
    decisions_df = mixture.decide(correlated_df, "*").select("row.*", "probability")
    assert compute_proportions(
        decisions_df, "source", "tokens * probability"
    ) == pytest.approx(SOURCES)


def test_topics_and_word_counts(spark):
    topic = keyword_topic(
        F.col("text"), {"law": ["license"], "code": ["def ", "import"]}
    )
    docs = documents(spark, ["import the LICENSE", " import\nthis ", None])
    result_df = docs.select("doc_id", topic, word_count(F.col("text")))
    assert sorted(map(tuple, result_df.collect())) == [
        (0, "law", 3),
        (1, "code", 2),
        (2, "general", 0),
    ]
