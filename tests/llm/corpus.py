"""Small test corpora. All prose is synthetic, generated from random syllables."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.operators.frames import local_frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\n",
    "one",
    "Ünï ¢ödé 😀 é   ΣΑΣ\r\n漢字かな",
    "x" * 5000,
    "a\x00b <|endoftext|> <s>",
]
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "keep cell row draw length size piece digest hash block start end kind owner kept_id probability text_id"


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def random_lines(seed: int, count: int) -> list[str]:
    return [random_text(1000 * seed + i, 6) for i in range(count)]


def documents(spark: SparkSession, texts: Iterable[str | None] | dict) -> DataFrame:
    """Build a three-partition documents DataFrame. IDs come from the dict keys, or are numbered from 0."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [
        (doc_id, text, "en", "web", text and len(text) or None)
        for doc_id, text in id_text_pairs
    ]
    return local_frame(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def add_conflicting_columns_and_null_row(
    df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Append an all-null row, then add columns whose names collide with the operators' internal columns."""
    null_row_df = local_frame(df.sparkSession, [(None,)], f"{key} bigint")
    extra_columns = {
        name: F.lit("clash")
        for name in _CONFLICTING_COLUMNS.split()
        if name not in df.columns
    }
    return df.unionByName(null_row_df, allowMissingColumns=True).withColumns(
        extra_columns
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
