"""Read corpus tables and prepare documents as input for the operators."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.operators.frames import spread
from carestrata.session import default_settings
from carestrata.sources.tables import table_path

TABLE_KEYS = {
    "documents": "doc_id",
    "labels": "doc_id",
    "embeddings": "vec_id",
    "pages": "page_id",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLE_KEYS``, with enough partitions to use all cores."""
    return spread(spark.read.parquet(table_path(data_dir, name)), TABLE_KEYS[name])


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches to a few megabytes, since their buffers are off-heap."""
    return default_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"})


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_document_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and ``extra_cols`` from rows with a non-null ID."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text("text").alias("text"),
        *extra_cols
    )


def filter_documents_by_id(docs: DataFrame, ids_to_keep: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids_to_keep``, preserving the schema."""
    ids = ids_to_keep.select(F.col("doc_id").alias("kept_id"))
    return docs.alias("docs").join(
        ids.alias("kept"), F.col("docs.doc_id") == F.col("kept.kept_id"), "left_semi"
    )
