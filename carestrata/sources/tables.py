"""Readers for the input tables, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from carestrata.schema import TABLE_SCHEMAS
from carestrata.sources.delivery import DELIVERED_TABLES
from carestrata.sources.files import list_files
from carestrata.sources.workspace import path_exists, qualified_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def is_delivered(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the Parquet table is missing and a subdirectory of delivered files is available instead."""
    if name not in DELIVERED_TABLES or path_exists(spark, table_path(data_dir, name)):
        return False
    return path_exists(spark, f"{data_dir}/{DELIVERED_TABLES[name][0]}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``TABLE_SCHEMAS`` from Parquet, falling back to delivered files."""
    if is_delivered(spark, data_dir, name):
        root, (subdir, read_fn) = (
            qualified_path(spark, data_dir),
            DELIVERED_TABLES[name],
        )
        return read_fn(root, list_files(spark, root, subdir))
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read a table as a file stream. Any backlog is processed in micro-batches of bounded size."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # The file stream source rejects a single-file path, but accepts a glob that matches only that path.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
