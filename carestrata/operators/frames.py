"""DataFrame utilities shared by the other operators."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carestrata.functions.literals import array, text

SMALL_TABLE_ROWS = 10_000
_SCAN_SPLIT_BYTES = 128 << 20


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows. Using Arrow produces a local relation that needs no tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_if_small(
    df: DataFrame, max_rows: int = SMALL_TABLE_ROWS
) -> list[Row] | None:
    """Collect all rows to the driver, or return None if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join if it has at most ``max_rows`` rows; otherwise leave it to be shuffled."""
    rows = collect_if_small(df, max_rows)
    return (
        df
        if rows is None
        else F.broadcast(local_frame(df.sparkSession, rows, df.schema))
    )


def spread(
    df: DataFrame, partition_key: str, bytes_per_task: int = 512 << 10
) -> DataFrame:
    """Repartition an input with few files so that expensive per-row work can use all cores.

    An input that already saturates the cluster is returned unchanged, so large inputs are never shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_partitions = min(n_cores, math.ceil(size_bytes / bytes_per_task))
    if (
        n_partitions <= 1
        or size_bytes >= n_cores * _SCAN_SPLIT_BYTES
        or not 0 < len(df.inputFiles()) < n_partitions
    ):
        return df
    return df.repartition(n_partitions, partition_key)


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``key`` and ``columns`` and drop duplicates. Assumes that rows with the same key are identical."""
    return df.select(key, *columns).distinct()


def global_window() -> WindowSpec:
    """Return a single-partition window for aggregated tables with one row per column, class, segment or model."""
    return Window.partitionBy(F.lit(0))


def global_row_number(*order_by: Column | str) -> Column:
    """Return the one-based row number over all rows of a small aggregated table."""
    return F.row_number().over(global_window().orderBy(*order_by))


def name_at(names: Sequence[str], index_col: str) -> Column:
    """Look up the entry of ``names`` at the zero-based index in ``index_col``."""
    return F.expr(f"get({array(map(text, names))}, {index_col})")
