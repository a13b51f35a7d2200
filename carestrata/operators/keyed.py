"""Per-key operations that keep partitions balanced under heavy key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.functions.literals import array
from carestrata.session import checkpoint

_TOP_K_FAN_IN = 256
_BUCKETS_PER_TASK = 64
_MIN_PART_ROWS = 64


def shuffle_parallelism(df: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*").select(*df.columns)


def top_k_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key with a one-based ``position``. ``order_by`` must define a total order.

    The top rows are selected in stages: within each task, then within each group of tasks, and finally per key.
    """
    ranked_df = df.withColumn("heat", F.spark_partition_id() % _TOP_K_FAN_IN)
    for partition_cols in ([key, "heat"], [key]):
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        ranked_df = ranked_df.withColumn("position", position).filter(
            F.col("position") <= k
        )
    return ranked_df.drop("heat")


def _key_bucket_sql(df: DataFrame, key: str) -> str:
    return f"pmod(xxhash64(`{key}`), {_BUCKETS_PER_TASK * shuffle_parallelism(df)})"


def compute_salt_counts(df: DataFrame, key: str) -> dict[int, int]:
    """Return the number of salts for each skewed hash bucket of keys, proportional to its row count.

    Each salt targets half the average rows per task, so there are at most two skewed buckets per task. Counting
    buckets rather than keys is exact and shuffles only a bounded number of rows from each task.
    """
    n_splits = 2 * shuffle_parallelism(df)
    counts_df = (
        df.selectExpr(f"{_key_bucket_sql(df, key)} AS bucket").rollup("bucket").count()
    )
    top_counts = dict(counts_df.orderBy(F.desc("count"), "bucket").take(n_splits + 1))
    rows_per_salt = max(top_counts.pop(None, 0) / n_splits, _MIN_PART_ROWS)
    return {
        bucket: math.ceil(count / rows_per_salt)
        for bucket, count in top_counts.items()
        if count > rows_per_salt
    }


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
    salt_counts: dict[int, int] | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys (including null) to distribute their rows across tasks.

    Only lookup rows in the buckets from ``compute_salt_counts`` are replicated. The salt is a hash of ``salt_by``, so
    partitioning is deterministic across task retries. ``join_key`` must have the same type on both sides.
    """
    salt_counts = (
        compute_salt_counts(fact_df, join_key) if salt_counts is None else salt_counts
    )
    if not salt_counts:
        return fact_df.join(lookup_df, join_key, how)
    bucket_sql = _key_bucket_sql(fact_df, join_key)
    entries = ", ".join(f"{bucket}L, {n}" for bucket, n in salt_counts.items())
    # IN is a hash lookup, so only rows in skewed buckets have to search the map.
    n_salts = F.expr(
        f"IF({bucket_sql} IN ({', '.join(map(str, salt_counts))}), map({entries})[{bucket_sql}], 1)"
    )
    salted_df = fact_df.withColumn("_salt", F.pmod(F.hash(salt_by), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def add_row_numbers(df: DataFrame, order_by: str) -> DataFrame:
    """Add a consecutive one-based ``position``, ordered by a unique column, without a single-partition shuffle.

    Rows are range-partitioned, sorted and numbered within each partition, then offset using the partition sizes.
    The checkpoint keeps the partitioning stable, because Spark chooses the range boundaries by sampling.
    """
    sorted_df = df.repartitionByRange(order_by).sortWithinPartitions(order_by)
    sorted_df = checkpoint(
        sorted_df.withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    offsets, next_position = {}, 1
    for partition_id, min_id, n_rows in sorted(
        sorted_df.groupBy("range").agg(F.min("serial"), F.count("*")).collect()
    ):
        offsets[partition_id] = next_position - min_id
        next_position += n_rows
    offsets_sql = array(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.select(
        *df.columns, F.expr(f"serial + {offsets_sql}[range] AS position")
    )
