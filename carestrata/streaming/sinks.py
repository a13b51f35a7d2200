"""Streaming sinks with exactly-once semantics: a restart neither loses nor duplicates rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from carestrata.operators.frames import local_frame
from carestrata.session import default_settings
from carestrata.sources.keyed_table import KeyedTable
from carestrata.sources.workspace import Workspace

# Deduplication state retains every ID seen, so store it on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _run_query(
    writer: DataStreamWriter, workspace: Workspace, every: str | None
) -> None:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A query copies the session configuration when it starts.
    with default_settings(workspace.spark, _STATE_DEFAULTS):
        query = (
            writer.option("checkpointLocation", workspace.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append(
    stream_df: DataFrame, workspace: Workspace, name: str, every: str | None = None
) -> DataFrame:
    """Append the stream to a single table and return that table."""
    _run_query(
        stream_df.writeStream.format("parquet").option("path", workspace.path(name)),
        workspace,
        every,
    )
    return workspace.read_table(name, stream_df.schema)


def route_stream(
    stream_df: DataFrame,
    workspace: Workspace,
    outputs: Mapping[str, Callable[[DataFrame], DataFrame]],
    every: str | None = None,
) -> dict[str, DataFrame]:
    """Fan out a stream to multiple tables in a single read and return the tables.

    ``outputs`` maps each table name to a function that selects its rows from a micro-batch. Each micro-batch
    has its own partition in each table, so a replay overwrites the previous attempt.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for name, select_rows in outputs.items():
                workspace.write_table(f"{name}/batch={batch_id}", select_rows(batch_df))
        finally:
            batch_df.unpersist()

    def read_output(name: str) -> DataFrame:
        schema = outputs[name](stream_df).schema
        return (
            workspace.read_table(name, schema).drop("batch")
            if workspace.exists(name)
            else local_frame(workspace.spark, [], schema)
        )

    _run_query(stream_df.writeStream.foreachBatch(write_batch), workspace, every)
    return {name: read_output(name) for name in outputs}


def upsert(
    aggregate_df: DataFrame,
    workspace: Workspace,
    name: str,
    keys: Sequence[str],
    every: str | None = None,
) -> DataFrame:
    """Materialize a streaming aggregate by upserting each micro-batch's changed rows, and return the table."""
    table = KeyedTable(workspace / name, keys, aggregate_df.schema)
    _run_query(
        aggregate_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        workspace,
        every,
    )
    return table.read()
