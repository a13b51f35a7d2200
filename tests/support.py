"""Test helpers for writing input tables and for reading and comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from carestrata.schema import TABLE_SCHEMAS


def arrow_schema(table: str) -> pa.Schema:
    """Convert a table's declared schema to Arrow, using DuckDB so that no SparkSession is needed."""
    ddl = (
        TABLE_SCHEMAS[table]
        .replace(":", "")
        .replace("timestamp", "timestamptz")
        .replace("binary", "blob")
    )
    while "<" in ddl:
        ddl = re.sub(
            r"struct<([^<>]*)>", r"struct(\1)", re.sub(r"array<([^<>]*)>", r"\1[]", ddl)
        )
    connection = duckdb.connect()
    connection.sql(f"CREATE TABLE declared ({ddl})")
    return connection.sql("FROM declared").to_arrow_table().schema


def write_rows(path: Path, table: str, rows: Iterable[Mapping | tuple]) -> None:
    schema = arrow_schema(table)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, files: int = 1, **tables: list) -> str:
    """Write each table's rows round-robin across ``files`` Parquet files and return the directory."""
    for table, rows in tables.items():
        for part in range(files):
            write_rows(
                data_dir / f"{table}.parquet" / f"part-{part}.parquet",
                table,
                rows[part::files],
            )
    return str(data_dir)


def read_rows(path: Path | str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(data: DataFrame | list[dict], key: str) -> dict:
    rows = data if isinstance(data, list) else collect_rows(data)
    rows_by_key = {row[key]: row for row in sorted(rows, key=lambda row: row[key])}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def column(rows: Iterable[dict] | Mapping, name: str) -> np.ndarray:
    return np.array(
        [row[name] for row in (rows.values() if isinstance(rows, Mapping) else rows)]
    )


def run_sql(data_dir: str, statement: str) -> list[dict]:
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection.sql(statement).to_arrow_table().to_pylist()


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance) or (
            actual != actual and expected != expected
        )
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    sort_keys: str,
    tolerance: float = 1e-9,
):
    """Assert that rows and column order match, ignoring row order. ``sort_keys`` is a space-separated column list."""
    actual, expected = (
        sorted(
            rows if isinstance(rows, list) else collect_rows(rows),
            key=lambda row: [row[key] for key in sort_keys.split()],
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            list(actual_row.items()), list(expected_row.items()), tolerance
        ), f"{actual_row} instead of {expected_row}"


def pairwise_auc(labels, scores) -> float:
    """Compute ROC-AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def run_stream_with_replay(
    data_dir: str,
    table: str,
    rows: list,
    out_dir: Path,
    run_stream: Callable[[], DataFrame],
) -> DataFrame:
    """Run a stream on two overlapping batches, then replay the last one by simulating a crash before its commit."""
    third = len(rows) // 3
    for batch_id, batch in enumerate((rows[third:], rows[: 2 * third])):
        write_rows(
            Path(data_dir) / f"{table}.parquet" / f"delivery-{batch_id}.parquet",
            table,
            batch,
        )
        run_stream()
    (commits_dir,) = out_dir.glob("*/checkpoint/commits")
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink(missing_ok=True)
    return run_stream()
