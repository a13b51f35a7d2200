"""Distributed file listing and reading on executors.

Spark's built-in readers skip empty files and names that start with a dot or an underscore, and can't stream
a binary file. When every file must be accounted for, tasks access the file system directly.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carestrata.operators.frames import local_frame
from carestrata.operators.keyed import shuffle_parallelism
from carestrata.session import checkpoint

_BATCH_BYTES = 16 << 20
_BATCH_ROWS = 4096


def split_path(path: str) -> tuple[str | None, str | None, str]:
    """Split a Hadoop path into scheme, authority and path. Hadoop paths are not URL-encoded."""
    return re.fullmatch(
        r"(?:([a-z][a-z0-9+]*):)?(//[^/]*)?(.*)", path, re.DOTALL
    ).groups()


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and the location within it."""
    scheme, authority, location = split_path(path)
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority or '//'}{quote(location)}"
    )


def read_files_distributed(
    files_df: DataFrame,
    read_fn: Callable[[Iterator[dict]], Iterable[Mapping]],
    schema: str,
) -> DataFrame:
    """Repartition a file listing across tasks and apply ``read_fn`` to each partition to produce records.

    Records are returned to Spark in batches of bounded size, regardless of how many a file contains.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for record in read_fn(row for batch in batches for row in batch.to_pylist()):
            records.append(record)
            n_bytes += sum(
                len(value)
                for value in record.values()
                if isinstance(value, bytes | str)
            )
            if n_bytes >= _BATCH_BYTES or len(records) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(records, arrow_schema)
                records, n_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return files_df.repartition(shuffle_parallelism(files_df)).mapInArrow(
        read_partition, schema
    )


def list_files(spark: SparkSession, root: str, subdir: str = "") -> DataFrame:
    """Recursively list each file's ``path`` (relative to ``root``), ``n_bytes`` and ``modified_at``.

    Directories at the same depth are listed in parallel.
    """

    def list_entries(directories: Iterator[dict]) -> Iterator[dict]:
        filesystem, location = resolve_filesystem(root)
        for directory in directories:
            for entry in filesystem.get_file_info(
                fs.FileSelector(f"{location}/{directory['path']}")
            ):
                yield {
                    "path": f"{directory['path']}/{entry.base_name}".lstrip("/"),
                    "n_bytes": entry.size,
                    "modified_at": entry.mtime,
                    "is_folder": entry.type == fs.FileType.Directory,
                }

    level_dfs = []
    pending_dirs_df = local_frame(spark, [(subdir,)], "path string")
    while not pending_dirs_df.isEmpty():
        entries_df = read_files_distributed(
            pending_dirs_df,
            list_entries,
            "path string, n_bytes bigint, modified_at timestamp, is_folder boolean",
        )
        level_dfs.append(checkpoint(entries_df))
        pending_dirs_df = level_dfs[-1].where("is_folder").select("path")
    return (
        reduce(DataFrame.union, level_dfs)
        .where("n_bytes IS NOT NULL")
        .drop("is_folder")
    )
