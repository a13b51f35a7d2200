"""The output directory where jobs store their tables, models and reports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carestrata.session import get_shared_dir

_SUCCESS_MARKER = "_finished"
_LINES_PER_WRITE = 1000


class MissingModelError(LookupError):
    """Raised when a job requires a saved model that does not exist."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, so small files can use the same storage as Spark tables."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it for input files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a string that changes when the file or directory at ``path`` is overwritten or appended to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return f"{status.getPath()} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"


@dataclass(frozen=True)
class Workspace:
    """A directory on any file system Spark can access. Writing to an existing name overwrites only that output."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, out_dir: str | None = None) -> Workspace:
        """Return the workspace at ``out_dir``, or a new one in the cluster's shared directory."""
        return cls(
            spark,
            (
                str(out_dir)
                if out_dir
                else f"{get_shared_dir(spark)}/carestrata-{uuid.uuid4().hex}"
            ),
        )

    def __truediv__(self, name: str) -> Workspace:
        return Workspace(self.spark, self.path(name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path(pattern))
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        ]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path(name))
        return fs.getContentSummary(hadoop_path).getLength()

    def delete(self, name: str) -> None:
        """Delete an output. Use only for outputs that the caller wrote in the current run."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path(name))
        fs.delete(hadoop_path, True)

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a DataFrame as Parquet and read it back, truncating its lineage."""
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(name))
        return self.read_table(name, df.schema).select(*df.columns)

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as CSV with a header, for manual review and spreadsheets."""
        df.write.mode("overwrite").csv(
            self.path(name),
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def write_json_lines(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as JSON Lines, omitting null fields."""
        df.write.mode("overwrite").json(self.path(name), ignoreNullFields=True)

    def write_lines(self, name: str, lines: Iterable[str]) -> None:
        """Stream lines to a single text file without loading them all into memory."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path(name))
        stream = fs.create(hadoop_path, True)
        lines = iter(lines)
        try:
            while chunk := list(islice(lines, _LINES_PER_WRITE)):
                stream.write("".join(f"{line}\n" for line in chunk).encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path(name))
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_json(self, name: str, value: object) -> None:
        self.write_lines(name, [json.dumps(value, indent=2, ensure_ascii=False)])

    def read_json(self, name: str):
        return json.loads(self.read_text(name))

    def require_model(self, name: str) -> None:
        if not self.exists(name):
            raise MissingModelError(
                f"There is no saved model at {self.path(name)}. Run its training job first."
            )

    def save_model(self, name: str, model: MLWritable) -> None:
        model.write().overwrite().save(self.path(name))

    def load_model(self, name: str, model_class: type[MLReadable]):
        self.require_model(name)
        return model_class.load(self.path(name))

    def list_files(self, *names: str) -> DataFrame:
        """List ``path`` and ``size_kb`` for every data file under the named outputs, without reading contents."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([self.path(name) for name in names])
        return files_df.select("path", (F.col("length") / 1000).alias("size_kb"))

    def was_built_from(self, input_fingerprint: str) -> bool:
        """Return whether the last ``run_stage`` in this directory completed with the same ``input_fingerprint``."""
        return (
            self.exists(_SUCCESS_MARKER)
            and self.read_text(_SUCCESS_MARKER) == f"{input_fingerprint}\n"
        )

    def run_stage(
        self,
        input_fingerprint: str,
        build_fn: Callable[[Workspace], object],
        resume: bool = True,
    ) -> Workspace:
        """Populate this directory with ``build_fn``. With ``resume``, reuse a completed build of the same inputs."""
        if not (resume and self.was_built_from(input_fingerprint)):
            self.write_lines(_SUCCESS_MARKER, [])
            build_fn(self)
            self.write_lines(_SUCCESS_MARKER, [input_fingerprint])
        return self
