"""DataFrame readers for a delivery directory, with CSV files under ``extracts/`` and images under ``images/``.

Each function takes the directory's fully qualified ``root`` and a file listing from ``files.list_files``.
"""

import hashlib
import io
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.operators.images import decoded_content
from carestrata.operators.keyed import add_row_numbers
from carestrata.schema import TABLE_SCHEMAS
from carestrata.sources.files import (
    resolve_filesystem,
    read_files_distributed,
    split_path,
)

EXTRACTS = "extracts"
IMAGES = "images"
_PART_BYTES = 32 << 20


def read_extract_lines(
    root: str, files: DataFrame, part_bytes: int = _PART_BYTES
) -> DataFrame:
    """Read extract files into the ``patient_lines`` schema, using LF as the only line delimiter.

    Files are read in byte-range splits, and each line belongs to the split it starts in. Splits are numbered by
    file modification time, path and start offset. Line IDs derive from the split number and the line's offset
    within it, so they increase in arrival order.
    """

    def read_lines(splits: Iterator[dict]) -> Iterator[dict]:
        fs, base_path = resolve_filesystem(root)
        for split in splits:
            metadata = {
                "file_name": split["path"].removeprefix(f"{EXTRACTS}/"),
                "exported_at": split["modified_at"],
            }
            with io.BufferedReader(
                fs.open_input_file(f"{base_path}/{split['path']}"), 1 << 20
            ) as stream:
                stream.seek(max(split["start"] - 1, 0))
                offset = len(stream.readline()) - 1 if split["start"] else 0
                while offset < part_bytes and (line := stream.readline()):
                    text = line.removesuffix(b"\n").decode(errors="replace")
                    yield {
                        "line_id": split["position"] * part_bytes + offset,
                        "line": text,
                        **metadata,
                    }
                    offset += len(line)

    start_offsets = F.explode(F.sequence(F.lit(0), F.col("n_bytes"), F.lit(part_bytes)))
    splits = files.withColumn("start", start_offsets).select(
        F.struct("modified_at", "path", "start").alias("part")
    )
    return read_files_distributed(
        add_row_numbers(splits, "part").select("part.*", "position"),
        read_lines,
        TABLE_SCHEMAS["patient_lines"],
    )


def read_image_files(root: str, files: DataFrame) -> DataFrame:
    """Read image files into the ``fundus_files`` schema."""

    def read_contents(file_rows: Iterator[dict]) -> Iterator[dict]:
        fs, base_path = resolve_filesystem(root)
        for file in file_rows:
            with fs.open_input_file(f"{base_path}/{file['path']}") as stream:
                yield {**file, "content": stream.read()}

    return read_files_distributed(
        files.select("path", "modified_at"),
        read_contents,
        TABLE_SCHEMAS["fundus_files"],
    )


def read_model_images(root: str, files: DataFrame) -> DataFrame:
    """Return ``path`` and ``content`` for the image operators, decoding JPEGs with Spark's image data source."""
    is_jpeg = F.col("path").rlike(r"(?i)\.jpe?g\z")
    options = {
        "dropInvalid": True,
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.[jJ][pP]{[gG],[eE][gG]}",
    }
    jpegs = (
        files.sparkSession.read.format("image")
        .options(**options)
        .load(f"{root}/{IMAGES}")
    )
    # image.origin is a URI, where "+" is literal. Escape it so url_decode does not turn it into a space.
    absolute_path = F.url_decode(
        F.replace(F.parse_url("image.origin", F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    )
    relative_path = F.substr(absolute_path, F.lit(len(split_path(root)[-1]) + 2))
    decoded = jpegs.select(
        relative_path.alias("path"), decoded_content(F.col("image")).alias("content")
    )
    non_jpegs = read_image_files(root, files.filter(~is_jpeg)).select("path", "content")
    return non_jpegs.union(
        files.filter(is_jpeg).select("path").join(decoded.hint("merge"), "path", "left")
    )


def read_digests(root: str, files: DataFrame) -> DataFrame:
    """Return each file's ``path``, ``n_bytes`` and ``sha256``, streaming the content to support any file size."""

    def compute_digests(file_rows: Iterator[dict]) -> Iterator[dict]:
        fs, base_path = resolve_filesystem(root)
        for file in file_rows:
            with fs.open_input_file(f"{base_path}/{file['path']}") as stream:
                yield {
                    **file,
                    "sha256": hashlib.file_digest(stream, "sha256").hexdigest(),
                }

    return read_files_distributed(
        files.select("path", "n_bytes"),
        compute_digests,
        "path string, n_bytes bigint, sha256 string",
    )


# Tables that can be loaded from a delivery, mapped to their subdirectory and reader.
DELIVERED_TABLES = {
    "patient_lines": (EXTRACTS, read_extract_lines),
    "fundus_files": (IMAGES, read_image_files),
}
