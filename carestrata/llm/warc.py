"""Write web pages to WARC archives and read them back. Each file is streamed by a single task."""

import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.llm.tables import sanitize_text
from carestrata.llm.warc_records import labelled_digest, read_records, serialize_record
from carestrata.operators.frames import broadcast_if_small
from carestrata.operators.keyed import salted_join
from carestrata.session import checkpoint
from carestrata.sources.files import resolve_filesystem, read_files_distributed
from carestrata.sources.workspace import Workspace, qualified_path

_RECORD_SCHEMA = (
    "path string, offset bigint, record_id string, record_type string, target_uri string, date string, "
    "refers_to string, payload_digest string, payload binary, problem string"
)
_RECORD_ID_TEMPLATE = "<urn:carestrata:page:{}>"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    workspace: Workspace,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    max_file_bytes: int = 1 << 30,
    level: int = 4,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) and return the manifest of ``.warc.gz`` files.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is written as a response record and the rest
    as revisit records that refer to it. An ID with conflicting payloads is excluded from deduplication, so its
    rows are all written as responses and are never revisit targets.

    A null URL is written as ``about:blank``, rows with a null ID are dropped, and duplicate rows each get a record.
    Pages are never truncated, other columns are ignored, and an empty input produces no files.

    Each task attempt writes its own files, and the manifest (``path``, ``n_records``, ``n_bytes``) lists only those
    from successful attempts. Readers should use the manifest, which is also saved in ``workspace``.
    """
    payloads = pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("bigint").alias("page_id"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    records = payloads.join(
        broadcast_if_small(_find_revisits(payloads, min_revisit_bytes)),
        "page_id",
        "left",
    )
    root = qualified_path(workspace.spark, workspace.path("archives"))
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _serialize_page(**page, date=date, level=level)
            for batch in batches
            for page in batch.to_pylist()
        )
        for first in members:
            yield pa.RecordBatch.from_pylist(
                [_write_file(root, itertools.chain([first], members), max_file_bytes)]
            )

    return workspace.write_table(
        "manifest",
        records.mapInArrow(
            write_partition, "path string, n_records bigint, n_bytes bigint"
        ),
    )


def read_archives(files: DataFrame) -> DataFrame:
    """Read the archives listed in the ``path`` column (e.g. of a manifest) and return one row per record.

    The columns are ``path``, ``offset`` (of the gzip member), ``record_id``, ``record_type``, ``target_uri``,
    ``date``, ``refers_to``, ``payload_digest`` (hex), ``payload`` and ``problem``. A record that fails framing or
    digest validation has ``problem`` set and a null payload, and reading continues with the next member.
    Paths are deduplicated. Null paths and empty files produce no rows.
    """

    def read_partition(archives: Iterator[dict]) -> Iterator[dict]:
        for archive in archives:
            filesystem, file_path = resolve_filesystem(archive["path"])
            with filesystem.open_input_file(file_path) as stream:
                yield from (archive | record for record in read_records(stream))

    return read_files_distributed(
        files.select("path").dropna().distinct(), read_partition, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return ``record_id``, ``record_type``, ``refers_to``, ``payload_digest`` and ``payload_bytes`` per record.

    A revisit gets the payload size of its target record, or null if the target is missing or its digest differs.
    Raises ValueError if any record has a ``problem``.
    """
    metadata_cols = ["record_id", "record_type", "refers_to", "payload_digest"]
    payload_size = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    index = checkpoint(
        records.select(
            *metadata_cols,
            payload_size,
            F.when(F.col("problem").isNotNull(), _format_record_error()).alias("fault"),
        )
    )
    if error := index.agg(F.min("fault")).first()[0]:
        raise ValueError(f"An archive is damaged: {error}.")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = index.filter(~is_revisit).drop("fault")
    targets = originals.selectExpr(
        "record_id AS refers_to", "payload_digest AS stored_digest", "payload_bytes"
    ).distinct()
    revisits = salted_join(
        index.filter(is_revisit).select(*metadata_cols),
        targets,
        "refers_to",
        "record_id",
        "left",
    )
    verified_size = F.when(
        F.col("stored_digest") == F.col("payload_digest"), F.col("payload_bytes")
    )
    return originals.union(revisits.select(*metadata_cols, verified_size))


def parse_page_id(record_id: str) -> Column:
    """Extract the page ID from a record ID written by ``write_archives``. Return null for any other ID."""
    return F.regexp_extract(
        record_id, _RECORD_ID_TEMPLATE.format(r"(-?\d+)"), 1
    ).try_cast("bigint")


def _format_record_error() -> Column:
    return F.format_string("%s at byte %d of %s", "problem", "offset", "path")


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate ``page_id`` to the page storing its payload (``refers_to``). Only digests are shuffled."""
    digest = F.when(
        F.octet_length("payload") >= min_bytes, F.unhex(F.sha2("payload", 256))
    ).otherwise(b"")
    per_page = payloads.select("page_id", digest.alias("digest")).groupBy("page_id")
    per_page = per_page.agg(
        F.min("digest").alias("digest"), F.max("digest").alias("highest")
    )
    digests = checkpoint(
        per_page.filter("digest = highest AND length(digest) > 0").drop("highest")
    )
    duplicates = (
        digests.groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    revisits = salted_join(digests, duplicates, "digest", "page_id").filter(
        "page_id != refers_to"
    )
    return checkpoint(
        revisits.groupBy("page_id").agg(F.max("refers_to").alias("refers_to"))
    )


def _serialize_page(
    page_id: int, url: str, payload: bytes, refers_to: int | None, date: str, level: int
) -> bytes:
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _RECORD_ID_TEMPLATE.format(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_SAFE_CHARS) or "about:blank",
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(payload)
    if refers_to is None:
        return serialize_record(fields, http_header + payload, level)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _RECORD_ID_TEMPLATE.format(refers_to),
    }
    return serialize_record(fields, http_header, level)


def _write_file(root: str, members: Iterator[bytes], max_bytes: int) -> dict:
    """Write gzip members to a temporary file until it reaches ``max_bytes``, then rename it once complete."""
    name = f"{uuid.uuid4().hex}.warc.gz"
    filesystem, directory = resolve_filesystem(root)
    filesystem.create_dir(directory)
    manifest_entry = {"path": f"{root}/{name}", "n_records": 0, "n_bytes": 0}
    with filesystem.open_output_stream(
        f"{directory}/{name}.open", compression=None, buffer_size=1 << 20
    ) as archive:
        for member in members:
            manifest_entry["n_records"] += 1
            manifest_entry["n_bytes"] += archive.write(member)
            if manifest_entry["n_bytes"] >= max_bytes:
                break
    filesystem.move(f"{directory}/{name}.open", f"{directory}/{name}")
    return manifest_entry
