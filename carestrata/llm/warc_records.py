"""Serialize and parse WARC 1.1 files (ISO 28500) with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 14
# Maps each record column to the WARC header field it is copied from.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
}


def labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def serialize_record(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a single gzip member, adding the content length and block digest headers."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def read_records(archive: BinaryIO) -> Iterator[dict]:
    """Stream records from a seekable file in order, one at a time. Corrupt records have ``problem`` set."""
    for offset, member in _gzip_members(archive):
        record = {"offset": offset}
        try:
            if member is None:
                raise ValueError("damaged or truncated gzip member")
            _parse_into(record, member)
        except ValueError as error:
            record["problem"] = str(error)
        yield record


def _gzip_members(archive: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    """Yield ``(offset, content)`` per gzip member. A corrupt byte range yields ``(offset, None)`` and is skipped."""
    offset = 0
    buffer = memoryview(b"")
    in_corrupt_range = False
    while buffer := buffer or memoryview(archive.read(_READ_BYTES)):
        start = offset
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        try:
            while not decompressor.eof and (
                buffer := buffer or memoryview(archive.read(_READ_BYTES))
            ):
                chunk = buffer[:_INFLATE_BYTES]
                parts.append(decompressor.decompress(chunk))
                n_consumed = len(chunk) - len(decompressor.unused_data)
                offset, buffer = offset + n_consumed, buffer[n_consumed:]
        except zlib.error:
            parts.clear()
        if decompressor.eof:
            yield start, b"".join(parts)
        else:
            if not in_corrupt_range:
                yield start, None
            offset = _seek_member(archive, start + 1)
            buffer = memoryview(b"")
        in_corrupt_range = not decompressor.eof


def _seek_member(archive: BinaryIO, offset: int) -> int:
    """Seek to the first gzip header at or after ``offset``, or to the end of the file if there is none."""
    while True:
        archive.seek(offset)
        chunk = archive.read(_READ_BYTES)
        magic_index = chunk.find(_GZIP_MAGIC)
        if magic_index >= 0 or len(chunk) < _READ_BYTES:
            return archive.seek(
                offset + (magic_index if magic_index >= 0 else len(chunk))
            )
        offset += len(chunk) - len(_GZIP_MAGIC)


def _parse_into(record: dict, member: bytes) -> None:
    """Parse ``member`` into ``record``, verifying Content-Length and digests. Fields set before an error are kept."""
    header, _, rest = member.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if not version.startswith("WARC/1."):
        raise ValueError("not a WARC record")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    record.update({column: fields.get(name) for column, name in _HEADER_FIELDS.items()})

    length = fields.get("content-length", "")
    if not length.isdecimal() or rest[int(length) :] != _BLANK_LINE:
        raise ValueError("Content-Length doesn't frame the block")
    block = rest[: int(length)]
    _verify_digest(fields, "warc-block-digest", block)
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # Revisit and truncated records don't contain the full payload, so their payload digest can't be verified.
    has_full_payload = (
        record["record_type"] != "revisit" and "warc-truncated" not in fields
    )
    record["payload_digest"] = _verify_digest(
        fields, "warc-payload-digest", payload if has_full_payload else None
    )
    record["payload"] = payload


def _verify_digest(
    fields: Mapping[str, str], name: str, content: bytes | None
) -> str | None:
    """Return a header's base32 or base16 digest as lowercase hex, verifying it against ``content`` if given."""
    if name not in fields:
        return None
    algorithm, _, encoded = fields[name].partition(":")
    actual = hashlib.new(algorithm.lower().replace("-", ""), content or b"").digest()
    is_hex = len(encoded) == 2 * len(actual) and not encoded.endswith("=")
    expected = (
        bytes.fromhex(encoded)
        if is_hex
        else base64.b32decode(encoded.upper() + "=" * (-len(encoded) % 8))
    )
    if content is not None and expected != actual:
        raise ValueError(f"{name} doesn't match the content")
    return expected.hex()
