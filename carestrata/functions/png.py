"""Decoder for 8-bit, non-interlaced PNG, the format produced by the fundus cameras."""

import struct
import zlib
from collections.abc import Iterator

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PALETTE = 3
# Bytes per pixel by PNG colour type: greyscale, RGB, palette, greyscale with alpha, RGBA.
_CHANNELS = {0: 1, 2: 3, _PALETTE: 1, 4: 2, 6: 4}
_SUB, _UP, _AVERAGE, _PAETH = 1, 2, 3, 4
_STRIP_BYTES = 8 << 20

# Exceptions that decoding an invalid, truncated or corrupt PNG can raise.
PNG_ERRORS = (ValueError, LookupError, struct.error, zlib.error)


def open_png(
    content: bytes | None, strip_bytes: int = _STRIP_BYTES
) -> tuple[int, int, Iterator[np.ndarray]]:
    """Return the width, height and a top-to-bottom iterator of uint8 strips (rows x width x RGB). Alpha is dropped.

    Only one strip is decompressed at a time, so no image size limit is needed.
    """
    chunks = _parse_chunks(content or b"")
    width, height, bit_depth, colour_type, *methods = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if bit_depth != 8 or any(methods) or not width * height:
        raise ValueError("unsupported layout")

    def to_rgb(pixels: np.ndarray) -> np.ndarray:
        if colour_type == _PALETTE:
            return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[
                pixels[..., 0]
            ]
        return pixels[..., :3] if pixels.shape[2] >= 3 else pixels[..., [0, 0, 0]]

    return (
        width,
        height,
        map(
            to_rgb,
            _decode_strips(
                chunks[b"IDAT"], height, width, _CHANNELS[colour_type], strip_bytes
            ),
        ),
    )


def _parse_chunks(content: bytes) -> dict[bytes, bytes]:
    if not content.startswith(_SIGNATURE):
        raise ValueError("not a PNG file")
    chunks, offset = {}, len(_SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        end = offset + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[offset + 4 : end]
        ):
            raise ValueError("damaged chunk")
        chunks.setdefault(chunk_type, []).append(content[offset + 8 : end])
        offset = end + 4
    return {chunk_type: b"".join(payloads) for chunk_type, payloads in chunks.items()}


def _decode_strips(
    compressed: bytes, height: int, width: int, channels: int, strip_bytes: int
) -> Iterator[np.ndarray]:
    stream = zlib.decompressobj()
    line_bytes = 1 + width * channels
    prev_row = 0
    rows_per_strip = max(strip_bytes // line_bytes, 1)
    for top in range(0, height, rows_per_strip):
        n_rows = min(rows_per_strip, height - top)
        lines = np.frombuffer(
            stream.decompress(compressed, n_rows * line_bytes), np.uint8
        ).reshape(n_rows, line_bytes)
        pixels = _unfilter(
            lines[:, 1:].reshape(n_rows, width, channels), lines[:, 0], prev_row
        )
        compressed = stream.unconsumed_tail
        prev_row = pixels[-1]
        yield pixels
    if stream.decompress(compressed, 1) or not stream.eof:
        raise ValueError("wrong amount of pixel data")


def _unfilter(
    filtered: np.ndarray, filters: np.ndarray, prev_row: np.ndarray | int
) -> np.ndarray:
    """Reverse the scanline filters. Strips that use only None, Sub and Up are reconstructed a whole row at a time."""
    if filters.max() > _PAETH:
        raise ValueError("unknown row filter")
    if filters.max() > _UP:
        return _unfilter_by_diagonals(filtered, filters, prev_row)
    pixels = filtered.copy()
    pixels[filters == _SUB] = filtered[filters == _SUB].cumsum(axis=1, dtype=np.uint8)
    for row in np.flatnonzero(filters == _UP):
        pixels[row] += pixels[row - 1] if row else prev_row
    return pixels


def _unfilter_by_diagonals(
    filtered: np.ndarray, filters: np.ndarray, prev_row: np.ndarray | int
) -> np.ndarray:
    """Reverse the filters one anti-diagonal at a time, since each pixel depends on its left and upper neighbours.

    Each anti-diagonal is a strided slice of the flattened planes.
    """
    height, width, channels = filtered.shape
    planes = np.zeros((channels, height + 1, width + 1), np.int16)
    pixels = planes.transpose(1, 2, 0)
    flat = planes.reshape(channels, -1)
    pixels[0, 1:], pixels[1:, 1:] = prev_row, filtered
    left_weights, up_weights = (
        np.int16(2) * (filters == kind) + (filters == _AVERAGE) for kind in (_SUB, _UP)
    )
    is_paeth = filters == _PAETH
    for diagonal in range(height + width - 1):
        rows = slice(max(0, diagonal - width + 1), min(height, diagonal + 1))
        first, last = rows.start * width + diagonal, (rows.stop - 1) * width + diagonal
        up_left, up, left, current = (
            flat[:, first + offset : last + offset + 1 : width]
            for offset in (0, 1, width + 1, width + 2)
        )
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - up_left - up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        current += np.where(
            is_paeth[rows],
            paeth,
            (left * left_weights[rows] + up * up_weights[rows]) >> 1,
        )
        current &= 255
    return pixels[1:, 1:].astype(np.uint8)
