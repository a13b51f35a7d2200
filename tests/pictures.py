"""Synthetic images for tests."""

import struct
import zlib
from itertools import product

import numpy as np


def encode_png(
    pixels: np.ndarray,
    colour: int = 2,
    filters: tuple = (0,),
    palette: np.ndarray | None = None,
) -> bytes:
    height, width, channels = pixels.shape
    padded = np.pad(pixels.astype(int), ((1, 0), (1, 0), (0, 0)))
    scanlines = bytearray()
    for y in range(height):
        scanlines.append(filter_type := filters[y % len(filters)])
        for x, channel in product(range(width), range(channels)):
            (upper_left, up), (left, current) = padded[
                y : y + 2, x : x + 2, channel
            ].tolist()
            paeth = min(
                (left, up, upper_left),
                key=lambda predictor: abs(left + up - upper_left - predictor),
            )
            scanlines.append(
                (
                    current
                    - {1: left, 2: up, 3: (left + up) // 2, 4: paeth}.get(
                        filter_type, 0
                    )
                )
                % 256
            )
    return assemble_png(width, height, colour, scanlines, palette)


def assemble_png(
    width: int,
    height: int,
    colour: int,
    scanlines: bytes,
    palette: np.ndarray | None = None,
) -> bytes:
    compressed = zlib.compress(scanlines)
    chunks = [
        b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0),
        b"gAMA\0\0\xb1\x8f",
    ]
    chunks += [] if palette is None else [b"PLTE" + palette.tobytes()]
    chunks += [b"IDAT" + compressed[:9], b"IDAT" + compressed[9:], b"IEND"]
    framed_chunks = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)


def make_block_image(height: int, width: int, channels: int = 3) -> np.ndarray:
    blocks = np.random.default_rng([height, width]).integers(
        0, 256, (7, 7, channels), dtype=np.uint8
    )
    return blocks[np.arange(height) * 7 // height][:, np.arange(width) * 7 // width]
