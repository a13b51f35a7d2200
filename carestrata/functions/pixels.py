"""Resizing, augmentation and feature extraction for a single image, stored as channel-first RGB planes."""

from collections.abc import Iterable, Mapping
from functools import cache, lru_cache

import numpy as np

IMAGE_SIZE = 128
GRID_SIZE = 4

# Per-channel means and standard deviations that image models expect, and the RGB-to-greyscale weights.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)
GREY_WEIGHTS = (0.299, 0.587, 0.114)

# Lesion descriptor settings: spot radii in pixels, and contrast thresholds relative to retinal brightness.
_SPOT_RADII = (2, 4, 7)
_SPOT_CONTRASTS = (0.08, 0.2, 0.35, 0.5)
NUM_DESCRIPTORS = len(_SPOT_RADII) * len(_SPOT_CONTRASTS) * 2 * 3
# Spot detection runs on a quantised tensor. At this scale, normalised values just fit in int8.
_QUANTIZATION_SCALE = 48
_CENTRE_CROP = slice(IMAGE_SIZE // 4, -IMAGE_SIZE // 4, 2)
_TILE_SIZE = 4096


@lru_cache(maxsize=16)
def _resampling_weights(length: int, start: int, count: int) -> np.ndarray:
    """Compute triangle filter weights for a slice of an axis resized from ``length`` to ``IMAGE_SIZE`` pixels.

    The filter widens when downsampling so that no source pixel is skipped.
    """
    scale = length / IMAGE_SIZE
    offsets = (np.arange(start, start + count) + 0.5) - (
        np.arange(IMAGE_SIZE)[:, None] + 0.5
    ) * scale
    return np.maximum(1 - np.abs(offsets) / max(scale, 1), 0).astype(np.float32)


def resize(width: int, height: int, strips: Iterable[np.ndarray]) -> np.ndarray:
    """Bilinearly resize strips of rows x width x RGB to ``IMAGE_SIZE`` x ``IMAGE_SIZE`` uint8 planes, tile by tile."""
    if (width, height) == (IMAGE_SIZE, IMAGE_SIZE):
        return np.ascontiguousarray(np.concatenate(list(strips)).transpose(2, 0, 1))
    sums = np.zeros((3, IMAGE_SIZE, IMAGE_SIZE))
    weights = np.zeros((IMAGE_SIZE, IMAGE_SIZE))
    top = 0
    for rows in (
        strip[start : start + _TILE_SIZE]
        for strip in strips
        for start in range(0, len(strip), _TILE_SIZE)
    ):
        row_weights = _resampling_weights(height, top, len(rows))
        for left in range(0, width, _TILE_SIZE):
            tile = (
                rows[:, left : left + _TILE_SIZE]
                .transpose(2, 0, 1)
                .astype(np.float32, order="C")
            )
            col_weights = _resampling_weights(width, left, tile.shape[2])
            sums += row_weights @ tile @ col_weights.T
            weights += np.outer(row_weights.sum(axis=1), col_weights.sum(axis=1))
        top += len(rows)
    return (sums / weights + 0.5).astype(np.uint8)


def normalize(planes: np.ndarray) -> np.ndarray:
    """Normalise each channel to produce the 3 x ``IMAGE_SIZE`` x ``IMAGE_SIZE`` model input tensor."""
    means, stds = (
        np.array(values, np.float32)[:, None, None]
        for values in (CHANNEL_MEANS, CHANNEL_STDS)
    )
    tensor = planes.astype(np.float32)
    tensor /= np.float32(255)
    tensor -= means
    tensor /= stds
    return tensor


def grid_means(tensor: np.ndarray) -> np.ndarray:
    """Average-pool to a ``GRID_SIZE`` x ``GRID_SIZE`` grid, flattened in channel, row, column order."""
    block_size = IMAGE_SIZE // GRID_SIZE
    return (
        tensor.reshape(3, GRID_SIZE, block_size, GRID_SIZE, block_size)
        .mean(axis=(2, 4), dtype=np.float64)
        .ravel()
    )


def _rotate(planes: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate counter-clockwise about the centre, using nearest-neighbour sampling and black fill."""
    cos = np.cos(np.radians(degrees))
    sin = np.sin(np.radians(degrees))
    x = np.arange(IMAGE_SIZE) + 0.5 - IMAGE_SIZE / 2
    y = x[:, None]
    # The zero padding covers the corners at any angle, so indices never need clipping.
    pad = IMAGE_SIZE // 4
    side = IMAGE_SIZE + IMAGE_SIZE // 2
    padded = np.zeros((3, side, side), np.uint8)
    coords = np.empty((IMAGE_SIZE, IMAGE_SIZE))
    padded[:, pad:-pad, pad:-pad] = planes
    column = np.add(
        np.subtract(cos * x, sin * y, out=coords), IMAGE_SIZE / 2 + 1, out=coords
    ).astype(np.int32)
    row = np.add(
        np.add(sin * x, cos * y, out=coords), IMAGE_SIZE / 2 + 1, out=coords
    ).astype(np.int32)
    row *= side
    row += column
    row += (pad - 1) * (side + 1)
    return padded.reshape(3, -1).take(row, axis=1, mode="wrap")


def _brightness_adjusted_mean(plane: np.ndarray, brightness: np.float32) -> np.float32:
    adjusted = plane.astype(np.float32)
    adjusted *= brightness
    if plane.max() * brightness > 255:
        adjusted.clip(0, 255, out=adjusted)
    return adjusted.sum() / adjusted.size


def _prepare_augmentation(
    planes: np.ndarray,
    flip_h: bool,
    flip_v: bool,
    angle: float,
    brightness: float,
    contrast: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flipped and rotated planes, and a 256-entry lookup table for brightness and contrast."""
    rotated = _rotate(planes[:, :: -1 if flip_v else 1, :: -1 if flip_h else 1], angle)
    levels = np.minimum(np.arange(256) * brightness, 255)
    grey_mean = (
        np.array(
            [
                _brightness_adjusted_mean(plane, np.float32(brightness))
                for plane in rotated
            ]
        )
        @ GREY_WEIGHTS
    )
    return rotated, np.rint(
        np.clip(grey_mean + contrast * (levels - grey_mean), 0, 255)
    ).astype(np.uint8)


def _apply_lookup_table(table: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return np.frombuffer(
        bytearray(levels).translate(table.tobytes()), table.dtype
    ).reshape(levels.shape)


def augment(
    planes: np.ndarray,
    flip_h: bool,
    flip_v: bool,
    angle: float,
    brightness: float,
    contrast: float,
) -> np.ndarray:
    """Apply flips, rotation, brightness and contrast, in that order."""
    rotated, lookup_table = _prepare_augmentation(
        planes, flip_h, flip_v, angle, brightness, contrast
    )
    return _apply_lookup_table(lookup_table, rotated)


def _quantize(tensor: np.ndarray) -> np.ndarray:
    return np.rint(tensor * _QUANTIZATION_SCALE).astype(np.int8)


def _pad_edges(planes: Iterable[np.ndarray], pad: int) -> np.ndarray:
    """Pad three planes by replicating their edge pixels ``pad`` times."""
    padded = np.empty((3, IMAGE_SIZE + 2 * pad, IMAGE_SIZE + 2 * pad), np.int8)
    inner = padded[:, pad:-pad]
    for rows, plane in zip(inner, planes):
        rows[:, pad:-pad] = plane
    inner[..., :pad], inner[..., -pad:] = inner[..., [pad]], inner[..., [-pad - 1]]
    padded[:, :pad], padded[:, -pad:] = inner[:, :1], inner[:, -1:]
    return padded


def _ring_extremum(
    extremum_fn: np.ufunc, flat: np.ndarray, side: int, radius: int, margin: int
) -> np.ndarray:
    """Reduce a ring of eight points around each pixel with ``extremum_fn``.

    The points are the corners of two squares, each reduced along one edge direction and then the other.
    """
    diagonal = round(radius / 2**0.5)
    square_extrema = []
    for shift_a, shift_b in (
        (radius * (side - 1), radius * (side + 1)),
        (2 * diagonal, 2 * diagonal * side),
    ):
        corners = flat[
            margin
            - (shift_a + shift_b) // 2 : flat.size
            - margin
            + (shift_a + shift_b) // 2
        ]
        edge_extrema = extremum_fn(corners[:-shift_a], corners[shift_a:])
        square_extrema.append(
            extremum_fn(edge_extrema[:-shift_b], edge_extrema[shift_b:])
        )
    return extremum_fn(*square_extrema, out=square_extrema[0])


def _count_spot_pixels(
    quantized_planes: Iterable[np.ndarray], red_crop: np.ndarray
) -> list[int]:
    """Count spot pixels by radius, polarity (dark or bright), channel and contrast threshold.

    Retinal brightness is estimated from ``red_crop``, the centre crop of the normalised red plane.
    """
    pad = max(_SPOT_RADII)
    # Flatten the planes so that one shifted slice selects the same neighbour of every pixel.
    flat = _pad_edges(quantized_planes, pad).ravel()
    side = IMAGE_SIZE + 2 * pad
    margin = pad * (side + 1)
    pixels = flat[margin:-margin]
    sorted_red = np.sort(red_crop, axis=None)
    brightness = (
        float(sorted_red[sorted_red.size // 2 - 1] + sorted_red[sorted_red.size // 2])
        / 2
        * CHANNEL_STDS[0]
        + CHANNEL_MEANS[0]
    )
    thresholds = [
        [
            int(contrast * brightness / std * _QUANTIZATION_SCALE)
            for contrast in _SPOT_CONTRASTS
        ]
        for std in CHANNEL_STDS
    ]
    diffs = np.empty((3, side * side), np.uint8)
    image_mask = np.zeros((3, side, side), np.uint8)
    counts = []
    image_mask[:, pad:-pad, pad:-pad] = 255
    flat_diffs = diffs.ravel().view(np.int8)[margin:-margin]
    for radius in _SPOT_RADII:
        ring_min, ring_max = (
            _ring_extremum(fn, flat, side, radius, margin)
            for fn in (np.minimum, np.maximum)
        )
        for higher, lower in (
            (np.maximum(ring_min, pixels, out=ring_min), pixels),
            (pixels, np.minimum(ring_max, pixels, out=ring_max)),
        ):
            np.subtract(higher, lower, out=flat_diffs)
            diffs &= image_mask.reshape(3, -1)
            for plane, plane_thresholds, max_diff in zip(
                diffs, thresholds, diffs.max(axis=1).tolist()
            ):
                counts += [
                    np.count_nonzero(plane > cutoff) if cutoff < max_diff else 0
                    for cutoff in plane_thresholds
                ]
    return counts


def lesion_descriptors(tensor: np.ndarray) -> np.ndarray:
    """Compute log-scaled areas of small dark and bright spots in a normalised image, by radius, channel and contrast.

    A pixel is in a spot if it is darker or brighter than all eight points of a surrounding ring, which excludes
    vessels and edges. The counts are nearly invariant to flips, rotation and brightness changes.
    """
    return np.log1p(
        _count_spot_pixels(_quantize(tensor), tensor[0, _CENTRE_CROP, _CENTRE_CROP])
    )


@cache
def _normalisation_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build per-channel lookup tables of the normalised and quantised values of all 256 intensity levels."""
    normalised = normalize(np.tile(np.arange(256), (3, 1, 1)))[:, 0]
    return normalised, _quantize(normalised)


def extract_view_descriptors(
    planes: np.ndarray, view: Mapping | None = None
) -> np.ndarray:
    """Compute ``lesion_descriptors`` after applying the augmentation parameters in ``view`` and normalising.

    Colour adjustment and normalisation map equal intensities to equal values, so both use 256-entry lookup tables.
    """
    planes, levels = (
        _prepare_augmentation(planes, **view)
        if view
        else (planes, np.arange(256, dtype=np.uint8))
    )
    normalised, quantized = (
        table.take(levels, axis=1) for table in _normalisation_tables()
    )
    return np.log1p(
        _count_spot_pixels(
            map(_apply_lookup_table, quantized, planes),
            normalised[0].take(planes[0, _CENTRE_CROP, _CENTRE_CROP]),
        )
    )
