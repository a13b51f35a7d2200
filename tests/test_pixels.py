"""Tests comparing lesion descriptors with a reference implementation on synthetic images."""

import tracemalloc

import numpy as np
import pytest

from carestrata.functions import pixels

AUGMENTATION_PARAMS = {
    "flip_h": True,
    "flip_v": False,
    "angle": 33.0,
    "brightness": 1.17,
    "contrast": 0.86,
}


def make_spotted_image(level: int, noise: int) -> np.ndarray:
    rng = np.random.default_rng(level)
    planes = np.clip(
        level + rng.integers(-noise, noise + 1, (3, 128, 128)), 0, 255
    ).astype(np.uint8)
    planes[:, rng.integers(128, size=60), rng.integers(128, size=60)] = rng.integers(
        256, size=(3, 60)
    )
    return planes


def reference_region_areas(tensor: np.ndarray) -> list[int]:
    quantized = np.rint(tensor * 48).astype(int)
    padded = np.pad(quantized, ((0, 0), (7, 7), (7, 7)), mode="edge")
    areas = []
    retina_brightness = float(np.median(tensor[0, 32:96:2, 32:96:2])) * 0.229 + 0.485
    for radius, diagonal in ((2, 1), (4, 3), (7, 5)):
        offsets = [
            (0, radius),
            (radius, 0),
            (diagonal, diagonal),
            (diagonal, -diagonal),
        ]
        neighbors = np.array(
            [
                np.roll(padded, (sign * y, sign * x), (1, 2))[:, 7:-7, 7:-7]
                for y, x in offsets
                for sign in (1, -1)
            ]
        )
        for local_contrast in (
            neighbors.min(axis=0) - quantized,
            quantized - neighbors.max(axis=0),
        ):
            for plane, std in zip(local_contrast, pixels.CHANNEL_STDS):
                areas += [
                    (plane > int(threshold * retina_brightness / std * 48)).sum()
                    for threshold in (0.08, 0.2, 0.35, 0.5)
                ]
    return areas


def measure_peak_memory(func, *args) -> int:
    func(*args)
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "level, noise", [(0, 0), (3, 3), (140, 4), (128, 128), (255, 0)]
)
def test_lesion_descriptors_match_reference(level, noise):
    tensor = pixels.normalize(make_spotted_image(level, noise))
    np.testing.assert_array_equal(
        pixels.lesion_descriptors(tensor), np.log1p(reference_region_areas(tensor))
    )


def test_normalize_allocates_single_tensor():
    planes = make_spotted_image(140, 4)
    assert measure_peak_memory(pixels.normalize, planes) < 1.5 * 4 * planes.size


@pytest.mark.parametrize("view", [None, AUGMENTATION_PARAMS])
@pytest.mark.parametrize(
    "level, noise", [(0, 0), (3, 3), (140, 4), (128, 128), (255, 0)]
)
def test_view_descriptors_match_reference_without_normalizing_every_pixel(
    level, noise, view, monkeypatch
):
    planes = make_spotted_image(level, noise)
    input_sizes = []
    normalize = pixels.normalize
    expected = np.log1p(
        reference_region_areas(
            normalize(pixels.augment(planes, **view) if view else planes)
        )
    )
    monkeypatch.setattr(
        pixels,
        "normalize",
        lambda values: input_sizes.append(values.size) or normalize(values),
    )
    np.testing.assert_array_equal(
        pixels.extract_view_descriptors(planes, view), expected
    )
    assert sum(input_sizes) <= 3 * 256
