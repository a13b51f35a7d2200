"""Operators on a ``content`` column of image bytes.

Pixels are processed within the task that read the file, and only the requested results are returned to Spark.
Unreadable files produce null results instead of raising an error.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carestrata.functions.literals import number
from carestrata.functions.pixels import (
    augment,
    extract_view_descriptors,
    grid_means,
    normalize,
    resize,
)
from carestrata.functions.png import PNG_ERRORS, open_png
from carestrata.schema import SEED

# Sampling ranges for an augmented view's rotation angle (in degrees) and colour jitter factors.
AUGMENTATION_RANGES = {
    "angle": (-180, 180),
    "brightness": (0.8, 1.2),
    "contrast": (0.8, 1.2),
}

_IMAGES_PER_BATCH = 64
_DECODED_PREFIX = b"decoded pixels:"


class Image(NamedTuple):
    """An image's original dimensions and its resized colour ``planes``."""

    width: int
    height: int
    planes: np.ndarray


def decoded_content(image: Column) -> Column:
    """Serialise a Spark image struct as ``content``: a shape header line followed by greyscale or BGR pixels."""
    header = F.format_string(
        "%d %d %d\n", image["height"], image["width"], image["nChannels"]
    )
    return F.concat(F.lit(_DECODED_PREFIX), header.cast("binary"), image["data"])


def _open_image(content: bytes | None) -> tuple[int, int, Iterable[np.ndarray]]:
    if not content or not content.startswith(_DECODED_PREFIX):
        return open_png(content)
    header, _, data = content.partition(b"\n")
    height, width, channels = (
        max(int(size), 1) for size in header.removeprefix(_DECODED_PREFIX).split()
    )
    pixels = np.frombuffer(data, np.uint8).reshape(height, width, channels)
    return width, height, [pixels[..., [2, 1, 0] if channels >= 3 else [0, 0, 0]]]


def load_image(content: bytes | None) -> Image | None:
    """Decode and resize an image of any size. Return None if the file is truncated or corrupt."""
    try:
        width, height, strips = _open_image(content)
        return Image(width, height, resize(width, height, strips))
    except PNG_ERRORS:
        return None


def map_images(
    images_df: DataFrame, func: Callable[..., Mapping], result_ddl: str, *arg_cols: str
) -> DataFrame:
    """Replace ``content`` with ``readable`` and the ``result_ddl`` columns returned by ``func(image, *arg_cols)``."""
    result_schema = StructType.fromDDL(f"readable boolean, {result_ddl}")
    arrow_schema = to_arrow_schema(result_schema)

    def process_image(content: bytes | None, *args) -> dict:
        image = load_image(content)
        return (
            {"readable": False}
            if image is None
            else {"readable": True, **func(image, *args)}
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _IMAGES_PER_BATCH):
                chunk = batch.slice(start, _IMAGES_PER_BATCH)
                records = map(
                    process_image,
                    *(chunk[name].to_pylist() for name in ("content", *arg_cols)),
                )
                inputs = chunk.drop_columns("content")
                results = pa.RecordBatch.from_pylist(list(records), arrow_schema)
                yield pa.record_batch(
                    [*inputs.columns, *results.columns],
                    [*inputs.column_names, *results.column_names],
                )

    return images_df.mapInArrow(
        process_batches, StructType([*images_df.drop("content").schema, *result_schema])
    )


def with_tensors(images_df: DataFrame) -> DataFrame:
    """Add each image's original size, normalised ``tensor``, and the tensor's block means and standard deviations.

    The tensor is flattened in channel, row, column (CHW) order.
    """

    def convert_to_tensor(image: Image) -> dict:
        tensor = normalize(image.planes)
        return {
            "width": image.width,
            "height": image.height,
            "grid_means": grid_means(tensor),
            "channel_stds": tensor.std(axis=(1, 2), dtype=np.float64),
            "tensor": tensor.ravel(),
        }

    result_ddl = "width int, height int, grid_means array<double>, channel_stds array<double>, tensor array<float>"
    return map_images(images_df, convert_to_tensor, result_ddl)


def random_view(epoch: int, seed: int = SEED) -> Column:
    """Derive an epoch's augmentation parameters (flips, angle, colour factors) from a hash of the file's ``path``."""

    def uniform_sql(name: str) -> str:
        return f"shiftrightunsigned(xxhash64(path, {epoch}, {seed}L, '{name}'), 11) * {number(2.0**-53)}"

    flips = (f"{uniform_sql(name)} < 0.5D AS {name}" for name in ("flip_h", "flip_v"))
    factors = (
        f"{number(low)} + {number(high - low)} * {uniform_sql(name)} AS {name}"
        for name, (low, high) in AUGMENTATION_RANGES.items()
    )
    return F.expr(f"struct({', '.join([*flips, *factors])})")


def summarize_views(images_df: DataFrame, epoch: int) -> DataFrame:
    """Return each readable image's augmentation parameters and the block means of its augmented tensor."""

    def summarize(image: Image, view: dict) -> dict:
        return {"grid_means": grid_means(normalize(augment(image.planes, **view)))}

    views_df = map_images(
        images_df.withColumn("view", random_view(epoch)),
        summarize,
        "grid_means array<double>",
        "view",
    )
    return views_df.where("readable").select(
        *images_df.drop("content").columns, "view.*", "grid_means"
    )


def extract_image_descriptors(
    images_df: DataFrame, views: Column | None = None
) -> DataFrame:
    """Extract lesion ``descriptors`` for each image and ``view_descriptors`` for each of its augmented ``views``."""

    def extract_descriptors(image: Image, view_params: list[dict] | None) -> dict:
        original, *augmented = (
            extract_view_descriptors(image.planes, view)
            for view in (None, *(view_params or []))
        )
        return {"descriptors": original, "view_descriptors": augmented}

    views_df = images_df.withColumn(
        "views", F.lit(None).cast("array<int>") if views is None else views
    )
    result_ddl = "descriptors array<double>, view_descriptors array<array<double>>"
    return map_images(views_df, extract_descriptors, result_ddl, "views").drop("views")
