"""Test ingestion from files on disk. All file contents, including the corrupt ones, are synthetic."""

import hashlib
import os

import pytest

from carestrata.plans import imaging
from carestrata.sources.delivery import read_extract_lines
from carestrata.sources.files import list_files
from tests import samples
from tests.pictures import make_block_image, encode_png
from tests.support import collect_by_key


def make_csv_row(patient_id: str, **overrides) -> str:
    return ",".join(
        map(str, [patient_id, *samples.baseline_form_inputs(**overrides).values(), 0])
    )


FILES = {
    "extracts/z first.csv": f"patient_id,age\r\n{make_csv_row('P1')}\r\n\n{make_csv_row('P2', age='old')}\nodd\rline\n".encode(),
    "extracts/_É:[1]%20.csv.gz": f"{make_csv_row('P1', age=51)}\n{make_csv_row('Pé')}".encode(),
    "extracts/empty.csv": b"",
    "images/train/1_mild/deep/a b.PNG": encode_png(make_block_image(9, 9)),
    "images/test/0_no_dr/.empty.png": b"",
    "images/notes.txt": b"notes",
    "README": b"\xff",
}


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> str:
    delivery_dir = tmp_path_factory.mktemp("a delivery")
    for mtime, (path, content) in enumerate(FILES.items()):
        (delivery_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (delivery_dir / path).write_bytes(content)
        os.utime(delivery_dir / path, (mtime, mtime))
    return str(delivery_dir)


@pytest.fixture(scope="module")
def lines() -> list[tuple[str, str]]:
    extracts = {
        path[9:]: content.decode()
        for path, content in FILES.items()
        if path.startswith("extracts/") and content
    }
    return [
        (name, line)
        for name, text in extracts.items()
        for line in text.removesuffix("\n").split("\n")
    ]


@pytest.mark.parametrize("part_bytes", [1, 16, 1000])
def test_preserves_line_order_for_any_split_size(spark, delivery, lines, part_bytes):
    actual = collect_by_key(
        read_extract_lines(
            delivery, list_files(spark, delivery, "extracts"), part_bytes
        ),
        "line_id",
    )
    assert [(row["file_name"], row["line"]) for row in actual.values()] == lines


def test_jpeg_tensor_matches_source_png(spark, tmp_path):
    image_dir = tmp_path / "in put/images/train/a"
    image_io = spark._jvm.javax.imageio.ImageIO
    image_dir.mkdir(parents=True)
    (image_dir / "original.png").write_bytes(encode_png(make_block_image(112, 224)))
    (image_dir / "broken.jpg").write_bytes(b"\xff\xd8 no image")
    png_file, jpeg_file = (
        spark._jvm.java.io.File(str(image_dir / name))
        for name in ("original.png", "a+b c.JPEG")
    )
    image_io.write(image_io.read(png_file), "jpg", jpeg_file)
    jpeg, corrupt, png = collect_by_key(
        imaging.image_tensors(spark, str(tmp_path / "in put")), "path"
    ).values()
    assert not corrupt["readable"] and (jpeg["width"], jpeg["height"]) == (224, 112)
    assert jpeg["grid_means"] == pytest.approx(png["grid_means"], abs=0.05)
