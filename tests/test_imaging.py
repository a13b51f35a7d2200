"""Tests for image decoding, preprocessing, severity models and screening. Generated and corrupt files are synthetic."""

import json
import math
import tracemalloc
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from carestrata.functions import pixels
from carestrata.functions.png import open_png
from carestrata.operators import images
from carestrata.operators.severity_heads import (
    predict_severity,
    filter_valid_embeddings,
)
from carestrata.plans import imaging
from carestrata.sources.tables import read_table
from carestrata.sources.workspace import MissingModelError
from carestrata.streaming.jobs import stream_screen_uploads, train_and_stream_uploads
from tests import samples
from tests.pictures import make_block_image, encode_png, assemble_png
from tests.support import (
    assert_same_rows,
    collect_by_key,
    column,
    run_stream_with_replay,
    read_rows,
    write_tables,
)


def reference_resize(image: np.ndarray) -> np.ndarray:
    for _ in ("rows", "columns"):
        scale, lines = len(image) / 128, []
        for target in range(128):
            weights = [
                max(0, 1 - abs(source + 0.5 - (target + 0.5) * scale) / max(scale, 1))
                for source in range(len(image))
            ]
            lines.append(np.average(image, axis=0, weights=weights))
        image = np.stack(lines, axis=1)
    return image


def reference_augment(
    image: np.ndarray, flip_h, flip_v, angle, brightness, contrast, **_
) -> np.ndarray:
    image = np.flip(
        image, [axis for axis, flipped in enumerate((flip_v, flip_h)) if flipped]
    )
    rotated = np.zeros_like(image)
    inverse_rotation = np.exp(-1j * math.radians(angle))
    for y, x in product(range(128), repeat=2):
        source = complex(x - 63.5, 63.5 - y) * inverse_rotation
        if abs(source.real) < 64 and abs(source.imag) < 64:
            rotated[y, x] = image[round(63.5 - source.imag), round(63.5 + source.real)]
    brightened = np.clip(rotated * brightness, 0, 255)
    mean_luma = (brightened @ [0.299, 0.587, 0.114]).mean()
    return np.clip(mean_luma + contrast * (brightened - mean_luma), 0, 255)


def reference_normalize(image: np.ndarray) -> np.ndarray:
    return ((image / 255 - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225]).transpose(
        2, 0, 1
    )


def block_means(tensor: np.ndarray) -> list[float]:
    return [
        plane[y : y + 32, x : x + 32].mean()
        for plane in tensor
        for y in range(0, 128, 32)
        for x in range(0, 128, 32)
    ]


@pytest.mark.parametrize("filters", [(0,), (4,), (2, 1, 2), (3, 1, 4, 2, 0)])
@pytest.mark.parametrize("shape", [(1, 1), (9, 4), (3, 11)])
def test_decodes_all_png_color_types_and_row_filters(filters, shape):
    rng = np.random.default_rng(6)
    palette = rng.integers(0, 256, (256, 3), dtype=np.uint8)
    rgba = rng.integers(0, 256, (*shape, 4), dtype=np.uint8)
    gray = rgba[..., [0, 0, 0]]
    cases = [
        (0, 1, gray),
        (4, 2, gray),
        (2, 3, rgba[..., :3]),
        (6, 4, rgba[..., :3]),
        (3, 1, palette[rgba[..., 0]]),
    ]
    for color_type, channels, expected in cases:
        for strip_bytes in (1, 40, 10_000):
            *_, strips = open_png(
                encode_png(rgba[..., :channels], color_type, filters, palette),
                strip_bytes,
            )
            np.testing.assert_array_equal(np.concatenate(list(strips)), expected)


def test_large_image_is_never_fully_materialized_in_memory():
    scanline = bytes([0]) + bytes([40] * 4096 + [200] * 4097)
    content = assemble_png(8193, 8192, 0, scanline * 8192)
    tracemalloc.start()
    image = images.load_image(content)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (image.width, image.height) == (8193, 8192) and peak_bytes < 3 * 8193 * 8192
    assert (image.planes[:, :, :63] == 40).all() and (
        image.planes[:, :, 65:] == 200
    ).all()


def test_truncated_and_corrupt_files_are_unreadable():
    valid_png = encode_png(make_block_image(5, 5))
    corrupt_pngs = [valid_png[:i] for i in range(len(valid_png))]
    corrupt_pngs += [
        valid_png[:i] + bytes([valid_png[i] ^ 1]) + valid_png[i + 1 :]
        for i in range(len(valid_png))
    ]
    corrupt_pngs += [
        None,
        encode_png(make_block_image(5, 5), filters=(7,)),
        encode_png(make_block_image(5, 5), colour=6),
    ]
    corrupt_pngs += [
        encode_png(make_block_image(5, 5, 1), 3, palette=palette)
        for palette in (None, np.zeros((2, 3), np.uint8))
    ]
    assert all(images.load_image(content) is None for content in corrupt_pngs)


def test_tensors_and_augmented_views_match_reference(spark, tmp_path):
    source_images = {
        f"images/train/a/{h}x{w}.png": make_block_image(h, w)
        for h, w in [(128, 128), (64, 64), (200, 90), (1, 3)]
    }
    files = [
        (path, samples.START, encode_png(image))
        for path, image in source_images.items()
    ]
    data_dir = write_tables(
        tmp_path / "data",
        fundus_files=[*files, ("images/train/a/empty.png", samples.START, b"")],
    )
    result_df = imaging.image_tensors(spark, data_dir)
    summaries = collect_by_key(result_df, "path")
    tensors = collect_by_key(spark.read.parquet(*result_df.inputFiles()), "path")
    views = collect_by_key(imaging.augment_training_images(spark, data_dir), "path")

    assert list(summaries["images/train/a/empty.png"].values())[1:] == [
        False,
        None,
        None,
        None,
        None,
    ]
    assert views.keys() == source_images.keys()
    for path, image in source_images.items():
        resized = reference_resize(image)
        tensor = reference_normalize(resized)
        assert (summaries[path]["height"], summaries[path]["width"]) == image.shape[:2]
        np.testing.assert_allclose(tensors[path]["tensor"], tensor.ravel(), atol=0.01)
        np.testing.assert_allclose(
            summaries[path]["grid_means"], block_means(tensor), atol=0.01
        )
        np.testing.assert_allclose(
            summaries[path]["channel_stds"], tensor.std(axis=(1, 2)), atol=0.01
        )
        view = reference_normalize(reference_augment(resized, **views[path]))
        np.testing.assert_allclose(
            views[path]["grid_means"], block_means(view), atol=0.02
        )


def test_90_degree_rotation_is_counterclockwise():
    planes = pixels.resize(128, 128, [make_block_image(128, 128)])
    np.testing.assert_array_equal(
        pixels.augment(planes, False, False, 90, 1, 1), np.rot90(planes, axes=(1, 2))
    )


def test_augmentation_params_are_uniform_and_independent(spark):
    paths_df = spark.range(4000).selectExpr("concat('images/train/a/', id) AS path")
    views_df = paths_df.select(
        images.random_view(1).alias("first"), images.random_view(2).alias("second")
    )
    params = np.array(views_df.select("first.*", "second.angle").collect(), dtype=float)
    normalized = (params - [0, 0, -180, 0.8, 0.8, -180]) / [1, 1, 360, 0.4, 0.4, 360]
    assert 0 <= normalized.min() and normalized.max() <= 1
    np.testing.assert_allclose(normalized.mean(axis=0), 0.5, atol=0.03)
    np.testing.assert_allclose(np.corrcoef(normalized.T), np.eye(6), atol=0.06)


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("image_model")


@pytest.fixture(scope="module")
def classified(spark, data_root, model_dir) -> dict:
    return collect_by_key(
        imaging.train_image_classifier(spark, str(data_root / "sf0.1"), model_dir),
        "path",
    )


def test_image_classifier_generalizes_to_test_split(classified, model_dir):
    test_rows = [row for row in classified.values() if row["split"] == "test"]
    assert (column(test_rows, "prediction") == column(test_rows, "label")).mean() > 0.85
    np.testing.assert_allclose(column(classified, "probabilities").sum(axis=1), 1)
    assert (
        column(classified, "probabilities").argmax(axis=1)
        == column(classified, "prediction")
    ).all()
    (log,) = json.loads(
        (model_dir / "image_classifier/training_logs.json").read_text()
    ).values()
    assert (
        column(log, "epoch").tolist() == list(range(1, 11))
        and log[-1]["val_loss"] < log[0]["val_loss"]
    )
    unreadable = collect_by_key(
        read_rows(model_dir / "image_classifier/unreadable"), "path"
    )
    assert unreadable and not unreadable.keys() & classified.keys()


def test_image_classifier_is_fit_on_train_split_only(spark, data_root, tmp_path):
    files = read_rows(data_root / "sf0.001/fundus_files.parquet")
    modified_files = [
        (
            row
            if "/train/" in row["path"]
            else {**row, "content": encode_png(make_block_image(8, 8))}
        )
        for row in files
    ]
    original_df = imaging.train_image_classifier(spark, str(data_root / "sf0.001"))
    modified_df = imaging.train_image_classifier(
        spark, write_tables(tmp_path, 3, fundus_files=modified_files[::-1])
    )
    assert_same_rows(
        modified_df.filter("split = 'train'"),
        original_df.filter("split = 'train'"),
        "path",
        tolerance=1e-6,
    )


def test_batch_and_stream_screen_each_upload_once(
    spark, data_root, classified, model_dir, tmp_path
):
    files = collect_by_key(read_rows(data_root / "sf0.1/fundus_files.parquet"), "path")
    examples = [
        next(row for row in classified.values() if row["prediction"] == severity)
        for severity in range(4)
    ]
    valid_pngs = [files[row["path"]]["content"] for row in examples]
    cases = [("image/jpeg", content, "graded") for content in valid_pngs]
    cases += [
        (content_type, valid_pngs[0], "not_image")
        for content_type in (None, "IMAGE/PNG", "text/plain")
    ]
    cases += [
        ("image/png", content, "unreadable")
        for content in (None, b"", valid_pngs[0][:-20])
    ]
    uploads = [
        (i, None if i % 2 else "P1", samples.START, "eye.png", *case[:2])
        for i, case in enumerate(cases)
    ]

    batch_dir = write_tables(tmp_path / "batch", 2, fundus_uploads=uploads * 2)
    batch_results = collect_by_key(
        imaging.screen_uploads(spark, batch_dir, tmp_path, str(model_dir)), "upload_id"
    )
    assert column(batch_results, "status").tolist() == [status for *_, status in cases]
    assert (
        column(batch_results, "predicted_class_id").tolist()
        == [0, 1, 2, 3] + [None] * 6
    )
    assert (
        column(batch_results, "refer_to_specialist").tolist()
        == [False, False, True, True] + [None] * 6
    )
    assert [
        confidence for _, confidence in batch_results[3]["confidence_scores"]
    ] == pytest.approx(examples[3]["probabilities"], abs=5e-5)
    assert len(read_rows(tmp_path / "screening/rejected")) == 6

    data_dir = str(tmp_path / "stream")
    out_dir = tmp_path / "out"
    stream_results = run_stream_with_replay(
        data_dir,
        "fundus_uploads",
        uploads,
        out_dir,
        lambda: stream_screen_uploads(spark, data_dir, out_dir, str(model_dir)),
    )
    assert collect_by_key(stream_results, "upload_id") == batch_results


@pytest.mark.parametrize(
    "job",
    [imaging.screen_uploads, stream_screen_uploads, imaging.grade_with_current_head],
)
def test_grading_raises_without_saved_model(spark, cohort_dir, job):
    with pytest.raises(MissingModelError, match="no saved model"):
        job(spark, cohort_dir)


def test_batch_and_stream_train_and_screen_jobs_match(spark, data_root):
    jobs = imaging.train_and_screen_uploads, train_and_stream_uploads
    batch_results, stream_results = (
        collect_by_key(job(spark, str(data_root / "sf0.001")), "upload_id")
        for job in jobs
    )
    assert batch_results == stream_results and "graded" in column(
        batch_results, "status"
    )


def test_severity_heads_train_and_reload(spark, cohort_dir, tmp_path):
    comparison = collect_by_key(
        imaging.compare_severity_heads(spark, cohort_dir, tmp_path), "model"
    )
    assert (
        column(comparison, "accuracy").min() > 0.85
        and column(comparison, "is_champion").sum() == 1
    )
    valid_ids = [
        row["image_id"]
        for row in read_rows(f"{cohort_dir}/fundus_features.parquet")
        if np.isfinite(np.array(row["embedding"] or [], dtype=float)).sum()
        == 64
        == len(row["embedding"])
    ]
    served = collect_by_key(
        imaging.grade_with_current_head(spark, cohort_dir, tmp_path), "image_id"
    )
    for name in ("linear_head", "perceptron"):
        head_dir = tmp_path / "severity_heads" / name
        model = PipelineModel.load(str(head_dir / "model"))
        scored = collect_by_key(
            predict_severity(
                model,
                filter_valid_embeddings(
                    read_table(spark, cohort_dir, "fundus_features")
                ),
            ),
            "image_id",
        )
        test_rows = [
            row
            for row in scored.values()
            if row["split"] == "test" and row["severity"] is not None
        ]
        assert list(scored) == sorted(valid_ids)
        assert (
            column(test_rows, "prediction") == column(test_rows, "severity")
        ).mean() == comparison[name]["accuracy"]
        assert json.loads((head_dir / "metrics.json").read_text()).keys() == {
            "train",
            "val",
        }
        if comparison[name]["is_champion"]:
            assert set(column(served, "model")) == {name}
            assert (
                column(served, "predicted_class_id") == column(scored, "prediction")
            ).all()


def test_promoted_head_flags_severe_images_for_referral(spark, tmp_path):
    rng = np.random.default_rng(8)
    rows = [
        (
            i,
            ("train", "val", "test")[i % 3],
            3 * (i % 2),
            rng.normal(i % 2, 0.3, 64).tolist(),
        )
        for i in range(30)
    ]
    served = collect_by_key(
        imaging.serve_current_head(spark, write_tables(tmp_path, fundus_features=rows)),
        "image_id",
    )
    assert column(served, "refer_to_specialist").tolist() == [False, True] * 15


@pytest.mark.parametrize(
    "job", [imaging.train_severity_head, imaging.train_severity_mlp]
)
def test_heads_output_four_probabilities_when_trained_on_two_classes(
    spark, tmp_path, job
):
    rng = np.random.default_rng(7)
    rows = [(i, "train", i % 2, rng.normal(i % 2, 1, 64).tolist()) for i in range(30)]
    rows += [(30, "Train", 3, [0.0] * 64), (31, "train", -1, [0.0] * 64)]
    invalid_embeddings = [
        None,
        [],
        [1.0] * 65,
        *([value] + [0.0] * 63 for value in (None, math.nan, -math.inf)),
    ]
    rows += [
        (40 + i, "train", 2, embedding)
        for i, embedding in enumerate(invalid_embeddings)
    ]
    scored = collect_by_key(
        job(spark, write_tables(tmp_path, fundus_features=rows)), "image_id"
    )
    assert column(scored, "probabilities").shape == (32, 4)
    assert column(scored, "prediction")[:30].tolist() == [i % 2 for i in range(30)]
