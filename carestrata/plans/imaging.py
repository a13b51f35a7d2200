"""Retinal imaging jobs: dataset indexing, preprocessing, severity model training and upload screening."""

from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.functions.severity import grading_columns
from carestrata.operators import images, screening
from carestrata.operators.frames import spread
from carestrata.operators.image_classifier import (
    EPOCHS,
    ImageClassifier,
    fit_image_classifier,
)
from carestrata.operators.keyed import add_row_numbers
from carestrata.operators.severity_heads import (
    SEVERITY_HEADS,
    filter_graded_images,
    loss_and_accuracy,
    predict_severity,
    filter_valid_embeddings,
)
from carestrata.plans.readings import CURRENT_IMAGE_MODEL, write_severity_comparison
from carestrata.session import run_concurrently
from carestrata.sources.delivery import IMAGES, read_model_images
from carestrata.sources.files import list_files
from carestrata.sources.image_folder import class_folders, label_images, locate_images
from carestrata.sources.tables import is_delivered, read_table
from carestrata.sources.workspace import Workspace, qualified_path

__all__ = [
    "augment_training_images",
    "compare_severity_heads",
    "grade_with_current_head",
    "image_tensors",
    "index_image_folder",
    "list_test_images",
    "screen_uploads",
    "serve_current_head",
    "train_and_screen_uploads",
    "train_image_classifier",
    "train_severity_head",
    "train_severity_mlp",
]

MAX_CLASSES = 100

_IMAGE_MODEL = "image_classifier/model.json"
_IMAGE_BYTES_PER_TASK = 64 << 10


def _read_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    if is_delivered(spark, data_dir, "fundus_files"):
        root = qualified_path(spark, data_dir)
        return read_model_images(root, list_files(spark, root, IMAGES))
    return spread(
        read_table(spark, data_dir, "fundus_files"), "path", _IMAGE_BYTES_PER_TASK
    ).select("path", "content")


def read_labelled_images(
    spark: SparkSession, data_dir: str, max_classes: int
) -> tuple[DataFrame, list[str]]:
    """Return the labelled images (``path``, ``split``, ``label``, ``content``) and the class folders in label order."""
    classes = class_folders(
        locate_images(read_table(spark, data_dir, "fundus_files")), max_classes
    )
    if classes is None:
        raise ValueError(
            f"The image folder has more than max_classes={max_classes} class folders."
        )
    labelled = label_images(locate_images(_read_image_files(spark, data_dir)), classes)
    return labelled.select("path", "split", "label", "content"), classes


def index_image_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """List image files with the split and class parsed from their paths, without decoding their content."""
    files = locate_images(read_table(spark, data_dir, "fundus_files"))
    labelled = label_images(
        files.withColumn("n_bytes", F.length("content").cast("bigint")),
        class_folders(files),
    )
    return labelled.select(
        "path", "split", "class_dir", "label", "file_name", "n_bytes"
    )


def list_test_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the test split's PNG files with names and sizes, numbered in path order, for selecting cases to review."""
    path = F.col("path")
    files = read_table(spark, data_dir, "fundus_files").filter(
        path.startswith("images/test/") & path.endswith(".png")
    )
    numbered = add_row_numbers(
        files.select("path", (F.length("content") / 1000).alias("size_kb")), "path"
    )
    return numbered.select(
        "path",
        "position",
        F.substring_index("path", "/", -1).alias("file_name"),
        "size_kb",
    )


def image_tensors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode, resize and normalise every file, and return a compact summary of each tensor.

    The full tensors are written to ``image_tensors`` for use as model input. Each file is decoded once.
    """
    tensors = images.with_tensors(_read_image_files(spark, data_dir))
    return (
        Workspace.open(spark, out_dir)
        .write_table("image_tensors", tensors)
        .drop("tensor")
    )


def augment_training_images(
    spark: SparkSession, data_dir: str, epoch: int = 1
) -> DataFrame:
    """Augment each training image for one epoch with a reproducible random flip, rotation and colour jitter."""
    train = locate_images(_read_image_files(spark, data_dir)).filter("split = 'train'")
    return images.summarize_views(train.select("path", "content"), epoch)


def train_image_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Train a severity classifier on the pixels of the training images, and score every readable image.

    Each file is decoded once to generate the augmented views for all epochs. The model, its training log and
    the list of unreadable files are written to ``image_classifier/``. Training memory is quadratic in the
    number of classes, so more than ``max_classes`` class folders raises a ``ValueError``.
    """
    workspace = Workspace.open(spark, out_dir)
    folder = workspace / "image_classifier"
    labelled, classes = read_labelled_images(spark, data_dir, max_classes)
    augmentations = F.when(
        F.col("split") == "train",
        F.array(*(images.random_view(epoch) for epoch in range(1, EPOCHS + 1))),
    )
    descriptors = folder.write_table(
        "descriptors", images.extract_image_descriptors(labelled, augmentations)
    )
    readable = descriptors.filter("readable")
    (model, training_log), _ = run_concurrently(
        spark,
        lambda: fit_image_classifier(readable, classes),
        lambda: folder.write_table(
            "unreadable",
            descriptors.filter("NOT readable").select("path", "split", "label"),
        ),
    )
    folder.write_json("training_logs.json", {"image_classifier": training_log})
    workspace.write_json(_IMAGE_MODEL, asdict(model))
    return model.classify(readable).select(
        "path", "split", "label", "probabilities", "prediction"
    )


def load_image_model(workspace: Workspace) -> ImageClassifier:
    """Load the classifier saved in the workspace by ``train_image_classifier``. Raise an error if it is missing."""
    workspace.require_model(_IMAGE_MODEL)
    return ImageClassifier(**workspace.read_json(_IMAGE_MODEL))


def screen_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Reject invalid uploads, and predict severity and referral for the rest with the saved image model.

    The model is loaded from ``model_dir``, which defaults to the output directory; a missing model raises an error.
    One result per upload is written to ``screening/``, along with the rejected uploads and their rejection reasons.
    """
    workspace = Workspace.open(spark, out_dir)
    model = load_image_model(Workspace.open(spark, model_dir or workspace.root))
    uploads = spread(
        read_table(spark, data_dir, "fundus_uploads"),
        "upload_id",
        _IMAGE_BYTES_PER_TASK,
    )
    # Deduplicate after scoring: retried uploads are rare, so rescoring them is cheaper than shuffling all image bytes.
    results = screening.screen(uploads, model).dropDuplicates(["upload_id"])
    saved_results = workspace.write_table("screening/results", results)
    workspace.write_table("screening/rejected", screening.rejected(saved_results))
    return saved_results


def train_and_screen_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the image classifier on the labelled images, then use it to screen the uploads."""
    root = Workspace.open(spark, out_dir).root
    train_image_classifier(spark, data_dir, root)
    return screen_uploads(spark, data_dir, root)


def _train_head(workspace: Workspace, data_dir: str, head_name: str) -> DataFrame:
    embeddings = filter_valid_embeddings(
        spread(read_table(workspace.spark, data_dir, "fundus_features"), "image_id")
    )
    model = SEVERITY_HEADS[head_name](embeddings)
    folder = workspace / "severity_heads" / head_name
    run_concurrently(
        workspace.spark,
        lambda: folder.save_model("model", model),
        lambda: folder.write_json(
            "metrics.json", loss_and_accuracy(model, embeddings, "train", "val")
        ),
    )
    return predict_severity(model, embeddings)


def train_severity_head(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a linear severity head on frozen image embeddings, and score every valid embedding."""
    return _train_head(Workspace.open(spark, out_dir), data_dir, "linear_head")


def train_severity_mlp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a two-layer MLP severity head on frozen image embeddings, and score every valid embedding."""
    return _train_head(Workspace.open(spark, out_dir), data_dir, "perceptron")


def compare_severity_heads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train both severity heads, evaluate them on the graded test images and record the champion."""
    workspace = Workspace.open(spark, out_dir)

    def train_and_score(head_name: str) -> DataFrame:
        scored = filter_graded_images(
            _train_head(workspace, data_dir, head_name), "test"
        )
        return scored.select(
            F.lit(head_name).alias("model"),
            F.col("severity").alias("grade"),
            F.col("prediction").alias("predicted"),
        )

    linear, perceptron = run_concurrently(
        spark,
        lambda: train_and_score("linear_head"),
        lambda: train_and_score("perceptron"),
    )
    return write_severity_comparison(
        workspace / "severity_heads", linear.unionByName(perceptron)
    )


def grade_with_current_head(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict severity and referral for every valid embedding, using the head last promoted in the output directory."""
    folder = Workspace.open(spark, out_dir) / "severity_heads"
    folder.require_model(CURRENT_IMAGE_MODEL)
    head_name = folder.read_json(CURRENT_IMAGE_MODEL)["model"]
    model = (folder / head_name).load_model("model", PipelineModel)
    scored = predict_severity(
        model, filter_valid_embeddings(read_table(spark, data_dir, "fundus_features"))
    )
    return scored.select(
        "image_id",
        F.lit(head_name).alias("model"),
        *grading_columns(F.col("prediction"), "probabilities"),
    )


def serve_current_head(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Promote the better of the two severity heads and use it to grade every valid image embedding."""
    root = Workspace.open(spark, out_dir).root
    compare_severity_heads(spark, data_dir, root)
    return grade_with_current_head(spark, data_dir, root)
