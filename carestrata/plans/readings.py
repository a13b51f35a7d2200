"""Severity grading of retinal readings from image model logits, and evaluation of those models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.functions.severity import NUM_SEVERITIES, grading_columns, severity_name
from carestrata.functions.vectors import argmax, is_finite_vector, softmax
from carestrata.operators import reports, severity_metrics
from carestrata.operators.frames import spread, deduplicate_by_key
from carestrata.sources.tables import read_table
from carestrata.sources.workspace import Workspace

__all__ = [
    "evaluate_severity_models",
    "grade_severity_readings",
    "severity_confidence_rows",
    "severity_confusion",
    "severity_cross_entropy",
]

CURRENT_IMAGE_MODEL = "current_image_model.json"


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated readings. ``predicted`` and ``probabilities`` are null unless logits are four finite values."""
    readings = spread(
        read_table(spark, data_dir, "severity_logits"),
        "reading_id",
        bytes_per_task=128 << 10,
    )
    prediction_columns = {
        "predicted": argmax("logits"),
        "probabilities": softmax("logits", NUM_SEVERITIES),
    }
    return deduplicate_by_key(readings, "reading_id", "logits").withColumns(
        {
            name: F.when(is_finite_vector("logits", NUM_SEVERITIES), expr)
            for name, expr in prediction_columns.items()
        }
    )


def _load_graded_readings(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Load valid, deduplicated, specialist-graded readings with ``column`` (``logits`` or ``predicted``)."""
    readings = read_table(spark, data_dir, "severity_logits")
    valid = readings.filter(
        F.col("grade").between(0, NUM_SEVERITIES - 1)
        & is_finite_vector("logits", NUM_SEVERITIES)
    )
    return deduplicate_by_key(
        valid.withColumn("predicted", argmax("logits")),
        "reading_id",
        "model",
        "grade",
        column,
    )


def grade_severity_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted severity, confidence scores, referral flag and recommendation for each reading."""
    status = F.expr("IF(predicted IS NULL, 'bad_logits', 'graded') AS status")
    return _load_readings(spark, data_dir).select(
        "reading_id", status, *grading_columns(F.col("predicted"), "probabilities")
    )


def severity_confidence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each reading with a prediction into one row per severity class, for display in review lists."""
    badge = F.concat(
        F.lit("PREDICTED SEVERITY: "), F.upper(severity_name(F.col("predicted")))
    )
    predictions = (
        _load_readings(spark, data_dir)
        .filter("predicted IS NOT NULL")
        .withColumn("badge", badge)
    )
    exploded = predictions.select(
        "reading_id",
        "badge",
        F.posexplode("probabilities").alias("class_id", "probability"),
    )
    return exploded.select(
        "reading_id",
        "class_id",
        severity_name(F.col("class_id")).alias("class_name"),
        "probability",
        F.expr(
            "CAST(CAST(100 * probability AS DECIMAL(4, 1)) AS STRING) || '%' AS percent_text"
        ),
        "badge",
    )


def severity_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full 4x4 confusion matrix for each image model, one row per cell."""
    matrices = severity_metrics.confusion_matrices(
        _load_graded_readings(spark, data_dir, "predicted")
    )
    return severity_metrics.confusion_cells(matrices)


def severity_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image model's cross-entropy against the specialists' grades, per grade and overall."""
    return severity_metrics.loss_by_grade(
        _load_graded_readings(spark, data_dir, "logits")
    )


def write_severity_comparison(folder: Workspace, predictions: DataFrame) -> DataFrame:
    """Compare models on ``(model, grade, predicted)`` rows; write the confusion matrices, champion and report."""
    matrices = folder.write_table(
        "confusion_matrices", severity_metrics.confusion_matrices(predictions)
    )
    comparison = folder.write_table(
        "comparison", severity_metrics.compare_models(matrices)
    )
    champion = comparison.filter("is_champion").first()
    if champion is not None:
        folder.write_json(CURRENT_IMAGE_MODEL, champion.asDict())
    sections = {
        "Champion": [
            (
                f"{champion.model} has the best macro F1."
                if champion
                else "No model has graded readings."
            )
        ],
        "All models": reports.markdown_table(comparison, F.desc("macro_f1"), "model"),
        "Confusion matrices, a row per grade": reports.markdown_table(
            matrices, "model"
        ),
    }
    folder.write_lines(
        "report.md", reports.markdown_report("Image model comparison", sections)
    )
    return comparison


def evaluate_severity_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the image models by accuracy, macro F1 and per-class recall, and record the champion model."""
    folder = Workspace.open(spark, out_dir) / "severity_evaluation"
    return write_severity_comparison(
        folder, _load_graded_readings(spark, data_dir, "predicted")
    )
