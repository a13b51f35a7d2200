"""Parse training logs and run artifacts into tables for comparison across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.functions.classification import rates
from carestrata.functions.numeric import is_finite_sql
from carestrata.operators.frames import spread
from carestrata.sources import run_files
from carestrata.sources.releases import load_latest_release
from carestrata.sources.tables import read_table
from carestrata.sources.workspace import Workspace

__all__ = [
    "check_feature_names",
    "confusion_file_metrics",
    "elbow_best_k",
    "epoch_training_log",
    "flatten_training_logs",
    "tuning_best_params",
]


def _read_run_files(spark: SparkSession, data_dir: str, file_name: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "run_files"), "file_id").filter(
        F.col("file_name") == file_name
    )


def flatten_training_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested JSON training logs into learning curves, and flag each model's best epoch."""
    return run_files.parse_training_curves(
        _read_run_files(spark, data_dir, "training_logs.json")
    )


def confusion_file_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 from each run's saved confusion matrices."""
    return run_files.parse_confusion_counts(
        _read_run_files(spark, data_dir, "confusion_matrices.json")
    ).select("*", *rates())


def tuning_best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the best hyperparameters from saved tuning summaries into typed rows."""
    return run_files.parse_tuned_settings(
        _read_run_files(spark, data_dir, "tuning_summary.csv")
    )


def elbow_best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the number of clusters with the highest silhouette score in each saved sweep."""
    return run_files.best_sweep_lines(
        _read_run_files(spark, data_dir, "elbow_data.csv")
    )


def check_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check saved feature name lists against the feature order of the latest release."""
    expected_names = load_latest_release(spark, data_dir).feature_names
    return run_files.compare_name_lists(
        _read_run_files(spark, data_dir, "feature_names.txt"), expected_names
    )


def summarize_epochs(batches: DataFrame) -> DataFrame:
    """Aggregate loss and accuracy per run, model and epoch, weighted by batch size to account for partial batches."""
    is_valid = (
        f"batch_size > 0 AND {is_finite_sql('mean_loss')} AND n_correct IS NOT NULL"
    )
    metrics = []
    for split in ("train", "val"):
        agg_filter = f"FILTER (WHERE split = '{split}' AND {is_valid})"
        metrics.append(
            F.expr(
                f"sum(mean_loss * batch_size) {agg_filter} / sum(batch_size) {agg_filter} AS {split}_loss"
            )
        )
        metrics.append(
            F.expr(
                f"sum(n_correct) {agg_filter} / sum(batch_size) {agg_filter} AS {split}_acc"
            )
        )
    return batches.groupBy("run_id", "model", "epoch").agg(
        F.min("phase").alias("phase"), *metrics
    )


def nest_epochs(epochs: DataFrame) -> DataFrame:
    """Return one row per run, with a ``log`` column mapping model names to their sorted epoch summaries."""
    epoch_struct = F.struct(
        *(column for column in epochs.columns if column not in ("run_id", "model"))
    )
    curves = epochs.groupBy("run_id", "model").agg(
        F.sort_array(F.collect_list(epoch_struct)).alias("curve")
    )
    curves_by_model = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("model", "curve")))
    )
    return curves.groupBy("run_id").agg(curves_by_model.alias("log"))


def epoch_training_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate mini-batch metrics by epoch, and export the nested logs as JSON Lines, one record per run."""
    folder = Workspace.open(spark, out_dir) / "training_history"
    epochs = folder.write_table(
        "epochs",
        summarize_epochs(read_table(spark, data_dir, "training_batches").distinct()),
    )
    folder.write_json_lines("logs", nest_epochs(epochs))
    return epochs
