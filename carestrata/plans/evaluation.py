"""Risk model evaluation: metrics, curves, calibration, reporting and champion selection."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.functions.care_rules import HIGH_RISK_THRESHOLD
from carestrata.functions.classification import (
    CONFUSION_CELLS,
    METRIC_NAMES,
    confusion_counts,
    confusion_matrix,
    confusion_total,
    predict_label,
    has_label_and_prediction,
    has_label_and_probability,
)
from carestrata.operators import attribution, ranking, reports
from carestrata.operators.calibration import platt_scaling
from carestrata.operators.frames import (
    local_frame,
    global_row_number,
    spread,
    deduplicate_by_key,
)
from carestrata.operators.keyed import compute_salt_counts, salted_join
from carestrata.operators.release import score_with_releases
from carestrata.plans.segments import assign_segments, segment_profiles
from carestrata.schema import PATIENT_ID, TARGET
from carestrata.session import checkpoint, run_concurrently
from carestrata.sources.model_store import ModelStore
from carestrata.sources.releases import iter_release_batches, read_releases
from carestrata.sources.tables import read_table
from carestrata.sources.workspace import Workspace

__all__ = [
    "approx_ranking_metrics",
    "binary_confusion_matrices",
    "binary_model_metrics",
    "calibrate_risk_scores",
    "evaluation_report",
    "precision_recall_points",
    "roc_curve_points",
    "segment_model_metrics",
    "select_champion_model",
    "threshold_sweep",
]

NO_SEGMENT = -1
_MODEL = ["model"]
_SAVED_MODEL = ["release_id", "kind"]
_REPORTED = ("model", *METRIC_NAMES, "roc_auc")


def _read_valid_scores(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read scores with a valid label and probability, deduplicated by ``score_id``."""
    score_log = read_table(spark, data_dir, "risk_scores").filter(
        has_label_and_probability()
    )
    return deduplicate_by_key(
        score_log, "score_id", "model", "label", "probability", *extra_columns
    )


def _score_bucket_boundaries(spark: SparkSession, data_dir: str) -> list[float]:
    """Compute bucket boundaries from the raw score log, since duplicate rows cannot skew the buckets."""
    return ranking.compute_bucket_boundaries(read_table(spark, data_dir, "risk_scores"))


def _ranked_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.rank_scores(
        _read_valid_scores(spark, data_dir),
        _MODEL,
        _score_bucket_boundaries(spark, data_dir),
    )


def _ranked_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    score_log = read_table(spark, data_dir, "risk_scores").filter("label IN (0, 1)")
    scores = deduplicate_by_key(
        score_log, "score_id", "model", "label", "prediction", "probability"
    )
    return ranking.rank_predictions(
        scores, _MODEL, _score_bucket_boundaries(spark, data_dir)
    )


def binary_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1, ROC-AUC and average precision per model, handling ties exactly."""
    return ranking.classifier_metrics(
        _ranked_predictions(spark, data_dir), _MODEL
    ).drop(*CONFUSION_CELLS)


def binary_confusion_matrices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each model's confusion matrix and export all matrices as one JSON object."""
    score_log = read_table(spark, data_dir, "risk_scores").filter(
        has_label_and_prediction()
    )
    counts = (
        deduplicate_by_key(score_log, "score_id", "model", "label", "prediction")
        .groupBy("model")
        .agg(*confusion_counts())
    )
    matrices = checkpoint(
        counts.select(
            "model", confusion_matrix().alias("matrix"), confusion_total().alias("n")
        )
    )
    json_lines = reports.json_object(matrices, "model", F.col("matrix"))
    (Workspace.open(spark, out_dir) / "evaluation").write_lines(
        "confusion_matrices.json", json_lines
    )
    return matrices


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve and the cumulative area under it."""
    counts = ranking.count_scores(
        _read_valid_scores(spark, data_dir),
        _MODEL,
        _score_bucket_boundaries(spark, data_dir),
    )
    return ranking.roc_points(counts, _MODEL)


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve and its no-skill baseline."""
    return ranking.precision_recall_points(_ranked_scores(spark, data_dir), _MODEL)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC to within 0.002 and average precision to within 0.005 without sorting the score log."""
    return ranking.estimate_auc_metrics(_read_valid_scores(spark, data_dir), _MODEL)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare false negatives and false positives at decision thresholds from 5% to 95%."""
    return ranking.sweep_thresholds(_read_valid_scores(spark, data_dir), _MODEL)


def calibrate_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling per model to convert class-weighted scores into calibrated probabilities."""
    return platt_scaling(_read_valid_scores(spark, data_dir), "model")


def segment_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model per patient segment. Scores with no matching patient are assigned to segment -1."""
    group_keys = ["model", "cluster_id"]
    score_log = read_table(spark, data_dir, "risk_scores").filter(
        has_label_and_probability()
    )
    segments, salt_counts, boundaries = run_concurrently(
        spark,
        lambda: checkpoint(
            assign_segments(spark, data_dir).select(PATIENT_ID, "cluster_id")
        ),
        lambda: compute_salt_counts(score_log, PATIENT_ID),
        lambda: ranking.compute_bucket_boundaries(score_log),
    )
    scores = salted_join(
        _read_valid_scores(spark, data_dir, PATIENT_ID),
        segments,
        PATIENT_ID,
        "score_id",
        "left",
        salt_counts,
    )
    scores = scores.fillna({"cluster_id": NO_SEGMENT})
    n_rows = F.col("positives") + F.col("negatives")
    metrics = ranking.compute_auc_metrics(
        ranking.rank_scores(scores, group_keys, boundaries),
        group_keys,
        F.sum(n_rows).alias("n"),
        F.sum(n_rows * F.col("threshold")).alias("probability_sum"),
        F.sum(
            F.when(
                F.col("threshold") < HIGH_RISK_THRESHOLD, F.col("positives")
            ).otherwise(0)
        ).alias("n_missed"),
    )
    patient_counts = scores.groupBy(*group_keys).agg(
        F.count_distinct(PATIENT_ID).alias("n_patients")
    )
    return metrics.join(patient_counts, group_keys).selectExpr(
        *group_keys,
        "n",
        "n_patients",
        "n_positive / n AS positive_rate",
        "probability_sum / n AS mean_probability",
        "n_missed",
        "roc_auc",
    )


def metrics_section(metrics: DataFrame) -> DataFrame:
    """Return the numbered lines of a Markdown table with one row per model, followed by the best model's name."""
    header = reports.markdown_header(_REPORTED)
    metric_lines = metrics.select(
        global_row_number("model") + len(header),
        reports.markdown_row(metrics, _REPORTED),
    )
    sort_key = F.when(
        F.col("roc_auc").isNotNull(),
        F.struct(-reports.round_for_report("roc_auc"), "model"),
    )
    best_model_line = metrics.agg(
        (F.count("*") + len(header) + 1).cast("int"),
        F.concat(
            F.lit("Best model: "), F.coalesce(F.min_by("model", sort_key), F.lit("n/a"))
        ),
    )
    header_lines = local_frame(
        metrics.sparkSession, enumerate(header, start=1), "line_no int, line string"
    )
    return header_lines.union(metric_lines).union(best_model_line)


def write_evaluation_report(
    folder: Workspace, ranked_predictions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Write ``report.md``, the metrics and the ROC points, and return the report's metrics section."""
    metrics, _ = run_concurrently(
        folder.spark,
        lambda: folder.write_table(
            "metrics", ranking.classifier_metrics(ranked_predictions, _MODEL)
        ),
        lambda: folder.write_table(
            "roc_points", ranking.roc_points(ranked_predictions, _MODEL)
        ),
    )
    section = checkpoint(metrics_section(metrics))
    sections = {
        "Risk models": (
            row.line for row in section.orderBy("line_no").toLocalIterator()
        ),
        "Confusion matrices": chain(
            [
                "fn counts the high-risk patients a model missed, and fp its false alarms.",
                "",
            ],
            reports.markdown_table(metrics.select("model", *CONFUSION_CELLS), "model"),
        ),
        "Patient segments": reports.markdown_table(profiles, "cluster_id"),
    }
    folder.write_lines(
        "report.md", reports.markdown_report("Model evaluation", sections)
    )
    return section


def evaluation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the evaluation report for the logged models and patient segments, and return its metrics table as lines."""
    ranked, profiles = run_concurrently(
        spark,
        lambda: checkpoint(_ranked_predictions(spark, data_dir)),
        lambda: checkpoint(segment_profiles(spark, data_dir)),
    )
    return write_evaluation_report(
        Workspace.open(spark, out_dir) / "evaluation", ranked, profiles
    )


def _champion_sort_order() -> list[Column]:
    return [
        reports.round_for_report(name).desc()
        for name in ("roc_auc", "pr_auc", "recall")
    ]


def with_champion(metrics: DataFrame, *tie_breakers: Column | str) -> DataFrame:
    """Add ``is_champion`` to flag the top model by ROC-AUC, average precision and recall, rounded as in the report."""
    return metrics.withColumn(
        "is_champion", global_row_number(*_champion_sort_order(), *tie_breakers) == 1
    )


def write_champion_report(
    folder: Workspace,
    champion: str,
    comparison: DataFrame,
    ranked: DataFrame,
    keys: Sequence[str],
    features: DataFrame,
) -> None:
    """Write each model's ROC and precision-recall curves, the champion's top ``features`` and ``report.md``."""
    top_features, *_ = run_concurrently(
        folder.spark,
        lambda: folder.write_table("top_features", features),
        lambda: folder.write_table("roc_points", ranking.roc_points(ranked, keys)),
        lambda: folder.write_table(
            "precision_recall_points", ranking.precision_recall_points(ranked, keys)
        ),
    )
    sections = {
        "Champion": [f"The current risk model is now {champion}."],
        "All models": reports.markdown_table(
            comparison, F.desc("is_champion"), *_champion_sort_order(), *keys
        ),
        "What moves the champion's scores": reports.markdown_table(
            top_features, "position"
        ),
    }
    folder.write_lines(
        "report.md", reports.markdown_report("Risk model comparison", sections)
    )


def select_champion_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate every saved risk model on the cohort and promote the best by ROC-AUC, average precision and recall.

    Releases are scored in batches, with one scan of the cohort per batch. All curves, the champion's most
    important features and a report are written to ``champion/``.
    """
    workspace = Workspace.open(spark, out_dir)
    store = ModelStore(workspace)
    folder = workspace / "champion"
    patients = spread(
        read_table(spark, data_dir, "patients"), PATIENT_ID, bytes_per_task=128 << 10
    )
    for batch_index, releases in enumerate(iter_release_batches(spark, data_dir)):
        scores = score_with_releases(patients, releases, F.col(TARGET).alias("label"))
        scores.write.mode("append" if batch_index else "overwrite").parquet(
            folder.path("scores")
        )
    scores = folder.read_table("scores", scores.schema).withColumn(
        "prediction", predict_label(F.col("probability"))
    )
    boundaries = ranking.compute_bucket_boundaries(scores)
    ranked = ranking.rank_predictions(
        scores,
        _SAVED_MODEL,
        boundaries,
        lambda ranks: folder.write_table("ranks", ranks),
    )

    metrics = ranking.classifier_metrics(ranked, _SAVED_MODEL).select(
        *_SAVED_MODEL, *METRIC_NAMES, "roc_auc", "pr_auc"
    )
    comparison = folder.write_table("comparison", with_champion(metrics, *_SAVED_MODEL))
    champion = comparison.filter("is_champion").first()
    if champion is None:
        raise ValueError("The cohort is empty, so the saved models can't be judged.")

    store.promote_release(
        read_releases(spark, data_dir), champion.release_id, champion.kind
    )
    release = store.promoted_release(champion.release_id)
    attributions = attribution.explain_release(
        release.encode(patients), release, champion.kind
    )
    features = attribution.rank_features(attributions, release.feature_names)
    champion_name = f"the {champion.kind} model of release {champion.release_id}"
    write_champion_report(
        folder, champion_name, comparison, ranked, _SAVED_MODEL, features
    )
    return comparison
