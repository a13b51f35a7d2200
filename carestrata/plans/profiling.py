"""Exploratory profiling of the raw cohort: data quality, class balance and feature differences by class."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carestrata.operators import distributions, profiling
from carestrata.operators.column_stats import merge_summaries, summarize_by_class
from carestrata.operators.frames import local_frame
from carestrata.schema import (
    ACTIVITY,
    ACTIVITY_LEVELS,
    FLAGS,
    PATIENT_ID,
    PATIENT_TYPES,
    TARGET,
)
from carestrata.session import run_concurrently
from carestrata.sources.tables import read_table
from carestrata.sources.workspace import Workspace

__all__ = [
    "activity_risk_crosstab",
    "approx_column_quantiles",
    "class_balance",
    "class_density_curves",
    "class_histograms",
    "class_mean_differences",
    "correlation_matrix",
    "flag_prevalence",
    "missing_value_profile",
    "profile_cohort",
    "target_correlations",
]

# MEASURES are used for class comparisons and correlations; KEY_MEASURES for histograms and density curves.
MEASURES = (
    "age",
    "bmi",
    "hba1c",
    "fasting_glucose",
    "systolic_bp",
    "diastolic_bp",
    "cholesterol_ldl",
    "cholesterol_hdl",
    "creatinine",
    "medication_adherence_pct",
    "diet_score",
    "genetic_risk_score",
    "years_since_diagnosis",
)
KEY_MEASURES = (
    "hba1c",
    "fasting_glucose",
    "creatinine",
    "medication_adherence_pct",
    "genetic_risk_score",
    "bmi",
)
PREVIEW_ROWS = 3


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cohort's columns by missing value count."""
    return profiling.summarize_missing_values(read_table(spark, data_dir, "patients"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class imbalance and balanced class weights for training."""
    return profiling.add_class_balance(
        read_table(spark, data_dir, "patients")
        .groupBy(TARGET)
        .count()
        .toDF("label", "n")
    )


def class_mean_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's mean between low-risk and high-risk patients."""
    class_stats = summarize_by_class(
        read_table(spark, data_dir, "patients"), TARGET, MEASURES
    )
    return profiling.mean_differences(spark, class_stats, MEASURES)


def flag_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of each comorbidity and family history flag by risk class."""
    class_stats = summarize_by_class(
        read_table(spark, data_dir, "patients"), TARGET, FLAGS
    )
    return profiling.prevalence_by_class(spark, class_stats, FLAGS)


def activity_risk_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate risk class by physical activity level, ordered from sedentary to high."""
    return profiling.ordered_crosstab(
        read_table(spark, data_dir, "patients"), TARGET, ACTIVITY, ACTIVITY_LEVELS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower triangle of the correlation matrix for the measures and target, one row per pair."""
    columns = (*MEASURES, TARGET)
    pairs = [
        (column_a, column_b)
        for i, column_a in enumerate(columns)
        for column_b in columns[:i]
    ]
    return profiling.correlations(read_table(spark, data_dir, "patients"), pairs)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measures by correlation with the target, from most negative to most positive."""
    correlations = profiling.correlations(
        read_table(spark, data_dir, "patients"), [(TARGET, name) for name in MEASURES]
    )
    return profiling.rank_by_correlation(correlations, TARGET)


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build density histograms of the key measures for each risk class."""
    return distributions.histograms(
        read_table(spark, data_dir, "patients"), TARGET, KEY_MEASURES
    )


def class_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves of the key measures for each risk class."""
    return distributions.density_curves(
        read_table(spark, data_dir, "patients"), TARGET, KEY_MEASURES
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and outlier fences for every continuous column in a single scan."""
    continuous_columns = [
        name for name, sql_type in PATIENT_TYPES.items() if sql_type == "double"
    ]
    return profiling.approximate_quartiles(
        read_table(spark, data_dir, "patients"), continuous_columns
    )


def profile_cohort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all profiling tables to ``profile/`` and return summary statistics for each column.

    Per-class moments for all numeric columns are computed in a single pass. Several tables are derived
    directly from these statistics, which also supply the ranges for quantiles, histograms and density curves.
    """
    patients = read_table(spark, data_dir, "patients")
    folder = Workspace.open(spark, out_dir) / "profile"

    def write_correlations() -> None:
        matrix = folder.write_table(
            "correlation_matrix", correlation_matrix(spark, data_dir)
        )
        folder.write_table(
            "target_correlations", profiling.rank_by_correlation(matrix, TARGET)
        )

    summary, *_ = run_concurrently(
        spark,
        lambda: _write_moment_sections(folder, patients),
        lambda: folder.write_table(
            "preview", patients.orderBy(PATIENT_ID).limit(PREVIEW_ROWS)
        ),
        lambda: folder.write_table(
            "activity_risk_crosstab", activity_risk_crosstab(spark, data_dir)
        ),
        write_correlations,
    )
    return summary


def _write_moment_sections(folder: Workspace, patients: DataFrame) -> DataFrame:
    spark = folder.spark
    class_stats = summarize_by_class(
        patients, TARGET, [name for name, dtype in patients.dtypes if dtype != "string"]
    )

    def write_summary() -> DataFrame:
        overall_stats = {
            name: merge_summaries(by_class.values())
            for name, by_class in class_stats.items()
        }
        summary = profiling.describe_columns(patients, overall_stats).coalesce(1)
        missing_counts = summary.selectExpr(
            "column_name", "n_rows", "n_rows - n_present AS n_missing"
        )
        folder.write_table(
            "missing_value_profile", profiling.rank_missing_counts(missing_counts)
        )
        folder.write_json(
            "schema.json",
            {"n_rows": overall_stats[TARGET].n_rows, "columns": dict(patients.dtypes)},
        )
        return folder.write_table("column_summary", summary)

    class_counts = local_frame(
        spark,
        [(label, stats.n_rows) for label, stats in class_stats[TARGET].items()],
        "label int, n bigint",
    )
    tables = {
        "class_balance": profiling.add_class_balance(class_counts),
        "class_mean_differences": profiling.mean_differences(
            spark, class_stats, MEASURES
        ).coalesce(1),
        "flag_prevalence": profiling.prevalence_by_class(
            spark, class_stats, FLAGS
        ).coalesce(1),
        "class_histograms": distributions.histograms(
            patients, TARGET, KEY_MEASURES, known=class_stats
        ),
        "class_density_curves": distributions.density_curves(
            patients, TARGET, KEY_MEASURES, known=class_stats
        ),
    }
    write_tasks = (
        partial(folder.write_table, name, table) for name, table in tables.items()
    )
    return run_concurrently(spark, write_summary, *write_tasks)[0]
