"""Feature preparation for the raw cohort: cleaning, train/test splitting and encoding."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.functions.clinical import BMI_CATEGORIES, derived_features
from carestrata.operators.cleaning import CleaningRules, fence_report, imputation_report
from carestrata.operators.column_stats import MAX_LEVELS
from carestrata.operators.frames import local_frame, spread
from carestrata.operators.keyed import add_row_numbers
from carestrata.operators.preprocessing import (
    CohortPreprocessor,
    CohortPreprocessorModel,
    is_encodable,
)
from carestrata.operators.splits import StratifiedSplit, sample_exactly
from carestrata.schema import ACTIVITY, PATIENT_ID, TARGET
from carestrata.session import run_concurrently
from carestrata.sources.tables import read_table, table_path
from carestrata.sources.workspace import MissingModelError, Workspace, fingerprint

__all__ = [
    "bmi_category_profile",
    "clean_patients",
    "derive_clinical_features",
    "feature_catalog",
    "imputation_summary",
    "number_patients",
    "outlier_fences",
    "prepare_features",
    "prepare_features_train_fit",
    "sample_patients",
    "stratified_folds",
    "stratified_split",
]

SAMPLE_SIZE = 3000
_FEATURE_TABLE_SCHEMA = (
    "patient_id string, label int, fold int, features array<double>, split string"
)


@dataclass(frozen=True)
class PreparedCohort:
    """Saved outputs of the preparation stage. ``inputs`` is the fingerprint of the source data."""

    folder: Workspace
    inputs: str

    @classmethod
    def stored(cls, workspace: Workspace, inputs: str) -> PreparedCohort:
        """Load the cohort previously prepared from ``inputs``, raising an error if it has been overwritten."""
        folder = workspace / "prepared"
        if not folder.was_built_from(inputs):
            raise MissingModelError(
                f"The preprocessing in {folder.root} has been replaced. Train the model again."
            )
        return cls(folder, inputs)

    def features(self) -> DataFrame:
        """Return ``patient_id``, ``label``, ``fold``, ``features`` and ``split`` for every encodable patient."""
        return self.folder.read_table("features", _FEATURE_TABLE_SCHEMA)

    def test_rows(self) -> DataFrame:
        return spread(self.features(), PATIENT_ID).filter("split = 'test'")

    def cleaned(self) -> DataFrame:
        return self.folder.read_table("cleaned")

    def preprocessor(self) -> CohortPreprocessorModel:
        return self.folder.load_model("preprocessor", CohortPreprocessorModel)

    def feature_names(self) -> list[str]:
        return self.folder.read_json("feature_names.json")

    def check(self) -> None:
        """Validate that every row has a label and one feature value per saved feature name."""
        num_features = len(self.feature_names())
        invalid_count = (
            self.features()
            .filter(
                f"label IS NULL OR features IS NULL OR size(features) != {num_features}"
            )
            .count()
        )
        if invalid_count:
            raise ValueError(
                f"{invalid_count} prepared rows lack a label or don't have the {num_features} named features."
            )


def prepare_cohort(
    workspace: Workspace,
    data_dir: str,
    fit_on_train: bool = False,
    resume: bool = True,
    max_levels: int = MAX_LEVELS,
) -> PreparedCohort:
    """Run the preparation stage. With ``resume``, reuse existing outputs if the source data is unchanged."""
    spark = workspace.spark

    def build_outputs(folder: Workspace) -> None:
        patients = read_table(spark, data_dir, "patients")
        preprocessor = CohortPreprocessor(max_levels)
        if fit_on_train:
            split = StratifiedSplit.fit(patients)
            model = preprocessor.fit(patients.filter(split.fold().isNotNull()))
        else:
            split, model = run_concurrently(
                spark,
                lambda: StratifiedSplit.fit(patients),
                lambda: preprocessor.fit(patients),
            )
        cleaned, _ = run_concurrently(
            spark,
            lambda: folder.write_table(
                "cleaned", model.clean(spread(patients, PATIENT_ID))
            ),
            lambda: folder.save_model("preprocessor", model),
        )
        rejected = cleaned.filter(~is_encodable()).withColumn(
            "reason", F.lit(f"unknown {ACTIVITY}")
        )
        features = model.encode(split.assign(cleaned)).select(
            PATIENT_ID, "label", "fold", "features", "split"
        )
        run_concurrently(
            spark,
            lambda: folder.write_table("features", features, partition_by=["split"]),
            lambda: folder.write_table("rejected", rejected),
        )
        folder.write_lines("feature_names.txt", model.feature_names)
        folder.write_json("feature_names.json", model.feature_names)

    input_fingerprint = fingerprint(spark, table_path(data_dir, "patients"))
    folder = workspace / ("prepared_train_fit" if fit_on_train else "prepared")
    return PreparedCohort(
        folder.run_stage(input_fingerprint, build_outputs, resume), input_fingerprint
    )


def prepare_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Build labelled train and test feature vectors, fitting the preprocessor on all patients.

    Writes the features, feature names, cleaned cohort, fitted preprocessor and patients rejected for an
    unknown activity level to ``prepared/``. One-hot encoding creates a feature per category level, so
    exceeding ``max_levels`` raises an error.
    """
    prepared = prepare_cohort(
        Workspace.open(spark, out_dir), data_dir, resume=False, max_levels=max_levels
    )
    return prepared.features().select(PATIENT_ID, "split", "label", "features")


def prepare_features_train_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build feature vectors, fitting the preprocessor on the training set only to avoid data leakage."""
    prepared = prepare_cohort(
        Workspace.open(spark, out_dir), data_dir, fit_on_train=True, resume=False
    )
    return prepared.features().select(PATIENT_ID, "split", "label", "features")


def feature_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the features in vector order with their source columns and scaling parameters, and write their names."""
    model = CohortPreprocessor().fit(read_table(spark, data_dir, "patients"))
    (Workspace.open(spark, out_dir) / "catalog").write_lines(
        "feature_names.txt", model.feature_names
    )
    rows = [
        (
            position,
            feature.name,
            feature.source_column,
            feature.kind,
            feature.center,
            feature.spread,
        )
        for position, feature in enumerate(model.features)
    ]
    schema = "position int, feature string, source_column string, kind string, center double, spread double"
    return local_frame(spark, rows, schema)


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled cohort with missing values imputed, outliers winsorized and derived features added."""
    patients = read_table(spark, data_dir, "patients")
    return CleaningRules.fit(patients).apply(patients)


def imputation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the imputation value and missing value count for each column."""
    return imputation_report(read_table(spark, data_dir, "patients"))


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the IQR fences for labs and vitals, and the number of values outside them."""
    return fence_report(read_table(spark, data_dir, "patients"))


def derive_clinical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive BMI category, comorbidity count, risk-adjusted adherence and the metabolic flag from raw values."""
    derived_columns = [
        column.alias(name) for name, column in derived_features().items()
    ]
    return read_table(spark, data_dir, "patients").select(PATIENT_ID, *derived_columns)


def bmi_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned cohort by BMI category: labs, adherence, comorbidity and risk rate."""
    category_order = F.lit([*BMI_CATEGORIES, "unknown"])
    category = F.coalesce("bmi_category", F.lit("unknown")).alias("bmi_category")
    profile = (
        clean_patients(spark, data_dir)
        .groupBy(category)
        .agg(
            F.count("*").alias("n_patients"),
            F.avg("hba1c").alias("avg_hba1c"),
            F.avg("medication_adherence_pct").alias("avg_adherence"),
            F.avg("comorbidity_count").alias("avg_comorbidity_count"),
            F.avg("metabolic_syndrome_proxy").alias("metabolic_rate"),
            F.avg(TARGET).alias("risk_rate"),
        )
    )
    position = (F.array_position(category_order, F.col("bmi_category")) - 1).cast("int")
    return profile.select(
        "bmi_category", position.alias("position"), *profile.columns[1:]
    )


def stratified_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deterministically hold out exactly 20% of each risk class, and write the train and test IDs."""
    patients = read_table(spark, data_dir, "patients")
    assignments = (
        StratifiedSplit.fit(patients)
        .assign(patients)
        .select(PATIENT_ID, "label", "split")
    )
    return Workspace.open(spark, out_dir).write_table(
        "split_ids", assignments, partition_by=["split"]
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient in the training set to one of five stratified cross-validation folds."""
    patients = read_table(spark, data_dir, "patients")
    return (
        StratifiedSplit.fit(patients)
        .assign(patients)
        .select(PATIENT_ID, "label", "fold")
    )


def sample_patients(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Draw a deterministic uniform sample of patients for analyses with quadratic cost."""
    return sample_exactly(
        read_table(spark, data_dir, "patients").select(PATIENT_ID, "age", TARGET), size
    )


def number_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential export IDs starting at P00001, ordered by patient ID."""
    numbered = add_row_numbers(
        read_table(spark, data_dir, "patients").select(PATIENT_ID), PATIENT_ID
    )
    digits = F.col("position").cast("string")
    return numbered.withColumn(
        "export_id",
        F.concat(F.lit("P"), F.repeat(F.lit("0"), 5 - F.length(digits)), digits),
    )
