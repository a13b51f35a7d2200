"""End-to-end tabular pipeline, from the raw cohort to care plans for new assessments."""

from pyspark.sql import DataFrame, SparkSession

from carestrata.operators.care_plans import PLAN_COLUMNS
from carestrata.plans.clustering import segment_cohort
from carestrata.plans.evaluation import write_evaluation_report
from carestrata.plans.preparation import prepare_cohort
from carestrata.plans.scoring import read_accepted_assessments
from carestrata.plans.serving import plan_with_trained_model
from carestrata.plans.training import train_cohort
from carestrata.session import checkpoint
from carestrata.sources.tables import table_path
from carestrata.sources.workspace import Workspace, fingerprint

__all__ = ["raw_to_care_plans"]

_MODEL_FILES = (
    "prepared/preprocessor",
    "segments/kmeans_model.json",
    "segments/ward_model.json",
    "models",
)


def raw_to_care_plans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run preparation, segmentation, training, reporting and scoring, with each stage reading saved upstream outputs.

    Rerun with the same ``out_dir`` to resume an interrupted run. Completed stages with unchanged inputs are skipped.
    """
    workspace = Workspace.open(spark, out_dir)
    prepared = prepare_cohort(workspace, data_dir)
    prepared.check()
    segmented = segment_cohort(workspace, prepared)
    trained = train_cohort(workspace, prepared)

    def write_report(folder: Workspace) -> None:
        write_evaluation_report(
            folder, checkpoint(trained.ranked_test_scores()), segmented.profiles()
        )
        folder.write_csv(
            "model_files", workspace.list_files(*_MODEL_FILES).orderBy("path")
        )

    def write_care_plans(folder: Workspace) -> None:
        plans = plan_with_trained_model(
            read_accepted_assessments(spark, data_dir),
            workspace,
            prepared,
            trained.champion(),
        )
        folder.write_table(
            "care_plans", plans.select(*PLAN_COLUMNS).drop("top_drivers")
        )

    (workspace / "training_report").run_stage(prepared.inputs, write_report)
    scoring_fingerprint = (
        f"{prepared.inputs} {fingerprint(spark, table_path(data_dir, 'assessments'))}"
    )
    return (
        (workspace / "trained_scoring")
        .run_stage(scoring_fingerprint, write_care_plans)
        .read_table("care_plans")
    )
