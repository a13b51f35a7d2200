"""Tune three tree ensemble families with cross-validation and compare the best models against the baseline."""

import json
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.functions.classification import CONFUSION_CELLS, METRIC_NAMES
from carestrata.operators import attribution, ranking, reports
from carestrata.operators.frames import local_frame
from carestrata.operators.risk_models import TrainingSet, fit_weighted, score_risk
from carestrata.operators.search import (
    COMPACT_SEARCH,
    FULL_SEARCH,
    SearchSpace,
    build_estimator,
    sample_hyperparameters,
)
from carestrata.operators.splits import FOLDS
from carestrata.plans.evaluation import with_champion, write_champion_report
from carestrata.plans.preparation import PreparedCohort, prepare_cohort
from carestrata.plans.training import fit_risk_model, held_out_scores, training_set
from carestrata.session import checkpoint, run_concurrently
from carestrata.sources.model_store import ModelStore
from carestrata.sources.workspace import Workspace

__all__ = [
    "compare_compact_models",
    "compare_tuned_models",
    "tune_compact_ensembles",
    "tune_ensembles",
]

TRIALS = 30
COMPACT_TRIALS = 3
CONCURRENT_FITS = 12
BASELINE = "logistic_regression"

_TRIALS_SCHEMA = "family string, trial int, params string, fold_aucs array<double>, cv_roc_auc double, is_best boolean"
_FIT_KEYS = ["family", "trial", "fold"]


class Trial(NamedTuple):
    family: str
    number: int
    settings: dict

    @property
    def params(self) -> str:
        return json.dumps(self.settings)


def cross_validate(
    workspace: Workspace, cohort: PreparedCohort, trials: Sequence[Trial]
) -> list[list[float | None]]:
    """Return the validation ROC-AUC of each trial on every fold.

    Each fold's data is cached once and its trials are fitted in batches. Each fit writes its validation scores
    and discards its model, so memory use doesn't grow with the trial count and an interrupted search can resume.
    """
    spark = workspace.spark
    train = training_set(cohort)

    def get_stage(trial: Trial, fold: int) -> Workspace:
        return workspace / f"held_out/{trial.family}-{trial.number}-{fold}"

    def get_fingerprint(trial: Trial) -> str:
        return f"{cohort.inputs} {trial.params}"

    def fit_and_score(
        fold: int, validation_df: DataFrame, trial: Trial, fit_fn: Callable
    ) -> None:
        def write_scores(stage: Workspace) -> None:
            scored_df = score_risk(PipelineModel([fit_fn()]), validation_df)
            scored_df = scored_df.withColumns(
                {"family": F.lit(trial.family), "trial": F.lit(trial.number)}
            )
            stage.write_table(
                "scores", scored_df.select(*_FIT_KEYS, "label", "probability")
            )

        get_stage(trial, fold).run_stage(get_fingerprint(trial), write_scores)

    for fold in range(FOLDS):
        pending_trials = [
            trial
            for trial in trials
            if not get_stage(trial, fold).was_built_from(get_fingerprint(trial))
        ]
        fold_train = TrainingSet.of(train.rows.filter(F.col("fold") != fold))
        validation_df = (
            train.rows.filter(F.col("fold") == fold)
            .select("fold", "label", "features")
            .persist()
        )
        try:
            with fold_train.tree_fitter() as make_fit_fns:
                for batch in batched(pending_trials, CONCURRENT_FITS):
                    fit_fns = make_fit_fns(
                        [
                            build_estimator(
                                trial.family, trial.settings, fold_train.size
                            )
                            for trial in batch
                        ]
                    )
                    run_concurrently(
                        spark,
                        *(
                            partial(fit_and_score, fold, validation_df, *args)
                            for args in zip(batch, fit_fns)
                        ),
                    )
        finally:
            validation_df.unpersist()
    scores_df = spark.read.parquet(
        *(
            get_stage(trial, fold).path("scores")
            for fold in range(FOLDS)
            for trial in trials
        )
    )
    ranked_df = ranking.rank_scores(
        scores_df, _FIT_KEYS, ranking.compute_bucket_boundaries(scores_df)
    )
    auc_by_fit = {
        row[: len(_FIT_KEYS)]: row.roc_auc
        for row in ranking.compute_auc_metrics(ranked_df, _FIT_KEYS).collect()
    }
    return [
        [auc_by_fit.get((trial.family, trial.number, fold)) for fold in range(FOLDS)]
        for trial in trials
    ]


def search_ensembles(
    workspace: Workspace,
    cohort: PreparedCohort,
    search_space: SearchSpace,
    n_trials: int,
) -> DataFrame:
    """Run ``n_trials`` trials per family, then refit each family's best model and save it as ``tuned/FAMILY``."""
    spark = workspace.spark
    tuning_dir = workspace / "tuning"
    trials = [
        Trial(family, number, hyperparameters)
        for family in search_space
        for number, hyperparameters in enumerate(
            sample_hyperparameters(search_space, family, n_trials), start=1
        )
    ]
    fold_aucs = cross_validate(tuning_dir, cohort, trials)
    mean_aucs = [
        (
            fmean(valid_aucs)
            if (valid_aucs := [auc for auc in aucs if auc is not None])
            else None
        )
        for aucs in fold_aucs
    ]
    ranked_trials = [
        trial
        for trial, _ in sorted(
            zip(trials, mean_aucs), key=lambda pair: -(pair[1] or 0.0)
        )
    ]
    best_trials = [
        next(trial for trial in ranked_trials if trial.family == family)
        for family in search_space
    ]

    def refit(trial: Trial) -> None:
        train = training_set(cohort)
        fit_fn = partial(
            fit_weighted,
            build_estimator(trial.family, trial.settings, train.size),
            train,
        )
        ModelStore(workspace).fit(
            f"tuned/{trial.family}", f"{cohort.inputs} {trial.params}", fit_fn
        )

    run_concurrently(spark, *(partial(refit, trial) for trial in best_trials))
    rows = [
        (trial.family, trial.number, trial.params, aucs, mean_auc, trial in best_trials)
        for trial, aucs, mean_auc in zip(trials, fold_aucs, mean_aucs)
    ]
    trials_df = tuning_dir.write_table(
        "trials", local_frame(spark, rows, _TRIALS_SCHEMA).coalesce(1)
    )
    _write_summary(tuning_dir, trials_df, n_trials)
    return trials_df


def _write_summary(workspace: Workspace, trials: DataFrame, n_trials: int) -> None:
    summary_df = trials.filter("is_best").selectExpr(
        "family AS model",
        "cv_roc_auc AS best_cv_roc_auc",
        f"{n_trials} AS n_trials",
        "params AS best_params",
    )
    workspace.write_csv("tuning_summary", summary_df)
    sections = {
        "Best setting of each family": reports.markdown_table(
            summary_df, F.desc("best_cv_roc_auc")
        ),
        "All trials": reports.markdown_table(
            trials.drop("fold_aucs", "is_best"), "family", "trial"
        ),
    }
    workspace.write_lines(
        "report.md", reports.markdown_report("Ensemble tuning", sections)
    )


def judge_winners(
    workspace: Workspace, cohort: PreparedCohort, trials: DataFrame
) -> DataFrame:
    """Load the baseline and each family's tuned model, evaluate them on the test set, and promote the best."""
    spark = workspace.spark
    store = ModelStore(workspace)
    comparison_dir = workspace / "tuned_comparison"
    fit_risk_model(workspace, cohort, BASELINE)
    best_params = dict(trials.filter("is_best").select("family", "params").collect())
    model_keys = {BASELINE: BASELINE} | {
        family: f"tuned/{family}" for family in FULL_SEARCH if family in best_params
    }
    models = dict(
        zip(
            model_keys,
            run_concurrently(
                spark, *(partial(store.load, key) for key in model_keys.values())
            ),
        )
    )
    scorers = {
        name: partial(store.score, model_keys[name], model)
        for name, model in models.items()
    }
    scores_df = comparison_dir.write_table(
        "test_scores", held_out_scores(cohort, scorers)
    )
    ranked_df = checkpoint(
        ranking.rank_predictions(
            scores_df, ["model"], ranking.compute_bucket_boundaries(scores_df)
        )
    )

    model_order = F.array_position(F.lit(list(models)), F.col("model"))
    params_col = F.get(
        F.lit([best_params.get(name) for name in models]), model_order.cast("int") - 1
    ).alias("params")
    metrics_df = ranking.classifier_metrics(ranked_df, ["model"]).select(
        "model", params_col, *CONFUSION_CELLS, *METRIC_NAMES, "roc_auc", "pr_auc"
    )
    comparison_df = comparison_dir.write_table(
        "comparison", with_champion(metrics_df, model_order)
    )
    champion_key = model_keys[comparison_df.filter("is_champion").first().model]
    store.promote_trained(champion_key, cohort.inputs)
    importance_df = attribution.rank_features(
        store.explain(champion_key, cohort.test_rows()), cohort.feature_names()
    )
    write_champion_report(
        comparison_dir, champion_key, comparison_df, ranked_df, ["model"], importance_df
    )
    return comparison_df


def tune_ensembles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trials: int = TRIALS
) -> DataFrame:
    """Tune a random forest and two boosted tree variants (100 to 400 trees each) with 5-fold cross-validation.

    Writes the trials, a summary and a report to ``tuning/``. Boosting makes one pass over the data per level of
    each tree, about half a million in total, so this takes hours even on a small cohort. Set ``out_dir`` to make
    the search resumable.
    """
    workspace = Workspace.open(spark, out_dir)
    return search_ensembles(
        workspace, prepare_cohort(workspace, data_dir), FULL_SEARCH, trials
    )


def tune_compact_ensembles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trials: int = COMPACT_TRIALS,
) -> DataFrame:
    """Tune small ensembles with 5-fold cross-validation as a cheap check of whether a full search is worthwhile.

    Forests have 20 to 60 trees of depth 4 to 8. Boosted models have 10 to 25 trees of depth 2 or 3, a learning
    rate of 0.15 to 0.4 and a leaf limit of 4 to 15. Other ranges and all outputs match ``tune_ensembles``.
    """
    workspace = Workspace.open(spark, out_dir)
    return search_ensembles(
        workspace, prepare_cohort(workspace, data_dir), COMPACT_SEARCH, trials
    )


def compare_tuned_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trials: int = TRIALS
) -> DataFrame:
    """Compare the models from ``tune_ensembles`` with the logistic baseline on the test set and promote the best.

    Writes all evaluation curves, the champion model's top features and a report to ``tuned_comparison/``.
    """
    workspace = Workspace.open(spark, out_dir)
    trials_df = tune_ensembles(spark, data_dir, workspace.root, trials)
    return judge_winners(workspace, prepare_cohort(workspace, data_dir), trials_df)


def compare_compact_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trials: int = COMPACT_TRIALS,
) -> DataFrame:
    """Run the same comparison as ``compare_tuned_models`` using the models from ``tune_compact_ensembles``."""
    workspace = Workspace.open(spark, out_dir)
    trials_df = tune_compact_ensembles(spark, data_dir, workspace.root, trials)
    return judge_winners(workspace, prepare_cohort(workspace, data_dir), trials_df)
