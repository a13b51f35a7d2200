"""The settings that are searched for each family of tree ensembles, and the estimators they stand for."""

import math
import random
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from carestrata.operators.risk_models import FIT_COLUMNS
from carestrata.schema import SEED

# Per family and setting, the value that lies at a given share of the setting's range.
SearchSpace = Mapping[str, Mapping[str, Callable[[float], object]]]


def _choice(values: Sequence) -> Callable[[float], object]:
    return lambda share: values[int(share * len(values))]


def _int_uniform(low: int, high: int, step: int = 1) -> Callable[[float], int]:
    return _choice(range(low, high + 1, step))


def _uniform(low: float, high: float) -> Callable[[float], float]:
    return lambda share: round(low + share * (high - low), 4)


def _log_uniform(low: float, high: float) -> Callable[[float], float]:
    return lambda share: round(low * (high / low) ** share, 4)


# Each family's settings with their inclusive ranges.
_ENSEMBLE_SIZE_SPACE = {"n_estimators": _int_uniform(100, 400, 50)}
_BOOSTING_SPACE = {
    "learning_rate": _log_uniform(0.01, 0.2),
    "subsample": _uniform(0.6, 1),
    "colsample_bytree": _uniform(0.6, 1),
}
FULL_SEARCH: SearchSpace = {
    "random_forest": {
        **_ENSEMBLE_SIZE_SPACE,
        "max_depth": _int_uniform(5, 20),
        "min_samples_split": _int_uniform(2, 12),
        "min_samples_leaf": _int_uniform(1, 8),
        "max_features": _choice(("sqrt", "log2", "all")),
    },
    "boosted_depthwise": {
        **_ENSEMBLE_SIZE_SPACE,
        "max_depth": _int_uniform(3, 10),
        **_BOOSTING_SPACE,
        "min_child_weight": _int_uniform(1, 8),
        "gamma": _uniform(0, 2),
    },
    "boosted_leafwise": {
        **_ENSEMBLE_SIZE_SPACE,
        "max_depth": _int_uniform(3, 12),
        "num_leaves": _int_uniform(15, 127),
        **_BOOSTING_SPACE,
        "min_child_samples": _int_uniform(5, 30),
    },
}

# The same settings for small models. Boosting costs a pass per tree and level, so it takes few, long steps.
_COMPACT_BOOSTING_SPACE = {
    "n_estimators": _int_uniform(10, 25, 5),
    "max_depth": _int_uniform(2, 3),
    "learning_rate": _log_uniform(0.15, 0.4),
}
COMPACT_SEARCH: SearchSpace = {
    "random_forest": {
        **FULL_SEARCH["random_forest"],
        "n_estimators": _int_uniform(20, 60, 10),
        "max_depth": _int_uniform(4, 8),
    },
    "boosted_depthwise": {
        **FULL_SEARCH["boosted_depthwise"],
        **_COMPACT_BOOSTING_SPACE,
    },
    "boosted_leafwise": {
        **FULL_SEARCH["boosted_leafwise"],
        **_COMPACT_BOOSTING_SPACE,
        "num_leaves": _int_uniform(4, 15),
    },
}


def sample_hyperparameters(
    space: SearchSpace, family: str, trials: int, seed: int = SEED
) -> list[dict]:
    """The settings of each trial, repeatably. They form a Latin hypercube, so together they cover every range."""
    draw = random.Random(f"{seed} {family}")
    strata = {name: draw.sample(range(trials), trials) for name in space[family]}
    return [
        {
            name: value_at((strata[name][trial] + draw.random()) / trials)
            for name, value_at in space[family].items()
        }
        for trial in range(trials)
    ]


def build_estimator(family: str, settings: Mapping, n_rows: int) -> Estimator:
    """The ``pyspark.ml`` estimator for one trial. Five settings have no exact counterpart there:

    * ``min_samples_split`` is kept by asking half as many rows of each child.
    * ``colsample_bytree`` draws its share of the features for every split rather than for every tree.
    * ``min_child_weight`` counts rows rather than curvature.
    * ``gamma`` is a total gain in log loss; it becomes the variance gain per row that equals it at the root.
    * ``num_leaves`` is kept by limiting the depth, since trees grow level by level.
    """
    if family == "random_forest":
        return RandomForestClassifier(
            numTrees=settings["n_estimators"],
            maxDepth=settings["max_depth"],
            minInstancesPerNode=max(
                settings["min_samples_leaf"],
                math.ceil(settings["min_samples_split"] / 2),
            ),
            featureSubsetStrategy=settings["max_features"],
            seed=SEED,
            **FIT_COLUMNS,
        )
    boosted = GBTClassifier(
        maxIter=settings["n_estimators"],
        maxDepth=settings["max_depth"],
        stepSize=settings["learning_rate"],
        subsamplingRate=settings["subsample"],
        featureSubsetStrategy=str(float(settings["colsample_bytree"])),
        seed=SEED,
        **FIT_COLUMNS,
    )
    if family == "boosted_depthwise":
        least_gain = 8 * settings["gamma"] / n_rows
        return boosted.setMinInstancesPerNode(
            settings["min_child_weight"]
        ).setMinInfoGain(least_gain)
    depth = min(settings["max_depth"], int(math.log2(settings["num_leaves"])))
    return boosted.setMinInstancesPerNode(settings["min_child_samples"]).setMaxDepth(
        depth
    )
