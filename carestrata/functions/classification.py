"""Confusion matrix counts and metrics for binary classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestrata.functions.numeric import ratio_or_zero

# The cells of a confusion matrix as (label, prediction).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
METRIC_NAMES = ("accuracy", "precision", "recall", "f1")


def has_label_and_prediction() -> Column:
    """Return true where ``label`` and ``prediction`` are each 0 or 1."""
    return F.expr("label IN (0, 1) AND prediction IN (0, 1)")


def has_label_and_probability() -> Column:
    """Return true where ``label`` is 0 or 1 and ``probability`` is in [0, 1]."""
    return F.expr("label IN (0, 1) AND probability >= 0 AND probability <= 1")


def predict_label(probability: Column) -> Column:
    """Return 1 where the probability exceeds 0.5, else 0."""
    return (probability > 0.5).cast("int")


def confusion_counts() -> list[Column]:
    """Return aggregate expressions that count tn, fp, fn and tp from ``label`` and ``prediction``."""
    return [
        F.expr(f"count_if(label = {label} AND prediction = {prediction}) AS {cell}")
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def confusion_total() -> Column:
    """Return the total row count across the four confusion matrix cells."""
    return F.expr(" + ".join(CONFUSION_CELLS))


def confusion_matrix() -> Column:
    """Return the confusion matrix, with one row per label and one column per prediction."""
    return F.expr("array(array(tn, fp), array(fn, tp))")


def rates(*names: str) -> list[Column]:
    """Return the named metrics for the positive class (all four by default). A zero denominator gives 0."""
    tn, fp, fn, tp = (F.col(cell).cast("double") for cell in CONFUSION_CELLS)
    fractions = {
        "accuracy": (tp + tn, tn + fp + fn + tp),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    return [
        ratio_or_zero(*fractions[name]).alias(name) for name in names or METRIC_NAMES
    ]
