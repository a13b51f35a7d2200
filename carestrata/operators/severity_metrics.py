"""Evaluation metrics for four-class severity models, using specialist grades as ground truth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestrata.functions.literals import array
from carestrata.functions.severity import NUM_SEVERITIES, SEVERITY_KEYS
from carestrata.functions.vectors import cross_entropy
from carestrata.operators.frames import global_row_number

_CLASSES = range(NUM_SEVERITIES)


def _sum(terms) -> str:
    return f"({' + '.join(terms)})"


def confusion_matrices(predictions: DataFrame) -> DataFrame:
    """Build a dense confusion ``matrix`` per ``model``, with a row per ``grade`` and a column per ``predicted`` class."""
    matrix = array(
        array(f"count_if(grade = {i} AND predicted = {j})" for j in _CLASSES)
        for i in _CLASSES
    )
    return predictions.groupBy("model").agg(F.expr(matrix).alias("matrix"))


def confusion_cells(matrices: DataFrame) -> DataFrame:
    """Explode each confusion matrix into one row per cell, with its count and fraction of the true grade's total."""
    matrix_rows = matrices.select(
        "model", F.posexplode("matrix").alias("grade", "counts")
    )
    cells = matrix_rows.select("*", F.posexplode("counts").alias("predicted", "n"))
    row_total = _sum(f"counts[{j}]" for j in _CLASSES)
    return cells.selectExpr(
        "model",
        "grade",
        "predicted",
        "n",
        f"try_divide(n, {row_total}) AS share_of_grade",
    )


def compare_models(matrices: DataFrame) -> DataFrame:
    """Compute accuracy, macro F1 and per-class recall, and flag the model with the highest macro F1 as champion.

    Macro F1 averages only over classes present in a model's labels or predictions.
    """
    true_positives = [f"matrix[{c}][{c}]" for c in _CLASSES]
    support = [_sum(f"matrix[{c}][{j}]" for j in _CLASSES) for c in _CLASSES]
    n_predicted = [_sum(f"matrix[{i}][{c}]" for i in _CLASSES) for c in _CLASSES]
    f1_sum = _sum(
        f"coalesce(try_divide(2 * {true_positives[c]}, {support[c]} + {n_predicted[c]}), 0D)"
        for c in _CLASSES
    )
    n_observed_classes = _sum(
        f"sign({support[c]} + {n_predicted[c]})" for c in _CLASSES
    )
    metrics = matrices.selectExpr(
        "model",
        f"{_sum(support)} AS n",
        f"{_sum(true_positives)} / {_sum(support)} AS accuracy",
        f"{f1_sum} / {n_observed_classes} AS macro_f1",
        *(
            f"coalesce(try_divide({true_positives[c]}, {support[c]}), 0D) AS recall_{SEVERITY_KEYS[c]}"
            for c in _CLASSES
        ),
    )
    # Round so that floating-point summation order cannot break ties between equal scores.
    return metrics.withColumn(
        "is_champion",
        global_row_number(F.round("macro_f1", 14).desc(), F.desc("model")) == 1,
    )


def loss_by_grade(predictions: DataFrame) -> DataFrame:
    """Compute mean cross-entropy from ``logits`` per model and grade, along with each model's overall mean."""
    losses = predictions.groupBy("model", "grade").agg(
        F.count("*").alias("n"),
        F.avg(cross_entropy("logits", "grade", NUM_SEVERITIES)).alias("cross_entropy"),
    )
    model_window = Window.partitionBy("model")
    model_loss = F.sum(F.col("cross_entropy") * F.col("n")).over(model_window) / F.sum(
        "n"
    ).over(model_window)
    return losses.withColumn("model_cross_entropy", model_loss)
