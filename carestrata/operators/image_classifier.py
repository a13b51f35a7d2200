"""Image severity classifier: lesion descriptors followed by a softmax layer.

Each epoch aggregates over new augmented views of all training images and takes one Newton step.
The sums are independent of partitioning, so the same input folder always produces the same model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.functions.pixels import NUM_DESCRIPTORS
from carestrata.functions.vectors import linear_score, argmax, softmax
from carestrata.operators.blocks import VectorBlocks

EPOCHS = 10

_VALIDATION_EPOCH = 0
_PENALTY_PER_IMAGE = 0.001
_FULL_STEP_EPOCHS = 5
_STEP_SIZES = (1, 0.5, 0.25, 0.1, 0)


@dataclass(frozen=True)
class ImageClassifier:
    """Softmax classifier with one row of ``weights`` and one intercept per class folder, in label order."""

    classes: Sequence[str]
    weights: Sequence[Sequence[float]]
    intercepts: Sequence[float]

    def classify(self, descriptors_df: DataFrame) -> DataFrame:
        """Add ``probabilities`` and ``prediction`` columns. Both are null where ``descriptors`` is null."""
        logits = F.array(
            *(
                linear_score("descriptors", row, intercept)
                for row, intercept in zip(self.weights, self.intercepts)
            )
        )
        probabilities = F.when(
            F.col("descriptors").isNotNull(), softmax("logits", len(self.classes))
        )
        scored_df = descriptors_df.withColumn("logits", logits).withColumn(
            "probabilities", probabilities
        )
        return scored_df.withColumn("prediction", argmax("probabilities")).drop(
            "logits"
        )


def _build_example_vectors(df: DataFrame) -> DataFrame:
    """Build [epoch, label, *descriptors] vectors. Training views use their own epoch; validation images use 0."""
    train_df = df.filter("split = 'train'").select(
        "label", F.posexplode("view_descriptors").alias("index", "descriptors")
    )
    val_df = df.filter("split = 'val'").select(
        "label", F.lit(_VALIDATION_EPOCH - 1).alias("index"), "descriptors"
    )
    return train_df.unionByName(val_df).selectExpr(
        "concat(array(index + 1D, label), descriptors) AS example"
    )


def _epoch_inputs_and_labels(
    block: np.ndarray, epoch: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an epoch's inputs, with a constant 1 appended for the intercept, and their labels."""
    examples = block[block[:, 0] == epoch]
    return np.column_stack([examples[:, 2:], np.ones(len(examples))]), examples[
        :, 1
    ].astype(int)


def _log_probabilities(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = inputs @ weights.T
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _evaluate_batch(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the example count, total cross-entropy and number of correct predictions."""
    log_probs = _log_probabilities(inputs, weights)
    loss = -log_probs[np.arange(len(labels)), labels].sum()
    return np.array(
        [len(labels), loss, np.count_nonzero(log_probs.argmax(axis=1) == labels)]
    )


def _loss_derivatives(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list:
    """Return the example count and the gradient and Hessian of the total cross-entropy."""
    probs = np.exp(_log_probabilities(inputs, weights))
    weighted_inputs = probs[:, :, None] * inputs[:, None, :]
    hessian = -np.tensordot(weighted_inputs, weighted_inputs, axes=(0, 0))
    for label in range(len(weights)):
        hessian[label, :, label] += weighted_inputs[:, label].T @ inputs
    return [len(labels), (probs - np.eye(len(weights))[labels]).T @ inputs, hessian]


def _run_epoch(
    blocks: VectorBlocks, epoch: int, weights: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Run two passes: compute the Newton direction, then pick the step size minimising regularised training loss."""
    n, gradient, hessian = (
        blocks.aggregate(
            lambda block: _loss_derivatives(
                *_epoch_inputs_and_labels(block, epoch), weights
            )
        )
        or [0] * 3
    )
    if not n:
        raise ValueError("There are no readable train images.")
    penalty = np.full(weights.shape, 1 + _PENALTY_PER_IMAGE * n)
    penalty[:, -1] = _PENALTY_PER_IMAGE
    regularized_hessian = hessian.reshape(weights.size, -1) + np.diag(penalty.ravel())
    step = np.linalg.solve(
        regularized_hessian, (gradient + penalty * weights).ravel()
    ).reshape(weights.shape)
    # Decay the step size in later epochs to average the optima across several epochs' augmented views.
    candidates = [
        weights - step_size * step / max(epoch - _FULL_STEP_EPOCHS + 1, 1)
        for step_size in _STEP_SIZES
    ]

    def evaluate_candidates(block: np.ndarray) -> list:
        splits = [
            _epoch_inputs_and_labels(block, split_epoch)
            for split_epoch in (epoch, _VALIDATION_EPOCH)
        ]
        return [
            [_evaluate_batch(*examples, candidate) for candidate in candidates]
            for examples in splits
        ]

    train, val = blocks.aggregate(evaluate_candidates)
    best = np.argmin(
        [
            loss + (penalty * candidate**2).sum() / 2
            for (_, loss, _), candidate in zip(train, candidates)
        ]
    )
    metrics = {"epoch": epoch}
    for split, (size, loss, n_correct) in (("train", train[best]), ("val", val[best])):
        metrics.update(
            {
                f"{split}_loss": loss / size if size else None,
                f"{split}_acc": n_correct / size if size else None,
            }
        )
    return candidates[best], metrics


def fit_image_classifier(
    descriptors_df: DataFrame, classes: Sequence[str], epochs: int = EPOCHS
) -> tuple[ImageClassifier, list[dict]]:
    """Fit on the train split's ``view_descriptors``, one view per epoch. Return the model and per-epoch metrics."""
    weights = np.zeros((len(classes), NUM_DESCRIPTORS + 1))
    history = []
    with VectorBlocks(_build_example_vectors(descriptors_df), "example") as blocks:
        for epoch in range(1, epochs + 1):
            weights, metrics = _run_epoch(blocks, epoch, weights)
            history.append(metrics)
    weights = (weights - weights.mean(axis=0)).round(7)
    return (
        ImageClassifier(
            list(classes), weights[:, :-1].tolist(), weights[:, -1].tolist()
        ),
        history,
    )
