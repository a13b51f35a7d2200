"""L-BFGS training for a network with one sigmoid hidden layer, using full-batch gradients aggregated by Spark.

The loss, weight layout and optimiser steps match ``MultilayerPerceptronClassifier``. Matrix multiplication runs in
NumPy because Spark's implementation is many times slower when the JVM has no native BLAS.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.matrices import to_lists, to_matrix
from carestrata.operators.blocks import cached_blocks, tree_reduce

# Maps a weight vector to the loss and its gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_BLOCK_SIZE = 128
_FORWARD_BATCH_SIZE = 2 * _BLOCK_SIZE
_BLOCK_ROWS = 64 * _BLOCK_SIZE
_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_STEPS = 10
_TOLERANCE = 1e-6
_MIN_LOG_PROBABILITY = np.log(1e-300)


class OptimizerState(NamedTuple):
    weights: np.ndarray
    loss: float
    gradient: np.ndarray


class _LineSearchTrial(NamedTuple):
    length: float
    slope: float
    point: OptimizerState


def _unpack_weights(
    layers: Sequence[int], flat_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return views of the hidden and output weight matrices, each with its biases in the last row."""
    n_in, n_hidden, n_out = layers
    return flat_weights[: (n_in + 1) * n_hidden].reshape(-1, n_hidden), flat_weights[
        (n_in + 1) * n_hidden :
    ].reshape(-1, n_out)


def _forward(
    layers: Sequence[int], weights: np.ndarray, embeddings: np.ndarray
) -> Iterator[tuple]:
    """Yield each batch's row slice, inputs, hidden activations and log-probabilities of shape (classes, rows)."""
    w_hidden, w_output = _unpack_weights(layers, weights)
    neg_w_hidden = -w_hidden
    buffers = [np.ones((_FORWARD_BATCH_SIZE, size)) for size in w_hidden.shape]
    for start in range(0, len(embeddings), _FORWARD_BATCH_SIZE):
        rows = slice(start, start + _FORWARD_BATCH_SIZE)
        inputs, hidden = (buffer[: len(embeddings) - start] for buffer in buffers)
        inputs[:, :-1] = embeddings[rows]
        with np.errstate(over="ignore"):
            np.exp(np.matmul(inputs, neg_w_hidden, out=hidden), out=hidden)
        np.reciprocal(np.add(hidden, 1, out=hidden), out=hidden)
        logits = w_output[:-1].T @ hidden.T + w_output[-1][:, None]
        logits -= logits.max(axis=0)
        yield rows, inputs, hidden, logits - np.log(np.exp(logits).sum(axis=0))


def _log_probabilities(
    layers: Sequence[int], weights: np.ndarray, embeddings: np.ndarray
) -> np.ndarray:
    """Return log-probabilities of shape (rows, classes)."""
    return np.hstack(
        [log_probs for *_, log_probs in _forward(layers, weights, embeddings)]
    ).T


def _sum_loss_and_gradient(
    layers: Sequence[int], weights: np.ndarray, block: tuple[np.ndarray, np.ndarray]
) -> list:
    """Return the number of sub-blocks in a block and the sums of their mean cross-entropies and gradients."""
    (embeddings, labels), loss, gradient = block, 0.0, np.zeros(len(weights))
    (_, w_output), (grad_hidden, grad_output) = _unpack_weights(
        layers, weights
    ), _unpack_weights(layers, gradient)
    sub_block_ids = np.arange(len(labels)) // _BLOCK_SIZE
    sample_weights = 1 / np.bincount(sub_block_ids)[sub_block_ids]
    buffer = np.empty((_FORWARD_BATCH_SIZE, layers[1]))
    for rows, inputs, hidden, log_probs in _forward(layers, weights, embeddings):
        one_hot = labels[rows] == np.arange(layers[2])[:, None]
        loss -= (log_probs * one_hot).sum(axis=0) @ sample_weights[rows]
        delta_output = (np.exp(log_probs) - one_hot) * sample_weights[rows]
        grad_output += np.column_stack(
            [delta_output @ hidden, delta_output.sum(axis=1)]
        ).T
        delta_hidden = np.matmul(
            delta_output.T, w_output[:-1].T, out=buffer[: len(hidden)]
        )
        delta_hidden *= hidden
        delta_hidden *= np.subtract(1, hidden, out=hidden)
        grad_hidden += inputs.T @ delta_hidden
    return [sub_block_ids[-1] + 1, loss, gradient]


def _total_loss(
    layers: Sequence[int], weights: np.ndarray, block: tuple[np.ndarray, np.ndarray]
) -> float:
    embeddings, labels = block
    return -np.maximum(
        _log_probabilities(layers, weights, embeddings)[np.arange(len(labels)), labels],
        _MIN_LOG_PROBABILITY,
    ).sum()


def _to_features_and_labels(
    rows: pa.RecordBatch, _: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    return to_matrix(rows.column(0)), rows.column(1).to_numpy()


@contextmanager
def cross_entropy_of(
    rows: DataFrame, n_rows: int, layers: Sequence[int]
) -> Iterator[Objective]:
    """Cache (features, label) rows and yield their cross-entropy objective. Each call makes one pass over the data."""
    with cached_blocks(rows, n_rows, _BLOCK_ROWS, _to_features_and_labels) as blocks:

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            n_sub_blocks, loss, gradient = tree_reduce(
                blocks.map(partial(_sum_loss_and_gradient, layers, weights))
            )
            return loss / n_sub_blocks, gradient / n_sub_blocks

        yield objective


@contextmanager
def mean_loss_of(
    rows: DataFrame, n_rows: int, layers: Sequence[int]
) -> Iterator[Callable[[np.ndarray], float]]:
    """Cache (features, label) rows and yield a function that computes their mean cross-entropy without a gradient."""
    with cached_blocks(rows, n_rows, _BLOCK_ROWS, _to_features_and_labels) as blocks:
        yield lambda weights: tree_reduce(
            blocks.map(partial(_total_loss, layers, weights))
        ) / n_rows


def class_probabilities(
    layers: Sequence[int], weights: np.ndarray, features_col: str
) -> Column:
    """Predict class probabilities for an array column using batched matrix multiplication."""

    @F.arrow_udf("array<double>")
    def probabilities(vectors: pa.Array) -> pa.Array:
        # Pad to full batches: same-shape products round identically, so results don't depend on the Arrow batch size.
        padded = np.pad(
            to_matrix(vectors), ((0, -len(vectors) % _FORWARD_BATCH_SIZE), (0, 0))
        )
        return to_lists(
            np.exp(_log_probabilities(layers, weights, padded)[: len(vectors)])
        )

    return probabilities(features_col)


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion over recent steps and gradient differences."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    for step, grad_diff in history[-1:]:
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _cubic_minimum(*endpoints: _LineSearchTrial) -> float:
    left, right = sorted(endpoints, key=lambda trial: trial.length)
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.point.loss - left.point.loss) / width
    d2 = np.sqrt(d1**2 - left.slope * right.slope)
    return right.length - width * np.clip(
        (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2), 0.1, 0.9
    )


def _wolfe_line_search(
    objective: Objective, start: OptimizerState, direction: np.ndarray, length: float
) -> OptimizerState | None:
    """Return a point meeting the strong Wolfe conditions (Nocedal and Wright, algorithm 3.5), or None on failure."""
    initial = _LineSearchTrial(0.0, start.gradient @ direction, start)
    low = initial
    high = None
    remaining_steps = _MAX_LINE_SEARCH_STEPS
    while remaining_steps and initial.slope < 0:
        weights = start.weights + length * direction
        was_bracketed = high is not None
        state = OptimizerState(weights, *objective(weights))
        trial = _LineSearchTrial(length, state.gradient @ direction, state)
        if (
            not state.loss <= start.loss + 1e-4 * length * initial.slope
            or state.loss >= low.point.loss
        ):
            high = trial
        elif abs(trial.slope) <= -0.9 * initial.slope:
            return state
        else:
            has_overshot = trial.slope * (high.length - low.length if high else 1) >= 0
            low, high = trial, low if has_overshot else high
        length = _cubic_minimum(low, high) if high else 1.5 * length
        remaining_steps = (
            _MAX_LINE_SEARCH_STEPS
            if high and not was_bracketed
            else remaining_steps - 1
        )
    return None


def minimize_lbfgs(
    objective: Objective, state: OptimizerState, max_iter: int
) -> OptimizerState:
    """Run L-BFGS until convergence or ``max_iter`` steps. The first failed line search resets the history."""
    history, n_iter, has_failed = [], 0, False
    while n_iter < max_iter and np.linalg.norm(state.gradient) > max(
        _TOLERANCE * state.loss, 1e-8
    ):
        direction = _lbfgs_direction(state.gradient, history[-_LBFGS_HISTORY_SIZE:])
        if new_state := _wolfe_line_search(
            objective,
            state,
            direction,
            1.0 if n_iter else 1 / np.linalg.norm(direction),
        ):
            history.append(
                (new_state.weights - state.weights, new_state.gradient - state.gradient)
            )
            state = new_state
            n_iter = n_iter + 1
            has_failed = False
        elif has_failed:
            break
        else:
            history, has_failed = [], True
    return state
