"""Column expressions for the scores and Shapley values of a saved tree ensemble.

An ensemble is too large to compile into a SQL expression, so both are computed with NumPy in Arrow UDFs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from carestrata.functions.matrices import to_lists, to_matrix

_TOP_LEVELS = 5


class TreeEnsemble(NamedTuple):
    """Tree nodes stored as parallel arrays. Leaves point to themselves, so traversal runs until no row changes node."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: Sequence[Row]) -> TreeEnsemble:
        """Build an ensemble from heap-indexed nodes.

        Node 0 is the root. Node n routes to 2n+1 if the feature value is at most its threshold, else to 2n+2.
        """
        nodes = sorted(nodes, key=lambda node: (node.tree, node.node))
        index = {(node.tree, node.node): i for i, node in enumerate(nodes)}
        children = [
            [
                i if node.feature is None else index[node.tree, 2 * node.node + side]
                for side in (1, 2)
            ]
            for i, node in enumerate(nodes)
        ]
        return cls(
            np.flatnonzero([node.node == 0 for node in nodes]),
            np.array([node.feature or 0 for node in nodes], dtype=np.intp),
            np.array([node.threshold or 0.0 for node in nodes]),
            np.array(children, dtype=np.intp).reshape(-1, 2),
            np.array([node.leaf or 0.0 for node in nodes]),
            np.array([node.cover for node in nodes], dtype=float),
        )

    def to_nodes(self) -> list[dict]:
        """Serialise the ensemble to the node records that ``from_nodes`` reads."""

        def walk_subtree(tree: int, node: int, index: int) -> Iterator[dict]:
            record = {"tree": tree, "node": node, "cover": int(self.cover[index])}
            if self.children[index, 0] == index:
                yield record | {"leaf": float(self.value[index])}
                return
            yield record | {
                "feature": int(self.feature[index]),
                "threshold": float(self.threshold[index]),
            }
            for side, child in enumerate(self.children[index], start=1):
                yield from walk_subtree(tree, 2 * node + side, child)

        return [
            record
            for tree, root in enumerate(self.roots)
            for record in walk_subtree(tree, 0, root)
        ]

    @property
    def base_value(self) -> float:
        """The mean score over the training rows."""
        root_by_node = self.roots[
            np.searchsorted(self.roots, np.arange(len(self.value)), side="right") - 1
        ]
        return float(np.sum(self.value * self.cover / self.cover[root_by_node]))


def _traverse_top_levels(
    trees: TreeEnsemble, columns: np.ndarray, root: int
) -> tuple[np.ndarray, bool]:
    """Traverse a tree's top levels using whole-column comparisons.

    Return the node each row reaches and whether the tree may have deeper levels.
    """
    nodes = [root]
    level = [0]
    row_positions = np.zeros(columns.shape[1], np.uint8)
    for _ in range(_TOP_LEVELS):
        next_level_start = len(nodes)
        for position in level:
            node = nodes[position]
            if trees.children[node, 0] != node:
                goes_right = (
                    columns[trees.feature[node]] > trees.threshold[node]
                ).view(np.uint8)
                row_positions += (row_positions == position).view(np.uint8) * (
                    goes_right + (len(nodes) - position)
                )
                nodes += trees.children[node].tolist()
        level = range(next_level_start, len(nodes))
    return np.take(nodes, row_positions), bool(level)


def ensemble_scores(trees: TreeEnsemble, samples: np.ndarray) -> np.ndarray:
    """Score each row of ``samples`` by summing its leaf values across all trees."""
    columns = np.ascontiguousarray(samples.T)
    row_offsets = np.arange(len(samples)) * samples.shape[1]
    scores = np.zeros(len(samples))
    children = trees.children.ravel()
    for root in trees.roots:
        node, should_descend = _traverse_top_levels(trees, columns, root)
        while should_descend:
            goes_right = samples.take(
                row_offsets + trees.feature.take(node)
            ) > trees.threshold.take(node)
            node, prev_node = children.take(2 * node + goes_right), node
            should_descend = not np.array_equal(node, prev_node)
        scores += trees.value.take(node)
    return scores


def _leaf_paths(
    trees: TreeEnsemble, columns: np.ndarray, node: int, path: dict
) -> Iterator[tuple[float, dict]]:
    """Yield each leaf's value and path.

    The path maps each split feature to a mask of the rows that pass its splits and to their cover fraction.
    """
    if trees.children[node, 0] == node:
        yield trees.value[node], path
        return
    feature = trees.feature[node]
    passed, share = path.get(feature, (True, 1.0))
    goes_left = columns[feature] <= trees.threshold[node]
    for child, branch_mask in zip(trees.children[node], (goes_left, ~goes_left)):
        path_entry = (
            passed & branch_mask,
            share * trees.cover[child] / trees.cover[node],
        )
        yield from _leaf_paths(trees, columns, child, {**path, feature: path_entry})


def _leaf_shapley_values(
    passed: np.ndarray, shares: np.ndarray, quadrature: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute Shapley values for the probability of reaching one leaf, by feature and row.

    That probability is a product with one factor per feature. The Shapley value of a factor is
    then an integral of a polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
    """
    delta, integral = passed - shares[:, None], 0.0
    for point, weight in zip(*quadrature):
        factors = shares[:, None] + delta * (point + 1) / 2
        integral = integral + weight / 2 * factors.prod(axis=0) / factors
    return delta * integral


def ensemble_attributions(trees: TreeEnsemble, samples: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values by row and feature. Excluded features follow both branches, weighted by cover."""
    columns = np.ascontiguousarray(samples.T)
    attributions = np.zeros(columns.shape)
    quadratures = {}
    for root in trees.roots:
        for value, path in _leaf_paths(trees, columns, root, {}):
            if not path:
                continue
            depth = len(path)
            passed, shares = map(np.array, zip(*path.values()))
            if depth not in quadratures:
                quadratures[depth] = np.polynomial.legendre.leggauss((depth + 1) // 2)
            compute_shapley = partial(
                _leaf_shapley_values, shares=shares, quadrature=quadratures[depth]
            )
            if 2**depth < len(samples):
                bits = 1 << np.arange(depth)[:, None]
                contributions_by_pattern = value * compute_shapley(
                    np.arange(2**depth) & bits > 0
                )
                contributions = contributions_by_pattern.take(
                    (passed * bits).sum(axis=0), axis=1
                )
            else:
                contributions = value * compute_shapley(passed)
            for feature, contribution in zip(path, contributions):
                attributions[feature] += contribution
    return attributions.T


def tree_score(trees: TreeEnsemble, vector: str) -> Column:
    """Apply ``ensemble_scores`` to an ``array<double>`` column."""

    @F.arrow_udf("double")
    def score(vectors: pa.Array) -> pa.Array:
        return pa.array(ensemble_scores(trees, to_matrix(vectors)))

    return score(vector)


def tree_shapley_values(trees: TreeEnsemble, vector: str) -> Column:
    """Apply ``ensemble_attributions`` to an ``array<double>`` column."""

    @F.arrow_udf("array<double>")
    def explain(vectors: pa.Array) -> pa.Array:
        return to_lists(ensemble_attributions(trees, to_matrix(vectors)))

    return explain(vector)
