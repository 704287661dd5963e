"""Gradient-boosted trees (Friedman, 2001), fitted on a bounded sample and evaluated in SQL.

Every tree is complete and stored in heap order: node ``n`` has children ``2n`` and ``2n + 1``.
This lets one small expression traverse any number of trees.
"""

from dataclasses import dataclass
from operator import add
from typing import TypedDict

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, lit, transform

from skyledger.llm.expressions import complex_lit, let
from skyledger.llm.logistic import expit

# Histogram bins per integer feature, one per value from 0. Larger values share the last bin.
_LEVELS = 64
_RIDGE = 1.0
_TREES_SCHEMA = (
    "array<struct<feature: array<int>, above: array<int>, leaf: array<double>>>"
)


class Tree(TypedDict):
    """A decision tree in which a row goes right if its ``feature`` value exceeds ``above``."""

    feature: list[int]
    above: list[int]
    leaf: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of equal-depth trees whose leaf values sum to log odds."""

    trees: tuple[Tree, ...]
    depth: int

    def margin(self, features: Column) -> Column:
        """Return the log odds for a feature array column."""
        levels = array_repeat(lit(0), self.depth)

        def predict_tree(values: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return 2 * node + (
                    values[tree["feature"][node]] > tree["above"][node]
                ).cast("int")

            return tree["leaf"][aggregate(levels, lit(1), descend) - (1 << self.depth)]

        def sum_predictions(values: Column) -> Column:
            trees = complex_lit(self.trees, _TREES_SCHEMA)
            leaf_values = transform(trees, lambda tree: predict_tree(values, tree))
            return aggregate(leaf_values, lit(0.0), add)

        return let(features, sum_predictions)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of a feature matrix."""
        margins = np.zeros(len(features))
        for tree in self.trees:
            node_ids = np.ones(len(features), int)
            for _ in range(self.depth):
                node_ids = _descend(features, tree, node_ids)
            margins += np.take(tree["leaf"], node_ids - (1 << self.depth))
        return margins


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int = 80,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit ``count`` trees sequentially, each on the gradient and Hessian of the current log loss."""
    margins, trees = np.zeros(len(labels)), []
    binned_features = np.minimum(features, _LEVELS - 1)
    for _ in range(count):
        probabilities = expit(margins)
        derivatives = labels - probabilities, probabilities * (1 - probabilities)
        tree = Tree(feature=[0], above=[0], leaf=[])
        node_ids = np.ones(len(labels), int)
        for width in (1 << level for level in range(depth)):
            split_features, thresholds = _best_splits(
                binned_features, node_ids - width, width, derivatives
            )
            tree["feature"] += split_features.tolist()
            tree["above"] += thresholds.tolist()
            node_ids = _descend(features, tree, node_ids)
        leaf_ids = node_ids - (1 << depth)
        residual, hessian = (
            np.bincount(leaf_ids, derivative, 1 << depth) for derivative in derivatives
        )
        tree["leaf"] = (learning_rate * residual / (hessian + _RIDGE)).tolist()
        margins += np.take(tree["leaf"], leaf_ids)
        trees.append(tree)
    return BoostedTrees(tuple(trees), depth)


def _descend(features: np.ndarray, tree: Tree, node_ids: np.ndarray) -> np.ndarray:
    values = features[np.arange(len(node_ids)), np.take(tree["feature"], node_ids)]
    return 2 * node_ids + (values > np.take(tree["above"], node_ids))


def _best_splits(
    binned_features: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    derivatives: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node in a tree level."""
    num_features = binned_features.shape[1]
    bins = (
        (node_ids[:, None] * num_features + np.arange(num_features)) * _LEVELS
        + binned_features
    ).ravel()
    residual, hessian = (
        np.bincount(
            bins, derivative.repeat(num_features), num_nodes * num_features * _LEVELS
        )
        .reshape(num_nodes, num_features, _LEVELS)
        .cumsum(axis=2)
        for derivative in derivatives
    )
    gain = residual**2 / (hessian + _RIDGE)
    gain += (residual[..., -1:] - residual) ** 2 / (
        hessian[..., -1:] - hessian + _RIDGE
    )
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), _LEVELS)
