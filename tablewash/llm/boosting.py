"""Gradient-boosted trees (Friedman, 2001) over small integer features, scored as an expression.

The trees are complete, so a model is plain data: node n has the children 2n + 1 and 2n + 2.
"""

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit, sequence

from tablewash.llm.logistic import sigmoid

NUM_TREES = 80
TREE_DEPTH = 4
LEARNING_RATE = 0.3
# A split compares a feature with a value below this, so larger values are all alike.
NUM_BINS = 64

_LEAF_L2_PENALTY = 1.0


class Tree(NamedTuple):
    """Per inner node, a feature and the largest value that goes left; and the leaves' log odds."""

    features: list[int]
    limits: list[int]
    leaves: list[float]


def _fit_tree(rows: np.ndarray, slopes: np.ndarray, curvatures: np.ndarray) -> Tree:
    """The tree that a Newton step on the logistic loss gives, level by level from histograms."""
    width, nodes, features, limits = rows.shape[1], np.zeros(len(rows), int), [], []
    for level in range(TREE_DEPTH):
        cells = ((nodes[:, None] * width + np.arange(width)) * NUM_BINS + rows).ravel()
        shape = (2**level, width, NUM_BINS)
        slope, curvature = (
            np.bincount(cells, np.repeat(values, width), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for values in (slopes, curvatures)
        )
        sides = (slope, curvature), (
            slope[..., -1:] - slope,
            curvature[..., -1:] - curvature,
        )
        gains = sum(
            slope**2 / (curvature + _LEAF_L2_PENALTY) for slope, curvature in sides
        )
        feature, limit = np.divmod(gains.reshape(2**level, -1).argmax(axis=1), NUM_BINS)
        nodes = 2 * nodes + (rows[np.arange(len(rows)), feature[nodes]] > limit[nodes])
        features += feature.tolist()
        limits += limit.tolist()
    slope, curvature = (
        np.bincount(nodes, values, 2**TREE_DEPTH) for values in (slopes, curvatures)
    )
    return Tree(
        features,
        limits,
        (-LEARNING_RATE * slope / (curvature + _LEAF_L2_PENALTY)).tolist(),
    )


def predict_margins(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    """The log odds of rows in memory."""
    total = np.zeros(len(rows))
    for tree in trees:
        features, limits, leaves = map(np.array, tree)
        nodes = np.zeros(len(rows), int)
        for _ in range(TREE_DEPTH):
            nodes = (
                2 * nodes
                + 1
                + (rows[np.arange(len(rows)), features[nodes]] > limits[nodes])
            )
        total += leaves[nodes - len(limits)]
    return total


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, count: int = NUM_TREES
) -> list[Tree]:
    """Fit `count` trees to rows of non-negative integers."""
    rows, trees, total = np.minimum(rows, NUM_BINS - 1), [], np.zeros(len(rows))
    for _ in range(count):
        chances = sigmoid(total)
        trees.append(_fit_tree(rows, chances - labels, chances * (1 - chances)))
        total += predict_margins(trees[-1:], rows)
    return trees


def predict_margin_column(trees: list[Tree], row: Column) -> Column:
    """The log odds of an array of features, which is read often and so must be computed already."""
    schema = (
        "array<struct<features: array<int>, limits: array<int>, leaves: array<double>>>"
    )
    forest = from_json(lit(json.dumps([tree._asdict() for tree in trees])), schema)

    def add_tree(total: Column, tree: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            return (
                2 * node
                + 1
                + (row[tree["features"][node]] > tree["limits"][node]).cast("int")
            )

        leaf = aggregate(sequence(lit(1), lit(TREE_DEPTH)), lit(0), descend)
        return total + tree["leaves"][leaf - (2**TREE_DEPTH - 1)]

    return aggregate(forest, lit(0.0), add_tree)
