"""Array-based regression trees and their serialization to rows of the ``model_trees`` table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A regression tree stored as parallel arrays indexed by node, with the root at index 0.

    A node routes a row to the first of its ``children`` if its ``feature`` is below ``threshold``, else to the second.
    Leaves point to themselves, so traversal can be vectorized as ``depth`` steps over all rows.
    """

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    leaf: np.ndarray
    gain: np.ndarray
    depth: int

    @property
    def is_split(self) -> np.ndarray:
        return self.children[:, 0] != np.arange(len(self.leaf))

    def step(self, matrix: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Advance each row one level from its current node. NaN fails the comparison, so it takes the high branch."""
        values = matrix.ravel()[
            np.arange(0, matrix.size, matrix.shape[1]) + self.feature[nodes]
        ]
        return self.children.ravel()[2 * nodes + ~(values < self.threshold[nodes])]

    def route(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        nodes = np.zeros(len(matrix), np.intp)
        for _ in range(self.depth):
            nodes = self.step(matrix, nodes)
        return nodes

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        return self.leaf[self.route(matrix)]


Rounds = list[list[Tree]]


def add_tree_predictions(
    margins: np.ndarray, rounds: Rounds, matrix: np.ndarray
) -> np.ndarray:
    """Add each tree's predictions in place to ``margins``, which has one row per tree in a boosting round."""
    for trees in rounds:
        for margin, tree in zip(margins, trees, strict=True):
            margin += tree.predict(matrix)
    return margins


def tree_from_nodes(nodes: Sequence[Mapping]) -> Tree:
    """Deserialize a tree from ``nodes``: structs of ``feature``, ``threshold``, ``low``, ``high`` and ``leaf``."""
    nodes = nodes or [{"leaf": 0.0}]
    feature = np.zeros(len(nodes), np.intp)
    threshold = np.zeros(len(nodes))
    leaf = np.zeros(len(nodes))
    children = np.repeat(np.arange(len(nodes)), 2).reshape(-1, 2)
    frontier = {0}
    for depth in range(len(nodes)):
        splits = [index for index in frontier if nodes[index]["leaf"] is None]
        for index in frontier.difference(splits):
            leaf[index] = nodes[index]["leaf"]
        if not splits:
            return Tree(feature, threshold, children, leaf, np.zeros(len(nodes)), depth)
        for index in splits:
            node = nodes[index]
            feature[index], threshold[index] = node["feature"], node["threshold"]
            children[index] = node["low"], node["high"]
        frontier = set(children[splits].ravel().tolist())
    raise ValueError("A path of the tree never reaches a leaf.")


def tree_to_nodes(tree: Tree) -> list[dict]:
    """Serialize a tree to node records. Leaves contain only the ``leaf`` value, and split nodes omit it."""
    columns = (
        tree.feature.tolist(),
        tree.threshold.tolist(),
        tree.children.tolist(),
        tree.leaf.tolist(),
    )
    return [
        (
            {"leaf": leaf}
            if low == index
            else {"feature": feature, "threshold": threshold, "low": low, "high": high}
        )
        for index, (feature, threshold, (low, high), leaf) in enumerate(
            zip(*columns, strict=True)
        )
    ]
