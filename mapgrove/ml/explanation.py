"""Exact Shapley values for tree models, marginalizing absent features by cover (Lundberg, Erion and Lee 2018).

For a given feature subset, a leaf's weight is a product with one factor per feature on its path. If the feature is in
the subset, the factor indicates whether the row satisfies its split conditions; otherwise it is the fraction of rows
that do. The Shapley value of such a product is the integral of a polynomial (Owen 1972), which Gauss-Legendre
quadrature evaluates exactly with a few points, so subsets never need to be enumerated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from mapgrove.ml.blocks import BLOCK_SCHEMA, pack, sum_over_blocks
from mapgrove.ml.trees import Tree, tree_from_nodes
from mapgrove.operators.frames import union_all
from mapgrove.operators.scaling import fits_broadcast
from mapgrove.sources.sparse_text import to_matrix

_BYTES_PER_NODE = 56
_EXPLANATION_SCHEMA = (
    "model_name string, margin double, base_value double, contributions array<double>"
)


def explain(df: DataFrame, trees_df: DataFrame, width: int) -> DataFrame:
    """Return one row per input row and binary model, with ``margin``, ``base_value`` and feature ``contributions``.

    The contributions sum to the margin minus the base value, which is the mean margin over ``df``. Models are batched
    to fit the broadcast limit. Each batch takes two shuffle-free passes: one for node covers, one for Shapley values.
    """
    model_batches, batch_nodes = [[]], 0
    for name, num_nodes in (
        trees_df.groupBy("model_name").agg(F.sum(size("nodes"))).collect()
    ):
        if model_batches[-1] and not fits_broadcast(
            (batch_nodes + num_nodes) * _BYTES_PER_NODE
        ):
            model_batches, batch_nodes = [*model_batches, []], 0
        model_batches[-1].append(name)
        batch_nodes += num_nodes
    return union_all(
        _explain_tree_batch(df, trees_df.filter(col("model_name").isin(names)), width)
        for names in model_batches
    )


def add_contributions(
    tree: Tree, covers: np.ndarray, matrix: np.ndarray, contributions: np.ndarray
) -> float:
    """Add one tree's Shapley values to ``contributions`` (features x rows) in place and return its base value."""

    def traverse(
        node: int, fractions: dict[int, float], masks: dict[int, np.ndarray]
    ) -> float:
        children = tree.children[node]
        feature = tree.feature[node]
        if children[0] == node:
            if fractions:
                contributions[list(fractions)] += tree.leaf[
                    node
                ] * _path_shapley_values([*fractions.values()], [*masks.values()])
            return tree.leaf[node]
        is_left = matrix[:, feature] < tree.threshold[node]
        total_cover = covers[children].sum()
        expected_value = 0.0
        for child, child_mask in zip(children, (is_left, ~is_left), strict=True):
            fraction = covers[child] / total_cover if total_cover else 0.5
            updates = {feature: fractions.get(feature, 1.0) * fraction}, {
                feature: masks.get(feature, True) & child_mask
            }
            expected_value += fraction * traverse(
                child, fractions | updates[0], masks | updates[1]
            )
        return expected_value

    return traverse(0, {}, {})


def _explain_tree_batch(df: DataFrame, trees_df: DataFrame, width: int) -> DataFrame:
    table = (
        trees_df.select("model_name", "tree_id", "nodes").toArrow().sort_by("tree_id")
    )
    model_names = table["model_name"].to_pylist()
    trees = [tree_from_nodes(nodes) for nodes in table["nodes"].to_pylist()]
    covers = _compute_node_covers(df, trees, width) if trees else []
    passthrough_schema = df.drop("features").schema

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["features"], width)
            for model_name in set(model_names):
                tree_indices = [
                    i for i, name in enumerate(model_names) if name == model_name
                ]
                shap_values = np.zeros((width, len(matrix)))
                base_value = sum(
                    add_contributions(trees[i], covers[i], matrix, shap_values)
                    for i in tree_indices
                )
                new_columns = {
                    "model_name": pa.repeat(model_name, len(matrix)),
                    "margin": sum(trees[i].predict(matrix) for i in tree_indices),
                    "base_value": np.full(len(matrix), base_value),
                    "contributions": pa.ListArray.from_arrays(
                        np.arange(len(matrix) + 1) * width, shap_values.T.ravel()
                    ),
                }
                yield pa.record_batch(
                    {column: batch[column] for column in passthrough_schema.names}
                    | new_columns
                )

    return df.mapInArrow(
        explain_batches, f"{passthrough_schema.toDDL()}, {_EXPLANATION_SCHEMA}"
    )


def _compute_node_covers(
    df: DataFrame, trees: Sequence[Tree], width: int
) -> list[np.ndarray]:
    """Count the rows that reach each non-root node of each tree."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pack([to_matrix(batch["features"], width)]) for batch in batches)

    def count_node_visits(arrays: list[np.ndarray]) -> np.ndarray:
        (matrix,), covers = arrays, [np.zeros(len(tree.leaf)) for tree in trees]
        for tree, tree_covers in zip(trees, covers, strict=True):
            nodes = np.zeros(len(matrix), np.intp)
            for _ in range(tree.depth):
                prev_nodes = nodes
                nodes = tree.step(matrix, nodes)
                tree_covers += np.bincount(
                    nodes[nodes != prev_nodes], minlength=len(tree_covers)
                )
        return np.concatenate(covers)

    offsets = np.cumsum([len(tree.leaf) for tree in trees])
    blocks_df = df.select("features").mapInArrow(to_blocks, BLOCK_SCHEMA)
    return np.split(
        sum_over_blocks(
            blocks_df,
            max(df.rdd.getNumPartitions(), 1),
            int(offsets[-1]),
            count_node_visits,
        ),
        offsets[:-1],
    )


def _path_shapley_values(
    fractions: Sequence[float], masks: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the Shapley values of the product of a path's factors, as a (path features x rows) array."""
    absent_factors = np.array(fractions)[:, None]
    deltas = np.array(masks) - absent_factors
    integrals = 0.0
    for point, weight in zip(
        *np.polynomial.legendre.leggauss((len(fractions) + 1) // 2), strict=True
    ):
        factors = absent_factors + (point + 1) / 2 * deltas
        # A factor is zero only where its delta is zero, so the product of the other factors is irrelevant there.
        integrals = integrals + weight / 2 * factors.prod(axis=0) / np.where(
            factors > 0, factors, 1
        )
    return deltas * integrals
