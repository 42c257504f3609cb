"""Connected components by iterative graph contraction.

Each pass sorts the edges by vertex, splits them into blocks of bounded size and contracts the components within each
block; the edges between blocks form the next, smaller graph. On map data, where neighbours tend to have close ids, one
pass eliminates nearly all of the graph. On any graph it eliminates a constant fraction of the vertices in expectation,
as each vertex merges with at least its first neighbour in a random order (Boegeholz, Brand and Todor 2020). The number
of passes is therefore independent of the graph diameter, which is very large for road networks. Iteration stops when
the remaining edges fit in a single block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, first, row_number

from mapgrove.operators.scaling import (
    join_skewed_groups,
    materialize,
    materialize_with_count,
)
from mapgrove.sources.stages import release_stages, stage_scope

BLOCK_EDGES = 250_000


def label_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Return ``vertex`` and ``label`` for each endpoint of the undirected ``src``-``dst`` edges (numbers or strings).

    Two vertices share a label if and only if they are connected. The label is one of the component's vertices.
    """
    with stage_scope() as retain:
        edges = materialize(edges.select("src", "dst"))
        contractions = []
        while True:
            block_labels = materialize(
                _contract_graph(edges, block_edges, seed=len(contractions))
            )
            release_stages(edges)
            contractions.append(
                block_labels.where("is_first").select("vertex", "label")
            )
            cross_block_edges = block_labels.where("label != chosen").selectExpr(
                "least(label, chosen) AS src", "greatest(label, chosen) AS dst"
            )
            edges, edge_count = materialize_with_count(cross_block_edges.distinct())
            if edge_count <= block_edges:
                break
        if edge_count:
            last_block = _label_blocks(
                edges.coalesce(1), block_edges, seed=len(contractions)
            )
            contractions.append(materialize(last_block.select("vertex", "label")))
        labels = contractions.pop()
        for contraction in reversed(contractions):
            joined = contraction.join(
                labels.selectExpr("vertex AS label", "label AS merged"), "label", "left"
            )
            labels = joined.selectExpr("vertex", "coalesce(merged, label) AS label")
        return retain(materialize(labels))


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Return ``vertex``, ``component_id`` (the minimum vertex in its component) and ``component_size``."""
    return with_component_stats(
        label_components(edges, block_edges), "vertex", "component_id", "component_size"
    )


def with_component_stats(
    labelled: DataFrame, member_col: str, id_col: str, size_col: str
) -> DataFrame:
    """Replace ``label`` with the component's minimum ``member_col`` as ``id_col`` and its row count as ``size_col``."""
    labelled = materialize(labelled)
    stats = labelled.groupBy("label").agg(
        F.min(member_col).alias(id_col), F.count("*").alias(size_col)
    )
    return join_skewed_groups(labelled, stats, ["label"], size_col).drop("label")


def _contract_graph(edges: DataFrame, block_edges: int, seed: int) -> DataFrame:
    """Return each vertex's label in every block containing it, plus a ``chosen`` label from one where it is a source."""
    symmetric_edges = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    sorted_edges = symmetric_edges.repartitionByRange(
        "src", "dst"
    ).sortWithinPartitions("src", "dst")
    # A vertex has one row per block in this window, regardless of its degree.
    vertex_window = Window.partitionBy("vertex").orderBy(desc("is_source"), "label")
    return _label_blocks(sorted_edges, block_edges, seed).withColumns(
        {
            "chosen": first("label").over(vertex_window),
            "is_first": row_number().over(vertex_window) == 1,
        }
    )


def _label_blocks(edges: DataFrame, block_edges: int, seed: int) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_rows(batches, block_edges):
            endpoints = pa.concat_arrays(
                [*block["src"].chunks, *block["dst"].chunks]
            ).dictionary_encode()
            hashes = pd.util.hash_array(
                endpoints.dictionary.to_numpy(zero_copy_only=False)
            )
            permutation = np.argsort(pd.util.hash_array(hashes + np.uint64(seed)))
            vertices = endpoints.dictionary.take(permutation)
            sources, targets = np.split(
                np.argsort(permutation)[endpoints.indices.to_numpy()], 2
            )
            labels = vertices.take(
                _min_component_labels(len(vertices), sources, targets)
            )
            is_source = np.bincount(sources, minlength=len(vertices)) > 0
            yield pa.record_batch(
                {"vertex": vertices, "label": labels, "is_source": is_source}
            )

    vertex_type = dict(edges.dtypes)["src"]
    return edges.mapInArrow(
        label_partition, f"vertex {vertex_type}, label {vertex_type}, is_source boolean"
    )


def _rebatch_by_rows(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.Table]:
    """Regroup the batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while buffer.num_rows >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer:
        yield buffer


def _min_component_labels(
    count: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each vertex from 0 to ``count`` - 1 with the minimum vertex in its component, using union-find."""
    parent = np.arange(count)
    while len(sources):
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[sources] != parent[targets]
        sources = parent[sources[is_unmerged]]
        targets = parent[targets[is_unmerged]]
    return parent
