"""Multi-source shortest distances in an undirected graph.

Links are partitioned into blocks of bounded size. Each iteration runs a local search in the active blocks (those with
pending updates), then exchanges distances at the boundary nodes shared between blocks. The number of iterations depends
on how often a shortest path crosses blocks, not on its number of links, and each iteration reads and writes only the
boundary nodes of active blocks.
"""

from __future__ import annotations

import math
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr

from mapgrove.operators.components import label_components
from mapgrove.operators.frames import union_all
from mapgrove.operators.scaling import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from mapgrove.sources.stages import release_stages, stage_scope

LINKS_PER_BLOCK = 250_000


def compute_shortest_distances(
    links: DataFrame, sources: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` in ``links`` with its ``distance`` to the nearest source, or null if none is reachable.

    ``links`` has ``src``, ``dst``, a non-negative ``length``, and a ``locality`` sort key that keeps nearby links
    together. ``sources`` has a ``node`` column.
    """
    with stage_scope() as keep:
        links, link_count = materialize_with_count(
            links.select("src", "dst", "length", "locality")
        )
        block_count = max(
            math.ceil(link_count / links_per_block),
            links.sparkSession.sparkContext.defaultParallelism,
        )
        blocks = _partition_into_blocks(links, block_count)
        terminals = _iterate_until_converged(
            blocks, _find_terminals(blocks, sources), block_count
        )
        distances = _cogroup_by_block(blocks, terminals, block_count).applyInArrow(
            _compute_node_distances, "node bigint, distance double"
        )
        return keep(
            materialize(
                distances.groupBy("node").agg(F.min("distance").alias("distance"))
            )
        )


def _partition_into_blocks(links: DataFrame, block_count: int) -> DataFrame:
    """Range-partition links into even blocks, grouping by connected component and splitting large ones by locality."""
    components = label_components(links).selectExpr("vertex AS src", "label")
    partitioned = links.join(components, "src").repartitionByRange(
        block_count, "label", "locality", "src", "dst"
    )
    return materialize(
        partitioned.selectExpr("spark_partition_id() AS block", "src", "dst", "length")
    )


def _find_terminals(blocks: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each block's terminals (source and boundary nodes), with ``distance`` initialized to null.

    ``sharers`` lists the blocks that contain the node. ``news`` is a distance update not yet propagated to them.
    """
    endpoints = blocks.selectExpr("block", "explode(array(src, dst)) AS node")
    nodes = endpoints.groupBy("node").agg(collect_set("block").alias("sharers"))
    return (
        nodes.join(sources.selectExpr("node", "0D AS news").distinct(), "node", "left")
        .filter("size(sharers) > 1 OR news IS NOT NULL")
        .selectExpr(
            "explode(sharers) AS block",
            "node",
            "sharers",
            "double(NULL) AS distance",
            "news",
        )
    )


def _iterate_until_converged(
    blocks: DataFrame, terminals: DataFrame, block_count: int
) -> DataFrame:
    """Return the terminals with final distances. A block's rows stay in the table from its last active iteration."""
    blocks_by_table: dict[DataFrame, set[int]] = {}
    active_ids = set(range(block_count))
    while active_ids:
        latest = materialize(terminals)
        release_stages(
            *(table for table, ids in blocks_by_table.items() if ids <= active_ids)
        )
        blocks_by_table = {
            table: ids - active_ids
            for table, ids in blocks_by_table.items()
            if ids - active_ids
        } | {latest: active_ids}
        messages = latest.filter("news IS NOT NULL").withColumn(
            "sharer", explode("sharers")
        )
        messages = messages.filter("sharer != block OR distance IS NULL").groupBy(
            col("sharer").alias("block"), "node"
        )
        updates, metrics = materialize_with_metrics(
            messages.agg(F.min("news").alias("distance")), busy=collect_set("block")
        )
        if active_ids := set(metrics["busy"]):
            current = union_all(
                table.filter(_block_in(ids & active_ids))
                for table, ids in blocks_by_table.items()
                if ids & active_ids
            )
            seeds = current.unionByName(updates, allowMissingColumns=True)
            terminals = _cogroup_by_block(
                blocks.filter(_block_in(active_ids)), seeds, len(active_ids)
            ).applyInArrow(_update_terminal_distances, seeds.schema)
            blocks_by_table[updates] = set()
    return union_all(
        table.filter(_block_in(ids)) for table, ids in blocks_by_table.items()
    )


def _block_in(block_ids: Collection[int]) -> Column:
    return expr(f"block IN ({', '.join(map(str, block_ids))})")


def _cogroup_by_block(links: DataFrame, seeds: DataFrame, num_partitions: int):
    grouped_links, grouped_seeds = (
        df.repartitionById(num_partitions, "block").groupBy("block")
        for df in (links, seeds)
    )
    return grouped_links.cogroup(grouped_seeds)


def _update_terminal_distances(links: pa.Table, seeds: pa.Table) -> pa.Table:
    """Recompute a block's terminals from ``seeds``: its current terminals plus incoming updates (null ``sharers``)."""
    nodes, initial, distances = _search_block(links, seeds)
    terminals = seeds.filter(seeds["sharers"].is_valid()).select(
        ["block", "node", "sharers"]
    )
    indices = np.searchsorted(nodes, terminals["node"])
    terminals = terminals.append_column(
        "distance", pa.array(distances[indices], mask=np.isinf(distances[indices]))
    )
    return terminals.append_column(
        "news",
        pa.array(distances[indices], mask=distances[indices] >= initial[indices]),
    )


def _compute_node_distances(links: pa.Table, seeds: pa.Table) -> pa.Table:
    nodes, _, distances = _search_block(links, seeds)
    return pa.table(
        {"node": nodes, "distance": pa.array(distances, mask=np.isinf(distances))}
    )


def _search_block(
    links: pa.Table, seeds: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's nodes, their initial distances from ``seeds``, and their distances after edge relaxation."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([links["src"], links["dst"]]), return_inverse=True
    )
    initial = np.full(len(nodes), math.inf)
    np.minimum.at(
        initial,
        np.searchsorted(nodes, seeds["node"]),
        seeds["distance"].fill_null(math.inf).to_numpy(),
    )
    return (
        nodes,
        initial,
        _relax_edges(
            *np.split(endpoint_indices, 2), links["length"].to_numpy(), initial
        ),
    )


def _relax_edges(
    src: np.ndarray, dst: np.ndarray, lengths: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Repeatedly relax the edges of nodes whose distance just decreased, until convergence."""
    tails = np.concatenate([src, dst])
    order = np.argsort(tails)
    offsets = np.searchsorted(tails[order], np.arange(len(initial) + 1))
    heads = np.concatenate([dst, src])[order]
    weights = np.tile(lengths, 2)[order]
    distances = initial.copy()
    frontier = np.flatnonzero(np.isfinite(initial))
    while len(frontier):
        degrees = offsets[frontier + 1] - offsets[frontier]
        edge_indices = np.arange(degrees.sum()) + (
            offsets[frontier + 1] - degrees.cumsum()
        ).repeat(degrees)
        neighbors = heads[edge_indices]
        tentative = distances[frontier].repeat(degrees) + weights[edge_indices]
        is_shorter = tentative < distances[neighbors]
        np.minimum.at(distances, neighbors[is_shorter], tentative[is_shorter])
        frontier = np.unique(neighbors[is_shorter])
    return distances
