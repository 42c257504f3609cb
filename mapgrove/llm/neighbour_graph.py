"""Approximate nearest neighbours by inner product, using one distributed graph over all vectors.

The graph is built by NN-descent (Dong, Charikar and Li 2011). A node's *candidate group* consists of the node itself,
its top neighbours and its top reverse neighbours. Each iteration joins the groups with their members' vectors and
compares the members, which are neighbours of a neighbour, pairwise.

Queries use greedy beam search: each keeps its best nodes so far and follows the links of the unexpanded ones until
none remain. All queries advance together, with one join on the links and one on the vectors per step.
Recall is then measured against brute force on a bounded sample of the queries. While it is below the target,
NN-descent runs further and all queries resume with twice the beam width.

Identical vectors share one node and group sizes are bounded, so neither duplicates nor hubs cause skew.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    explode,
    expr,
    flatten,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from mapgrove.llm.arrays import changes, from_list_array, segment_ids, to_list_array
from mapgrove.llm.neighbour_lists import (
    NEIGHBOUR_LIST_SCHEMA,
    local_join,
    merge_lists,
    score_all,
    score_probes,
)
from mapgrove.operators.scaling import (
    TASK_BYTES,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from mapgrove.sources.stages import release_stages, stage_scope

BLOCK_ROWS = 6000
AUDITED_QUERIES = 512

_RANDOM_GROUPINGS = 4
_SHORTCUTS = 4
_NUM_ENTRY_POINTS = 64
_SCANNED_QUERIES = 512
_STANDARD_ERRORS = 3

# MINSTD generator constants, used as a hash that both Spark and NumPy can compute without overflow.
_MODULUS, _MULTIPLIER = 2**31 - 1, 48271

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index. ``nodes`` holds each distinct ``vector``, keyed by its smallest id (``node``), and its ``links``.

    ``members`` maps every ``vec_id`` to its ``node``. ``entries`` are the entry points for searches. NN-descent
    stopped at ``tolerance`` and can be resumed from ``lists`` and ``shortcuts``.
    """

    nodes: DataFrame
    members: DataFrame
    entries: list[int]
    size: int
    dimensions: int
    degree: int
    lists: DataFrame
    shortcuts: DataFrame
    tolerance: float
    max_iterations: int


def build_graph(
    vectors: DataFrame,
    degree: int = 24,
    tolerance: float = 0.2,
    max_iterations: int = 12,
    block_rows: int = BLOCK_ROWS,
) -> NeighbourGraph:
    """Index every valid ``embedding`` by its ``vec_id``, with ``degree`` neighbours per node.

    A row is dropped if its id is null, or if its vector is null, all zeros, contains a null or non-finite value, or
    does not have the most common length. Rows are deduplicated by id. Iteration stops once less than ``tolerance`` of
    the neighbours are replaced; a search that misses its recall target resumes it.
    """
    valid_df = _filter_valid_vectors(vectors, "vec_id")
    mode_row = (
        valid_df.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dimensions = mode_row["length"] if mode_row else 0
    valid_df = valid_df.filter(F.size("vector") == dimensions)
    with stage_scope() as keep:
        distinct_df = valid_df.groupBy("vector").agg(F.min("owner").alias("owner"))
        lists, num_nodes = materialize_with_count(_with_empty_neighbours(distinct_df))
        members = valid_df.withColumnRenamed("owner", "vec_id").join(
            lists.withColumnRenamed("owner", "node"), "vector"
        )
        members = keep(materialize(members.select("node", "vec_id")))
        num_blocks = _block_count(lists, num_nodes / block_rows)

        lists, _ = _run_local_join(
            _random_candidate_groups(lists, num_nodes, 2 * degree),
            lists,
            degree,
            num_blocks,
        )
        # Keep the best random neighbours as long-range links so that searches can move between clusters.
        shortcuts = materialize(
            lists.select("owner", F.slice("nodes", 1, _SHORTCUTS).alias("shortcuts"))
        )
        lists = keep(
            _run_nn_descent(
                lists, num_nodes, degree, tolerance, max_iterations, num_blocks
            )
        )
        nodes = keep(_build_adjacency_lists(lists, keep(shortcuts), degree))
    entry_points = [
        row.node
        for row in nodes.select("node")
        .orderBy(xxhash64("node"))
        .take(_NUM_ENTRY_POINTS)
    ]
    return NeighbourGraph(
        nodes,
        members,
        entry_points,
        num_nodes,
        dimensions,
        degree,
        lists,
        shortcuts,
        tolerance,
        max_iterations,
    )


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    beam: int = 320,
    block_rows: int = BLOCK_ROWS,
    min_recall: float = 0.9,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each ``query_id`` and ``embedding``.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact inner product in double precision. Ties are
    broken by the smaller id. The indexed row with the query's own id is used as an entry point but is never returned.
    Queries that would be invalid for indexing produce no rows.

    ``beam`` is the initial number of nodes kept per query. It is doubled, and the graph refined, until the mean recall
    on a sample of ``AUDITED_QUERIES`` queries is at least three standard errors above ``min_recall``. If recall stops
    improving, the missing neighbours are unreachable through the links and all queries fall back to brute force.
    """
    beam = max(beam, 2 * k + 2)
    queries = _filter_valid_vectors(queries, "query_id").filter(
        F.size("vector") == graph.dimensions
    )
    with stage_scope() as keep:
        joined = queries.join(
            graph.members.withColumnRenamed("vec_id", "owner"), "owner", "left"
        )
        seeds = array_compact(array("node", *map(lit, graph.entries)))
        queries, count = materialize_with_count(
            _with_empty_neighbours(joined).withColumn("fresh", seeds).drop("node")
        )
        eval_queries = materialize(
            queries.orderBy(F.hash("owner"), "owner").limit(AUDITED_QUERIES)
        )
        ground_truth = _brute_force_search(
            graph, eval_queries, min(count, AUDITED_QUERIES), k, block_rows
        )
        input_graph, active, previous_recall = graph, queries, None
        while True:
            finished = _beam_search(graph, active, count, beam, block_rows)
            results = materialize(_rerank_exact(graph, finished, k))
            recall, std_error = _estimate_recall(results, ground_truth, count)
            _log.info(
                "Recall %.4f (standard error %.4f) with a beam of %d",
                recall,
                std_error,
                beam,
            )
            if recall - _STANDARD_ERRORS * std_error >= min_recall:
                return keep(results)
            release_stages(results)
            if previous_recall is not None and recall <= previous_recall:
                _log.warning(
                    "Recall stays at %.4f, so all %d queries are answered by brute force",
                    recall,
                    count,
                )
                return keep(_brute_force_search(graph, queries, count, k, block_rows))
            previous_graph, graph = graph, _refine_graph(graph, block_rows)
            if previous_graph is not input_graph:
                release_stages(previous_graph.nodes, previous_graph.lists)
            active, beam, previous_recall = (
                finished.withColumn("fresh", col("nodes")),
                2 * beam,
                recall,
            )


def _run_nn_descent(
    lists: DataFrame,
    num_nodes: int,
    degree: int,
    tolerance: float,
    max_iterations: int,
    num_blocks: int,
) -> DataFrame:
    for _ in range(max_iterations):
        lists, num_updates = _run_local_join(
            _circles(lists, degree), lists, degree, num_blocks
        )
        if num_updates <= tolerance * num_nodes * degree:
            break
    return lists


def _build_adjacency_lists(
    lists: DataFrame, shortcuts: DataFrame, degree: int
) -> DataFrame:
    nodes = (
        _circles(lists, degree)
        .join(lists.select("owner", "vector"), "owner")
        .join(shortcuts, "owner")
    )
    return materialize(
        nodes.selectExpr(
            "owner AS node", "vector", "array_union(members, shortcuts) AS links"
        )
    )


def _refine_graph(graph: NeighbourGraph, block_rows: int) -> NeighbourGraph:
    """Return a new graph by resuming NN-descent with half the tolerance."""
    tolerance = graph.tolerance / 2
    num_blocks = _block_count(graph.lists, graph.size / block_rows)
    # NN-descent releases its input table, so pass a view to keep the original graph usable.
    lists = _run_nn_descent(
        graph.lists.select("*"),
        graph.size,
        graph.degree,
        tolerance,
        graph.max_iterations,
        num_blocks,
    )
    return replace(
        graph,
        nodes=_build_adjacency_lists(lists, graph.shortcuts, graph.degree),
        lists=lists,
        tolerance=tolerance,
    )


def _beam_search(
    graph: NeighbourGraph, active: DataFrame, count: int, beam: int, block_rows: int
) -> DataFrame:
    """Expand the ``count`` queries until none has an unexpanded (``fresh``) node, and return their neighbour lists."""
    finished = active.limit(0)
    num_blocks = _block_count(active, count * beam / graph.degree / block_rows)
    with stage_scope() as keep:
        while count:
            candidates = _score_links(graph, active, count, beam, block_rows)
            merged, metrics = _merge(
                active,
                candidates,
                beam,
                num_blocks,
                walking=count_if(F.size("fresh") > 0),
            )
            finished = finished.unionByName(merged.filter("size(fresh) = 0"))
            active, count = merged.filter("size(fresh) > 0"), metrics["walking"]
        return keep(materialize(finished))


def _brute_force_search(
    graph: NeighbourGraph, queries: DataFrame, count: int, k: int, block_rows: int
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours by scoring each salted group of queries against every node block."""
    num_blocks = _block_count(queries, graph.size / block_rows / graph.degree)
    num_salts = max(1, math.ceil(count / _SCANNED_QUERIES))
    width = 2 * k + 2
    block_ids = sequence(
        _block_id("owner", num_salts), lit(num_blocks * num_salts - 1), lit(num_salts)
    )
    probes = queries.select("owner", "vector", explode(block_ids).alias("block"))
    candidates = _cogroup_by_block(
        _replicate_nodes(graph, num_blocks, num_salts),
        probes,
        partial(score_all, width=width),
        NEIGHBOUR_LIST_SCHEMA,
    )
    num_merge_blocks = _block_count(
        queries, count * num_blocks * width / graph.degree / block_rows
    )
    with stage_scope() as keep:
        merged, _ = _merge(
            queries, candidates, width, num_merge_blocks, rows=F.count("*")
        )
        return keep(materialize(_rerank_exact(graph, merged, k)))


def _estimate_recall(
    results: DataFrame, ground_truth: DataFrame, count: int
) -> tuple[float, float]:
    """Return the mean recall on ``ground_truth`` and its standard error as an estimate for all ``count`` queries."""
    hits = ground_truth.join(
        results.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    recalls = np.array(
        [
            row[1]
            for row in hits.groupBy("query_id")
            .agg(F.count("hit") / F.count("*"))
            .collect()
        ]
    )
    if not len(recalls):
        return 1.0, 0.0
    return recalls.mean(), math.sqrt(
        recalls.var() / max(1, len(recalls) - 1) * (1 - len(recalls) / count)
    )


def _filter_valid_vectors(vectors: DataFrame, id_column: str) -> DataFrame:
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    df = vectors.select(
        col(id_column).cast("bigint").alias("owner"), col("embedding").alias("vector")
    )
    is_valid = (
        col("owner").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    return df.filter(is_valid).dropDuplicates(["owner"])


def _with_empty_neighbours(df: DataFrame) -> DataFrame:
    empty_ids = array().cast("array<bigint>")
    return df.withColumns(
        {
            "nodes": empty_ids,
            "scores": array().cast("array<double>"),
            "fresh": empty_ids,
        }
    )


def _score_threshold(width: int) -> Column:
    return coalesce(get("scores", width - 1), lit(-math.inf)).alias("bar")


def _block_count(df: DataFrame, min_blocks: float) -> int:
    return max(
        2 * df.sparkSession.sparkContext.defaultParallelism, math.ceil(min_blocks)
    )


def _block_id(id_column: str, num_blocks: int) -> Column:
    return pmod(id_column, _MODULUS) * _MULTIPLIER % _MODULUS % num_blocks


def _cogroup_by_block(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``block`` and apply ``func`` to each pair of groups."""
    # Re-alias the columns, which are ambiguous to Spark when both sides derive from the same DataFrame.
    right = right.select(*(col(name).alias(name) for name in right.columns))
    cogrouped = left.groupBy("block").cogroup(right.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )


def _random_candidate_groups(
    lists: DataFrame, num_nodes: int, group_size: int
) -> DataFrame:
    grouping_index = explode(sequence(lit(0), lit(_RANDOM_GROUPINGS - 1))).alias("draw")
    group_id = pmod(
        xxhash64("node", "draw"), num_nodes // group_size + 1
    ) * _RANDOM_GROUPINGS + col("draw")
    exploded = lists.select(col("owner").alias("node"), grouping_index)
    return exploded.groupBy(group_id.alias("owner")).agg(
        collect_list("node").alias("members")
    )


def _circles(lists: DataFrame, degree: int) -> DataFrame:
    edges = lists.selectExpr(
        "owner AS admirer", "inline(arrays_zip(nodes, scores)) AS (owner, score)"
    )
    rank = row_number().over(
        Window.partitionBy("owner").orderBy(desc("score"), "admirer")
    )
    top_edges = edges.withColumn("place", rank).filter(col("place") <= degree)
    reverse_neighbours = top_edges.groupBy("owner").agg(
        collect_list("admirer").alias("admirers")
    )
    members = expr(
        "array_union(array_append(nodes, owner), coalesce(admirers, array()))"
    )
    return lists.join(reverse_neighbours, "owner", "left").select(
        "owner", members.alias("members")
    )


def _run_local_join(
    groups: DataFrame, lists: DataFrame, degree: int, num_blocks: int
) -> tuple[DataFrame, int]:
    """Compare each group's members pairwise, and return the updated ``lists`` and the number of new neighbours."""
    groups = materialize(
        groups.select(_block_id("owner", num_blocks).alias("block"), "members")
    )
    member_ids = groups.select("block", explode("members").alias("node")).distinct()
    member_vectors = member_ids.join(
        lists.select(col("owner").alias("node"), "vector", _score_threshold(degree)),
        "node",
    )
    candidates = _cogroup_by_block(
        groups, member_vectors, partial(local_join, width=degree), NEIGHBOUR_LIST_SCHEMA
    )
    merged, metrics = _merge(
        lists, candidates, degree, num_blocks, entered=F.sum(F.size("fresh"))
    )
    release_stages(groups, lists)
    return merged, metrics["entered"] or 0


def _merge(
    lists: DataFrame,
    candidates: DataFrame,
    width: int,
    num_blocks: int,
    **metrics: Column,
) -> tuple[DataFrame, dict]:
    lists, candidates = (
        df.withColumn("block", _block_id("owner", num_blocks))
        for df in (lists, candidates)
    )
    merged = _cogroup_by_block(
        lists, candidates, partial(merge_lists, width=width), lists.schema.toDDL()
    )
    return materialize_with_metrics(merged.drop("block"), **metrics)


def _score_links(
    graph: NeighbourGraph, active: DataFrame, count: int, beam: int, block_rows: int
) -> DataFrame:
    """Score the nodes linked from each query's ``fresh`` nodes by routing the query to the blocks that hold them.

    Queries are salted and the blocks replicated per salt, so that a block requested by every query fits in a task.
    """
    num_blocks = _block_count(active, graph.size / block_rows / graph.degree)
    probe_bytes = 8 * (graph.dimensions + 2 * graph.degree * beam / num_blocks)
    num_salts = math.ceil(count * probe_bytes / TASK_BYTES)

    def route_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[start : start + 64]
            for batch in batches
            for start in range(0, len(batch), 64)
        ):
            nodes, offsets = from_list_array(chunk["nodes"])
            probe_keys = (
                segment_ids(offsets) * num_blocks
                + nodes % _MODULUS * _MULTIPLIER % _MODULUS % num_blocks
            )
            order = np.argsort(probe_keys)
            group_starts = np.flatnonzero(changes(probe_keys[order]))
            query_idx, block_ids = np.divmod(
                probe_keys[order[group_starts]], num_blocks
            )
            routed = (
                chunk.drop_columns("nodes")
                .take(query_idx)
                .append_column("block", pa.array(block_ids))
            )
            yield routed.append_column(
                "nodes",
                to_list_array(nodes[order], np.append(group_starts, len(nodes))),
            )

    frontier = active.select("owner", explode("fresh").alias("node")).join(
        graph.nodes, "node"
    )
    reached = frontier.groupBy("owner").agg(
        flatten(collect_list("links")).alias("reached")
    )
    new_nodes = array_except("reached", "nodes").alias("nodes")
    requests = active.join(reached, "owner").select(
        "owner", "vector", _score_threshold(beam), new_nodes
    )
    probes = requests.mapInArrow(
        route_to_blocks,
        f"{requests.drop('nodes').schema.toDDL()}, block bigint, nodes array<bigint>",
    )
    probes = probes.withColumn(
        "block", col("block") * num_salts + _block_id("owner", num_salts)
    )
    return _cogroup_by_block(
        _replicate_nodes(graph, num_blocks, num_salts),
        probes,
        partial(score_probes, width=beam),
        NEIGHBOUR_LIST_SCHEMA,
    )


def _replicate_nodes(
    graph: NeighbourGraph, num_blocks: int, num_salts: int
) -> DataFrame:
    base_id = _block_id("node", num_blocks) * num_salts
    return graph.nodes.drop("links").withColumn(
        "block", explode(sequence(base_id, base_id + num_salts - 1))
    )


def _rerank_exact(graph: NeighbourGraph, lists: DataFrame, k: int) -> DataFrame:
    """Rescore each query's top nodes, summing in component order, and expand them to the top ``k`` ``vec_id`` rows."""
    top_node = explode(F.slice("nodes", 1, 2 * k + 2)).alias("node")
    candidates = lists.select(
        col("owner").alias("query_id"), col("vector").alias("query"), top_node
    )
    score = expr(
        "aggregate(zip_with(query, vector, (a, b) -> double(a) * double(b)), 0D, (sum, term) -> sum + term)"
    )
    duplicate_rank = row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    # Among identical vectors, only those with the smallest ids can be in the top k.
    top_members = graph.members.withColumn("copy", duplicate_rank).filter(
        col("copy") <= k + 1
    )
    ids_by_node = top_members.groupBy("node").agg(collect_list("vec_id").alias("ids"))
    nodes = materialize(graph.nodes.drop("links").join(ids_by_node, "node"))
    scored = candidates.join(nodes, "node").select(
        "query_id", "ids", score.alias("score")
    )
    results = scored.select("query_id", explode("ids").alias("vec_id"), "score").filter(
        "vec_id != query_id"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
