"""Persisted way geometries, updated incrementally from edits to ways and their nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mapgrove.operators.entities import (
    get_nodes_with_coordinates,
    nodes,
    explode_way_vertices,
    ways,
)
from mapgrove.operators.scaling import left_join_large_table, materialize

LINE_TYPE = "array<struct<lon:decimal(10,7),lat:decimal(9,7)>>"


def way_lines(ways_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return ``way_id`` and ``line`` (ordered node coordinates) for each way with at least one resolved node."""
    coordinates = get_nodes_with_coordinates(nodes_df).selectExpr(
        "id AS node_id", "struct(lon, lat) AS point"
    )
    vertices = left_join_large_table(
        explode_way_vertices(ways_df), coordinates, ["node_id"]
    ).filter("point IS NOT NULL")
    return vertices.groupBy("way_id").agg(
        expr("sort_array(collect_list(struct(position, point))).point AS line")
    )


def rebuild_edited_way_lines(snapshot: DataFrame, edits: DataFrame) -> DataFrame:
    """Return ``way_id``, the new ``line`` and ``cause`` for each way affected by ``edits``, directly or via a node.

    ``edits`` must hold only the latest version of each edited entity, including deletions. Deleted ways and ways with
    no remaining node coordinates get an empty line. Unaffected ways are not recomputed.
    """
    edits = materialize(edits.select("type", "id", "lat", "lon", "nds", "visible"))
    edited_nodes = nodes(edits).selectExpr("id AS node_id")
    parent_way_ids = (
        explode_way_vertices(ways(snapshot))
        .join(edited_nodes, "node_id", "left_semi")
        .selectExpr("way_id AS id")
    )
    affected_way_ids = parent_way_ids.union(ways(edits).select("id")).distinct()
    cause_expr = """
        CASE WHEN old IS NULL THEN 'created' WHEN NOT new.visible THEN 'deleted'
             WHEN new.visible AND NOT new.nds <=> old.nds THEN 'relinked' ELSE 'nodes_changed' END AS cause"""
    current_ways = materialize(
        left_join_large_table(
            affected_way_ids,
            ways(snapshot).selectExpr("id", "struct(nds) AS old"),
            ["id"],
        )
        .join(ways(edits).selectExpr("id", "struct(nds, visible) AS new"), "id", "left")
        .selectExpr(
            "id",
            "CASE WHEN new IS NULL THEN old.nds WHEN new.visible THEN new.nds END AS nds",
            cause_expr,
        )
    )
    unedited_nodes = (
        nodes(snapshot)
        .join(nodes(edits), "id", "left_anti")
        .select(nodes(edits).columns)
    )
    lines = way_lines(
        current_ways, unedited_nodes.union(nodes(edits).filter("visible"))
    )
    return (
        current_ways.selectExpr("id AS way_id", "cause")
        .join(lines, "way_id", "left")
        .selectExpr("way_id", "coalesce(line, array()) AS line", "cause")
    )
