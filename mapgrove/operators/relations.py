"""Relation operators: recursive member expansion and multipolygon assembly from member ways."""

from __future__ import annotations

import itertools
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, expr

from mapgrove.functions.sphere import swept_area_m2
from mapgrove.operators.entities import (
    explode_relation_members,
    get_relations,
    select_with_nodes,
    ways,
)
from mapgrove.operators.frames import union_all
from mapgrove.operators.scaling import materialize, materialize_with_metrics
from mapgrove.operators.way_shapes import SEGMENT_ENDS, traced_vertices
from mapgrove.sources.stages import stage_scope


def expand_members(roots: DataFrame, planet: DataFrame) -> DataFrame:
    """Return ``root_id``, ``member_type``, ``member_id`` and minimum ``depth`` for all transitive members of ``roots``.

    Only relation-to-relation edges are traversed. A single join then adds the members of all reachable relations.
    """
    members = explode_relation_members(get_relations(planet))
    return (
        _find_nested_relations(
            roots,
            members.filter("member_type = 'relation'").select(
                "relation_id", "member_id"
            ),
        )
        .join(members, "relation_id")
        .groupBy("root_id", "member_type", "member_id")
        .agg((F.min("depth") + 1).alias("depth"))
    )


def assemble_multipolygons(areas: DataFrame, planet: DataFrame) -> DataFrame:
    """Return ``relation_id``, ``status``, ``outer_rings``, ``inner_rings`` and ``area_m2`` per relation in ``areas``.

    The status is ``incomplete`` if there is no outer way or a way's geometry cannot be resolved, ``open`` if the
    endpoints of a role's ways do not pair up, and otherwise ``ok``. Each way is first reduced to its endpoints and
    signed swept area, so a relation's vertices never have to be collected in one task.
    """
    members = explode_relation_members(areas).filter(
        "member_type = 'way' AND role IN ('outer', 'inner')"
    )
    members = members.selectExpr("relation_id", "role", "member_id AS way_id")
    member_way_ids = members.selectExpr("way_id AS id").distinct()
    member_ways = (
        ways(planet).select("type", "id", "nds").join(member_way_ids, "id", "left_semi")
    )
    member_ways, located_nodes = select_with_nodes(member_ways, planet)
    with_endpoints = member_ways.selectExpr(
        "*",
        "size(nds) AS listed",
        "get(nds, 0).ref AS first",
        "try_element_at(nds, -1).ref AS last",
    )
    arcs = (
        traced_vertices(with_endpoints, located_nodes, ["listed", "first", "last"])
        .groupBy("way_id", "listed", "first", "last")
        .agg(
            count("*").alias("located"),
            F.sum(swept_area_m2(*SEGMENT_ENDS)).alias("swept"),
        )
        .filter("located = listed AND listed >= 2")
    )
    arcs_by_relation = (
        members.join(materialize(arcs), "way_id", "left")
        .groupBy("relation_id")
        .agg(
            expr("every(swept IS NOT NULL) AND any(role = 'outer') AS is_complete"),
            expr(
                "sort_array(collect_set(struct(role, way_id, first, last, swept))) AS arcs"
            ),
        )
    )
    close_rings_udf = arrow_udf(
        _close_rings, "status string, outer_rings int, inner_rings int, area_m2 double"
    )
    assembled = arcs_by_relation.filter("is_complete").select(
        "relation_id", close_rings_udf("arcs").alias("shape")
    )
    return (
        areas.selectExpr("id AS relation_id")
        .join(assembled, "relation_id", "left")
        .select("relation_id", "shape.*")
        .fillna({"status": "incomplete"})
    )


def _find_nested_relations(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``root_id``, ``relation_id`` and minimum ``depth`` using a breadth-first search from all roots at once.

    Each level is expanded with one join. Roots with an empty frontier are excluded from later iterations.
    """
    with stage_scope() as keep:
        edges = materialize(edges.distinct())
        visited = materialize(
            roots.selectExpr("id AS root_id", "id AS relation_id", "0 AS depth")
        )
        finished = []
        for depth in itertools.count():
            frontier = visited.filter(col("depth") == depth)
            active_roots = frontier.select("root_id").distinct()
            finished.append(visited.join(active_roots, "root_id", "left_anti"))
            children = frontier.join(edges, "relation_id").select(
                "root_id", "member_id", col("depth") + 1
            )
            reachable = visited.join(active_roots, "root_id", "left_semi").union(
                children
            )
            reachable = reachable.groupBy("root_id", "relation_id").agg(
                F.min("depth").alias("depth")
            )
            visited, metrics = materialize_with_metrics(
                reachable, found=count_if(col("depth") > depth)
            )
            if not metrics["found"]:
                return keep(materialize(union_all([*finished, visited])))


def _close_rings(relation_arcs: pa.Array) -> pa.Array:
    shapes = []
    for arcs in relation_arcs.to_pylist():
        outer, inner = (
            _compute_ring_areas([arc for arc in arcs if arc["role"] == role])
            for role in ("outer", "inner")
        )
        if outer is None or inner is None:
            shapes.append(("open", None, None, None))
        else:
            shapes.append(("ok", len(outer), len(inner), sum(outer) - sum(inner)))
    fields = {
        "status": pa.string(),
        "outer_rings": pa.int32(),
        "inner_rings": pa.int32(),
        "area_m2": pa.float64(),
    }
    return pa.array(shapes, pa.struct(fields))


def _compute_ring_areas(arcs: list[dict]) -> list[float] | None:
    """Return the area of each ring formed by the arcs, or None unless every endpoint has degree two."""
    arcs_by_endpoint = defaultdict(list)
    for index, arc in enumerate(arcs):
        arcs_by_endpoint[arc["first"]].append(index)
        arcs_by_endpoint[arc["last"]].append(index)
    if any(len(indices) != 2 for indices in arcs_by_endpoint.values()):
        return None
    areas, unvisited = [], set(range(len(arcs)))
    for index in range(len(arcs)):
        if index not in unvisited:
            continue
        signed_area, node = 0.0, arcs[index]["first"]
        while index in unvisited:
            unvisited.remove(index)
            arc = arcs[index]
            is_forward = arc["first"] == node
            signed_area += arc["swept"] if is_forward else -arc["swept"]
            node = arc["last"] if is_forward else arc["first"]
            index = sum(arcs_by_endpoint[node]) - index
        areas.append(abs(signed_area))
    return areas
