"""Planar geometry on nested arrays.

A geometry is an array of polygons, a polygon is an array of closed rings with its shell first, and a ring is an array
of ``struct<x, y>``. An edge is ``struct<x1, y1, x2, y2>`` with ``y1 <= y2``. The ``*_sql`` helpers return SQL strings
so that they can be nested in lambdas and in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def planar_area(geometry: str = "geometry") -> Column:
    """Return the area of the shells minus the area of the holes, regardless of winding order."""
    ring_areas = f"transform(part, (ring, place) -> if(place = 0, 1, -1) * abs({_signed_ring_area_sql('ring')}))"
    return expr(_array_sum_sql(f"flatten(transform({geometry}, part -> {ring_areas}))"))


def signed_ring_areas(geometry: str = "geometry") -> Column:
    """Return the signed area of every ring in a geometry, negative for counterclockwise rings."""
    return expr(
        f"transform(flatten({geometry}), ring -> {_signed_ring_area_sql('ring')})"
    )


def ring_edges_sql(ring: str) -> str:
    """Return SQL for the edges of a ring.

    Edges are normalized to ``y1 <= y2`` so that adjacent polygons get identical floating-point results for a shared
    border and no point can fall between them.
    """
    forward_edge = "named_struct('x1', a.x, 'y1', a.y, 'x2', b.x, 'y2', b.y)"
    reversed_edge = "named_struct('x1', b.x, 'y1', b.y, 'x2', a.x, 'y2', a.y)"
    return _map_point_pairs_sql(
        ring, f"if(a.y <= b.y, {forward_edge}, {reversed_edge})"
    )


def edge_orientation_sql(edge: str, x: str, y: str) -> str:
    """Return SQL for the orientation test: positive for a point left of the edge, negative if right, 0 if collinear."""
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def point_in_polygon_sql(edges: str, x: str, y: str) -> str:
    """Return SQL for an even-odd point-in-polygon test using an eastward ray. Boundary points count as inside."""
    # A point on an edge makes the crossing count null, so one pass covers both the boundary and interior checks.
    crossing = f"""
        CASE WHEN {y} < edge.y1 OR {y} > edge.y2 THEN 0
             WHEN {x} > edge.x1 AND {x} > edge.x2 THEN 0
             WHEN {x} < edge.x1 AND {x} < edge.x2 OR {edge_orientation_sql("edge", x, y)} > 0 THEN if({y} < edge.y2, 1, 0)
             WHEN {edge_orientation_sql("edge", x, y)} < 0 THEN 0
        END"""
    return f"coalesce(aggregate({edges}, 0, (crossings, edge) -> crossings + {crossing}) % 2 = 1, true)"


def _signed_ring_area_sql(ring: str) -> str:
    return _array_sum_sql(
        _map_point_pairs_sql(
            ring, f"(b.x - a.x) * ((a.y - {ring}[0].y) + (b.y - {ring}[0].y)) / 2"
        )
    )


def _map_point_pairs_sql(ring: str, body: str) -> str:
    """Return SQL that evaluates ``body`` for each pair of consecutive vertices ``a`` and ``b`` in a ring."""
    return f"zip_with(slice({ring}, 1, size({ring}) - 1), slice({ring}, 2, size({ring}) - 1), (a, b) -> {body})"


def _array_sum_sql(values: str) -> str:
    return f"aggregate({values}, 0D, (total, value) -> total + value)"
