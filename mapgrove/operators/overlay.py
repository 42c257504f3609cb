"""Spatial overlay of line segments on a boundary layer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mapgrove.functions.polygons import point_in_polygon_sql, edge_orientation_sql
from mapgrove.operators.region_grid import (
    RegionGrid,
    first_region_sql,
    explode_to_grid_rows,
)

# The cells that a line crosses in a grid row are distributed across tasks in spans of at most this size.
_CELLS_PER_SPAN = 32

# Orientation of an edge's start and end points relative to the segment's line; 0 if collinear.
_EDGE_START_SIDE_SQL = "((x2 - x1) * (edge.y1 - y1) - (y2 - y1) * (edge.x1 - x1))"
_EDGE_END_SIDE_SQL = "((x2 - x1) * (edge.y2 - y1) - (y2 - y1) * (edge.x2 - x1))"


def split_segments(segments: DataFrame, grid: RegionGrid) -> DataFrame:
    """Split each segment, from (``lon1``, ``lat1``) to (``lon2``, ``lat2``), into pieces that each lie in one region.

    A piece has the segment's other columns, its region's attributes and its ``share`` of the segment. Pieces outside
    all regions have null attributes or are omitted. Segments are clipped to grid cells and then split at the few edges
    in each cell, so this takes a single equi-join and segments never need to be reassembled.
    """
    passthrough_cols = segments.drop("lon1", "lat1", "lon2", "lat2").columns
    oriented = segments.selectExpr(
        *passthrough_cols,
        "if(lat1 <= lat2, lon1, lon2) AS x1",
        "least(lat1, lat2) AS y1",
        "if(lat1 <= lat2, lon2, lon1) AS x2",
        "greatest(lat1, lat2) AS y2",
    )
    pieces = _split_at_edges(
        grid.join(_clip_to_cells(oriented, grid), "inner")
    ).selectExpr(
        "*",
        "x1 + (x2 - x1) * (piece_start + share / 2) AS mid_x",
        "y1 + (y2 - y1) * (piece_start + share / 2) AS mid_y",
    )
    # Rounding can move a midpoint off a diagonal border that its piece follows, so test the segment's endpoints instead.
    on_border_sql = f"""
        is_aligned AND exists(rival.edges, edge -> {_EDGE_START_SIDE_SQL} = 0 AND {_EDGE_END_SIDE_SQL} = 0
            AND mid_y BETWEEN edge.y1 AND edge.y2
            AND mid_x BETWEEN least(edge.x1, edge.x2) AND greatest(edge.x1, edge.x2))"""
    region_sql = first_region_sql(
        "owner",
        "rivals",
        f"{point_in_polygon_sql('rival.edges', 'mid_x', 'mid_y')} OR {on_border_sql}",
    )
    with_region = pieces.selectExpr("*", f"{region_sql} AS _region")
    return with_region.select(
        *passthrough_cols, *(f"_region.{name}" for name in grid.attributes), "share"
    )


def _clip_to_cells(lines: DataFrame, grid: RegionGrid) -> DataFrame:
    """Return one row per line and cell it crosses, with ``enters`` and ``leaves`` as fractions along the line.

    Lines are clipped to the layer's extent and their spans repartitioned, which balances long lines across tasks.
    """

    def cell_crossings_sql(axis: str, cell: str) -> str:
        fractions = (
            f"try_divide(({cell} + {side}) * {grid.cell_size}D - {axis}1, {axis}2 - {axis}1)"
            for side in (0, 1)
        )
        return ", ".join(fractions)

    x_crossings = cell_crossings_sql("x", "cell_col")
    y_crossings = cell_crossings_sql("y", "cell_row")
    # Set the partition count explicitly: Spark would size partitions by bytes, a poor estimate of the work per span.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        explode_to_grid_rows(lines, grid.cell_size, grid.box)
        .selectExpr(
            "*", f"explode(sequence(first_col, last_col, {_CELLS_PER_SPAN})) AS span"
        )
        .repartition(num_partitions)
        .selectExpr(
            "*",
            f"explode(sequence(span, least(span + {_CELLS_PER_SPAN - 1}, last_col))) AS cell_col",
        )
        .selectExpr(
            "*",
            f"greatest(0D, least({x_crossings}), least({y_crossings})) AS enters",
            f"least(1D, greatest({x_crossings}), greatest({y_crossings})) AS leaves",
        )
        .filter(f"enters < leaves AND (x1 != x2 OR cell_col = {grid.cell_sql('x1')})")
    )


def _split_at_edges(clipped: DataFrame) -> DataFrame:
    """Return one row per piece between consecutive split points, with its ``piece_start`` and ``share``.

    A clipped line is split wherever it crosses or touches an edge. ``is_aligned`` is true if an edge is collinear.
    """
    start_side = edge_orientation_sql("edge", "x1", "y1")
    end_side = edge_orientation_sql("edge", "x2", "y2")
    crossing_edges = f"filter(flatten(rivals.edges), edge -> {_EDGE_START_SIDE_SQL} * {_EDGE_END_SIDE_SQL} <= 0)"
    intersections = f"transform({crossing_edges}, edge -> try_divide({start_side}, {start_side} - {end_side}))"
    interior_splits = "sort_array(array_distinct(filter(meetings, cut -> cut > enters AND cut < leaves)))"
    return (
        clipped.selectExpr(
            "*",
            f"if(size(rivals) > 0 AND (x1 != x2 OR y1 != y2), {intersections}, NULL) AS meetings",
        )
        .selectExpr(
            "*",
            f"if(size(meetings) > 0, concat(array(enters), {interior_splits}, array(leaves)), array(enters, leaves)) AS cuts",
            "meetings IS NOT NULL AND exists(meetings, cut -> cut IS NULL) AS is_aligned",
        )
        .selectExpr(
            "*", "posexplode(slice(cuts, 1, size(cuts) - 1)) AS (piece_no, piece_start)"
        )
        .selectExpr("*", "cuts[piece_no + 1] - piece_start AS share")
    )
