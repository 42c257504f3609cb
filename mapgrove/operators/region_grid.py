"""A square-grid spatial index over a boundary layer, which turns point-in-polygon into an equi-join.

Each cell stores an ``owner``, the first region that fully covers it, and ``rivals``, the candidate polygons whose
boundary crosses it, each with only the edges relevant to that cell. Most points are resolved by the join alone and
the rest by ray casting against a few edges, however detailed the region is elsewhere.

An eastward ray also crosses edges outside the cell. For any point in the cell, those crossings have the same parity
as crossings of a few synthetic vertical edges just east of it: a full-height edge if the outside edges enclose the
cell's south-east corner, and an edge running north from each local edge endpoint that lies east of the cell.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lead, struct

from mapgrove.functions.boxes import BoundingBox
from mapgrove.functions.polygons import point_in_polygon_sql, ring_edges_sql
from mapgrove.operators.scaling import (
    broadcast_if_small,
    materialize,
    estimate_partition_count,
)

CELL_KEY = ["cell_row", "cell_col"]

_BYTES_PER_CELL = 120
_BYTES_PER_EDGE = 150
# Fraction of a cell, well above the rounding error in the point where a line exits a grid row.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class RegionGrid:
    """A grid index whose ``cells`` table has columns ``cell_row``, ``cell_col``, ``owner`` and ``rivals``.

    ``size_bytes`` is an approximate upper bound on the table's size. ``box`` contains all regions.
    """

    cells: DataFrame
    cell_size: float
    attributes: tuple[str, ...]
    size_bytes: float
    box: BoundingBox

    def stored(self) -> RegionGrid:
        """Return a materialized copy of the grid for reuse across jobs or streaming micro-batches."""
        return replace(self, cells=materialize(self.cells))

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join rows to their grid cells. A large grid uses a shuffle join, where AQE splits skewed cells."""
        return df.join(broadcast_if_small(self.cells, self.size_bytes), CELL_KEY, how)

    def cell_sql(self, coordinate: str) -> str:
        return cell_sql(coordinate, self.cell_size)

    def locate(
        self, points: DataFrame, lon: str = "lon", lat: str = "lat"
    ) -> DataFrame:
        """Add the attributes of the first region that contains each point, or nulls. Supports streaming input.

        Each input row produces exactly one output row, without needing a row id or a shuffle after the join.
        """
        x, y = f"double({lon})", f"double({lat})"
        keyed_points = points.selectExpr(
            "*",
            f"{x} AS _x",
            f"{y} AS _y",
            f"{self.cell_sql(y)} AS cell_row",
            f"{self.cell_sql(x)} AS cell_col",
        )
        region_expr = first_region_sql(
            "owner", "rivals", point_in_polygon_sql("rival.edges", "_x", "_y")
        )
        joined = self.join(keyed_points, "left").selectExpr(
            "*", f"{region_expr} AS _region"
        )
        return joined.select(
            *points.columns, *(f"_region.{name}" for name in self.attributes)
        )


def build_region_grid(
    regions: DataFrame,
    attributes: Sequence[str] = ("geoid",),
    order_by: Sequence[str] = ("ordinal",),
    cell_size: float | None = None,
) -> RegionGrid:
    """Index the ``geometry`` of ``regions``. Where regions touch or overlap, the first by ``order_by`` takes priority.

    ``cell_size`` only affects performance. It is rounded to a power of two so that cell boundaries are exact in
    floating point. The default gives about as many cells as the layer has edges.
    """
    layer = split_regions_into_cells(regions, [*order_by, *attributes], cell_size)
    return RegionGrid(
        _cells(layer.polygons),
        layer.cell_size,
        tuple(attributes),
        layer.size_bytes,
        layer.box,
    )


class GriddedLayer(NamedTuple):
    """The ``edges`` and ``polygons`` of each ``region``, with one row for every cell that each intersects."""

    edges: DataFrame
    polygons: DataFrame
    cell_size: float
    size_bytes: float
    box: BoundingBox


def split_regions_into_cells(
    regions: DataFrame, columns: Sequence[str], cell_size: float | None = None
) -> GriddedLayer:
    """Split regions into cells. Unlike the final grid, this keeps every region in a cell as a struct of ``columns``."""
    polygons = regions.select(
        struct(*dict.fromkeys(columns)).alias("region"),
        explode("geometry").alias("rings"),
    )
    stats = _compute_polygon_stats(polygons)
    box = BoundingBox(stats.west, stats.south, stats.east, stats.north)
    target_size = cell_size or max(
        math.sqrt(stats.area / stats.edges), stats.girth / stats.edges / 4
    )
    size = 2.0 ** round(
        math.log2(max(target_size, max(map(abs, box)) / 2**29, 2.0**-30))
    )
    cell_count = stats.area / size**2 + 2 * stats.girth / size + 4 * stats.polygons
    edge_count = stats.edges + 2 * stats.girth / size
    size_bytes = cell_count * _BYTES_PER_CELL + edge_count * _BYTES_PER_EDGE
    edges = _assign_edges_to_cells(
        polygons, size, estimate_partition_count(regions.sparkSession, size_bytes)
    )
    return GriddedLayer(
        edges, _assign_polygons_to_cells(edges, size), size, size_bytes, box
    )


def first_region_sql(owner: str, candidates: str, predicate: str) -> str:
    """Return SQL for the first region among ``owner`` and the ``candidates`` matching ``predicate`` (as ``rival``)."""
    return f"if(size({candidates}) > 0, least({owner}, array_min(filter({candidates}, rival -> {predicate}).region)), {owner})"


def explode_to_grid_rows(
    lines: DataFrame, size: float, box: BoundingBox | None = None
) -> DataFrame:
    """Explode each line, from (``x1``, ``y1``) up to (``x2``, ``y2``), into one row per ``cell_row`` it intersects.

    ``first_col`` and ``last_col`` bound the cells it intersects in that row. The result is clipped to ``box``.
    """
    south = f"cell_row * {size}D"
    north = f"(cell_row + 1) * {size}D"
    entry_x = f"if(y1 >= {south}, x1, x1 + (x2 - x1) * ({south} - y1) / (y2 - y1))"
    exit_x = f"if(y2 <= {north}, x2, x1 + (x2 - x1) * ({north} - y1) / (y2 - y1))"
    min_y, max_y = "y1", "y2"
    min_x = f"least({entry_x}, {exit_x}) - {size * _TOLERANCE}D"
    max_x = f"greatest({entry_x}, {exit_x}) + {size * _TOLERANCE}D"
    if box:
        min_y = f"greatest({min_y}, {box.south}D)"
        max_y = f"least({max_y}, {box.north}D)"
        min_x = f"greatest({min_x}, {box.west}D)"
        max_x = f"least({max_x}, {box.east}D)"
    cell_row_expr = f"explode(sequence({cell_sql(min_y, size)}, {cell_sql(max_y, size)})) AS cell_row"
    return (
        lines.filter(f"{min_y} <= {max_y}")
        .selectExpr("*", cell_row_expr)
        .selectExpr(
            "*",
            f"{cell_sql(min_x, size)} AS first_col",
            f"{cell_sql(max_x, size)} AS last_col",
        )
        .filter("first_col <= last_col")
    )


def cell_sql(coordinate: str, size: float) -> str:
    return f"try_cast(floor(({coordinate}) / {size}D) AS int)"


def _compute_polygon_stats(polygons: DataFrame) -> Row:
    """Aggregate statistics on the polygons and their bounding boxes, used to bound the size of the grid."""
    boxes = polygons.selectExpr(
        "size(flatten(rings)) AS edges",
        "array_min(rings[0].x) AS west",
        "array_max(rings[0].x) AS east",
        "array_min(rings[0].y) AS south",
        "array_max(rings[0].y) AS north",
    )
    return boxes.selectExpr(
        "count(*) AS polygons",
        "coalesce(sum(edges), 1) AS edges",
        "coalesce(sum((east - west) * (north - south)), 0D) AS area",
        "coalesce(sum(2 * (east - west + north - south)), 0D) AS girth",
        *(f"coalesce(min({side}), 0D) AS {side}" for side in ("west", "south")),
        *(f"coalesce(max({side}), 1D) AS {side}" for side in ("east", "north")),
    ).first()


def _assign_edges_to_cells(
    polygons: DataFrame, size: float, num_partitions: int
) -> DataFrame:
    """Return one row per edge and intersected cell, partitioned by ``cell_row`` to avoid downstream shuffles."""
    edges = (
        polygons.selectExpr(
            "region", "monotonically_increasing_id() AS polygon", "rings"
        )
        .selectExpr("region", "polygon", "explode(rings) AS ring")
        .selectExpr("region", "polygon", f"inline({ring_edges_sql('ring')})")
    )
    edges_by_row = explode_to_grid_rows(edges, size).repartition(
        num_partitions, "cell_row"
    )
    return edges_by_row.selectExpr(
        "*", "explode(sequence(first_col, last_col)) AS cell_col"
    )


def _assign_polygons_to_cells(edge_cells: DataFrame, size: float) -> DataFrame:
    """Return one row per polygon and intersected cell, with local and synthetic ``edges`` (null in interior cells)."""
    south = f"cell_row * {size}D"
    east = f"(cell_col + 1) * {size}D"

    def vertical_edge_sql(start_y: str) -> str:
        return f"struct({east} + {size}D AS x1, {start_y} AS y1, {east} + {size}D AS x2, {south} + {2 * size}D AS y2)"

    start_vertical = (
        f"if(x1 >= {east} AND y1 >= {south}, array({vertical_edge_sql('y1')}), array())"
    )
    end_vertical = f"if(x2 >= {east} AND y2 < {south} + {size}D, array({vertical_edge_sql('y2')}), array())"
    with_verticals = edge_cells.selectExpr(
        "*",
        f"concat(array(struct(x1, y1, x2, y2)), {start_vertical}, {end_vertical}) AS edges",
    )
    boundary_cells = with_verticals.groupBy(
        "cell_row", "polygon", "cell_col", "region"
    ).agg(
        expr("flatten(collect_list(edges))").alias("edges"),
        expr(f"count_if(y1 < {south} AND cell_col = first_col)").alias("from_south"),
    )
    # A ring crosses a row's south side an even number of times, so the running count has the same parity as the
    # remaining crossings.
    row_window = Window.partitionBy("cell_row", "polygon").orderBy("cell_col")
    with_parity = boundary_cells.withColumns(
        {
            "enclosed": F.sum("from_south").over(row_window) % 2 == 1,
            "next_col": lead("cell_col").over(row_window),
        }
    )
    return with_parity.selectExpr(
        "cell_row",
        "region",
        f"concat(edges, if(enclosed, array({vertical_edge_sql(f'{south} - {size}D')}), array())) AS edges",
        "posexplode(sequence(cell_col, if(enclosed, next_col - 1, cell_col))) AS (step, cell_col)",
    ).selectExpr("cell_row", "cell_col", "region", "if(step = 0, edges, NULL) AS edges")


def _cells(polygon_cells: DataFrame) -> DataFrame:
    return polygon_cells.groupBy(*CELL_KEY).agg(
        expr("min(if(edges IS NULL, region, NULL))").alias("owner"),
        expr("collect_list(if(edges IS NULL, NULL, struct(region, edges)))").alias(
            "rivals"
        ),
    )
