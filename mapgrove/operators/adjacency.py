"""Region adjacency and hot spot analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
)

from mapgrove.functions.polygons import point_in_polygon_sql, edge_orientation_sql
from mapgrove.operators.region_grid import CELL_KEY, cell_sql, split_regions_into_cells
from mapgrove.operators.scaling import materialize, materialize_with_metrics


def find_adjacent_pairs(regions: DataFrame, key: str = "geoid") -> DataFrame:
    """Return ``key`` and ``neighbour``, in both directions, for each pair of regions that share at least one point.

    Either their edges intersect, or one region contains a polygon of the other and therefore its first vertex.
    Both conditions are tested only within each grid cell.
    """
    layer = split_regions_into_cells(regions, [key])
    borders = layer.edges.groupBy(*CELL_KEY, "region").agg(
        expr("collect_list(struct(x1, y1, x2, y2)) AS edges")
    )
    borders = materialize(borders)
    candidates = borders.join(
        borders.toDF(*CELL_KEY, "other", "other_edges"), CELL_KEY
    ).filter("region < other")
    intersecting = candidates.filter(
        f"exists(edges, a -> exists(other_edges, b -> {_edges_intersect_sql('a', 'b')}))"
    )

    first_vertices = regions.selectExpr(
        f"struct({key}) AS other",
        "inline(transform(geometry, polygon -> polygon[0][0]))",
    )
    cell_exprs = (
        f"{cell_sql(axis, layer.cell_size)} AS {name}"
        for axis, name in zip("yx", CELL_KEY, strict=True)
    )
    vertex_candidates = (
        first_vertices.selectExpr("*", *cell_exprs)
        .join(layer.polygons, CELL_KEY)
        .filter("region != other")
    )
    contained = vertex_candidates.filter(
        f"edges IS NULL OR {point_in_polygon_sql('edges', 'x', 'y')}"
    )

    symmetric_pairs_sql = f"stack(2, region.{key}, other.{key}, other.{key}, region.{key}) AS ({key}, neighbour)"
    return (
        intersecting.selectExpr(symmetric_pairs_sql)
        .union(contained.selectExpr(symmetric_pairs_sql))
        .distinct()
    )


def compute_hot_spot_scores(
    measures: DataFrame, pairs: DataFrame, value_col: str, key: str = "geoid"
) -> DataFrame:
    """Add ``neighbours``, ``local_<value_col>`` (the sum over a region and its neighbours) and its ``z_score``.

    The score is the Gi* statistic of Ord and Getis (1995). It is null if all values are equal, and for a region that
    borders all others.
    """
    measures, stats = materialize_with_metrics(
        measures, n=count("*"), mean=avg(value_col), spread=stddev_pop(value_col)
    )
    neighbour_totals = (
        pairs.join(measures.select(col(key).alias("neighbour"), value_col), "neighbour")
        .groupBy(key)
        .agg(
            count("*").cast("int").alias("neighbours"),
            F.sum(value_col).alias("_around"),
        )
    )
    local_sum = col(value_col) + col("_around")
    w = col("neighbours") + 1.0
    local_stddev = lit(stats["spread"]) * sqrt(
        try_divide(w * (stats["n"] - w), lit(stats["n"] - 1))
    )
    z_score = try_divide(local_sum - w * lit(stats["mean"]), local_stddev)
    joined = measures.join(neighbour_totals, key, "left").fillna(
        0, ["neighbours", "_around"]
    )
    return joined.select(
        *measures.columns,
        "neighbours",
        local_sum.alias(f"local_{value_col}"),
        z_score.alias("z_score"),
    )


def _edges_intersect_sql(a: str, b: str) -> str:
    """Build a SQL predicate for whether two edges cross, touch or overlap.

    Their bounding boxes must intersect, and neither edge may lie strictly on one side of the other.
    """
    return " AND ".join(
        f"""{edge}.y1 <= {other}.y2 AND least({edge}.x1, {edge}.x2) <= greatest({other}.x1, {other}.x2)
        AND sign({edge_orientation_sql(edge, f"{other}.x1", f"{other}.y1")}) * {edge_orientation_sql(edge, f"{other}.x2", f"{other}.y2")} <= 0"""
        for edge, other in ((a, b), (b, a))
    )
