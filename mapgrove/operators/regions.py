"""Spatial joins between points and a boundary layer, and per-region counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, count

from mapgrove.functions.polygons import point_in_polygon_sql
from mapgrove.operators.amenities import Mode, find_amenities
from mapgrove.operators.frames import limit_rows, cast_columns
from mapgrove.operators.region_grid import build_region_grid, first_region_sql
from mapgrove.operators.scaling import materialize


def assign_region(
    points: DataFrame,
    regions: DataFrame,
    attributes: Sequence[str] = ("geoid",),
    order_by: Sequence[str] = ("ordinal",),
    lon: str = "lon",
    lat: str = "lat",
    cell_size: float | None = None,
) -> DataFrame:
    """Add the ``attributes`` of the first region, by ``order_by``, that contains each point; nulls if none does.

    The point-in-polygon test is planar and uses double precision. Edges and vertices count as inside, and holes as
    outside. Each input row produces exactly one output row.
    """
    return build_region_grid(regions, attributes, order_by, cell_size).locate(
        points, lon, lat
    )


def register_region_lookup(
    regions: DataFrame,
    name: str = "region_of",
    attribute: str = "geoid",
    order_by: Sequence[str] = ("ordinal",),
) -> Callable[[Column | str, Column | str], Column]:
    """Register the SQL function ``name(lon, lat)`` to look up a point's region, and return a DataFrame API wrapper.

    The function body is a subquery on a materialized grid, which Catalyst rewrites to the join ``assign_region`` uses.
    It therefore needs no Python worker, and the grid is broadcast only if it is small enough.
    """
    spark = regions.sparkSession
    grid = build_region_grid(regions, [attribute], order_by)
    cells = materialize(
        grid.cells.selectExpr("cell_row", "cell_col", "struct(owner, rivals) AS cell")
    )
    cells.createOrReplaceTempView(f"{name}_cells")
    cell_type = dict(cells.dtypes)["cell"]
    result_type = dict(regions.dtypes)[attribute]
    region_expr = first_region_sql(
        "cell.owner", "cell.rivals", point_in_polygon_sql("rival.edges", "lon", "lat")
    )
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}_in_cell(cell {cell_type}, lon DOUBLE, lat DOUBLE)
        RETURNS {result_type} RETURN {region_expr}.{attribute}""")
    # Null-safe keys stop the join from reusing the subquery's shuffle, which would keep Spark from splitting skewed cells.
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(lon DOUBLE, lat DOUBLE) RETURNS {result_type}
        RETURN {name}_in_cell(
            (SELECT any_value(cell) FROM {name}_cells
             WHERE cell_row <=> {grid.cell_sql("lat")} AND cell_col <=> {grid.cell_sql("lon")}),
            lon, lat)""")
    return lambda lon, lat: call_function(name, lon, lat)


def count_by_region(
    located: DataFrame, key: str = "geoid", name: str = "number_of_hospitals"
) -> DataFrame:
    """Count rows with a non-null ``id`` per region, including duplicates. Unmatched rows form a null group."""
    return located.groupBy(key).agg(count("id").alias(name))


def join_region_measures(
    regions: DataFrame, measures: DataFrame, on: str = "geoid", how: str = "inner"
) -> DataFrame:
    """Join measures to their regions. An inner join drops the null group and regions without measures."""
    return regions.join(measures, on, how)


def count_amenities_by_region(
    planet: DataFrame,
    regions: DataFrame,
    limit: int | None = None,
    mode: Mode = "literal",
) -> DataFrame:
    """Count ``find_amenities`` rows per ``geoid`` as ``number_of_hospitals``. Unmatched rows form a null group.

    ``limit`` counts only the first rows by id, for a preview. In ``literal`` mode, coordinates are cast to 32-bit
    floats, which shifts a few points across a region boundary.
    """
    amenities = find_amenities(planet, mode=mode).drop("tags")
    if limit is not None:
        amenities = limit_rows(amenities, limit, order_by=["id", "type", "lat", "lon"])
    if mode == "literal":
        # Casting via double gives the same floats and avoids formatting and parsing each decimal in the JVM.
        amenities = cast_columns(cast_columns(amenities, to="double"), to="float")
    return count_by_region(assign_region(amenities, regions))


def get_regions_with_amenity_counts(
    planet: DataFrame,
    regions: DataFrame,
    limit: int | None = None,
    mode: Mode = "literal",
) -> DataFrame:
    """Return the regions containing at least one matching amenity, with all columns plus ``number_of_hospitals``."""
    return join_region_measures(
        regions, count_amenities_by_region(planet, regions, limit, mode)
    )
