"""Road network jobs: length by county, connected components and shortest-path distances to hospitals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from mapgrove.functions.sphere import z_order
from mapgrove.functions.tags import tag
from mapgrove.operators.components import connected_components
from mapgrove.operators.entities import get_nodes_with_coordinates, ways, filter_by_tags
from mapgrove.operators.overlay import split_segments
from mapgrove.operators.proximity import find_places_near_sites
from mapgrove.operators.region_grid import build_region_grid
from mapgrove.operators.scaling import materialize
from mapgrove.operators.shortest_paths import compute_shortest_distances
from mapgrove.operators.way_shapes import way_segments
from mapgrove.sources.tables import read_table


def county_road_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum road length in metres by county and class, splitting roads at county borders; drop totals under one metre."""
    grid = build_region_grid(read_table(spark, data_dir, "county_shapes"))
    clipped_segments = split_segments(
        _build_road_segments(read_table(spark, data_dir, "planet")), grid
    )
    totals = clipped_segments.groupBy("geoid", "highway").agg(
        expr("sum(length_m * share) AS length_m")
    )
    return materialize(totals).filter("geoid IS NOT NULL AND length_m >= 1")


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of every road node, to identify roads disconnected from the main network."""
    components = connected_components(
        _build_road_links(read_table(spark, data_dir, "planet"))
    )
    return components.withColumnRenamed("vertex", "node_id")


def road_distance_to_hospital(
    spark: SparkSession, data_dir: str, access_m: float = 200
) -> DataFrame:
    """Return each road node's shortest-path distance to a hospital access point, or null if none is reachable.

    An access point is a road node within ``access_m`` of a hospital node.
    """
    planet = read_table(spark, data_dir, "planet")
    roads = materialize(_build_road_links(planet))
    edges = roads.withColumns(
        {"length": col("length_m"), "locality": z_order("lon1", "lat1")}
    )
    road_nodes = roads.selectExpr(
        "stack(2, src, lon1, lat1, dst, lon2, lat2) AS (node, lon, lat)"
    ).distinct()
    access_points = find_places_near_sites(
        road_nodes,
        filter_by_tags(get_nodes_with_coordinates(planet), values=["hospital"]),
        "node",
        access_m,
    )
    return compute_shortest_distances(edges, access_points).selectExpr(
        "node AS node_id", "distance AS distance_m"
    )


def _build_road_segments(planet: DataFrame) -> DataFrame:
    roads = (
        ways(planet).withColumn("highway", tag("highway")).filter("highway IS NOT NULL")
    )
    return way_segments(roads, get_nodes_with_coordinates(planet), keep=["highway"])


def _build_road_links(planet: DataFrame) -> DataFrame:
    return (
        _build_road_segments(planet)
        .withColumnsRenamed({"from_node": "src", "to_node": "dst"})
        .filter("src != dst")
    )
