"""Jobs that build geometries from ways and relations: vertices, lines, footprints and multipolygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapgrove.functions.tags import tag
from mapgrove.operators.entities import (
    get_nodes_with_coordinates,
    nodes,
    get_relations,
    resolve_way_nodes,
    select_with_nodes,
    explode_way_vertices,
    ways,
    filter_by_tags,
)
from mapgrove.operators.relations import assemble_multipolygons
from mapgrove.operators.way_shapes import footprints, way_lines
from mapgrove.session import resolve_output_dir
from mapgrove.sources.sinks import write_table
from mapgrove.sources.tables import read_table


def way_vertex_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each way vertex that references a node, joined to that node's coordinates."""
    planet = read_table(spark, data_dir, "planet")
    vertices = resolve_way_nodes(explode_way_vertices(ways(planet)), nodes(planet))
    return vertices.select("way_id", "position", "node_id", "lat", "lon")


def way_geometries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each way with its tags and resolved coordinates in order, and return its length and bounding box."""
    planet = read_table(spark, data_dir, "planet")
    geometries = write_table(
        way_lines(ways(planet), get_nodes_with_coordinates(planet)),
        f"{resolve_output_dir(spark, output)}/ways",
    )
    return geometries.drop("tags", "points")


def facility_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the footprint area and perimeter of each medical building whose outline is closed and complete."""
    planet = read_table(spark, data_dir, "planet")
    buildings = filter_by_tags(ways(planet)).select(
        "type", "id", "nds", tag("amenity").alias("amenity")
    )
    return footprints(*select_with_nodes(buildings, planet), keep=["amenity"])


def multipolygon_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the member ways of each multipolygon relation into rings, and measure the closed ones."""
    planet = read_table(spark, data_dir, "planet")
    return assemble_multipolygons(
        get_relations(planet).filter(tag("type") == "multipolygon"), planet
    )
