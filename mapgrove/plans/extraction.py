"""Jobs that extract medical places, tag matches and a bounding box subset from the OSM snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from mapgrove.functions.boxes import US_BOUNDING_BOX, BoundingBox, in_bounding_box
from mapgrove.functions.tags import MEDICAL_KEYS, MEDICAL_VALUES, is_empty, filter_tags
from mapgrove.operators.amenities import facility_points, find_amenities
from mapgrove.operators.entities import explode_way_vertices
from mapgrove.operators.frames import union_all
from mapgrove.operators.scaling import materialize
from mapgrove.session import resolve_output_dir
from mapgrove.sources.sinks import copy_to_orc, preview, write_table
from mapgrove.sources.tables import read_table


def show_medical_places(planet: DataFrame) -> DataFrame:
    """Print 20 untruncated rows of the ``literal`` mode amenity extract and return the full extract."""
    places = find_amenities(planet, mode="literal")
    preview(
        places,
        "Medical way vertices and the nodes of the national box:",
        truncate=False,
    )
    return places


def medical_places_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the snapshot to ORC and build the ``literal`` mode amenity extract from the copy.

    The extract contains every node in the US bounding box, plus each medical way vertex that is itself a medical node.
    """
    planet = read_table(spark, data_dir, "planet")
    return show_medical_places(
        copy_to_orc(planet, resolve_output_dir(spark, output), "planet")
    )


def write_facilities(
    planet: DataFrame,
    output: str,
    keys: Sequence[str] = MEDICAL_KEYS,
    values: Sequence[str] = MEDICAL_VALUES,
    box: BoundingBox = US_BOUNDING_BOX,
) -> DataFrame:
    """Write one point per matching node or way in the bounding box to ``<output>/facilities``."""
    return write_table(
        facility_points(planet, keys, values, box), f"{output}/facilities"
    )


def medical_facility_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table with one point for each hospital, clinic and doctor's office in the US bounding box."""
    return write_facilities(
        read_table(spark, data_dir, "planet"), resolve_output_dir(spark, output)
    )


def medical_tag_matches(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = MEDICAL_KEYS,
    values: Sequence[str] = MEDICAL_VALUES,
) -> DataFrame:
    """Return the matching tags of every node and way, and flag rows with no match."""
    return (
        read_table(spark, data_dir, "planet")
        .filter("type IN ('node', 'way')")
        .select("type", "id", filter_tags(keys, values).alias("medical_amenity"))
        .withColumn("is_empty", is_empty("medical_amenity"))
    )


def box_extract_with_ways(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    box: BoundingBox = US_BOUNDING_BOX,
) -> DataFrame:
    """Write a bounding box extract with complete ways as ORC, and return the ``reason`` each entity is included.

    The extract contains the nodes in the box (``inside``), the ways that reference any of them (``touching``) and the
    remaining nodes of those ways (``completing``).
    """
    planet = read_table(spark, data_dir, "planet")
    all_nodes = planet.filter("type = 'node'")
    all_ways = planet.filter("type = 'way'")
    is_inside = coalesce(in_bounding_box(box), lit(False))
    inside_nodes = all_nodes.filter(in_bounding_box(box))
    inside_vertices = explode_way_vertices(all_ways).join(
        inside_nodes.selectExpr("id AS node_id"), "node_id", "left_semi"
    )
    matched_ways = all_ways.join(
        materialize(inside_vertices.selectExpr("way_id AS id").distinct()),
        "id",
        "left_semi",
    )
    referenced_node_ids = (
        explode_way_vertices(matched_ways).selectExpr("node_id AS id").distinct()
    )
    outside_way_nodes = all_nodes.filter(~is_inside).join(
        referenced_node_ids, "id", "left_semi"
    )
    extract = write_table(
        union_all([inside_nodes, matched_ways, outside_way_nodes]),
        f"{resolve_output_dir(spark, output)}/extract",
        "orc",
    )
    reason = (
        when(col("type") == "way", "touching")
        .when(is_inside, "inside")
        .otherwise("completing")
    )
    return extract.select("type", "id", reason.alias("reason"))
