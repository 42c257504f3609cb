"""Views of a map snapshot: nodes, ways and relations, and the references between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    expr,
    inline,
    posexplode,
    when,
)

from mapgrove.functions.boxes import US_BOUNDING_BOX, BoundingBox, in_bounding_box
from mapgrove.functions.tags import MEDICAL_KEYS, MEDICAL_VALUES, element_count, has_tag
from mapgrove.operators.scaling import (
    BYTES_PER_VALUE,
    fits_broadcast,
    materialize_with_metrics,
)

ENTITY_KEY = ["type", "id"]
HAS_COORDINATES = "lat IS NOT NULL AND lon IS NOT NULL"


def nodes(entities: DataFrame) -> DataFrame:
    return entities.filter("type = 'node'").drop("nds", "members")


def get_nodes_with_coordinates(entities: DataFrame) -> DataFrame:
    """Return the nodes with non-null ``lat`` and ``lon``."""
    return nodes(entities).filter(HAS_COORDINATES)


def ways(entities: DataFrame) -> DataFrame:
    return entities.filter("type = 'way'").drop("lat", "lon", "members")


def get_relations(entities: DataFrame) -> DataFrame:
    return entities.filter("type = 'relation'").drop("lat", "lon", "nds")


def filter_by_tags(
    entities: DataFrame,
    keys: Sequence[str] = MEDICAL_KEYS,
    values: Sequence[str] = MEDICAL_VALUES,
) -> DataFrame:
    """Keep rows with a tag whose key is in ``keys`` and value is in ``values``. Defaults to medical facilities."""
    return entities.filter(has_tag(keys, values))


def filter_by_bbox(points: DataFrame, box: BoundingBox = US_BOUNDING_BOX) -> DataFrame:
    """Keep rows whose ``lon`` and ``lat`` are within the bounding box, including its boundary."""
    return points.filter(in_bounding_box(box))


def encode_entity_key() -> Column:
    """Encode the entity key as a single string, such as ``way/7``, for use as a graph vertex id."""
    return concat_ws("/", *ENTITY_KEY)


def decode_entity_key(key_col: str) -> Column:
    """Parse a key produced by ``encode_entity_key`` into a struct of ``type`` and ``id``."""
    return expr(
        f"struct(substring_index({key_col}, '/', 1) AS type, bigint(substring_index({key_col}, '/', -1)) AS id)"
    )


def is_closed() -> Column:
    """Return whether a way has at least four node references and starts and ends on the same node. Never null."""
    return expr(
        "coalesce(size(nds) >= 4 AND get(nds, 0).ref = try_element_at(nds, -1).ref, false)"
    )


def ref_count() -> Column:
    """Return the number of nodes and members that an entity references."""
    return element_count("nds") + element_count("members")


def explode_way_vertices(ways_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode ways into one row per vertex, with ``way_id``, ``extra_cols``, ``position`` and ``node_id``."""
    return ways_df.select(
        col("id").alias("way_id"),
        *extra_cols,
        posexplode("nds.ref").alias("position", "node_id"),
    )


def explode_relation_members(
    relations_df: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return ``relation_id``, ``extra_cols``, ``member_type``, ``member_id`` and ``role`` for each relation member."""
    members = inline("members").alias("member_type", "member_id", "role")
    return relations_df.select(col("id").alias("relation_id"), *extra_cols, members)


def select_with_nodes(
    selected: DataFrame, planet: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``selected`` and return it with the ``planet`` nodes needed to look up its ways' coordinates.

    If the ways have few enough vertices, their node ids are broadcast to filter the nodes during the scan, which avoids
    shuffling the largest table. Otherwise all nodes with coordinates are returned for the caller's join to filter.
    """
    vertex_count = F.sum(when(col("type") == "way", element_count("nds")))
    materialized, metrics = materialize_with_metrics(selected, vertices=vertex_count)
    if not fits_broadcast((metrics["vertices"] or 1) * BYTES_PER_VALUE):
        return materialized, get_nodes_with_coordinates(planet)
    referenced_ids = broadcast(
        explode_way_vertices(ways(materialized)).selectExpr("node_id AS id")
    )
    return materialized, get_nodes_with_coordinates(planet).join(
        referenced_ids, "id", "left_semi"
    )


def resolve_way_nodes(
    vertices: DataFrame, nodes_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each vertex's ``lat`` and ``lon`` from ``nodes_df``.

    Both join inputs come directly from a shuffle, so adaptive execution can handle skew from heavily referenced nodes.
    """
    return vertices.join(
        nodes_df.selectExpr("id AS node_id", "lat", "lon"), "node_id", how
    )
