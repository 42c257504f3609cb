"""Extraction of tagged places from a map snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct

from mapgrove.functions.boxes import US_BOUNDING_BOX, BoundingBox
from mapgrove.functions.tags import (
    MEDICAL_KEYS,
    MEDICAL_VALUES,
    first_matching_value,
    tag,
)
from mapgrove.operators.entities import (
    filter_by_bbox,
    get_nodes_with_coordinates,
    nodes,
    resolve_way_nodes,
    select_with_nodes,
    explode_way_vertices,
    ways,
    filter_by_tags,
)

Mode = Literal["literal", "intended"]

PLACE_COLUMNS = ["id", "type", "tags", "lat", "lon"]


def resolve_entity_points(
    selected: DataFrame, planet: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``type``, ``id``, the columns in ``keep``, ``lat`` and ``lon`` for each selected node and way.

    A node uses its own coordinates, and a way uses its first vertex that has coordinates in ``planet``. Entities
    without coordinates are dropped.
    """
    selected, node_coords = select_with_nodes(
        selected.select("type", "id", *keep, "lat", "lon", "nds"), planet
    )
    vertices = resolve_way_nodes(
        explode_way_vertices(ways(selected), *keep), node_coords
    )
    way_points = (
        vertices.groupBy("way_id")
        .agg(min_by(struct(*keep, "lat", "lon"), "position").alias("first"))
        .selectExpr("'way' AS type", "way_id AS id", "first.*")
    )
    return (
        get_nodes_with_coordinates(selected)
        .select(way_points.columns)
        .unionByName(way_points)
    )


def facility_points(
    planet: DataFrame,
    keys: Sequence[str] = MEDICAL_KEYS,
    values: Sequence[str] = MEDICAL_VALUES,
    box: BoundingBox | None = None,
) -> DataFrame:
    """Return ``type``, ``id``, ``amenity`` (the matched value), ``name``, ``lat`` and ``lon`` per tagged node or way."""
    tagged = filter_by_tags(planet.filter("type != 'relation'"), keys, values)
    facilities = tagged.withColumns(
        {"amenity": first_matching_value(keys, values), "name": tag("name")}
    )
    points = resolve_entity_points(facilities, planet, keep=["amenity", "name"])
    return filter_by_bbox(points, box) if box else points


def find_amenities(
    planet: DataFrame,
    keys: Sequence[str] = MEDICAL_KEYS,
    values: Sequence[str] = MEDICAL_VALUES,
    box: BoundingBox = US_BOUNDING_BOX,
    mode: Mode = "literal",
) -> DataFrame:
    """Return ``id``, ``type``, ``tags``, ``lat`` and ``lon`` of the places in a bounding box, according to ``mode``.

    ``literal`` is the broad extract: every node in the box, tagged or not, plus a row for each vertex of a tagged way
    that is itself a tagged node, even outside the box. ``intended`` returns each tagged node or way in the box once.
    """
    tagged = filter_by_tags(planet, keys, values)
    if mode == "intended":
        return filter_by_bbox(
            resolve_entity_points(tagged, planet, keep=["tags"]), box
        ).select(PLACE_COLUMNS)
    if mode != "literal":
        raise ValueError(f"mode must be 'literal' or 'intended', not {mode!r}")
    tagged_vertices = resolve_way_nodes(
        explode_way_vertices(ways(tagged), "id", "type", "tags"), nodes(tagged)
    )
    return tagged_vertices.select(PLACE_COLUMNS).unionByName(
        filter_by_bbox(nodes(planet), box).select(PLACE_COLUMNS)
    )
