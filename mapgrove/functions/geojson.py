"""Serialize and parse GeoJSON features (RFC 7946) as single-line JSON strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    expr,
    from_json,
    get_json_object,
    length,
    lit,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    when,
)

_POLYGON_COORDINATES_TYPE = "array<array<array<double>>>"


def point_feature(
    properties: Mapping[str, str], lon: str = "lon", lat: str = "lat"
) -> Column:
    """Build a Point feature. ``properties`` maps property names to column names."""
    return _build_feature(properties, "Point", array(lon, lat))


def polygon_feature(
    properties: Mapping[str, str], geometry: str = "geometry"
) -> Column:
    """Build a Polygon feature, or a MultiPolygon for multipart geometries, preserving vertex order and precision."""
    coords = expr(
        f"transform({geometry}, part -> transform(part, ring -> transform(ring, p -> array(p.x, p.y))))"
    )
    polygon = _build_feature(properties, "Polygon", coords[0])
    return when(size(geometry) == 1, polygon).otherwise(
        _build_feature(properties, "MultiPolygon", coords)
    )


def dynamic_polygon_feature(
    property_objects: Column, geometry: str = "geometry"
) -> Column:
    """Build a ``polygon_feature`` with per-row properties, merged from the JSON object array ``property_objects``."""
    members = transform(
        property_objects, lambda obj: substring(obj, 2, length(obj) - 2)
    )
    template_parts = split(polygon_feature({}, geometry), r"(?<=\{)(?=\})", 2)
    return concat(template_parts[0], array_join(members, ","), template_parts[1])


def parse_feature(feature: str, properties_type: str, coordinates_type: str) -> Column:
    """Parse a feature into a struct of ``properties`` and ``geometry``. Both type arguments are DDL strings."""
    return from_json(
        feature,
        f"properties {properties_type}, geometry struct<type:string,coordinates:{coordinates_type}>",
    )


def parse_feature_polygons(feature: str) -> Column:
    """Parse the coordinates of a Polygon or MultiPolygon feature, normalized to MultiPolygon nesting."""
    polygon = from_json(
        feature, f"geometry struct<coordinates:{_POLYGON_COORDINATES_TYPE}>"
    )["geometry"]["coordinates"]
    multipolygon = from_json(
        feature, f"geometry struct<coordinates:array<{_POLYGON_COORDINATES_TYPE}>>"
    )["geometry"]["coordinates"]
    return when(
        get_json_object(feature, "$.geometry.type") == "Polygon", array(polygon)
    ).otherwise(multipolygon)


def _build_feature(
    properties: Mapping[str, str], geometry_type: str, coordinates: Column
) -> Column:
    feature = struct(
        lit("Feature").alias("type"),
        struct(*(col(column).alias(name) for name, column in properties.items())).alias(
            "properties"
        ),
        struct(
            lit(geometry_type).alias("type"), coordinates.alias("coordinates")
        ).alias("geometry"),
    )
    return to_json(feature, {"ignoreNullFields": "false"})
