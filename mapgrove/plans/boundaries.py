"""Jobs that ingest, reproject and export the boundary layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    lit,
    nullif,
    posexplode,
    to_json,
    transform,
    when,
)

from mapgrove.functions.albers import US_ALBERS_PROJECTION
from mapgrove.functions.geojson import parse_feature_polygons, dynamic_polygon_feature
from mapgrove.functions.polygons import signed_ring_areas
from mapgrove.operators.choropleth import to_geojson
from mapgrove.operators.frames import union_all
from mapgrove.operators.scaling import materialize
from mapgrove.session import resolve_output_dir
from mapgrove.sources.shapefiles import (
    extract_coordinate_systems,
    decode_archives,
    get_valid_records,
    parse_numeric_attribute,
    get_decode_errors,
)
from mapgrove.sources.sinks import write_table
from mapgrove.sources.tables import read_table


def boundary_archive_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest zipped shapefiles into a boundary table partitioned by layer, and return a summary of each record.

    Unreadable archives and corrupt records are logged to a quarantine table with a reason and do not fail the job.
    """
    output_dir = resolve_output_dir(spark, output)
    decoded = materialize(
        decode_archives(read_table(spark, data_dir, "boundary_archives"))
    )
    write_table(get_decode_errors(decoded), f"{output_dir}/quarantine")
    boundaries = write_table(
        get_valid_records(decoded), f"{output_dir}/boundaries", partition_by=["layer"]
    )
    with_areas = boundaries.withColumns(
        {"points": expr("flatten(flatten(geometry))"), "areas": signed_ring_areas()}
    )
    return with_areas.selectExpr(
        "file_name",
        "ordinal",
        "coalesce(layer, '') AS layer",
        "geoid",
        "name",
        "size(filter(areas, area -> area > 0)) AS shell_count",
        "size(filter(areas, area -> area <= 0)) AS hole_count",
        "size(points) AS point_count",
        "array_min(points.x) AS west",
        "array_min(points.y) AS south",
        "array_max(points.x) AS east",
        "array_max(points.y) AS north",
        "aggregate(areas, 0D, (total, area) -> total + area) AS area_deg2",
    )


def boundary_archive_attributes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per attribute of each non-deleted shapefile record, regardless of the archive's schema.

    Also writes the records with all attributes to ``<output>/features`` as GeoJSON lines, partitioned by layer.
    """
    records = materialize(
        get_valid_records(
            decode_archives(read_table(spark, data_dir, "boundary_archives"))
        )
    )
    features = records.select(
        "layer",
        dynamic_polygon_feature(transform("attributes", _attribute_to_json)).alias(
            "feature"
        ),
    )
    write_table(
        features,
        f"{resolve_output_dir(spark, output)}/features",
        "text",
        partition_by=["layer"],
    )
    return records.select(
        "*", posexplode("attributes").alias("field_no", "field")
    ).select(
        *("file_name", "ordinal", "field_no", "layer"),
        col("field.name").alias("field_name"),
        col("field.type").alias("field_type"),
        nullif("field.text", lit("")).alias("text_value"),
        parse_numeric_attribute(col("field")).alias("number_value"),
    )


def boundary_crs_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Each archive's declared coordinate system, and whether its points can be trusted to be longitude and latitude.

    The records of the archives that pass go to ``<output>/boundaries``, and the other archives are listed with their
    status in ``<output>/quarantine``.
    """
    output_dir = resolve_output_dir(spark, output)
    archives = read_table(spark, data_dir, "boundary_archives")
    records = materialize(
        get_valid_records(decode_archives(archives, degrees_only=True))
    )
    out_of_range = records.filter(
        "exists(flatten(flatten(geometry)), point -> abs(point.x) > 180 OR abs(point.y) > 90)"
    )
    status_expr = """
        CASE WHEN NOT is_readable THEN 'unreadable' WHEN crs_kind IS NULL THEN 'undeclared'
             WHEN NOT in_degrees THEN 'not_degrees' WHEN is_astray THEN 'out_of_range' ELSE 'ok' END AS status"""
    crs_report = materialize(
        extract_coordinate_systems(archives)
        .join(
            out_of_range.selectExpr("file_name", "true AS is_astray").distinct(),
            "file_name",
            "left",
        )
        .selectExpr(
            "file_name",
            "layer",
            status_expr,
            "crs_kind",
            "crs_name",
            "unit_name",
            "unit_factor",
        )
    )
    write_table(crs_report.filter("status != 'ok'"), f"{output_dir}/quarantine")
    valid_records = records.join(
        crs_report.filter("status = 'ok'"), "file_name", "left_semi"
    )
    write_table(valid_records, f"{output_dir}/boundaries", partition_by=["layer"])
    return crs_report


def boundary_albers_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every county and state boundary vertex to the Albers equal-area CRS used for the maps, in metres."""
    return (
        _read_boundary_layers(spark, data_dir)
        .selectExpr("layer", "geoid", "posexplode(geometry) AS (polygon_no, polygon)")
        .selectExpr(
            "layer", "geoid", "polygon_no", "posexplode(polygon) AS (ring_no, ring)"
        )
        .selectExpr(
            "layer",
            "geoid",
            "polygon_no",
            "ring_no",
            "posexplode(ring) AS (point_no, point)",
        )
        .withColumn("point", US_ALBERS_PROJECTION.point("point.x", "point.y"))
        .selectExpr(
            "layer",
            "geoid",
            "polygon_no",
            "ring_no",
            "point_no",
            "point.x AS x_m",
            "point.y AS y_m",
        )
    )


def boundary_geojson_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export counties and states as GeoJSON lines partitioned by layer, then read back and summarize each feature."""
    features = to_geojson(_read_boundary_layers(spark, data_dir)).select(
        "layer", "feature"
    )
    exported = write_table(
        features,
        f"{resolve_output_dir(spark, output)}/features",
        "text",
        partition_by=["layer"],
    )
    return exported.withColumn(
        "polygons", parse_feature_polygons("feature")
    ).selectExpr(
        "layer",
        "get_json_object(feature, '$.properties.GEOID') AS geoid",
        "feature",
        "get_json_object(feature, '$.properties.NAME') AS name",
        "get_json_object(feature, '$.geometry.type') AS geometry_type",
        "size(flatten(polygons)) AS ring_count",
        "size(flatten(flatten(polygons))) AS point_count",
        "polygons[0][0][0][0] AS first_x",
        "polygons[0][0][0][1] AS first_y",
    )


def _attribute_to_json(attribute: Column) -> Column:
    """Serialize an attribute as a single-key JSON object. Integers keep their full precision."""
    number = parse_numeric_attribute(attribute)
    text = nullif(attribute["text"], lit(""))
    integer = when(text.rlike("^[-+]?[0-9]+$"), text.try_cast("decimal(38,0)"))
    text_json, integer_json, number_json = (
        to_json(create_map(attribute["name"], value))
        for value in (text, integer, number)
    )
    return (
        when(~attribute["type"].isin("N", "F"), text_json)
        .when(integer.isNotNull(), integer_json)
        .otherwise(number_json)
    )


def _read_boundary_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        read_table(spark, data_dir, f"{layer}_shapes").select(
            lit(layer).alias("layer"), "geoid", "name", "geometry"
        )
        for layer in ("county", "state")
    )
