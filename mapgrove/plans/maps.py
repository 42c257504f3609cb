"""Jobs that publish maps of medical facilities: county choropleths, a heatmap grid and a point layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from mapgrove.functions.albers import US_ALBERS_PROJECTION
from mapgrove.functions.boxes import US_BOUNDING_BOX
from mapgrove.functions.geojson import parse_feature, point_feature
from mapgrove.functions.tags import counts_by_kind
from mapgrove.operators.amenities import facility_points
from mapgrove.operators.choropleth import (
    build_class_legend,
    assign_equal_interval_classes,
    project_albers,
    to_geojson,
)
from mapgrove.operators.regions import (
    count_amenities_by_region,
    assign_region,
    join_region_measures,
)
from mapgrove.operators.scaling import materialize
from mapgrove.session import resolve_output_dir
from mapgrove.sources.shapefiles import decode_archives, get_valid_records
from mapgrove.sources.sinks import (
    copy_to_orc,
    build_run_path,
    write_result,
    write_table,
)
from mapgrove.sources.tables import read_table


def publish_hospital_map(
    planet: DataFrame,
    counties: DataFrame,
    states: DataFrame,
    folder: str,
    limit: int | None = None,
) -> DataFrame:
    """Count the broad extract's rows per county, and write the county and state layers and the legend to ``folder``."""
    return _publish_choropleth(
        count_amenities_by_region(planet, counties, limit),
        "number_of_hospitals",
        counties,
        states,
        folder,
    )


def county_hospital_map(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = "hospital_map",
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish the broad extract's county choropleth from an ORC copy of the snapshot and the zipped shapefiles.

    ``number_of_hospitals`` counts every node in the US bounding box as well as the medical vertices of medical ways;
    see ``county_facility_map`` for a count of facilities. Layers are written to ``<output>/<prefix>/<run time>``.
    """
    run_dir = build_run_path(f"{resolve_output_dir(spark, output)}/{prefix}", run_time)
    planet = copy_to_orc(
        read_table(spark, data_dir, "planet"), resolve_output_dir(spark, None), "planet"
    )
    return publish_hospital_map(planet, *_read_zipped_layers(spark, data_dir), run_dir)


def county_map_legend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = "hospital_map",
    run_time: datetime | None = None,
) -> DataFrame:
    """Return the legend of the broad extract's choropleth: the value range and county count of its nine colour classes.

    The legend is written alongside the layers in ``<output>/<prefix>/<run time>``.
    """
    run_dir = build_run_path(f"{resolve_output_dir(spark, output)}/{prefix}", run_time)
    publish_hospital_map(
        read_table(spark, data_dir, "planet"),
        *_read_zipped_layers(spark, data_dir),
        run_dir,
    )
    return spark.read.parquet(f"{run_dir}/legend")


def county_facility_map(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = "facility_map",
    run_time: datetime | None = None,
) -> DataFrame:
    """Count medical facilities in the US bounding box by county and kind, and assign colour classes.

    Layers are written to ``<output>/<prefix>/<run time>``. To resume an interrupted run, pass the same ``run_time``.
    """
    run_dir = build_run_path(f"{resolve_output_dir(spark, output)}/{prefix}", run_time)
    counties = read_table(spark, data_dir, "county_shapes")
    states = read_table(spark, data_dir, "state_shapes")
    facilities = facility_points(
        read_table(spark, data_dir, "planet"), box=US_BOUNDING_BOX
    )
    counts = assign_region(facilities, counties).groupBy("geoid").agg(*counts_by_kind())
    return _publish_choropleth(counts, "facilities", counties, states, run_dir)


def county_counts_capped(
    spark: SparkSession, data_dir: str, limit: int = 10_000
) -> DataFrame:
    """Return a quick, deterministic preview of the broad extract's county counts from its first ``limit`` rows by id."""
    return count_amenities_by_region(
        read_table(spark, data_dir, "planet"),
        read_table(spark, data_dir, "county_shapes"),
        limit,
    )


def facility_heat_grid(
    spark: SparkSession, data_dir: str, cell_m: float = 25_000
) -> DataFrame:
    """Count medical facilities in the US bounding box per Albers equal-area grid cell, and assign colour classes."""
    facilities = facility_points(
        read_table(spark, data_dir, "planet"), box=US_BOUNDING_BOX
    )
    cells = facilities.select(US_ALBERS_PROJECTION.point().alias("point")).selectExpr(
        f"int(floor(point.x / {cell_m})) AS cell_x",
        f"int(floor(point.y / {cell_m})) AS cell_y",
    )
    return assign_equal_interval_classes(
        cells.groupBy("cell_x", "cell_y").agg(count("*").alias("facilities")),
        "facilities",
    )


def facility_geojson_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = "facility_points",
    run_time: datetime | None = None,
) -> DataFrame:
    """Export all medical facilities as GeoJSON points partitioned by state, and return the rows read back.

    Files are written to ``<output>/<prefix>/<run time>``; facilities outside all counties go to the ``none`` partition.
    """
    facilities = facility_points(read_table(spark, data_dir, "planet"))
    with_county = assign_region(
        facilities, read_table(spark, data_dir, "county_shapes"), ["geoid", "statefp"]
    )
    feature = point_feature(
        {name: name for name in ("type", "id", "amenity", "name", "geoid")}
    )
    features = with_county.select(
        expr("coalesce(statefp, 'none') AS statefp"), feature.alias("feature")
    )
    # Rebalance to avoid small files while still splitting a skewed state partition across multiple tasks.
    stored = write_result(
        features.hint("rebalance", "statefp"),
        f"{resolve_output_dir(spark, output)}/{prefix}",
        run_time,
        "text",
        ["statefp"],
    )
    properties_schema = (
        "struct<type:string,id:bigint,amenity:string,name:string,geoid:string>"
    )
    return stored.withColumn(
        "feature", parse_feature("feature", properties_schema, "array<decimal(10,7)>")
    ).selectExpr(
        "feature.properties.type",
        "feature.properties.id",
        "coalesce(statefp, '') AS statefp",
        "feature.properties.geoid",
        "feature.properties.amenity",
        "feature.properties.name",
        "CAST(feature.geometry.coordinates[1] AS decimal(9,7)) AS lat",
        "feature.geometry.coordinates[0] AS lon",
    )


def _read_zipped_layers(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the county and state boundaries, in that order, from the zipped shapefiles."""
    file_names = ["county.zip", "state.zip"]
    archives = read_table(spark, data_dir, "boundary_archives").filter(
        col("file_name").isin(file_names)
    )
    boundaries = materialize(get_valid_records(decode_archives(archives)))
    return [boundaries.filter(col("file_name") == name) for name in file_names]


def _publish_choropleth(
    counts: DataFrame,
    value_col: str,
    counties: DataFrame,
    states: DataFrame,
    folder: str,
) -> DataFrame:
    # Use a null-safe join: a plain equi-join would push down a not-null filter and run each point's region lookup twice.
    county_names = counties.selectExpr("geoid AS county", "name").filter(
        "county IS NOT NULL"
    )
    named_counts = counts.join(county_names, expr("geoid <=> county")).select(
        "geoid", "name", *counts.drop("geoid").columns
    )
    classified = assign_equal_interval_classes(named_counts, value_col)
    write_table(
        build_class_legend(classified, value_col).withColumnRenamed(
            "members", "counties"
        ),
        f"{folder}/legend",
    )
    measures = classified.drop("name")
    _write_layer(
        join_region_measures(counties, measures),
        measures.drop("geoid").columns,
        f"{folder}/counties",
    )
    _write_layer(states, [], f"{folder}/states")
    return classified


def _write_layer(regions: DataFrame, properties: Sequence[str], path: str) -> None:
    write_table(
        to_geojson(project_albers(regions), properties).select("feature"), path, "text"
    )
