"""Jobs that aggregate nodes, facilities and editors by county, state and tract."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, hll_sketch_agg

from mapgrove.functions.draws import uniform_draw
from mapgrove.functions.polygons import planar_area
from mapgrove.functions.tags import counts_by_kind, tag
from mapgrove.operators.adjacency import compute_hot_spot_scores, find_adjacent_pairs
from mapgrove.operators.amenities import facility_points
from mapgrove.operators.choropleth import project_albers
from mapgrove.operators.entities import get_nodes_with_coordinates, nodes
from mapgrove.operators.frames import union_all
from mapgrove.operators.region_grid import build_region_grid
from mapgrove.operators.regions import (
    assign_region,
    join_region_measures,
    count_by_region,
    register_region_lookup,
)
from mapgrove.operators.scaling import materialize, materialize_with_metrics
from mapgrove.session import resolve_output_dir
from mapgrove.sources.shapefiles import (
    decode_archives,
    get_valid_records,
    get_decode_errors,
)
from mapgrove.sources.sinks import write_table
from mapgrove.sources.tables import read_table

log = logging.getLogger(__name__)

# A HyperLogLog sketch with 2**14 registers has a relative standard error of about 0.8%.
_SKETCH_BITS = 14


def node_county_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's county and state, or nulls if it is outside all counties or has no coordinates."""
    county_nodes = _assign_counties(
        nodes(read_table(spark, data_dir, "planet")), data_dir
    )
    return county_nodes.select("id", "geoid", "statefp")


def county_lookup_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL function ``county_of(lon, lat)`` and count changesets by the county of their bbox centre."""
    register_region_lookup(read_table(spark, data_dir, "county_shapes"), "county_of")
    return spark.sql(
        """
        SELECT geoid, count(*) AS changesets, sum(num_changes) AS changes, count(DISTINCT uid) AS editors
        FROM (SELECT county_of((min_lon + max_lon) * 0.5, (min_lat + max_lat) * 0.5) AS geoid, num_changes, uid
              FROM {changesets})
        GROUP BY geoid""",
        changesets=read_table(spark, data_dir, "changesets"),
    )


def float_narrowing_county_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes whose county changes, including to or from null, when coordinates are cast to 32-bit floats."""
    grid = build_region_grid(read_table(spark, data_dir, "county_shapes"))
    points = get_nodes_with_coordinates(
        read_table(spark, data_dir, "planet")
    ).selectExpr(
        "id",
        "lon",
        "lat",
        "float(double(lat)) AS lat_float",
        "float(double(lon)) AS lon_float",
    )
    with_exact_geoid = grid.locate(points).withColumnRenamed("geoid", "geoid_exact")
    with_both_geoids = grid.locate(
        with_exact_geoid, "lon_float", "lat_float"
    ).withColumnRenamed("geoid", "geoid_narrowed")
    return with_both_geoids.filter("NOT geoid_exact <=> geoid_narrowed").drop(
        "lon", "lat"
    )


def state_county_facility_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count medical facilities of each kind per county, per state and across all counties."""
    facilities = _assign_counties(
        facility_points(read_table(spark, data_dir, "planet")), data_dir
    )
    per_county = facilities.groupBy("statefp", "geoid").agg(*counts_by_kind())
    count_cols = per_county.columns[2:]
    area_names = union_all(
        read_table(spark, data_dir, f"{level}_shapes").selectExpr(
            f"'{level}' AS level", "geoid AS area_id", "name"
        )
        for level in ("county", "state")
    )
    totals = _roll_up_counties(
        per_county,
        [f"coalesce(sum({col_name}), 0) AS {col_name}" for col_name in count_cols],
    )
    return totals.join(area_names, ["level", "area_id"], "left").select(
        "level", "area_id", "name", *count_cols
    )


def county_facility_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute medical facilities per 1,000 square kilometres for each county, and flag counties with a hospital."""
    counties = read_table(spark, data_dir, "county_shapes")
    facilities = assign_region(
        facility_points(read_table(spark, data_dir, "planet")), counties
    )
    areas = project_albers(counties).select(
        "geoid", (planar_area() / 1e6).alias("area_km2")
    )
    county_stats = join_region_measures(
        areas, facilities.groupBy("geoid").agg(*counts_by_kind()), how="left"
    )
    return county_stats.fillna(0, ["facilities", "hospitals"]).selectExpr(
        "geoid",
        "facilities",
        "hospitals > 0 AS has_hospital",
        "area_km2",
        "try_divide(1000 * facilities, area_km2) AS per_1000_km2",
    )


def county_facility_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a hot spot z-score per county from the medical facility counts of the county and its neighbours."""
    counties = read_table(spark, data_dir, "county_shapes")
    facilities = assign_region(
        facility_points(read_table(spark, data_dir, "planet")), counties
    )
    counts = join_region_measures(
        counties.select("geoid"),
        count_by_region(facilities, name="facilities"),
        how="left",
    )
    return compute_hot_spot_scores(
        counts.fillna(0), find_adjacent_pairs(counties), "facilities"
    )


def tract_facility_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count medical facilities per tract, reading the tract layer from multiple zipped shapefiles.

    Each facility is assigned to the first containing tract by file name and record ordinal, so duplicate archives do
    not cause double counting. Unreadable archives and corrupt records are skipped and listed in
    ``<output>/unreadable_archives``.
    """
    archives = read_table(spark, data_dir, "boundary_archives").filter(
        "layer = 'tract'"
    )
    decoded, metrics = materialize_with_metrics(
        decode_archives(archives), unreadable=count("problem")
    )
    report_path = f"{resolve_output_dir(spark, output)}/unreadable_archives"
    write_table(get_decode_errors(decoded), report_path)
    if metrics["unreadable"]:
        log.warning(
            "Skipping %d unreadable tract archives or records; see %s",
            metrics["unreadable"],
            report_path,
        )
    tracts = get_valid_records(decoded)
    facilities = facility_points(read_table(spark, data_dir, "planet"))
    tract_facilities = assign_region(
        facilities, tracts, order_by=["file_name", "ordinal"]
    )
    counts = (
        tract_facilities.groupBy("geoid")
        .agg(*counts_by_kind())
        .select("geoid", "facilities", "hospitals")
    )
    return join_region_measures(
        tracts.select("geoid").distinct(), counts, how="left"
    ).fillna(0)


def county_top_amenities(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return each county's most frequent amenity values, including ties, with their share of its amenity nodes."""
    amenities = get_nodes_with_coordinates(
        read_table(spark, data_dir, "planet")
    ).withColumn("amenity", tag("amenity"))
    county_amenities = assign_region(
        amenities.filter("amenity IS NOT NULL"),
        read_table(spark, data_dir, "county_shapes"),
    )
    counts = materialize(
        county_amenities.groupBy("geoid", "amenity").agg(count("*").alias("nodes"))
    )
    # Spark applies the rank limit per task before the shuffle, so a high-cardinality county is not shuffled in full.
    rank = F.rank().over(Window.partitionBy("geoid").orderBy(desc("nodes")))
    top_amenities = counts.withColumn("rank", rank).filter(col("rank") <= top)
    totals = counts.groupBy("geoid").agg(F.sum("nodes").alias("all_nodes"))
    return top_amenities.join(totals, "geoid").selectExpr(
        "geoid", "amenity", "nodes", "rank", "nodes / all_nodes AS share"
    )


def approx_county_node_counts(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate each county's node count from a deterministic sample that depends only on the seed and node ids."""
    counties = read_table(spark, data_dir, "county_shapes")
    sample = get_nodes_with_coordinates(read_table(spark, data_dir, "planet")).filter(
        uniform_draw(seed) < 1 / one_in
    )
    counts = count_by_region(assign_region(sample, counties), name="sampled")
    all_county_counts = join_region_measures(
        counties.select("geoid"), counts, how="left"
    ).fillna(0)
    return all_county_counts.withColumn("estimate", col("sampled") * one_in)


def approx_editors_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nodes and estimate their distinct last editors per county, per state and across all counties.

    Builds one fixed-size HyperLogLog sketch of editors per county and merges them for the state and total levels.
    """
    county_nodes = _assign_counties(
        get_nodes_with_coordinates(read_table(spark, data_dir, "planet")), data_dir
    )
    per_county = county_nodes.groupBy("statefp", "geoid").agg(
        count("*").alias("nodes"), hll_sketch_agg("uid", _SKETCH_BITS).alias("sketch")
    )
    editors_expr = "coalesce(hll_sketch_estimate(hll_union_agg(sketch)), 0) AS editors"
    return _roll_up_counties(
        per_county, ["coalesce(sum(nodes), 0) AS nodes", editors_expr]
    )


def _assign_counties(points: DataFrame, data_dir: str) -> DataFrame:
    return assign_region(
        points,
        read_table(points.sparkSession, data_dir, "county_shapes"),
        ["geoid", "statefp"],
    )


def _roll_up_counties(per_county: DataFrame, agg_exprs: list[str]) -> DataFrame:
    """Aggregate by ``level`` and ``area_id`` for each county and state, plus a grand total row even for empty input."""
    counties = materialize(per_county).filter("geoid IS NOT NULL")
    areas = counties.selectExpr(
        "*", "stack(2, 'county', geoid, 'state', statefp) AS (level, area_id)"
    )
    grand_total = counties.selectExpr(
        "'total' AS level", "'all' AS area_id", *agg_exprs
    )
    return (
        areas.groupBy("level", "area_id")
        .agg(*map(expr, agg_exprs))
        .unionByName(grand_total)
    )
