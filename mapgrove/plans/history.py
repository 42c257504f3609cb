"""Edit history jobs: point-in-time snapshots, facility change events and incremental updates."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lead,
    lit,
    nullif,
    regexp_extract,
    sequence,
    when,
)

from mapgrove.functions.clock import utc_year
from mapgrove.functions.tags import first_matching_value, tag
from mapgrove.operators.entities import (
    ENTITY_KEY,
    nodes,
    ref_count,
    explode_way_vertices,
    ways,
    filter_by_tags,
)
from mapgrove.operators.region_counts import RegionCounts
from mapgrove.operators.regions import assign_region
from mapgrove.operators.scaling import (
    left_join_large_table,
    materialize,
    materialize_with_count,
)
from mapgrove.operators.versions import (
    join_as_of,
    get_latest_versions,
    get_snapshot_as_of,
    get_edits_to_upsert,
    add_previous_value,
)
from mapgrove.operators.way_lines import LINE_TYPE, rebuild_edited_way_lines, way_lines
from mapgrove.session import resolve_output_dir
from mapgrove.sources.keyed_table import KeyedTable
from mapgrove.sources.sinks import write_table
from mapgrove.sources.stages import release_stages
from mapgrove.sources.tables import SCHEMAS, read_table

DEFAULT_MOMENT = datetime(2022, 1, 1, tzinfo=UTC)


def planet_history_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the history into the snapshot at ``<output>/planet`` and return each visible entity's merge action.

    The first run loads the snapshot. Every run then writes only edits newer than the stored rows, so the merge is
    idempotent. Deleted entities are kept as invisible tombstones, which prevents older edits from restoring them.
    """
    schema = f"{SCHEMAS['planet']}, action string"
    table = KeyedTable(
        spark, f"{resolve_output_dir(spark, output)}/planet", schema, ENTITY_KEY
    )
    table.replace(
        read_table(spark, data_dir, "planet").withColumn("action", lit("kept")),
        token="snapshot",
    )
    _merge_if_not_empty(
        table,
        get_edits_to_upsert(
            table.read(), read_table(spark, data_dir, "planet_history")
        ),
    )
    return (
        table.read()
        .filter("visible")
        .select(*_entity_summary_columns("amenity"), "action")
    )


def way_edit_propagation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Propagate history edits to the way lines at ``<output>/way_lines`` and return the areas to redraw.

    Returns each way whose line differs from the snapshot, with the bounding box of the old and new lines. The first run
    loads the snapshot's lines. Every run then upserts only changed lines; a deleted way is stored as an empty line.
    """
    planet = read_table(spark, data_dir, "planet")
    table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, output)}/way_lines",
        f"way_id bigint, line {LINE_TYPE}",
        ["way_id"],
    )
    if not table.has("snapshot"):
        table.replace(way_lines(ways(planet), planet), "snapshot")
    edited_lines = materialize(
        rebuild_edited_way_lines(
            planet,
            get_edits_to_upsert(planet, read_table(spark, data_dir, "planet_history")),
        )
    )

    def get_changed_lines(baseline: DataFrame) -> DataFrame:
        joined = left_join_large_table(
            edited_lines, baseline.withColumnRenamed("line", "before"), ["way_id"]
        )
        return joined.withColumn("before", expr("coalesce(before, array())")).filter(
            "line != before"
        )

    _merge_if_not_empty(table, get_changed_lines(table.read()).select("way_id", "line"))
    return get_changed_lines(table.read_commit(table.commits()[0])).selectExpr(
        "way_id",
        "cause",
        "size(before) AS points_before",
        "size(line) AS points_after",
        "array_min(concat(before, line).lon) AS west",
        "array_min(concat(before, line).lat) AS south",
        "array_max(concat(before, line).lon) AS east",
        "array_max(concat(before, line).lat) AS north",
    )


def county_counts_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored county counts of medical nodes from the history, without a full recount."""
    planet = read_table(spark, data_dir, "planet")
    counties = read_table(spark, data_dir, "county_shapes")
    counts = RegionCounts(resolve_output_dir(spark, output), planet, counties)
    counts.apply(read_table(spark, data_dir, "planet_history"))
    return counts.read()


def map_snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    moment: datetime = DEFAULT_MOMENT,
) -> DataFrame:
    """Rebuild the snapshot as of ``moment`` and write it to ``<output>/planet.parquet`` as input for other jobs."""
    snapshot = get_snapshot_as_of(read_table(spark, data_dir, "planet_history"), moment)
    stored = write_table(
        snapshot, f"{resolve_output_dir(spark, output)}/planet.parquet"
    )
    return stored.select(*_entity_summary_columns("amenity", "name"))


def facility_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions at which an entity became a medical facility, changed its kind or stopped being one."""
    versions = read_table(spark, data_dir, "planet_history").select(
        *ENTITY_KEY,
        "version",
        "edited_at",
        when(col("visible"), first_matching_value()).alias("new_kind"),
    )
    facility_keys = (
        versions.filter("new_kind IS NOT NULL").select(ENTITY_KEY).distinct()
    )
    facility_versions = versions.distinct().join(
        materialize(facility_keys), ENTITY_KEY, "left_semi"
    )
    event_expr = "CASE WHEN old_kind IS NULL THEN 'opened' WHEN new_kind IS NULL THEN 'closed' ELSE 'retyped' END AS event"
    return (
        add_previous_value(facility_versions, "new_kind", "old_kind")
        .filter("NOT old_kind <=> new_kind")
        .selectExpr(
            *ENTITY_KEY, "version", "edited_at", event_expr, "old_kind", "new_kind"
        )
    )


def county_facilities_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's year-end count of medical nodes and its net change for every year in the history.

    Each node version contributes +1 to its county in the year it takes effect and -1 in the year it is superseded.
    A running total of these deltas avoids generating one row per node per year.
    """
    history = read_table(spark, data_dir, "planet_history").withColumn(
        "year", utc_year("edited_at")
    )
    first_year, last_year = history.agg(F.min("year"), F.max("year")).first()
    versions = nodes(history).withColumn(
        "counts", col("visible") & first_matching_value().isNotNull()
    )
    facility_ids = materialize(versions.filter("counts").select("id").distinct())
    latest_per_year = get_latest_versions(
        versions.select("id", "year", "version", "counts", "lon", "lat"), ["id", "year"]
    )
    node_window = Window.partitionBy("id").orderBy("year")
    validity_intervals = (
        latest_per_year.join(facility_ids, "id", "left_semi")
        .withColumn("highest", F.max("version").over(node_window))
        .filter("version = highest")
        .withColumn("replaced", lead("year").over(node_window))
        .filter("counts")
    )
    deltas = assign_region(
        validity_intervals, read_table(spark, data_dir, "county_shapes")
    ).selectExpr("geoid", "stack(2, year, 1, replaced, -1) AS (year, step)")
    net_changes = materialize(
        deltas.groupBy("geoid", "year").agg(F.sum("step").alias("net_change"))
    ).dropna()
    all_years = explode(sequence(lit(first_year or 0), lit(last_year or 0))).alias(
        "year"
    )
    county_years = (
        net_changes.select("geoid")
        .distinct()
        .select("geoid", all_years)
        .join(net_changes, ["geoid", "year"], "left")
    )
    running_total = F.sum("net_change").over(
        Window.partitionBy("geoid").orderBy("year")
    )
    return county_years.fillna(0).select(
        "geoid", "year", running_total.alias("facilities"), "net_change"
    )


def way_geometry_at_edit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of every visible way version, with node coordinates as of that version's edit time."""
    history = read_table(spark, data_dir, "planet_history")
    way_versions = (
        ways(history)
        .filter("visible")
        .select("id", "version", "edited_at", "nds")
        .distinct()
    )
    vertices = explode_way_vertices(
        way_versions, col("version").alias("way_version"), "edited_at"
    )
    node_versions = nodes(history).selectExpr(
        "id AS node_id",
        "edited_at",
        "version",
        "if(visible, lat, NULL) AS lat",
        "if(visible, lon, NULL) AS lon",
    )
    return join_as_of(vertices, node_versions, "node_id", "node").selectExpr(
        "way_id",
        "way_version",
        "position",
        "node_id",
        "node.version AS node_version",
        "node.lat",
        "node.lon",
    )


def facility_edits_by_software(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count medical facility versions, entities, changesets and editors by editing software and year."""
    edits = (
        filter_by_tags(read_table(spark, data_dir, "planet_history").filter("visible"))
        .select(
            *ENTITY_KEY,
            "version",
            "changeset",
            "uid",
            utc_year("edited_at").alias("year"),
        )
        .distinct()
    )
    software_name = regexp_extract(tag("created_by"), "^ *([^ /]*)", 1)
    changesets = read_table(spark, data_dir, "changesets").select(
        col("id").alias("changeset"), nullif(software_name, lit("")).alias("software")
    )
    return (
        edits.join(changesets, "changeset", "left")
        .fillna({"software": "unknown"})
        .groupBy("software", "year")
        .agg(
            count("*").alias("versions"),
            count_distinct(*ENTITY_KEY).alias("entities"),
            count_distinct("changeset").alias("changesets"),
            count_distinct("uid").alias("editors"),
        )
    )


def _merge_if_not_empty(table: KeyedTable, rows: DataFrame) -> None:
    """Upsert ``rows`` unless empty, so that no-op runs add no commits that count towards compaction."""
    rows, row_count = materialize_with_count(rows)
    if row_count:
        table.upsert(rows, token=f"merge-{uuid.uuid4().hex}")
    release_stages(rows)


def _entity_summary_columns(*tag_keys: str) -> list[Column | str]:
    tag_columns = (tag(key).alias(key) for key in tag_keys)
    return [
        *ENTITY_KEY,
        "version",
        "edited_at",
        "lat",
        "lon",
        *tag_columns,
        ref_count().alias("ref_count"),
    ]
