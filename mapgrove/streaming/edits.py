"""Streaming jobs over map edits, which may be late, duplicated or out of order.

No job sets a watermark, so late edits are never dropped. Any state is limited to a few numbers per node or edit and is
stored in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from mapgrove.functions.clock import utc_date
from mapgrove.functions.tags import (
    FACILITY_COUNT_COLUMNS,
    has_tag,
    first_matching_value,
    tag,
)
from mapgrove.operators.entities import ENTITY_KEY, nodes
from mapgrove.operators.region_grid import build_region_grid
from mapgrove.operators.scaling import materialize
from mapgrove.operators.versions import get_latest_versions
from mapgrove.session import resolve_output_dir
from mapgrove.sources.keyed_table import KeyedTable
from mapgrove.sources.tables import SCHEMAS, read_table
from mapgrove.streaming.arrivals import FileStreamSource, finish, replay_table


def open_entities_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/entities",
        SCHEMAS["planet_history"],
        ENTITY_KEY,
        version="version",
    )


def open_daily_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "day date, type string, edits bigint, created bigint, deleted bigint, medical bigint"
    return KeyedTable(spark, f"{folder}/daily_counts", schema, ["day", "type"])


def open_county_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "geoid string, hospitals bigint, doctors bigint, clinics bigint, facilities bigint"
    return KeyedTable(spark, f"{folder}/county_counts", schema, ["geoid"])


def track_latest_entities(edits: FileStreamSource, folder: str) -> StreamingQuery:
    """Start a query that upserts the latest version of each entity into the ``entities`` table.

    Each batch writes only the entities it contains. The table keeps the highest version, so the query is stateless.
    """
    table = open_entities_table(edits.spark, folder)

    def upsert_batch(batch_df: DataFrame, token: str) -> bool:
        return table.upsert(get_latest_versions(batch_df), token)

    return edits.start_storing(
        edits.read("planet_history"),
        "append",
        upsert_batch,
        f"{table.path}/_checkpoint",
    )


def track_daily_counts(edits: FileStreamSource, folder: str) -> StreamingQuery:
    """Start a query that upserts deduplicated edit counts per UTC day and type into the ``daily_counts`` table.

    A late edit updates the counts for the day it was made.
    """
    is_medical = (col("visible") & has_tag()).alias("is_medical")
    counts = (
        edits.read("planet_history")
        .select(
            *ENTITY_KEY,
            "version",
            "visible",
            utc_date("edited_at").alias("day"),
            is_medical,
        )
        .dropDuplicates([*ENTITY_KEY, "version"])
        .groupBy("day", "type")
        .agg(
            expr("count(*) AS edits"),
            expr("count_if(version = 1) AS created"),
            expr("count_if(NOT visible) AS deleted"),
            expr("count_if(is_medical) AS medical"),
        )
    )
    table = open_daily_counts_table(edits.spark, folder)
    return edits.start_storing(
        counts, "update", table.upsert, f"{table.path}/_checkpoint"
    )


def start_county_counts_stream(
    edits: FileStreamSource, counties: DataFrame, folder: str
) -> StreamingQuery:
    """Start a query that maintains the number of medical nodes per county in the ``county_counts`` table.

    Moved, retagged and deleted nodes are retracted from the counts. The query keeps every node's latest version in
    state, but emits only the few nodes that have ever been medical. These are assigned to a county and upserted into
    the ``facilities`` table, which later batches use to compute retractions.
    """
    grid = build_region_grid(counties).stored()
    facilities = KeyedTable(
        edits.spark,
        f"{folder}/facilities",
        "id bigint, amenity string, geoid string",
        ["id"],
    )
    counts = open_county_counts_table(edits.spark, folder)

    def write_batch(batch_df: DataFrame, token: str) -> bool:
        # Write the counts first, because the retractions depend on the facilities table as it was before this batch.
        current = materialize(grid.locate(batch_df).drop("lon", "lat"))
        previous = facilities.read().join(current, "id", "left_semi")
        deltas = (
            current.withColumn("step", lit(1))
            .unionByName(previous.withColumn("step", lit(-1)))
            .dropna()
        )
        delta_exprs = (
            f"if(amenity = '{amenity}', step, 0) AS {column}"
            for amenity, column in FACILITY_COUNT_COLUMNS.items()
        )
        combined = counts.read().unionByName(
            deltas.selectExpr("geoid", *delta_exprs, "step AS facilities")
        )
        totals = combined.groupBy("geoid").agg(
            *(F.sum(name).alias(name) for name in combined.columns[1:])
        )
        counts.replace(totals.filter("facilities > 0"), token)
        facilities.upsert(current, token)
        return True

    versions = nodes(edits.read("planet_history")).withColumn(
        "amenity", when(col("visible"), first_matching_value())
    )
    node_states = versions.groupBy("id").agg(
        expr(
            "max_by(if(amenity IS NULL, NULL, struct(amenity, lon, lat)), version) AS newest"
        ),
        expr("any(amenity IS NOT NULL) AS was_medical"),
    )
    changes = node_states.filter("was_medical").select("id", "newest.*")
    return edits.start_storing(
        changes, "update", write_batch, f"{counts.path}/_checkpoint"
    )


def stream_latest_entities(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay the history as a stream, and return the stored table of each entity's latest version."""
    folder = resolve_output_dir(spark, output)
    finish(
        track_latest_entities(
            replay_table(spark, data_dir, "planet_history", folder, state_partitions),
            folder,
        )
    )
    entities = (
        open_entities_table(spark, folder).read().withColumn("amenity", tag("amenity"))
    )
    return entities.select(
        *ENTITY_KEY, "version", "visible", "edited_at", "lat", "lon", "amenity"
    )


def stream_daily_edit_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay the history as a stream, and return the stored counts of edits per day and type."""
    folder = resolve_output_dir(spark, output)
    finish(
        track_daily_counts(
            replay_table(spark, data_dir, "planet_history", folder, state_partitions),
            folder,
        )
    )
    return open_daily_counts_table(spark, folder).read()


def stream_county_facility_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay the history as a stream, and return the stored counts of medical nodes per county."""
    folder = resolve_output_dir(spark, output)
    edits = replay_table(spark, data_dir, "planet_history", folder, state_partitions)
    finish(
        start_county_counts_stream(
            edits, read_table(spark, data_dir, "county_shapes"), folder
        )
    )
    return open_county_counts_table(spark, folder).read()
