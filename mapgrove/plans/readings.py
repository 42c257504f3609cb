"""Jobs that rank and label stored temperature readings."""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, row_number

from mapgrove.functions import clock
from mapgrove.functions.signs import reading_sign
from mapgrove.operators.ordered import rank_within_group, get_top_k_by_rank
from mapgrove.operators.scaling import join_skewed_groups, materialize
from mapgrove.sources.tables import read_table

REPORT_MOMENT = datetime(2025, 1, 1, 6, 30, tzinfo=ZoneInfo("UTC"))


def temperature_rank_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank readings by ascending temperature within each country."""
    readings = read_table(spark, data_dir, "readings").select(
        "id", "country", "temperature", "uuid"
    )
    return rank_within_group(readings, "country", "temperature")


def top_ranked_readings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` readings by within-country rank, numbered from 1; this favours the largest country."""
    readings = read_table(spark, data_dir, "readings").select(
        "id", "country", "temperature"
    )
    top_readings = get_top_k_by_rank(
        rank_within_group(readings, "country", "temperature"), k
    )
    return (
        top_readings.agg(
            expr(
                "sort_array(collect_list(struct(-rank AS falling, id, country, temperature))) AS lines"
            )
        )
        .selectExpr("posexplode(lines) AS (place, line)")
        .selectExpr(
            "place + 1 AS position",
            "line.id",
            "line.country",
            "line.temperature",
            "-line.falling AS rank",
        )
    )


def hottest_readings_per_country(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Return each country's ``top`` hottest readings after deduplication, including ties.

    Only readings at a country's ``top`` highest distinct temperatures can qualify, so only those are deduplicated.
    """
    readings = (
        read_table(spark, data_dir, "readings")
        .select("id", "country", "temperature")
        .dropna()
    )
    temperature_rank = row_number().over(
        Window.partitionBy("country").orderBy(desc("temperature"))
    )
    top_temperatures = (
        readings.groupBy("country", "temperature")
        .count()
        .withColumn("place", temperature_rank)
        .filter(f"place <= {top}")
    )
    candidates = join_skewed_groups(
        readings, top_temperatures, ["country", "temperature"], size="count"
    )
    return rank_within_group(
        materialize(candidates.select(readings.columns).distinct()),
        descending=True,
        top=top,
    )


def label_readings(readings: DataFrame, moment: datetime | None = None) -> DataFrame:
    """Return each reading's sign label and the run timestamp.

    The timestamp is ``moment`` in its own time zone, or the current time in the session time zone.
    """
    has_zone_info = moment is not None and isinstance(moment.tzinfo, ZoneInfo)
    date, timestamp, zone_name = clock.run_timestamp_columns(
        moment, moment.tzinfo.key if has_zone_info else None
    )
    return readings.select(
        "id",
        reading_sign().alias("calculation"),
        date.alias("run_date"),
        timestamp.alias("run_timestamp"),
        zone_name.alias("run_zone"),
    )


def reading_sign_labels(
    spark: SparkSession, data_dir: str, moment: datetime | None = REPORT_MOMENT
) -> DataFrame:
    """Label every stored reading by the sign of its calculated value, timestamped with ``moment`` (now if None)."""
    return label_readings(read_table(spark, data_dir, "readings"), moment)


def reading_zone_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC offset and epoch seconds for each reading's local time; null if the time or zone is invalid."""
    readings = read_table(spark, data_dir, "readings").select(
        "id",
        clock.parse_local_timestamp("wall_clock").alias("local"),
        clock.resolve_timezone(spark, "zone_name").alias("zone"),
    )
    offsets = readings.select(
        "id",
        clock.utc_offset_seconds("local", "zone").alias("offset_seconds"),
        clock.local_epoch_seconds("local").alias("local_seconds"),
    )
    return offsets.distinct().select(
        "id",
        "offset_seconds",
        clock.offset_text("offset_seconds").alias("offset_text"),
        expr("local_seconds - offset_seconds AS epoch_seconds"),
    )
