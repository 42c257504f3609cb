"""Streaming job that ranks countries by their highest recorded temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr
from pyspark.sql.streaming import StreamingQuery

from mapgrove.session import resolve_output_dir
from mapgrove.sources.keyed_table import KeyedTable
from mapgrove.streaming.arrivals import FileStreamSource, finish, replay_table


def open_records_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "country string, readings bigint, max_temperature int, record_id bigint, country_rank int"
    return KeyedTable(spark, f"{folder}/records", schema, ["country"])


def track_records(readings: FileStreamSource, folder: str) -> StreamingQuery:
    """Maintain each country's distinct reading count, maximum temperature and rank in the ``records`` table."""
    table = open_records_table(readings.spark, folder)

    def write_batch(batch_df: DataFrame, token: str) -> bool:
        rank = F.rank().over(Window.orderBy(desc("max_temperature")))
        return table.replace(batch_df.withColumn("country_rank", rank), token)

    country_stats = (
        readings.read("readings")
        .select("id", "country", "temperature")
        .dropna()
        .dropDuplicates(["id"])
        .groupBy("country")
        .agg(
            count("*").alias("readings"),
            F.max("temperature").alias("max_temperature"),
            expr("min(struct(-bigint(temperature), id)).id AS record_id"),
        )
    )
    return readings.start_storing(
        country_stats, "complete", write_batch, f"{table.path}/_checkpoint"
    )


def stream_temperature_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay the readings as a stream, and return the stored ranking of countries by maximum temperature."""
    folder = resolve_output_dir(spark, output)
    finish(
        track_records(
            replay_table(spark, data_dir, "readings", folder, state_partitions), folder
        )
    )
    return open_records_table(spark, folder).read()
