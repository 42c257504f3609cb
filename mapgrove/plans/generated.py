"""Jobs on synthetic data, with row counts based on the stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mapgrove.operators.ordered import rank_within_group, get_top_k_by_rank
from mapgrove.sources.sinks import preview
from mapgrove.sources.synthetic import (
    generate_classification_table,
    register_functions,
    generate_readings,
    add_reading_details,
)
from mapgrove.sources.tables import read_table


def synthetic_ranking(
    spark: SparkSession,
    n: int = 2,
    seed: int = 10,
    big_seed: int = 50,
    moment: datetime | None = None,
) -> DataFrame:
    """Generate ``n`` readings, rank them by temperature within each country and print the 20 with the highest rank."""
    ranked = rank_within_group(
        generate_readings(spark, n, seed), "country", "temperature"
    )

    def add_detail_columns(df: DataFrame) -> DataFrame:
        with_details = add_reading_details(df, seed, big_seed, moment)
        return with_details.select(*with_details.drop("rank").columns, "rank")

    preview(
        add_detail_columns(get_top_k_by_rank(ranked)),
        "The generated readings of highest rank within their country:",
    )
    return add_detail_columns(ranked)


def synthetic_temperature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate, label and rank synthetic readings, matching the row count of the ``readings`` table."""
    return synthetic_ranking(spark, read_table(spark, data_dir, "readings").count())


def random_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five random-value SQL functions and use them to generate one row per distinct reading id."""
    register_functions(spark)
    return spark.sql(
        """
        SELECT id, randomUUID() AS uuid, randomUUID() AS second_uuid, randomString() AS words,
               randomCountry() AS country, randomTemperature() AS temperature, strangeOffset() AS strange_offset
        FROM {ids}""",
        ids=read_table(spark, data_dir, "readings").select("id").distinct(),
    )


def classification_table_generate(
    spark: SparkSession, data_dir: str, features: int = 50, seed: int = 0
) -> DataFrame:
    """Generate a binary classification dataset, matching the row count of the ``labeled_points`` table."""
    return generate_classification_table(
        spark, read_table(spark, data_dir, "labeled_points").count(), features, seed
    )
