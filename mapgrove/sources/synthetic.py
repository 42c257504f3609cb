"""Synthetic tables of any size that are reproducible across clusters, and SQL functions that generate values."""

from __future__ import annotations

import random
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, when

from mapgrove.functions import draws
from mapgrove.functions.clock import (
    format_offset_sql,
    run_timestamp_columns,
    utc_offset_seconds_sql,
)
from mapgrove.functions.signs import reading_sign
from mapgrove.operators.scaling import estimate_partition_count

# Locations, temperature range and text length for generated readings.
COUNTRIES = (
    "China",
    "Japan",
    "Korea",
    "Russia",
    "Austria",
    "India",
    "Singapore",
    "Nigeria",
    "Germany",
    "Sweden",
    "London",
    "Rwanda",
    "United States",
    "Mexico",
    "Peru",
)
LOWEST_TEMPERATURE, HIGHEST_TEMPERATURE = -88, 134
WORD_LENGTH = 100

# A local time that predates standard time. Its UTC offset shows which time zone rules the cluster's JVM uses.
PROBE_ZONE = "America/Los_Angeles"
PROBE_WALL_CLOCK = "1883-11-10 00:00:00"

_PROBE_OFFSET_SQL = format_offset_sql(
    utc_offset_seconds_sql(f"TIMESTAMP_NTZ '{PROBE_WALL_CLOCK}'", f"'{PROBE_ZONE}'")
)
_BYTES_PER_READING = 300
_CLUSTER_SPREAD = 0.6
_LABEL_NOISE_FRACTION = 0.01


def generate_readings(
    spark: SparkSession, num_rows: int = 2, seed: int = 10
) -> DataFrame:
    """Generate ``num_rows`` readings with a 0-based ``id``, a random ``country`` and a random ``temperature``."""
    return spark.range(
        0, num_rows, 1, estimate_partition_count(spark, num_rows * _BYTES_PER_READING)
    ).select(
        "id",
        draws.random_choice(COUNTRIES, seed).alias("country"),
        draws.random_int(LOWEST_TEMPERATURE, HIGHEST_TEMPERATURE, seed).alias(
            "temperature"
        ),
    )


def add_reading_details(
    readings: DataFrame,
    seed: int = 10,
    big_seed: int = 50,
    run_time: datetime | None = None,
) -> DataFrame:
    """Add noise, payload, sign label and run timestamp columns.

    The random values are derived from the ID, so these columns can be added last. ``big_seed`` seeds ``biguniform``
    and ``bignormal``; ``seed`` seeds the other random columns.
    """
    date, timestamp, timezone = run_timestamp_columns(run_time)
    with_random_columns = readings.select(
        "*",
        draws.uniform_draw(seed).alias("uniform"),
        draws.uniform_draw(big_seed).alias("biguniform"),
        draws.normal_draw(seed).alias("normal"),
        draws.normal_draw(big_seed).alias("bignormal"),
        draws.random_uuid(seed).alias("uuid"),
        draws.random_letters(WORD_LENGTH, seed).alias("words"),
    )
    return with_random_columns.withColumns(
        {
            "date": date,
            "timestamp": timestamp,
            "calculation": reading_sign(),
            "timezone": timezone,
            "strange_offset": expr(_PROBE_OFFSET_SQL),
        }
    )


def generate_classification_table(
    spark: SparkSession, num_rows: int = 100_000, features: int = 50, seed: int = 0
) -> DataFrame:
    """Generate a binary classification dataset with an ``id``, a ``label`` of 0 or 1 and a ``features`` array.

    Features 0 and 1 are informative: they form four equal-sized Gaussian clusters centred at (-1 or 1, -1 or 1), two
    per label. Features 2 and 3 are fixed linear combinations of those two, and the rest are noise. 1% of the labels
    are assigned at random.
    """
    if features < 4:
        raise ValueError("The table needs at least four features.")
    has_random_label = draws.uniform_draw(seed) < _LABEL_NOISE_FRACTION
    signal_df = spark.range(
        0, num_rows, 1, estimate_partition_count(spark, num_rows * features * 8)
    ).select(
        "id",
        when(has_random_label, draws.random_int(0, 1, seed))
        .otherwise(expr("int(id % 2)"))
        .alias("label"),
        (
            expr("id % 2 * 2 - 1") + _CLUSTER_SPREAD * draws.normal_draw(seed, stream=0)
        ).alias("first"),
        (
            expr("id div 2 % 2 * 2 - 1")
            + _CLUSTER_SPREAD * draws.normal_draw(seed, stream=1)
        ).alias("second"),
    )
    rng = random.Random(seed)
    weights = [rng.choice((-1, 1)) * rng.uniform(0.2, 1) for _ in range(4)]
    redundant_cols = [
        expr(f"{a}D * first + {b}D * second") for a, b in (weights[:2], weights[2:])
    ]
    noise_cols = [
        draws.normal_draw(seed, stream=feature) for feature in range(4, features)
    ]
    return signal_df.select(
        "id",
        "label",
        array("first", "second", *redundant_cols, *noise_cols).alias("features"),
    )


def register_functions(spark: SparkSession) -> None:
    """Register five zero-argument SQL functions that generate values. The random ones resample on every call.

    The functions are ``randomUUID``, ``randomString``, ``randomCountry``, ``randomTemperature`` and ``strangeOffset``.
    As SQL UDFs, they are inlined into the caller's query plan and need no Python worker.
    """
    countries_sql = ", ".join(f"'{country}'" for country in COUNTRIES)
    num_temperatures = HIGHEST_TEMPERATURE - LOWEST_TEMPERATURE + 1
    function_bodies = {
        "randomUUID": "uuid()",
        "randomString": draws.fresh_letters_sql(WORD_LENGTH),
        "randomCountry": f"get(array({countries_sql}), int(rand() * {len(COUNTRIES)}))",
        "randomTemperature": f"int(rand() * {num_temperatures}) + ({LOWEST_TEMPERATURE})",
        "strangeOffset": _PROBE_OFFSET_SQL,
    }
    for name, body in function_bodies.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}() RETURN {body}")
