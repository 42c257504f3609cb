"""Scalability utilities: durable intermediate tables, size-checked broadcasts and skew-resistant joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count, desc, struct

from mapgrove.sources.stages import write_stage

BROADCAST_BYTES = 128 * 2**20
TASK_BYTES = 64 * 2**20
HOT_GROUPS = 10_000

# Estimated size of a number or short string in a broadcast hash table.
BYTES_PER_VALUE = 40


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back.

    The table survives executor loss and truncates the lineage of iterative jobs. Unlike a row-based checkpoint, it
    supports column pruning and gives the optimizer its actual size. ``sources.stages`` handles cleanup.
    """
    return write_stage(df)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized, metrics = materialize_with_metrics(df, rows=count("*"))
    return materialized, metrics["rows"]


def fits_broadcast(size_bytes: float) -> bool:
    return size_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, size_bytes: float) -> DataFrame:
    """Hint a broadcast join if ``size_bytes`` is within the threshold, and a sort-merge join otherwise.

    Without a hint, Spark relies on the size of the source files, which is a poor estimate for a derived table.
    """
    return broadcast(df) if fits_broadcast(size_bytes) else df.hint("merge")


def estimate_partition_count(spark: SparkSession, size_bytes: float) -> int:
    """Return a partition count that uses every core and limits each partition to roughly ``TASK_BYTES``."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / TASK_BYTES)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few input splits across all cores. Large inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def left_join_large_table(
    rows: DataFrame, large_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join ``rows`` with a table that may be far larger.

    Spark cannot broadcast the left side of a left join. If ``rows`` is small enough, its join keys are broadcast in a
    semi-join that filters the large table during the scan, so only matching rows are shuffled.
    """
    rows, row_count = materialize_with_count(rows)
    if fits_broadcast(row_count * BYTES_PER_VALUE * len(on)):
        large_df = large_df.join(broadcast(rows.select(*on)), list(on), "left_semi")
    return rows.join(large_df, list(on), "left")


def join_skewed_groups(
    rows: DataFrame, groups: DataFrame, on: Sequence[str], size: str
) -> DataFrame:
    """Join each row to its group's columns, handling skew in the join key.

    ``groups`` has one row per value of ``on``, including nulls, and ``size`` names its row count column. If it is
    small, it is broadcast in full. Otherwise only the ``HOT_GROUPS`` largest groups are broadcast, so their rows are
    never shuffled. The rest use a shuffle join, in which no key holds more than ``1 / HOT_GROUPS`` of all input rows.
    """
    value_columns = [name for name in groups.columns if name not in on]
    groups, group_count = materialize_with_count(
        groups.select(struct(*on).alias("_group"), *value_columns)
    )
    keyed = rows.withColumn("_group", struct(*on))
    if fits_broadcast(group_count * BYTES_PER_VALUE * (len(on) + len(value_columns))):
        return keyed.join(broadcast(groups), "_group").drop("_group")
    hot_groups = broadcast(
        materialize(groups.orderBy(desc(size), "_group").limit(HOT_GROUPS))
    )
    non_skewed = keyed.join(hot_groups, "_group", "left_anti").join(groups, "_group")
    return keyed.join(hot_groups, "_group").unionByName(non_skewed).drop("_group")
