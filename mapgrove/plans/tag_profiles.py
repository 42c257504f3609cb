"""Profile OSM tags to help choose which keys and values an extraction should filter on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, xxhash64

from mapgrove.operators.scaling import materialize_with_metrics
from mapgrove.sources.tables import read_table


def tag_key_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity count, distinct value count and most frequent value for each entity type and tag key."""
    value_counts = (
        _read_tag_entries(spark, data_dir)
        .groupBy("type", "tag_key", "tag_value")
        .count()
    )
    return value_counts.groupBy("type", "tag_key").agg(
        F.sum("count").alias("entities"),
        count("*").alias("distinct_values"),
        expr("min(struct(-count AS rarity, tag_value)).tag_value AS top_value"),
        F.max("count").alias("top_count"),
    )


def approx_frequent_tags(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Return the key-value pairs that make up at least ``share`` of all tags, without counting each rare pair.

    A bounded frequent-items sketch finds candidates with no false negatives. A second pass counts only those
    candidates, so neither pass shuffles more than a few hundred rows per task.
    """
    entries = _read_tag_entries(spark, data_dir).withColumn(
        "pair", xxhash64("tag_key", "tag_value")
    )
    (candidates,) = entries.stat.freqItems(["pair"], share).first()
    is_candidate = f"pair IN ({', '.join(map(str, candidates)) or 'NULL'})"
    counts, metrics = materialize_with_metrics(
        entries.groupBy(
            expr(f"if({is_candidate}, struct(tag_key, tag_value), NULL) AS tag")
        ).count(),
        entries=F.sum("count"),
    )
    # The tolerance prevents floating-point rounding from dropping a pair whose count is exactly at the threshold.
    frequent = counts.filter(
        col("tag").isNotNull()
        & (col("count") >= share * (metrics["entries"] or 0) - 1e-6)
    )
    return frequent.selectExpr("tag.*", "count AS estimate")


def _read_tag_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "planet").select(
        "type", explode("tags").alias("tag_key", "tag_value")
    )
