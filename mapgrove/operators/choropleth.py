"""Choropleth map layers: colour classification, projection and GeoJSON features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, floor, when

from mapgrove.functions.albers import US_ALBERS_PROJECTION, AlbersProjection
from mapgrove.functions.geojson import polygon_feature
from mapgrove.operators.scaling import materialize_with_metrics


def assign_equal_interval_classes(
    df: DataFrame, value_col: str, num_classes: int = 9
) -> DataFrame:
    """Add a zero-based ``color_class`` by binning ``value_col`` into equal intervals; 0 if all values are equal.

    The input is materialized while its min and max are collected, so it is computed once even if the result is reused.
    """
    materialized, bounds = materialize_with_metrics(
        df, low=F.min(value_col), high=F.max(value_col)
    )
    low = bounds["low"] or 0
    high = bounds["high"] or 0
    bucket = floor(num_classes * (col(value_col) - low) / ((high - low) or 1))
    return materialized.withColumn(
        "color_class",
        when(bucket >= num_classes, num_classes - 1).otherwise(bucket).cast("int"),
    )


def build_class_legend(
    classified: DataFrame, value_col: str, num_classes: int = 9
) -> DataFrame:
    """Return the bounds and ``members`` count of each class from ``assign_equal_interval_classes``, even if empty."""
    class_counts = array(
        *(count_if(col("color_class") == index) for index in range(num_classes))
    )
    stats = classified.agg(
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        class_counts.alias("sizes"),
    )
    exploded = stats.filter("low IS NOT NULL").selectExpr(
        "low", "high", "posexplode(sizes) AS (color_class, members)"
    )
    return exploded.selectExpr(
        "color_class",
        f"low + color_class * (high - low) / {num_classes} AS lower_bound",
        f"low + (color_class + 1) * (high - low) / {num_classes} AS upper_bound",
        "members",
    )


def project_albers(
    regions: DataFrame, projection: AlbersProjection = US_ALBERS_PROJECTION
) -> DataFrame:
    """Project ``geometry`` from degrees to metres using the Albers equal-area projection."""
    return regions.withColumn("geometry", projection.geometry())


def to_geojson(regions: DataFrame, properties: Sequence[str] = ()) -> DataFrame:
    """Add ``feature``: the region as single-line GeoJSON with ``GEOID``, ``NAME`` and the ``properties`` columns."""
    property_columns = {
        "GEOID": "geoid",
        "NAME": "name",
        **{name: name for name in properties},
    }
    return regions.withColumn("feature", polygon_feature(property_columns))
