"""Jobs that prepare the labelled points for training: folds, feature baselines, binning and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from mapgrove.functions.vectors import explode_sparse_entries
from mapgrove.ml.binning import feature_quantiles
from mapgrove.ml.folds import assign_folds
from mapgrove.ml.metrics import roc_auc
from mapgrove.operators.scaling import spread
from mapgrove.plans.datasets import NUM_FOLDS, NUM_POINT_FEATURES, read_valid_points
from mapgrove.session import resolve_output_dir
from mapgrove.sources.sinks import write_table
from mapgrove.sources.sparse_text import format_line, parse_valid_lines


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign each valid point to a cross-validation fold, stratified by label."""
    return assign_folds(
        read_valid_points(spark, data_dir).select("point_id", "label"),
        "point_id",
        k=folds,
    )


def feature_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate ROC AUC of each feature, as a baseline for model performance."""
    feature_values = spread(read_valid_points(spark, data_dir)).selectExpr(
        "label", "posexplode(features) AS (feature, value)"
    )
    feature_indices = spark.range(0, NUM_POINT_FEATURES, 1, 1).selectExpr(
        "int(id) AS feature"
    )
    auc_by_feature = feature_indices.join(
        roc_auc(feature_values, "value", by=["feature"]), "feature", "left"
    )
    return auc_by_feature.fillna(0, ["positives", "negatives"])


def approx_feature_bins(
    spark: SparkSession, data_dir: str, bins: int = 32
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each feature."""
    return feature_quantiles(spread(read_valid_points(spark, data_dir)), bins)


def training_text_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the valid points as sparse text for an external trainer, and return control totals from the files.

    Rerunning the job overwrites ``<output>/training_text``.
    """
    lines = spread(read_valid_points(spark, data_dir)).select(
        format_line().alias("line")
    )
    exported = write_table(
        lines, f"{resolve_output_dir(spark, output)}/training_text", "text"
    )
    entries = parse_valid_lines(exported, NUM_POINT_FEATURES, classes=2).select(
        "label", explode_sparse_entries()
    )
    totals = entries.groupBy("label", expr("feature + 1 AS feature_index")).agg(
        count("*").alias("pair_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(F.abs("value")).alias("abs_sum"),
    )
    lines_per_label = F.max(expr("if(feature_index = 0, pair_count, 0)")).over(
        Window.partitionBy("label")
    )
    return totals.withColumn("label_lines", lines_per_label).filter("feature_index > 0")
