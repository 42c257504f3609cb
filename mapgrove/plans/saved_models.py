"""Batch scoring and evaluation jobs for the saved binary classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, when

from mapgrove.functions.vectors import is_complete
from mapgrove.ml.explanation import explain
from mapgrove.ml.folds import assign_folds
from mapgrove.ml.metrics import approximate_auc, logistic_loss, roc_auc, roc_curve
from mapgrove.ml.scoring import score_binary
from mapgrove.ml.tuning import mark_best
from mapgrove.operators.scaling import spread
from mapgrove.plans.datasets import (
    NUM_FOLDS,
    NUM_POINT_FEATURES,
    read_saved_trees,
    read_valid_points,
)
from mapgrove.session import resolve_output_dir
from mapgrove.sources.sinks import write_table
from mapgrove.sources.tables import read_table


def saved_model_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each point's predicted class and probabilities, partitioned by model; null for incomplete feature vectors."""
    points = read_table(spark, data_dir, "labeled_points").select(
        "point_id",
        when(is_complete(NUM_POINT_FEATURES), col("features")).alias("features"),
    )
    predictions = _scored(points, data_dir).select(
        "model_name",
        "point_id",
        "margin",
        "probability_0",
        "probability_1",
        "prediction",
    )
    stored = write_table(
        predictions,
        f"{resolve_output_dir(spark, output)}/scores",
        partition_by=["model_name"],
    )
    return stored.fillna({"model_name": ""})


def saved_model_selection(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Summarize each model's exact ROC AUC across stratified folds and flag the model with the highest mean."""
    points = assign_folds(read_valid_points(spark, data_dir), "point_id", k=folds).drop(
        "point_id"
    )
    fold_aucs = roc_auc(_scored(points, data_dir), "margin", by=["model_name", "fold"])
    summary = fold_aucs.groupBy("model_name").agg(
        avg("auc").alias("mean_auc"),
        F.min("auc").alias("min_auc"),
        F.max("auc").alias("max_auc"),
    )
    return mark_best(
        _fill_missing_keys(["model_name"], summary, data_dir), "mean_auc", "model_name"
    )


def saved_model_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC curve, with one point per distinct margin, for choosing a decision threshold."""
    points = read_valid_points(spark, data_dir).drop("point_id")
    return roc_curve(_scored(points, data_dir), "margin", by=["model_name"])


def saved_model_loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's log loss and error count after every boosting round, for choosing the number of trees."""
    staged_predictions = _scored(
        read_valid_points(spark, data_dir).drop("point_id"), data_dir, by_round=True
    )
    losses = staged_predictions.groupBy("model_name", "round_no").agg(
        avg(logistic_loss()).alias("log_loss"),
        expr("count_if(prediction != label) AS errors"),
    )
    return _fill_missing_keys(["model_name", "round_no"], losses, data_dir).fillna(
        0, ["errors"]
    )


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC on all valid points to within 0.005, without sorting the scores."""
    points = read_valid_points(spark, data_dir).drop("point_id")
    aucs = approximate_auc(_scored(points, data_dir), "margin", by=["model_name"])
    return _fill_missing_keys(["model_name"], aucs, data_dir).fillna(
        0, ["positives", "negatives"]
    )


def saved_model_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature contributions relative to the mean margin, for every model and point with complete features."""
    points = (
        read_table(spark, data_dir, "labeled_points")
        .filter(is_complete(NUM_POINT_FEATURES))
        .drop("label")
    )
    explanations = explain(
        spread(points), read_saved_trees(spark, data_dir, "binary"), NUM_POINT_FEATURES
    )
    return explanations.select(
        "model_name", "point_id", "margin", "base_value", "contributions"
    )


def _scored(points: DataFrame, data_dir: str, by_round: bool = False) -> DataFrame:
    return score_binary(
        spread(points),
        read_saved_trees(points.sparkSession, data_dir, "binary"),
        NUM_POINT_FEATURES,
        by_round,
    )


def _fill_missing_keys(key: list[str], metrics: DataFrame, data_dir: str) -> DataFrame:
    """Return ``metrics`` with a row of nulls added for each missing model or round."""
    return (
        read_saved_trees(metrics.sparkSession, data_dir, "binary")
        .select(key)
        .distinct()
        .join(metrics, key, "left")
    )
