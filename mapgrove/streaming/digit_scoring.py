"""Streaming classification of digit images encoded as LIBSVM lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from mapgrove.ml.scoring import with_multiclass_predictions, with_margins
from mapgrove.plans.datasets import (
    NUM_DIGIT_CLASSES,
    NUM_DIGIT_FEATURES,
    read_saved_trees,
)
from mapgrove.session import resolve_output_dir
from mapgrove.sources.sparse_text import parse_lines
from mapgrove.streaming.arrivals import FileStreamSource, finish, replay_table

_STORED = """
    line_id bigint, folder string, line string, status string, label int, model_name string, confidence double,
    outcome string, prediction int"""


def start_digit_scoring_stream(
    source: FileStreamSource, trees: DataFrame, folder: str
) -> StreamingQuery:
    """Start a query that scores incoming lines and appends them to ``<folder>/lines``.

    Valid lines go to ``outcome=scored``, partitioned by predicted class, and the rest go to ``outcome=quarantine``.
    Each line is read and parsed once, with no shuffle or state. Both partitions share one file sink, so each batch is
    committed to both atomically and exactly once.
    """
    parsed = parse_lines(
        source.read("digit_lines"), NUM_DIGIT_FEATURES, NUM_DIGIT_CLASSES
    )
    margins = with_margins(
        parsed, trees, NUM_DIGIT_FEATURES, NUM_DIGIT_CLASSES, repeat_featureless=False
    )
    scored = (
        with_multiclass_predictions(margins, NUM_DIGIT_CLASSES)
        .withColumn("confidence", expr("probabilities[prediction]"))
        .withColumn(
            "outcome", when(col("status") == "ok", "scored").otherwise("quarantine")
        )
        .drop("margins", "probabilities")
    )
    writer = (
        scored.writeStream.format("parquet")
        .partitionBy("outcome", "prediction")
        .option("path", f"{folder}/lines")
    )
    return source.start(writer, f"{folder}/_checkpoints/lines")


def read_scored_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions written so far by ``start_digit_scoring_stream``, one row per model and valid line."""
    return _stored(spark, folder, "scored").select(
        "model_name", "line_id", "label", "prediction", "confidence"
    )


def read_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines ``start_digit_scoring_stream`` could not parse, one row each, with the reason in ``status``."""
    return _stored(spark, folder, "quarantine").select(
        "line_id", "folder", "line", "status"
    )


def stream_digit_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the digit lines as a stream, score them with the saved models, and return the stored predictions."""
    folder = resolve_output_dir(spark, output)
    source = replay_table(spark, data_dir, "digit_lines", folder)
    finish(
        start_digit_scoring_stream(
            source, read_saved_trees(spark, data_dir, "digits"), folder
        )
    )
    return read_scored_lines(spark, folder)


def _stored(spark: SparkSession, folder: str, outcome: str) -> DataFrame:
    """Read one ``outcome`` partition via the sink's root, so the metadata log excludes uncommitted files."""
    return (
        spark.read.schema(_STORED)
        .parquet(f"{folder}/lines")
        .filter(col("outcome") == outcome)
    )
