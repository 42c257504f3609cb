"""Dataset and saved model readers shared by the ML jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mapgrove.functions.vectors import is_complete
from mapgrove.ml.settings import BoostingSettings
from mapgrove.operators.scaling import spread
from mapgrove.sources.sparse_text import parse_valid_lines
from mapgrove.sources.tables import read_table

NUM_POINT_FEATURES = 50
NUM_FOLDS = 5

DIGIT_IMAGE_SIZE = 28
NUM_DIGIT_FEATURES = DIGIT_IMAGE_SIZE * DIGIT_IMAGE_SIZE
NUM_DIGIT_CLASSES = 10

# Boosting hyperparameters for the digit model. min_child_weight is the minimum hessian sum of a child node.
DIGIT_SETTINGS = BoostingSettings(
    classes=NUM_DIGIT_CLASSES,
    rounds=10,
    learning_rate=0.2,
    max_depth=6,
    min_split_gain=4,
    min_child_weight=6,
)


def read_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the points that have a label of 0 or 1 and a complete vector of finite features."""
    return (
        read_table(spark, data_dir, "labeled_points")
        .filter("label IN (0, 1)")
        .filter(is_complete(NUM_POINT_FEATURES))
    )


def read_digit_images(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read valid lines as ``line_id``, ``folder``, ``label`` and sparse ``features``, optionally filtered by folder."""
    lines = read_table(spark, data_dir, "digit_lines")
    if folder is not None:
        lines = lines.filter(col("folder") == folder)
    return parse_valid_lines(spread(lines), NUM_DIGIT_FEATURES, NUM_DIGIT_CLASSES)


def read_saved_trees(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    """Read the trees of the saved models for ``task``, either ``binary`` or ``digits``."""
    return read_table(spark, data_dir, "model_trees").filter(col("task") == task)
