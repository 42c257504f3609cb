"""Jobs that parse the handwritten digit dataset, score it with the saved models and evaluate the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, expr, try_divide

from mapgrove.functions.vectors import reshape, explode_sparse_entries
from mapgrove.ml.gallery import (
    group_examples_by_class,
    assign_gallery_positions,
    take_lowest_ids,
)
from mapgrove.ml.root_splits import find_best_root_splits
from mapgrove.ml.scoring import score_multiclass
from mapgrove.operators.scaling import materialize, spread
from mapgrove.plans.datasets import (
    NUM_DIGIT_CLASSES,
    DIGIT_SETTINGS,
    DIGIT_IMAGE_SIZE,
    NUM_DIGIT_FEATURES,
    read_digit_images,
    read_saved_trees,
)
from mapgrove.session import resolve_output_dir
from mapgrove.sources.sinks import write_table
from mapgrove.sources.sparse_text import parse_lines, to_dense
from mapgrove.sources.tables import read_table


def parse_and_quarantine(lines: DataFrame, output: str) -> DataFrame:
    """Parse and return all lines, also writing those with an invalid label or pair to ``<output>/quarantine``."""
    parsed = materialize(
        parse_lines(spread(lines), NUM_DIGIT_FEATURES, NUM_DIGIT_CLASSES)
    )
    malformed = parsed.filter("status IN ('bad_label', 'bad_pair')")
    write_table(
        malformed.select("line_id", "folder", "line", "status"), f"{output}/quarantine"
    )
    return parsed


def write_gallery(scored_sample: DataFrame, path: str, by: list[str]) -> DataFrame:
    """Assign gallery positions within each ``by`` group and write the sample with images, partitioned by prediction."""
    with_positions = assign_gallery_positions(scored_sample, "line_id", by).withColumn(
        "features", to_dense()
    )
    with_images = with_positions.withColumn(
        "image", reshape(DIGIT_IMAGE_SIZE, DIGIT_IMAGE_SIZE)
    ).drop("features")
    return write_table(with_images, path, partition_by=["prediction"])


def digit_lines_parse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each line's parse status, with the label and dense pixel vector for valid lines.

    Valid lines are written to ``<output>/digits``, partitioned by ``folder``. Malformed lines are quarantined.
    """
    output_dir = resolve_output_dir(spark, output)
    parsed = parse_and_quarantine(
        read_table(spark, data_dir, "digit_lines"), output_dir
    )
    nonzero_count = array_size("features.indices").alias("nonzero")
    dense = parsed.select(
        "line_id",
        "folder",
        "status",
        "label",
        nonzero_count,
        to_dense().alias("features"),
    )
    write_table(
        dense.filter("status = 'ok'"), f"{output_dir}/digits", partition_by=["folder"]
    )
    return dense


def digit_mean_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean image of each digit per folder, for comparing the training and test sets."""
    pixel_sums = (
        read_digit_images(spark, data_dir)
        .select("folder", "label", explode_sparse_entries())
        .groupBy("folder", "label", "feature")
        .agg(expr("struct(count(*) AS inked, sum(value) AS ink) AS sums"))
        .groupBy("folder", "label")
        .agg(expr("map_from_entries(collect_list(struct(feature, sums))) AS sums"))
    )
    return pixel_sums.selectExpr(
        "*", f"explode(sequence(0, {NUM_DIGIT_FEATURES - 1})) AS pixel"
    ).selectExpr(
        "folder",
        "label",
        f"int(pixel div {DIGIT_IMAGE_SIZE}) AS pixel_row",
        f"pixel % {DIGIT_IMAGE_SIZE} AS pixel_col",
        "sums[-1].inked AS images",
        "coalesce(sums[pixel].inked, 0) AS inked",
        "coalesce(sums[pixel].ink, 0) / images AS mean_value",
    )


def digit_first_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best one-vs-rest pixel split for each digit, which is the exact root split of its first tree."""
    splits = find_best_root_splits(
        read_digit_images(spark, data_dir, "train"), DIGIT_SETTINGS
    )
    return splits.withColumnRenamed("low_rows", "low_lines")


def saved_digit_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved digit model's margin and probability for every image and class."""
    scored = _scored(
        read_digit_images(spark, data_dir).select("line_id", "features"), data_dir
    )
    return scored.selectExpr(
        "*", "posexplode(margins) AS (class_no, margin)"
    ).selectExpr(
        "model_name",
        "line_id",
        "class_no",
        "margin",
        "probabilities[class_no] AS probability",
        "class_no = prediction AS is_predicted",
    )


def digit_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's confusion matrix on the test set. The diagonal shares are recall and precision."""
    key_cols = ["model_name", "label", "prediction"]
    counts = (
        _scored(
            read_digit_images(spark, data_dir, "test").select("label", "features"),
            data_dir,
        )
        .groupBy(key_cols)
        .count()
    )
    classes_expr = f"explode(sequence(0, {NUM_DIGIT_CLASSES - 1}))"
    models = read_saved_trees(spark, data_dir, "digits").select("model_name").distinct()
    matrix = models.selectExpr(
        "*", f"{classes_expr} AS label", f"{classes_expr} AS prediction"
    ).join(counts, key_cols, "left")
    share_cols = (
        try_divide(
            "count", F.sum("count").over(Window.partitionBy("model_name", axis))
        ).alias(f"share_of_{axis}")
        for axis in ("label", "prediction")
    )
    return matrix.fillna(0).select(
        *key_cols, col("count").alias("line_count"), *share_cols
    )


def digit_review_gallery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a gallery of the first 250 test images, grouped by saved model and predicted class."""
    sample = _score_test_sample(spark, data_dir).select(
        "model_name", "line_id", "label", "prediction", "features"
    )
    return write_gallery(
        sample,
        f"{resolve_output_dir(spark, output)}/gallery",
        by=["model_name", "prediction"],
    )


def digit_gallery_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the line ids in the review gallery for each saved model and predicted class."""
    return group_examples_by_class(
        _score_test_sample(spark, data_dir), "line_id", by=["model_name", "prediction"]
    )


def _scored(images: DataFrame, data_dir: str, keep_features: bool = False) -> DataFrame:
    trees = read_saved_trees(images.sparkSession, data_dir, "digits")
    return score_multiclass(
        images,
        trees,
        NUM_DIGIT_FEATURES,
        NUM_DIGIT_CLASSES,
        keep_features=keep_features,
    )


def _score_test_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(
        take_lowest_ids(read_digit_images(spark, data_dir, "test"), "line_id"),
        data_dir,
        keep_features=True,
    )
