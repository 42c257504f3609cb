"""Tests for gradient boosting: exact results on small inputs, partition independence and ``pyspark.ml`` support."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql.functions import col
from mapgrove.ml.estimator import (
    BoostedTreesClassifier,
    fit_binary,
    fit_multiclass,
    predict,
    predict_proba,
)
from mapgrove.ml.stumps import boost_stumps
from mapgrove.ml.trees import tree_to_nodes
from mapgrove.plans import saved_models, saved_models_sql
from mapgrove.plans.datasets import read_valid_points
from mapgrove.plans.shared_sql import POINT_CTES
from mapgrove.sources.synthetic import generate_classification_table
from tests.support import assert_same_rows, run_sql

NUM_FEATURES = 6


def _make_dataset(num_classes: int, density: float) -> tuple[np.ndarray, np.ndarray]:
    """Generate features and labels, with feature cardinality low enough that binning is lossless."""
    rng = np.random.default_rng(num_classes)
    features = (
        rng.integers(1, 12, (400, NUM_FEATURES))
        * (rng.random((400, NUM_FEATURES)) < density)
        / 2
    )
    return features, (
        features[:, :num_classes] + rng.normal(size=(400, num_classes))
    ).argmax(axis=1)


def _make_examples_df(spark, features: np.ndarray, labels: np.ndarray):
    rows = [
        (n, int(label), n % 3, row)
        for n, (label, row) in enumerate(zip(labels, features.tolist(), strict=True))
    ]
    return spark.createDataFrame(
        rows, "id bigint, label int, fold int, features array<double>"
    )


def _find_best_split(features, grad, hess, min_child_weight: float) -> tuple | None:
    """Return the highest-scoring (score, feature, threshold) by exhaustive search, choosing the first on a tie."""
    candidates = []
    for feature, column in enumerate(features.T):
        thresholds = np.unique(column)
        left_grad, left_hess = (
            (column < thresholds[:, None]) @ stat for stat in (grad, hess)
        )
        scores = left_grad**2 / (left_hess + 1) + (grad.sum() - left_grad) ** 2 / (
            hess.sum() - left_hess + 1
        )
        is_valid = np.minimum(left_hess, hess.sum() - left_hess) >= min_child_weight
        candidates += [
            (scores[i], feature, thresholds[i]) for i in np.flatnonzero(is_valid)
        ]
    best = max(candidates, default=None)
    return best and next(
        candidate for candidate in candidates if candidate[0] >= best[0] * (1 - 1e-10)
    )


def _get_tree_nodes(model) -> list:
    return [[tree_to_nodes(tree) for tree in trees] for trees in model.rounds]


def test_learns_rare_feature_among_many_duplicate_vectors(spark):
    features_df = spark.range(200_000).selectExpr(
        "double(id % 2) AS common", "double(id < 100) AS rare"
    )
    examples_df = features_df.selectExpr(
        "int(common != rare) AS label", "array(common, rare) AS features"
    )
    model = fit_binary(examples_df, learning_rate=1, max_depth=2, n_estimators=2)
    assert predict(model, examples_df).where("prediction != label").count() == 0


def _fit_reference_stumps(data_dir: str, num_rounds: int) -> list[tuple]:
    valid_points = run_sql(
        f"WITH {POINT_CTES} SELECT label, features FROM usable", data_dir
    )
    labels, features = map(np.array, valid_points.to_pydict().values())
    margins, rows = np.zeros(len(labels)), []
    for round_no in range(1, num_rounds + 1):
        p = 1 / (1 + np.exp(-margins))
        grad, hess = p - labels, p * (1 - p)
        _, feature, threshold = _find_best_split(features, grad, hess, 1)
        is_left = features[:, feature] < threshold
        left_value, right_value = (
            -0.2 * grad[mask].sum() / (hess[mask].sum() + 1)
            for mask in (is_left, ~is_left)
        )
        margins += np.where(is_left, left_value, right_value)
        rows.append(
            (
                round_no,
                feature,
                threshold,
                left_value,
                right_value,
                np.log1p(np.exp((1 - 2 * labels) * margins)).mean(),
            )
        )
    return rows


def test_stumps_match_reference_with_few_bins_and_many_partitions(
    spark, odd_dir, many_partitions
):
    assert_same_rows(
        boost_stumps(read_valid_points(spark, odd_dir), 50, 4, bins=3),
        _fit_reference_stumps(odd_dir, 4),
    )


def test_stumps_stop_early_without_valid_split(spark, odd_dir):
    assert boost_stumps(read_valid_points(spark, odd_dir).limit(7), 50).count() == 0


def test_trees_over_broadcast_limit_are_applied_in_chunks(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("mapgrove.operators.scaling.BROADCAST_BYTES", 250)
    losses_df = saved_models.saved_model_loss_by_round(spark, odd_dir)
    assert_same_rows(
        losses_df, run_sql(saved_models_sql.SAVED_MODEL_LOSS_BY_ROUND, odd_dir)
    )


def test_estimator_supports_cross_validation_and_persistence(spark, tmp_path):
    points_df = generate_classification_table(spark, 600, 6).withColumn(
        "features", array_to_vector(col("features"))
    )
    train_df = points_df.where("id < 400")
    test_df = points_df.where("id >= 400")
    estimator = BoostedTreesClassifier(rounds=5, max_depth=2)
    evaluator = BinaryClassificationEvaluator()
    grid = ParamGridBuilder().addGrid(estimator.min_split_gain, [1e9, 0.0]).build()
    pipeline = Pipeline(stages=[estimator])
    cross_validator = CrossValidator(
        estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, numFolds=2
    )
    best_model = cross_validator.fit(train_df).bestModel
    assert best_model.stages[0].getOrDefault("min_split_gain") == 0
    best_model.save(str(tmp_path / "model"))
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(test_df)
    assert scored_df.collect() == best_model.transform(test_df).collect()
    assert evaluator.evaluate(scored_df) > 0.95


@pytest.mark.parametrize("classes", [2, 3])
def test_probabilities_sum_to_one_and_match_predictions(spark, classes):
    examples_df = _make_examples_df(spark, *_make_dataset(classes, 1.0))
    train_df = examples_df.where("fold > 0")
    test_df = examples_df.where("fold = 0")
    model = (
        fit_binary(train_df, n_estimators=20)
        if classes == 2
        else fit_multiclass(train_df, 3, min_split_gain=1)
    )
    predictions_pdf = predict(model, test_df).toPandas()
    probabilities = np.stack(predict_proba(model, test_df).toPandas().probabilities)
    assert (
        np.allclose(probabilities.sum(axis=1), 1)
        and (probabilities.argmax(axis=1) == predictions_pdf.prediction).all()
    )
    assert (
        predictions_pdf.prediction == predictions_pdf.label
    ).mean() > 1 / classes + 0.25
