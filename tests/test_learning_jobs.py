"""Tests for the training and estimation jobs, with models evaluated on held-out rows."""

import math
import shutil
from dataclasses import replace

import numpy as np
import pytest
from mapgrove.plans import features, saved_models
from mapgrove.plans.features_sql import FEATURE_ROC_AUC, STRATIFIED_FOLDS
from mapgrove.plans.saved_models_sql import EXACT_MODEL_AUC
from mapgrove.plans.shared_sql import POINT_CTES
from tests.support import assert_same_rows, collect_rows, run_sql


def _compute_auc(predictions) -> float:
    negative_scores, positive_scores = (
        predictions.probability_1[predictions.label == label].to_numpy()
        for label in (0, 1)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_approx_feature_bins_are_close_to_exact_quantiles(spark, data_dir):
    values = np.array(
        run_sql(f"WITH {POINT_CTES} SELECT features FROM usable", data_dir)[
            0
        ].to_pylist()
    )
    bin_edges = np.array(
        sorted(collect_rows(features.approx_feature_bins(spark, data_dir)))
    )[:, 2].reshape(50, 31)
    ranks = np.arange(1, 32) / 32 * len(values)
    tolerance = 0.002 * len(values) + 1
    count_lt = (values[:, :, None] < bin_edges).sum(axis=0)
    count_le = (values[:, :, None] <= bin_edges).sum(axis=0)
    assert (
        (count_lt <= ranks + tolerance).all()
        and (count_le >= ranks - tolerance).all()
        and (count_le > count_lt).all()
    )
    assert (np.diff(bin_edges) >= 0).all()


def test_approx_auc_is_close_to_exact_auc(spark, data_dir):
    expected = run_sql(EXACT_MODEL_AUC, data_dir)
    assert_same_rows(
        saved_models.approx_model_auc(spark, data_dir).select(expected.column_names),
        expected,
        tolerance=0.005,
    )
