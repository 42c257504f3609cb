"""Compare Shapley values with a brute-force average over all feature permutations."""

import itertools
import random

import numpy as np
import pytest

from mapgrove.ml.explanation import explain
from mapgrove.operators.frames import create_small_df
from mapgrove.plans import saved_models
from mapgrove.sources.tables import SCHEMAS
from tests.support import assert_same_rows, collect_rows

NUM_FEATURES = 4


def _make_random_tree(rng: random.Random, depth: int) -> list[dict]:
    """Build a full binary tree that reuses split features, so some nodes are unreachable."""
    conditions = [
        (rng.randrange(NUM_FEATURES - 1), rng.choice([1.0, 2.0, 3.0]))
        for _ in range(2**depth - 1)
    ]
    splits = [
        {"feature": f, "threshold": t, "low": 2 * n + 1, "high": 2 * n + 2}
        for n, (f, t) in enumerate(conditions)
    ]
    return splits + [{"leaf": rng.randint(-9, 9) / 4} for _ in range(2**depth)]


def _conditional_expectation(
    nodes: list[dict],
    node_index: int,
    row: np.ndarray,
    known_features: tuple,
    background: np.ndarray,
) -> float:
    node = nodes[node_index]
    if "leaf" in node:
        return node["leaf"]
    is_left = background[:, node["feature"]] < node["threshold"]
    left_value = _conditional_expectation(
        nodes, node["low"], row, known_features, background[is_left]
    )
    right_value = _conditional_expectation(
        nodes, node["high"], row, known_features, background[~is_left]
    )
    left_weight = is_left.mean() if len(background) else 0.5
    if node["feature"] in known_features:
        left_weight = row[node["feature"]] < node["threshold"]
    return left_weight * left_value + (1 - left_weight) * right_value


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_contributions_match_brute_force_shapley_values(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("mapgrove.operators.scaling.BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    features = np.random.default_rng(0).integers(0, 4, (8, NUM_FEATURES)).astype(float)
    models = {
        name: [_make_random_tree(rng, depth) for depth in (0, 2, 4)] for name in "ab"
    }
    expected = []
    for (name, trees), (row_id, row) in itertools.product(
        models.items(), enumerate(features)
    ):
        marginal_contributions = []
        for order in itertools.permutations(range(NUM_FEATURES)):
            coalition_values = [
                sum(
                    _conditional_expectation(nodes, 0, row, order[:size], features)
                    for nodes in trees
                )
                for size in range(NUM_FEATURES + 1)
            ]
            marginal_contributions.append(np.diff(coalition_values)[np.argsort(order)])
        expected.append(
            (
                row_id,
                name,
                float(coalition_values[-1]),
                float(coalition_values[0]),
                *np.mean(marginal_contributions, axis=0).tolist(),
            )
        )
    tree_rows = [
        {"tree_id": 0, "model_name": name, "nodes": nodes}
        for name, trees in models.items()
        for nodes in trees
    ]
    features_df = spark.createDataFrame(
        list(enumerate(features.tolist())), "id int, features array<double>"
    )
    actual = collect_rows(
        explain(
            features_df,
            create_small_df(spark, tree_rows, SCHEMAS["model_trees"]),
            NUM_FEATURES,
        )
    )
    assert_same_rows([(*row[:-1], *row[-1]) for row in actual], expected)


def test_saved_model_contributions_and_base_value_sum_to_margin(spark, data_dir):
    explanations = saved_models.saved_model_explanations(spark, data_dir).toArrow()
    scores_df = (
        saved_models.saved_model_scores(spark, data_dir)
        .select("model_name", "point_id", "margin")
        .dropna()
    )
    assert_same_rows(scores_df, explanations.select(scores_df.columns))
    pdf = explanations.to_pandas()
    assert np.allclose(
        pdf.contributions.map(sum), pdf.margin - pdf.base_value, atol=1e-9
    )
    assert np.allclose(
        pdf.groupby("model_name").margin.transform("mean"), pdf.base_value, atol=1e-9
    )
