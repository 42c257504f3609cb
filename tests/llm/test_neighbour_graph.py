"""Test nearest-neighbour graph construction and search against brute-force inner products."""

import math

import numpy as np
import pyarrow as pa
import pytest

from mapgrove.llm import jobs
from mapgrove.llm.neighbour_graph import build_graph, search
from tests.llm.corpus import write_corpus
from tests.support import assert_same_rows, collect_rows


def _make_embeddings_table(rows: list[tuple]) -> pa.Table:
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = pa.array([vector for _, vector in rows], pa.list_(pa.float32()))
    conflicting_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in ("vector", "node", "score", "rank")
    }
    return pa.table({"vec_id": ids, "embedding": vectors, **conflicting_columns})


def test_narrow_beam_meets_recall_target_with_clusters_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr("mapgrove.llm.neighbour_graph.TASK_BYTES", 20_000)
    rng = np.random.default_rng(0)
    vectors = 2 * rng.normal(size=(12, 16)).repeat(250, axis=0) + rng.normal(
        size=(3_000, 16)
    )
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    embeddings_df = spark.createDataFrame(
        _make_embeddings_table(list(enumerate(vectors.tolist())))
    )
    graph = build_graph(embeddings_df, degree=10, block_rows=100)
    assert (graph.size, graph.members.count()) == (2_001, 3_000)

    queries_df = embeddings_df.filter("vec_id % 20 = 0").selectExpr(
        "vec_id AS query_id", "embedding"
    )
    results = np.array(
        sorted(collect_rows(search(graph, queries_df, k=10, beam=40)))
    ).reshape(150, 10, 4)
    inner_products = np.einsum("qd,nd->qn", vectors[::20], vectors)
    inner_products[np.arange(150), np.arange(0, 3_000, 20)] = -math.inf
    expected_ids = np.argsort(-inner_products, axis=1, kind="stable")[:, :10]
    actual_ids = results[:, :, 2].astype(int)
    assert (
        np.mean(
            [
                np.isin(actual, expected)
                for actual, expected in zip(actual_ids, expected_ids, strict=True)
            ]
        )
        >= 0.95
    )
    assert results[:, :, 3] == pytest.approx(
        np.take_along_axis(inner_products, actual_ids, axis=1), rel=1e-12
    )
    assert (np.diff(results[:, :, 3]) <= 0).all()


def _recall_at_ten(spark, vectors: np.ndarray, degree: int, beam: int) -> float:
    vectors = vectors.astype(np.float32).astype(float)
    embeddings_df = spark.createDataFrame(
        _make_embeddings_table(list(enumerate(vectors.tolist())))
    )
    queries_df = embeddings_df.filter("vec_id % 20 = 0").selectExpr(
        "vec_id AS query_id", "embedding"
    )
    result_df = search(
        build_graph(embeddings_df, degree=degree), queries_df, k=10, beam=beam
    )
    inner_products = vectors @ vectors.T
    np.fill_diagonal(inner_products, -math.inf)
    expected_pairs = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in np.argsort(-inner_products[query_id])[:10]
    }
    return len(
        expected_pairs & {(row.query_id, row.vec_id) for row in result_df.collect()}
    ) / len(expected_pairs)


def test_beam_widens_until_recall_target_is_met(spark, monkeypatch, caplog):
    monkeypatch.setattr(
        "mapgrove.llm.neighbour_graph.AUDITED_QUERIES", 60, raising=False
    )
    assert (
        _recall_at_ten(
            spark, np.random.default_rng(1).normal(size=(2_000, 32)), degree=6, beam=22
        )
        >= 0.9
    )
    assert "brute force" not in caplog.text


def test_finds_neighbours_unreachable_through_graph_edges(spark, monkeypatch):
    def build_singleton_groups(lists_df, degree):
        return lists_df.selectExpr("owner", "array(owner) AS members")

    monkeypatch.setattr("mapgrove.llm.neighbour_graph._circles", build_singleton_groups)
    monkeypatch.setattr("mapgrove.llm.neighbour_graph._SHORTCUTS", 0)
    monkeypatch.setattr(
        "mapgrove.llm.neighbour_graph._SCANNED_QUERIES", 7, raising=False
    )
    assert (
        _recall_at_ten(
            spark, np.random.default_rng(2).normal(size=(400, 8)), degree=4, beam=22
        )
        == 1
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smaller_id(spark, tmp_path):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (7, [1, 0]),
        (3, [1, 5]),
        (5, [4, 0]),
        (-20, [0, -2]),
    ]
    invalid_rows = [
        (20, None),
        (40, [0, -0.0]),
        (60, [1, None]),
        (80, [math.nan, 1]),
        (1, [math.inf, 1]),
        (2, []),
        (4, [9]),
    ]
    embeddings = _make_embeddings_table([*valid_rows, *invalid_rows, (None, [9, 9])])
    result_df = jobs.nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=embeddings)
    )
    query_zero_neighbours = [
        (0, 1, 5, 4.0),
        (0, 2, 3, 1.0),
        (0, 3, 7, 1.0),
        (0, 4, -20, 0.0),
    ]
    assert_same_rows(
        result_df,
        [
            *query_zero_neighbours,
            (-20, 1, 0, 0.0),
            (-20, 2, 5, 0.0),
            (-20, 3, 7, 0.0),
            (-20, 4, 3, -10.0),
        ],
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, tmp_path, rows):
    assert (
        jobs.nearest_embeddings(
            spark, write_corpus(tmp_path, embeddings=_make_embeddings_table(rows))
        ).collect()
        == []
    )
