"""Tests that collected result sizes and per-task memory in the ML jobs do not grow with input size."""

import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from mapgrove.ml.trees import tree_to_nodes
from mapgrove.sources.sparse_text import parse_batch, parse_lines


@pytest.fixture
def collected(monkeypatch) -> list[int]:
    """Record the pickled size in bytes of each ``RDD.collect`` result during the test."""

    def collect_and_record_size(rdd):
        rows = original_collect(rdd)
        sizes.append(len(pickle.dumps(rows)))
        return rows

    sizes, original_collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes


def _make_examples_df(spark, width: int, num_classes: int, density: float):
    rng = np.random.default_rng(width)
    features = rng.random((600, width)) * (rng.random((600, width)) < density)
    # Duplicate a feature so the two columns tie on every split.
    features[:, -1] = features[:, 0]
    labels = (features[:, :num_classes] + 0.3 * rng.random((600, num_classes))).argmax(
        axis=1
    )
    columns = {
        "id": np.arange(600),
        "label": labels,
        "fold": np.arange(600) % 2,
        "features": features.tolist(),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def _get_tree_nodes(model) -> list:
    return [tree_to_nodes(tree) for trees in model.rounds for tree in trees]


@pytest.fixture
def task_functions(spark, monkeypatch) -> list:
    """Capture the functions passed to ``mapInArrow`` during the test."""
    df_class = type(spark.range(0))
    functions = []
    original_map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, func, schema: functions.append(func)
        or original_map_in_arrow(df, func, schema),
    )
    return functions


def _make_long_lines() -> pa.Array:
    return pa.array(
        ["3 " + " ".join(f"{index}:200" for index in range(1, 100))] * 10_000
    )


def _measure_peak_memory(func, batch: pa.RecordBatch) -> int:
    tracemalloc.start()
    try:
        assert sum(map(len, func(iter([batch])))) == len(batch)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_parsing_peak_memory_is_below_batch_size(spark, task_functions):
    parse_lines(spark.createDataFrame([], "line string"))
    batch = pa.record_batch({"line": _make_long_lines()})
    assert _measure_peak_memory(task_functions[-1], batch) < batch.nbytes


def test_parsing_is_independent_of_batch_boundaries(spark):
    # Synthetic input: valid lines interleaved with malformed, blank and null ones.
    lines = pa.array(
        [_make_long_lines()[0].as_py(), "3 2:1 1:1", None, "", "? 1:2"] * 1_000
    )
    table = pa.table({"line_id": np.arange(len(lines)), "line": lines})
    parsed = (
        parse_lines(spark.createDataFrame(table).coalesce(1))
        .toArrow()
        .sort_by("line_id")
    )
    assert (
        parsed.drop_columns("line_id").to_pylist()
        == pa.table(parse_batch(lines, 784, 10)).to_pylist()
    )
