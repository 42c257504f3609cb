"""Tests for ranks, running totals, folds and areas under curves, with groups that span many partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, desc_nulls_first, lit, rank
from mapgrove.operators import scaling
from mapgrove.operators.frames import limit_rows, cast_columns
from mapgrove.operators.ordered import rank_within_group, add_running_aggregates
from mapgrove.plans import history, history_sql, saved_models, saved_models_sql
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(6)
    groups = ["hot"] * 12 + [None, "", "a", "b", "z"]
    rows = [
        (i, rng.choice(groups), rng.choice([None, *range(60)]), i % 3 // 2)
        for i in range(900)
    ]
    return spark.createDataFrame(
        [*rows, (900, "alone", 1, 1)], "id int, grp string, value int, label int"
    )


@pytest.mark.parametrize("by", [["grp"], []])
def test_running_aggregates_carry_across_partitions(skewed, by, many_partitions):
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("value", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*",
        coalesce(F.sum("value").over(preceding_window), lit(0)),
        F.max("id").over(preceding_window),
    )
    result_df = add_running_aggregates(
        skewed, by, ["value", "id"], sums={"total": "value"}, maxima={"most": "id"}
    )
    assert_same_rows(result_df, collect_rows(expected_df))


@pytest.mark.parametrize("descending", [False, True])
def test_ranks_without_broadcasting_all_groups(
    skewed, descending, many_partitions, no_broadcast, monkeypatch
):
    monkeypatch.setattr(scaling, "HOT_GROUPS", 7)
    sort_order = desc_nulls_first("value") if descending else asc("value")
    expected_df = skewed.withColumn(
        "rank", rank().over(Window.partitionBy("grp").orderBy(sort_order))
    )
    assert_same_rows(
        rank_within_group(skewed, "grp", "value", descending), expected_df.toArrow()
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (history.facility_change_events, history_sql.FACILITY_CHANGE_EVENTS),
        (history.way_geometry_at_edit_time, history_sql.WAY_GEOMETRY_AT_EDIT_TIME),
        (saved_models.saved_model_roc_curve, saved_models_sql.SAVED_MODEL_ROC_CURVE),
    ],
    ids=["previous version", "as-of join", "roc curve"],
)
def test_jobs_match_sql_when_groups_span_partitions(
    spark, odd_dir, job, sql, many_partitions
):
    assert_same_rows(job(spark, odd_dir), run_sql(sql, odd_dir))


def test_cast_columns_move_to_the_end(skewed):
    cast_df = cast_columns(skewed, ["value", "id"], "float")
    assert cast_df.dtypes == [
        ("grp", "string"),
        ("label", "int"),
        ("value", "float"),
        ("id", "float"),
    ]


def test_limit_rows(skewed):
    assert limit_rows(skewed, 5).count() == 5
    assert [row.id for row in limit_rows(skewed, 3, ["id"]).collect()] == [0, 1, 2]
