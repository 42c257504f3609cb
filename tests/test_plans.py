"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from mapgrove.operators.amenities import facility_points, find_amenities
from mapgrove.plans import counties, generated, history, readings, roads
from mapgrove.sources.sinks import copy_to_orc
from mapgrove.sources.tables import read_table
from tests.support import assert_same_rows, get_query_plan

CROSS_JOIN_PATTERN = re.compile("CartesianProduct|BroadcastNestedLoopJoin")
PYTHON_UDF_PATTERN = re.compile("EvalPython|InArrow|InPandas")


def test_bbox_and_type_filters_are_pushed_down_to_orc_scan(spark, odd_dir, tmp_path):
    plan = get_query_plan(
        find_amenities(
            copy_to_orc(read_table(spark, odd_dir, "planet"), str(tmp_path), "planet")
        )
    )
    assert (
        "GreaterThanOrEqual(lon,-161.7558300)" in plan
        and "LessThanOrEqual(lat,64.8569400)" in plan
    )
    assert re.search(r"PartitionFilters: .*= way", plan)
    assert "user_name" not in plan and not PYTHON_UDF_PATTERN.search(plan)


def test_county_assignment_uses_broadcast_hash_join(spark, odd_dir):
    plan = get_query_plan(counties.node_county_assignment(spark, odd_dir))
    assert "BroadcastHashJoin" in plan and "tags" not in plan
    assert not CROSS_JOIN_PATTERN.search(plan) and not PYTHON_UDF_PATTERN.search(plan)


def test_nodes_use_shuffle_join_when_ways_are_too_large_to_broadcast(
    spark, odd_dir, request
):
    planet_df = read_table(spark, odd_dir, "planet")
    expected = facility_points(planet_df).toArrow()
    request.getfixturevalue("no_broadcast")
    assert "Broadcast" not in get_query_plan(facility_points(planet_df))
    assert_same_rows(facility_points(planet_df), expected)


@pytest.mark.parametrize(
    "job",
    [
        counties.county_facility_hotspots,
        roads.county_road_length,
        history.way_edit_propagation,
    ],
)
def test_no_stage_uses_cross_join_or_python_udf(spark, odd_dir, stage_plans, job):
    plans = get_query_plan(job(spark, odd_dir)) + "".join(stage_plans)
    assert (
        stage_plans
        and not CROSS_JOIN_PATTERN.search(plans)
        and not PYTHON_UDF_PATTERN.search(plans)
    )


def test_ranking_avoids_window_and_shuffle_by_country(spark, odd_dir):
    for ranked_df in (
        readings.temperature_rank_by_country(spark, odd_dir),
        generated.synthetic_ranking(spark, 50),
    ):
        plan = get_query_plan(ranked_df)
        assert (
            "Window" not in plan
            and "hashpartitioning" not in plan
            and not PYTHON_UDF_PATTERN.search(plan)
        )
