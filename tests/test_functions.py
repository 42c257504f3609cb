"""Tests for column functions and the synthetic tables built from them."""

import json
import math
import re
import uuid
import zoneinfo
from collections import Counter
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import explode

from mapgrove.functions import clock
from mapgrove.functions.albers import US_ALBERS_PROJECTION, AlbersProjection
from mapgrove.functions.geojson import polygon_feature
from mapgrove.functions.polygons import planar_area
from mapgrove.functions.tags import has_tag, is_empty, first_matching_value, filter_tags
from mapgrove.plans import generated, readings, tag_profiles
from mapgrove.plans.tag_profiles_sql import TAG_PAIR_COUNTS
from mapgrove.sources.synthetic import COUNTRIES, generate_classification_table
from mapgrove.sources.tables import SCHEMAS
from tests.builders import make_box_ring, region
from tests.support import assert_same_rows, run_sql, read_table_rows


def _assert_uniform(values: list, num_categories: int) -> None:
    """Assert that every category occurs and chi-squared is less than six standard deviations above its mean."""
    counts = Counter(values)
    expected = len(values) / num_categories
    assert len(counts) == num_categories
    assert sum(
        (count - expected) ** 2 / expected for count in counts.values()
    ) < num_categories + 6 * math.sqrt(2 * num_categories)


def _assert_valid_uuids(values: list[str]) -> None:
    assert len(set(values)) == len(values)
    assert all(str(uuid.UUID(value, version=4)) == value for value in values)


def test_tag_filters_match_key_and_value_in_same_entry(spark):
    tag_maps = [
        {"shop": "x", "craft": "bakery"},
        {"shop": "x", "name": "bakery"},
        {},
        None,
    ]
    tags_df = spark.createDataFrame(
        [(tags,) for tags in tag_maps], "tags map<string,string>"
    )
    tag_filter = (["shop", "craft"], ["bakery", "dairy"])
    matches = filter_tags(*tag_filter)
    result_df = tags_df.select(
        has_tag(*tag_filter),
        first_matching_value(*tag_filter),
        matches,
        is_empty(matches),
    )
    assert result_df.collect() == [
        (True, "bakery", {"craft": "bakery"}, False),
        (False, None, {}, True),
        (False, None, {}, True),
        (False, None, None, True),
    ]


def test_approx_frequent_tags_match_exact_counts_above_threshold(spark, data_dir):
    exact_sql = f"""SELECT tag_key, tag_value, sum(entities)::BIGINT AS estimate FROM ({TAG_PAIR_COUNTS})
                GROUP BY tag_key, tag_value QUALIFY estimate >= 0.002 * sum(estimate) OVER ()"""
    assert_same_rows(
        tag_profiles.approx_frequent_tags(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_projection_matches_known_points(spark):
    # Snyder's worked example uses the Clarke 1866 ellipsoid and an origin at 23 degrees north.
    snyder_projection = AlbersProjection(
        origin_lat=23, semi_major_m=6378206.4, inverse_flattening=294.9786982
    )
    points = [
        US_ALBERS_PROJECTION.point("-96", "37.5"),
        US_ALBERS_PROJECTION.point("-75", "35"),
        snyder_projection.point("-75", "35"),
    ]
    origin, east_point, snyder_point = spark.range(1).select(points).first()
    assert origin == (0, 0)
    assert tuple(east_point) == pytest.approx((1885428.39, -70816.97), abs=0.01)
    assert tuple(snyder_point) == pytest.approx((1885472.7, 1535925.0), abs=0.1)


def test_area_and_geojson_of_polygons_with_holes(spark):
    polygon_with_hole = [
        make_box_ring(0, 0, 4, 0.1 + 0.2),
        make_box_ring(1, 0.1, 2, 0.2),
    ]
    rows = [
        region("a", 0, polygon_with_hole),
        region("b", 1, polygon_with_hole, [make_box_ring(5, 0, 6, 1)]),
    ]
    shapes_df = spark.createDataFrame(rows, SCHEMAS["state_shapes"])
    result_df = shapes_df.select(planar_area(), polygon_feature({"ID": "geoid"}))
    (polygon_area, polygon_json), (multipolygon_area, multipolygon_json) = (
        result_df.collect()
    )
    assert (polygon_area, multipolygon_area) == pytest.approx((1.1, 2.1))
    coordinates = [[list(point) for point in ring] for ring in polygon_with_hole]
    assert json.loads(polygon_json)["geometry"] == {
        "type": "Polygon",
        "coordinates": coordinates,
    }
    assert json.loads(multipolygon_json)["geometry"]["type"] == "MultiPolygon"


def _expected_offset_fields(
    wall_clock: str | None, zone: str | None, valid_zones: set[str]
) -> tuple:
    try:
        naive_dt = datetime.strptime(wall_clock or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None, None, None
    if zone not in valid_zones or str(naive_dt) != wall_clock:
        return None, None, None
    aware_dt = naive_dt.replace(tzinfo=zoneinfo.ZoneInfo(zone))
    return (
        int(aware_dt.utcoffset().total_seconds()),
        aware_dt.isoformat()[19:].replace("+00:00", "Z"),
        int(aware_dt.timestamp()),
    )


def test_zone_offsets_match_zoneinfo(spark, data_dir):
    rows = read_table_rows(data_dir, "readings")
    valid_zones = zoneinfo.available_timezones()
    expected = {
        (
            row["id"],
            *_expected_offset_fields(row["wall_clock"], row["zone_name"], valid_zones),
        )
        for row in rows
    }
    assert_same_rows(readings.reading_zone_offsets(spark, data_dir), expected)


def test_run_timestamp_defaults_to_now_in_session_timezone(spark, odd_dir):
    *_, date, timestamp, zone = readings.reading_sign_labels(
        spark, odd_dir, moment=None
    ).first()
    assert zone == spark.conf.get(
        "spark.sql.session.timeZone"
    ) and timestamp.startswith(date)
    run_time = datetime.fromisoformat(timestamp).replace(tzinfo=zoneinfo.ZoneInfo(zone))
    assert abs(datetime.now(UTC) - run_time) < timedelta(minutes=1)
    tokyo_columns = clock.run_timestamp_columns(
        datetime(2024, 12, 31, 20, tzinfo=UTC), "Asia/Tokyo"
    )
    assert spark.range(1).select(*tokyo_columns).first() == (
        "2025-01-01",
        "2025-01-01 05:00:00",
        "Asia/Tokyo",
    )


def test_synthetic_readings_are_labeled_and_ranked(spark, data_dir, capsys):
    pdf = generated.synthetic_temperature_ranking(spark, data_dir).toPandas()
    assert sorted(pdf.id) == list(range(len(read_table_rows(data_dir, "readings"))))
    assert (pdf["rank"] == pdf.groupby("country").temperature.rank(method="min")).all()
    assert (
        (pdf.normal * pdf.bignormal + pdf.temperature**2 > 0)
        == (pdf.calculation == "Positive")
    ).all()
    assert set(pdf.strange_offset) == {"-07:52:58"} and pdf.timestamp.nunique() == 1
    assert (pdf.uniform != pdf.biguniform).all() and (pdf.normal != pdf.bignormal).all()
    assert capsys.readouterr().out.count("-07:52:58") == 20


def test_random_sql_functions_generate_new_values_per_call(spark, data_dir):
    columns = generated.random_sql_functions(spark, data_dir).toArrow().to_pydict()
    assert sorted(columns["id"]) == sorted(
        {row["id"] for row in read_table_rows(data_dir, "readings")}
    )
    assert all(re.fullmatch("[A-Za-z]{100}", words) for words in columns["words"])
    assert set(columns["strange_offset"]) == {"-07:52:58"} and set(
        columns["country"]
    ) <= set(COUNTRIES)
    _assert_valid_uuids(columns["uuid"] + columns["second_uuid"])
    _assert_uniform(list("".join(columns["words"])), 52)
    select_list = "randomTemperature() AS a, randomTemperature() AS b, randomString() = randomString() AS c, randomCountry()"
    samples_df = spark.sql(f"SELECT {select_list} FROM range(20000)")
    temps_a, temps_b, strings_equal, countries = (
        samples_df.toArrow().to_pydict().values()
    )
    _assert_uniform(temps_a, 223)
    _assert_uniform(countries, len(COUNTRIES))
    assert (
        (min(temps_a), max(temps_a)) == (-88, 134)
        and temps_a != temps_b
        and not any(strings_equal)
    )


def test_classification_table_has_expected_distribution(spark, data_dir):
    source_rows = read_table_rows(data_dir, "labeled_points")
    assert generated.classification_table_generate(spark, data_dir).count() == len(
        source_rows
    )
    num_rows = 8_000
    columns = (
        generate_classification_table(spark, num_rows, features=12, seed=3)
        .orderBy("id")
        .toArrow()
        .to_pydict()
    )
    values = np.array(columns["features"])
    labels = np.array(columns["label"])
    centroids = [values[cluster::4, :2].mean(axis=0) for cluster in range(4)]
    assert np.allclose(centroids, [(-1, -1), (1, -1), (-1, 1), (1, 1)], atol=0.1)
    assert 0.002 < (labels != np.arange(num_rows) % 2).mean() < 0.01
    weights, residuals, *_ = np.linalg.lstsq(values[:, :2], values[:, 2:4])
    assert residuals.max() < 1e-20 and np.abs(weights).min() > 0.1
    noise = values[:, 4:]
    assert (
        np.abs(noise.mean(axis=0)).max() < 0.05
        and np.abs(np.cov(noise.T) - np.eye(8)).max() < 0.07
    )
    other_seed_values = (
        generate_classification_table(spark, 1, features=12, seed=4)
        .select(explode("features"))
        .collect()
    )
    assert not np.isin(other_seed_values, values).any()
