"""Tests for point-in-polygon joins, line overlay and the county jobs that have no SQL equivalent."""

import itertools
import json
import math
import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from mapgrove.operators.choropleth import assign_equal_interval_classes
from mapgrove.operators.overlay import split_segments
from mapgrove.operators.region_grid import build_region_grid
from mapgrove.operators.regions import (
    get_regions_with_amenity_counts,
    assign_region,
    register_region_lookup,
)
from mapgrove.plans import counties, maps, roads
from mapgrove.plans.maps_sql import COUNTY_FACILITY_MAP
from mapgrove.plans.shared_sql import MAP_CTES, SEGMENTS_CTE, assign_counties_sql
from mapgrove.session import session_setting
from mapgrove.sources.shapefiles import decode_archives, get_valid_records
from mapgrove.sources.tables import SCHEMAS, read_table
from tests.brute_force import BruteForceLayer
from tests.builders import make_box_ring, region
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    run_sql,
    read_table_rows,
    read_text_lines,
)

RUN_TIME = datetime(2025, 3, 4, 5, 6, 7, 891_000)
RUN_FOLDER = "2025-03-04T05-06-07-89"


def _make_star_ring(
    rng: random.Random, x: int, y: int, min_radius: float, max_radius: float
) -> list[tuple[float, float]]:
    """Build a ring around (x, y), with vertices snapped to a grid so that many test points lie on its boundary."""
    polar_coords = [
        (rng.uniform(min_radius, max_radius), i * math.pi / 4) for i in range(8)
    ]
    vertices = [
        (x + round(2 * r * math.cos(angle)) / 2, y + round(2 * r * math.sin(angle)) / 2)
        for r, angle in polar_coords
    ]
    return [*vertices, vertices[0]]


@pytest.fixture(scope="module")
def stars() -> list[dict]:
    rng = random.Random(5)
    centers = [(rng.randint(-5, 5), rng.randint(-5, 5)) for _ in range(9)]
    return [
        region(
            f"{i:05d}",
            (i * 4) % 9,
            [_make_star_ring(rng, x, y, 2.5, 5), _make_star_ring(rng, x, y, 0.8, 1.6)][
                : 1 + i % 2
            ],
        )
        for i, (x, y) in enumerate(centers)
    ]


@pytest.fixture(scope="module")
def lattice(stars) -> list[tuple]:
    coords = [step / 4 for step in range(-40, 41)]
    points = [
        *itertools.product(coords, coords),
        (1.0, 1.0),
        (None, 1.0),
        (1.0, None),
        (1e300, -1e300),
    ]
    layer = BruteForceLayer(sorted(stars, key=lambda star: star["ordinal"]))
    return [(x, y, layer.region_of(x, y)) for x, y in points]


def _make_points_and_regions(spark, stars, point_rows):
    points_df = spark.createDataFrame(
        [row[:2] for row in point_rows], "lon double, lat double"
    )
    return points_df, spark.createDataFrame(stars, SCHEMAS["county_shapes"])


@pytest.mark.parametrize("cell_size", [None, 0.125, 0.5, 2, 64])
def test_assignment_is_exact_at_any_cell_size(spark, stars, lattice, cell_size):
    assert_same_rows(
        assign_region(
            *_make_points_and_regions(spark, stars, lattice), cell_size=cell_size
        ),
        lattice,
    )


def test_assignment_is_exact_without_broadcast(spark, stars, lattice, no_broadcast):
    assigned_df = assign_region(*_make_points_and_regions(spark, stars, lattice))
    assert "Broadcast" not in get_query_plan(assigned_df)
    assert_same_rows(assigned_df, lattice)


def test_lookup_function_matches_spatial_join(spark, stars, lattice):
    points_df, regions_df = _make_points_and_regions(spark, stars, lattice)
    lookup_region = register_region_lookup(regions_df, "star_of")
    assert_same_rows(
        points_df.withColumn("geoid", lookup_region("lon", "lat")), lattice
    )
    x, y, geoid = next(row for row in lattice if row[2])
    assert spark.sql(f"SELECT star_of({x}, {y}), star_of(NULL, 0)").first() == (
        geoid,
        None,
    )


@pytest.fixture
def tiny_partitions(spark):
    """Lower the AQE size thresholds so that Spark splits partitions of only a few kilobytes."""
    with (
        session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k"),
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k"
        ),
    ):
        yield


def test_lookup_function_uses_skew_join_for_hot_cell(
    spark, stars, lattice, no_broadcast, tiny_partitions
):
    x, y, geoid = next(row for row in lattice if row[2])
    skewed_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id", f"if(id < 0, 0, {x}D) AS lon", f"{y}D AS lat"
    )
    result_df = skewed_df.select(
        "id",
        register_region_lookup(
            _make_points_and_regions(spark, stars, lattice)[1], "crowded"
        )("lon", "lat"),
    )
    assert {row[1] for row in result_df.collect()} == {geoid}
    assert "skew=true" in get_query_plan(result_df)


def test_long_segments_with_shared_origin_are_clipped_and_spread_across_partitions(
    spark, tiny_partitions
):
    square_df = spark.createDataFrame(
        [region("1", 0, [make_box_ring(0, 0, 8, 8)])], SCHEMAS["county_shapes"]
    )
    segments_df = spark.range(0, 400, 1, 1).selectExpr(
        "id", "4D AS lon1", "4D AS lat1", "4e7 + 4 AS lon2", "id * 1e4 AS lat2"
    )
    split_df = split_segments(
        segments_df, build_region_grid(square_df, cell_size=0.0625)
    ).withColumn("task", spark_partition_id())
    pdf = split_df.dropna().toPandas()
    assert (
        np.allclose(pdf.groupby("id").share.sum(), 1e-7, rtol=1e-6, atol=0)
        and pdf.id.nunique() == 400
    )
    assert pdf.task.value_counts().max() < len(pdf) / 4


@pytest.mark.parametrize("cell_size", [0.5, 8])
def test_split_segments_matches_brute_force(spark, stars, cell_size):
    rng = random.Random(2)
    vertices = [
        (point["x"], point["y"]) for star in stars for point in star["geometry"][0][0]
    ]
    random_points = [
        (rng.randint(-18, 18) / 2, rng.randint(-18, 18) / 2) for _ in range(80)
    ]
    edge_case_points = [
        (-9.0, 1.0),
        (9.0, 1.0),
        (2.0, -9.0),
        (2.0, 9.0),
        (2.0, 9.0),
        (0.25, 0.25),
        (0.25, 0.25),
    ]
    segments = list(itertools.pairwise(vertices + random_points + edge_case_points))
    layer = BruteForceLayer(sorted(stars, key=lambda star: star["ordinal"]))
    expected = Counter()
    for segment_id, segment in enumerate(segments):
        for geoid, share in layer.shares(*segment):
            expected[segment_id, geoid] += share

    rows = [
        (segment_id, *start, *end) for segment_id, (start, end) in enumerate(segments)
    ]
    segments_df = spark.createDataFrame(
        rows, "id int, lon1 double, lat1 double, lon2 double, lat2 double"
    )
    grid = build_region_grid(
        spark.createDataFrame(stars, SCHEMAS["county_shapes"]), cell_size=cell_size
    )
    shares_df = (
        split_segments(segments_df, grid)
        .groupBy("id", "geoid")
        .agg(F.sum("share").alias("share"))
    )
    assert_same_rows(
        shares_df.dropna().where("share > 1e-12"),
        [(*key, share) for key, share in expected.items() if key[1]],
    )


def test_road_length_by_county(spark, data_dir):
    layer = BruteForceLayer(
        sorted(
            read_table_rows(data_dir, "county_shapes"),
            key=lambda county: county["ordinal"],
        )
    )
    segments_sql = f"""WITH {MAP_CTES}, {SEGMENTS_CTE} SELECT tags['highway'] AS highway, x1, y1, x2, y2, length_m
                   FROM segments JOIN ways ON id = way_id WHERE highway IS NOT NULL"""
    totals = Counter()
    for highway, x1, y1, x2, y2, length in collect_rows(
        run_sql(segments_sql, data_dir)
    ):
        for geoid, share in layer.shares((x1, y1), (x2, y2)):
            totals[geoid, highway] += share * length
    expected = [
        (*key, length) for key, length in totals.items() if key[0] and length >= 1
    ]
    assert_same_rows(
        roads.county_road_length(spark, data_dir), expected, tolerance=1e-7
    )


def _read_archive_records(spark, data_dir: str, condition: str) -> list[dict]:
    records_df = get_valid_records(
        decode_archives(
            read_table(spark, data_dir, "boundary_archives").where(condition)
        )
    )
    return records_df.orderBy("file_name", "ordinal").toArrow().to_pylist()


def test_hospital_map_counts_match_broad_extract(spark, data_dir, tmp_path):
    records = _read_archive_records(spark, data_dir, "file_name = 'county.zip'")
    layer = BruteForceLayer(records)
    points = collect_rows(
        run_sql(
            f"WITH {MAP_CTES} SELECT lon, lat FROM broad_extract WHERE lon + lat NOTNULL",
            data_dir,
        )
    )
    counts = Counter(
        layer.region_of(*(float(np.float32(value)) for value in point))
        for point in points
    )
    del counts[None]
    min_count = min(counts.values())
    max_count = max(counts.values())
    expected = [
        (
            record["geoid"],
            record["name"],
            count,
            min(8, 9 * (count - min_count) // (max_count - min_count)),
        )
        for record in records
        if (count := counts[record["geoid"]])
    ]
    assert_same_rows(
        maps.county_hospital_map(spark, data_dir, str(tmp_path), "maps", RUN_TIME),
        expected,
    )
    features = map(
        json.loads, read_text_lines(tmp_path / "maps" / RUN_FOLDER / "counties")
    )
    assert_same_rows((feature["properties"].values() for feature in features), expected)


def test_facility_map_is_projected_and_rerun_is_idempotent(spark, odd_dir, tmp_path):
    run_dir = tmp_path / "maps" / RUN_FOLDER
    previous_run_file = tmp_path / "maps" / "earlier" / "part-0.txt"
    stale_file = run_dir / "counties" / "part-of-a-stopped-run.txt"
    for path in (previous_run_file, stale_file):
        path.parent.mkdir(parents=True)
        path.write_text("{}\n")

    counts_df = maps.county_facility_map(
        spark, odd_dir, str(tmp_path), "maps", RUN_TIME
    )

    written_rows = [
        json.loads(line)["properties"].values()
        for line in read_text_lines(run_dir / "counties")
    ]
    assert_same_rows(written_rows, collect_rows(counts_df))
    states = {
        state["properties"]["GEOID"]: state
        for state in map(json.loads, read_text_lines(run_dir / "states"))
    }
    assert sorted(states) == ["01", "02"]
    assert states["01"]["geometry"]["coordinates"][0][3] == pytest.approx(
        [0, 280_000], abs=1_000
    )
    assert previous_run_file.read_text() == "{}\n"


def test_point_export_is_partitioned_by_state(spark, odd_dir, tmp_path):
    exported_df = maps.facility_geojson_export(
        spark, odd_dir, str(tmp_path), "points", RUN_TIME
    )
    run_dir = tmp_path / "points" / RUN_FOLDER
    assert {path.name for path in run_dir.glob("statefp=*")} == {
        f"statefp={statefp}" for statefp in ("01", "02", "09", "none")
    }
    features = [json.loads(line) for line in read_text_lines(run_dir)]
    assert len(features) == exported_df.count()
    assert {
        "type": "Feature",
        "properties": {
            "type": "node",
            "id": 9,
            "amenity": "clinic",
            "name": None,
            "geoid": None,
        },
        "geometry": {"type": "Point", "coordinates": [0, 0]},
    } in features


def test_intended_mode_counts_each_facility_once(spark, odd_dir):
    planet_df = read_table(spark, odd_dir, "planet")
    shapes_df = read_table(spark, odd_dir, "county_shapes")
    counts_df = get_regions_with_amenity_counts(
        planet_df, shapes_df, mode="intended"
    ).select("geoid", "name", "number_of_hospitals")
    assert_same_rows(
        counts_df,
        collect_rows(
            run_sql(
                f"SELECT geoid, name, facilities FROM ({COUNTY_FACILITY_MAP})", odd_dir
            )
        ),
    )


@pytest.mark.parametrize(("tables", "unreadable"), [("odd_dir", 3), ("sample_dir", 2)])
def test_tract_counts(spark, request, tmp_path, tables, unreadable):
    data_dir = request.getfixturevalue(tables)
    tracts = _read_archive_records(spark, data_dir, "layer = 'tract'")
    layer = BruteForceLayer(tracts)
    facilities = run_sql(
        f"WITH {MAP_CTES} SELECT lon::DOUBLE, lat::DOUBLE, amenity FROM facilities",
        data_dir,
    )
    assignments = [
        (layer.region_of(x, y), amenity) for x, y, amenity in collect_rows(facilities)
    ]
    total_counts = Counter(geoid for geoid, _ in assignments)
    amenity_counts = Counter(assignments)
    expected = {
        (
            tract["geoid"],
            total_counts[tract["geoid"]],
            amenity_counts[tract["geoid"], "hospital"],
        )
        for tract in tracts
    }
    assert_same_rows(
        counties.tract_facility_counts(spark, data_dir, str(tmp_path)), expected
    )
    assert (
        spark.read.parquet(str(tmp_path / "unreadable_archives")).count() == unreadable
    )


def test_approx_node_counts_are_within_tolerance_and_deterministic(spark, data_dir):
    exact_sql = f"WITH {MAP_CTES} SELECT geoid, count(*) FROM {assign_counties_sql('located')} WHERE geoid NOTNULL GROUP BY ALL"
    exact_counts = Counter(dict(collect_rows(run_sql(exact_sql, data_dir))))
    estimates = collect_rows(counties.approx_county_node_counts(spark, data_dir))
    assert len(estimates) == len(read_table_rows(data_dir, "county_shapes"))
    for geoid, sample_count, estimate in estimates:
        assert sample_count <= exact_counts[geoid] and estimate == 10 * sample_count
        assert abs(estimate - exact_counts[geoid]) <= 60 + 18 * math.sqrt(
            exact_counts[geoid]
        )
    assert abs(
        sum(row[2] for row in estimates) - exact_counts.total()
    ) <= 12 * math.sqrt(exact_counts.total())
    assert_same_rows(counties.approx_county_node_counts(spark, data_dir), estimates)


def test_approx_editor_counts_are_within_tolerance(spark, data_dir):
    exact_sql = f"""WITH {MAP_CTES} SELECT coalesce(geoid, statefp, 'all'), count(*), count(DISTINCT uid)
                FROM {assign_counties_sql("located")} WHERE geoid NOTNULL GROUP BY ROLLUP (statefp, geoid)"""
    exact_rows = collect_rows(run_sql(exact_sql, data_dir))
    expected = {
        area: (node_count, pytest.approx(editors, rel=0.05, abs=1))
        for area, node_count, editors in exact_rows
    }
    estimates = collect_rows(counties.approx_editors_per_area(spark, data_dir))
    assert {
        area: (node_count, editors) for _, area, node_count, editors in estimates
    } == expected


@pytest.mark.parametrize(
    ("values", "classes"), [([1, 2, 9, 10], [0, 1, 8, 8]), ([4, 4], [0, 0]), ([], [])]
)
def test_equal_interval_classes(spark, values, classes):
    counts_df = spark.createDataFrame([(value,) for value in values], "n bigint")
    assert_same_rows(
        assign_equal_interval_classes(counts_df, "n"), zip(values, classes, strict=True)
    )
