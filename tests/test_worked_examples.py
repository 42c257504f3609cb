"""Test jobs on small synthetic tables against hand-calculated expected results."""

import math

import pytest

from mapgrove.plans import counties, digits, geometries, history, maps, readings
from tests.builders import (
    make_box_ring,
    make_deletion,
    degrees,
    node,
    region,
    relation,
    make_shapefile_zip,
    way,
    write_tables,
)
from tests.odd_tables import CLINIC, HOSPITAL
from tests.support import assert_same_rows

EARTH_RADIUS_M = 6371008.8
WEST = region("1", 0, [make_box_ring(0, 0, 1, 1)])
EAST = region("2", 1, [make_box_ring(1, 0, 2, 1)])

# A rectangle in the equal-area projection, spanning a quarter of the equator and latitudes 0 to 30 (sin 30 = 0.5).
CORNER_NODES = [
    node(1, 0, 0),
    node(2, 90, 0),
    node(3, 90, 30),
    node(4, 0, 30),
    node(5, None, None),
]
QUADRANT_AREA_M2 = EARTH_RADIUS_M**2 * math.pi / 4


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def test_facility_footprints(run):
    rings = [
        [1, 2, 3, 4, 1],
        [3, 2, 1, 4, 3],
        [1, 2, 1],
        [1, 2, 3, 4],
        [1, 2, 5, 1],
        [1, 2, 9, 1],
    ]
    clinics = [way(way_id, refs, CLINIC) for way_id, refs in enumerate(rings)]
    planet = [*CORNER_NODES, *clinics, way(9, rings[0], {"amenity": "Clinic"})]
    perimeter = EARTH_RADIUS_M * (math.pi / 2 + math.pi / 3 + math.acos(0.25))
    expected = [(way_id, "clinic", 4, QUADRANT_AREA_M2, perimeter) for way_id in (0, 1)]
    assert_same_rows(run(geometries.facility_footprints, planet=planet), expected)


def test_multipolygon_assembly(run):
    member_lists = [
        [(1, "outer"), (2, "outer"), (2, "outer"), (3, "inner"), (99, "label")],
        [(1, "outer")],
        [(1, "outer"), (2, "outer"), (3, "outer")],
        [(3, "inner")],
        [(3, "outer"), (4, "inner")],
        [(3, "outer"), (99, "outer")],
    ]
    relations = [
        relation(n, [("way", *member) for member in members], {"type": "multipolygon"})
        for n, members in enumerate(member_lists)
    ]
    ways = [
        way(1, [1, 2, 3]),
        way(2, [1, 4, 3]),
        way(3, [1, 2, 3, 1]),
        way(4, [1, 5, 2, 1]),
    ]
    expected_failures = [
        (n, "open" if n < 3 else "incomplete", None, None, None) for n in range(1, 6)
    ]
    actual = run(
        geometries.multipolygon_assembly,
        planet=[*CORNER_NODES, *ways, *relations, relation(9, [], {"type": "site"})],
    )
    assert_same_rows(
        actual, [(0, "ok", 1, 1, QUADRANT_AREA_M2 / 2), *expected_failures]
    )


def test_county_facilities_by_year(run):
    versions = [
        *[node(1, 0.5, 0.5, HOSPITAL, at="2019-12-31T23:59")] * 2,
        node(1, 1.5, 0.5, HOSPITAL, at="2020-01-01", version=3),
        node(1, 0.5, 0.5, HOSPITAL, at="2021-01-01", version=2),
        make_deletion("node", 1, 4, at="2022-01-01"),
        way(1, [1], HOSPITAL, at="2018-06-01"),
    ]
    counts_by_county = {
        "1": [(0, 0), (1, 1), (0, -1), (0, 0), (0, 0)],
        "2": [(0, 0), (0, 0), (1, 1), (1, 0), (0, -1)],
    }
    expected = [
        (geoid, year, *counts)
        for geoid, yearly_counts in counts_by_county.items()
        for year, counts in enumerate(yearly_counts, 2018)
    ]
    actual = run(
        history.county_facilities_by_year,
        planet_history=versions,
        county_shapes=[WEST, EAST],
    )
    assert_same_rows(actual, expected)


def test_facility_edits_by_software(run):
    changesets = [
        {"id": n, "tags": [("created_by", editor)]}
        for n, editor in enumerate(["  Pen/1.0", "Pen 2/3", "pen", "/x"])
    ]
    versions = [
        node(1, 0, 0, HOSPITAL, version=n + 1, changeset=n, uid=n or None)
        for n in range(5)
    ]
    extra_versions = [
        versions[0],
        way(1, [1], CLINIC, changeset=0, uid=1),
        node(2, 0, 0, {}),
        make_deletion("node", 1, 9),
    ]
    actual = run(
        history.facility_edits_by_software,
        planet_history=versions + extra_versions,
        changesets=changesets,
    )
    assert_same_rows(
        actual,
        [
            ("Pen", 2020, 3, 2, 2, 1),
            ("pen", 2020, 1, 1, 1, 1),
            ("unknown", 2020, 2, 1, 2, 2),
        ],
    )


def test_county_top_amenities(run):
    amenities = ["a"] * 3 + ["A", "a ", "", "a;b", "b"] * 2 + ["rare"]
    planet = [
        node(n, 1, 0.5, {"amenity": amenity}) for n, amenity in enumerate(amenities)
    ] + [node(99, 5, 5, HOSPITAL)]
    expected = [
        ("1", "a", 3, 1, 3 / 14),
        *(("1", amenity, 2, 2, 2 / 14) for amenity in amenities[3:8]),
    ]
    assert_same_rows(
        run(counties.county_top_amenities, planet=planet, county_shapes=[WEST, EAST]),
        expected,
    )


def test_hottest_readings_per_country(run):
    rows = [
        (n, "x", temperature)
        for n, temperature in enumerate([*range(50, 31, -1), 9, 9, 8])
    ]
    edge_case_rows = [
        rows[0],
        (30, "X", 1),
        (31, "", 2),
        (32, None, 99),
        (33, "x", None),
    ]
    records = [
        {"id": reading_id, "country": country, "temperature": temperature}
        for reading_id, country, temperature in rows + edge_case_rows
    ]
    expected = [
        *((*row, min(row[0] + 1, 20)) for row in rows[:21]),
        (30, "X", 1, 1),
        (31, "", 2, 1),
    ]
    assert_same_rows(
        run(readings.hottest_readings_per_country, readings=records), expected
    )


def test_digit_first_splits(run):
    lines = (
        [("train", "0 3:7 5:9")] * 40
        + [("train", "1")] * 60
        + [("test", "2 1:1")] * 50
        + [("train", "0 9:1 8:1")]
    )
    records = [
        {"line_id": line_id, "folder": folder, "line": line}
        for line_id, (folder, line) in enumerate(lines)
    ]
    gains = [
        (6**2 / 11.8 + 36**2 / 8.2 - 30**2 / 19) / 2,
        (54**2 / 11.8 + 4**2 / 8.2 - 50**2 / 19) / 2,
    ]
    expected = [
        (n, 2, 7.0, gains[n], 60) if n < 2 else (n, None, None, None, None)
        for n in range(10)
    ]
    assert_same_rows(run(digits.digit_first_splits, digit_lines=records), expected)


def test_county_facility_hotspots(run):
    polygons = [
        [make_box_ring(0, 0, 10, 10), make_box_ring(4, 4, 8, 8)],
        [make_box_ring(1, 1, 2, 2)],
        [make_box_ring(5, 5, 6, 6)],
        [make_box_ring(7, 5, 8, 6)],
        [[(10, 3), (12, 4), (12, 2), (10, 3)]],
        [make_box_ring(11, 0, 11.5, 9)],
    ]
    county_shapes = [
        region(str(index), index, rings) for index, rings in enumerate(polygons)
    ]
    planet = [node(node_id, 1.5, 1.5, HOSPITAL) for node_id in range(6)]
    neighborhood_stats = [(3, 6), (1, 6), (0, 0), (1, 6), (2, 6), (1, 0)]
    expected = [
        (
            str(n),
            0 if n else 6,
            num_neighbors,
            local_sum,
            (local_sum - num_neighbors - 1)
            / math.sqrt((num_neighbors + 1) * (5 - num_neighbors)),
        )
        for n, (num_neighbors, local_sum) in enumerate(neighborhood_stats)
    ]
    assert_same_rows(
        run(
            counties.county_facility_hotspots,
            planet=planet,
            county_shapes=county_shapes,
        ),
        expected,
    )


def test_hotspot_score_is_null_when_variance_is_zero(run):
    actual = run(counties.county_facility_hotspots, county_shapes=[WEST, EAST])
    assert_same_rows(actual, [("1", 0, 1, 0, None), ("2", 0, 1, 0, None)])


def test_county_map_legend(spark, tmp_path):
    records = [
        (str(n), "County", [make_box_ring(n - 100, 30, n - 99, 31)]) for n in range(4)
    ]
    planet = [
        node(20 * n + k, n - 99.5, 30.5)
        for n, count in enumerate([1, 3, 19])
        for k in range(count)
    ]
    archives = [
        {
            "file_name": "county.zip",
            "layer": "county",
            "content": make_shapefile_zip(records),
        }
    ]
    tables = write_tables(
        tmp_path / "tables", planet=planet, boundary_archives=archives
    )
    expected = [(n, 1.0 + 2 * n, 3.0 + 2 * n, int(n in (0, 1, 8))) for n in range(9)]
    assert_same_rows(
        maps.county_map_legend(spark, tables, str(tmp_path), "map"), expected
    )
    assert {path.name for path in tmp_path.glob("map/*/*")} == {
        "counties",
        "states",
        "legend",
    }


def test_way_edit_propagation_is_idempotent(spark, tmp_path):
    way_refs = [[1, 2], [1, 3], [1, 4], [1, 4], [1, 4], [1, 4], [6]]
    planet = [
        *CORNER_NODES,
        *(way(way_id, refs) for way_id, refs in enumerate(way_refs)),
    ]
    edits = [
        node(2, 91, -1, version=2),
        make_deletion("node", 3, 2),
        node(4, 7, 7),
        node(6, 6, 6),
    ]
    edits += [
        make_deletion("way", 2, 2),
        way(3, [4, 1], version=2),
        way(4, [1, 5, 4], version=2),
        way(9, [4, 4]),
    ]
    tables = write_tables(tmp_path / "tables", planet=planet, planet_history=edits)
    expected_changes = [
        *[
            (0, "nodes_changed", 2, 2, 0, -1, 91, 0),
            (1, "nodes_changed", 2, 1, 0, 0, 90, 30),
        ],
        *[(2, "deleted", 2, 0, 0, 0, 0, 30), (3, "relinked", 2, 2, 0, 0, 0, 30)],
        *[(6, "nodes_changed", 0, 1, 6, 6, 6, 6), (9, "created", 0, 2, 0, 30, 0, 30)],
    ]
    for _ in range(2):
        actual = history.way_edit_propagation(spark, tables, str(tmp_path))
        assert_same_rows(
            actual, [(*row[:4], *map(degrees, row[4:])) for row in expected_changes]
        )
    (changes_path,) = tmp_path.glob("way_lines/*-changes-*")
    stored_df = spark.read.parquet(str(changes_path)).selectExpr("way_id", "size(line)")
    assert_same_rows(stored_df, [(row[0], row[3]) for row in expected_changes])
