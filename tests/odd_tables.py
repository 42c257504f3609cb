"""Small synthetic test tables in which nearly every row is an edge case."""

from __future__ import annotations

import math
import random

from tests.builders import (
    make_box_ring,
    degrees,
    make_deletion,
    utc_datetime,
    node,
    region,
    relation,
    make_shapefile_zip,
    split,
    way,
)

HOSPITAL, CLINIC, DOCTORS = (
    {"amenity": amenity} for amenity in ("hospital", "clinic", "doctors")
)
ROAD = {"highway": "residential"}
AREA = {"type": "multipolygon"}
TOWN = {"place": "town"}
SPECIAL_CHARS_NAME = ' "Sœur" \\ Clinic,\n🏥 '

LAKE_COUNTY = [
    make_box_ring(-100, 40, -98, 42),
    make_box_ring(-99.5, 40.5, -98.5, 41.5)[::-1],
]
LAKE_ISLAND = [make_box_ring(-99.2, 40.8, -98.8, 41.2)]
NOTCHED_COUNTY = [[(-98, 40), (-98, 42), (-96, 42), (-97, 41), (-96, 40), (-98, 40)]]
WEDGE_COUNTY = [[(-97, 41), (-96, 42), (-95.1, 41), (-96, 40), (-97, 41)]]


def build_edge_case_tables() -> dict[str, list[dict]]:
    return {
        "planet": _make_nodes() + _make_ways() + _make_relations(),
        "planet_history": _make_history(),
        "changesets": _make_changesets(),
        "county_shapes": [
            region("01001", 3, LAKE_COUNTY, LAKE_ISLAND, name=SPECIAL_CHARS_NAME),
            region("01003", 1, NOTCHED_COUNTY),
            region("02001", 0, WEDGE_COUNTY),
            region("02003", 2, [make_box_ring(-100.5, 41.75, -99.75, 43)]),
            region(
                "09001",
                4,
                [make_box_ring(179, 51, 180, 52)],
                [make_box_ring(-180, 51, -179, 52)],
            ),
            region("02005", 5, [make_box_ring(-80, 30, -79, 31)]),
        ],
        "state_shapes": [
            region("01", 0, [make_box_ring(-100, 40, -96, 42)]),
            region("02", 1, WEDGE_COUNTY),
        ],
        "boundary_archives": _make_archives(),
        "readings": _make_readings(),
        "labeled_points": _make_points(),
        "digit_lines": _make_digit_lines(),
        "model_trees": _make_trees(),
    }


def _make_nodes() -> list[dict]:
    outer_ring_nodes = [
        node(30 + n, x, y)
        for n, (x, y) in enumerate(make_box_ring(-97.901, 40.1, -97.9, 40.101)[:4])
    ]
    inner_ring_nodes = [
        node(40 + n, x, y)
        for n, (x, y) in enumerate(
            make_box_ring(-97.9008, 40.1002, -97.9006, 40.1004)[:4]
        )
    ]
    return [
        node(1, -99.75, 40.25, HOSPITAL | {"name": SPECIAL_CHARS_NAME}),
        node(2, -98, 41, CLINIC),
        node(3, -99.4, 41, DOCTORS),
        node(4, -99, 41, DOCTORS | TOWN),
        node(5, -99.5, 41, CLINIC),
        node(6, -97, 41, HOSPITAL, version=3),
        node(7, -99.9, 41.9, HOSPITAL),
        node(8, None, 41, HOSPITAL),
        node(9, 0, 0, CLINIC),
        node(10, 179.9995, 51.5, HOSPITAL),
        node(11, -179.9995, 51.5, CLINIC),
        node(12, -179.99, 51.5, TOWN),
        node(13, -161.75583, 19.50139, HOSPITAL),
        node(14, -68.0119699, 64.85694, HOSPITAL),
        node(15, -98.0000001, 40.5, {"amenity": "Hospital"}),
        node(16, -97.5, 40.5, {"amenity": "clinic;doctors", "building": "hospital"}),
        node(17, -97.5, 40.5, {"amenity": ""}),
        node(18, -96, 42, {}),
        node(19, 25, 90, TOWN),
        node(20, -97.9005, 40.1005, CLINIC | {"name": "Twin"}),
        node(21, -97.9, 40.1005, DOCTORS),
        node(22, -99.75, 40.25, HOSPITAL),
        node(23, -99.751, 40.25),
        node(5_000_000_001, 100, -45, {"place": "Town"}),
        *outer_ring_nodes,
        *inner_ring_nodes,
    ]


def _make_ways() -> list[dict]:
    return [
        way(1, [999, 8, 2, 1, 2], CLINIC),
        way(2, [30, 31, 32, 33, 30], CLINIC | {"name": "Twin"}),
        way(3, None, HOSPITAL),
        way(4, [], HOSPITAL),
        way(5, [10, 1], HOSPITAL),
        way(6, [7], DOCTORS),
        way(7, [30, 32, 31, 21, 33, 30], DOCTORS),
        way(8, [30, 31, 999, 30], HOSPITAL),
        way(10, [23, 3, 4, 4, 2, 6, 18], ROAD),
        way(11, [18, 6, 8, 16, 17, 999, 30, 31], {"highway": ""}),
        way(12, [5, 23, 7], ROAD),
        way(20, [30, 31, 32]),
        way(21, [30, 33, 32]),
        way(22, [40, 41, 42, 43, 40]),
    ]


def _make_relations() -> list[dict]:
    outer_members = [("way", 20, "outer"), ("way", 21, "outer")]
    return [
        relation(
            1,
            [
                *outer_members,
                *outer_members,
                ("way", 22, "inner"),
                ("node", 20, "outer"),
                ("way", 999, ""),
            ],
            AREA | CLINIC,
        ),
        relation(2, outer_members[:1], AREA),
        relation(3, [("way", 22, "inner")], AREA),
        relation(4, [*outer_members, ("way", 8, "inner")], AREA),
        relation(5, None, AREA | HOSPITAL),
        relation(6, [*outer_members, ("way", 22, "outer")], AREA),
        relation(
            7,
            [("relation", 8, ""), ("relation", 1, ""), ("relation", 777, "")],
            HOSPITAL | {"type": "network"},
        ),
        relation(8, [("relation", 9, ""), ("node", 20, "a"), ("node", 20, "b")]),
        relation(9, [("relation", 7, ""), ("way", 20, "")]),
    ]


def _make_history() -> list[dict]:
    versions = [
        node(1, -99.75, 40.25, HOSPITAL, at="2016-12-31T23:59:59"),
        node(1, -97.5, 40.25, CLINIC, at="2019-01-01", version=2, changeset=2),
        node(2, -98, 41, {"amenity": "school"}, at="2022-01-01", version=4),
        node(2, -98, 41, CLINIC, at="2023-05-01", version=2, changeset=3),
        node(6, -99.75, 41, DOCTORS, version=3, changeset=404),
        make_deletion("node", 7, version=2),
        make_deletion("node", 5, version=2, at="2018-01-01"),
        node(5, -99.5, 41, DOCTORS, at="2022-01-01T00:00:01", version=3, changeset=4),
        node(50, -79.5, 30.5, HOSPITAL, at="2017-01-01", changeset=2),
        node(51, -79.5, 30.5, HOSPITAL, at="2017-01-01"),
        make_deletion("node", 51, version=2, at="2019-03-01"),
        node(52, None, None, HOSPITAL),
        way(1, [1, 2, 5, 51, 999, 1], CLINIC, at="2019-01-01", version=2),
        way(1, [2, 51], HOSPITAL, at="2024-01-01", version=3),
        way(60, None, at="2015-01-01"),
        make_deletion("relation", 1, version=2),
        relation(60, [("node", 1, "")], DOCTORS),
    ]
    return versions + versions[::3]


def _make_changesets() -> list[dict]:
    def make_changeset(
        changeset_id: int, created_by: str | None, *bounds: float | None
    ) -> dict:
        bbox = dict(
            zip(
                ("min_lon", "max_lon", "min_lat", "max_lat"),
                map(degrees, bounds),
                strict=True,
            )
        )
        tags = None if created_by is None else [("created_by", created_by)]
        defaults = {
            "created_at": utc_datetime("2020-01-01"),
            "is_open": False,
            "comments_count": 0,
        }
        return {
            "id": changeset_id,
            "tags": tags,
            "num_changes": changeset_id * 10,
            "uid": changeset_id % 2 or None,
            **defaults,
            **bbox,
        }

    return [
        make_changeset(1, "  Mapper/2.1 beta", -98.1, -97.9, 40, 42),
        make_changeset(2, "/1.0", -180, -15, 0, 82),
        make_changeset(3, None, None, -97, 40, 42),
        make_changeset(4, "Édit\tor 3", -99.5, -99.3, 41, 41),
    ]


def _make_archives() -> list[dict]:
    counties = [
        ("01003", "Notch", NOTCHED_COUNTY),
        (
            "01001",
            " Lac Écho",
            [
                LAKE_COUNTY[1],
                *LAKE_ISLAND,
                make_box_ring(-99.1, 40.9, -99.05, 41)[::-1],
                LAKE_COUNTY[0],
            ],
        ),
    ]
    tracts = [
        ("01001000001", "No shape", None),
        ("01001000002", "Deleted", [make_box_ring(-101, 39, -95, 43)], "deleted"),
        ("01001000003", "West", [make_box_ring(-100, 40, -98, 42)]),
        ("01001000004", "Empty", [make_box_ring(-60, 40, -58, 42)]),
    ]
    contents = {
        "county.zip": make_shapefile_zip(counties),
        "state.zip": make_shapefile_zip(
            [("01", "First", [make_box_ring(-100, 40, -96, 42)])]
        ),
        "tract_b.zip": make_shapefile_zip(tracts),
        "tract_b_again.zip": make_shapefile_zip(tracts),
        "tract_a.zip": make_shapefile_zip([("01003000001", "East", NOTCHED_COUNTY)]),
        # The next three archives are intentionally corrupt.
        "tract_cut.zip": make_shapefile_zip(tracts)[:150],
        "tract_no_table.zip": make_shapefile_zip(tracts, without=".dbf"),
        "tract_short_shapes.zip": make_shapefile_zip(tracts, cut=20),
    }
    return [
        {"file_name": name, "layer": name[:6].strip("._"), "content": data}
        for name, data in contents.items()
    ]


def _make_readings() -> list[dict]:
    columns = (
        "country",
        "temperature",
        "normal",
        "bignormal",
        "wall_clock",
        "zone_name",
    )
    values = [
        ("Peru", 5, -5.0, 5.0, "1883-11-10 00:00:00", "America/Los_Angeles"),
        ("Peru", 5, -6.0, 5.0, "1883-11-19 00:00:00", "America/Los_Angeles"),
        ("Peru", 7, math.nan, 1.0, "2024-03-10 02:30:00", "America/Los_Angeles"),
        ("Peru", None, 1.0, 1.0, "2024-11-03 01:30:00", "America/Los_Angeles"),
        ("Peru", None, None, 1.0, "2024-10-06 02:15:00", "Australia/Lord_Howe"),
        ("PERU", -99999, 1.0, 1.0, "2024-09-29 03:00:00", "UTC"),
        ("Peru ", -(2**31), 1.0, 1.0, "2024-02-30 10:00:00", "UTC"),
        ("", 7, math.inf, 0.0, "2024-01-01", "Asia/Kathmandu"),
        (None, 3, -math.inf, 1.0, "2024-01-01 00:00:00\n", "Asia/Kathmandu"),
        (None, 0, 0.0, -1.0, "2024-01-01 23:59:60", "UTC"),
        ("Chad", 7, 1.0, 1.0, "2024-01-01 00:00:00", "+01:00"),
        ("Chad", 7, 1.0, 1.0, "2024-01-01 00:00:00", "PST"),
        ("Chad", 1, 1.0, 1.0, "2024-01-01 00:00:00", "europe/berlin"),
        ("Chad", 1, 1.0, 1.0, "2024-07-01 00:00:00", "EST"),
        ("Chad", 1, 1.0, 1.0, None, None),
        *[
            ("Mali", n // 3, 1.0, 1.0, "1884-01-01 12:00:00", "America/St_Johns")
            for n in range(70)
        ],
    ]
    rows = [
        {"id": n, "uuid": f"u{n}", **dict(zip(columns, row, strict=True))}
        for n, row in enumerate(values)
    ]
    return rows + rows[::4]


def _make_points() -> list[dict]:
    rng = random.Random(1)
    valid_rows = [
        (
            n % 2,
            [
                round(rng.gauss(n % 2, 1), 1),
                1.0,
                0.0,
                -0.0,
                1e-300 * n,
                *(rng.random() for _ in range(45)),
            ],
        )
        for n in range(27)
    ]
    vector = valid_rows[0][1]
    invalid_rows = [
        (1, [invalid_value, *vector[1:]])
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    rows = [
        *valid_rows,
        *invalid_rows,
        (1, vector),
        (None, vector),
        (2, vector),
        (0, None),
        (0, []),
        (1, [*vector, 1.0]),
    ]
    return [
        {"point_id": (n * 17) % 41 - 5, "label": label, "features": features}
        for n, (label, features) in enumerate(rows)
    ]


def _make_digit_lines() -> list[dict]:
    # Most of these lines are intentionally malformed.
    edge_cases = [
        "",
        "   ",
        "# 3 1:1",
        " #",
        "3",
        " 5.0  1:0 2:.5e1 784:+2. ",
        "1e0 01:-3",
        "-0 7:1",
        "12 1:1",
        "2.5 1:1",
    ]
    edge_cases += [
        "3 0:1",
        "3 785:1",
        "3 2:1 2:1",
        "3 2:1 1:1",
        "3 1:NaN",
        "3 1:1e999",
        "3 1:",
        "3 +1:2",
        "3 1:2:3",
        "٣ 1:1",
    ]
    edge_cases += [
        "3\t1:1",
        "3 1:1\n",
        "3 1:1\n4 1:1",
        "3 99999999999999999999:1",
        "3 1.0:1",
        "1e999",
        "3 1:1d",
        "0x3",
        "?",
    ]
    valid_lines = [
        f"{n % 2} {1 + n % 2}:{100 + n % 5} 9:{n % 3 - 1} 300:{n}" for n in range(150)
    ]
    lines = [
        (folder, line)
        for folder in ("train", "test")
        for line in edge_cases + valid_lines[:6]
    ]
    lines += [("train", line) for line in valid_lines] + [("spare", "7 1:1")]
    return [
        {"line_id": 3 * n, "folder": folder, "line": line}
        for n, (folder, line) in enumerate(lines)
    ]


def _make_trees() -> list[dict]:
    trees = [
        ("b/twin", "binary", 1, 1, split(0, 0.5, -0.5, 0.5)),
        ("007", "binary", 1, 1, split(0, 0.5, -0.5, 0.5)),
        ("gaps", "binary", 2, 1, split(1, 1.0, 9, 0.25)),
        ("gaps", "binary", 5, 1, [{"leaf": -0.25}]),
        ("gaps", "binary", 5, 1, split(7, 0.5, 0, 1)),
        ("first", "digits", 1, 0, split(0, 100, 0, 2)),
        ("first", "digits", 1, 1, split(1, 101, -1, 1)),
        ("first", "digits", 2, 9, split(8, 0, 1, 0)),
        ("flat", "digits", 1, 4, [{"leaf": 0.0}]),
    ]
    columns = ("model_name", "task", "round_no", "class_no", "nodes")
    return [
        {"tree_id": n, **dict(zip(columns, tree, strict=True))}
        for n, tree in enumerate(trees)
    ]
