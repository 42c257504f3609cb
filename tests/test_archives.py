"""Tests for boundary archives, using synthetic data with unusual fields, varied CRSs and intentional corruption."""

import json

import pytest

from mapgrove.plans import boundaries, counties
from mapgrove.sources.coordinate_systems import parse_coordinate_system
from mapgrove.sources.shapefiles import read_boundaries
from tests.builders import (
    make_dbf,
    make_box_ring,
    node,
    make_shapefile_zip,
    write_tables,
)
from tests.odd_tables import HOSPITAL
from tests.support import assert_same_rows, read_text_lines

GEOGRAPHIC_CRS_WKT = 'GEOGCS["Plain",DATUM["D",SPHEROID["S",6378137,298.25]],PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925]]'
PROJECTED_CRS_WKT = f'PROJCS["Plane, [north]",{GEOGRAPHIC_CRS_WKT},PROJECTION["Albers"],UNIT["Meter",1],AXIS["X",EAST]]'
RECORDS = [(f"0{n}", f"Tract {n}", [make_box_ring(n, 0, n + 1, 1)]) for n in range(3)]


def _write_input_tables(folder, planet=(), **contents: bytes) -> str:
    archives = [
        {"file_name": name, "layer": "tract", "content": content}
        for name, content in contents.items()
    ]
    return write_tables(
        folder / "tables", boundary_archives=archives, planet=list(planet)
    )


def test_keeps_valid_records_from_corrupt_archives(spark, tmp_path):
    data_dir = _write_input_tables(
        tmp_path,
        [node(1, 1.5, 0.5, HOSPITAL), node(2, 2.5, 0.5, HOSPITAL)],
        cut=make_shapefile_zip(RECORDS, cut=8),
        uneven=make_shapefile_zip(
            RECORDS, dbf=make_dbf([("GEOID", "C", 2)], [(b" ", "77")])
        ),
        hollow=make_shapefile_zip(
            [
                ("88", "Bare", [[], make_box_ring(0, 0, 1, 1)]),
                ("99", "Next", [make_box_ring(5, 5, 6, 6)]),
            ]
        ),
    )
    ingested_df = boundaries.boundary_archive_ingest(spark, data_dir, str(tmp_path))
    assert_same_rows(
        ingested_df.select("file_name", "ordinal"),
        [("cut", 0), ("cut", 1), ("uneven", 0), ("hollow", 1)],
    )
    counts_df = counties.tract_facility_counts(spark, data_dir, str(tmp_path))
    assert_same_rows(
        counts_df, [("00", 0, 0), ("01", 1, 1), ("77", 0, 0), ("99", 0, 0)]
    )
    for report in ("quarantine", "unreadable_archives"):
        rejected_df = spark.read.parquet(str(tmp_path / report)).select(
            "file_name", "ordinal"
        )
        assert_same_rows(rejected_df, [("cut", 2), ("uneven", 1), ("hollow", 0)])


def test_preserves_and_exports_all_dbf_fields(spark, tmp_path):
    fields = [("Code", "C", 6), ("AREA", "N", 20), ("SHARE", "F", 8), ("SEEN", "D", 9)]
    populated_row = (b" ", ' 0"é', " 9007199254740993", "  -.5e1", " 20200101")
    null_row = (b" ", "", "***", "1e999", "")
    rows = [populated_row, (b"*", *"abcd"), null_row]
    data_dir = _write_input_tables(
        tmp_path,
        odd=make_shapefile_zip(RECORDS, dbf=make_dbf(fields, rows)),
        broken=b"no archive",
    )
    expected = [
        *[
            (0, 0, "Code", "C", ' 0"é', None),
            (0, 1, "AREA", "N", "9007199254740993", 2.0**53),
        ],
        *[(0, 2, "SHARE", "F", "-.5e1", -5.0), (0, 3, "SEEN", "D", "20200101", None)],
        *[(2, 0, "Code", "C", None, None), (2, 1, "AREA", "N", "***", None)],
        *[(2, 2, "SHARE", "F", "1e999", None), (2, 3, "SEEN", "D", None, None)],
    ]
    attributes_df = boundaries.boundary_archive_attributes(
        spark, data_dir, str(tmp_path)
    )
    assert_same_rows(attributes_df.drop("file_name", "layer"), expected)
    features = [json.loads(line) for line in read_text_lines(tmp_path / "features")]
    features.sort(key=lambda feature: feature["geometry"]["coordinates"])
    expected_properties = {
        "Code": ' 0"é',
        "AREA": 2**53 + 1,
        "SHARE": -5.0,
        "SEEN": "20200101",
    }
    assert [feature["properties"] for feature in features] == [
        expected_properties,
        dict.fromkeys(expected_properties),
    ]
    assert features[0]["geometry"]["coordinates"] == [
        [list(point) for point in make_box_ring(0, 0, 1, 1)]
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            ' geogcs ( "a" ,\n unit ( "d" , 1.745329252E-2 ) ) ',
            ("geographic", "a", "d", 0.01745329252, True),
        ),
        (PROJECTED_CRS_WKT, ("projected", "Plane, [north]", "Meter", 1.0, False)),
        (
            GEOGRAPHIC_CRS_WKT.replace("0.0]", "2.33]"),
            ("geographic", "Plain", "Degree", 0.0174532925, False),
        ),
        ('GEOGCS["a",UNIT["grad",0.0157]]', ("geographic", "a", "grad", 0.0157, False)),
        *(
            (text, None)
            for text in (
                "",
                GEOGRAPHIC_CRS_WKT[:-1],
                f"{GEOGRAPHIC_CRS_WKT}]",
                f'PROJCS["a",{GEOGRAPHIC_CRS_WKT}]',
                'LOCAL_CS["a"]',
            )
        ),
    ],
)
def test_crs_parsing_requires_well_formed_wkt_with_top_level_unit(text, expected):
    assert parse_coordinate_system(text) == expected


def test_crs_check_loads_only_archives_in_degrees(spark, tmp_path):
    archives = {
        "ok": make_shapefile_zip(RECORDS, prj=GEOGRAPHIC_CRS_WKT),
        "not_degrees": make_shapefile_zip(RECORDS, prj=PROJECTED_CRS_WKT),
        "undeclared": make_shapefile_zip(RECORDS),
        "unreadable": make_shapefile_zip(
            RECORDS, without=".dbf", prj=GEOGRAPHIC_CRS_WKT
        ),
        "out_of_range": make_shapefile_zip(
            [*RECORDS, ("9", "Far", [make_box_ring(0, 0, 1, 90.5)])],
            prj=GEOGRAPHIC_CRS_WKT,
        ),
    }
    status_df = boundaries.boundary_crs_check(
        spark, _write_input_tables(tmp_path, **archives), str(tmp_path)
    )
    expected = zip(
        archives, archives, ["Degree", "Meter", None, None, "Degree"], strict=True
    )
    assert_same_rows(status_df.select("file_name", "status", "unit_name"), expected)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "boundaries")).select("file_name"),
        [("ok",)] * 3,
    )
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 4


def test_read_boundaries_skips_projected_crs(spark, tmp_path, caplog):
    (tmp_path / "plane.zip").write_bytes(
        make_shapefile_zip(RECORDS, prj=PROJECTED_CRS_WKT)
    )
    assert (
        read_boundaries(spark, str(tmp_path)).count() == 0
        and "not longitude and latitude" in caplog.text
    )
