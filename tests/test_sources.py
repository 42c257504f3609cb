"""Tests for readers, writers, and the ingest and export jobs built on them."""

import json
import math
import re
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, explode

from mapgrove.plans import boundaries, digits, extraction, features, geometries, ingest
from mapgrove.session import session_setting, get_shared_dir
from mapgrove.sources.shapefiles import read_boundaries
from mapgrove.sources.sinks import copy_to_orc, write_result, write_table
from mapgrove.sources.sparse_text import (
    format_line,
    read_libsvm,
    read_numbered_lines,
    to_dense,
    parse_valid_lines,
)
from mapgrove.sources.tables import SchemaMismatchError, read_entities, read_table
from tests.builders import make_box_ring, region, make_shapefile_zip
from tests.odd_tables import SPECIAL_CHARS_NAME
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_table_rows,
    read_text_lines,
)


def _list_subdirs(path) -> set[str]:
    return {child.name for child in path.iterdir() if child.is_dir()}


def test_shared_dir_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_orc_round_trip_preserves_nested_columns(spark, odd_dir, tmp_path):
    planet_df = read_table(spark, odd_dir, "planet")
    assert_same_rows(
        copy_to_orc(planet_df, str(tmp_path), "planet"), planet_df.toArrow()
    )
    assert _list_subdirs(tmp_path / "planet") == {
        "type=node",
        "type=way",
        "type=relation",
    }


def test_read_entities_accepts_public_export_column_names(spark, odd_dir, tmp_path):
    planet_df = read_table(spark, odd_dir, "planet")
    planet_df.withColumnsRenamed(
        {"edited_at": "timestamp", "user_name": "user"}
    ).write.orc(str(tmp_path / "export"))
    assert_same_rows(
        read_entities(spark, str(tmp_path / "export")), planet_df.toArrow()
    )


def test_schema_mismatch_error_lists_invalid_columns(spark, odd_dir, tmp_path):
    planet_df = read_table(spark, odd_dir, "planet")
    planet_df.drop("nds").withColumn("lat", col("lat").cast("double")).write.orc(
        str(tmp_path / "wrong")
    )
    message = "column lat is double, expected decimal(9,7); column nds is missing"
    with pytest.raises(SchemaMismatchError, match=re.escape(message)):
        read_entities(spark, str(tmp_path / "wrong"))


def test_overwrite_survives_failed_write_and_archives_previous_version(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "table"))
    with pytest.raises(Exception, match="stopped"):
        write_table(
            spark.range(1).selectExpr("bigint(raise_error('stopped')) AS id"),
            str(tmp_path / "table"),
        )
    assert spark.read.parquet(str(tmp_path / "table")).count() == 3
    assert write_table(spark.range(5), str(tmp_path / "table")).count() == 5
    (superseded_dir,) = (tmp_path / "_superseded").iterdir()
    assert spark.read.parquet(str(superseded_dir)).count() == 3


def test_each_run_writes_to_its_own_directory(spark, tmp_path):
    for centisecond in (0, 1):
        write_result(
            spark.range(2),
            str(tmp_path),
            datetime(2025, 1, 2, 3, 4, 5, centisecond * 10_000),
            "json",
        )
    assert _list_subdirs(tmp_path) == {
        "2025-01-02T03-04-05-00",
        "2025-01-02T03-04-05-01",
    }


def test_validation_routes_each_entity_to_clean_or_quarantine(spark, odd_dir, tmp_path):
    violations_df = ingest.planet_validation(spark, odd_dir, str(tmp_path))
    clean_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("clean", "quarantine")
    )
    assert_same_rows(
        clean_df.unionByName(quarantine_df.drop("rules")),
        read_table(spark, odd_dir, "planet").toArrow(),
    )
    assert_same_rows(
        quarantine_df.select("type", "id", explode("rules")),
        collect_rows(violations_df.drop("defects")),
    )


def test_bbox_extract_writes_entities_unchanged(spark, odd_dir, tmp_path):
    selected_df = extraction.box_extract_with_ways(
        spark, odd_dir, str(tmp_path), box=(179, 51, 180, 52)
    )
    assert_same_rows(
        selected_df,
        [("node", 10, "inside"), ("way", 5, "touching"), ("node", 1, "completing")],
    )
    planet_df = read_table(spark, odd_dir, "planet")
    expected = planet_df.join(selected_df, ["id", "type"], "left_semi").toArrow()
    assert_same_rows(read_entities(spark, str(tmp_path / "extract")), expected)


def test_way_geometries_preserve_point_order(spark, odd_dir, tmp_path):
    geometries.way_geometries(spark, odd_dir, str(tmp_path))
    way_row = spark.read.parquet(str(tmp_path / "ways")).where("way_id = 1").first()
    assert way_row.tags == {"amenity": "clinic"}
    assert [(point.position, point.node_id) for point in way_row.points] == [
        (2, 2),
        (3, 1),
        (4, 2),
    ]


def test_shapefile_round_trip_assigns_each_hole_to_its_shell(spark, tmp_path):
    outer_shell = make_box_ring(0, 0, 10, 10)
    outer_hole = make_box_ring(1, 1, 9, 9)[::-1]
    inner_shell = make_box_ring(2, 2, 8, 8)
    inner_hole = [(2, 5), (4, 4), (4, 6), (2, 5)]
    records = [
        ("001", "Gone", None),
        ("002", "Old", [outer_shell], "deleted"),
        ("003", " Côte", [inner_hole, outer_shell, inner_shell, outer_hole]),
    ]
    (tmp_path / "layer.zip").write_bytes(
        make_shapefile_zip(records, encoding="ISO-8859-1")
    )
    (actual,) = (
        read_boundaries(spark, str(tmp_path)).drop("attributes").toArrow().to_pylist()
    )
    expected = region(
        "003", 2, [outer_shell, outer_hole], [inner_shell, inner_hole], name=" Côte"
    )
    assert actual == {"file_name": "layer.zip", "layer": "county", **expected}


def test_ingest_summarizes_records_and_quarantines_corrupt_archives(
    spark, odd_dir, tmp_path
):
    summary_rows = collect_rows(
        boundaries.boundary_archive_ingest(spark, odd_dir, str(tmp_path))
    )
    assert len(summary_rows) == 9
    county_rows = [row[2:] for row in summary_rows if row[:2] == ("county.zip", 1)]
    assert_same_rows(
        county_rows,
        [("county", "01001", " Lac Écho", 2, 2, 20, -100.0, 40.0, -98.0, 42.0, 3.155)],
    )
    assert {row[1] for row in summary_rows if row[0] == "tract_b.zip"} == {2, 3}
    assert {row[1] for row in summary_rows if row[0] == "tract_short_shapes.zip"} == {2}
    assert _list_subdirs(tmp_path / "boundaries") == {
        "layer=county",
        "layer=state",
        "layer=tract",
    }
    reasons = dict(
        collect_rows(
            spark.read.parquet(str(tmp_path / "quarantine")).select(
                "file_name", "reason"
            )
        )
    )
    assert set(reasons) == {
        "tract_cut.zip",
        "tract_no_table.zip",
        "tract_short_shapes.zip",
    }
    assert ".dbf" in reasons["tract_no_table.zip"]


def test_sample_archives_contain_each_county_and_state_once(spark, sample_dir):
    summary_pdf = boundaries.boundary_archive_ingest(spark, sample_dir).toPandas()
    assert (summary_pdf.area_deg2 > 0).all()
    for layer in ("county", "state"):
        geoids = summary_pdf.geoid[summary_pdf.file_name == f"{layer}.zip"]
        assert sorted(geoids) == sorted(
            row["geoid"] for row in read_table_rows(sample_dir, f"{layer}_shapes")
        )


def test_geojson_round_trip_is_exact(spark, data_dir, tmp_path):
    rows_by_key = {
        row[:2]: row[2:]
        for row in collect_rows(
            boundaries.boundary_geojson_features(spark, data_dir, str(tmp_path))
        )
    }
    for layer in ("county", "state"):
        shapes = read_table_rows(data_dir, f"{layer}_shapes")
        assert len(read_text_lines(tmp_path / "features" / f"layer={layer}")) == len(
            shapes
        )
        for shape in shapes:
            polygons = [
                [[[point["x"], point["y"]] for point in ring] for ring in part]
                for part in shape["geometry"]
            ]
            geometry_type, coordinates = (
                ("Polygon", polygons[0])
                if len(polygons) == 1
                else ("MultiPolygon", polygons)
            )
            rings = [ring for part in polygons for ring in part]
            feature, *summary = rows_by_key.pop((layer, shape["geoid"]))
            assert json.loads(feature) == {
                "type": "Feature",
                "properties": {"GEOID": shape["geoid"], "NAME": shape["name"]},
                "geometry": {"type": geometry_type, "coordinates": coordinates},
            }
            assert summary == [
                shape["name"],
                geometry_type,
                len(rings),
                sum(map(len, rings)),
                *rings[0][0],
            ]
    assert not rows_by_key


def test_write_facilities_accepts_custom_tags_and_bbox(spark, odd_dir, tmp_path):
    planet_df = read_table(spark, odd_dir, "planet")
    keys = ["name", "place"]
    values = [SPECIAL_CHARS_NAME, "town"]
    written_df = extraction.write_facilities(
        planet_df, str(tmp_path), keys, values, box=(-100, 0, 0, 90)
    )
    assert_same_rows(
        written_df.select("id", "amenity"), [(1, SPECIAL_CHARS_NAME), (4, "town")]
    )


def test_sparse_text_round_trip_is_exact(spark, tmp_path):
    rows = [
        (1, [0.0, 0.1 + 0.2, -5e-324, 1.7976931348623157e308]),
        (0, [0.0] * 4),
        (0, [math.pi, 1e23, 0.0, 2e-3]),
    ]
    lines_df = spark.createDataFrame(rows, "label int, features array<double>").select(
        format_line().alias("line")
    )
    written_df = write_table(lines_df, str(tmp_path / "text"), "text")
    assert_same_rows(
        parse_valid_lines(written_df, width=4).select("label", to_dense()), rows
    )
    libsvm_rows = read_libsvm(spark, str(tmp_path / "text"), num_features=4).collect()
    assert_same_rows(
        [(int(label), vector.values.tolist()) for label, vector in libsvm_rows], rows
    )


def test_training_text_export_is_idempotent(spark, odd_dir, tmp_path):
    features.training_text_export(spark, odd_dir, str(tmp_path))
    first_run_lines = read_text_lines(tmp_path / "training_text")
    features.training_text_export(spark, odd_dir, str(tmp_path))
    assert (
        sorted(read_text_lines(tmp_path / "training_text")) == sorted(first_run_lines)
        and len(first_run_lines) == 28
    )


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    lines = [f"line {i}" if i % 7 else "" for i in range(300)]
    for file_name, file_lines in (("b.txt", lines[100:]), ("a.txt", lines[:100])):
        (tmp_path / file_name).write_text("\n".join(file_lines) + "\n")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 200):
        assert_same_rows(read_numbered_lines(spark, str(tmp_path)), enumerate(lines))


def test_parsed_lines_are_stored_or_quarantined(spark, odd_dir, tmp_path):
    parsed_df = digits.digit_lines_parse(spark, odd_dir, str(tmp_path))
    assert _list_subdirs(tmp_path / "digits") == {
        "folder=train",
        "folder=test",
        "folder=spare",
    }
    assert (
        spark.read.parquet(str(tmp_path / "digits")).count()
        == parsed_df.where("status = 'ok'").count()
    )
    lines_with_status_df = read_table(spark, odd_dir, "digit_lines").join(
        parsed_df.select("line_id", "status"), "line_id"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")),
        lines_with_status_df.where("status LIKE 'bad%'").toArrow(),
    )
