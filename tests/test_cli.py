"""End-to-end tests for the command-line interface."""

import json

import pytest

from mapgrove.catalog import discover_jobs
from mapgrove.cli import main
from mapgrove.sources.tables import read_table
from mapgrove.streaming.temperatures import open_records_table
from tests.odd_tables import build_edge_case_tables
from tests.support import read_text_lines


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("mapgrove.cli.build_session", lambda name: spark)


@pytest.mark.parametrize(
    "arguments",
    [[], ["hospital-map", "only-a-root"], ["digits"], ["run", "no_such_job", "."]],
)
def test_invalid_arguments_print_usage(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "usage: mapgrove" in capsys.readouterr().err


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_jobs())


def test_run_writes_result(spark, odd_dir, tmp_path):
    main(["run", "medical_facility_points", odd_dir, "--output", str(tmp_path)])
    result_df, facilities_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("result", "facilities")
    )
    assert result_df.count() == facilities_df.count() > 0


def test_extract_and_map_from_orc_and_zip_files(spark, odd_dir, tmp_path, capsys):
    planet_path = str(tmp_path / "planet.orc")
    read_table(spark, odd_dir, "planet").write.orc(planet_path)
    for archive in build_edge_case_tables()["boundary_archives"]:
        (tmp_path / archive["file_name"]).write_bytes(archive["content"])
    main(["extract", planet_path])
    assert (
        "{amenity -> clinic;doctors, building -> hospital}" in capsys.readouterr().out
    )

    main(
        [
            "facilities",
            planet_path,
            str(tmp_path),
            "--values",
            "clinic",
            "--box",
            "-180",
            "51",
            "-179",
            "52",
        ]
    )
    assert [
        row.id for row in spark.read.parquet(str(tmp_path / "facilities")).collect()
    ] == [11]

    layer_args = [
        "--counties",
        str(tmp_path / "county.zip"),
        "--states",
        str(tmp_path / "state.zip"),
    ]
    main(["hospital-map", str(tmp_path), "maps", "--planet", planet_path, *layer_args])
    exported_geoids = {
        json.loads(line)["properties"]["GEOID"]
        for line in read_text_lines(tmp_path / "maps")
    }
    assert exported_geoids == {"01", "01001", "01003"}


def test_watch_processes_available_data_and_exits(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "readings").write.parquet(str(tmp_path / "arrivals"))
    main(["watch", "temperatures", str(tmp_path / "arrivals"), str(tmp_path)])
    assert (
        open_records_table(spark, str(tmp_path))
        .read()
        .filter("country_rank = 1")
        .first()
        .country
        == "Mali"
    )


def test_synthetic_generates_two_rows_by_default(capsys):
    main(["synthetic"])
    assert capsys.readouterr().out.count("-07:52:58") == 2


def test_tune_on_generated_points(spark, tmp_path):
    grid = json.dumps({"min_split_gain": [1e9, 0.0], "n_estimators": [5]})
    main(
        [
            "tune",
            str(tmp_path),
            "--rows",
            "400",
            "--features",
            "6",
            "--folds",
            "2",
            "--grid",
            grid,
        ]
    )
    results = (
        spark.read.parquet(str(tmp_path / "candidates"))
        .orderBy("candidate_id")
        .collect()
    )
    assert [row.is_best for row in results] == [False, True] and results[
        0
    ].mean_auc == 0.5


def test_digits_reads_text_directories_and_fills_gallery_in_file_order(spark, tmp_path):
    for folder in ("train", "test"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "lines.txt").write_text(
            "# made up\n" + "3 1:9\n8 2:9\n" * 130
        )
    main(
        [
            "digits",
            str(tmp_path / "train"),
            str(tmp_path / "test"),
            str(tmp_path),
            "out",
        ]
    )
    rows = (
        spark.read.parquet(str(tmp_path / "out" / "predictions"))
        .orderBy("line_id")
        .collect()
    )
    assert [row.prediction for row in rows] == [3, 8] * 130
    assert [row.line_id for row in rows if row.gallery_row is not None] == list(
        range(1, 251)
    )
