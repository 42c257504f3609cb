"""Command-line interface: ``python -m mapgrove COMMAND ...`` or ``spark-submit mapgrove/__main__.py COMMAND ...``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from mapgrove.catalog import discover_jobs
from mapgrove.functions.boxes import US_BOUNDING_BOX, BoundingBox
from mapgrove.functions.tags import MEDICAL_KEYS, MEDICAL_VALUES
from mapgrove.plans import binary_training, digit_training, extraction, generated, maps
from mapgrove.plans.datasets import NUM_FOLDS, NUM_POINT_FEATURES, read_saved_trees
from mapgrove.session import build_session
from mapgrove.sources.shapefiles import read_boundaries
from mapgrove.sources.sinks import preview, build_run_path, write_table
from mapgrove.sources.stages import stage_scope
from mapgrove.sources.synthetic import generate_classification_table
from mapgrove.sources.tables import read_entities, read_table
from mapgrove.streaming import digit_scoring, edits, temperatures
from mapgrove.streaming.arrivals import FileStreamSource, finish

_SNAPSHOT_HELP = "the map snapshot: ORC, or Parquet if the path ends in .parquet"
_TABLES_HELP = "the folder of input tables, each as <name>.parquet"

_SIMPLE_STREAMS = {
    "entities": edits.track_latest_entities,
    "daily-counts": edits.track_daily_counts,
    "temperatures": temperatures.track_records,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    else:
        with stage_scope():
            args.handler(build_session(f"mapgrove {args.command}"), args)


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print 20 rows of the broad medical extract from a map snapshot."""
    extraction.show_medical_places(read_entities(spark, args.input))


def _run_facilities(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one point per tagged node or way within a bounding box."""
    planet = read_entities(spark, args.input)
    preview(
        extraction.write_facilities(
            planet, args.output, args.keys, args.values, BoundingBox(*args.box)
        ),
        "Facilities:",
    )


def _run_hospital_map(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the county map of the broad medical extract, using a snapshot and zipped shapefiles."""
    output_dir = build_run_path(f"{args.output_root}/{args.prefix}", args.run_time)
    counties = read_boundaries(spark, args.counties, "county")
    states = read_boundaries(spark, args.states, "state")
    classified_df = maps.publish_hospital_map(
        read_entities(spark, args.planet), counties, states, output_dir, args.limit
    )
    preview(classified_df, f"Counties published to {output_dir}:")


def _run_facility_map(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the county map of medical facilities."""
    classified_df = maps.county_facility_map(
        spark, args.data_dir, args.output_root, args.prefix, args.run_time
    )
    preview(
        classified_df, f"Counties published under {args.output_root}/{args.prefix}:"
    )


def _run_synthetic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate readings, rank them by temperature within each country and print the highest ranks."""
    generated.synthetic_ranking(spark, args.n)


def _run_tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune a binary classifier with cross-validation on stored or synthetic data."""
    if args.data_dir:
        results = binary_training.classifier_grid_search(
            spark, args.data_dir, args.output, args.grid, args.folds
        )
    else:
        points = generate_classification_table(
            spark, args.rows, args.features, args.seed
        )
        results = binary_training.tune_classifier(
            points, args.output, args.grid, args.folds, args.features, "id"
        )
    write_table(results, f"{args.output}/candidates")


def _run_digits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on one directory of digits in sparse text format, classify another and build a gallery."""
    output_dir = f"{args.output_root}/{args.prefix}"
    write_table(
        digit_training.classify_text_folders(spark, args.train, args.test, output_dir),
        f"{output_dir}/predictions",
    )


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table from a directory of incoming Parquet files, resuming from the checkpoint on restart."""
    source = FileStreamSource(
        spark, args.arrivals, args.files_per_batch, args.interval, args.state_partitions
    )
    if args.stream == "county-counts":
        counties = read_table(spark, args.data_dir, "county_shapes")
        finish(edits.start_county_counts_stream(source, counties, args.output))
    elif args.stream == "digits":
        finish(
            digit_scoring.start_digit_scoring_stream(
                source, read_saved_trees(spark, args.data_dir, "digits"), args.output
            )
        )
    else:
        finish(_SIMPLE_STREAMS[args.stream](source, args.output))


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job from the catalog on a directory of input tables."""
    job = discover_jobs()[args.job]
    job_kwargs = (
        {"output": args.output} if "output" in inspect.signature(job).parameters else {}
    )
    result = job(spark, args.data_dir, **job_kwargs)
    preview(
        write_table(result, f"{args.output}/result") if args.output else result,
        f"{args.job}:",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mapgrove")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("extract", _run_extract).add_argument("input", help=_SNAPSHOT_HELP)

    facilities = add_command("facilities", _run_facilities)
    facilities.add_argument("input", help=_SNAPSHOT_HELP)
    facilities.add_argument("output")
    facilities.add_argument("--keys", nargs="+", default=MEDICAL_KEYS)
    facilities.add_argument("--values", nargs="+", default=MEDICAL_VALUES)
    facilities.add_argument(
        "--box",
        nargs=4,
        type=float,
        default=US_BOUNDING_BOX,
        metavar=BoundingBox._fields,
    )

    hospital_map = add_command("hospital-map", _run_hospital_map)
    facility_map = add_command("facility-map", _run_facility_map)
    for map_parser in (hospital_map, facility_map):
        map_parser.add_argument("output_root")
        map_parser.add_argument("prefix")
        map_parser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="that of a stopped run, to finish it",
        )
    hospital_map.add_argument("--planet", required=True, help=_SNAPSHOT_HELP)
    hospital_map.add_argument("--counties", required=True, help="a zipped shapefile")
    hospital_map.add_argument("--states", required=True, help="a zipped shapefile")
    hospital_map.add_argument(
        "--limit", type=int, help="count only the first rows by id, for a preview"
    )
    facility_map.add_argument("--data-dir", required=True, help=_TABLES_HELP)

    add_command("synthetic", _run_synthetic).add_argument(
        "n", type=int, nargs="?", default=2, help="the number of rows"
    )

    tune = add_command("tune", _run_tune)
    tune.add_argument("output")
    tune.add_argument(
        "--grid",
        type=json.loads,
        default=binary_training.DEFAULT_GRID,
        help="JSON: a list per setting",
    )
    tune.add_argument("--folds", type=int, default=NUM_FOLDS)
    tune.add_argument(
        "--data-dir", help=f"{_TABLES_HELP}; without it the points are generated"
    )
    tune.add_argument("--rows", type=int, default=100_000)
    tune.add_argument("--features", type=int, default=NUM_POINT_FEATURES)
    tune.add_argument("--seed", type=int, default=0)

    digits = add_command("digits", _run_digits)
    for name in ("train", "test", "output_root", "prefix"):
        digits.add_argument(name)

    watch = add_command("watch", _run_watch)
    watch.add_argument("stream", choices=[*_SIMPLE_STREAMS, "county-counts", "digits"])
    watch.add_argument("arrivals")
    watch.add_argument("output")
    watch.add_argument(
        "--data-dir",
        default=".",
        help="the folder with county_shapes or model_trees, where needed",
    )
    watch.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job ends once it has caught up",
    )
    watch.add_argument(
        "--files-per-batch", type=int, default=FileStreamSource.files_per_batch
    )
    watch.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start; size it for the years to come",
    )

    run = add_command("run", _run_job)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data_dir", help=_TABLES_HELP)
    run.add_argument(
        "--output",
        help="the folder for the result and for all else that the job stores",
    )

    subparsers.add_parser("list", help="List the jobs that `run` knows.")
    return parser
