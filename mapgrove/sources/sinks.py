"""Idempotent table writers, timestamped run directories and console previews."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from mapgrove.sources import files
from mapgrove.sources.tables import read_with_schema_check

SUPERSEDED_DIR = "_superseded"


def write_table(
    df: DataFrame, path: str, format: str = "parquet", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame that reads the written data.

    Output from an earlier or interrupted run stays in place until the new data is fully staged, then moves to a sibling
    ``_superseded`` directory, which Spark's readers ignore. Reruns therefore never duplicate rows or delete data.
    """
    spark = df.sparkSession
    writer = df.write.format(format).partitionBy(*partition_by)
    if files.exists(spark, path):
        parent, name = posixpath.split(path.rstrip("/"))
        unique_name = f"{name}-{uuid.uuid4().hex}"
        staging_path = posixpath.join(parent, f"_{unique_name}")
        writer.save(staging_path)
        files.move(spark, path, posixpath.join(parent, SUPERSEDED_DIR, unique_name))
        files.move(spark, staging_path, path)
    else:
        writer.save(path)
    written_df = (
        spark.read.schema(df.schema).format(format).load(path).select(df.columns)
    )
    # An empty table has no partition directories, so Spark would look for the partition columns in the data files.
    return (
        written_df
        if not partition_by or written_df.inputFiles()
        else written_df.limit(0)
    )


def copy_to_orc(df: DataFrame, output_dir: str, table: str) -> DataFrame:
    """Write an input table to ``<output_dir>/<table>`` as ORC and read it back.

    Entity tables are partitioned by ``type``, so partition pruning lets a scan for ways skip all node files.
    """
    path = f"{output_dir}/{table}"
    write_table(df, path, "orc", partition_by=["type"] if "type" in df.columns else [])
    return read_with_schema_check(df.sparkSession, path, table)


def build_run_path(prefix: str, run_time: datetime | None = None) -> str:
    """Return ``<prefix>/<run time>`` with 1/100 s precision, defaulting to the current UTC time.

    The timestamp avoids colons because they break Hadoop paths.
    """
    timestamp = run_time or datetime.now(UTC)
    return f"{prefix.rstrip('/')}/{timestamp:%Y-%m-%dT%H-%M-%S}-{timestamp.microsecond // 10_000:02d}"


def write_result(
    df: DataFrame,
    prefix: str,
    run_time: datetime | None = None,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a run's result to its own timestamped directory under ``prefix``, leaving other runs untouched."""
    return write_table(df, build_run_path(prefix, run_time), format, partition_by)


def preview(
    df: DataFrame, title: str, num_rows: int = 20, truncate: bool = True
) -> None:
    """Print a title and the first ``num_rows`` rows of ``df``."""
    print(title)
    df.show(num_rows, truncate)
