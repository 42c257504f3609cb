"""Hadoop FileSystem helpers for operations the DataFrame API lacks. None of them deletes data."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def iter_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the file names matching a glob in descending order, fetching each lazily from the JVM."""
    fs, glob_path = locate(spark, pattern)
    return (
        status.getPath().getName()
        for status in reversed(fs.globStatus(glob_path) or ())
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, hadoop_path = locate(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory, failing if the destination exists."""
    fs, source_path = locate(spark, source)
    _, destination_path = locate(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if fs.exists(destination_path) or not fs.rename(source_path, destination_path):
        raise OSError(f"Could not move {source} to {destination}")
