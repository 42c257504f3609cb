"""Lifecycle management for stage tables, the intermediate results that jobs write to the shared directory.

This is the only module that deletes data. It can delete only directories that ``write_stage`` named and wrote in the
current process, because callers pass DataFrames, never paths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from mapgrove.session import new_temp_path, session_setting
from mapgrove.sources.files import locate

# Upstream shuffle files are never read again once a table is written, so they can be cleaned up.
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# By default Parquet checks the page size only every 100 rows. Rows with packed arrays would produce huge pages, and
# the codecs retain off-heap buffers as large as the largest page for the lifetime of the executor.
_PARQUET_PAGE_OPTIONS = {"parquet.page.size.row.check.min": "1"}

_stage_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_current_scope: ContextVar[list[DataFrame] | None] = ContextVar(
    "stage_scope", default=None
)


def write_stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new directory and read it back. An existing stage table is returned unchanged."""
    if df in _stage_paths:
        return df
    spark = df.sparkSession
    stage_dir = new_temp_path(spark, "stage")
    with session_setting(spark, _SHUFFLE_CLEANUP_CONFIG_KEY, "true"):
        df.write.options(**_PARQUET_PAGE_OPTIONS).parquet(stage_dir)
    table = spark.read.schema(df.schema).parquet(stage_dir)
    _stage_paths[table] = stage_dir
    _register_in_scope(table)
    return table


def release_stages(*tables: DataFrame) -> None:
    """Delete stage tables that no query plan will read again. Other DataFrames are ignored."""
    for table in tables:
        if stage_dir := _stage_paths.pop(table, None):
            fs, path = locate(table.sparkSession, stage_dir)
            fs.delete(path, True)


@contextmanager
def stage_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the stage tables written inside the block on exit, even if it raises.

    Yields a function that retains a table and transfers its ownership to the enclosing scope.
    """
    written: list[DataFrame] = []
    retained: list[DataFrame] = []

    def retain(table: DataFrame) -> DataFrame:
        retained.append(table)
        return table

    token = _current_scope.set(written)
    try:
        yield retain
    finally:
        _current_scope.reset(token)
        for table in written:
            if table in retained:
                _register_in_scope(table)
            else:
                release_stages(table)


def _register_in_scope(table: DataFrame) -> None:
    if (scope := _current_scope.get()) is not None:
        scope.append(table)
