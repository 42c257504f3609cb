"""SparkSession configuration and the shared directory where jobs store intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even when that introduces an extra shuffle in the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs reuse more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording a Python call site for every column operation makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Over TCP, every Python task waits for a delayed ACK, which adds up in jobs with many short passes.
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession for command-line jobs. The library itself works with any session."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_setting(
    spark: SparkSession, name: str, value: object | None
) -> Iterator[None]:
    """Temporarily override a Spark config value. Passing None leaves it unchanged."""
    previous_value = spark.conf.get(name, None)
    if value is None or str(value) == previous_value:
        # Another thread may have set this value, in which case that thread is responsible for restoring it.
        yield
        return
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session, whose executors share one disk, falls back on a temporary folder when the setting is absent.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can read and write."
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="mapgrove-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output directory: ``output_dir`` if given, otherwise a new temporary path."""
    return output_dir.rstrip("/") if output_dir else new_temp_path(spark, "output")
