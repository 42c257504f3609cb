"""Operators on edit histories. An entity's edits are ordered by ``version``, regardless of their timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from mapgrove.operators.entities import ENTITY_KEY
from mapgrove.operators.ordered import add_running_aggregates
from mapgrove.operators.scaling import left_join_large_table


def get_latest_versions(
    history: DataFrame, key: Sequence[str] = ENTITY_KEY, version: str = "version"
) -> DataFrame:
    """Return the row with the highest version for each key. Supports streaming input.

    Uses an aggregate rather than a window so that entities with many versions are partially aggregated before the
    shuffle.
    """
    value_columns = [name for name in history.columns if name not in key]
    latest = history.groupBy(*key).agg(
        max_by(struct(*value_columns), version).alias("_newest")
    )
    return latest.select(*key, "_newest.*").select(history.columns)


def get_snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the entities visible at ``as_of``, each in its highest version at that time."""
    if as_of.tzinfo is None:
        raise ValueError("The moment needs a time zone.")
    return get_latest_versions(history.filter(col("edited_at") <= as_of)).filter(
        "visible"
    )


def get_edits_to_upsert(stored: DataFrame, history: DataFrame) -> DataFrame:
    """Return each entity's latest row in ``history`` if it is newer than the stored version, including deletions.

    ``action`` is ``updated`` for existing entities and ``inserted`` for new ones. Only the key and version columns of
    ``stored`` are read.
    """
    stored_versions = stored.select(*ENTITY_KEY, col("version").alias("_stored"))
    return (
        left_join_large_table(get_latest_versions(history), stored_versions, ENTITY_KEY)
        .filter("_stored IS NULL OR version > _stored")
        .selectExpr(
            *history.columns, "if(_stored IS NULL, 'inserted', 'updated') AS action"
        )
    )


def add_previous_value(
    history: DataFrame, column: str, name: str, key: Sequence[str] = ENTITY_KEY
) -> DataFrame:
    """Add ``column`` from the entity's previous version as ``name``, or null. Versions must be unique per entity."""
    with_state = history.withColumn("_state", struct("version", column))
    with_previous = add_running_aggregates(
        with_state, key, ["version"], maxima={"_previous": "_state"}
    )
    return with_previous.select(
        *history.columns, col(f"_previous.{column}").alias(name)
    )


def join_as_of(
    probes: DataFrame, history: DataFrame, key: str, name: str, time: str = "edited_at"
) -> DataFrame:
    """As-of join each probe row to the highest version of its ``key`` at or before its ``time``, as struct ``name``.

    Versions and probes are unioned into one timeline, and a running maximum carries the highest version forward. This
    avoids joining each probe to every version of its key, and skewed keys are split across multiple tasks.
    """
    state = struct("version", *history.drop(key, time, "version").columns)
    # The flag is null for versions, so they sort before probes with the same timestamp.
    timeline = history.select(key, time, state.alias("_state")).unionByName(
        probes.withColumn("_is_probe", lit(True)), allowMissingColumns=True
    )
    forward_filled = add_running_aggregates(
        timeline, [key], [time, "_is_probe"], maxima={name: "_state"}
    )
    return forward_filled.filter("_is_probe").select(*probes.columns, name)
