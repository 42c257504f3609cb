"""Persisted counts of medical nodes per region, updated incrementally from edits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from mapgrove.functions.tags import has_tag
from mapgrove.operators.entities import nodes
from mapgrove.operators.region_grid import build_region_grid
from mapgrove.operators.scaling import left_join_large_table, materialize_with_count
from mapgrove.operators.versions import get_latest_versions
from mapgrove.sources.keyed_table import Commit, KeyedTable
from mapgrove.sources.stages import stage_scope

_MEASURES = ("count_before", "gained", "lost", "count_after")
_APPLIED_SCHEMA = (
    "id bigint, version bigint, origin string, was string, now string, token string"
)


class RegionCounts:
    """Per-region node counts for a snapshot, plus the nodes each region has ``gained`` and ``lost`` relative to it.

    Two tables are stored under ``folder``. ``applied`` holds the latest applied version of each edited node, with its
    snapshot, previous and current regions. Duplicate and stale edits are ignored, so updates are idempotent.
    ``counts`` consumes each commit to ``applied`` exactly once, so the next run recovers from a failure between the two
    writes. The final counts do not depend on how the history is batched or ordered.
    """

    def __init__(self, folder: str, snapshot: DataFrame, regions: DataFrame) -> None:
        spark = snapshot.sparkSession
        measures_ddl = ", ".join(f"{name} bigint" for name in _MEASURES)
        self._snapshot = _extract_medical_positions(snapshot)
        self._grid = build_region_grid(regions).stored()
        self._counts = KeyedTable(
            spark, f"{folder}/counts", f"geoid string, {measures_ddl}", ["geoid"]
        )
        self._applied = KeyedTable(spark, f"{folder}/applied", _APPLIED_SCHEMA, ["id"])

    def read(self) -> DataFrame:
        """Return the counts for regions with at least one node in the snapshot or the current state."""
        return self._counts.read().filter("count_before > 0 OR count_after > 0")

    def apply(self, history: DataFrame) -> None:
        """Apply the edits in ``history``. Only the first run counts the snapshot; later runs locate edited nodes."""
        located = self._grid.locate(self._snapshot.dropna())
        baseline_exprs = (
            "count AS count_before",
            "0L AS gained",
            "0L AS lost",
            "count AS count_after",
        )
        self._counts.replace(
            located.groupBy("geoid")
            .count()
            .dropna()
            .selectExpr("geoid", *baseline_exprs),
            "snapshot",
        )
        token = uuid.uuid4().hex
        with stage_scope():
            moves, move_count = materialize_with_count(
                self._moves(history).withColumn("token", lit(token))
            )
            if move_count:
                self._applied.upsert(moves, token)
        processed_tokens = {commit.token for commit in self._counts.commits()}
        for commit in self._applied.commits():
            if commit.token not in processed_tokens:
                self._counts.upsert(self._updated_counts(commit), commit.token)

    def _moves(self, history: DataFrame) -> DataFrame:
        """Return each node's latest edit, unless stale, with its ``origin``, ``was`` and ``now`` regions."""
        latest = get_latest_versions(_extract_medical_positions(history), ["id"])
        new_edits = (
            left_join_large_table(
                latest,
                self._snapshot.selectExpr("id", "struct(version, lon, lat) AS stored"),
                ["id"],
            )
            .join(
                self._applied.read().selectExpr(
                    "id", "struct(version, now) AS applied"
                ),
                "id",
                "left",
            )
            .filter(
                "coalesce(version > coalesce(applied.version, stored.version), true)"
            )
        )
        with_origin = self._grid.locate(
            new_edits, "stored.lon", "stored.lat"
        ).withColumnRenamed("geoid", "origin")
        previous_region_expr = "if(applied IS NULL, origin, applied.now) AS was"
        return self._grid.locate(with_origin).selectExpr(
            "id", "version", "origin", previous_region_expr, "geoid AS now"
        )

    def _updated_counts(self, commit: Commit) -> DataFrame:
        """Return the updated counts for the regions affected by one commit to ``applied``."""
        moves = (
            self._applied.read_commit(commit)
            .filter(col("token") == commit.token)
            .filter("NOT was <=> now")
        )
        # A node outside its origin is a gain for its current region and a loss for the origin. Each move also retracts
        # the node's previous contribution.
        displaced = moves.selectExpr(
            "origin", "stack(2, now, 1L, was, -1L) AS (place, sign)"
        ).filter("NOT place <=> origin")
        deltas = displaced.selectExpr(
            "stack(2, place, sign, 0L, origin, 0L, sign) AS (geoid, gained, lost)"
        ).dropna()
        changes = deltas.selectExpr(
            "*",
            "0L AS count_before",
            "gained - lost AS count_after",
            "true AS is_changed",
        )
        merged = changes.unionByName(self.read(), allowMissingColumns=True)
        sums = (F.sum(name).alias(name) for name in _MEASURES)
        totals = merged.groupBy("geoid").agg(
            *sums, bool_or("is_changed").alias("is_changed")
        )
        return totals.filter("is_changed").drop("is_changed")


def _extract_medical_positions(entities: DataFrame) -> DataFrame:
    """Return each node's ``id``, ``version`` and coordinates, which are null unless it is visible and medical."""
    is_visible_medical = col("visible") & has_tag()
    coordinates = (
        when(is_visible_medical, col(axis).cast("double")).alias(axis)
        for axis in ("lon", "lat")
    )
    return nodes(entities).select("id", "version", *coordinates)
