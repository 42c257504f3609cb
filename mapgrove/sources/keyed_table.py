"""A crash-safe Parquet table with upsert support, for clusters without a transactional table format."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from mapgrove.operators.frames import union_all
from mapgrove.operators.scaling import materialize
from mapgrove.operators.versions import get_latest_versions
from mapgrove.sources import files


class Commit(NamedTuple):
    """A committed write: either a full snapshot or a delta of upserted rows."""

    number: int
    is_whole: bool
    token: str
    name: str


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per ``key``.

    Writes are atomic: each goes to a new directory and becomes visible only once an empty marker file with the same
    name appears in ``_commits``. Each write carries an idempotency ``token``, such as a batch ID, and is skipped if
    that token is already committed. Files are never deleted. When rows share a key, the latest write takes precedence,
    or the row with the highest value in the ``version`` column if one is configured.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str]
    compact_after: int = 16
    version: str | None = None

    def commits(self) -> list[Commit]:
        return list(self._newest_first())[::-1]

    def has(self, token: str) -> bool:
        return any(commit.token == token for commit in self._newest_first(f"*-{token}"))

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        return self._merge(*self._live())

    def read_commit(self, commit: Commit) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{commit.name}")

    def replace(self, df: DataFrame, token: str) -> bool:
        """Replace the table's contents with ``df``. Return False if ``token`` was already committed."""
        if self.has(token):
            return False
        self._write(df, "whole", token)
        return True

    def upsert(self, df: DataFrame, token: str) -> bool:
        """Upsert ``df``, which must have one row per key. Return False if ``token`` was already committed.

        The rows are written as a delta. Once ``compact_after`` deltas have accumulated, the next upsert compacts
        the table into a full snapshot instead.
        """
        if self.has(token):
            return False
        snapshot, deltas = self._live()
        if len(deltas) < self.compact_after:
            self._write(df, "changes", token)
        else:
            self._write(
                self._merge(snapshot, [*deltas, materialize(df)]), "whole", token
            )
        return True

    def _newest_first(self, pattern: str = "*") -> Iterator[Commit]:
        for name in files.iter_names_descending(
            self.spark, f"{self.path}/_commits/{pattern}"
        ):
            number, commit_type, _, token = name.split("-", 3)
            yield Commit(int(number), commit_type == "whole", token, name)

    def _live(self) -> tuple[DataFrame | None, list[DataFrame]]:
        """Return the latest snapshot, if any, and the deltas committed after it, oldest first."""
        deltas = []
        for commit in self._newest_first():
            if commit.is_whole:
                return self.read_commit(commit), deltas
            deltas.insert(0, self.read_commit(commit))
        return None, deltas

    def _merge(self, snapshot: DataFrame | None, deltas: list[DataFrame]) -> DataFrame:
        if not deltas:
            return (
                self.spark.createDataFrame([], self.schema).limit(0)
                if snapshot is None
                else snapshot
            )
        key_cols = list(self.key)
        updates = union_all(
            delta.withColumn("_turn", lit(index)) for index, delta in enumerate(deltas)
        )
        candidates = updates
        if self.version and snapshot is not None:
            candidates = updates.unionByName(
                snapshot.join(updates, key_cols, "left_semi"), allowMissingColumns=True
            )
        if len(deltas) > 1 or candidates is not updates:
            candidates = get_latest_versions(
                candidates, key_cols, self.version or "_turn"
            )
        latest = candidates.drop("_turn")
        return (
            latest
            if snapshot is None
            else latest.unionByName(snapshot.join(updates, key_cols, "left_anti"))
        )

    def _write(self, df: DataFrame, commit_type: str, token: str) -> None:
        number = next((commit.number + 1 for commit in self._newest_first()), 0)
        name = f"{number:010d}-{commit_type}-{uuid.uuid4().hex[:12]}-{token}"
        df.write.parquet(f"{self.path}/{name}")
        files.touch(self.spark, f"{self.path}/_commits/{name}")
