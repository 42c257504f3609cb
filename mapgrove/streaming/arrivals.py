"""Helpers for reading file streams, writing results exactly once, and replaying a table as a stream."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mapgrove.session import session_setting
from mapgrove.sources import files
from mapgrove.sources.sinks import write_table
from mapgrove.sources.stages import stage_scope
from mapgrove.sources.tables import SCHEMAS, read_table

REPLAY_BATCHES = 3

# No job drops late rows, so state grows with the data and must be kept off-heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MIN_STATE_PARTITIONS = 4
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source backed by a directory of incoming Parquet files.

    With a trigger ``interval`` such as ``"1 minute"``, a query keeps polling the directory; otherwise it stops after
    processing the available files. ``state_partitions`` overrides the session's shuffle partition count and cannot be
    changed after a query first starts.
    """

    spark: SparkSession
    path: str
    files_per_batch: int = 1_000
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, table_name: str) -> DataFrame:
        """Return a streaming DataFrame with the declared schema of ``table_name``."""
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
        }
        return (
            self.spark.readStream.schema(SCHEMAS[table_name])
            .options(**options)
            .parquet(self.path)
        )

    def start(self, writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
        """Start a streaming query, or resume it if ``checkpoint_dir`` exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _query_start_lock, ExitStack() as stack:
            for name, value in {
                **STATE_STORE_CONFIG,
                "spark.sql.shuffle.partitions": self.state_partitions,
            }.items():
                stack.enter_context(session_setting(self.spark, name, value))
            return (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )

    def start_storing(
        self,
        df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, str], bool],
        checkpoint_dir: str,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of ``df`` to ``write_batch`` with an idempotency token.

        The token is stable across retries of a batch. ``write_batch`` returns whether it consumed the batch. Any stage
        tables it writes are deleted after each batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with stage_scope():
                if not write_batch(batch_df, f"batch-{batch_id}"):
                    # Force evaluation: streaming state is only updated when the batch is computed.
                    batch_df.write.format("noop").mode("append").save()

        return self.start(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            checkpoint_dir,
        )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    folder: str,
    state_partitions: int | None = None,
    num_batches: int = REPLAY_BATCHES,
) -> FileStreamSource:
    """Copy a table's rows to ``<folder>/arrivals`` in no particular order, and return a source to backfill a stream.

    A completed copy is not repeated, so an interrupted backfill can be restarted. Set ``state_partitions`` if the
    stream is expected to outgrow the table; by default there is one state partition per input split.
    """
    path = f"{folder}/arrivals"
    marker_path = f"{folder}/_delivered"
    if not files.exists(spark, marker_path):
        df = read_table(spark, data_dir, table_name).withColumn(
            "delivery", monotonically_increasing_id() % num_batches
        )
        write_table(df, path, partition_by=["delivery"])
        files.touch(spark, marker_path)
    file_count = len(spark.read.schema(SCHEMAS[table_name]).parquet(path).inputFiles())
    files_per_batch = max(1, math.ceil(file_count / num_batches))
    state_partitions = state_partitions or max(files_per_batch, _MIN_STATE_PARTITIONS)
    return FileStreamSource(
        spark, path, files_per_batch, state_partitions=state_partitions
    )


def finish(*queries: StreamingQuery) -> None:
    """Wait for the streaming queries to terminate. If one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
