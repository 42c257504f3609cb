"""Sharded group-by and lookup for keys too numerous for one row each, such as one per token or per few bytes of text.

Documents are packed into blocks. Each block deduplicates its 64-bit keys, which avoids hot keys however frequent they
are, and sends each shard of the key range a single request row containing that shard's keys. Responses are also
packed into rows and are joined back to their block.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftrightunsigned

from mapgrove.llm.arrays import changes, from_binary_array, to_binary_array
from mapgrove.llm.texts import prepare_for_udf, rebatch_by_bytes
from mapgrove.operators.scaling import materialize, materialize_with_metrics
from mapgrove.sources.stages import release_stages

Arrays = dict[str, np.ndarray]

BLOCK_BYTES = 8 * 2**20
SHARD_KEYS = 2**20
RESPONSE_SCHEMA = "block bigint, shard bigint, answers binary"
COUNT_RESPONSE_SCHEMA = "block bigint, shard bigint, small binary, large binary"

_BLOCK_SCHEMA = "block bigint, size bigint, arrays binary"
_BATCH_ROWS = 2**15
_OVERFLOW_MARKER = 255


def shard_count(spark: SparkSession, keys: float) -> int:
    """Return a shard count that uses every core and limits each shard to roughly ``SHARD_KEYS`` keys."""
    return max(spark.sparkContext.defaultParallelism, int(keys // SHARD_KEYS) + 1)


def shard_for_key(key: Column, shards: int) -> Column:
    """Return the shard that ``partition_by_shard`` assigns to a key."""
    return shiftrightunsigned(shiftrightunsigned(key, 32) * shards, 32)


def partition_by_shard(
    keys: np.ndarray, shards: int, **values: np.ndarray
) -> pa.RecordBatch:
    """Partition the sorted ``keys`` and their ``values`` into one row per non-empty shard, packed as bytes."""
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(
        np.int64
    )
    offsets = np.append(np.flatnonzero(changes(shard_ids)), len(keys))
    packed = {
        name: to_binary_array(array, offsets)
        for name, array in {"keys": keys, **values}.items()
    }
    return pa.record_batch({"shard": shard_ids[offsets[:-1]], **packed})


def materialize_blocks(
    docs: DataFrame,
    pack_fn: Callable[[pa.RecordBatch], Arrays],
    size_key: str,
    block_bytes: int,
) -> tuple[DataFrame, int]:
    """Apply ``pack_fn`` to roughly ``block_bytes`` of text at a time and materialize the resulting blocks.

    Returns the blocks and the total length of their arrays named ``size_key``. Blocks are materialized because they
    are read twice, and a recomputed task might produce different block boundaries.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate(
            rebatch_by_bytes(batches, block_bytes),
            start=TaskContext.get().partitionId() << 20,
        ):
            arrays = pack_fn(batch)
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "size": [len(arrays[size_key])],
                    "arrays": [_serialize_arrays(arrays)],
                }
            )

    blocks = prepare_for_udf(docs.select("doc_id", "text")).mapInArrow(
        pack_blocks, _BLOCK_SCHEMA
    )
    blocks, metrics = materialize_with_metrics(blocks, size=F.sum("size"))
    return blocks, metrics["size"] or 0


def build_requests(
    blocks: DataFrame, keys_fn: Callable[[Arrays], np.ndarray], shards: int
) -> DataFrame:
    """Partition each block's sorted keys into request rows of ``shard``, ``keys`` and ``block``."""
    return build_requests_with_values(
        blocks, lambda block: {"keys": keys_fn(block)}, shards
    )


def build_requests_with_values(
    blocks: DataFrame, payload_fn: Callable[[Arrays], Arrays], shards: int, *values: str
) -> DataFrame:
    """Like ``build_requests``, but each request also has the named ``values`` columns after its ``keys``."""

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, serialized in zip(
                batch["block"], batch["arrays"], strict=True
            ):
                requests = partition_by_shard(
                    shards=shards, **payload_fn(_deserialize_arrays(serialized))
                )
                yield requests.append_column(
                    "block", pa.repeat(block_id, requests.num_rows)
                )

    values_ddl = "".join(f"{name} binary, " for name in values)
    return blocks.mapInArrow(
        emit_requests, f"shard bigint, keys binary, {values_ddl}block bigint"
    )


def build_responses(
    requests: pa.Table, offsets: np.ndarray, results: np.ndarray
) -> pa.Table:
    """Build the ``RESPONSE_SCHEMA`` rows for a shard's requests from one integer result per key."""
    return requests.select(["block", "shard"]).append_column(
        "answers", to_binary_array(results.astype(np.int64), offsets)
    )


def build_count_responses(
    requests: pa.Table, offsets: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build the ``COUNT_RESPONSE_SCHEMA`` rows for a shard's requests from one non-negative count per key.

    Each count is encoded as one byte, and the few that overflow are also stored as 64-bit integers.
    """
    overflow_idx = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    byte_counts = to_binary_array(
        np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), offsets
    )
    responses = requests.select(["block", "shard"]).append_column("small", byte_counts)
    return responses.append_column(
        "large",
        to_binary_array(
            counts[overflow_idx].astype(np.int64), overflow_idx.searchsorted(offsets)
        ),
    )


def join_responses(
    blocks: DataFrame,
    responses: DataFrame,
    finalize_fn: Callable[[Arrays, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Join responses to their blocks and apply ``finalize_fn`` to each block and its results, in key order."""

    def finalize_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return finalize_fn(
            _deserialize_arrays(block["arrays"][0]), _decode_responses(block_responses)
        )

    # Materializing the responses frees the shuffled keys before the blocks are shuffled.
    return (
        blocks.groupBy("block")
        .cogroup(materialize(responses).groupBy("block"))
        .applyInArrow(finalize_block, schema)
    )


def update_blocks(
    blocks: DataFrame,
    responses: DataFrame,
    update_fn: Callable[[Arrays, np.ndarray], Arrays],
) -> DataFrame:
    """Replace the materialized blocks by applying ``update_fn`` to each block and its results, in key order."""

    def update_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        serialized = _serialize_arrays(
            update_fn(
                _deserialize_arrays(block["arrays"][0]),
                _decode_responses(block_responses),
            )
        )
        return block.select(["block", "size"]).append_column(
            "arrays", pa.array([serialized])
        )

    responses = materialize(responses)
    updated = materialize(
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(update_block, _BLOCK_SCHEMA)
    )
    release_stages(blocks, responses)
    return updated


def map_blocks(
    blocks: DataFrame, map_fn: Callable[[Arrays], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``map_fn`` to each materialized block and return the resulting rows."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in (
            map_fn(_deserialize_arrays(serialized))
            for batch in batches
            for serialized in batch["arrays"]
        ):
            yield from pa.Table.from_batches([result]).to_batches(_BATCH_ROWS)

    return blocks.mapInArrow(map_batches, schema)


def _decode_responses(responses: pa.Table) -> np.ndarray:
    """Decode a block's ``RESPONSE_SCHEMA`` or ``COUNT_RESPONSE_SCHEMA`` rows into integers, in key order."""
    responses = responses.sort_by("shard")
    if "answers" in responses.column_names:
        return from_binary_array(responses["answers"], np.int64)[0]
    byte_counts, _ = from_binary_array(responses["small"])
    counts = byte_counts.astype(np.int64)
    counts[byte_counts == _OVERFLOW_MARKER] = from_binary_array(
        responses["large"], np.int64
    )[0]
    return counts


def _serialize_arrays(arrays: Arrays) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return zstandard.compress(buffer.getbuffer(), 1)


def _deserialize_arrays(serialized: pa.BinaryScalar) -> Arrays:
    return dict(np.load(io.BytesIO(zstandard.decompress(serialized.as_buffer()))))
