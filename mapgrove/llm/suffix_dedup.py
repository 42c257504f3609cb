"""Byte-exact substring deduplication with suffix arrays (based on Lee et al. 2022).

A *window* is the first ``length`` bytes of a suffix. Its bytes are removed if the same window occurs in a document with
a smaller id. A single suffix array would be many times the size of the corpus, so it is built in independent slices:

1. Bucket each window by its minimizer, the smallest hash of its half-length q-grams. Equal windows share a bucket, as
   do about a dozen consecutive ones. Buckets confined to one document are skipped, which eliminates most of a corpus.
2. Assign each remaining bucket to the partition (``place``) of its first occurrence. Consecutive buckets of a
   duplicated passage first occur in the same partition, so the passage is shuffled as one fragment (``piece``).
3. Sort fragments by partition and split them into slices of bounded size, even for heavily duplicated passages. Each
   slice is suffix-sorted by bucket-pointer refinement, which makes equal windows adjacent.
4. If a partition spans several slices, compare only each slice's earliest document per window across slices.

Hashes are only used to partition the windows. Duplicates are identified by comparing bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from mapgrove.llm.arrays import (
    Groups,
    sizes_to_offsets,
    changes,
    sliding_words64,
    from_binary_array,
    from_list_array,
    mix64,
    segment_ids,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from mapgrove.llm.shards import (
    BLOCK_BYTES,
    RESPONSE_SCHEMA,
    Arrays,
    build_requests,
    build_responses,
    shard_count,
    materialize_blocks,
    join_responses,
)
from mapgrove.llm.suffix_sorting import word64_offsets, is_run_start, build_suffix_array
from mapgrove.operators.scaling import materialize
from mapgrove.sources.stages import release_stages, stage_scope

MAX_LENGTH = 2**12
SLICE_BYTES = 2**16

# Number of windows hashed per batch, and the maximum number of windows in a fragment.
_STRIDE = 2**15

# A bucket key's low bits encode whether the bucket spans multiple documents in the block, and the KiB where it first occurs.
_PARTITION_BITS = 15
_PARTITION_BYTES = 2**10
_METADATA_BITS = np.uint64(_PARTITION_BITS + 1)

_FRAGMENT_SCHEMA = "place bigint, doc_id bigint, offset bigint, piece binary"
_RANGE_SCHEMA = "doc_id bigint, starts array<bigint>, ends array<bigint>"
_MATCH_SCHEMA = f"shard bigint, found array<struct<{_RANGE_SCHEMA}, window binary>>"
_RESOLVED_SHARD = -1
_REMOVAL_RESULT_SCHEMA = "spans array<struct<start:bigint,end:bigint>>, kept binary"


def find_repeated_passages(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``spans`` of removed bytes and the ``kept`` bytes for each row.

    A byte is removed if it is part of a ``length``-byte substring that also occurs in a document with a smaller id, so
    the earliest document keeps a passage and repeats within one document are preserved. Spans are half-open ranges of
    UTF-8 bytes. Null text is treated as empty, rows with a null id are excluded from matching, and duplicate rows are
    not matched against each other. ``block_bytes`` and ``slice_bytes`` bound task memory and never affect the result.
    """
    ranges_df = _join_repeated_ranges(
        docs.select("doc_id", "text"), length, block_bytes, slice_bytes
    )
    deduped_df = ranges_df.withColumn(
        "cut",
        arrow_udf(_remove_byte_ranges, _REMOVAL_RESULT_SCHEMA)(
            "row.text", "starts", "ends"
        ),
    )
    n_bytes = coalesce(octet_length("row.text"), lit(0)).cast("bigint")
    return deduped_df.select(
        "row.doc_id", n_bytes.alias("n_bytes"), "cut.spans", "cut.kept"
    )


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Return all rows and columns of ``docs``, with the spans from ``find_repeated_passages`` removed from ``text``.

    A multi-byte character that is partially removed is dropped entirely. Null text stays null.
    """
    deduped_text = when(
        col("row.text").isNotNull(),
        arrow_udf(_remove_text_ranges, "string")("row.text", "starts", "ends"),
    )
    ranges_df = _join_repeated_ranges(docs, length, BLOCK_BYTES, SLICE_BYTES)
    return ranges_df.select(
        col("row").withField("text", deduped_text).alias("row")
    ).select("row.*")


def _join_repeated_ranges(
    docs: DataFrame, length: int, block_bytes: int, slice_bytes: int
) -> DataFrame:
    if not 0 < length <= MAX_LENGTH:
        raise ValueError(f"length must lie between 1 and {MAX_LENGTH}")
    ranges_df = _find_repeated_ranges(
        docs.filter("doc_id IS NOT NULL AND text IS NOT NULL"),
        length,
        block_bytes,
        slice_bytes,
    )
    return docs.select("doc_id", struct("*").alias("row")).join(
        ranges_df, "doc_id", "left"
    )


def _find_repeated_ranges(
    docs: DataFrame, length: int, block_bytes: int, slice_bytes: int
) -> DataFrame:
    """Return the sorted ``starts`` and ``ends`` of the ranges to remove from each document. Ranges may overlap."""
    with stage_scope() as keep:
        blocks, total_bytes = materialize_blocks(
            docs, _pack_documents, "data", block_bytes
        )
        num_shards = shard_count(docs.sparkSession, total_bytes * 4 / (length + 4))
        requests_df = build_requests(
            blocks, partial(_bucket_keys, length=length), num_shards
        )
        responses_df = requests_df.groupBy("shard").applyInArrow(
            _resolve_bucket_partitions, RESPONSE_SCHEMA
        )
        fragments_df = materialize(
            join_responses(
                blocks, responses_df, partial(_pieces, length=length), _FRAGMENT_SCHEMA
            )
        )
        release_stages(blocks)

        sorted_df = fragments_df.repartitionByRange(
            "place", "doc_id"
        ).sortWithinPartitions("place", "doc_id")
        search_fn = partial(
            _search_batches,
            length=length,
            limit=slice_bytes,
            shards=shard_count(docs.sparkSession, total_bytes / 2),
        )
        matches_df = materialize(sorted_df.mapInArrow(search_fn, _MATCH_SCHEMA))
        is_resolved = col("shard") == _RESOLVED_SHARD
        cross_slice_df = (
            matches_df.filter(~is_resolved)
            .groupBy("shard")
            .applyInArrow(_resolve_cross_slice_matches, _RANGE_SCHEMA)
        )
        ranges_df = (
            matches_df.filter(is_resolved)
            .select(inline("found"))
            .drop("window")
            .unionByName(cross_slice_df)
        )
        agg_exprs = (
            sort_array(flatten(collect_list(name))).alias(name)
            for name in ("starts", "ends")
        )
        return keep(materialize(ranges_df.groupBy("doc_id").agg(*agg_exprs)))


def _pack_documents(docs: pa.RecordBatch) -> Arrays:
    data, offsets = from_binary_array(docs["text"])
    return {
        "doc_ids": docs["doc_id"].to_numpy().astype(np.int64),
        "data": data,
        "bounds": offsets,
    }


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows in the same document and bucket, as half-open ranges from ``starts`` to ``ends``."""

    starts: np.ndarray
    ends: np.ndarray
    docs: np.ndarray
    buckets: Groups


def _find_window_runs(block: Arrays, length: int) -> _WindowRuns:
    data, offsets = block["data"], block["bounds"]
    starts = [np.zeros(0, dtype=np.int64)]
    run_minimizers = [np.zeros(0, dtype=np.uint64)]
    for batch_start in range(0, len(data) - length + 1, _STRIDE):
        minimizers = _compute_minimizers(
            data[batch_start : batch_start + _STRIDE + length - 1], length
        )
        is_boundary = changes(minimizers)
        is_boundary[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [batch_start, batch_start + len(minimizers)]
                    )
                )
            ]
            - batch_start
        ] = True
        local_starts = np.flatnonzero(is_boundary)
        starts.append(batch_start + local_starts)
        run_minimizers.append(minimizers[local_starts])
    starts = np.concatenate(starts)
    run_minimizers = np.concatenate(run_minimizers)
    doc_idx = segment_ids(np.searchsorted(starts, offsets))
    ends = np.minimum(
        np.append(starts, len(data))[1:], offsets[doc_idx + 1] - length + 1
    )
    is_valid = starts < ends
    return _WindowRuns(
        starts[is_valid],
        ends[is_valid],
        doc_idx[is_valid],
        Groups(mix64(run_minimizers[is_valid]) >> _METADATA_BITS),
    )


def _compute_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimizer: the smallest hash of its q-grams, where q is half the window length."""
    qgram_length = (length + 1) // 2
    words64 = sliding_words64(data).copy()
    num_qgrams = len(data) - qgram_length + 1
    hashes = np.zeros(num_qgrams, dtype=np.uint64)
    for offset, excess_bits in word64_offsets(qgram_length):
        hashes ^= hashes >> np.uint64(32)
        hashes += words64[offset : offset + num_qgrams] & np.uint64(
            2 ** (64 - excess_bits) - 1
        )
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    covered = 1
    qgrams_per_window = length - qgram_length + 1
    while step := min(covered, qgrams_per_window - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _bucket_keys(block: Arrays, length: int) -> np.ndarray:
    starts, _, doc_idx, buckets = _find_window_runs(block, length)
    is_multi_doc = buckets.reduce(np.minimum, doc_idx) != buckets.reduce(
        np.maximum, doc_idx
    )
    local_partitions = (
        buckets.reduce(np.minimum, starts) // _PARTITION_BYTES % 2**_PARTITION_BITS
    )
    return buckets.keys << _METADATA_BITS | (
        is_multi_doc << _PARTITION_BITS | local_partitions
    ).astype(np.uint64)


def _resolve_bucket_partitions(asked: pa.Table) -> pa.Table:
    """Map each requested key to its bucket's first partition in the corpus, or -1 if the bucket has only one document."""
    keys, offsets = from_binary_array(asked["keys"], np.uint64)
    is_multi_doc, local_partitions = np.divmod(
        keys.astype(np.uint16).astype(np.int64), 2**_PARTITION_BITS
    )
    partitions = (
        np.repeat(asked["block"].to_numpy(), np.diff(offsets)) << _PARTITION_BITS
        | local_partitions
    )
    buckets = Groups(keys >> _METADATA_BITS)
    is_shared = (buckets.sizes > 1) | (buckets.pick(is_multi_doc) > 0)
    return build_responses(
        asked,
        offsets,
        buckets.spread(np.where(is_shared, buckets.reduce(np.minimum, partitions), -1)),
    )


def _pieces(block: Arrays, first_places: np.ndarray, length: int) -> pa.Table:
    starts, ends, doc_idx, buckets = _find_window_runs(block, length)
    partitions = buckets.spread(first_places)
    first_runs = np.flatnonzero(changes(partitions, doc_idx, starts // _STRIDE))
    last_runs = np.append(first_runs, len(starts))[1:] - 1
    first_runs, last_runs = (
        first_runs[partitions[first_runs] >= 0],
        last_runs[partitions[first_runs] >= 0],
    )
    data = block["data"].tobytes()
    byte_ranges = zip(
        starts[first_runs].tolist(),
        (ends[last_runs] + length - 1).tolist(),
        strict=True,
    )
    return pa.table(
        {
            "place": partitions[first_runs],
            "doc_id": block["doc_ids"][doc_idx[first_runs]],
            "offset": starts[first_runs] - block["bounds"][doc_idx[first_runs]],
            "piece": pa.array(
                [data[start:end] for start, end in byte_ranges], pa.binary()
            ),
        }
    )


def _search_batches(
    batches: Iterator[pa.RecordBatch], length: int, limit: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted fragments into slices, at partition boundaries where possible, and search each for duplicates.

    The unresolved windows of a batch are sharded by hash and packed into one row per shard.
    """
    for batch in batches:
        partitions = batch["place"].to_numpy()
        offsets = sizes_to_offsets(pc.binary_length(batch["piece"]).to_numpy())[:-1]
        partition_offsets = np.maximum.accumulate(
            np.where(changes(partitions), offsets, 0)
        )
        slice_starts = np.flatnonzero(
            changes(partition_offsets // limit, (offsets - partition_offsets) // limit)
        )
        # The first and last partitions may continue in another batch or task.
        split_partitions = [
            partitions[0],
            partitions[-1],
            *partitions[
                slice_starts[partitions[slice_starts] == partitions[slice_starts - 1]]
            ],
        ]
        is_split = np.isin(partitions, split_partitions)
        slices = map(slice, slice_starts, [*slice_starts[1:], len(partitions)])
        results = [
            result
            for rows in slices
            for result in _search_slice(batch[rows], is_split[rows], length)
        ]
        matches = pa.concat_arrays([result.to_struct_array() for result in results])
        windows = matches.field("window").to_pylist()
        shard_ids = np.array(
            [
                zlib.crc32(window) % shards if window else _RESOLVED_SHARD
                for window in windows
            ],
            dtype=np.int64,
        )
        order = np.argsort(shard_ids)
        shard_starts = np.flatnonzero(changes(shard_ids[order]))
        matches_by_shard = to_list_array(
            matches.take(order), np.append(shard_starts, len(order))
        )
        yield pa.record_batch(
            {"shard": shard_ids[order[shard_starts]], "found": matches_by_shard}
        )


def _resolve_cross_slice_matches(findings: pa.Table) -> pa.Table:
    """Return the ranges of a shard's windows that also occur in an earlier document in another slice."""
    candidates = pa.Table.from_struct_array(
        findings["found"].combine_chunks().flatten()
    )
    window_groups = Groups(
        candidates["window"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    doc_ids = candidates["doc_id"].to_numpy()
    return candidates.drop_columns("window").filter(
        doc_ids > window_groups.spread(window_groups.reduce(np.minimum, doc_ids))
    )


def _search_slice(
    fragments: pa.RecordBatch, is_split: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield ranges that duplicate an earlier document in the slice, then each ``window`` needing a cross-slice check."""
    data, offsets = from_binary_array(fragments["piece"])
    doc_ids = fragments["doc_id"].to_numpy()
    shifts = fragments["offset"].to_numpy() - offsets[:-1]
    fragment_by_byte = segment_ids(offsets)

    def build_match_batch(
        starts: np.ndarray, ends: np.ndarray, row_offsets: np.ndarray, window: pa.Array
    ) -> pa.RecordBatch:
        shift = shifts[fragment_by_byte[starts]]
        doc_id = doc_ids[fragment_by_byte[starts[row_offsets[:-1]]]]
        starts = to_list_array(starts + shift, row_offsets)
        ends = to_list_array(ends + shift, row_offsets)
        return pa.record_batch(
            {"doc_id": doc_id, "starts": starts, "ends": ends, "window": window}
        )

    suffixes = build_suffix_array(data, length)
    windows = suffixes[suffixes + length <= offsets[fragment_by_byte[suffixes] + 1]]
    is_group_start = is_run_start(data, windows, length)
    group_ids = np.cumsum(is_group_start) - 1
    fragment_idx = fragment_by_byte[windows]
    is_duplicate = (
        doc_ids[fragment_idx]
        > np.minimum.reduceat(doc_ids[fragment_idx], np.flatnonzero(is_group_start))[
            group_ids
        ]
    )

    duplicates = np.sort(windows[is_duplicate])
    first_idx = np.flatnonzero(
        changes(duplicates - np.arange(len(duplicates)), fragment_by_byte[duplicates])
    )
    starts, ends = (
        duplicates[first_idx],
        duplicates[np.append(first_idx, len(duplicates))[1:] - 1] + length,
    )
    yield build_match_batch(
        starts, ends, np.arange(len(starts) + 1), pa.nulls(len(starts), pa.binary())
    )

    if (is_unresolved := ~is_duplicate & is_split[fragment_idx]).any():
        starts, first_idx = windows[is_unresolved], np.flatnonzero(
            changes(group_ids[is_unresolved])
        )
        sizes = np.full(len(first_idx), length)
        unresolved_windows = to_binary_array(
            data[concat_ranges(starts[first_idx], sizes)], sizes_to_offsets(sizes)
        )
        yield build_match_batch(
            starts,
            starts + length,
            np.append(first_idx, len(starts)),
            unresolved_windows,
        )


def _remove_byte_ranges(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    spans = _merge_ranges(starts, ends)
    remaining_bytes = pa.array(
        [b"".join(parts) for parts in _split_around_spans(texts, spans)], pa.binary()
    )
    return pa.record_batch({"spans": spans, "kept": remaining_bytes}).to_struct_array()


def _remove_text_ranges(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    remaining_parts = _split_around_spans(texts, _merge_ranges(starts, ends))
    return pa.array(
        (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in remaining_parts
        ),
        pa.string(),
    )


def _merge_ranges(starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Merge each text's ranges into maximal spans. ``starts`` and ``ends`` must each be sorted."""
    (starts, offsets), (ends, _) = from_list_array(starts), from_list_array(ends)
    is_span_start = changes(segment_ids(offsets)) | (starts > np.roll(ends, 1))
    merged = pa.record_batch(
        {"start": starts[is_span_start], "end": ends[np.roll(is_span_start, -1)]}
    ).to_struct_array()
    return to_list_array(merged, sizes_to_offsets(is_span_start)[offsets])


def _split_around_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    """Yield the bytes before, between and after the spans of each text."""
    for text, text_spans in zip(
        texts.cast(pa.binary()).fill_null(b""), spans.to_pylist(), strict=True
    ):
        data = text.as_py()
        boundaries = [
            0,
            *(span[field] for span in text_spans for field in ("start", "end")),
            len(data),
        ]
        yield [
            data[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        ]
