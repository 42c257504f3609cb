"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye 2007) for a single size-bounded slice of text."""

from __future__ import annotations

import numpy as np

from mapgrove.llm.arrays import changes, sliding_words64

# Each 64-bit sort key packs a position with either two bucket pointers or a q-gram.
_POSITION_BITS = 21
_QGRAM_BYTES = 5
_NUM_SORT_BATCHES = 8

MAX_BYTES = 2**_POSITION_BITS - 2


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of ``data``, sorted by at least the first ``depth`` bytes of their zero-padded suffixes.

    Suffixes are first bucketed by their leading q-gram, and each has a pointer to its bucket. A bucket whose suffixes
    share a ``k``-byte prefix is sorted by the pointers of the suffixes ``k`` bytes later, and its sub-buckets are
    refined in turn. Pointers are updated immediately and buckets are processed in batches, so later batches mostly
    read pointers that are already final and need only one iteration.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"A slice holds at most {MAX_BYTES} bytes")
    position_mask = (1 << _POSITION_BITS) - 1
    suffix_array = np.empty(size, dtype=np.int64)
    # The extra entry is a sentinel for the empty suffix, which sorts first and needs no refinement.
    bucket_pointers = np.zeros(size + 1, dtype=np.int64)
    prefix_lengths = np.append(np.full(size, _QGRAM_BYTES), depth)

    def sort_into_buckets(
        slots: np.ndarray, keys: np.ndarray, suffixes: np.ndarray
    ) -> np.ndarray:
        """Write ``suffixes`` to ``slots`` of the suffix array in key order, and return the slots left to refine."""
        packed = np.sort(keys << _POSITION_BITS | suffixes)
        suffixes = packed & position_mask
        is_bucket_start = changes(packed >> _POSITION_BITS)
        suffix_array[slots] = suffixes
        bucket_pointers[suffixes] = np.maximum.accumulate(
            np.where(is_bucket_start, slots + 1, 0)
        )
        is_singleton = is_bucket_start & np.roll(is_bucket_start, -1)
        return slots[~is_singleton & (prefix_lengths[suffixes] < depth)]

    def refine_buckets(slots: np.ndarray) -> None:
        while len(slots):
            suffixes = suffix_array[slots]
            next_suffixes = np.minimum(suffixes + prefix_lengths[suffixes], size)
            prefix_lengths[suffixes] += prefix_lengths[next_suffixes]
            slots = sort_into_buckets(
                slots,
                bucket_pointers[suffixes] << _POSITION_BITS
                | bucket_pointers[next_suffixes],
                suffixes,
            )

    qgrams = (sliding_words64(data, ">u8") >> np.uint64(64 - 8 * _QGRAM_BYTES)).astype(
        np.int64
    )
    pending_slots = sort_into_buckets(np.arange(size), qgrams, np.arange(size))
    batch_ends = np.searchsorted(
        bucket_pointers[suffix_array[pending_slots]],
        np.arange(1, _NUM_SORT_BATCHES) * size // _NUM_SORT_BATCHES,
    )
    for batch in np.split(pending_slots, batch_ends):
        refine_buckets(batch)
    return suffix_array


def is_run_start(data: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the sorted ``suffixes`` that differ from their predecessor in the first ``length`` bytes."""
    words64 = sliding_words64(data).copy()
    return changes(
        *(
            words64[offset:][suffixes] << np.uint64(excess_bits)
            for offset, excess_bits in word64_offsets(length)
        )
    )


def word64_offsets(length: int) -> list[tuple[int, int]]:
    """Return ``(offset, excess_bits)`` for each 8-byte read needed to cover ``length`` bytes."""
    return [(offset, 8 * max(offset + 8 - length, 0)) for offset in range(0, length, 8)]
