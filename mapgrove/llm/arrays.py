"""NumPy helpers for hashing and for ragged arrays, where segment ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit words with the bijective SplitMix64 finalizer (Steele, Lea and Flood 2014)."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged integer array."""
    return np.diff(sizes_to_offsets(values)[offsets])


def count_true_by_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment. Faster than ``segment_sums`` for sparse masks."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


class Groups:
    """A sort-based group-by over the values of an array. Groups are indexed in ascending order of ``keys``."""

    def __init__(self, values: np.ndarray) -> None:
        self._order, sorted_values = self._sort(values)
        self._starts = np.flatnonzero(changes(sorted_values))
        self.keys = sorted_values[self._starts]
        self.sizes = np.diff(self._starts, append=len(values))

    @staticmethod
    def _sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(values)
        return order, values[order]

    def reduce(self, ufunc: np.ufunc, element_values: np.ndarray) -> np.ndarray:
        """Aggregate per-element values into one value per group using ``ufunc``."""
        return ufunc.reduceat(element_values[self._order], self._starts)

    def pick(self, element_values: np.ndarray) -> np.ndarray:
        """Return one value per group, assuming the values are constant within each group."""
        return element_values[self._order[self._starts]]

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Broadcast per-group values back to the elements, in their original order."""
        element_values = np.empty(len(self._order), dtype=group_values.dtype)
        element_values[self._order] = np.repeat(group_values, self.sizes)
        return element_values


class HashGroups(Groups):
    """``Groups`` optimized for uint64 values whose high bits rarely collide, such as hashes."""

    @staticmethod
    def _sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # `sort` is much faster than `argsort`, so pack each element's index into its low bits.
        index_mask = np.uint64(2 ** len(values).bit_length() - 1)
        packed = values & ~index_mask
        packed |= np.arange(len(values), dtype=np.uint64)
        packed.sort()
        packed &= index_mask
        order = packed.view(np.int64)
        sorted_values = values[order]
        if (sorted_values[1:] < sorted_values[:-1]).any():
            exact_order = np.argsort(sorted_values, kind="stable")
            return order[exact_order], sorted_values[exact_order]
        return order, sorted_values


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices of similar total size. A slice may exceed ``limit`` by less than one item."""
    offsets = sizes_to_offsets(sizes)
    target_offsets = np.linspace(0, offsets[-1], -(-offsets[-1] // limit) + 1)[1:-1]
    split_points = np.unique([0, *np.searchsorted(offsets, target_offsets), len(sizes)])
    return (slice(int(start), int(end)) for start, end in pairwise(split_points))


def sliding_words64(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the 64-bit word starting at each byte offset of ``data``, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data), dtype=dtype, buffer=padded, strides=(1,))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per segment."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values, viewed as ``dtype``, and offsets of an Arrow string or binary column without nulls."""
    array = column.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.zeros(0, dtype=dtype), np.zeros(1, dtype=np.int64)
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list column. Null lists are treated as empty."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(
        array.value_lengths().fill_null(0).to_numpy()
    )
