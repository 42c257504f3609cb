"""Text batches as flat arrays of bytes and words. A word is a maximal run of bytes other than ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count

from mapgrove.llm.arrays import (
    sizes_to_offsets,
    sliding_words64,
    balanced_slices,
    from_binary_array,
    mix64,
    concat_ranges,
)
from mapgrove.operators.scaling import spread

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough that a chunk's per-byte and per-word arrays fit in the CPU cache.
CHUNK_BYTES = 2**19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * CHUNK_BYTES
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], dtype=np.uint64
)


def word_count(text: Column | str) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in ``data``. Text ``i`` contains the words from ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, used in place of the word in all comparisons."""
        words64 = sliding_words64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(words64[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_words64 = (
            words64[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(mix64(tail_words64) + offsets.astype(np.uint64)),
            sizes_to_offsets(tail_counts)[:-1],
        )
        return mix64(hashes + lengths.astype(np.uint64))


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated UTF-8 texts, each terminated by a newline so that words and lines never span two texts."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBuffer:
        """Build a buffer from a string array. Nulls are treated as empty strings."""
        return cls(
            *from_binary_array(
                pc.binary_join_element_wise(
                    texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
                )
            )
        )

    def words(self) -> WordSpans:
        is_whitespace = (self.data == 0x20) | (
            self.data - np.uint8(0x09) <= 0x0D - 0x09
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T.copy()
        )
        return WordSpans(self.data, starts, ends, np.searchsorted(starts, self.bounds))


def prepare_for_udf(df: DataFrame) -> DataFrame:
    """Prepare text rows for a Python UDF: distribute them across all cores and limit Arrow batches to a few chunks.

    A task holds several off-heap copies of its batch, and Spark's default batch size is too large for that. The config
    is read at query execution time, so it is set on the session, unless the session already has a value.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return spread(df)


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of ``texts`` with about ``limit`` bytes each. Every text counts as at least 256 bytes."""
    return balanced_slices(_estimate_row_bytes(texts), limit)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches of any size into blocks of about ``limit`` bytes of ``text``, without splitting or reordering rows."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk in (
            batch[rows] for rows in chunks(batch["text"], min(limit, CHUNK_BYTES))
        ):
            chunk_bytes = _estimate_row_bytes(chunk["text"]).sum()
            if buffer and buffered_bytes + chunk_bytes > limit:
                block = pa.concat_batches(buffer)
                buffer = []
                buffered_bytes = 0
                yield block
            buffer.append(chunk)
            buffered_bytes += chunk_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 256)


def make_text_udf(
    func: Callable[[pa.Array], Mapping[str, object]], schema: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func``, which maps a chunk of texts to named arrays, in an Arrow UDF that returns a struct of ``schema``.

    The UDF is marked nondeterministic to stop Spark from duplicating or moving the call, so that filtering on its
    result doesn't evaluate it twice.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.record_batch(func(texts[rows])).to_struct_array()
                for rows in chunks(texts)
            ]
        )

    return arrow_udf(apply, schema).asNondeterministic()
