"""Read and write labelled vectors in LIBSVM format: a label followed by 1-based ``index:value`` pairs.

Spark's built-in reader fails the job on the first malformed line and does not preserve line order. ``parse_lines``
assigns each line a status instead, so malformed lines can be quarantined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat_ws,
    count,
    expr,
    regexp_replace,
    split,
)
from pyspark.sql.types import StructType

from mapgrove.operators.ordered import add_running_aggregates
from mapgrove.operators.scaling import join_skewed_groups, materialize

SPARSE_VECTOR_TYPE = "struct<size:int,indices:array<int>,values:array<double>>"

_NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Limit batch sizes: parsing uses far more memory than the raw text, and a dense matrix far more than sparse vectors.
_TEXT_BATCH_BYTES = 2**18
_MATRIX_BATCH_BYTES = 2**22


def read_libsvm(
    spark: SparkSession, path: str, num_features: int = 784, dense: bool = True
) -> DataFrame:
    """Read ``label`` and a ``features`` ML vector from LIBSVM files that are known to be well-formed."""
    options = {
        "numFeatures": num_features,
        "vectorType": "dense" if dense else "sparse",
    }
    return spark.read.format("libsvm").options(**options).load(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files as ``line_id`` and ``line``, numbered from 0 by file name and line position."""
    # IDs are consecutive within a split, so line_id is the offset in the split plus the line count of earlier splits.
    lines = materialize(
        spark.read.text(path).selectExpr(
            "value AS line",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
        )
    )
    splits = lines.groupBy("file", "split").agg(
        F.min("serial").alias("first"), count("*").alias("lines")
    )
    offsets = add_running_aggregates(
        splits, [], ["file", "split"], sums={"earlier": "lines"}
    )
    lines_with_offsets = join_skewed_groups(
        lines, offsets, ["file", "split"], size="lines"
    )
    return lines_with_offsets.selectExpr("earlier + serial - first AS line_id", "line")


def write_keyed_lines(lines: DataFrame, path: str) -> None:
    """Write tab-separated ``line_id`` and ``line`` to a new directory of text files.

    Embedded line breaks are replaced with tabs, so the line remains a single record and still fails to parse.
    """
    lines.select(
        concat_ws("\t", "line_id", regexp_replace("line", "[\r\n]", "\t"))
    ).write.text(path)


def read_keyed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id`` and ``line`` from files written by ``write_keyed_lines``."""
    parts = spark.read.text(path).select(split("value", "\t", 2).alias("parts"))
    return parts.selectExpr("bigint(parts[0]) AS line_id", "parts[1] AS line")


def parse_lines(lines: DataFrame, width: int = 784, classes: int = 10) -> DataFrame:
    """Add ``status``, ``label`` and sparse ``features`` columns, and set ``line`` to null where the status is ``ok``.

    The status is ``skipped`` for blank lines and ``#`` comments, ``bad_label`` if the first token is not a number equal
    to a valid class, ``bad_pair`` unless all remaining tokens are ``index:number`` with finite values and strictly
    increasing indices from 1 to ``width``, and ``ok`` otherwise. Supports streaming DataFrames.
    """
    parsed_schema = StructType.fromDDL(
        f"line string, status string, label int, features {SPARSE_VECTOR_TYPE}"
    )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_text_size(batches):
            parsed = batch.drop_columns("line")
            for name, column in parse_batch(batch["line"], width, classes).items():
                parsed = parsed.append_column(name, column)
            yield parsed

    return lines.mapInArrow(
        parse_partition, StructType([*lines.drop("line").schema, *parsed_schema])
    )


def parse_valid_lines(
    lines: DataFrame, width: int = 784, classes: int = 10
) -> DataFrame:
    """Return only the valid lines, replacing the raw text with ``label`` and sparse ``features``."""
    return (
        parse_lines(lines, width, classes)
        .filter("status = 'ok'")
        .drop("line", "status")
    )


def to_dense(features_col: str = "features") -> Column:
    """Convert a sparse vector column to a dense array, filling missing entries with 0. Null vectors stay null."""
    return arrow_udf(_to_dense, "array<double>")(features_col)


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a batch of sparse vectors or arrays of length ``width`` to a matrix. Nulls become rows of zeros."""
    if pa.types.is_struct(vectors.type):
        _, indices, values = vectors.flatten()
        matrix = np.zeros((len(vectors), width))
        matrix[_get_parent_row_indices(indices), indices.flatten()] = values.flatten()
        return matrix
    if pc.any(pc.not_equal(vectors.value_lengths(), width)).as_py():
        raise ValueError(f"Every feature vector must have {width} values.")
    non_null_rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    if not vectors.null_count:
        return non_null_rows
    matrix = np.zeros((len(vectors), width))
    matrix[vectors.is_valid().to_numpy(zero_copy_only=False)] = non_null_rows
    return matrix


def split_batches_by_matrix_size(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that a dense matrix with ``width`` doubles per row takes only a few megabytes."""
    max_rows = max(1, _MATRIX_BATCH_BYTES // (8 * max(width, 1)))
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def format_line(label_col: str = "label", features_col: str = "features") -> Column:
    """Format a label and a feature array as a LIBSVM line. Zeros are omitted, and values round-trip exactly."""
    pairs_sql = f"transform({features_col}, (value, place) -> if(value = 0, NULL, concat(place + 1, ':', value)))"
    return expr(f"concat_ws(' ', string({label_col}), {pairs_sql})")


def parse_batch(lines: pa.Array, width: int, classes: int) -> dict[str, pa.Array]:
    """Parse one batch of lines into the columns that ``parse_lines`` adds, using vectorized operations."""
    text = pc.utf8_trim(lines.fill_null(""), " ")
    is_skipped = _matches_regex(text, r"\A(?:#|\z)")
    first_token = pc.list_element(pc.split_pattern(text, " ", max_splits=1), 0)
    label = _parse_floats(
        pc.if_else(
            _matches_regex(first_token, rf"\A{_NUMBER_PATTERN}\z"), first_token, "-1"
        )
    )
    has_valid_label = np.isin(label, np.arange(classes))
    is_valid = has_valid_label & _matches_regex(
        text, rf"\A[^ ]+(?: +[0-9]+:{_NUMBER_PATTERN})*\z"
    )

    # Lines that passed the checks above contain only numbers: the label, then alternating indices and values.
    tokens = pc.ascii_split_whitespace(
        pc.replace_substring(pc.if_else(is_valid, text, "0"), ":", " ")
    )
    pair_counts = tokens.value_lengths().to_numpy() // 2
    indices, values = (
        np.delete(_parse_floats(tokens.flatten()), tokens.offsets.to_numpy()[:-1])
        .reshape(-1, 2)
        .T
    )
    row_ids = np.repeat(np.arange(len(lines)), pair_counts)
    prev_indices = np.where(np.diff(row_ids, prepend=-1) == 0, np.roll(indices, 1), 0)
    is_valid[
        row_ids[(indices <= prev_indices) | (indices > width) | ~np.isfinite(values)]
    ] = False

    pair_mask = is_valid[row_ids] & (values != 0)
    offsets = np.searchsorted(row_ids[pair_mask], np.arange(len(lines) + 1)).astype(
        np.int32
    )
    fields = {
        "size": np.full(len(lines), width, np.int32),
        "indices": pa.ListArray.from_arrays(
            offsets, indices[pair_mask].astype(np.int32) - 1
        ),
        "values": pa.ListArray.from_arrays(offsets, values[pair_mask]),
    }
    status_codes = np.select([is_valid, is_skipped, has_valid_label], [0, 1, 2], 3)
    return {
        "line": pc.if_else(is_valid, None, lines),
        "status": pa.array(["ok", "skipped", "bad_pair", "bad_label"]).take(
            status_codes
        ),
        "label": pa.array(
            np.where(is_valid, label, 0).astype(np.int32), mask=~is_valid
        ),
        "features": pa.StructArray.from_arrays(
            list(fields.values()), list(fields), mask=pa.array(~is_valid)
        ),
    }


def _split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the text in each exceeds ``_TEXT_BATCH_BYTES`` by less than one line."""
    for batch in batches:
        lengths = pc.binary_length(batch["line"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((lengths.cumsum() - lengths) // _TEXT_BATCH_BYTES, prepend=-1)
        )
        # Copy instead of slicing: Arrow's `if_else` returns corrupt strings for a slice with a non-zero offset.
        yield from (
            batch.take(np.arange(start, end))
            for start, end in pairwise([*starts.tolist(), len(batch)])
        )


def _matches_regex(text: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(text, pattern).to_numpy(zero_copy_only=False)


def _parse_floats(text: pa.Array) -> np.ndarray:
    return text.cast(pa.float64()).to_numpy()


def _get_parent_row_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))


def _to_dense(vectors: pa.Array) -> pa.Array:
    width = pc.max(vectors.flatten()[0]).as_py() or 0
    values = to_matrix(vectors.drop_null(), width).ravel()
    offsets = (
        np.cumsum(
            [0, *vectors.is_valid().to_numpy(zero_copy_only=False)], dtype=np.int32
        )
        * width
    )
    return pa.ListArray.from_arrays(offsets, values, mask=vectors.is_null())
