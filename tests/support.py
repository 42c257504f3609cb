"""Helpers for running DuckDB SQL and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from mapgrove.sources.tables import SCHEMAS


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(f"Set TEST_DATA_DIR to the folder that holds {scale}.")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return run_sql(f"FROM {table}", data_dir).to_pylist(maps_as_pydicts="strict")


def read_text_lines(directory: Path) -> list[str]:
    """Return the non-empty lines of all Spark text part files under ``directory``, searching recursively."""
    return [
        line
        for path in sorted(directory.rglob("part-*.txt"))
        for line in path.read_text().split("\n")
        if line
    ]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*map(_column_values, table.columns), strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: pa.Table | Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a relative or absolute tolerance."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual_rows, expected_rows = (
        sorted(
            (
                collect_rows(data)
                if isinstance(data, DataFrame | pa.Table)
                else map(tuple, data)
            ),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _column_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_map(column.type):
        return [entries and sorted(entries) for entries in column.to_pylist()]
    if pa.types.is_timestamp(column.type):
        return [
            timestamp and timestamp.astimezone(UTC) for timestamp in column.to_pylist()
        ]
    return column.to_pylist()


def _sort_key(row: Sequence) -> tuple:
    """Return a key that sorts by non-float values first, so rounding errors do not misalign rows."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected, strict=True)
        )
    is_numeric = isinstance(actual, float) and isinstance(expected, float | int)
    return is_numeric and math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance
    )
