"""Feature vectors, stored as ``array<double>`` or as a sparse struct of ``size``, ``indices`` and ``values``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_complete(width: int, features: str = "features") -> Column:
    """Check whether a vector has exactly ``width`` values, none of them null, NaN or infinite. Never returns null."""
    # Spark orders NaN above infinity, and `array_contains` returns null if the array has a null and no match.
    all_finite = f"array_max({features}) < double('inf') AND NOT array_contains({features}, double('-inf'))"
    return expr(f"coalesce(size({features}) = {int(width)} AND {all_finite}, false)")


def explode_sparse_entries(features: str = "features") -> Column:
    """Explode a sparse vector into a ``feature``, ``value`` row per stored entry, plus a sentinel row with feature -1.

    The sentinel lets the same aggregation count the vectors, including empty ones, without a second pass.
    """
    entries = f"arrays_zip(array_append({features}.indices, -1), array_append({features}.values, 0D))"
    return expr(f"inline({entries})").alias("feature", "value")


def reshape(num_rows: int, num_cols: int, features: str = "features") -> Column:
    """Reshape a vector into a matrix in row-major order."""
    return expr(
        f"transform(sequence(0, {num_rows - 1}), row -> slice({features}, row * {num_cols} + 1, {num_cols}))"
    )
