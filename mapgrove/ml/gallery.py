"""Arrange a fixed-size sample of scored examples by predicted class for visual inspection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, count, row_number, sort_array

GALLERY_SIZE = 250
GALLERY_WIDTH = 5


def take_lowest_ids(df: DataFrame, id_col: str, n: int = GALLERY_SIZE) -> DataFrame:
    """Return the ``n`` rows with the lowest IDs."""
    return df.orderBy(id_col).limit(n)


def group_examples_by_class(
    sample_df: DataFrame, id_col: str, by: Sequence[str] = ("prediction",)
) -> DataFrame:
    """Return the ``examples`` count and sorted ``ids`` for each predicted class in a ``take_lowest_ids`` sample."""
    return sample_df.groupBy(*by).agg(
        count("*").alias("examples"), sort_array(collect_list(id_col)).alias("ids")
    )


def assign_gallery_positions(
    sample_df: DataFrame,
    id_col: str,
    by: Sequence[str] = ("prediction",),
    width: int = GALLERY_WIDTH,
) -> DataFrame:
    """Assign each row of a ``take_lowest_ids`` sample a ``gallery_row`` and ``gallery_col`` in its class's grid.

    ``class_size`` is the number of examples in the grid, and ``gallery_height`` is the number of grid rows.
    """
    ordered_window = Window.partitionBy(*by).orderBy(id_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed_df = sample_df.withColumns(
        {
            "_place": row_number().over(ordered_window) - 1,
            "_size": count("*").over(full_window),
        }
    )
    return indexed_df.selectExpr(
        *sample_df.columns,
        f"int(_place div {width}) AS gallery_row",
        f"_place % {width} AS gallery_col",
        "int(_size) AS class_size",
        f"int((_size - 1) div {width} + 1) AS gallery_height",
    )
