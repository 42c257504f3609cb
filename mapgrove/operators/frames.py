"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def cast_columns(
    df: DataFrame, columns: Sequence[str] = ("lat", "lon"), to: str = "float"
) -> DataFrame:
    """Cast the listed columns and move them to the end in the order given."""
    cast_df = df.withColumns({name: col(name).cast(to) for name in columns})
    return cast_df.select(*df.drop(*columns).columns, *columns)


def limit_rows(
    df: DataFrame, n: int = 10_000, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if no ordering is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow. Unlike one created from a list, reading it starts no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
