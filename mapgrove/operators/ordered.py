"""Running aggregates and ranks within groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from mapgrove.operators.scaling import join_skewed_groups, materialize_with_metrics

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def add_range_partition_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` into roughly task-sized partitions and add the partition id as ``_range``.

    Partition boundaries are sampled, so the result must be materialized if a plan uses it more than once.
    """
    # Use the source partition id as a tiebreaker so that a heavily repeated key can span partitions.
    partitioned = df.withColumn("_range", spark_partition_id()).repartitionByRange(
        *order_by, "_range"
    )
    return partitioned.withColumn("_range", spark_partition_id())


def add_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group, sorted ascending by ``order_by`` with nulls first.

    ``sums`` and ``maxima`` map output column names to input columns; with no preceding rows they are 0 and null
    respectively. Ties in ``order_by`` are broken arbitrarily.

    A window per group would put a whole group in one task. Instead, the data is range-partitioned by group and sort
    key, and each partition is aggregated independently. Only a partition's first group can have rows in earlier
    partitions, so each partition needs at most one row of offsets.
    """
    agg_specs = {
        name: (column, F.sum, _null_safe_add) for name, column in (sums or {}).items()
    }
    agg_specs |= {
        name: (column, F.max, greatest) for name, column in (maxima or {}).items()
    }
    local_window = (
        Window.partitionBy("_range", *by)
        .orderBy(*order_by)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    running_aggs = {
        name: aggregate(column).over(local_window)
        for name, (column, aggregate, _) in agg_specs.items()
    }
    running_df, metrics = materialize_with_metrics(
        add_range_partition_id(df, [*by, *order_by]).withColumns(running_aggs),
        last=F.max("_range"),
    )
    if metrics["last"]:
        keyed = running_df.withColumn("_group", struct(lit(0).alias("_all"), *by))
        running_df = keyed.join(
            broadcast(_compute_partition_offsets(keyed, agg_specs)),
            ["_range", "_group"],
            "left",
        ).withColumns(
            {
                name: combine(col(name), col(f"_carried_{name}"))
                for name, (_, _, combine) in agg_specs.items()
            }
        )
    return running_df.select(*df.columns, *agg_specs).fillna(0, list(sums or ()))


def rank_within_group(
    df: DataFrame,
    by: str | None = "country",
    order_by: str = "temperature",
    descending: bool = False,
    top: int | None = None,
    rank_type: str = "int",
) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the same group that sort earlier by the numeric column ``order_by``.

    Ties share a rank and leave a gap, nulls sort first, and null group keys form their own group. ``top`` keeps only
    ranks up to that value, including ties. Ranks are computed from distinct value counts and joined back, so the input
    rows are never sorted or partitioned by group. Groups of over two billion rows need ``bigint`` as ``rank_type``.
    """
    group_cols = [by] if by else []
    counts = df.groupBy(*group_cols, order_by).agg(count("*").alias("_tied"))
    sort_key = (
        -col(order_by).cast(_get_negation_safe_type(df, order_by))
        if descending
        else col(order_by)
    )
    running_counts = add_running_aggregates(
        counts.withColumn("_position", sort_key),
        group_cols,
        ["_position"],
        sums={"_before": "_tied"},
    )
    ranks = running_counts.select(
        *group_cols, order_by, "_tied", (col("_before") + 1).alias("rank")
    )
    if top is not None:
        ranks = ranks.filter(col("rank") <= top)
    ranks = ranks.withColumn("rank", col("rank").cast(rank_type))
    return join_skewed_groups(df, ranks, [*group_cols, order_by], size="_tied").drop(
        "_tied"
    )


def get_top_k_by_rank(
    ranked: DataFrame, k: int = 20, tie_break: str = "id"
) -> DataFrame:
    """Return the ``k`` rows with the largest ``rank``, in descending order."""
    return ranked.orderBy(desc("rank"), tie_break).limit(k)


def _compute_partition_offsets(
    df: DataFrame, agg_specs: Mapping[str, tuple]
) -> DataFrame:
    """For each range partition, aggregate its first group over all preceding partitions."""
    bounds = df.groupBy("_range").agg(
        F.min("_group").alias("_first"), F.max("_group").alias("_last")
    )
    boundary_groups = df.join(broadcast(bounds), "_range").filter(
        "_group = _first OR _group = _last"
    )
    subtotals = boundary_groups.groupBy("_range", "_group").agg(
        *(
            aggregate(column).alias(name)
            for name, (column, aggregate, _) in agg_specs.items()
        )
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    offsets = (
        aggregate(name).over(preceding_window).alias(f"_carried_{name}")
        for name, (_, aggregate, _) in agg_specs.items()
    )
    return subtotals.select("_range", "_group", *offsets)


def _null_safe_add(first: Column, second: Column) -> Column:
    return coalesce(first + second, first, second)


def _get_negation_safe_type(df: DataFrame, column: str) -> str:
    """Return a type wide enough to negate any value of the column without overflow."""
    dtype = dict(df.dtypes)[column]
    return {
        "tinyint": "int",
        "smallint": "int",
        "int": "bigint",
        "bigint": "decimal(20,0)",
    }.get(dtype, dtype)
