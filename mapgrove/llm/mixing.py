"""Mix sources to target weights by weighted fair queueing (Demers, Keshav and Shenker 1989), using only DataFrames.

Each source is a queue of its documents, reshuffled every epoch. A document's virtual finish time is the cumulative
size of its queue up to and including it, divided by the source's target. Merging all queues by finish time gives a
stream in which every contiguous segment has the target mixture. The stream is truncated at the budget.

All running totals are computed over range partitions of the sorted rows, so neither a very large source nor a very
large number of sources ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from mapgrove.llm.texts import word_count
from mapgrove.operators.ordered import add_running_aggregates
from mapgrove.operators.scaling import (
    join_skewed_groups,
    materialize,
    materialize_with_metrics,
)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return the distinct ``doc_id``, ``source`` and ``size`` (word count) rows. A null text has size 0."""
    return materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")).distinct()
    )


def assign_cyclic_weights(doc_sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``. Sources sort by code point, nulls last."""
    sources = (
        doc_sizes.select("source")
        .distinct()
        .withColumns({"unnamed": isnull("source"), "one": lit(1)})
    )
    ranked = add_running_aggregates(
        sources, [], ["unnamed", "source"], sums={"position": "one"}
    )
    weight = lit([float(value) for value in weights])[
        (col("position") % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, fraction: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Allocate a budget of ``fraction`` times the corpus size across the sources.

    Returns ``source``, ``documents``, ``source_size`` and ``target``. Targets are proportional to the weights but
    capped at ``max_epochs`` times the source's size; the excess is redistributed to the other sources by weight. Null
    is treated as a regular source. A source without a positive weight gets a target of 0.
    """
    sources = doc_sizes.groupBy("source").agg(
        count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    weights = weights.groupBy(col("source").alias("weighted")).agg(
        F.max("weight").alias("weight")
    )
    sources = sources.join(
        weights.filter("weight > 0"), col("source").eqNullSafe(col("weighted")), "left"
    )
    sources, totals = materialize_with_metrics(
        sources.withColumn("cap", col("source_size") * float(max_epochs)),
        size=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    # Water-filling: sources reach their caps in order of cap / weight. For each source, assume all earlier ones are
    # capped and compute the remaining budget per unit of remaining weight. The water level is the maximum of these.
    weighted = sources.filter("weight IS NOT NULL").withColumn(
        "full_at", col("cap") / col("weight")
    )
    weighted = add_running_aggregates(
        weighted, [], ["full_at"], sums={"full_caps": "cap", "full_weights": "weight"}
    )
    remaining = fraction * (totals["size"] or 0) - col("full_caps")
    level = weighted.agg(
        F.max(try_divide(remaining, (totals["weight"] or 0) - col("full_weights")))
    ).first()[0]
    target = least("cap", coalesce("weight", lit(0.0)) * (level or 0.0))
    return sources.select("source", "documents", "source_size", target.alias("target"))


def build_fair_schedule(
    doc_sizes: DataFrame, targets: DataFrame, max_epochs: int = 3, seed: int = 0
) -> DataFrame:
    """Return the mixed stream, with one row for each time a document is sampled.

    The columns are ``doc_id``, ``source``, ``size``, ``epoch``, ``finish`` (the virtual finish time) and ``start`` (the
    offset in the stream, which is also its sort key). Documents are never split, and empty ones are skipped. The stream
    ends with the last document whose midpoint lies within the sum of the targets. The result is deterministic given the
    input rows and ``seed``.
    """
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    queued = join_source_targets(doc_sizes, targets).filter("size > 0 AND target > 0")
    queued = queued.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
    queued = queued.withColumn("draw", xxhash64("doc_id", "epoch", lit(seed)))
    queued = add_running_aggregates(
        queued, ["source"], ["epoch", "draw", "doc_id", "size"], sums={"ahead": "size"}
    )
    finish_time = (col("ahead") + col("size")) / col("target")
    with_finish_time = queued.select(
        "doc_id", "source", "size", "epoch", finish_time.alias("finish")
    )
    stream = add_running_aggregates(
        with_finish_time, [], ["finish", "source"], sums={"start": "size"}
    )
    return stream.filter(col("start") + col("size") / 2 <= round(budget))


def join_source_targets(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each document to the ``source_size`` and ``target`` of its source."""
    return join_skewed_groups(doc_sizes, targets, ["source"], "documents").drop(
        "documents"
    )


def apply_schedule(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return each document with all its columns, once per occurrence in ``schedule``.

    Input rows are deduplicated by ``doc_id``. Rows with a null id can't be joined to the schedule and are dropped.
    """
    sample_counts = schedule.groupBy("doc_id").agg(
        count("*").cast("int").alias("turns")
    )
    sampled = (
        docs.select("doc_id", struct("*").alias("row"))
        .join(sample_counts, "doc_id")
        .dropDuplicates(["doc_id"])
    )
    return sampled.select("row", explode(sequence(lit(1), "turns"))).select("row.*")
