"""Score batch and streaming DataFrames with the models in a ``model_trees`` table."""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_json, inline, isnull, lit, size, when
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from mapgrove.ml.trees import tree_from_nodes
from mapgrove.operators import scaling
from mapgrove.sources.sparse_text import split_batches_by_matrix_size, to_matrix

_BYTES_PER_NODE = 48
_GROUPS_SCHEMA = "array<struct<model_name:string,round_no:int,_place:int>>"


def with_margins(
    df: DataFrame,
    trees_df: DataFrame,
    width: int,
    num_classes: int,
    by_round: bool = False,
    keep_features: bool = False,
    repeat_featureless: bool = True,
) -> DataFrame:
    """Return one row per input row and ``model_name``, with ``margins``: the summed leaf values for its ``features``.

    Binary models have a single margin and multiclass models have one per class. The array is null if the features are
    null. With ``by_round``, there is one row per model and ``round_no``, holding the cumulative margins after that
    round. If ``repeat_featureless`` is false, a row with null features appears exactly once, with a null model name.

    All models are applied in one pass without a shuffle. If the trees exceed the broadcast limit, they are split into
    shards and applied in one pass per shard.
    """
    group_columns = ["model_name", "round_no"] if by_round else ["model_name"]
    node_counts = trees_df.groupBy(group_columns).agg(F.sum(size("nodes"))).collect()
    groups = sorted(tuple(row[:-1]) for row in node_counts)
    num_shards = max(
        1,
        math.ceil(
            sum(row[-1] for row in node_counts)
            * _BYTES_PER_NODE
            / scaling.BROADCAST_BYTES
        ),
    )
    num_outputs = 1 if num_classes == 2 else num_classes

    scored_df = df
    for shard in range(num_shards):
        is_last = shard == num_shards - 1
        shard_df = (
            trees_df
            if num_shards == 1
            else trees_df.filter(f"pmod(xxhash64(tree_id), {num_shards}) = {shard}")
        )
        scored_df = _accumulate_leaf_values(
            scored_df,
            shard_df,
            group_columns,
            groups,
            num_outputs,
            width,
            keep_features or not is_last,
        )
        if not is_last and not df.isStreaming:
            scored_df = scaling.materialize(scored_df)

    group_records = [
        dict(zip(["model_name", "round_no"], group, strict=False), _place=i)
        for i, group in enumerate(groups)
    ]
    groups_array = from_json(lit(json.dumps(group_records)), _GROUPS_SCHEMA)
    if not repeat_featureless:
        groups_array = when(
            isnull("_sums"), array(lit(None)).cast(_GROUPS_SCHEMA)
        ).otherwise(groups_array)
    margins_sql = ", ".join(
        f"_sums[_place * {num_outputs} + {output_idx}]"
        for output_idx in range(num_outputs)
    )
    return scored_df.select("*", inline(groups_array)).selectExpr(
        *(f"`{name}`" for name in scored_df.columns[:-1]),
        *group_columns,
        f"if(_sums IS NULL, NULL, array({margins_sql})) AS margins",
    )


def score_binary(
    df: DataFrame, trees_df: DataFrame, width: int, by_round: bool = False
) -> DataFrame:
    """Score each row with each model, adding ``margin``, ``probability_0``, ``probability_1`` and ``prediction``."""
    return with_binary_predictions(with_margins(df, trees_df, width, 2, by_round))


def score_multiclass(
    df: DataFrame,
    trees_df: DataFrame,
    width: int,
    num_classes: int,
    by_round: bool = False,
    keep_features: bool = False,
) -> DataFrame:
    """Score each row with each model, adding ``margins``, softmax ``probabilities`` and ``prediction``."""
    return with_multiclass_predictions(
        with_margins(df, trees_df, width, num_classes, by_round, keep_features),
        num_classes,
    )


def with_binary_predictions(scored_df: DataFrame) -> DataFrame:
    """Replace the single-element ``margins`` array with ``margin``, both class probabilities and ``prediction``."""
    return scored_df.selectExpr(
        "*",
        "margins[0] AS margin",
        "1 - 1 / (1 + exp(-margins[0])) AS probability_0",
        "1 / (1 + exp(-margins[0])) AS probability_1",
        "int(margins[0] > 0) AS prediction",
    ).drop("margins")


def with_multiclass_predictions(scored_df: DataFrame, num_classes: int) -> DataFrame:
    """Add ``prediction`` (the argmax of ``margins``, with ties going to the lowest class) and softmax ``probabilities``."""
    exp_margins_sql = ", ".join(f"exp(margins[{n}] - _top)" for n in range(num_classes))
    total_sql = " + ".join(f"_odds[{n}]" for n in range(num_classes))
    probabilities_sql = ", ".join(f"_odds[{n}] / _total" for n in range(num_classes))
    return (
        scored_df.selectExpr("*", "array_max(margins) AS _top")
        .selectExpr(
            "*",
            "int(array_position(margins, _top) - 1) AS prediction",
            f"array({exp_margins_sql}) AS _odds",
        )
        .selectExpr("*", f"{total_sql} AS _total")
        .selectExpr(
            "*",
            f"if(margins IS NULL, NULL, array({probabilities_sql})) AS probabilities",
        )
        .drop("_top", "_odds", "_total")
    )


def _accumulate_leaf_values(
    df: DataFrame,
    trees_df: DataFrame,
    group_columns: Sequence[str],
    groups: Sequence[tuple],
    num_outputs: int,
    width: int,
    keep_features: bool,
) -> DataFrame:
    """Accumulate the trees' leaf values into the last column, ``_sums``, which has ``num_outputs`` values per group."""
    group_to_idx = {group: group_idx for group_idx, group in enumerate(groups)}
    indexed_trees = [
        (
            group_to_idx[tuple(row[name] for name in group_columns)],
            row["class_no"] % num_outputs,
            tree_from_nodes(row["nodes"]),
        )
        for batch in trees_df.toArrow().to_batches(1_000)
        for row in batch.to_pylist()
    ]
    if any(
        tree.feature.max() >= width or tree.feature.min() < 0
        for *_, tree in indexed_trees
    ):
        raise ValueError(
            f"A tree tests a feature that vectors of {width} values do not have."
        )
    later_round_indices = [
        i + 1
        for i, (prev, curr) in enumerate(itertools.pairwise(groups))
        if prev[0] == curr[0]
    ]
    passthrough_schema = df.drop(
        "_sums", *([] if keep_features else ["features"])
    ).schema

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_matrix_size(
            batches, width + len(groups) * num_outputs
        ):
            matrix = to_matrix(batch["features"], width)
            sums = np.zeros((len(groups), num_outputs, len(matrix)))
            for group_idx, output_idx, tree in indexed_trees:
                sums[group_idx, output_idx] += tree.predict(matrix)
            for group_idx in later_round_indices:
                sums[group_idx] += sums[group_idx - 1]
            row_sums = sums.reshape(len(groups) * num_outputs, len(matrix)).T
            if "_sums" in batch.schema.names:
                row_sums = row_sums + to_matrix(batch["_sums"], row_sums.shape[1])
            offsets = np.arange(len(matrix) + 1, dtype=np.int32) * row_sums.shape[1]
            sums_array = pa.ListArray.from_arrays(
                offsets, row_sums.ravel(), mask=batch["features"].is_null()
            )
            yield batch.select(passthrough_schema.names).append_column(
                "_sums", sums_array
            )

    return df.mapInArrow(
        score_batches,
        StructType(
            [*passthrough_schema, StructField("_sums", ArrayType(DoubleType()))]
        ),
    )
