"""Boosted decision stumps with exact split finding: thresholds are chosen from all values, not just bin edges.

Sorting every feature in every round would shuffle the whole table each time. Instead, a first pass builds a
fine-grained gradient histogram, which gives an upper bound on the score of any threshold within a bin. A second pass
sorts only the values in bins that could still contain the best split. The result matches an exhaustive search.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from mapgrove.ml.binning import bin_numbers, training_cuts
from mapgrove.ml.blocks import BLOCK_SCHEMA, pack, sum_over_blocks, unpack
from mapgrove.operators.frames import create_small_df
from mapgrove.operators.ordered import add_running_aggregates
from mapgrove.operators.scaling import materialize, materialize_with_count
from mapgrove.sources.sparse_text import to_matrix
from mapgrove.sources.stages import release_stages, stage_scope

STUMP_SCHEMA = "round_no int, feature int, threshold double, low_leaf double, high_leaf double, log_loss double"

_CANDIDATE_VALUE_COLUMNS = [
    "cell",
    "value",
    "g",
    "h",
    "earlier_g",
    "earlier_h",
    "total_g",
    "total_h",
]
_MIN_CHILD_WEIGHT = 1.0
_TIE_TOLERANCE = 1e-10
_BOUND_TOLERANCE = 1e-8


class _Stump(NamedTuple):
    feature: int
    threshold: float
    low_leaf: float
    high_leaf: float


class _GradientHistogram(NamedTuple):
    """Training statistics per feature and bin, plus the total ``loss``.

    ``rows`` holds row counts, ``falling`` and ``rising`` hold the sums of negative and positive gradients, and
    ``weight`` holds hessian sums.
    """

    rows: np.ndarray
    falling: np.ndarray
    rising: np.ndarray
    weight: np.ndarray
    loss: float


def boost_stumps(
    train_df: DataFrame,
    width: int,
    num_rounds: int = 10,
    learning_rate: float = 0.2,
    bins: int = 1024,
) -> DataFrame:
    """Fit stumps with logistic loss and return each round's split, leaf values and resulting mean ``log_loss``.

    Rows below the threshold go to the left (low) leaf. Both children need a hessian sum of at least 1, and training
    stops early if no split qualifies. Scores within a relative tolerance of 1e-10 are tied, and ties are broken by
    lowest feature, then lowest threshold. The number of ``bins`` only affects performance.
    """
    staged_df, num_rows = materialize_with_count(
        train_df.selectExpr("-1 AS fold", "label", "features")
    )
    cuts = training_cuts(staged_df, width, bins)[0]

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_matrix(batch["features"], width)
            yield pack(
                [
                    values,
                    bin_numbers(values, cuts, np.uint16),
                    batch["label"].to_numpy(),
                ]
            )

    blocks_df = materialize(staged_df.mapInArrow(to_blocks, BLOCK_SCHEMA)).persist()
    num_partitions = blocks_df.rdd.getNumPartitions()
    stumps: list[_Stump] = []
    results = []
    try:
        hist = _build_histogram(blocks_df, num_partitions, stumps, width, bins)
        while len(stumps) < num_rounds and (
            best := _find_best_split(blocks_df, stumps, hist)
        ):
            leaves = (
                -learning_rate * g / (h + 1)
                for g, h in ((best.low_g, best.low_h), (best.high_g, best.high_h))
            )
            stumps = [*stumps, _Stump(best.cell // bins, best.value, *leaves)]
            hist = _build_histogram(blocks_df, num_partitions, stumps, width, bins)
            results.append(
                {
                    "round_no": len(stumps),
                    **stumps[-1]._asdict(),
                    "log_loss": hist.loss / num_rows,
                }
            )
    finally:
        blocks_df.unpersist()
        release_stages(staged_df, blocks_df)
    return create_small_df(train_df.sparkSession, results, STUMP_SCHEMA)


def _compute_derivatives(
    values: np.ndarray, labels: np.ndarray, stumps: Sequence[_Stump]
) -> tuple[np.ndarray, ...]:
    """Return the gradient, hessian and log loss of each row."""
    margins = np.zeros(len(values))
    for stump in stumps:
        margins += np.where(
            values[:, stump.feature] < stump.threshold, stump.low_leaf, stump.high_leaf
        )
    probs = 1 / (1 + np.exp(-margins))
    return (
        probs - labels,
        probs * (1 - probs),
        np.logaddexp(0, np.where(labels == 1, -margins, margins)),
    )


def _build_histogram(
    blocks_df: DataFrame,
    num_partitions: int,
    stumps: Sequence[_Stump],
    width: int,
    bins: int,
) -> _GradientHistogram:
    def aggregate_block(arrays: list[np.ndarray]) -> np.ndarray:
        values, bin_ids, labels = arrays
        gradient, hessian, loss = _compute_derivatives(values, labels, stumps)
        weights = (None, np.minimum(gradient, 0), np.maximum(gradient, 0), hessian)
        sums = [
            [np.bincount(column, w, bins) for w in weights]
            for column in bin_ids.T.astype(np.intp, order="C")
        ]
        return np.append(np.swapaxes(sums, 0, 1), loss.sum())

    sums = sum_over_blocks(
        blocks_df, num_partitions, 4 * width * bins + 1, aggregate_block
    )
    return _GradientHistogram(*sums[:-1].reshape(4, width, bins), float(sums[-1]))


def _find_best_split(
    blocks_df: DataFrame, stumps: Sequence[_Stump], hist: _GradientHistogram
) -> Row | None:
    gradient = hist.falling + hist.rising
    prefix_g, prefix_h = (
        sums.cumsum(axis=1) - sums for sums in (gradient, hist.weight)
    )
    total_g = gradient[0].sum()
    total_h = hist.weight[0].sum()

    def score(left_g: np.ndarray, left_h: np.ndarray) -> np.ndarray:
        return left_g**2 / (left_h + 1) + (total_g - left_g) ** 2 / (
            total_h - left_h + 1
        )

    # A split at the start of a bin is always available, which gives a lower bound on the best score. The score is
    # convex, so within a bin it is bounded above by its values at the corners of the (gradient, hessian) range.
    maybe_valid = (hist.rows > 0) & (
        total_h - prefix_h >= _MIN_CHILD_WEIGHT - _BOUND_TOLERANCE
    )
    known_valid = maybe_valid & (
        np.minimum(prefix_h, total_h - prefix_h) >= _MIN_CHILD_WEIGHT + _BOUND_TOLERANCE
    )
    lower_bound = score(prefix_g, prefix_h).max(where=known_valid, initial=0.0) * (
        1 - _BOUND_TOLERANCE
    )
    corner_scores = [
        score(prefix_g + g, prefix_h + h)
        for g in (hist.falling, hist.rising)
        for h in (0, hist.weight)
    ]
    is_candidate = (
        maybe_valid & (np.max(corner_scores, axis=0) >= lower_bound)
    ).ravel()
    feature_offsets = np.arange(0, is_candidate.size, hist.rows.shape[1])

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values, bin_ids, labels in unpack(batches):
            g, h, _ = _compute_derivatives(values, labels, stumps)
            flat_bin_ids = bin_ids + feature_offsets
            rows, features = np.nonzero(is_candidate[flat_bin_ids])
            cells = flat_bin_ids[rows, features]
            bin_stats = [
                prefix_g.take(cells),
                prefix_h.take(cells),
                *np.full((len(cells), 2), (total_g, total_h)).T,
            ]
            yield pa.record_batch(
                [cells, values[rows, features], g[rows], h[rows], *bin_stats],
                _CANDIDATE_VALUE_COLUMNS,
            )

    schema = ", ".join(
        f"{name} {'bigint' if name == 'cell' else 'double'}"
        for name in _CANDIDATE_VALUE_COLUMNS
    )
    with stage_scope():
        splits_df = _enumerate_splits(blocks_df.mapInArrow(extract_candidates, schema))
        max_score = splits_df.agg(F.max("score")).first()[0] or 0.0
        return (
            splits_df.filter(col("score") >= max_score * (1 - _TIE_TOLERANCE))
            .orderBy("cell", "value")
            .first()
        )


def _enumerate_splits(candidates_df: DataFrame) -> DataFrame:
    """Score the split at each distinct value in the candidate bins and return the valid splits.

    Running sums are range-partitioned across tasks, so a bin can be arbitrarily large.
    """
    value_sums_df = candidates_df.groupBy(candidates_df.drop("g", "h").columns).agg(
        expr("sum(g) AS g"), expr("sum(h) AS h")
    )
    return (
        add_running_aggregates(
            value_sums_df, ["cell"], ["value"], sums={"g_in_bin": "g", "h_in_bin": "h"}
        )
        .selectExpr(
            "cell",
            "value",
            "earlier_g + g_in_bin AS low_g",
            "earlier_h + h_in_bin AS low_h",
            "total_g - low_g AS high_g",
            "total_h - low_h AS high_h",
            "low_g * low_g / (low_h + 1) + high_g * high_g / (high_h + 1) AS score",
        )
        .filter(f"least(low_h, high_h) >= {_MIN_CHILD_WEIGHT}")
    )
