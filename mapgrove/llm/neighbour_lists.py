"""NumPy kernels for the neighbour graph, each operating on one block of rows.

A *neighbour list* is a row with an ``owner``, its best ``nodes`` so far and their ``scores``, in descending order of
score. The ``bar`` column is the score threshold that a node must reach to enter the owner's list.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from mapgrove.llm.arrays import (
    Groups,
    sizes_to_offsets,
    changes,
    balanced_slices,
    from_list_array,
    segment_ids,
    concat_ranges,
    to_list_array,
)

NEIGHBOUR_LIST_SCHEMA = "owner bigint, nodes array<bigint>, scores array<double>"

# Number of vectors gathered per batch.
_GATHER_BATCH_SIZE = 2**12


def local_join(circles: pa.Table, guests: pa.Table, width: int) -> pa.Table:
    """Compare each candidate group's ``members`` pairwise and return each node's top matches above its threshold.

    ``circles`` holds the candidate groups, and ``guests`` holds each member's vector and score threshold.
    """
    nodes = guests["node"].to_numpy()
    thresholds = guests["bar"].to_numpy()
    vectors = _to_matrix(guests["vector"])
    members, offsets = from_list_array(circles["members"])
    sizes = np.diff(offsets)
    member_idx = np.full((len(circles), sizes.max()), -1)
    member_idx[segment_ids(offsets), concat_ranges(0, sizes)] = pd.Index(
        nodes
    ).get_indexer(members)
    candidates = []
    for batch in balanced_slices(sizes, _GATHER_BATCH_SIZE):
        batch_idx = member_idx[batch]
        is_member = member_idx[batch] >= 0
        batch_vectors = vectors[batch_idx].astype(np.float64)
        scores = batch_vectors @ batch_vectors.transpose(0, 2, 1)
        is_candidate = (
            scores > np.where(is_member, thresholds[batch_idx], np.inf)[:, :, None]
        ) & is_member[:, None, :]
        group, src, dst = np.nonzero(
            is_candidate & ~np.eye(member_idx.shape[1], dtype=bool)
        )
        candidates.append(
            (
                batch_idx[group, src],
                nodes[batch_idx[group, dst]],
                scores[group, src, dst],
            )
        )
    return _build_neighbour_lists(
        nodes, *map(np.concatenate, zip(*candidates, strict=True)), width
    )


def score_probes(block: pa.Table, probes: pa.Table, width: int) -> pa.Table:
    """Score each probe's ``nodes``, which must all be in ``block``, and return the best that meet its threshold."""
    nodes, offsets = from_list_array(probes["nodes"])
    probe_idx = segment_ids(offsets)
    node_idx = pd.Index(block["node"].to_numpy()).get_indexer(nodes)
    vectors = _to_matrix(block["vector"])
    queries = _to_matrix(probes["vector"]).astype(np.float64)
    scores = np.empty(len(nodes))
    for query, start, end in zip(queries, offsets[:-1], offsets[1:], strict=True):
        scores[start:end] = vectors[node_idx[start:end]] @ query
    mask = scores >= probes["bar"].to_numpy()[probe_idx]
    return _build_neighbour_lists(
        probes["owner"].to_numpy(), probe_idx[mask], nodes[mask], scores[mask], width
    )


def score_all(block: pa.Table, probes: pa.Table, width: int) -> pa.Table:
    """Score every node in ``block`` against each probe and return the top ``width`` per probe."""
    nodes = block["node"].to_numpy()
    vectors = _to_matrix(block["vector"])
    queries = _to_matrix(probes["vector"]).astype(np.float64)
    top_k = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    for start in range(0, len(nodes) if len(probes) else 0, _GATHER_BATCH_SIZE):
        scores = (
            queries @ vectors[start : start + _GATHER_BATCH_SIZE].astype(np.float64).T
        )
        kth = max(0, scores.shape[1] - width)
        probe_idx, node_idx = np.nonzero(
            scores >= np.partition(scores, kth, axis=1)[:, kth, None]
        )
        candidates = probe_idx, nodes[start + node_idx], scores[probe_idx, node_idx]
        top_k = [np.concatenate(pair) for pair in zip(top_k, candidates, strict=True)]
        top_idx = _top_k_indices(*top_k, width)
        top_k = [column[top_idx] for column in top_k]
    return _build_neighbour_lists(probes["owner"].to_numpy(), *top_k, width)


def merge_lists(current: pa.Table, offers: pa.Table, width: int) -> pa.Table:
    """Merge the candidates in ``offers`` into ``current``, keeping the top ``width``. ``fresh`` lists the new nodes."""
    (existing, existing_offsets), (candidates, candidate_offsets) = from_list_array(
        current["nodes"]
    ), from_list_array(offers["nodes"])
    target_rows = pd.Index(current["owner"].to_numpy()).get_indexer(
        offers["owner"].to_numpy()
    )
    owner_idx = np.concatenate(
        [
            segment_ids(existing_offsets),
            np.repeat(target_rows, np.diff(candidate_offsets)),
        ]
    )
    nodes = np.concatenate([existing, candidates])
    scores = np.concatenate(
        [from_list_array(table["scores"])[0] for table in (current, offers)]
    )
    top_idx = _top_k_indices(owner_idx, nodes, scores, width)

    def to_lists(values: np.ndarray, indices: np.ndarray) -> pa.Array:
        return to_list_array(
            values[indices],
            sizes_to_offsets(np.bincount(owner_idx[indices], minlength=len(current))),
        )

    new_idx = top_idx[top_idx >= len(existing)]
    merged = {
        "nodes": to_lists(nodes, top_idx),
        "scores": to_lists(scores, top_idx),
        "fresh": to_lists(nodes, new_idx),
    }
    return pa.table(
        {name: merged.get(name, current[name]) for name in current.column_names}
    )


def _top_k_indices(
    owner_idx: np.ndarray, nodes: np.ndarray, scores: np.ndarray, width: int
) -> np.ndarray:
    """Return the index of the first occurrence of each owner's top ``width`` distinct nodes.

    Indices are ordered by owner, then by descending score, then by ascending node id.
    """
    codes, unique_nodes = pd.factorize(nodes, sort=True)
    first_idx = Groups(owner_idx * len(unique_nodes) + codes).reduce(
        np.minimum, np.arange(len(nodes))
    )
    ranked = first_idx[np.lexsort((-scores[first_idx], owner_idx[first_idx]))]
    return ranked[concat_ranges(0, np.bincount(owner_idx[ranked])) < width]


def _build_neighbour_lists(
    owner_ids: np.ndarray,
    owner_idx: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    width: int,
) -> pa.Table:
    top_idx = _top_k_indices(owner_idx, nodes, scores, width)
    offsets = np.append(np.flatnonzero(changes(owner_idx[top_idx])), len(top_idx))
    list_columns = {
        "nodes": to_list_array(nodes[top_idx], offsets),
        "scores": to_list_array(scores[top_idx], offsets),
    }
    return pa.table(
        {"owner": owner_ids[owner_idx[top_idx[offsets[:-1]]]], **list_columns}
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, _ = from_list_array(vectors)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))
