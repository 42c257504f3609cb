"""Near-duplicate detection using MinHash LSH banding and sequential Bayesian verification.

Documents with identical shingle sets are collapsed into one representative. Representatives that share an LSH bucket
are compared in two passes, neither of which materializes a row per pair:

1. Each is compared with the lowest-id member of each of its buckets. This connects most of a group in linear time.
2. Documents that share too few shingles with other components to reach the threshold are pruned. In buckets that still
   span several components, each member outside the largest component is compared with all other members.

Both passes operate on candidate groups, keyed by the ``circle`` column. Comparisons run in tiles of bounded size, so a
skewed bucket is spread over many tasks. Within a tile, pairs that share a band are pruned by their posterior, the
remaining pairs are verified on their full shingle sets, and only edges that connect two components are emitted.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)

from mapgrove.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    from_list_array,
    to_list_array,
)
from mapgrove.llm.minhash import MinHash
from mapgrove.llm.texts import prepare_for_udf, make_text_udf
from mapgrove.operators.components import label_components
from mapgrove.operators.scaling import (
    BYTES_PER_VALUE,
    broadcast_if_small,
    materialize,
    materialize_with_count,
)
from mapgrove.sources.stages import stage_scope

TILE_SHINGLES = 2**18

# Fixed per-document overhead, in shingles, used when sizing tiles so that the number of pairs per tile is also bounded.
_DOCUMENT_SHINGLES = 1000

_SKETCH = "n_shingles bigint, digest binary, bands array<bigint>"
_DESCRIPTION = "bands array<bigint>, signature binary, shingles array<bigint>"


def find_near_duplicate_groups(
    docs: DataFrame, method: MinHash = MinHash(), tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the document's connected component, and the document with that id is
    ``kept``. A text that is null or has no words matches nothing. Rows with a null id are excluded from matching and
    kept. Duplicate rows get the same result. ``tile_shingles`` bounds per-task memory and never affects the result.
    """
    docs = prepare_for_udf(docs.select(col("doc_id").cast("bigint"), "text"))
    with stage_scope() as keep:
        sketch_udf = make_text_udf(partial(_compute_sketches, method=method), _SKETCH)
        sketches = materialize(
            docs.select("doc_id", sketch_udf("text").alias("sketch")).select(
                "doc_id", "sketch.*"
            )
        )
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        digest_groups = materialize(
            valid_sketches.groupBy("digest").agg(F.min("doc_id").alias("vertex"))
        )
        representatives = valid_sketches.join(
            digest_groups.selectExpr("vertex AS doc_id"), "doc_id"
        )
        labels = _label_representatives(docs, representatives, method, tile_shingles)

        min_ids = materialize(
            labels.groupBy("label").agg(F.min("vertex").alias("least"))
        )
        labelled = sketches.join(digest_groups, "digest", "left").join(
            labels.join(min_ids, "label"), "vertex", "left"
        )
        component_id = when(
            col("doc_id").isNotNull(), coalesce("least", "vertex", "doc_id")
        )
        is_kept = component_id.eqNullSafe(col("doc_id")).alias("kept")
        return keep(
            materialize(
                labelled.select(
                    "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
                )
            )
        )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, with all columns, deduplicated by non-null id."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, method).filter("NOT kept").select("doc_id")
    )
    with_id = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("row")
    )
    deduped = (
        with_id.join(duplicate_ids.hint("merge"), "doc_id", "left_anti")
        .dropDuplicates(["doc_id"])
        .select("row.*")
    )
    return deduped.union(docs.filter("doc_id IS NULL"))


def _label_representatives(
    docs: DataFrame, sketches: DataFrame, method: MinHash, tile_shingles: int
) -> DataFrame:
    """Return ``vertex`` and ``label``, as in ``label_components``, for each representative with a near duplicate."""
    banded = sketches.select("doc_id", "n_shingles", explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    members = materialize(
        banded.join(materialize(buckets.filter("first < last").drop("last")), "bucket")
    )

    candidate_ids, num_candidates = materialize_with_count(
        members.select("doc_id").distinct()
    )
    texts = docs.join(
        broadcast_if_small(candidate_ids, num_candidates * BYTES_PER_VALUE),
        "doc_id",
        "left_semi",
    )
    features_udf = make_text_udf(
        partial(_compute_comparison_features, method=method), _DESCRIPTION
    )
    features = texts.select("doc_id", features_udf("text").alias("set")).select(
        "doc_id", "set.*"
    )
    sets = materialize(features.filter("size(shingles) > 0"))
    compare = partial(
        _compare_candidates, sets=sets, method=method, tile_shingles=tile_shingles
    )

    groups = members.selectExpr(
        "first AS circle",
        "doc_id",
        "n_shingles",
        "doc_id AS label",
        "doc_id = first AS probes",
    )
    labels = label_components(compare(groups.distinct()))
    new_edges = compare(
        _within_reach(
            _build_second_pass_groups(members.filter("doc_id != first"), labels),
            sets,
            method,
        )
    )
    return materialize(_merge_components(new_edges, labels))


def _merge_components(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Update ``labels`` with new ``edges`` between existing labels or new vertices. Only these edges are contracted."""
    merged_labels = label_components(edges)
    relabelled = labels.join(
        merged_labels.selectExpr("vertex AS label", "label AS merged"), "label", "left"
    )
    new_vertices = merged_labels.join(labels, "vertex", "left_anti")
    return relabelled.selectExpr(
        "vertex", "coalesce(merged, label) AS label"
    ).unionByName(new_vertices)


def _build_second_pass_groups(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the second-pass candidate groups, merging buckets whose largest components have the same minimum id."""
    labelled = members.join(
        labels.withColumnRenamed("vertex", "doc_id"), "doc_id", "left"
    )
    labelled = materialize(
        labelled.withColumns(
            {"alone": isnull("label"), "label": coalesce("label", "doc_id")}
        )
    )
    components = labelled.groupBy("bucket", "label").agg(
        (-count("*")).alias("rank"), F.min("doc_id").alias("circle")
    )
    largest = F.min(struct("rank", "circle", "label"))
    buckets = components.groupBy("bucket").agg(
        largest.alias("main"), count("*").alias("components")
    )
    unmerged = labelled.join(materialize(buckets.filter("components > 1")), "bucket")
    return unmerged.selectExpr(
        "main.circle",
        "doc_id",
        "n_shingles",
        "label",
        "alone",
        "label != main.label AS probes",
    )


def _within_reach(circles: DataFrame, sets: DataFrame, method: MinHash) -> DataFrame:
    """Deduplicate group members and prune those that can't match any other component in their candidate group.

    A document can only share shingles that occur in another component, and any match is at least as large as the
    group's smallest document, which gives an upper bound on Jaccard similarity. This lossless filter removes texts that
    have only a passage or template in common from very large buckets, and avoids an all-pairs comparison of two large
    components that just miss the threshold.
    """
    circles = materialize(circles.distinct())
    min_sizes = materialize(
        circles.groupBy("circle").agg(F.min("n_shingles").alias("smallest"))
    )
    with_stats = circles.join(min_sizes, "circle").join(
        _count_private_shingles(circles, sets), "doc_id", "left"
    )
    num_private = coalesce("private", lit(0))
    max_overlap = col("n_shingles") - num_private
    can_match = 100 * max_overlap >= method.percent * (
        num_private + greatest("smallest", max_overlap)
    )
    return with_stats.filter(can_match).select(circles.columns).drop("alone")


def _count_private_shingles(circles: DataFrame, sets: DataFrame) -> DataFrame:
    """For each probe document, count the ``private`` shingles: those that occur in no other component."""
    members = sets.join(
        circles.groupBy("doc_id", "label", "alone").agg(
            F.max("probes").alias("probes")
        ),
        "doc_id",
    )
    member_cols = ("label", "alone", "probes")
    shingle = explode("shingles").alias("shingle")
    by_shingle = members.select(*member_cols, shingle).groupBy("shingle")
    shingle_stats = by_shingle.agg(
        F.min("label").alias("owner"),
        *(F.max(name).alias(name) for name in member_cols),
    )
    # Singleton components only need a count. Larger components keep each private shingle to join back to their members.
    shingle_key = when(~col("alone"), col("shingle")).alias("shingle")
    private = materialize(
        shingle_stats.filter("owner = label AND probes")
        .groupBy("owner", shingle_key)
        .count()
    )
    singleton_counts = private.filter("shingle IS NULL").selectExpr(
        "owner AS doc_id", "count"
    )
    probe_shingles = (
        members.filter("probes AND NOT alone")
        .dropDuplicates(["doc_id"])
        .select("doc_id", shingle)
    )
    member_counts = probe_shingles.join(private, "shingle").select("doc_id", "count")
    return (
        singleton_counts.unionByName(member_counts)
        .groupBy("doc_id")
        .agg(F.sum("count").alias("private"))
    )


def _compare_candidates(
    circles: DataFrame, sets: DataFrame, method: MinHash, tile_shingles: int
) -> DataFrame:
    """Return edges between labels, found by comparing each probe with all other members of its candidate group.

    A group's probes are hash-partitioned into chunks 0 to p - 1 and its other members into the subsequent chunks. A
    tile pairs a probe chunk with itself or a later chunk.
    """
    circles = materialize(circles)
    weight = (col("n_shingles") + _DOCUMENT_SHINGLES) / tile_shingles
    probe_chunks, other_chunks = (
        ceil(F.sum(weight * side.cast("int")))
        for side in (col("probes"), ~col("probes"))
    )
    chunk_counts = materialize(
        circles.groupBy("circle").agg(
            probe_chunks.alias("probing"), other_chunks.alias("other")
        )
    )
    chunk = expr(
        "if(probes, pmod(xxhash64(doc_id), probing), probing + pmod(xxhash64(doc_id), other))"
    )
    paired_chunk = expr(
        "explode(sequence(0, if(probes, probing + other, probing) - 1))"
    )
    tiles = (
        circles.join(chunk_counts.filter("probing > 0"), "circle")
        .join(sets, "doc_id")
        .select("*", chunk.alias("chunk"), paired_chunk.alias("partner"))
        .withColumns(
            {"low": least("chunk", "partner"), "high": greatest("chunk", "partner")}
        )
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, method)

    return tiles.groupBy("circle", "low", "high").applyInArrow(
        find_edges, "src bigint, dst bigint"
    )


def _find_tile_edges(tile: pa.Table, method: MinHash) -> pa.Table:
    chunks = tile["chunk"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    bands = from_list_array(tile["bands"])[0].reshape(len(tile), -1)
    signatures = from_binary_array(tile["signature"], np.uint16)[0].reshape(
        len(tile), -1
    )
    shingles, offsets = from_list_array(tile["shingles"])
    sets = np.split(shingles.view(np.uint64), offsets[1:-1])
    candidates = np.flatnonzero(chunks == tile["high"][0].as_py())
    edges = []
    for probe in np.flatnonzero(chunks == tile["low"][0].as_py()):
        candidates = candidates[candidates != probe]
        unmerged = candidates[labels[candidates] != labels[probe]]
        likely_matches = method.survivors(
            signatures, probe, unmerged[(bands[unmerged] == bands[probe]).any(axis=1)]
        )
        if len(likely_matches):
            matches = likely_matches[
                method.are_linked(sets[probe], [sets[row] for row in likely_matches])
            ]
            matched_labels = np.unique(labels[matches])
            edges += [(labels[probe], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = labels[probe]
    sources, targets = np.array(edges, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"src": sources, "dst": targets})


def _compute_sketches(texts: pa.Array, method: MinHash) -> dict[str, object]:
    sets = list(method.shingle_sets(texts))
    digests = [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets]
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": digests,
        "bands": _compute_band_keys(sets, method),
    }


def _compute_comparison_features(texts: pa.Array, method: MinHash) -> dict[str, object]:
    sets = list(method.shingle_sets(texts))
    signatures = [method.signature(shingles).tobytes() for shingles in sets]
    shingle_lists = to_list_array(
        np.concatenate(sets).view(np.int64),
        sizes_to_offsets([len(shingles) for shingles in sets]),
    )
    return {
        "bands": _compute_band_keys(sets, method),
        "signature": signatures,
        "shingles": shingle_lists,
    }


def _compute_band_keys(sets: list[np.ndarray], method: MinHash) -> pa.Array:
    keys = np.concatenate([method.band_keys(shingles) for shingles in sets])
    return to_list_array(keys, np.arange(len(sets) + 1) * method.bands)
