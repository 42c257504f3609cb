"""Test near-duplicate detection against brute-force all-pairs similarity."""

import random

import numpy as np
import pytest

from mapgrove.llm import jobs, jobs_sql, near_dedup
from mapgrove.llm.minhash import MinHash
from mapgrove.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    documents,
    prose,
    read_corpus,
    run_duckdb_query,
    make_documents_table,
)
from tests.support import assert_same_rows, collect_rows


def _apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def _make_numbered_text(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def test_groups_match_all_pairs_reference(spark, corpus_dir):
    expected = run_duckdb_query(
        jobs_sql.NEAR_DUPLICATES, documents=read_corpus(corpus_dir, "documents")
    )
    assert_same_rows(jobs.near_duplicates(spark, corpus_dir), expected)


def test_finds_matches_in_skewed_groups_in_chains_and_at_threshold(
    spark, many_partitions
):
    skewed_group = [
        _apply_random_edits(prose(0, 120), seed % 7, seed) for seed in range(150)
    ]
    derived_texts = [
        _apply_random_edits(text, 2, 1_000 + seed)
        for seed, text in enumerate(skewed_group[:40])
    ]
    chain = [_make_numbered_text("c", 8 * step, 8 * step + 80) for step in range(30)]
    borderline = [
        _make_numbered_text("a", 0, 104),
        _make_numbered_text("a", 0, 79),
        _make_numbered_text("b", 0, 104),
        _make_numbered_text("b", 0, 78),
    ]
    texts = [*borderline, *skewed_group, *derived_texts, *chain]
    ids = [-4, -3, -2, -1, *random.Random(0).sample(range(10**12), len(texts) - 4)]
    result_df = find_near_duplicate_groups(
        documents(spark, texts, ids), tile_shingles=25_000
    )
    assert_same_rows(
        result_df,
        run_duckdb_query(
            jobs_sql.NEAR_DUPLICATES, documents=make_documents_table(texts, ids)
        ),
    )
    assert_same_rows(
        result_df.filter("doc_id < 0").select("component_id"),
        [(-4,), (-4,), (-2,), (-1,)],
    )


def test_skips_pairwise_comparison_of_large_groups_just_below_threshold(
    spark, monkeypatch
):
    base_texts = [
        f"{_make_numbered_text('both', 0, 170)} {_make_numbered_text(prefix, 0, 34)}"
        for prefix in ("left", "right")
    ]
    texts = [_apply_random_edits(base_texts[seed % 2], 1, seed) for seed in range(200)]
    probe_counts = []
    original_prune = near_dedup._within_reach

    def spy_prune(candidates_df, *args):
        remaining_df = original_prune(candidates_df, *args)
        probe_counts.extend(
            df.filter("probes").count() for df in (candidates_df, remaining_df)
        )
        return remaining_df

    monkeypatch.setattr(near_dedup, "_within_reach", spy_prune)
    result_df = find_near_duplicate_groups(documents(spark, texts))
    assert_same_rows(result_df.groupBy("component_id").count(), [(0, 100), (1, 100)])
    assert probe_counts[0] >= 90 and probe_counts[1] == 0


def test_pruning_keeps_match_between_components_with_duplicate_rows(spark):
    # Similarity to document 1 is exactly at the threshold for document 3, and just below it for document 4.
    shingles = {
        1: range(75),
        2: range(75),
        3: range(100),
        4: range(1, 101),
        5: [*range(50), *range(200, 225)],
    }
    shingle_rows = [(doc_id, list(shingles[doc_id])) for doc_id in (1, 2, 3, 3, 4, 5)]
    labels = {1: 1, 2: 1, 3: 4, 4: 4, 5: 5}
    candidate_rows = [
        (1, doc_id, len(shingles[doc_id]), label, label == 5, label != 1)
        for doc_id, label in labels.items()
    ]
    schema = "circle bigint, doc_id bigint, n_shingles bigint, label bigint, alone boolean, probes boolean"
    remaining_df = near_dedup._within_reach(
        spark.createDataFrame(candidate_rows, schema),
        spark.createDataFrame(shingle_rows, "doc_id bigint, shingles array<bigint>"),
        MinHash(),
    )
    assert_same_rows(remaining_df.select("doc_id"), [(1,), (2,), (3,)])


def test_new_edges_merge_components_and_add_documents(spark):
    labels_df = spark.createDataFrame(
        [(1, 2), (2, 2), (3, 3), (4, 3), (5, 5), (6, 5)], "vertex bigint, label bigint"
    )
    edges_df = spark.createDataFrame([(2, 7), (7, 3), (8, 9)], "src bigint, dst bigint")
    label_by_vertex = dict(
        collect_rows(near_dedup._merge_components(edges_df, labels_df))
    )
    components = {
        tuple(
            sorted(
                vertex for vertex in label_by_vertex if label_by_vertex[vertex] == label
            )
        )
        for label in label_by_vertex.values()
    }
    assert components == {(1, 2, 3, 4, 7), (5, 6), (8, 9)}


def test_empty_text_stays_unmatched_when_sharing_id_with_matched_document(spark):
    texts = [prose(1), None, f"{prose(1)} Amen.", ""]
    ids = [1, 1, 2, 2]
    result_df = find_near_duplicate_groups(documents(spark, texts, ids))
    assert_same_rows(
        result_df,
        [(1, 76, 1, True), (1, 0, 1, True), (2, 77, 1, False), (2, 0, 2, True)],
    )


@pytest.mark.parametrize(("common", "survives"), [(300, True), (150, False)])
def test_posterior_filter_keeps_similar_pairs_and_prunes_dissimilar_pairs(
    common, survives
):
    minhash = MinHash()
    rng = np.random.default_rng(common)
    for _ in range(300):
        union = rng.integers(0, 2**64, 400, dtype=np.uint64)
        left = union[: 200 + common // 2]
        right = union[200 - common // 2 :]
        signatures = np.stack([minhash.signature(left), minhash.signature(right)])
        assert len(minhash.survivors(signatures, 0, np.array([1]))) == survives
        assert (
            minhash.band_keys(left) == minhash.band_keys(right)
        ).any() or not survives


def test_match_thresholds_follow_beta_posterior():
    minhash = MinHash(miss_probability=1e-3)
    grid = np.linspace(0, 1, 200_001)

    def tail_probability(num_matches: int, num_hashes: int) -> float:
        density = grid**num_matches * (1 - grid) ** (num_hashes - num_matches)
        return density[grid >= 0.75].sum() / density.sum()

    for batch, min_matches in enumerate(minhash.needed_matches, start=1):
        num_hashes = batch * minhash.batch_size
        assert (
            tail_probability(min_matches - 1, num_hashes)
            < 1e-3 / minhash.batches
            <= tail_probability(min_matches, num_hashes)
        )


def test_keeps_one_row_per_group_with_all_columns(spark):
    texts = [prose(1), prose(1), prose(1).upper(), prose(1), None, None]
    ids = [3, 3, 9, None, 4, 5]
    deduplicated_df = drop_near_duplicates(documents(spark, texts, ids))
    assert_same_rows(
        deduplicated_df,
        collect_rows(
            documents(spark, [prose(1), prose(1), None, None], [3, None, 4, 5])
        ),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
