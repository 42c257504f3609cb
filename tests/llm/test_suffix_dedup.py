"""Test repeated-passage deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mapgrove.llm import jobs
from mapgrove.llm.suffix_dedup import remove_repeated_passages, find_repeated_passages
from mapgrove.llm.suffix_sorting import build_suffix_array
from tests.llm.corpus import documents, prose, read_corpus
from tests.support import assert_same_rows, collect_rows


def _brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removed_mask = np.zeros(len(data), bool)
        for start in (start for start, window in enumerate(windows) if window in seen):
            removed_mask[start : start + length] = True
        seen.update(windows)
        num_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        results.append(
            (
                doc_id,
                len(data),
                num_spans,
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"aaaaaaaaaaab"]), max_size=80
    ),
    st.integers(1, 60),
)
def test_suffix_array_is_sorted_to_requested_depth(fragments, depth):
    data = b"".join(fragments)
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), depth).tolist()
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )


def test_report_matches_brute_force(spark, corpus_dir):
    rows = collect_rows(read_corpus(corpus_dir, "documents").select(["doc_id", "text"]))
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            num_spans,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, num_spans, retained_bytes in _brute_force_dedup(rows, 50)
    ]
    assert_same_rows(jobs.repeated_passage_report(spark, corpus_dir), expected)


@pytest.mark.parametrize("length", [7, 50])
def test_frequent_passage_across_blocks_and_slices_matches_brute_force(
    spark, many_partitions, length
):
    rng, passage = random.Random(length), prose(0, 30)
    texts = [
        prose(n, 12)
        + passage[rng.randrange(40) : -rng.randrange(1, 40)]
        + prose(n % 50, 9)
        for n in range(400)
    ]
    rows = list(
        zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts, strict=True)
    )
    docs_df = documents(spark, texts, [doc_id for doc_id, _ in rows])
    result_df = find_repeated_passages(
        docs_df, length, block_bytes=5_000, slice_bytes=900
    )
    assert_same_rows(
        result_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept"),
        _brute_force_dedup(rows, length),
    )


def test_matches_only_full_windows_from_earlier_documents(spark):
    texts = [
        "abcde abcde",
        "xabcdy",
        "ab",
        "cde",
        "-abcde-abcde abcde",
        "zzzzz",
        "zzzzz",
        "abcde",
        None,
    ]
    results = find_repeated_passages(
        documents(spark, texts, [1, 2, 3, 4, 5, 6, 6, None, 7]), length=5
    ).collect()
    assert len(results) == len(texts)
    (trimmed_row,) = (row for row in results if row.spans)
    assert (trimmed_row.doc_id, trimmed_row.spans, trimmed_row.kept) == (
        5,
        [(1, 6), (7, 18)],
        b"--",
    )


def test_removal_preserves_other_columns_and_utf8_boundaries(spark):
    docs_df = documents(spark, ["abcdé", "<abcdè>", None, ""])
    cleaned_df = remove_repeated_passages(docs_df, length=5)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert_same_rows(
        cleaned_df, collect_rows(documents(spark, ["abcdé", "<>", None, ""]))
    )


def test_empty_input_returns_no_rows_and_invalid_length_raises(spark):
    assert find_repeated_passages(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="length"):
        find_repeated_passages(documents(spark, []), length=0)
