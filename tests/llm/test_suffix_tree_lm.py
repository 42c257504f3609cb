"""Test the suffix tree language model against SQL (unigrams) and a pure-Python reference (longer contexts)."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from mapgrove.llm import jobs, jobs_sql, shards, suffix_tree_lm
from mapgrove.llm.arrays import HashGroups
from mapgrove.llm.suffix_tree_lm import fit_suffix_tree, score_texts
from tests.llm.corpus import documents, read_corpus, run_duckdb_query, split_words
from tests.support import assert_same_rows

END = " "


def _tokens_with_contexts(text: str, max_depth: int) -> list[tuple[list[tuple], str]]:
    """Return (contexts, token) pairs, with contexts ordered from empty to longest. Each context lists the nearest token first."""
    tokens = [END, *split_words(text), END]
    return [
        (
            [
                tuple(tokens[i - depth : i][::-1])
                for depth in range(min(i, max_depth) + 1)
            ],
            tokens[i],
        )
        for i in range(1, len(tokens))
    ]


def _diverges_from_parent(child_counts: Counter, parent_counts: Counter) -> bool:
    count_pairs = [
        (count, parent_counts[token])
        for token, count in child_counts.items()
        if count > 1
    ]
    remainder = child_counts.total() - sum(
        count for count, _ in count_pairs
    ), parent_counts.total() - sum(count for _, count in count_pairs)
    gain = sum(
        a * math.log(a / child_counts.total() / (b / parent_counts.total()))
        for a, b in [*count_pairs, remainder]
        if a
    )
    return child_counts.total() >= 8 and gain > 0.5 * len(count_pairs) * math.log(
        child_counts.total()
    )


def _compute_reference_scores(
    training_texts: list[str], texts: list[str], max_depth: int, min_count: int
) -> tuple[int, list[float]]:
    counts = defaultdict(Counter)
    for contexts, token in (
        pair
        for text in training_texts
        for pair in _tokens_with_contexts(text, max_depth)
    ):
        for context in contexts:
            counts[context][token] += 1
    unigram_counts = counts[()]
    frequent = [
        context
        for context, token_counts in counts.items()
        if context and token_counts.total() >= min_count
    ]
    diverging = [
        context
        for context in frequent
        if _diverges_from_parent(counts[context], counts[context[:-1]])
    ]
    retained = {
        context[: depth + 1] for context in diverging for depth in range(len(context))
    }

    def log_probability(contexts: list[tuple], token: str) -> float:
        probability = (unigram_counts[token] + 0.5) / (
            unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        )
        for token_counts in (
            counts[context] for context in contexts if context in retained
        ):
            probability = (
                max(token_counts[token] - 1, 0) + len(token_counts) * probability
            ) / token_counts.total()
        return math.log10(probability)

    return len(retained), [
        sum(log_probability(*pair) for pair in _tokens_with_contexts(text, max_depth))
        for text in texts
    ]


def _generate_phrases(seed: int) -> str:
    """Generate text in which the word after "of the" depends on the word before it."""
    phrases = ["king of the hill", "queen of the night", *(f"w{i}" for i in range(40))]
    return " ".join(
        random.Random(seed).choices(phrases, [15, 15, *range(1, 5)] + [0.1] * 36, k=12)
    )


def test_counts_and_base_scores_match_sql(spark, corpus_dir):
    scores = jobs.language_model_scores(spark, corpus_dir).toArrow()
    held_out = scores.filter(scores["held_out"])
    expected = run_duckdb_query(
        jobs_sql.UNIGRAM_SCORES,
        documents=read_corpus(corpus_dir, "documents"),
        held_out=held_out,
    )
    assert_same_rows(scores.select(expected.column_names), expected)
    scores_pdf = scores.to_pandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in scores_pdf.doc_id
    ]
    assert (scores_pdf.score < 0).all()
    if len(held_out) > 100:
        held_out_totals = scores_pdf[scores_pdf.held_out].sum()
        perplexity, base_perplexity = (
            10 ** (-total / held_out_totals.n_tokens)
            for total in (held_out_totals.score, held_out_totals.base_score)
        )
        assert perplexity < 0.8 * base_perplexity


@pytest.mark.parametrize("min_count", [8, 150])
def test_tree_size_and_scores_match_reference(
    spark, many_partitions, monkeypatch, min_count
):
    monkeypatch.setattr("mapgrove.llm.shards.SHARD_KEYS", 300)
    training_texts = [_generate_phrases(seed) for seed in range(200)]
    texts = ["", "never seen", *map(_generate_phrases, range(190, 220))]
    tree = fit_suffix_tree(
        documents(spark, training_texts),
        max_depth=3,
        min_count=min_count,
        block_bytes=3_000,
    )
    expected_size, expected_scores = _compute_reference_scores(
        training_texts, texts, 3, min_count
    )
    assert tree.contexts.count() == expected_size
    assert_same_rows(
        score_texts(documents(spark, texts), tree, 600).select("doc_id", "score"),
        enumerate(expected_scores),
    )


def test_retains_rare_context_in_large_corpus(spark):
    training_texts = ["ebb flow " * 500] * 500 + ["spring tide"] * 8
    texts = ["spring tide", "spring flow"]
    tree = fit_suffix_tree(documents(spark, training_texts), max_depth=1)
    expected_size, expected_scores = _compute_reference_scores(
        training_texts, texts, 1, 8
    )
    assert_same_rows(
        score_texts(documents(spark, texts), tree).select("doc_id", "score"),
        enumerate(expected_scores),
    )
    assert tree.contexts.count() == expected_size


def test_deeper_levels_do_not_store_non_repeating_text(spark, monkeypatch):
    def spy_update_blocks(*args):
        blocks_df = shards.update_blocks(*args)
        stored_bytes.append(blocks_df.selectExpr("sum(length(arrays))").first()[0])
        return blocks_df

    stored_bytes = []
    words = [f"w{i}" for i in range(3_000)]
    texts = [
        " ".join(random.Random(seed).choices(words, k=800))
        + " "
        + _generate_phrases(seed)
        for seed in range(40)
    ]
    monkeypatch.setattr(suffix_tree_lm, "update_blocks", spy_update_blocks)
    scored_df = score_texts(
        documents(spark, texts), fit_suffix_tree(documents(spark, texts))
    )
    assert_same_rows(
        scored_df.select("doc_id", "score"),
        enumerate(_compute_reference_scores(texts, texts, 4, 8)[1]),
    )
    for root_bytes, *deeper_level_bytes in (stored_bytes[:5], stored_bytes[5:]):
        assert max(deeper_level_bytes) < root_bytes / 4


def test_hash_groups_distinguish_hashes_differing_only_in_low_bits():
    hashes = np.array([2**63 + 1, 3, 2**63, 2, 3, 2**63 + 1, 2], dtype=np.uint64)
    groups = HashGroups(hashes)
    assert groups.keys.tolist() == [
        2,
        3,
        2**63,
        2**63 + 1,
    ] and groups.sizes.tolist() == [2, 2, 1, 2]
    assert groups.spread(groups.keys).tolist() == hashes.tolist()


def test_empty_tree_scores_null_and_duplicate_rows(spark):
    tree = fit_suffix_tree(documents(spark, []))
    scored_df = score_texts(documents(spark, ["a b", "a b", None], [1, 1, None]), tree)
    assert_same_rows(
        scored_df, [(1, 3, 0, 0.0, 0.0), (1, 3, 0, 0.0, 0.0), (None, 1, 0, 0.0, 0.0)]
    )
    assert score_texts(documents(spark, []), tree).collect() == []
