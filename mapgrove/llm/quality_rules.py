"""Quality rules: per-text statistics and a content or boilerplate label for each line.

Lines are labelled jointly by Viterbi decoding of a conditional random field (CRF), so an ambiguous line follows its
neighbours. The CRF needs no hand-labelled data: it is trained on the clear cases in a sample, labelled by heuristics.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from mapgrove.llm.arrays import (
    Groups,
    sizes_to_offsets,
    changes,
    from_list_array,
    mix64,
    segment_ids,
    concat_ranges,
    segment_sums,
    count_true_by_segment,
    to_binary_array,
    to_list_array,
)
from mapgrove.llm.chain_crf import UNLABELLED, ChainCrf, fit_chain_crf, viterbi
from mapgrove.llm.sampling import bounded_sample, join_texts
from mapgrove.llm.texts import TextBuffer, WordSpans, prepare_for_udf, make_text_udf

SYMBOLS = b"#*$%&|<>"

# Phrases typical of legal notices, consent banners and site navigation.
BOILERPLATE_PHRASES = (
    *(
        "all rights reserved",
        "copyright",
        "licensed under",
        "public license",
        "privacy policy",
        "terms of use",
    ),
    *(
        "accept cookies",
        "uses cookies",
        "enable javascript",
        "click here",
        "read more",
        "sign in",
        "subscribe",
    ),
)

# Prior weights of the line features, which each range from 0 to 1. Positive weights favour content.
PRIOR_WEIGHTS = {
    "constant": 0.5,
    "length": 2.0,
    "ends_sentence": 1.5,
    "symbols": -7.0,
    "capitals": -5.0,
    "exclamations": -3.0,
    "digits": -3.0,
    "stutter": -9.0,
    "duplicate": -7.0,
    "phrase": -4.0,
}
PRIOR_CRF = ChainCrf(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

_QUALITY_RESULT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"""


@dataclass(frozen=True)
class QualityThresholds:
    """The minimum word count, maximum percentage of repeated words and minimum content share for a text to pass."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def fit_line_model(
    docs: DataFrame, max_documents: int = 2000, max_lines: int = 32
) -> ChainCrf:
    """Train the CRF on the middle ``max_lines`` lines of at most ``max_documents`` documents, sampled by hash.

    Training starts from ``PRIOR_CRF`` and is regularized towards it, so an empty or boilerplate-free corpus is safe.
    """
    sample = join_texts(bounded_sample(docs.select("doc_id"), max_documents), docs)
    features_udf = make_text_udf(
        partial(_middle_line_features, count=max_lines), "features array<double>"
    )
    sequences = (
        sample.select("doc_id", features_udf("text")["features"].alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    values, offsets = from_list_array(sequences["features"])
    features = values.reshape(-1, len(PRIOR_WEIGHTS))
    return fit_chain_crf(
        features, _heuristic_labels(features), offsets // len(PRIOR_WEIGHTS), PRIOR_CRF
    )


def apply_quality_rules(
    docs: DataFrame, model: ChainCrf, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each row's ``doc_id`` and these metrics, computed over its full text:

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words in trigrams that occur more than once;
    * ``base_failed``: too few words, or too many repeated words;
    * ``boilerplate_lines`` (zero-based line numbers) and ``content_share``, the fraction of words in the other lines;
    * ``kept``: passes the base checks and has enough content.

    A null or empty text gets 0 for every metric and is not kept. Each row is evaluated on its own text only.
    """
    result = _build_quality_udf(model, limits)("text").alias("verdict")
    return (
        prepare_for_udf(docs.select("doc_id", "text"))
        .select("doc_id", result)
        .select("doc_id", "verdict.*")
    )


def filter_by_quality(
    docs: DataFrame, model: ChainCrf, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` marks as ``kept``, unchanged."""
    return prepare_for_udf(docs).filter(
        _build_quality_udf(model, limits)(col("text"))["kept"]
    )


class _LineFeatures(NamedTuple):
    """Features of the non-blank lines. The lines of text ``i`` span ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    numbers: np.ndarray
    n_words: np.ndarray
    n_symbols: np.ndarray
    is_duplicate: np.ndarray
    features: np.ndarray


def _build_quality_udf(
    model: ChainCrf, limits: QualityThresholds
) -> Callable[[Column | str], Column]:
    return make_text_udf(
        partial(_evaluate_quality, model=model, limits=limits), _QUALITY_RESULT_SCHEMA
    )


def _evaluate_quality(
    column: pa.Array, model: ChainCrf, limits: QualityThresholds
) -> dict[str, object]:
    texts = TextBuffer.of(column)
    words = texts.words()
    hashes = words.hashes()
    lines = _extract_line_features(texts, words, hashes)
    scores = (lines.features @ model.weights).tolist()
    transitions = model.transitions.tolist()
    paths = (
        viterbi(scores[start:end], transitions)
        for start, end in pairwise(lines.bounds.tolist())
    )
    is_content = np.array([label for path in paths for label in path], dtype=bool)

    n_words = np.diff(words.bounds)
    n_repeat_words = _count_repeated_words(words, hashes)
    content_share = segment_sums(lines.n_words * is_content, lines.bounds) / np.maximum(
        n_words, 1
    )
    base_failed = (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.max_repeat_percent * n_words
    )
    continuation_bytes = count_true_by_segment(texts.data >> 6 == 0b10, texts.bounds)
    return {
        "n_words": n_words,
        "word_chars": segment_sums(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        "n_symbols": segment_sums(lines.n_symbols, lines.bounds),
        "n_dup_lines": segment_sums(lines.is_duplicate, lines.bounds),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= limits.min_content_share),
        "content_share": content_share,
        "boilerplate_lines": to_list_array(
            lines.numbers[~is_content], sizes_to_offsets(~is_content)[lines.bounds]
        ),
    }


def _count_repeated_words(words: WordSpans, hashes: np.ndarray) -> np.ndarray:
    doc_idx = segment_ids(words.bounds)
    starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    trigrams = Groups(
        (
            mix64(mix64(hashes[:-2] + doc_idx[:-2].astype(np.uint64)) + hashes[1:-1])
            + hashes[2:]
        )[starts]
    )
    is_repeated = np.zeros(len(hashes), dtype=bool)
    is_repeated[starts[trigrams.spread(trigrams.sizes > 1), None] + np.arange(3)] = True
    return count_true_by_segment(is_repeated, words.bounds)


def _extract_line_features(
    texts: TextBuffer, words: WordSpans, hashes: np.ndarray
) -> _LineFeatures:
    data = texts.data
    byte_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    word_offsets = np.searchsorted(words.starts, byte_offsets)
    line_offsets = np.searchsorted(byte_offsets, texts.bounds)
    nonblank = np.flatnonzero(np.diff(word_offsets))
    doc_idx = segment_ids(line_offsets)[nonblank]
    n_words = np.diff(word_offsets)[nonblank]
    n_bytes = segment_sums(words.ends - words.starts, word_offsets)[nonblank]

    def count_chars(characters: bytes) -> np.ndarray:
        return count_true_by_segment(
            np.logical_or.reduce([data == byte for byte in characters]), byte_offsets
        )[nonblank]

    def count_char_range(first: str, last: str) -> np.ndarray:
        return count_true_by_segment(
            data - np.uint8(ord(first)) <= ord(last) - ord(first), byte_offsets
        )[nonblank]

    lines = to_binary_array(data, byte_offsets).take(nonblank)
    line_groups = Groups(doc_idx << 32 | lines.dictionary_encode().indices.to_numpy())
    is_duplicate = (
        line_groups.spread(line_groups.reduce(np.minimum, nonblank)) != nonblank
    )
    n_symbols = count_chars(SYMBOLS)
    has_phrase = np.zeros(len(nonblank), dtype=bool)
    short_idx = np.flatnonzero(n_words <= 20)
    has_phrase[short_idx] = pc.match_substring_regex(
        lines.take(short_idx), "|".join(BOILERPLATE_PHRASES), ignore_case=True
    )
    features = {
        "constant": np.ones(len(nonblank)),
        "length": np.log2(n_words) / 5,
        "ends_sentence": np.isin(
            data[words.ends[word_offsets[nonblank + 1] - 1] - 1], list(b'.?!"')
        ),
        "symbols": n_symbols / n_words * 2,
        "capitals": count_char_range("A", "Z") / n_bytes * 1.5,
        "exclamations": count_chars(b"!") / n_words,
        "digits": count_char_range("0", "9") / n_bytes,
        "stutter": count_true_by_segment(
            ~changes(hashes, segment_ids(word_offsets)), word_offsets
        )[nonblank]
        / n_words,
        "duplicate": is_duplicate,
        "phrase": has_phrase,
    }
    matrix = np.minimum(np.stack([features[name] for name in PRIOR_WEIGHTS], axis=1), 1)
    line_numbers = (nonblank - line_offsets[doc_idx]).astype(np.int32)
    return _LineFeatures(
        np.searchsorted(nonblank, line_offsets),
        line_numbers,
        n_words,
        n_symbols,
        is_duplicate,
        matrix,
    )


def _middle_line_features(column: pa.Array, count: int) -> dict[str, pa.Array]:
    texts = TextBuffer.of(column)
    words = texts.words()
    lines = _extract_line_features(texts, words, words.hashes())
    sizes = np.minimum(np.diff(lines.bounds), count)
    line_idx = concat_ranges((lines.bounds[:-1] + lines.bounds[1:] - sizes) // 2, sizes)
    return {
        "features": to_list_array(
            lines.features[line_idx].ravel(),
            sizes_to_offsets(sizes) * len(PRIOR_WEIGHTS),
        )
    }


def _heuristic_labels(features: np.ndarray) -> np.ndarray:
    """Label clean sentences of at least eight words 1, obvious boilerplate 0, and other lines ``UNLABELLED``."""
    by_name = dict(zip(PRIOR_WEIGHTS, features.T, strict=True))
    noise = np.max(
        [
            by_name[name]
            for name in ("symbols", "capitals", "exclamations", "digits", "stutter")
        ],
        axis=0,
    )
    is_boilerplate = (
        (noise >= 0.6) & (by_name["length"] >= 0.4)
        | (by_name["duplicate"] > 0)
        | (by_name["phrase"] > 0)
    )
    is_content = (
        (noise <= 0.2) & (by_name["length"] >= 0.6) & (by_name["ends_sentence"] > 0)
    )
    return np.select([is_boilerplate, is_content], [0, 1], UNLABELLED)
