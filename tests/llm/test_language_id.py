"""Test the language filters against exact n-gram sets and on held-out documents."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from mapgrove.llm import jobs
from mapgrove.llm.language_id import (
    estimate_true_hits,
    fit_language_filters,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_corpus,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows


def _random_syllables(seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=2)) for _ in range(8)]


# More than eight synthetic languages, so that one bit per language does not fit in a single byte.
_SYLLABLES_BY_LANGUAGE = {f"l{seed}": _random_syllables(seed) for seed in range(9)} | {
    "ru": ["ка", "то", "ни"],
    "zh": list("山水火木金"),
}


def _make_corpus_df(spark):
    texts = [
        prose(seed, 300, syllables)
        for syllables in _SYLLABLES_BY_LANGUAGE.values()
        for seed in range(4)
    ]
    return documents(
        spark,
        [*texts, None, "unlabelled"],
        lang=[*np.repeat(list(_SYLLABLES_BY_LANGUAGE), 4), "silent", None],
    )


def _char_ngrams(text: str) -> list[str]:
    return [f" {text} "[start : start + 4] for start in range(len(text) - 1)]


def test_predicts_held_out_languages_without_label_leakage(spark, sample_dir, tmp_path):
    predictions = jobs.language_predictions(spark, sample_dir).toArrow()
    docs = read_corpus(sample_dir, "documents")
    joined_pdf = docs.to_pandas().merge(predictions.to_pandas())
    assert (joined_pdf.lang == joined_pdf.lang_pred)[
        joined_pdf.held_out
    ].mean() > 0.98 and joined_pdf.score.between(0, 1).all()
    masked_docs = pa.Table.from_pandas(
        joined_pdf.assign(lang=joined_pdf.lang.mask(joined_pdf.held_out, "xx"))[
            ["doc_id", "text", "lang"]
        ]
    )
    assert_same_rows(
        jobs.language_predictions(spark, write_corpus(tmp_path, documents=masked_docs)),
        predictions,
    )


def test_handles_many_languages_and_edge_case_texts(spark):
    filters = fit_language_filters(_make_corpus_df(spark))
    assert sorted(filters.languages) == list(_SYLLABLES_BY_LANGUAGE)
    texts = [
        prose(99, 12, syllables).upper()
        for syllables in _SYLLABLES_BY_LANGUAGE.values()
    ]
    predictions = sorted(
        collect_rows(
            identify_languages(documents(spark, [*texts, *EDGE_CASE_TEXTS]), filters)
        )
    )
    assert [lang for _, lang, _ in predictions[: len(texts)]] == list(
        _SYLLABLES_BY_LANGUAGE
    )
    for text, (_, lang, score) in zip(
        EDGE_CASE_TEXTS, predictions[len(texts) :], strict=True
    ):
        assert (lang == "und") != any(map(str.isalpha, text or "")) and 0 <= score <= 1


def test_hit_estimate_corrects_for_false_positives_in_saturated_filter(spark):
    rng = random.Random(0)
    long_text, short_text, unseen_text = (
        "".join(rng.choices(string.ascii_lowercase, k=size))
        for size in (3_000, 1_000, 20_000)
    )
    docs_df = documents(spark, [long_text, short_text], lang=["rich", "poor"])
    text = unseen_text + short_text
    exact_hits = [
        sum(map(set(_char_ngrams(training_text)).__contains__, _char_ngrams(text)))
        for training_text in (long_text, short_text)
    ]
    assert estimate_true_hits(pa.array([text]), fit_language_filters(docs_df))[
        0
    ] == pytest.approx(exact_hits, abs=1)

    saturated_filters = fit_language_filters(docs_df, slot_bits=12)
    assert saturated_filters.false_positive_rates[0] * len(text) > 5 * exact_hits[1]
    assert estimate_true_hits(pa.array([text]), saturated_filters)[0] == pytest.approx(
        exact_hits, abs=700
    )


def test_language_is_undetermined_without_training_data(spark):
    filters = fit_language_filters(documents(spark, []))
    result_df = identify_languages(
        documents(spark, ["word", "word", None], [1, 1, None]), filters
    )
    assert_same_rows(result_df, [(1, "und", 0.0), (1, "und", 0.0), (None, "und", 0.0)])
    assert identify_languages(documents(spark, []), filters).collect() == []


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3"):
        fit_language_filters(_make_corpus_df(spark), max_languages=3)
