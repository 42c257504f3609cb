"""Test text metrics against SQL, the CRF against brute-force enumeration, and filtering against quality labels."""

from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mapgrove.llm import jobs, jobs_sql
from mapgrove.llm.chain_crf import UNLABELLED, ChainCrf, fit_chain_crf, viterbi
from mapgrove.llm.quality_rules import (
    PRIOR_CRF,
    apply_quality_rules,
    fit_line_model,
    filter_by_quality,
)
from tests.llm.corpus import documents, junk, prose, read_corpus, run_duckdb_query
from tests.support import assert_same_rows, collect_rows

_SCORE_STRATEGY = st.floats(-3, 3)


def _score_label_sequence(labels, scores, transitions) -> float:
    return np.dot(labels, scores) + sum(
        transitions[int(a)][int(b)] for a, b in pairwise(labels)
    )


@settings(deadline=None)
@given(
    st.lists(_SCORE_STRATEGY, max_size=7),
    st.tuples(
        st.tuples(_SCORE_STRATEGY, _SCORE_STRATEGY),
        st.tuples(_SCORE_STRATEGY, _SCORE_STRATEGY),
    ),
)
def test_viterbi_finds_highest_scoring_label_sequence(scores, transitions):
    best_score = max(
        _score_label_sequence(labels, scores, transitions)
        for labels in product((0, 1), repeat=len(scores))
    )
    assert _score_label_sequence(
        viterbi(scores, transitions), scores, transitions
    ) == pytest.approx(best_score)


def test_crf_training_converges_to_optimum_of_brute_force_likelihood():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 4, 4, 5, 10, 15, 18])
    features = rng.normal(size=(18, 2))
    labels = rng.integers(UNLABELLED, 2, 18)

    def objective(params: np.ndarray) -> float:
        total = -params @ params / 2
        for start, end in pairwise(offsets):
            paths = np.array(list(product((0, 1), repeat=end - start)))
            potentials = np.exp(
                [
                    _score_label_sequence(
                        path, features[start:end] @ params[:2], params[2:].reshape(2, 2)
                    )
                    for path in paths
                ]
            )
            total += np.log(
                potentials[(paths != 1 - labels[start:end]).all(axis=1)].sum()
                / potentials.sum()
            )
        return total

    model = fit_chain_crf(
        features, labels, offsets, ChainCrf(np.zeros(2), np.zeros((2, 2)))
    )
    params = np.concatenate([model.weights, model.transitions.ravel()])
    assert all(
        objective(params + step) < objective(params)
        for step in 0.01 * np.vstack([np.eye(6), -np.eye(6)])
    )


def test_text_metrics_match_sql(spark, corpus_dir):
    expected = run_duckdb_query(
        jobs_sql.TEXT_MEASURES, documents=read_corpus(corpus_dir, "documents")
    )
    assert_same_rows(
        jobs.quality_verdicts(spark, corpus_dir).select(expected.column_names), expected
    )


def test_filter_decisions_agree_with_unseen_labels(spark, sample_dir):
    result_pdf = (
        jobs.quality_verdicts(spark, sample_dir)
        .toPandas()
        .merge(read_corpus(sample_dir, "labels").to_pandas())
    )
    assert not result_pdf.kept[result_pdf.base_failed].any()
    assert result_pdf.kept[~result_pdf.base_failed & (result_pdf.quality == 1)].all()
    assert result_pdf.kept[result_pdf.quality == 0].mean() < 0.05


def test_flags_boilerplate_lines_and_filters_by_boilerplate_ratio(spark):
    model = fit_line_model(
        documents(spark, [*map(prose, range(40)), *map(junk, range(8))])
    )
    assert not np.array_equal(model.weights, PRIOR_CRF.weights)
    text_with_boilerplate = f"Home | News | Shop | Help\n\n{prose(1)}\nAll rights reserved\n{prose(1).splitlines()[0]}"
    texts = [
        text_with_boilerplate,
        text_with_boilerplate,
        f"{junk(0)}\n{prose(3, 60)}",
        prose(4, 49),
        prose(4, 50),
        None,
    ]
    docs_df = documents(spark, texts, [1, 1, 2, 3, None, 4])
    result_df = apply_quality_rules(docs_df, model).select(
        "doc_id", "boilerplate_lines", "kept"
    )
    expected = [
        *[(1, [0, 6, 7], True)] * 2,
        (2, [0], False),
        (3, [], False),
        (None, [], True),
        (4, [], False),
    ]
    assert_same_rows(result_df, expected)
    assert_same_rows(
        filter_by_quality(docs_df, model),
        collect_rows(docs_df.where("doc_id IS NULL OR doc_id = 1")),
    )


def test_ambiguous_line_takes_label_of_adjacent_lines(spark):
    texts = [f"{prose(1, 20)}\nMore\n{prose(2, 20)}", "a | b | c |\nMore\nd | e | f |"]
    result_df = apply_quality_rules(documents(spark, texts), PRIOR_CRF)
    assert_same_rows(
        result_df.select("doc_id", "boilerplate_lines"), [(0, []), (1, [0, 1, 2])]
    )


def test_empty_input_keeps_prior_weights_and_returns_no_rows(spark):
    model = fit_line_model(documents(spark, []))
    assert (
        np.array_equal(model.weights, PRIOR_CRF.weights)
        and apply_quality_rules(documents(spark, []), model).collect() == []
    )
