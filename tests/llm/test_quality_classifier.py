"""Test the k-NN quality classifier against a full sort and on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from mapgrove.llm import jobs
from mapgrove.llm.quality_classifier import (
    NeighbourModel,
    fit_neighbour_model,
    score_quality,
    knn_vote,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    read_corpus,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows


def _make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def test_blockwise_knn_vote_matches_full_sort():
    rng = np.random.default_rng(0)
    examples = rng.normal(size=(3_000, 8))
    vectors = rng.normal(size=(200, 8))
    labels = rng.integers(0, 2, 3_000).astype(float)
    expected = []
    for similarities in vectors @ examples.T:
        nearest = np.argsort(-similarities)[:5]
        expected.append(np.average(labels[nearest], weights=similarities[nearest] ** 2))
    assert knn_vote(
        vectors, NeighbourModel(np.eye(8), examples, labels), 5, 2
    ) == pytest.approx(expected)


def test_knn_vote_includes_ties_and_ignores_negative_similarities():
    model = NeighbourModel(
        np.eye(2),
        np.array([[1.0, 0], [1, 0], [1, 0], [0, 1]]),
        np.array([1.0, 0, 0, 1]),
    )
    assert knn_vote(np.array([[1.0, 0], [-0.6, -0.8]]), model, 1, 1) == pytest.approx(
        [1 / 3, 0.5]
    )


def test_predicts_held_out_labels_without_label_leakage(spark, sample_dir, tmp_path):
    scores = jobs.quality_scores(spark, sample_dir).toArrow()
    labels_pdf = read_corpus(sample_dir, "labels").to_pandas()
    held_out_pdf = scores.to_pandas().merge(labels_pdf).query("held_out")
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.9

    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels_pdf.doc_id
    ]
    flipped_labels = pa.Table.from_pandas(
        labels_pdf.assign(
            quality=labels_pdf.quality.mask(is_held_out, 1 - labels_pdf.quality)
        )
    )
    input_dir = write_corpus(
        tmp_path,
        labels=flipped_labels,
        documents=read_corpus(sample_dir, "documents").select([0, 1]),
    )
    assert_same_rows(jobs.quality_scores(spark, input_dir), scores)


def test_caps_training_sample_and_scores_edge_case_rows(spark):
    docs_df = documents(spark, [*map(prose, range(60)), *map(junk, range(60))])
    label_rows = [(doc_id, int(doc_id < 60)) for doc_id in range(120)]
    model = fit_neighbour_model(
        docs_df.union(docs_df),
        _make_labels_df(
            spark, [*label_rows, *label_rows, (None, 1), (3, None), (4, 7)]
        ),
        100,
    )
    assert len(model.labels) == 100
    texts = [prose(500), junk(500), junk(503), *EDGE_CASE_TEXTS]
    scores = [
        score
        for _, score in sorted(
            collect_rows(score_quality(documents(spark, texts), model))
        )
    ]
    assert scores[:5] == pytest.approx(
        [1, 0, 0, model.labels.mean(), model.labels.mean()]
    )
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)


def test_score_defaults_to_one_half_without_training_data(spark):
    model = fit_neighbour_model(documents(spark, []), _make_labels_df(spark, []))
    scored_df = score_quality(documents(spark, ["a", "a", None], [1, 1, None]), model)
    assert_same_rows(scored_df, [(1, 0.5), (1, 0.5), (None, 0.5)])
    assert score_quality(documents(spark, []), model).collect() == []
