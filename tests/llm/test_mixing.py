"""Test source mixing against hand-computed targets and check that the schedule is fair."""

from collections import Counter

import pytest

from mapgrove.llm import jobs, mixing
from tests.llm.corpus import (
    documents,
    make_documents_table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows

# A budget of 3,000 words is split by weights 5, 2, 1, 5 and 2. "B" hits its cap immediately; "a" only after B's excess is redistributed.
_SOURCE_SIZES = {"B": 100, "a": 150, "b": 2_000, "é": 500, None: 250}
_EXPECTED_TARGETS = {"B": 300.0, "a": 450.0, "b": 281.25, "é": 1406.25, None: 562.5}


def _make_sources_and_texts() -> tuple[list, list]:
    sources = [
        source for source, size in _SOURCE_SIZES.items() for _ in range(size // 5)
    ]
    return [*sources, "b", "b"], ["one two\tthree\nfour five"] * len(sources) + [
        None,
        " ",
    ]


def test_redistributes_excess_and_meets_targets_without_python_udfs(
    spark, tmp_path, stage_plans
):
    sources, texts = _make_sources_and_texts()
    input_dir = write_corpus(
        tmp_path,
        documents=add_conflicting_columns(make_documents_table(texts, source=sources)),
    )
    mix_df = jobs.source_mix(spark, input_dir)
    expected = [
        (source, size, _EXPECTED_TARGETS[source])
        for source, size in _SOURCE_SIZES.items()
    ]
    assert_same_rows(
        mix_df.select("source", "source_size", "target").distinct(), expected
    )
    for source, sampled_words in collect_rows(mix_df.groupBy("source").sum("taken")):
        assert sampled_words == pytest.approx(_EXPECTED_TARGETS[source], abs=5)
    mix_pdf = mix_df.toPandas()
    assert (
        len(mix_pdf) == len(texts)
        and mix_pdf.taken.sum() == 3_000
        and (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
    )
    assert not any(
        node in "".join(stage_plans)
        for node in ("EvalPython", "InArrow", "InPandas", "ExistingRDD")
    )


def test_schedule_is_fair_at_every_prefix_and_independent_of_partitioning(
    spark, many_partitions
):
    sources, texts = _make_sources_and_texts()
    docs_df = documents(spark, texts, source=sources)
    schedule = jobs.plan_mix(docs_df)[2].orderBy("start").collect()
    words_by_source = Counter()
    epochs_by_doc = Counter()
    for row in schedule:
        assert (row.start, row.epoch) == (
            words_by_source.total(),
            epochs_by_doc[row.doc_id],
        )
        words_by_source[row.source] += row.size
        epochs_by_doc[row.doc_id] += 1
        assert all(
            -1e-6 <= row.finish * target - words_by_source[source] <= 5 + 1e-6
            for source, target in _EXPECTED_TARGETS.items()
        )
    scheduled_ids = [row.doc_id for row in schedule if row.source == "b"]
    assert scheduled_ids != sorted(scheduled_ids)
    assert (
        jobs.plan_mix(docs_df.repartition(3))[2].orderBy("start").collect() == schedule
    )


def test_sample_data_sources_are_within_one_document_of_target(spark, sample_dir):
    by_source = jobs.source_mix(spark, sample_dir).toPandas().groupby("source")
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max()
    ).all()
    assert by_source.target.first().sum() == pytest.approx(
        by_source["size"].sum().sum()
    )


def test_schedule_repeats_full_rows_and_skips_unweighted_sources(spark):
    docs_df = documents(
        spark,
        ["a b", "a b", "c d e f", "g"],
        [1, 1, 2, None],
        source=["x", "x", "y", "z"],
    )
    sizes_df = mixing.compute_document_sizes(docs_df)
    weights_df = spark.createDataFrame(
        [("x", 1.0), ("y", 0.0), ("unknown", 9.0)], "source string, weight double"
    )
    schedule_df = mixing.build_fair_schedule(
        sizes_df, mixing.compute_source_targets(sizes_df, weights_df)
    )
    assert_same_rows(
        mixing.apply_schedule(docs_df, schedule_df),
        collect_rows(docs_df.where("doc_id = 1").distinct()) * 3,
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_samples_nothing_from_corpus_without_words(spark, tmp_path, texts):
    mix_df = jobs.source_mix(
        spark, write_corpus(tmp_path, documents=make_documents_table(texts))
    )
    assert_same_rows(mix_df.drop("doc_id", "source"), [(0, 0, 0.0, 0, 0)] * len(texts))
