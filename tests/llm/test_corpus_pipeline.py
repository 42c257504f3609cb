"""Test the pipeline end to end on a corpus that exercises every stage."""

from collections import Counter

import corpus_pipeline
from mapgrove.llm import bpe, jobs
from tests.llm.corpus import (
    junk,
    prose,
    make_documents_table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    passage = prose(100, 60)
    clean_texts = [prose(seed, 100) for seed in range(20)]
    overlapping_texts = [f"{prose(101)}\n{passage}", f"{passage}\n{prose(102)}"]
    texts = [
        *clean_texts,
        *overlapping_texts,
        f"{clean_texts[0]} Amen.",
        clean_texts[1],
        junk(0),
        junk(3),
        "Too short.",
        "",
        None,
    ]
    ids = [*range(23), 1, *range(23, 28)]
    corpus = add_conflicting_columns(
        make_documents_table(
            texts,
            ids,
            source=["rare" if doc_id in (20, 21) else None for doc_id in ids],
        )
    )
    stage_inputs = []

    def spy_on_stage(stage):
        return lambda session, docs_df, data_dir: stage_inputs.append(
            docs_df.toArrow()
        ) or stage(session, docs_df, data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    tokens_df = corpus_pipeline.run(spark, write_corpus(tmp_path, documents=corpus))
    assert all(table.column_names == corpus.column_names for table in stage_inputs)
    _, filtered, deduplicated, trimmed, mixed = (
        table.sort_by("doc_id").to_pydict() for table in stage_inputs
    )
    assert filtered["doc_id"] == sorted([*range(23), 1])
    assert deduplicated["doc_id"] == list(range(22))
    assert trimmed["text"] == [*clean_texts, overlapping_texts[0], f"\n{prose(102)}"]
    assert trimmed["n_chars"] == [len(text) for text in trimmed["text"]]
    doc_counts = Counter(mixed["doc_id"])
    assert doc_counts[20] == doc_counts[21] == 3 and len(doc_counts) == 18
    decoded_df = tokens_df.select(
        "doc_id", bpe.decode_ids("ids", jobs.read_tokenizer())
    )
    assert_same_rows(decoded_df, zip(mixed["doc_id"], mixed["text"], strict=True))


def test_returns_no_tokens_when_all_documents_are_filtered_out(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, documents=make_documents_table([None, ""]))
        ).collect()
        == []
    )
