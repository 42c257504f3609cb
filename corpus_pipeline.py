"""Pipeline that turns raw documents into a mixed, tokenized training corpus.

    python corpus_pipeline.py TABLES OUTPUT

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input schema. The first stage drops null and empty texts, and the second drops duplicate rows.
Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from mapgrove.llm import bpe, jobs, mixing, near_dedup, quality_rules, suffix_dedup
from mapgrove.operators.scaling import materialize
from mapgrove.session import build_session
from mapgrove.sources.stages import release_stages, stage_scope


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate."""
    return quality_rules.filter_by_quality(docs, quality_rules.fit_line_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars``. No rows are dropped."""
    return suffix_dedup.remove_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document zero to three times according to the mixing schedule. Documents with no words are dropped."""
    _, _, schedule = jobs.plan_mix(docs)
    return mixing.apply_schedule(docs, schedule)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids`` and ``n_tokens``. Null text yields no tokens."""
    return bpe.encode_texts(docs, jobs.read_tokenizer()).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("quality_rules", filter_by_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with stage_scope() as retain:
            result = retain(materialize(stage(spark, docs, sf_dir)))
        release_stages(docs)
        docs = result
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, mix and tokenize a table of documents."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenized corpus")
    args = parser.parse_args()
    with stage_scope():
        run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
