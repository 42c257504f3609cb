"""Jobs that run each operator on a full table from a data directory, using production settings.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and ``embeddings`` (vec_id,
embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    length,
    lit,
    sha2,
    size,
    struct,
)

from mapgrove.llm import (
    bpe,
    language_id,
    mixing,
    near_dedup,
    neighbour_graph,
    quality_classifier,
    quality_rules,
    suffix_dedup,
    suffix_tree_lm,
)
from mapgrove.llm.sampling import assign_fold
from mapgrove.operators.scaling import materialize
from mapgrove.sources.stages import stage_scope
from mapgrove.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(table_path(data_dir, table))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a vote of its nearest labelled neighbours. A fifth of the labels is held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 5) == 0
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scored = quality_classifier.score_quality(
        docs, quality_classifier.fit_neighbour_model(docs, labels)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report each document's sample count (``copies``) and total words (``taken``)."""
    with stage_scope() as keep:
        doc_sizes, targets, schedule = plan_mix(
            read_corpus_table(spark, data_dir, "documents")
        )
        key = struct("doc_id", "source", "size")
        totals = schedule.groupBy(key.alias("row")).agg(
            F.sum("size").alias("taken"), count("*").alias("copies")
        )
        report = (
            mixing.join_source_targets(doc_sizes, targets)
            .withColumn("row", key)
            .join(totals, "row", "left")
        )
        report = report.fillna(0, ["taken", "copies"])
        return keep(
            materialize(
                report.select(
                    "doc_id",
                    "size",
                    "source_size",
                    "target",
                    "taken",
                    "source",
                    "copies",
                )
            )
        )


def plan_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document sizes, source targets and schedule for a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    doc_sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return doc_sizes, targets, mixing.build_fair_schedule(doc_sizes, targets)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report the token count and digests of the token ids and decoded text."""
    vocabulary = read_tokenizer(tokenizer_dir)
    return bpe.encode_texts(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode_ids("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def read_tokenizer(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return bpe.read_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a probabilistic suffix tree. A fifth of the documents is held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 5) == 1
    with stage_scope() as keep:
        tree = suffix_tree_lm.fit_suffix_tree(docs.filter(~held_out))
        scored = keep(suffix_tree_lm.score_texts(docs, tree))
    scored = scored.withColumns(
        {"held_out": held_out, "train_tokens": lit(tree.tokens).cast("bigint")}
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics, classify its lines as content or boilerplate, and flag if it passes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality_rules.apply_quality_rules(
        docs, quality_rules.fit_line_model(docs)
    ).drop("boilerplate_lines")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours (excluding itself) of each with an id divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter("vec_id % 20 = 0").selectExpr(
        "vec_id AS query_id", "embedding"
    )
    with stage_scope() as keep:
        return keep(
            neighbour_graph.search(neighbour_graph.build_graph(vectors), queries, k=20)
        )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter of the documents is held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 4) == 2
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group and flag the document to keep from each group."""
    return near_dedup.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in earlier documents, and report the bytes removed and a digest of the remainder."""
    return suffix_dedup.find_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
