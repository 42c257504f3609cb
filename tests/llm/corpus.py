"""Small test corpora. All texts are synthetic, and some are deliberately low-quality or malformed."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "score",
        "size",
        "kept",
        "label",
        "cut",
        "ids",
        "leaf",
        "block",
        "verdict",
        "starts",
        "turns",
        "count",
    ),
    *("target", "held_out", "component_id", "n_words", "_range", "_group", "col"),
)

ENGLISH_NGRAMS = ("th", "er", "on", "an", "ing", "wh", "ly", "ea")


def prose(seed: int, words: int = 80, syllables: Sequence[str] = ENGLISH_NGRAMS) -> str:
    """Generate text with one sentence of up to twenty synthetic words per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 20]).capitalize() + "."
        for start in range(0, words, 20)
    )


def junk(seed: int) -> str:
    """Generate low-quality text. The seed selects symbol noise, all caps, a navigation menu or repeated words."""
    words = prose(seed).split()
    variants = (
        [word + "#%$*&"[i % 5] * 3 for i, word in enumerate(words)],
        [f"{word.upper()}!!" for word in words],
        [f"{word} |" for word in words],
        [word for word in words[:8] for _ in range(10)],
    )
    return " ".join(variants[seed % 4])


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "a",
        "A",
        "a b c d",
        "A  b\nC\td",
        "É é",
        "é é",
        "12 34 !",
        "a\0b \0",
    ),
    *(
        "no\xa0break\N{EM SPACE}wide\x1cseparator\x85",
        "😀 漢字 " * 40,
        "same line\nsame line\r\n\n\n \n \nsame line",
    ),
    *(
        "x" * 70_000,
        "ab " * 3_000,
        "it's <|endoftext|> they'll !'s",
        prose(1),
        prose(1),
        prose(2, 30_000),
    ),
)


def make_documents_table(
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    **columns: Sequence,
) -> pa.Table:
    """Build an Arrow documents table. ``ids`` defaults to a sequence from 0, and omitted columns are null."""
    column_values = {
        "doc_id": range(len(texts)) if ids is None else ids,
        "text": texts,
        **columns,
    }
    return pa.table(
        {
            name: list(column_values.get(name, [None] * len(texts)))
            for name in DOCUMENTS_SCHEMA.names
        },
        DOCUMENTS_SCHEMA,
    )


def add_conflicting_columns(table: pa.Table) -> pa.Table:
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence | None = None,
    **columns,
) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names conflict with internal ones."""
    return spark.createDataFrame(
        add_conflicting_columns(make_documents_table(texts, ids, **columns))
    )


def write_corpus(output_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_corpus(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def run_duckdb_query(sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()
