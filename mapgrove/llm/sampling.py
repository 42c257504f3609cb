"""Deterministic document sampling for model training and holdout splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, pmod, xxhash64


def assign_fold(doc_id: Column | str, num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a decimal string, modulo ``num_folds``."""
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return crc32(doc_id.cast("string")) % num_folds


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the lowest ``doc_id`` hashes.

    ``df`` should be narrow. Rows with a null id are excluded.
    """
    df = df.filter("doc_id IS NOT NULL").distinct()
    uniform_hash = pmod(xxhash64("doc_id"), 2**53) / 2**53
    # Without this pre-filter, every partition would send its own top rows to the single task that applies the limit.
    candidates = df.filter(uniform_hash < (2 * max_rows + 100) / max(df.count(), 1))
    return candidates.orderBy(uniform_hash, *df.columns).limit(max_rows)


def join_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` to each row of a ``bounded_sample``, using a broadcast join to avoid shuffling ``docs``."""
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id").distinct()
