"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters share the same hash functions and are
interleaved, one bit per language in each slot, so the AND of an n-gram's slots is a bitmask of the languages that
contain it. An n-gram is four bytes of the lowercased UTF-8 text, with each non-letter ASCII character replaced by a
space.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, make_valid_utf8

from mapgrove.llm.arrays import changes, mix64, segment_ids
from mapgrove.llm.shards import BLOCK_BYTES
from mapgrove.llm.texts import (
    TextBuffer,
    chunks,
    prepare_for_udf,
    rebatch_by_bytes,
    make_text_udf,
)
from mapgrove.operators.scaling import materialize
from mapgrove.sources.stages import stage_scope

UNDETERMINED = "und"

_NUM_HASHES = 3
_COUNT_CHUNK_BYTES = 12 * 2**20
_NON_ALPHA_TO_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)],
    dtype=np.uint8,
)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


class LanguageBloomFilters(NamedTuple):
    """Bit-sliced Bloom filters, one per language, in descending order of training text size.

    Bit ``i % 8`` of ``masks[i // 8, slot]`` belongs to ``languages[i]``.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    docs: DataFrame,
    slot_bits: int = 20,
    min_freq: float = 4e-6,
    min_freq_ratio: float = 0.1,
    max_languages: int = 512,
) -> LanguageBloomFilters:
    """Build a Bloom filter of ``2 ** slot_bits`` bits for each non-null ``lang``, from all of its texts.

    An n-gram is added to a language's filter if its relative frequency in that language is at least ``min_freq``,
    which bounds the filter's load, and at least ``min_freq_ratio`` times its highest frequency in any language, which
    excludes quotations and mislabelled texts. Raises ``ValueError`` if there are more than ``max_languages``
    languages, because the filters are broadcast.
    """
    if not 3 <= slot_bits <= 64 // _NUM_HASHES:
        raise ValueError(f"slot_bits must lie between 3 and {64 // _NUM_HASHES}")
    labelled = prepare_for_udf(
        docs.select("lang", make_valid_utf8("text").alias("text")).dropna()
    )
    with stage_scope():
        counts = labelled.mapInArrow(
            _count_ngrams, "lang string, gram int, count bigint"
        )
        counts = materialize(
            counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        languages = [
            row.lang
            for row in totals.orderBy(desc("total"), "lang").take(max_languages + 1)
        ]
        if len(languages) > max_languages:
            raise ValueError(f"There are more than {max_languages} languages")
        frequencies = counts.join(broadcast(totals), "lang").withColumn(
            "share", col("count") / col("total")
        )
        selected_ngrams = (
            frequencies.filter(col("share") >= min_freq)
            .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
            .filter(col("share") >= min_freq_ratio * col("highest"))
            .select("lang", "gram")
        )

        def build_filter(ngrams: pa.Table) -> pa.Table:
            bits = np.zeros(2**slot_bits, dtype=bool)
            for slots in _bloom_positions(
                ngrams["gram"].to_numpy().view(np.uint32), len(bits)
            ):
                bits[slots] = True
            return pa.table(
                {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
            )

        filters = (
            selected_ngrams.groupBy("lang")
            .applyInArrow(build_filter, "lang string, bits binary")
            .collect()
        )
    masks = np.zeros((math.ceil(len(languages) / 8), 2**slot_bits), dtype=np.uint8)
    fill_ratios = np.zeros(len(languages))
    for row in filters:
        lang_idx, bits = languages.index(row.lang), np.unpackbits(
            np.frombuffer(row.bits, dtype=np.uint8)
        )
        masks[lang_idx // 8] |= bits << lang_idx % 8
        fill_ratios[lang_idx] = bits.mean()
    return LanguageBloomFilters(languages, masks, fill_ratios**_NUM_HASHES)


def identify_languages(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Predict the language of each row, returning ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the predicted language's fraction of the hits across all languages. A language's hit count is the
    number of n-grams in the full text that match its filter, minus the expected false positives. Ties and texts without
    hits resolve to the language with the most training text. A text that is null or has no letters gets ``und`` with
    score 0, as does every text if ``filters`` has no languages.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(tuple(filters))

    def predict(texts: pa.Array) -> dict[str, object]:
        local_filters = LanguageBloomFilters(*broadcast_filters.value)
        # Add a last column for the undetermined language.
        hits = np.pad(estimate_true_hits(texts, local_filters), ((0, 0), (0, 1)))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        best_idx = np.where(
            has_letter, hits.argmax(axis=1), len(local_filters.languages)
        )
        score = hits[np.arange(len(hits)), best_idx] / np.maximum(
            hits.sum(axis=1), 1e-12
        )
        return {
            "lang_pred": pa.array([*local_filters.languages, UNDETERMINED]).take(
                best_idx
            ),
            "score": score,
        }

    prediction = make_text_udf(predict, "lang_pred string, score double")(
        make_valid_utf8("text")
    ).alias("verdict")
    return (
        prepare_for_udf(docs.select("doc_id", "text"))
        .select("doc_id", prediction)
        .select("doc_id", "verdict.*")
    )


def estimate_true_hits(texts: pa.Array, filters: LanguageBloomFilters) -> np.ndarray:
    """Return the n-gram hit count for each text and language, corrected for Bloom filter false positives."""
    ngrams, offsets = _extract_ngrams(texts)
    slots_by_hash = list(_bloom_positions(ngrams, filters.masks.shape[1]))
    bin_offsets = segment_ids(offsets) << 8
    hits = np.zeros((len(texts), 8 * len(filters.masks)))
    for byte_idx, masks in enumerate(filters.masks):
        match_masks = np.bitwise_and.reduce(
            [masks.take(slots) for slots in slots_by_hash]
        )
        # A histogram of the masks gives the population counts of eight bit slices at once.
        histograms = np.bincount(
            bin_offsets + match_masks, minlength=256 * len(texts)
        ).reshape(-1, 256)
        hits[:, 8 * byte_idx : 8 * byte_idx + 8] = histograms @ _BYTE_TO_BITS
    fp_rates = filters.false_positive_rates
    excess_hits = hits[:, : len(fp_rates)] - np.diff(offsets)[:, None] * fp_rates
    return np.maximum(excess_hits, 0) / np.maximum(1 - fp_rates, 1e-12)


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams as 32-bit integers, with per-text offsets. N-grams with consecutive spaces are skipped."""
    text_buffer = TextBuffer.of(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), " ")
    )
    data = np.append(
        _NON_ALPHA_TO_SPACE.take(text_buffer.data),
        np.frombuffer(b"   ", dtype=np.uint8),
    )
    ngrams = np.ndarray(len(data) - 3, dtype="<u4", buffer=data, strides=(1,))
    # N-grams that would span two texts are skipped by the same double-space check.
    double_space = (data[:-1] == 0x20) & (data[1:] == 0x20)
    skip_mask = double_space[:-2] | double_space[1:-1] | double_space[2:]
    return ngrams[~skip_mask], text_buffer.bounds - np.searchsorted(
        np.flatnonzero(skip_mask), text_buffer.bounds
    )


def _bloom_positions(ngrams: np.ndarray, num_slots: int) -> Iterator[np.ndarray]:
    hashes = mix64(ngrams.astype(np.uint64)).view(np.int64)
    return (
        hashes >> (64 // _NUM_HASHES * hash_idx) & (num_slots - 1)
        for hash_idx in range(_NUM_HASHES)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, BLOCK_BYTES):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in (texts[rows] for rows in chunks(texts, _COUNT_CHUNK_BYTES)):
                ngrams = np.concatenate(
                    [_extract_ngrams(chunk[rows])[0] for rows in chunks(chunk)]
                ).view(np.int32)
                ngrams.sort()
                starts = np.flatnonzero(changes(ngrams))
                counts = np.diff(starts, append=len(ngrams))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(starts)),
                        "gram": ngrams[starts],
                        "count": counts,
                    }
                )
