"""Byte-level BPE encoding by tree concatenation, and decoding.

A long text is recursively bisected, ignoring token boundaries, and the leaves are encoded in parallel by separate
tasks. The encodings are then merged bottom-up. A split only affects nearby tokens, so each merge re-encodes a window
around the split point, doubling the window until its outer halves match the existing tokens on both sides.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from mapgrove.llm.arrays import (
    sizes_to_offsets,
    balanced_slices,
    from_binary_array,
    from_list_array,
    to_binary_array,
    to_list_array,
)
from mapgrove.llm.texts import chunks, prepare_for_udf

LEAF_BYTES = 2**15

# Pre-tokenization pattern for byte-level BPE. The whitespace rule, usually written \s+(?!\S), matches in bounded steps
# because a very long run of whitespace would overflow the regex engine's stack.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>(?:\s{1000}(?=\s\s))*)\s+(?!\S)|\s+"

# Upper bound on the context that the split pattern inspects, in bytes.
_CONTEXT_BYTES = 16

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by ID, and the IDs of the ``added`` (special) tokens, which are matched whole."""

    pieces: Sequence[bytes]
    added: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizer.json``. Raises ``ValueError`` unless it is plain byte-level BPE with IDs in merge order."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model.get("merges", ())
    ]
    is_supported = (
        model["type"] == "BPE"
        and (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("ByteLevel", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and np.all(np.diff([model["vocab"]["".join(merge)] for merge in merges]) > 0)
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    # The file stores printable bytes as their Latin-1 characters and maps the rest to code points starting at U+0100.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(printable_bytes)), start=0x100)
    )
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    pieces = {token_id: content.encode() for content, token_id in added_tokens.items()}
    for piece, token_id in model["vocab"].items():
        if token_id not in pieces:
            pieces[token_id] = piece.translate(codepoint_to_byte).encode("latin-1")
    return Vocabulary(
        [pieces[token_id] for token_id in range(len(pieces))], added_tokens
    )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including duplicates. Null text yields an empty array.

    Texts of up to ``leaf_bytes`` are encoded as one leaf and never shuffled. The IDs don't depend on ``leaf_bytes``.
    """
    docs = prepare_for_udf(
        docs.select(
            col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
        ).fillna("")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for chunk in (batch[row_slice] for row_slice in chunks(batch["text"])):
                ids = _encodings_to_list_array(
                    [encoder.encode(text) for text in chunk["text"].to_pylist()]
                )
                yield chunk.drop_columns("text").append_column("ids", ids)

    def explode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, text in enumerate(batch["text"]):
                leaves = split_into_leaves(text.as_py(), leaf_bytes)
                keys = batch.drop_columns("text").take([row_idx] * len(leaves))
                yield keys.append_column(
                    "leaf", pa.array(range(len(leaves)))
                ).append_column("text", pa.array(leaves))

    def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for row_idx, tree in enumerate(batch["leaves"]):
                # Each duplicate of a row contributes a full set of leaves.
                num_copies = tree.values.field("leaf").to_pylist().count(0)
                ids = encoder.concatenate(
                    [leaf.values.to_numpy() for leaf in tree.values.field("ids")][
                        ::num_copies
                    ]
                )
                doc_ids = batch["doc_id"].take([row_idx] * num_copies)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "ids": _encodings_to_list_array([ids] * num_copies),
                    }
                )

    is_long = octet_length("text") > leaf_bytes
    trees = (
        docs.filter(is_long)
        .select("doc_id", xxhash64("text").alias("tree"), "text")
        .mapInArrow(
            explode_leaves, "doc_id bigint, tree bigint, leaf bigint, text string"
        )
        .repartition("doc_id", "tree", "leaf")
        .mapInArrow(encode, "doc_id bigint, tree bigint, leaf bigint, ids array<int>")
        .groupBy("doc_id", "tree")
        .agg(sort_array(collect_list(struct("leaf", "ids"))).alias("leaves"))
    )
    return (
        docs.filter(~is_long)
        .mapInArrow(encode, _ENCODED_SCHEMA)
        .unionByName(trees.mapInArrow(merge_leaves, _ENCODED_SCHEMA))
    )


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to text, including added tokens.

    Null and unknown IDs are skipped, invalid UTF-8 becomes U+FFFD, and a null array decodes to an empty string.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pa.array([*vocabulary.pieces, b""], pa.binary())
        for batch in batches:
            texts = []
            for row_slice in balanced_slices(
                batch.value_lengths().fill_null(0).to_numpy() + 1, 2**18
            ):
                token_ids, row_offsets = from_list_array(batch[row_slice])
                piece_ids = np.where(
                    (token_ids >= 0) & (token_ids < len(pieces)),
                    token_ids,
                    len(pieces) - 1,
                ).astype(np.int32)
                data, byte_offsets = from_binary_array(pieces.take(piece_ids))
                utf8_texts = to_binary_array(
                    data, byte_offsets[row_offsets]
                ).to_pylist()
                texts.append(
                    pa.array(
                        [text.decode(errors="replace") for text in utf8_texts],
                        pa.string(),
                    )
                )
            yield pa.concat_arrays(texts)

    return arrow_udf(decode, "string")(ids)


def split_into_leaves(text: str, leaf_bytes: int) -> list[str]:
    """Split a text evenly into a power-of-two number of leaves that average at most ``leaf_bytes`` bytes."""
    num_leaves = 1 << ((len(text.encode()) - 1) // leaf_bytes).bit_length()
    return [
        text[len(text) * i // num_leaves : len(text) * (i + 1) // num_leaves]
        for i in range(num_leaves)
    ]


class Encoder:
    """Encodes leaves and merges the encodings of adjacent texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        added_ids = set(vocabulary.added.values())
        ranks = {
            piece: token_id
            for token_id, piece in enumerate(vocabulary.pieces)
            if token_id not in added_ids
        }
        self._merger = tiktoken.Encoding(
            "leaves",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=vocabulary.added,
        )
        self._pieces = vocabulary.pieces
        # Half the window radius must cover the split pattern's context and any added token that spans the split point.
        self._first_reach = 2 * max(
            [_CONTEXT_BYTES, *(len(self._pieces[token_id]) for token_id in added_ids)]
        )

    def encode(self, text: str) -> np.ndarray:
        return self._merger.encode_to_numpy(text, allowed_special="all").view(np.int32)

    def concatenate(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the encodings of consecutive leaves into the encoding of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self._join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge two adjacent encodings by re-encoding a window around their boundary.

        A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own text (van
        Antwerpen and Neubeck 2024). Once the window matches both sides, every pair comes from a valid encoding.
        """
        radius = self._first_reach
        while True:
            start = max(len(left) - radius, 0)
            end = min(radius, len(right))
            while start > 0 and self._continues_character(left[start]):
                start -= 1
            while end < len(right) and self._continues_character(right[end]):
                end += 1
            window = self.encode(
                self._merger.decode([*left[start:].tolist(), *right[:end].tolist()])
            )
            margin = radius // 2
            left_matches = start == 0 or np.array_equal(
                window[:margin], left[start : start + margin]
            )
            right_matches = end == len(right) or np.array_equal(
                window[-margin:], right[end - margin : end]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], window, right[end:]])
            radius *= 2

    def _continues_character(self, token_id: int) -> bool:
        return self._pieces[token_id][0] >> 6 == 0b10


def _encodings_to_list_array(encodings: Sequence[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(encodings), sizes_to_offsets([len(ids) for ids in encodings])
    )
