"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import os
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mapgrove.llm import bpe, jobs
from tests.llm.corpus import documents, prose, read_corpus
from tests.support import assert_same_rows, collect_rows

# Fragments whose encoding depends on the adjacent text.
_EDGE_CASE_FRAGMENTS = (
    *(
        "'s",
        "'",
        "ll",
        "!",
        " ",
        "\n",
        "\n\n ",
        "7",
        "the",
        "é",
        "😀",
        "漢",
        "\x85",
        "\x1c",
        "\xa0",
    ),
    *(
        "<|endoftext|>",
        "<|",
        "a" * 300,
        "=" * 700,
        " " * 90,
        "\n" * 151,
        "ab" * 90,
        "0" * 200,
        "'s" * 40,
    ),
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return jobs.read_tokenizer()


@pytest.fixture(scope="module")
def encoder(vocabulary) -> bpe.Encoder:
    return bpe.Encoder(vocabulary)


def _encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=60),
    st.lists(st.floats(0, 1), max_size=8),
)
def test_concatenate_matches_reference_for_any_split_points(
    library, encoder, fragments, split_fractions
):
    text = "".join(fragments)
    offsets = [
        0,
        *sorted(int(fraction * len(text)) for fraction in split_fractions),
        len(text),
    ]
    encoded_chunks = [
        encoder.encode(text[start:end]) for start, end in pairwise(offsets)
    ]
    assert encoder.concatenate(encoded_chunks).tolist() == _encode_token_ids(
        library, text
    )


@pytest.mark.parametrize(("character", "count"), [("a", 100_001), ("\n", 1_100_001)])
def test_concatenate_expands_window_for_long_character_runs(
    library, encoder, character, count
):
    text = character * count + "x"
    encoded_chunks = [encoder.encode(chunk) for chunk in (text[:3], text[3:])]
    assert encoder.concatenate(encoded_chunks).tolist() == _encode_token_ids(
        library, text
    )


def test_token_digests_match_reference(spark, corpus_dir, library):
    expected = []
    for doc_id, text in collect_rows(
        read_corpus(corpus_dir, "documents").select(["doc_id", "text"])
    ):
        ids = _encode_token_ids(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                _sha256_hex(",".join(map(str, ids))),
                _sha256_hex(decoded),
            )
        )
    assert_same_rows(jobs.token_digests(spark, corpus_dir), expected)


def test_deep_merge_trees_keep_rows_with_duplicate_or_null_ids_separate(
    spark, many_partitions, library, vocabulary
):
    texts = [
        prose(1),
        prose(1),
        prose(2),
        "".join(_EDGE_CASE_FRAGMENTS),
        "😀" * 3,
        None,
    ]
    ids = [1, 1, None, None, 2, 3]
    encoded_df = bpe.encode_texts(
        documents(spark, texts, ids), vocabulary, leaf_bytes=3
    )
    result_df = encoded_df.withColumn("text", bpe.decode_ids("ids", vocabulary))
    assert_same_rows(
        result_df,
        [
            (doc_id, _encode_token_ids(library, text), text or "")
            for doc_id, text in zip(ids, texts, strict=True)
        ],
    )


def test_decoding_edge_case_token_ids_matches_reference(spark, library, vocabulary):
    rows = [([8582, 50256, 64],), ([64, 60_000, 65],), ([],)]
    ids_df = spark.createDataFrame(
        [*rows, (None,), ([None, -1, 64],)], "ids array<int>"
    )
    expected = [(library.decode(ids, skip_special_tokens=False),) for (ids,) in rows]
    assert_same_rows(
        ids_df.select(bpe.decode_ids("ids", vocabulary)), [*expected, ("",), ("a",)]
    )


def test_empty_input_returns_no_rows_and_unsupported_tokenizer_raises(
    spark, vocabulary
):
    assert bpe.encode_texts(documents(spark, []), vocabulary).collect() == []
    with pytest.raises(ValueError, match="not a plain"):
        bpe.read_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
