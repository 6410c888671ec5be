"""Tests for encoding, decoding and token counting against the tokenizers library."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, in_order, create_edge_case_documents
from thermopeak.llm import bpe
from thermopeak.llm.queries import TOKENIZER_FILE, load_vocabulary
from thermopeak.llm.token_counts import count_tokens
from thermopeak.llm.vocabulary import read_vocabulary

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 'sStremvld1٣²é漢😀!-́\0",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
LONG_WORDS = st.text("abet", min_size=60, max_size=200) | st.integers(60, 300).map(
    "=".__mul__
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXTS | st.text() | LONG_WORDS, min_size=1, max_size=8))
def test_pretokenization_and_merges_match_reference_tokenizer(
    vocabulary, library, texts
):
    words, offsets = vocabulary.split(pa.array(texts))
    word_token_ids = vocabulary.pieces(words.dictionary).take(words.indices).to_pylist()
    actual = [
        sum(word_token_ids[start:end], []) for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [reference_token_ids(library, text) for text in texts]


def test_edge_case_documents_round_trip(spark, vocabulary, library):
    docs_df = create_edge_case_documents(spark)
    expected = in_order(
        (doc_id, reference_token_ids(library, text), text or "")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert in_order(bpe.round_trip(docs_df, vocabulary).collect()) == expected
    decoded_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert in_order(decoded_df.collect()) == in_order(
        (doc_id, text) for doc_id, _, text in expected
    )


def test_decoding_truncated_utf8_and_unknown_ids_matches_reference(
    spark, vocabulary, library
):
    truncated_emoji_ids = reference_token_ids(library, "a😀")[:-1]
    sequences = [truncated_emoji_ids, [64, 99_999, 50_256], [], [64, None, -1], None]
    encoded_df = spark.createDataFrame(
        list(enumerate(sequences)), "doc_id long, ids array<int>"
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in sequences[:3]
    ] + ["a", ""]
    assert in_order(bpe.decode(encoded_df, vocabulary).collect()) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("max_common", [0, 10, 500_000])
def test_token_counts_are_independent_of_broadcast_size(
    spark, vocabulary, library, max_common
):
    counts_df = count_tokens(create_edge_case_documents(spark), vocabulary, max_common)
    expected = (
        (doc_id, len((text or "").encode()), len(reference_token_ids(library, text)))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert in_order(counts_df.collect()) == in_order(expected)


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level BPE"):
        read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
