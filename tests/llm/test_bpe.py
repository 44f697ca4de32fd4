"""Test byte-pair encoding against tiktoken and check encode/decode round trips."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from ebbmark.llm import bpe, queries
from ebbmark.llm.merge_replay import Vocabulary, encode_words
from ebbmark.llm.text import Chunk
from ebbmark.llm.word_split import SPLIT_PATTERN, make_splitter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_extra_columns,
)

SINGLE_BYTES = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


def build_tiktoken_encoding(
    vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@given(
    st.lists(
        st.text("  ''stredvlmS1²!\n\t 　é漢😀́\x1c", max_size=14),
        min_size=1,
        max_size=4,
    )
)
def test_character_class_splitter_matches_regex(texts):
    words, counts = make_splitter(SPLIT_PATTERN)(
        Chunk([text.encode() for text in texts])
    )
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert words.to_pylist() == [
        word.encode() for matches in expected for word in matches
    ]
    assert counts.tolist() == [len(matches) for matches in expected]


@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=25),
    st.lists(st.text("abc", min_size=1, max_size=16), max_size=6),
)
def test_encode_words_matches_tiktoken_for_any_rank_order(tokens, words):
    vocabulary = Vocabulary(
        SINGLE_BYTES | {token.encode(): 256 + rank for rank, token in enumerate(tokens)}
    )
    actual = encode_words(pa.array(words, pa.binary()), vocabulary)
    assert actual.to_pylist() == list(
        map(build_tiktoken_encoding(vocabulary, ".+").encode_ordinary, words)
    )


@pytest.mark.parametrize("neighbour", "a1!")
def test_word_boundaries_match_tiktoken_for_every_code_point(neighbour):
    texts = [
        f"{neighbour}{chr(code_point)}"
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    # The leading character merges with any following byte, but never across a word boundary.
    ranks = SINGLE_BYTES | {
        neighbour.encode() + bytes([value]): 256 + value for value in range(256)
    }
    encoding = build_tiktoken_encoding(Vocabulary(ranks))
    _, counts = make_splitter(SPLIT_PATTERN)(Chunk([text.encode() for text in texts]))
    is_merged = np.array([encoding.encode_ordinary(text)[0] >= 256 for text in texts])
    assert np.count_nonzero((counts == 1) != is_merged) == 0


def test_vocabulary_requires_every_single_byte_token():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})


def test_sample_token_ids_match_tiktoken_and_round_trip(
    spark, corpus, corpus_texts, vocabulary
):
    encoding = build_tiktoken_encoding(vocabulary)
    actual = collect_by_id(queries.byte_pair_encoding(spark, corpus))
    for doc_id, text in corpus_texts.items():
        token_ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, token_ids)), text)
        )
        assert tuple(actual[doc_id]) == (doc_id, len(token_ids), *digests)


@pytest.mark.parametrize(
    "pattern, lexicon_words",
    [(SPLIT_PATTERN, 0), (SPLIT_PATTERN, 500), (r"\S+|\s", 500_000)],
)
def test_edge_cases_and_duplicates_round_trip_with_any_lexicon_and_pattern(
    vocabulary, pattern, lexicon_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> isn't special",
        "<|endoftext|> isn't special",
    ]
    docs = with_extra_columns(
        documents(texts, doc_id=[None] * len(texts)), "token_ids", "decoded", "word"
    )
    rows = bpe.decode(
        bpe.encode(docs, vocabulary, pattern, lexicon_words), vocabulary
    ).collect()
    encoding = build_tiktoken_encoding(vocabulary, pattern)
    assert [row.token_ids for row in rows] == [
        encoding.encode_ordinary(text or "") for text in texts
    ]
    assert [(row.decoded.decode(), row.word) for row in rows] == [
        (text or "", "extra") for text in texts
    ]


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    df = spark.createDataFrame(
        [([],), (None,), ([0, -1],), ([10**6],), ([None],), ([0],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(df, vocabulary).collect()] == [
        b"",
        None,
        None,
        None,
        None,
        b"!",
    ]


def test_empty_input_returns_no_rows(vocabulary):
    assert bpe.decode(bpe.encode(documents([]), vocabulary), vocabulary).collect() == []
