"""Tests that BPE encoding matches tiktoken and that decoding restores the original bytes."""

import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from airstrata.llm import bpe, queries
from airstrata.llm.tables import BYTE_VOCABULARY_FILE, get_tokenizer_path
from tests.llm.corpora import (
    assert_columns_preserved,
    collect_multiset,
    documents,
    make_edge_case_rows,
    to_ragged,
    read_document_rows,
)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_tiktoken(get_tokenizer_path(BYTE_VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    return make_tiktoken_encoding(
        {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    )


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_to_lists(texts, vocabulary) -> list[list[int]]:
    return [row.tolist() for row in bpe.encode_texts(to_ragged(texts), vocabulary)]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.text("  \n\t\r\x0b\x1c\x85\xa0  　'sat1.é€世😀", max_size=30), max_size=8
    )
)
def test_whitespace_and_contraction_splitting_matches_tiktoken(
    vocabulary, library, texts
):
    assert encode_to_lists(texts, vocabulary) == [
        library.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(12))
def test_merge_order_matches_tiktoken_with_non_monotonic_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)})
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([n]) for n in range(256)] + tokens)
    }
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 60))) for _ in range(150)]
    assert encode_to_lists(texts, bpe.Vocabulary(ranks)) == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_invalid_utf8_encodes_as_replacement_character(vocabulary, library):
    # Synthetic input with a deliberately invalid UTF-8 byte.
    assert encode_to_lists([b"ab\xff cd"], vocabulary) == [
        library.encode_ordinary("ab� cd")
    ]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="byte 0"):
        bpe.Vocabulary({b"a": 0})


@pytest.mark.usefixtures("small_blocks")
def test_edge_case_rows_round_trip(spark, vocabulary, library):
    result = bpe.encode(documents(spark, make_edge_case_rows()), vocabulary)
    assert_columns_preserved(result, but=["token_ids"])
    rows = result.select(
        "text", "token_ids", bpe.decode_column("token_ids", vocabulary)
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    for text, ids, decoded in rows:
        assert ids == library.encode_ordinary(text or "")
        assert decoded == (text or "").encode()


def test_unknown_ids_decode_to_null(spark, vocabulary, library):
    id_lists = [library.encode_ordinary("fine"), None, [], [10**6], [-1, 5], [5, None]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded = [
        row[0] for row in ids_df.select(bpe.decode_column("ids", vocabulary)).collect()
    ]
    assert decoded == [b"fine", b"", b"", None, None, None]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_query_hashes_match_tiktoken(spark, small_fleet, library):
    def make_expected_row(doc_id, text):
        ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result = queries.bpe_round_trip(spark, small_fleet)
    assert set(collect_multiset(result, "*")) == {
        make_expected_row(*row) for row in read_document_rows(small_fleet)
    }
