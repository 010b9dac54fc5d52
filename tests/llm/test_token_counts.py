"""Token counts match the SentencePiece unigram encoder."""

import random
import struct
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from airstrata.llm import queries
from airstrata.llm.tables import PIECE_VOCABULARY_FILE, get_tokenizer_path
from airstrata.llm.token_counts import UnigramTokenizer, count_tokens
from tests.llm.corpora import (
    assert_columns_preserved,
    collect_multiset,
    documents,
    make_edge_case_rows,
    to_ragged,
    read_document_rows,
)

# Appending this protobuf field to a model file sets the model type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def tokenizer() -> UnigramTokenizer:
    return UnigramTokenizer.from_sentencepiece(
        get_tokenizer_path(PIECE_VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def library(tokenizer) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=tokenizer.model + UNIGRAM_TRAINER_SPEC)


def write_model(path: Path, scores: dict[str, float]) -> str:
    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        text = piece.encode()
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(text),
            text,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(piece, score, 1) for piece, score in scores.items()),
    ]
    path.write_bytes(b"".join(pieces) + UNIGRAM_TRAINER_SPEC)
    return str(path)


def test_tie_break_prefers_longer_last_piece(tmp_path):
    scores = {"▁": -1, "a": -1, "b": -1, "c": -1, "d": -3, "cd": -2, "abc": -1}
    tokenizer = UnigramTokenizer.from_sentencepiece(
        write_model(tmp_path / "tie.model", scores)
    )
    assert tokenizer.count(to_ragged(["abcd"])).tolist() == [len(["▁", "a", "b", "cd"])]


@pytest.mark.parametrize("scale", [1, 0.1, 3333.3])
def test_ties_rounding_and_unknown_runs_match_sentencepiece(tmp_path, scale):
    rng = random.Random(5)
    pieces = sorted(
        {"".join(rng.choices("abé▁", k=rng.randint(1, 4))) for _ in range(120)}
    )
    scores = {piece: -scale * (len(piece) + rng.randint(0, 1)) for piece in pieces}
    path = write_model(tmp_path / "random.model", scores)
    texts = [
        "".join(rng.choices("aabbé z世", k=rng.randint(0, 700))) for _ in range(200)
    ]
    counts = UnigramTokenizer.from_sentencepiece(path).count(to_ragged(texts))
    assert counts.tolist() == [
        len(ids) for ids in SentencePieceProcessor(path).encode(texts)
    ]


def test_counts_are_independent_of_other_texts_in_batch(
    tokenizer, library, medium_fleet
):
    texts = [text for _, text in read_document_rows(medium_fleet)[:400]]
    counts = [
        tokenizer.count(to_ragged(texts[i : i + 20])).tolist()
        for i in range(0, 400, 20)
    ]
    assert sum(counts, []) == [len(ids) for ids in library.encode(texts)]


def test_null_and_empty_texts_have_zero_tokens(tokenizer):
    assert tokenizer.count(to_ragged([None, ""])).tolist() == [0, 0]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_and_empty_tables(spark, tokenizer, library, rows):
    result_df = count_tokens(documents(spark, rows), tokenizer)
    assert_columns_preserved(result_df, but=["n_tokens"])
    expected = Counter(
        (doc_id, len(library.encode(text or ""))) for doc_id, text in rows
    )
    assert collect_multiset(result_df, "doc_id", "n_tokens") == expected


def test_token_counts_query_matches_sentencepiece(spark, small_fleet, library):
    expected = {
        (doc_id, len(library.encode(text)))
        for doc_id, text in read_document_rows(small_fleet)
    }
    assert (
        set(collect_multiset(queries.token_counts(spark, small_fleet), "*")) == expected
    )
