"""Tests for context-mixing normalization and model quality, and for the unigram baseline formula."""

import math
import random
from collections import Counter
from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from airstrata.llm import queries
from airstrata.llm.context_mixing import (
    ContextConfig,
    Mixer,
    score_bits,
    train_mixing_model,
)
from airstrata.llm.frames import BLOCK_BYTES_KEY
from airstrata.llm.unigrams import score_unigrams
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    to_ragged,
    read_document_rows,
)

CONTEXTS = ContextConfig(table_bits=20)


def compute_unigram_scores(rows, is_training):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    train_counts = Counter(
        token
        for doc_id, text in rows
        if is_training(doc_id)
        for token in tokenize(text)
    )
    total = train_counts.total()
    for _, text in rows:
        token_freqs = [train_counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((freq + 0.5) / (total + 0.5 * (len(train_counts) + 1)))
            for freq in token_freqs
        )
        yield len(token_freqs), sum(freq > 0 for freq in token_freqs), total, score


def assert_same_scores(result, expected):
    actual = result.select(
        "n_tokens", "n_known", "train_tokens", "base_score"
    ).collect()
    np.testing.assert_allclose(sorted(map(tuple, actual)), sorted(expected), rtol=1e-10)


@pytest.fixture(scope="module")
def model(spark, small_fleet):
    return train_mixing_model(
        documents(spark, read_document_rows(small_fleet)[:150]), CONTEXTS
    )


def test_events_encode_each_byte_and_end_marker_with_per_document_context():
    events = ContextConfig(orders=(0, 2)).events(to_ragged(["Abc", None, "d"]))
    decoded = [
        [int(event).to_bytes(3, "little").replace(b"\xff", b"$") for event in row]
        for row in events
    ]
    assert decoded == [[b"$$a", b"$ab", b"abc", b"bc$"], [b"$$$"], [b"$$d", b"$d$"]]


@pytest.mark.parametrize("context", [b" the", b"zq9#"])
def test_next_byte_probabilities_sum_to_one(model, context):
    events = int.from_bytes(context, "little") + (
        np.arange(256, dtype=np.uint64) << np.uint64(32)
    )
    slots, nodes, bits = CONTEXTS.bits(events)
    log_odds = model.mixer.log_odds(model.counts[slots], nodes)
    bit_probs = 1 / (1 + np.exp(np.where(bits, -log_odds, log_odds)))
    assert bit_probs.reshape(256, 8).prod(axis=1).sum() == pytest.approx(1, abs=1e-4)


def test_held_out_code_length_beats_shuffled_text_and_untrained_mixer(
    model, small_fleet
):
    texts = [text for _, text in read_document_rows(small_fleet)[150:]]
    shuffled_texts = [
        "".join(random.Random(0).sample(text, len(text))) for text in texts
    ]
    total_bits = model.code_lengths(to_ragged(texts)).sum()
    assert total_bits < 2.6 * len("".join(texts).encode())
    assert total_bits < 0.5 * model.code_lengths(to_ragged(shuffled_texts)).sum()
    assert (
        total_bits
        < 0.98 * replace(model, mixer=Mixer(5)).code_lengths(to_ragged(texts)).sum()
    )


def test_training_is_independent_of_partitioning(spark, small_fleet, setting, model):
    setting(BLOCK_BYTES_KEY, 20_000)
    retrained_model = train_mixing_model(
        documents(spark, read_document_rows(small_fleet)[149::-1]).repartition(5),
        CONTEXTS,
    )
    assert np.array_equal(retrained_model.counts, model.counts)
    assert np.array_equal(retrained_model.mixer.parameters, model.mixer.parameters)


def test_edge_case_scores_are_finite_and_depend_only_on_text(spark):
    docs = documents(spark, make_edge_case_rows())
    model = train_mixing_model(docs, CONTEXTS)
    result = score_bits(docs, model)
    assert_columns_preserved(result, but=["bits"])
    for row in result.collect():
        assert (
            0 < row.bits == pytest.approx(model.code_lengths(to_ragged([row.text]))[0])
        )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs = documents(spark, [])
    model = train_mixing_model(docs, CONTEXTS)
    assert model.code_lengths(to_ragged(["abc", ""])) == pytest.approx([32, 8])
    assert score_unigrams(score_bits(docs, model), lit(True), ["bits"]).collect() == []


@pytest.mark.usefixtures("small_blocks")
def test_unigram_baseline_handles_edge_cases_across_blocks(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "The THE the\x0bÉ é"),
        (2, "the É"),
        (3, "b" * 70 + " " + "b" * 69 + "c"),
    ]
    result = score_unigrams(documents(spark, rows), col("doc_id") % 2 != 0)
    assert_same_scores(
        result,
        compute_unigram_scores(rows, lambda doc_id: doc_id is not None and doc_id % 2),
    )


def test_query_holds_out_one_fifth_of_documents(spark, small_fleet):
    def is_training(doc_id):
        return crc32(str(doc_id).encode()) % 5 != 1

    result = queries.language_model_scores(spark, small_fleet)
    assert_same_scores(
        result, compute_unigram_scores(read_document_rows(small_fleet), is_training)
    )
    assert all(
        row.held_out != is_training(row.doc_id) and row.score < 0
        for row in result.collect()
    )
