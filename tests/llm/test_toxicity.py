"""Tests for maximal segment detection and toxicity classification of held-out documents."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airstrata.llm import queries
from airstrata.llm.toxicity import (
    drop_toxic,
    find_maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    to_ragged,
)

LABELS_DDL = "doc_id long, toxic int"

# Made-up words used as placeholders for real insults.
INSULTS = ["grobnak", "snivlet", "durgle"]


def generate_toxic_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, n_words, 300).split()
    for position in rng.sample(range(n_words), 4):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def find_max_scoring_segments(scores, start, end):
    """Find the highest-scoring segment by brute force (shortest on ties); recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, -a)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    total, neg_length, neg_start = max(spans, default=(0, 0, 0))
    if total <= 0:
        return []
    a, b = -neg_start, -neg_start - neg_length
    return [
        *find_max_scoring_segments(scores, start, a),
        (a, b, total),
        *find_max_scoring_segments(scores, b, end),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores)) == find_max_scoring_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n, 80) if n % 6 == 0 else generate_text(n, 80, 300))
        for n in range(300)
    ]
    rows += [
        (n, f"{generate_toxic_text(0, 80)} harmless postscript")
        for n in range(300, 480, 6)
    ]
    labels = [(n, int(n % 6 == 0)) for n, _ in rows] + [
        (None, 1),
        (9001, 1),
        (9005, None),
        (0, 0),
    ]
    labels = spark.createDataFrame(labels, LABELS_DDL).coalesce(1)
    return train_toxicity_model(
        documents(spark, rows + make_edge_case_rows()), labels, max_examples=200
    )


def test_locates_each_toxic_passage_in_long_text(model):
    filler = generate_text(1, 4000, 300)
    text = f"{filler} Grobnak, you SNIVLET durgle! {filler} durgle grobnak w1 snivlet {filler}"
    (prediction,) = model.judge(to_ragged([text])).to_pylist()
    assert [(x["first_word"], x["n_words"]) for x in prediction["passages"]] == [
        (4000, 4),
        (8004, 4),
    ]
    assert prediction["score"] > 0.9


def test_model_matches_stems_and_ignores_words_from_duplicate_examples(model):
    texts = ["grobnaks and snivleting durglers", "harmless postscript " * 5]
    inflected_score, duplicate_score = (
        model.judge(to_ragged(texts)).field("score").to_pylist()
    )
    assert inflected_score > 0.9 and duplicate_score == 0


def test_edge_case_rows_score_zero_and_are_not_dropped(spark, model):
    docs_df = documents(
        spark, [(1, generate_toxic_text(1000, 50)), *make_edge_case_rows()]
    )
    scored_df = score_toxicity(docs_df, model)
    filtered_df = drop_toxic(docs_df, model)
    assert_columns_preserved(scored_df, but=["score", "passages"])
    assert (
        collect_multiset(scored_df, "score")[0.0,]
        == len(make_edge_case_rows())
        == filtered_df.count()
    )
    assert filtered_df.dtypes == docs_df.dtypes


@pytest.mark.parametrize(
    "rows", [[], [(1, "only clean text"), (2, None)]], ids=["empty", "one class"]
)
def test_scores_are_zero_when_training_data_is_missing_a_class(spark, rows):
    docs_df = documents(spark, rows)
    model = train_toxicity_model(
        docs_df, spark.createDataFrame([(1, 0)], LABELS_DDL).coalesce(1)
    )
    assert [row.score for row in score_toxicity(docs_df, model).collect()] == [
        0.0
    ] * len(rows)


def test_toxicity_query_is_accurate_on_held_out_documents(spark, medium_fleet):
    scores = queries.toxicity_scores(spark, medium_fleet).toPandas()
    assert scores.score.between(0, 1).all()
    held_out = scores[scores.held_out].merge(
        pq.read_table(f"{medium_fleet}/labels.parquet").to_pandas()
    )
    positive_rate = held_out.groupby("toxic").predicted.mean()
    assert positive_rate[1] > 0.8 and positive_rate[0] < 0.02
