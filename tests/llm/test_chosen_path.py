"""Tests that the similarity join's clusters and link counts match an all-pairs comparison."""

import random
from collections import Counter

import pytest

from airstrata.llm import queries
from airstrata.llm.chosen_path import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from airstrata.llm.frames import BLOCK_BYTES_KEY
from tests.llm.corpora import (
    collect_multiset,
    documents,
    sort_in_corpus_order,
    make_edge_case_rows,
    generate_text,
    read_document_rows,
)


def brute_force_clusters(rows):
    rows = sort_in_corpus_order(rows)
    tokenized_texts = [(text or "").encode().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_texts
    ]
    roots, link_counts = list(range(len(rows))), Counter()
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if overlap and 5 * overlap >= 4 * (len(left) + len(right) - overlap):
                link_counts.update([i, j])
                min_root, max_root = sorted([roots[i], roots[j]])
                roots = (
                    [min_root if root == max_root else root for root in roots]
                    if min_root < max_root
                    else roots
                )
    return Counter(
        (row[0], rows[roots[n]][0], link_counts[n]) for n, row in enumerate(rows)
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.usefixtures("no_broadcast")
def test_dense_clusters_chains_duplicates_and_edge_cases_match_brute_force(
    spark, setting
):
    setting(BLOCK_BYTES_KEY, 200_000)
    rng = random.Random(7)
    chain_words = generate_text(2, 300).split()
    texts = [
        apply_random_edits(generate_text(1, 150), rng.randint(1, 3), rng)
        for _ in range(160)
    ]
    texts += [" ".join(chain_words[n : n + 94]) for n in range(0, 200, 10)]
    texts += [f"{generate_text(3, 60)} {generate_text(100 + n, 25)}" for n in range(60)]
    texts += [texts[0]] * 30 + ["two words", "two  words", "two other words"]
    rows = list(zip(rng.sample(range(5000), len(texts)), texts)) + make_edge_case_rows()
    assert collect_multiset(
        cluster_near_duplicates(documents(spark, rows)), "*"
    ) == brute_force_clusters(rows)


def test_keeps_one_unmodified_row_per_cluster(spark):
    text = generate_text(8, 200)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (7, None),
        (8, ""),
        (9, "own"),
    ]
    docs = documents(spark, rows)
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert collect_multiset(result, "doc_id", "text") == Counter([rows[1], *rows[4:]])


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_higher_recall_requires_more_runs():
    assert (
        SimilarityConfig(recall=0.9).runs()
        < SimilarityConfig(recall=0.99).runs()
        < SimilarityConfig().runs()
    )
    assert SimilarityConfig(threshold=1).runs() == 1
    with pytest.raises(ValueError):
        SimilarityConfig(recall=1)


def test_query_matches_brute_force(spark, small_fleet):
    assert collect_multiset(
        queries.near_duplicates(spark, small_fleet), "*"
    ) == brute_force_clusters(read_document_rows(small_fleet))
