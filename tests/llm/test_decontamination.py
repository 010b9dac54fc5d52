"""Tests that retrieval has full recall against exhaustive scoring and only true copies are flagged."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from airstrata.llm import queries
from airstrata.llm.arrays import Ragged, lengths_to_offsets
from airstrata.llm.decontamination import (
    decontaminate,
    detect_contamination,
    split_questions_and_answers,
)
from airstrata.llm.line_dedup import drop_repeated_lines
from airstrata.llm.wand import Bm25Index, CollectionStats
from tests.llm.corpora import (
    assert_columns_preserved,
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    read_document_rows,
)

ITEM_SCHEMA = "item_id long, question string, answer string"

# Synthetic benchmark item.
QUESTION = (
    "Which café on the east bank of the river opens first on a winter market day?"
)
ANSWER = "The one beside the old toll bridge."


def test_wand_has_full_recall_against_exhaustive_scoring():
    rng = np.random.default_rng(3)
    rows = [rng.zipf(1.3, rng.integers(3, 15)) % 200 for _ in range(300)]
    items = Ragged(
        np.concatenate(rows).astype(np.uint64),
        lengths_to_offsets([len(row) for row in rows]),
    )
    terms, doc_freqs = np.unique(
        np.concatenate([np.unique(row) for row in items]), return_counts=True
    )
    index = Bm25Index(
        items, CollectionStats(len(items), items.lengths.mean(), terms, doc_freqs), 0.5
    )
    query_term_ids = rng.zipf(1.3, (60, 25)) % len(terms)

    candidates = set(index.candidates(np.arange(60).repeat(25), query_term_ids.ravel()))
    scores = {
        (q, n): index.score(n, terms[query_term_ids[q]])
        for q in range(60)
        for n in range(300)
    }
    above_threshold = {pair for pair, score in scores.items() if score >= 0.5}
    assert len(above_threshold) > 100 and above_threshold <= candidates
    assert min(scores[pair] for pair in candidates) > 0.34


@pytest.mark.usefixtures("small_blocks")
def test_detects_copies_regardless_of_offset_and_index_count(spark):
    items = [
        (1, QUESTION, ANSWER),
        (1, QUESTION, ANSWER),
        (2, None, None),
        (3, "x", None),
    ]
    items += [
        (None, generate_text(50, 12), None),
        *((n, generate_text(n, 30), generate_text(-n - 50, 5)) for n in range(10, 20)),
    ]
    items = spark.createDataFrame(items, ITEM_SCHEMA).coalesce(1)
    rows = [
        (n, f"{generate_text(n, 7 * n)} {QUESTION} {ANSWER} {generate_text(n, 99)}")
        for n in range(100, 112)
    ]
    rows += [
        (1, f"Q: “{QUESTION.upper()}”\nA: {ANSWER}"),
        (2, f"{QUESTION} Nobody knows."),
        (3, " ".join(sorted(f"{QUESTION} {ANSWER}".split()))),
        (4, generate_text(50, 12)),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    single_index_df, multi_index_df = (
        detect_contamination(docs, items, words_per_index=n) for n in (10**6, 150)
    )
    assert_columns_preserved(single_index_df, but=["matches", "contaminated"])
    matches = dict(
        single_index_df.where("contaminated").select("doc_id", "matches").collect()
    )
    assert matches == dict(
        multi_index_df.where("contaminated").select("doc_id", "matches").collect()
    )
    assert matches.keys() == {1, 2, 4, *range(100, 112)}
    assert all(matches[n] == [(1, 1.0, 1.0, 1.0)] for n in (1, *range(100, 112)))
    assert matches[2][0][2:] == (1.0, 0.0)
    assert matches[4] == [(None, 1.0, 1.0, None)]

    clean_df = decontaminate(docs, items)
    assert clean_df.dtypes == docs.dtypes and clean_df.count() == len(rows) - len(
        matches
    )


def test_multi_index_avoids_collecting_items_and_matches_duplicate_ids_once(
    spark, monkeypatch
):
    items = [(n % 2 or None, generate_text(n, 30), None) for n in range(20)]
    rows = [
        (n, f"{generate_text(n, 30)} {generate_text(n + 2, 20)}") for n in range(18)
    ]
    items = spark.createDataFrame(items, ITEM_SCHEMA).coalesce(1)
    docs = documents(spark, rows)
    with monkeypatch.context() as patch:
        for method_name in ("toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(
                type(items),
                method_name,
                lambda _: pytest.fail("The items were fetched"),
            )
        result = detect_contamination(docs, items, words_per_index=150)
    assert dict(result.select("doc_id", "matches").collect()) == {
        n: [(n % 2 or None, 1.0, 1.0, None)] for n in range(18)
    }


def test_flags_single_13gram_overlap_at_any_item_offset(spark):
    words = generate_text(60, 80).split()
    items = spark.createDataFrame(
        [(1, " ".join(words[:60]), " ".join(words[60:]))], ITEM_SCHEMA
    )
    rows = [
        (
            100 * size + offset,
            f"{'x ' * 3 * offset}{' '.join(words[offset : offset + size])} y",
        )
        for size in (12, 13)
        for offset in range(68)
    ]
    rows += [(1, " ".join(words[:7])), (2, " ".join(words[7:14]))]
    flagged_df = detect_contamination(documents(spark, rows), items.coalesce(1)).where(
        "contaminated"
    )
    assert {row.doc_id for row in flagged_df.collect()} == set(range(1300, 1368))


@pytest.mark.parametrize("first, last", [(14, 6), (9, 9)])
def test_detects_item_after_line_dedup_removes_inner_lines(spark, first, last):
    lines = [
        generate_text(70, first),
        generate_text(71, 25),
        generate_text(72, 25),
        generate_text(73, last),
    ]
    item = "\n".join(lines)
    rows = [
        (1, f"First {item} here"),
        (2, f"Second {item} there"),
        (3, generate_text(74, 30)),
    ]
    docs = drop_repeated_lines(documents(spark, rows))
    assert (
        docs.where("doc_id = 2").first().text == f"Second {lines[0]}\n{lines[3]} there"
    )
    items = spark.createDataFrame([(1, item, None)], ITEM_SCHEMA).coalesce(1)
    assert [row.doc_id for row in decontaminate(docs, items).collect()] == [3]


def test_handles_empty_inputs(spark):
    items = spark.createDataFrame([(1, QUESTION, ANSWER)], ITEM_SCHEMA).coalesce(1)
    assert detect_contamination(documents(spark, []), items).collect() == []
    assert decontaminate(documents(spark, [(1, None), (2, "")]), items).count() == 2
    assert decontaminate(documents(spark, [(1, QUESTION)]), items.limit(0)).count() == 1


def test_extracts_last_sentence_as_answer(spark):
    rows = [(1, "One. Two?\nThree."), (2, "Only one."), (3, None)]
    result = split_questions_and_answers(
        spark.createDataFrame(rows, "item_id long, text string")
    )
    assert set(collect_multiset(result, "*")) == {
        (1, "One. Two?\n", "Three."),
        (2, "Only one.", ""),
        (3, None, None),
    }


def test_query_flags_documents_with_13gram_overlap(spark, medium_fleet):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[n : n + 13]) for n in range(len(words) - 12)}

    items = pq.read_table(f"{medium_fleet}/benchmark.parquet")["text"].to_pylist()
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    expected = {
        doc_id
        for doc_id, text in read_document_rows(medium_fleet)
        if extract_ngrams(text) & benchmark_ngrams
    }
    flagged_rows = (
        queries.benchmark_leaks(spark, medium_fleet).where("contaminated").collect()
    )
    assert expected and {row.doc_id for row in flagged_rows} == expected
