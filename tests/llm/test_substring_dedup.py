"""Byte- and word-level deduplication match a brute-force sliding-window comparison."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, when

from airstrata.llm import queries, repeats
from airstrata.llm.blocks import DocumentBlocks
from airstrata.llm.byte_dedup import remove_repeated_bytes
from airstrata.llm.suffix_sort import sort_suffixes
from airstrata.llm.word_dedup import (
    insert_suffix,
    partition_by_prefix,
    remove_repeated_words,
)
from tests.llm.corpora import (
    collect_multiset,
    documents,
    sort_in_corpus_order,
    make_edge_case_rows,
    to_ragged,
    read_document_rows,
)


def brute_force_substring_dedup(rows, window_size, tokenize, within_documents):
    """Yield each row's document ID, its tokens, and a boolean mask of the tokens to remove."""
    seen = set()
    for doc_id, doc_rows in groupby(sort_in_corpus_order(rows), lambda row: row[0]):
        doc_windows = seen if within_documents else set()
        for _, text in doc_rows:
            tokens = tokenize((text or "").encode())
            removed = np.zeros(len(tokens), bool)
            for start in range(len(tokens) - window_size + 1):
                window = tokens[start : start + window_size]
                if window in seen:
                    removed[start : start + window_size] = True
                doc_windows.add(window)
            yield doc_id, tokens, removed
        seen |= doc_windows


def mask_to_spans(mask):
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return tuple((start, end - start) for start, end in zip(edges[::2], edges[1::2]))


def collect_results(df):
    return Counter(
        (doc_id, size, tuple(map(tuple, spans)), text)
        for doc_id, size, spans, text in df.collect()
    )


def make_overlapping_rows(separator: str):
    """Build overlapping documents by concatenating slices of random and periodic sequences."""
    rng = random.Random(3)
    sources = [rng.choices("abé", k=200) for _ in range(3)] + [
        list("ab") * 100,
        list("a") * 200,
    ]

    def make_text():
        slices = [
            (rng.choice(sources), rng.randrange(150)) for _ in range(rng.randint(1, 4))
        ]
        return separator.join(
            char
            for source, start in slices
            for char in source[start : start + rng.randint(1, 90)]
        )

    rows = [(rng.randrange(400), make_text()) for _ in range(250)]
    return rows + [(doc_id, make_text()) for doc_id in (-1, None) for _ in range(30)]


@pytest.fixture
def small_crowds(monkeypatch, small_blocks):
    monkeypatch.setattr(repeats, "CROWD", 8)


@pytest.mark.usefixtures("small_crowds")
@pytest.mark.parametrize("size", [7, 50])
def test_byte_dedup_matches_brute_force(spark, size):
    rows = make_overlapping_rows("") + make_edge_case_rows()
    expected = Counter(
        (
            doc_id,
            len(data),
            mask_to_spans(removed),
            bytes(np.frombuffer(data, np.uint8)[~removed]),
        )
        for doc_id, data, removed in brute_force_substring_dedup(
            rows, size, bytes, within_documents=False
        )
    )
    assert (
        collect_results(remove_repeated_bytes(documents(spark, rows), size)) == expected
    )


@pytest.mark.usefixtures("small_crowds")
@pytest.mark.parametrize("size", [2, 20])
def test_word_dedup_matches_brute_force(spark, size):
    rows = (
        make_overlapping_rows(" ")
        + make_edge_case_rows()
        + [(1000, "\t\n".join("ab" * 30))]
    )
    reference = brute_force_substring_dedup(
        rows, size, lambda data: tuple(data.split()), within_documents=True
    )
    expected = Counter(
        (
            doc_id,
            len(words),
            mask_to_spans(removed),
            b" ".join(
                word for word, is_removed in zip(words, removed) if not is_removed
            ).decode(),
        )
        for doc_id, words, removed in reference
    )
    assert (
        collect_results(remove_repeated_words(documents(spark, rows), size)) == expected
    )


@pytest.mark.usefixtures("small_blocks")
def test_duplicate_and_null_ids_do_not_skew_blocks(spark):
    docs_df = documents(
        spark, [((None, 7, n)[n % 3], f"text {n:035}") for n in range(600)]
    )
    empty_df = spark.createDataFrame([], "block int")
    sizes_df = DocumentBlocks(docs_df).meet(
        empty_df, lambda block, _: pa.table({"n": [len(block)]}), "n long"
    )
    total, largest = sizes_df.agg(F.sum("n"), F.max("n")).first()
    assert total == 600 and largest < 60


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_handles_tables_without_text(spark, operator, rows):
    result = operator(documents(spark, rows)).collect()
    assert sorted(row[:3] for row in result) == [(doc_id, 0, []) for doc_id, _ in rows]


def test_repeated_bytes_query_matches_brute_force(spark, small_fleet):
    reference = brute_force_substring_dedup(
        read_document_rows(small_fleet), 50, bytes, within_documents=False
    )
    expected = {
        (
            doc_id,
            len(data),
            removed.sum(),
            len(mask_to_spans(removed)),
            sha256(np.frombuffer(data, "u1")[~removed]).hexdigest(),
        )
        for doc_id, data, removed in reference
    }
    assert (
        set(collect_multiset(queries.repeated_bytes(spark, small_fleet), "*"))
        == expected
    )


@pytest.mark.parametrize(
    "prime", [2**31 - 1, 251], ids=["sound hashes", "colliding hashes"]
)
def test_suffix_sort_is_exact_regardless_of_hash_collisions(prime):
    rng = random.Random(4)
    suffixes = [
        b"x" * rng.randrange(9) + bytes(rng.choices(b"\0xy", k=5)) for _ in range(600)
    ]
    buckets = np.array([rng.randrange(60) for _ in suffixes])
    order, lcp = sort_suffixes(to_ragged(suffixes), buckets, prime)
    result = [(buckets[i], suffixes[i]) for i in order]
    assert result == sorted(zip(buckets, suffixes))
    expected_lcp = [
        len(commonprefix([a, b])) * (x == y)
        for (x, a), (y, b) in zip(result, result[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]


def test_suffix_tree_matches_whole_words_only():
    root = {}
    suffixes = [b"a bb c ", b"a b c ", b"a bb cc ", b"a bb ", b"a bb c d ", b"z "]
    assert [insert_suffix(root, suffix) for suffix in suffixes] == [0, 1, 2, 2, 3, 0]


def test_skewed_prefix_is_extended_until_partitions_fit(spark):
    skewed_suffix = format_string("the same start w%d end ", "id")
    suffix = when(col("id") < 400, skewed_suffix).otherwise(
        format_string("rare w%d end ", "id")
    )
    suffixes_df = spark.range(405).select(suffix.cast("binary").alias("suffix"))
    sizes = Counter(
        row.prefix for row in partition_by_prefix(suffixes_df, 5, 2000).collect()
    )
    assert Counter(sizes.values()) == {1: 400, 5: 1}
