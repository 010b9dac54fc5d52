"""Tests that line deduplication matches a brute-force pairwise comparison of line runs."""

import random
import re
from collections import Counter
from os.path import commonprefix

import pytest

from airstrata.llm import queries
from airstrata.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from airstrata.llm.prefix_doubling import name_suffixes, suffix_array
from tests.llm.corpora import (
    assert_columns_preserved,
    collect_multiset,
    documents,
    sort_in_corpus_order,
    make_edge_case_rows,
    generate_text,
    read_document_rows,
)


def get_nonblank_lines(text):
    return tuple(
        filter(None, (line.strip(" \t\r") for line in (text or "").split("\n")))
    )


def brute_force_line_dedup(rows, min_bytes=50, min_lines=1):
    line_counts = Counter(line for _, text in rows for line in get_nonblank_lines(text))

    def is_removable(run):
        word_weights = [
            line_counts[line] for line in run for _ in re.findall(r"[^\W_]+", line)
        ]
        return (
            len("".join(run).encode()) >= min_bytes
            or len(word_weights) > 1
            or sum(word_weights) >= 10
        )

    suffixes_by_line, results = {}, {}
    for row in dict.fromkeys(sort_in_corpus_order(rows)):
        lines, removed_positions = get_nonblank_lines(row[1]), set()
        for pos, line in enumerate(lines):
            seen_suffixes = suffixes_by_line.setdefault(line, [()])
            run = max(
                (commonprefix([lines[pos:], suffix]) for suffix in seen_suffixes),
                key=len,
            )
            if len(run) >= min_lines and is_removable(run):
                removed_positions.update(range(pos, pos + len(run)))
            seen_suffixes.append(lines[pos:])
        remaining_lines = tuple(
            line for pos, line in enumerate(lines) if pos not in removed_positions
        )
        results[row] = (
            row[0],
            remaining_lines,
            len(removed_positions),
            sum(pos - 1 not in removed_positions for pos in removed_positions),
        )
    return Counter(results[row] for row in rows)


def collect_results(result):
    rows = result.select("doc_id", "text", "n_removed", "n_runs").collect()
    return Counter(
        (doc_id, get_nonblank_lines(text), *counts) for doc_id, text, *counts in rows
    )


@pytest.mark.usefixtures("small_blocks", "no_broadcast")
def test_overlapping_runs_match_brute_force_with_small_blocks(spark):
    rng = random.Random(6)
    lines = ["}", "}", "}", " end if\t", "end if", "", "a longer line é"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 12))))
        for doc_id in rng.sample(range(900), 150)
    ]
    rows += make_edge_case_rows() + [(1000, "again\n" * 12)]
    result = remove_repeated_lines(documents(spark, rows), min_bytes=20, min_lines=2)
    assert_columns_preserved(result, but=["n_removed"])
    assert collect_results(result) == brute_force_line_dedup(rows, 20, 2)


def test_removes_blank_lines_only_inside_runs_and_drops_emptied_rows(spark):
    run = "first line of a notice that recurs\n\n  second line of the notice\r"
    rows = [
        (1, run),
        (2, f"own\n\n{run}\n\nYes."),
        (3, f"\n{run}\n"),
        (4, "Yes."),
        (5, None),
        (6, ""),
    ]
    docs = documents(spark, rows)
    result = drop_repeated_lines(docs)
    assert result.dtypes == docs.dtypes
    assert set(collect_multiset(result, "doc_id", "text")) == {
        rows[0],
        (2, "own\n\n\nYes."),
        *rows[3:],
    }


def test_deduplicates_short_footers_but_keeps_trivial_lines(spark):
    footer = "Printed on recycled paper only"
    assert len(footer) == 30
    line_counts = {footer: 40, "Read more": 2, "Menü": 10, "Yes.": 9, "}": 40}
    rows, expected = [], {}
    for line, count in line_counts.items():
        for occurrence in range(count):
            doc_id = len(rows)
            unique_text = generate_text(len(rows), 5)
            rows.append((doc_id, f"{unique_text}\n{line}"))
            expected[doc_id] = (
                rows[-1][1] if occurrence == 0 or line in ("Yes.", "}") else unique_text
            )
    result = remove_repeated_lines(documents(spark, rows))
    assert dict(result.select("doc_id", "text").collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_prefix_doubling_builds_suffix_and_lcp_arrays(spark):
    texts = {
        1: "mississippi",
        2: "missis",
        3: "sipp",
        4: "ssi" * 50 + "p",
        5: "ssi" * 45 + "m" + "ssi" * 7,
    }
    symbols = [
        (doc_id, pos, ord(char))
        for doc_id, text in texts.items()
        for pos, char in enumerate(text)
    ]
    entries = suffix_array(
        name_suffixes(spark.createDataFrame(symbols, "doc int, at int, rank long"))
    )
    entries = sorted(
        (row["index"], texts[row.first.doc][row.first.at :], row.lcp)
        for row in entries.collect()
    )
    sorted_suffixes = sorted(
        {text[pos:] for text in texts.values() for pos in range(len(text))}
    )
    lcp_lengths = [
        len(commonprefix(pair)) for pair in zip(["", *sorted_suffixes], sorted_suffixes)
    ]
    assert entries == list(
        zip(range(len(sorted_suffixes)), sorted_suffixes, lcp_lengths)
    )


def test_query_matches_brute_force(spark, small_fleet):
    assert collect_results(
        queries.repeated_lines(spark, small_fleet)
    ) == brute_force_line_dedup(read_document_rows(small_fleet))
