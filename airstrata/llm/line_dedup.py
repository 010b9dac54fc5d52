"""Deleting the later copies of repeated runs of lines, found with a suffix array over line ids.

A trivial line, such as ``}`` or a rare ``Yes.``, recurs innocently, so what counts is the whole run
that repeats. Only lines that occur twice get an id and enter the suffix array
(:mod:`airstrata.llm.prefix_doubling`). Each of its LCP intervals is a repeated run, and the deepest
interval that a suffix shares with an earlier one is the longest copy that begins at its line.
"""

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    lit,
    posexplode,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from airstrata.llm.frames import (
    get_block_bytes,
    checkpoint_to_table,
    document_key,
    text_bytes,
)
from airstrata.llm.prefix_doubling import name_suffixes, suffix_array, with_ranks
from airstrata.llm.repeats import find_longest_earlier_matches

# Lines are compared without these characters at their ends.
PADDING_CHARS = " \t\r"

WORD_PATTERN = re.compile(r"[^\W_]+")

# A line that the corpus holds so many times is boilerplate, even if it is a single word.
COMMON_COPIES_THRESHOLD = 10

# What an entry of the suffix array may take up in a task, as Python objects.
ENTRY_BYTES = 1024

CLEANED_TYPE = pa.struct(
    {"text": pa.binary(), "n_removed": pa.int64(), "n_runs": pa.int64()}
)


def remove_repeated_lines(
    docs: DataFrame, min_bytes: int = 50, min_lines: int = 1
) -> DataFrame:
    """Delete from each ``text`` the runs of lines that also begin earlier in the corpus.

    Every run of ``min_lines`` lines counts unless it is trivial: it has under ``min_bytes`` bytes,
    and either no word (of letters or digits) or just one, in a line that occurs fewer than
    ``COMMON_COPIES`` times.

    Earlier is in a document with a smaller id, or further up in the same one; runs are judged on
    the input. Blank lines are skipped in comparing, and go only from inside a run. Each row gains
    ``n_removed``, its deleted lines that are not blank, and ``n_runs``, the places at which it lost
    some.

    Null and empty texts stay as they are. A null id comes after all others, rows that share an id
    are ordered by a hash of their texts, and rows equal in both get the same result. Texts of any
    length are treated whole. Other columns stay, but for those with the two new names, and an empty
    table gives no rows.
    """
    rows = _with_cleaned_texts(docs, min_bytes, min_lines)
    for count in ("n_removed", "n_runs"):
        value = coalesce(col("cleaned")[count], lit(0))
        rows = rows.withColumn("row", col("row").withField(count, value))
    return rows.select("row.*")


def drop_repeated_lines(
    docs: DataFrame, min_bytes: int = 50, min_lines: int = 1
) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but add no column and drop rows that lose all lines."""
    rows = _with_cleaned_texts(docs, min_bytes, min_lines)
    is_emptied = col("cleaned").isNotNull() & (
        btrim("row.text", lit(PADDING_CHARS + "\n")) == ""
    )
    # As a filter, this would be pushed below the cleaning and have it computed twice.
    return rows.select(inline(when(~is_emptied, array("row"))))


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """For each line that begins a copy of earlier lines, the greatest ``length`` of such a copy.

    ``doc`` is the document's key, and ``at`` counts its lines that are not blank, from 0.
    ``is_common`` is 1 if the line occurs ``COMMON_COPIES`` times or more, else 0.
    """
    trimmed = transform(
        split(col("text").cast("string"), "\n"), lambda x: btrim(x, lit(PADDING_CHARS))
    )
    lines = posexplode(F.filter(trimmed, lambda line: line != "")).alias("at", "line")
    digest = {"high": xxhash64("line"), "low": xxhash64(lit(1), "line")}
    lines = docs.select(document_key().alias("doc"), "text").select("doc", lines)
    lines = checkpoint_to_table(lines.withColumns(digest).drop("line"), "lines")

    repeated = lines.groupBy(*digest).count().where(col("count") > 1)
    # The lowest bit of a line's id says whether it is common, which saves a second join.
    line_id = col("rank") * 2 + (col("count") >= COMMON_COPIES_THRESHOLD).cast("long")
    symbols = with_ranks(lines, repeated, list(digest)).select(
        "doc", "at", line_id.alias("rank")
    )
    suffixes = name_suffixes(symbols.repartition("doc").distinct())
    matches = _find_earlier_matches(
        suffix_array(suffixes), max(get_block_bytes(docs) // ENTRY_BYTES, 1)
    )

    # A suffix that is not the first of its entry is a copy from end to end.
    return (
        suffixes.select("doc", "at", "length", col("names")[0].alias("symbol"))
        .unionByName(matches.select("first.*", "depth"), allowMissingColumns=True)
        .repartition("doc")
        .groupBy("doc", "at")
        .agg(
            coalesce(F.max("depth"), F.max("length")).alias("length"),
            (F.max("symbol") % 2).cast("int").alias("is_common"),
        )
        .where(col("length") > 0)
    )


def _find_earlier_matches(entries: DataFrame, slab_size: int) -> DataFrame:
    """Find the ``depth`` of the deepest LCP interval that an entry shares with an earlier one.

    The array is read in slabs of equal size, whatever lines they hold. An interval that crosses
    slabs is then settled among the earliest entry that each slab has in it.
    """
    entries = entries.select("index", "first", "symbol", "lcp")
    schema = entries.withColumn("depth", lit(0)).schema.simpleString()
    slabs = entries.withColumn("slab", floor(col("index") / slab_size))
    within = slabs.groupBy("slab").applyInArrow(_scan_lcp_intervals, schema)
    across = within.where(col("lcp").isNotNull()).groupBy("symbol")
    return within.union(across.applyInArrow(_scan_lcp_intervals, schema))


def _scan_lcp_intervals(entries: pa.Table) -> pa.Table:
    """Add each entry's ``depth``. Only those that may do better outside keep an ``lcp``.

    That is their ``lcp`` with the previous one to keep it; the last entry always does.
    """
    entries = entries.sort_by("index")
    places = entries.select(["first"]).flatten().flatten()
    lcp = entries["lcp"].to_numpy()
    depth = find_longest_earlier_matches(
        list(zip(*places.to_pydict().values())), lcp.tolist()
    )

    to_right_edge = np.minimum.accumulate(
        np.append(np.iinfo(np.int32).max, lcp[:0:-1])
    )[::-1]
    is_open = np.maximum(np.minimum.accumulate(lcp), to_right_edge) > depth
    carried = np.zeros(len(lcp), np.int32)
    carried[is_open] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    columns = {name: entries[name] for name in ("index", "first", "symbol")}
    return pa.table(columns | {"lcp": pa.array(carried, mask=~is_open), "depth": depth})


def _with_cleaned_texts(docs: DataFrame, min_bytes: int, min_lines: int) -> DataFrame:
    """Each ``row`` with its new text, and ``cleaned``, which is null where nothing was deleted."""
    copies = find_repeated_runs(docs).groupBy("doc")
    copies = checkpoint_to_table(
        copies.agg(collect_list(array("at", "length", "is_common")).alias("runs")),
        "line-runs",
    )

    def clean(texts: pa.Array, runs: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), runs.to_pylist())
        return pa.array(
            [
                own and _remove_runs(text, own, min_bytes, min_lines)
                for text, own in pairs
            ],
            CLEANED_TYPE,
        )

    affected = when(col("runs").isNotNull(), text_bytes("row.text"))
    cleaned = arrow_udf(clean, "text binary, n_removed long, n_runs long")(
        affected, "runs"
    )
    text = coalesce(col("cleaned.text").cast("string"), "row.text")
    # The stored runs compress so well that their size on disk would pass for one to broadcast.
    return (
        docs.select(document_key().alias("doc"), struct("*").alias("row"))
        .join(copies.hint("shuffle_hash"), "doc", "left")
        .select("row", cleaned.alias("cleaned"))
        .withColumn("row", col("row").withField("text", text))
    )


def _remove_runs(
    text: bytes, runs: list[list[int]], min_bytes: int, min_lines: int
) -> tuple | None:
    """Cut out the (at, length, is_common) ``runs`` that count; give ``CLEANED`` if any do."""
    lines = text.split(b"\n")
    sizes = [len(line.strip(PADDING_CHARS.encode())) for line in lines]
    numbers = [number for number, size in enumerate(sizes) if size]
    bytes_before = [0, *accumulate(filter(None, sizes))]
    common = {at for at, _, is_common in runs if is_common}

    def is_trivial(first: int, end: int) -> bool:
        if bytes_before[end] - bytes_before[first] >= min_bytes:
            return False
        word_places = [
            at
            for at in range(first, end)
            for _ in WORD_PATTERN.findall(lines[numbers[at]].decode(errors="replace"))
        ]
        return len(word_places) < 2 and common.isdisjoint(word_places)

    cuts: list[list[int]] = []
    for at, length, _ in sorted(runs):
        if length < min_lines or is_trivial(at, at + length):
            continue
        if cuts and at <= cuts[-1][1]:
            cuts[-1][1] = max(cuts[-1][1], at + length)
        else:
            cuts.append([at, at + length])
    if not cuts:
        return None

    kept, resume = [], 0
    for first, end in cuts:
        kept += lines[resume : numbers[first]]
        resume = numbers[end - 1] + 1
    return (
        b"\n".join(kept + lines[resume:]),
        sum(end - first for first, end in cuts),
        len(cuts),
    )
