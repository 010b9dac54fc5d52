"""Word-level substring deduplication using a prefix-partitioned suffix tree.

The partitioning follows Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree
Construction for Very Long Strings" (VLDB 2011): a prefix is extended until its suffixes fit in
memory, and each subtree is built independently. The tree is sparse: it only holds suffixes at
which a repeat can start (see :mod:`airstrata.llm.repeats`), so its deep internal nodes are the
maximal repeats.
"""

import math
from collections.abc import Generator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    pmod,
    substring_index,
    when,
    xxhash64,
)

from airstrata.llm import repeats
from airstrata.llm.arrays import Ragged, lengths_to_offsets
from airstrata.llm.blocks import DocumentBlocks, Request
from airstrata.llm.frames import MAX_DOC_ID, get_block_bytes, checkpoint_to_table
from airstrata.llm.repeats import (
    RepeatCandidateFilter,
    deduplicate_suffixes,
    mask_to_spans,
    build_removal_mask,
)
from airstrata.llm.words import Words, split_words

SPACE = ord(" ")

# The version column breaks ties between documents that share an id across blocks.
SUFFIXES = f"{repeats.SUFFIX_SCHEMA}, version long"

# A node maps the first word of each outgoing edge to (edge label, child node).
Node = dict[bytes, tuple[bytes, "Node"]]


def remove_repeated_words(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also starts earlier in the corpus.

    Corpus order is by document id, then by position within the document. Words are split on ASCII
    whitespace. Sequences are matched against the original input and never span documents. Each
    output row has ``doc_id``, ``n_words``, the maximal ``removed`` word spans as (``start``,
    ``length``), and the remaining words joined by single spaces as ``text``.

    A null text has no words, and texts shorter than ``min_words`` keep all their words. Rows that
    share an id are ordered by the CRC-32 of their text, a duplicate row counts as a later copy, and
    null ids sort last. Texts are never split, so a task needs about 30 times a text's size in
    memory. Other columns are ignored, and empty input produces no rows.
    """
    blocks = DocumentBlocks(docs)
    candidate_filter = RepeatCandidateFilter(min_words, np.uint64)
    suffixes = blocks.run(
        partial(_extract_block_suffixes, candidate_filter),
        candidate_filter.tallies(),
        SUFFIXES,
    )
    suffixes = checkpoint_to_table(suffixes, "suffixes")
    cuts = (
        partition_by_prefix(
            suffixes.drop("copies", "length"), min_words, get_block_bytes(docs)
        )
        .repartition(blocks.tasks, "group")
        .groupBy("group")
        .applyInArrow(lambda group: _find_repeats(group, min_words), repeats.CUT_SCHEMA)
    )
    schema = f"doc_id long, n_words long, removed {repeats.SPANS_SQL_TYPE}, text binary"
    result = blocks.meet(
        repeats.add_duplicate_cuts(cuts, suffixes), _apply_cuts, schema
    )
    return result.withColumn("text", col("text").cast("string"))


def partition_by_prefix(
    suffixes: DataFrame, max_words: int, target_bytes: int
) -> DataFrame:
    """Assign each ``suffix`` a subtree ``prefix`` hash and a ``group`` of subtrees.

    The prefix length starts at one word and doubles, up to ``max_words``, while its suffixes exceed
    a quarter of ``target_bytes``. Subtrees are then hashed into groups of about ``target_bytes``.
    """
    prefix_lengths = [2**n for n in range((max_words - 1).bit_length())]

    def hash_prefix(n_words: int) -> Column:
        return xxhash64(substring_index(col("suffix").cast("string"), " ", n_words))

    sizes = suffixes.select(
        explode(array(*map(hash_prefix, prefix_lengths))).alias("crowded"), "suffix"
    )
    sizes = sizes.groupBy("crowded").agg(F.sum(length("suffix")).alias("bytes"))
    oversized_prefixes = checkpoint_to_table(
        sizes.where(col("bytes") > target_bytes / 4).select("crowded"), "prefixes"
    )

    df = suffixes.withColumn("prefix", lit(None).cast("long"))
    for n_words in prefix_lengths:
        eligible_prefix = when(col("crowded").isNull(), hash_prefix(n_words))
        df = df.join(oversized_prefixes, hash_prefix(n_words) == col("crowded"), "left")
        df = df.withColumn("prefix", coalesce("prefix", eligible_prefix)).drop(
            "crowded"
        )
    df = df.withColumn("prefix", coalesce("prefix", hash_prefix(max_words)))

    total_bytes = suffixes.agg(F.sum(length("suffix"))).first()[0] or 1
    return df.withColumn(
        "group", pmod("prefix", lit(math.ceil(total_bytes / target_bytes)))
    )


def insert_suffix(root: Node, suffix: bytes) -> int:
    """Insert a suffix of space-terminated words into a compressed trie.

    Returns the length in words of its longest common prefix with any previously inserted suffix.
    """
    node, depth = root, 0
    while depth < len(suffix):
        word = _word_at(suffix, depth)
        if word not in node:
            node[word] = (suffix[depth:], {})
            break
        label, child = node[word]
        if not suffix.startswith(label, depth):
            split_at = _common_word_prefix_length(
                label, suffix[depth : depth + len(label)]
            )
            label, child = label[:split_at], {
                _word_at(label, split_at): (label[split_at:], child)
            }
            node[word] = (label, child)
        node, depth = child, depth + len(label)
    return suffix.count(SPACE, 0, depth)


def _word_at(words: bytes, start: int) -> bytes:
    return words[start : words.index(SPACE, start)]


def _common_word_prefix_length(label: bytes, other: bytes) -> int:
    """Return the byte length of the longest common prefix of whole words.

    ``other`` must not be longer than ``label``.
    """
    difference = int.from_bytes(label[: len(other)]) ^ int.from_bytes(other)
    return other.rindex(SPACE, 0, len(other) - (difference.bit_length() + 7) // 8) + 1


def _find_repeats(group: pa.Table, min_words: int) -> pa.Table:
    """Find repeats by building each subtree in corpus order, so suffixes only match earlier ones."""
    group = group.append_column("start", pc.list_element(group["starts"], 0))
    group = group.sort_by(
        [(key, "ascending") for key in ("prefix", "doc_id", "version", "start")]
    )
    match_lengths, current_prefix, root = [], None, {}
    for prefix, suffix in zip(
        group["prefix"].to_numpy().tolist(), group["suffix"].to_pylist()
    ):
        if prefix != current_prefix:
            current_prefix, root = prefix, {}
        match_lengths.append(insert_suffix(root, suffix))
    cuts = group.select(["block", "starts"]).append_column(
        "length", pa.array(match_lengths, pa.int32())
    )
    return cuts.filter(pc.field("length") >= min_words)


def _extract_block_suffixes(
    candidate_filter: RepeatCandidateFilter, block: pa.Table
) -> Generator[Request, np.ndarray, pa.Table]:
    words = split_words(Ragged.of_binary(block["text"]))
    hashes = words.hashes()
    starts, lengths = yield from candidate_filter.suffixes(hashes)
    spaced = _append_spaces(words)
    suffixes = deduplicate_suffixes(
        block["block"][0],
        spaced.values.tobytes(),
        (spaced.offsets[starts], spaced.offsets[starts + lengths]),
        (starts, lengths),
        block["doc_id"].fill_null(MAX_DOC_ID).to_numpy()[hashes.row_at(starts)],
        within_documents=True,
    )
    first_starts = pc.list_element(suffixes["starts"], 0).to_numpy()
    return suffixes.append_column(
        "version", block["version"].take(hashes.row_at(first_starts))
    )


def _append_spaces(words: Words) -> Ragged:
    """Return one row per word, holding its bytes and a trailing space."""
    deltas = np.zeros(len(words.data) + 1, np.int8)
    deltas[words.starts] = 1
    deltas[words.ends] -= 1
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    spaced = np.full(offsets[-1], SPACE, np.uint8)
    is_word_byte = np.ones(offsets[-1], bool)
    is_word_byte[offsets[1:] - 1] = False
    spaced[is_word_byte] = words.data[np.cumsum(deltas[:-1], dtype=np.int8).view(bool)]
    return Ragged(spaced, offsets)


def _apply_cuts(block: pa.Table, cuts: pa.Table) -> pa.Table:
    words = split_words(Ragged.of_binary(block["text"]))
    removal_mask = Ragged(build_removal_mask(cuts, len(words.starts)), words.offsets)
    spaced = _append_spaces(words)
    texts = Ragged(spaced.values, spaced.offsets[words.offsets])
    deduplicated = texts.where(np.repeat(~removal_mask.values, spaced.lengths))
    keep_mask = np.ones(len(deduplicated.values), bool)
    keep_mask[deduplicated.offsets[1:][deduplicated.lengths > 0] - 1] = False
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": removal_mask.lengths,
            "removed": mask_to_spans(removal_mask),
            "text": deduplicated.where(keep_mask).to_binary(),
        }
    )
