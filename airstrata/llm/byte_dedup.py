"""Byte-level deduplication across documents, using a suffix array with hash-based comparisons.

This is the exact-substring deduplication of Lee et al., "Deduplicating Training Data Makes Language
Models Better" (ACL 2022). The suffix array is sparse: it contains only suffixes where a repeat can
start (see :mod:`airstrata.llm.repeats`). Suffixes are hash-partitioned by prefix, and each task
sorts its suffixes (:mod:`airstrata.llm.suffix_sort`) and reads repeat lengths from the LCP array.
"""

import math
from collections.abc import Generator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, substring, xxhash64

from airstrata.llm import repeats
from airstrata.llm.arrays import Ragged
from airstrata.llm.blocks import DocumentBlocks, Request
from airstrata.llm.frames import MAX_DOC_ID, get_block_bytes, checkpoint_to_table
from airstrata.llm.repeats import (
    RepeatCandidateFilter,
    deduplicate_suffixes,
    find_longest_earlier_matches,
    mask_to_spans,
    build_removal_mask,
)
from airstrata.llm.suffix_sort import sort_suffixes


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Matching runs on the UTF-8 bytes of the original input and never crosses document boundaries.
    Each output row has ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as (``start``,
    ``length``), and the ``kept`` bytes. ``kept`` is binary because a removal may split a character.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with the
    same id are not deduplicated against each other, and null ids sort last. Texts are never split,
    so a task needs about 50 times a text's size in memory. Other columns are ignored, and empty
    input returns no rows.
    """
    blocks = DocumentBlocks(docs)
    candidate_filter = RepeatCandidateFilter(min_bytes, np.uint8)
    suffixes_df = blocks.run(
        partial(_extract_block_suffixes, candidate_filter),
        candidate_filter.tallies(),
        repeats.SUFFIX_SCHEMA,
    )
    suffixes_df = checkpoint_to_table(suffixes_df, "suffixes")

    total_bytes = suffixes_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(math.ceil(total_bytes / get_block_bytes(docs)), blocks.tasks)
    prefix_hash = xxhash64(substring("suffix", 1, min_bytes))
    cuts_df = (
        suffixes_df.drop("copies", "length")
        .withColumns(
            {"head": prefix_hash, "part": pmod(prefix_hash, lit(num_partitions))}
        )
        .repartition(blocks.tasks, "part")
        .groupBy("part")
        .applyInArrow(
            lambda partition: _find_repeats(partition, min_bytes), repeats.CUT_SCHEMA
        )
    )
    schema = f"doc_id long, n_bytes long, removed {repeats.SPANS_SQL_TYPE}, kept binary"
    return blocks.meet(
        repeats.add_duplicate_cuts(cuts_df, suffixes_df), _apply_cuts, schema
    )


def _extract_block_suffixes(
    candidate_filter: RepeatCandidateFilter, block: pa.Table
) -> Generator[Request, np.ndarray, pa.Table]:
    texts = Ragged.of_binary(block["text"])
    starts, lengths = yield from candidate_filter.suffixes(texts)
    return deduplicate_suffixes(
        block["block"][0],
        texts.values.tobytes(),
        (starts, starts + lengths),
        (starts, lengths),
        block["doc_id"].fill_null(MAX_DOC_ID).to_numpy()[texts.row_at(starts)],
        within_documents=False,
    )


def _find_repeats(partition: pa.Table, min_bytes: int) -> pa.Table:
    """Build one partition of the suffix array and return the spans matching earlier documents."""
    order, lcp = sort_suffixes(
        Ragged.of_binary(partition["suffix"]), partition["head"].to_numpy()
    )
    lengths = find_longest_earlier_matches(
        partition["doc_id"].to_numpy()[order].tolist(), lcp.tolist()
    )
    cuts = (
        partition.select(["block", "starts"])
        .take(order)
        .append_column("length", pa.array(lengths))
    )
    return cuts.filter(lengths >= min_bytes)


def _apply_cuts(block: pa.Table, cuts: pa.Table) -> pa.Table:
    texts = Ragged.of_binary(block["text"])
    removal_mask = build_removal_mask(cuts, len(texts.values))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": texts.lengths,
            "removed": mask_to_spans(Ragged(removal_mask, texts.offsets)),
            "kept": texts.where(~removal_mask).to_binary(),
        }
    )
