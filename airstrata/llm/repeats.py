"""Select the candidate suffixes at which repeats start, so that only those need to be indexed.

Most windows in a corpus are unique. Most of the rest are always preceded by the same symbol, so any
repeat containing them starts further left. That leaves the left-maximal suffixes. Each is needed
only up to the start of the next, so their total length barely exceeds that of the repeated text.

Three aggregations over hash keys find them. The first two use anchors (minimizers): the smallest
k-gram of a window, shared by equal windows and by long runs of adjacent windows (Schleimer et al.,
"Winnowing", SIGMOD 2003).

1. Count each anchor. If it is unique, so are all of its windows.
2. Compare each anchor's run, including the preceding symbol, across occurrences. If they are all
   identical, no repeat starts in that run.
3. For each window in the remaining runs, check whether it repeats with different preceding symbols.

Hashes only select candidates; the index compares the actual text, so there are no false removals.
Key collisions only add extra candidates. Missing a repeat would require a 63-bit collision between
two contexts of the same key.
"""

from collections import defaultdict
from collections.abc import Generator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airstrata.llm.arrays import (
    Ragged,
    run_start_mask,
    to_list_array,
    mix64,
    hash_windows_in_chunks,
    concat_ranges,
    to_struct_array,
)
from airstrata.llm.blocks import Request, KeyedAggregation, group_keys
from airstrata.llm.words import hash_ngrams, valid_window_mask

# Hot-key threshold. A lookup returns 0 for a unique key, otherwise its frequency level: 1, plus one
# for each doubling of its count starting at CROWD. A suffix ends where the level changes, so those
# that start with a high-frequency window are all prefixes of one text, and each block emits few.
CROWD = 4096
VARIED_CONTEXT = 0x80

# Sentinel contexts for multiple distinct contexts and for the start of a document, respectively.
SEVERAL, NOTHING = 0, 1

MAX_COUNT = 255

# One row per distinct suffix in a block, with its length in symbols. ``starts`` holds its block
# positions in document ``doc_id``, and ``copies`` holds the positions of later duplicates.
SUFFIX_SCHEMA = "block int, doc_id long, length int, starts array<int>, copies array<int>, suffix binary"

# Spans to remove from a block: ``length`` symbols from each position in ``starts``.
CUT_SCHEMA = "block int, starts array<int>, length int"

SPANS_SQL_TYPE = "array<struct<start:long, length:long>>"


@dataclass(frozen=True)
class RepeatCandidateFilter:
    """Finds the suffixes that can start a repeat of ``window`` symbols of type ``symbol``."""

    window: int
    symbol: type

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError("A repeat must be at least two symbols long")

    def tallies(self) -> list[KeyedAggregation]:
        """Return the three aggregations in order. The byte preceding a window is sent unhashed."""
        preceding_dtype = np.uint16 if self.symbol is np.uint8 else np.uint64
        return [
            KeyedAggregation(
                np.uint32,
                {"counts": np.uint8, "contexts": context_dtype},
                np.uint8,
                _combine,
            )
            for context_dtype in (np.uint8, np.uint64, preceding_dtype)
        ]

    def suffixes(
        self, texts: Ragged
    ) -> Generator[Request, np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Run the aggregations on a block; return its candidate suffix positions and lengths."""
        gram_size = self.window // 2 + 1
        gram_hashes = hash_ngrams(texts.values, gram_size)
        is_doc_start = np.zeros(len(texts.values) + 1, bool)
        is_doc_start[texts.offsets] = True
        starts, sizes, anchors = _find_anchor_runs(
            gram_hashes, self.window - gram_size + 1, texts.offsets, self.window
        )

        run_statuses = yield from _lookup_keys(
            mix64(anchors), np.full(len(anchors), NOTHING, np.uint8)
        )
        starts, sizes, anchors = (
            column[run_statuses > 0] for column in (starts, sizes, anchors)
        )

        span_starts = starts - ~is_doc_start[starts]
        span_ends = starts + sizes + self.window - 1
        contexts = _hash_gram_spans(
            gram_hashes,
            gram_size,
            span_starts,
            span_ends,
            2 * self.window - gram_size + 1,
        )
        contexts = mix64(contexts + is_doc_start[starts]) | np.uint64(2)
        run_statuses = yield from _lookup_keys(mix64(~anchors), contexts)
        statuses = np.zeros(len(is_doc_start), np.uint8)
        statuses[concat_ranges(starts, sizes)] = np.repeat(run_statuses, sizes)

        positions = np.flatnonzero(statuses >= VARIED_CONTEXT)
        preceding = texts.values[positions - 1].astype(np.uint64)
        preceding = (
            preceding + np.uint64(2)
            if self.symbol is np.uint8
            else preceding | np.uint64(2)
        )
        preceding[is_doc_start[positions]] = NOTHING
        keys = _hash_gram_spans(
            gram_hashes, gram_size, positions, positions + self.window, self.window
        )
        statuses[positions] = yield from _lookup_keys(keys, preceding)

        boundaries = np.flatnonzero(
            run_start_mask(statuses % VARIED_CONTEXT) | (statuses >= VARIED_CONTEXT)
        )
        is_repeated = statuses[boundaries[:-1]] > 0
        return (
            boundaries[:-1][is_repeated],
            np.diff(boundaries)[is_repeated] + self.window - 1,
        )


def deduplicate_suffixes(
    block: pa.Scalar,
    data: bytes,
    byte_spans: tuple[np.ndarray, np.ndarray],
    symbol_spans: tuple[np.ndarray, np.ndarray],
    doc_ids: np.ndarray,
    *,
    within_documents: bool,
) -> pa.Table:
    """Deduplicate a block's suffixes into ``SUFFIX_SCHEMA`` rows.

    ``byte_spans`` is (starts, ends) in ``data``; ``symbol_spans`` is (starts, lengths) in symbols.
    A repeat in the same document counts as a duplicate only if ``within_documents`` is true.
    """
    indices_by_suffix = defaultdict(list)
    for index, (start, end) in enumerate(zip(*byte_spans)):
        indices_by_suffix[data[start:end]].append(index)
    groups = Ragged.of_lists(pa.array(indices_by_suffix.values(), pa.list_(pa.int32())))
    first_indices = groups.values[groups.offsets[:-1]]
    starts, lengths = symbol_spans
    order_keys = starts if within_documents else doc_ids
    is_duplicate = order_keys[groups.values] > np.repeat(
        order_keys[first_indices], groups.lengths
    )
    positions = Ragged(starts[groups.values].astype(np.int32), groups.offsets)
    return pa.table(
        {
            "block": pa.repeat(block, len(first_indices)),
            "doc_id": doc_ids[first_indices],
            "length": lengths[first_indices].astype(np.int32),
            "starts": positions.where(~is_duplicate).to_lists(),
            "copies": positions.where(is_duplicate).to_lists(),
            "suffix": pa.array(indices_by_suffix.keys(), pa.binary()),
        }
    )


def add_duplicate_cuts(cuts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Union the index's ``CUT_SCHEMA`` rows with cuts for the duplicates that were not indexed."""
    duplicates = suffixes.where(F.size("copies") > 0)
    return cuts.unionByName(
        duplicates.select("block", col("copies").alias("starts"), "length")
    )


def build_removal_mask(cuts: pa.Table, size: int) -> np.ndarray:
    """Return a mask of which of a block's ``size`` symbols its ``CUT_SCHEMA`` rows cover."""
    starts = Ragged.of_lists(cuts["starts"])
    max_ends = np.zeros(size, np.int32)
    ends = starts.values + np.repeat(cuts["length"].to_numpy(), starts.lengths)
    np.maximum.at(max_ends, starts.values, ends)
    return np.maximum.accumulate(max_ends) > np.arange(size, dtype=np.int32)


def mask_to_spans(removed: Ragged) -> pa.Array:
    """Return the maximal runs of true values in each row, as ``SPANS_SQL_TYPE``."""
    is_boundary = np.append(run_start_mask(removed.values), True)
    is_boundary[removed.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_removed = removed.values[boundaries[:-1]]
    starts = boundaries[:-1][is_removed]
    lengths = np.diff(boundaries)[is_removed]
    spans = to_struct_array(
        start=starts - removed.offsets[removed.row_at(starts)], length=lengths
    )
    return to_list_array(spans, np.searchsorted(starts, removed.offsets))


def find_longest_earlier_matches(order_keys: list, lcp: list[int]) -> np.ndarray:
    """Return each suffix array entry's maximum LCP with any entry that has a smaller order key.

    This is the depth of the deepest LCP interval containing both. ``lcp[n]`` is the common prefix
    length of entries n - 1 and n. The best match is the nearest earlier entry on either side.
    """

    def scan_depths(order_keys: list, lcp: list[int]) -> list[int]:
        depths, stack = [], []
        for order_key, depth in zip(order_keys, lcp):
            while stack and stack[-1][0] >= order_key:
                depth = min(depth, stack.pop()[1])
            depths.append(depth if stack else 0)
            stack.append((order_key, depth))
        return depths

    right_depths = scan_depths(order_keys[::-1], [0, *lcp[:0:-1]])[::-1]
    return np.maximum(scan_depths(order_keys, lcp), right_depths).astype(np.int32)


def _find_anchor_runs(
    gram_hashes: np.ndarray,
    grams_per_window: int,
    offsets: np.ndarray,
    window_size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor hash of each run of windows sharing an anchor."""

    def compute_rolling_min(chunk: np.ndarray) -> np.ndarray:
        width = 1
        while width < grams_per_window:
            step = min(width, grams_per_window - width)
            chunk = np.minimum(chunk[:-step], chunk[step:])
            width = width + step
        return chunk

    min_hashes = hash_windows_in_chunks(
        compute_rolling_min, gram_hashes, grams_per_window
    )
    is_valid = valid_window_mask(offsets, window_size)
    is_boundary = run_start_mask(min_hashes) | run_start_mask(is_valid)
    is_boundary[1:] |= (gram_hashes[: len(min_hashes)] == min_hashes)[:-1]
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[is_valid[boundaries]]
    sizes = np.diff(boundaries, append=len(min_hashes))[is_valid[boundaries]]
    return starts, sizes, min_hashes[starts]


def _hash_gram_spans(
    gram_hashes: np.ndarray,
    gram_size: int,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
    longest: int,
) -> np.ndarray:
    """Hash spans of up to ``longest`` symbols by combining the k-gram hashes that cover them."""
    hashes = mix64((span_ends - span_starts).astype(np.uint64))
    for offset in range(0, longest, gram_size):
        hashes = mix64(
            hashes
            + gram_hashes[np.minimum(span_starts + offset, span_ends - gram_size)]
        )
    return hashes


def _lookup_keys(
    keys: np.ndarray, contexts: np.ndarray
) -> Generator[Request, np.ndarray, np.ndarray]:
    """Yield a block's pre-aggregated distinct keys, and return the response for each occurrence."""
    order, starts, group_ids = group_keys(keys)
    counts = np.diff(starts, append=len(keys)).clip(max=MAX_COUNT)
    fields = {"counts": counts, "contexts": _merge_contexts(contexts[order], starts)}
    response = yield keys[order[starts]], fields
    return response[group_ids]


def _combine(
    starts: np.ndarray, counts: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    totals = np.add.reduceat(
        np.where(counts == MAX_COUNT, np.int64(CROWD), counts), starts
    )
    level = 1 + np.frexp(totals // CROWD)[1]
    return np.where(
        totals > 1,
        level + VARIED_CONTEXT * (_merge_contexts(contexts, starts) == SEVERAL),
        0,
    )


def _merge_contexts(contexts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return each key's context, or ``SEVERAL`` if its contexts differ."""
    min_contexts = np.minimum.reduceat(contexts, starts)
    return np.where(
        min_contexts == np.maximum.reduceat(contexts, starts), min_contexts, SEVERAL
    )
