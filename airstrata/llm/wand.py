"""A BM25 inverted index that evaluates batches of threshold queries using block-max WAND.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (SIGIR 2011). Cursors
for all queries are stored in one array, and each iteration advances every query by one step.
"""

from dataclasses import dataclass

import numpy as np

from airstrata.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    runs,
    sorted_distinct,
)

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

POSTINGS_PER_BLOCK = 16

# An item's lowest-weight terms, up to this fraction of the threshold, are assumed to match every
# query. These are the most frequent words, so this eliminates most cursors without losing recall.
ASSUMED_PRESENT_FRACTION = 0.3

# Tolerance for rounding error in the score bounds, which are sums of doubles.
EPSILON = 1e-6


@dataclass(frozen=True)
class CollectionStats:
    """BM25 statistics for the full collection. An index may hold only a subset of its items."""

    items: int
    mean_length: float
    terms: np.ndarray
    items_with_term: np.ndarray


class Bm25Index:
    """Index for finding items that score at least ``threshold`` times their self-match score.

    ``items`` has one row of term hashes per item. Every hash must be in the sorted
    ``collection.terms``.
    """

    def __init__(self, items: Ragged, collection: CollectionStats, threshold: float):
        self.terms = collection.terms
        occurrences = np.sort(
            items.rows() << 32 | self.terms.searchsorted(items.values)
        )
        starts, term_freq = runs(occurrences)
        item = occurrences[starts] >> 32
        term = occurrences[starts] & 0xFFFFFFFF
        offsets = np.searchsorted(item, np.arange(len(items) + 1))

        doc_freq = collection.items_with_term[term]
        idf = np.log1p((collection.items - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * items.lengths[item] / collection.mean_length)
        weight = idf * term_freq * (K1 + 1) / (term_freq + length_norm)
        weight /= row_sums(weight, offsets)[item]
        self._item_terms = Ragged(self.terms[term], offsets)
        self._item_shares = Ragged(weight, offsets)

        weight_order = np.lexsort([weight, item])
        is_pruned = np.zeros(len(weight), bool)
        cumulative_weight = np.cumsum(weight[weight_order]) - item
        is_pruned[weight_order] = (
            cumulative_weight < ASSUMED_PRESENT_FRACTION * threshold
        )
        impact = weight / (threshold - row_sums(weight * is_pruned, offsets))[item]
        self._post(item[~is_pruned], term[~is_pruned], impact[~is_pruned])

    def _post(self, item: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Build the posting lists. Impacts are scaled so that an item qualifies at a sum of 1.

        Postings are numbered in item order, so sorting a query's cursors orders them by item.
        """
        self._item, self._term, self._impact = item, term, impact
        self._by_term = np.lexsort([item, term])
        keys = (term << 32 | item)[self._by_term]
        starts, sizes = runs(keys >> 32)
        list_positions = concat_ranges(np.zeros_like(starts), sizes)
        block_starts = np.flatnonzero(list_positions % POSTINGS_PER_BLOCK == 0)
        sentinel = np.iinfo(np.int64).max
        self._keys = np.append(keys, sentinel)
        self._block_keys = np.append(np.maximum.reduceat(keys, block_starts), sentinel)
        self._block_max = np.append(
            np.maximum.reduceat(impact[self._by_term], block_starts), 0
        )
        term_max = np.zeros(len(self.terms))
        np.maximum.at(term_max, term, impact)
        self._list_max = term_max[term]
        self._first_posting = np.full(len(self.terms), -1)
        self._first_posting[keys[starts] >> 32] = self._by_term[starts]

    def score(self, item: int, query: np.ndarray) -> float:
        """Return an item's BM25 score for the ``query`` hashes, divided by its self-match score."""
        return float(
            self._item_shares[item][np.isin(self._item_terms[item], query)].sum()
        )

    def candidates(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return all (query, item) pairs whose score may reach the threshold.

        The inputs are parallel arrays: query ``query_ids[n]`` contains ``self.terms[term_ids[n]]``.
        """
        postings = self._first_posting[term_ids]
        cursors = sorted_distinct((query_ids << 32 | postings)[postings >= 0])
        candidate_pairs = []
        while True:
            cursors, starts, sizes, pivot = self._with_pivots(cursors)
            if not len(cursors):
                return candidate_pairs
            posting = cursors & 0xFFFFFFFF
            item = self._item[posting]
            up_to_pivot = item <= np.repeat(pivot, sizes)
            counts = np.add.reduceat(up_to_pivot, starts, dtype=np.int64)
            prefix_starts = lengths_to_offsets(counts)[:-1]
            term = self._term[posting[up_to_pivot]]

            block = self._block_keys.searchsorted(term << 32 | np.repeat(pivot, counts))
            block_end = self._block_keys[block] - (term << 32)
            block_max = np.where(block_end >> 32 == 0, self._block_max[block], 0)
            can_qualify = np.add.reduceat(block_max, prefix_starts) >= 1 - EPSILON
            is_aligned = can_qualify & (item[starts] == pivot)
            scores = np.add.reduceat(self._impact[posting[up_to_pivot]], prefix_starts)
            is_hit = is_aligned & (scores >= 1 - EPSILON)
            candidate_pairs += zip(
                (cursors[starts[is_hit]] >> 32).tolist(), pivot[is_hit].tolist()
            )

            # If the block-max bound is below the threshold, no item can qualify until a block ends
            # or the next posting list's cursor is reached.
            next_item = np.minimum.reduceat(np.where(up_to_pivot, 2**31, item), starts)
            skip_target = (
                np.minimum(np.minimum.reduceat(block_end, prefix_starts), next_item - 1)
                + 1
            )
            target = np.repeat(
                np.where(can_qualify, pivot + is_aligned, skip_target), counts
            )
            advanced = self._advanced(cursors[up_to_pivot], term, target)
            cursors = np.sort(np.concatenate([cursors[~up_to_pivot], advanced]))

    def _with_pivots(self, cursors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find each query's pivot, dropping queries that have none.

        The pivot is the first item at which the summed posting list maxima reach the threshold.
        """
        starts, sizes = runs(cursors >> 32)
        cumulative_bounds = np.append(
            0, np.cumsum(self._list_max[cursors & 0xFFFFFFFF])
        )
        pivots = (
            cumulative_bounds.searchsorted(cumulative_bounds[starts] + 1 - EPSILON) - 1
        )
        has_pivot = pivots < starts + sizes
        pivot_items = self._item[cursors[pivots[has_pivot]] & 0xFFFFFFFF]
        cursors = cursors[np.repeat(has_pivot, sizes)]
        sizes = sizes[has_pivot]
        return cursors, lengths_to_offsets(sizes)[:-1], sizes, pivot_items

    def _advanced(
        self, cursors: np.ndarray, term: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        """Advance cursors to the first item at or after ``target``, dropping exhausted cursors."""
        positions = self._keys.searchsorted(term << 32 | target)
        has_next = self._keys[positions] >> 32 == term
        return cursors[has_next] >> 32 << 32 | self._by_term[positions[has_next]]
