"""Sort suffixes with a mergesort whose comparisons take logarithmic time.

Polynomial prefix hashes test substring equality in constant time, so a binary search finds the
first mismatch between two suffixes. A hash collision could overestimate their common prefix, so the
result is verified against the bytes, and any bucket that fails is re-sorted with a different base.
"""

import numpy as np

from airstrata.llm.arrays import Ragged, concat_ranges, runs

MERSENNE_PRIME = 2**31 - 1


class PrefixHashes:
    """Compares the rows of ``suffixes`` using their hashes modulo a ``prime`` below 2 ** 31."""

    def __init__(self, suffixes: Ragged, base: int, prime: int):
        self._data = np.append(suffixes.values, np.uint8(0))
        self._starts = suffixes.offsets[:-1]
        self._lengths = suffixes.lengths
        self._prime = prime
        self._powers = np.ones(len(self._data), np.int64)
        n_computed = 1
        while n_computed < len(self._powers):
            next_powers = self._powers[n_computed : 2 * n_computed]
            next_powers[:] = (
                self._powers[: len(next_powers)] * pow(base, n_computed, prime) % prime
            )
            n_computed *= 2
        self._sums = np.zeros(len(self._data), np.int64)
        np.multiply(self._powers[:-1], suffixes.values, out=self._sums[1:])
        self._sums %= prime
        np.cumsum(self._sums, out=self._sums)
        self._sums %= prime

    def common_extensions(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP of rows ``a[n]`` and ``b[n]``; rare collisions can only overestimate it."""
        low = np.zeros(len(a), np.int64)
        high = np.minimum(self._lengths[a], self._lengths[b])
        pending = np.arange(len(a))
        # Most suffixes match to the end, so probe the full length first.
        probe = high.copy()
        while len(pending):
            is_equal = self._equal(
                self._starts[a[pending]], self._starts[b[pending]], probe
            )
            low[pending[is_equal]], high[pending[~is_equal]] = (
                probe[is_equal],
                probe[~is_equal] - 1,
            )
            pending = pending[low[pending] < high[pending]]
            probe = (low[pending] + high[pending] + 1) // 2
        return low

    def precedes(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return whether ``a[n]`` sorts strictly before ``b[n]``, given their ``lcp``."""
        a_bytes, b_bytes = (self._data[self._starts[rows] + lcp] for rows in (a, b))
        return (lcp < self._lengths[b]) & (
            (lcp == self._lengths[a]) | (a_bytes < b_bytes)
        )

    def _equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        a_hashes, b_hashes = (
            self._sums[start + length] - self._sums[start] for start in (a, b)
        )
        return (
            a_hashes * self._powers[b] - b_hashes * self._powers[a]
        ) % self._prime == 0


def sort_suffixes(
    suffixes: Ragged, buckets: np.ndarray, prime: int = MERSENNE_PRIME
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices sorted by (bucket, bytes), and each row's LCP with the previous row.

    The first row of a bucket has an LCP of 0. Both results are exact even if hashes collide.
    """
    order = np.argsort(buckets, kind="stable")
    lcp = np.zeros(len(buckets), np.int64)
    starts, sizes = runs(buckets[order])
    data = suffixes.values.tobytes()
    rng = np.random.default_rng(0)
    while len(starts):
        hashes = PrefixHashes(suffixes, int(rng.integers(2, prime - 1)), prime)
        positions = concat_ranges(starts, sizes)
        order[positions] = _mergesort(order[positions], sizes, hashes)

        successor_positions = concat_ranges(starts + 1, sizes - 1)
        a = order[successor_positions - 1]
        b = order[successor_positions]
        lcp[successor_positions] = pair_lcp = hashes.common_extensions(a, b)
        pairs = zip(
            suffixes.offsets[a].tolist(),
            suffixes.offsets[b].tolist(),
            pair_lcp.tolist(),
        )
        has_collision = np.fromiter(
            (data[x : x + n] != data[y : y + n] for x, y, n in pairs), bool
        )
        invalid_positions = successor_positions[
            has_collision | hashes.precedes(b, a, pair_lcp)
        ]
        failed_buckets = np.unique(starts.searchsorted(invalid_positions) - 1)
        starts = starts[failed_buckets]
        sizes = sizes[failed_buckets]
    return order, lcp


def _mergesort(rows: np.ndarray, sizes: np.ndarray, hashes: PrefixHashes) -> np.ndarray:
    """Sort consecutive buckets of the given ``sizes`` bottom-up, merging one run width per pass.

    For each row of a left run, a binary search counts the rows of the right run that precede it.
    The rows of the right run then fill the remaining positions.
    """
    pos = concat_ranges(np.zeros_like(sizes), sizes)
    bucket_size = np.repeat(sizes, sizes)
    width = 1
    while width < sizes.max():
        right_offset = width - pos % width
        left = np.flatnonzero(
            (pos // width % 2 == 0) & (pos + right_offset < bucket_size)
        )
        right_starts = left + right_offset[left]
        low = np.zeros_like(left)
        high = (bucket_size - pos - right_offset)[left].clip(max=width)
        pending = np.arange(len(left))
        while len(pending):
            mid = (low[pending] + high[pending]) // 2
            a = rows[right_starts[pending] + mid]
            b = rows[left[pending]]
            is_less = hashes.precedes(a, b, hashes.common_extensions(a, b))
            low[pending[is_less]], high[pending[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            pending = pending[low[pending] < high[pending]]

        # The running maximum keeps this a permutation even if a hash collision corrupts a search.
        targets = left + np.maximum.accumulate(right_starts + low) - right_starts
        merged = np.empty_like(rows)
        is_free = np.ones(len(rows), bool)
        merged[targets], is_free[targets] = rows[left], False
        merged[is_free] = np.delete(rows, left)
        rows, width = merged, 2 * width
    return rows
