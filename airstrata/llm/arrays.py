"""Numpy helpers for the work that a task does on its own rows."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# So many 64-bit numbers, and a few arrays made from them, stay in a processor's cache.
CACHE_CHUNK_SIZE = 15_000


@dataclass(frozen=True)
class Ragged:
    """Rows of unequal length in one array: row ``n`` is ``values[offsets[n]:offsets[n + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """View the bytes of a string or binary column as numbers. A null is an empty row."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, bounds, data = column.buffers()
        offsets = np.frombuffer(bounds, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Take over a column of lists of numbers. A null list is an empty row."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls(
            column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[row] for row in range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """The row of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """The rows of the values at ``positions``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def take(self, rows: np.ndarray) -> "Ragged":
        """The given rows, in the given order."""
        lengths = self.lengths[rows]
        return Ragged(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, keep: np.ndarray) -> "Ragged":
        """The same rows with only the values that ``keep`` marks."""
        return Ragged(
            self.values[keep], lengths_to_offsets(row_sums(keep, self.offsets))
        )

    def pieces(self, size: int) -> Iterator["Ragged"]:
        """Cut between rows, into at least one piece of about ``size`` values each."""
        cuts = np.flatnonzero(np.diff(self.offsets[:-1] // size)) + 1
        for first, last in zip([0, *cuts], [*cuts, len(self)]):
            offsets = self.offsets[first : last + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_binary(self) -> pa.Array:
        """Each row's values as bytes."""
        bounds = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        buffers = [None, bounds, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Each row's values as a list."""
        return to_list_array(pa.array(self.values), self.offsets)


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Cut ``values`` into a column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Put equally long arrays side by side in a column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths begin, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in all the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row as a 64-bit number; 0 for an empty row."""
    sums = np.zeros(
        len(offsets) - 1, {"f": "f8", "u": "u8"}.get(values.dtype.kind, "i8")
    )
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Mark the first of each run of equal values."""
    marks = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=marks[1:])
    return marks


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal values."""
    bounds = np.concatenate([run_start_mask(values), [True]]).nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Each value once, in order. For integers this is much faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def hash_windows_in_chunks(
    function: Callable[[np.ndarray], np.ndarray], values: np.ndarray, size: int
) -> np.ndarray:
    """Apply a ``function`` that gives a hash per window of ``size``, to cache-sized slices."""
    results = np.empty(max(len(values) - size + 1, 0), np.uint64)
    for start in range(0, len(results), CACHE_CHUNK_SIZE):
        end = start + CACHE_CHUNK_SIZE
        results[start:end] = function(values[start : end + size - 1])
    return results


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one-to-one, with the finalizer of SplitMix64."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """The probabilities that these log-odds stand for, without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def find(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return where ``hashes`` holds one of the sorted ``keys``, and which key it is.

    A table of the keys' low bits turns most strangers away before the binary search.
    """
    mask = np.uint64((1 << (64 * len(keys)).bit_length()) - 1)
    taken = np.zeros(int(mask) + 1, bool)
    taken[(keys & mask).view(np.int64)] = True
    likely = np.flatnonzero(taken[(hashes & mask).view(np.int64)])
    which = np.searchsorted(keys, hashes[likely]).clip(max=len(keys) - 1)
    found = keys[which] == hashes[likely]
    return likely[found], which[found]
