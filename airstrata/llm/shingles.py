"""Word n-gram shingle sets, their MinHash sketches, and exact Jaccard similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from airstrata.llm.arrays import (
    Ragged,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    row_sums,
    runs,
    to_struct_array,
)
from airstrata.llm.words import hash_ngrams, split_words, valid_window_mask

# Number of MinHash samples per sketch. Each is the set's minimum under a different hash function.
NUM_SAMPLES = 128

SKETCH_SCHEMA = (
    "size long, digest binary, samples array<int>, high_bits long, low_bits long"
)

# Tolerance so that rounding error cannot reject a similarity exactly at the threshold.
EPSILON = 1e-9

# Number of shingle columns in each membership matrix multiplication.
COLUMNS_PER_PRODUCT = 2048


def build_shingle_sets(texts: Ragged, shingle_size: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    words = split_words(texts).hashes()
    pad_lengths = np.where(words.lengths > 0, shingle_size - words.lengths, 0).clip(
        min=0
    )
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    offsets = lengths_to_offsets(words.lengths + pad_lengths)
    hashes = mix64(
        hash_ngrams(padded, shingle_size)[valid_window_mask(offsets, shingle_size)]
    )
    shingles = Ragged(
        hashes, lengths_to_offsets((np.diff(offsets) - shingle_size + 1).clip(min=0))
    )
    for row in shingles:
        row.sort()
    is_first_occurrence = run_start_mask(hashes)
    is_first_occurrence[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return shingles.where(is_first_occurrence)


def build_sketches(sets: Ragged) -> pa.Array:
    """Build a ``SKETCH_SCHEMA`` struct per set: 128-bit digest, MinHash samples and their sign bits."""
    multipliers = mix64(np.arange(1, NUM_SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
    sample_chunks = []
    for chunk in sets.pieces(2**15):
        nonempty_rows = np.flatnonzero(chunk.lengths)
        min_hashes = np.zeros((len(chunk), NUM_SAMPLES), np.uint64)
        starts = chunk.offsets[nonempty_rows]
        min_hashes[nonempty_rows] = np.transpose(
            [np.minimum.reduceat(chunk.values * x, starts) for x in multipliers]
        )
        sample_chunks.append(mix64(min_hashes).astype(np.int32))
    samples = np.concatenate(sample_chunks)
    sign_bits = np.packbits(samples < 0, axis=1).view(np.int64)
    sums = np.stack(
        [row_sums(x, sets.offsets) for x in (sets.values, mix64(sets.values))], axis=1
    )
    row_offsets = np.arange(len(sets) + 1)
    return to_struct_array(
        size=sets.lengths,
        digest=Ragged(sums.ravel(), 2 * row_offsets).to_binary(),
        samples=Ragged(samples.ravel(), NUM_SAMPLES * row_offsets).to_lists(),
        high_bits=sign_bits[:, 0].copy(),
        low_bits=sign_bits[:, 1].copy(),
    )


def are_similar(left: Ragged, right: Ragged, threshold: float) -> np.ndarray:
    """Return whether each row-aligned pair of sets meets the Jaccard similarity threshold."""
    intersection_sizes = [
        len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(left, right)
    ]
    return _meets_jaccard_threshold(
        np.array(intersection_sizes), left.lengths + right.lengths, threshold
    )


def similarity_matrix(left: Ragged, right: Ragged, threshold: float) -> np.ndarray:
    """Return a boolean matrix of the set pairs that meet the threshold, excluding self-pairs.

    Intersection sizes are a product of membership matrices, restricted to shared shingles.
    """
    if left is right:
        sorted_values = np.sort(left.values)
        starts, set_counts = runs(sorted_values)
        columns = sorted_values[starts[set_counts > 1]]
    else:
        sorted_sides = (np.sort(side.values) for side in (left, right))
        columns = np.intersect1d(
            *(side[run_start_mask(side)] for side in sorted_sides), assume_unique=True
        )

    intersection_sizes = np.zeros((len(left), len(right)))
    for left_matrix, right_matrix in zip(
        _iter_membership_matrices(left, columns),
        _iter_membership_matrices(right, columns),
    ):
        intersection_sizes += left_matrix @ right_matrix.T
    if left is right:
        np.fill_diagonal(intersection_sizes, 0)
    return _meets_jaccard_threshold(
        intersection_sizes, left.lengths[:, None] + right.lengths, threshold
    )


def _iter_membership_matrices(
    sets: Ragged, columns: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the set membership matrix over the sorted ``columns``, one column chunk at a time."""
    order = np.argsort(sets.values)
    values = sets.values[order]
    row_indices = sets.rows()[order]
    for start in range(0, len(columns), COLUMNS_PER_PRODUCT):
        chunk = columns[start : start + COLUMNS_PER_PRODUCT]
        value_slice = slice(
            values.searchsorted(chunk[0]), values.searchsorted(chunk[-1], side="right")
        )
        column_indices = chunk.searchsorted(values[value_slice])
        is_member = chunk[column_indices] == values[value_slice]
        matrix = np.zeros((len(sets), len(chunk)), np.float32)
        matrix[row_indices[value_slice][is_member], column_indices[is_member]] = 1
        yield matrix


def _meets_jaccard_threshold(
    intersection_sizes: np.ndarray, size_sums: np.ndarray, threshold: float
) -> np.ndarray:
    return intersection_sizes >= threshold * (size_sums - intersection_sizes) - EPSILON
