"""Vectorised tokenisation, word hashing and n-gram hashing for batches of UTF-8 texts."""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airstrata.llm.arrays import Ragged, mix64, hash_windows_in_chunks, concat_ranges

WHITESPACE = b" \t\n\v\f\r"

# Lookup tables that mark which byte values are part of a word.
NON_WHITESPACE_MASK = bytes(byte not in WHITESPACE for byte in range(256))
ALPHANUMERIC_MASK = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))

# Spans longer than this many bytes are rare, so they are hashed one at a time.
LONG_SPAN_THRESHOLD = 64


@dataclass(frozen=True)
class Words:
    """Word boundaries in ``data``. Text ``n`` contains words ``offsets[n]:offsets[n + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> Ragged:
        """Return a 64-bit hash of each word, or of its first ``max_bytes``, one row per text."""
        lengths = self.ends - self.starts
        if max_bytes:
            lengths = lengths.clip(max=max_bytes)
        return Ragged(hash_spans(self.data, self.starts, lengths), self.offsets)


def split_words(texts: Ragged, byte_mask: bytes = NON_WHITESPACE_MASK) -> Words:
    """Find maximal runs of bytes allowed by ``byte_mask``; by default, split on ASCII whitespace."""
    is_word_byte = np.frombuffer(texts.values.tobytes().translate(byte_mask), bool)
    is_boundary = np.ones(len(is_word_byte) + 1, bool)
    np.not_equal(is_word_byte[1:], is_word_byte[:-1], out=is_boundary[1:-1])
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
    return Words(texts.values, starts, ends, np.searchsorted(starts, texts.offsets))


def split_terms(texts: Ragged) -> Words:
    """Split texts into lowercase runs of Unicode letters and digits."""
    spaced = pc.replace_substring_regex(
        decode_utf8(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return split_words(Ragged.of_binary(pc.utf8_lower(spaced)), ALPHANUMERIC_MASK)


def ascii_lower(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return Ragged(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


def decode_utf8(texts: Ragged) -> pa.Array:
    """Decode each row as UTF-8, substituting the replacement character for invalid bytes."""
    try:
        return texts.to_binary().cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span in ``data``, computed eight bytes at a time."""
    windows = sliding_uint64_view(data)
    masks = np.array([256**size - 1 for size in range(9)], np.uint64)
    seeds = mix64(np.arange(1, LONG_SPAN_THRESHOLD + 2, dtype=np.uint64))
    hashes = windows[starts] & masks[lengths.clip(max=8)]
    hashes = mix64(hashes ^ seeds[lengths.clip(max=LONG_SPAN_THRESHOLD)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_SPAN_THRESHOLD, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = windows[starts[pending] + offset] & masks[remaining_bytes.clip(max=8)]
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        digest = blake2b(
            data[starts[span] : starts[span] + lengths[span]], digest_size=8
        )
        hashes[span] = int.from_bytes(digest.digest())
    return hashes


def hash_ngrams(symbols: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of every full sliding window of ``size`` symbols.

    Symbols are bytes or hashes. Each step combines two hashes, up to doubling the window width.
    """

    def hash_chunk(chunk: np.ndarray) -> np.ndarray:
        width = 8 if chunk.itemsize == 1 and size >= 8 else 1
        hashes = mix64(
            (sliding_uint64_view(chunk)[:-8] if width == 8 else chunk).astype(np.uint64)
        )
        while width < size:
            step = min(width, size - width)
            combined = hashes[:-step] >> np.uint64(29)
            combined ^= hashes[:-step]
            combined *= np.uint64(0x9E3779B97F4A7C15 + 2 * width)
            combined += hashes[step:]
            hashes, width = combined, width + step
        return hashes

    return hash_windows_in_chunks(hash_chunk, symbols, size)


def valid_window_mask(offsets: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the :func:`hash_ngrams` windows that do not cross a row boundary."""
    is_valid = np.ones(offsets[-1], bool)
    tail_lengths = np.diff(offsets).clip(max=size - 1)
    is_valid[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return is_valid[: max(len(is_valid) - size + 1, 0)]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each offset, including ``len(data)``, as a zero-padded uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
