"""Vectorized byte-level BPE encoding and decoding.

Tokenizer libraries encode one word at a time. Here each task deduplicates the words in its part of
the corpus and applies the merges once, in rank order, as in training. An inverted index tracks the
positions of each pair, so a merge updates only those positions and their neighbours. The token ids
match ``tiktoken``, and no shuffle is needed.
"""

import heapq
from base64 import b64decode
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from airstrata.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    row_sums,
    runs,
    sorted_distinct,
    to_struct_array,
)
from airstrata.llm.frames import get_block_bytes, map_texts, with_struct_fields
from airstrata.llm.words import WHITESPACE, decode_utf8

# GPT-2 pre-tokenization pattern. Tokens merge only within the words it produces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of whitespace characters.
WHITESPACE_LEAD_BYTES = WHITESPACE + b"\xc2\xe1\xe2\xe3"

# Marks a missing token or merge. Greater than every valid rank.
SENTINEL = np.iinfo(np.int32).max

# The table of distinct words is much smaller than the source text, so it can cover several blocks.
BLOCKS_PER_REPLAY = 3

# Number of words or tokens to expand per batch.
EXPANSION_CHUNK_SIZE = 2**17


class Vocabulary:
    """BPE vocabulary of ranked byte strings. A rank is both the token id and its merge priority.

    ``pattern`` must start a new word at the last space before non-whitespace text, as all common
    pre-tokenization patterns do.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"The vocabulary has no token for the byte {missing[0]}")
        self.pattern = pattern
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        pairs, merged_ids = zip(*sorted(merges), (SENTINEL << 32 | SENTINEL, SENTINEL))
        self._pairs = np.array(pairs, np.int64)
        self._results = np.array(merged_ids, np.int32)

    @classmethod
    def from_tiktoken(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a tiktoken file with one base64-encoded token and its rank per line."""
        entries = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({b64decode(token): int(rank) for token, _, rank in entries}, pattern)

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merged token id for each pair, or ``SENTINEL`` if the pair has no merge."""
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._results[indices], SENTINEL)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column with the full encoding of ``text``, without special tokens.

    Null or empty text produces no tokens, and invalid UTF-8 is treated as U+FFFD. Ties between
    pairs in a word merge leftmost first. Each row is encoded independently, regardless of id,
    length or duplicates. Other columns are preserved, but an existing ``token_ids`` is overwritten.
    """
    batch_bytes = BLOCKS_PER_REPLAY * get_block_bytes(docs)
    ids = map_texts(
        lambda texts: encode_texts(texts, vocabulary).to_lists(),
        "array<int>",
        batch_bytes,
    )
    return docs.withColumn("token_ids", ids)


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like :func:`encode`, but also add ``round_trips``: whether the ids decode to the input bytes."""

    def encode_and_verify_batch(texts: Ragged) -> pa.Array:
        ids = encode_texts(texts, vocabulary)
        round_trips = pc.equal(decode_ids(ids, vocabulary), texts.to_binary())
        return to_struct_array(token_ids=ids.to_lists(), round_trips=round_trips)

    batch_bytes = BLOCKS_PER_REPLAY * get_block_bytes(docs)
    return with_struct_fields(
        docs,
        map_texts(
            encode_and_verify_batch,
            "token_ids array<int>, round_trips boolean",
            batch_bytes,
        ),
    )


def decode_column(token_ids: str | Column, vocabulary: Vocabulary) -> Column:
    """Decode a column of token id arrays to bytes.

    A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    Use this on materialized ids: Spark recomputes the encoding for each Python UDF applied
    directly to the output of :func:`encode`.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return decode_ids(Ragged.of_lists(ids), vocabulary)

    return arrow_udf(decode_batch, "binary")(token_ids)


def decode_ids(ids: Ragged, vocabulary: Vocabulary) -> pa.Array:
    """Decode each row of token ids to bytes, or to null if any id is out of vocabulary."""
    tokens = vocabulary.tokens
    is_known = (ids.values >= 0) & (ids.values < len(tokens))
    safe_ids = Ragged(
        np.where(is_known, ids.values, 0).astype(np.int32, copy=False), ids.offsets
    )
    is_known &= tokens.is_valid().take(safe_ids.values).to_numpy(zero_copy_only=False)
    has_unknown = np.zeros(len(ids), bool)
    has_unknown[ids.row_at(np.flatnonzero(~is_known))] = True
    return pc.if_else(
        has_unknown,
        None,
        _dictionary_decode(safe_ids, Ragged.of_binary(tokens)).to_binary(),
    )


def encode_texts(texts: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Encode each distinct word in ``texts`` once, then assemble the token ids of each text."""
    texts_as_chunks, chunks = _build_chunk_table(texts)
    chunks_as_words, words = _build_word_table(chunks, vocabulary.pattern)
    words_as_tokens = _apply_merges(_initialize_tokens(words, vocabulary), vocabulary)
    return _dictionary_decode(
        texts_as_chunks, _dictionary_decode(chunks_as_words, words_as_tokens)
    )


def _build_chunk_table(texts: Ragged) -> tuple[Ragged, Ragged]:
    """Split at guaranteed word boundaries so that the slow regex runs only on distinct chunks."""
    spaces = np.flatnonzero(texts.values[:-1] == ord(" "))
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[spaces] = ~np.isin(
        texts.values[1:][spaces], list(WHITESPACE_LEAD_BYTES)
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        Ragged(texts.values, boundaries).to_binary(),
        boundaries.searchsorted(texts.offsets),
    )


def _build_word_table(chunks: Ragged, pattern: str) -> tuple[Ragged, Ragged]:
    split = regex.compile(pattern).findall
    words, counts = [], []
    for batch in chunks.pieces(EXPANSION_CHUNK_SIZE):
        matches = [
            split(chunk, concurrent=False)
            for chunk in decode_utf8(batch).to_numpy(False)
        ]
        words.append(pa.array(list(chain.from_iterable(matches)), pa.binary()))
        counts.append(np.fromiter(map(len, matches), np.int64))
    return _dictionary_encode(
        pa.concat_arrays(words), lengths_to_offsets(np.concatenate(counts))
    )


def _dictionary_encode(values: pa.Array, offsets: np.ndarray) -> tuple[Ragged, Ragged]:
    """Dictionary-encode ``values``, returning rows of indices and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return Ragged(encoded.indices.to_numpy(), offsets), Ragged.of_binary(
        encoded.dictionary
    )


def _initialize_tokens(words: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Map in-vocabulary words to a single token and all other words to one token per byte."""
    word_ids = (
        pc.index_in(words.to_binary(), vocabulary.tokens).fill_null(SENTINEL).to_numpy()
    )
    tokens = vocabulary.byte_ids[words.values]
    mask = np.repeat(word_ids == SENTINEL, words.lengths)
    word_starts = words.offsets[:-1][word_ids != SENTINEL]
    tokens[word_starts], mask[word_starts] = word_ids[word_ids != SENTINEL], True
    return Ragged(tokens, words.offsets).where(mask)


class _PairIndex:
    """Inverted index from merge rank to pair positions, popped by rank. Entries may be stale."""

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._merges: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._merges)

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        entries = np.sort(ranks.astype(np.int64) << 32 | positions)
        entries = entries[: entries.searchsorted(SENTINEL << 32)]
        positions = entries.astype(np.int32)
        ranks = entries >> 32
        starts, sizes = runs(ranks)
        for rank, start, size in zip(
            ranks[starts].tolist(), starts.tolist(), sizes.tolist()
        ):
            if rank not in self._positions:
                heapq.heappush(self._merges, rank)
            self._positions.setdefault(rank, []).append(positions[start : start + size])

    def pop(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._merges)
        return rank, np.concatenate(self._positions.pop(rank))


def _apply_merges(words: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Apply all BPE merges, treating each word as a doubly linked list bounded by ``null_pos``."""
    null_pos = len(words.values)
    tokens = np.append(words.values, np.int32(SENTINEL))
    prev_pos = np.arange(-1, null_pos, dtype=np.int32)
    next_pos = np.arange(1, null_pos + 2, dtype=np.int32)
    prev_pos[words.offsets[:-1]] = next_pos[words.offsets[1:] - 1] = null_pos
    pair_ranks = np.full(null_pos + 1, SENTINEL, np.int32)
    index = _PairIndex()
    for start in range(0, null_pos, 8 * EXPANSION_CHUNK_SIZE):
        pos = np.arange(start, min(start + 8 * EXPANSION_CHUNK_SIZE, null_pos))
        pair_ranks[pos] = vocabulary.merged(tokens[pos], tokens[next_pos[pos]])
        index.add(pos, pair_ranks[pos])

    while index:
        rank, candidates = index.pop()
        candidates = sorted_distinct(candidates[pair_ranks[candidates] == rank])
        if not len(candidates):
            continue
        pos = _drop_overlapping_pairs(candidates, next_pos)
        left_tokens = tokens[prev_pos[pos]]
        left_tokens[1:][prev_pos[pos[1:]] == next_pos[pos[:-1]]] = rank
        left_ranks = vocabulary.merged(left_tokens, rank)
        right_ranks = vocabulary.merged(rank, tokens[next_pos[next_pos[pos]]])

        # A new lower-rank pair takes priority over later occurrences of this merge in the word.
        has_lower_rank = np.minimum(left_ranks, right_ranks) < rank
        if has_lower_rank[:-1].any():
            starts, sizes = runs(words.row_at(pos))
            lower_rank_cumsum = lengths_to_offsets(has_lower_rank)
            ready = lower_rank_cumsum[:-1] == np.repeat(
                lower_rank_cumsum[starts], sizes
            )
            pos = pos[ready]
            left_ranks = left_ranks[ready]
            right_ranks = right_ranks[ready]
            index.add(candidates, pair_ranks[candidates])

        removed_pos = next_pos[pos]
        tokens[pos], tokens[removed_pos], pair_ranks[removed_pos] = (
            rank,
            SENTINEL,
            SENTINEL,
        )
        next_pos[pos] = next_pos[removed_pos]
        prev_pos[next_pos[pos]] = pos
        pair_ranks[pos] = right_ranks
        pair_ranks[prev_pos[pos]] = left_ranks
        updated_pos = np.concatenate([prev_pos[pos], pos])
        index.add(updated_pos, pair_ranks[updated_pos])
    return Ragged(tokens[:null_pos], words.offsets).where(tokens[:null_pos] != SENTINEL)


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in ``aaaa``, from the first on."""
    overlaps = positions[1:] == next_pos[positions[:-1]]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_starts) % 2 == 0]


def _dictionary_decode(indices: Ragged, dictionary: Ragged) -> Ragged:
    """Replace each index with its ``dictionary`` entry, concatenating the entries in each row."""
    values, lengths = [], []
    for batch in indices.pieces(EXPANSION_CHUNK_SIZE):
        entries = dictionary.take(batch.values)
        values.append(entries.values)
        lengths.append(row_sums(entries.lengths, batch.offsets))
    return Ragged(np.concatenate(values), lengths_to_offsets(np.concatenate(lengths)))
