"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds the pieces that match at every position. A Viterbi pass then tracks
only the best score and its token count, so no lattice or backtracking is needed. Both steps are
vectorized across the texts in a batch. Documents are read once, with no shuffle.

Counts match SentencePiece's unigram encoder because ties are broken the same way: the first path to
reach a position is only replaced by a strictly better one, scores are 32-bit floats, and running
scores are reset to zero at the same positions.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from airstrata.llm.arrays import Ragged, lengths_to_offsets
from airstrata.llm.frames import get_block_bytes, map_texts

# SentencePiece constants: the penalty for an unknown character relative to the lowest piece score,
# and the magnitude above which a running score is reset to zero.
UNKNOWN_PENALTY = 10
SCORE_RESET = 100_000

# A vectorized step costs about the same for one text as for hundreds, so use large batches.
BLOCKS_PER_BATCH = 10

# The automaton scans SCAN_BYTES at a time, split into parallel lanes of STEPS bytes. Viterbi also
# advances STEPS characters per iteration.
SCAN_BYTES = 2**21
STEPS = 128

# With this many texts or fewer, a scalar loop per text is faster than vectorized steps.
SMALL_BATCH_THRESHOLD = 16


class AhoCorasickAutomaton:
    """Aho-Corasick automaton over the reversed UTF-8 bytes of the vocabulary pieces.

    When a text is scanned backwards, the state at a position identifies all pieces starting there.
    ``scores[state, n]`` is the score of the matching piece with n + 1 characters, or -inf if none.
    """

    def __init__(self, pieces: Mapping[str, float]):
        patterns = {piece.encode()[::-1]: piece for piece in pieces}
        prefixes = sorted(
            {pattern[:n] for pattern in patterns for n in range(len(pattern) + 1)},
            key=len,
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        self._parents = np.array([state_by_prefix[prefix[:-1]] for prefix in prefixes])
        self._last_bytes = np.array(
            [prefix[-1] if prefix else 0 for prefix in prefixes]
        )
        self._levels = lengths_to_offsets(
            np.bincount([len(prefix) for prefix in prefixes])
        )

        self.scores = np.full(
            (len(prefixes), max(map(len, pieces))), -np.inf, np.float32
        )
        for pattern, piece in patterns.items():
            self.scores[state_by_prefix[pattern], len(piece) - 1] = pieces[piece]
        _, failure_links = self.transitions()
        for level in map(slice, self._levels[1:], self._levels[2:]):
            self.scores[level] = np.maximum(
                self.scores[level], self.scores[failure_links[level]]
            )
        match_lengths = np.isfinite(self.scores) * np.arange(
            1, self.scores.shape[1] + 1, dtype=np.uint16
        )
        self.longest = match_lengths.max(axis=1, initial=1)

    def transitions(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the (state, byte) transition table and failure links. Each task builds its own."""
        transitions = np.zeros(
            (len(self._parents), 256), np.min_scalar_type(len(self._parents))
        )
        failure_links = np.zeros(len(transitions), transitions.dtype)
        for level in map(np.arange, self._levels[1:], self._levels[2:]):
            edges = self._parents[level], self._last_bytes[level]
            failure_links[level] = transitions[edges]
            transitions[edges] = level
            transitions[level] = transitions[failure_links[level]]
        return transitions, failure_links

    def states(self, data: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the state at each byte. Lanes overlap by as many bytes as can affect a state."""
        num_lanes = len(data) // STEPS + 1
        overlap = len(self._levels)
        padded = np.full(num_lanes * STEPS + overlap, 0xFF, np.uint8)
        padded[: len(data)] = data
        states = np.empty((STEPS, num_lanes), transitions.dtype)
        state = np.zeros(num_lanes, transitions.dtype)
        for step in reversed(range(STEPS + overlap)):
            state = transitions.take(
                state.astype(np.intp) << 8 | padded[step::STEPS][:num_lanes]
            )
            states[step % STEPS] = state
        return states.T.ravel()[: len(data)]


@dataclass(frozen=True)
class UnigramTokenizer:
    """Token counter that uses the vocabulary and normalizer of a SentencePiece ``model``."""

    model: bytes
    automaton: AhoCorasickAutomaton
    unknown_score: np.float32
    byte_fallback: bool

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramTokenizer":
        """Load a model file, treating its scores as unigram scores regardless of model type."""
        model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.vocab_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = (
            n for n in ids if not any(is_special(n) for is_special in special_checks)
        )
        pieces = {processor.id_to_piece(n): processor.get_score(n) for n in normal_ids}
        unknown_score = np.float32(min(pieces.values()) - UNKNOWN_PENALTY)
        return cls(
            model,
            AhoCorasickAutomaton(pieces),
            unknown_score,
            any(map(processor.is_byte, ids)),
        )

    def count(self, texts: Ragged) -> np.ndarray:
        """Return the number of tokens in the highest-scoring segmentation of each text."""
        normalize = SentencePieceProcessor(model_proto=self.model).normalize
        transitions, _ = self.automaton.transitions()
        chunk_results = [
            self._characters([normalize(text.tobytes()) for text in chunk], transitions)
            for chunk in texts.pieces(SCAN_BYTES)
        ]
        states, unknown_bytes, lengths = map(np.concatenate, zip(*chunk_results))
        del chunk_results, transitions
        return self._viterbi(Ragged(states, lengths_to_offsets(lengths)), unknown_bytes)

    def _characters(
        self, texts: list[bytes], transitions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return per-character states and unknown byte counts, and per-text character counts.

        The unknown byte count is a character's UTF-8 length if it is out of vocabulary, else 0.
        """
        # 0xFF never occurs in UTF-8, so no piece can match across this separator.
        data = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8)
        is_char_start = (data & 0xC0 != 0x80) & (data != 0xFF)
        offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64) + 1)
        states = Ragged(self.automaton.states(data, transitions), offsets).where(
            is_char_start
        )
        unknown_idx = np.flatnonzero(
            np.isinf(self.automaton.scores[:, 0]).take(states.values)
        )
        unknown_bytes = np.zeros(len(states.values), np.uint8)
        unknown_bytes[unknown_idx] = np.digitize(
            data[is_char_start][unknown_idx], [0, 0xC0, 0xE0, 0xF0]
        )
        return states.values, unknown_bytes, states.lengths

    def _viterbi(self, states: Ragged, unknown_bytes: np.ndarray) -> np.ndarray:
        """Run vectorized Viterbi ``STEPS`` characters at a time; finish the longest texts serially.

        ``best_scores`` and ``counts`` have one row per position and one column per active text.
        Each count is packed as twice the number of tokens on the best path, plus one if that path
        ends in an unknown character.
        """
        scores = self.automaton.scores.T.copy()
        scores[0, np.isinf(scores[0])] = self.unknown_score
        totals = np.zeros(len(states), np.int64)
        active = np.flatnonzero(states.lengths)
        best_scores = np.full((len(scores), len(active)), -np.inf, np.float32)
        counts = np.zeros(best_scores.shape, np.int32)
        best_scores[0], consumed = 0, 0
        while len(active) > SMALL_BATCH_THRESHOLD:
            positions = (
                states.offsets[active] + np.arange(consumed, consumed + STEPS)[:, None]
            )
            best_scores = np.pad(
                best_scores, ((0, STEPS), (0, 0)), constant_values=-np.inf
            )
            counts = np.pad(counts, ((0, STEPS), (0, 0)))
            inputs = states.values.take(positions, mode="clip"), unknown_bytes.take(
                positions, mode="clip"
            )
            self._advance_together(best_scores, counts, scores, *inputs)
            remaining = states.offsets[active + 1] - positions[0]
            finished = remaining <= STEPS
            totals[active[finished]] = counts[
                remaining[finished], np.flatnonzero(finished)
            ]
            best_scores, counts = (
                np.ascontiguousarray(table[STEPS:, ~finished])
                for table in (best_scores, counts)
            )
            active = active[~finished]
            consumed = consumed + STEPS

        @cache
        def get_matches(state: int) -> list[tuple[int, float]]:
            return [
                (n, x)
                for n, x in enumerate(scores[:, state].tolist(), 1)
                if x > -np.inf
            ]

        for lane, text_idx in enumerate(active):
            tail = slice(
                states.offsets[text_idx] + consumed, states.offsets[text_idx + 1]
            )
            inputs = states.values[tail], unknown_bytes[tail]
            totals[text_idx] = self._finish_alone(
                best_scores[:, lane], counts[:, lane], get_matches, *inputs
            )
        return totals >> 1

    def _advance_together(
        self,
        best_scores: np.ndarray,
        counts: np.ndarray,
        scores: np.ndarray,
        states: np.ndarray,
        unknown_bytes: np.ndarray,
    ) -> None:
        """Update the best score and count where each matching piece ends, vectorized over texts."""
        unknown_bytes = unknown_bytes.astype(np.int32)
        for step, max_length in enumerate(
            self.automaton.longest.take(states).max(axis=1).tolist()
        ):
            current = best_scores[step]
            ends = slice(step + 1, step + 1 + max_length)
            best_scores[step : step + len(scores)] -= current * (
                np.abs(current) > SCORE_RESET
            )
            candidate_scores = scores[:max_length].take(states[step], axis=1)
            candidate_scores += current
            count_delta = (counts[step] | 1) + 1 - counts[ends]
            count_delta[0] += self._for_unknown(counts[step], unknown_bytes[step])
            count_delta *= candidate_scores > best_scores[ends]
            counts[ends] += count_delta
            np.maximum(best_scores[ends], candidate_scores, out=best_scores[ends])

    def _finish_alone(
        self,
        best_scores: np.ndarray,
        counts: np.ndarray,
        get_matches: Callable[[int], list[tuple[int, float]]],
        states: np.ndarray,
        unknown_bytes: np.ndarray,
    ) -> int:
        """Finish the Viterbi pass for one text in a scalar loop and return its packed count.

        Candidate scores are written to a buffer to round them to float32 before comparison.
        """
        max_end = len(best_scores) - 1
        best_scores = np.pad(
            best_scores, (0, len(states)), constant_values=-np.inf
        ).data
        counts = np.pad(counts, (0, len(states))).data
        candidate = np.zeros(1, np.float32).data
        for pos, (state, unknown_size) in enumerate(
            zip(states.data, unknown_bytes.data)
        ):
            if abs(offset := best_scores[pos]) > SCORE_RESET:
                for i in range(pos, max_end + 1):
                    best_scores[i] -= offset
            current = best_scores[pos]
            count = (counts[pos] | 1) + 1
            adjustment = unknown_size and self._for_unknown(counts[pos], unknown_size)
            for length, score in get_matches(state):
                candidate[0], end = current + score, pos + length
                if candidate[0] > best_scores[end]:
                    best_scores[end], counts[end] = candidate[0], count + adjustment * (
                        length == 1
                    )
            max_end = max(max_end, end)
        return counts[len(states)]

    def _for_unknown(
        self, count: np.ndarray | int, size: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the adjustment to a packed ``count`` for an unknown character of ``size`` bytes.

        The adjustment is relative to a known character. With byte fallback, each byte is a token.
        Without it, consecutive unknown characters merge into one token.
        """
        return (size > 0) * (
            2 * (size - 1) if self.byte_fallback else 1 - 2 * (count & 1)
        )


def count_tokens(docs: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Add ``n_tokens``, the token count of each full ``text``, excluding special tokens.

    Null or empty texts have 0 tokens. Ties between paths go to the one with the longer last piece.
    Time and memory are linear in text length. Rows are counted independently, regardless of ID or
    duplicates. An existing ``n_tokens`` column is replaced; other columns are preserved.
    """
    batch_bytes = BLOCKS_PER_BATCH * get_block_bytes(docs)
    counts = map_texts(
        lambda texts: pa.array(tokenizer.count(texts)), "long", batch_bytes
    )
    return docs.withColumn("n_tokens", counts)
