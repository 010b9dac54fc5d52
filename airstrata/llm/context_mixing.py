"""Bit-level language model based on logistic context mixing.

See Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). For each
context order, the preceding bytes hash to a pair of counts that gives the log-odds of the next bit.
A mixer takes their weighted sum, with weights gated by the confidence of the highest-order
contexts. An adaptive probability map (APM) then refines the sum given the byte's preceding bits.

A compressor learns all of this in one sequential pass. Here, Spark aggregates the counts over the
whole corpus. The mixer and APM are trained online on parallel streams that together cover all the
text, and their parameters are then averaged. Scoring does not update the model, so scores are
independent of document order and partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, pmod, xxhash64

from airstrata.llm.arrays import (
    Ragged,
    logistic,
    mix64,
    concat_ranges,
    row_sums,
    to_struct_array,
)
from airstrata.llm.frames import (
    get_block_bytes,
    checkpoint_to_table,
    map_texts,
    text_bytes,
    with_struct_fields,
)
from airstrata.llm.words import ascii_lower, sliding_uint64_view

# Sentinel byte that never occurs in UTF-8. Terminates each text and pads its initial context.
END_OF_TEXT = 0xFF

PSEUDO_COUNT = np.float32(0.2)

# Counts at which a context reaches the next confidence level, which selects different weights.
CONFIDENCE_THRESHOLDS = np.array([1, 3, 10, 50, 500], np.float32)
NUM_GATES = (len(CONFIDENCE_THRESHOLDS) + 1) ** 2

# The APM stores a correction every two log-odds units and interpolates between them.
MAP_RANGE, MAP_KNOTS = 12, 13

EVENTS_PER_STREAM = 200_000
EVENTS_PER_UPDATE = 256
EVENTS_PER_LOOKUP = 8192
LEARNING_RATE = 0.05


@dataclass(frozen=True)
class ContextConfig:
    """Context hashing settings. An event packs a byte and its preceding bytes into one integer."""

    orders: tuple[int, ...] = (0, 1, 2, 3, 4)
    table_bits: int = 22

    def __post_init__(self) -> None:
        if (
            len(self.orders) < 2
            or list(self.orders) != sorted(self.orders)
            or self.orders[-1] > 7
        ):
            raise ValueError("Give two or more orders from 0 to 7, shortest first")

    def events(self, texts: Ragged) -> Ragged:
        """Return one event per byte of each ASCII-lowercased text, plus one for its terminator."""
        max_order = self.orders[-1]
        pad_lengths = np.full(len(texts), max_order + 1)
        padded = np.insert(
            ascii_lower(texts).values,
            np.repeat(texts.offsets, max_order + 1),
            END_OF_TEXT,
        )
        offsets = texts.offsets + np.arange(len(texts) + 1)
        is_event = np.ones(len(padded) - max_order - 1, bool)
        is_event[
            concat_ranges(
                offsets[1:] + max_order * np.arange(len(texts)), pad_lengths - 1
            )
        ] = False
        events = sliding_uint64_view(padded)[1 : len(is_event) + 1][is_event]
        events &= np.uint64(256 ** (max_order + 1) - 1)
        return Ragged(events, offsets)

    def bits(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-order hash slots, node and value for each of an event's eight bits.

        A node encodes the partial byte as a leading 1 followed by the bits seen so far.
        """
        max_order = self.orders[-1]
        byte = 256 + (events >> np.uint64(8 * max_order)).astype(np.int32)[:, None]
        nodes = byte >> np.arange(8, 0, -1)
        bits = byte >> np.arange(7, -1, -1) & 1
        slots = np.empty((len(self.orders), *nodes.shape), np.int64)
        for row, order in enumerate(self.orders):
            context = events >> np.uint64(8 * (max_order - order)) & np.uint64(
                256**order - 1
            )
            base_slot = mix64(context + np.uint64(256**order)).view(np.int64)
            np.add(base_slot[:, None], nodes, out=slots[row])
        slots &= 2**self.table_bits - 1
        return slots.reshape(len(self.orders), -1), nodes.ravel(), bits.ravel()


class Mixer:
    """Gated mixer weights and APM corrections, stored in one flat ``parameters`` array."""

    def __init__(self, n_inputs: int, parameters: np.ndarray | None = None):
        if parameters is None:
            parameters = np.append(
                np.full(n_inputs * NUM_GATES, 1 / n_inputs), np.zeros(256 * MAP_KNOTS)
            )
        self.parameters = parameters.astype(np.float32)
        self._first_weights = NUM_GATES * np.arange(n_inputs)[:, None]
        self._first_knot = n_inputs * NUM_GATES
        self._squared_gradients = np.zeros(len(parameters))

    def log_odds(self, counts: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the log-odds that each bit is 1, given its zero and one ``counts`` per order."""
        return self._forward(counts, nodes)[-1]

    def learn(
        self,
        counts: np.ndarray,
        nodes: np.ndarray,
        bits: np.ndarray,
        sample_weights: np.ndarray,
    ) -> None:
        """Take one AdaGrad step on log loss: the mixer on its output, the APM on the final one."""
        inputs, weight_indices, mixed, knots, frac, refined = self._forward(
            counts, nodes
        )
        mixer_error, map_error = sample_weights * (
            bits - logistic(np.stack([mixed, refined]))
        )
        param_indices = np.concatenate([weight_indices.ravel(), knots, knots + 1])
        grad_terms = [
            (mixer_error * inputs).ravel(),
            map_error * (1 - frac),
            map_error * frac,
        ]
        gradient = np.bincount(
            param_indices, np.concatenate(grad_terms), len(self.parameters)
        )
        self._squared_gradients += gradient**2
        self.parameters += (
            LEARNING_RATE * gradient / np.sqrt(self._squared_gradients + 1)
        )

    def _forward(self, counts: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
        zeros, ones = counts[..., 0], counts[..., 1]
        inputs = np.log((ones + PSEUDO_COUNT) / (zeros + PSEUDO_COUNT))
        totals = zeros[-2:] + ones[-2:]
        confidence = sum(
            (totals >= threshold).view(np.uint8) for threshold in CONFIDENCE_THRESHOLDS
        )
        weight_indices = self._first_weights + (
            confidence[0] * (len(CONFIDENCE_THRESHOLDS) + 1) + confidence[1]
        )
        mixed = (self.parameters.take(weight_indices) * inputs).sum(axis=0)

        position = (mixed.clip(-MAP_RANGE, MAP_RANGE - 0.001) + MAP_RANGE) / 2
        frac = position - np.floor(position)
        knots = self._first_knot + nodes * MAP_KNOTS + position.astype(np.int64)
        lower = self.parameters.take(knots)
        upper = self.parameters.take(knots + 1)
        return (
            inputs,
            weight_indices,
            mixed,
            knots,
            frac,
            mixed + lower + frac * (upper - lower),
        )


@dataclass(frozen=True)
class MixingModel:
    """A trained model. Its size is set by ``contexts.table_bits``, regardless of corpus size."""

    contexts: ContextConfig
    counts: np.ndarray
    mixer: Mixer

    def code_lengths(self, texts: Ragged) -> np.ndarray:
        """Return the bits to encode each text and its terminator, scoring distinct events once."""
        events = self.contexts.events(texts)
        inverse, unique_events = pd.factorize(
            events.values, size_hint=EVENTS_PER_STREAM
        )
        costs = [np.zeros(0)]
        for batch in _steps(len(unique_events), EVENTS_PER_LOOKUP):
            slots, nodes, bits = self.contexts.bits(unique_events[batch])
            log_odds = self.mixer.log_odds(self.counts.take(slots, axis=0), nodes)
            error_log_odds = np.where(bits, -log_odds, log_odds)
            nats = np.maximum(error_log_odds, 0) + np.log1p(
                np.exp(-np.abs(error_log_odds))
            )
            costs.append(nats.reshape(-1, 8).sum(axis=1, dtype=float) / math.log(2))
        return row_sums(np.concatenate(costs)[inverse], events.offsets)


def train_mixing_model(
    docs: DataFrame, config: ContextConfig = ContextConfig()
) -> MixingModel:
    """Train on every byte of ``text``. Nulls are treated as empty, and duplicates are not removed.

    Events are pre-aggregated before the shuffle so frequent ones do not cause skew. With no
    documents, the model assigns probability 0.5 to every bit.
    """
    block_bytes = get_block_bytes(docs)
    events = docs.select(text_bytes()).mapInArrow(
        lambda batches: _count_events(config, batches, block_bytes),
        "event long, n long",
    )
    events = checkpoint_to_table(
        events.groupBy("event").agg(F.sum("n").alias("n")), "events"
    )
    n_streams = max(math.ceil(events.count() / EVENTS_PER_STREAM), 1)
    streams = events.withColumn("stream", pmod(xxhash64("event"), lit(n_streams)))
    streams = streams.repartition(2 * n_streams, "stream").groupBy("stream")

    bit_counts = (
        streams.applyInArrow(
            lambda stream: _count_bits(config, stream), "cell int, n long"
        )
        .groupBy("cell")
        .agg(F.sum("n").cast("float").alias("n"))
        .toArrow()
    )
    counts = np.zeros((2**config.table_bits, 2), np.float32)
    counts.flat[bit_counts["cell"].to_numpy()] = bit_counts["n"].to_numpy()

    averaged = (
        streams.applyInArrow(
            lambda stream: _fit_mixer(config, counts, stream), "n long, value float"
        )
        .groupBy("n")
        .agg(avg("value").alias("value"))
        .toArrow()
    )
    parameters = averaged.sort_by("n")["value"].to_numpy() if len(averaged) else None
    return MixingModel(config, counts, Mixer(len(config.orders), parameters))


def score_bits(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Add the code length of each full ``text`` as the columns ``bits`` and ``bits_per_byte``.

    The terminator counts as a byte, so both are defined for empty text. Nulls are treated as empty.
    Each row is scored independently, regardless of id, length or duplicates. Existing columns with
    these two names are overwritten, and all others are preserved.
    """

    def score(texts: Ragged) -> pa.Array:
        bits = model.code_lengths(texts)
        return to_struct_array(bits=bits, bits_per_byte=bits / (texts.lengths + 1))

    return with_struct_fields(
        docs,
        map_texts(score, "bits double, bits_per_byte double", get_block_bytes(docs)),
    )


def _steps(total: int, batch_size: int) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, total, batch_size))


def _count_events(
    config: ContextConfig, batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts = []
        for block in Ragged.of_binary(batch[0]).pieces(block_bytes):
            events, counts = np.unique(config.events(block).values, return_counts=True)
            partial_counts.append(
                pa.table({"event": events.view(np.int64), "n": counts})
            )
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("event", use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from totals.rename_columns({"n_sum": "n"}).to_batches()


def _count_bits(config: ContextConfig, stream: pa.Table) -> pa.Table:
    """Count the occurrences of each table ``cell``, a (slot, bit) pair, in the stream's events."""
    events = stream["event"].to_numpy().view(np.uint64)
    frequencies = stream["n"].to_numpy()
    totals = np.zeros(2 * 2**config.table_bits, np.int64)
    for batch in _steps(len(events), EVENTS_PER_LOOKUP):
        slots, _, bits = config.bits(events[batch])
        np.add.at(
            totals,
            (2 * slots + bits).ravel(),
            np.tile(frequencies[batch].repeat(8), len(slots)),
        )
    cells = np.flatnonzero(totals)
    return pa.table({"cell": cells.astype(np.int32), "n": totals[cells]})


def _fit_mixer(config: ContextConfig, counts: np.ndarray, stream: pa.Table) -> pa.Table:
    """Train a mixer online on shuffled events, splitting frequent ones into several samples.

    Each bit is predicted from leave-one-out counts to simulate scoring unseen text.
    """
    stream = stream.sort_by("event")
    events = stream["event"].to_numpy().view(np.uint64)
    frequencies = stream["n"].to_numpy()
    sample_weights = frequencies / frequencies.mean()
    samples_per_event = np.ceil(sample_weights).astype(np.int64)
    sample_weights /= samples_per_event
    indices = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(events)), samples_per_event)
    )

    mixer = Mixer(len(config.orders))
    for batch in _steps(len(indices), EVENTS_PER_UPDATE):
        slots, nodes, bits = config.bits(events[indices[batch]])
        leave_one_out_counts = (
            counts.take(slots, axis=0) - np.eye(2, dtype=np.float32)[bits]
        )
        mixer.learn(
            leave_one_out_counts, nodes, bits, sample_weights[indices[batch]].repeat(8)
        )
    return pa.table({"n": np.arange(len(mixer.parameters)), "value": mixer.parameters})
