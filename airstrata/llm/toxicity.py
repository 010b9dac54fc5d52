"""Detect toxic passages as maximal-scoring segments of token log-odds.

Training estimates each token's log-odds of toxic versus clean text under Dirichlet priors. A scan
then finds all maximal segments of a text in linear time (Ruzzo and Tompa, ISMB 1999). Top segment
scores in clean text follow an extreme value distribution (Karlin and Altschul, PNAS 1990), which
gives each segment's statistical significance. As a result, a long text neither dilutes a toxic
passage nor is penalized for its length.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    explode,
    inline,
    sqrt,
    xxhash64,
)

from airstrata.llm.arrays import (
    Ragged,
    find,
    to_list_array,
    logistic,
    sorted_distinct,
    to_struct_array,
)
from airstrata.llm.frames import (
    get_block_bytes,
    checkpoint_to_table,
    map_texts,
    with_struct_fields,
)
from airstrata.llm.words import Words, hash_ngrams, split_terms

# A token's features are the full word and its byte prefixes, which generalize to unseen inflections.
FEATURES = {"word": None, "short_stem": 4, "long_stem": 6}

# The prior on how a feature's occurrences split between toxic and clean text is a mixture of two
# Dirichlet distributions. Nearly all features are neutral: they follow the overall token split,
# apart from topic and language effects. The few marked (discriminative) ones can have any split.
NEUTRAL_STRENGTH = 40.0
MARKED_PSEUDO_COUNT = 0.5
MARKED_ODDS = 1e-4

# Significance cutoff for a passage's E-value: the expected number of segments that score at least
# as high in a clean text of the same length.
MAX_E_VALUE = 0.1

# L2 penalty that pulls the calibration toward its theoretical weights where data is insufficient.
CALIBRATION_REGULARIZATION = 0.25

TOXICITY_THRESHOLD = 0.7

PASSAGE_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)
RESULT_SCHEMA = (
    "score double, "
    "passages array<struct<first_word:long, n_words:long, log_odds:double, e_value:double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the features that indicate toxic text, and their log-odds."""

    keys: np.ndarray
    log_odds: np.ndarray

    def weigh(self, features: list[np.ndarray]) -> np.ndarray:
        """Return the maximum log-odds across each token's features, or 0 for a neutral token."""
        weights = np.zeros(len(features[0]))
        for hashes in features:
            token_idx, key_idx = find(self.keys, hashes)
            weights[token_idx] = np.maximum(weights[token_idx], self.log_odds[key_idx])
        return weights


EMPTY_LEXICON = Lexicon(np.zeros(0, np.uint64), np.zeros(0))


@dataclass(frozen=True)
class SegmentScanner:
    """Token scores and the null distribution of segment scores.

    In n clean tokens, the expected number of segments scoring above s is k * n * exp(-decay * s).
    """

    lexicon: Lexicon
    neutral_score: float = -1.0
    decay: float = 1.0
    k: float = 1.0

    def scan(self, texts: Ragged) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's calibration signals and significant passages.

        A segment's surprisal is the negative log of its E-value. The signals are the total
        surprisal of the significant segments (or the maximum, if none is significant), log(k * n),
        and an intercept. They are NaN if no token matches the lexicon.
        """
        words = split_terms(texts)
        weights = Ragged(self.lexicon.weigh(_extract_features(words)), words.offsets)
        signals = np.full((len(texts), 3), np.nan)
        passages = [[] for _ in range(len(texts))]
        for row in sorted_distinct(weights.row_at(np.flatnonzero(weights.values))):
            scores = np.where(weights[row] > 0, weights[row], self.neutral_score)
            log_search_space = math.log(self.k * len(scores))
            max_surprisal = -math.inf
            total_surprisal = 0.0
            for start, end, segment_score in find_maximal_segments(scores):
                surprisal = self.decay * segment_score - max(log_search_space, 0)
                max_surprisal = max(max_surprisal, surprisal)
                if (e_value := math.exp(-surprisal)) <= MAX_E_VALUE:
                    total_surprisal += surprisal
                    passages[row].append((start, end - start, segment_score, e_value))
            signals[row] = total_surprisal or max_surprisal, log_search_space, 1
        return signals, passages


@dataclass(frozen=True)
class ToxicityModel:
    """A segment scanner and the weights that map its signals to a document's toxicity log-odds."""

    scanner: SegmentScanner
    calibration: tuple[float, ...] = (1.0, 0.0, 0.0)

    def judge(self, texts: Ragged) -> pa.Array:
        """Return the toxicity score and significant passages for each text."""
        signals, passages = self.scanner.scan(texts)
        scores = np.nan_to_num(logistic((signals * self.calibration).sum(axis=1)))
        return to_struct_array(
            score=scores, passages=pa.array(passages, pa.list_(PASSAGE_TYPE))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_features: int = 200_000,
) -> ToxicityModel:
    """Train a model on the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Up to ``max_examples`` documents per class are sampled by ID hash, and the lexicon is limited to
    the ``max_features`` most discriminative features. A token is counted once per distinct pair of
    neighbouring tokens, so duplicates and boilerplate do not inflate the counts.

    Null labels and IDs are ignored, and an ID with conflicting labels is treated as toxic. If
    either class has no examples, the model scores every text 0.
    """
    label = col("toxic").cast("int")
    doc_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("toxic"))
    )
    doc_labels = checkpoint_to_table(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    hash_ordered = doc_labels.orderBy(xxhash64("doc_id"))
    clean_ids, toxic_ids = (
        hash_ordered.where(label == n).limit(max_examples) for n in (0, 1)
    )
    examples = docs.select("doc_id", "text").join(
        broadcast(clean_ids.union(toxic_ids)), "doc_id"
    )
    counts = checkpoint_to_table(_count_word_contexts(examples), "token-counts")

    toxic_total, clean_total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    lexicon = (
        _build_lexicon(counts, toxic_total, clean_total, max_features)
        if toxic_total and clean_total
        else EMPTY_LEXICON
    )
    if not len(lexicon.keys):
        return ToxicityModel(SegmentScanner(lexicon))
    scanner = SegmentScanner(
        lexicon,
        *_fit_null_distribution(
            *_estimate_score_distributions(counts, lexicon, toxic_total, clean_total)
        ),
    )
    calibration = _calibrate(scanner, examples)
    # Correct the intercept for downsampling, which understates a class's true frequency.
    for class_label, num_docs in doc_labels.groupBy("toxic").count().collect():
        calibration[-1] += (2 * class_label - 1) * math.log(
            max(num_docs / max_examples, 1)
        )
    return ToxicityModel(scanner, tuple(calibration))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the significant ``passages`` for each full ``text``.

    The score is the calibrated probability of toxicity given the passages' total surprisal. Each
    passage has a zero-based ``first_word``, ``n_words``, ``log_odds`` and ``e_value``. When nested
    segments have equal scores, the shorter one is reported.

    Texts that are null, empty or have no lexicon match score 0. Scores depend only on the text, so
    duplicates get the same score. Existing ``score`` and ``passages`` columns are replaced; other
    columns are preserved.
    """
    return with_struct_fields(
        docs, map_texts(model.judge, RESULT_SCHEMA, get_block_bytes(docs))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, unchanged."""
    return docs.where(
        map_texts(model.judge, RESULT_SCHEMA, get_block_bytes(docs))["score"]
        < threshold
    )


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, end, score) for every maximal-scoring segment, from left to right.

    The stack holds the segments found so far. Each entry stores the prefix sums before and after
    the segment, and a link to the nearest earlier segment with a lower starting sum. These links
    keep the total cost of finding merge candidates linear.
    """
    prefix_sums = np.append(0, np.cumsum(scores))
    positive_idx = np.flatnonzero(scores > 0)
    stack: list[tuple[float, float, int, int, int]] = []
    for pos, low, high in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        start, prev_idx = pos, len(stack) - 1
        while prev_idx >= 0:
            prev_low, prev_high, prev_start, _, prev_link = stack[prev_idx]
            if prev_low < low:
                if prev_high >= high:
                    break
                low, start = prev_low, prev_start
                del stack[prev_idx:]
            prev_idx = prev_link
        stack.append((low, high, start, pos + 1, prev_idx))
    return [(start, end, high - low) for low, high, start, end, _ in stack]


def _extract_features(words: Words) -> list[np.ndarray]:
    return [
        words.hashes(size).values + np.uint64(size or 0) for size in FEATURES.values()
    ]


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Return each word's features and distinct context counts in ``toxic`` and ``clean`` text."""

    def tokenize(texts: Ragged) -> pa.Array:
        words = split_terms(texts)
        columns = dict(zip(FEATURES, _extract_features(words)))
        positions = (
            np.arange(len(words.starts)) + Ragged(words.starts, words.offsets).rows()
        )
        padded_hashes = np.zeros(len(positions) + len(texts) + 1, np.uint64)
        padded_hashes[positions + 1] = columns["word"]
        columns = {name: hashes.view(np.int64) for name, hashes in columns.items()}
        contexts = hash_ngrams(padded_hashes, 3)[positions].astype(np.int32)
        return to_list_array(
            to_struct_array(**columns, context=contexts), words.offsets
        )

    schema = (
        f"array<struct<{', '.join(f'{name}:long' for name in FEATURES)}, context:int>>"
    )
    occurrences = examples.select(
        "toxic", inline(map_texts(tokenize, schema, get_block_bytes(examples)))
    )
    return (
        occurrences.distinct()
        .groupBy(*FEATURES)
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean"))
    )


def _build_lexicon(
    counts: DataFrame, toxic_total: int, clean_total: int, max_features: int
) -> Lexicon:
    """Select features that are overrepresented in toxic text and more likely marked than neutral."""
    base_rate = toxic_total / (toxic_total + clean_total)
    frequency = col("toxic") + col("clean")
    enrichment = (col("toxic") - base_rate * frequency) / sqrt(
        frequency * (1 + frequency / NEUTRAL_STRENGTH)
    )
    top_features = (
        counts.select(explode(array(*FEATURES)).alias("key"), "toxic", "clean")
        .groupBy("key")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((enrichment > 0) & (col("toxic") > 1))
        .orderBy(enrichment.desc(), "key")
        .limit(max_features)
        .toArrow()
    )
    keys, toxic, clean = (column.to_numpy() for column in top_features.columns)
    pseudo_count = MARKED_PSEUDO_COUNT
    marked_prob = logistic(
        math.log(MARKED_ODDS)
        + _log_evidence(toxic, clean, pseudo_count, pseudo_count)
        - _log_evidence(
            toxic,
            clean,
            NEUTRAL_STRENGTH * base_rate,
            NEUTRAL_STRENGTH * (1 - base_rate),
        )
    )
    log_odds = marked_prob * np.log(
        (toxic + pseudo_count) / toxic_total / (clean + pseudo_count) * clean_total
    )
    selected = np.flatnonzero((marked_prob > 0.5) & (log_odds > 0))
    selected = selected[np.argsort(keys[selected].view(np.uint64))]
    return Lexicon(keys[selected].view(np.uint64), log_odds[selected])


def _log_evidence(
    toxic: np.ndarray, clean: np.ndarray, alpha: float, beta: float
) -> np.ndarray:
    """Return the log marginal likelihood of the counts under a Dirichlet(alpha, beta) prior."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])

    def log_beta(a, b):
        return log_gamma(a) + log_gamma(b) - log_gamma(a + b)

    return log_beta(toxic + alpha, clean + beta) - log_beta(alpha, beta)


def _estimate_score_distributions(
    counts: DataFrame, lexicon: Lexicon, toxic_total: int, clean_total: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each positive token score and its probability among toxic and among clean tokens.

    Features were selected for being rare in the clean examples. To offset this selection bias,
    their clean probability is floored at the value implied by their log-odds.
    """

    def lookup_weights(*features: pa.Array) -> pa.Array:
        return pa.array(
            lexicon.weigh([column.to_numpy().view(np.uint64) for column in features])
        )

    weight = arrow_udf(lookup_weights, "double")(*FEATURES).alias("weight")
    totals = (
        counts.select(weight, "toxic", "clean").groupBy("weight").sum("toxic", "clean")
    )
    table = totals.toArrow().filter(pc.field("weight") > 0).sort_by("weight")
    scores, toxic, clean = (column.to_numpy() for column in table.columns)
    toxic_probs = toxic / (toxic_total + 1)
    return (
        scores,
        toxic_probs,
        np.maximum(clean / (clean_total + 1), toxic_probs * np.exp(-scores)),
    )


def _fit_null_distribution(
    scores: np.ndarray, toxic_probs: np.ndarray, clean_probs: np.ndarray
) -> tuple[float, float, float]:
    """Return the neutral token score and the extreme value parameters ``decay`` and ``k``.

    ``decay`` is the positive root of E[exp(decay * score)] = 1 over clean tokens. ``k`` uses
    Cramér's approximation for a random walk with small downward steps and rare upward jumps.
    """
    neutral_prob = 1 - clean_probs.sum()
    upward_drift = clean_probs @ scores / neutral_prob
    neutral_score = min(
        math.log((1 - toxic_probs.sum()) / neutral_prob), -2 * upward_drift
    )
    scores = np.append(scores, neutral_score)
    probs = np.append(clean_probs, neutral_prob)
    low = 0.0
    high = float(np.min(-np.log(clean_probs) / scores[:-1]))
    for _ in range(60):
        decay = (low + high) / 2
        low, high = (
            (decay, high) if probs @ np.exp(decay * scores) < 1 else (low, decay)
        )
    k = decay * (probs @ scores) ** 2 / (probs @ (scores * np.exp(decay * scores)))
    return float(neutral_score), decay, float(k)


def _calibrate(scanner: SegmentScanner, examples: DataFrame) -> np.ndarray:
    """Fit a logistic regression of the labels on the scanner signals, with one row per example."""

    def compute_signals(texts: Ragged) -> pa.Array:
        signals, _ = scanner.scan(texts)
        return pa.array(
            [None if np.isnan(row[0]) else row for row in signals],
            pa.list_(pa.float64()),
        )

    signals_col = map_texts(compute_signals, "array<double>", get_block_bytes(examples))
    table = (
        examples.groupBy("doc_id", "toxic")
        .agg(F.max(signals_col).alias("signals"))
        .toArrow()
    )
    table = table.drop_null().sort_by("doc_id")
    signals = Ragged.of_lists(table["signals"]).values.reshape(-1, 3)
    labels = table["toxic"].to_numpy()
    weights = np.zeros(3)
    prior_weights = np.array(ToxicityModel.calibration)
    for _ in range(50):
        probs = logistic(signals @ weights)
        gradient = signals.T @ (labels - probs) - CALIBRATION_REGULARIZATION * (
            weights - prior_weights
        )
        hessian = signals.T * (
            probs * (1 - probs)
        ) @ signals + CALIBRATION_REGULARIZATION * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(np.abs(step).max(), 1)
    return weights
