"""Detect benchmark contamination in training documents.

Each document passage is used to query a BM25 index of the benchmark items. Items scoring above the
threshold are then verified: enough of the question and answer must appear verbatim in the passage.
An excerpt may score too low to be retrieved, so the items' word n-grams are indexed as well, and a
sufficiently long quotation counts as a match on its own.

If the items fit in one index, the documents are read once and never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    lit,
    pmod,
    regexp_extract,
    sha2,
    struct,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from airstrata.llm.arrays import (
    Ragged,
    find,
    to_list_array,
    lengths_to_offsets,
    runs,
    sorted_distinct,
)
from airstrata.llm.frames import (
    get_block_bytes,
    checkpoint_to_table,
    map_texts,
    text_bytes,
)
from airstrata.llm.wand import EPSILON, Bm25Index, CollectionStats
from airstrata.llm.words import hash_ngrams, split_terms, valid_window_mask
from airstrata.session import default_settings

MATCH_FIELDS = ("score", "question_overlap", "answer_overlap")
MATCH_TYPE = pa.struct(
    {"item_id": pa.int64()} | dict.fromkeys(MATCH_FIELDS, pa.float64())
)
MATCHES_SQL_TYPE = f"array<struct<item_id:long, {', '.join(f'{name}:double' for name in MATCH_FIELDS)}>>"
HIT_TYPE = pa.struct(
    {"digest": pa.string(), "overlap": pa.float64(), "match": MATCH_TYPE}
)

# Without this, the cross join buffers thousands of text blocks in memory that it cannot spill.
CROSS_JOIN_SPILL_SETTINGS = {
    "spark.sql.cartesianProductExec.buffer.in.memory.threshold": "1"
}

# Captures everything before the last sentence.
LEADING_SENTENCES_PATTERN = r"(?s)^(.*[.?!:]\s+)\S"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a passage to a benchmark item. Case and punctuation are ignored."""

    # Minimum BM25 score to retrieve an item, as a fraction of the item's score against itself.
    min_score: float = 0.5
    # Minimum fraction of question and answer words covered by n-grams found in the passage.
    min_overlap: float = 0.5
    # N-gram size in words. A shorter question or answer must match in full.
    run_words: int = 8
    # Items with fewer words are skipped because they would match by chance.
    min_item_words: int = 5
    # An item with this many quoted words, in one or more spans, matches at any score or overlap.
    quoted_words: int = 13

    @property
    def quoted_run_words(self) -> int:
        """Minimum length, in words, of a span that counts toward ``quoted_words``."""
        return min(self.run_words, self.quoted_words)


def detect_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    words_per_index: int = 10**6,
) -> DataFrame:
    """Add ``matches``, the items found anywhere in each ``text``, and a ``contaminated`` flag.

    ``items`` has an integer ``item_id``, a ``question`` and an ``answer``. Each match contains the
    item id and the ``score``, question overlap and answer overlap of its best passage. Passages are
    twice as long as the longest item and overlap by half, so any copy of an item fits within one.

    An index is sent to the executors only if the items total at most ``words_per_index`` words.
    Larger inputs are stored in shards of about that size, with shared collection statistics.
    Executors index one shard at a time and the matches are joined back, giving the same result.

    A null text, question or answer is treated as empty, and an empty question or answer has a null
    overlap. There are no matches for empty texts or when ``items`` is empty. Only the best match is
    kept per item id, including null. Rows are evaluated independently and keep their other columns.
    """
    shards, n_shards = _shard_items(items, rule, words_per_index)
    empty_matches = F.array().cast(MATCHES_SQL_TYPE)
    if n_shards == 0:
        annotated_docs = docs.withColumn("matches", empty_matches)
    elif n_shards == 1:
        searcher = _build_searcher(shards.toArrow().to_struct_array()[0], rule)
        matches = map_texts(searcher.matches, MATCHES_SQL_TYPE, get_block_bytes(docs))
        annotated_docs = docs.withColumn("matches", array_sort(matches))
    else:
        matches = coalesce("matches", empty_matches)
        annotated_docs = (
            docs.select(
                sha2(text_bytes(), 256).alias("digest"), struct("*").alias("row")
            )
            .join(_find_matches_by_digest(docs, shards, rule), "digest", "left")
            .select(col("row").withField("matches", array_sort(matches)).alias("row"))
            .select("row.*")
        )
    return annotated_docs.withColumn("contaminated", F.size("matches") > 0)


def decontaminate(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by :func:`detect_contamination` and return the rest unchanged."""
    annotated_docs = detect_contamination(
        docs.select("text", struct("*").alias("row")), items, rule
    )
    return annotated_docs.where(~col("contaminated")).select("row.*")


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split ``text`` into a question and, if it has several sentences, a final-sentence answer."""
    leading = regexp_extract("text", LEADING_SENTENCES_PATTERN, 1)
    question = when(leading != "", leading).otherwise(col("text"))
    answer = substr("text", F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


class _NgramIndex:
    """Inverted index from each n-gram of ``size`` words to the items that contain it."""

    def __init__(self, items: Ragged, size: int):
        self._size = size
        starts, hashes = self._windows(items)
        self._hashes, ngram_ids = np.unique(hashes, return_inverse=True)
        pairs = sorted_distinct(ngram_ids << 32 | items.row_at(starts))
        self._holders = Ragged(
            pairs & 0xFFFFFFFF, lengths_to_offsets(runs(pairs >> 32)[1])
        )

    def shared(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in ``words.values`` and the item index of each n-gram match."""
        starts, hashes = self._windows(words)
        hit_indices, ngram_ids = find(self._hashes, hashes)
        postings = self._holders.take(ngram_ids)
        return np.repeat(starts[hit_indices], postings.lengths), postings.values

    def _windows(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(valid_window_mask(words.offsets, self._size))
        return starts, hash_ngrams(words.values, self._size)[starts]


@dataclass(frozen=True)
class _ItemSearcher:
    """Indexes for one shard of items, with the item words needed to verify candidates."""

    index: Bm25Index
    run_index: _NgramIndex
    item_ids: list[int | None]
    items: Ragged
    question_lengths: np.ndarray
    stride: int
    rule: ContaminationRule

    def matches(self, texts: Ragged) -> pa.Array:
        best_metrics = self.verdicts(texts)
        return pa.array(
            [list(starmap(_build_match, row.items())) for row in best_metrics],
            pa.list_(MATCH_TYPE),
        )

    def verdicts(self, texts: Ragged) -> list[dict]:
        """Return a dict per text mapping matched item ids to their best :meth:`_verified` result."""
        words = split_terms(texts).hashes()
        passage_offsets = lengths_to_offsets(words.lengths // self.stride + 1)
        word_rows = words.rows()

        def assign_to_passages(
            positions: np.ndarray, values: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            """Pair each value with the one or two passages that contain its position."""
            rows = word_rows[positions]
            local_indices = (positions - words.offsets[rows]) // self.stride
            passage_ids = passage_offsets[rows] + local_indices
            in_overlap = local_indices > 0
            return np.append(passage_ids, passage_ids[in_overlap] - 1), np.append(
                values, values[in_overlap]
            )

        bm25_candidates = self.index.candidates(
            *assign_to_passages(*find(self.index.terms, words.values))
        )
        ngram_candidates = zip(
            *(
                array.tolist()
                for array in assign_to_passages(*self.run_index.shared(words))
            )
        )

        best_metrics: list[dict] = [{} for _ in range(len(texts))]
        for passage_id, item_index in {*bm25_candidates, *ngram_candidates}:
            row = passage_offsets.searchsorted(passage_id, side="right") - 1
            start = (passage_id - passage_offsets[row]) * self.stride
            if metrics := self._verified(
                item_index, words[row][start : start + 2 * self.stride]
            ):
                item_id = self.item_ids[item_index]
                best_metrics[row][item_id] = max(
                    metrics, best_metrics[row].get(item_id, metrics)
                )
        return best_metrics

    def _verified(
        self, item_index: int, passage: np.ndarray
    ) -> tuple[float, ...] | None:
        """Return (total overlap, score, question overlap, answer overlap), or None if no match.

        An empty question or answer has an overlap of -1.
        """
        score = self.index.score(item_index, passage)
        n_quoted = _count_overlapping_words(
            self.items[item_index], passage, self.rule.quoted_run_words
        )
        is_quoted = n_quoted >= self.rule.quoted_words
        if score < self.rule.min_score - EPSILON and not is_quoted:
            return None
        parts = np.split(self.items[item_index], [self.question_lengths[item_index]])
        overlap_counts = [
            _count_overlapping_words(part, passage, self.rule.run_words)
            for part in parts
        ]
        overlap = sum(overlap_counts) / len(self.items[item_index])
        if overlap < self.rule.min_overlap and not is_quoted:
            return None
        ratios = (
            count / len(part) if len(part) else -1
            for count, part in zip(overlap_counts, parts)
        )
        return overlap, round(score, 9), *ratios


def _build_match(item_id: int | None, metrics: tuple[float, ...]) -> tuple:
    _, score, *overlaps = metrics
    return item_id, score, *(ratio if ratio >= 0 else None for ratio in overlaps)


def _count_overlapping_words(
    words: np.ndarray, passage: np.ndarray, ngram_size: int
) -> int:
    if not (size := min(ngram_size, len(words))):
        return 0
    is_shared = np.isin(hash_ngrams(words, size), hash_ngrams(passage, size))
    return np.count_nonzero(np.convolve(is_shared, np.ones(size)))


def _shard_items(
    items: DataFrame, rule: ContaminationRule, words_per_index: int
) -> tuple[DataFrame | None, int]:
    """Checkpoint one row of index inputs per bounded shard; return the table and shard count."""
    block_bytes = get_block_bytes(items)
    question = _term_hashes("question", block_bytes)
    answer = _term_hashes("answer", block_bytes)
    items = items.select(
        col("item_id").cast("long"),
        concat(question, answer).alias("words"),
        F.size(question).alias("question_length"),
    )
    items = checkpoint_to_table(items, "items").where(
        F.size("words") >= max(rule.min_item_words, 1)
    )
    length = F.size("words")
    n_items, n_words, max_length = items.agg(
        F.count("*"), F.sum(length), F.max(length)
    ).first()
    if not n_items:
        return None, 0

    # Hash the whole row so items sharing an id spread across shards and duplicates are indexed once.
    n_shards = math.ceil(n_words / words_per_index)
    item = struct(*items.columns)
    items = items.withColumn("part", pmod(xxhash64(item), lit(n_shards)))
    terms = (
        items.select("part", explode(array_distinct("words")).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("holders"), collect_set("part").alias("parts"))
        .select(explode("parts").alias("part"), struct("term", "holders").alias("term"))
    )
    shards = (
        items.select("part", item.alias("item"))
        .unionByName(terms, allowMissingColumns=True)
        .repartition(n_shards, "part")
        .groupBy("part")
        .agg(collect_set("item").alias("items"), collect_list("term").alias("terms"))
    )
    stats = {
        "count": lit(n_items),
        "mean_length": lit(n_words / n_items),
        "longest": lit(max_length),
    }
    return checkpoint_to_table(shards.withColumns(stats), "item-parts"), n_shards


def _build_searcher(shard: pa.StructScalar, rule: ContaminationRule) -> _ItemSearcher:
    """Build a searcher from one row produced by :func:`_shard_items`."""
    items = shard["items"].values
    terms = shard["terms"].values
    hashes = terms.field("term").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    stats = CollectionStats(
        shard["count"].as_py(),
        shard["mean_length"].as_py(),
        hashes[order],
        terms.field("holders").to_numpy()[order],
    )
    signed_hashes = Ragged.of_lists(items.field("words"))
    item_words = Ragged(signed_hashes.values.view(np.uint64), signed_hashes.offsets)
    return _ItemSearcher(
        Bm25Index(item_words, stats, rule.min_score),
        _NgramIndex(item_words, rule.quoted_run_words),
        items.field("item_id").to_pylist(),
        item_words,
        items.field("question_length").to_numpy(),
        shard["longest"].as_py(),
        rule,
    )


def _find_matches_by_digest(
    docs: DataFrame, shards: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the ``matches`` of each contaminated text, keyed by its SHA-256 ``digest``.

    Text blocks are cross joined with the item shards. Each task indexes one shard at a time.
    """
    block_bytes = get_block_bytes(docs)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in Ragged.of_binary(batch["text"]).pieces(block_bytes):
                yield pa.record_batch(
                    {
                        "texts": to_list_array(
                            block.to_binary(), lengths_to_offsets([len(block)])
                        )
                    }
                )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in batch.to_struct_array())
        for _, shard_pairs in groupby(pairs, lambda pair: pair["part"].as_py()):
            searcher = None
            for pair in shard_pairs:
                searcher = searcher or _build_searcher(pair, rule)
                texts = Ragged.of_binary(pair["texts"].values)
                hits = [
                    (
                        sha256(text).hexdigest(),
                        metrics[0],
                        _build_match(item_id, metrics),
                    )
                    for text, best_metrics in zip(texts, searcher.verdicts(texts))
                    for item_id, metrics in best_metrics.items()
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(hits, HIT_TYPE))

    blocks = docs.select(text_bytes().alias("text")).mapInArrow(
        pack_blocks, "texts array<binary>"
    )
    matches = (
        shards.hint("shuffle_replicate_nl")
        .crossJoin(blocks)
        .mapInArrow(search_shards, from_arrow_type(HIT_TYPE))
        .groupBy("digest", "match.item_id")
        .agg(F.max(struct("overlap", "match")).alias("best"))
        .groupBy("digest")
        .agg(collect_list("best.match").alias("matches"))
    )
    with default_settings(docs.sparkSession, CROSS_JOIN_SPILL_SETTINGS):
        return checkpoint_to_table(matches, "leaks")


def _term_hashes(column: str, size: int) -> Column:
    def hash_terms(texts: Ragged) -> pa.Array:
        words = split_terms(texts).hashes()
        return Ragged(words.values.view(np.int64), words.offsets).to_lists()

    return map_texts(hash_terms, "array<long>", size, column)
