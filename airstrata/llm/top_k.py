"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (PODS 2001). Queries and
candidates are hash-partitioned into blocks by ID, and each (query block, candidate block) pair is
searched independently, so neither side is broadcast and frequent vectors do not cause task skew.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from airstrata.llm.arrays import Ragged, run_start_mask, concat_ranges

# Scan depths, as fractions of the list length, at which to check the stopping condition. Sparse or
# skewed vectors terminate early, whereas dense, uniform ones need almost a full scan.
CHECK_FRACTIONS = (1 / 64, 1 / 8, 1 / 2, 7 / 8, 63 / 64, 1)

HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    queries_per_block: int = 512,
    candidates_per_block: int = 4096,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The score is
    the inner product, ties go to the smaller ID, and self-matches (same ID) are excluded.

    Rows with a null ID, vector or component are dropped. Rows are deduplicated by ID, keeping the
    lexicographically smallest vector. Shorter or empty vectors are zero-padded. If there are fewer
    than ``k`` candidates, all are returned; if either input is empty, so is the result. Scores are
    clamped to the int64 range.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    num_query_blocks = max(math.ceil(queries.count() / queries_per_block), 1)
    num_candidate_blocks = max(math.ceil(candidates.count() / candidates_per_block), 1)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_query_blocks * num_candidate_blocks,
        max(num_candidate_blocks, 4 * parallelism),
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        block = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int").alias(block_col)
        other_blocks = explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(
            other_col
        )
        replicated = df.select("*", block, other_blocks).repartition(
            num_partitions, "row", "column"
        )
        return replicated.groupBy("row", "column")

    hits = (
        group_by_block_pair(
            queries, "row", num_query_blocks, "column", num_candidate_blocks
        )
        .cogroup(
            group_by_block_pair(
                candidates, "column", num_candidate_blocks, "row", num_query_blocks
            )
        )
        .applyInArrow(
            lambda query_block, candidate_block: _search_block(
                query_block, candidate_block, k
            ),
            "query_id long, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return hits.select("query_id", rank, "vec_id", "score").where(col("rank") <= k)


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component x of ``embedding`` to ``floor(scale * x)`` in a ``vector`` column.

    Non-finite components become null.
    """

    def quantize(x):
        return when(F.abs(x) < math.inf, floor(scale * x.cast("double")))

    return embeddings.select("vec_id", transform("embedding", quantize).alias("vector"))


def scan_sorted_lists(
    queries: np.ndarray, candidates: np.ndarray, excluded: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` candidate indices and the scan depth for each query.

    Each dimension has two sorted lists of all candidates, ordered best first for positive and for
    negative weights. An unread entry lies between the list's last value and the most recently read
    one, which gives a lower and an upper bound on each score. A query stops once every candidate
    outside its current top k has an upper bound below the k-th largest lower bound. Ties go to the
    earlier candidate, and candidates ``excluded`` for a query rank last.
    """
    size = len(candidates)
    values = np.concatenate([candidates, -candidates], axis=1).T
    order = np.argsort(-values, axis=1)
    sorted_lists = np.take_along_axis(values, order, axis=1)
    weights = np.maximum(np.concatenate([queries, -queries], axis=1), 0) * size
    tie_breaker = np.arange(size)[::-1].astype(values.dtype)

    seen_values = np.zeros_like(sorted_lists)
    is_seen = np.zeros(sorted_lists.shape, bool)
    top_indices = np.zeros((len(queries), k), int)
    depths = np.zeros(len(queries), int)
    active, depth = np.arange(len(queries)), 0

    def compute_bounds(fill_values: np.ndarray) -> np.ndarray:
        scores = weights[active] @ np.where(is_seen, seen_values, fill_values[:, None])
        scores += tie_breaker
        scores[excluded[active]] = -math.inf
        return scores

    for fraction in CHECK_FRACTIONS:
        step = slice(depth, depth := math.ceil(fraction * size))
        np.put_along_axis(seen_values, order[:, step], sorted_lists[:, step], axis=1)
        np.put_along_axis(is_seen, order[:, step], True, axis=1)
        lower_bounds = compute_bounds(sorted_lists[:, -1])
        threshold = np.partition(lower_bounds, size - k, axis=1)[:, [size - k]]
        finished = (
            (compute_bounds(sorted_lists[:, depth - 1]) >= threshold).sum(axis=1) == k
        ) | (depth == size)
        top_indices[active[finished]] = np.argpartition(
            lower_bounds[finished], size - k, axis=1
        )[:, size - k :]
        depths[active[finished]] = depth
        active = active[~finished]
        if not len(active):
            break
    return top_indices, depths


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return df.where(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _search_block(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    """Find each query's top ``k`` within one candidate block and compute their exact scores."""
    if not (len(query_block) and len(candidate_block) and k > 0):
        return HIT_SCHEMA.empty_table()
    dim = max(
        Ragged.of_lists(block["vector"]).lengths.max(initial=1)
        for block in (query_block, candidate_block)
    )
    (query_ids, queries), (candidate_ids, candidates) = _to_matrix(
        query_block, dim
    ), _to_matrix(candidate_block, dim)

    # Doubles multiply quickly and are exact up to 53 bits; beyond that, use Python integers.
    max_magnitudes = [
        np.abs(block.astype(float)).max() + 1 for block in (queries, candidates)
    ]
    dtype = (
        float
        if math.prod(max_magnitudes) * dim * len(candidate_ids) < 2**52
        else object
    )
    queries, candidates = queries.astype(dtype), candidates.astype(dtype)

    is_self_match = query_ids[:, None] == candidate_ids
    top_indices, _ = scan_sorted_lists(
        queries, candidates, is_self_match, min(k, len(candidate_ids))
    )
    query_idx, hit_idx = np.nonzero(
        ~np.take_along_axis(is_self_match, top_indices, axis=1)
    )
    candidate_idx = top_indices[query_idx, hit_idx]
    scores = (
        (queries[query_idx] * candidates[candidate_idx])
        .sum(axis=1)
        .clip(-(2**63), 2**63 - 1)
    )
    return pa.table(
        [query_ids[query_idx], candidate_ids[candidate_idx], scores.astype(np.int64)],
        schema=HIT_SCHEMA,
    )


def _to_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct IDs and each ID's lexicographically smallest padded vector."""
    ids = table["vec_id"].to_numpy()
    vectors = Ragged.of_lists(table["vector"])
    matrix = np.zeros((len(ids), dim), np.int64)
    matrix.flat[concat_ranges(np.arange(len(ids)) * dim, vectors.lengths)] = (
        vectors.values
    )
    order = np.argsort(ids)
    if not run_start_mask(ids[order]).all():
        order = np.lexsort([*matrix.T[::-1], ids])
        order = order[run_start_mask(ids[order])]
    return ids[order], matrix[order]
