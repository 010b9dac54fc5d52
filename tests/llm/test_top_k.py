"""Top-k search matches brute-force pairwise scoring exactly."""

import math

import numpy as np
import pytest

from airstrata.llm.top_k import quantize_embeddings, scan_sorted_lists, top_k
from tests.llm.corpora import collect_multiset

VECTOR_SCHEMA = "vec_id long, vector array<long>, score string"


def brute_force_top_k(rows, k):
    valid_vectors = {}
    for vec_id, vector in rows:
        if vec_id is not None and vector is not None and None not in vector:
            valid_vectors[vec_id] = min(vector, valid_vectors.get(vec_id, vector))
    neighbors = set()
    for query_id, query in valid_vectors.items():
        scores = {
            n: sum(a * b for a, b in zip(query, v))
            for n, v in valid_vectors.items()
            if n != query_id
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        neighbors |= {
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        }
    return neighbors


def run_top_k(spark, rows, k, **block_sizes):
    vectors_df = spark.createDataFrame(
        [(*row, "ignored") for row in rows], VECTOR_SCHEMA
    ).coalesce(2)
    return collect_multiset(top_k(vectors_df, vectors_df, k, **block_sizes), "*")


def test_handles_ties_duplicates_and_edge_cases_across_blocks(spark):
    vectors = (
        np.random.default_rng(1).integers(-2, 3, (90, 4)).tolist()
        + [[2, 2, -2, 1]] * 45
    )
    rows = list(enumerate(vectors))
    rows += [
        (500, None),
        (501, [1, None]),
        (None, [9, 9, 9, 9]),
        (502, []),
        (503, [7]),
        rows[3],
    ]
    rows += [
        (504, [1, 0, 0, 0]),
        (504, [0, 5, 5, 5]),
        (505, [2**40, 1, 0, 0]),
        (506, [2**20, 0, 0, 1]),
    ]
    actual = run_top_k(spark, rows, 5, queries_per_block=50, candidates_per_block=20)
    assert actual == dict.fromkeys(brute_force_top_k(rows, 5), 1)


@pytest.mark.parametrize("size", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, size):
    rows = [(n, [n, -1]) for n in range(size)]
    assert set(run_top_k(spark, rows, 5)) == brute_force_top_k(rows, 5)


def test_scan_terminates_early_when_top_candidates_dominate():
    candidates = np.random.default_rng(2).integers(0, 5, (1000, 8)).astype(float)
    candidates[[17, 400, 999]] += 100
    top_indices, depths = scan_sorted_lists(
        np.ones((1, 8)), candidates, np.zeros((1, 1000), bool), 3
    )
    assert sorted(top_indices[0]) == [17, 400, 999]
    assert depths[0] < 20


def test_quantization_rounds_down_and_nulls_non_finite_values(spark):
    rows = [(1, [0.5, -0.001, math.nan, -math.inf, None]), (2, None)]
    result_df = quantize_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    assert dict(result_df.collect()) == {1: [128, -1, None, None, None], 2: None}
