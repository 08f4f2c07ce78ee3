"""Tests that top-k search matches brute force and terminates early when possible."""

import math
from random import Random

import numpy as np

from jobmart.llm.topk_search import (
    SortedLists,
    top_k_candidates,
    quantise_embeddings,
    top_k,
)
from tests.comparing import rows_of


def run_top_k(spark, rows, **options):
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors_df = quantise_embeddings(
        embeddings_df.selectExpr("*", "'extra' AS score", "0 AS vector", "1 AS shard")
    )
    return rows_of(top_k(vectors_df.where("vec_id % 5 = 0"), vectors_df, 5, **options))


def brute_force_top_k(rows):
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 5 == 0):
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], v))
            for n, v in vectors.items()
        }
        top_ids = sorted(vectors.keys() - {query_id}, key=lambda n: (-scores[n], n))[:5]
        yield from ((query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1))


def test_sharded_search_matches_brute_force_including_ties(spark):
    rng = Random(1)
    rows = [(n, rng.choices([-0.51, -0.001, 0.0, 0.25], k=4)) for n in range(-9, 90)]
    edge_cases = [
        None,
        [],
        [0.5],
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [0.0] * 4,
        [1.0] * 6,
    ]
    rows += (
        [(100 + 5 * n, vector) for n, vector in enumerate(edge_cases)]
        + rows[:20]
        + [(None, [9.0])]
    )
    assert run_top_k(spark, rows, shard_rows=30, block_rows=8) == list(
        brute_force_top_k(rows)
    )


def test_handles_fewer_than_k_candidates_and_scores_beyond_double_precision(spark):
    rows = [(0, [4e6, 1 / 256]), (1, [4e6, 1 / 256]), (2, [4e6, 2 / 256])]
    assert run_top_k(spark, rows) == list(brute_force_top_k(rows))


def test_returns_no_rows_without_candidates(spark):
    assert run_top_k(spark, []) == run_top_k(spark, [(0, [1.0])]) == []


def test_terminates_early_when_top_candidates_dominate():
    values = np.random.default_rng(0).integers(0, 10, (8, 1000)).astype(float)
    values[:, [17, 400]] = 50
    sorted_lists = SortedLists(values)
    assert top_k_candidates(sorted_lists, np.ones((1, 8)), 2).tolist() == [[17, 400]]
    assert sorted_lists.depth <= 500
