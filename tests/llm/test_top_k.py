"""Tests for top-k search with the threshold algorithm against brute-force all-pairs scoring."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadweave.llm.top_k import SortedLists, top_k
from quadweave.llm.vectors import quantise
from tests.llm.corpora import make_docs_df
from tests.support.rows import to_multiset


def make_vectors_df(spark, rows):
    df = make_docs_df(spark, rows, "vec_id bigint, embedding array<double>")
    return df.withColumn("vector", quantise(F.col("embedding"), 4))


def reference_top_k(rows, k):
    vectors = {}
    for vec_id, embedding in rows:
        if None not in (vec_id, embedding) and all(
            x is not None and math.isfinite(x) for x in embedding
        ):
            quantised = [math.floor(4 * x) for x in embedding]
            vectors[vec_id] = min(vectors.get(vec_id, quantised), quantised)
    for query_id, query in vectors.items():
        scores = {
            i: sum(a * b for a, b in zip(query, vector))
            for i, vector in vectors.items()
        }
        del scores[query_id]
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), i) for i, score in scores.items()
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    "plan", [{}, {"values_per_shard": 100, "values_per_block": 1500}]
)
def test_top_k_matches_brute_force(spark, settings, plan):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(7)
    rows = [(n, [rng.uniform(-1, 1) for _ in range(4)]) for n in range(300)]
    rows += [(n, [0.9, 0.9, -0.9, 0.0]) for n in range(300, 340)]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [None, 1.0],
        [math.nan],
        [math.inf],
        [1.0],
        [0.5] * 7,
        [3e38, -1e9],
    ]
    rows += [
        *enumerate(edge_cases, 400),
        (None, [1.0]),
        rows[0],
        (1, [-9.0]),
        (-3, [1e9, 1e9 + 0.25]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    assert to_multiset(top_k(vectors_df, vectors_df, 5, **plan)) == to_multiset(
        reference_top_k(rows, 5)
    )


def test_handles_fewer_candidates_than_k_and_empty_input(spark):
    vectors_df = make_vectors_df(spark, [(1, [1.0]), (2, [-1.0])])
    assert sorted(top_k(vectors_df, vectors_df, 10).collect()) == [
        (1, 1, 2, -16),
        (2, 1, 1, -16),
    ]
    assert top_k(vectors_df, vectors_df.limit(0), 10).collect() == []
    assert top_k(vectors_df.limit(0), vectors_df, 10).collect() == []


def test_search_terminates_early_with_exact_results():
    rng = np.random.default_rng(0)
    vectors = np.floor(rng.normal(size=(20_000, 3)) * 20)
    ids = np.arange(20_000)
    shard = SortedLists(ids, vectors)
    for query_id in range(20):
        scores = vectors @ vectors[query_id]
        expected = [i for i in np.lexsort((ids, -scores))[:11] if i != query_id][:10]
        assert shard.search(vectors[query_id], 10, query_id)[0].tolist() == expected
    assert shard.scored < 20 * len(ids) / 5


def test_seeding_with_previous_results_scores_fewer_candidates():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(22_000, 3)) * 20)
    ids = np.arange(22_000)
    first_shard = SortedLists(ids[:20_000], vectors[:20_000])
    unseeded_shard, seeded_shard = (
        SortedLists(ids[20_000:], vectors[20_000:]) for _ in range(2)
    )
    for query_id, query in enumerate(vectors[:20]):
        expected = [
            i for i in np.lexsort((ids, -(vectors @ query)))[:11] if i != query_id
        ][:10]
        assert (
            seeded_shard.search(
                query, 10, query_id, first_shard.search(query, 10, query_id)
            )[0].tolist()
            == expected
        )
        unseeded_shard.search(query, 10, query_id)
    assert seeded_shard.scored < unseeded_shard.scored / 2
