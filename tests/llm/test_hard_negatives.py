"""Tests for hard-negative mining: agreement with brute force and search tree pruning."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from quadweave.llm.hard_negatives import (
    Labelled,
    ScoreWindows,
    WindowSearch,
    mine_hard_negatives,
)
from quadweave.llm.hyperplane_tree import InternalNode, build_tree, pairwise_distances
from tests.llm.corpora import make_docs_df
from tests.support.rows import to_multiset

SCHEMA = "vec_id bigint, label string, vector array<double>"


def get_valid_vectors(rows):
    min_by_id = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and None not in vector:
            if all(map(math.isfinite, vector)):
                min_by_id[vec_id] = min(
                    min_by_id.get(vec_id, (label, vector)), (label, vector)
                )
    return min_by_id


def reference_hard_negatives(
    anchors, candidates, positives=5, negatives=5, min_ratio=Fraction(4, 5)
):
    def clamped_dot(left, right):
        return min(
            max(sum(int(x) * int(y) for x, y in zip(left, right)), -(2**63)), 2**63 - 1
        )

    candidates = get_valid_vectors(candidates)
    for anchor_id, (label, vector) in get_valid_vectors(anchors).items():
        ranked = sorted(
            (-clamped_dot(vector, other_vector), vec_id, other_label == label)
            for vec_id, (other_label, other_vector) in candidates.items()
            if vec_id != anchor_id
        )
        for pos_score, positive_id in [
            (-s, n) for s, n, same_label in ranked if same_label
        ][:positives]:
            hard_negatives = [
                (-s, n)
                for s, n, same_label in ranked
                if not same_label and min_ratio * pos_score <= -s <= pos_score
            ]
            for rank, (neg_score, negative_id) in enumerate(
                hard_negatives[:negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, pos_score, neg_score


def random_rows(count, dimensions, max_abs):
    generator = random.Random(count)

    def random_vector():
        return [float(generator.randint(-max_abs, max_abs)) for _ in range(dimensions)]

    return [(n, generator.choice("abc"), random_vector()) for n in range(count)]


def run_mining(spark, anchors, candidates, **options):
    dfs = (make_docs_df(spark, rows, SCHEMA) for rows in (anchors, candidates))
    return to_multiset(mine_hard_negatives(*dfs, **options))


def test_edge_cases_and_ties_match_brute_force_across_block_and_shard_sizes(spark):
    rows = random_rows(300, 4, 3)
    rows += [(n, "abc"[n % 3], [3.0, 3.0, 0.0, 1.0]) for n in range(1000, 1150)]
    edge_cases = [
        (None, "a", [9.0] * 4),
        (500, None, [9.0] * 4),
        (501, "a", None),
        (502, "a", [9.0, None, 9.0, 9.0]),
        (503, "a", [math.nan] * 4),
        (504, "b", [math.inf] * 4),
        (505, "a", []),
        (506, "b", [2.0]),
        (507, "alone", [1.0] * 4),
        (508, "b", [1.0] * 4),
        (508, "a", [2.0] * 4),
        (2**63 - 1, "c", [3.0] * 4),
    ]
    anchors = rows[::25] + edge_cases + rows[:1]
    rows = rows + edge_cases + rows[:9]
    expected = to_multiset(reference_hard_negatives(anchors, rows))
    assert (
        run_mining(spark, anchors, rows, values_per_shard=100, values_per_block=400)
        == expected
    )
    options = {"positives": 2, "negatives": 70, "least_share": 0.1}
    expected = to_multiset(
        reference_hard_negatives(anchors, rows, 2, 70, Fraction(1, 10))
    )
    assert run_mining(spark, anchors, rows, **options) == expected


def test_scores_are_exact_beyond_float64_precision_and_negative_scores_have_no_window(
    spark,
):
    large = float(2**30)
    rows = [
        (0, "a", [large, 1.0]),
        (1, "a", [large, 2.0]),
        (2, "b", [large, 3.0]),
        (3, "b", [large, 1.0]),
    ]
    rows += [
        (4, "a", [-5.0, 0.0]),
        (5, "b", [-5.0, 0.0]),
        (6, "a", [1e30]),
        (7, "b", [2e30]),
    ]
    expected = [(0, 1, 1, 3, 2**60 + 2, 2**60 + 1), (0, 6, 1, 7, 2**63 - 1, 2**63 - 1)]
    assert run_mining(spark, rows[:1], rows) == to_multiset(expected)


@pytest.mark.parametrize("length", [4090.0, 4097.0, 30_000.0])
def test_distinguishes_adjacent_scores_near_float32_precision_limit(spark, length):
    rows = [(n, "ab"[n % 2], [length, float(n % 30 + 1)]) for n in range(60)]
    expected = to_multiset(reference_hard_negatives(rows[:2], rows))
    assert len(expected) == 50 and run_mining(spark, rows[:2], rows) == expected


def test_empty_inputs(spark):
    rows = random_rows(20, 2, 5)
    assert not run_mining(spark, [], rows) and not run_mining(spark, rows, [])


def members_of(tree):
    return (
        np.concatenate(list(map(members_of, tree.subtrees)))
        if isinstance(tree, InternalNode)
        else tree
    )


@pytest.mark.parametrize(
    "points",
    [np.random.default_rng(1).normal(size=(900, 5)), np.ones((900, 5)), np.eye(300)],
    ids=["random", "copies", "equidistant"],
)
def test_tree_indexes_every_point_with_tight_distance_bounds(points):
    stack = [build_tree(points, leaf_points=10)]
    assert sorted(members_of(stack[0])) == list(range(len(points)))
    while stack:
        if isinstance(node := stack.pop(), InternalNode):
            stack += node.subtrees
            for i, subtree in enumerate(node.subtrees):
                distances = pairwise_distances(
                    node.split_points, points[members_of(subtree)]
                )
                assert distances.min(axis=1) == pytest.approx(
                    node.nearest[:, i], abs=1e-6
                )
                assert distances.max(axis=1) == pytest.approx(
                    node.farthest[:, i], abs=1e-6
                )


def test_search_prunes_most_subtrees_in_low_dimensions_and_stays_exact():
    generator = np.random.default_rng(11)
    vectors = generator.normal(size=(20_000, 3))
    vectors = np.floor(1000 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    shard = Labelled(np.arange(20_000), generator.integers(0, 4, 20_000), vectors)
    anchors = Labelled(*(column[:40] for column in shard))
    upper_bounds = generator.integers(900_000, 1_000_000, (40, 2))
    search = WindowSearch(
        ScoreWindows(upper_bounds * 4 // 5, upper_bounds, 5, same_label=False)
    )
    search.search(anchors, shard, leaf_points=32)
    assert search.scored < 0.2 * 40 * 20_000
    for (anchor, window), upper_bound in np.ndenumerate(upper_bounds):
        scores = vectors @ vectors[anchor]
        eligible_ids = np.flatnonzero(
            (scores <= upper_bound) & (shard.labels != shard.labels[anchor])
        )
        expected_ids = eligible_ids[
            np.argsort(-scores[eligible_ids], kind="stable")[:5]
        ]
        assert search.ids[anchor, window].tolist() == expected_ids.tolist()


@pytest.mark.parametrize("labels", [10, 300])
def test_positive_search_scores_small_fraction_of_pairs_in_high_dimensions(labels):
    generator = np.random.default_rng(labels)
    vectors = np.floor(32 * generator.normal(size=(6000, 64)))
    shard = Labelled(np.arange(6000), np.arange(6000) % labels, vectors)
    bounds = (np.full((50, 1), bound) for bound in (-(2**63), 2**63 - 1))
    search = WindowSearch(ScoreWindows(*bounds, 5, same_label=True))
    search.search(shard.take(np.arange(50)), shard, leaf_points=64)
    assert search.scored <= 0.1 * 50 * 6000
    for anchor in range(50):
        same_label_ids = np.flatnonzero(
            (shard.labels == shard.labels[anchor]) & (shard.ids != anchor)
        )
        expected_ids = same_label_ids[
            np.argsort(-vectors[same_label_ids] @ vectors[anchor], kind="stable")[:5]
        ]
        assert search.ids[anchor, 0].tolist() == expected_ids.tolist()
