"""A geometric near-neighbour access tree (GNAT, Brin 1995) with batched query traversal.

Each internal node has several split points, and every point is assigned to the subtree of the
nearest one. The node stores the minimum and maximum distance from each split point to each subtree.
Given a query's distance to a split point, the triangle inequality bounds its distance to every
point in a subtree. The subtree is pruned if those bounds do not overlap the query's search range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

SPLIT_POINTS = 8
LEAF_SIZE = 512

# Equidistant points never split evenly, so recursion stops at this depth with an oversized leaf.
_MAX_DEPTH = 16

# Takes query indices and their lower and upper distance bounds to a subtree, and returns a mask of
# the queries that may have a result in it.
SubtreePredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class InternalNode(NamedTuple):
    """A node where `nearest[i, j]` and `farthest[i, j]` bound split point i's distance to subtree j."""

    split_points: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    subtrees: list[Tree]


# A leaf is an array of point indices in ascending order.
Tree = InternalNode | np.ndarray


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each of `points` to each of `others`."""
    sq_norms = [np.einsum("ij,ij->i", matrix, matrix) for matrix in (points, others)]
    return np.sqrt(
        np.maximum(sq_norms[0][:, None] + sq_norms[1] - 2 * (points @ others.T), 0)
    )


def _select_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select split points by farthest-first traversal of an evenly spaced sample."""
    sample = points[np.linspace(0, len(points) - 1, 4 * count).astype(np.intp)]
    distances = pairwise_distances(sample, sample)
    selected = [0]
    while len(selected) < count:
        selected.append(distances[selected].min(axis=0).argmax())
    return sample[selected]


def build_tree(points: np.ndarray, leaf_points: int = LEAF_SIZE) -> Tree:
    """Build a tree over the rows of a matrix. Duplicates share a leaf regardless of its size."""

    def build_subtree(point_idx: np.ndarray, depth: int) -> Tree:
        if len(point_idx) <= leaf_points or depth == _MAX_DEPTH:
            return point_idx
        node_points = points[point_idx]
        split_points = _select_farthest_points(
            node_points, min(SPLIT_POINTS, 2 * len(point_idx) // leaf_points)
        )
        distances = pairwise_distances(split_points, node_points)
        used_splits, assignments = np.unique(
            distances.argmin(axis=0), return_inverse=True
        )
        if len(used_splits) == 1:
            return point_idx
        masks, distances = [
            assignments == i for i in range(len(used_splits))
        ], distances[used_splits]
        return InternalNode(
            split_points[used_splits],
            np.column_stack([distances[:, mask].min(axis=1) for mask in masks]),
            np.column_stack([distances[:, mask].max(axis=1) for mask in masks]),
            [build_subtree(point_idx[mask], depth + 1) for mask in masks],
        )

    return build_subtree(np.arange(len(points)), 0)


def iter_candidate_leaves(
    tree: Tree,
    queries: np.ndarray,
    query_idx: np.ndarray,
    should_visit: SubtreePredicate,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query indices, point indices) per leaf, for queries in `query_idx` that don't prune it.

    `should_visit` is called just before entering a subtree, so the caller's results from one leaf
    can prune the next. To maximise pruning, each query first visits the leaf that contains it.
    """

    def traverse(
        node: Tree, query_idx: np.ndarray, is_first_descent: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        if not isinstance(node, InternalNode):
            for start in range(0, len(node), LEAF_SIZE):
                yield query_idx, node[start : start + LEAF_SIZE]
            return
        distances = pairwise_distances(queries[query_idx], node.split_points)[
            :, :, None
        ]
        min_dist = np.maximum(distances - node.farthest, node.nearest - distances).max(
            axis=1
        )
        max_dist = (distances + node.farthest).min(axis=1)
        nearest_split = (
            distances[:, :, 0].argmin(axis=1)
            if is_first_descent
            else np.full(len(query_idx), -1)
        )
        for is_nearest in (True, False) if is_first_descent else (False,):
            for i, subtree in enumerate(node.subtrees):
                active = np.flatnonzero((nearest_split == i) == is_nearest)
                active = active[
                    should_visit(
                        query_idx[active], min_dist[active, i], max_dist[active, i]
                    )
                ]
                if len(active):
                    yield from traverse(subtree, query_idx[active], is_nearest)

    return traverse(tree, query_idx, True)
