"""Exact hard negative mining for contrastive training, using multiway hyperplane trees.

A hard negative has a different label from its anchor and scores slightly below one of the anchor's
positives. After adding a coordinate that places all candidates on a sphere of radius M, the
distance from an anchor a to a candidate x decreases as their score increases:

    distance(a, x) ** 2 = |a| ** 2 + M ** 2 - 2 * score(a, x)

A score window then corresponds to an annulus around the anchor. A `hyperplane_tree` prunes subtrees
whose distance ranges overlap none of the anchor's annuli, and leaves are scored with exact integer
values. Once a window has its top k results, its annulus narrows to scores that could replace them.

Anchors are broadcast in blocks of bounded size. Each task builds trees over its own candidates, one
shard at a time, and emits only its top k rows per window. The search for positives builds one tree
per label bucket, and each anchor traverses only the tree for its own bucket. This saves work even
when the dimensionality is too high for distance-based pruning.
"""

import functools
import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.llm.arrays import run_offsets
from quadweave.llm.hyperplane_tree import LEAF_SIZE, build_tree, iter_candidate_leaves
from quadweave.llm.tasks import Batches, map_batches
from quadweave.llm.vectors import (
    LONG,
    VALUES_PER_BLOCK,
    VALUES_PER_SHARD,
    as_longs,
    as_matrix,
    broadcast_blocks,
    shards,
)
from quadweave.plans.frames import spread
from quadweave.plans.ordering import top_per_group
from quadweave.plans.scratch import (
    GrowingTable,
    LoopState,
    materialize,
    releasing_shuffles,
)

_SEARCH_RESULT_SCHEMA = (
    "anchor bigint, anchor_id bigint, window bigint, vec_id bigint, score bigint"
)
_ANCHORS_PER_TRAVERSAL = 1024
_LABEL_CLASSES = 16
# Annuli are widened by this fraction of the vector norms to allow for rounding error in distances.
_TOLERANCE = 1e-5
_FLOAT32_MAX_EXACT_INT = 2**24


class ScoreWindows(NamedTuple):
    """Inclusive score ranges from `lows` to `highs`, one row per anchor and column per window."""

    lows: np.ndarray
    highs: np.ndarray
    results: int
    same_label: bool


class Labelled(NamedTuple):
    """Vectors with their ids and integer-encoded labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, rows: np.ndarray) -> "Labelled":
        """Return the selected rows."""
        return Labelled(*(column[rows] for column in self))


class WindowSearch:
    """Tracks the top k rows per window, by descending score, and the number of pairs scored."""

    def __init__(self, windows: ScoreWindows):
        self._windows = windows
        shape = (*windows.lows.shape, windows.results)
        self.is_found = np.zeros(shape, bool)
        # Empty slots hold sentinels that rank below any row inside the window.
        self.ids = np.full(shape, LONG.max)
        self.scores = np.repeat(windows.lows[:, :, None], windows.results, axis=2)
        self.scored = 0

    def search(
        self, anchors: Labelled, shard: Labelled, leaf_points: int = LEAF_SIZE
    ) -> None:
        """Search one shard and merge its matches into the top k results."""
        n_buckets = _LABEL_CLASSES if self._windows.same_label else 1
        anchor_buckets = anchors.labels % n_buckets
        shard_buckets = shard.labels % n_buckets
        for bucket in np.intersect1d(anchor_buckets, shard_buckets):
            anchor_idx = np.flatnonzero(anchor_buckets == bucket)
            self._walk(
                anchors, anchor_idx, shard.take(shard_buckets == bucket), leaf_points
            )

    def _walk(
        self,
        anchors: Labelled,
        anchor_idx: np.ndarray,
        shard: Labelled,
        leaf_points: int,
    ) -> None:
        points = shard.vectors.astype(float)
        queries = anchors.vectors.astype(float)
        sq_norms = (points**2).sum(axis=1)
        sq_norm_sums = ((queries**2).sum(axis=1) + sq_norms.max())[:, None]
        augmented_points = np.column_stack([points, np.sqrt(sq_norms.max() - sq_norms)])

        def to_radii(scores: np.ndarray, query_idx: np.ndarray) -> np.ndarray:
            """Convert scores to distances, treating the minimum and maximum long as unbounded."""
            sq_radii = np.where(
                scores == LONG.min, np.inf, sq_norm_sums[query_idx] - 2.0 * scores
            )
            return np.sqrt(np.where(scores == LONG.max, 0, np.maximum(sq_radii, 0)))

        def should_visit(
            query_idx: np.ndarray, min_dist: np.ndarray, max_dist: np.ndarray
        ) -> np.ndarray:
            lows = self.scores[query_idx, :, -1]
            highs = self._windows.highs[query_idx]
            tolerance = _TOLERANCE * np.sqrt(sq_norm_sums[query_idx])
            overlaps = min_dist[:, None] <= to_radii(lows, query_idx) + tolerance
            overlaps &= max_dist[:, None] >= to_radii(highs, query_idx) - tolerance
            return (overlaps & (lows <= highs)).any(axis=1)

        tree = build_tree(augmented_points, leaf_points)
        queries = np.pad(queries, ((0, 0), (0, 1)))
        for start in range(0, len(anchor_idx), _ANCHORS_PER_TRAVERSAL):
            batch_idx = anchor_idx[start : start + _ANCHORS_PER_TRAVERSAL]
            for query_idx, point_idx in iter_candidate_leaves(
                tree, queries, batch_idx, should_visit
            ):
                self._score(query_idx, anchors, shard.take(point_idx))

    def _score(self, query_idx: np.ndarray, anchors: Labelled, leaf: Labelled) -> None:
        scores = anchors.vectors[query_idx] @ leaf.vectors.T
        scores = as_longs(scores) if scores.dtype == object else scores
        self.scored += scores.size
        lows = self.scores[query_idx, :, -1]
        highs = self._windows.highs[query_idx]
        # Scores are exact in their dtype, so rounding the bound to that dtype drops no matches.
        min_scores = lows.min(axis=1, keepdims=True).astype(scores.dtype)
        rows, cols = np.divmod(np.flatnonzero(scores >= min_scores), len(leaf.ids))
        ids = leaf.ids[cols, None]
        scores = as_longs(scores[rows, cols, None])

        is_same_label = anchors.labels[query_idx[rows]] == leaf.labels[cols]
        is_eligible = (is_same_label == self._windows.same_label) & (
            anchors.ids[query_idx[rows]] != ids[:, 0]
        )
        wins_tie = (scores == lows[rows]) & (ids <= self.ids[query_idx[rows], :, -1])
        is_match = (
            is_eligible[:, None]
            & (scores <= highs[rows])
            & ((scores > lows[rows]) | wins_tie)
        )
        pairs, windows = np.nonzero(is_match)
        self._offer(
            query_idx[rows[pairs]] * lows.shape[1] + windows,
            ids[pairs, 0],
            scores[pairs, 0],
        )

    def _offer(self, windows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = self._windows.results
        affected = np.unique(windows)
        current = [
            column.reshape(-1, k) for column in (self.is_found, self.ids, self.scores)
        ]
        incoming = np.ones(len(ids), bool), ids, scores
        is_found, ids, scores = (
            np.append(old[affected], new) for old, new in zip(current, incoming)
        )
        windows = np.append(np.repeat(affected, k), windows)
        order = np.lexsort((~is_found, ids, ~scores, windows))
        top_k = order[run_offsets(windows[order])[:-1, None] + np.arange(k)]
        for column, values in zip(current, (is_found, ids, scores)):
            column[affected] = values[top_k]


def _downcast_if_exact(vectors: np.ndarray) -> np.ndarray:
    """Cast the vectors to float32 for faster multiplication if all inner products stay exact.

    No partial sum of an inner product exceeds the largest squared norm.
    """
    fits_float32 = (
        vectors.dtype != object
        and (vectors**2).sum(axis=1).max() <= _FLOAT32_MAX_EXACT_INT
    )
    return vectors.astype(np.float32) if fits_float32 else vectors


def _align_labelled_vectors(
    anchors: pa.Table, shard: pa.RecordBatch
) -> tuple[Labelled, Labelled]:
    """Convert the anchors and the shard to a common vector dimension, dtype and label encoding."""
    rows = pa.concat_batches(
        [*anchors.cast(shard.schema).to_batches(), shard.sort_by("vec_id")]
    )
    labels = rows["label"].dictionary_encode().indices.to_numpy()
    columns = (
        rows["vec_id"].to_numpy(),
        labels,
        _downcast_if_exact(as_matrix(rows["vector"])),
    )
    return tuple(
        map(
            Labelled._make,
            zip(*(np.split(column, [len(anchors)]) for column in columns)),
        )
    )


def _search(
    block: Broadcast, windows: Broadcast, values_per_shard: int, batches: Batches
):
    """Yield a task's top k candidates for each score window of a block of anchors."""
    search = WindowSearch(windows.value)
    for shard in shards(batches, values_per_shard):
        search.search(*_align_labelled_vectors(block.value, shard))
    anchor_idx, window_idx, _ = np.nonzero(search.is_found)
    yield pa.record_batch(
        {
            "anchor": anchor_idx,
            "anchor_id": block.value["vec_id"].to_numpy()[anchor_idx],
            "window": window_idx,
            "vec_id": search.ids[search.is_found],
            "score": search.scores[search.is_found],
        }
    )


def _build_positive_windows(n_anchors: int, k: int) -> ScoreWindows:
    bounds = (np.full((n_anchors, 1), bound) for bound in (LONG.min, LONG.max))
    return ScoreWindows(*bounds, k, same_label=True)


def _build_negative_windows(
    positives: pa.Table, shape: tuple[int, int], k: int, least_share: Fraction
) -> ScoreWindows:
    """Build a window below each positive's score. Windows for missing positives are empty."""
    lows = np.full(shape, LONG.max)
    highs = np.full(shape, LONG.min)
    indices = positives["anchor"].to_numpy(), positives["place"].to_numpy() - 1
    scores = positives["score"].to_pylist()
    lows[indices], highs[indices] = [
        math.ceil(least_share * score) for score in scores
    ], scores
    return ScoreWindows(lows, highs, k, same_label=False)


def _deduplicate_valid_vectors(df: DataFrame) -> DataFrame:
    column_types = {"vec_id": "bigint", "label": "string", "vector": "array<double>"}
    non_null = df.select(
        [F.col(name).cast(dtype) for name, dtype in column_types.items()]
    ).dropna()
    finite = non_null.where(
        F.forall("vector", lambda component: F.abs(component) < math.inf)
    )
    deduplicated = finite.groupBy("vec_id").agg(
        F.min(F.struct("label", "vector")).alias("row")
    )
    return deduplicated.select("vec_id", "row.*")


def _build_triplets(positives: DataFrame, negatives: DataFrame) -> DataFrame:
    positives = positives.selectExpr(
        "anchor_id",
        "place - 1 AS window",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    return negatives.join(positives, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "place AS rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    least_share: Fraction = Fraction(4, 5),
    values_per_shard: int = VALUES_PER_SHARD,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) rows.

    Both inputs have `vec_id`, `label` and an integer-valued `vector`, as produced by `quantise`.
    Candidates are ranked by descending score (the inner product with the anchor), with ties broken
    by the smaller id. An anchor's positives are the top `positives` candidates with the same label,
    excluding itself. Each positive is paired with the top `negatives` candidates with a different
    label that score between `least_share` and 100% of its own score, so a positive that scores
    below zero gets none. If fewer candidates qualify, all of them are used.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the smallest (label, vector). Shorter vectors are zero-padded,
    scores are clamped to the range of a long, and an empty input gives no rows. The size limits on
    shards and anchor blocks do not affect the result.
    """
    if min(positives, negatives) < 1 or not 0 <= least_share <= 1:
        raise ValueError(
            "positives and negatives must be 1 or more, and least_share from 0 to 1"
        )
    spark, candidates = anchors.sparkSession, spread(
        materialize(_deduplicate_valid_vectors(candidates))
    )

    def find_top_k(block: Broadcast, windows: Broadcast) -> DataFrame:
        search = functools.partial(_search, block, windows, values_per_shard)
        matches = map_batches(candidates, search, _SEARCH_RESULT_SCHEMA)
        order = [F.desc("score"), "vec_id"]
        return top_per_group(
            matches, ["anchor_id", "window"], order, windows.value.results
        )

    triplets = GrowingTable()
    loop_state = LoopState(spark)
    for block in broadcast_blocks(
        _deduplicate_valid_vectors(anchors), positives * negatives, values_per_block
    ):
        with releasing_shuffles(spark):
            positive_windows_bc = spark.sparkContext.broadcast(
                _build_positive_windows(len(block.value), positives)
            )
            positives_df, _ = loop_state.save(find_top_k(block, positive_windows_bc))
            shape = len(block.value), positives
            negative_windows = _build_negative_windows(
                positives_df.toArrow(), shape, negatives, Fraction(str(least_share))
            )
            negative_windows_bc = spark.sparkContext.broadcast(negative_windows)
            triplets.add(
                _build_triplets(positives_df, find_top_k(block, negative_windows_bc))
            )
        positive_windows_bc.destroy()
        negative_windows_bc.destroy()
    return triplets.read()
