"""Exact top-k inner product search using the threshold algorithm (Fagin et al. 2001).

Queries are broadcast in size-bounded blocks, and the candidate partitions are scanned in place for
each block. A task processes its candidates one shard at a time, sorting each shard once per
dimension. A query scans all sorted lists best-first and computes the full score of each new vector.
The values at the current depth give an upper bound on the score of any unseen vector, and the scan
stops once that bound cannot beat the k-th result. Results carry over to the task's next shard,
which allows earlier termination.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadweave.llm.tasks import Batches, map_batches
from quadweave.llm.vectors import (
    VALUES_PER_BLOCK,
    VALUES_PER_SHARD,
    as_longs,
    as_matrix,
    broadcast_blocks,
    shards,
)
from quadweave.plans.frames import spread
from quadweave.plans.scratch import GrowingTable, materialize, releasing_shuffles

# A query's running top-k (ids, scores), in descending score order.
Results = tuple[np.ndarray, np.ndarray]

_EMPTY_RESULTS: Results = np.zeros(0, np.int64), np.zeros(0, np.int64)


class SortedLists:
    """A shard of vectors with per-dimension sorted lists. `scored` counts the vectors scored."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        ascending = np.argsort(vectors.T, axis=1)
        self._lists = np.concatenate([ascending[:, ::-1], ascending])
        self.scored = 0

    def search(
        self,
        query: np.ndarray,
        k: int,
        query_id: int,
        prior_results: Results = _EMPTY_RESULTS,
    ) -> Results:
        """Return the top `k` from `prior_results` and this shard's vectors other than `query_id`.

        Ties are broken by the smaller id.
        """
        dimensions = np.flatnonzero(query)
        list_indices = np.where(
            query[dimensions] > 0, dimensions, dimensions + len(query)
        )
        is_unseen = self._ids != query_id
        ids, scores = prior_results
        depth = 0
        while depth < len(self._ids) and is_unseen.any():
            next_depth = min(max(2 * depth, k), len(self._ids))
            is_reached = np.full(len(self._ids), not len(list_indices))
            is_reached[self._lists[list_indices, depth:next_depth]] = True
            new_indices = np.flatnonzero(is_reached & is_unseen)
            is_unseen[new_indices], depth = False, next_depth
            self.scored += len(new_indices)

            ids = np.concatenate([ids, self._ids[new_indices]])
            scores = np.concatenate(
                [scores, as_longs(self._vectors.take(new_indices, axis=0) @ query)]
            )
            if len(scores) > k:
                keep_mask = scores >= np.partition(scores, -k)[-k]
                ids, scores = ids[keep_mask], scores[keep_mask]
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]

            frontier = self._vectors[self._lists[list_indices, depth - 1], dimensions]
            threshold = as_longs(frontier[None] @ query[dimensions])[0]
            # Compare strictly: an unseen vector tied with the k-th score could have a smaller id.
            if len(scores) == k and threshold < scores[-1]:
                break
        return ids, scores


def _search(
    block: Broadcast, k: int, values_per_shard: int, batches: Batches
) -> Batches:
    """Yield one partition's top `k` (query_id, vec_id, score) rows for each query in `block`."""
    query_ids, queries = (
        block.value["vec_id"].to_numpy(),
        block.value["vector"].combine_chunks(),
    )
    if not len(query_ids):
        return
    results = [_EMPTY_RESULTS] * len(query_ids)
    for rows in shards(batches, values_per_shard):
        vectors = as_matrix(
            pa.concat_arrays([queries.cast(rows["vector"].type), rows["vector"]])
        )
        shard = SortedLists(rows["vec_id"].to_numpy(), vectors[len(query_ids) :])
        results = [
            shard.search(query, k, query_id, prior_results)
            for query, query_id, prior_results in zip(vectors, query_ids, results)
        ]
    vec_ids, scores = np.concatenate(results, axis=1)
    query_ids = np.repeat(query_ids, [len(ids) for ids, _ in results])
    yield pa.record_batch({"query_id": query_ids, "vec_id": vec_ids, "score": scores})


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<double>")
    )
    return typed.dropna().groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _rank_results(results: DataFrame, k: int) -> DataFrame:
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = results.withColumn("rank", F.row_number().over(by_score)).where(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    values_per_shard: int = VALUES_PER_SHARD,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top `k` candidates, or all if fewer.

    Both inputs need `vec_id` and an integer-valued `vector`, as produced by `quantise`. Ties are
    broken by the smaller id, and a query never matches its own id. Rows with a null id or vector
    are dropped, and rows are deduplicated by id, keeping the smallest vector. Shorter vectors are
    zero-padded. Scores are clamped to the range of a long.

    `values_per_block` is a soft limit on the ids, components and results in a query block, exceeded
    by less than one query. Neither it nor `values_per_shard` affects the result.
    """
    spark = queries.sparkSession
    candidates = spread(materialize(_clean_vectors(candidates)))
    results = GrowingTable()
    schema = "query_id bigint, vec_id bigint, score bigint"
    for block in broadcast_blocks(_clean_vectors(queries), k, values_per_block):
        search = functools.partial(_search, block, k, values_per_shard)
        with releasing_shuffles(spark):
            results.add(_rank_results(map_batches(candidates, search, schema), k))
    return results.read()
