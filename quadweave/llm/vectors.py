"""Integer-quantised vectors with exact inner products, and helpers for blockwise search."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.llm.arrays import from_list_array, offsets_to_segment_ids, concat_ranges
from quadweave.llm.tasks import Batches
from quadweave.plans.ordering import with_global_row_number
from quadweave.plans.scratch import materialize_with_metrics

VALUES_PER_SHARD = 1 << 20
VALUES_PER_BLOCK = 1 << 21
LONG = np.iinfo(np.int64)

_MAX_EXACT_DOUBLE = 2.0**53


def quantise(vector: Column, scale: float) -> Column:
    """Map each component to floor(scale * x) as a double; null if any is null or not finite."""

    def scale_and_floor(component: Column) -> Column:
        scaled = component.cast("double") * scale
        rounded = F.rint(scaled)
        return F.when(rounded > scaled, rounded - 1).otherwise(rounded)

    components = F.transform(vector, scale_and_floor)
    return F.when(F.forall(components, lambda x: F.abs(x) < math.inf), components)


def as_longs(scores: np.ndarray) -> np.ndarray:
    """Cast inner products of `as_matrix` rows to int64, clipping out-of-range values."""
    clipped = np.clip(scores, LONG.min, LONG.max) if scores.dtype == object else scores
    return clipped.astype(np.int64)


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a zero-padded matrix: doubles if inner products stay exact, otherwise Python ints."""
    values, offsets = from_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[offsets_to_segment_ids(offsets), concat_ranges(0, lengths)] = values
    if np.abs(values).max(initial=0) < math.sqrt(
        _MAX_EXACT_DOUBLE / max(lengths.max(), 1)
    ):
        return matrix
    return np.frompyfunc(int, 1, 1)(matrix)


def shards(batches: Batches, values_per_shard: int) -> Batches:
    """Concatenate batches until each shard reaches `values_per_shard` ids and components."""
    buffer, num_values = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        num_values += len(batch) + len(batch["vector"].flatten())
        if num_values >= values_per_shard:
            yield pa.concat_batches(buffer)
            buffer, num_values = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def broadcast_blocks(
    queries: DataFrame, results_per_query: int, values_per_block: int
) -> Iterator[Broadcast]:
    """Yield `queries` as one or more broadcast Arrow tables, destroying each before the next.

    A block may exceed `values_per_block` (ids, components and results) by less than one query.
    """
    sized_df = queries.withColumn("values", F.size("vector") + 1 + results_per_query)
    cumulative_df, metrics = materialize_with_metrics(
        with_global_row_number(sized_df, ["vec_id"], "values"), values=F.max("place")
    )
    for offset in range(0, metrics["values"] or 1, values_per_block):
        block_df = cumulative_df.where(
            F.col("place").between(offset + 1, offset + values_per_block)
        )
        block_bc = queries.sparkSession.sparkContext.broadcast(
            block_df.select(queries.columns).toArrow()
        )
        yield block_bc
        block_bc.destroy()
