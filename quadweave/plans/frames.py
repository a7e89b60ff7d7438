"""Utilities for combining and repartitioning DataFrames and running actions concurrently."""

import contextvars
import functools
import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Name = TypeVar("Name")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8
_COPIES_PER_CHUNK = 100_000
_BYTES_PER_SPLIT = 128 << 20
_UNKNOWN_SIZE = 2**62
# About 500,000 quads in Parquet, which take 20x as much space in memory.
STORED_BYTES_PER_TASK = 8 << 20


def union_all(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), frames
    )


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows found in only one input, with `change` set to delete or insert."""
    tagged = union_all(
        before.withColumn("side", F.lit(1)), after.withColumn("side", F.lit(2))
    )
    tagged = repartition_by_hash(tagged, *before.columns)
    changed = (
        tagged.groupBy(before.columns)
        .agg(F.bit_or("side").alias("sides"))
        .where("sides < 3")
    )
    return changed.selectExpr(
        *before.columns, "if(sides = 1, 'delete', 'insert') AS change"
    )


def tally(keys: Sequence[str], frames: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per key, with one count column per named DataFrame (0 if the key is absent)."""
    tagged = union_all(
        *[
            frame.select(*keys, F.lit(name).alias("counted"))
            for name, frame in frames.items()
        ]
    )
    counts = [F.count_if(F.col("counted") == name).alias(name) for name in frames]
    return tagged.groupBy(*keys).agg(*counts)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, workload: float) -> int:
    """Round `workload`, measured in tasks, up to a positive multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return max(math.ceil(workload / cores), 1) * cores


def spread(frame: DataFrame) -> DataFrame:
    """Repartition a small input across all cores ahead of expensive per-row work.

    Inputs that are large or of unknown size keep their partitioning.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    num_files = len(frame.inputFiles())
    if num_files >= cores or _estimate_size_bytes(frame) > cores * _BYTES_PER_SPLIT:
        return frame
    return frame.repartition(cores)


def _estimate_size_bytes(frame: DataFrame) -> int:
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _estimate_task_count(frame: DataFrame, added_bytes: int = 0) -> int | None:
    """Estimate a task count from the source table sizes, or return None if small or unknown."""
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    tables = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    sizes = (int(str(table.stats().sizeInBytes())) for table in tables.values())
    stored_bytes = sum(size for size in sizes if size < _UNKNOWN_SIZE)
    workload = (stored_bytes + added_bytes) / STORED_BYTES_PER_TASK
    return compute_task_count(frame.sparkSession, workload) if workload > 1 else None


def repartition_by_range(
    frame: DataFrame, *order: Column | str, added_bytes: int = 0
) -> DataFrame:
    """Range-partition by `order`, scaling with input size so each partition sorts in memory.

    `added_bytes` is the on-disk size of any data added between the repartition and the sort.
    """
    tasks = _estimate_task_count(frame, added_bytes)
    return (
        frame.repartitionByRange(tasks, *order)
        if tasks
        else frame.repartitionByRange(*order)
    )


def repartition_by_hash(frame: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a large DataFrame by high-cardinality `keys` before aggregating on them.

    Otherwise Spark builds a hash table per input split for a partial aggregation that removes few
    rows, then another for each of a fixed number of partitions. This bounds the data per task.
    """
    tasks = _estimate_task_count(frame)
    return frame.repartition(tasks, *keys) if tasks else frame


def distinct_rows(frame: DataFrame) -> DataFrame:
    """Deduplicate a full table that has few duplicates, using `repartition_by_hash`."""
    return repartition_by_hash(frame, *frame.columns).distinct()


def is_broadcastable(frame: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    sql_conf = frame.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(frame) <= sql_conf.autoBroadcastJoinThreshold()


def replicate_rows(frame: DataFrame, count: str, number: str) -> DataFrame:
    """Repeat each row by its `count` column, numbering the copies from 1 in column `number`.

    Copies are generated in chunks distributed across tasks, so one row can expand to billions.
    """
    start = F.explode(
        F.sequence(F.lit(1), F.col(count).cast("bigint"), F.lit(_COPIES_PER_CHUNK))
    )
    chunks = frame.where(F.col(count) > 0).withColumn(number, start)
    end = F.least(F.col(number) + (_COPIES_PER_CHUNK - 1), F.col(count))
    repartitioned = chunks.repartition(get_shuffle_partitions(frame.sparkSession))
    return repartitioned.withColumn(number, F.explode(F.sequence(number, end)))


def _has_local_relation(frame: DataFrame) -> bool:
    return (
        "LocalRelation"
        in frame._jdf.queryExecution().analyzed().collectLeaves().toString()
    )


def run_concurrently(
    action: Callable[[Name, DataFrame], Result], frames: Mapping[Name, DataFrame]
) -> dict[Name, Result]:
    """Run an action on several DataFrames concurrently, so stragglers do not leave cores idle.

    The actions inherit the caller's job group and tags, so cancellation propagates to them.
    They run sequentially if any plan contains a `LocalRelation`: Spark evaluates lambda
    expressions on in-memory rows during planning, and doing so concurrently gives wrong results.
    """
    if len(frames) < 2 or any(map(_has_local_relation, frames.values())):
        return {name: action(name, frame) for name, frame in frames.items()}
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {}
        for name, frame in frames.items():
            task = inheritable_thread_target(frame.sparkSession)(action)
            futures[name] = pool.submit(
                contextvars.copy_context().run, task, name, frame
            )
        return {name: future.result() for name, future in futures.items()}
