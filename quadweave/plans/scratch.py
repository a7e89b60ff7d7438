"""Intermediate results, written to the shared folder that `spark.checkpoint.dir` names.

A written table cuts the lineage, outlives any executor and has a true size. Spark checks that
size before it broadcasts the table, and shuffles it otherwise.
"""

import contextlib
import functools
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quadweave.files import HadoopDirectory
from quadweave.plans.frames import run_concurrently

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="quadweave-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{Path(_local_temp_dir().name).as_posix()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside this context on exit.

    DataFrames that read them must not be used afterwards. Tables written outside a scope are kept,
    because a lazily evaluated result may need them at any time.
    """
    shared_dir = HadoopDirectory(spark, get_shared_folder(spark))
    name = f"scope-{uuid.uuid4().hex}"
    token = _scope.set(shared_dir.path(name))
    try:
        yield
    finally:
        _scope.reset(token)
        shared_dir.remove(name)


@contextlib.contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in this context finishes.

    Otherwise they remain until garbage collection. An explicit session setting is not overridden.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique intermediate path, cleaned up by the enclosing `scratch_scope`, if any."""
    return f"{_scope.get() or get_shared_folder(spark)}/step-{uuid.uuid4().hex}"


def _write(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _observe_metrics(
    df: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    exprs = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    return df.observe(observation, *exprs), observation


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to Parquet and return a DataFrame that reads it back."""
    return _write(df, new_intermediate_path(df.sparkSession), compression)


def materialize_all(*dfs: DataFrame, compression: str | None = None) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    dfs_by_index = dict(enumerate(dfs))
    return list(
        run_concurrently(
            lambda _, df: materialize(df, compression), dfs_by_index
        ).values()
    )


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df`, computing its row count (`rows`) and `metrics` in the same pass."""
    observed_df, observation = _observe_metrics(df, metrics)
    return materialize(observed_df), observation.get


class GrowingTable:
    """An append-only intermediate table whose parts may depend on earlier parts."""

    def __init__(self):
        self._parts: dict[str, DataFrame] = {}

    def add(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a new part and return it."""
        path = new_intermediate_path(df.sparkSession)
        self._parts[path] = _write(df, path)
        return self._parts[path]

    def read(self) -> DataFrame:
        """Read all parts in a single scan."""
        first_part = next(iter(self._parts.values()))
        return first_part.sparkSession.read.schema(first_part.schema).parquet(
            *self._parts
        )


class LoopState:
    """Checkpointed state of an iterative algorithm. Each save deletes the previous checkpoint."""

    def __init__(self, spark: SparkSession):
        self._folder = HadoopDirectory(spark, new_intermediate_path(spark))
        self._saved = 0

    def save(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `materialize_with_metrics`, but invalidates the previously returned DataFrame."""
        observed_df, observation = _observe_metrics(df, metrics)
        state_df = _write(observed_df, self._folder.path(f"state-{self._saved + 1}"))
        if self._saved:
            self._folder.remove(f"state-{self._saved}")
        self._saved += 1
        return state_df, observation.get
