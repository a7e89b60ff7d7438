"""File stream sources and exactly-once micro-batch processing.

Each batch publishes its results and its batch ID atomically. State that needs random key lookups
is kept in Spark's RocksDB state store, which is checkpointed alongside the published tables.
"""

import contextlib
import math
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadweave.plans.scratch import materialize, new_scratch_path, scratch_scope
from quadweave.sources.snapshots import Snapshot
from quadweave.sources.tables import SCHEMAS, read_with_table_schema

CommitMetadata = Mapping[str, Any]
BatchHandler = Callable[[DataFrame, Snapshot, CommitMetadata], None]

FILES_PER_BATCH = 1000

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's changelog, rather than the files that RocksDB rewrites as a result.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one RocksDB instance per join and partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_QUERY_START_LOCK = threading.Lock()


def read_file_stream(
    spark: SparkSession,
    directory: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in `directory`, using the schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(directory)


def read_backfill_stream(
    spark: SparkSession, path: str, table: str, num_batches: int
) -> DataFrame:
    """Stream a static table in `num_batches` batches, or slightly more, to backfill a job.

    File streams read whole files, so a table with too few files is first copied into smaller ones.
    """
    df = read_with_table_schema(spark, path, table)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = new_scratch_path(spark, "backfill")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
    num_files = len(read_with_table_schema(spark, path, table).inputFiles())
    max_files_per_batch = (num_files - 1) // max(num_batches - 1, 1)
    return read_file_stream(
        spark,
        path,
        table,
        max(min(math.ceil(num_files / num_batches), max_files_per_batch), 1),
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit the first occurrence of each row, keeping a 32-byte hash per distinct row in state."""
    digest = F.unhex(F.sha2(F.to_json(F.array(*stream.columns)), 256))
    return stream.withColumn("digest", digest).dropDuplicates(["digest"]).drop("digest")


@contextlib.contextmanager
def _use_state_store_config(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in this block. Session settings take priority."""
    settings = dict(_STATE_STORE_CONFIG)
    context = spark.sparkContext
    if context.master.startswith("local"):
        # Each partition has its own RocksDB instances, so the default of 200 is excessive locally.
        settings["spark.sql.shuffle.partitions"] = str(context.defaultParallelism)
    with _QUERY_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _get_trigger_options(interval: str | None) -> dict[str, Any]:
    return {"processingTime": interval} if interval else {"availableNow": True}


def start_append_query(
    stream: DataFrame, location: str, name: str, interval: str | None = None
) -> StreamingQuery:
    """Append each row of a stateful stream exactly once to the Parquet directory `name`.

    Spark records committed files in a metadata log in that directory and ignores others on read.
    """
    writer = stream.writeStream.format("parquet").trigger(
        **_get_trigger_options(interval)
    )
    with _use_state_store_config(stream.sparkSession):
        return writer.start(
            f"{location}/{name}", checkpointLocation=f"{location}/_streams/{name}"
        )


def await_any_and_stop_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until any of the chained queries terminates or fails, then stop them all."""
    try:
        while not any(query.awaitTermination(1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()


def start_foreach_batch_query(
    stream: DataFrame,
    location: str,
    handler: BatchHandler,
    interval: str | None = None,
    has_state: bool = False,
) -> StreamingQuery:
    """Call `handler` with each batch, the latest snapshot of `location` and the commit metadata.

    Spark replays a batch if the job stopped before checkpointing it; already published batches are
    skipped. Without an `interval`, such as "1 minute", the query stops after all available data.
    With `has_state`, every batch is materialized exactly once, because that commits its state.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot.latest(batch.sparkSession, location)
        with scratch_scope(batch.sparkSession):
            batch = materialize(batch) if has_state else batch
            if batch_id > snapshot.notes.get("batch", -1):
                handler(batch, snapshot, {"batch": batch_id})

    writer = stream.writeStream.foreachBatch(process_batch).trigger(
        **_get_trigger_options(interval)
    )
    with (
        _use_state_store_config(stream.sparkSession)
        if has_state
        else contextlib.nullcontext()
    ):
        return writer.option("checkpointLocation", f"{location}/_stream").start()
