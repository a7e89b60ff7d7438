"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quadweave.files import HadoopDirectory
from quadweave.llm.arrays import run_offsets
from quadweave.plans.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_PACKAGE_DIR = Path(__file__).parents[1]

_prepare_lock = threading.Lock()
_prepared_applications: set[str] = set()


def _ship_package(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    directory = HadoopDirectory(spark, new_scratch_path(spark, "code"))
    filename = f"{_PACKAGE_DIR.name}-tasks.zip"
    directory.create(filename, buffer.getvalue())
    spark.sparkContext.addPyFile(directory.path(filename))


def _prepare_session(spark: SparkSession) -> None:
    """Ship this package to executors and set a small Arrow batch size unless one is configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    app_id = spark.sparkContext.applicationId
    with _prepare_lock:
        if app_id not in _prepared_applications and _PACKAGE_DIR.is_dir():
            _ship_package(spark)
            _prepared_applications.add(app_id)


def map_batches(
    frame: DataFrame, work: Callable[[Batches], Batches], schema
) -> DataFrame:
    """Apply `work` to the Arrow batches of each partition."""
    _prepare_session(frame.sparkSession)
    return frame.mapInArrow(work, schema)


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    work: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Apply `work` to the Arrow batches of each group. Best suited to a few large groups."""

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)

    _prepare_session(frame.sparkSession)
    return frame.groupBy(*keys).applyInArrow(process_group, schema)


def _align_batches_to_groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    pending = []
    for batch in filter(len, batches):
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def map_small_groups(
    frame: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Apply `work` to batches that each hold many complete groups. Group size must be bounded.

    `tasks` sets the number of partitions. By default, Spark sizes them by input bytes.
    """
    partitioned = frame.repartition(tasks, key) if tasks else frame.repartition(key)
    ordered = partitioned.sortWithinPartitions(key)
    return map_batches(
        ordered,
        lambda batches: map(work, _align_batches_to_groups(batches, key)),
        schema,
    )
