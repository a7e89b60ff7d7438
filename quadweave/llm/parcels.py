"""Shuffle large numbers of small integer records as compressed, packed batches.

Records are the columns of a matrix. A task packs all records for one partition into a single row.
With many partitions those rows would be nearly empty, so a task emits at most `FAN_OUT` rows at a
time. Each row then targets a range of partitions, which later shuffle stages split further.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.llm.arrays import run_offsets
from quadweave.llm.tasks import Batches, map_batches
from quadweave.plans.frames import get_shuffle_partitions

PACKED_BATCH_SCHEMA = "part bigint, size bigint, packed binary"
FAN_OUT = 512
RECORDS_PER_AGGREGATION = 1 << 21
# Values at or above this threshold are hashes, which do not compress.
WIDE_VALUE_THRESHOLD = 1 << 62

_ARROW_SCHEMA = pa.schema(
    {"part": pa.int64(), "size": pa.int64(), "packed": pa.binary()}
)
# Each wide value is replaced by a marker: 0 if it repeats the previous wide value, otherwise 1.
_MARKERS = 2


def pack_records(records: np.ndarray) -> bytes:
    """Compress non-negative integers by byte plane, storing wide values separately."""
    narrow_values = np.ascontiguousarray(records, "<i8") + _MARKERS
    wide_indices = np.flatnonzero(records >= WIDE_VALUE_THRESHOLD)
    wide_values = narrow_values.take(wide_indices) - _MARKERS
    is_new = np.diff(wide_values, prepend=0) != 0
    narrow_values.put(wide_indices, is_new)
    byte_planes = (
        narrow_values.view(np.uint8).reshape(*narrow_values.shape, 8).transpose(0, 2, 1)
    )
    used_bits = np.bitwise_or.reduce(narrow_values, axis=1).astype("<i8")
    payload = byte_planes[used_bits.view(np.uint8).reshape(-1, 8) > 0].tobytes()
    header = np.concatenate(
        [[*narrow_values.shape, is_new.sum()], used_bits, wide_values[is_new]]
    ).astype("<i8")
    return header.tobytes() + pa.compress(payload, "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress records encoded by `pack_records`."""
    n_fields, n_records, n_wide = np.frombuffer(packed, "<i8", 3).tolist()
    used_planes = np.argwhere(
        np.frombuffer(packed, np.uint8, 8 * n_fields, 24).reshape(-1, 8)
    )
    wide_values = np.frombuffer(packed, "<i8", n_wide, 8 * (3 + n_fields))
    payload = memoryview(packed)[8 * (3 + n_fields + n_wide) :]
    byte_planes = np.frombuffer(
        pa.decompress(payload, len(used_planes) * n_records, "zstd", asbytes=True),
        np.uint8,
    )
    records = np.zeros((n_fields, n_records), "<i8")
    byte_view = records.view(np.uint8).reshape(n_fields, n_records, 8)
    byte_view[used_planes[:, 0], :, used_planes[:, 1]] = byte_planes.reshape(
        len(used_planes), n_records
    )
    wide_indices = np.flatnonzero(records < _MARKERS)
    decoded_wide_values = wide_values[np.cumsum(records.take(wide_indices)) - 1]
    records -= _MARKERS
    records.put(wide_indices, decoded_wide_values)
    return records


def rebatch_arrays(
    arrays: Iterable[np.ndarray], batch_size: int = RECORDS_PER_AGGREGATION
) -> Iterator[np.ndarray]:
    """Concatenate a stream of record matrices or 1-D arrays into batches of about `batch_size`."""
    buffer, count = [], 0
    for records in arrays:
        buffer.append(records)
        count += records.shape[-1]
        if count >= batch_size:
            batch, buffer, count = np.hstack(buffer), [], 0
            yield batch
    if buffer:
        yield np.hstack(buffer)


def group_indices_by_partition(
    partition_ids: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct partition id with the ascending indices at which it occurs."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    for begin, end in itertools.pairwise(run_offsets(partition_ids[order])):
        yield int(partition_ids[order[begin]]), order[begin:end]


def as_parcels(records: np.ndarray, partition_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into one `PACKED_BATCH_SCHEMA` row per non-empty partition, preserving order."""
    rows = [
        {
            "part": partition_id,
            "size": len(indices),
            "packed": pack_records(records.take(indices, axis=1)),
        }
        for partition_id, indices in group_indices_by_partition(partition_ids)
    ]
    return pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def unpack_records(batches: Batches) -> Iterator[np.ndarray]:
    """Yield the records of each non-null packed row."""
    for batch in batches:
        yield from map(unpack, batch["packed"].drop_null().to_pylist())


def unpack_by_partition(batches: Batches, batch_size: int) -> Iterator[np.ndarray]:
    """Unpack rows sorted by `part` into single-partition batches of about `batch_size` records."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, partition_rows in itertools.groupby(rows, lambda row: row["part"]):
        yield from rebatch_arrays(
            (unpack(row["packed"]) for row in partition_rows), batch_size
        )


def repartition_packed_records(packed_df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition and locally sort rows by `part`, salting so several tasks can share one `part`."""
    n_salts = math.ceil(get_shuffle_partitions(packed_df.sparkSession) / n_partitions)
    salted_df = packed_df.withColumn(
        "salt", F.pmod(F.xxhash64("packed"), F.lit(n_salts))
    )
    return (
        salted_df.hint("rebalance", "part", "salt")
        .sortWithinPartitions("part")
        .drop("salt")
    )


@dataclass(frozen=True)
class RecordPartitioner:
    """Multi-stage partitioner. `part_of` maps each record to a partition id in [0, `parts`)."""

    parts: int
    part_of: Callable[[np.ndarray], np.ndarray]
    fan_out: int = FAN_OUT

    @property
    def strides(self) -> list[int]:
        """The number of final partitions covered by one `part` value at each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.parts:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def send(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack records for the first shuffle stage."""
        return as_parcels(records, self.part_of(records) // self.strides[0])

    def _relay(self, stride: int, batches: Batches) -> Batches:
        for records in unpack_by_partition(batches, RECORDS_PER_AGGREGATION):
            yield as_parcels(records, self.part_of(records) // stride)

    def relayed(self, packed_df: DataFrame) -> DataFrame:
        """Apply intermediate shuffles to the output of `send` so each row targets one partition."""
        for input_stride, output_stride in itertools.pairwise(self.strides):
            repartitioned_df = repartition_packed_records(
                packed_df, math.ceil(self.parts / input_stride)
            )
            packed_df = map_batches(
                repartitioned_df,
                functools.partial(self._relay, output_stride),
                PACKED_BATCH_SCHEMA,
            )
        return packed_df
