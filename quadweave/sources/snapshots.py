"""Atomic publishing of multiple tables as versioned snapshots.

Tables are written to new folders under a location. They become visible atomically when a small
manifest listing them is committed as the next version. A job that fails before the commit leaves
the previous version intact, and published data is never modified or deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from quadweave.files import HadoopDirectory
from quadweave.plans.frames import run_concurrently

Tables = Mapping[str, DataFrame]

# Compact this many folders with the same append count, so streaming leaves few folders to read.
FOLDERS_PER_MERGE = 16
ROWS_PER_PAGE = 1000


class ConcurrentPublishError(RuntimeError):
    """Raised when another job published a version after this job read the location."""


@dataclass(frozen=True)
class Layout:
    """Physical table layout that enables data skipping for point lookups on `key`.

    Files are sorted by the `within` columns and then by the key. They use small pages and a Bloom
    filter on the key. With `split_by`, the table is range-partitioned in that order, and the extra
    columns spread a hot key across files. `ranged` means the input is already range-partitioned.
    `folders_by` lists the directory partition columns.
    """

    key: str
    within: tuple[str, ...] = ()
    split_by: tuple[str, ...] = ()
    folders_by: tuple[str, ...] = ()
    ranged: bool = False

    @property
    def range_order(self) -> list[str]:
        """The columns used to range-partition the table."""
        return [*self.folders_by, *self.within, self.key, *self.split_by]

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a Parquet writer that applies this layout to `rows`."""
        sort_columns = [*self.folders_by, *self.within, self.key]
        if self.split_by and not self.ranged:
            rows = rows.repartitionByRange(*self.range_order)
        options = {
            "parquet.page.row.count.limit": ROWS_PER_PAGE,
            "parquet.columnindex.truncate.length": 256,
            f"parquet.bloom.filter.enabled#{self.key}": True,
            f"parquet.bloom.filter.fpp#{self.key}": 0.001,
            f"parquet.bloom.filter.candidates.number#{self.key}": 8,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.max.bytes": 2 << 20,
        }
        if self.split_by:
            # Unlike Snappy, Zstandard compresses the hex ids of generated nodes to half their size.
            options["compression"] = "zstd"
        writer = rows.sortWithinPartitions(sort_columns).write
        return writer.partitionBy(*self.folders_by).options(**options)


@dataclass(frozen=True)
class TableFiles:
    """A table's schema, file format and data folders, with the append count of each folder."""

    schema: dict[str, Any]
    folders: dict[str, int]
    format: str = "parquet"

    @property
    def paths(self) -> list[str]:
        """The folder paths, oldest first."""
        return list(self.folders)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows of the table."""
        reader = spark.read.schema(StructType.fromJson(self.schema)).format(self.format)
        # Each folder may be partitioned, which Spark otherwise treats as a directory conflict.
        return reader.load(self.paths, ignoreInvalidPartitionPaths=True)

    def due_for_merging(self) -> dict[str, int]:
        """Return the folders to compact on the next append. Tiering limits write amplification."""
        to_merge, tier_size = {}, 1
        while True:
            tier = {
                path: count
                for path, count in self.folders.items()
                if count == tier_size
            }
            if len(tier) < FOLDERS_PER_MERGE - 1:
                return to_merge
            to_merge, tier_size = to_merge | tier, tier_size * FOLDERS_PER_MERGE


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _find_latest_version(manifests: HadoopDirectory) -> int:
    """Binary search for the latest version. Versions are contiguous, so no listing is needed."""
    low, high = 0, 1
    while manifests.has(_manifest_name(high)):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        if manifests.has(_manifest_name(mid)):
            low = mid
        else:
            high = mid
    return low


@dataclass(frozen=True)
class Snapshot:
    """One version of the tables at a location, with the publishing job's metadata in `notes`."""

    spark: SparkSession
    location: str
    version: int = 0
    tables: Mapping[str, TableFiles] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    layouts: Mapping[str, Layout] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, location: str) -> Snapshot:
        """Load the latest version, or the empty version 0 if nothing has been published."""
        empty = cls(spark, HadoopDirectory(spark, location).location)
        return empty.at(_find_latest_version(empty._manifests()))

    def _manifests(self) -> HadoopDirectory:
        return HadoopDirectory(self.spark, f"{self.location}/_versions")

    def at(self, version: int) -> Snapshot:
        """Load the given version from the same location."""
        if version == 0:
            return Snapshot(self.spark, self.location)
        manifest = json.loads(self._manifests().read(_manifest_name(version)))
        tables = {
            name: TableFiles(**files) for name, files in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.location, version, tables, manifest["notes"])

    def table(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table. If `like` is given, a missing table is read as empty with that schema."""
        if name not in self.tables:
            if like is None:
                raise KeyError(
                    f"version {self.version} of {self.location} has no table {name!r}"
                )
            return like.limit(0)
        return self.tables[name].read(self.spark)

    def all_tables(self) -> dict[str, DataFrame]:
        """Return all tables, keyed by name."""
        return {name: self.table(name) for name in self.tables}

    def without(self, *names: str) -> Snapshot:
        """Return a copy without the named tables, as the base for the next version."""
        remaining = {
            name: files for name, files in self.tables.items() if name not in names
        }
        return replace(self, tables=remaining)

    def laying_out(self, layouts: Mapping[str, Layout]) -> Snapshot:
        """Return a copy that uses the given table layouts for subsequent writes."""
        return replace(self, layouts={**self.layouts, **layouts})

    def stage(
        self,
        tables: Tables,
        appends: Tables | None = None,
        file_format: str = "parquet",
    ) -> Snapshot:
        """Write tables for the next version, visible only in the returned snapshot until published."""
        appends = appends or {}
        run_id = f"v{self.version + 1}-{uuid.uuid4().hex[:12]}"

        def write_table(name: str, df: DataFrame) -> TableFiles:
            path = f"{self.location}/{_encode_folder_name(name)}/{run_id}"
            folders = {path: int(name in appends)}
            if name in appends and name in self.tables:
                existing = self.tables[name]
                if to_merge := existing.due_for_merging():
                    df = df.unionByName(
                        replace(existing, folders=to_merge).read(self.spark)
                    )
                retained = {
                    folder: count
                    for folder, count in existing.folders.items()
                    if folder not in to_merge
                }
                folders = {**retained, path: 1 + sum(to_merge.values())}
            writer = self.layouts[name].writer(df) if name in self.layouts else df.write
            writer.format(file_format).save(path)
            return TableFiles(df.schema.jsonValue(), folders, file_format)

        return replace(
            self,
            tables={
                **self.tables,
                **run_concurrently(write_table, {**tables, **appends}),
            },
        )

    def publish(
        self,
        tables: Tables | None = None,
        appends: Tables | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Publish the next version: overwrite `tables`, append `appends` and keep other tables."""
        staged = self.stage(tables or {}, appends)
        published = replace(
            staged, version=self.version + 1, notes={**self.notes, **(notes or {})}
        )
        published._commit()
        return published

    def _commit(self) -> None:
        tables = {name: asdict(files) for name, files in self.tables.items()}
        manifest = json.dumps({"tables": tables, "notes": self.notes})
        try:
            self._manifests().create(_manifest_name(self.version), manifest)
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"version {self.version} of {self.location} exists; reopen it and run again"
            ) from error


def _encode_folder_name(table_name: str) -> str:
    """Escape a table name, which may be derived from a label, as a portable folder name."""
    return re.sub(r"[^A-Za-z0-9_]", lambda match: f"-{ord(match[0]):x}-", table_name)


def create_empty_snapshot(spark: SparkSession, location: str) -> Snapshot:
    """Return a base for the next version of `location` with no tables or notes from prior runs."""
    return replace(Snapshot.latest(spark, location), tables={}, notes={})


def publish_output(
    location: str, tables: Tables, file_format: str = "parquet"
) -> Snapshot:
    """Publish a new version of `location` that contains only `tables`."""
    snapshot = create_empty_snapshot(next(iter(tables.values())).sparkSession, location)
    return snapshot.stage(tables, file_format=file_format).publish()
