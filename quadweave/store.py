"""A versioned quad store on plain Parquet.

A version is a base quads table plus the change rows published since that table was written. The
cost of publishing therefore depends on the size of the change, not of the store, and unaffected
graphs are not touched. `compact` merges the changes back into the base table.

Tables written by the store are clustered. Graphs are hashed into a few buckets (the `shelf`
partition column), and each bucket is range-partitioned by graph, predicate and subject. Reading one
graph scans one bucket, and filtering on predicates or a few subjects skips other files and pages.

A store may also keep an *object index*: a copy of the table sorted by graph and object. It provides
the same data skipping for incoming edges and value lookups as the base table does for subjects.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadweave.config import GraphConfig, StoreConfig
from quadweave.files import HadoopDirectory
from quadweave.functions import terms
from quadweave.graphs.stored import GraphFamily, StoredGraph
from quadweave.plans.frames import (
    difference,
    distinct_rows,
    repartition_by_range,
    is_broadcastable,
)
from quadweave.plans.joins import (
    join,
    mark_join,
    anti_join_batch,
    bloom_anti_join,
    pick,
    batch_range_filter,
)
from quadweave.plans.scratch import materialize
from quadweave.plans.seeking import is_seekable
from quadweave.sources.quads import (
    QUAD,
    TRIPLE,
    TripleFilter,
    decode_quads,
    is_in_graph,
    encode_quads,
)
from quadweave.sources.snapshots import (
    Layout,
    Snapshot,
    TableFiles,
    Tables,
    create_empty_snapshot,
)
from quadweave.sources.tables import SCHEMAS
from quadweave.writes.changes import ChangeSet, HasChanges

_QUADS = "quads"
_CHANGES = "changes"
_BY_OBJECT = "quads_by_object"
_QUAD_JOIN_KEYS = ["graph", *TRIPLE]
_NUM_GRAPH_BUCKETS = 32
_LAYOUTS = {
    _QUADS: Layout("s", within=("g", "p"), split_by=("o",), folders_by=("shelf",)),
    _CHANGES: Layout("s", within=("g", "p")),
    _BY_OBJECT: Layout("o", within=("g",), split_by=("p", "s"), folders_by=("shelf",)),
}


@dataclass(frozen=True)
class QuadStore:
    """One version of a store. Methods that publish return the next version.

    They accept `overwrites` and `appends`: side tables, such as a quarantine table, to overwrite or
    append to in the same commit. Use `table` to read them back.
    """

    snapshot: Snapshot

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, seed: str | None = None
    ) -> QuadStore:
        """Open the latest version at `location`.

        If no version exists yet, the store is initialized from the quads table at `seed`. That
        table is not copied, so it must stay in place until the store has been compacted.
        """
        snapshot = Snapshot.latest(spark, location)
        if _QUADS in snapshot.tables:
            return cls(snapshot)
        if seed is None:
            raise FileNotFoundError(f"there is no store at {location}")
        return cls._starting_from(snapshot, [HadoopDirectory(spark, seed).location])

    @classmethod
    def open_or_empty(cls, spark: SparkSession, location: str) -> QuadStore:
        """Open the latest version at `location`, or return an empty store if there is none."""
        snapshot = Snapshot.latest(spark, location)
        return (
            cls(snapshot)
            if _QUADS in snapshot.tables
            else cls._starting_from(snapshot, [])
        )

    @classmethod
    def _starting_from(cls, snapshot: Snapshot, paths: list[str]) -> QuadStore:
        schema = StructType.fromDDL(SCHEMAS["quads"]).jsonValue()
        files = TableFiles(schema, dict.fromkeys(paths, 0))
        return cls(
            replace(snapshot, tables={_QUADS: files}, notes={"repeats": bool(paths)})
        )

    @classmethod
    def create(
        cls,
        location: str,
        quads: DataFrame,
        overwrites: Tables | None = None,
        object_index: bool = False,
        ranged: DataFrame | None = None,
    ) -> QuadStore:
        """Publish `quads`, which must be distinct, as the full contents of the store at `location`.

        `ranged` holds additional quads that are already range-partitioned by subject. They are
        written without a shuffle.
        """
        empty_store = cls(create_empty_snapshot(quads.sparkSession, location))
        return empty_store._rewrite(
            quads, overwrites, notes={"object_index": object_index}, ranged=ranged
        )

    def adopt(self, dump_path: str) -> QuadStore:
        """Publish the quads table at `dump_path` as the next version, without copying it."""
        path = HadoopDirectory(self.snapshot.spark, dump_path).location
        dump_snapshot = self._starting_from(self.snapshot, [path]).snapshot
        tables = {
            **self.snapshot.without(_CHANGES, _BY_OBJECT).tables,
            **dump_snapshot.tables,
        }
        notes = {
            **dump_snapshot.notes,
            **dict.fromkeys(("last_edit", "last_adoption"), self.version + 1),
        }
        return QuadStore(replace(self.snapshot, tables=tables).publish(notes=notes))

    def at(self, version: int) -> QuadStore:
        """Return the store as of the given published version."""
        return QuadStore(self.snapshot.at(version))

    @property
    def version(self) -> int:
        """The version number; 0 before the first publish."""
        return self.snapshot.version

    @property
    def last_edit(self) -> int:
        """The latest version that modified any quads. Compaction does not count."""
        return self.snapshot.notes.get("last_edit", 0)

    @property
    def has_repeats(self) -> bool:
        """Whether the store may contain duplicate quads, as a seed table can."""
        return self.snapshot.notes["repeats"]

    @property
    def has_changes(self) -> bool:
        """Whether changes have been published since the base table was written."""
        return _CHANGES in self.snapshot.tables

    @property
    def is_clustered(self) -> bool:
        """Whether the base table was written in the store's clustered layout. False for a seed."""
        return "shelf" in StructType.fromJson(self.snapshot.tables[_QUADS].schema).names

    @property
    def has_object_index(self) -> bool:
        """Whether an object index exists. An adopted dump has none until it is compacted."""
        return _BY_OBJECT in self.snapshot.tables

    def table(self, name: str) -> DataFrame:
        """Read a side table, or for the name `quads`, the base table without later changes."""
        df = self.snapshot.table(name)
        return df.drop("shelf") if name == _QUADS else df

    def quads(self) -> DataFrame:
        """Return all quads as (g, s, p, o)."""
        return self._read(self.table(_QUADS), F.lit(True))

    def distinct_quads(self) -> DataFrame:
        """Return all quads, deduplicated."""
        return distinct_rows(self.quads()) if self.has_repeats else self.quads()

    def quads_of(self, graph: str | None) -> DataFrame:
        """Return the quads of one graph."""
        return self._read(self._shelf(graph), is_in_graph(graph))

    def triples(self, graph: str | None) -> DataFrame:
        """Return the triples of one graph as (s, p, o)."""
        return self.quads_of(graph).drop("g")

    def _shelf(self, graph: str | None, name: str = _QUADS) -> DataFrame:
        table = self.snapshot.table(name)
        is_in_bucket = F.col("shelf") == _get_graph_bucket(F.lit(graph))
        return table.where(is_in_bucket) if self.is_clustered else table

    def _seek(self, graph: str | None, triple_filter: TripleFilter) -> DataFrame:
        bucket_df = self._shelf(graph, _BY_OBJECT if triple_filter.objects else _QUADS)
        matched_df = triple_filter.in_table(bucket_df.where(is_in_graph(graph)))
        if _CHANGES in self.snapshot.tables:
            changes = self._latest_change_per_quad().where(is_in_graph(graph))
            matched_df = _merged(
                matched_df, changes.where(triple_filter.among_triples())
            )
        return matched_df.drop("g")

    def _read(self, table: DataFrame, condition: Column) -> DataFrame:
        base_df = decode_quads(table.where(condition))
        if _CHANGES not in self.snapshot.tables:
            return base_df
        changes = self._latest_change_per_quad().where(condition)
        if is_broadcastable(self.table(_CHANGES)):
            return _merged(base_df, changes)
        keyed_base = _with_graph_key(base_df)
        keyed_changes = _with_graph_key(self.table(_CHANGES).where(condition))
        unchanged_df = bloom_anti_join(
            keyed_base,
            keyed_changes,
            _QUAD_JOIN_KEYS,
            ["s", "p"],
            self._may_have_changed,
        )
        return unchanged_df.select(QUAD).union(
            changes.where("change = 'insert'").select(QUAD)
        )

    @functools.cached_property
    def _may_have_changed(self) -> Column:
        """A scan filter that selects the quads that could match a change row."""
        return batch_range_filter(self.table(_CHANGES), "g", "s", per="p")

    def graph(self, config: GraphConfig) -> StoredGraph:
        """Return one graph as a property graph."""
        seek = (
            functools.partial(self._seek, config.graph) if self.is_clustered else None
        )
        read_triples = functools.partial(self.triples, config.graph)
        return StoredGraph(
            read_triples, config, self.has_repeats, seek, self.has_object_index
        )

    def union_graph(self, config: GraphConfig = GraphConfig()) -> StoredGraph:
        """Return the union of all graphs as a single property graph."""
        return StoredGraph(self.quads().drop("g"), config)

    def graphs(self, config: StoreConfig = StoreConfig()) -> GraphFamily:
        """Return each graph as a separate property graph."""
        return GraphFamily(self.quads(), config, self.has_repeats)

    def apply(
        self,
        changes: ChangeSet | HasChanges,
        overwrites: Tables | None = None,
        appends: Tables | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> QuadStore:
        """Publish a change set whose rows specify their graph, or all writes of a traversal."""
        changes = changes if isinstance(changes, ChangeSet) else changes.changes
        change_rows = changes.rows().select(
            *QUAD, "change", F.lit(self.version + 1).alias("version")
        )
        appends = {_CHANGES: change_rows, **(appends or {})}
        notes = {"last_edit": self.version + 1, **(notes or {})}
        return _published(self.snapshot, overwrites, appends, notes)

    def insert(
        self,
        quads: DataFrame,
        overwrites: Tables | None = None,
        appends: Tables | None = None,
        notes: Mapping[str, Any] | None = None,
        are_new: bool = False,
    ) -> QuadStore:
        """Insert `quads`, which must be distinct, and publish a base table without duplicates.

        If the store is already compacted, only the missing quads are appended. The lookup scans
        just the predicate, graph and subject ranges that `quads` cover, and is skipped if `are_new`
        guarantees that none exist yet. Otherwise the store is compacted as part of the insert.
        """
        notes = {"last_edit": self.version + 1, **(notes or {})}
        is_empty = not self.snapshot.tables[_QUADS].folders
        if _CHANGES in self.snapshot.tables or not (is_empty or self.is_clustered):
            combined_df = distinct_rows(self.quads().unionByName(quads))
            return self._rewrite(combined_df, overwrites, appends, notes)
        if not (is_empty or are_new):
            range_filter = batch_range_filter(encode_quads(quads), "g", "s", per="p")
            existing_df = self._read(self.table(_QUADS), range_filter)
            quads = anti_join_batch(
                _with_graph_key(quads), _with_graph_key(existing_df), _QUAD_JOIN_KEYS
            )
        quad_appends = {_QUADS: _to_storage_table(quads)}
        if self.has_object_index:
            new_rows = materialize(quad_appends[_QUADS])
            quad_appends = {_QUADS: new_rows, **_build_object_index(new_rows)}
        return _published(
            self.snapshot, overwrites, {**quad_appends, **(appends or {})}, notes
        )

    def compact(self, object_index: bool | None = None) -> QuadStore:
        """Rewrite the quads as one clustered, deduplicated table, which is the fastest to read.

        `object_index` enables or disables the index from now on. The default keeps the setting.
        """
        notes = {} if object_index is None else {"object_index": object_index}
        return self._rewrite(self.distinct_quads(), notes=notes)

    def changes_since(self, other: QuadStore) -> DataFrame:
        """Return the net changes (g, change, s, p, o) from an earlier or later version to this one.

        If this version derives from `other` through `apply` alone, only the changed quads are
        looked up. Otherwise the two versions are diffed in a single aggregation.
        """
        if not self._extends(other):
            return difference(other.quads(), self.quads()).select(
                "g", "change", *TRIPLE
            )
        recent_changes = _with_graph_key(
            self._latest_change_per_quad().where(F.col("version") > other.version)
        )
        existing_df = pick(
            _with_graph_key(other.quads()), recent_changes, _QUAD_JOIN_KEYS
        )
        flagged_df = mark_join(recent_changes, existing_df, _QUAD_JOIN_KEYS, "was_held")
        net_changes = flagged_df.where(
            (F.col("change") == "delete") == F.col("was_held")
        )
        return net_changes.select("g", "change", *TRIPLE)

    def _extends(self, other: QuadStore) -> bool:
        snapshot = self.snapshot
        other_snapshot = other.snapshot
        return (
            snapshot.location == other_snapshot.location
            and _CHANGES in snapshot.tables
            and snapshot.tables[_QUADS] == other_snapshot.tables[_QUADS]
            and snapshot.notes.get("last_adoption", 0) <= other.version <= self.version
        )

    def _latest_change_per_quad(self) -> DataFrame:
        changes = self.table(_CHANGES)
        if sum(self.snapshot.tables[_CHANGES].folders.values()) == 1:
            return changes
        return changes.groupBy(QUAD).agg(
            F.max_by("change", "version").alias("change"),
            F.max("version").alias("version"),
        )

    def _rewrite(
        self,
        quads: DataFrame,
        overwrites: Tables | None = None,
        appends: Tables | None = None,
        notes: Mapping[str, Any] | None = None,
        ranged: DataFrame | None = None,
    ) -> QuadStore:
        table = repartition_by_range(
            _to_storage_table(quads), *_LAYOUTS[_QUADS].range_order
        )
        table = table if ranged is None else table.union(_to_storage_table(ranged))
        tables = {_QUADS: table, **(overwrites or {})}
        layouts = {**_LAYOUTS, _QUADS: replace(_LAYOUTS[_QUADS], ranged=True)}
        notes = {**self.snapshot.notes, "repeats": False, **(notes or {})}
        base_snapshot = self.snapshot.without(_CHANGES, _BY_OBJECT).laying_out(layouts)
        staged = base_snapshot.stage(tables, appends)
        index = (
            _build_object_index(staged.table(_QUADS))
            if notes.get("object_index")
            else None
        )
        return _published(staged, index, None, notes)


def _published(
    snapshot: Snapshot,
    tables: Tables | None,
    appends: Tables | None,
    notes: Mapping[str, Any],
) -> QuadStore:
    return QuadStore(snapshot.laying_out(_LAYOUTS).publish(tables, appends, notes))


def _get_graph_bucket(graph: Column) -> Column:
    return F.pmod(F.hash(graph.cast("string")), F.lit(_NUM_GRAPH_BUCKETS))


def _to_storage_table(quads: DataFrame) -> DataFrame:
    return encode_quads(quads).withColumn("shelf", _get_graph_bucket(F.col("g")))


def _build_object_index(table: DataFrame) -> Tables:
    """Build the index, excluding long strings and vectors, whose lookups scan the table anyway."""
    return {_BY_OBJECT: table.where(is_seekable("o"))}


def _merged(base_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply inserts and deletes to `base_df`. Expects at most one change per quad."""
    unchanged_df = join(
        _with_graph_key(base_df), _with_graph_key(changes), _QUAD_JOIN_KEYS, "left_anti"
    ).select(QUAD)
    return unchanged_df.union(changes.where(F.col("change") == "insert").select(QUAD))


def _with_graph_key(quads: DataFrame) -> DataFrame:
    return quads.withColumn("graph", terms.graph_term("g"))


def read_store(spark: SparkSession, path: str) -> QuadStore:
    """Open the store or plain quads table at `path` for reading."""
    return QuadStore.open(spark, path, seed=path)
