"""Mutation steps for stored graphs. Until committed, writes are visible only to later steps."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.functions import names, pairs, terms
from quadweave.graphs import encoding
from quadweave.graphs.pending import OverlayGraph
from quadweave.graphs.stored import StoredGraph
from quadweave.plans.frames import replicate_rows
from quadweave.plans.joins import semi_join
from quadweave.plans.ordering import with_global_row_number
from quadweave.plans.scratch import materialize
from quadweave.traversal import shapes, typed
from quadweave.traversal.moves import NavigationSteps, edge_struct
from quadweave.traversal.traversers import (
    PROPERTY_KIND_OF,
    PROPERTY_KINDS,
    TraverserKind,
    Named,
    unit_bulk,
)
from quadweave.vocabulary import DEFAULT_VERTEX_LABEL, Role
from quadweave.writes import additions, removals, single_values
from quadweave.writes.calls import CARDINALITIES
from quadweave.writes.changes import ChangeSet, delete_changes, insert_changes

Properties = Mapping[str, Any] | None

WRITE_STEPS = (
    *("new_vertex", "add_vertex", "merge_vertex", "add_edge", "merge_edge"),
    *("set_property", "add_property", "drop"),
)


def create_vertices(calls: DataFrame, label: Column) -> ChangeSet:
    """Return changes that insert each call's `node` as a labeled vertex with `attached` values."""
    labels_df = calls.select(F.col("node").alias("vertex"), label.alias("label"))
    properties_df = calls.select("node", F.inline("attached"))
    return insert_changes(
        encoding.build_label_triples(labels_df),
        encoding.declarations(labels_df, "label", Role.VERTEX),
        encoding.triples(properties_df, "node", "key", "value"),
        encoding.declarations(properties_df, "key", Role.VERTEX_PROPERTY),
    )


class MutationSteps(NavigationSteps):
    """Steps that issue one write call per traverser and run the calls as a single batch.

    Calls follow the traversal order, if there is one. A value to write can be a constant, a `Named`
    reference, or a sub-traversal with access to all aliases. Values that resolve to nothing are
    skipped. `QuadStore.apply` commits all writes of a traversal as a single version.
    """

    @property
    def _stored(self) -> StoredGraph:
        if not isinstance(self.graph, StoredGraph):
            raise TypeError("only a stored graph can be changed")
        return self.graph

    @property
    def has_written(self) -> bool:
        """Whether there are pending `changes` to commit."""
        return isinstance(self.graph, OverlayGraph)

    @property
    def changes(self) -> ChangeSet:
        """The net change set of all writes so far."""
        if not self.has_written:
            raise ValueError("this traversal has no step that writes")
        return self.graph.changes

    def _encoded(self, role: Role, name: str) -> Column:
        if not name or name.startswith("~"):
            raise ValueError(f"{name!r} is not a legal label or key")
        return self._stored.naming.encode(role, F.lit(name))

    def _with_terms(self, **given: Any) -> DataFrame:
        """Return the rows with one column per keyword argument, holding its value as term text."""
        if any(value is None for value in given.values()):
            raise ValueError("a property needs a value")
        lookups = {
            n: v for n, v in given.items() if callable(v) or isinstance(v, Named)
        }
        df = self._with_values(list(self.marks), **lookups).rows
        df = df.withColumns(
            {n: shapes.constant(v) for n, v in given.items() if n not in lookups}
        )
        untyped_cols = [
            name for name in given if not typed.is_typed(df.schema[name].dataType)
        ]
        inferred = self._with(shapes.with_inferred_types(df, untyped_cols))
        return inferred.rows.withColumns(
            {n: typed.to_term(*inferred._typed_column(n)) for n in given}
        )

    def _with_attached(
        self, role: Role, properties: Properties, **extra_values: Any
    ) -> DataFrame:
        """Return the rows with the (key, value) entries of `properties` in an `attached` column."""
        col_to_key = {
            f"written_{index}": key for index, key in enumerate(properties or {})
        }
        entries = [
            pairs.make_entry(self._encoded(role, key), F.col(c))
            for c, key in col_to_key.items()
        ]
        entries_array = F.array(*entries).cast(pairs.ENTRIES_TYPE)
        df = self._with_terms(
            **extra_values, **{c: properties[key] for c, key in col_to_key.items()}
        )
        non_null_entries = F.filter(
            entries_array, lambda entry: entry["value"].isNotNull()
        )
        return df.withColumn("attached", non_null_entries).drop(*col_to_key)

    def _calls(self, df: DataFrame) -> DataFrame:
        """Materialize one write call per traverser, with a sequence number and a new `node` ID."""
        if self.descending:
            df = replicate_rows(
                with_global_row_number(df, self._order(), "bulk"), "bulk", "seq"
            )
            df = df.withColumn("seq", F.expr("place - bulk + seq")).drop("place")
        else:
            df = replicate_rows(df, "bulk", "seq") if self.has_moved else df
            df = df.withColumn("seq", F.monotonically_increasing_id())
        node = names.deterministic_uuid_term(uuid.uuid4().hex, "seq")
        return materialize(df.withColumns({"bulk": unit_bulk(), "node": node}))

    def _fields(self, calls: DataFrame) -> DataFrame:
        return calls.drop(*self.rows.columns)

    def _after(self, changes: ChangeSet) -> Self:
        return self._with(
            self.rows, graph=OverlayGraph(self._stored, changes), has_forked=False
        )

    def new_vertex(
        self, label: str = DEFAULT_VERTEX_LABEL, properties: Properties = None
    ) -> Self:
        """Create a vertex with a generated UUID for each traverser and move to it."""
        encoded_label = self._encoded(Role.VERTEX, label)
        calls = self._calls(self._with_attached(Role.VERTEX_PROPERTY, properties))
        return self._after(create_vertices(calls, encoded_label))._onto_vertices(
            calls, F.col("node")
        )

    def add_vertex(
        self, label: str = DEFAULT_VERTEX_LABEL, properties: Properties = None
    ) -> Self:
        """Add a label to each vertex, or create and move to a vertex with each value as its ID.

        `properties` are written only to vertices that did not already have the label.
        """
        self._require("add_vertex", TraverserKind.VERTEX, TraverserKind.VALUE)
        fields = {
            "vertex": self._vertex_named(),
            "label": self._encoded(Role.VERTEX, label),
        }
        df = self._with_attached(Role.VERTEX_PROPERTY, properties).where(
            F.isnotnull("it")
        )
        calls = self._calls(df.withColumns(fields))
        changes, _ = additions.add_vertices(self._stored, self._fields(calls))
        return self._after(changes)._onto_vertices(calls, F.col("vertex"))

    def _edge_calls(
        self, df: DataFrame, label: str, source: str | None, target: str | None
    ) -> DataFrame:
        """Return write calls with (src, label, node, dst) for rows whose endpoints still exist."""

        def endpoint_id(alias: str | None) -> Column:
            element, kind = (
                (self._mark(alias), self.marks[alias])
                if alias
                else (F.col("it"), self.kind)
            )
            if kind is not TraverserKind.VERTEX:
                raise TypeError("both ends of an edge must be vertices")
            return element["id"]

        graph = self._stored
        fields = {
            "src": endpoint_id(source),
            "label": self._encoded(Role.EDGE, label),
            "dst": endpoint_id(target),
        }
        df = df.withColumns(fields)
        if self.has_written and graph.has_lost_vertices:
            df = graph.among_vertices(df, "src", "dst")
        calls = self._calls(df.dropna(subset=["src", "dst"]))
        return (
            calls if graph.config.multi_edge else calls.withColumn("node", F.col("dst"))
        )

    def add_edge(
        self,
        label: str,
        source: str | None = None,
        target: str | None = None,
        properties: Properties = None,
    ) -> Self:
        """Create an edge with `properties` and move to it.

        `source` and `target` are vertex aliases and default to the current vertex. A traverser is
        filtered out if either endpoint has been deleted.
        """
        graph = self._stored
        multi_edge = self._stored.config.multi_edge
        df = self._with_attached(Role.EDGE_PROPERTY, properties)
        calls = self._edge_calls(df, label, source, target)
        changes = additions.write_edges(
            graph, self._fields(calls), multi_edge or not properties
        )
        edges_df = calls.withColumn("edge", terms.quoted("src", "label", "node"))
        return self._after(changes)._moved(edges_df, edge_struct(), TraverserKind.EDGE)

    def _set(
        self, key: Any, value: Any, cardinality: str, meta: Properties
    ) -> tuple[Self, DataFrame, DataFrame]:
        """Write a property and return the updated traversal, all calls, and the applied calls."""
        self._require(
            "writing a property",
            *([TraverserKind.VERTEX] if meta else PROPERTY_KIND_OF),
        )
        if cardinality not in CARDINALITIES:
            raise ValueError(
                f"the cardinality must be one of {', '.join(CARDINALITIES)}"
            )
        role = PROPERTY_KIND_OF[self.kind].value
        term_inputs = {"value": value}
        if isinstance(key, str):
            encoded_key = self._encoded(role, key)
        else:
            key_name = typed.read("key", "text")
            term_inputs = {**term_inputs, "key": key}
            key_error = F.raise_error(
                F.format_string("'%s' is not a legal key", key_name)
            )
            valid_key = F.when(names.is_legal(key_name), key_name).when(
                key_name.isNotNull(), key_error
            )
            encoded_key = self._stored.naming.encode(role, valid_key)
        df = self._with_attached(Role.META_PROPERTY, meta, **term_inputs)
        calls = self._calls(df.withColumn("key", encoded_key))
        write_fn = {
            TraverserKind.VERTEX: additions.write_vertex_properties,
            TraverserKind.EDGE: single_values.write_edge_properties,
            TraverserKind.VERTEX_PROPERTY: single_values.write_meta_properties,
        }[self.kind]
        owner_exprs = "it.id AS vertex", "it.id AS element"
        set_calls = calls.selectExpr(
            "*", *owner_exprs, "'set' AS op", f"'{cardinality}' AS card"
        )
        changes, applied_calls = write_fn(
            self._stored, self._fields(set_calls.dropna(subset=["key", "value"]))
        )
        return self._after(changes), calls, applied_calls

    def set_property(
        self, key: Any, value: Any, cardinality: str = "set", meta: Properties = None
    ) -> Self:
        """Write a property to each element without moving the traverser.

        Like `value`, `key` can be a constant, a `Named` reference or a sub-traversal. `cardinality`
        and `meta` apply only to vertices; properties of other elements are single-valued.
        """
        updated, calls, _ = self._set(key, value, cardinality, meta)
        return updated._with(calls.select(self.rows.columns))

    def add_property(
        self, key: Any, value: Any, cardinality: str = "set", meta: Properties = None
    ) -> Self:
        """Write a property as `set_property` does, then move to the written property."""
        updated, calls, applied_calls = self._set(key, value, cardinality, meta)
        fields = [F.col("it.id").alias("owner"), "key", "value"]
        if self.kind is TraverserKind.VERTEX:
            node_col = "node" if cardinality == "list" else "value"
            fields.insert(0, terms.quoted("it.id", "key", node_col).alias("id"))
        written_df = semi_join(calls, applied_calls, "seq")
        return updated._moved(
            written_df, F.struct(*fields), PROPERTY_KIND_OF[self.kind]
        )

    def drop(self) -> Self:
        """Delete each vertex, edge or property, keeping the traversers so they can be counted."""
        self._require("drop", TraverserKind.VERTEX, TraverserKind.EDGE, *PROPERTY_KINDS)
        graph, df = self._stored, materialize(self.rows)
        if self.kind in PROPERTY_KIND_OF:
            remove_fn = {
                TraverserKind.VERTEX: removals.remove_vertices,
                TraverserKind.EDGE: removals.remove_edges,
                TraverserKind.VERTEX_PROPERTY: removals.remove_vertex_properties,
            }[self.kind]
            changes, _ = remove_fn(
                graph, df.selectExpr("it.id AS vertex", "it.id AS element")
            )
        else:
            changes = delete_changes(
                encoding.triples(df, "it.owner", "it.key", "it.value")
            )
        return self._after(changes)._with(df)
