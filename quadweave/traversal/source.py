"""Traversal entry points and terminal steps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.functions import syntax
from quadweave.functions.values import to_typed_literal
from quadweave.graphs.base import PropertyGraph
from quadweave.graphs.stored import StoredGraph
from quadweave.graphs.subgraph import Subgraph
from quadweave.plans.frames import replicate_rows
from quadweave.plans.joins import fan_out_join, join, semi_join
from quadweave.plans.scratch import materialize
from quadweave.traversal import patterns, shapes
from quadweave.traversal.branches import BranchSteps
from quadweave.traversal.edits import Properties
from quadweave.traversal.lists import ListSteps
from quadweave.traversal.merges import MergeSteps
from quadweave.traversal.moves import edge_struct
from quadweave.traversal.reductions import ReductionSteps
from quadweave.traversal.traversers import (
    PROPERTY_KINDS,
    TraverserKind,
    unit_bulk,
    with_sortable_column,
)
from quadweave.vocabulary import DEFAULT_VERTEX_LABEL, Role


class Traversal(BranchSteps, ReductionSteps, ListSteps, MergeSteps):
    """An immutable chain of steps. Each step returns a new traversal, so chains can be reused."""

    def _remembering(self, clauses: Sequence[patterns.Clause]) -> Traversal:
        """Bind each field of the `binding` column as a variable, unless it is already bound."""
        if self.per_label:
            raise ValueError(
                "match binds each vertex once; use a source without per_label"
            )
        traversal, (binding, binding_type) = self, self._typed_column("binding")
        for name in (name for name in binding_type.names if name not in self.marks):
            if name in patterns.get_value_variables(clauses):
                traversal = traversal._marked(name, binding[name], TraverserKind.VALUE)
            else:
                vertex = F.when(
                    binding[name].isNotNull(), F.struct(binding[name].alias("id"))
                )
                traversal = traversal._marked(name, vertex, TraverserKind.VERTEX)
        return traversal._with(
            traversal.rows.drop("binding"), has_moved=True, is_narrow=False
        )

    def match(self, *pattern: Any) -> Traversal:
        """Emit one traverser per match of the `patterns` clauses, binding all their variables.

        Variables that are already bound constrain the match. If there are none, the current element
        or value is bound to the first variable.
        """
        clauses = [patterns.as_clause(clause) for clause in pattern]
        variables = patterns.variables(clauses)
        source = self if self.marks.keys() & variables else self.as_(variables[0])
        bound_names = [name for name in variables if name in source.marks]
        join_keys = [
            source._identity(source._mark(n), source.marks[n]).alias(n)
            for n in bound_names
        ]
        df = materialize(source._merged()._at(F.struct(*join_keys)))
        matches_df = patterns.match_pattern(
            self.graph, clauses, df.select("at.*").distinct()
        )
        matches_df = matches_df.select(
            F.struct(*bound_names).alias("at"), F.struct("*").alias("binding")
        )
        if source.has_moved:
            df = fan_out_join(df, materialize(matches_df), "at")
        else:
            df = join(df, matches_df, "at")
        return source._with(df.drop("at"), has_forked=False)._remembering(clauses)

    def _columns(self) -> dict[str, Column]:
        naming, role, (current, data_type) = (
            self.graph.naming,
            self.kind.value,
            self._typed_column(),
        )
        if self.kind is TraverserKind.VERTEX:
            label = {"label": naming.decode(role, "it.label")} if self.per_label else {}
            columns = {"vertex_id": naming.decode_vertex("it.id"), **label}
        elif self.kind is TraverserKind.EDGE:
            columns = {
                "edge_id": F.col("it.id"),
                "label": naming.decode(role, "it.label"),
                "src_id": naming.decode_vertex("it.src"),
                "dst_id": naming.decode_vertex("it.dst"),
            }
        elif self.kind in PROPERTY_KINDS:
            columns = {
                "prop_key": naming.decode(role, "it.key"),
                "value": F.col("it.value"),
            }
        elif shapes.is_record(data_type):
            columns = {name: current[name] for name in data_type.names}
        else:
            columns = {"value": current}
        return columns

    def _results(self, mixed: str = "text") -> tuple[DataFrame, list[Column]]:
        """Return the result DataFrame and the output columns to select from it."""
        columns = self._columns()
        result = F.struct(*[column.alias(name) for name, column in columns.items()])
        df = shapes.with_inferred_types(
            self.rows.withColumn("result", result), ["result"], mixed
        )
        return df, [F.col("result")[name].alias(name) for name in columns]

    def to_frame(self, mixed: str = "text") -> DataFrame:
        """Return one row per traverser, sorted if the traversal is. Record fields become columns.

        For values read without an explicit read type, a common type is inferred per column, or per
        path within lists and maps. If there is none, they fall back to `mixed`: text, term or
        variant. Specify a read type to get a schema that does not depend on the data.
        """
        df, columns = self._results(mixed)
        df = replicate_rows(df, "bulk", "copy") if self.has_moved else df
        df = df.orderBy(self._order()) if self.descending else df
        return df.select(columns)

    def to_counts(self, name: str = "count") -> DataFrame:
        """Return one row per distinct result, with its traverser count in the column `name`."""
        df, columns = self._results()
        return df.groupBy(columns).agg(F.sum("bulk").alias(name))

    def subgraph(self) -> PropertyGraph:
        """Return the subgraph induced by the current edges, with all labels and properties."""
        self._require("subgraph", TraverserKind.EDGE)
        return Subgraph(self.graph, self.rows.selectExpr("it.id AS edge"))


class TraversalSource:
    """Entry point for traversing a graph.

    With `per_label`, a vertex is emitted once for each of its labels, as in a store's scans and
    lookups. Otherwise each vertex is emitted once.
    """

    def __init__(self, graph: PropertyGraph, per_label: bool = False):
        self.graph = graph
        self.per_label = per_label

    def _start(
        self, df: DataFrame, current: Column, kind: TraverserKind, repeats: bool = False
    ) -> Traversal:
        df = with_sortable_column(df.select(current.alias("it"), unit_bulk()), "it")
        return Traversal(self.graph, df, kind, self.per_label, has_moved=repeats)

    def _on_vertices(self, df: DataFrame, repeats: bool = False) -> Traversal:
        vertex = F.expr(
            "struct(vertex AS id, label)" if self.per_label else "struct(vertex AS id)"
        )
        return self._start(df, vertex, TraverserKind.VERTEX, repeats)

    @property
    def _one_row(self) -> DataFrame:
        return self.graph.labels.sparkSession.range(1, numPartitions=1)

    def _listed(self, items: Sequence[Any]) -> DataFrame:
        if len(items) == 1 and isinstance(items[0], DataFrame):
            return items[0].toDF("item")
        return self._one_row.select(
            F.explode(shapes.constant(list(items))).alias("item")
        )

    def V(self, *ids: Any) -> Traversal:
        """Start at all vertices, or at the given ids, passed as values or a one-column DataFrame.

        For up to about a thousand ids, a clustered store uses seeks instead of a full scan. The
        same applies to their properties and outgoing edges, and to later hops that stay within that
        limit. With an object index, it also uses seeks for incoming edges.
        """
        if not ids:
            return self._on_vertices(
                self.graph.labels if self.per_label else self.graph.vertices
            )
        ids_df = self._listed(
            [item if isinstance(item, DataFrame) else str(item) for item in ids]
        )
        lookup_df = ids_df.select(
            self.graph.naming.encode_vertex("item").alias("vertex")
        )
        pruned_graph = self.graph.around(lookup_df)
        vertices_df = join(
            pruned_graph.labels if self.per_label else pruned_graph.vertices,
            lookup_df,
            "vertex",
        )
        start = self._on_vertices(vertices_df, repeats=True)
        return replace(start, is_narrow=pruned_graph is not self.graph)

    def having(self, key: str, *values: Any) -> Traversal:
        """Start at the vertices whose property `key` is in `values` or in a one-column DataFrame.

        Unlike `has`, this compares terms, so the int 8 does not match the long 8. This lets a store
        with an object index seek the values, and later steps keep using seeks as they do after `V`.
        """
        if not values:
            raise ValueError("having needs a value; for any value, use has")
        is_dataframe = isinstance(values[0], DataFrame)
        values_df = (
            values[0]
            if is_dataframe
            else self._one_row.select(*map(shapes.constant, values))
        )
        values_df = values_df.toDF(*[f"value_{index}" for index in range(len(values))])
        literals = F.array(
            *[to_typed_literal(f.name, f.dataType) for f in values_df.schema]
        )
        lookup_df = values_df.select(F.explode(literals).alias("value"))
        value_graph = self.graph.towards(lookup_df)
        vertices_df = (
            semi_join(value_graph.properties(key), lookup_df, "value")
            .select("vertex")
            .distinct()
        )
        is_narrow = value_graph is not self.graph
        vertices_df = materialize(vertices_df) if is_narrow else vertices_df
        if self.per_label:
            pruned_graph = self.graph.around(vertices_df) if is_narrow else self.graph
            vertices_df = join(pruned_graph.labels, vertices_df, "vertex")
        return replace(self._on_vertices(vertices_df), is_narrow=is_narrow)

    def labelled(self, *labels: str) -> Traversal:
        """Start at the vertices with one of `labels`."""
        if self.per_label:
            has_label = self.graph.is_named(Role.VERTEX, F.col("label"), *labels)
            return self._on_vertices(self.graph.labels.where(has_label))
        return self._on_vertices(self.graph.labelled(*labels))

    def E(self, *ids: Any) -> Traversal:
        """Start at all edges, or at those with the given ids. Malformed ids match nothing."""
        edges_df = self.graph.edges_labelled()
        if ids:
            ids_df = self._listed(ids)
            if isinstance(self.graph, StoredGraph):
                parsed_df = ids_df.select(
                    syntax.element_id_parts("item").alias("parts")
                )
                ids_df = parsed_df.select(syntax.canonical_id("parts"))
            edge_id = F.col("edge").try_cast(edges_df.schema["edge"].dataType)
            edges_df = join(
                edges_df, ids_df.toDF("edge").withColumn("edge", edge_id), "edge"
            )
        return self._start(
            edges_df, edge_struct(), TraverserKind.EDGE, repeats=bool(ids)
        )

    def inject(self, *values: Any) -> Traversal:
        """Start from literal values, or from the values of a one-column DataFrame."""
        return self._start(
            self._listed(values), F.col("item"), TraverserKind.VALUE, repeats=True
        )

    def new_vertex(
        self, label: str = DEFAULT_VERTEX_LABEL, properties: Properties = None
    ) -> Traversal:
        """Create a vertex with a generated id and start at it."""
        return self.inject(0).new_vertex(label, properties)

    def match(self, *pattern: Any) -> Traversal:
        """Start one traverser per match of the `patterns` clauses, at the first variable."""
        clauses = [patterns.as_clause(clause) for clause in pattern]
        matches_df = patterns.match_pattern(self.graph, clauses)
        df = matches_df.select(
            F.lit(0).alias("it"), unit_bulk(), F.struct("*").alias("binding")
        )
        start = Traversal(self.graph, df, TraverserKind.VALUE, self.per_label)
        return start._remembering(clauses).select(matches_df.columns[0])
