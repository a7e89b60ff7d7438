"""Traversal steps that move traversers along edges and map them to properties and values."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.graphs.base import PropertyGraph, to_incidence_rows
from quadweave.plans.frames import union_all
from quadweave.plans.joins import fan_out_join, join, semi_join
from quadweave.plans.scratch import materialize, materialize_all
from quadweave.traversal import shapes, typed
from quadweave.traversal.traversers import (
    PROPERTY_KIND_OF,
    PROPERTY_KINDS,
    By,
    TraverserKind,
    Named,
    TraversalState,
    unit_bulk,
    with_sortable_column,
)
from quadweave.vocabulary import Role

_SACK_OPERATIONS = {
    "sum": operator.add,
    "product": operator.mul,
    "min": F.least,
    "max": F.greatest,
}


def edge_struct() -> Column:
    """Build the `it` struct for an edge row. `side` records which endpoint it was reached from."""
    return F.expr("struct(edge AS id, src, label, dst, 'out' AS side)")


class NavigationSteps(TraversalState):
    """Steps that map each traverser to new elements or values."""

    @property
    def _is_crowded(self) -> bool:
        """Whether rows may be skewed: traversers with different state cannot merge on a hub."""
        return self.has_moved and bool(self._carried)

    def _spread(self, element_df: DataFrame, may_fan_out: bool = False) -> DataFrame:
        """Join traversers to `element_df`, using their current element as the join key `at`."""
        df = self._merged()._at()
        if may_fan_out and self._is_crowded:
            return fan_out_join(*materialize_all(df, element_df), "at")
        return join(df, element_df, "at")

    def _onto_vertices(self, df: DataFrame, vertex: Column) -> Self:
        df = df.select("bulk", *self._carried, vertex.alias("vertex"))
        fields = [F.col("vertex").alias("id")]
        if self.per_label:
            df = join(df, self.graph.labels, "vertex")
            fields = [*fields, "label"]
        return self._moved(df, F.struct(*fields), TraverserKind.VERTEX)

    def _views(
        self, directions: tuple[str, ...]
    ) -> dict[tuple[str, ...], PropertyGraph]:
        """Choose the graph view to read per direction. If either needs a full scan, both use it."""
        needs_scan = "in" in directions and self._leading_here is self.graph
        if needs_scan or ("out" in directions and self._nearby is self.graph):
            return {directions: self.graph}
        return {
            (side,): self._nearby if side == "out" else self._leading_here
            for side in directions
        }

    def _steps(self, directions: tuple[str, ...], labels: tuple[str, ...]) -> DataFrame:
        """Return (at, other, crossed, times) per edge and direction. Duplicate labels add up."""
        self._require("following edges", TraverserKind.VERTEX)
        incidence_dfs = [
            to_incidence_rows(
                view.edges_labelled(*labels).withColumn("crossed", edge_struct()), sides
            )
            for sides, view in self._views(directions).items()
        ]
        multiplicity = F.lit(1)
        for label, count in Counter(labels).items():
            if count > 1:
                is_label = self.graph.is_named(Role.EDGE, F.col("label"), label)
                multiplicity = F.when(is_label, count).otherwise(multiplicity)
        edge = F.col("crossed").withField("side", F.col("side"))
        adjacency_df = union_all(*incidence_dfs).select(
            "vertex", "other", edge, multiplicity
        )
        return adjacency_df.toDF("at", "other", "crossed", "times")

    def _leaving(self, directions: tuple[str, ...]) -> Self:
        """Keep the traversal narrow only if its edges can be looked up without a full scan."""
        return self._with(
            self.rows, is_narrow=self.graph not in self._views(directions).values()
        )

    def _hop(self, directions: tuple[str, ...], labels: tuple[str, ...]) -> Self:
        adjacency_df = self._steps(directions, labels).drop("crossed")
        if self._is_crowded:
            adjacency_df = adjacency_df.groupBy("at", "other").agg(
                F.sum("times").alias("times")
            )
        df = self._spread(adjacency_df, may_fan_out=True).withColumn(
            "bulk", F.expr("bulk * times")
        )
        return self._leaving(directions)._onto_vertices(df, F.col("other"))

    def _onto_edges(self, directions: tuple[str, ...], labels: tuple[str, ...]) -> Self:
        df = self._spread(
            self._steps(directions, labels).drop("other"), may_fan_out=True
        )
        df = df.withColumn("bulk", F.expr("bulk * times"))
        return self._leaving(directions)._moved(
            df, F.col("crossed"), TraverserKind.EDGE
        )

    def out(self, *labels: str) -> Self:
        """Move to the target vertices of outgoing edges, optionally filtered by edge `labels`."""
        return self._hop(("out",), labels)

    def in_(self, *labels: str) -> Self:
        """Move to the source vertices of incoming edges."""
        return self._hop(("in",), labels)

    def both(self, *labels: str) -> Self:
        """Move to adjacent vertices in both directions. A self-loop yields its vertex twice."""
        return self._hop(("out", "in"), labels)

    def out_e(self, *labels: str) -> Self:
        """Move to the outgoing edges."""
        return self._onto_edges(("out",), labels)

    def in_e(self, *labels: str) -> Self:
        """Move to the incoming edges."""
        return self._onto_edges(("in",), labels)

    def both_e(self, *labels: str) -> Self:
        """Move to both outgoing and incoming edges."""
        return self._onto_edges(("out", "in"), labels)

    def _onto_ends(self, endpoint_expr: str) -> Self:
        self._require("taking an end", TraverserKind.EDGE)
        return self._onto_vertices(self.rows, F.expr(endpoint_expr))

    def out_v(self) -> Self:
        """Move to the source vertex of each edge."""
        return self._onto_ends("it.src")

    def in_v(self) -> Self:
        """Move to the target vertex of each edge."""
        return self._onto_ends("it.dst")

    def both_v(self) -> Self:
        """Move to both endpoints of each edge."""
        return self._onto_ends("explode(array(it.src, it.dst))")

    def other_v(self) -> Self:
        """Move to the opposite endpoint, or to the target if the traverser started on the edge."""
        return self._onto_ends("if(it.side = 'in', it.src, it.dst)")

    def _vertex_named(self) -> Column:
        if self.kind is TraverserKind.VERTEX:
            return F.col("it.id")
        return self.graph.naming.encode_vertex(
            shapes.to_plain_value(*self._typed_column())
        )

    def to_vertex(self, *ids: Any) -> Self:
        """Move to each vertex in `ids`. Without `ids`, use the current value as the vertex id."""
        if ids:
            vertex = F.explode(
                F.array(*[self.graph.naming.encode_vertex(F.lit(i)) for i in ids])
            )
        else:
            self._require("to_vertex", TraverserKind.VALUE)
            vertex = self._vertex_named()
        df = self.graph.among_vertices(self.rows.withColumn("sought", vertex), "sought")
        return self._with(self.rows, is_narrow=False)._onto_vertices(
            df, F.col("sought")
        )

    def properties(self, *keys: str) -> Self:
        """To the properties of vertices or edges, or the meta-properties of vertex properties."""
        id_expr = "property AS id, " if self.kind is TraverserKind.VERTEX else ""
        property_expr = f"struct({id_expr}at AS owner, key, value) AS found"
        df = self._spread(self._owned(*keys).selectExpr("at", property_expr))
        return self._moved(df, F.col("found"), PROPERTY_KIND_OF[self.kind])

    def values(self, *keys: str, reading: str | None = None) -> Self:
        """Map to property values, keeping their datatypes or only those readable as `reading`."""
        df = self._spread(self._owned_values(keys, reading).drop("key"))
        return self._moved(df, F.col("found"), TraverserKind.VALUE)

    def element(self) -> Self:
        """Move from each property to the element that owns it."""
        self._require("element", *PROPERTY_KINDS)
        owner = F.col("it.owner")
        if self.kind is TraverserKind.VERTEX_PROPERTY:
            return self._onto_vertices(self.rows, owner)
        if self.kind is TraverserKind.EDGE_PROPERTY:
            owners_df = self.graph.edges.select("edge", edge_struct())
            kind = TraverserKind.EDGE
        else:
            property_struct = F.expr(
                "struct(property AS id, vertex AS owner, key, value)"
            )
            owners_df = self.graph.vertex_properties.select("property", property_struct)
            kind = TraverserKind.VERTEX_PROPERTY
        df = join(self._at(owner), owners_df.toDF("at", "found"), "at")
        return self._moved(df, F.col("found"), kind)

    def _mapped(self, value: Column) -> Self:
        return self._moved(self.rows, value, TraverserKind.VALUE)

    def id(self) -> Self:
        """Map each vertex, edge or vertex property to its id."""
        self._require("id", *PROPERTY_KIND_OF)
        if self.kind is TraverserKind.VERTEX:
            return self._mapped(self.graph.naming.decode_vertex("it.id"))
        return self._mapped(F.col("it.id"))

    def term(self) -> Self:
        """Map each element or value to the unique term text under which the graph stores it."""
        if self.kind is TraverserKind.VALUE:
            return self._mapped(typed.to_term(*self._typed_column()))
        return self._mapped(
            F.col("it.value" if self.kind in PROPERTY_KINDS else "it.id")
        )

    def label(self) -> Self:
        """Map each edge to its label, or each vertex to its labels."""
        self._require("label", TraverserKind.VERTEX, TraverserKind.EDGE)
        decode = self.graph.naming.decode
        if self.kind is TraverserKind.EDGE or self.per_label:
            return self._mapped(decode(self.kind.value, "it.label"))
        df = join(
            self._at(), self._nearby.labels.withColumnRenamed("vertex", "at"), "at"
        )
        return self._moved(df, decode(Role.VERTEX, "label"), TraverserKind.VALUE)

    def key(self) -> Self:
        """Map each property to its key."""
        self._require("key", *PROPERTY_KINDS)
        return self._mapped(self.graph.naming.decode(self.kind.value, "it.key"))

    def value(self, reading: str | None = None) -> Self:
        """Map each property to its typed value. With `reading`, drop values not readable as it."""
        parsed_value = typed.read("it.value", reading)
        df = self.rows.where(parsed_value.isNotNull()) if reading else self.rows
        return self._moved(df, parsed_value, TraverserKind.VALUE)

    def value_rows(self, *keys: str) -> Self:
        """Emit an (id, key, value) record per property. Unlike `value_map`, this scales to hubs."""
        df = self._spread(self._owned(*keys).select("at", "key", "value"))
        record = F.struct(
            self._shown(F.col("it"), self.kind).alias("id"),
            self.graph.naming.decode(PROPERTY_KIND_OF[self.kind].value, "key").alias(
                "key"
            ),
            typed.read("value").alias("value"),
        )
        return self._moved(df, record, TraverserKind.VALUE)

    def _with_property_map(
        self, keys: Sequence[str], reading: str | None, distinct: bool = False
    ) -> DataFrame:
        properties_df = semi_join(self._owned_values(keys, reading), self._at(), "at")
        key_name = self.graph.naming.decode(
            PROPERTY_KIND_OF[self.kind].value, "key"
        ).alias("name")
        sorted_values = F.sort_array(
            (F.collect_set if distinct else F.collect_list)("found")
        )
        entries_df = properties_df.groupBy("at", key_name).agg(
            sorted_values.alias("listed")
        )
        property_map = F.sort_array(
            F.collect_list(shapes.map_entry(F.col("name"), F.col("listed")))
        )
        df = join(
            self._at(),
            entries_df.groupBy("at").agg(property_map.alias("properties")),
            "at",
            "left",
        )
        return df.withColumn("properties", F.coalesce("properties", F.array()))

    def value_map(
        self, *keys: str, reading: str | None = None, distinct: bool = False
    ) -> Self:
        """Emit a map of property key to sorted values per element, deduplicated if `distinct`."""
        source = self._forked()
        df = source._with_property_map(keys, reading, distinct)
        return source._moved(df, F.col("properties"), TraverserKind.VALUE)

    def element_map(self, *keys: str, reading: str | None = None) -> Self:
        """Map each element to a record of its `id`, `label` and `properties` (its `value_map`)."""
        self._require("element_map", TraverserKind.VERTEX, TraverserKind.EDGE)
        labelled = self._with_values(label=lambda element: element.label())
        df = labelled._with_property_map(keys, reading)
        record = F.struct(
            self._shown(F.col("it"), self.kind).alias("id"), "label", "properties"
        )
        return self._with(self.rows, has_forked=True)._moved(
            df, record, TraverserKind.VALUE
        )

    def constant(self, value: Any) -> Self:
        """Map each traverser to a constant value."""
        return self._mapped(shapes.constant(value))

    def _marked(self, name: str, column: Column, kind: TraverserKind) -> Self:
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a plain name")
        df = with_sortable_column(
            self.rows.withColumn(f"as_{name}", column), f"as_{name}"
        )
        return self._with(
            df, marks={**self.marks, name: kind}, sacks=self.sacks - {name}
        )

    def as_(self, name: str, by: By = None, using: Sequence[str] = ()) -> Self:
        """Store the current element or value, or the result of `by`, under the alias `name`."""
        if by is None:
            return self._marked(name, F.col("it"), self.kind)
        aliased = self._with_values(using, found=by)._marked(
            name, F.col("found"), TraverserKind.VALUE
        )
        return aliased._with(aliased.rows.drop("found"))

    def tag(self, name: str, value: Any) -> Self:
        """Store a constant under the alias `name`, e.g. to distinguish branches later."""
        return self._marked(name, shapes.constant(value), TraverserKind.VALUE)

    def tally(self, name: str) -> Self:
        """Deduplicate traversers and store each one's original count under the alias `name`."""
        counted = self._merged()._marked(name, F.col("bulk"), TraverserKind.VALUE)
        return counted._with(counted.rows.withColumn("bulk", unit_bulk()))

    def _carrying(self, name: str, total: Column) -> Self:
        aliased = self._marked(name, total, TraverserKind.VALUE)
        return aliased._with(aliased.rows, sacks=self.sacks | {name})

    def with_sack(self, name: str, start: int | float = 0) -> Self:
        """Initialize a running total: an exact integer if `start` is an int, otherwise a double."""
        sack_type = typed.EXACT_INTEGER_TYPE if isinstance(start, int) else "double"
        return self._carrying(name, F.lit(str(start)).cast(sack_type))

    def sack(self, name: str, operation: str = "sum", by: By = None) -> Self:
        """Accumulate the result of `by` into a running sum, product, min or max.

        Values that are missing or not readable as the sack's numeric type leave it unchanged.
        Unlike traversers that track paths, those with equal totals can still be merged.
        """
        if operation not in _SACK_OPERATIONS:
            raise ValueError(f"a running total is one of {', '.join(_SACK_OPERATIONS)}")
        if name not in self.sacks:
            raise KeyError(f"no running total {name!r} was begun by with_sack")
        source = self._with_values(found=by)
        total = self._mark(name)
        sack_type = self._typed_column(f"as_{name}")[1]
        operand = source._typed_column("found")
        number = typed.read_as(
            typed.as_typed(*operand),
            "exact" if sack_type == typed.EXACT_INTEGER_TYPE else "number",
        )
        number = (
            number
            if sack_type == typed.EXACT_INTEGER_TYPE
            else F.nanvl(number, F.lit(None))
        )
        new_total = F.coalesce(_SACK_OPERATIONS[operation](total, number), total).cast(
            sack_type
        )
        updated = source._carrying(name, new_total)
        return updated._with(updated.rows.drop("found"))

    def select(self, *names: str, by: By = None) -> Self:
        """Select a single alias or field, or a record of several.

        A name that is not an alias refers to a field of the current record or a key of the current
        map. When selecting a single key, traversers whose map lacks it are dropped. With `by`, the
        names must be aliases, and each yields the result of `by`, or null if there is none.
        """
        if by is not None:
            projected = self._projected({name: Named(name, by) for name in names})
            selected = (
                projected.rows["record"]
                if len(names) > 1
                else projected.rows["record"][names[0]]
            )
            return self._moved(projected.rows, selected, TraverserKind.VALUE)
        if len(names) > 1:
            return self._mapped(F.struct(*self._selected(names)))
        (name,) = names
        if name in self.marks or self.kind is not TraverserKind.VALUE:
            return self._moved(self.rows, self._mark(name), self.marks[name])
        selected = self._field(name)
        is_map = shapes.is_map(self._typed_column()[1])
        df = self.rows.where(selected.isNotNull()) if is_map else self.rows
        return self._moved(df, selected, TraverserKind.VALUE)

    def _selected(self, names: Iterable[str]) -> list[Column]:
        def resolve_column(name: str) -> Column:
            if name in self.marks or self.kind is not TraverserKind.VALUE:
                return self._shown(self._mark(name), self.marks[name])
            return self._field(name)

        return [resolve_column(name).alias(name) for name in names]

    def _projected(self, fields: Mapping[str, By], using: Sequence[str] = ()) -> Self:
        source = self._with_values(
            using, **{f"field_{name}": by for name, by in fields.items()}
        )
        record = F.struct(*[F.col(f"field_{name}").alias(name) for name in fields])
        return source._with(source.rows.withColumn("record", record))

    def project(self, using: Sequence[str] = (), **fields: By) -> Self:
        """Build a record from property keys or sub-traversals; None selects the current object."""
        source = self._projected(fields, using)
        forked = self._with(self.rows, has_forked=source.has_forked)
        return forked._moved(source.rows, F.col("record"), TraverserKind.VALUE)

    def math(self, expression: str, reading: str = "number") -> Self:
        """Evaluate a SQL expression over `it`, its fields and the stored aliases.

        Typed values are read as `reading` and become null if that fails. The default reads them as
        doubles; use `exact` to preserve full integer precision.
        """
        self._require("math", TraverserKind.VALUE)
        current, data_type = self._typed_column()
        fields = data_type.names if shapes.is_record(data_type) else []
        scope_df = self.rows.select(
            F.struct("*").alias("_row"),
            "it",
            *[current[name].alias(name) for name in fields],
            *self._selected(name for name in self.marks if name not in fields),
        )
        plain_columns = {
            field.name: shapes.to_plain_value(
                scope_df[field.name], field.dataType, reading
            )
            for field in scope_df.schema[1:]
        }
        df = scope_df.withColumns(plain_columns).select(
            "_row.*", F.expr(expression).alias("found")
        )
        return self._moved(df, F.col("found"), TraverserKind.VALUE)

    def unfold(self, keep_empty: bool = False) -> Self:
        """Explode each list into its items, or each map or record into (key, value) records.

        Item order is preserved in ordered traversals and sub-traversals. With `keep_empty`, a
        value with no items yields a single null.
        """
        self._require("unfold", TraverserKind.VALUE)
        explode = F.posexplode_outer if keep_empty else F.posexplode
        exploded = explode(shapes.items(*self._typed_column())).alias(
            "position", "found"
        )
        df, source = self.rows.select("*", exploded), self
        if self.descending or self.origins is not None:
            sort_key = f"by_{len(self.descending)}"
            df = df.withColumn(
                sort_key, F.struct(F.xxhash64("it").alias("list"), "position")
            )
            keyed_df = df.drop("position", "found")
            source = self._with(keyed_df, descending=(*self.descending, False))
        return source._moved(df, F.col("found"), TraverserKind.VALUE)

    def with_path(self) -> Self:
        """Enable path tracking from this step. Traversers with different paths no longer merge."""
        return self._with(self.rows.withColumn("path", F.array(self._path_entry())))

    def _path(self) -> Column:
        if "path" not in self._carried:
            raise ValueError("paths are only tracked after with_path()")
        return F.col("path")

    def _captions(self, kind: TraverserKind, key: str) -> DataFrame:
        """Return the path `identity` and the minimum value of `key` for each element of `kind`."""
        properties_df = self._with(self.rows, kind=kind, is_narrow=False)._owned(key)
        identity = F.concat(F.lit(kind.name), F.col("at").cast("string")).alias(
            "identity"
        )
        caption = typed.read_as(F.min(typed.read("value")), "text")
        return properties_df.groupBy(identity).agg(caption.alias("caption"))

    def path(self, vertices: str | None = None, edges: str | None = None) -> Self:
        """Map each traverser to an array of the ids and values it has visited.

        If `vertices` or `edges` names a property key, elements with it show its minimum value.
        """
        path = self._path()
        keys = {TraverserKind.VERTEX: vertices, TraverserKind.EDGE: edges}
        caption_dfs = [self._captions(kind, key) for kind, key in keys.items() if key]
        if not caption_dfs:
            return self._mapped(path["shown"])
        df = materialize(self._merged()._at(F.monotonically_increasing_id()))
        entries_df = df.select("at", F.posexplode(path)).select("at", "pos", "col.*")
        entries_df = join(entries_df, union_all(*caption_dfs), "identity", "left")
        entry = F.struct("pos", F.coalesce("caption", "shown").alias("shown"))
        paths_df = entries_df.groupBy("at").agg(
            F.sort_array(F.collect_list(entry))["shown"].alias("found")
        )
        display_path = F.coalesce("found", F.array())
        return self._moved(
            join(df, paths_df, "at", "left"), display_path, TraverserKind.VALUE
        )
