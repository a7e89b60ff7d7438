"""Projection of RDF triples as a property graph.

    vertex            a rdf:type C                       C declared a vertex class
    edge              a P b, or a P X . X rdfs:seeAlso b  P declared an edge
    vertex property   a P v, or a P N . N rdf:value v     P declared a vertex property
    edge property     <<a P b-or-X>> K v                 K declared an edge property
    meta-property     <<a P v-or-N>> K v                 K declared a meta-property
    variable          S K v . S rdf:type graph:Variables  K declared a variable

Roles are assigned only by declarations, so unrelated triples can be stored alongside the graph
without appearing in the projection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.config import GraphConfig, StoreConfig
from quadweave.functions import terms, values
from quadweave.functions.columns import ColumnOrName, reusable
from quadweave.graphs.base import PropertyGraph
from quadweave.plans.frames import distinct_rows
from quadweave.plans.joins import join, semi_join
from quadweave.plans.scratch import materialize
from quadweave.plans.seeking import collect_seek_keys
from quadweave.sources.quads import TripleFilter, with_graph_join_key, named_by_graph
from quadweave.vocabulary import (
    PREDICATE_ROLES,
    RDF_TYPE,
    RDF_VALUE,
    SEE_ALSO,
    SUB_CLASS_OF,
    SUB_PROPERTY_OF,
    VARIABLES_CLASS,
    Role,
)

# Maximum number of declarations to inline as scan filters. Larger schemas are joined instead.
MAX_INLINED_DECLARATIONS = 500


@reusable
def _is_declaration() -> Column:
    p, o = F.col("p"), F.col("o")
    declares_predicate = (p == SUB_PROPERTY_OF) & o.isin(
        [role.term for role in PREDICATE_ROLES]
    )
    declares_class = (p == SUB_CLASS_OF) & (o == Role.VERTEX.term)
    # Only the standalone filter on `p` can be pushed down to the scan.
    return p.isin(SUB_CLASS_OF, SUB_PROPERTY_OF) & (declares_class | declares_predicate)


def with_declared_names(triples: DataFrame) -> DataFrame:
    """Add a `name` column with the class or predicate whose declaration sets the triple's role."""
    name = F.when(F.col("p") == RDF_TYPE, F.col("o")).otherwise(terms.iri("p"))
    return triples.withColumn("name", name)


class StoredGraph(PropertyGraph):
    """A property graph backed by (s, p, o) `triples`.

    Vertices are identified by their term text, and edges and vertex properties by their first
    triple, quoted. The latter two also have a `node` column with the object of that triple.

    Pass `has_repeats=False` if the triples are already deduplicated, which saves one shuffle per
    element kind. `seek` is an optional lookup function that returns the distinct triples matching
    a `TripleFilter` without a full scan. It is used for object lookups only if `seeks_objects` is
    true.
    """

    def __init__(
        self,
        triples: DataFrame | Callable[[], DataFrame],
        config: GraphConfig = GraphConfig(),
        has_repeats: bool = True,
        seek: Callable[[TripleFilter], DataFrame] | None = None,
        seeks_objects: bool = False,
    ):
        self._triples = triples
        self.config = config
        self.naming = config.namespaces
        self.has_repeats = has_repeats
        self.value_types = config.value_types
        self.seek = seek
        self.seeks_objects = seeks_objects

    @cached_property
    def _stored_rows(self) -> DataFrame:
        return self._triples() if callable(self._triples) else self._triples

    @cached_property
    def triples(self) -> DataFrame:
        """The deduplicated triples. Spark pushes filters down, so only matching rows shuffle."""
        return self._stored_rows.distinct() if self.has_repeats else self._stored_rows

    def all_triples(self) -> DataFrame:
        """Return the same rows as `triples`, with parallelism sized for a full scan."""
        return distinct_rows(self._stored_rows) if self.has_repeats else self.triples

    def using(self, names: DataFrame) -> DataFrame:
        """Return the triples whose class or predicate is in `names`, one column of term texts."""
        seek_keys = self.seek and collect_seek_keys(names)
        triples = (
            self.triples
            if seek_keys is None
            else self.seek(TripleFilter(names=seek_keys))
        )
        return semi_join(with_declared_names(triples), names.toDF("name"), "name").drop(
            "name"
        )

    def over(self, triples: DataFrame) -> StoredGraph:
        """Return a graph with the same config over other, already deduplicated triples."""
        return StoredGraph(triples, self.config, has_repeats=False)

    def _pick(self, triples: DataFrame, **columns: str) -> DataFrame:
        return triples.selectExpr(
            *self.scope, *[f"{source} AS {alias}" for alias, source in columns.items()]
        )

    def _with_predicate(self, predicate: str) -> DataFrame:
        return self.triples.where(F.col("p") == predicate)

    @cached_property
    def declarations(self) -> DataFrame:
        """The triples that assign a role to a class or predicate."""
        return self.triples.where(_is_declaration())

    def predicates(self, role: Role) -> DataFrame:
        """Return the predicates declared with `role`, in column `p`."""
        declared = self.declarations.where(
            (F.col("o") == role.term) & terms.is_iri("s")
        )
        return declared.select(*self.scope, terms.iri_of("s").alias("p"))

    @cached_property
    def _inlined_schema(self) -> dict[Role, list[str]] | None:
        # The shuffle makes `take` scan all files in one pass instead of in growing batches.
        rows = self.declarations.distinct().take(MAX_INLINED_DECLARATIONS + 1)
        if len(rows) > MAX_INLINED_DECLARATIONS:
            return None
        return {
            role: sorted(row.s for row in rows if row.o == role.term) for role in Role
        }

    @cached_property
    def _written_schema(self) -> DataFrame:
        return materialize(self.declarations)

    def with_role(self, role: Role) -> DataFrame:
        """Return the triples whose predicate has `role`.

        For VERTEX, return the rdf:type triples whose object is a declared vertex class.
        """
        return self.having_role(self.triples, role)

    def having_role(self, triples: DataFrame, role: Role) -> DataFrame:
        """Apply the `with_role` filter to the given triples."""
        is_class = role is Role.VERTEX
        triples = triples.where(F.col("p") == RDF_TYPE) if is_class else triples
        if self._inlined_schema is None:
            declared = self._written_schema.where(F.col("o") == role.term)
            named_triples = triples.withColumn(
                "name", F.col("o") if is_class else terms.iri("p")
            )
            join_keys = [*self.scope, "name"]
            return semi_join(
                named_triples, declared.withColumnRenamed("s", "name"), join_keys
            ).drop("name")
        names = self._inlined_schema[role]
        if is_class:
            return triples.where(F.col("o").isin(names))
        return triples.where(
            F.col("p").isin([name[1:-1] for name in names if name[:1] == "<"])
        )

    @cached_property
    def types(self) -> DataFrame:
        """(vertex, label) for every rdf:type triple, including those with undeclared classes."""
        return self._pick(self._with_predicate(RDF_TYPE), vertex="s", label="o")

    @cached_property
    def edge_targets(self) -> DataFrame:
        """(node, dst) for every rdfs:seeAlso triple."""
        return self._pick(self._with_predicate(SEE_ALSO), node="s", dst="o")

    @cached_property
    def list_values(self) -> DataFrame:
        """(node, entry) for every rdf:value triple."""
        return self._pick(self._with_predicate(RDF_VALUE), node="s", entry="o")

    @cached_property
    def annotations(self) -> DataFrame:
        """The triples whose subject is a quoted triple, including undeclared ones."""
        return self.triples.where(terms.is_quoted("s"))

    @cached_property
    def labels(self) -> DataFrame:
        return self._pick(self.with_role(Role.VERTEX), vertex="s", label="o")

    def around(self, elements: DataFrame) -> StoredGraph:
        subject_keys = self.seek and collect_seek_keys(
            elements.select(terms.head(elements[0]))
        )
        return self if subject_keys is None else _SubjectLookup(self, subject_keys)

    def towards(self, ends: DataFrame) -> StoredGraph:
        object_keys = (
            collect_seek_keys(ends.select(terms.stored_text(ends[0])))
            if self.seeks_objects
            else None
        )
        return self if object_keys is None else _ObjectLookup(self, object_keys)

    @cached_property
    def edge_starts(self) -> DataFrame:
        """(src, label, node) for every triple with an edge predicate, even for incomplete edges."""
        return self._pick(self.with_role(Role.EDGE), src="s", label="p", node="o")

    def _with_targets(self, starts: DataFrame, multi_edge: bool) -> DataFrame:
        if multi_edge:
            return join(starts, self.edge_targets, [*self.scope, "node"])
        return starts.withColumn("dst", F.col("node"))

    def _starts_with_targets(self) -> DataFrame:
        return self._with_targets(self.edge_starts, self.config.multi_edge)

    @cached_property
    def edge_candidates(self) -> DataFrame:
        edge_id = terms.quoted("src", "label", "node").alias("edge")
        return self._starts_with_targets().select(
            *self.scope, edge_id, "src", "label", "node", "dst"
        )

    @cached_property
    def edges(self) -> DataFrame:
        return self.among_vertices(self.edge_candidates, "src", "dst")

    def as_properties(self, triples: DataFrame) -> DataFrame:
        """Convert the given triples to vertex properties, resolving list nodes to their values."""
        properties = self._pick(triples, vertex="s", key="p", node="o")
        return join(properties, self.list_values, [*self.scope, "node"], "left").select(
            *self.scope,
            terms.quoted("vertex", "key", "node").alias("property"),
            "vertex",
            "key",
            "node",
            F.coalesce("entry", "node").alias("value"),
            F.isnotnull("entry").alias("is_list"),
        )

    @cached_property
    def _property_starts(self) -> DataFrame:
        return self.among_vertices(self.with_role(Role.VERTEX_PROPERTY), "s")

    @cached_property
    def vertex_properties(self) -> DataFrame:
        return self.as_properties(self._property_starts)

    @cached_property
    def property_ids(self) -> DataFrame:
        """The vertex property ids, in column `property`, computed without joining list values."""
        return self._property_starts.select(
            *self.scope, terms.quoted().alias("property")
        )

    def keyed_values(self, role: Role, owner_col: str) -> DataFrame:
        """Return (`owner_col`, key, value) for triples with `role`, without checking the owner."""
        return self._pick(self.with_role(role), **{owner_col: "s"}, key="p", value="o")

    def annotation_candidates(self, role: Role) -> DataFrame:
        return self.keyed_values(role, "owner")

    def _owned(self, role: Role, owners: DataFrame, owner_col: str) -> DataFrame:
        return semi_join(
            self.keyed_values(role, owner_col), owners, [*self.scope, owner_col]
        )

    @cached_property
    def edge_properties(self) -> DataFrame:
        return self._owned(Role.EDGE_PROPERTY, self.edges, "edge")

    @cached_property
    def meta_properties(self) -> DataFrame:
        return self._owned(Role.META_PROPERTY, self.property_ids, "property")

    @cached_property
    def variable_holders(self) -> DataFrame:
        """Each `holder` of type graph:Variables. A graph should have at most one."""
        class_term = f"<{VARIABLES_CLASS}>"
        triples = (
            self.seek(TripleFilter(names=[class_term])) if self.seek else self.triples
        )
        is_holder = (F.col("p") == RDF_TYPE) & (F.col("o") == class_term)
        return self._pick(triples.where(is_holder), holder="s")

    @cached_property
    def variables(self) -> DataFrame:
        """(holder, key, value) for every variable triple."""
        return self._owned(Role.VARIABLE, self.variable_holders, "holder")

    def variable(self, key: str, reading: str = "text") -> Any:
        """Return the value of a graph variable, or None if it is not set.

        Raises ValueError if it has multiple values or the graph has multiple variable holders.
        """
        matches = self.variables.where(self.is_named(Role.VARIABLE, F.col("key"), key))
        rows = matches.select(values.read_as("value", reading)).take(2)
        if len(rows) > 1 or len(self.variable_holders.take(2)) > 1:
            raise ValueError(
                f"the graph has several variables resources or values of {key!r}"
            )
        return rows[0][0] if rows else None


class _SubjectLookup(StoredGraph):
    """A view restricted to a small set of subjects.

    The nodes and vertices they reference are fetched with follow-up lookups.
    """

    def __init__(self, whole: StoredGraph, subject_keys: Sequence[str]):
        super().__init__(
            whole.seek(TripleFilter(subject_keys)), whole.config, has_repeats=False
        )
        self._whole = whole

    def with_role(self, role: Role) -> DataFrame:
        return self._whole.having_role(self.triples, role)

    def _beyond(self, role: Role) -> StoredGraph:
        return self._whole.around(
            self.with_role(role).where(~terms.is_literal("o")).select("o")
        )

    @cached_property
    def edge_targets(self) -> DataFrame:
        return (
            self._beyond(Role.EDGE)
            ._with_predicate(SEE_ALSO)
            .selectExpr("s AS node", "o AS dst")
        )

    @cached_property
    def list_values(self) -> DataFrame:
        entries = self._beyond(Role.VERTEX_PROPERTY)._with_predicate(RDF_VALUE)
        return entries.selectExpr("s AS node", "o AS entry")

    @cached_property
    def edges(self) -> DataFrame:
        candidates = materialize(self.among_vertices(self.edge_candidates, "src"))
        return self._whole.around(candidates.select("dst")).among_vertices(
            candidates, "dst"
        )


class _ObjectLookup(StoredGraph):
    """A view restricted to a small set of objects.

    The nodes and vertices that reference them are fetched with follow-up lookups.
    """

    def __init__(self, whole: StoredGraph, texts: Sequence[str]):
        super().__init__(
            whole.seek(TripleFilter(objects=texts)), whole.config, has_repeats=False
        )
        self._whole = whole

    def with_role(self, role: Role) -> DataFrame:
        return self._whole.having_role(self.triples, role)

    def among_vertices(self, rows: DataFrame, *columns: str) -> DataFrame:
        filtered = materialized = materialize(rows)
        for col_name in columns:
            filtered = self._whole.around(materialized.select(col_name)).among_vertices(
                filtered, col_name
            )
        return filtered

    def _firsts(self, role: Role, node_rows: DataFrame) -> DataFrame:
        """Return the triples with `role` whose object matches a `node` in `node_rows`."""
        nodes = node_rows.selectExpr("node AS o")
        return semi_join(self._whole.towards(nodes).with_role(role), nodes, "o")

    @cached_property
    def edge_starts(self) -> DataFrame:
        is_multi_edge = self.config.multi_edge
        role = Role.EDGE
        edge_triples = (
            self._firsts(role, self.edge_targets)
            if is_multi_edge
            else self.with_role(role)
        )
        return self._pick(edge_triples, src="s", label="p", node="o")

    @cached_property
    def vertex_properties(self) -> DataFrame:
        role = Role.VERTEX_PROPERTY
        candidates = self.with_role(role).unionByName(
            self._firsts(role, self.list_values)
        )
        property_triples = self.among_vertices(candidates.distinct(), "s")
        # A resource looked up as a value may be a list node, which must resolve to its entries.
        node_graph = self._whole.around(
            property_triples.where(~terms.is_literal("o")).select("o")
        )
        return self.over(node_graph.triples).as_properties(property_triples)


class _PerGraphNameCodec:
    """Encodes and decodes each row using the namespaces of the graph it belongs to."""

    def __init__(self, layouts: StoreConfig):
        self._per_graph = layouts.per_graph

    def encode_vertex(self, vertex_id: ColumnOrName) -> Column:
        return self._per_graph(
            lambda config: config.namespaces.encode_vertex(vertex_id)
        )

    def decode_vertex(self, vertex: ColumnOrName) -> Column:
        return self._per_graph(lambda config: config.namespaces.decode_vertex(vertex))

    def encode(self, role: Role, name: ColumnOrName) -> Column:
        return self._per_graph(lambda config: config.namespaces.encode(role, name))

    def decode(self, role: Role, stored: ColumnOrName) -> Column:
        return self._per_graph(lambda config: config.namespaces.decode(role, stored))


class GraphFamily(StoredGraph):
    """All graphs of a store in one set of DataFrames, each projected independently.

    Every DataFrame has a `graph` column, which is part of every join key. The number of graphs is
    unbounded, so declarations are always joined rather than inlined.
    """

    scope = ("graph",)
    _inlined_schema = None

    def __init__(
        self,
        quads: DataFrame,
        layouts: StoreConfig = StoreConfig(),
        has_repeats: bool = True,
    ):
        super().__init__(with_graph_join_key(quads), layouts.default, has_repeats)
        self.layouts = layouts
        self.naming = _PerGraphNameCodec(layouts)

    def over(self, triples: DataFrame) -> GraphFamily:
        return GraphFamily(named_by_graph(triples), self.layouts, has_repeats=False)

    def _starts_with_targets(self) -> DataFrame:
        is_multi_edge = self.layouts.per_graph(lambda config: F.lit(config.multi_edge))
        multi_edges = self._with_targets(
            self.edge_starts.where(is_multi_edge), multi_edge=True
        )
        simple_edges = self._with_targets(
            self.edge_starts.where(~is_multi_edge), multi_edge=False
        )
        return multi_edges.unionByName(simple_edges)
