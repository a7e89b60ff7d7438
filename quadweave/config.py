"""Configuration of a graph's storage layout: its name, edge mode and namespaces."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadweave.functions import names, terms
from quadweave.functions.columns import ColumnOrName, reusable
from quadweave.vocabulary import Role


@dataclass(frozen=True)
class Namespaces:
    """IRI prefixes for ids, labels and keys. An empty prefix means names are already full IRIs.

    Vertices and vertex labels are subjects or objects, so they are encoded as serialized terms.
    All other names are predicates and are encoded as bare IRIs, allowing Parquet filter pushdown.
    """

    vertex_id: str = "graph:vertexId:"
    vertex_label: str = "graph:vertexLabel:"
    edge_label: str = "graph:edgeLabel:"
    vertex_property: str = "graph:vertexProperty:"
    edge_property: str = "graph:edgeProperty:"
    meta_property: str = "graph:metaProperty:"
    variable: str = "graph:metaProperty:"

    @classmethod
    def whole_iris(cls) -> Namespaces:
        """Return empty namespaces for native RDF data, where every name is a full IRI."""
        return cls("", "", "", "", "", "", "")

    def of(self, role: Role) -> str:
        """Return the namespace for labels or keys with the given `role`."""
        return {
            Role.VERTEX: self.vertex_label,
            Role.EDGE: self.edge_label,
            Role.VERTEX_PROPERTY: self.vertex_property,
            Role.EDGE_PROPERTY: self.edge_property,
            Role.META_PROPERTY: self.meta_property,
            Role.VARIABLE: self.variable,
        }[role]

    @reusable
    def encode_vertex(self, vertex_id: ColumnOrName) -> Column:
        """Encode a vertex id as an RDF resource term."""
        return terms.iri(names.encode_vertex_id(vertex_id, self.vertex_id))

    def decode_vertex(self, vertex: ColumnOrName) -> Column:
        """Decode an RDF resource term to a vertex id."""
        return names.decode_vertex_id(vertex, self.vertex_id)

    @reusable
    def encode(self, role: Role, name: ColumnOrName) -> Column:
        """Encode a label or key in its stored form."""
        iri = names.encode_name(name, self.of(role))
        return terms.iri(iri) if role is Role.VERTEX else iri

    def decode(self, role: Role, encoded: ColumnOrName) -> Column:
        """Decode a stored class or predicate to its label or key."""
        decoder = names.decode_resource if role is Role.VERTEX else names.decode_name
        return decoder(encoded, self.of(role))


@dataclass(frozen=True)
class GraphConfig:
    """Configuration for one graph in a store. `graph` is its IRI, or None for the default graph.

    In multi-edge mode an edge is `a P X` with `X rdfs:seeAlso b`, which allows parallel edges.
    In simple mode it is the plain triple `a P b`. The mode must match the data. `value_types` maps
    array-, map- and struct-valued property keys to their Spark types, such as `array<float>`.
    """

    graph: str | None = None
    multi_edge: bool = True
    namespaces: Namespaces = Namespaces()
    value_types: Mapping[str, str] = field(default_factory=dict, hash=False)

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> GraphConfig:
        """Build a config from parsed JSON. `namespaces` is a dict of overrides or "whole_iris"."""
        overrides = settings.get("namespaces", {})
        namespaces = (
            Namespaces.whole_iris()
            if overrides == "whole_iris"
            else Namespaces(**overrides)
        )
        return cls(**{**settings, "namespaces": namespaces})


@dataclass(frozen=True)
class StoreConfig:
    """Configuration for all graphs in a store: a default plus per-graph overrides."""

    exceptions: tuple[GraphConfig, ...] = ()
    default: GraphConfig = GraphConfig()

    def per_graph(self, build_expr: Callable[[GraphConfig], Column]) -> Column:
        """Return a CASE expression that applies `build_expr` to each row's `graph` config."""
        result = build_expr(self.default)
        for config in self.exceptions:
            is_match = F.col("graph") == terms.graph_term(F.lit(config.graph))
            result = F.when(is_match, build_expr(config)).otherwise(result)
        return result
