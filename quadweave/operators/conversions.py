"""Edge mode conversion and namespace migration for stored graphs."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.config import Namespaces
from quadweave.functions import names, terms
from quadweave.graphs import encoding
from quadweave.graphs.stored import StoredGraph
from quadweave.plans.frames import union_all
from quadweave.plans.joins import anti_join, join
from quadweave.plans.scratch import materialize, materialize_all
from quadweave.sources.quads import TRIPLE
from quadweave.vocabulary import Role


class Conversion(NamedTuple):
    """The converted graph's distinct triples, and an (old_edge, edge) id mapping for every edge."""

    triples: DataFrame
    edge_ids: DataFrame


def _assign_edge_ids(edges: DataFrame, node: Column) -> DataFrame:
    renamed = edges.withColumnRenamed("edge", "old_edge").withColumn("node", node)
    return materialize(renamed.withColumn("edge", terms.quoted("src", "label", "node")))


def _moved(
    graph: StoredGraph, role: Role, id_mapping: DataFrame, id_col: str
) -> DataFrame:
    """Remap annotations of `role` to the new ids in `id_mapping`, as (`id_col`, key, value)."""
    old_id_col = f"old_{id_col}"
    return join(
        graph.keyed_values(role, old_id_col),
        id_mapping.select(old_id_col, id_col),
        old_id_col,
    )


def _variable_triples(graph: StoredGraph, variables: DataFrame) -> DataFrame:
    value_triples = encoding.triples(variables, "holder", "key", "value")
    return encoding.build_variable_holder_triples(graph.variable_holders).union(
        value_triples
    )


def to_simple_edges(graph: StoredGraph) -> Conversion:
    """Convert the elements of a multi-edge graph to use plain RDF edges, preserving all IRIs.

    Parallel edges are merged. For each property key, the merged edge keeps the smallest term.
    """
    edges = _assign_edge_ids(graph.edges, F.col("dst"))
    remapped = _moved(graph, Role.EDGE_PROPERTY, edges, "edge")
    properties = remapped.groupBy("edge", "key").agg(F.min("value").alias("value"))
    triples = union_all(
        graph.declarations,
        graph.with_role(Role.VERTEX),
        encoding.build_edge_triples(edges, multi_edge=False),
        encoding.build_property_triples(graph.vertex_properties),
        encoding.triples(properties, "edge", "key", "value"),
        encoding.triples(graph.meta_properties, "property", "key", "value"),
        _variable_triples(graph, graph.variables),
    )
    return Conversion(triples.distinct(), edges.select("old_edge", "edge"))


def to_multi_edges(graph: StoredGraph) -> Conversion:
    """Assign a dedicated node to each edge of a simple-mode graph, and copy all other triples.

    All edge annotations, declared or not, are remapped to the new edge id.
    """
    edges = _assign_edge_ids(
        graph.edges,
        names.deterministic_uuid_term(f"edge from {graph.config.graph}", "old_edge"),
    )
    non_edge_triples = anti_join(
        graph.triples, encoding.triples(edges, "src", "label", "dst"), TRIPLE
    )
    is_annotation = terms.is_quoted("s")
    annotations = join(
        non_edge_triples.where(is_annotation),
        edges.selectExpr("old_edge AS s", "edge"),
        "s",
        "left",
    )
    triples = union_all(
        non_edge_triples.where(~is_annotation),
        encoding.triples(annotations, F.coalesce("edge", "s"), "p", "o"),
        encoding.build_edge_triples(edges, multi_edge=True),
    )
    return Conversion(triples, edges.select("old_edge", "edge"))


def migrate_namespaces(graph: StoredGraph, target: Namespaces) -> DataFrame:
    """Return the distinct triples of a graph's elements with ids, labels and keys under `target`.

    Names are decoded and re-encoded, so those that decode to the same value are merged. UUID
    vertices, non-IRI vertices, nodes and values are unchanged.
    """
    source = graph.naming

    def migrate_vertex(col_name: str) -> Column:
        migrated = terms.iri(
            names.encode_name(source.decode_vertex(col_name), target.vertex_id)
        )
        return F.when(
            terms.is_iri(col_name) & ~terms.is_uuid(col_name), migrated
        ).otherwise(F.col(col_name))

    def migrate_columns(
        df: DataFrame, name_col: str, role: Role, *vertex_cols: str
    ) -> DataFrame:
        migrated = target.encode(role, source.decode(role, name_col))
        return df.withColumns(
            {
                name_col: migrated,
                **{column: migrate_vertex(column) for column in vertex_cols},
            }
        )

    def with_new_id(df: DataFrame, id_col: str, *triple_cols: str) -> DataFrame:
        return df.withColumns(
            {f"old_{id_col}": F.col(id_col), id_col: terms.quoted(*triple_cols)}
        )

    endpoint_cols = (
        ("src", "dst") if graph.config.multi_edge else ("src", "dst", "node")
    )
    edges = migrate_columns(graph.edges, "label", Role.EDGE, *endpoint_cols)
    properties = migrate_columns(
        graph.vertex_properties, "key", Role.VERTEX_PROPERTY, "vertex"
    )
    edges, properties = materialize_all(
        with_new_id(edges, "edge", "src", "label", "node"),
        with_new_id(properties, "property", "vertex", "key", "node"),
    )
    element_triples = encoding.build_graph_triples(
        graph.config.multi_edge,
        migrate_columns(graph.labels, "label", Role.VERTEX, "vertex"),
        edges,
        properties,
        migrate_columns(
            _moved(graph, Role.EDGE_PROPERTY, edges, "edge"), "key", Role.EDGE_PROPERTY
        ),
        migrate_columns(
            _moved(graph, Role.META_PROPERTY, properties, "property"),
            "key",
            Role.META_PROPERTY,
        ),
    )
    variables = migrate_columns(graph.variables, "key", Role.VARIABLE)
    declarations = encoding.declarations(variables, "key", Role.VARIABLE)
    return union_all(
        element_triples, _variable_triples(graph, variables), declarations
    ).distinct()
