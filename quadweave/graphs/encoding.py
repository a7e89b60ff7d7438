"""Encoding of graph elements as triples, the inverse of the property graph projection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.config import GraphConfig
from quadweave.functions import names, pairs, terms
from quadweave.functions.columns import ColumnOrName, column
from quadweave.graphs.tabular import (
    TableGraph,
    with_edge_entries,
    get_edge_property_keys,
    explode_edge_properties,
)
from quadweave.plans.frames import repartition_by_range, union_all
from quadweave.plans.scratch import materialize_all
from quadweave.vocabulary import RDF_TYPE, RDF_VALUE, SEE_ALSO, VARIABLES_CLASS, Role

_STORED_BYTES_PER_NODE = 48


def triples(
    df: DataFrame, s: ColumnOrName, p: ColumnOrName, o: ColumnOrName
) -> DataFrame:
    """Select one (s, p, o) triple per row, keeping the `graph` column if present."""
    scope = ["graph"] if "graph" in df.columns else []
    return df.select(
        *scope, column(s).alias("s"), column(p).alias("p"), column(o).alias("o")
    )


def declarations(df: DataFrame, name: ColumnOrName, role: Role) -> DataFrame:
    """Build one declaration triple per distinct stored label or key in the `name` column."""
    subject = name if role is Role.VERTEX else terms.iri(name)
    return triples(df, subject, F.lit(role.declared_by), F.lit(role.term)).distinct()


def build_label_triples(labels: DataFrame) -> DataFrame:
    """Build an rdf:type triple for each (vertex, label) row."""
    return triples(labels, "vertex", F.lit(RDF_TYPE), "label")


def build_variable_holder_triples(holders: DataFrame) -> DataFrame:
    """Build the triples that mark each `holder` as the resource storing a graph's variables."""
    return triples(holders, "holder", F.lit(RDF_TYPE), F.lit(f"<{VARIABLES_CLASS}>"))


def build_edge_triples(edges: DataFrame, multi_edge: bool) -> DataFrame:
    """Build one triple per (src, label, node, dst) row, or two in multi-edge mode."""
    base_triples = triples(edges, "src", "label", "node")
    return (
        base_triples.union(triples(edges, "node", F.lit(SEE_ALSO), "dst"))
        if multi_edge
        else base_triples
    )


def build_property_triples(properties: DataFrame) -> DataFrame:
    """Build one triple per (vertex, key, node, value, is_list) row, or two for a list entry."""
    value_triples = triples(
        properties.where("is_list"), "node", F.lit(RDF_VALUE), "value"
    )
    return triples(properties, "vertex", "key", "node").union(value_triples)


def build_tagged_edge_triples(edges: DataFrame, multi_edge: bool) -> DataFrame:
    """Build edge triples as (edge, piece, s, p, o), where `piece` is out or in."""
    stack_args = ["'out', src, label, node", f"'in', node, '{SEE_ALSO}', dst"][
        : 1 + multi_edge
    ]
    return edges.selectExpr(
        "edge", f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (piece, s, p, o)"
    )


def build_tagged_property_triples(properties: DataFrame) -> DataFrame:
    """Build property triples as (property, piece, s, p, o), where `piece` is key or value."""
    stack_expr = (
        f"stack(2, 'key', vertex, key, node, 'value', node, '{RDF_VALUE}', value)"
    )
    stacked = properties.selectExpr(
        "property", "is_list", f"{stack_expr} AS (piece, s, p, o)"
    )
    return stacked.where("piece = 'key' OR is_list").drop("is_list")


def build_graph_triples(
    multi_edge: bool,
    labels: DataFrame,
    edges: DataFrame,
    vertex_properties: DataFrame,
    edge_properties: DataFrame,
    meta_properties: DataFrame,
    edge_keys: DataFrame | None = None,
) -> DataFrame:
    """Build the triples for encoded elements, declaring exactly the labels and keys in use.

    Pass the edge property keys as `edge_keys` if that is cheaper than scanning `edge_properties`.
    """
    edge_keys = edge_properties if edge_keys is None else edge_keys
    return union_all(
        _build_vertex_triples(labels, vertex_properties, meta_properties),
        build_edge_triples(edges, multi_edge),
        triples(edge_properties, "edge", "key", "value"),
        declarations(edges, "label", Role.EDGE),
        declarations(edge_keys, "key", Role.EDGE_PROPERTY),
    )


def _build_vertex_triples(
    labels: DataFrame, properties: DataFrame, meta_properties: DataFrame
) -> DataFrame:
    return union_all(
        build_label_triples(labels),
        build_property_triples(properties),
        triples(meta_properties, "property", "key", "value"),
        declarations(labels, "label", Role.VERTEX),
        declarations(properties, "key", Role.VERTEX_PROPERTY),
        declarations(meta_properties, "key", Role.META_PROPERTY),
    )


def encode_graph(graph: TableGraph, config: GraphConfig) -> DataFrame:
    """Encode a table graph as distinct triples."""
    other_triples, multi_edge_triples = encode_for_bulk_load(graph, config)
    return (
        other_triples
        if multi_edge_triples is None
        else other_triples.union(multi_edge_triples)
    )


def encode_for_bulk_load(
    graph: TableGraph, config: GraphConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Return the triples of `encode_graph` in two parts, the second range-partitioned by subject.

    The second part holds the triples of multi-edges and their properties, or None in simple mode.

    Nodes are hashed from their row ids, so an annotation's subject is derived without a join. In
    simple mode, parallel edges are merged and the last edge's value is kept for each key.
    """
    naming = config.namespaces
    labels = graph.labels.select(
        naming.encode_vertex("vertex").alias("vertex"),
        naming.encode(Role.VERTEX, "label").alias("label"),
    )
    edges, properties, meta_properties = materialize_all(
        graph.edges if config.multi_edge else _encode_edges(graph.edges, config),
        _encode_properties(graph.vertex_properties, config),
        _encode_meta_properties(graph.meta_properties, config),
        compression="zstd" if config.multi_edge else None,
    )
    edge_keys = get_edge_property_keys(edges).withColumn(
        "key", naming.encode(Role.EDGE_PROPERTY, "key")
    )
    if not config.multi_edge:
        edge_properties = _deduplicate_edge_properties(edges, config)
        edges = edges.select("src", "label", "node").distinct()
        return (
            build_graph_triples(
                False,
                labels,
                edges,
                properties,
                edge_properties,
                meta_properties,
                edge_keys,
            ),
            None,
        )
    edge_labels = edges.select("label").distinct()
    other_triples = union_all(
        _build_vertex_triples(labels, properties, meta_properties),
        declarations(edge_labels, naming.encode(Role.EDGE, "label"), Role.EDGE),
        declarations(edge_keys, "key", Role.EDGE_PROPERTY),
    )
    return other_triples, _build_multi_edge_triples(edges, config)


def _build_multi_edge_triples(edges: DataFrame, config: GraphConfig) -> DataFrame:
    """Build the triples for materialized edges and their properties, range-partitioned by subject.

    Each triple repeats a long, incompressible node, so the raw rows are repartitioned before they
    are expanded into triples. An edge id starts with its source vertex, so a single shuffle covers
    both the edge's base triple and its properties.
    """
    edge_terms = _encode_edge_terms(config)
    edge_id = terms.quoted(edge_terms["src"], edge_terms["label"], edge_terms["node"])
    node_bytes = edges.count() * _STORED_BYTES_PER_NODE
    edges_by_id = repartition_by_range(
        edges, edge_id, added_bytes=node_bytes
    ).withColumns(edge_terms)
    edges_by_node = repartition_by_range(
        edges.drop("cells"), edge_terms["node"], added_bytes=node_bytes
    ).withColumns(edge_terms)

    edges_with_entries = with_edge_entries(edges_by_id, config.namespaces)
    entries = F.concat(
        F.array(pairs.make_entry(F.col("label"), F.col("node"))), "entries"
    )
    edges_with_ids = edges_with_entries.withColumn(
        "id", terms.quoted("src", "label", "node")
    )
    exploded = edges_with_ids.select(
        "src", "id", F.posexplode(entries).alias("position", "entry")
    )
    subject = F.when(F.col("position") == 0, F.col("src")).otherwise(F.col("id"))
    outgoing_triples = triples(exploded, subject, "entry.key", "entry.value").dropna(
        subset="o"
    )
    return outgoing_triples.union(
        triples(edges_by_node, "node", F.lit(SEE_ALSO), "dst")
    )


def _encode_edge_terms(config: GraphConfig) -> dict[str, Column]:
    """Return expressions for the stored `src`, `label`, `dst` and `node` of a table graph edge."""
    naming = config.namespaces
    src = naming.encode_vertex("src")
    dst = naming.encode_vertex("dst")
    label = naming.encode(Role.EDGE, "label")
    edge_node = names.deterministic_uuid_term(
        f"edge of {config.graph}", "edge", src, label, dst
    )
    return {
        "src": src,
        "label": label,
        "dst": dst,
        "node": edge_node if config.multi_edge else dst,
    }


def _encode_edges(edges: DataFrame, config: GraphConfig) -> DataFrame:
    return edges.withColumns(_encode_edge_terms(config))


def _deduplicate_edge_properties(edges: DataFrame, config: GraphConfig) -> DataFrame:
    keyed_edges = edges.withColumnRenamed("edge", "written_at")
    keyed_edges = keyed_edges.withColumn("edge", terms.quoted("src", "label", "node"))
    properties = explode_edge_properties(keyed_edges, config.namespaces)
    return properties.groupBy("edge", "key").agg(
        F.max_by("value", "written_at").alias("value")
    )


def _property_base_triple(config: GraphConfig) -> tuple[Column, Column, Column]:
    """Return the subject, predicate and object of the base triple of a table graph `property`."""
    property_id = F.col("property")
    entry_node = names.deterministic_uuid_term(
        f"list entry of {config.graph}", property_id
    )
    return (
        config.namespaces.encode_vertex(property_id["vertex"]),
        config.namespaces.encode(Role.VERTEX_PROPERTY, property_id["key"]),
        F.when(property_id["entry"].isNotNull(), entry_node).otherwise(
            property_id["value"]
        ),
    )


def _encode_properties(properties: DataFrame, config: GraphConfig) -> DataFrame:
    encoded = properties.select(*_property_base_triple(config), "value", "is_list")
    return encoded.toDF("vertex", "key", "node", "value", "is_list")


def _encode_meta_properties(
    meta_properties: DataFrame, config: GraphConfig
) -> DataFrame:
    return meta_properties.select(
        terms.quoted(*_property_base_triple(config)).alias("property"),
        config.namespaces.encode(Role.META_PROPERTY, "key").alias("key"),
        "value",
    )
