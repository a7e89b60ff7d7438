"""Full graph scans that return tables with decoded names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.functions import terms, values
from quadweave.graphs import encoding
from quadweave.graphs.base import PropertyGraph, to_incidence_rows
from quadweave.graphs.extracts import materialize_for_full_scan
from quadweave.graphs.stored import GraphFamily, StoredGraph
from quadweave.plans.frames import union_all
from quadweave.plans.joins import anti_join, join
from quadweave.plans.scratch import materialize, releasing_shuffles
from quadweave.sources.quads import with_graph_join_key, named_by_graph
from quadweave.vocabulary import Role

# Maps each annotation table to its owner table and the id column that joins them.
ANNOTATION_TABLES = {
    "edge_properties": ("edges", "edge_id"),
    "meta_properties": ("vertex_properties", "property_id"),
}


def with_label(
    graph: PropertyGraph, df: DataFrame, vertex_col: str, label_col: str
) -> DataFrame:
    """Join each row to the decoded labels of `vertex_col`, one row per label in `label_col`."""
    decoded_label = graph.naming.decode(Role.VERTEX, "label")
    return join(
        df,
        graph.labels.select("vertex", decoded_label).toDF(vertex_col, label_col),
        vertex_col,
    )


def scan_vertices(graph: StoredGraph) -> DataFrame:
    """Return one row per vertex and label, with the number of distinct vertices sharing its id."""
    vertex_id = graph.naming.decode_vertex("vertex").alias("vertex_id")
    id_counts = graph.vertices.groupBy(vertex_id).agg(
        F.count("*").alias("resources_with_id")
    )
    vertices = graph.labels.select(
        F.col("vertex").alias("resource"),
        F.col("label").alias("label_term"),
        vertex_id,
        graph.naming.decode(Role.VERTEX, "label").alias("label"),
    )
    return join(vertices, id_counts, "vertex_id").select(
        *vertices.columns, "resources_with_id"
    )


def describe_edges(
    graph: PropertyGraph, edges: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per edge, source label and target label, with names decoded."""
    labelled_edges = with_label(
        graph, with_label(graph, edges, "src", "src_label"), "dst", "dst_label"
    )
    return labelled_edges.select(
        *extra_cols,
        F.col("edge").alias("edge_id"),
        graph.naming.decode(Role.EDGE, "label").alias("label"),
        graph.naming.decode_vertex("src").alias("src_id"),
        "src_label",
        graph.naming.decode_vertex("dst").alias("dst_id"),
        "dst_label",
    )


def scan_edges(graph: PropertyGraph) -> DataFrame:
    """Apply `describe_edges` to all edges of the graph."""
    return describe_edges(graph, graph.edge_candidates)


def element_tables(graph: StoredGraph) -> dict[str, DataFrame]:
    """Return the six element tables of a graph, keyed by table name.

    Resources are included alongside ids because distinct resources can share an id. For a graph
    family, the tables also include each row's graph `g`, the `name_term` of its label or key, and
    the `holder` of a variable. A refresh uses these to trace any row back to its source triple.
    """
    tables = unvalidated_tables(graph)
    return tables | validated_annotations(tables)


def validated_annotations(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Filter the two annotation tables of `unvalidated_tables` to rows with a visible owner."""
    validated = {}
    for name, (owner_table, owner_id_col) in ANNOTATION_TABLES.items():
        annotations = tables[name]
        owners = tables[owner_table]
        if "g" in annotations.columns:
            join_keys = ["graph", owner_id_col]
            valid_rows = join(
                with_graph_join_key(annotations),
                with_graph_join_key(owners),
                join_keys,
                "left_semi",
            )
            validated[name] = named_by_graph(valid_rows)
        else:
            validated[name] = join(annotations, owners, owner_id_col, "left_semi")
    return validated


def unvalidated_tables(graph: StoredGraph) -> dict[str, DataFrame]:
    """Return the `element_tables` without checking that each annotation's owner exists."""
    naming = graph.naming

    def build_table(df: DataFrame, **columns: Column | str) -> DataFrame:
        df = df.select(*graph.scope, *columns.values()).toDF(*graph.scope, *columns)
        return named_by_graph(df) if graph.scope else df.drop("name_term", "holder")

    def name_columns(role: Role, input_col: str, output_col: str) -> dict[str, Column]:
        term = F.col(input_col) if role is Role.VERTEX else terms.iri(input_col)
        return {output_col: naming.decode(role, input_col), "name_term": term}

    def property_columns(role: Role) -> dict[str, Column | str]:
        return {**name_columns(role, "key", "prop_key"), "value": "value"}

    def build_annotation_table(role: Role, owner_id_col: str) -> DataFrame:
        return build_table(
            graph.keyed_values(role, owner_id_col),
            **{owner_id_col: owner_id_col},
            **property_columns(role),
        )

    vertex_cols = {"resource": "vertex", "vertex_id": naming.decode_vertex("vertex")}
    return {
        "vertices": build_table(
            graph.labels, **vertex_cols, **name_columns(Role.VERTEX, "label", "label")
        ),
        "edges": build_table(
            graph.edges,
            edge_id="edge",
            **name_columns(Role.EDGE, "label", "label"),
            src="src",
            src_id=naming.decode_vertex("src"),
            dst="dst",
            dst_id=naming.decode_vertex("dst"),
        ),
        "vertex_properties": build_table(
            graph.vertex_properties,
            property_id="property",
            **vertex_cols,
            **property_columns(Role.VERTEX_PROPERTY),
            is_list="is_list",
        ),
        "edge_properties": build_annotation_table(Role.EDGE_PROPERTY, "edge_id"),
        "meta_properties": build_annotation_table(Role.META_PROPERTY, "property_id"),
        "variables": build_table(
            graph.variables, holder="holder", **property_columns(Role.VARIABLE)
        ),
    }


def _union_by_kind(
    columns: Sequence[str], sources: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Union DataFrames, tagging each with its `kind`.

    Each comes with a space-separated list of the columns that map to `columns`, with "-" for null.
    """
    projections = []
    for kind, (df, column_spec) in sources.items():
        select_exprs = [
            "string(null)" if name == "-" else name for name in column_spec.split()
        ]
        projections.append(
            df.selectExpr(f"'{kind}'", *select_exprs).toDF("kind", *columns)
        )
    return union_all(*projections)


def elements_by_id(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the six `element_tables`, with each property referencing its owner by id."""
    return _union_by_kind(
        ("element_id", "owner_id", "name", "value"),
        {
            "vertex": (tables["vertices"], "vertex_id - label -"),
            "edge": (tables["edges"], "edge_id src_id label dst_id"),
            "vertex_property": (
                tables["vertex_properties"],
                "property_id vertex_id prop_key value",
            ),
            "edge_property": (tables["edge_properties"], "- edge_id prop_key value"),
            "meta_property": (
                tables["meta_properties"],
                "- property_id prop_key value",
            ),
            "variable": (tables["variables"], "- - prop_key value"),
        },
    )


def elements_by_content(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the six `element_tables`, omitting edge and property ids.

    Graphs with the same content produce the same rows, regardless of their generated nodes.
    """

    def join_owners(name: str) -> DataFrame:
        owner_table, owner_id_col = ANNOTATION_TABLES[name]
        annotations = tables[name].withColumnsRenamed(
            {"prop_key": "sub_key", "value": "sub_value"}
        )
        return join(tables[owner_table], annotations, owner_id_col)

    edge_cols = "src_id label dst_id"
    property_cols = "vertex_id prop_key value"
    return _union_by_kind(
        ("vertex_id", "name", "value", "sub_key", "sub_value"),
        {
            "vertex": (tables["vertices"], "vertex_id label - - -"),
            "edge": (tables["edges"], f"{edge_cols} - -"),
            "vertex_property": (tables["vertex_properties"], f"{property_cols} - -"),
            "edge_property": (
                join_owners("edge_properties"),
                f"{edge_cols} sub_key sub_value",
            ),
            "meta_property": (
                join_owners("meta_properties"),
                f"{property_cols} sub_key sub_value",
            ),
            "variable": (tables["variables"], "- prop_key value - -"),
        },
    )


def graph_content(graph: StoredGraph) -> DataFrame:
    """Compute `elements_by_content` directly from the graph's triples."""
    return elements_by_content(unvalidated_tables(materialize_for_full_scan(graph)))


def element_triples(graph: StoredGraph) -> DataFrame:
    """Return (element_id, piece, s, p, o) for the triples encoding edges and vertex properties."""
    edge_triples = encoding.build_tagged_edge_triples(
        graph.edges, graph.config.multi_edge
    )
    all_triples = edge_triples.union(
        encoding.build_tagged_property_triples(graph.vertex_properties)
    )
    return all_triples.withColumnRenamed("edge", "element_id").distinct()


def element_counts(graph: PropertyGraph) -> DataFrame:
    """Count the elements per label or key, as (kind, name, n).

    Edge properties are counted without shuffling their rows. Only their distinct owners are
    shuffled, to find the few that are not edges.
    """
    annotations = graph.annotation_candidates(Role.EDGE_PROPERTY)
    owner_keys = [*graph.scope, "owner"]
    with releasing_shuffles(annotations.sparkSession):
        edges = materialize(
            graph.edges.selectExpr(*graph.scope, "edge AS owner", "label")
        )
        unmatched_owners = materialize(
            join(
                annotations.select(owner_keys).distinct(),
                edges,
                owner_keys,
                "left_anti",
            )
        )
    sources = {
        "vertex": (graph.labels, "label", Role.VERTEX),
        "edge": (edges, "label", Role.EDGE),
        "vertex_property": (graph.vertex_properties, "key", Role.VERTEX_PROPERTY),
        "edge_property": (
            anti_join(annotations, unmatched_owners, owner_keys),
            "key",
            Role.EDGE_PROPERTY,
        ),
        "meta_property": (graph.meta_properties, "key", Role.META_PROPERTY),
    }
    counts = [
        df.groupBy(name_col)
        .count()
        .select(
            F.lit(kind).alias("kind"),
            graph.naming.decode(role, name_col).alias("name"),
            "count",
        )
        for kind, (df, name_col, role) in sources.items()
    ]
    return union_all(*counts).groupBy("kind", "name").agg(F.sum("count").alias("n"))


def vertex_summary(graph: PropertyGraph) -> DataFrame:
    """Count the labels, out_edges, in_edges and properties of each `vertex`."""
    tagged_rows = union_all(
        graph.labels.select("vertex", F.lit("label").alias("side")),
        to_incidence_rows(graph.edges_labelled()).select("vertex", "side"),
        graph.vertex_properties.select("vertex", F.lit("property").alias("side")),
    )
    aliases = {
        "label": "labels",
        "out": "out_edges",
        "in": "in_edges",
        "property": "properties",
    }
    counts = [
        F.count_if(F.col("side") == side).alias(name) for side, name in aliases.items()
    ]
    return tagged_rows.groupBy("vertex").agg(*counts)


def typed_property_values(graph: StoredGraph) -> DataFrame:
    """Return every vertex property with its raw value term and its `values.decoded` columns."""
    decoded = graph.vertex_properties.withColumn("decoded", values.decoded("value"))
    return decoded.selectExpr("property AS property_id", "value AS term", "decoded.*")


def variables_with_status(graphs: GraphFamily) -> DataFrame:
    """Return (graph, variable_key, status, value) for every variable key that has a value.

    The status is `ambiguous`, with a null value, if the key has multiple values or its graph has
    multiple variable holders. Otherwise it is `ok`.
    """
    key = graphs.naming.decode(Role.VARIABLE, "key").alias("variable_key")
    value_ranges = graphs.variables.groupBy("graph", key).agg(
        F.min("value").alias("least"), F.max("value").alias("greatest")
    )
    holder_counts = graphs.variable_holders.groupBy("graph").count()
    is_unambiguous = (F.col("count") == 1) & (F.col("least") == F.col("greatest"))
    return join(value_ranges, holder_counts, "graph").select(
        "graph",
        "variable_key",
        F.when(is_unambiguous, "ok").otherwise("ambiguous").alias("status"),
        F.when(is_unambiguous, F.col("least")).alias("value"),
    )
