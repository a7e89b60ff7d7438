"""Entity resolution for table graphs: finding and merging duplicate vertices."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.analytics.communities import connected_components
from quadweave.analytics.neighbourhoods import to_undirected
from quadweave.graphs.base import PropertyGraph, within
from quadweave.graphs.tabular import TableGraph
from quadweave.plans.joins import join
from quadweave.plans.scratch import materialize


def find_duplicates(graph: PropertyGraph, label: str, key: str) -> DataFrame:
    """Return (vertex, survivor) for each vertex that should be merged into another.

    Vertices with `label` are duplicates if they share a text value for `key`, ignoring ASCII case.
    Matches are transitive, and the smallest vertex in each component survives. Each vertex links
    only to the smallest vertex per value, so common values do not cause a quadratic pair explosion.
    """
    match_key = F.translate(
        "value", string.ascii_uppercase, string.ascii_lowercase
    ).alias("text")
    values = within(graph.values(key, "text"), graph.labelled(label), "vertex")
    normalized = materialize(values.select("vertex", match_key))
    min_vertices = normalized.groupBy("text").agg(F.min("vertex").alias("dst"))
    match_edges = join(normalized, min_vertices, "text").selectExpr(
        "vertex AS src", "dst"
    )
    neighbours = materialize(to_undirected(match_edges))
    components = connected_components(
        neighbours.select("vertex").distinct(), neighbours
    )
    duplicates = components.where("vertex <> component")
    return materialize(duplicates.selectExpr("vertex", "component AS survivor"))


def remap_to_survivors(
    df: DataFrame, duplicates: DataFrame, *columns: str
) -> DataFrame:
    """Replace each duplicate vertex in `columns` with its survivor."""
    column_order = df.columns
    for col_name in columns:
        joined = join(df, duplicates.toDF(col_name, "_survivor"), col_name, "left")
        df = joined.withColumn(col_name, F.coalesce("_survivor", col_name)).select(
            column_order
        )
    return df


def merged_graph(graph: TableGraph, duplicates: DataFrame) -> TableGraph:
    """Return the graph with the labels, properties and edges of duplicates moved to survivors.

    Row ids are preserved, so edges and list entries remain distinct. When equal set values are
    deduplicated, meta entries take the same precedence as if they had been written to one vertex.
    """
    labels = remap_to_survivors(graph.labels, duplicates, "vertex").distinct()
    edges = remap_to_survivors(
        graph.counting_edge_rows.distinct(), duplicates, "src", "dst"
    )
    properties = remap_to_survivors(
        graph.counting_property_rows.distinct(), duplicates, "vertex_id"
    )
    return TableGraph(labels.toDF("vertex_id", "vertex_label"), edges, properties)
