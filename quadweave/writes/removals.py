"""Bulk removal of vertices, edges and vertex properties. Declarations are never removed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.functions import terms
from quadweave.graphs import encoding
from quadweave.graphs.extracts import FilteredGraph
from quadweave.graphs.stored import StoredGraph
from quadweave.plans.frames import union_all
from quadweave.plans.joins import pick, semi_join
from quadweave.plans.scratch import materialize
from quadweave.sources.quads import TRIPLE
from quadweave.writes.changes import WriteResult, delete_changes


def _build_removal_result(report: DataFrame) -> WriteResult:
    report = materialize(report.distinct())
    return WriteResult(delete_changes(report.select(TRIPLE)), report)


def _with_annotations(graph: StoredGraph, tagged_triples: DataFrame) -> DataFrame:
    annotations = semi_join(
        graph.annotations, tagged_triples.select(tagged_triples[0].alias("s")), "s"
    )
    return tagged_triples.union(annotations.select("s", F.lit("annotation"), *TRIPLE))


def get_annotations(graph: StoredGraph, triples: DataFrame) -> DataFrame:
    """Return all annotations on `triples`, including undeclared ones."""
    return pick(graph.annotations, triples.select(terms.quoted().alias("s")), "s")


def get_vertex_triples(graph: StoredGraph, vertices: DataFrame) -> DataFrame:
    """Return (s, p, o, cause) for triples with a `vertex` as subject, plus their annotations.

    Incoming edges are excluded. Removing the vertex hides them, and re-adding it restores them.
    """
    subject_triples = materialize(
        semi_join(graph.triples, vertices.selectExpr("vertex AS s"), "s")
    )
    return union_all(
        subject_triples.withColumn("cause", F.lit("own")),
        get_annotations(graph, subject_triples).withColumn(
            "cause", F.lit("annotation")
        ),
    )


def get_edge_triples(graph: StoredGraph, edges: DataFrame) -> DataFrame:
    """Return (edge, piece, s, p, o) for each edge's out, in and annotation triples."""
    return _with_annotations(
        graph, encoding.build_tagged_edge_triples(edges, graph.config.multi_edge)
    )


def get_property_triples(graph: StoredGraph, properties: DataFrame) -> DataFrame:
    """Return (property, piece, s, p, o) for each property's key, value and annotation triples."""
    return _with_annotations(graph, encoding.build_tagged_property_triples(properties))


def remove_vertices(graph: StoredGraph, calls: DataFrame) -> WriteResult:
    """Remove each `vertex` that exists. The report is the output of `get_vertex_triples`."""
    vertices = materialize(semi_join(graph.vertices, calls, "vertex"))
    return _build_removal_result(get_vertex_triples(graph, vertices))


def drop_edges(graph: StoredGraph, edges: DataFrame) -> WriteResult:
    """Remove a materialized subset of `graph.edges`. Reports the `get_edge_triples` rows."""
    return _build_removal_result(get_edge_triples(graph, edges))


def remove_edges(graph: StoredGraph, calls: DataFrame) -> WriteResult:
    """Remove edges by `element` id. The report is the output of `get_edge_triples`."""
    subgraph = FilteredGraph(graph, calls.selectExpr("element AS id"))
    return drop_edges(graph, materialize(subgraph.edges))


def remove_vertex_properties(graph: StoredGraph, calls: DataFrame) -> WriteResult:
    """Remove vertex properties by `element` id. Reports the `get_property_triples` rows."""
    subgraph = FilteredGraph(graph, calls.selectExpr("element AS id"))
    return _build_removal_result(
        get_property_triples(graph, materialize(subgraph.vertex_properties))
    )
