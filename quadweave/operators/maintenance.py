"""Find and clean up hidden, orphaned and expired data in a stored graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.functions import terms, values
from quadweave.graphs.extracts import FilteredGraph
from quadweave.graphs.stored import StoredGraph
from quadweave.plans.joins import anti_join, join, mark_join
from quadweave.plans.scratch import materialize
from quadweave.sources.quads import TRIPLE
from quadweave.vocabulary import RDF_VALUE, SEE_ALSO, Role
from quadweave.writes.changes import WriteResult, delete_changes


def find_hidden_edges(graph: StoredGraph) -> DataFrame:
    """Return (triple_id, label, reason) for edge triples that yield no edge in multi-edge mode."""
    targets = mark_join(
        graph.edge_targets, graph.vertices.toDF("dst"), "dst", "is_vertex"
    )
    edge_nodes = targets.groupBy("node").agg(F.max("is_vertex").alias("reaches_vertex"))
    edge_starts = join(graph.edge_starts, edge_nodes, "node", "left")
    for endpoint in ("src", "node"):
        edge_starts = mark_join(
            edge_starts,
            graph.vertices.toDF(endpoint),
            endpoint,
            f"{endpoint}_is_vertex",
        )
    reason = (
        F.when(~F.col("src_is_vertex"), "source_not_vertex")
        .when(F.col("reaches_vertex"), None)
        .when(~F.col("reaches_vertex"), "target_not_vertex")
        .when(F.col("node_is_vertex"), "wrong_mode")
        .otherwise("no_target")
    )
    return edge_starts.select(
        terms.quoted("src", "label", "node").alias("triple_id"),
        graph.naming.decode(Role.EDGE, "label").alias("label"),
        reason.alias("reason"),
    ).dropna(subset="reason")


def purge_orphans(graph: StoredGraph) -> WriteResult:
    """Delete orphaned triples that no element can reuse, and report them as (s, p, o, kind).

    Orphans are the target or value triples of unreferenced edge and list nodes, and annotations on
    deleted triples. Incoming edges of removed vertices are kept, as the vertex may be recreated.
    """
    triples = graph.triples
    referenced_nodes = triples.where(terms.is_uuid("o")).select(F.col("o").alias("s"))
    node_triples = triples.where(
        F.col("p").isin(SEE_ALSO, RDF_VALUE) & terms.is_uuid("s")
    )
    orphan_nodes = anti_join(node_triples, referenced_nodes.union(graph.vertices), "s")
    orphan_annotations = anti_join(
        graph.annotations, triples.select(terms.quoted().alias("s")), "s"
    )
    node_kind = F.when(F.col("p") == SEE_ALSO, "edge_node").otherwise("list_node")
    node_report = orphan_nodes.select(*TRIPLE, node_kind.alias("kind"))
    report = materialize(
        node_report.union(
            orphan_annotations.select(*TRIPLE, F.lit("annotation"))
        ).distinct()
    )
    return WriteResult(delete_changes(report.select(TRIPLE)), report)


def edges_older_than(graph: StoredGraph, key: str, cutoff: int) -> DataFrame:
    """Return the edges whose `key` property has an xsd:long value below `cutoff`."""
    expired_timestamps = graph.with_role(Role.EDGE_PROPERTY).where(
        graph.is_named(Role.EDGE_PROPERTY, F.col("p"), key)
        & (values.read_as("o", "long") < cutoff)
    )
    return FilteredGraph(graph, expired_timestamps.selectExpr("s AS id")).edges
