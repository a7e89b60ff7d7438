"""Export a store or a graph to other formats. Rerunning an export overwrites its output."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.config import GraphConfig
from quadweave.functions import syntax
from quadweave.graphs.base import PropertyGraph
from quadweave.graphs.extracts import materialize_for_full_scan
from quadweave.graphs.stored import StoredGraph
from quadweave.graphs.tabular import TABLE_NAMES, TableGraph
from quadweave.jobs.published import PublishResult
from quadweave.operators import conversions, duplicates, scans
from quadweave.operators.wide import WideColumn, pivot_vertices
from quadweave.plans.frames import tally
from quadweave.plans.joins import join
from quadweave.plans.scratch import materialize
from quadweave.sources.adjacency import format_adjacency
from quadweave.sources.nquads import format_statements
from quadweave.sources.quads import assign_graph
from quadweave.sources.snapshots import Snapshot, create_empty_snapshot, publish_output
from quadweave.store import QuadStore
from quadweave.vocabulary import Role


def export_element_tables(
    graph: StoredGraph, location: str, notes: Mapping[str, Any] | None = None
) -> Snapshot:
    """Publish the six element tables of a stored graph or graph family.

    Annotations are validated against the staged owner tables, so no element is computed twice.
    """
    tables = scans.unvalidated_tables(materialize_for_full_scan(graph))
    owner_tables = {
        name: df for name, df in tables.items() if name not in scans.ANNOTATION_TABLES
    }
    staged = create_empty_snapshot(graph.triples.sparkSession, location).stage(
        owner_tables
    )
    return staged.publish(
        scans.validated_annotations(tables | staged.all_tables()), notes=notes
    )


def _export_lines(lines: DataFrame, location: str) -> Snapshot:
    return publish_output(location, {"lines": lines}, file_format="text")


def export_statements(
    quads: DataFrame, location: str, full_iris: bool = False
) -> Snapshot:
    """Publish deduplicated quads as N-Quads-star text files in the `lines` table.

    If `full_iris` is set, the rdf:, rdfs: and xsd: prefixes are expanded to full IRIs.
    """
    lines = format_statements(quads)
    if full_iris:
        lines = lines.withColumn("line", syntax.expand_iris("line"))
    return _export_lines(lines.distinct(), location)


def export_adjacency(graph: StoredGraph, location: str) -> Snapshot:
    """Publish a graph as adjacency JSON text files in the `lines` table."""
    return _export_lines(format_adjacency(materialize_for_full_scan(graph)), location)


def export_wide_tables(
    graph: PropertyGraph,
    labels: Sequence[str],
    columns: Sequence[WideColumn],
    location: str,
) -> Snapshot:
    """Publish one typed wide table per label, using the label as the table name."""
    wide_df = materialize(pivot_vertices(graph, labels, columns))
    return publish_output(
        location, {name: wide_df.where(F.col("label") == name) for name in labels}
    )


def export_table_graph(graph: TableGraph, location: str) -> TableGraph:
    """Publish the vertex, edge and property tables, and return a graph backed by the output."""
    dfs = (graph.vertex_rows, graph.edge_rows, graph.property_rows)
    output = publish_output(location, dict(zip(TABLE_NAMES, dfs)))
    return TableGraph(*map(output.table, TABLE_NAMES))


def _disable_broadcast(graph: TableGraph) -> TableGraph:
    """Add a sort-merge join hint to the vertex table.

    Vertex ids compress so well that Spark would otherwise broadcast millions of them through the
    driver for each join.
    """
    vertex_rows = graph.vertex_rows.hint("merge")
    return TableGraph(
        vertex_rows, graph.edge_rows, graph.property_rows, graph.has_edge_copies
    )


def merge_duplicates(
    graph: TableGraph, label: str, key: str, location: str
) -> tuple[Snapshot, DataFrame]:
    """Merge duplicate vertices and publish the three graph tables plus a `survivors` table.

    `survivors` maps each `vertex_id` to its surviving vertex, `merged_into`. The report adds the
    number of vertices merged into each survivor, along with the survivor's label, property and
    edge counts in the published tables.
    """
    graph = _disable_broadcast(graph)
    matches = duplicates.find_duplicates(graph, label, key)
    merged = duplicates.merged_graph(graph, matches)
    ids = graph.vertices.selectExpr("vertex AS vertex_id", "vertex AS merged_into")
    tables = dict(
        zip(TABLE_NAMES, (merged.vertex_rows, merged.edge_rows, merged.property_rows))
    )
    tables["survivors"] = duplicates.remap_to_survivors(ids, matches, "merged_into")
    output = publish_output(location, tables)

    output_graph = _disable_broadcast(TableGraph(*map(output.table, TABLE_NAMES)))
    survivors = output.table("survivors").hint("merge")
    count_inputs = {
        "members": survivors.selectExpr("merged_into AS vertex"),
        "labels": output_graph.labels,
        "properties": output_graph.vertex_properties,
        "meta_properties": output_graph.meta_properties.select("property.vertex"),
        "out_edges": output_graph.edge_rows.selectExpr("src AS vertex"),
        "in_edges": output_graph.edge_rows.selectExpr("dst AS vertex"),
    }
    counts = tally(["vertex"], count_inputs).withColumnRenamed("vertex", "merged_into")
    return output, join(survivors, counts, "merged_into").select(
        *ids.columns, *count_inputs
    )


def convert_to_simple(
    graph: StoredGraph, name: str | None, location: str
) -> PublishResult:
    """Convert a multi-edge graph to simple mode and publish it as graph `name` in a new store.

    The report lists each new `edge_id` with its `merged_edges` and `properties` counts.
    """
    triples, edge_ids = conversions.to_simple_edges(materialize_for_full_scan(graph))
    store = QuadStore.create(location, assign_graph(triples, name))
    output_graph = store.graph(replace(graph.config, graph=name, multi_edge=False))
    properties = output_graph.with_role(Role.EDGE_PROPERTY).withColumnRenamed(
        "s", "edge"
    )
    counts = tally(["edge"], {"merged_edges": edge_ids, "properties": properties})
    return PublishResult(
        store, counts.where("merged_edges > 0").withColumnRenamed("edge", "edge_id")
    )


def convert_to_multi(
    graph: StoredGraph, name: str | None, location: str
) -> PublishResult:
    """Convert a simple-mode graph to multi-edge mode and publish it as graph `name` in a new store.

    The report lists each edge's `old_edge_id`, `new_edge_id` and annotation count.
    """
    triples, edge_ids = conversions.to_multi_edges(graph)
    store = QuadStore.create(location, assign_graph(triples, name))
    annotations = store.graph(GraphConfig(name)).annotations
    counts = annotations.groupBy(F.col("s").alias("edge")).count()
    report = edge_ids.join(counts, "edge", "left").selectExpr(
        "old_edge AS old_edge_id",
        "edge AS new_edge_id",
        "coalesce(count, 0) AS annotations",
    )
    return PublishResult(store, report)


def migrate_graph(graph: StoredGraph, target: GraphConfig, location: str) -> QuadStore:
    """Publish a graph to a new store, using the graph name and namespaces of `target`."""
    if target.multi_edge != graph.config.multi_edge:
        raise ValueError("migrating keeps the edge mode; convert the graph first")
    triples = conversions.migrate_namespaces(
        materialize_for_full_scan(graph), target.namespaces
    )
    return QuadStore.create(location, assign_graph(triples, target.graph))


def diff_versions(store: QuadStore, old_version: int, new_version: int) -> DataFrame:
    """Return the net changes (g, change, s, p, o) to all graphs between two published versions."""
    return store.at(new_version).changes_since(store.at(old_version))
