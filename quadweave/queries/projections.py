"""Queries that export a stored graph or convert it to another representation."""

from pyspark.sql import DataFrame, SparkSession

from quadweave.config import GraphConfig, Namespaces
from quadweave.graphs.extracts import materialize_for_full_scan
from quadweave.graphs.stored import StoredGraph
from quadweave.jobs import edit, export, refresh
from quadweave.operators import scans
from quadweave.operators.wide import WideColumn
from quadweave.plans.frames import tally, union_all
from quadweave.plans.scratch import new_scratch_path
from quadweave.queries.deployment import (
    CATALOG,
    GRAPHS,
    LAYOUTS,
    load_all_graphs,
    all_quads,
    with_predicate_term_text,
    stored_graph,
    create_working_store,
)
from quadweave.sources.adjacency import count_adjacency
from quadweave.sources.quads import named_by_graph
from quadweave.sources.tables import read_table, table_path
from quadweave.store import QuadStore

EQUIPMENT_LABELS = ("device", "site", "account")
EQUIPMENT_COLUMNS = (
    WideColumn("name"),
    WideColumn("model"),
    WideColumn("region"),
    WideColumn("cores", "int"),
    WideColumn("memory", "long"),
    WideColumn("load", "double"),
    WideColumn("active", "boolean"),
    WideColumn("installed", "date"),
    WideColumn("tags", key="tag", separator=","),
)

PUBLISHED = GraphConfig(
    GRAPHS + "published",
    namespaces=Namespaces(
        vertex_id="http://data.example/id/",
        vertex_label="http://data.example/class/",
        edge_label="http://data.example/link/",
        vertex_property="http://data.example/property/",
        edge_property="http://data.example/link-property/",
        meta_property="http://data.example/meta/",
        variable="http://data.example/variable/",
    ),
)


def project_store_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Export the main graph as six property-graph tables and return their rows."""
    graph = stored_graph(spark, folder)
    output = export.export_element_tables(graph, new_scratch_path(spark, "tables"))
    return scans.elements_by_id(output.all_tables())


def expose_rdf_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the selected catalog classes and predicates, and return that slice as a graph."""
    store = create_working_store(spark, folder)
    roles = read_table(spark, folder, "slice_roles")
    _, output = edit.publish_rdf_as_tables(
        store, CATALOG, roles, new_scratch_path(spark, "tables")
    )
    return scans.elements_by_content(output.all_tables())


def project_all_graphs(spark: SparkSession, folder: str) -> DataFrame:
    """Export all graphs in the store to one set of tables and count the elements per graph."""
    graphs = materialize_for_full_scan(load_all_graphs(spark, folder))
    tables = export.export_element_tables(
        graphs, new_scratch_path(spark, "tables")
    ).all_tables()
    dfs_to_count = {
        "triples": named_by_graph(graphs.triples),
        "vertices": tables["vertices"].select("g", "resource").distinct(),
    }
    other_tables = (
        "edges",
        "vertex_properties",
        "edge_properties",
        "meta_properties",
        "variables",
    )
    return tally(["g"], dfs_to_count | {name: tables[name] for name in other_tables})


def refresh_graph_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the published tables of all graphs from a newer dump; return inserts and deletes."""
    empty_store = QuadStore.open_or_empty(spark, new_scratch_path(spark, "store"))
    old_store = empty_store.adopt(table_path(folder, "quads"))
    output_path = new_scratch_path(spark, "tables")
    refresh.publish_tables(old_store, LAYOUTS, output_path)
    new_store = old_store.adopt(table_path(folder, "quads_later"))
    return refresh.refresh_tables(output_path, old_store, new_store, LAYOUTS).table(
        refresh.CHANGES_TABLE
    )


def project_union_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vertices in the union of all graphs, with element counts per vertex."""
    graph = StoredGraph(all_quads(spark, folder).drop("g"))
    return scans.vertex_summary(graph).withColumnRenamed("vertex", "resource")


def export_nquads_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Export the entire store as N-Quads-star files for other RDF tools and return the lines."""
    output = export.export_statements(
        all_quads(spark, folder), new_scratch_path(spark, "nquads")
    )
    return output.table("lines")


def export_adjacency_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export the main graph as JSON Lines for other graph tools and count the exported elements."""
    output = export.export_adjacency(
        stored_graph(spark, folder), new_scratch_path(spark, "adjacency")
    )
    return count_adjacency(output.table("lines"))


def export_wide_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export devices, sites and accounts as wide tables with typed columns and return the rows."""
    graph = stored_graph(spark, folder)
    output_path = new_scratch_path(spark, "wide")
    output = export.export_wide_tables(
        graph, EQUIPMENT_LABELS, EQUIPMENT_COLUMNS, output_path
    )
    return union_all(*output.all_tables().values())


def convert_multi_to_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the main graph to simple edges that RDF tools can follow; report merged edges."""
    graph = stored_graph(spark, folder)
    return export.convert_to_simple(
        graph, GRAPHS + "simple", new_scratch_path(spark, "store")
    ).report


def convert_simple_to_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the catalog to support parallel edges and return the old-to-new edge ID mapping."""
    graph = stored_graph(spark, folder, CATALOG)
    return export.convert_to_multi(
        graph, GRAPHS + "multi", new_scratch_path(spark, "store")
    ).report


def migrate_namespaces(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the main graph into the publisher's namespaces and return the new triples."""
    graph = stored_graph(spark, folder)
    store = export.migrate_graph(graph, PUBLISHED, new_scratch_path(spark, "store"))
    return with_predicate_term_text(store.triples(PUBLISHED.graph))
