"""Queries that scan the store, run batch lookups and profile its data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadweave.config import GraphConfig
from quadweave.graphs.extracts import extract_by_names
from quadweave.operators import lookups, maintenance, profiling, scans, surroundings
from quadweave.plans.scratch import new_scratch_path
from quadweave.queries.deployment import (
    CATALOG,
    MAIN,
    load_all_graphs,
    all_quads,
    with_predicate_term_text,
    stored_graph,
)
from quadweave.sources.quads import is_in_graph, named_by_graph
from quadweave.sources.tables import read_table
from quadweave.store import QuadStore
from quadweave.vocabulary import Role


def _read_requests(spark: SparkSession, folder: str, *kinds: str) -> DataFrame:
    return read_table(spark, folder, "lookups").where(
        F.col("element_kind").isin(*kinds)
    )


def _run_lookup(
    spark: SparkSession,
    folder: str,
    lookup: lookups.Lookup,
    kind: str,
    config: GraphConfig = MAIN,
) -> DataFrame:
    requests = _read_requests(spark, folder, kind).where(is_in_graph(config.graph))
    return lookup(stored_graph(spark, folder, config), requests)


def scan_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Return all vertices in the main graph by label, showing ID collisions between resources."""
    return scans.scan_vertices(stored_graph(spark, folder))


def scan_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return all edges in the main graph with their endpoints and endpoint labels."""
    return scans.scan_edges(stored_graph(spark, folder))


def scan_edges_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Return all catalog edges, treating each declared triple between two vertices as an edge."""
    return scans.scan_edges(stored_graph(spark, folder, CATALOG))


def element_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Map main graph edges and vertex properties to their triples, for RDF tools to reference."""
    return with_predicate_term_text(scans.element_triples(stored_graph(spark, folder)))


def decode_property_values(spark: SparkSession, folder: str) -> DataFrame:
    """All vertex properties of the main graph as typed values, flagging ill-typed literals."""
    return scans.typed_property_values(stored_graph(spark, folder))


def graph_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the variables of every graph, flagging those that do not resolve to a single value."""
    return named_by_graph(scans.variables_with_status(load_all_graphs(spark, folder)))


def parse_element_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the requested edge and property IDs into their terms and canonical form."""
    return lookups.parse_element_ids(_read_requests(spark, folder, "edge", "property"))


def vertices_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the labels of the requested vertices in the main graph and the catalog."""
    main_df = _run_lookup(spark, folder, lookups.vertices_by_id, "vertex")
    return main_df.union(
        _run_lookup(spark, folder, lookups.vertices_by_id, "vertex", CATALOG)
    )


def edges_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Look up edges by ID in the main graph and return the requested endpoints."""
    return _run_lookup(spark, folder, lookups.edges_by_id, "edge")


def incident_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incident edges of the requested main graph vertices, by direction and label."""
    return _run_lookup(spark, folder, lookups.incident_edges, "vertex")


def adjacent_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the neighbours of the requested main graph vertices, with their multiplicities."""
    return _run_lookup(spark, folder, lookups.adjacent_vertices, "vertex")


def neighbourhood_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges and neighbours of the catalog resources requested by full IRI."""
    return _run_lookup(spark, folder, lookups.incident_edges, "vertex", CATALOG)


def vertex_properties(spark: SparkSession, folder: str) -> DataFrame:
    """All or the chosen properties of the requested vertices of the main graph."""
    return _run_lookup(spark, folder, lookups.vertex_properties, "vertex")


def edge_properties(spark: SparkSession, folder: str) -> DataFrame:
    """All or the chosen properties of the requested edges of the main graph."""
    return _run_lookup(spark, folder, lookups.edge_properties, "edge")


def meta_properties(spark: SparkSession, folder: str) -> DataFrame:
    """The meta-properties of the requested vertex properties, with their owners."""
    return _run_lookup(spark, folder, lookups.meta_properties, "property")


def vertices_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Find the vertices in the main graph that have the requested typed property values."""
    return _run_lookup(spark, folder, lookups.vertices_by_value, "value")


def referrers_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Index the main graph by object and count references to vertices with each requested value."""
    quads = all_quads(spark, folder).where(is_in_graph(MAIN.graph)).distinct()
    store = QuadStore.create(new_scratch_path(spark, "store"), quads, object_index=True)
    requests = _read_requests(spark, folder, "value").where(is_in_graph(MAIN.graph))
    return lookups.referrers_by_value(store.graph(MAIN), requests)


def outage_impact_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return every path from a requested vertex through a linked peer to that peer's owner."""
    hops = surroundings.Hop("links_to", ("out", "in")), surroundings.Hop(
        "owns", ("in",)
    )
    graph = extract_by_names(
        stored_graph(spark, folder), {Role.EDGE: [hop.label for hop in hops]}
    )
    requests = _read_requests(spark, folder, "vertex").where(is_in_graph(MAIN.graph))
    return surroundings.walks_from(graph, requests, hops).selectExpr(
        "request_id",
        "side_1 AS side",
        "vertex_0 AS origin",
        "edge_1 AS link_id",
        "vertex_1 AS peer",
        "label_1 AS peer_label",
        "edge_2 AS owns_id",
        "vertex_2 AS owner",
        "label_2 AS owner_label",
    )


def ego_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each requested vertex's ego network: all edges among it and its neighbours."""
    requests = _read_requests(spark, folder, "vertex").where(is_in_graph(MAIN.graph))
    ego_edges = surroundings.ego_networks(stored_graph(spark, folder), requests)
    label = MAIN.namespaces.decode(Role.EDGE, "label")
    return ego_edges.withColumn("label", label).withColumnRenamed("edge", "edge_id")


def audit_hidden_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Find edge triples in the main graph that are hidden from readers, with the reason."""
    return maintenance.find_hidden_edges(stored_graph(spark, folder))


def predicate_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each graph's predicates with their roles and counts, to help select a slice."""
    return named_by_graph(profiling.profile_predicates(load_all_graphs(spark, folder)))


def property_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the main graph's schema: property keys, datatypes and value counts per label."""
    return profiling.property_schema(stored_graph(spark, folder))


def approx_store_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and estimate distinct subjects and objects per predicate in a single pass."""
    return profiling.predicate_statistics(all_quads(spark, folder))


def approx_hub_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Find hub resources with at least 0.1% of all occurrences, which would skew traversals."""
    return profiling.find_hub_resources(all_quads(spark, folder), share=0.001)
