"""Jobs that update a stored graph from external data or from its own content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from quadweave.analytics.page_rank import page_rank
from quadweave.analytics.two_hops import count_co_occurrences
from quadweave.config import GraphConfig
from quadweave.functions import names, pairs, terms, values
from quadweave.graphs import encoding
from quadweave.graphs.tabular import TableGraph
from quadweave.jobs.export import export_element_tables
from quadweave.jobs.published import PublishResult, report_net_change
from quadweave.operators import inference, maintenance, merging, promotion
from quadweave.plans.frames import tally
from quadweave.plans.joins import join, mark_join, anti_join_batch
from quadweave.plans.scratch import materialize
from quadweave.sources.quads import TRIPLE
from quadweave.sources.snapshots import Snapshot, create_empty_snapshot, publish_output
from quadweave.store import QuadStore
from quadweave.traversal import TraversalSource
from quadweave.traversal.chains import Chain, build_traversal
from quadweave.traversal.edits import WRITE_STEPS
from quadweave.vocabulary import Role
from quadweave.writes.additions import replace_values, write_edges
from quadweave.writes.changes import WriteResult, insert_changes
from quadweave.writes.removals import drop_edges


def _publish(
    store: QuadStore, config: GraphConfig, result: WriteResult
) -> PublishResult:
    return PublishResult(
        store.apply(result.changes.in_graph(config.graph)), result.report
    )


def publish_rdf_as_tables(
    store: QuadStore, config: GraphConfig, roles: DataFrame, location: str
) -> tuple[QuadStore, Snapshot]:
    """Declare the (iri, graph_role) rows in a native RDF graph and publish the graph as tables.

    Rows that cannot be declared are written to the store's `skipped_roles` side table.
    """
    declared, skipped = merging.declare_roles(roles)
    existing = store.graph(config).declarations
    new_declarations = declared.transform(
        lambda triples: anti_join_batch(triples, existing, TRIPLE)
    )
    store = store.apply(
        new_declarations.in_graph(config.graph), {"skipped_roles": skipped}
    )
    return store, export_element_tables(store.graph(config), location)


def merge_graph(
    store: QuadStore, target: GraphConfig, source: GraphConfig
) -> PublishResult:
    """Upsert the `source` graph into `target` within one store and report the net change."""
    changes = merging.merge_graph(store.graph(target), store.graph(source))
    return report_net_change(store, store.apply(changes.in_graph(target.graph)))


def upsert_vertices(
    store: QuadStore, config: GraphConfig, source: TableGraph
) -> PublishResult:
    """Run `merging.upsert_vertices` and publish the changes."""
    return _publish(store, config, merging.upsert_vertices(store.graph(config), source))


def purge_orphans(store: QuadStore, config: GraphConfig) -> PublishResult:
    """Run `maintenance.purge_orphans` and publish the changes."""
    return _publish(store, config, maintenance.purge_orphans(store.graph(config)))


def expire_edges(
    store: QuadStore, config: GraphConfig, key: str, cutoff: int
) -> PublishResult:
    """Delete the edges whose `key` property has an xsd:long value below `cutoff`.

    Reports edges_before, edges_after and triples_deleted per edge label.
    """
    graph = store.graph(config)
    expired = materialize(maintenance.edges_older_than(graph, key, cutoff))
    updated_store, edge_triples = _publish(store, config, drop_edges(graph, expired))

    def decode_labels(df: DataFrame) -> DataFrame:
        return df.withColumn("label", config.namespaces.decode(Role.EDGE, "label"))

    deleted = decode_labels(join(edge_triples, expired.select("edge", "label"), "edge"))
    rows_by_metric = {
        "edges_before": decode_labels(graph.edges),
        "edges_after": decode_labels(updated_store.graph(config).edges),
        "triples_deleted": deleted.select("label", *TRIPLE).distinct(),
    }
    return PublishResult(updated_store, tally(["label"], rows_by_metric))


def link_co_occurring(
    store: QuadStore,
    config: GraphConfig,
    via_label: str,
    new_label: str,
    count_key: str,
) -> PublishResult:
    """Add a `new_label` edge between each pair of vertices with a common `via_label` in-neighbour.

    The edge's source is the smaller of the two terms, and its `count_key` property is the number
    of common in-neighbours. Reports each `edge_id` with that count as `shared`. A rerun updates
    the same edges.
    """
    graph = store.graph(config)
    namespaces = config.namespaces
    encoded_key = namespaces.encode(Role.EDGE_PROPERTY, F.lit(count_key))
    edge_node = names.deterministic_uuid_term(
        f"{new_label} in {config.graph}", "src", "dst"
    )
    edges = materialize(count_co_occurrences(graph.links(via_label))).withColumns(
        {
            "seq": F.lit(0),
            "label": namespaces.encode(Role.EDGE, F.lit(new_label)),
            "node": edge_node if config.multi_edge else F.col("dst"),
            "attached": F.array(
                pairs.make_entry(
                    encoded_key, values.to_typed_literal("shared", LongType())
                )
            ),
        }
    )
    report = edges.select(
        terms.quoted("src", "label", "node").alias("edge_id"), "shared"
    )
    return _publish(store, config, WriteResult(write_edges(graph, edges), report))


def promote_values(
    store: QuadStore, config: GraphConfig, plan: promotion.Promotion
) -> PublishResult:
    """Publish a promotion and report its vertices and edges, read back from the new version."""
    updated_store, write_report = _publish(
        store, config, promotion.promote_values(store.graph(config), plan)
    )
    return PublishResult(
        updated_store,
        promotion.read_promoted(updated_store.graph(config), plan, write_report),
    )


def infer_triples(store: QuadStore, config: GraphConfig) -> PublishResult:
    """Insert the triples entailed by a graph's hierarchies, so readers need no inference.

    Reports each new triple, flagged `visible` if it is now a vertex label or the first triple of
    an edge.
    """
    inferred = inference.inferred_triples(store.graph(config).triples)
    updated_store = store.apply(insert_changes(inferred).in_graph(config.graph))
    graph = updated_store.graph(config)
    visible_triples = encoding.build_label_triples(graph.labels).union(
        graph.edges.select("src", "label", "node")
    )
    return PublishResult(
        updated_store, mark_join(inferred, visible_triples, TRIPLE, "visible")
    )


def store_page_rank(
    store: QuadStore,
    config: GraphConfig,
    vertex_label: str,
    edge_label: str,
    key: str,
    iterations: int = 20,
) -> PublishResult:
    """Compute PageRank and store each vertex's rank in its `key` property.

    Only `vertex_label` vertices and the `edge_label` edges between them are included. Reports each
    `resource` with its `page_rank`.
    """
    graph = store.graph(config)
    vertices = graph.labelled(vertex_label)
    links = graph.links(edge_label, source=vertex_label, target=vertex_label)
    ranks = materialize(
        page_rank(vertices, links, iterations).withColumns(
            {
                "key": config.namespaces.encode(Role.VERTEX_PROPERTY, F.lit(key)),
                "value": values.to_typed_literal("rank", DoubleType()),
            }
        )
    )
    changes, _ = replace_values(graph, ranks.drop("rank"))
    report = ranks.selectExpr("vertex AS resource", "rank AS page_rank")
    return _publish(store, config, WriteResult(changes, report))


def run_chain(
    store: QuadStore,
    config: GraphConfig,
    chain: Chain,
    location: str,
    per_label: bool = False,
) -> Snapshot:
    """Run a chain of traversal steps and publish its output as the `result` table at `location`.

    All writes in the chain are committed as a single new version of the store. If the last step
    is a write, the output is the net change.
    """
    traversal = build_traversal(TraversalSource(store.graph(config), per_label), chain)
    if chain[-1][0] in WRITE_STEPS:
        net_change = report_net_change(store, store.apply(traversal)).report
        return publish_output(location, {"result": net_change})
    staged = create_empty_snapshot(store.snapshot.spark, location).stage(
        {"result": traversal.to_frame()}
    )
    if traversal.has_written:
        store.apply(traversal)
    return staged.publish()
