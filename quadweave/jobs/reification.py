"""Reify edges as vertices, so that a relationship can have edges of its own."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.config import GraphConfig
from quadweave.functions import terms, values
from quadweave.graphs.stored import StoredGraph
from quadweave.jobs.published import PublishResult
from quadweave.plans.joins import join
from quadweave.store import QuadStore
from quadweave.traversal import Named, Traversal, TraversalSource
from quadweave.vocabulary import Role


@dataclass(frozen=True)
class Reification:
    """Settings for reifying edges.

    Each `edge_label` edge becomes source -`to_label`-> `vertex_label` -`from_label`-> target.
    Its properties move to the new vertex, with the old edge's id as the meta-property `origin_key`.
    Each new `to_label` edge stores its source's `to_label` out-degree under `count_key`.
    """

    edge_label: str
    vertex_label: str
    to_label: str
    from_label: str
    origin_key: str
    count_key: str


def _build_reification_traversal(g: TraversalSource, plan: Reification) -> Traversal:
    """Build a single traversal that performs all mutations and emits the new vertices."""

    def copy_properties(traversal: Traversal) -> Traversal:
        old_properties = traversal.select("old").properties().as_("property")
        with_key_value = (
            old_properties.key()
            .as_("key")
            .select("property")
            .value()
            .as_("value")
            .select("new")
        )
        origin_meta = {plan.origin_key: Named("old")}
        return with_key_value.set_property(
            Named("key"), Named("value"), meta=origin_meta
        )

    def count_out_edges(source: Traversal) -> Traversal:
        return source.out_e(plan.to_label).count()

    edges = g.E().has_label(plan.edge_label).as_("old")
    with_endpoints = edges.out_v().as_("source").select("old").in_v().as_("target")
    reified = (
        with_endpoints.new_vertex(plan.vertex_label)
        .as_("new")
        .side_effect(copy_properties)
        .side_effect(lambda t: t.select("old").drop())
        .add_edge(plan.from_label, target="target")
        .add_edge(plan.to_label, source="source", target="new")
        .as_("link")
    )
    with_counts = reified.select("source").as_("links", count_out_edges).select("link")
    return with_counts.set_property(plan.count_key, Named("links")).select("new")


def _build_reification_report(
    graph: StoredGraph, plan: Reification, new_vertices: DataFrame
) -> DataFrame:
    def select_edges(label: str) -> DataFrame:
        return graph.edge_candidates.where(
            graph.is_named(Role.EDGE, F.col("label"), label)
        )

    def select_annotations(role: Role, key: str, value_type: str) -> DataFrame:
        matched = graph.annotation_candidates(role).where(
            graph.is_named(role, F.col("key"), key)
        )
        return matched.select("owner", values.read_as("value", value_type))

    counts = select_annotations(Role.EDGE_PROPERTY, plan.count_key, "long").toDF(
        "edge", "links"
    )
    origins = select_annotations(Role.META_PROPERTY, plan.origin_key, "string").toDF(
        "id", "moved_from"
    )
    properties = graph.with_role(Role.VERTEX_PROPERTY).select(
        "s", terms.quoted(), terms.iri("p"), "o"
    )
    properties = join(
        properties.toDF("vertex", "id", "prop_key", "value"), origins, "id"
    )
    incoming = select_edges(plan.to_label).selectExpr(
        "edge", "src AS source", "dst AS vertex"
    )
    outgoing = select_edges(plan.from_label).selectExpr(
        "src AS vertex", "dst AS target"
    )
    reified = join(
        join(join(new_vertices, incoming, "vertex"), outgoing, "vertex"), counts, "edge"
    )
    columns = "source", "target", "vertex", "prop_key", "value", "moved_from", "links"
    return join(reified, properties, "vertex", "left").select(*columns)


def reify_edges(
    store: QuadStore, config: GraphConfig, plan: Reification
) -> PublishResult:
    """Reify edges and publish the result as one version. A rerun is a no-op, as no edges match.

    The report is read from the new version. It lists each new `vertex` with its `source` and
    `target`, with one row per moved property.
    """
    traversal = _build_reification_traversal(TraversalSource(store.graph(config)), plan)
    new_store = store.apply(traversal)
    new_vertices = traversal.term().to_frame().toDF("vertex")
    return PublishResult(
        new_store,
        _build_reification_report(new_store.graph(config), plan, new_vertices),
    )
