"""Remodel a graph by promoting the values of a property key to vertices."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from quadweave.functions import names, pairs, terms, values
from quadweave.graphs import encoding
from quadweave.graphs.base import within
from quadweave.graphs.extracts import extract_by_names
from quadweave.graphs.stored import StoredGraph
from quadweave.plans.joins import fan_out_join, join
from quadweave.plans.scratch import materialize_all
from quadweave.vocabulary import Role
from quadweave.writes.additions import replace_values, write_edges
from quadweave.writes.changes import WriteResult, insert_changes


@dataclass(frozen=True)
class Promotion:
    """Settings for promoting each literal value of `key` on `owner_label` vertices to a vertex.

    The new vertex has the label `key` and the id `<key>/<text>`. It stores the literal's text under
    `name_key` and its owner count under `count_key`. Each target of its owners' `via_label` edges
    gets a `new_label` edge to it, with the number of those owners under `weight_key`.
    """

    owner_label: str
    key: str
    via_label: str
    new_label: str
    count_key: str = "owners"
    name_key: str = "name"
    weight_key: str = "weight"


def promote_values(graph: StoredGraph, plan: Promotion) -> WriteResult:
    """Build a promotion's changes, reporting each new `vertex` with its `edge` ids, or null.

    Owners keep their values. Edge nodes are hashes of their endpoints, so reruns do not create
    duplicate edges.
    """
    property_keys = [plan.key, plan.name_key, plan.count_key]
    names_by_role = {Role.EDGE: [plan.via_label], Role.EDGE_PROPERTY: [plan.weight_key]}
    graph, naming = (
        extract_by_names(graph, {**names_by_role, Role.VERTEX_PROPERTY: property_keys}),
        graph.naming,
    )

    def build_entry(role: Role, key: str, term: Column) -> Column:
        return pairs.make_entry(naming.encode(role, F.lit(key)), term)

    owner_values = within(
        graph.values(plan.key, "literal"), graph.labelled(plan.owner_label), "vertex"
    )
    links = graph.links(plan.via_label).toDF("vertex", "src")
    owner_values, links = materialize_all(owner_values.distinct(), links)
    promoted_vertex = naming.encode_vertex(F.concat(F.lit(f"{plan.key}/"), "value"))
    vertices, edges = materialize_all(
        owner_values.groupBy("value").count().withColumn("vertex", promoted_vertex),
        fan_out_join(owner_values, links, "vertex")
        .groupBy("src", promoted_vertex.alias("dst"))
        .count(),
    )

    count_term = values.to_typed_literal("count", LongType())
    name_entry = build_entry(
        Role.VERTEX_PROPERTY,
        plan.name_key,
        values.to_typed_literal("value", StringType()),
    )
    properties = F.inline(
        F.array(
            name_entry, build_entry(Role.VERTEX_PROPERTY, plan.count_key, count_term)
        )
    )
    labels = vertices.withColumn("label", naming.encode(Role.VERTEX, F.lit(plan.key)))
    edge_node = names.deterministic_uuid_term(
        f"{plan.new_label} in {graph.config.graph}", "src", "dst"
    )
    edges = edges.withColumns(
        {
            "seq": F.lit(0),
            "label": naming.encode(Role.EDGE, F.lit(plan.new_label)),
            "node": edge_node if graph.config.multi_edge else F.col("dst"),
            "attached": F.array(
                build_entry(Role.EDGE_PROPERTY, plan.weight_key, count_term)
            ),
        }
    )
    changes = (
        insert_changes(encoding.build_label_triples(labels))
        + insert_changes(encoding.declarations(labels, "label", Role.VERTEX))
        + replace_values(graph, vertices.select("vertex", properties)).changes
        + write_edges(graph, edges)
    )
    edge_ids = edges.select("dst", terms.quoted("src", "label", "node")).toDF(
        "vertex", "edge"
    )
    return WriteResult(
        changes, join(vertices.select("vertex"), edge_ids, "vertex", "left")
    )


def read_promoted(graph: StoredGraph, plan: Promotion, report: DataFrame) -> DataFrame:
    """Read (vertex, src, name, count, weight) from `graph` for the rows of a promotion report."""
    names_by_role = {Role.EDGE: [plan.new_label], Role.EDGE_PROPERTY: [plan.weight_key]}
    graph = extract_by_names(
        graph, {**names_by_role, Role.VERTEX_PROPERTY: [plan.name_key, plan.count_key]}
    )
    weights = graph.keyed_values(Role.EDGE_PROPERTY, "edge")
    weights = weights.select("edge", values.read_as("value", "long").alias("weight"))
    result = join(
        report, join(graph.edges.select("edge", "src"), weights, "edge"), "edge", "left"
    )
    result = join(
        result, graph.values(plan.name_key, "string").toDF("vertex", "name"), "vertex"
    )
    result = join(
        result, graph.values(plan.count_key, "long").toDF("vertex", "count"), "vertex"
    )
    return result.select("vertex", "src", "name", "count", "weight")
