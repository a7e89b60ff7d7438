"""Answering a whole table of read requests with a few joins.

A request has a `request_id` and, as far as the lookup needs them, an `element_id`, a `direction`
(out, in or both), the filters `edge_labels` and `prop_keys`, and `value_type` and `value_text`. A
null or empty filter lets everything pass. Ids that are malformed or unknown give no row.
The labels and properties of up to about a thousand vertices are sought in a clustered store.
With an object index, so are their edges and the holders of as many values.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.functions import syntax, terms, values
from quadweave.functions.columns import is_true, reusable
from quadweave.graphs.base import NameCodec, PropertyGraph, to_incidence_rows
from quadweave.graphs.extracts import FilteredGraph
from quadweave.graphs.stored import StoredGraph
from quadweave.operators.scans import describe_edges, with_label
from quadweave.plans.frames import union_all
from quadweave.plans.joins import join, request_join, semi_join
from quadweave.plans.scratch import materialize
from quadweave.vocabulary import Role

Lookup = Callable[[StoredGraph, DataFrame], DataFrame]


@reusable
def _wanted(naming: NameCodec, role: Role, names: str) -> Column:
    """A filter in stored form, or null if it lets everything pass."""
    encoded = F.transform(names, lambda name: naming.encode(role, name))
    return F.when(F.size(names) > 0, encoded).alias("wanted")


def _filter_requested_keys(rows: DataFrame) -> DataFrame:
    return rows.where(
        F.isnull("wanted") | is_true(F.array_contains("wanted", F.col("key")))
    )


@reusable
def _explode_directions() -> Column:
    direction = F.col("direction")
    both = F.when(direction == "both", F.array(F.lit("out"), F.lit("in")))
    return F.explode(both.when(direction.isin("out", "in"), F.array(direction))).alias(
        "side"
    )


def _parse_vertex_requests(
    graph: PropertyGraph, requests: DataFrame, *carried: Column
) -> DataFrame:
    vertex = graph.naming.encode_vertex("element_id").alias("vertex")
    return requests.select(*graph.scope, "request_id", vertex, *carried)


def _parse_element_requests(
    requests: DataFrame, name: str, *carried: Column | str
) -> DataFrame:
    parsed = requests.where(syntax.is_element_id("element_id")).select(
        "request_id", *carried, syntax.element_id_parts("element_id").alias("parts")
    )
    # An id that cannot be null keeps the join from parsing every request again to filter nulls.
    canonical = F.coalesce(syntax.canonical_id("parts"), F.lit(""))
    return parsed.withColumn(name, canonical).drop("parts")


def parse_element_ids(requests: DataFrame) -> DataFrame:
    """Each request's id split into term texts and in its one canonical spelling, if `is_valid`."""
    parts = F.col("parts")
    return requests.withColumn("parts", syntax.element_id_parts("element_id")).select(
        "request_id",
        parts.isNotNull().alias("is_valid"),
        parts[0].alias("s"),
        terms.iri(parts[1]).alias("p"),
        parts[2].alias("o"),
        syntax.canonical_id("parts").alias("canonical_id"),
    )


def vertices_by_id(graph: PropertyGraph, requests: DataFrame) -> DataFrame:
    """(request_id, vertex_id, label) for each label of each requested vertex."""
    asked = _parse_vertex_requests(graph, requests)
    labels = graph.around(asked.select("vertex")).labels
    return join(asked, labels, [*graph.scope, "vertex"]).select(
        "request_id",
        graph.naming.decode_vertex("vertex").alias("vertex_id"),
        graph.naming.decode(Role.VERTEX, "label").alias("label"),
    )


def edges_by_id(graph: StoredGraph, requests: DataFrame) -> DataFrame:
    """The requested ends of each requested edge, once per pair of labels of its two ends."""
    asked = _parse_element_requests(requests, "edge", _explode_directions())
    found = join(
        asked,
        FilteredGraph(graph, asked.selectExpr("edge AS id")).edge_candidates,
        "edge",
    )
    return describe_edges(graph, found, "request_id", "side").selectExpr(
        "request_id",
        "edge_id",
        "label",
        "side",
        "if(side = 'out', src_id, dst_id) AS vertex_id",
        "if(side = 'out', src_label, dst_label) AS vertex_label",
    )


def _join_candidate_edges(
    graph: PropertyGraph, asked: DataFrame
) -> tuple[DataFrame, PropertyGraph]:
    """Each (vertex, side) with its edge candidates, and a graph with the labels of their ends."""
    keys = ["vertex", "side"]
    arriving = graph.towards(asked.select("vertex"))
    if arriving is graph:
        return (
            request_join(asked, to_incidence_rows(graph.edge_candidates), keys),
            graph,
        )
    views = {"out": graph.around(asked.select("vertex")), "in": arriving}
    ends = union_all(
        *[
            to_incidence_rows(view.edge_candidates, [side])
            for side, view in views.items()
        ]
    )
    found = materialize(request_join(asked, ends, keys))
    return found, graph.around(found.select(F.explode(F.array("vertex", "other"))))


def _get_incident_edges(graph: PropertyGraph, requests: DataFrame) -> DataFrame:
    """The edges of the requested vertices, with the `times` that the label filter lists them."""
    asked = _parse_vertex_requests(
        graph,
        requests,
        _explode_directions(),
        _wanted(graph.naming, Role.EDGE, "edge_labels"),
    )
    listed = F.size("wanted") - F.size(F.array_remove("wanted", F.col("label")))
    found, nearby = _join_candidate_edges(graph, asked)
    found = nearby.among_vertices(found, "vertex")
    passing = found.withColumn("times", F.when(F.isnull("wanted"), 1).otherwise(listed))
    return with_label(nearby, passing.where(F.col("times") > 0), "other", "other_label")


def incident_edges(graph: PropertyGraph, requests: DataFrame) -> DataFrame:
    """A row per requested vertex, edge and label of the far vertex.

    This is a bag: a label that is listed twice doubles its rows, and `both` gives a loop twice.
    """
    repeated = _get_incident_edges(graph, requests).withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), F.col("times")))
    )
    return repeated.select(
        "request_id",
        "side",
        F.col("edge").alias("edge_id"),
        graph.naming.decode(Role.EDGE, "label").alias("label"),
        graph.naming.decode_vertex("other").alias("other_id"),
        "other_label",
    )


def adjacent_vertices(graph: PropertyGraph, requests: DataFrame) -> DataFrame:
    """The far ends of `incident_edges`, with the `times` that each id and label is reached."""
    neighbour = (
        graph.naming.decode_vertex("other").alias("neighbour_id"),
        F.col("other_label").alias("neighbour_label"),
    )
    reached = _get_incident_edges(graph, requests).groupBy("request_id", *neighbour)
    return reached.agg(F.sum("times").alias("times"))


def vertex_properties(graph: StoredGraph, requests: DataFrame) -> DataFrame:
    """The properties of the requested vertices."""
    asked = _parse_vertex_requests(
        graph, requests, _wanted(graph.naming, Role.VERTEX_PROPERTY, "prop_keys")
    )
    nearby = graph.around(asked.select("vertex"))
    if nearby is graph:
        nearby = FilteredGraph(graph, asked.selectExpr("vertex AS s"))
    return _filter_requested_keys(
        request_join(asked, nearby.vertex_properties, "vertex")
    ).select(
        "request_id",
        F.col("property").alias("property_id"),
        graph.naming.decode(Role.VERTEX_PROPERTY, "key").alias("prop_key"),
        "value",
        "is_list",
    )


def edge_properties(graph: StoredGraph, requests: DataFrame) -> DataFrame:
    """The properties of the requested edges."""
    asked = _parse_element_requests(
        requests, "edge", _wanted(graph.naming, Role.EDGE_PROPERTY, "prop_keys")
    )
    properties = FilteredGraph(graph, asked.selectExpr("edge AS id")).edge_properties
    return _filter_requested_keys(join(asked, properties, "edge")).select(
        "request_id",
        F.col("edge").alias("edge_id"),
        graph.naming.decode(Role.EDGE_PROPERTY, "key").alias("prop_key"),
        "value",
    )


def meta_properties(graph: StoredGraph, requests: DataFrame) -> DataFrame:
    """The meta-properties of the requested vertex properties, with the property and its vertex."""
    naming = graph.naming
    asked = _parse_element_requests(
        requests, "property", _wanted(naming, Role.META_PROPERTY, "prop_keys")
    )
    graph = FilteredGraph(graph, asked.selectExpr("property AS id"))
    annotations = graph.keyed_values(Role.META_PROPERTY, "property")
    found = _filter_requested_keys(join(asked, annotations, "property")).select(
        "request_id",
        "property",
        naming.decode(Role.META_PROPERTY, "key").alias("meta_key"),
        F.col("value").alias("meta_value"),
    )
    return join(found, graph.vertex_properties, "property").select(
        "request_id",
        naming.decode_vertex("vertex").alias("vertex_id"),
        naming.decode(Role.VERTEX_PROPERTY, "key").alias("prop_key"),
        "value",
        "meta_key",
        "meta_value",
    )


def vertices_by_value(graph: PropertyGraph, requests: DataFrame) -> DataFrame:
    """The vertices with a property whose term equals the requested value, and how many have it.

    Keys are part of the join, so a value that is common under one key costs searches for other
    keys nothing. Every property is offered a second time under a wildcard, for unfiltered ones.
    """
    any_key = F.lit("*")
    sought = requests.select(
        "request_id",
        values.value_term("value_type", "value_text").alias("value"),
        _wanted(graph.naming, Role.VERTEX_PROPERTY, "prop_keys"),
    )
    keys = F.array_distinct(F.transform("wanted", lambda key: terms.iri(key)))
    asked = sought.withColumn("slot", F.explode(F.coalesce(keys, F.array(any_key))))
    holding = graph.towards(sought.select("value"))
    offered = semi_join(holding.vertex_properties, sought, "value").select(
        "vertex", "value", F.explode(F.array(terms.iri("key"), any_key)).alias("slot")
    )
    found = request_join(asked, offered, ["value", "slot"])
    matches = found.groupBy("request_id", "vertex").count()
    return matches.select(
        "request_id",
        F.col("vertex").alias("resource"),
        graph.naming.decode_vertex("vertex").alias("vertex_id"),
        F.col("count").alias("matches"),
    )


def referrers_by_value(graph: PropertyGraph, requests: DataFrame) -> DataFrame:
    """(request_id, label, vertices, edges): the edges that end at what `vertices_by_value` finds.

    `vertices` is how many of those have such an edge. Edges are counted per vertex first, so a hub
    costs a request no more than any other vertex.
    """
    holders = vertices_by_value(graph, requests).selectExpr(
        "request_id", "resource AS dst"
    )
    holders = materialize(holders)
    arriving = semi_join(graph.towards(holders.select("dst")).edges, holders, "dst")
    label = graph.naming.decode(Role.EDGE, "label").alias("label")
    degrees = arriving.groupBy("dst", label).count()
    per_label = join(holders, degrees, "dst").groupBy("request_id", "label")
    return per_label.agg(F.count("*").alias("vertices"), F.sum("count").alias("edges"))
