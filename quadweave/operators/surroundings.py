"""Batch neighbourhood queries: multi-hop walks and ego networks for the requested vertices."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.analytics.communities import find_triangles
from quadweave.analytics.neighbourhoods import to_undirected
from quadweave.graphs.base import PropertyGraph, to_incidence_rows, within
from quadweave.operators.scans import with_label
from quadweave.plans.frames import union_all
from quadweave.plans.joins import anti_join, fan_out_join, semi_join
from quadweave.plans.scratch import materialize, materialize_all


class Hop(NamedTuple):
    """A traversal step: an edge label and the directions to follow it in (out, in or both)."""

    label: str
    sides: tuple[str, ...] = ("out",)


def _get_requested_vertices(
    graph: PropertyGraph, requests: DataFrame, vertex_col: str
) -> DataFrame:
    parsed_requests = requests.select(
        "request_id", graph.naming.encode_vertex("element_id").alias(vertex_col)
    )
    return graph.among_vertices(parsed_requests, vertex_col)


def walks_from(
    graph: PropertyGraph, requests: DataFrame, hops: Sequence[Hop]
) -> DataFrame:
    """Return every walk along `hops` from the vertex of each (request_id, element_id).

    The columns are request_id and vertex_0, plus side_n, edge_n, vertex_n and label_n for each hop
    n, with one row per vertex label. Walks are computed once per distinct start vertex, and each
    join is balanced by its output row count to avoid skew.
    """

    def build_hop_table(hop_number: int, hop: Hop) -> DataFrame:
        incidences = to_incidence_rows(graph.edges_labelled(hop.label), hop.sides)
        labelled_edges = with_label(graph, incidences, "other", "other_label")
        output_cols = [
            f"{name}_{hop_number}" for name in ("side", "edge", "vertex", "label")
        ]
        hop_edges = labelled_edges.select(
            "vertex", "side", "edge", "other", "other_label"
        )
        return hop_edges.toDF(f"vertex_{hop_number - 1}", *output_cols)

    start_vertices, *hop_tables = materialize_all(
        _get_requested_vertices(graph, requests, "vertex_0"),
        *(build_hop_table(*numbered_hop) for numbered_hop in enumerate(hops, 1)),
    )
    walks = semi_join(hop_tables[0], start_vertices, "vertex_0")
    for hop_table in hop_tables[1:]:
        walks = materialize(fan_out_join(walks, hop_table, hop_table.columns[0]))
    return fan_out_join(start_vertices, walks, "vertex_0")


def ego_networks(graph: PropertyGraph, requests: DataFrame) -> DataFrame:
    """Return (centre, edge, label, src, dst) for edges among a requested vertex and its neighbours.

    An isolated centre yields one row with null edge columns. An edge between two neighbours closes
    a triangle, and triangles are enumerated from their lowest-degree vertex, which avoids listing
    all neighbour pairs of a hub.
    """
    centres, edges = materialize_all(
        _get_requested_vertices(graph, requests, "vertex").select("vertex").distinct(),
        graph.edges.select("edge", "label", "src", "dst"),
    )
    neighbours = materialize(to_undirected(edges))
    centre_edges = within(neighbours, centres, "vertex")
    members = materialize(
        centre_edges.union(centres.selectExpr("vertex", "vertex AS other"))
    )

    induced_edges = within(
        neighbours, members.selectExpr("other AS vertex"), "vertex", "other"
    )
    rotations_expr = (
        "stack(3, vertex, other, third, other, third, vertex, third, vertex, other)"
    )
    rotated_triangles = find_triangles(materialize(induced_edges)).selectExpr(
        f"{rotations_expr} AS (vertex, a, b)"
    )
    self_loop_members = semi_join(
        members, edges.where("src = dst").selectExpr("src AS other"), "other"
    )
    endpoint_pairs = union_all(
        centre_edges.selectExpr("vertex", "vertex AS a", "other AS b"),
        self_loop_members.selectExpr("vertex", "other AS a", "other AS b"),
        within(rotated_triangles, centres, "vertex"),
    )

    def with_sorted_endpoints(df: DataFrame, *endpoint_cols: str) -> DataFrame:
        return df.withColumns(
            {"low": F.least(*endpoint_cols), "high": F.greatest(*endpoint_cols)}
        )

    # Both sides can be skewed: two hubs may have many parallel edges and be in many ego networks.
    join_inputs = with_sorted_endpoints(
        materialize(endpoint_pairs), "a", "b"
    ), with_sorted_endpoints(edges, "src", "dst")
    ego_edges = fan_out_join(*join_inputs, ["low", "high"])
    isolated_centres = anti_join(centres, to_incidence_rows(edges), "vertex")
    return union_all(ego_edges, isolated_centres).selectExpr(
        "vertex AS centre", *edges.columns
    )
