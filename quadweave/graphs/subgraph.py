"""Edge-induced subgraphs."""

from functools import cached_property

from pyspark.sql import DataFrame

from quadweave.graphs.base import PropertyGraph, within
from quadweave.graphs.tabular import TableGraph
from quadweave.plans.joins import semi_join
from quadweave.plans.scratch import materialize


def _edge_endpoints(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(src, dst)) AS vertex")


class Subgraph(PropertyGraph):
    """A view of a graph's selected edges and their endpoints, with all labels and properties."""

    def __init__(self, parent: PropertyGraph, selected_edges: DataFrame):
        self._parent = parent
        self.naming = parent.naming
        self.value_types = parent.value_types
        self.edges = materialize(semi_join(parent.edges, selected_edges, "edge"))

    @cached_property
    def labels(self) -> DataFrame:
        return within(self._parent.labels, _edge_endpoints(self.edges), "vertex")

    @cached_property
    def vertex_properties(self) -> DataFrame:
        return within(
            self._parent.vertex_properties, _edge_endpoints(self.edges), "vertex"
        )

    @cached_property
    def edge_properties(self) -> DataFrame:
        return semi_join(self._parent.edge_properties, self.edges, "edge")

    @cached_property
    def meta_properties(self) -> DataFrame:
        return semi_join(
            self._parent.meta_properties, self.vertex_properties, "property"
        )


def build_table_subgraph(graph: TableGraph, edge_rows: DataFrame) -> TableGraph:
    """Build the deduplicated subgraph induced by a subset of `graph.counting_edge_rows`."""
    edges = materialize(edge_rows.select(graph.edge_rows.columns).distinct())
    endpoints = _edge_endpoints(edges)
    vertices = within(graph.labels, endpoints, "vertex").toDF(
        "vertex_id", "vertex_label"
    )
    properties = within(graph.counting_property_rows, endpoints, "vertex_id")
    return TableGraph(
        vertices, edges, properties.select(graph.property_rows.columns).distinct()
    )
