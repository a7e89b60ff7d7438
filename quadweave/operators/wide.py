"""Pivot graph properties into typed columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.functions import values
from quadweave.graphs.base import PropertyGraph
from quadweave.plans.joins import join
from quadweave.vocabulary import Role


@dataclass(frozen=True)
class WideColumn:
    """An output column holding the values of property `key` (default: `name`), parsed as `reading`.

    Unparseable values, NaN and infinities are ignored. Multiple values are reduced to their
    minimum; if `separator` is set, the distinct values are sorted and concatenated instead.
    """

    name: str
    reading: str = "literal"
    key: str | None = None
    separator: str | None = None


def _pivot(
    graph: PropertyGraph,
    properties: DataFrame,
    id_col: str,
    role: Role,
    columns: Sequence[WideColumn],
) -> DataFrame:
    def value_expr(spec: WideColumn) -> Column:
        value = values.read_as("value", spec.reading)
        if spec.reading in ("double", "float", "number"):
            value = values.finite(value)
        return F.when(graph.is_named(role, F.col("key"), spec.key or spec.name), value)

    def agg_expr(spec: WideColumn) -> Column:
        if spec.separator is None:
            return F.min(spec.name)
        sorted_values = F.sort_array(F.collect_set(spec.name)).cast("array<string>")
        return F.when(
            F.count(spec.name) > 0, F.array_join(sorted_values, spec.separator)
        )

    keys = [spec.key or spec.name for spec in columns]
    values_df = properties.where(graph.is_named(role, F.col("key"), *keys)).select(
        id_col, *[value_expr(spec).alias(spec.name) for spec in columns]
    )
    return values_df.groupBy(id_col).agg(
        *[agg_expr(spec).alias(spec.name) for spec in columns]
    )


def pivot_vertices(
    graph: PropertyGraph, labels: Sequence[str], columns: Sequence[WideColumn]
) -> DataFrame:
    """Return one (label, resource, vertex_id, columns...) row per vertex and matching label."""
    labels_df = graph.labels.where(graph.is_named(Role.VERTEX, F.col("label"), *labels))
    pivoted_df = _pivot(
        graph, graph.vertex_properties, "vertex", Role.VERTEX_PROPERTY, columns
    )
    return join(labels_df, pivoted_df, "vertex", "left").select(
        graph.naming.decode(Role.VERTEX, "label").alias("label"),
        F.col("vertex").alias("resource"),
        graph.naming.decode_vertex("vertex").alias("vertex_id"),
        *[spec.name for spec in columns],
    )


def pivot_edges(graph: PropertyGraph, columns: Sequence[WideColumn]) -> DataFrame:
    """Return one (edge, columns...) row per edge."""
    pivoted_df = _pivot(
        graph, graph.edge_properties, "edge", Role.EDGE_PROPERTY, columns
    )
    return graph.edges.select("edge").join(pivoted_df, "edge", "left")


def collect_property_values(graph: PropertyGraph) -> DataFrame:
    """Return the labels, value count and sorted term strings for each vertex and property key.

    A vertex without properties gets one row with a null key. Duplicate values are counted before
    being collected, so the shuffled lists hold only distinct values.
    """
    naming = graph.naming
    label = naming.decode(Role.VERTEX, "label")
    labels_df = graph.labels.groupBy("vertex").agg(
        F.array_join(F.sort_array(F.collect_set(label)), ",").alias("labels")
    )
    runs = F.sort_array(
        F.collect_list(F.struct("value", F.col("count").cast("int").alias("times")))
    )
    terms = F.flatten(
        F.transform(runs, lambda run: F.array_repeat(run["value"], run["times"]))
    )
    value_lists_df = (
        graph.vertex_properties.groupBy("vertex", "key", "value")
        .count()
        .groupBy("vertex", "key")
        .agg(
            F.sum("count").alias("value_count"),
            F.array_join(terms, " ").alias("value_list"),
        )
    )
    return join(labels_df, value_lists_df, "vertex", "left").select(
        naming.decode_vertex("vertex").alias("vertex_id"),
        naming.decode(Role.VERTEX_PROPERTY, "key").alias("prop_key"),
        "labels",
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
        "value_list",
    )
