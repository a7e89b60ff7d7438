"""Bringing outside content into a stored graph: declarations, another graph, or tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.functions import terms, values
from quadweave.functions.columns import is_true
from quadweave.graphs import encoding
from quadweave.graphs.extracts import FilteredGraph
from quadweave.graphs.stored import StoredGraph
from quadweave.graphs.tabular import TableGraph
from quadweave.plans.frames import tally
from quadweave.plans.joins import anti_join, semi_join
from quadweave.plans.scratch import materialize, materialize_all
from quadweave.sources.quads import TRIPLE
from quadweave.vocabulary import Role
from quadweave.writes.additions import replace_values
from quadweave.writes.changes import (
    ChangeSet,
    WriteResult,
    delete_changes,
    insert_changes,
)
from quadweave.writes.removals import get_property_triples


def declare_roles(roles: DataFrame) -> WriteResult:
    """Declare the `graph_role` of each `iri`, and report skipped rows with a `reason`.

    The variable role is also skipped, as variables describe a whole graph and not a slice of it.
    """
    role_col = F.col("graph_role")
    allowed_roles = [role for role in Role if role is not Role.VARIABLE]
    predicate = F.coalesce(
        *[F.when(role_col == role.value, role.declared_by) for role in allowed_roles]
    )
    role_term = F.coalesce(
        *[F.when(role_col == role.value, role.term) for role in allowed_roles]
    )
    reason = F.when(F.isnull("iri"), "missing_iri").when(
        role_term.isNull(), "unknown_role"
    )
    declarations = encoding.triples(
        roles.where(reason.isNull()), terms.iri("iri"), predicate, role_term
    )
    return WriteResult(
        insert_changes(declarations),
        roles.withColumn("reason", reason).dropna(subset="reason"),
    )


def merge_graph(target: StoredGraph, source: StoredGraph) -> ChangeSet:
    """Insert all triples of `source`, overwriting the values of each (vertex, key) that it sets.

    Values present in both graphs are kept, along with their annotations.
    """
    source_properties = materialize(
        source.vertex_properties.selectExpr("property", "vertex AS s", "key AS p")
    )
    existing_properties = FilteredGraph(
        target, source_properties.select("s", "p")
    ).vertex_properties
    stale_properties = materialize(
        anti_join(existing_properties, source_properties, "property")
    )
    return delete_changes(
        get_property_triples(target, stale_properties).select(TRIPLE)
    ) + insert_changes(source.triples)


def upsert_vertices(graph: StoredGraph, source: TableGraph) -> WriteResult:
    """Upsert the vertices of `source`, overwriting each key with its latest non-list value.

    Reports the action per `vertex_id` (created, updated or unchanged) and the counts of labels
    added and values added and removed. A resource that was not yet a vertex counts as empty.
    """
    naming = graph.naming
    latest_values = (
        source.counting_property_rows.where(~is_true("is_list"))
        .groupBy("vertex_id", "prop_key")
        .agg(
            F.max_by(values.value_term("value_type", "value_text"), "prop_id").alias(
                "value"
            )
        )
    )
    labels, new_values = materialize_all(
        source.labels.select(
            "vertex",
            naming.encode_vertex("vertex"),
            naming.encode(Role.VERTEX, "label"),
        ).toDF("vertex_id", "vertex", "label"),
        latest_values.select(
            naming.encode_vertex("vertex_id"),
            naming.encode(Role.VERTEX_PROPERTY, "prop_key"),
            "value",
        ).toDF("vertex", "key", "value"),
    )
    changes, existing_values = replace_values(graph, new_values)
    changes += insert_changes(
        encoding.build_label_triples(labels),
        encoding.declarations(labels, "label", Role.VERTEX),
    )

    declared_keys = graph.predicates(Role.VERTEX_PROPERTY).toDF("key")
    visible_values = graph.among_vertices(
        semi_join(existing_values, declared_keys, "key"), "vertex"
    )
    rows_by_metric = {
        "labels_before": graph.labels,
        "labels_added": anti_join(labels, graph.labels, ["vertex", "label"]),
        "values_written": new_values,
        "values_kept": visible_values.where("NOT is_stale"),
        "values_removed": visible_values.where("is_stale"),
    }
    counts = (
        labels.select("vertex_id", "vertex")
        .distinct()
        .join(tally(["vertex"], rows_by_metric), "vertex")
        .withColumn("values_added", F.col("values_written") - F.col("values_kept"))
    )
    change_cols = ["labels_added", "values_added", "values_removed"]
    action = (
        F.when(F.col("labels_before") == 0, "created")
        .when(F.greatest(*change_cols) > 0, "updated")
        .otherwise("unchanged")
    )
    return WriteResult(
        changes, counts.select("vertex_id", action.alias("action"), *change_cols)
    )
