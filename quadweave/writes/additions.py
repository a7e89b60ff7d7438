"""Bulk inserts of vertices, edges and vertex properties, equivalent to sequential execution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.functions import terms
from quadweave.graphs import encoding
from quadweave.graphs.stored import StoredGraph
from quadweave.plans.frames import union_all
from quadweave.plans.joins import join, mark_join, pick, semi_join
from quadweave.plans.ordering import materialize_with_order_bits
from quadweave.plans.scratch import materialize
from quadweave.sources.quads import TRIPLE
from quadweave.vocabulary import Role
from quadweave.writes import steps
from quadweave.writes.changes import (
    ChangeSet,
    WriteResult,
    delete_changes,
    insert_changes,
)
from quadweave.writes.removals import get_property_triples
from quadweave.writes.single_values import build_attached_writes, overwrite


def mark_added_labels(additions: DataFrame, types: DataFrame) -> DataFrame:
    """Add `is_added`, true for the first call to assign a label in a vertex generation (`life`).

    Labels already stored in `types` take precedence, whether or not their class is declared.
    """
    keys = ["vertex", "label", "life"]
    stored = steps.with_initial_generation(types).withColumn("seq", F.col("life"))
    candidates = additions.select(*keys, "seq").unionByName(stored)
    earliest = candidates.groupBy(keys).agg(F.min("seq").alias("first_seq"))
    is_first = F.col("seq") == F.col("first_seq")
    return (
        join(additions, earliest, keys)
        .withColumn("is_added", is_first)
        .drop("first_seq")
    )


def _write_values(graph: StoredGraph, writes: DataFrame) -> WriteResult:
    writes, order_bits = materialize_with_order_bits(
        steps.mark_clearing_writes(graph, writes), "seq"
    )
    affected = materialize(pick(graph.triples, writes.where("clears"), ["s", "p"]))
    node_removals = steps.build_list_node_removals(graph, writes, affected, order_bits)
    marked = union_all(steps.mark_cleared(writes, affected), node_removals)
    resolved = materialize(steps.mark_removed(marked, node_removals))
    changes = steps.steps_to_change_set(
        graph, resolved.withColumn("wiped", F.lit(False))
    )
    return WriteResult(changes, writes.select("seq", *TRIPLE))


def add_vertices(graph: StoredGraph, calls: DataFrame) -> WriteResult:
    """Apply add_vertex calls. The report lists each call with `is_added`, false for duplicates."""
    calls = steps.with_initial_generation(calls)
    types = semi_join(graph.types, calls, "vertex")
    report = materialize(mark_added_labels(calls, types))
    added = report.where("is_added")
    label_changes = insert_changes(
        encoding.build_label_triples(added),
        encoding.declarations(added, "label", Role.VERTEX),
    )
    return WriteResult(
        label_changes
        + _write_values(graph, steps.build_initial_value_steps(added)).changes,
        report,
    )


def add_edges(graph: StoredGraph, calls: DataFrame) -> WriteResult:
    """Apply add_edge calls. The report gives each edge's `status`: added, no_source or no_target."""
    multi_edge = graph.config.multi_edge
    node_expr = "node" if multi_edge else "target AS node"
    edges = calls.selectExpr(
        "seq", "vertex AS src", "label", node_expr, "target AS dst", "attached"
    )
    for endpoint in ("src", "dst"):
        edges = mark_join(
            edges, graph.vertices.toDF(endpoint), endpoint, f"has_{endpoint}"
        )
    status = F.when(~F.col("has_src"), "no_source").when(~F.col("has_dst"), "no_target")
    report = materialize(
        edges.withColumns(
            {
                "edge": terms.quoted("src", "label", "node"),
                "status": status.otherwise("added"),
            }
        )
    )
    added = report.where(F.col("status") == "added")
    return WriteResult(write_edges(graph, added, are_new=multi_edge), report)


def write_edges(
    graph: StoredGraph, edges: DataFrame, are_new: bool = False
) -> ChangeSet:
    """Insert (seq, src, label, node, dst, attached) edges whose endpoints are known to exist.

    Set `are_new` to skip a scan of the graph, since new edges have no properties to overwrite.
    """
    writes = build_attached_writes(
        edges, terms.quoted("src", "label", "node"), F.lit(False)
    )
    property_changes = overwrite(graph.annotations, writes)
    if are_new:
        property_changes = insert_changes(*property_changes.inserts)
    return property_changes + insert_changes(
        encoding.build_edge_triples(edges, graph.config.multi_edge),
        encoding.declarations(edges, "label", Role.EDGE),
        encoding.declarations(writes, "p", Role.EDGE_PROPERTY),
    )


def write_vertex_properties(graph: StoredGraph, calls: DataFrame) -> WriteResult:
    """Apply set_vertex_property calls of any cardinality.

    The report lists the `seq` and the written triple (s, p, o) of each call whose vertex exists.
    """
    matched_calls = graph.among_vertices(calls, "vertex")
    return _write_values(
        graph, steps.build_value_steps(steps.with_initial_generation(matched_calls))
    )


def replace_values(graph: StoredGraph, new_values: DataFrame) -> WriteResult:
    """Upsert (vertex, key, value) rows, unique per vertex and key, as each key's only value.

    Unlike a single-cardinality write, this also deletes triples that only become properties when
    it declares their key, which makes it idempotent. The report lists the existing values, with
    `is_stale` set on those that are deleted.
    """
    join_keys = new_values.selectExpr("vertex AS s", "key AS p")
    existing = graph.as_properties(semi_join(graph.triples, join_keys, ["s", "p"]))
    is_stale = F.col("is_list") | (F.col("value") != F.col("wanted"))
    joined = join(
        existing, new_values.withColumnRenamed("value", "wanted"), ["vertex", "key"]
    )
    report = materialize(joined.withColumn("is_stale", is_stale).drop("wanted"))
    deletes = delete_changes(
        get_property_triples(graph, report.where("is_stale")).select(TRIPLE)
    )
    inserts = insert_changes(
        encoding.triples(new_values, "vertex", "key", "value"),
        encoding.declarations(new_values, "key", Role.VERTEX_PROPERTY),
    )
    return WriteResult(deletes + inserts, report)
