"""Last-write-wins updates of single-valued keys: edge properties, meta-properties and variables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.functions import names
from quadweave.functions.columns import is_true
from quadweave.graphs import encoding
from quadweave.graphs.extracts import FilteredGraph
from quadweave.graphs.stored import GraphFamily, StoredGraph
from quadweave.plans.joins import join, pick, semi_join
from quadweave.plans.scratch import materialize
from quadweave.sources.quads import TRIPLE, named_by_graph
from quadweave.vocabulary import Role
from quadweave.writes.calls import is_op
from quadweave.writes.changes import (
    ChangeSet,
    WriteResult,
    delete_changes,
    insert_changes,
)


def overwrite(
    existing: DataFrame, writes: DataFrame, scope_cols: Sequence[str] = ()
) -> ChangeSet:
    """Compute the net changes from applying (s, p, o, order, retracts) writes to `existing`.

    A write replaces all objects of its subject and predicate, or deletes them if `o` is null. A
    write with `retracts` set deletes only the matching triple.
    """
    key_cols = [*scope_cols, "s", "p"]
    triple_cols = [*scope_cols, *TRIPLE]
    retracts = F.col("retracts")
    per_value = writes.groupBy(triple_cols).agg(
        F.max(F.when(~retracts, F.col("order"))).alias("set_at"),
        F.max(F.when(retracts, F.col("order"))).alias("retracted_at"),
    )
    active_value = F.when(~is_true(F.col("retracted_at") > F.col("set_at")), F.col("o"))
    latest = per_value.groupBy(key_cols).agg(
        F.max_by(active_value, "set_at").alias("o")
    )
    replaced = pick(existing, writes.where(~retracts), key_cols)
    retracted = writes.where(retracts).select(triple_cols)
    return delete_changes(replaced, retracted) + insert_changes(
        latest.dropna(subset="o")
    )


def build_attached_writes(
    df: DataFrame, owner: Column, retracts: Column, *extra_cols: str
) -> DataFrame:
    """Explode the `attached` entries of calls into writes for `overwrite`, keeping list order."""
    entries = df.select(
        "seq",
        owner.alias("owner"),
        retracts.alias("retracts"),
        *extra_cols,
        F.posexplode("attached").alias("position", "entry"),
    )
    return entries.selectExpr(
        "owner AS s",
        "entry.key AS p",
        "entry.value AS o",
        "struct(seq, position) AS order",
        "retracts",
        *extra_cols,
    )


def _write_annotations(graph: StoredGraph, calls: DataFrame, role: Role) -> WriteResult:
    subgraph = FilteredGraph(graph, calls.selectExpr("element AS id"))
    owner_ids = (
        subgraph.edges.select("edge")
        if role is Role.EDGE_PROPERTY
        else subgraph.property_ids
    )
    matched_calls = materialize(semi_join(calls, owner_ids.toDF("element"), "element"))
    writes = matched_calls.selectExpr(
        "element AS s",
        "key AS p",
        "value AS o",
        "seq AS order",
        "op LIKE 'remove%' AS retracts",
    )
    declarations = insert_changes(
        encoding.declarations(writes.where(~F.col("retracts")), "p", role)
    )
    return WriteResult(
        overwrite(graph.annotations, writes) + declarations, matched_calls
    )


def write_edge_properties(graph: StoredGraph, calls: DataFrame) -> WriteResult:
    """Apply set_edge_property and remove_edge_property calls. Reports those matching an edge."""
    return _write_annotations(graph, calls, Role.EDGE_PROPERTY)


def write_meta_properties(graph: StoredGraph, calls: DataFrame) -> WriteResult:
    """Apply set_meta_property and remove_meta_property calls. Reports those matching a property."""
    return _write_annotations(graph, calls, Role.META_PROPERTY)


def build_variable_writes(calls: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert variable calls, which must have a `holder` column, to writes for `overwrite`."""
    return calls.select(
        *extra_cols,
        F.col("holder").alias("s"),
        F.col("key").alias("p"),
        F.when(is_op("set_variable"), F.col("value")).alias("o"),
        F.col("seq").alias("order"),
        F.lit(False).alias("retracts"),
    )


def write_variables(graphs: GraphFamily, calls: DataFrame) -> WriteResult:
    """Apply set_variable and remove_variable calls, each to the graph in its `graph` column.

    The changes include their graph. The report has one row per target graph, with its number of
    variables resources in `holders`. One is created for a graph that has none, and a graph with
    more than one is skipped.
    """
    holder_counts = graphs.variable_holders.groupBy("graph").agg(
        F.count("*").alias("holders"), F.min("holder").alias("holder")
    )
    targets = materialize(
        calls.select("graph")
        .distinct()
        .join(holder_counts, "graph", "left")
        .fillna(0, "holders")
        .withColumn(
            "holder",
            F.coalesce("holder", names.deterministic_uuid_term("variables", "graph")),
        )
    )
    writes = build_variable_writes(
        join(calls, targets.where(F.col("holders") <= 1), "graph"), "graph"
    )
    existing = semi_join(
        graphs.triples, targets.withColumnRenamed("holder", "s"), ["graph", "s"]
    )
    changes = overwrite(existing, writes, ["graph"]) + insert_changes(
        encoding.build_variable_holder_triples(targets.where(F.col("holders") == 0)),
        encoding.declarations(writes.dropna(subset="o"), "p", Role.VARIABLE),
    )
    return WriteResult(changes.transform(named_by_graph), targets)
