"""Resolve ordered edge and vertex property writes in bulk, without sequential execution.

A *step* is an event at `seq` that affects the first triple (s, p, o) of an element:

    action    create, annotate, retract (an annotation), remove, or stored (pre-existing)
    role      whether the element is an edge or a vertex property
    far       the object of the element's second triple, if it has one
    card      the cardinality of a vertex property write
    attached  the annotations that the step sets or retracts
    life      the vertex generation: the `seq` of the subject's last removal, or BEFORE
    position  the index of the step within its call

A step's effect persists if and only if no later step deletes its triple. This reduces to per-key
maxima, which Spark aggregates on the map side, so a hot key does not cause partition skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.functions import pairs, terms
from quadweave.functions.columns import is_true, reusable
from quadweave.graphs.encoding import triples
from quadweave.graphs.stored import StoredGraph
from quadweave.plans.frames import union_all
from quadweave.plans.joins import join, mark_join, pick, bloom_prefilter
from quadweave.plans.ordering import with_preceding_max, top_per_group
from quadweave.sources.quads import TRIPLE
from quadweave.vocabulary import RDF_VALUE, SEE_ALSO, SUB_PROPERTY_OF, Role
from quadweave.writes.calls import BEFORE
from quadweave.writes.changes import ChangeSet, delete_changes, insert_changes
from quadweave.writes.removals import get_annotations
from quadweave.writes.single_values import build_attached_writes, overwrite

PROPERTY_SLOT_KEYS = ["s", "p", "life"]


@reusable
def does(*actions: str) -> Column:
    """Return whether a step's action is one of `actions`."""
    return F.col("action").isin(*actions)


@reusable
def is_edge() -> Column:
    """Return whether a step applies to an edge."""
    return F.col("role") == Role.EDGE.term


@reusable
def moment() -> Column:
    """Return the (seq, position) sort key that orders all steps."""
    return F.struct("seq", F.coalesce("position", F.lit(0)).alias("position"))


def _build_create_steps(
    calls: DataFrame, role: Role, *columns: str, position: str = "0"
) -> DataFrame:
    common_exprs = "'create' AS action", f"'{role.term}' AS role", "vertex AS s"
    return calls.selectExpr(
        "seq", f"{position} AS position", "life", *common_exprs, *columns
    )


def _stored_to_steps(stored: DataFrame) -> DataFrame:
    return stored.selectExpr(
        "*", f"{BEFORE} AS seq", f"{BEFORE} AS life", "'stored' AS action"
    )


def with_initial_generation(calls: DataFrame) -> DataFrame:
    """Set `life` to the initial generation, for calls whose vertices have no earlier removal."""
    return calls.withColumn("life", F.lit(BEFORE))


def build_edge_steps(calls: DataFrame, multi_edge: bool) -> DataFrame:
    """Build the steps for add_edge calls."""
    object_exprs = (
        ("node AS o", "target AS far")
        if multi_edge
        else ("target AS o", "string(null) AS far")
    )
    return _build_create_steps(
        calls, Role.EDGE, "label AS p", *object_exprs, "attached", "target"
    )


def build_value_steps(calls: DataFrame) -> DataFrame:
    """Build the steps for set_vertex_property calls."""
    return _build_create_steps(
        calls,
        Role.VERTEX_PROPERTY,
        "key AS p",
        "if(card = 'list', node, value) AS o",
        "if(card = 'list', value, null) AS far",
        "card",
        "attached",
        "int(null) AS next_position",
    )


def build_initial_value_steps(calls: DataFrame) -> DataFrame:
    """Build the steps that write the attached values of add_vertex calls.

    `next_position` is the position of the next write to the same key within the call.
    """
    later_keys = "slice(attached.key, position + 2, size(attached))"
    return _build_create_steps(
        calls.select("*", F.posexplode("attached").alias("position", "entry")),
        Role.VERTEX_PROPERTY,
        "entry.key AS p",
        "entry.value AS o",
        "string(null) AS far",
        "'set' AS card",
        f"cast(array() AS {pairs.ENTRIES_TYPE}) AS attached",
        f"position + int(nullif(array_position({later_keys}, entry.key), 0)) AS next_position",
        position="position",
    )


def get_declaration_times(graph: StoredGraph, usages: DataFrame) -> DataFrame:
    """Return (role, name, declared_at) from stored declarations and (role, name term, seq) rows."""
    stored = graph.declarations.select("o", "s", F.lit(BEFORE)).toDF(
        "role", "name", "seq"
    )
    return (
        stored.union(usages)
        .groupBy("role", "name")
        .agg(F.min("seq").alias("declared_at"))
    )


def mark_clearing_writes(graph: StoredGraph, steps: DataFrame) -> DataFrame:
    """Add `is_declared` (the predicate was declared in its role before the step) and `clears`.

    A write with set or single cardinality clears other values of its key. The call that first
    declares a key clears nothing, since triples of an undeclared predicate are not properties.
    """
    named_steps = steps.withColumn("name", terms.iri("p"))
    declaration_times = get_declaration_times(
        graph, named_steps.where(does("create")).select("role", "name", "seq")
    )
    is_declared = is_true(F.col("declared_at") < F.col("seq"))
    clears = is_true(F.col("card").isin("single", "set") & is_declared)
    joined = join(named_steps, declaration_times, ["role", "name"], "left")
    return joined.withColumns({"is_declared": is_declared, "clears": clears}).drop(
        "name"
    )


def build_list_node_removals(
    graph: StoredGraph, steps: DataFrame, stored: DataFrame, order_bits: int
) -> DataFrame:
    """Build a remove step per stored list node, at the first step that deletes one of its entries.

    That step deletes the node's values, so other triples referencing the node become plain values,
    and no earlier step has distinguished them from plain values. With these steps added, all of
    them can be treated as plain values. `stored` holds the triples that `steps` can affect.
    """
    events = steps.where(does("create") | (does("remove") & F.col("is_declared")))
    list_nodes = graph.list_values.withColumnRenamed("node", "o")
    candidates = _stored_to_steps(bloom_prefilter(stored, list_nodes, "o"))
    df = mark_join(union_all(events, candidates), list_nodes, "o", "is_on_node")
    df = df.where("is_on_node OR clears").withColumn("backwards", -F.col("seq"))

    def build_event(
        condition: Column, position: Column, empties_node: Column
    ) -> Column:
        """Build an event struct in reverse sort order, so the earliest event is the maximum."""
        fields = (
            F.col("backwards"),
            (-position).alias("position"),
            empties_node.alias("empties"),
        )
        return F.when(condition & position.isNotNull(), F.struct(*fields))

    next_clear = {
        "next_clearing": build_event(F.col("clears"), F.col("position"), F.lit(True))
    }
    next_removal = {"next_removal": build_event(does("remove"), F.lit(0), ~is_edge())}
    df = with_preceding_max(
        df, PROPERTY_SLOT_KEYS, "backwards", next_clear, order_bits
    ).where("is_on_node")
    df = with_preceding_max(
        df, [*PROPERTY_SLOT_KEYS, "o"], "backwards", next_removal, order_bits
    )
    next_overwrite = build_event(F.col("clears"), F.col("next_position"), F.lit(True))
    delete_event = F.greatest(*next_clear, *next_removal, next_overwrite)
    deleted = df.where(~does("remove") & delete_event["empties"])
    earliest = deleted.groupBy("o").agg(
        F.max(F.struct(delete_event.alias("end"), *PROPERTY_SLOT_KEYS)).alias("first")
    )
    return earliest.selectExpr(
        *[f"first.{name}" for name in PROPERTY_SLOT_KEYS],
        "o",
        "-first.end.backwards AS seq",
        "-first.end.position AS position",
        "'remove' AS action",
        f"'{Role.VERTEX_PROPERTY.term}' AS role",
        "true AS empties",
    )


def mark_removed(steps: DataFrame, removals: DataFrame) -> DataFrame:
    """Add `removed`, true for steps whose triple is deleted by a later step in `removals`."""
    keys = [*PROPERTY_SLOT_KEYS, "o"]
    latest = removals.groupBy(keys).agg(F.max(moment()).alias("removed_at"))
    joined = join(steps, latest, keys, "left")
    return joined.withColumn("removed", is_true(moment() < F.col("removed_at"))).drop(
        "removed_at"
    )


def mark_cleared(steps: DataFrame, stored: DataFrame) -> DataFrame:
    """Append `stored` triples as steps and add `cleared`, true if a later write clears the step.

    A new list entry is cleared by any later clearing write, and a set value by a later
    single-cardinality write of a different value. Three writes per key determine both: the latest
    set write, and the latest single-cardinality writes of the two most recent distinct values.
    """
    retained_value = F.when(F.col("card") == "single", F.col("o")).alias("spared")
    latest = (
        steps.where("clears")
        .groupBy(*PROPERTY_SLOT_KEYS, retained_value)
        .agg(F.max("seq").alias("seq"))
    )
    top_writes = top_per_group(
        latest, PROPERTY_SLOT_KEYS, [F.isnotnull("spared"), F.desc("seq")], 3
    )
    writes_by_key = top_writes.groupBy(PROPERTY_SLOT_KEYS).agg(
        F.collect_list(F.struct("seq", "spared")).alias("writes")
    )
    is_list_entry = ~is_edge() & F.isnotnull("far")

    def is_cleared_by(write: Column) -> Column:
        return (write["seq"] > F.col("seq")) & (
            is_list_entry | (write["spared"] != F.col("o"))
        )

    joined = join(
        union_all(steps, _stored_to_steps(stored)),
        writes_by_key,
        PROPERTY_SLOT_KEYS,
        "left",
    )
    return joined.withColumn(
        "cleared", is_true(F.exists("writes", is_cleared_by))
    ).drop("writes")


def steps_to_change_set(graph: StoredGraph, steps: DataFrame) -> ChangeSet:
    """Convert applied steps to a change set, accounting for later deletes of their triples.

    Three boolean columns flag those deletes: `cleared` by a write, `removed` by id, and `wiped` by
    removal of the vertex. Removing the vertex leaves an element's second triple in place.
    """
    is_unlinked = F.col("cleared") | F.col("removed")
    steps = steps.withColumn("is_gone", is_unlinked | F.col("wiped") | does("remove"))
    created = steps.where(does("create"))
    deleted = steps.where("is_gone").select(TRIPLE)

    def build_second_triples(df: DataFrame) -> DataFrame:
        predicate = F.when(is_edge(), SEE_ALSO).otherwise(RDF_VALUE)
        return triples(df.dropna(subset="far"), "o", predicate, "far")

    def build_declarations(df: DataFrame, role: Column) -> DataFrame:
        return triples(df, terms.iri("p"), F.lit(SUB_PROPERTY_OF), role)

    removed_nodes = steps.where(does("remove") & ~is_edge()).select(
        F.col("o").alias("s")
    )
    removed_values = pick(
        graph.triples.where(F.col("p") == RDF_VALUE), removed_nodes, "s"
    )
    annotations = build_attached_writes(
        steps, terms.quoted(), does("retract"), "role", "is_gone"
    )
    annotation_role = F.when(is_edge(), Role.EDGE_PROPERTY.term).otherwise(
        Role.META_PROPERTY.term
    )
    return (
        delete_changes(deleted, get_annotations(graph, deleted))
        + delete_changes(
            removed_values, build_second_triples(steps.where(does("remove")))
        )
        + insert_changes(created.where("NOT is_gone").select(TRIPLE))
        + insert_changes(build_second_triples(created.where(~is_unlinked)))
        + insert_changes(build_declarations(created, F.col("role")))
        + insert_changes(
            build_declarations(annotations.where("NOT retracts"), annotation_role)
        )
        + overwrite(graph.annotations, annotations.where("NOT is_gone"))
    )
