"""Validation, transaction filtering and term encoding for calls in the write log."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadweave.functions import names, pairs, terms, values
from quadweave.functions.columns import is_true, reusable
from quadweave.graphs.base import NameCodec
from quadweave.plans.joins import join, semi_join
from quadweave.sources.tables import SCHEMAS
from quadweave.vocabulary import (
    DEFAULT_VERTEX_LABEL,
    STORAGE_PREDICATES,
    VARIABLES_CLASS,
    Role,
)

# Sentinel sequence number for data that was in the graph before the first call.
BEFORE = -(2**62)

COMMIT = "commit"
ROLLBACK = "rollback"
CARDINALITIES = ("single", "set", "list")


@dataclass(frozen=True)
class OpSignature:
    """An op's required fields and the roles of its label, key and attached keys."""

    required: tuple[str, ...]
    label_role: Role | None = None
    key_role: Role | None = None
    attached_role: Role | None = None


_ELEMENT_PROPERTY_FIELDS = ("element_id", "prop_key", "value_text")
SIGNATURES = {
    "add_vertex": OpSignature((), Role.VERTEX, attached_role=Role.VERTEX_PROPERTY),
    "add_edge": OpSignature(
        ("vertex_id", "element_label", "target_id"),
        Role.EDGE,
        attached_role=Role.EDGE_PROPERTY,
    ),
    "set_vertex_property": OpSignature(
        ("vertex_id", "prop_key", "value_text"),
        key_role=Role.VERTEX_PROPERTY,
        attached_role=Role.META_PROPERTY,
    ),
    "set_edge_property": OpSignature(
        _ELEMENT_PROPERTY_FIELDS, key_role=Role.EDGE_PROPERTY
    ),
    "remove_edge_property": OpSignature(
        _ELEMENT_PROPERTY_FIELDS, key_role=Role.EDGE_PROPERTY
    ),
    "set_meta_property": OpSignature(
        _ELEMENT_PROPERTY_FIELDS, key_role=Role.META_PROPERTY
    ),
    "remove_meta_property": OpSignature(
        _ELEMENT_PROPERTY_FIELDS, key_role=Role.META_PROPERTY
    ),
    "remove_edge": OpSignature(("element_id",)),
    "remove_vertex_property": OpSignature(("element_id",)),
    "remove_vertex": OpSignature(("vertex_id",)),
    "set_variable": OpSignature(("prop_key", "value_text"), key_role=Role.VARIABLE),
    "remove_variable": OpSignature(("prop_key",), key_role=Role.VARIABLE),
}
VARIABLE_OPS = ("set_variable", "remove_variable")


@reusable
def is_op(*ops: str) -> Column:
    """Return whether a row's op is one of `ops`."""
    return F.col("op").isin(*ops)


def _requires_field(field: str) -> Column:
    return is_op(
        *[op for op, signature in SIGNATURES.items() if field in signature.required]
    )


def references_element() -> Column:
    """Return whether a call references an edge or vertex property by id."""
    return _requires_field("element_id")


@reusable
def defect() -> Column:
    """Return a call's first validation error, or null if the call is valid."""

    def is_missing(field: str) -> Column:
        return _requires_field(field) & F.isnull(field)

    has_label = _requires_field("element_label") | (
        is_op("add_vertex") & F.isnotnull("element_label")
    )
    has_attached = is_op(
        *[op for op, signature in SIGNATURES.items() if signature.attached_role]
    )
    has_explicit_id = is_op("add_edge", "set_vertex_property") & F.isnotnull(
        "element_id"
    )
    return (
        F.when(~is_op(*SIGNATURES), "unknown_op")
        .when(
            is_missing("vertex_id")
            | is_missing("target_id")
            | is_missing("element_id"),
            "missing_id",
        )
        .when(has_explicit_id, "id_not_allowed")
        .when(has_label & ~names.is_legal("element_label"), "bad_label")
        .when(_requires_field("prop_key") & ~names.is_legal("prop_key"), "bad_key")
        .when(has_attached & pairs.has_illegal_key("attached"), "bad_key")
        .when(
            is_missing("value_text")
            | (has_attached & pairs.has_null_value("attached")),
            "null_value",
        )
        .when(
            is_op("set_vertex_property") & ~F.col("card").isin(*CARDINALITIES),
            "bad_card",
        )
    )


@reusable
def call_digest() -> Column:
    """Hash all fields of a log row."""
    fields = StructType.fromDDL(SCHEMAS["mutations"]).names
    return F.xxhash64(F.to_json(F.struct(*fields))).alias("digest")


def get_call_rows(log: DataFrame) -> DataFrame:
    """Filter out commit and rollback rows. Redelivered rows are not deduplicated."""
    return log.where(~is_op(COMMIT, ROLLBACK))


def get_transaction_outcomes(log: DataFrame) -> DataFrame:
    """Return (tx_id, is_committed) per finished transaction. A commit overrides a rollback."""
    end_markers = log.where(is_op(COMMIT, ROLLBACK))
    return end_markers.groupBy("tx_id").agg(F.max(is_op(COMMIT)).alias("is_committed"))


def get_committed_calls(log: DataFrame) -> DataFrame:
    """Return the deduplicated valid calls of committed transactions."""
    valid_calls = get_call_rows(log).where(defect().isNull())
    return semi_join(valid_calls, log.where(is_op(COMMIT)), "tx_id").distinct()


def get_malformed_calls(log: DataFrame) -> DataFrame:
    """Return the deduplicated malformed calls, with the validation error in `reason`."""
    return (
        get_call_rows(log)
        .withColumn("reason", defect())
        .dropna(subset="reason")
        .distinct()
    )


def get_rejected_calls(log: DataFrame) -> DataFrame:
    """Return (seq, tx_id, op, reason) for each malformed or uncommitted call."""
    calls = get_call_rows(log).select("seq", "tx_id", "op", defect().alias("defect"))
    with_outcomes = join(calls, get_transaction_outcomes(log), "tx_id", "left")
    tx_reason = F.when(F.isnull("is_committed"), "unfinished").otherwise("rolled_back")
    rejected = with_outcomes.where(F.isnotnull("defect") | ~is_true("is_committed"))
    reason = F.coalesce("defect", tx_reason).alias("reason")
    return rejected.select("seq", "tx_id", "op", reason).distinct()


def as_calls(op: str, df: DataFrame, graph: str | None, tx_id: int) -> DataFrame:
    """Convert a DataFrame with a unique `seq` and a subset of the log columns to `op` calls.

    Rows are validated lazily, so a malformed row fails the job that reads the calls.
    """
    schema = StructType.fromDDL(SCHEMAS["mutations"])
    if op not in SIGNATURES:
        raise ValueError(f"unknown op {op!r}")
    if unknown := set(df.columns) - set(schema.names):
        raise ValueError(f"calls have no columns {sorted(unknown)}")
    if missing := {"seq", *SIGNATURES[op].required} - set(df.columns):
        raise ValueError(f"{op} needs the columns {sorted(missing)}")
    provided = {name: F.col(name) for name in df.columns}
    provided |= {"op": F.lit(op), "g": F.lit(graph), "tx_id": F.lit(tx_id)}
    columns = [
        provided.get(field.name, F.lit(None)).cast(field.dataType) for field in schema
    ]
    calls = df.select(columns).toDF(*schema.names)
    message = F.format_string("call %s is malformed: %s", "seq", defect())
    return calls.where(F.assert_true(defect().isNull(), message).isNull())


def _encode_by_role(naming: NameCodec, role_field: str, name: Column) -> Column:
    """Encode a name using the role in `role_field` of each row's op signature."""
    roles = {op: getattr(signature, role_field) for op, signature in SIGNATURES.items()}
    cases = [
        F.when(
            is_op(*[op for op in roles if roles[op] is role]), naming.encode(role, name)
        )
        for role in Role
        if role in roles.values()
    ]
    return F.coalesce(*cases)


@reusable
def _encode_call(naming: NameCodec) -> Column:
    hash_cols = (
        "g",
        "seq",
        "tx_id",
        "issued_at",
        "vertex_id",
        "element_label",
        "target_id",
    )
    node = names.deterministic_uuid_term(
        "call", *hash_cols, "prop_key", "value_type", "value_text"
    )
    generated_id = F.when(is_op("add_vertex"), node)
    label = F.coalesce("element_label", F.lit(DEFAULT_VERTEX_LABEL))
    attached = pairs.to_entries(
        "attached", lambda key: _encode_by_role(naming, "attached_role", key)
    )
    return F.struct(
        F.coalesce(naming.encode_vertex("vertex_id"), generated_id).alias("vertex"),
        _encode_by_role(naming, "label_role", label).alias("label"),
        naming.encode_vertex("target_id").alias("target"),
        F.col("element_id").alias("element"),
        _encode_by_role(naming, "key_role", F.col("prop_key")).alias("key"),
        values.value_term("value_type", "value_text").alias("value"),
        F.coalesce("card", F.lit("set")).alias("card"),
        attached.alias("attached"),
        node.alias("node"),
    )


def encode_calls(calls: DataFrame, naming: NameCodec, *extra_cols: str) -> DataFrame:
    """Encode valid calls as storage terms, the input format of the bulk writes.

    The columns are seq, op, vertex, label, target, element, key, value, card and attached, plus a
    generated `node` for calls that need one. Each op reads only its own columns. A call is
    identified by `log` (its graph as a term) and `digest`.
    """
    id_cols = terms.graph_term("g").alias("log"), call_digest()
    encoded = calls.select(
        *extra_cols, *id_cols, "seq", "op", _encode_call(naming).alias("call")
    )
    return encoded.select("*", "call.*").drop("call")


@reusable
def uses_storage_names() -> Column:
    """Return whether an encoded call treats an internal storage triple as a graph element."""
    used_names = F.array_union(F.array("label", "key"), "attached.key")
    reserved_names = F.lit([*STORAGE_PREDICATES, f"<{VARIABLES_CLASS}>"])
    has_reserved_id = (
        F.col("element").rlike(f" <({'|'.join(STORAGE_PREDICATES)})> ")
        & references_element()
    )
    return is_true(F.arrays_overlap(used_names, reserved_names) | has_reserved_id)


def get_declared_names(calls: DataFrame) -> DataFrame:
    """Explode encoded calls to one row per class or predicate, with its `role` and `name` term."""

    def build_usage(role_field: str, name: Column) -> Column:
        roles = {
            op: getattr(signature, role_field) for op, signature in SIGNATURES.items()
        }
        cases = " ".join(
            f"WHEN '{op}' THEN '{role.term}'" for op, role in roles.items() if role
        )
        return F.struct(F.expr(f"CASE op {cases} END AS role"), name.alias("name"))

    label = F.when(is_op("add_vertex"), F.col("label")).otherwise(terms.iri("label"))
    direct = F.array(
        build_usage("label_role", label), build_usage("key_role", terms.iri("key"))
    )
    attached = F.transform(
        "attached.key", lambda key: build_usage("attached_role", terms.iri(key))
    )
    return calls.select("*", F.inline(F.concat(direct, attached))).dropna(subset="role")
