"""Incrementally project graph elements from a stream of triples that may arrive in any order.

The projection is split into four streaming queries. Each appends to a directory that downstream
queries read as a stream, so no stage is computed twice:

    roles        triples whose class or predicate is declared, plus link triples (the seeAlso or
                 rdf:value triple that points to an edge's target or a list entry's value)
    owned        edge, property and variable triples whose subject is a valid owner, plus edge link
                 triples whose object is a vertex
    completed    edges with a resolved target vertex, and list entries with a resolved value
    annotations  edge properties and meta-properties whose owner is visible

Rows are buffered in the keyed state of a stream-stream join without a watermark until their
dependencies arrive, so each batch looks up only its own keys. Joins are salted because streaming
queries lack adaptive query execution.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadweave.config import GraphConfig
from quadweave.functions import terms
from quadweave.graphs.base import PropertyGraph
from quadweave.graphs.stored import StoredGraph
from quadweave.operators.scans import unvalidated_tables
from quadweave.plans.joins import join
from quadweave.sources.quads import TRIPLE, decode_quads, is_in_graph
from quadweave.streaming.edges import HUB_SALTS, LABEL_SALTS
from quadweave.streaming.feeds import (
    FILES_PER_BATCH,
    deduplicate_stream,
    start_append_query,
)
from quadweave.streaming.waiting import once_declared, once_known
from quadweave.vocabulary import (
    RDF_TYPE,
    RDF_VALUE,
    SEE_ALSO,
    SUB_CLASS_OF,
    SUB_PROPERTY_OF,
    VARIABLES_CLASS,
    Role,
)

# `role` is a declared role, the predicate of a link triple, or `VARIABLES_CLASS`. Only completed
# rows have a `target`: the destination vertex of an edge, or the value of a list entry.
_ROW_SCHEMA = "s string, p string, o string, role string, target string"


class SaltFactors(NamedTuple):
    """Number of salt buckets for rows that join on the same `label`, `vertex` or `element`.

    The lookup side is replicated once per bucket. Only an element's own annotations and link
    triples join on it. These values must not change between runs for the same location.
    """

    label: int = LABEL_SALTS
    vertex: int = HUB_SALTS
    element: int = 1


def _has_role(*roles: Role | str) -> Column:
    return F.col("role").isin(
        [role.term if isinstance(role, Role) else role for role in roles]
    )


def _key(term: Column | str, qualifier: Column | str) -> Column:
    """Combine a term with a qualifier such as its role. A string qualifier is used as a literal."""
    return F.concat_ws(" ", term, F.lit(qualifier))


def _roles(triples: DataFrame, salts: SaltFactors) -> DataFrame:
    p, is_type = F.col("p"), F.col("p") == RDF_TYPE
    join_keys = F.array(
        _key(terms.iri("p"), SUB_PROPERTY_OF), F.when(is_type, _key("o", SUB_CLASS_OF))
    )
    keyed_df = triples.withColumn("name", F.explode(F.array_compact(join_keys)))
    declarations = StoredGraph(triples, has_repeats=False).declarations
    role_lookup = (
        declarations.select(_key("s", p), "o").toDF("key", "role").dropDuplicates()
    )
    declared_df = once_declared(keyed_df, "name", role_lookup, salts.label).drop("name")

    is_variable_holder = is_type & (F.col("o") == f"<{VARIABLES_CLASS}>")
    builtin_role = F.when(p.isin(SEE_ALSO, RDF_VALUE), p).when(
        is_variable_holder, VARIABLES_CLASS
    )
    builtin_df = triples.withColumn("role", builtin_role).where(F.isnotnull("role"))
    return deduplicate_stream(declared_df.unionByName(builtin_df))


def _owned(roles: DataFrame, multi_edge: bool, salts: SaltFactors) -> DataFrame:
    """Emit triples once their owner has arrived.

    Edge link triples are also joined here, on their object, so vertices are kept in state once.
    """
    is_edge_link = _has_role(SEE_ALSO) & F.lit(multi_edge)
    pending_df = roles.where(
        _has_role(Role.EDGE, Role.VERTEX_PROPERTY, Role.VARIABLE) | is_edge_link
    )
    required_role = F.when(_has_role(Role.VARIABLE), VARIABLES_CLASS).otherwise(
        Role.VERTEX.term
    )
    join_key = _key(
        F.when(is_edge_link, F.col("o")).otherwise(F.col("s")), required_role
    )
    owner_keys = roles.where(_has_role(Role.VERTEX, VARIABLES_CLASS)).select(
        _key("s", F.col("role"))
    )
    return once_known(
        pending_df, join_key, owner_keys.toDF("key").distinct(), salts.vertex
    )


def _resolve_elements(
    roles: DataFrame, owned: DataFrame, multi_edge: bool, salts: SaltFactors
) -> DataFrame:
    is_edge = _has_role(Role.EDGE)
    may_have_node = _has_role(Role.VERTEX_PROPERTY) | (is_edge & F.lit(multi_edge))
    link_key = _key("o", F.when(is_edge, SEE_ALSO).otherwise(RDF_VALUE))
    pending_df = owned.where(may_have_node & ~terms.is_literal("o"))
    links = owned.where(_has_role(SEE_ALSO)).union(roles.where(_has_role(RDF_VALUE)))
    links = links.select(_key("s", F.col("role")), "o").toDF("key", "target")
    # A generated UUID node belongs to one element, while any other resource may be shared by many.
    node_salts = F.when(terms.is_uuid("key"), salts.element).otherwise(salts.vertex)
    resolved_df = once_known(pending_df, link_key, links, node_salts)
    if multi_edge:
        return resolved_df
    vertices = roles.where(_has_role(Role.VERTEX)).selectExpr("s AS key").distinct()
    edges = once_known(owned.where(is_edge), F.col("o"), vertices, salts.vertex)
    return resolved_df.unionByName(edges.withColumn("target", F.col("o")))


def _annotations(
    roles: DataFrame, owned: DataFrame, completed: DataFrame, salts: SaltFactors
) -> DataFrame:
    def get_owner_keys(
        df: DataFrame, owner_role: Role, annotation_role: Role
    ) -> DataFrame:
        return df.where(_has_role(owner_role)).select(
            _key(terms.quoted(), annotation_role.term)
        )

    edge_keys = get_owner_keys(completed, Role.EDGE, Role.EDGE_PROPERTY)
    owner_keys = edge_keys.union(
        get_owner_keys(owned, Role.VERTEX_PROPERTY, Role.META_PROPERTY)
    )
    pending_df = roles.where(_has_role(Role.EDGE_PROPERTY, Role.META_PROPERTY))
    join_key = _key("s", F.col("role"))
    return once_known(
        pending_df, join_key, deduplicate_stream(owner_keys.toDF("key")), salts.element
    )


def project_graph(
    quads: DataFrame,
    location: str,
    config: GraphConfig,
    interval: str | None = None,
    salts: SaltFactors = SaltFactors(),
) -> list[StreamingQuery]:
    """Maintain the `StreamedGraph` at `location` from a stream of quads table rows.

    With an `interval`, all four queries keep running; see `feeds.await_any_and_stop_all`. Without
    one, each processes all available data before the next starts, and all have terminated on
    return. Triples are deduplicated, and processing is exactly-once across restarts.
    """

    def read_stage(stage: str) -> DataFrame:
        reader = quads.sparkSession.readStream.option(
            "maxFilesPerTrigger", FILES_PER_BATCH
        )
        return reader.schema(_ROW_SCHEMA).parquet(f"{location}/{stage}").drop("target")

    def run_stage(stage: str, df: DataFrame) -> DataFrame:
        queries.append(start_append_query(df, location, stage, interval))
        if interval is None:
            queries[-1].awaitTermination()
        return read_stage(stage)

    queries = []
    roles = run_stage(
        "roles",
        _roles(decode_quads(quads.where(is_in_graph(config.graph))).drop("g"), salts),
    )
    owned = run_stage("owned", _owned(roles, config.multi_edge, salts))
    completed = run_stage(
        "completed", _resolve_elements(roles, owned, config.multi_edge, salts)
    )
    run_stage("annotations", _annotations(roles, owned, completed, salts))
    return queries


class StreamedGraph(PropertyGraph):
    """The elements that `project_graph` has emitted so far, readable by traversals and lookups.

    An element's endpoints or owner are always present. Elements are never removed, but a property
    whose value is a resource becomes a list entry when that resource gets an rdf:value.
    """

    def __init__(self, spark: SparkSession, location: str, config: GraphConfig):
        # List downstream stages first, so the upstream rows they depend on are always included.
        self._annotations, completed, owned, roles = [
            spark.read.schema(_ROW_SCHEMA).parquet(f"{location}/{stage}")
            for stage in ("annotations", "completed", "owned", "roles")
        ]
        self.naming = config.namespaces
        self.value_types = config.value_types
        self.labels = roles.where(_has_role(Role.VERTEX)).selectExpr(
            "s AS vertex", "o AS label"
        )
        edges = completed.where(_has_role(Role.EDGE)).select(
            terms.quoted(), *TRIPLE, "target"
        )
        self.edges = edges.toDF("edge", "src", "label", "node", "dst")

        is_property = _has_role(Role.VERTEX_PROPERTY)
        properties = owned.where(is_property).select(TRIPLE)
        list_entries = completed.where(is_property)
        columns = (
            terms.quoted(),
            *TRIPLE,
            F.coalesce("target", "o"),
            F.isnotnull("target"),
        )
        column_names = "property", "vertex", "key", "node", "value", "is_list"
        joined_df = join(properties, list_entries, TRIPLE, "left")
        self.vertex_properties = joined_df.select(*columns).toDF(*column_names)

        self.edge_properties = self.keyed_values(Role.EDGE_PROPERTY, "edge")
        self.meta_properties = self.keyed_values(Role.META_PROPERTY, "property")
        variables = owned.where(_has_role(Role.VARIABLE))
        self.variables = variables.select(TRIPLE).toDF("holder", "key", "value")

    def keyed_values(self, role: Role, owner_col: str) -> DataFrame:
        """Return edge properties or meta-properties as (`owner_col`, key, value)."""
        return (
            self._annotations.where(_has_role(role))
            .select(TRIPLE)
            .toDF(owner_col, "key", "value")
        )

    def element_tables(self) -> dict[str, DataFrame]:
        """Return the six tables of `scans.element_tables`. The stream already validated owners."""
        return unvalidated_tables(self)
