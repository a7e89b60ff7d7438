"""Incrementally refresh the published element tables for all graphs in a store.

Every element is derived from one *base triple*. An element can only be inserted or deleted if that
triple changed, if its class or predicate declaration was added or removed, or if a dependency
changed: an endpoint vertex, its intermediate node or its owner. Only the affected triples are
reprojected, in three stages: first labels, then edges, vertex properties and variables, and
finally annotations.
"""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.config import StoreConfig
from quadweave.functions import terms
from quadweave.graphs.stored import GraphFamily
from quadweave.jobs.export import export_element_tables
from quadweave.operators import scans
from quadweave.plans.frames import difference, union_all
from quadweave.plans.joins import (
    join,
    bloom_anti_join,
    pick,
    bloom_prefilter,
    semi_join,
)
from quadweave.plans.scratch import materialize, materialize_all
from quadweave.sources.quads import TRIPLE, with_graph_join_key, named_by_graph
from quadweave.sources.snapshots import Snapshot
from quadweave.store import QuadStore
from quadweave.vocabulary import (
    RDF_TYPE,
    RDF_VALUE,
    SEE_ALSO,
    SUB_CLASS_OF,
    SUB_PROPERTY_OF,
    VARIABLES_CLASS,
    Role,
)

CHANGES_TABLE = "element_changes"

# Table name -> (element kind, element id column, value expression).
_ELEMENT_SPECS_BY_TABLE = {
    "vertices": ("vertex", "resource", "string(null)"),
    "edges": ("edge", "edge_id", "dst"),
    "vertex_properties": ("vertex_property", "property_id", "value"),
    "variables": ("variable", "holder", "value"),
    "edge_properties": ("edge_property", "edge_id", "value"),
    "meta_properties": ("meta_property", "property_id", "value"),
}
_ROLES_BY_TABLE = {
    "vertices": Role.VERTEX,
    "edges": Role.EDGE,
    "vertex_properties": Role.VERTEX_PROPERTY,
    "variables": Role.VARIABLE,
    "edge_properties": Role.EDGE_PROPERTY,
    "meta_properties": Role.META_PROPERTY,
}
_BASE_TRIPLE_KEY = ["graph", "triple"]


def _base_triple(table: str) -> Column:
    """Return the quoted base triple for each row of an element table."""
    _, id_col, value_expr = _ELEMENT_SPECS_BY_TABLE[table]
    if table in ("edges", "vertex_properties"):
        return F.col(id_col)
    if table == "vertices":
        return terms.quoted(id_col, F.lit(RDF_TYPE), "name_term")
    return terms.quoted(id_col, terms.iri_of("name_term"), value_expr)


def _split_deletes_and_inserts(df: DataFrame) -> list[DataFrame]:
    return [
        df.where(F.col("change") == op).drop("change") for op in ("delete", "insert")
    ]


class _GraphSubset(GraphFamily):
    """The elements of `whole` whose base triple is in `triples`, validated against `vertices`.

    Triples whose role is not in `roles` are ignored.
    """

    def __init__(
        self,
        whole: GraphFamily,
        triples: DataFrame,
        vertices: DataFrame,
        roles: Collection[Role],
    ):
        super().__init__(named_by_graph(triples), whole.layouts, has_repeats=False)
        self._whole, self._roles = whole, roles
        self.vertices = with_graph_join_key(vertices).selectExpr(
            "graph", "resource AS vertex"
        )
        self.variable_holders = whole.variable_holders

    def with_role(self, role: Role) -> DataFrame:
        return self._whole.having_role(
            self.triples.where(F.lit(role in self._roles)), role
        )

    def among_vertices(self, df: DataFrame, *columns: str) -> DataFrame:
        valid_df = df = materialize(df)
        for column in columns:
            vertices = self.vertices.withColumnRenamed("vertex", column)
            join_keys = ["graph", column]
            valid_df = semi_join(valid_df, pick(vertices, df, join_keys), join_keys)
        return valid_df

    def _on_own_nodes(self, node_df: DataFrame) -> DataFrame:
        return pick(
            node_df, self.triples.withColumnRenamed("o", "node"), ["graph", "node"]
        )

    @cached_property
    def edge_targets(self) -> DataFrame:
        return self._on_own_nodes(self._whole.edge_targets)

    @cached_property
    def list_values(self) -> DataFrame:
        return self._on_own_nodes(self._whole.list_values)


class _IncrementalRefresh:
    """Stages the updates that bring the element tables up to date with `new_graphs`."""

    def __init__(self, tables: Snapshot, new_graphs: GraphFamily, changes: DataFrame):
        self.tables, self.differences = tables, {}
        self._later = new_graphs
        self._changed = materialize(with_graph_join_key(changes))

    def _subjects_of(self, condition: Column) -> DataFrame:
        return self._changed.where(condition).select("graph", "s")

    def _having(self, column: str, keys_df: DataFrame) -> DataFrame:
        """Return the new version's triples whose `column` matches a (graph, term) in `keys_df`."""
        triples = self._later.triples.withColumn("predicate", terms.iri("p"))
        matched = pick(triples, keys_df.toDF("graph", column), ["graph", column])
        return matched.select("graph", *TRIPLE)

    def _project_again(
        self, table_names: Collection[str], *affected_triples: DataFrame
    ) -> None:
        """Reproject the changed triples and the unchanged `affected_triples`; stage the diffs."""
        inserted = self._changed.where("change = 'insert'").drop("change")
        candidates = materialize(union_all(inserted, *affected_triples).distinct())
        deleted = self._changed.where("change = 'delete'")
        dirty_keys = union_all(candidates, deleted).select(
            "graph", terms.quoted().alias("triple")
        )
        roles = [_ROLES_BY_TABLE[name] for name in table_names]
        subset = _GraphSubset(
            self._later, candidates, self.tables.table("vertices"), roles
        )
        recomputed = scans.unvalidated_tables(subset)
        owners = {}
        for table, owner_id in scans.ANNOTATION_TABLES.values():
            subjects = candidates.withColumnRenamed("s", owner_id)
            owners[table] = bloom_prefilter(
                self.tables.table(table), subjects, owner_id
            )
        recomputed = recomputed | scans.validated_annotations(recomputed | owners)
        diffs = {}
        for name in table_names:
            existing = with_graph_join_key(self.tables.table(name)).withColumn(
                "triple", _base_triple(name)
            )
            existing = join(
                bloom_prefilter(existing, dirty_keys, _BASE_TRIPLE_KEY),
                dirty_keys,
                _BASE_TRIPLE_KEY,
                "left_semi",
            )
            diffs[name] = difference(
                named_by_graph(existing).drop("triple"), recomputed[name]
            )
        materialized_diffs = dict(zip(diffs, materialize_all(*diffs.values())))
        self.differences |= materialized_diffs
        self._stage(materialized_diffs)

    def _stage(self, diffs: dict[str, DataFrame]) -> None:
        """Stage the diffs, appending to insert-only tables and rewriting tables with deletes."""
        rewritten, appended = {}, {}
        for name, diff_df in diffs.items():
            deletes, inserts = _split_deletes_and_inserts(diff_df)
            if deletes.isEmpty():
                appended[name] = inserts
                continue
            existing = with_graph_join_key(self.tables.table(name))
            to_delete = with_graph_join_key(deletes)
            retained = bloom_anti_join(
                existing,
                to_delete,
                to_delete.columns,
                by=["graph", _ELEMENT_SPECS_BY_TABLE[name][1]],
            )
            rewritten[name] = named_by_graph(retained).unionByName(inserts)
        self.tables = self.tables.stage(rewritten, appended)

    def run(self) -> None:
        """Stage updates to all six element tables."""
        p = F.col("p")
        old_vertices = self.tables.table("vertices")
        redeclared_terms = self._subjects_of(p.isin(SUB_CLASS_OF, SUB_PROPERTY_OF))
        type_triples = self._having("o", redeclared_terms).where(p == RDF_TYPE)
        redeclared_triples = materialize(
            self._having("predicate", redeclared_terms).union(type_triples)
        )
        self._project_again(["vertices"], redeclared_triples)

        def select_relabeled(vertices: DataFrame) -> DataFrame:
            join_keys = ["graph", "resource"]
            changed = with_graph_join_key(self.differences["vertices"])
            return pick(with_graph_join_key(vertices), changed, join_keys).select(
                join_keys
            )

        vertex_diff = difference(
            *map(select_relabeled, (old_vertices, self.tables.table("vertices")))
        )
        vertex_diff = materialize(vertex_diff.drop("change"))
        holders = self._subjects_of(
            (p == RDF_TYPE) & (F.col("o") == f"<{VARIABLES_CLASS}>")
        )
        edge_nodes = (
            self._having("o", vertex_diff).where(p == SEE_ALSO).select("graph", "s")
        )
        nodes = materialize(
            edge_nodes.union(self._subjects_of(p.isin(SEE_ALSO, RDF_VALUE)))
        )
        incident_triples = self._having("s", vertex_diff.union(holders)), self._having(
            "o", vertex_diff.union(nodes)
        )
        self._project_again(
            ["edges", "vertex_properties", "variables"],
            redeclared_triples,
            *incident_triples,
        )

        owners = [
            with_graph_join_key(self.differences[table]).selectExpr(
                "graph", f"{owner_id} AS s"
            )
            for table, owner_id in scans.ANNOTATION_TABLES.values()
        ]
        self._project_again(
            scans.ANNOTATION_TABLES,
            redeclared_triples,
            self._having("s", union_all(*owners)),
        )

    def report(self) -> DataFrame:
        """Return (g, change, kind, element, name, value) for each inserted or deleted element."""
        reports = []
        for table, diff_df in self.differences.items():
            kind, id_col, value_expr = _ELEMENT_SPECS_BY_TABLE[table]
            projected = diff_df.selectExpr(
                "g", "change", f"'{kind}'", id_col, "name_term", value_expr
            )
            reports.append(
                projected.toDF("g", "change", "kind", "element", "name", "value")
            )
        return difference(*_split_deletes_and_inserts(union_all(*reports))).select(
            reports[0].columns
        )


def _source_version(store: QuadStore) -> list:
    return [store.snapshot.location, store.version]


def publish_tables(store: QuadStore, layouts: StoreConfig, location: str) -> Snapshot:
    """Publish the six element tables for all graphs, recording the source version in the notes."""
    return export_element_tables(
        store.graphs(layouts), location, {"source": _source_version(store)}
    )


def refresh_tables(
    location: str, old_store: QuadStore, new_store: QuadStore, layouts: StoreConfig
) -> Snapshot:
    """Incrementally update the element tables from the `old_store` version to `new_store`.

    All tables are published atomically, together with the `element_changes` table. This is a no-op
    if the tables are already at the new version.
    """
    tables = Snapshot.latest(new_store.snapshot.spark, location)
    if tables.notes.get("source") == _source_version(new_store):
        return tables
    if tables.notes.get("source") != _source_version(old_store):
        raise ValueError(
            f"{location} does not show version {old_store.version} of this store"
        )
    refresh = _IncrementalRefresh(
        tables, new_store.graphs(layouts), new_store.changes_since(old_store)
    )
    refresh.run()
    return refresh.tables.publish(
        {CHANGES_TABLE: refresh.report()}, notes={"source": _source_version(new_store)}
    )
