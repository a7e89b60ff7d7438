"""Subgraphs and materialized copies of a stored graph, used to avoid repeated scans of the store.

A copy holds deduplicated triples as term text, clustered by predicate, so reading one element type
needs no shuffle and skips the other types.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.functions import terms
from quadweave.functions.columns import ColumnOrName
from quadweave.graphs.stored import StoredGraph
from quadweave.plans.joins import pick, semi_join
from quadweave.plans.scratch import GrowingTable, materialize
from quadweave.plans.seeking import collect_seek_keys
from quadweave.sources.quads import TRIPLE, TripleFilter
from quadweave.vocabulary import (
    RDF_TYPE,
    RDF_VALUE,
    SEE_ALSO,
    STORAGE_PREDICATES,
    SUB_CLASS_OF,
    SUB_PROPERTY_OF,
    Role,
)


def _sort_by_predicate(triples: DataFrame) -> DataFrame:
    return triples.sortWithinPartitions(F.xxhash64("p"))


def materialize_graph(graph: StoredGraph) -> StoredGraph:
    """Materialize a copy of the entire graph."""
    return graph.over(materialize(_sort_by_predicate(graph.all_triples())))


def materialize_for_full_scan(graph: StoredGraph) -> StoredGraph:
    """Materialize the graph unless it comes from a compacted store, where a copy adds nothing."""
    return materialize_graph(graph) if graph.has_repeats else graph


def extract_by_names(
    graph: StoredGraph, names: Mapping[Role, Sequence[str]]
) -> StoredGraph:
    """Materialize all vertices and the given labels and keys in a single scan."""
    predicates = [
        graph.naming.encode(role, F.lit(name)) for role in names for name in names[role]
    ]
    return materialize_graph(
        graph.over(
            graph.triples.where(F.col("p").isin(*STORAGE_PREDICATES, *predicates))
        )
    )


def subject_lookup_key(term: ColumnOrName) -> Column:
    """Return a join key shared by a resource and the ids of all triples with it as subject."""
    return F.ltrim(F.substring_index(term, " ", 1), F.lit("<")).alias("anchor")


def _select_related_triples(graph: StoredGraph, lookup_terms: DataFrame) -> DataFrame:
    """Return a superset of the triples and annotations of each `term` (for an id, its subject)."""
    if graph.seek is None:
        return graph.triples
    head = terms.head("term")
    subject = F.when(terms.is_quoted("term"), F.substr(head, F.lit(3))).otherwise(head)
    # Annotation lookups use range predicates, which make a much longer filter than as many ids.
    candidate_keys = F.explode(F.array(subject, F.concat(F.lit("<<"), subject)))
    seek_keys = collect_seek_keys(lookup_terms.select(candidate_keys), share=0.25)
    return graph.triples if seek_keys is None else graph.seek(TripleFilter(seek_keys))


def extract_write_scope(graph: StoredGraph, targets: DataFrame) -> StoredGraph:
    """Extract the subgraph that writes to the vertices or element ids in `term` can read or modify.

    It contains the declarations, the triples of the affected vertices with their annotations and
    secondary triples, and the types of their edges' destinations. Its size scales with the writes
    rather than the store, which is only scanned. For a few terms, lookups replace the full scan.
    """
    p = F.col("p")
    is_type = p == RDF_TYPE
    is_secondary = p.isin(SEE_ALSO, RDF_VALUE)
    is_schema = p.isin(SUB_CLASS_OF, SUB_PROPERTY_OF)

    def lookup_triples(condition: Column, subjects: DataFrame) -> DataFrame:
        triples = (
            _select_related_triples(graph, subjects)
            .where(condition)
            .withColumn("anchor", subject_lookup_key("s"))
        )
        matched = pick(triples, subjects.select(subject_lookup_key("term")), "anchor")
        return _sort_by_predicate(matched.select(TRIPLE))

    def union_targets_with_objects(df: DataFrame) -> DataFrame:
        return targets.union(df.where(~terms.is_literal("o")).select("o"))

    scope_table = GrowingTable()
    direct_triples = scope_table.add(
        lookup_triples(~(is_type | is_secondary | is_schema), targets)
    )
    schema_triples = graph.triples.where(is_schema)
    secondary_triples = scope_table.add(
        lookup_triples(is_secondary, union_targets_with_objects(direct_triples)).union(
            schema_triples
        )
    )
    scope_table.add(
        lookup_triples(
            is_type,
            union_targets_with_objects(
                secondary_triples if graph.config.multi_edge else direct_triples
            ),
        )
    )
    return graph.over(scope_table.read())


class FilteredGraph(StoredGraph):
    """A view with all vertices, but only the edges and vertex properties that match `wanted`.

    `wanted` has either an `id` column or a subset of the s and p columns of an element's base
    triple. The filter is applied before other joins, and pushed down to the scan if it is small.
    """

    def __init__(self, whole: StoredGraph, wanted: DataFrame):
        super().__init__(whole.triples, whole.config, has_repeats=False)
        self._whole = whole
        self._wanted = wanted

    def with_role(self, role: Role) -> DataFrame:
        triples = self._whole.with_role(role)
        filter_keys = self._wanted
        if role in (Role.EDGE, Role.VERTEX_PROPERTY):
            triples_with_ids = triples.withColumn("id", terms.quoted())
            return semi_join(triples_with_ids, filter_keys, filter_keys.columns).drop(
                "id"
            )
        if (
            role in (Role.EDGE_PROPERTY, Role.META_PROPERTY)
            and "id" in filter_keys.columns
        ):
            return semi_join(triples, filter_keys.selectExpr("id AS s"), "s")
        return triples
