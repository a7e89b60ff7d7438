"""Conversion between the storage and in-memory representations of quads.

A *quads table* splits each term into columns (g, s, s_kind, p, o, o_kind, o_dt, o_lang). Jobs
work on (g, s, p, o), with s and o as term text. Graph and predicate are bare IRIs in both, so
filters on them are pushed down to the Parquet scan.
"""

import re
from collections.abc import Iterable, Sequence
from itertools import filterfalse
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadweave.functions import terms
from quadweave.functions.columns import reusable
from quadweave.plans.seeking import has_first_word, seek_filter
from quadweave.sources.tables import read_with_table_schema
from quadweave.vocabulary import RDF_TYPE

TRIPLE = ["s", "p", "o"]
QUAD = ["g", *TRIPLE]


@reusable
def _build_object_term() -> Column:
    as_literal = terms.literal("o", "o_dt", "o_lang")
    return F.when(F.col("o_kind") == "literal", as_literal).otherwise(
        terms.resource("o", "o_kind")
    )


def decode_quads(table: DataFrame) -> DataFrame:
    """Convert a quads table to (g, s, p, o) rows without deduplicating."""
    return table.select(
        "g",
        terms.resource("s", "s_kind").alias("s"),
        "p",
        _build_object_term().alias("o"),
    )


def encode_quads(quads: DataFrame) -> DataFrame:
    """Convert (g, s, p, o) rows to the quads table schema."""
    return quads.select(
        "g",
        terms.resource_text("s").alias("s"),
        terms.kind("s").alias("s_kind"),
        "p",
        terms.stored_text("o").alias("o"),
        terms.kind("o").alias("o_kind"),
        terms.datatype("o").alias("o_dt"),
        terms.language("o").alias("o_lang"),
    )


def read_quads(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet quads table as (g, s, p, o)."""
    return decode_quads(read_with_table_schema(spark, path, "quads"))


def is_in_graph(graph: str | None) -> Column:
    """Check whether a row belongs to `graph`, where None means the default graph."""
    return F.isnull("g") if graph is None else F.col("g") == graph


def _is_complete_iri(head: str) -> bool:
    return head.startswith("<") and not head.startswith("<<") and head.endswith(">")


def _strip_term_delimiters(head: str) -> str:
    return head[1:-1] if _is_complete_iri(head) else re.sub(r"\A(<(?!<)|_:)", "", head)


class TripleFilter(NamedTuple):
    """A triple filter that supports predicate pushdown, specified in one of three ways.

    `heads` matches the subject's `terms.head`, `names` matches the term text of the class or
    predicate, and `objects` matches the object's `terms.stored_text`.
    """

    heads: Sequence[str] = ()
    names: Sequence[str] = ()
    objects: Sequence[str] = ()

    def _named(self, classes: Iterable[str]) -> Column:
        predicates = [_strip_term_delimiters(name) for name in self.names]
        return seek_filter("p", predicates) | (
            (F.col("p") == RDF_TYPE) & seek_filter("o", classes)
        )

    def among_triples(self) -> Column:
        """Return the filter condition for triples represented as term text."""
        if self.objects:
            return terms.stored_text("o").isin(list(self.objects))
        iris = filter(_is_complete_iri, self.heads)
        prefixes = filterfalse(_is_complete_iri, self.heads)
        return (
            self._named(self.names) if self.names else seek_filter("s", iris, prefixes)
        )

    def in_table(self, table: DataFrame) -> DataFrame:
        """Filter and decode a quads table, where an IRI and a blank node can have the same text."""
        if self.objects:
            return decode_quads(table.where(seek_filter("o", self.objects)))
        if self.names:
            candidates = decode_quads(
                table.where(self._named(map(_strip_term_delimiters, self.names)))
            )
            return candidates.where(self.among_triples())
        iris = filter(_is_complete_iri, self.heads)
        prefixes = filterfalse(_is_complete_iri, self.heads)
        candidates = decode_quads(
            table.where(
                seek_filter(
                    "s",
                    map(_strip_term_delimiters, iris),
                    map(_strip_term_delimiters, prefixes),
                )
            )
        )
        return candidates.where(has_first_word("s", self.heads))


def assign_graph(triples: DataFrame, graph: str | None) -> DataFrame:
    """Convert triples to quads in the given graph."""
    return triples.select(F.lit(graph).cast("string").alias("g"), *TRIPLE)


def with_graph_join_key(rows: DataFrame) -> DataFrame:
    """Replace `g`, which is null for the default graph, with the non-null join key `graph`."""
    return rows.withColumn("graph", terms.graph_term("g")).drop("g")


def named_by_graph(rows: DataFrame) -> DataFrame:
    """Invert `with_graph_join_key`, restoring `g` as the first column."""
    return rows.select(terms.graph_name("graph").alias("g"), "*").drop("graph")
