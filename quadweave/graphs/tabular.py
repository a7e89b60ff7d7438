"""A property graph backed by three relational tables, as exported by other graph systems.

    vertices     vertex_id, vertex_label
    edges        edge_id, src, edge_label, dst, and any edge property columns
    properties   prop_id, vertex_id, prop_key, value_type, value_text, is_list, meta

Rows with the same `edge_id` or `prop_id` must be exact duplicates. Both ids may have any orderable
type, and they also define write order. Edge properties are either typed columns or entries of a
key-value array in a `properties` column. A row is valid if it passes all checks in this module.
"""

from __future__ import annotations

import functools
from functools import cached_property
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from quadweave.functions import names, pairs, values
from quadweave.functions.columns import ColumnOrName, column, is_true
from quadweave.graphs.base import NameCodec, PropertyGraph
from quadweave.plans.frames import distinct_rows, union_all
from quadweave.plans.joins import (
    anti_join,
    deduplicate_wide_rows,
    bloom_mark_join,
    mark_join,
    bloom_anti_join,
)
from quadweave.plans.scratch import materialize
from quadweave.sources.tables import read_table
from quadweave.vocabulary import DEFAULT_VERTEX_LABEL, Role

TABLE_NAMES = ("graph_vertices", "graph_edges", "graph_properties")
_EDGE_COLUMNS = ("edge_id", "src", "edge_label", "dst")
_EDGE_PROPERTIES_COLUMN = "properties"


class _IdentityNameCodec:
    """Pass-through codec, since tables store ids, labels and keys unencoded."""

    def encode_vertex(self, vertex_id: ColumnOrName) -> Column:
        return column(vertex_id).cast("string")

    def decode_vertex(self, vertex: ColumnOrName) -> Column:
        return column(vertex)

    def encode(self, role: Role, name: ColumnOrName) -> Column:
        return column(name)

    def decode(self, role: Role, stored: ColumnOrName) -> Column:
        return column(stored)


def _vertex_label() -> Column:
    return F.coalesce("vertex_label", F.lit(DEFAULT_VERTEX_LABEL))


def _property_validation_checks() -> dict[str, Column]:
    return {
        "bad_key": ~names.is_legal("prop_key"),
        "null_value": F.isnull("value_text"),
        "bad_meta": pairs.has_illegal_key("meta") | pairs.has_null_value("meta"),
    }


def _property_id() -> Column:
    return F.struct("vertex", "key", "value", "entry").alias("property")


class TableGraph(PropertyGraph):
    """A property graph built from the valid rows of the three tables.

    An edge is identified by its `edge_id`. A property is identified by a struct of its vertex, key
    and value, plus its `prop_id` as `entry` if it is a list entry. Equal set values are therefore
    deduplicated into one property.
    """

    naming = _IdentityNameCodec()

    def __init__(
        self,
        vertex_rows: DataFrame,
        edge_rows: DataFrame,
        property_rows: DataFrame,
        has_duplicate_edges: bool = True,
    ):
        self.has_edge_copies = has_duplicate_edges
        self.vertex_rows = vertex_rows
        self.edge_rows = edge_rows
        self.property_rows = property_rows

    @classmethod
    def read(cls, spark: SparkSession, directory: str) -> TableGraph:
        """Read the three tables from a directory. NaN and infinite weights are treated as null."""
        vertices, edges, properties = (
            read_table(spark, directory, name) for name in TABLE_NAMES
        )
        return cls(
            vertices, edges.withColumn("weight", values.finite("weight")), properties
        )

    def _without_copies(self, rows: DataFrame) -> DataFrame:
        return rows.distinct()

    def _without_edge_copies(self, rows: DataFrame) -> DataFrame:
        return rows.distinct()

    @cached_property
    def _label_rows(self) -> DataFrame:
        rows = self.vertex_rows.select(
            F.col("vertex_id").alias("vertex"), _vertex_label().alias("label")
        )
        return rows.where(names.is_legal("label"))

    @cached_property
    def labels(self) -> DataFrame:
        return self._label_rows.distinct()

    @cached_property
    def _legal_edge_rows(self) -> DataFrame:
        return self.edge_rows.where(names.is_legal("edge_label"))

    @cached_property
    def counting_edge_rows(self) -> DataFrame:
        """The valid edge rows, with their original columns and any duplicates."""
        return self.among_vertices(self._legal_edge_rows, "src", "dst")

    @cached_property
    def counting_property_rows(self) -> DataFrame:
        """The valid property rows, with their original columns and any duplicates."""
        is_well_formed = ~functools.reduce(or_, _property_validation_checks().values())
        return self.among_vertices(
            self.property_rows.where(is_well_formed), "vertex_id"
        )

    @cached_property
    def edges(self) -> DataFrame:
        """The edges, with their property columns packed into a `cells` struct."""
        property_cols = [
            name for name in self.edge_rows.columns if name not in _EDGE_COLUMNS
        ]
        rows = self._legal_edge_rows
        rows = self._without_edge_copies(rows) if self.has_edge_copies else rows
        return self.among_vertices(rows, "src", "dst").select(
            F.col("edge_id").alias("edge"),
            "src",
            F.col("edge_label").alias("label"),
            "dst",
            *([F.struct(*property_cols).alias("cells")] if property_cols else []),
        )

    def candidates_with(self, *property_cols: str) -> DataFrame:
        """Return `edge_candidates` with the given raw property columns, pruning all others."""
        columns = (
            "edge_id AS edge",
            "src",
            "edge_label AS label",
            "dst",
            *property_cols,
        )
        return self._legal_edge_rows.selectExpr(*columns).distinct()

    @cached_property
    def edge_candidates(self) -> DataFrame:
        return self.candidates_with()

    def edges_labelled(self, *labels: str) -> DataFrame:
        matching_edges = self.edge_candidates.where(
            self.is_named(Role.EDGE, F.col("label"), *labels)
        )
        return self.among_vertices(matching_edges, "src", "dst")

    def meta_properties_of(self, *keys: str) -> DataFrame:
        matches_key = self.is_named(Role.VERTEX_PROPERTY, F.col("property.key"), *keys)
        return self.meta_properties.where(matches_key)

    @cached_property
    def edge_properties(self) -> DataFrame:
        return explode_edge_properties(self.edges)

    @cached_property
    def _property_writes(self) -> DataFrame:
        return self.counting_property_rows.select(
            F.col("vertex_id").alias("vertex"),
            F.col("prop_key").alias("key"),
            values.value_term("value_type", "value_text").alias("value"),
            F.when(is_true("is_list"), F.col("prop_id")).alias("entry"),
            "prop_id",
            "meta",
        )

    @cached_property
    def vertex_properties(self) -> DataFrame:
        deduplicated = self._without_copies(
            self._property_writes.drop("prop_id", "meta")
        )
        is_list = F.isnotnull("entry").alias("is_list")
        return deduplicated.select(_property_id(), "vertex", "key", "value", is_list)

    @cached_property
    def meta_properties(self) -> DataFrame:
        """The latest meta entry per property and key, ordered by `prop_id` and array position."""
        entries = self._property_writes.select(
            "*", F.posexplode("meta").alias("position", "pair")
        ).withColumn("meta_key", F.col("pair.prop_key"))
        latest_value = F.max_by(
            pairs.value(F.col("pair")), F.struct("prop_id", "position")
        )
        return (
            entries.groupBy("vertex", "key", "value", "entry", "meta_key")
            .agg(latest_value.alias("meta_value"))
            .select(_property_id(), "meta_key", "meta_value")
            .toDF("property", "key", "value")
        )

    def _with_known(self, rows: DataFrame, col_name: str) -> DataFrame:
        vertices = self.vertices.withColumnRenamed("vertex", col_name)
        return mark_join(rows, vertices, col_name, f"{col_name}_known")

    def rejected_rows(self) -> DataFrame:
        """Return (table_name, row_key, problems, row as JSON) for each invalid row."""
        vertex_checks = {"bad_label": ~names.is_legal(_vertex_label())}
        edge_checks = {
            "bad_label": ~names.is_legal("edge_label"),
            "dangling_source": ~F.col("src_known"),
            "dangling_target": ~F.col("dst_known"),
        }
        property_checks = {
            "unknown_vertex": ~F.col("vertex_id_known"),
            **_property_validation_checks(),
        }
        edges = self._with_known(self._with_known(self.edge_rows, "src"), "dst")
        properties = self._with_known(self.property_rows, "vertex_id")
        return union_all(
            _get_rejected_rows(
                "graph_vertices",
                self.vertex_rows,
                self.vertex_rows.columns,
                vertex_checks,
            ),
            _get_rejected_rows(
                "graph_edges", edges, self.edge_rows.columns, edge_checks
            ),
            _get_rejected_rows(
                "graph_properties",
                properties,
                self.property_rows.columns,
                property_checks,
            ),
        )

    def problems(self) -> DataFrame:
        """Return (table_name, row_key, problem, n) for rows a load would reject or deduplicate."""
        violations = self.rejected_rows().select(
            "table_name",
            "row_key",
            F.explode("problems").alias("problem"),
            F.lit(1).alias("n"),
        )
        duplicate_counts = (
            self._label_rows.groupBy("vertex", "label")
            .count()
            .where(F.col("count") > 1)
        )
        duplicates = duplicate_counts.select(
            F.lit("graph_vertices"), "vertex", F.lit("duplicate_vertex"), "count"
        )
        by_problem = violations.union(duplicates).groupBy(
            "table_name", "row_key", "problem"
        )
        return by_problem.agg(F.sum("n").alias("n"))


class ValidatedTableGraph(TableGraph):
    """A table graph for full-scan jobs that checks referential integrity once, up front.

    Only the ids with no matching vertex are materialized. Either those ids or a Bloom filter of
    them is broadcast, so valid rows pass each check without a shuffle. Ids that do not appear in
    the graph's own tables are not validated.
    """

    def __init__(self, graph: TableGraph):
        tables = graph.vertex_rows, graph.edge_rows, graph.property_rows
        super().__init__(*tables, graph.has_edge_copies)
        endpoints = self.edge_rows.select(
            F.explode(F.array("src", "dst")).alias("vertex")
        )
        referenced_ids = (
            endpoints.union(self.property_rows.select("vertex_id")).dropna().distinct()
        )
        self._unknown = materialize(anti_join(referenced_ids, self.vertices, "vertex"))

    def _without_copies(self, rows: DataFrame) -> DataFrame:
        return distinct_rows(rows)

    def _without_edge_copies(self, rows: DataFrame) -> DataFrame:
        return deduplicate_wide_rows(rows, "edge_id")

    def among_vertices(self, rows: DataFrame, *columns: str) -> DataFrame:
        for col_name in columns:
            rows = bloom_anti_join(
                rows.where(F.isnotnull(col_name)),
                self._unknown.toDF(col_name),
                col_name,
            )
        return rows

    def _with_known(self, rows: DataFrame, col_name: str) -> DataFrame:
        flag_col = f"{col_name}_known"
        flagged = bloom_mark_join(
            rows, self._unknown.toDF(col_name), col_name, flag_col
        )
        return flagged.withColumn(flag_col, F.isnotnull(col_name) & ~F.col(flag_col))


def _get_rejected_rows(
    table_name: str, rows: DataFrame, columns: list[str], checks: dict[str, Column]
) -> DataFrame:
    key_col = dict(zip(TABLE_NAMES, ("vertex_id", "edge_id", "prop_id")))[table_name]
    failed_checks = F.array(
        *[F.when(is_violated, name) for name, is_violated in checks.items()]
    )
    return rows.where(functools.reduce(or_, checks.values())).select(
        F.lit(table_name).alias("table_name"),
        F.col(key_col).cast("string").alias("row_key"),
        F.array_compact(failed_checks).alias("problems"),
        F.to_json(F.struct(*columns)).alias("row"),
    )


def _get_edge_property_fields(edges: DataFrame) -> tuple[list[StructField], bool]:
    """Return the typed fields of the `cells` struct and whether it also has a key-value array."""
    fields = edges.schema["cells"].dataType.fields if "cells" in edges.columns else []
    typed_fields = [field for field in fields if field.name != _EDGE_PROPERTIES_COLUMN]
    return typed_fields, len(typed_fields) < len(fields)


def with_edge_entries(edges: DataFrame, codec: NameCodec) -> DataFrame:
    """Replace the `cells` struct with an `entries` array, where null fields have null values."""
    typed_fields, has_properties_array = _get_edge_property_fields(edges)
    cells = F.col("cells")
    encode = functools.partial(codec.encode, Role.EDGE_PROPERTY)
    entries = [
        pairs.make_entry(
            encode(F.lit(field.name)),
            values.to_typed_literal(cells[field.name], field.dataType),
        )
        for field in typed_fields
    ]
    result = edges.withColumn("entries", F.array(*entries).cast(pairs.ENTRIES_TYPE))
    if has_properties_array:
        extra_entries = pairs.to_entries(cells[_EDGE_PROPERTIES_COLUMN], encode)
        result = result.withColumn("entries", F.concat("entries", extra_entries))
        result = result.withColumn("entries", pairs.deduplicate_by_key("entries"))
    return result.drop("cells")


def explode_edge_properties(
    edges: DataFrame, codec: NameCodec = TableGraph.naming
) -> DataFrame:
    """Explode `cells` into one (key, value) row per non-null property, keeping other columns."""
    rows = with_edge_entries(edges, codec).select("*", F.inline_outer("entries"))
    return rows.drop("entries").dropna(subset="value")


def get_edge_property_keys(edges: DataFrame) -> DataFrame:
    """Return each distinct property `key` set on any edge, without serializing the values."""
    typed_fields, has_properties_array = _get_edge_property_fields(edges)
    cells = F.col("cells")
    keys = F.array(
        *[F.when(cells[field.name].isNotNull(), field.name) for field in typed_fields]
    )
    if has_properties_array:
        keys = F.concat(
            keys, F.coalesce(cells[_EDGE_PROPERTIES_COLUMN]["prop_key"], F.array())
        )
    return (
        edges.select(F.explode(keys.cast("array<string>")).alias("key"))
        .dropna()
        .distinct()
    )
