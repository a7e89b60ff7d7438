"""The common property graph interface, independent of the underlying storage."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.functions import values
from quadweave.functions.columns import ColumnOrName
from quadweave.plans.joins import semi_join
from quadweave.vocabulary import Role


class NameCodec(Protocol):
    """Converts ids, labels and keys between their user-facing and stored forms."""

    def encode_vertex(self, vertex_id: ColumnOrName) -> Column: ...

    def decode_vertex(self, vertex: ColumnOrName) -> Column: ...

    def encode(self, role: Role, name: ColumnOrName) -> Column: ...

    def decode(self, role: Role, stored_name: ColumnOrName) -> Column: ...


class PropertyGraph:
    """A graph exposed as lazy, duplicate-free DataFrames with at least these columns:

        labels             vertex, label
        edges              edge, src, label, dst
        vertex_properties  property, vertex, key, value, is_list
        edge_properties    edge, key, value
        meta_properties    property, key, value

    Values are term text. Vertices, labels and keys stay in their stored form, because distinct
    stored values can decode to the same name. `naming` decodes them for output.
    """

    naming: NameCodec
    labels: DataFrame
    edges: DataFrame
    vertex_properties: DataFrame
    edge_properties: DataFrame
    meta_properties: DataFrame

    # Extra join key columns, present in every DataFrame when they contain multiple graphs.
    scope: tuple[str, ...] = ()
    # Default value type per property key, used unless the caller specifies one.
    value_types: Mapping[str, str] = {}

    @cached_property
    def vertices(self) -> DataFrame:
        """One row per distinct `vertex`, regardless of how many labels it has."""
        return self.labels.select(*self.scope, "vertex").distinct()

    @property
    def edge_candidates(self) -> DataFrame:
        """The edges, possibly including dangling ones, for callers that join on the endpoints."""
        return self.edges

    def is_named(self, role: Role, stored_name: Column, *names: str) -> Column:
        """Return whether a stored label or key is in `names`. Always true if `names` is empty."""
        if not names:
            return F.lit(True)
        return stored_name.isin(
            [self.naming.encode(role, F.lit(name)) for name in names]
        )

    def around(self, element_ids: DataFrame) -> "PropertyGraph":
        """Return a pruned view for a small set of elements if one is available, otherwise `self`.

        `element_ids` has a single column of ids. The view is cheaper to read and contains all
        labels, properties and outgoing edges of those elements. Other data may be missing.
        """
        return self

    def towards(self, targets: DataFrame) -> "PropertyGraph":
        """Return a pruned view like `around`, for reverse lookups of a few vertices or values.

        The view contains all edges whose destination is in `targets` and all vertex properties
        whose value is in `targets`. Other data may be missing.
        """
        return self

    def annotation_candidates(self, role: Role) -> DataFrame:
        """Return edge or meta-properties as (owner, key, value), possibly including hidden ones."""
        if role is Role.EDGE_PROPERTY:
            return self.edge_properties.selectExpr("edge AS owner", "key", "value")
        return self.meta_properties.selectExpr("property AS owner", "key", "value")

    def labelled(self, *labels: str) -> DataFrame:
        """Return the distinct vertices that have any of `labels`."""
        matching_labels = self.labels.where(
            self.is_named(Role.VERTEX, F.col("label"), *labels)
        )
        return matching_labels.select(*self.scope, "vertex").distinct()

    def edges_labelled(self, *labels: str) -> DataFrame:
        """Return the edges whose label is in `labels`."""
        return self.edges.where(self.is_named(Role.EDGE, F.col("label"), *labels))

    def links(
        self, label: str, source: str | None = None, target: str | None = None
    ) -> DataFrame:
        """Return distinct (src, dst) pairs for `label`, optionally filtered by endpoint label."""
        matching_edges = self.edge_candidates.where(
            self.is_named(Role.EDGE, F.col("label"), label)
        )
        links = matching_edges.select(*self.scope, "src", "dst").distinct()
        for endpoint, endpoint_label in (("src", source), ("dst", target)):
            vertices = (
                self.vertices
                if endpoint_label is None
                else self.labelled(endpoint_label)
            )
            links = semi_join(
                links,
                vertices.withColumnRenamed("vertex", endpoint),
                [*self.scope, endpoint],
            )
        return links

    def meta_properties_of(self, *keys: str) -> DataFrame:
        """The meta-properties of the vertex properties with one of `keys`."""
        return semi_join(
            self.meta_properties, self.properties(*keys), [*self.scope, "property"]
        )

    def properties(self, *keys: str) -> DataFrame:
        """Return the vertex properties whose key is in `keys`."""
        matches_key = self.is_named(Role.VERTEX_PROPERTY, F.col("key"), *keys)
        return self.vertex_properties.where(matches_key)

    def values(self, key: str, reading: str | None = None) -> DataFrame:
        """Return (vertex, value) for each `key` property that parses as type `reading`.

        The type defaults to the key's entry in `value_types`, or else to text.
        """
        typed_value = values.read_as(
            "value", reading or self.value_types.get(key, "text")
        ).alias("value")
        return (
            self.properties(key)
            .select(*self.scope, "vertex", typed_value)
            .dropna(subset="value")
        )

    def flagged(self, key: str) -> DataFrame:
        """Return the `vertex` of each `key` property whose value is boolean true."""
        return self.values(key, "boolean").where("value").drop("value")

    def among_vertices(self, df: DataFrame, *columns: str) -> DataFrame:
        """Filter `df` to the rows where each of `columns` references a vertex of this graph."""
        for col_name in columns:
            vertices = self.vertices.withColumnRenamed("vertex", col_name)
            df = semi_join(df, vertices, [*self.scope, col_name])
        return df


def within(df: DataFrame, vertices: DataFrame, *columns: str) -> DataFrame:
    """Filter `df` to the rows where each of `columns` matches a `vertex` in `vertices`."""
    for col_name in columns:
        df = semi_join(df, vertices.select(F.col("vertex").alias(col_name)), col_name)
    return df


def to_incidence_rows(
    edges: DataFrame, sides: Sequence[str] = ("out", "in")
) -> DataFrame:
    """Unpivot edges to one row per `side` (out or in), with endpoints `vertex` and `other`."""
    stack_args = {"out": "'out', src, dst", "in": "'in', dst, src"}
    stack_expr = f"stack({len(sides)}, {', '.join(stack_args[side] for side in sides)})"
    return edges.selectExpr("*", f"{stack_expr} AS (side, vertex, other)").drop(
        "src", "dst"
    )
