"""DataFrame-backed traversal state and the helpers shared by all steps.

Each row represents one or more identical traversers:

    it       current element (a struct) or value (plain, `typed` or nested)
    bulk     number of traversers, so that converging paths are processed only once
    as_*     variables bound by `as_`
    by_*     sort keys
    path     visited elements and values, if path tracking is enabled
    origin   in a sub-traversal, the element it started from
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import Enum
from functools import cached_property
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quadweave.functions.containers import contains_map_type
from quadweave.graphs.base import PropertyGraph
from quadweave.plans.joins import join
from quadweave.plans.ordering import top_per_group
from quadweave.plans.scratch import materialize
from quadweave.traversal import shapes, typed
from quadweave.vocabulary import Role


@dataclass(frozen=True)
class Named:
    """Reference to the element or value bound to `name`, optionally projected with `by`."""

    name: str
    by: By = None


Step = Callable[[Any], Any]
# A selector: a property key or field name, a (name, read type) pair, a `Named` reference, a
# sub-traversal, or None for the current element or value.
By = str | Sequence[str] | Named | Step | None


class TraverserKind(Enum):
    """The kind of object a traverser holds. Each value is the role of its label or key."""

    VERTEX = Role.VERTEX
    EDGE = Role.EDGE
    VERTEX_PROPERTY = Role.VERTEX_PROPERTY
    EDGE_PROPERTY = Role.EDGE_PROPERTY
    META_PROPERTY = Role.META_PROPERTY
    VALUE = None


PROPERTY_KIND_OF = {
    TraverserKind.VERTEX: TraverserKind.VERTEX_PROPERTY,
    TraverserKind.EDGE: TraverserKind.EDGE_PROPERTY,
    TraverserKind.VERTEX_PROPERTY: TraverserKind.META_PROPERTY,
}
PROPERTY_KINDS = tuple(PROPERTY_KIND_OF.values())


def unit_bulk() -> Column:
    """Return the `bulk` column for a single traverser."""
    return F.expr("1L AS bulk")


def with_sortable_column(df: DataFrame, name: str) -> DataFrame:
    """Convert any Spark maps in the given column to sorted arrays of entries."""
    data_type = df.schema[name].dataType
    if not contains_map_type(data_type):
        return df
    return df.withColumn(name, shapes.sortable(F.col(name), data_type))


@dataclass(frozen=True, eq=False)
class TraversalState:
    """Immutable state of a traversal.

    `graph` includes the writes of earlier steps, and `sides` holds their side-effect aggregates.
    `is_narrow` is true while the current elements may be few enough to read with seeks.
    `sacks` lists the bound variables that hold accumulators rather than traversal positions.
    """

    graph: PropertyGraph
    rows: DataFrame
    kind: TraverserKind
    per_label: bool = False
    marks: Mapping[str, TraverserKind] = field(default_factory=dict)
    descending: tuple[bool, ...] = ()
    origins: DataFrame | None = None
    has_moved: bool = False
    has_forked: bool = False
    is_narrow: bool = False
    is_sliced: bool = False
    sides: Mapping[str, TraversalState] = field(default_factory=dict)
    sacks: frozenset[str] = frozenset()

    def _require(self, step_name: str, *kinds: TraverserKind) -> None:
        if self.kind not in kinds:
            expected = " or ".join(kind.name.lower() for kind in kinds)
            raise TypeError(
                f"{step_name} works on a {expected}, not on a {self.kind.name.lower()}"
            )

    def _mark(self, name: str) -> Column:
        if name not in self.marks:
            raise KeyError(
                f"no step was named {name!r}; a sub-traversal needs it in `using`"
            )
        return F.col(f"as_{name}")

    @property
    def _carried(self) -> list[str]:
        return [name for name in self.rows.columns if name not in ("it", "bulk")]

    @property
    def _scope(self) -> list[str]:
        return [] if self.origins is None else ["origin"]

    @property
    def _sort_keys(self) -> list[str]:
        return [f"by_{index}" for index in range(len(self.descending))]

    def _typed_column(self, name: str = "it") -> tuple[Column, DataType]:
        return F.col(name), self.rows.schema[name].dataType

    def _with(self, df: DataFrame, **changes: Any) -> Self:
        return replace(self, rows=df, **changes)

    def _following(self, other: TraversalState) -> Self:
        """Return this state updated with the writes and side effects of another branch."""
        return replace(
            self, graph=other.graph, sides=other.sides, sacks=self.sacks | other.sacks
        )

    def _identity(self, current: Column, kind: TraverserKind) -> Column:
        """Return the equality key: an element's id, a property's key and value, or the value."""
        if kind in PROPERTY_KIND_OF:
            return current["id"]
        return (
            current
            if kind is TraverserKind.VALUE
            else F.struct(current["key"], current["value"])
        )

    def _shown(self, current: Column, kind: TraverserKind) -> Column:
        """Return the output value: an element's id, a property's typed value, or the value."""
        if kind is TraverserKind.VERTEX:
            return self.graph.naming.decode_vertex(current["id"])
        if kind is TraverserKind.EDGE:
            return current["id"]
        return current if kind is TraverserKind.VALUE else typed.read(current["value"])

    def _path_entry(self) -> Column:
        current, kind = F.col("it"), self.kind
        identity = F.concat(
            F.lit(kind.name), self._identity(current, kind).cast("string")
        )
        output = self._shown(current, kind)
        output = shapes.to_plain_value(
            output, self.rows.select(output).schema[0].dataType
        ).cast("string")
        return F.struct(identity.alias("identity"), output.alias("shown"))

    def _moved(self, df: DataFrame, target: Column, kind: TraverserKind) -> Self:
        """Move the traversers in `df` to `target`, dropping any extra columns."""
        df = with_sortable_column(
            df.select(target.alias("it"), "bulk", *self._carried), "it"
        )
        moved = self._with(df, kind=kind, has_moved=True)
        if "path" not in self._carried:
            return moved
        return moved._with(
            df.withColumn("path", F.array_append("path", moved._path_entry()))
        )

    def _merged(self) -> Self:
        """Merge duplicate rows, summing their `bulk`."""
        if not self.has_moved:
            return self
        return self._with(
            self.rows.groupBy("it", *self._carried).agg(F.sum("bulk").alias("bulk"))
        )

    def _forked(self) -> Self:
        """Prepare for reuse across branches. Nested forks are materialized to limit plan growth."""
        return self._with(
            materialize(self.rows) if self.has_forked else self.rows, has_forked=True
        )

    def _unordered(self) -> Self:
        return self._with(self.rows.drop(*self._sort_keys), descending=())

    def _order_keys(self) -> list[tuple[Column, bool]]:
        """Return (column, descending) pairs: the sort keys, then other columns as tiebreakers."""
        directions = dict(zip(self._sort_keys, self.descending))
        directions |= {
            name: False for name in ("it", *self._carried) if name not in directions
        }
        keys = []
        for name, descending in directions.items():
            if descending and typed.is_typed(self.rows.schema[name].dataType):
                keys.append((typed.is_non_numeric(F.col(name)), False))
            if name not in self._scope:
                keys.append((F.col(name), descending))
        return keys

    def _order(self, reverse: bool = False) -> list[Column]:
        """Return sort expressions for `_order_keys` with nulls last, or the exact reverse order."""
        sort_asc, sort_desc = F.asc_nulls_last, F.desc_nulls_last
        if reverse:
            sort_asc, sort_desc = F.desc_nulls_first, F.asc_nulls_first
        return [
            sort_desc(key) if descending else sort_asc(key)
            for key, descending in self._order_keys()
        ]

    def _at(self, join_key: Column | None = None) -> DataFrame:
        """Return the rows with a join key column `at`, which defaults to the element id."""
        return self.rows.withColumn(
            "at", F.col("it.id") if join_key is None else join_key
        )

    @cached_property
    def _nearby(self) -> PropertyGraph:
        """Graph view for reading the current elements' labels, properties and outgoing edges."""
        return (
            self.graph.around(self.rows.select("it.id"))
            if self.is_narrow
            else self.graph
        )

    @cached_property
    def _leading_here(self) -> PropertyGraph:
        """Graph view for reading the current vertices' incoming edges."""
        return (
            self.graph.towards(self.rows.select("it.id"))
            if self.is_narrow
            else self.graph
        )

    def _owned(self, *keys: str) -> DataFrame:
        """Return (at, key, value) rows for this element kind's properties, filtered by `keys`."""
        self._require("reading properties", *PROPERTY_KIND_OF)
        role = PROPERTY_KIND_OF[self.kind].value
        if self.kind is TraverserKind.VERTEX:
            properties_df = self._nearby.vertex_properties.withColumnRenamed(
                "vertex", "at"
            )
        else:
            properties_df = self._nearby.annotation_candidates(role).withColumnRenamed(
                "owner", "at"
            )
        return properties_df.where(self.graph.is_named(role, F.col("key"), *keys))

    def _owned_values(self, keys: Sequence[str], read_type: str | None) -> DataFrame:
        """Return (at, key, found) rows for `_owned`, dropping values that don't fit `read_type`."""
        if read_type is None and len(keys) == 1:
            read_type = self.graph.value_types.get(keys[0])
        values_df = self._owned(*keys).select(
            "at", "key", typed.read("value", read_type).alias("found")
        )
        return (
            with_sortable_column(values_df.where(F.isnotnull("found")), "found")
            if read_type
            else values_df
        )

    def _field(self, name: str, read_type: str | None = None) -> Column:
        """Return a field of the current record, or the value for a key of the current map."""
        value, data_type = shapes.field(*self._typed_column(), name)
        return (
            value
            if read_type is None
            else shapes.to_plain_value(value, data_type, read_type)
        )

    def _origin(self, using: Sequence[str] = ()) -> Column:
        return F.struct("it", *map(self._mark, using))

    def _starts(self, using: Sequence[str] = ()) -> Self:
        """Build a sub-traversal's input. It runs once per distinct element, not per traverser."""
        distinct_df = self.rows.select("it", *map(self._mark, using))
        distinct_df = distinct_df.distinct() if self.has_moved else distinct_df
        df = distinct_df.select("*", unit_bulk(), self._origin(using).alias("origin"))
        if "path" in self._carried:
            df = df.withColumn(
                "path", F.array().cast(self.rows.schema["path"].dataType)
            )
        return self._with(
            df,
            marks={name: self.marks[name] for name in using},
            descending=(),
            origins=df.select("origin"),
            has_moved=bool(using),
            has_forked=False,
        )

    def _explored(self, step: Step) -> Self:
        """Run a read-only sub-traversal, raising an error if it writes to the graph."""
        result = step(self)
        if result.graph is not self.graph:
            raise ValueError("a sub-traversal that tests or finds values cannot write")
        return result

    def _one_per_origin(self) -> DataFrame:
        """Return one (origin, value) row per origin: the first if ordered, else the minimum."""
        value = self._shown(F.col("it"), self.kind)
        if self.descending:
            return top_per_group(self.rows, ["origin"], self._order(), 1).select(
                "origin", value
            )
        return self.rows.groupBy("origin").agg(F.min(value))

    def _with_value_at(self, reference: Named, name: str) -> DataFrame:
        """Add the column `name` by evaluating `reference` once per distinct bound value."""
        backup_col = f"{name}_here"
        df = self.rows.withColumns(
            {backup_col: F.col("it"), "it": self._mark(reference.name)}
        )
        target = self._with(
            df, kind=self.marks[reference.name], has_moved=True, is_narrow=False
        )
        return (
            target._with_values(**{name: reference.by})
            .rows.withColumn("it", F.col(backup_col))
            .drop(backup_col)
        )

    def _with_values(self, using: Sequence[str] = (), /, **selectors: By) -> Self:
        """Add one column per selector, using the minimum of multiple values and null for none."""
        steps = (by.by if isinstance(by, Named) else by for by in selectors.values())
        source = self._forked() if any(map(callable, steps)) else self
        df = source.rows
        for name, by in selectors.items():
            if by is None:
                df = df.withColumn(name, self._shown(F.col("it"), self.kind))
            elif isinstance(by, Named) and by.by is not None:
                df = source._with(df)._with_value_at(by, name)
            elif isinstance(by, Named):
                df = df.withColumn(
                    name, self._shown(self._mark(by.name), self.marks[by.name])
                )
            elif callable(by):
                result_df = (
                    source._starts(using)
                    ._explored(by)
                    ._one_per_origin()
                    .toDF("at", name)
                )
                df = join(
                    df.withColumn("at", source._origin(using)), result_df, "at", "left"
                )
            else:
                key, read_type = (by, None) if isinstance(by, str) else by
                if self.kind is TraverserKind.VALUE:
                    df = with_sortable_column(
                        df.withColumn(name, self._field(key, read_type)), name
                    )
                    continue
                values_df = self._owned_values([key], read_type)
                min_values_df = values_df.groupBy("at").agg(F.min("found").alias(name))
                df = join(
                    df.withColumn("at", F.col("it.id")), min_values_df, "at", "left"
                )
        return source._with(df.drop("at"))
