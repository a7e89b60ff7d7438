"""Steps that filter and deduplicate traversers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from quadweave.functions.columns import is_true, evaluate_once
from quadweave.plans.frames import union_all
from quadweave.plans.joins import anti_join, semi_join
from quadweave.plans.ordering import top_per_group
from quadweave.plans.scratch import materialize
from quadweave.traversal import shapes, typed
from quadweave.traversal.moves import NavigationSteps
from quadweave.traversal.predicates import COMPARISONS, Predicate, as_predicate
from quadweave.traversal.traversers import (
    PROPERTY_KIND_OF,
    PROPERTY_KINDS,
    By,
    TraverserKind,
    Named,
    Step,
    TraversalState,
    unit_bulk,
)


class FilterSteps(NavigationSteps):
    """Steps that filter traversers without changing their current element."""

    def _keep(self, condition: Column) -> Self:
        return self._with(self.rows.where(condition))

    def _keep_found(
        self, keys_df: DataFrame, join_key: Column | None = None, wanted: bool = True
    ) -> Self:
        joined_df = (semi_join if wanted else anti_join)(
            self._at(join_key), keys_df.toDF("at"), "at"
        )
        filtered_df = joined_df.drop("at")
        return self._with(materialize(filtered_df) if self.is_narrow else filtered_df)

    def _keep_owners(self, key: str, condition: Any, wanted: bool) -> Self:
        if self.kind is TraverserKind.VALUE:
            return self._keep(is_true(self._field_passes(key, condition)) == wanted)
        properties_df = self._owned(key)
        if condition is not None:
            properties_df = properties_df.where(
                as_predicate(condition).on_term("value")
            )
        return self._keep_found(properties_df.select("at"), wanted=wanted)

    def _field_passes(self, name: str, condition: Any) -> Column:
        field_value, data_type = shapes.field(*self._typed_column(), name)
        if condition is None:
            return field_value.isNotNull()
        return as_predicate(condition).on_any(field_value, data_type)

    def has(self, key: str, condition: Any = None) -> Self:
        """Keep elements, records or maps with a `key` value that matches `condition`, if given."""
        return self._keep_owners(key, condition, wanted=True)

    def has_not(self, key: str, condition: Any = None) -> Self:
        """Keep the traversers that `has` would filter out."""
        return self._keep_owners(key, condition, wanted=False)

    def has_label(self, *labels: str) -> Self:
        """Keep vertices or edges with one of `labels`."""
        self._require("has_label", TraverserKind.VERTEX, TraverserKind.EDGE)
        if self.kind is TraverserKind.EDGE or self.per_label:
            return self._keep(
                self.graph.is_named(self.kind.value, F.col("it.label"), *labels)
            )
        return self._keep_found(self._nearby.labelled(*labels))

    def has_id(self, *ids: Any) -> Self:
        """Keep elements with one of `ids`."""
        self._require("has_id", *PROPERTY_KIND_OF)
        id_literals = [F.lit(element_id) for element_id in ids]
        if self.kind is TraverserKind.VERTEX:
            id_literals = [
                self.graph.naming.encode_vertex(element_id)
                for element_id in id_literals
            ]
        return self._keep(F.col("it.id").isin(id_literals))

    def has_key(self, *keys: str) -> Self:
        """Keep properties with one of `keys`."""
        self._require("has_key", *PROPERTY_KINDS)
        return self._keep(self.graph.is_named(self.kind.value, F.col("it.key"), *keys))

    def has_value(self, condition: Any) -> Self:
        """Keep properties whose value satisfies a condition."""
        self._require("has_value", *PROPERTY_KINDS)
        return self._keep(as_predicate(condition).on_term("it.value"))

    def is_(self, condition: Any) -> Self:
        """Keep values that satisfy a condition."""
        self._require("is_", TraverserKind.VALUE)
        return self._keep(as_predicate(condition).on_value(*self._typed_column()))

    def _is_at(self, name: str) -> Column:
        alias_identity = self._identity(self._mark(name), self.marks[name])
        if self.marks[name] is not self.kind:
            return F.lit(False)
        return self._identity(F.col("it"), self.kind).eqNullSafe(alias_identity)

    def same_as(self, name: str) -> Self:
        """Keep traversers whose current element equals the one aliased as `name`."""
        return self._keep(self._is_at(name))

    def other_than(self, name: str) -> Self:
        """Keep traversers whose current element differs from the one aliased as `name`."""
        return self._keep(~self._is_at(name))

    def _side(self, name: str) -> Self:
        if name not in self.sides:
            raise KeyError(f"nothing has been aggregated under the name {name!r}")
        return self.sides[name]

    def _keep_among(self, others: TraversalState | str, wanted: bool) -> Self:
        others = self._side(others) if isinstance(others, str) else others
        self._require("comparing with these traversers", others.kind)
        left = self._typed_column()
        right = others._typed_column()
        data_types = {left[1], right[1]}
        has_fractional = any(
            isinstance(data_type, FractionalType) for data_type in data_types
        )
        if any(map(typed.is_typed, data_types)) or (
            has_fractional and len(data_types) > 1
        ):
            keys_df = others.rows.select(
                evaluate_once(typed.as_typed(*right), typed.comparable)
            )
            return self._keep_found(
                keys_df, evaluate_once(typed.as_typed(*left), typed.comparable), wanted
            )
        join_key = self._identity(F.col("it"), self.kind)
        union_df = self.rows.select(join_key).union(others.rows.select(join_key))
        join_key = join_key.cast(union_df.schema[0].dataType)
        return self._keep_found(others.rows.select(join_key), join_key, wanted)

    def among(self, others: TraversalState | str) -> Self:
        """Keep traversers whose current element appears in another traversal or a named aggregate.

        Numbers are compared by exact numeric value, regardless of type.
        """
        return self._keep_among(others, wanted=True)

    def not_among(self, others: TraversalState | str) -> Self:
        """Keep the traversers that `among` would filter out."""
        return self._keep_among(others, wanted=False)

    def _keep_yielding(
        self, steps: Sequence[Step], using: Sequence[str], wanted: bool
    ) -> Self:
        source = self._forked()
        starts = source._starts(using)
        matched_origins = union_all(
            *[starts._explored(step).rows.select("origin") for step in steps]
        )
        return source._keep_found(matched_origins, source._origin(using), wanted)

    def _keep_related(self, predicate: Predicate, by: By) -> Self:
        if predicate.name in ("within", "without") and by is None:
            return self._keep_among(
                *predicate.operands, wanted=predicate.name == "within"
            )
        source = self if by is None else self._with_values(own=by)

        def build_comparison(comparison: Predicate) -> Column:
            nonlocal source
            if (operator := comparison.name) not in COMPARISONS:
                raise ValueError(
                    f"{operator} cannot compare a place with a remembered one"
                )
            (alias,) = comparison.operands
            if by is not None:
                operand_cols = "own", f"of_{alias}"
                if operand_cols[1] not in source.rows.columns:
                    source = source._with_values(**{operand_cols[1]: Named(alias, by)})
            elif operator in ("eq", "neq") and self.kind is not TraverserKind.VALUE:
                return self._is_at(alias) == (operator == "eq")
            else:
                self._require(operator, TraverserKind.VALUE)
                operand_cols = "it", f"as_{alias}"
            return typed.compare_values(
                COMPARISONS[operator], *map(source._typed_column, operand_cols)
            )

        condition = predicate.decide(build_comparison)
        return source._with(source.rows.where(condition).select(self.rows.columns))

    def where(
        self, step: Step | Predicate, using: Sequence[str] = (), by: By = None
    ) -> Self:
        """Keep traversers for which a sub-traversal returns a result or a predicate holds.

        A sub-traversal can access only the aliases listed in `using` and starts with an empty path.
        A predicate's operand is an aggregate name for `within` and `without`, or an alias for a
        comparison. With `by`, the values it selects from the current and aliased elements are
        compared, and the comparison fails if either is missing.
        """
        if isinstance(step, Predicate):
            return self._keep_related(step, by)
        if by is not None:
            raise ValueError("`by` is for a predicate, not for a sub-traversal")
        return self._keep_yielding([step], using, wanted=True)

    def not_(self, step: Step, using: Sequence[str] = ()) -> Self:
        """Keep traversers for which a sub-traversal returns no results."""
        return self._keep_yielding([step], using, wanted=False)

    def or_(self, *steps: Step, using: Sequence[str] = ()) -> Self:
        """Keep traversers for which at least one sub-traversal returns a result."""
        return self._keep_yielding(steps, using, wanted=True)

    def and_(self, *steps: Step, using: Sequence[str] = ()) -> Self:
        """Keep traversers for which every sub-traversal returns a result."""
        filtered = self
        for step in steps:
            filtered = filtered.where(step, using)
        return filtered

    def _has_revisited(self) -> Column:
        visited = self._path()["identity"]
        return F.size(F.array_distinct(visited)) < F.size(visited)

    def simple_path(self) -> Self:
        """Keep traversers whose path has no repeated elements."""
        return self._keep(~self._has_revisited())

    def cyclic_path(self) -> Self:
        """Keep traversers whose path has a repeated element."""
        return self._keep(self._has_revisited())

    def _places(self, aliases: Sequence[str], with_current: bool) -> Column:
        """Build a composite key from the origin and the identities of the selected elements."""
        elements = [(F.col("it"), self.kind)] * with_current
        elements += [(self._mark(alias), self.marks[alias]) for alias in aliases]
        identities = [
            self._identity(*element).alias(f"p{i}")
            for i, element in enumerate(elements)
        ]
        return F.struct(*self._scope, *identities)

    def _first_per(self, key: Column) -> Self:
        deduped_df = top_per_group(self._at(key), ["at"], self._order(), 1)
        return self._with(deduped_df.select("it", unit_bulk(), *self._carried))

    def dedup(self, *aliases: str, by: By = None) -> Self:
        """Deduplicate by current element, `aliases` or `by`, keeping the first traverser."""
        if by is None:
            return self._first_per(self._places(aliases, with_current=not aliases))
        deduped = self.as_("_distinct", by).dedup(*aliases, "_distinct")
        return deduped._with(deduped.rows.drop("as__distinct"), marks=self.marks)
