"""Steps that operate on the items of each traverser's current list, map or record.

They are equivalent to a sub-traversal of `unfold`, another step and `fold`, but run within each
row, with no shuffle and O(n log n) cost for n items. Maps and records are treated as lists of
(key, value) records, any other value as a single-item list, and a null list as empty.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, NumericType, StringType

from quadweave.functions.columns import evaluate_once
from quadweave.traversal import shapes, typed
from quadweave.traversal.moves import NavigationSteps
from quadweave.traversal.predicates import as_predicate
from quadweave.traversal.traversers import TraverserKind, Named

KeyFunction = Callable[[Column], Column]

_MAX_ARRAY_LENGTH = 2**31 - 1


def _identity(item: Column) -> Column:
    return item


def _key(item: Column) -> Column:
    return item["key"]


def _firsts(items: Column, identity: KeyFunction, start: Column | int = 0) -> Column:
    """Deduplicate by `identity`, keeping first occurrences at or after index `start`, in order.

    Spark's built-in set functions compare structs pairwise, so this sorts the array and compares
    adjacent items instead.
    """

    def with_sort_key(item: Column, position: Column) -> Column:
        indexed_item = F.struct(position.alias("position"), item.alias("item"))
        return F.struct(identity(item).alias("identity"), indexed_item.alias("placed"))

    def dedup_sorted(entries: Column) -> Column:
        def should_keep(entry: Column, index: Column) -> Column:
            is_duplicate = (index > 0) & entry["identity"].eqNullSafe(
                F.get(entries, index - 1)["identity"]
            )
            return ~is_duplicate & (entry["placed"]["position"] >= start)

        return F.sort_array(F.filter(entries, should_keep)["placed"])["item"]

    return evaluate_once(F.sort_array(F.transform(items, with_sort_key)), dedup_sorted)


def _array_except_by(own: Column, others: Column, identity: KeyFunction) -> Column:
    return evaluate_once(
        others,
        lambda excluded: _firsts(F.concat(excluded, own), identity, F.size(excluded)),
    )


def _records_to_map(records: Column) -> Column:
    return F.sort_array(
        F.transform(
            records, lambda record: shapes.map_entry(record["key"], record["value"])
        )
    )


def _select_field(
    item: Column, item_type: DataType, by: str | None
) -> tuple[Column, DataType]:
    return (item, item_type) if by is None else shapes.field(item, item_type, by)


def _to_typed_array(items: Column, item_type: DataType) -> Column:
    data_type = StringType() if item_type == NullType() else item_type
    return F.transform(items, lambda item: typed.as_typed(item, data_type))


class ListSteps(NavigationSteps):
    """Steps that transform a list, map or record. `by` selects a field of each item."""

    def _type_of(self, value: Column) -> DataType:
        return self.rows.select(value).schema[0].dataType

    def _items(self, name: str = "it") -> tuple[Column, DataType]:
        self._require("working on items", TraverserKind.VALUE)
        items = shapes.items(*self._typed_column(name))
        return F.coalesce(items, F.array()), self._type_of(items).elementType

    def _parts(self, by: str | None) -> tuple[Column, DataType]:
        items, item_type = self._items()
        values = F.transform(items, lambda item: _select_field(item, item_type, by)[0])
        return values, self._type_of(values).elementType

    @property
    def _is_on_maps(self) -> bool:
        return shapes.is_map(self._typed_column()[1])

    def _keeping(self, items: Column) -> Self:
        return self._mapped(_records_to_map(items) if self._is_on_maps else items)

    def size(self) -> Self:
        """Return the number of items."""
        self._require("size", TraverserKind.VALUE)
        data_type = self._typed_column()[1]
        count = (
            F.lit(len(data_type))
            if shapes.is_record(data_type)
            else F.size(self._items()[0])
        )
        return self._mapped(count.cast("bigint"))

    def pluck(self, by: str) -> Self:
        """Extract one field of each item into a list. For maps, use `key` or `value`."""
        return self._mapped(self._parts(by)[0])

    def item(self, position: int) -> Self:
        """Return the item at a zero-based index (from the end if negative), or null if absent."""
        items, _ = self._items()
        return self._mapped(F.try_element_at(items, F.lit(position + (position >= 0))))

    def index(self) -> Self:
        """Return the items as a list of (index, value) records with zero-based indexes."""

        def with_index(item: Column, position: Column) -> Column:
            return F.struct(position.alias("index"), item.alias("value"))

        return self._mapped(F.transform(self._items()[0], with_index))

    def filter_items(self, condition: Any, by: str | None = None) -> Self:
        """Keep items that match a condition. A nested list matches if any of its items does."""
        (items, item_type), predicate = self._items(), as_predicate(condition)
        filtered = F.filter(
            items, lambda item: predicate.on_any(*_select_field(item, item_type, by))
        )
        return self._keeping(filtered)

    def dedup_items(self, by: str | None = None) -> Self:
        """Deduplicate items, keeping the first. As in `dedup`, different datatypes never match."""
        items, item_type = self._items()
        return self._keeping(
            _firsts(items, lambda item: _select_field(item, item_type, by)[0])
        )

    def slice_items(self, start: int = 0, stop: int | None = None) -> Self:
        """Keep the items in the range [`start`, `stop`). Negative indexes count from the end."""
        items, _ = self._items()

        def clamp_index(position: int) -> Column:
            size = F.size(items)
            offset = F.lit(min(abs(position), _MAX_ARRAY_LENGTH))
            return (
                F.least(offset, size) if position >= 0 else size - F.least(offset, size)
            )

        lower = clamp_index(start)
        upper = clamp_index(_MAX_ARRAY_LENGTH if stop is None else stop)
        return self._keeping(
            F.slice(items, lower + 1, F.greatest(upper - lower, F.lit(0)))
        )

    def order_items(self, by: str | None = None, descending: bool = False) -> Self:
        """Return the items as a list, stably sorted by the same rules as `order`."""
        items, item_type = self._items()
        is_typed = typed.is_typed(self._parts(by)[1])

        def with_sort_keys(item: Column, position: Column) -> Column:
            value, _ = _select_field(item, item_type, by)
            sort_keys = (
                typed.is_non_numeric(value) if is_typed else value.isNull(),
                value,
                position,
            )
            key_fields = [
                key.alias(f"key_{index}") for index, key in enumerate(sort_keys)
            ]
            return F.struct(*key_fields, item.alias("item"))

        sorted_entries = shapes.sort_by_keys(
            F.transform(items, with_sort_keys), [False, descending, False]
        )
        return self._mapped(sorted_entries["item"])

    def reduce_items(self, aggregate: str, by: str | None = None) -> Self:
        """Aggregate the items as the `sum`, `min`, `max` or `mean` step would; null if empty."""
        values, value_type = self._parts(by)
        numbers = F.filter(
            values, lambda value: typed.to_number(value, value_type).isNotNull()
        )

        def add(acc: Column, value: Column) -> Column:
            return acc + typed.to_number(value, value_type).cast("double")

        aggregates = {
            "sum": lambda: typed.exact_total(_to_typed_array(values, value_type)),
            "min": lambda: F.array_min(values),
            "max": lambda: F.coalesce(F.array_max(numbers), F.array_max(values)),
            "mean": lambda: F.try_divide(
                F.aggregate(numbers, F.lit(0.0), add), F.size(numbers)
            ),
        }
        if aggregate not in aggregates:
            raise ValueError(f"items can be reduced to one of {', '.join(aggregates)}")
        return self._mapped(aggregates[aggregate]())

    def conjoin(self, separator: str, by: str | None = None) -> Self:
        """Concatenate the non-null items into a string, delimited by `separator`."""
        values, value_type = self._parts(by)
        strings = F.transform(
            values,
            lambda value: shapes.to_plain_value(value, value_type).cast("string"),
        )
        return self._mapped(F.array_join(strings, separator))

    def to_map(self, key: str = "key", value: str | None = None) -> Self:
        """Convert a list of records to a map, as in `group_count().fold().to_map()`.

        `value` defaults to the only non-key field. For duplicate keys, the first record is kept.
        Records with a null key are dropped, since map keys cannot be null.
        """
        items, item_type = self._items()
        value_fields = [name for name in getattr(item_type, "names", ()) if name != key]
        if value is None and len(value_fields) != 1:
            raise ValueError(
                "to_map needs records, and must be told which field is the value"
            )

        def to_entry(item: Column) -> Column:
            fields = {"key": key, "value": value or value_fields[0]}
            return F.struct(
                *[
                    _select_field(item, item_type, by)[0].alias(n)
                    for n, by in fields.items()
                ]
            )

        entries = F.filter(
            F.transform(items, to_entry), lambda entry: entry["key"].isNotNull()
        )
        return self._mapped(_records_to_map(_firsts(entries, _key)))

    def _paired(
        self,
        other: Any,
        operation: Callable[[Column, Column, KeyFunction], Column],
        keeps_maps: bool = True,
    ) -> Self:
        """Apply `operation` to the current items, the items of `other` and a key function."""
        if callable(other) or isinstance(other, Named):
            source = self._with_values(other=other)
        else:
            literal = shapes.constant(other)
            sortable_literal = shapes.sortable(literal, self._type_of(literal))
            source = self._with(self.rows.withColumn("other", sortable_literal))
        operands, key_fn = [source._items(), source._items("other")], _identity
        arrays = [items for items, _ in operands]
        types = {item_type for _, item_type in operands}
        has_mixed_types = len(types - {NullType()}) > 1 and any(
            isinstance(t, NumericType) for t in types
        )
        if has_mixed_types or any(map(typed.is_typed, types)):
            arrays, key_fn = [
                _to_typed_array(*operand) for operand in operands
            ], typed.comparable
        result = evaluate_once(
            F.array(*arrays), lambda pair: operation(pair[0], pair[1], key_fn)
        )
        result = _records_to_map(result) if keeps_maps and self._is_on_maps else result
        forked = self._with(self.rows, has_forked=source.has_forked)
        return forked._moved(source.rows, result, TraverserKind.VALUE)

    def difference(self, other: Any) -> Self:
        """Return the distinct items that are not in `other`.

        `other` is a constant, a `Named` reference or a sub-traversal. As in `among`, numbers are
        compared by exact numeric value. For maps, an entry is kept if its key is missing from the
        other map or has a different value there.
        """
        return self._paired(other, _array_except_by)

    def intersect(self, other: Any) -> Self:
        """Return the distinct items that are also in `other`, compared as in `difference`."""

        def intersect_by(own: Column, others: Column, identity: KeyFunction) -> Column:
            return _array_except_by(
                own, _array_except_by(own, others, identity), identity
            )

        return self._paired(other, intersect_by)

    def merge(self, other: Any) -> Self:
        """Return the distinct union with `other`, whose values take precedence for map keys."""

        def union_by(own: Column, others: Column, identity: KeyFunction) -> Column:
            if self._is_on_maps:
                return _firsts(F.concat(others, own), _key)
            return _firsts(F.concat(own, others), identity)

        return self._paired(other, union_by)

    def combine(self, other: Any) -> Self:
        """Concatenate the current items and the items of `other` into a list."""
        return self._paired(
            other, lambda own, others, _: F.concat(own, others), keeps_maps=False
        )
