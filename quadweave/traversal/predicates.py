"""Predicates for filtering values.

Stored values are parsed according to each operand's type: numbers are compared with any valid
number, and strings with the text of any term. Pass `reading` for stricter parsing; see
`values.read_as`. A value that cannot be parsed satisfies no predicate, not even a negated one.
Combine predicates with `&` and `|`, and negate them with `~`.
"""

from __future__ import annotations

import datetime
import decimal
import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from quadweave.functions import values
from quadweave.functions.columns import ColumnOrName
from quadweave.traversal import typed

Test = Callable[[Column], Column]

# Order matters: bool is a subclass of int, and datetime is a subclass of date.
_READINGS = {
    bool: "boolean",
    int: "number",
    float: "number",
    decimal.Decimal: "number",
    str: "text",
    bytes: "base64Binary",
    datetime.datetime: "dateTime",
    datetime.date: "date",
}

COMPARISONS = {
    "eq": operator.eq,
    "neq": operator.ne,
    "lt": operator.lt,
    "lte": operator.le,
    "gt": operator.gt,
    "gte": operator.ge,
}
PREDICATES_BY_NAME: dict[str, Callable[..., Predicate]] = {}


def _test_term(term: ColumnOrName, reading: str, test: Test) -> Column:
    value = values.read_as(term, reading)
    if reading in ("number", "double", "float"):
        value = F.nanvl(value, F.lit(None))
    if reading != "number":
        return test(value)
    # Compare integers exactly, since casting to double could lose precision.
    integer_value = values.read_as(term, "exact")
    return F.when(integer_value.isNotNull(), test(integer_value)).otherwise(test(value))


@dataclass(frozen=True)
class Predicate:
    """A named condition with one (reading, test) pair per operand type."""

    name: str
    operands: tuple[Any, ...]
    tests: tuple[tuple[str, Test], ...]

    def on_term(self, term: ColumnOrName) -> Column:
        """Evaluate the predicate on a column of term text."""
        first, *others = (_test_term(term, *test) for test in self.tests)
        combine = F.least if self.name == "without" else F.greatest
        return combine(first, *others) if others else first

    def on_value(self, value: Column, data_type: DataType) -> Column:
        """Evaluate the predicate on a typed or plain value."""
        if typed.is_typed(data_type) or len(self.tests) > 1:
            return self.on_term(typed.to_term(value, data_type))
        return self.tests[0][1](value)

    def on_any(self, value: Column, data_type: DataType) -> Column:
        """Evaluate the predicate on a value. An array matches if any of its items does."""
        if isinstance(data_type, ArrayType):
            return F.exists(
                value, lambda item: self.on_value(item, data_type.elementType)
            )
        return self.on_value(value, data_type)

    def decide(self, evaluate_leaf: Callable[[Predicate], Column]) -> Column:
        """Evaluate the predicate tree, applying `evaluate_leaf` to each leaf predicate."""
        return evaluate_leaf(self)

    def __and__(self, other: Any) -> Predicate:
        return all_of(self, other)

    def __or__(self, other: Any) -> Predicate:
        return any_of(self, other)

    def __invert__(self) -> Predicate:
        return none_of(self)


class _CompositePredicate(Predicate):
    """A boolean combination of predicates, all evaluated on the same value."""

    def decide(self, evaluate_leaf: Callable[[Predicate], Column]) -> Column:
        results = [predicate.decide(evaluate_leaf) for predicate in self.operands]
        combined = functools.reduce(
            operator.and_ if self.name == "and" else operator.or_, results
        )
        return ~combined if self.name == "not" else combined

    def on_term(self, term: ColumnOrName) -> Column:
        return self.decide(lambda predicate: predicate.on_term(term))

    def on_value(self, value: Column, data_type: DataType) -> Column:
        return self.on_term(typed.to_term(value, data_type))


def _define_composite(name: str) -> Callable[..., Predicate]:
    def build_predicate(first: Any, *others: Any) -> Predicate:
        return _CompositePredicate(name, tuple(map(as_predicate, (first, *others))), ())

    PREDICATES_BY_NAME[name] = build_predicate
    return build_predicate


def _to_literal(operand: Any) -> Column:
    if isinstance(operand, datetime.datetime):
        utc_datetime = operand.astimezone(datetime.UTC) if operand.tzinfo else operand
        return F.lit(utc_datetime.replace(tzinfo=None).isoformat()).cast(
            "timestamp_ntz"
        )
    overflows_long = isinstance(operand, int) and not -(2**63) <= operand < 2**63
    return F.lit(decimal.Decimal(operand) if overflows_long else operand)


def _type_of(operand: Any) -> type:
    for operand_type in _READINGS:
        if isinstance(operand, operand_type):
            return operand_type
    raise TypeError(f"values cannot be compared with {operand!r}")


def _define_predicate(
    name: str, test: Callable[..., Column], takes_set: bool = False
) -> Callable[..., Predicate]:
    def bind_operands(operands: Sequence[Any], reading: str | None) -> tuple[str, Test]:
        readings = {
            reading or _READINGS[_type_of(operand)] for operand in operands or [""]
        }
        if len(readings) > 1:
            raise TypeError(f"the operands of {name} must be of one kind")
        return readings.pop(), lambda value: test(value, *map(_to_literal, operands))

    def build_predicate(*operands: Any, reading: str | None = None) -> Predicate:
        groups = [operands]
        if takes_set and operands:
            operand_types = dict.fromkeys(map(type, operands))
            groups = [
                [operand for operand in operands if type(operand) is t]
                for t in operand_types
            ]
        return Predicate(
            name, operands, tuple(bind_operands(group, reading) for group in groups)
        )

    PREDICATES_BY_NAME[name] = build_predicate
    return build_predicate


eq, neq, lt, lte, gt, gte = (
    _define_predicate(name, test) for name, test in COMPARISONS.items()
)
between = _define_predicate(
    "between", lambda value, low, high: (value >= low) & (value < high)
)
inside = _define_predicate(
    "inside", lambda value, low, high: (value > low) & (value < high)
)
outside = _define_predicate(
    "outside", lambda value, low, high: (value < low) | (value > high)
)
within = _define_predicate(
    "within", lambda value, *options: value.isin(*options), takes_set=True
)
without = _define_predicate(
    "without",
    lambda value, *options: F.when(value.isNotNull(), ~value.isin(*options)),
    takes_set=True,
)
starting_with = _define_predicate("starting_with", F.startswith)
ending_with = _define_predicate("ending_with", F.endswith)
containing = _define_predicate("containing", F.contains)
not_starting_with = _define_predicate(
    "not_starting_with", lambda value, text: ~value.startswith(text)
)
not_ending_with = _define_predicate(
    "not_ending_with", lambda value, text: ~value.endswith(text)
)
not_containing = _define_predicate(
    "not_containing", lambda value, text: ~value.contains(text)
)
matching = _define_predicate("matching", F.rlike)
all_of, any_of, none_of = map(_define_composite, ("and", "or", "not"))


def as_predicate(condition: Any) -> Predicate:
    """Return a predicate unchanged, or wrap any other value in an equality predicate."""
    return condition if isinstance(condition, Predicate) else eq(condition)
