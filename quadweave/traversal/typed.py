"""Typed values that preserve their datatype through a traversal.

A key can hold values of any type, so each value is represented as a struct wrapping its term. The
struct sorts numbers first, in numeric order, then everything else: booleans and timestamps in their
natural order, and the rest, including ill-typed literals, by text. Integers are stored exactly
alongside their double representation, so sorting, comparing and summing never lose precision.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, StructType

from quadweave.functions import values
from quadweave.functions.columns import ColumnOrName, column, evaluate_once, reusable

EXACT_INTEGER_TYPE = DecimalType(38, 0)

_FIELDS = ["_is_other", "_number", "_exact", "_text", "_term"]


def _build_typed_value(
    number: Column, exact: Column, text: Column, term: Column
) -> Column:
    fields = number.isNull(), number, exact.cast(EXACT_INTEGER_TYPE), text, term
    return F.when(
        term.isNotNull(),
        F.struct(*[col.alias(name) for col, name in zip(fields, _FIELDS)]),
    )


@reusable
def read(term: ColumnOrName, reading: str | None = None) -> Column:
    """Parse a term as a typed value, or a plain one if `reading` is set; see `values.read_as`."""
    if reading is not None:
        return values.read_as(term, reading)
    number = F.nanvl(values.read_as(term, "number"), F.lit(None))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    exact = F.coalesce(
        values.read_as(term, "exact"),
        values.read_as(term, "boolean").cast("bigint"),
        F.timestamp_diff("MICROSECOND", epoch, values.read_as(term, "dateTime")),
    )
    return _build_typed_value(number, exact, values.value_text(term), column(term))


def is_typed(data_type: DataType) -> bool:
    """Return whether `data_type` is the typed value struct that `read` returns by default."""
    return isinstance(data_type, StructType) and data_type.names == _FIELDS


def read_as(value: Column, reading: str) -> Column:
    """Convert a typed value to a plain value, or null if it is incompatible with `reading`."""
    match reading:
        case "text":
            return value["_text"]
        case "exact":
            return F.when(~is_non_numeric(value), value["_exact"])
        case "integral":
            return read_as(value, "exact").try_cast("bigint")
    return values.read_as(value["_term"], reading)


def _infer_integer_type(number: Column) -> Column:
    return F.when(number.try_cast("bigint").isNull(), "integer").otherwise("long")


def to_term(value: Column, data_type: DataType) -> Column:
    """Convert a typed or plain value to a term."""
    if data_type == EXACT_INTEGER_TYPE:
        return values.value_term(_infer_integer_type(value), value.cast("string"))
    return (
        value["_term"]
        if is_typed(data_type)
        else values.to_typed_literal(value, data_type)
    )


def as_typed(value: Column, data_type: DataType) -> Column:
    """Convert a plain value to a typed value. Typed values are returned unchanged."""
    return (
        value if is_typed(data_type) else evaluate_once(to_term(value, data_type), read)
    )


def to_number(value: Column, data_type: DataType) -> Column:
    """Convert a typed value to a double, or null if non-numeric. Plain values are unchanged."""
    return value["_number"] if is_typed(data_type) else value


def is_non_numeric(value: Column) -> Column:
    """Return whether a typed value is non-numeric. Such values sort last in either direction."""
    return value["_is_other"]


def _format_decimal(decimal: Column) -> Column:
    return F.regexp_replace(decimal.try_cast("string"), r"\.?0*\z", "")


def comparable(value: Column) -> Column:
    """Return a string equality key: numbers match by exact value, other typed values by text."""
    number = value["_number"]
    integer = F.when(
        (number == F.rint(number)) & (number < 2.0**63), number.try_cast("bigint")
    )
    decimal = read_as(value, "decimal")
    needs_decimal = (decimal != number.try_cast("decimal(38,18)")) | (
        F.abs(number) >= 2.0**53
    )
    candidates = [
        value["_exact"],
        F.when(needs_decimal, _format_decimal(decimal)),
        integer,
        number,
    ]
    numeric_key = F.coalesce(*[candidate.cast("string") for candidate in candidates])
    return F.when(
        is_non_numeric(value), F.concat(F.lit('"'), value["_text"])
    ).otherwise(numeric_key)


def compare_values(
    op: Callable[[Column, Column], Column],
    left: tuple[Column, DataType],
    right: tuple[Column, DataType],
) -> Column:
    """Apply a comparison, such as `operator.lt`, to two typed or plain values."""
    if not is_typed(left[1]) and not is_typed(right[1]):
        return op(left[0], right[0])

    def compare(pair: Column) -> Column:
        is_equal = comparable(pair[0]) == comparable(pair[1])
        return (
            F.when(is_equal, 0).when(pair[0] < pair[1], -1).when(pair[0] > pair[1], 1)
        )

    return op(
        evaluate_once(F.array(as_typed(*left), as_typed(*right)), compare), F.lit(0)
    )


def _split_sum_components(value: Column) -> dict[str, Column]:
    """Split a typed value into separately summed components and a floating-point flag."""
    integer = read_as(value, "exact")
    decimal = read_as(value, "decimal")
    fraction = (decimal % 1).cast("decimal(19,18)")
    return {
        "wholes": F.coalesce(integer, (decimal - fraction).cast(EXACT_INTEGER_TYPE)),
        "fractions": fraction,
        "rounded": value["_number"],
        "has_floats": ~is_non_numeric(value) & integer.isNull() & decimal.isNull(),
    }


def _combine_sum_components(sums: Column) -> Column:
    """Build a typed value from a struct of summed `_split_sum_components` results."""
    integer_sum = F.when(~sums["has_floats"], sums["wholes"])
    double_sum = sums["rounded"]
    exact = F.when(sums["fractions"].isNull(), integer_sum)
    decimal = integer_sum.try_cast("decimal(19,0)") + sums["fractions"].cast(
        "decimal(37,18)"
    )
    _, double_text = values.serialize_value(double_sum, DoubleType())
    text = F.coalesce(exact.cast("string"), _format_decimal(decimal), double_text)
    type_name = F.when(exact.isNotNull(), _infer_integer_type(exact)).when(
        decimal.isNotNull(), "decimal"
    )
    number = F.coalesce(exact.cast("double"), decimal.cast("double"), double_sum)
    term = values.value_term(type_name.otherwise("double"), text)
    return _build_typed_value(F.nanvl(number, F.lit(None)), exact, text, term)


def exact_sum(value: Column, weight: Column) -> Column:
    """Aggregate numeric typed values into a sum, counting each value `weight` times.

    Integers sum to a long, or to an integer if the result exceeds 64 bits. Any decimal input makes
    the result a decimal. Only floating-point inputs make it a double.
    """
    components = _split_sum_components(value)
    sums = F.struct(
        F.sum(components["wholes"] * weight).alias("wholes"),
        F.sum(components["fractions"] * weight.cast("decimal(18,0)")).alias(
            "fractions"
        ),
        F.sum(components["rounded"] * weight).alias("rounded"),
        F.bool_or(components["has_floats"]).alias("has_floats"),
    )
    return evaluate_once(sums, _combine_sum_components)


def exact_total(array: Column) -> Column:
    """Sum an array of typed values with the same semantics as `exact_sum`."""

    def split(value: Column) -> Column:
        return F.struct(
            *[col.alias(name) for name, col in _split_sum_components(value).items()]
        )

    def sum_array(elements: Column, data_type: DataType | str) -> Column:
        def add(acc: Column, x: Column) -> Column:
            return F.coalesce(acc + x, acc, x).cast(data_type)

        return F.aggregate(elements, F.lit(None).cast(data_type), add)

    def sum_components(components: Column) -> Column:
        dtypes = {
            "wholes": EXACT_INTEGER_TYPE,
            "fractions": "decimal(37,18)",
            "rounded": "double",
        }
        totals = [
            sum_array(components[name], dtype).alias(name)
            for name, dtype in dtypes.items()
        ]
        return F.struct(
            *totals, F.array_max(components["has_floats"]).alias("has_floats")
        )

    return evaluate_once(
        evaluate_once(F.transform(array, split), sum_components),
        _combine_sum_components,
    )
