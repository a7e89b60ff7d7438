"""Conversions between typed values and RDF terms.

Outside the store, a value is a (type name, text) pair. Type `uuid` maps to the IRI
`urn:uuid:` + text, any other type T to a literal of datatype `xsd:T`, and null means `string`.
"""

import functools
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quadweave.functions import containers, names, terms
from quadweave.functions.columns import ColumnOrName, column, reusable
from quadweave.vocabulary import UUID_PREFIX, XSD_PREFIX

# Patterns for the valid lexical forms of each XML Schema datatype.
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_FLOATING = rf"{_DECIMAL}(?:[eE]{_INTEGER})?|-?INF|NaN"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DURATION_TIME_PART = r"T(?=[0-9])(?:[0-9]++H)?(?:[0-9]++M)?(?:[0-9.]++S)?"
_LEXICAL_PATTERNS = {
    "byte": _INTEGER,
    "short": _INTEGER,
    "int": _INTEGER,
    "long": _INTEGER,
    "integer": _INTEGER,
    "decimal": _DECIMAL,
    "float": _FLOATING,
    "double": _FLOATING,
    "boolean": "true|false|1|0",
    "date": _DATE,
    "dateTime": _DATE
    + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?(?:Z|[+-][0-9]{2}:[0-9]{2})?",
    "duration": rf"-?P(?=[0-9T])(?:[0-9]++D)?(?:{_DURATION_TIME_PART})?",
    "base64Binary": r"(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?",
}

# XSD type names for the Spark types whose string cast is already a valid lexical form.
_CAST_TYPES = {
    StringType: "string",
    BooleanType: "boolean",
    ByteType: "byte",
    ShortType: "short",
    IntegerType: "int",
    LongType: "long",
    DecimalType: "decimal",
    DateType: "date",
}


@reusable
def value_term(type_name: ColumnOrName, text: ColumnOrName) -> Column:
    """Convert a (type name, text) pair to a term, or null if the text is null."""
    as_uuid = terms.iri(F.concat(F.lit(UUID_PREFIX), text))
    as_literal = terms.literal(text, F.concat(F.lit(XSD_PREFIX), type_name))
    return F.when(column(type_name) == "uuid", as_uuid).otherwise(as_literal)


@reusable
def value_type(term: ColumnOrName) -> Column:
    """Return the type name of a term. Resources other than UUIDs are treated as strings."""
    return (
        F.when(terms.is_literal(term), names.local_name(terms.datatype(term)))
        .when(terms.is_uuid(term), "uuid")
        .otherwise("string")
    )


@reusable
def value_text(term: ColumnOrName) -> Column:
    """Return the text of a term's value, the counterpart of `value_type`."""
    return F.coalesce(terms.uuid_of(term), terms.stored_text(term))


@reusable
def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite floating-point values with null."""
    return F.when(F.abs(number) < float("inf"), column(number))


def _format_double(number: Column) -> Column:
    # Before Java 19, a cast can emit extra digits in scientific notation. Jackson, which ships
    # with Spark, always emits the shortest representation, so use it for those rare values.
    formatter_class = F.lit("com.fasterxml.jackson.core.io.NumberOutput")
    shortest = F.java_method(formatter_class, F.lit("toString"), number, F.lit(True))
    has_exponent = (F.abs(number) >= 1e7) | ((F.abs(number) < 1e-3) & (number != 0))
    return F.when(has_exponent, shortest).otherwise(number.cast("string"))


def _format_timestamp(timestamp: Column) -> Column:
    # Use a string cast because date_format would convert through the session time zone.
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 6, "0")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction, F.lit("Z"))


def _to_utc(timestamp: Column) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def _format_duration(interval: Column) -> Column:
    seconds = interval.cast("interval second").cast("decimal(19,6)")
    sign = F.when(seconds < 0, "-").otherwise("")
    return F.concat(sign, F.lit("PT"), F.abs(seconds).cast("string"), F.lit("S"))


def _encode_base64(data: Column) -> Column:
    return F.replace(F.base64(data), F.lit("\r\n"), F.lit(""))


def _is_float_vector(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType) and data_type.elementType == FloatType()


def serialize_value(value: ColumnOrName, data_type: DataType) -> tuple[str, Column]:
    """Losslessly serialize a column of `data_type`, returning its type name and text.

    Float vectors are packed as bytes, and their text is null if they contain a null or NaN. Other
    arrays, maps and structs are serialized as JSON strings.
    """
    value = column(value)
    match data_type:
        case DoubleType():
            return "double", F.replace(
                _format_double(value), F.lit("Infinity"), F.lit("INF")
            )
        case FloatType():
            return "float", F.replace(
                value.cast("string"), F.lit("Infinity"), F.lit("INF")
            )
        case TimestampNTZType():
            return "dateTime", _format_timestamp(value)
        case TimestampType():
            return "dateTime", _format_timestamp(_to_utc(value))
        case DayTimeIntervalType():
            return "duration", _format_duration(value)
        case BinaryType():
            return "base64Binary", _encode_base64(value)
        case ArrayType(elementType=FloatType()):
            return "base64Binary", _encode_base64(containers.pack_floats(value))
        case ArrayType() | MapType() | StructType():
            return "string", containers.to_json(value, data_type)
    if type(data_type) not in _CAST_TYPES:
        raise TypeError(
            f"a property cannot hold values of type {data_type.simpleString()}"
        )
    return _CAST_TYPES[type(data_type)], value.cast("string")


def serialize_with_json_fallback(
    value: ColumnOrName, data_type: DataType
) -> tuple[Column, Column]:
    """Serialize like `serialize_value`, using JSON for float vectors that cannot be packed."""
    type_name, text = serialize_value(value, data_type)
    if not _is_float_vector(data_type):
        return F.lit(type_name), text
    text = F.coalesce(text, containers.to_json(column(value), data_type))
    return F.when(containers.is_packable(value), type_name).otherwise("string"), text


def to_typed_literal(value: ColumnOrName, data_type: DataType) -> Column:
    """Convert a column of `data_type` to a typed literal, preserving nulls."""
    if _is_float_vector(data_type):
        return value_term(*serialize_with_json_fallback(value, data_type))
    type_name, text = serialize_value(value, data_type)
    if type_name == "string":
        return F.concat(F.lit('"'), terms.escape(text), F.lit('"'))
    return F.concat(F.lit('"'), text, F.lit(f'"^^<{XSD_PREFIX}{type_name}>'))


def _extract_valid_text(term: ColumnOrName, type_name: str) -> Column:
    """Extract the text of a valid `type_name` literal. Valid lexical forms contain no escapes."""
    pattern = rf'\A"(?:{_LEXICAL_PATTERNS[type_name]})"\^\^<{XSD_PREFIX}{type_name}>\z'
    text = F.substr(F.substring_index(term, '"', 2), F.lit(2))
    return F.when(column(term).rlike(pattern), text)


def _try_cast_literal(type_name: str, spark_type: str, term: ColumnOrName) -> Column:
    return _extract_valid_text(term, type_name).try_cast(spark_type)


def _coalesce_casts(type_names: str, spark_type: str, term: ColumnOrName) -> Column:
    casts = [read_as(term, name).try_cast(spark_type) for name in type_names.split()]
    return F.when(column(term).endswith(">"), F.coalesce(*casts))


def _read_timestamp(term: ColumnOrName) -> Column:
    text_with_zone = F.regexp_replace(
        _extract_valid_text(term, "dateTime"), r"(T[0-9:.]+)\z", "$1Z"
    )
    return _to_utc(text_with_zone.try_cast("timestamp_ltz"))


def _read_duration(term: ColumnOrName) -> Column:
    text = _extract_valid_text(term, "duration")

    def parse_unit(unit: str) -> Column:
        digits = F.concat(F.lit("0"), F.regexp_extract(text, rf"([0-9.]+){unit}", 1))
        return digits.try_cast("decimal(19,6)")

    seconds = (
        parse_unit("D") * 86400
        + parse_unit("H") * 3600
        + parse_unit("M") * 60
        + parse_unit("S")
    )
    return (
        F.when(text.startswith("-"), -seconds)
        .otherwise(seconds)
        .try_cast("interval second")
    )


def _read_container(data_type: DataType, term: ColumnOrName) -> Column:
    parsed = containers.from_json(read_as(term, "string"), data_type)
    if not _is_float_vector(data_type):
        return parsed
    return F.coalesce(containers.unpack_floats(read_as(term, "base64Binary")), parsed)


_INTEGRAL_TYPES = "int long integer short byte"
_READERS: dict[str, Callable[[ColumnOrName], Column]] = {
    "term": column,
    "text": value_text,
    "literal": terms.literal_text,
    "string": lambda term: F.when(column(term).endswith('"'), terms.literal_text(term)),
    "uuid": lambda term: F.lower(terms.uuid_of(term)),
    "byte": functools.partial(_try_cast_literal, "byte", "tinyint"),
    "short": functools.partial(_try_cast_literal, "short", "smallint"),
    "int": functools.partial(_try_cast_literal, "int", "int"),
    "long": functools.partial(_try_cast_literal, "long", "bigint"),
    "integer": functools.partial(_try_cast_literal, "integer", "decimal(38,0)"),
    "decimal": functools.partial(_try_cast_literal, "decimal", "decimal(38,18)"),
    "float": lambda term: _try_cast_literal("float", "float", term).cast("double"),
    "double": functools.partial(_try_cast_literal, "double", "double"),
    "whole": functools.partial(_coalesce_casts, "int long", "bigint"),
    "integral": functools.partial(_coalesce_casts, _INTEGRAL_TYPES, "bigint"),
    "exact": functools.partial(_coalesce_casts, _INTEGRAL_TYPES, "decimal(38,0)"),
    "primitive": functools.partial(_coalesce_casts, "int long double float", "double"),
    "number": functools.partial(
        _coalesce_casts, f"double {_INTEGRAL_TYPES} float decimal", "double"
    ),
    "boolean": functools.partial(_try_cast_literal, "boolean", "boolean"),
    "date": functools.partial(_try_cast_literal, "date", "date"),
    "dateTime": _read_timestamp,
    "duration": _read_duration,
    "base64Binary": lambda term: F.unbase64(_extract_valid_text(term, "base64Binary")),
}


@reusable
def read_as(term: ColumnOrName, reading: str) -> Column:
    """Parse a term into a typed column, or null if its datatype differs or its text is invalid.

    `reading` is the target type: the local name of an XML Schema datatype, or one of `uuid`,
    `whole` (an int or long), `integral` (any integer that fits in a long), `exact` (any integer,
    as a decimal), `primitive` (an int, long, float or double, as a double), `number` (any number,
    as a double), `literal` (the text of any literal), `text` (the text of any term) and `term`
    (the term text unchanged). Floats keep 32-bit precision. For an array, map or struct, pass its
    Spark DDL type, such as `array<float>` or `map<string, struct<low: int, high: int>>`.
    """
    if reading.startswith(("array<", "map<", "struct<")):
        return _read_container(DataType.fromDDL(reading), term)
    if reading not in _READERS:
        raise ValueError(
            f"unknown type {reading!r}; expected one of {', '.join(_READERS)}"
        )
    return _READERS[reading](term)


@reusable
def decoded(term: ColumnOrName) -> Column:
    """Decode any term into a struct of `value_kind` and typed fields, at most one of them set.

    Text that is invalid for its datatype gets kind `invalid`. Datatypes without a dedicated field
    are treated as strings. Binary values are hex-encoded and never interpreted.
    """
    kind_by_type = {
        name: name for name in ("int", "long", "double", "float", "boolean")
    }
    kind_by_type["base64Binary"] = "binary"
    is_typed = terms.datatype(term).isin([XSD_PREFIX + name for name in kind_by_type])
    value_kind = F.when(terms.is_uuid(term), "uuid")
    for type_name, kind in kind_by_type.items():
        value_kind = value_kind.when(read_as(term, type_name).isNotNull(), kind)
    plain_text = F.coalesce(read_as(term, "uuid"), terms.stored_text(term))
    text_value = F.when(is_typed, F.hex(read_as(term, "base64Binary"))).otherwise(
        plain_text
    )
    return F.struct(
        value_kind.when(is_typed, "invalid").otherwise("string").alias("value_kind"),
        read_as(term, "whole").alias("long_value"),
        _coalesce_casts("double float", "double", term).alias("double_value"),
        read_as(term, "boolean").alias("boolean_value"),
        text_value.alias("text_value"),
    )
