"""Lossless serialization of arrays, maps and structs to and from a single text or binary literal."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from quadweave.functions.columns import ColumnOrName, evaluate_once

# Spark's default JSON formats truncate timestamps to milliseconds and use the session time zone.
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "columnNameOfCorruptRecord": "unreadable",
}


def _float_to_bits(value: Column) -> Column:
    """Return the IEEE 754 bits of a non-NaN 32-bit float as an unsigned integer."""
    magnitude = F.least(F.abs(value).cast("double"), F.lit(2.0**128))
    exponent = F.greatest(F.floor(F.log2(magnitude)), F.lit(-126))
    # The leading bit carries into the exponent, which also corrects a log2 that rounded too low.
    significand = (magnitude * F.pow(F.lit(2.0), 23 - exponent)).cast("bigint")
    is_negative = (value < 0) | (F.pow(value, F.lit(-1.0)) < 0)
    return (
        F.shiftleft(exponent + 126, 23)
        + significand
        + F.when(is_negative, 1 << 31).otherwise(0)
    )


def _bits_to_float(bits: Column) -> Column:
    exponent = F.shiftright(bits, 23).bitwiseAND(255)
    fraction = bits.bitwiseAND((1 << 23) - 1)
    significand = F.when(exponent > 0, fraction + (1 << 23)).otherwise(fraction)
    finite = significand * F.pow(F.lit(2.0), F.greatest(exponent, F.lit(1)) - 150)
    magnitude = (
        F.when(exponent < 255, finite)
        .when(fraction == 0, float("inf"))
        .otherwise(float("nan"))
    )
    return (magnitude * (1 - 2 * F.shiftright(bits, 31))).cast("float")


def is_packable(vector: ColumnOrName) -> Column:
    """Check that a float array contains no null or NaN elements."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x))


def pack_floats(vector: ColumnOrName) -> Column:
    """Pack a 32-bit float array into big-endian bytes. Return null if `is_packable` fails."""

    def float_to_hex(value: Column) -> Column:
        return F.lpad(F.hex(_float_to_bits(value)), 8, "0")

    return F.when(
        is_packable(vector),
        F.unhex(F.array_join(F.transform(vector, float_to_hex), "")),
    )


def unpack_floats(data: ColumnOrName) -> Column:
    """Unpack the output of `pack_floats`. Return null if the length is not a multiple of 4."""

    def unpack(packed: Column) -> Column:
        words = F.regexp_extract_all(F.hex(packed), F.lit(".{8}"), 0)
        bits = F.transform(words, lambda word: F.conv(word, 16, 10).cast("bigint"))
        return F.when(F.length(packed) % 4 == 0, F.transform(bits, _bits_to_float))

    return evaluate_once(data, unpack)


def transform_children(
    value: Column, data_type: DataType, convert: Callable[[Column, DataType], Column]
) -> Column:
    """Apply `convert` to array elements, map values or struct fields. Other types pass through."""
    match data_type:
        case ArrayType():
            return F.transform(value, lambda item: convert(item, data_type.elementType))
        case MapType():
            return F.transform_values(
                value, lambda _, item: convert(item, data_type.valueType)
            )
        case StructType():
            fields = [
                convert(value[f.name], f.dataType).alias(f.name) for f in data_type
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
    return value


def contains_map_type(data_type: DataType) -> bool:
    """Return whether a type is a map or contains one at any nesting depth."""
    return "map<" in data_type.simpleString()


def _map_entries_type(data_type: DataType) -> ArrayType | None:
    """Return the entry array type for a map with non-string keys, or None for any other type.

    JSON object keys must be strings, so these maps are serialized as arrays of entries.
    """
    if not isinstance(data_type, MapType) or data_type.keyType == StringType():
        return None
    return ArrayType(
        StructType().add("key", data_type.keyType).add("value", data_type.valueType)
    )


def _to_json_compatible_type(data_type: DataType) -> DataType:
    match _map_entries_type(data_type) or data_type:
        case ArrayType(elementType=item_type):
            return ArrayType(_to_json_compatible_type(item_type))
        case MapType(valueType=item_type):
            return MapType(StringType(), _to_json_compatible_type(item_type))
        case StructType(fields=fields):
            return StructType(
                [
                    StructField(f.name, _to_json_compatible_type(f.dataType))
                    for f in fields
                ]
            )
    return data_type


def _encode_maps(value: Column, data_type: DataType) -> Column:
    if entries_type := _map_entries_type(data_type):
        return _encode_maps(F.map_entries(value), entries_type)
    return (
        transform_children(value, data_type, _encode_maps)
        if contains_map_type(data_type)
        else value
    )


def _decode_maps(value: Column, data_type: DataType) -> Column:
    if entries_type := _map_entries_type(data_type):
        return F.map_from_entries(_decode_maps(value, entries_type))
    return (
        transform_children(value, data_type, _decode_maps)
        if contains_map_type(data_type)
        else value
    )


def to_json(value: Column, data_type: DataType) -> Column:
    """Serialize an array, map or struct to JSON, preserving precision, nulls and duplicates."""
    return F.to_json(_encode_maps(value, data_type), _JSON_OPTIONS)


def from_json(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse the output of `to_json`. Return null unless the text fully matches `data_type`."""
    schema = (
        StructType()
        .add("value", _to_json_compatible_type(data_type))
        .add("unreadable", StringType())
    )
    parsed = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit("}")), schema, _JSON_OPTIONS
    )
    return evaluate_once(
        parsed,
        lambda row: F.when(
            row["unreadable"].isNull(), _decode_maps(row["value"], data_type)
        ),
    )
