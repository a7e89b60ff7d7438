"""Support for lists, records and maps as traversal values.

Spark cannot sort, group or join on a map column, so a traversal represents a map as an array of
entries sorted by key, which every step supports. On output it is converted back to a map, and the
typed values at each path of a nested result are cast to a common native type.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from quadweave.functions import terms
from quadweave.functions.containers import contains_map_type, transform_children
from quadweave.plans.scratch import materialize_with_metrics
from quadweave.traversal import typed

# Path to the typed values in a nested value: field names, with None for array elements.
Path = tuple[str | None, ...]

MIXED_READINGS = ("text", "term", "variant")

_ENTRY_FIELDS = ["_key", "_value"]
# Type inference picks the first of these that fits every value at a given path.
_INFERRED_READINGS = ("integral", "exact", "number", "boolean", "date", "dateTime")


def map_entry(key: Column, value: Column) -> Column:
    """Build a map entry struct. Maps are represented as sorted arrays of these entries."""
    return F.struct(key.alias("_key"), value.alias("_value"))


def is_map(data_type: DataType) -> bool:
    """Return whether the type is an array of `map_entry` structs."""
    return (
        getattr(getattr(data_type, "elementType", None), "names", None) == _ENTRY_FIELDS
    )


def is_record(data_type: DataType) -> bool:
    """Return whether the type is a struct other than a typed value."""
    return isinstance(data_type, StructType) and not typed.is_typed(data_type)


def constant(value: Any) -> Column:
    """Convert a Python value to a literal column.

    A dict becomes a map if all its values have the same type, and a struct otherwise.
    """
    if isinstance(value, list):
        return F.array(*map(constant, value))
    if not isinstance(value, dict):
        return F.lit(value)
    if len(set(map(type, value.values()))) > 1:
        return F.struct(*[constant(item).alias(name) for name, item in value.items()])
    return F.create_map(*[constant(part) for pair in value.items() for part in pair])


def sortable(value: Column, data_type: DataType) -> Column:
    """Recursively convert the Spark maps in an input value to sorted arrays of entries."""
    if isinstance(data_type, MapType):

        def convert_entry(entry: Column) -> Column:
            return map_entry(
                entry["key"], sortable(entry["value"], data_type.valueType)
            )

        return F.sort_array(F.transform(F.map_entries(value), convert_entry))
    return (
        transform_children(value, data_type, sortable)
        if contains_map_type(data_type)
        else value
    )


def field(value: Column, data_type: DataType, name: str) -> tuple[Column, DataType]:
    """Return a record field or map value along with its type. A missing map key yields null."""
    if is_map(data_type):
        key_type = data_type.elementType["_key"].dataType
        matches = F.filter(
            value,
            lambda entry: to_plain_value(entry["_key"], key_type).cast("string")
            == name,
        )
        return F.get(matches, 0)["_value"], data_type.elementType["_value"].dataType
    if not is_record(data_type) or name not in data_type.names:
        raise KeyError(f"these values have no field {name!r}")
    return value[name], data_type[name].dataType


def items(value: Column, data_type: DataType) -> Column:
    """Convert a value to an array of its items.

    Lists are unchanged, maps and records yield one (key, value) struct per entry or field, and
    scalars are wrapped in a single-element array.
    """

    def make_pair(key: Column, item: Column) -> Column:
        return F.struct(key.alias("key"), item.alias("value"))

    if is_map(data_type):
        return F.transform(
            value, lambda entry: make_pair(entry["_key"], entry["_value"])
        )
    if not is_record(data_type):
        return value if isinstance(data_type, ArrayType) else F.array(value)
    fields = {name: value[name] for name in data_type.names}
    if len({f.dataType.simpleString() for f in data_type}) > 1:
        if any(
            isinstance(f.dataType, ArrayType) or is_record(f.dataType)
            for f in data_type
        ):
            raise TypeError(
                "these fields have no common type; select one of them instead"
            )
        fields = {
            name: typed.as_typed(*field(value, data_type, name)) for name in fields
        }
    return F.array(*[make_pair(F.lit(name), item) for name, item in fields.items()])


def sort_by_keys(structs: Column, descending: Sequence[bool]) -> Column:
    """Sort an array of structs by the fields key_0, key_1 and so on, with nulls last."""

    def compare(left: Column, right: Column) -> Column:
        comparisons = []
        for index, is_descending in enumerate(descending):
            left_key = left[f"key_{index}"]
            right_key = right[f"key_{index}"]
            is_left_first = right_key.isNull() | (
                left_key > right_key if is_descending else left_key < right_key
            )
            comparisons.append(
                F.when(
                    ~left_key.eqNullSafe(right_key),
                    F.when(is_left_first, -1).otherwise(1),
                )
            )
        return F.coalesce(*comparisons, F.lit(0))

    return F.array_sort(structs, compare) if descending else F.sort_array(structs)


def _find_typed_paths(data_type: DataType, path: Path = ()) -> Iterator[Path]:
    if typed.is_typed(data_type):
        yield path
    elif isinstance(data_type, ArrayType):
        yield from _find_typed_paths(data_type.elementType, (*path, None))
    elif isinstance(data_type, StructType):
        for f in data_type:
            yield from _find_typed_paths(f.dataType, (*path, f.name))


def _convert_nested(
    value: Column,
    data_type: DataType,
    convert: Callable[[Column, Path], Column],
    path: Path = (),
) -> Column:
    if typed.is_typed(data_type):
        return convert(value, path)
    if (
        not any(_find_typed_paths(data_type))
        and f"<{_ENTRY_FIELDS[0]}:" not in data_type.simpleString()
    ):
        return value
    if isinstance(data_type, ArrayType):
        item_type = data_type.elementType
        item_path = (*path, None)
        converted = F.transform(
            value, lambda item: _convert_nested(item, item_type, convert, item_path)
        )
        return F.map_from_entries(converted) if is_map(data_type) else converted
    fields = [
        _convert_nested(value[f.name], f.dataType, convert, (*path, f.name)).alias(
            f.name
        )
        for f in data_type
    ]
    return F.when(value.isNotNull(), F.struct(*fields))


def to_plain_value(
    value: Column, data_type: DataType, read_type: str = "text"
) -> Column:
    """Recursively convert entry arrays to Spark maps and read typed values as `read_type`.

    Typed map keys become term strings, since any other read type could produce duplicate keys.
    """

    def read_value(typed_value: Column, path: Path) -> Column:
        return typed.read_as(
            typed_value, "term" if _ENTRY_FIELDS[0] in path else read_type
        )

    return _convert_nested(value, data_type, read_value)


def _extract_at_path(
    value: Column, path: Path, extract: Callable[[Column], Column], reduce_array
) -> Column:
    """Apply `extract` to the value at `path`, reducing arrays along it with `reduce_array`."""
    if not path:
        return F.when(value.isNotNull(), extract(value))
    if path[0] is not None:
        return _extract_at_path(value[path[0]], path[1:], extract, reduce_array)
    return reduce_array(
        F.transform(
            value, lambda item: _extract_at_path(item, path[1:], extract, reduce_array)
        )
    )


def _is_lossless(value: Column, read_type: str, is_key: bool) -> Column:
    """Check that reading as `read_type` is lossless. Keys must also keep their lexical form."""
    converted = typed.read_as(value, read_type)
    if is_key:
        return converted.cast("string").eqNullSafe(typed.read_as(value, "text"))
    if read_type == "number":
        return converted.isNotNull() & (
            typed.read_as(value, "exact").isNull() | (F.abs(converted) < 2.0**53)
        )
    return converted.isNotNull()


def _build_type_checks(path: Path) -> dict[str, Column]:
    """Build aggregates that check which read types fit all typed values at `path`.

    The path starts with a top-level column name.
    """
    is_key = path[-1] == "key" or _ENTRY_FIELDS[0] in path

    def min_at_path(extract: Callable[[Column], Column]) -> Column:
        return F.min(_extract_at_path(F.col(path[0]), path[1:], extract, F.array_min))

    def get_datatype(value: Column) -> Column:
        term = typed.read_as(value, "term")
        return F.coalesce(terms.language(term), terms.datatype(term), terms.kind(term))

    checks = {
        r: min_at_path(lambda value, r=r: _is_lossless(value, r, is_key))
        for r in _INFERRED_READINGS
    }
    if is_key:
        max_datatype = F.max(
            _extract_at_path(F.col(path[0]), path[1:], get_datatype, F.array_max)
        )
        checks["term"] = min_at_path(get_datatype) != max_datatype
    return checks


def _as_variant(value: Column) -> Column:
    read_types = (*_INFERRED_READINGS, "text")
    return F.coalesce(
        *[typed.read_as(value, read_type).cast("variant") for read_type in read_types]
    )


def with_inferred_types(
    df: DataFrame, column_names: Sequence[str], mixed: str = "text"
) -> DataFrame:
    """Convert the given columns to native Spark types, inferring a lossless type for each path.

    Typed values with no common type are read as `mixed`, one of `MIXED_READINGS`. Values in a `key`
    field identify groups, so they are rendered as term strings if their datatypes differ.
    """
    if mixed not in MIXED_READINGS:
        raise ValueError(
            f"values of mixed types can be one of {', '.join(MIXED_READINGS)}"
        )
    types = {name: df.schema[name].dataType for name in column_names}
    paths = [
        path
        for name in column_names
        for path in _find_typed_paths(types[name], (name,))
    ]
    checks = {
        f"{read_type}_{index}": check
        for index, path in enumerate(paths)
        for read_type, check in _build_type_checks(path).items()
    }
    df, metrics = materialize_with_metrics(df, **checks) if checks else (df, {})

    def cast_to_inferred(value: Column, path: Path) -> Column:
        candidates = (
            r
            for r in ("term", *_INFERRED_READINGS)
            if metrics.get(f"{r}_{paths.index(path)}")
        )
        read_type = next(
            candidates,
            "text" if mixed == "variant" and _ENTRY_FIELDS[0] in path else mixed,
        )
        return (
            _as_variant(value)
            if read_type == "variant"
            else typed.read_as(value, read_type)
        )

    return df.withColumns(
        {
            n: _convert_nested(F.col(n), types[n], cast_to_inferred, (n,))
            for n in column_names
        }
    )
