"""Column functions for pair lists: properties as arrays of (prop_key, value_type, value_text).

Internally they are converted to *entries*: arrays of (key, value) with the value as term text.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadweave.functions import names, values
from quadweave.functions.columns import ColumnOrName, is_true, reusable

ENTRIES_TYPE = "array<struct<key: string, value: string>>"


@reusable
def has_illegal_key(pair_list: ColumnOrName) -> Column:
    """Return whether any pair is null or has an invalid key."""
    return is_true(F.exists(pair_list, lambda pair: ~names.is_legal(pair["prop_key"])))


@reusable
def has_null_value(pair_list: ColumnOrName) -> Column:
    """Return whether any pair has a null `value_text`."""
    return is_true(F.exists(pair_list, lambda pair: pair["value_text"].isNull()))


def value(pair: Column) -> Column:
    """Return the value of a pair as term text."""
    return values.value_term(pair["value_type"], pair["value_text"])


def make_entry(key: Column, term: Column) -> Column:
    """Build a (key, value) struct for an entries array."""
    return F.struct(key.alias("key"), term.alias("value"))


def to_entries(
    pair_list: ColumnOrName, encode_key: Callable[[Column], Column] | None = None
) -> Column:
    """Convert a pair list to entries, preserving order. A null list becomes an empty array."""

    def to_entry(pair: Column) -> Column:
        key = pair["prop_key"]
        return make_entry(encode_key(key) if encode_key else key, value(pair))

    return F.coalesce(F.transform(pair_list, to_entry), F.array().cast(ENTRIES_TYPE))


def deduplicate_by_key(entries: ColumnOrName) -> Column:
    """Deduplicate entries by key, keeping the last occurrence."""
    reversed_entries = F.reverse(entries)
    keys = reversed_entries["key"]
    return F.filter(
        reversed_entries,
        lambda entry, index: F.array_position(keys, entry["key"]) == index + 1,
    )
