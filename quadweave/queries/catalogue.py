"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quadweave.queries import (
    algorithms,
    compositions,
    equipment,
    loading,
    organisation,
    projections,
    reading,
    streams,
    traversals,
    upkeep,
    writing,
)

_MODULES = (
    loading,
    projections,
    reading,
    writing,
    traversals,
    compositions,
    organisation,
    equipment,
    upkeep,
    algorithms,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "folder"]
}
