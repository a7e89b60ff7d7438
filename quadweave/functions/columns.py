"""Helpers for building column expressions."""

import functools
from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Return `condition` with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def evaluate_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive expression, evaluating it once however often it is used."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder. Calls with Column arguments bypass the cache.

    Each expression node costs several Py4J calls, and a job builds the same large expressions,
    such as the vertex id decoder, many times.
    """

    @functools.lru_cache(maxsize=256)
    def cached_build(_context, *args, **kwargs):
        return build(*args, **kwargs)

    @functools.wraps(build)
    def wrapper(*args, **kwargs):
        if any(isinstance(arg, Column) for arg in (*args, *kwargs.values())):
            return build(*args, **kwargs)
        return cached_build(SparkContext._active_spark_context, *args, **kwargs)

    return wrapper
