"""Sort, slice and aggregation steps. Inside a sub-traversal, they apply per origin element."""

from __future__ import annotations

from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from quadweave.plans.frames import replicate_rows
from quadweave.plans.joins import join
from quadweave.plans.ordering import top_per_group, with_global_row_number
from quadweave.plans.scratch import materialize
from quadweave.traversal import shapes, typed
from quadweave.traversal.moves import NavigationSteps
from quadweave.traversal.traversers import By, TraverserKind, Step, unit_bulk

# Slices that end within these limits use a per-task top-N instead of a full sort.
_MAX_TOP_ROWS = 10_000
_MAX_TOP_ROWS_PER_ELEMENT = 1000
_STATS = ("count", "sum", "min", "max", "mean")


def _weighted_sum(value: Column, data_type: DataType) -> Column:
    if typed.is_typed(data_type):
        return typed.exact_sum(value, F.col("bulk"))
    widened = (
        value.cast(typed.EXACT_INTEGER_TYPE)
        if isinstance(data_type, IntegralType)
        else value
    )
    return F.sum(widened * F.col("bulk"))


def _weighted_aggregate(name: str, value: Column, data_type: DataType) -> Column:
    """Build the named aggregate expression, weighting each row by `bulk`.

    For typed values, sum and mean ignore non-numeric values, and min and max prefer numeric ones.
    """
    number = typed.to_number(value, data_type)
    bulk = F.col("bulk")
    is_number = number.isNotNull()
    aggregates = {
        "count": lambda: F.sum(F.when(value.isNull(), 0).otherwise(bulk)),
        "count_distinct": lambda: F.count_distinct(value),
        "sum": lambda: _weighted_sum(value, data_type),
        "mean": lambda: F.sum(number.cast("double") * bulk)
        / F.sum(F.when(is_number, bulk)),
        "min": lambda: F.min(value),
        "max": lambda: F.coalesce(F.max(F.when(is_number, value)), F.max(value)),
        "stats": lambda: F.struct(
            *[_weighted_aggregate(n, value, data_type).alias(n) for n in _STATS]
        ),
    }
    if name not in aggregates:
        raise ValueError(
            f"unknown aggregate {name!r}; expected one of {', '.join(aggregates)}"
        )
    return aggregates[name]()


class ReductionSteps(NavigationSteps):
    """Steps that aggregate, sort or slice a set of traversers."""

    def _as_results(self, df: DataFrame, result: Column) -> Self:
        df = df.select(result.alias("it"), unit_bulk(), *self._scope)
        is_local = self.origins is not None
        reduced = self._with(
            df, kind=TraverserKind.VALUE, marks={}, descending=(), is_narrow=False
        )
        return reduced._with(df, has_moved=is_local)

    def _reduced(self, aggregate: Column, if_empty: Column | None = None) -> Self:
        agg_df = self.rows.groupBy(self._scope).agg(aggregate.alias("total"))
        if if_empty is None:
            return self._as_results(agg_df.where(F.isnotnull("total")), F.col("total"))
        if self.origins is not None:
            agg_df = self.origins.join(agg_df, "origin", "left")
        return self._as_results(agg_df, F.coalesce("total", if_empty))

    def _reduced_values(self, name: str) -> Self:
        self._require(name, TraverserKind.VALUE)
        return self._reduced(_weighted_aggregate(name, *self._typed_column()))

    def count(self) -> Self:
        """Count the traversers."""
        return self._reduced(F.sum("bulk"), if_empty=F.lit(0))

    def sum(self) -> Self:
        """Sum the numeric values. Integer sums are exact, even beyond 64 bits."""
        return self._reduced_values("sum")

    def min(self) -> Self:
        """Compute the minimum value."""
        return self._reduced_values("min")

    def max(self) -> Self:
        """Compute the maximum value."""
        return self._reduced_values("max")

    def mean(self) -> Self:
        """Compute the mean of the values."""
        return self._reduced_values("mean")

    def stats(self) -> Self:
        """Compute a record with the count, sum, min, max and mean of the values in one pass."""
        self._require("stats", TraverserKind.VALUE)
        return self._reduced(
            F.when(
                F.count("*") > 0, _weighted_aggregate("stats", *self._typed_column())
            )
        )

    def fold(self) -> Self:
        """Collect the ids or values into a list, in traversal order or sorted if there is none.

        The list occupies a single row, so this is only allowed in a sub-traversal or after a
        bounded slice.
        """
        if self.origins is None and not self.is_sliced:
            raise ValueError(
                "fold would put a whole result in one row; limit it, or use `local`"
            )
        sort_keys = self._order_keys() if self.descending else []
        weighted_item = F.struct(
            *[key.alias(f"key_{index}") for index, (key, _) in enumerate(sort_keys)],
            self._shown(F.col("it"), self.kind).alias("item"),
            "bulk",
        )
        entries = shapes.sort_by_keys(
            F.collect_list(weighted_item), [descending for _, descending in sort_keys]
        )
        repeated = F.transform(
            entries,
            lambda entry: F.array_repeat(entry["item"], entry["bulk"].cast("int")),
        )
        return self._reduced(F.flatten(repeated), if_empty=F.array())

    def group(self, by: By = None, value: By = None, aggregate: str = "count") -> Self:
        """Group and aggregate the traversers, emitting one (key, value) record per group.

        `by` and `value` each accept a property key or field name, a (name, read type) pair, a
        `Named` reference, a sub-traversal, or None for the current element or value. Without a read
        type, keys with different datatypes form separate groups. `aggregate` is one of count,
        count_distinct, sum, mean, min, max or stats.
        """
        source = self._with_values(key=by, value=value)
        grouped = source.rows.groupBy(*self._scope, "key")
        agg_df = grouped.agg(
            _weighted_aggregate(aggregate, *source._typed_column("value")).alias(
                "value"
            )
        )
        return source._as_results(agg_df, F.struct("key", "value"))

    def group_count(self, by: By = None) -> Self:
        """Count the traversers in each group, emitting one (key, count) record per group."""
        source = self._with_values(key=by)
        counts_df = source.rows.groupBy(*self._scope, "key").agg(
            F.sum("bulk").alias("count")
        )
        return source._as_results(counts_df, F.struct("key", "count"))

    def summarize(self, by: By = None, **fields: Step) -> Self:
        """Emit one record per group, with its `key` and each sub-traversal's result for it."""
        source = self._with_values(key=by)
        keyed_df = source.rows.withColumn("origin", F.struct(*self._scope, "key")).drop(
            "key"
        )
        keyed_df = materialize(keyed_df)
        df = keyed_df.select("origin").distinct()
        members = source._with(keyed_df, origins=df, has_forked=False)
        for name, step in fields.items():
            field_df = (
                members._explored(step)
                ._one_per_origin()
                .toDF("origin", f"field_{name}")
            )
            df = join(df, field_df, "origin", "left")
        record = F.struct(
            "origin.key", *[F.col(f"field_{name}").alias(name) for name in fields]
        )
        return source._as_results(
            df.select(record.alias("record"), "origin.*"), F.col("record")
        )

    def order(self, by: By = None, descending: bool = False) -> Self:
        """Sort by a property key, field, sub-traversal or the current value, with nulls last."""
        return self._unordered().then(by, descending)

    def then(self, by: By = None, descending: bool = False) -> Self:
        """Add a sort key that breaks ties in the preceding keys."""
        source = self._with_values(**{f"by_{len(self.descending)}": by})
        return source._with(source.rows, descending=(*self.descending, descending))

    def _placed(self, reverse: bool = False) -> DataFrame:
        """Merge duplicate rows and add `place`, the position of each row's last traverser.

        Scales to groups of any size.
        """
        numbered_df = with_global_row_number(
            self._merged().rows, [*self._scope, *self._order(reverse)], "bulk"
        )
        if self.origins is None:
            return numbered_df
        offsets_df = numbered_df.groupBy("origin").agg(
            F.expr("min(place - bulk) AS before")
        )
        shifted_df = join(numbered_df, offsets_df, "origin").withColumn(
            "place", F.expr("place - before")
        )
        return shifted_df.drop("before")

    def rank(self, name: str) -> Self:
        """Bind each traverser's 1-based rank to `name`. Duplicates share the lowest rank."""
        ranked = self._with(self._placed())._marked(
            name, F.expr("place - bulk + 1"), TraverserKind.VALUE
        )
        return ranked._with(ranked.rows.drop("place"))

    def _slice(self, start: int, stop: int | None, reverse: bool = False) -> Self:
        df = self._merged().rows
        sort_cols = self._order(reverse)
        if stop is None or stop > (
            _MAX_TOP_ROWS_PER_ELEMENT if self._scope else _MAX_TOP_ROWS
        ):
            numbered_df = self._placed(reverse)
        elif self._scope:
            running_window = Window.partitionBy("origin").orderBy("place")
            numbered_df = top_per_group(df, ["origin"], sort_cols, stop)
            numbered_df = numbered_df.withColumn(
                "place", F.sum("bulk").over(running_window)
            )
        else:
            numbered_df = with_global_row_number(
                df.orderBy(sort_cols).limit(stop), sort_cols, "bulk"
            )
        lower_bound = F.greatest(F.col("place") - F.col("bulk"), F.lit(start))
        clipped_df = numbered_df.withColumn(
            "bulk", F.least("place", F.lit(stop)) - lower_bound
        )
        is_sliced = self.is_sliced or stop is not None
        return self._with(
            clipped_df.where("bulk > 0").drop("place"), is_sliced=is_sliced
        )

    def range(self, start: int, stop: int) -> Self:
        """Keep the traversers from 0-based position `start` (inclusive) to `stop` (exclusive)."""
        return self._slice(start, stop)

    def limit(self, count: int) -> Self:
        """Keep the first `count` traversers."""
        return self._slice(0, count)

    def skip(self, count: int) -> Self:
        """Drop the first `count` traversers."""
        return self._slice(count, None)

    def tail(self, count: int) -> Self:
        """Keep the last `count` traversers."""
        return self._slice(0, count, reverse=True)

    def sample(self, count: int, seed: int = 0) -> Self:
        """Sample `count` traversers uniformly. The result is deterministic for a given seed."""
        expanded_df = replicate_rows(self._unordered()._merged().rows, "bulk", "by_0")
        hashed_df = expanded_df.withColumns(
            {"by_0": F.xxhash64(F.lit(seed), *expanded_df.columns), "bulk": unit_bulk()}
        )
        return self._with(hashed_df, descending=(False,)).limit(count)._unordered()
