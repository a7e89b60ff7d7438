"""Ranking and window operations that avoid sorting a whole table or skewed group in one task."""

import itertools
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadweave.functions.columns import ColumnOrName
from quadweave.plans.scratch import materialize, materialize_with_metrics

# A window partition may span this many bits of an integer order column.
SLICE_BITS = 20
# Number of hash buckets used to detect skewed groups that need slicing.
_NUM_BUCKETS = 2**14


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the top `count` rows per group, with a 1-based row number in column `place`.

    Spark applies limits of up to 1,000 in each task before the shuffle, so a skewed group shuffles
    only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= count)


def with_global_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], weight: ColumnOrName | None = None
) -> DataFrame:
    """Add a `place` column with the 1-based global row number, or the running total of `weight`.

    Rows are range-partitioned and numbered within each partition. Only one total per partition is
    collected to compute the offsets. `order` should have no ties.
    """
    weight = F.lit(1) if weight is None else weight
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    sizes = (totals.get(index, 0) for index in range(max(totals, default=0)))
    offsets = json.dumps(list(itertools.accumulate(sizes, initial=0)))
    offset = F.get(F.from_json(F.lit(offsets), "array<bigint>"), "_range")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn("place", offset + F.sum(weight).over(window)).drop(
        "_range"
    )


def compute_order_bits(count: int, least: int | None, greatest: int | None) -> int:
    """Compute `bits` for `with_preceding_max` from the order column's distinct count and range."""
    return (greatest - least).bit_length() if count > 2**SLICE_BITS else 0


def materialize_with_order_bits(df: DataFrame, order: str) -> tuple[DataFrame, int]:
    """Materialize `df` and apply `compute_order_bits` to its `order` column in the same pass."""
    materialized, metrics = materialize_with_metrics(
        df, least=F.min(order), greatest=F.max(order)
    )
    return materialized, compute_order_bits(
        metrics["rows"], metrics["least"], metrics["greatest"]
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Mapping[str, Column],
    bits: int,
) -> DataFrame:
    """Add a column per entry of `values` with its maximum over the preceding rows in the group.

    `order` is an integer column, and `bits` comes from `compute_order_bits`. If a group could be
    too large for one task, the input is materialized and its group sizes are counted. Skewed
    groups are split into slices by `order`. Each slice is windowed independently and combined with
    the maximum carried over from earlier slices, computed recursively on one row per slice.
    """

    def apply_window(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(order)
        window = window.rangeBetween(Window.unboundedPreceding, -1)
        return input_df.withColumns(
            {name: F.max(v).over(window) for name, v in values.items()}
        )

    if bits <= SLICE_BITS:
        return apply_window(df, keys)

    df = materialize(df)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))
    skewed_buckets = (
        df.groupBy(bucket).count().where(F.col("count") > 2**SLICE_BITS).collect()
    )
    if not skewed_buckets:
        return apply_window(df, keys)

    is_skewed = bucket.isin([row[0] for row in skewed_buckets])
    # Wrap the keys in a struct for a null-safe join: null struct fields compare equal.
    group_col = f"{order}_group"
    slice_col = f"{order}_slice"
    carry_cols = {name: f"{name}_carried" for name in values}
    sliced = df.where(is_skewed).withColumns(
        {group_col: F.struct(*keys), slice_col: F.shiftright(order, SLICE_BITS)}
    )
    slice_maxima = sliced.groupBy(group_col, slice_col).agg(
        *[F.max(values[name]).alias(carry) for name, carry in carry_cols.items()]
    )
    preceding_maxima = with_preceding_max(
        slice_maxima,
        [group_col],
        slice_col,
        {c: F.col(c) for c in carry_cols.values()},
        bits - SLICE_BITS,
    )
    return apply_window(df.where(~is_skewed), keys).unionByName(
        apply_window(sliced, [group_col, slice_col])
        .join(preceding_maxima, [group_col, slice_col])
        .withColumns(
            {name: F.greatest(name, carry) for name, carry in carry_cols.items()}
        )
        .drop(group_col, slice_col, *carry_cols.values())
    )
