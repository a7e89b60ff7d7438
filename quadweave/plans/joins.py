"""Skew-resistant equi-joins for data with hot keys, such as hub vertices."""

import functools
import math
import operator
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.plans.frames import (
    distinct_rows,
    repartition_by_hash,
    is_broadcastable,
    get_shuffle_partitions,
)
from quadweave.plans.scratch import materialize, materialize_all

JoinKeys = str | Sequence[str]

PAIRS_PER_TASK = 2_000_000
_MAX_FAN_OUT_TASKS = 200_000
_CELLS_PER_TASK = 4
_MAX_REQUESTS_PER_KEY = 256
_RANGE_BITS = 16
_MAX_RANGES = 32
_FLOAT_TYPES = ("float", "double")
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 2**20
# String bounds are truncated to this prefix to keep them short and encoding-independent.
_ASCII_PREFIX_PATTERN = "^[ -~]{0,128}"


def _listed(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _key_hash_expr(keys: Sequence[str], seed: int = 0) -> str:
    return f"xxhash64({seed}, {', '.join(f'`{key}`' for key in keys)})"


def join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join so that AQE can split skewed partitions. Key types must match on both sides.

    A hash of the join keys is prepended to them for two reasons. First, Spark only splits a skewed
    partition if no other operator shares the join's shuffles; an adjacent aggregation on the same
    key would share them and send all of a hub's rows to one task. Second, a sort-merge join is
    fastest when the leading bytes of its first key differ, but IRIs share a common prefix. Spark
    still broadcasts a side that it measures to be small.
    """
    keys = _listed(on)
    if how in ("left_semi", "left_anti"):
        return _filtering_join(left, right, keys, how)
    hash_expr = f"{_key_hash_expr(keys)} AS _fingerprint"
    left = left.selectExpr("*", hash_expr)
    right = right.selectExpr("*", hash_expr)
    return left.join(right, ["_fingerprint", *keys], how).drop("_fingerprint")


def _filtering_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Semi- or anti-join with the hash in the join condition, so Spark can push the join down.

    Pushdown can make two such joins adjacent, so each uses its own hash seed.
    """
    seed = right.semanticHash()
    right_keys = [f"_sought_{index}" for index in range(len(keys))]
    predicates = [f"{_key_hash_expr(keys, seed)} = {_key_hash_expr(right_keys, seed)}"]
    predicates += [f"`{key}` = {name}" for key, name in zip(keys, right_keys)]
    renamed = right.selectExpr(
        *[f"`{key}` AS {name}" for key, name in zip(keys, right_keys)]
    )
    return left.join(renamed, F.expr(" AND ".join(predicates)), how)


def semi_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows of `left` whose join key exists in `right`."""
    return join(left, right.select(_listed(on)).distinct(), on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows of `left` whose join key does not exist in `right`."""
    return join(left, right.select(_listed(on)).distinct(), on, "left_anti")


def mark_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` to `left` indicating whether the join key exists in `right`."""
    right_keys = right.select(_listed(on)).distinct().withColumn(flag_col, F.lit(True))
    return join(left, right_keys, on, "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def _build_bloom_filter(batch: DataFrame, keys: list[str]) -> tuple[DataFrame, Column]:
    """Return a Bloom filter as a table of 64-bit words, and the join condition that probes it."""
    hash_expr = _key_hash_expr(keys, seed=1)
    word_index = f"pmod({hash_expr}, {_BLOOM_FILTER_WORDS})"
    bit_positions = [
        f"int(shiftright({hash_expr}, {shift}) & 63)" for shift in (32, 48)
    ]
    mask = " | ".join(f"shiftleft(1L, {pos})" for pos in bit_positions)
    words = batch.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    predicates = [
        f"{word_index} = _word",
        *[f"getbit(_bits, {pos}) = 1" for pos in bit_positions],
    ]
    return F.broadcast(words), F.expr(" AND ".join(predicates))


def bloom_prefilter(table: DataFrame, batch: DataFrame, on: JoinKeys) -> DataFrame:
    """Filter `table` to the keys in `batch` without shuffling it. False positives may remain.

    Spark pushes the filter down to the scan, even through a `distinct`. The batch is read an extra
    time, so it should be materialized. If the batch is broadcastable, no Bloom filter is needed
    and `table` is returned unchanged.
    """
    if is_broadcastable(batch):
        return table
    return table.join(*_build_bloom_filter(batch, _listed(on)), "left_semi")


def pick(table: DataFrame, batch: DataFrame, on: JoinKeys) -> DataFrame:
    """Semi-join a large table with a much smaller batch, shuffling only Bloom filter matches."""
    return semi_join(bloom_prefilter(table, batch, on), batch, on)


def bloom_anti_join(
    table: DataFrame,
    batch: DataFrame,
    on: JoinKeys,
    by: JoinKeys = (),
    scan_filter: Column | None = None,
) -> DataFrame:
    """Anti-join a large table with a much smaller batch, shuffling only Bloom filter matches.

    `by` optionally selects a subset of the join keys for the Bloom filter. `scan_filter` is a
    predicate that all matches are known to satisfy; it lets the table's second scan skip files.
    """
    if is_broadcastable(batch):
        return join(table, batch, on, "left_anti")
    bloom, may_match = _build_bloom_filter(batch, _listed(by or on))
    may_match = may_match if scan_filter is None else may_match & scan_filter
    candidates = table.join(bloom, may_match, "left_semi")
    return table.join(bloom, may_match, "left_anti").union(
        join(candidates, batch, on, "left_anti")
    )


def bloom_mark_join(
    table: DataFrame, batch: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Mark-join a large table with a much smaller batch, shuffling only Bloom filter matches."""
    if is_broadcastable(batch):
        return mark_join(table, batch, on, flag_col)
    matched = pick(table, batch, on).withColumn(flag_col, F.lit(True))
    return matched.union(
        bloom_anti_join(table, batch, on).withColumn(flag_col, F.lit(False))
    )


def deduplicate_wide_rows(df: DataFrame, on: JoinKeys) -> DataFrame:
    """Deduplicate wide rows with mostly unique keys, shuffling full rows only for repeated keys.

    For all other rows, only the key hash is shuffled. The input is read more than once.
    """
    # Normalize -0.0 to 0.0, as `distinct` does. Inside nested types, only a grouping can do that.
    if any(re.search(r"<.*\b(float|double)\b", dtype) for _, dtype in df.dtypes):
        return distinct_rows(df)
    float_cols = {
        name: F.col(f"`{name}`") for name, dtype in df.dtypes if dtype in _FLOAT_TYPES
    }
    normalized_cols = {
        name: col + F.lit(0).cast("float") for name, col in float_cols.items()
    }
    hashed = df.withColumns(
        {**normalized_cols, "_key_hash": F.expr(_key_hash_expr(_listed(on)))}
    )
    counts = (
        repartition_by_hash(hashed.select("_key_hash"), "_key_hash")
        .groupBy("_key_hash")
        .count()
    )
    dup_hashes = materialize(counts.where("count > 1").drop("count"))
    deduped = distinct_rows(pick(hashed, dup_hashes, "_key_hash").drop("_key_hash"))
    return (
        bloom_anti_join(hashed, dup_hashes, "_key_hash")
        .drop("_key_hash")
        .union(deduped)
    )


def anti_join_batch(batch: DataFrame, table: DataFrame, on: JoinKeys) -> DataFrame:
    """Anti-join `batch` against a table that may be much larger.

    Spark cannot broadcast the left side of an anti-join. Semi-joining `table` with the batch first
    lets Spark broadcast a small batch and scan the table instead of shuffling it.
    """
    return anti_join(batch, semi_join(table, batch, on), on)


def prune_to_batch_ranges(
    table: DataFrame, batch: DataFrame, key_col: str
) -> DataFrame:
    """Filter a growing table to the ranges of the integer `key_col` that `batch` covers.

    The range predicates are pushed down to the scan. If keys increase over time, only the latest
    files and those matching late-arriving rows are read. More than `_MAX_RANGES` ranges are
    collapsed into one.
    """
    bounds = F.min(key_col), F.max(key_col)
    ranges = (
        batch.groupBy(F.shiftright(key_col, _RANGE_BITS))
        .agg(*bounds)
        .take(_MAX_RANGES + 1)
    )
    if len(ranges) > _MAX_RANGES:
        ranges = batch.agg(*bounds).collect()
    predicates = (F.col(key_col).between(*row[-2:]) for row in ranges)
    return table.where(functools.reduce(operator.or_, predicates, F.lit(False)))


def batch_range_filter(
    batch: DataFrame, *string_cols: str, per: JoinKeys = ()
) -> Column:
    """Build a pushdown predicate that keeps at least every row matching a row of `batch`.

    For each group of the `per` columns, it checks the batch's min/max range in each of
    `string_cols`. More than `_MAX_RANGES` groups are collapsed into one. Matching is null-safe.
    """

    def column_stats(name: str) -> Column:
        bounds = [
            F.regexp_extract(agg(name), _ASCII_PREFIX_PATTERN, 0)
            for agg in (F.min, F.max)
        ]
        return F.struct(*bounds, F.bool_or(F.isnull(name)))

    def range_predicate(
        name: str, stats: tuple[str | None, str | None, bool | None]
    ) -> Column:
        col, (lower, upper, has_null) = F.col(name), stats
        in_range = (col >= lower) & (col < F.lit(upper)) | col.startswith(F.lit(upper))
        return in_range | col.isNull() if has_null else in_range

    group_cols = _listed(per)
    names = [*group_cols, *string_cols]
    ranges = (
        batch.groupBy(group_cols)
        .agg(*map(column_stats, names))
        .drop(*group_cols)
        .take(_MAX_RANGES + 1)
    )
    if len(ranges) > _MAX_RANGES:
        ranges = batch.agg(*map(column_stats, names)).collect()
    predicates = (
        functools.reduce(operator.and_, map(range_predicate, names, row))
        for row in ranges
    )
    return functools.reduce(operator.or_, predicates, F.lit(False))


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Run a many-to-many inner join, balancing tasks by output size rather than input size.

    A vertex with 100,000 incoming and outgoing edges is too small for Spark's skew detection, yet
    it produces ten billion walks. This counts the output pairs per key first, salts both sides of
    each hot key into a grid of cells, and scales the task count to the output. Each pair is joined
    in exactly one cell. Both inputs are read more than once, so they should be materialized.
    """
    keys = _listed(on)
    tagged = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    key_counts = tagged.groupBy(keys).agg(
        F.count_if("is_left").cast("double").alias("lefts"),
        F.count_if(~F.col("is_left")).cast("double").alias("rights"),
    )
    num_pairs = F.col("lefts") * F.col("rights")
    total_pairs = key_counts.agg(F.sum(num_pairs)).first()[0] or 0
    if total_pairs <= pairs_per_task:
        return join(left, right, keys)

    num_tasks = min(math.ceil(total_pairs / pairs_per_task), _MAX_FAN_OUT_TASKS)
    num_tasks = max(num_tasks, get_shuffle_partitions(left.sparkSession))
    num_cells = F.ceil(num_pairs / (total_pairs / num_tasks / _CELLS_PER_TASK))
    height = F.least(
        num_cells, F.ceil(F.sqrt(num_cells * F.col("lefts") / F.col("rights")))
    )
    grids = key_counts.where(num_pairs > 0).select(
        *keys, height.alias("_height"), F.ceil(num_cells / height).alias("_width")
    )

    def hash_salt(df: DataFrame, size_col: str) -> Column:
        return F.pmod(F.xxhash64(*df.columns), F.col(size_col))

    def explode_salts(size_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(size_col) - 1))

    def add_salts(df: DataFrame, row_salt: Column, column_salt: Column) -> DataFrame:
        salted = join(df, grids, keys).select(
            *df.columns, row_salt.alias("_row"), column_salt.alias("_column")
        )
        return salted.repartition(num_tasks, *keys, "_row", "_column")

    salted_left = add_salts(left, hash_salt(left, "_height"), explode_salts("_width"))
    salted_right = add_salts(
        right, explode_salts("_height"), hash_salt(right, "_width")
    )
    return salted_left.join(salted_right, [*keys, "_row", "_column"]).drop(
        "_row", "_column"
    )


def request_join(requests: DataFrame, table: DataFrame, on: JoinKeys) -> DataFrame:
    """Inner-join lookup requests, whose keys are mostly unique, with a large table.

    If `requests` has no hot keys, each task's output is proportional to its input, which AQE
    balances. Otherwise this falls back to a `fan_out_join` with the matching rows of the table.
    """
    hot_keys = (
        requests.groupBy(_listed(on))
        .count()
        .where(F.col("count") > _MAX_REQUESTS_PER_KEY)
    )
    if hot_keys.isEmpty():
        return join(requests, table, on)
    return fan_out_join(*materialize_all(requests, semi_join(table, requests, on)), on)
