"""Point lookups on large sorted tables that read only the Parquet pages containing the keys.

A join scans all of its larger side, so small key sets are inlined into a pushdown predicate
instead. Parquet evaluates it against row group statistics, Bloom filters and page indexes.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.plans.joins import prune_to_batch_ranges, semi_join

MAX_SOUGHT_KEYS = 1024

_MAX_KEY_BYTES = 2048
# For longer IN lists, Parquet checks only the list's min and max against each page.
_MAX_IN_LIST_SIZE = 10


def is_seekable(name: str) -> Column:
    """Check whether a string column's value is short enough for `collect_seek_keys`."""
    return F.octet_length(name) <= _MAX_KEY_BYTES


def collect_seek_keys(keys: DataFrame, share: float = 1.0) -> list[str] | None:
    """Collect the distinct strings of a single-column DataFrame, or None if too long or too many.

    The limit is `MAX_SOUGHT_KEYS * share`. Lower `share` for keys that are expensive to look up.
    """
    max_keys = int(MAX_SOUGHT_KEYS * share)
    distinct_keys = keys.toDF("key").dropna().distinct()
    seekable_keys = distinct_keys.select(F.when(is_seekable("key"), F.col("key")))
    values = [row[0] for row in seekable_keys.take(max_keys + 1)]
    return None if len(values) > max_keys or None in values else sorted(values)


def _sql_string_literal(text: str) -> str:
    return f"string(X'{text.encode().hex()}')"


def _balanced_or(exprs: list[str]) -> str:
    """Combine predicates into a balanced OR tree; a chain of 1,000 would overflow the stack."""
    if len(exprs) == 1:
        return exprs[0]
    return f"({_balanced_or(exprs[: len(exprs) // 2])} OR {_balanced_or(exprs[len(exprs) // 2 :])})"


def _chunked_in_predicates(name: str, literals: list[str]) -> list[str]:
    starts = range(0, len(literals), _MAX_IN_LIST_SIZE)
    return [
        f"{name} IN ({', '.join(literals[i : i + _MAX_IN_LIST_SIZE])})" for i in starts
    ]


def has_first_word(name: str, texts: Iterable[str]) -> Column:
    """Check whether a column shares its first word with any of `texts`, via one hash set lookup."""
    words = [_sql_string_literal(text.partition(" ")[0]) for text in texts]
    return F.expr(
        f"substring_index({name}, ' ', 1) IN ({', '.join(words)})" if words else "false"
    )


def seek_filter(
    name: str, texts: Iterable[str], first_words: Iterable[str] = ()
) -> Column:
    """Build a pushdown predicate for values in `texts` or whose first word is in `first_words`."""
    texts, first_words = sorted(set(texts)), sorted(set(first_words))
    predicates = _chunked_in_predicates(
        name, [_sql_string_literal(text) for text in texts]
    )
    predicates += [
        f"{name} >= {_sql_string_literal(w)} AND {name} < {_sql_string_literal(w + '!')}"
        for w in first_words
    ]
    if not predicates:
        return F.lit(False)
    # Run the hash lookup first to short-circuit the comparisons for a page's non-matching rows.
    return has_first_word(name, texts + first_words) & F.expr(_balanced_or(predicates))


def filter_by_integer_keys(table: DataFrame, batch: DataFrame, name: str) -> DataFrame:
    """Return the rows of `table` whose value in the integer column `name` exists in `batch`.

    Small key sets use point lookups, however sparse. Larger ones use range pruning and a semi-join.
    """
    key_rows = batch.select(name).dropna().distinct().take(MAX_SOUGHT_KEYS + 1)
    if len(key_rows) > MAX_SOUGHT_KEYS:
        return semi_join(prune_to_batch_ranges(table, batch, name), batch, name)
    predicates = _chunked_in_predicates(
        name, [f"{row[0]}L" for row in sorted(key_rows)]
    )
    return table.where(_balanced_or(predicates) if predicates else "false")


class ReadCost(NamedTuple):
    """Scan metrics for a query: rows returned, rows scanned and files opened."""

    rows: int
    rows_scanned: int
    files_opened: int


def _iter_file_scans(plan) -> Iterator:
    node_type = plan.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        yield plan
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _iter_file_scans(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_file_scans(plan.plan())
    else:
        for index in range(plan.children().size()):
            yield from _iter_file_scans(plan.children().apply(index))


def measure_read_cost(df: DataFrame, location: str) -> ReadCost:
    """Execute `df` and return its row count and the metrics of its file scans under `location`."""
    execution = df.select("*")._jdf.queryExecution()
    row_count = execution.toRdd().count()
    scan_metrics = [
        scan.metrics()
        for scan in _iter_file_scans(execution.executedPlan())
        if f"{location}/" in scan.relation().location().rootPaths().toString()
    ]

    def sum_metric(metric_name: str) -> int:
        return sum(metrics.apply(metric_name).value() for metrics in scan_metrics)

    return ReadCost(row_count, sum_metric("numOutputRows"), sum_metric("numFiles"))
