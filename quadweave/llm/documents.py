"""Spark helpers for document tables: standard columns, row keys and held-out folds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.plans.frames import spread

ROW_KEY = ["row_id", "row_hash"]


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the `text` column cast to string, so that even an all-null column has that type."""
    return F.col("text").cast("string").alias("text")


def row_key_columns() -> list[Column]:
    """Return the non-null `ROW_KEY` columns, which distinguish texts with a shared or null id."""
    return [
        F.coalesce(doc_id(), F.lit(0)).alias("row_id"),
        F.xxhash64(F.isnull("doc_id"), text()).alias("row_hash"),
    ]


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select (doc_id, text) and any columns derived from them, partitioned across all cores."""
    return spread(docs.select(doc_id(), text())).select("doc_id", "text", *extra_cols)


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return `ROW_KEY` plus all input columns, nested in a `row` struct to avoid name clashes."""
    return docs.select(*row_key_columns(), F.struct("*").alias("row"))


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo `n_folds` is `fold`. Null ids match no fold."""
    return (F.crc32(doc_id().cast("string").cast("binary")) % n_folds).eqNullSafe(fold)
