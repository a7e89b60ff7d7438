"""Finding a given set of word shingles in a corpus, with built-in functions only."""

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.llm.documents import ROW_KEY, row_key_columns, select_texts
from quadweave.plans.scratch import GrowingTable, materialize_with_metrics

SHINGLES_PER_PASS = 4_000_000

_SEPARATORS = "".join(symbol for symbol in map(chr, range(128)) if not symbol.isalnum())


def tokenize_words(text: Column) -> Column:
    """The runs of ASCII letters, digits and non-ASCII characters, with A to Z in lower case."""
    # One translation and a split at a plain space take a fraction of the time of a pattern.
    spaced = F.translate(
        F.coalesce(text.cast("string"), F.lit("")),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(spaced, " "), "")


def with_shingles(frame: DataFrame, position: str) -> DataFrame:
    """A row for every run of `size` of the `words`, with its `position` and its hash `shingle`.

    Positions count from 0. A size of 0 gives a single row.
    """
    last = F.when(F.col("size") > 0, F.size("words") - F.col("size")).otherwise(0)
    placed = frame.where(last >= 0).withColumn(
        position, F.explode(F.sequence(F.lit(0), last))
    )
    return placed.withColumn(
        "shingle", F.xxhash64(F.slice("words", F.col(position) + 1, "size"))
    )


def _iter_occurrence_blocks(
    docs: DataFrame, wanted: DataFrame, shingles_per_pass: int
) -> Iterator[DataFrame]:
    """The occurrences in `docs` of one block of the `wanted` (size, shingle) after the other.

    The corpus is never shuffled. The wanted hashes are counted and broadcast, about
    `shingles_per_pass` at a time. The first pass also has a row of size 0 for every document.
    """
    hashes, seen = materialize_with_metrics(
        wanted.select("size", "shingle").distinct(),
        sizes=F.sort_array(F.collect_set("size")),
    )
    split = select_texts(
        docs, *row_key_columns(), tokenize_words(F.col("text")).alias("words")
    ).drop("text")
    passes = max(math.ceil(seen["rows"] / shingles_per_pass), 1)
    for number in range(passes):
        sizes = [*seen["sizes"], 0] if number == 0 else [*seen["sizes"]]
        shingles = with_shingles(
            split.withColumn("size", F.explode(F.lit(sizes))), "position"
        )
        block = hashes.where(F.pmod("shingle", F.lit(passes)) == number)
        block = F.broadcast(block.select("shingle", F.lit(True).alias("is_wanted")))
        yield shingles.join(block, "shingle", "left").where("is_wanted OR size = 0")


def count_shingles(
    docs: DataFrame, wanted: DataFrame, shingles_per_pass: int = SHINGLES_PER_PASS
) -> DataFrame:
    """(shingle, count) for those of the `wanted` (size, shingle) that occur in `docs`.

    Tasks count before they shuffle, so a shingle that is everywhere costs one row per task.
    """
    counts = GrowingTable()
    for found in _iter_occurrence_blocks(docs, wanted, shingles_per_pass):
        counts.add(found.where("is_wanted").groupBy("shingle").count())
    return counts.read()


class ShingleMatches(NamedTuple):
    """What a search for shingles found.

    `documents` has (doc_id, `ROW_KEY`, n_words) for every input row. `places` has (`ROW_KEY`,
    n_words, shingle, position, context, context_start) for every occurrence, where the context is
    the words in and around it, joined by spaces.
    """

    documents: DataFrame
    places: DataFrame


def find_shingles(
    docs: DataFrame,
    wanted: DataFrame,
    margin: int,
    shingles_per_pass: int = SHINGLES_PER_PASS,
) -> ShingleMatches:
    """Locate the `wanted` (size, shingle) in `docs`, keeping `margin` words around each."""
    is_document = F.col("size") == 0
    context_start = F.greatest(F.col("position") - margin, F.lit(0))
    context_size = F.col("position") + F.col("size") + margin - context_start
    context = F.array_join(F.slice("words", context_start + 1, context_size), " ")

    found = GrowingTable()
    for kept in _iter_occurrence_blocks(docs, wanted, shingles_per_pass):
        found.add(
            kept.select(
                is_document.alias("is_document"),
                "doc_id",
                *ROW_KEY,
                F.size("words").cast("bigint").alias("n_words"),
                "shingle",
                "position",
                F.when(~is_document, context).alias("context"),
                context_start.alias("context_start"),
            )
        )
    documents = found.read().where("is_document").select("doc_id", *ROW_KEY, "n_words")
    return ShingleMatches(
        documents, found.read().where("NOT is_document").drop("is_document", "doc_id")
    )
