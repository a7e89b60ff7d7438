"""Integer codes for the words of a corpus, which any task can compute without a join.

Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated by an end token with
code 0. A bounded number of frequent words get the next codes by descending count, and are looked up
in a broadcast table. Any other word is encoded as 62 bits of its hash plus `WIDE_VALUE_THRESHOLD`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.llm.arrays import lengths_to_offsets, value_counts
from quadweave.llm.documents import select_texts
from quadweave.llm.parcels import WIDE_VALUE_THRESHOLD, rebatch_arrays
from quadweave.llm.tasks import Batches, map_batches
from quadweave.llm.texts import Words, as_bytes, slice_text_batches
from quadweave.plans.scratch import materialize_with_metrics, scratch_scope

END_TOKEN = 0
MAX_FREQUENT_WORDS = 1 << 20

_SLOT_BITS = 21
_SLOT_SHIFT = WIDE_VALUE_THRESHOLD.bit_length() - 1 - _SLOT_BITS


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets. The end token hashes to `WIDE_VALUE_THRESHOLD`."""
    words = Words([text.lower() for text in as_bytes(texts)])
    hashes = (words.hashes() >> 2).view(np.int64).clip(
        1, WIDE_VALUE_THRESHOLD - 2
    ) | WIDE_VALUE_THRESHOLD
    return np.insert(
        hashes, words.offsets[1:], WIDE_VALUE_THRESHOLD
    ), words.offsets + np.arange(len(texts) + 1)


class WordTable(NamedTuple):
    """Lookup table of frequent words: sorted `hashes`, their `codes`, and `counts` indexed by code.

    `slots` holds the start offset in `hashes` for each hash prefix.
    """

    hashes: np.ndarray
    codes: np.ndarray
    slots: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, counts: np.ndarray) -> "WordTable":
        """Build the table from word hashes and counts, both ordered by code."""
        with_sentinel = np.append(hashes, np.iinfo(np.int64).max)
        codes = np.argsort(with_sentinel).astype(np.int32)
        slot_sizes = np.bincount(
            (hashes - WIDE_VALUE_THRESHOLD) >> _SLOT_SHIFT, minlength=1 << _SLOT_BITS
        )
        return cls(
            with_sentinel[codes],
            codes,
            lengths_to_offsets(slot_sizes).astype(np.int32),
            counts,
        )

    def codes_of(self, tokens: np.ndarray) -> np.ndarray:
        """Look up the code of each token hash, falling back to the hash itself."""
        positions = self.slots.take((tokens - WIDE_VALUE_THRESHOLD) >> _SLOT_SHIFT)
        pending = np.flatnonzero(self.hashes.take(positions) < tokens)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.hashes.take(positions[pending]) < tokens[pending]]
        return np.where(
            self.hashes.take(positions) == tokens, self.codes.take(positions), tokens
        )


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast `WordTable`, with the distinct and total token counts."""

    table: Broadcast
    size: int
    tokens: int


class Numbering(NamedTuple):
    """An order-preserving, task-local mapping from word codes to compact ids."""

    rare: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray) -> tuple["Numbering", np.ndarray]:
        """Build a mapping from `codes` and return it with their ids."""
        ids = codes.copy()
        is_rare = codes >= WIDE_VALUE_THRESHOLD
        rare_codes, ranks = np.unique(codes[is_rare], return_inverse=True)
        ids[is_rare] = MAX_FREQUENT_WORDS + ranks
        return cls(rare_codes), ids

    def ids_of(self, codes: np.ndarray) -> np.ndarray:
        """Map codes to ids. Unknown codes all map to one past the last assigned id."""
        ids = codes.copy()
        is_rare = codes >= WIDE_VALUE_THRESHOLD
        ranks = np.searchsorted(self.rare, codes[is_rare])
        if len(self.rare):
            ranks[self.rare.take(ranks, mode="clip") != codes[is_rare]] = len(self.rare)
        ids[is_rare] = MAX_FREQUENT_WORDS + ranks
        return ids

    def codes_of(self, ids: np.ndarray) -> np.ndarray:
        """Map ids back to codes; the inverse of `ids_of`."""
        codes = ids.copy()
        is_rare = ids >= MAX_FREQUENT_WORDS
        codes[is_rare] = self.rare[ids[is_rare] - MAX_FREQUENT_WORDS]
        return codes


def iter_token_chunks(batches: Batches) -> Iterator[np.ndarray]:
    """Yield token hashes in chunks of a few million, without splitting any text."""
    return rebatch_arrays(
        hash_tokens(batch["text"])[0] for batch in slice_text_batches(batches)
    )


def _count_words(batches: Batches) -> Batches:
    for tokens in iter_token_chunks(batches):
        words, counts = value_counts(tokens)
        yield pa.record_batch({"word": words, "count": counts})


def _most_frequent_words(word_counts: DataFrame, max_words: int) -> pa.Table:
    """Return up to `max_words` words by descending count, dropping ties that straddle the limit."""
    # Safe to collect: a corpus of n tokens has fewer than sqrt(2 * n) distinct counts.
    histogram = word_counts.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > max_words
    ]
    top_words = word_counts.where(
        F.col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def learn_vocabulary(
    docs: DataFrame, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> Vocabulary:
    """Count all words and broadcast a table of up to `max_frequent_words`, end token included."""
    partial_counts = map_batches(
        select_texts(docs).select("text"), _count_words, "word bigint, count bigint"
    )
    is_end_token = F.col("word") == WIDE_VALUE_THRESHOLD
    with scratch_scope(docs.sparkSession):
        word_counts, metrics = materialize_with_metrics(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            tokens=F.sum("count"),
            ends=F.sum(F.when(is_end_token, F.col("count"))),
        )
        top_words = _most_frequent_words(
            word_counts.where(~is_end_token),
            min(max_frequent_words, MAX_FREQUENT_WORDS) - 1,
        )
    hashes = np.append(WIDE_VALUE_THRESHOLD, top_words["word"].to_numpy())
    table = WordTable.build(
        hashes, np.append(metrics["ends"] or 0, top_words["count"].to_numpy())
    )
    table_bc = docs.sparkSession.sparkContext.broadcast(table)
    return Vocabulary(table_bc, metrics["rows"], metrics["tokens"] or 0)
