"""Exact substring deduplication of a corpus using seed-and-extend.

Seed: each window of `min_words` words selects its minimum-hash word k-gram as an anchor (winnowing,
Schleimer et al. 2003). Identical windows select the same anchor, so joining documents on anchors
finds a seed in every repeat while shuffling only about one position in twelve.

Extend: all occurrences of a seed are extended together, word by word in both directions, which
avoids enumerating pairs. Occurrences with `min_words` identical consecutive words are matches, and
overlapping matches are merged into maximal repeats.

Skewed seeds are salted into blocks that are extended independently. Each block emits one 128-bit
hash per distinct window, and a window emitted by multiple blocks is also a match.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadweave.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_list_array,
)
from quadweave.llm.documents import ROW_KEY, row_key_columns, text, select_texts
from quadweave.llm.tasks import Batches, map_batches, map_small_groups
from quadweave.llm.texts import Words, as_bytes, slice_text_batches
from quadweave.plans.frames import spread, union_all
from quadweave.plans.joins import join
from quadweave.plans.scratch import materialize, releasing_shuffles

MIN_WORDS = 35
SEED_WORDS = 12
OCCURRENCES_PER_BLOCK = 1000

_KEY_SCHEMA = "row_id bigint, row_hash bigint"
_RESULT_SCHEMA = (
    "text string, n_words bigint, n_removed bigint, "
    "repeats array<struct<start: bigint, end: bigint>>"
)
_CONTEXTS_PER_BATCH = 10_000


class _Anchors(NamedTuple):
    """Anchor hashes, word positions and context ranges, with per-text offsets.

    An anchor's context is the range of words covered by the windows that select it.
    """

    seeds: np.ndarray
    positions: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of `width` hashes, comparing only the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _refine_groups(groups: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Assign a new group id to each distinct (group, mark) pair."""
    return pc.dictionary_encode(
        groups.astype(np.int64) << 32 | marks
    ).indices.to_numpy()


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, first column and last column of each run of True values in a 2D mask."""
    rows, edges = np.nonzero(np.diff(mask, prepend=False, append=False))
    return rows[0::2], edges[0::2], edges[1::2] - 1


@dataclass(frozen=True)
class _RepeatSearch:
    """The executor-side steps of the repeat search."""

    min_words: int
    seed_words: int

    def _anchors(self, words: Words) -> _Anchors:
        hashes = words.hashes()
        gram_hashes = np.zeros(max(len(hashes) - self.seed_words + 1, 0), np.uint64)
        for shift in range(self.seed_words):
            gram_hashes = (
                gram_hashes * 0x9E3779B97F4A7C15
                + hashes[shift : shift + len(gram_hashes)]
            )
        gram_hashes = splitmix64(gram_hashes)
        n_windows = np.maximum(np.diff(words.offsets) - self.min_words + 1, 0)
        windows = concat_ranges(words.offsets[:-1], n_windows)
        minimizers = _sliding_window_argmin(
            gram_hashes, self.min_words - self.seed_words + 1
        )[windows]
        runs = run_offsets(minimizers)
        positions = minimizers[runs[:-1]]
        begins = windows[runs[:-1]]
        ends = windows[runs[1:] - 1] + self.min_words
        offsets = np.searchsorted(positions, words.offsets)
        return _Anchors(
            gram_hashes[positions].view(np.int64), positions, begins, ends, offsets
        )

    def winnow(self, batches: Batches) -> Batches:
        """Yield the anchor hashes of each document."""
        for batch in slice_text_batches(batches):
            anchors = self._anchors(Words(as_bytes(batch["text"])))
            seeds = to_list_array(anchors.seeds, anchors.offsets)
            yield batch.select(ROW_KEY).append_column("seeds", seeds)

    def cut_contexts(self, batches: Batches) -> Batches:
        """Yield the context text and block key of each shared anchor."""
        for batch in slice_text_batches(batches):
            words = Words(as_bytes(batch["text"]))
            anchors = self._anchors(words)
            doc_indices = batch["shared"].value_parent_indices().to_numpy()
            ordinals, blocks = (
                field.to_numpy() for field in batch["shared"].flatten().flatten()
            )
            anchor_indices = anchors.offsets[doc_indices] + ordinals
            for chunk_start in range(0, len(anchor_indices), _CONTEXTS_PER_BATCH):
                chunk = slice(chunk_start, chunk_start + _CONTEXTS_PER_BATCH)
                seeds, positions, begins, ends = (
                    column[anchor_indices[chunk]] for column in anchors[:4]
                )
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name].take(doc_indices[chunk])
                            for name in ROW_KEY
                        },
                        "block": seeds + blocks[chunk],
                        "is_split": blocks[chunk] > 0,
                        "start": begins - words.offsets[doc_indices[chunk]],
                        "before": positions - begins,
                        "context": pa.array(words.passages(begins, ends), pa.binary()),
                    }
                )

    def _agreement(
        self, words: np.ndarray, seed_positions: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Group occurrences by window content, once per window around the seed, leftmost first.

        `words` holds dictionary-encoded words, and `seed_positions` the index of each occurrence.
        """
        max_extension = self.min_words - self.seed_words

        def extend_groups(groups: np.ndarray, step: int) -> np.ndarray:
            return _refine_groups(
                groups, words.take(seed_positions + step, mode="clip")
            )

        single_group = np.zeros_like(seed_positions)
        right = list(
            itertools.accumulate(
                range(self.min_words), extend_groups, initial=single_group
            )
        )
        left = list(
            itertools.accumulate(
                range(-1, -max_extension - 1, -1), extend_groups, initial=single_group
            )
        )
        return map(_refine_groups, reversed(left), right[self.seed_words :])

    def extend(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return (start, end) matches in complete blocks, and salted seeds' distinct windows."""
        contexts = pc.ascii_split_whitespace(
            batch["context"].cast(pa.binary()).view(pa.string())
        )
        words = contexts.flatten()
        lengths = contexts.value_lengths().to_numpy()
        context_starts = lengths_to_offsets(lengths)[:-1]
        seed_offsets = batch["before"].to_numpy()
        is_split = batch["is_split"].to_numpy(zero_copy_only=False)

        # One row per occurrence and one column per window around its seed.
        starts = seed_offsets[:, None] + np.arange(self.seed_words - self.min_words, 1)
        in_bounds = (starts >= 0) & (starts + self.min_words <= lengths[:, None])
        is_match = np.zeros_like(in_bounds)
        should_hash = np.zeros_like(in_bounds)
        word_ids = words.dictionary_encode().indices.to_numpy()
        for column, groups in enumerate(
            self._agreement(word_ids, context_starts + seed_offsets)
        ):
            rows = np.flatnonzero(in_bounds[:, column])
            is_match[rows, column] = np.bincount(groups[rows])[groups[rows]] > 1
            rows = rows[is_split[rows]]
            should_hash[rows[np.unique(groups[rows], return_index=True)[1]], column] = (
                True
            )

        to_hash = np.nonzero(should_hash)
        sizes = np.full(len(to_hash[0]), self.min_words)
        windows = words.take(
            concat_ranges(context_starts[to_hash[0]] + starts[to_hash], sizes)
        )
        windows = as_bytes(
            pc.binary_join(to_list_array(windows, lengths_to_offsets(sizes)), " ")
        )
        match_rows, first, last = _find_true_runs(is_match)
        rows = np.concatenate([match_rows, to_hash[0]])
        starts += batch["start"].to_numpy()[:, None]
        window_hashes = [
            *[None] * len(match_rows),
            *map(xxhash.xxh3_128_digest, windows),
        ]
        return pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in ROW_KEY},
                "start": np.concatenate([starts[match_rows, first], starts[to_hash]]),
                "end": np.concatenate([starts[match_rows, last], starts[to_hash]])
                + self.min_words,
                "window": pa.array(window_hashes, pa.binary()),
            }
        )


def _find_shared_anchors(
    docs: DataFrame, search: _RepeatSearch, occurrences_per_block: int
) -> DataFrame:
    """Return, per document, the (ordinal, block) of each anchor that also occurs elsewhere.

    Block 0 means the seed is not salted. `is_repeated` flags an id and text shared by multiple rows.
    """
    schema = f"{_KEY_SCHEMA}, seeds array<bigint>"
    winnowed = materialize(
        map_batches(select_texts(docs, *row_key_columns()), search.winnow, schema)
    )
    anchors = winnowed.select(*ROW_KEY, F.posexplode("seeds").alias("ordinal", "seed"))
    shared_seeds = anchors.groupBy("seed").count().where("count > 1")
    shared_seeds = shared_seeds.select(
        "seed", F.ceil(F.col("count") / occurrences_per_block).alias("blocks")
    )
    salt = F.pmod(F.xxhash64(*ROW_KEY, "ordinal"), "blocks") + 1
    block = F.when(F.col("blocks") > 1, salt).otherwise(0).alias("block")
    anchors_by_doc = anchors.join(materialize(shared_seeds), "seed").groupBy(*ROW_KEY)
    anchor_set = F.collect_set(F.struct("ordinal", block)).alias("shared")
    is_repeated = (F.count_if(F.col("ordinal") == 0) > 1).alias("is_repeated")
    return materialize(anchors_by_doc.agg(anchor_set, is_repeated))


def _select_seed_rows(rows: DataFrame, shared_anchors: DataFrame) -> DataFrame:
    """Return the rows to extend, joined with their shared anchors.

    Duplicate rows get the same salt and would all land in one block. Only two copies are kept,
    which produces the same matches as any larger number.
    """
    unique_rows = rows.join(shared_anchors.where("NOT is_repeated"), ROW_KEY)
    duplicate_anchors = shared_anchors.where("is_repeated")
    if duplicate_anchors.isEmpty():
        return unique_rows
    deduplicated = materialize(
        join(rows, duplicate_anchors, ROW_KEY).drop("others").dropDuplicates(ROW_KEY)
    )
    return union_all(unique_rows, deduplicated, deduplicated)


def _matches(seeded: DataFrame, search: _RepeatSearch) -> DataFrame:
    """Return the sorted (start, end) match spans of each document."""
    schema = (
        "block bigint, is_split boolean, start bigint, before bigint, context binary"
    )
    contexts = map_batches(seeded, search.cut_contexts, f"{_KEY_SCHEMA}, {schema}")
    schema = f"{_KEY_SCHEMA}, start bigint, end bigint, window binary"
    candidates = map_small_groups(contexts, "block", search.extend, schema)
    is_confirmed = F.isnull("window")
    by_window_hash = Window.partitionBy(
        "window", F.when(is_confirmed, F.xxhash64(*ROW_KEY))
    )
    flagged = candidates.withColumn(
        "is_match", is_confirmed | (F.count("*").over(by_window_hash) > 1)
    )
    spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return flagged.where("is_match").groupBy(*ROW_KEY).agg(spans.alias("matches"))


def _remove_repeated_spans(batches: Batches) -> Batches:
    """Merge each document's matches into maximal repeats and remove them from its text."""
    for batch in slice_text_batches(batches):
        words = Words(as_bytes(batch["text"]))
        doc_indices = offsets_to_segment_ids(
            lengths_to_offsets(batch["matches"].value_lengths().fill_null(0).to_numpy())
        )
        starts, ends = (
            field.to_numpy() for field in batch["matches"].flatten().flatten()
        )
        max_ends = np.maximum.accumulate(doc_indices << 32 | ends)
        runs = run_offsets(
            np.cumsum((doc_indices << 32 | starts) > np.roll(max_ends, 1))
        )
        doc_indices = doc_indices[runs[:-1]]
        starts = starts[runs[:-1]]
        ends = max_ends[runs[1:] - 1]
        ends &= 0xFFFFFFFF
        offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))

        byte_starts = words.starts[words.offsets[doc_indices] + starts].tolist()
        byte_ends = words.ends[words.offsets[doc_indices] + ends - 1].tolist()
        cleaned_texts = []
        bounds = words.text_starts.tolist()
        for doc_index, (first, last) in enumerate(itertools.pairwise(offsets.tolist())):
            begins = [bounds[doc_index], *byte_ends[first:last]]
            stops = [*byte_starts[first:last], bounds[doc_index + 1] - 1]
            cleaned_texts.append(
                b"".join(words.data[begin:stop] for begin, stop in zip(begins, stops))
            )
        repeats = pc.make_struct(starts, ends, field_names=["start", "end"])
        is_null = batch["text"].is_null().to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "others": batch["others"],
                "text": pa.array(cleaned_texts, pa.binary(), mask=is_null).view(
                    pa.string()
                ),
                "n_words": np.diff(words.offsets),
                "n_removed": segment_sums(ends - starts, offsets, np.int64),
                "repeats": to_list_array(repeats, offsets),
            }
        )


def remove_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    occurrences_per_block: int = OCCURRENCES_PER_BLOCK,
) -> DataFrame:
    """Remove from `text` every sequence of `min_words` words that occurs more than once in `docs`.

    Words are split on ASCII whitespace and compared without normalisation. Repeats are detected on
    the original input and all occurrences are removed, including those within a single document
    and those in duplicate rows. Whitespace around a removed span is preserved. `seed_words` and
    `occurrences_per_block` affect only the execution plan, not the result.

    All other columns are preserved. `n_words`, `n_removed` and `repeats` are added, replacing any
    existing columns with those names. `repeats` lists the maximal repeats as zero-based,
    end-exclusive (start, end) word ranges. A null text stays null and has no words.
    """
    search = _RepeatSearch(min_words, min(seed_words, min_words))
    with releasing_shuffles(docs.sparkSession):
        shared_anchors = _find_shared_anchors(docs, search, occurrences_per_block)

    # Both joins use exactly these columns, so Spark shuffles the texts once and reuses the exchange.
    other_columns = F.struct("*").dropFields("text").alias("others")
    rows = docs.drop("n_words", "n_removed", "repeats").select(
        *row_key_columns(), other_columns, text()
    )
    rows = spread(rows)
    with_matches = rows.join(
        _matches(_select_seed_rows(rows, shared_anchors), search), ROW_KEY, "left"
    )
    schema = StructType([rows.schema["others"], *StructType.fromDDL(_RESULT_SCHEMA)])
    deduplicated = map_batches(with_matches, _remove_repeated_spans, schema)
    return deduplicated.select("others.*", *schema.names[1:])
