"""Detect and collapse periodic runs (consecutive repeats of a word sequence) in texts.

Runs are found by internal pattern matching (Kociumaka et al. 2015). A run with a period in
[b, 2 * b), for a power of two b, contains an aligned block of b words that recurs one period later,
starting inside the next block. For each block, a `SuffixIndex` is queried for its occurrences in
that window. They form an arithmetic progression, determined by two successor queries, which leaves
at most four candidate periods. Each candidate is extended in both directions to get its length.

Texts are processed without a shuffle, in worst-case O(n log n) time for n words.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadweave.llm.arrays import offsets_to_segment_ids, segment_sums, to_list_array
from quadweave.llm.documents import select_texts
from quadweave.llm.suffix_index import SuffixIndex
from quadweave.llm.tasks import Batches, map_batches
from quadweave.llm.texts import Characters, Words, as_bytes, slice_text_batches

_SCHEMA = (
    "doc_id bigint, n_words bigint, n_dropped bigint, "
    "runs array<struct<start: bigint, length: bigint, period: bigint>>, text binary"
)
_UNITS = {"word": Words, "character": Characters}


def _encode_words(words: Words) -> np.ndarray:
    """Dictionary-encode words so that two share an id only if they are equal and in the same text."""
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    tokens = words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
    return (
        offsets_to_segment_ids(words.offsets) << 32
        | tokens.dictionary_encode().indices.to_numpy()
    )


def _extend_periodic_spans(
    index: SuffixIndex, positions: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return the start and end of the maximal span with the given period around each position."""
    shifted = positions + periods
    return np.array(
        [
            positions - index.agreement(positions, shifted, True),
            shifted + index.agreement(positions, shifted),
        ]
    )


def _find_period_candidates(
    index: SuffixIndex, level: int, min_repeats: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of blocks of 2 ** level words, each paired with a candidate period."""
    block_size = 1 << level

    def find_next_in_window(
        blocks: np.ndarray, bounds: np.ndarray, min_positions: np.ndarray
    ):
        occurrences = index.next_occurrences(bounds, min_positions, level)
        in_window = (occurrences >= 0) & (occurrences < blocks + 2 * block_size)
        return blocks[in_window], occurrences[in_window], in_window

    blocks, bounds = index.repeated_blocks(level, min_repeats - 1)
    blocks, first_hits, has_first = find_next_in_window(
        blocks, bounds, blocks + block_size
    )
    periodic_blocks, second_hits, has_second = find_next_in_window(
        blocks, bounds[:, has_first], first_hits + 1
    )
    # A second occurrence means the block is itself periodic, with the progression's step as its
    # period. A longer period must map a boundary of that inner run to the same boundary of the next.
    steps = second_hits - first_hits[has_second]
    shifts = _extend_periodic_spans(
        index, first_hits[has_second], steps
    ) - _extend_periodic_spans(index, periodic_blocks, steps)
    periods = np.concatenate(
        [first_hits - blocks, second_hits - periodic_blocks, *shifts]
    )
    in_range = (periods >= block_size) & (periods < 2 * block_size)
    return np.concatenate([blocks, *[periodic_blocks] * 3])[in_range], periods[in_range]


def find_runs(symbols: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Return the starts, periods and ends of all runs in a sequence, sorted by start and period."""
    index = SuffixIndex(symbols)
    runs_by_level = [np.zeros((3, 0), np.int64)]
    for level in range(len(index.names)):
        blocks, periods = _find_period_candidates(index, level, min_repeats)
        starts, ends = _extend_periodic_spans(index, blocks, periods)
        is_run = ends - starts >= np.maximum(min_repeats * periods, min_words)
        runs_by_level.append(np.array([starts, periods, ends])[:, is_run])
    starts, periods, ends = runs = np.hstack(runs_by_level)
    # Deduplicate: the same run is found from many blocks, and at multiples of its period.
    runs = runs[:, np.lexsort((periods, ends, starts))]
    runs = runs[:, np.diff(runs[[0, 2]], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort((runs[1], runs[0]))]


def _remove_words(
    words: Words, is_dropped: np.ndarray, texts: list[bytes]
) -> list[bytes]:
    """Remove flagged words and their leading whitespace. A text's first word must not be flagged."""
    transitions = np.flatnonzero(np.diff(is_dropped, prepend=False, append=False))
    cuts, texts = words.ends[transitions - 1], list(texts)
    cut_offsets = np.searchsorted(cuts, words.text_starts)
    for text_index in np.flatnonzero(np.diff(cut_offsets)).tolist():
        text_cuts = (
            cuts[cut_offsets[text_index] : cut_offsets[text_index + 1]]
            - words.text_starts[text_index]
        )
        kept_spans = itertools.islice(
            itertools.pairwise([0, *text_cuts.tolist(), None]), 0, None, 2
        )
        texts[text_index] = b"".join(
            texts[text_index][start:end] for start, end in kept_spans
        )
    return texts


def _collapse_batch(
    batch: pa.RecordBatch, min_words: int, min_repeats: int, unit: str
) -> pa.RecordBatch:
    texts = as_bytes(batch["text"])
    words = _UNITS[unit](texts)
    starts, periods, ends = find_runs(_encode_words(words), min_words, min_repeats)
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(words.starts) + 1)
        for positions in (starts + periods, ends)
    )
    is_dropped = np.cumsum(start_counts - end_counts)[:-1] > 0

    offsets = np.searchsorted(starts, words.offsets)
    relative_starts = starts - words.offsets[offsets_to_segment_ids(offsets)]
    runs = pa.StructArray.from_arrays(
        [relative_starts, ends - starts, periods], ["start", "length", "period"]
    )
    is_null = batch["text"].is_null().to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.offsets),
            "n_dropped": segment_sums(is_dropped, words.offsets, np.int64),
            "runs": to_list_array(runs, offsets),
            "text": pa.array(
                _remove_words(words, is_dropped, texts), pa.binary(), is_null
            ),
        }
    )


def collapse_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4, unit: str = "word"
) -> DataFrame:
    """Find and collapse each text's runs, returning (doc_id, n_words, n_dropped, runs, text).

    Words are split on ASCII whitespace and compared without normalisation. A run is a maximal span
    of at least `min_words` words that repeats its smallest period at least `min_repeats` times.
    `runs` lists the (start, length, period) of each in words, with zero-based starts, sorted by
    start and then period. Runs may overlap or nest. A word is dropped if it falls after the first
    period of any run; the remaining words keep their leading whitespace.

    With `unit="character"`, every character counts as a word, including whitespace. This detects
    repetition within words and in scripts that are written without spaces.

    A null text has no words and stays null. A task needs about 60 bytes per word of its longest
    text (n words) to find the runs, and up to 4 * log2(n) more per word if long passages repeat.
    """
    if min_repeats < 3:
        raise ValueError("a run must hold its period at least 3 times")
    if unit not in _UNITS:
        raise ValueError(f"unit must be one of {', '.join(_UNITS)}")

    def collapse_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield _collapse_batch(batch, min_words, min_repeats, unit)

    collapsed = map_batches(select_texts(docs), collapse_batches, _SCHEMA)
    return collapsed.withColumn("text", collapsed["text"].cast("string"))
