"""Flat word and character arrays over a batch of texts, for vectorised processing in a task."""

import functools
import itertools
import unicodedata
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quadweave.llm.arrays import (
    sliding_word64_view,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

SLICE_BYTES = 1 << 19
SPACE = ord(" ")

_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
# Unicode has no letters beyond its first four planes.
_LETTER_CODES = 4 << 16


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `slice_bytes` of `text` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for begin, end in itertools.pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // slice_bytes)
        ):
            yield batch.slice(begin, end - begin)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Return each text as a str, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


class Words:
    """The words of a batch of texts, split on ASCII whitespace and indexed across the batch.

    Word i is `data[starts[i]:ends[i]]`, and text t contains the words in the range
    `offsets[t]:offsets[t + 1]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        codes = np.frombuffer(self.data, np.uint8)
        is_space = (codes == SPACE) | ((codes >= ord("\t")) & (codes <= ord("\r")))
        edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, computed in 8-byte chunks."""
        n_chunks = (self.ends - self.starts + 7) >> 3
        chunk_starts = np.repeat(self.starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
        remaining = (np.repeat(self.ends, n_chunks) - chunk_starts).view(np.uint64)
        chunks = sliding_word64_view(self.data, "<u8")[chunk_starts] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        prefix_sums = np.cumsum(splitmix64(splitmix64(chunks) + remaining))[
            np.cumsum(n_chunks) - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))

    def passages(self, begins: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the text of each word range. Ranges must be non-empty."""
        bounds = zip(self.starts[begins].tolist(), self.ends[ends - 1].tolist())
        return [self.data[begin:end] for begin, end in bounds]


class Characters(Words):
    """Like `Words`, but treats each UTF-8 character, including whitespace, as one token."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        is_char_start = (
            np.frombuffer(self.data, np.uint8, self.text_starts[-1]) >> 6
        ) != 0b10
        is_char_start[self.text_starts[:-1]] = True
        edges = np.flatnonzero(is_char_start)
        separators = np.searchsorted(edges, self.text_starts[:-1] - 1)
        self.starts = np.delete(edges[:-1], separators)
        self.ends = np.delete(edges[1:], separators)
        self.offsets = np.searchsorted(self.starts, self.text_starts)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@functools.cache
def folded_letters() -> np.ndarray:
    """Return a code point lookup table that lowercases letters and combining marks.

    All other code points map to a space. Use `mode="clip"` for lookups.
    """
    table = np.full(_LETTER_CODES, SPACE, np.uint32)
    categories = map(unicodedata.category, map(chr, range(_LETTER_CODES)))
    codes = [code for code, category in enumerate(categories) if category[0] in "LM"]
    table[codes] = [ord(chr(code).lower()[0]) for code in codes]
    return table


class Letters:
    """The lowercased letters of a batch of texts, with a single space at each word boundary."""

    def __init__(self, texts: Sequence[str]):
        padded = code_points("".join(f" {text} " for text in texts))
        codes = folded_letters().take(padded, mode="clip")
        bounds = lengths_to_offsets([len(text) + 2 for text in texts])
        keep_mask = codes != SPACE
        keep_mask[1:] |= codes[:-1] != SPACE
        keep_mask[bounds[:-1]] = True
        keep_indices = np.flatnonzero(keep_mask)
        self.codes = codes.take(keep_indices)
        self.offsets = np.searchsorted(keep_indices, bounds)

    def grams(self, sizes: Sequence[int], hash_bits: int) -> Iterator[np.ndarray]:
        """For each size, yield the hash bucket of the n-gram starting at each character.

        N-grams that run past the end of their text go to the sentinel bucket, 2 ** hash_bits.
        """
        hashes = np.zeros_like(self.codes)
        for size in range(1, max(sizes) + 1):
            hashes = (hashes + np.roll(self.codes, 1 - size)) * _GRAM_MULTIPLIER
            if size in sizes:
                buckets = (hashes >> (32 - hash_bits)).astype(np.intp)
                incomplete_starts = self.offsets[1:, None] - np.arange(1, size)
                buckets[np.maximum(incomplete_starts, 0)] = 1 << hash_bits
                yield buckets
