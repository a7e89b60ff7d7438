"""Compressed integer sequences with vectorised random access that needs no decompression pass."""

from typing import NamedTuple

import numpy as np

from quadweave.llm.arrays import sliding_word64_view, lengths_to_offsets

# Entry 8 * b + r is the position of the r-th set bit of the byte b.
_SELECT_IN_BYTE_TABLE = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    kind="stable",
).ravel()


class PackedInts(NamedTuple):
    """Integers bit-packed at the minimum width for their range, which must be at most 56 bits."""

    base_and_width: np.ndarray
    content: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> "PackedInts":
        base = int(values.min(initial=0))
        width = (int(values.max(initial=0)) - base).bit_length()
        value_bytes = (values - base).astype("<u8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        content = np.pad(np.packbits(bits.ravel(), bitorder="little"), (0, 8))
        return cls(np.array([base, width]), content)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        base, width = self.base_and_width.tolist()
        bit_offsets = positions * width
        words = sliding_word64_view(self.content, "<i8")[bit_offsets >> 3]
        return ((words >> (bit_offsets & 7)) & ((1 << width) - 1)) + base


def _select_in_words(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given rank in each 64-bit word."""
    ranks = ranks.astype(np.uint8)
    bit_offsets = np.zeros(len(words), np.uint8)
    for half_width, half_dtype in ((32, np.uint32), (16, np.uint16), (8, np.uint8)):
        lower_popcount = np.bitwise_count(words.astype(half_dtype))
        in_upper_half = (ranks >= lower_popcount).view(np.uint8)
        ranks -= lower_popcount * in_upper_half
        words = (words >> (in_upper_half * half_width)).astype(half_dtype)
        bit_offsets += in_upper_half * half_width
    return bit_offsets + _SELECT_IN_BYTE_TABLE.take(
        words.astype(np.uint16) << 3 | ranks
    )


class EliasFano(NamedTuple):
    """A non-decreasing sequence of n > 0 integers up to u, in about 4 + log2(u / n) bits each.

    The low bits of each value are bit-packed. The high bits identify its bucket and are unary coded
    in a bit vector, with a 0 for each bucket followed by a 1 for each value in it. Cumulative counts
    of ones and zeros per word of that vector support select queries (finding the i-th 1 or 0).
    """

    width_and_buckets: np.ndarray
    low: PackedInts
    high: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> "EliasFano":
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        n_buckets = (int(values[-1]) >> width) + 1
        # Two extra zeros delimit an empty sentinel bucket for targets beyond the last bucket.
        bits = np.zeros((len(values) + n_buckets + 2 + 63) // 64 * 64, bool)
        bits[(values >> width) + np.arange(1, len(values) + 1)] = True
        high = np.packbits(bits, bitorder="little").view("<u8")
        ones, zeros = (
            lengths_to_offsets(np.bitwise_count(w)).astype(np.int32)
            for w in (high, ~high)
        )
        low = PackedInts.build(values & ((1 << width) - 1))
        return cls(np.array([width, n_buckets]), low, high, ones, zeros)

    def _select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        prefix_counts = self.ones_before if bit else self.zeros_before
        word_idx = (
            np.searchsorted(
                prefix_counts, ranks.astype(prefix_counts.dtype), side="right"
            )
            - 1
        )
        words = self.high.take(word_idx)
        return (word_idx << 6) + _select_in_words(
            words if bit else ~words, ranks - prefix_counts.take(word_idx)
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        buckets = self._select(positions, 1) - positions - 1
        return buckets << self.width_and_buckets[0] | self.low.at(positions)

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target, and a mask of exact matches."""
        width, n_buckets = self.width_and_buckets.tolist()
        buckets = np.minimum(targets >> width, n_buckets)
        low_bits = targets & ((1 << width) - 1)
        positions = self._select(buckets, 0) - buckets
        ends = self._select(buckets + 1, 0) - buckets - 1

        active = np.flatnonzero(positions < ends)
        starts, lengths, keys = (
            positions[active],
            (ends - positions)[active],
            low_bits[active],
        )
        while len(active):
            half = lengths >> 1
            starts += (self.low.at(starts + half) < keys) * (lengths - half)
            positions[active] = starts
            remaining = np.flatnonzero(half)
            active, starts, lengths, keys = (
                a.take(remaining) for a in (active, starts, half, keys)
            )
        return positions, (positions < ends) & (self.low.at(positions) == low_bits)
