"""A suffix array index with vectorised queries for repeated substrings of a sequence."""

import numpy as np

from quadweave.llm.arrays import run_offsets

# Small enough for a batch's arrays to stay in the CPU cache while it traverses all levels.
_QUERY_BATCH_SIZE = 1 << 13


class _WaveletLevel:
    """A bit vector holding one bit per value, with rank support.

    Each int64 packs 32 bits together with the count of set bits that precede them.
    """

    def __init__(self, is_one: np.ndarray):
        padded = np.append(is_one, np.zeros(32 - len(is_one) % 32, bool))
        bits = np.packbits(padded, bitorder="little").view("<u4")
        counts = np.bitwise_count(bits).astype(np.int64)
        self._cells = (np.cumsum(counts) - counts) << 32 | bits
        self._zeros = len(is_one) - int(counts.sum())

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        cells = self._cells.take(positions >> 5)
        preceding_bits = cells.astype(np.int32) & ~(-1 << (positions & 31))
        return (cells >> 32).astype(np.int32) + np.bitwise_count(preceding_bits)

    def down(
        self, bounds: np.ndarray, one_ranks: np.ndarray, branch: np.ndarray
    ) -> np.ndarray:
        """Map each range to its zero or one child range on the next level, as `branch` selects."""
        zero_ranks = bounds - one_ranks
        return zero_ranks + branch * (self._zeros + one_ranks - zero_ranks)


class WaveletTree:
    """An index of integers below 2 ** 31 that supports range queries by position and value.

    Uses the wavelet matrix layout (Claude et al. 2015). Each level partitions the values by one
    bit, zeros first, and takes two bits of storage per value.
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            is_one = (values & (1 << bit)) != 0
            self._levels.append((bit, _WaveletLevel(is_one)))
            values = np.concatenate([values.compress(~is_one), values.compress(is_one)])

    def _count_below(
        self, depth: int, bounds: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Count the values below the corresponding limit in each range of a node at `depth`."""
        counts = np.zeros(len(limits), np.int32)
        for bit, level in self._levels[depth:]:
            one_ranks = level.ones_before(bounds)
            branch = limits >> bit & 1
            counts += branch * (bounds[1] - bounds[0] - one_ranks[1] + one_ranks[0])
            bounds = level.down(bounds, one_ranks, branch)
        return counts

    def _select(self, depth: int, bounds: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the low bits of the value at the given zero-based rank in each range of a node."""
        values = np.zeros(len(ranks), np.int32)
        for bit, level in self._levels[depth:]:
            one_ranks = level.ones_before(bounds)
            n_zeros = bounds[1] - bounds[0] - one_ranks[1] + one_ranks[0]
            branch = (ranks >= n_zeros).astype(np.int32)
            ranks = ranks - branch * n_zeros
            values = values | branch << bit
            bounds = level.down(bounds, one_ranks, branch)
        return values

    def successors(
        self, bounds: np.ndarray, min_values: np.ndarray, free_bits: int = 31
    ) -> np.ndarray:
        """Return the smallest value >= `min_values` at positions [bounds[0], bounds[1]), or -1.

        A result may differ from its minimum only in the lowest `free_bits` bits. All such values
        lie under one node, so a query whose range is empty at that node exits early.
        """
        results = np.full(len(min_values), -1, np.int32)
        depth = max(len(self._levels) - free_bits, 0)
        for bit, level in self._levels[:depth]:
            bounds = level.down(
                bounds, level.ones_before(bounds), min_values >> bit & 1
            )
        active = np.flatnonzero(
            (bounds[0] < bounds[1]) & (min_values >> len(self._levels) == 0)
        )
        bounds = bounds[:, active]
        min_values = min_values[active]
        ranks = self._count_below(depth, bounds, min_values)
        has_successor = ranks < bounds[1] - bounds[0]
        low_bits = self._select(depth, bounds[:, has_successor], ranks[has_successor])
        results[active[has_successor]] = (
            min_values[has_successor] >> free_bits << free_bits | low_bits
        )
        return results


class SuffixIndex:
    """The suffix array of an integer sequence, stored in a `WaveletTree`.

    Built by prefix doubling. `names[k][i]` is the rank of suffix i at level k: the start of the
    suffix array range that shares its first 2 ** k symbols. Only levels with a repeat are stored.
    """

    def __init__(self, symbols: np.ndarray):
        self.size, self.names = len(symbols), []
        suffixes = np.arange(self.size, dtype=np.int32)
        # The last entry is a sentinel rank for all out-of-bounds positions.
        ranks = np.full(self.size + 1, -1, np.int32)
        tied, keys = suffixes.copy(), symbols
        while True:
            order = np.argsort(keys)
            suffixes[tied] = suffixes[tied[order]]
            runs = run_offsets(keys[order])
            sizes = np.diff(runs)
            ranks[suffixes[tied]] = np.repeat(tied[runs[:-1]], sizes)
            tied = tied[np.repeat(sizes > 1, sizes)]
            if not len(tied):
                break
            starts = suffixes[tied]
            next_ranks = ranks.take(starts + (1 << len(self.names)), mode="clip")
            keys = ranks[starts].astype(np.int64) << 32 | next_ranks + 1
            self.names.append(ranks.copy())
        self._tree = WaveletTree(suffixes)

    def repeated_blocks(
        self, level: int, min_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the aligned blocks of 2 ** level symbols that occur at least `min_count` times.

        Returns their start positions and the suffix array bounds of their occurrences.
        """
        ranks = self.names[level][:-1]
        starts = np.arange(0, self.size, 1 << level, dtype=np.int32)
        begins = ranks[starts]
        counts = np.bincount(ranks)[begins].astype(np.int32)
        return (
            starts[counts >= min_count],
            np.array([begins, begins + counts])[:, counts >= min_count],
        )

    def next_occurrences(
        self, bounds: np.ndarray, min_starts: np.ndarray, level: int
    ) -> np.ndarray:
        """Return each block's first occurrence at or after `min_starts`, or -1 if there is none.

        The search stops at the next multiple of 2 ** level.
        """
        positions = np.empty(len(min_starts), np.int32)
        for batch_start in range(0, len(min_starts), _QUERY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
            positions[batch] = self._tree.successors(
                bounds[:, batch], min_starts[batch], level
            )
        return positions

    def agreement(
        self, left: np.ndarray, right: np.ndarray, backwards: bool = False
    ) -> np.ndarray:
        """Return the longest common prefix length for each pair of distinct positions.

        With `backwards`, return the length of the longest common suffix ending just before them.
        """
        lengths = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self.names))):
            shifts = -lengths - (1 << level) if backwards else lengths
            left_ranks, right_ranks = (
                ranks[np.clip(pos + shifts, -1, self.size)] for pos in (left, right)
            )
            lengths += ((left_ranks == right_ranks) & (left_ranks >= 0)) << level
        return lengths
