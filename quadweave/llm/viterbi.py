"""Batched Viterbi decoding of character lattices under an n-gram model.

A state is the last few symbols of the current word. Wherever several consecutive positions have a
single arc, all paths converge to one state, so the segments between those points are independent.
They are decoded in parallel lanes, one position per lane per step, without beam pruning.

Long segments are decoded in overlapping windows (Maleki et al. 2014). If adjacent windows have the
same states and relative costs at their boundary, and select the same state, their paths combine
into a minimum-cost path. Segments that fail this boundary check are retried with larger windows.
"""

import itertools
from typing import NamedTuple

import numpy as np

from quadweave.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

ORDER = 4
SYMBOL_BITS = 5
SYMBOLS = 1 << SYMBOL_BITS
# The word boundary symbol, and the epsilon symbol for arcs that emit nothing.
EDGE = 0
NO_SYMBOL = SYMBOLS
# Costs are fixed-point integers, so ties between paths compare exactly.
STEPS_PER_NAT = 64
WINDOW = 256

_STATE_BITS = SYMBOL_BITS * (ORDER - 1)
_STATE_MASK = (1 << _STATE_BITS) - 1
# A path is packed into one integer. From high to low bits: lane, state, cost.
_COST_BITS = 31
_LANE_SHIFT = _COST_BITS + _STATE_BITS
_POSITIONS_PER_SEARCH = 1 << 16
_OVERLAPS_PER_WINDOW = 8


class Lattice(NamedTuple):
    """A lattice where position i has arcs `offsets[i]:offsets[i + 1]`, each with a symbol and cost.

    The first and last positions must each have a single arc, with the symbol `EDGE`.
    """

    offsets: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray


def grams(symbols: np.ndarray) -> np.ndarray:
    """Pack each symbol and its preceding context within the word into an integer n-gram id."""
    ngrams = symbols
    for _ in range(ORDER - 1):
        ngrams = np.roll(ngrams * (symbols != EDGE), 1) << SYMBOL_BITS | symbols
    return ngrams


def _normalize_path_costs(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subtract each lane's minimum cost from its paths, and return them with one hash per lane."""
    lane_offsets = run_offsets(paths >> _LANE_SHIFT)
    min_costs = np.minimum.reduceat(paths & ((1 << _COST_BITS) - 1), lane_offsets[:-1])
    paths = paths - np.repeat(min_costs, np.diff(lane_offsets))
    hashes = splitmix64((paths & ((1 << _LANE_SHIFT) - 1)).view(np.uint64))
    return paths, np.add.reduceat(hashes, lane_offsets[:-1]).view(np.int64)


class ViterbiDecoder:
    """Decodes lattices using a dense table of integer n-gram costs."""

    def __init__(self, ngram_costs: np.ndarray):
        states = np.arange(1 << _STATE_BITS)[:, None]
        symbols = np.arange(SYMBOLS)
        next_states = (states << SYMBOL_BITS | symbols) * (
            symbols != EDGE
        ) & _STATE_MASK
        transitions = (next_states - states << _COST_BITS) + ngram_costs.reshape(
            -1, SYMBOLS
        )
        # Transition table: the delta to add to a packed path, indexed by state and symbol.
        self._moves = np.pad(transitions, [(0, 0), (0, 1)]).ravel()

    def cheapest_arcs(self, lattice: Lattice, window: int = WINDOW) -> np.ndarray:
        """Return the arc at each position of a minimum-cost path. `window` only affects speed."""
        best_arcs = lattice.offsets[:-1].copy()
        first_symbols = lattice.symbols.take(best_arcs).astype(np.int32)
        has_multiple_arcs = is_ambiguous = np.diff(lattice.offsets) > 1
        for _ in range(ORDER - 2):
            is_ambiguous = has_multiple_arcs | (
                np.roll(is_ambiguous, 1) & (first_symbols != EDGE)
            )
        bounds = np.flatnonzero(is_ambiguous[1:] != is_ambiguous[:-1]) + 1
        starts, ends = bounds[0::2], bounds[1::2] + 1
        states = grams(first_symbols) * (first_symbols != EDGE) & _STATE_MASK
        while len(starts):
            failed = self._search_stretches(
                lattice, states, starts, ends, window, best_arcs
            )
            starts = starts[failed]
            ends = ends[failed]
            window = window * _OVERLAPS_PER_WINDOW
        return best_arcs

    def _search_stretches(
        self,
        lattice: Lattice,
        states: np.ndarray,
        segment_starts: np.ndarray,
        segment_ends: np.ndarray,
        window: int,
        best_arcs: np.ndarray,
    ) -> np.ndarray:
        """Fill `best_arcs` in place and return the indices of segments whose windows disagree."""
        overlap = window // _OVERLAPS_PER_WINDOW
        window_counts = np.maximum(
            -((segment_starts + 2 * overlap - segment_ends) // window), 1
        )
        segment_ids = np.repeat(np.arange(len(segment_starts)), window_counts)
        window_indices = concat_ranges(0, window_counts)
        starts = segment_starts[segment_ids] + window_indices * window
        lengths = np.minimum(segment_ends[segment_ids] - starts, window + 2 * overlap)
        keep_from = overlap * (window_indices > 0)
        keep_to = np.where(
            window_indices + 1 < window_counts[segment_ids], window + overlap, lengths
        )

        order = np.argsort(
            lengths.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )[::-1]
        boundary_hashes = np.zeros((2, len(order)), np.int64)
        batch_offsets = run_offsets(
            lengths_to_offsets(lengths[order])[:-1] // _POSITIONS_PER_SEARCH
        )
        for batch_start, batch_end in itertools.pairwise(batch_offsets):
            lanes = order[batch_start:batch_end]
            lane_starts = starts[lanes]
            lane_lengths = lengths[lanes]
            arcs, boundary_hashes[:, lanes] = self._search(
                lattice, states[lane_starts - 1], lane_starts, lane_lengths, window
            )
            keep_lengths = keep_to[lanes] - keep_from[lanes]
            keep_indices = concat_ranges(
                lengths_to_offsets(lane_lengths)[:-1] + keep_from[lanes], keep_lengths
            )
            best_arcs[concat_ranges(lane_starts + keep_from[lanes], keep_lengths)] = (
                arcs[keep_indices]
            )
        return np.unique(
            segment_ids[1:][
                (window_indices[1:] > 0)
                & (boundary_hashes[0, 1:] != boundary_hashes[1, :-1])
            ]
        )

    def _search(
        self,
        lattice: Lattice,
        states: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        window: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode lanes sorted longest first; return their arcs and two boundary hashes per lane."""
        overlap = window // _OVERLAPS_PER_WINDOW
        lanes = np.arange(len(starts))
        boundary_by_step = {overlap: 0, window + overlap: 1}
        boundary_hashes = np.zeros((2, len(lanes)), np.int64)
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0] + 1)).tolist()
        paths = lanes << _LANE_SHIFT | states.astype(np.int64) << _COST_BITS
        backpointers = []
        for step, (n_active, n_active_next) in enumerate(
            itertools.pairwise(active_counts), 1
        ):
            paths, parents, arcs = self._extended(
                lattice, paths, starts[:n_active] + (step - 1)
            )
            if step % overlap == 0:
                paths, hashes = _normalize_path_costs(paths)
            if step in boundary_by_step:
                boundary_hashes[boundary_by_step[step], :n_active] = hashes
            boundary_paths = paths if step in boundary_by_step else None
            final_indices = lanes[:0]
            if n_active_next < n_active:
                split = np.searchsorted(paths, n_active_next << _LANE_SHIFT)
                finished = paths[split:] & ~(_STATE_MASK << _COST_BITS)
                best = np.argsort(finished, kind="stable")[
                    run_offsets(finished >> _LANE_SHIFT)[:-1]
                ]
                paths, final_indices = paths[:split], split + best
            backpointers.append((parents, arcs, final_indices, boundary_paths))

        lane_offsets = lengths_to_offsets(lengths)
        best_arcs = np.empty(lengths.sum(), np.int64)
        path_indices = lanes[:0]
        for step in range(len(backpointers), 0, -1):
            parents, arcs, final_indices, boundary_paths = backpointers.pop()
            path_indices = np.concatenate([path_indices, final_indices])
            if step in boundary_by_step:
                boundary_hashes[boundary_by_step[step], : len(path_indices)] += (
                    boundary_paths[path_indices] >> _COST_BITS & _STATE_MASK
                )
            best_arcs[lane_offsets[: len(path_indices)] + (step - 1)] = arcs.take(
                path_indices
            )
            path_indices = parents.take(path_indices)
        return best_arcs, boundary_hashes

    def _extended(
        self, lattice: Lattice, paths: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the minimum-cost path to each next state of each lane, with its parent and arc."""
        lanes = paths >> _LANE_SHIFT
        first_arcs = lattice.offsets.take(positions)
        arc_counts = (lattice.offsets.take(positions + 1) - first_arcs).take(lanes)
        parents = np.repeat(np.arange(len(paths)), arc_counts)
        arcs = (first_arcs.take(lanes) + arc_counts - np.cumsum(arc_counts)).take(
            parents
        )
        arcs += np.arange(len(arcs))
        row_offsets = (paths >> _COST_BITS & _STATE_MASK) * (SYMBOLS + 1)
        candidates = self._moves.take(
            row_offsets.take(parents) + lattice.symbols.take(arcs)
        )
        candidates += paths.take(parents)
        candidates += lattice.costs.take(arcs)
        order = np.argsort(candidates, kind="stable")
        best = order.take(run_offsets(candidates.take(order) >> _COST_BITS)[:-1])
        return candidates.take(best), parents.take(best), arcs.take(best)
