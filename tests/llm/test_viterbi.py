"""Tests for lattice decoding against exhaustive search and, on long texts, a reference Viterbi.

The obfuscated texts and model costs are synthetic test data.
"""

import itertools
import random

import numpy as np
import pytest

from quadweave.llm.deobfuscation import NoisyChannel
from quadweave.llm.viterbi import EDGE, NO_SYMBOL, ORDER, SYMBOLS, ViterbiDecoder

GRAM_COSTS = np.random.default_rng(3).integers(0, 700, SYMBOLS**ORDER)
GRAM_COSTS[EDGE] = 0


def follow_arc(lattice, context, arc):
    """Return the n-gram context (the current word's suffix) after an arc, and the arc's cost."""
    symbol = int(lattice.symbols[arc])
    cost = int(lattice.costs[arc])
    if symbol == NO_SYMBOL:
        return context, cost
    ngram_index = sum(
        digit * SYMBOLS**power
        for power, digit in enumerate(reversed((*context, symbol)))
    )
    return () if symbol == EDGE else (*context, symbol)[1 - ORDER :], cost + GRAM_COSTS[
        ngram_index
    ]


def path_cost(lattice, arcs):
    context, total = (), 0
    for arc in arcs:
        context, cost = follow_arc(lattice, context, arc)
        total += cost
    return total


def choices(lattice):
    return [range(*bounds) for bounds in itertools.pairwise(lattice.offsets)]


def min_path_cost(lattice):
    costs = {(): 0}
    for arcs in choices(lattice):
        next_costs = {}
        for (context, prefix_cost), arc in itertools.product(costs.items(), arcs):
            context, cost = follow_arc(lattice, context, arc)
            next_costs[context] = min(
                prefix_cost + cost, next_costs.get(context, np.inf)
            )
        costs = next_costs
    return min(costs.values())


def test_decoded_path_cost_matches_exhaustive_search():
    rng = random.Random(3)
    decoder = ViterbiDecoder(GRAM_COSTS)
    for _ in range(150):
        lattice = NoisyChannel(["".join(rng.choices("aabAé1*3! .\t", k=7))]).lattice
        min_cost = min(
            path_cost(lattice, path) for path in itertools.product(*choices(lattice))
        )
        assert path_cost(lattice, decoder.cheapest_arcs(lattice)) == min_cost


@pytest.mark.parametrize("window", [8, 32, 256])
def test_windowed_decoding_finds_min_cost_path(window):
    rng = random.Random(window)
    texts = [
        "x" + "".join(rng.choices("0123456789", k=1500)),
        " ".join(rng.choices("abc1", k=600)),
        "a1" * 400,
        "",
        *("".join(rng.choices("abcdef0123 .", k=n)) for n in range(0, 300, 7)),
    ]
    lattice = NoisyChannel(texts).lattice
    arcs = ViterbiDecoder(GRAM_COSTS).cheapest_arcs(lattice, window)
    assert all(
        arc in candidates
        for arc, candidates in zip(arcs, choices(lattice), strict=True)
    )
    assert path_cost(lattice, arcs) == min_path_cost(lattice)
