"""Tests for periodic run detection and its wavelet tree index against brute-force references."""

import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadweave.llm.periodic_runs import collapse_runs, find_runs
from quadweave.llm.queries import summarize_runs
from quadweave.llm.suffix_index import WaveletTree
from tests.llm.corpora import make_docs_df, make_edge_case_rows, split_on_whitespace
from tests.support.rows import to_multiset


def reference_runs(words, min_words=6, min_repeats=4):
    """Return (start, length, period) for each run by trying every period at every position."""
    words = np.unique(words, return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = words[period:] == words[:-period]
        boundaries = np.flatnonzero(np.diff(matches, prepend=False, append=False))
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_run = lengths >= max(min_words, min_repeats * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            min_periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda r: (r[0], r[2]),
    )


def remove_runs(words, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped]


def make_nested_repeats(rng, depth):
    """Generate nested repeats over a small alphabet, randomly truncated at each level."""
    if depth == 0:
        return [rng.randrange(3)]
    unit = [
        x for _ in range(rng.randint(1, 2)) for x in make_nested_repeats(rng, depth - 1)
    ]
    return (unit * 12)[rng.randrange(len(unit)) :][: rng.randint(1, 11 * len(unit))]


def detect_runs(symbols, *thresholds):
    starts, periods, ends = find_runs(np.array(symbols, np.int64), *thresholds)
    return list(zip(starts.tolist(), (ends - starts).tolist(), periods.tolist()))


@settings(deadline=None)
@given(st.lists(st.integers(0, 70), min_size=1, max_size=60), st.data())
def test_range_successors(values, data):
    begin, end = sorted(data.draw(st.tuples(*[st.integers(0, len(values))] * 2)))
    min_values = np.arange(140, dtype=np.int32)
    bounds = np.repeat(np.array([[begin], [end]], np.int32), len(min_values), axis=1)
    expected = [
        min((v for v in values[begin:end] if v >= x), default=-1) for x in min_values
    ]
    assert (
        WaveletTree(np.array(values, np.int32)).successors(bounds, min_values).tolist()
        == expected
    )


@pytest.mark.parametrize("size", [31, 32, 33, 256, 300])
def test_successors_inside_aligned_windows(size):
    rng = np.random.default_rng(size)
    values = rng.permutation(size).astype(np.int32)
    bounds = np.sort(rng.integers(0, size + 1, (2, 400), np.int32), axis=0)
    min_values = rng.integers(0, 2 * size, 400, np.int32)
    for bits in range(11):
        expected = [
            min(
                (v for v in values[begin:end] if v >= x and v >> bits == x >> bits),
                default=-1,
            )
            for begin, end, x in zip(*bounds, min_values)
        ]
        assert (
            WaveletTree(values).successors(bounds, min_values, bits).tolist()
            == expected
        )


def test_wavelet_tree_uses_two_bits_per_value_per_level():
    values = np.arange(1 << 18, dtype=np.int32)
    tracemalloc.start()
    tree = WaveletTree(values)
    allocated_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert allocated_bytes < 1.1 * len(values) * 18 / 4
    assert tree.successors(np.array([[9], [99]]), np.array([5])).tolist() == [9]


@pytest.mark.parametrize("thresholds", [(6, 4), (1, 3), (20, 7)])
def test_runs_in_nested_repeats_match_reference(thresholds):
    rng = random.Random(13)
    for _ in range(150):
        symbols = [
            x
            for depth in (1, rng.randint(1, 3), 2)
            for x in make_nested_repeats(rng, depth)
        ]
        assert detect_runs(symbols, *thresholds) == reference_runs(symbols, *thresholds)


def test_detects_minimum_length_run_at_every_offset():
    for period in range(2, 20):
        unit = [0] * (period - 1) + [1]
        for offset in range(16):
            symbols = [
                *range(2, 2 + offset),
                *(unit * 5)[offset % period :][: 4 * period],
                99,
            ]
            assert detect_runs(symbols, 6, 4) == reference_runs(symbols)


def test_detects_long_repetition_as_single_run():
    assert detect_runs([7] * 300_000, 6, 4) == [(0, 300_000, 1)]
    assert detect_runs([*range(50_001)] * 4, 6, 4) == [(0, 200_004, 50_001)]


def test_collapse_runs_preserves_whitespace_and_document_boundaries(spark):
    texts = [
        " So:\nha ha\tha ha ha  ha\n\nend ",
        "ha ha ha",
        "ha ha ha",
        "a b A b a b a b",
        None,
    ]
    collapsed_df = collapse_runs(
        make_docs_df(spark, list(enumerate(texts))).coalesce(1)
    )
    assert sorted(collapsed_df.select("doc_id", "n_dropped", "text").collect()) == [
        (0, 5, " So:\nha\n\nend "),
        *((n, 0, texts[n]) for n in range(1, 5)),
    ]


def test_collapse_runs_handles_edge_case_rows(spark):
    rng = random.Random(5)
    rows = [
        (n, " ".join(f"é{x}" for x in make_nested_repeats(rng, n % 4)))
        for n in range(60)
    ]
    rows += make_edge_case_rows(long_words=8000) + rows[:7]

    def build_expected_row(doc_id, text):
        words = split_on_whitespace(text)
        runs = reference_runs(words)
        return doc_id, len(words), runs, remove_runs(words, runs)

    collapsed_rows = collapse_runs(make_docs_df(spark, rows)).collect()
    actual = (
        (row.doc_id, row.n_words, row.runs, split_on_whitespace(row.text))
        for row in collapsed_rows
    )
    assert to_multiset(actual) == to_multiset(build_expected_row(*row) for row in rows)
    assert collapse_runs(make_docs_df(spark, [])).collect() == []


def test_character_runs_handle_multibyte_characters(spark):
    rng = random.Random(7)
    alphabets = ["ab ", "é哈\U0001f642", "哈咍\n"]
    rows = [
        (n, "".join(alphabets[n % 3][x] for x in make_nested_repeats(rng, n % 4)))
        for n in range(60)
    ]
    rows += [(70, "   "), (71, "   "), (72, "好" + "哈" * 9)]
    rows += make_edge_case_rows(long_words=500) + rows[:7]

    def build_expected_row(doc_id, text):
        runs = reference_runs(list(map(ord, text or "")))
        return doc_id, len(text or ""), runs, text and "".join(remove_runs(text, runs))

    actual = to_multiset(
        collapse_runs(make_docs_df(spark, rows), unit="character").drop("n_dropped")
    )
    assert actual == to_multiset(build_expected_row(*row) for row in rows)
    assert (72, 10, ((1, 9, 1),), "好哈") in actual


def test_summary_reports_earliest_run_with_most_repeats(spark):
    texts = ["a b " * 5 + "c " * 6 + "d e " * 6, "no loop"]
    summary_df = summarize_runs(make_docs_df(spark, list(enumerate(texts))))
    assert sorted(row[:6] for row in summary_df.collect()) == [
        (0, 3, 10, 6, 1, 6000),
        (1, 0, None, None, None, None),
    ]
