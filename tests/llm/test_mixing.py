"""Tests for curriculum mixing: per-source targets, schedule-based ordering and edge cases."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from quadweave.llm.mixing import (
    mix_sources,
    compute_shares_by_phase,
    get_texts_in_training_order,
)
from quadweave.llm.queries import source_mixture
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    prose,
    split_on_whitespace,
)
from tests.support.rows import to_multiset, read_records

SCHEMA = "doc_id bigint, text string, source string"
SCHEDULES = {
    "web": [9.0, 1.0],
    "books": [0.0, 0.0, 4.0, 4.0],
    "code": [3.0],
    None: [1.0, 2.0, 0.0],
}


def reference_targets(sizes, weights, budget, max_epochs):
    targets, capped = dict.fromkeys(sizes, 0.0), set()
    while uncapped := [
        source for source in sizes if source not in capped and weights[source]
    ]:
        remaining_budget = budget - sum(targets[source] for source in capped)
        total_weight = sum(weights[source] for source in uncapped)
        targets |= {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped
        }
        over_cap = {
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            break
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        capped |= over_cap
    return targets


def run_mix_sources(spark, rows, schedules, *args):
    schedules_df = make_docs_df(
        spark, schedules, "source string, schedule array<double>"
    )
    return mix_sources(make_docs_df(spark, rows, SCHEMA), schedules_df, *args)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    sources = rng.choices(list(SCHEDULES), [60, 25, 3, 12], k=400)
    rows = [(n, prose(rng, rng.randint(1, 40)), s) for n, s in enumerate(sources)]
    return rows + [(*row, "web") for row in make_edge_case_rows(long_words=1500)]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return run_mix_sources(spark, rows, list(SCHEDULES.items()), 1.2, 2.5)


def test_each_source_meets_target_and_samples_documents_evenly(rows, mix):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    weights = {"web": 5, "books": 2, "code": 3, None: 1.25}
    targets = reference_targets(sizes, weights, 1.2 * sizes.total(), 2.5)
    assert targets["code"] == 2.5 * sizes["code"]
    assert to_multiset(mix.sources) == to_multiset(
        (s, float(weights[s]), sizes[s], targets[s]) for s in sizes
    )

    documents = mix.documents.collect()
    expected = (
        (doc_id, source, len(split_on_whitespace(text)))
        for doc_id, text, source in rows
    )
    assert to_multiset(row[:3] for row in documents) == to_multiset(expected)
    for source, target in targets.items():
        source_rows, epochs = [
            row for row in documents if row.source == source
        ], target / sizes[source]
        assert sum(row.taken for row in source_rows) == math.floor(target)
        assert all(
            int(epochs) * r.size <= r.taken <= math.ceil(epochs) * r.size
            for r in source_rows
        )


def test_training_order_follows_cumulative_schedule(mix):
    order = mix.order.orderBy("position").collect()
    offsets = list(itertools.accumulate((row.words for row in order), initial=0))
    assert [row.position for row in order] == offsets[:-1]
    assert [row.moment for row in order] == sorted(row.moment for row in order)

    time_grid = np.linspace(0, 1, 120_001)
    for source, schedule in SCHEDULES.items():
        rate = np.interp(time_grid, np.linspace(0, 1, len(schedule)), schedule)
        integral = np.append(0, np.cumsum(rate[1:] + rate[:-1]))
        source_rows = [row for row in order if row.source == source]
        word_counts = np.array([row.words for row in source_rows])
        quantiles = np.interp(
            [row.moment for row in source_rows], time_grid, integral / integral[-1]
        )
        assert quantiles == pytest.approx(
            (word_counts.cumsum() - word_counts / 2) / word_counts.sum(), abs=1e-7
        )
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )
    assert min(row.moment for row in order if row.source == "books") > 1 / 3


def test_texts_match_planned_order_and_word_counts(spark, rows, mix):
    texts = get_texts_in_training_order(
        make_docs_df(spark, rows, SCHEMA), mix
    ).collect()
    planned = (
        mix.order.orderBy("position").select("position", "doc_id", "words").collect()
    )
    assert [
        (row.position, row.doc_id, len(split_on_whitespace(row.text))) for row in texts
    ] == planned
    original_texts = {text for _, text, _ in rows}
    assert sum(row.text not in original_texts for row in texts) <= len(SCHEDULES)


def test_spans_concatenate_to_full_mix_and_preserve_whitespace(spark):
    rows = [(1, " a\tb  c\n", "x"), (2, "d e f g", "x"), (3, None, "x")]
    docs_df = make_docs_df(spark, rows, SCHEMA)
    mix = run_mix_sources(spark, rows, [("x", [1.0])], 2, 2)
    all_rows = get_texts_in_training_order(docs_df, mix).collect()
    boundaries = [0, 1, 2, 9, 14, None]
    spans = [
        get_texts_in_training_order(docs_df, mix, *bounds).collect()
        for bounds in itertools.pairwise(boundaries)
    ]
    assert [span[0].position for span in spans[:-1]] == boundaries[:-2]
    assert [
        sum(len(split_on_whitespace(row.text)) for row in span) for span in spans
    ] == [1, 1, 7, 5, 0]
    assert "".join(row.text for span in spans for row in span) == "".join(
        r.text for r in all_rows
    )


@pytest.mark.parametrize("phases", [1, 37])
def test_shares_by_phase_match_word_level_counts(mix, phases):
    order = mix.order.orderBy("position").collect()
    word_sources = [row.source for row in order for _ in range(row.words)]
    word_counts = Counter(
        (pos * phases // len(word_sources), source)
        for pos, source in enumerate(word_sources)
    )
    phase_totals = Counter(phase for phase, _ in word_counts.elements())
    expected = (
        (*key, count, count / phase_totals[key[0]])
        for key, count in word_counts.items()
    )
    assert to_multiset(compute_shares_by_phase(mix, phases)) == to_multiset(expected)


def test_extreme_weights_allocate_budget_proportionally(spark):
    rows = [(n, "word " * 10, source) for n, source in enumerate("xyz")]
    schedules = [("x", [1e308, 1e308]), ("y", [0.0, 6e-30]), ("z", [1e-30])]
    docs_df = run_mix_sources(spark, rows, schedules, 1, 2).documents.select(
        "source", "target", "taken"
    )
    assert to_multiset(docs_df) == to_multiset(
        [("x", 20.0, 20), ("y", 7.5, 7), ("z", 2.5, 2)]
    )


def test_mix_depends_on_seed_but_not_row_order(spark, rows, mix):
    reversed_mix = run_mix_sources(spark, rows[::-1], list(SCHEDULES.items()), 1.2, 2.5)
    assert to_multiset(reversed_mix.order) == to_multiset(mix.order) and to_multiset(
        reversed_mix.documents
    ) == to_multiset(mix.documents)
    assert to_multiset(
        run_mix_sources(spark, rows, list(SCHEDULES.items()), 1.2, 2.5, 1).order
    ) != to_multiset(mix.order)


def test_handles_invalid_schedules_and_budget_above_epoch_caps(spark):
    rows = [(n, "a b c", source) for n, source in enumerate("vwxyz")] + [(5, None, "u")]
    schedules = [
        ("u", [1.0]),
        ("v", None),
        ("w", [math.nan, -1.0, None]),
        ("unused", [9.0]),
    ]
    schedules += [("x", []), ("x", [0.0]), ("x", [2.0]), ("y", [math.inf, 1.0])]
    docs_df = run_mix_sources(spark, rows, schedules, 100, 2).documents
    allocations = {row.source: (row.target, row.taken) for row in docs_df.collect()}
    assert allocations == dict.fromkeys("uvwz", (0, 0)) | dict.fromkeys("xy", (6, 6))


def test_empty_input_returns_empty_mix(spark):
    assert [df.count() for df in run_mix_sources(spark, [], [("web", [1.0])])] == [
        0,
        0,
        0,
    ]


def test_source_mixture_query_weights_sources_5_2_1(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    sizes = Counter()
    sampled_words = defaultdict(int)
    for row in read_records(folder, "documents"):
        sizes[row["source"]] += len(split_on_whitespace(row["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, itertools.cycle([5, 2, 1])))
    targets = reference_targets(sizes, weights, 1.5 * sizes.total(), 2)
    source_by_doc_id = {
        row["doc_id"]: row["source"] for row in read_records(folder, "documents")
    }
    for row in source_mixture(spark, folder).collect():
        source = source_by_doc_id.pop(row.doc_id)
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken <= 2 * row.size
        sampled_words[source] += row.taken
    assert not source_by_doc_id and sampled_words == pytest.approx(targets, abs=1)
