"""Tests for seed-and-extend substring deduplication against brute-force window counts."""

import random
from collections import Counter

import pytest

from quadweave.llm import substrings
from quadweave.llm.substrings import remove_repeats
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    prose,
    split_on_whitespace,
    positions_to_spans,
)
from tests.support.rows import to_multiset


def reference_substring_dedup(rows, window_size):
    def get_windows(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    counts = Counter(
        window for _, text in rows for window in get_windows(split_on_whitespace(text))
    )
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        starts = [
            start
            for start, window in enumerate(get_windows(words))
            if counts[window] > 1
        ]
        removed = {pos for start in starts for pos in range(start, start + window_size)}
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        yield doc_id, remaining_words, len(words), len(removed), positions_to_spans(
            removed
        )


def run_substring_dedup(spark, rows, **options):
    result_rows = remove_repeats(make_docs_df(spark, rows), **options).collect()
    return to_multiset(
        (r.doc_id, split_on_whitespace(r.text), r.n_words, r.n_removed, r.repeats)
        for r in result_rows
    )


@pytest.mark.parametrize("plan", [{}, {"occurrences_per_block": 2, "seed_words": 5}])
def test_repeated_passages_and_edge_case_rows_match_reference(spark, plan):
    rng = random.Random(9)
    passage = prose(rng, 300).split()
    rows = make_edge_case_rows(long_words=20_000)
    for doc_id in range(60):
        start = rng.randrange(260)
        separator = rng.choice([" ", "\n", " \t"])
        excerpt = separator.join(passage[start : start + rng.choice([34, 35, 36, 50])])
        prefix = prose(rng, doc_id % 3 * 20)
        suffix = prose(rng, doc_id % 2)
        rows.append((doc_id, f"{prefix} {excerpt} {suffix}"))
    repeated_text = prose(rng, 35)
    rows += [
        (100, f"{repeated_text} or {repeated_text}"),
        (101, repeated_text.upper()),
        (102, "a " * 35),
        (103, "b " * 36),
    ]
    rows += [(104, "c d e " * 400)]
    assert run_substring_dedup(spark, rows, **plan) == to_multiset(
        reference_substring_dedup(rows, 35)
    )


@pytest.mark.parametrize("seed_words, per_block", [(1, 50), (4, 1000), (4, 3), (20, 1)])
def test_handles_many_partial_matches_from_two_word_vocabulary(
    spark, seed_words, per_block
):
    rng = random.Random(seed_words)
    rows = [(n, " ".join(rng.choices("ab", k=n))) for n in range(90)]
    options = {"seed_words": seed_words, "occurrences_per_block": per_block}
    actual = run_substring_dedup(spark, rows, min_words=13, **options)
    assert actual == to_multiset(reference_substring_dedup(rows, 13))


def test_preserves_whitespace_and_input_columns(spark):
    rows = [(1, " Title\n\np q r\tend\n"), (2, "p  q r"), (3, None), (4, " lone\r\n")]
    docs_df = make_docs_df(spark, rows)
    deduplicated_df = remove_repeats(docs_df, min_words=3)
    assert set(deduplicated_df.columns) == {*docs_df.columns, "repeats"}
    assert sorted(deduplicated_df.select("doc_id", "text", "row_id").collect()) == [
        (1, " Title\n\n\tend\n", "other"),
        (2, "", "other"),
        (3, None, "other"),
        (4, " lone\r\n", "other"),
    ]


def test_texts_are_shuffled_once(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    parallelism = spark.sparkContext.defaultParallelism
    docs_df = spark.range(parallelism, numPartitions=parallelism).selectExpr(
        "id AS doc_id", "'a b c' AS text"
    )
    docs_df.write.parquet(str(tmp_path / "docs"))
    deduplicated_df = remove_repeats(
        spark.read.parquet(str(tmp_path / "docs")), min_words=3
    )
    assert {row.n_removed for row in deduplicated_df.collect()} == {3}
    final_plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("ReusedExchange") == 1


def test_duplicate_rows_do_not_skew_block_sizes(spark, monkeypatch):
    rng = random.Random(4)
    max_group_sizes = []
    original_map_small_groups = substrings.map_small_groups
    repeated_text = prose(rng, 60)
    rows = [(None, repeated_text)] * 500 + [
        (1, f"{prose(rng, 9)} {repeated_text}"),
        (2, "short"),
    ] * 2
    rows.append((3, f"{repeated_text} {prose(rng, 9)}"))

    def spy_map_small_groups(contexts_df, key, *args):
        max_group_sizes.append(
            max(row["count"] for row in contexts_df.groupBy(key).count().collect())
        )
        return original_map_small_groups(contexts_df, key, *args)

    monkeypatch.setattr(substrings, "map_small_groups", spy_map_small_groups)
    assert run_substring_dedup(spark, rows, occurrences_per_block=50) == to_multiset(
        reference_substring_dedup(rows, 35)
    )
    assert max_group_sizes[0] <= 5


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == to_multiset([])
