"""Tests for the prefix-filtered decontamination join against a brute-force sliding-window search."""

import random

import pytest
from pyspark.sql import functions as F

from quadweave.llm import decontamination, shingles
from quadweave.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    plain_words,
    prose,
    positions_to_spans,
)
from tests.support.rows import to_multiset, evaluate

ITEM_SCHEMA = "item_id bigint, text string"


def reference_decontaminate(rows, items):
    item_ids_by_window = {}
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_window.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = plain_words(text)
        positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_window)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + size])
                ):
                    positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        is_contaminated = bool(positions) and 20 * len(positions) >= len(words)
        yield doc_id, len(words), len(positions), positions_to_spans(positions), sorted(
            map(str, matched_ids)
        ), is_contaminated


@pytest.fixture(scope="module")
def corpus():
    generator = random.Random(2)
    sizes = [30, 13, 12, 5, 4, 2]
    items = [(n, prose(generator, size, "south")) for n, size in enumerate(sizes, 7)]
    items += [
        items[0],
        (100, items[0][1]),
        (None, "nameless item"),
        (1, None),
        (2, "?!"),
    ]
    items += [(3, "one"), (4, "École İ"), (5, "la " * 20)]
    rows = make_edge_case_rows(long_words=20_000) + [
        (1, "école i̇"),
        (2, "LA " * 40),
        (3, "Nameless-ITEM"),
    ]
    rows.append((4, f"{items[1][1]} {prose(generator, 247)}"))
    rows.append((5, f"{prose(generator, 248)} {items[1][1]}"))
    for doc_id in range(10, 90):
        words = generator.choice(items[:6])[1].split()
        excerpt = words[generator.choice([0, 0, 1, 9]) :][
            : generator.choice([12, 13, 14, 40])
        ]
        padding = [prose(generator, generator.choice([0, 1, 30])) for _ in range(2)]
        rows.append(
            (
                doc_id,
                generator.choice([" ", ",\n"]).join([padding[0], *excerpt, padding[1]]),
            )
        )
    return rows, items


@pytest.mark.parametrize("plan", [{}, {"shingle_words": 2, "shingles_per_pass": 40}])
def test_find_contamination_matches_brute_force(spark, corpus, plan):
    rows, items = corpus
    benchmark_df = make_docs_df(spark, items, ITEM_SCHEMA)
    result_df = find_contamination(make_docs_df(spark, rows), benchmark_df, **plan)
    assert to_multiset(result_df) == to_multiset(reference_decontaminate(rows, items))


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark, corpus):
    rows, items = corpus
    docs_df = make_docs_df(spark, rows)
    clean_df = drop_contaminated(docs_df, make_docs_df(spark, items, ITEM_SCHEMA))
    expected = [
        row
        for row, result in zip(rows, reference_decontaminate(rows, items))
        if not result[-1]
    ]
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(expected)
    assert {4, 5} & {doc_id for doc_id, _ in expected} == {5}


def test_tokenize_words_matches_reference_regex(spark):
    texts = [
        f"{chr(code)}A{chr(code)}{chr(code)}z"
        for code in [*range(400), 0x2028, 0x1F642]
    ]
    texts += [text for _, text in make_edge_case_rows(long_words=100)]
    actual = evaluate(spark, texts, "string", shingles.tokenize_words(F.col("x")))
    assert actual == [plain_words(text) for text in texts]


def test_empty_inputs(spark):
    docs_df = make_docs_df(spark, [(1, "a b")])
    items_df = make_docs_df(spark, [(1, "a b")], ITEM_SCHEMA)
    assert to_multiset(find_contamination(docs_df, items_df.limit(0))) == to_multiset(
        [(1, 2, 0, [], [], False)]
    )
    assert find_contamination(docs_df.limit(0), items_df).collect() == []


def test_corpus_scan_uses_whole_stage_codegen_without_shuffle(
    spark, tmp_path, monkeypatch, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    parallelism = spark.sparkContext.defaultParallelism
    plans = []
    texts_df = spark.range(parallelism, numPartitions=parallelism).selectExpr(
        "id AS doc_id", "'a b c' AS text"
    )
    texts_df.write.parquet(str(tmp_path / "docs"))

    class PlanRecordingTable(shingles.GrowingTable):
        def add(self, df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().add(df)

    monkeypatch.setattr(shingles, "GrowingTable", PlanRecordingTable)
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    find_contamination(docs_df, make_docs_df(spark, [(1, "a b")], ITEM_SCHEMA))
    count_plan, search_plan = plans
    assert count_plan.count("- Exchange") == 1
    for plan in (count_plan.split("partial_count")[1], search_plan):
        assert "- Exchange" not in plan and plan.count("translate(") == 1
        assert all("*(" in line for line in plan.splitlines() if "Generate" in line)


def test_common_phrase_in_rare_window_adds_no_candidates(spark, monkeypatch):
    generator, search_results = random.Random(3), []
    phrase = prose(generator, 8)
    item = f"{phrase} {prose(generator, 5, 'south')}"
    rows = [
        (0, item),
        *((n, f"{phrase} {prose(generator, 20)}") for n in range(1, 200)),
    ]

    def spy_find_shingles(*args):
        search_results.append(shingles.find_shingles(*args))
        return search_results[-1]

    monkeypatch.setattr(decontamination, "find_shingles", spy_find_shingles)
    result_df = find_contamination(
        make_docs_df(spark, rows), make_docs_df(spark, [(1, item)], ITEM_SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset(
        reference_decontaminate(rows, [(1, item)])
    )
    assert [result.places.count() for result in search_results] == [1]
