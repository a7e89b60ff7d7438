"""End-to-end tests for the corpus pipeline and edge-case tests for each stage."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quadweave.llm.tokenization import decode_ids
from tests.llm.corpora import make_docs_df, make_edge_case_rows, prose
from tests.support.rows import make_arrow_table, to_multiset

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_TEXT = prose(random.Random(0), 20, "south")


def write_tables(folder, rows):
    benchmark = make_arrow_table([(1, BENCHMARK_TEXT)], "item_id bigint, text string")
    pq.write_table(benchmark, folder / "benchmark.parquet")
    pq.write_table(make_arrow_table(rows, SCHEMA), folder / "documents.parquet")
    return str(folder)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    clean_texts = {n: prose(rng, 300, "south" if n % 2 else "north") for n in range(20)}
    passage = prose(rng, 60)
    long_text = prose(rng, 3000)
    dirty_texts = {
        20: "12345 !!!",
        21: None,
        22: clean_texts[0],
        23: long_text,
        24: f"{long_text} more",
        25: f"{clean_texts.pop(1)}\n{passage}",
        26: f"{passage}\n{clean_texts.pop(2)}",
        27: passage,
        28: f"{clean_texts.pop(3)} {BENCHMARK_TEXT}",
    }
    texts = clean_texts | dirty_texts
    rows = [
        (n, text, "south" if n % 2 else "north", "web", 0) for n, text in texts.items()
    ]
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path, rows))
    deduplicated_texts = {n: texts[n].replace(passage, "") for n in (23, 25, 26)}
    assert to_multiset(decode_ids(result_df)) == to_multiset(
        (clean_texts | deduplicated_texts).items()
    )
    assert result_df.where(
        "NOT (parity AND round_trip AND n_tokens = size(token_ids))"
    ).isEmpty()


def test_passage_deduplication_updates_n_chars(spark):
    passage = prose(random.Random(1), 40)
    rows = [
        (n, text, None, None, 999)
        for n, text in enumerate([f"é {passage}", passage, "a"], 1)
    ]
    deduplicated_df = corpus_pipeline.deduplicate_passages(
        spark, make_docs_df(spark, rows, SCHEMA), "unused"
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        [(1, "é ", None, None, 2), rows[2]]
    )


# IDs of the edge-case rows that each stage is expected to drop.
DROPPED_IDS_BY_QUERY = {
    "language_id": [9000, 9001, 9002, 9003, None],
    "simhash_near_dedup": [9001, 9002, 9020, None],
    "substring_dedup": [9020, 9020],
    "decontamination": [],
    "sentencepiece": [],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name, stage):
    rows = [
        (i, text, "north" if i else None, None, None)
        for i, text in make_edge_case_rows()
    ]
    docs_df = make_docs_df(spark, rows, SCHEMA)
    folder = write_tables(tmp_path, [])
    result_df = stage(spark, docs_df, folder)
    actual = to_multiset(result_df)
    ids = to_multiset(row[:1] for row in actual.elements())
    assert ids == to_multiset(row[:1] for row in rows) - to_multiset(
        zip(DROPPED_IDS_BY_QUERY[name])
    )
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert result_df.dtypes == docs_df.dtypes[:5] and actual <= to_multiset(rows)
    assert stage(spark, docs_df.limit(0), folder).collect() == []
