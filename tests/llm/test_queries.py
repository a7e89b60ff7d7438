"""Tests for the built-in corpus queries: parity with SQL, held-out recall and row invariants."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quadweave.llm import queries, statements
from tests.support.rows import to_multiset, read_records


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
        (queries.nearest_vectors, statements.NEAREST_VECTORS),
        (queries.repeated_passages, statements.REPEATED_PASSAGES),
    ],
    ids=["contamination", "vectors", "passages"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    folder = f"{data_dir}/sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        result_df = query(spark, folder)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.mark.parametrize(
    "query, table, label, prediction, least",
    [
        (queries.document_languages, "documents", "lang", "lang_pred", 0.97),
        (queries.document_quality, "labels", "quality", "predicted", 0.97),
        (queries.document_toxicity, "labels", "toxic", "predicted", 0.9),
    ],
)
def test_per_class_recall_meets_threshold_without_label_leakage(
    spark, data_dir, tmp_path, query, table, label, prediction, least
):
    folder = f"{data_dir}/sf0.1"
    rows = read_records(folder, table)
    true_labels = {
        row["doc_id"]: row[label] for row in rows if is_held_out(row["doc_id"])
    }
    classes = sorted(set(true_labels.values()))
    wrong_labels = dict(zip(classes, classes[1:] + classes[:1]))
    mislabeled_rows = [
        r | {label: wrong_labels[r[label]]} if r["doc_id"] in true_labels else r
        for r in rows
    ]
    pq.write_table(pa.Table.from_pylist(mislabeled_rows), tmp_path / f"{table}.parquet")
    if table != "documents":
        (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")

    held_out_df = query(spark, str(tmp_path)).where("held_out")
    predictions = dict(held_out_df.select("doc_id", prediction).collect())
    for class_label in classes:
        is_correct = [
            predictions[doc_id] == class_label
            for doc_id in true_labels
            if true_labels[doc_id] == class_label
        ]
        assert sum(is_correct) >= least * len(is_correct)


@pytest.mark.parametrize(
    "query, always, sometimes",
    [
        (queries.document_tokens, "parity AND round_trip", "n_tokens > 1000"),
        (
            queries.document_likelihood,
            "held_out OR n_known = n_tokens",
            "n_known < n_tokens",
        ),
        (
            queries.near_duplicate_groups,
            "fingerprint RLIKE '^[0-9a-f]{16}$' AND component_id <= doc_id",
            "component_id < doc_id",
        ),
        (
            queries.document_licenses,
            "(n_base = 0) = (first_word IS NULL) AND (labels = '') = (score = 0)",
            "base_labels = 'gpl' AND first_word = last_word",
        ),
    ],
)
def test_query_returns_one_valid_row_per_document(
    spark, data_dir, query, always, sometimes
):
    folder = f"{data_dir}/sf0.01"
    rows = query(spark, folder).selectExpr("doc_id", always, sometimes).collect()
    assert to_multiset(row[0] for row in rows) == to_multiset(
        r["doc_id"] for r in read_records(folder, "documents")
    )
    assert all(row[1] for row in rows) and any(row[2] for row in rows)
