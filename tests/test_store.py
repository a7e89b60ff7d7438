"""Test versioned publishing of tables and the quad store."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from quadweave import GraphConfig, QuadStore, Snapshot, TraversalSource
from quadweave.sources import snapshots
from quadweave.sources.snapshots import ConcurrentPublishError, publish_output
from quadweave.store import read_store
from quadweave.writes.changes import delete_changes, insert_changes
from tests.support.rows import to_multiset, make_df, make_store, make_triples_df

A, B, C = (("<s>", "p", value) for value in ('"a"', '"b"@en', "<<_:c <p> <d>>>"))


@pytest.fixture
def seed(spark, tmp_path):
    """Write a quads table with two equivalent encodings of A in graph g and one in the default graph."""
    rows = [
        (graph, "s", "iri", "p", "a", "literal", datatype, None)
        for graph, datatype in (("g", None), ("g", "xsd:string"), (None, None))
    ]
    make_df(spark, rows, "quads").write.parquet(f"{tmp_path}/seed")
    return f"{tmp_path}/seed"


@pytest.fixture
def store(spark, tmp_path, seed):
    return QuadStore.open(spark, f"{tmp_path}/store", seed)


def apply_changes(store, graph, inserts=(), deletes=()):
    spark = store.snapshot.spark
    changes = insert_changes(make_triples_df(spark, inserts)) + delete_changes(
        make_triples_df(spark, deletes)
    )
    return store.apply(changes.in_graph(graph))


def test_delete_removes_all_duplicates_in_target_graph_only(spark, store, seed):
    updated_store = apply_changes(store, "g", inserts=[B], deletes=[A])
    assert to_multiset(updated_store.quads()) == to_multiset([("g", *B), (None, *A)])
    assert to_multiset(
        apply_changes(updated_store, None, deletes=[A, B]).quads()
    ) == to_multiset([("g", *B)])
    assert store.quads().count() == read_store(spark, seed).quads().count() == 3


def test_last_write_wins_and_compaction_preserves_quads(spark, store):
    first = apply_changes(store, "g", inserts=[B, C], deletes=[A])
    second = apply_changes(first, "g", inserts=[A, C], deletes=[B, C])
    expected = to_multiset([("g", *A), ("g", *C), (None, *A)])
    assert to_multiset(second.quads()) == expected
    assert to_multiset(second.changes_since(store)) == to_multiset(
        [("g", "insert", *C)]
    )
    assert to_multiset(second.changes_since(first)) == to_multiset(
        [("g", "insert", *A), ("g", "delete", *B)]
    )

    second.compact()
    reopened = QuadStore.open(spark, store.snapshot.location)
    assert (
        to_multiset(reopened.quads()) == expected
        and reopened.table("quads").count() == 3
    )
    assert (reopened.version, reopened.last_edit, reopened.has_repeats) == (3, 2, False)


def test_changes_apply_without_broadcast_joins(store, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    updated_store = apply_changes(store, "g", inserts=[B], deletes=[A])
    assert to_multiset(updated_store.quads()) == to_multiset([("g", *B), (None, *A)])
    assert to_multiset(
        apply_changes(updated_store, None, deletes=[A]).quads()
    ) == to_multiset([("g", *B)])


def test_changes_since_diffs_any_two_versions(store, seed):
    first = apply_changes(store, "g", inserts=[B], deletes=[A])
    last = apply_changes(first.compact().adopt(seed), None, inserts=[C])
    forward_diff = [("g", "insert", *A), ("g", "delete", *B), (None, "insert", *C)]
    assert to_multiset(last.changes_since(first)) == to_multiset(forward_diff)
    inverse_ops = {"insert": "delete", "delete": "insert"}
    reverse_diff = [(g, inverse_ops[op], *triple) for g, op, *triple in forward_diff]
    assert to_multiset(last.at(1).changes_since(last)) == to_multiset(reverse_diff)
    assert (
        last.at(2).changes_since(first).isEmpty() and last.changes_since(last).isEmpty()
    )


def test_compaction_partitions_files_by_graph_and_splits_skewed_subject(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    columns = (
        "concat('g', id % 2) AS g",
        "'<hub>' AS s",
        "'p' AS p",
        "concat('<', id, '>') AS o",
    )
    compacted = QuadStore.create(
        str(tmp_path), spark.range(4000).selectExpr(*columns)
    ).compact()
    files = Path(
        compacted.snapshot.tables["quads"].paths[0].removeprefix("file:")
    ).rglob("*.parquet")
    graphs_per_file = [pq.read_table(file)["g"].to_pylist() for file in files]
    assert len(graphs_per_file) >= 8 and all(
        len(set(graphs)) == 1 and len(graphs) < 800 for graphs in graphs_per_file
    )


def test_vertex_id_filter_is_pushed_down_to_scan(spark, tmp_path):
    declaration = ("<c>", "rdfs:subClassOf", "<graph:Vertex>")
    store = make_store(
        spark, tmp_path, [("<graph:vertexId:a>", "rdf:type", "<c>"), declaration]
    )
    result_df = TraversalSource(store.graph(GraphConfig())).V("a").to_frame()
    plan = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    assert "EqualTo(s,graph:vertexId:a)" in plan and result_df.collect() == [("a",)]


def test_insert_deduplicates_quads(spark, store):
    quads = make_df(
        spark, [("g", *A), (None, *B)], "g string, s string, p string, o string"
    )
    assert store.insert(quads).insert(quads).table("quads").count() == 3


def test_failed_job_preserves_previous_version(spark, store):
    published = apply_changes(store, "g", inserts=[B])
    failing_df = spark.range(1).selectExpr("string(raise_error('stop')) AS reason")
    with pytest.raises(PySparkException):
        published.apply(
            delete_changes(make_triples_df(spark, [B])).in_graph("g"),
            {"report": failing_df},
        )
    reopened = QuadStore.open(spark, store.snapshot.location)
    assert reopened.version == 1 and to_multiset(reopened.quads()) == to_multiset(
        published.quads()
    )


def test_publishing_from_stale_version_raises(store):
    apply_changes(store, "g", inserts=[B])
    with pytest.raises(ConcurrentPublishError):
        apply_changes(store, "g", inserts=[C])


def test_small_change_folders_are_compacted(store, monkeypatch):
    monkeypatch.setattr(snapshots, "FOLDERS_PER_MERGE", 2)
    folder_counts = []
    for inserted, deleted in [(B, A), (C, B), (A, C), (B, A)]:
        store = apply_changes(store, "g", [inserted], [deleted])
        folder_counts.append(len(store.snapshot.tables["changes"].paths))
    assert folder_counts == [1, 1, 2, 1] and to_multiset(
        store.triples("g")
    ) == to_multiset([B])


def test_opening_missing_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        QuadStore.open(spark, f"{tmp_path}/typo")
    assert QuadStore.open_or_empty(spark, f"{tmp_path}/new").quads().count() == 0


def test_rerun_replaces_output_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    for size in range(1, 6):
        publish_output(str(tmp_path), {f"../table {size}*": spark.range(size)})
    latest = Snapshot.latest(spark, str(tmp_path))
    assert (latest.version, list(latest.tables)) == (5, ["../table 5*"])
    assert latest.at(2).table("../table 2*").count() == 2
    assert (tmp_path / "notes.txt").exists()
