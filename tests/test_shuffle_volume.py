"""Test the total shuffle volume and the per-task row counts of large jobs."""

import pytest
from pyspark.sql import functions as F

from quadweave import GraphConfig, QuadStore
from quadweave.config import StoreConfig
from quadweave.graphs.extracts import extract_write_scope
from quadweave.graphs.pending import OverlayGraph
from quadweave.graphs.tabular import TableGraph
from quadweave.jobs import export, refresh
from quadweave.operators import profiling
from quadweave.plans import frames, joins, ordering
from quadweave.sources.quads import assign_graph, encode_quads
from quadweave.vocabulary import RDF_TYPE, Role
from quadweave.writes.changes import delete_changes
from tests.support.metering import task_totals
from tests.support.rows import to_multiset, make_df, make_triples_df

CONFIG = GraphConfig("urn:graph")
STOP_COUNT = 5000


@pytest.fixture
def without_broadcasts(settings):
    """Disable automatic broadcast joins to simulate batches too large to broadcast."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def small_tasks(settings, monkeypatch):
    """Simulate a store that is far too large for the session's shuffle partition count."""
    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(frames, "STORED_BYTES_PER_TASK", 2000)


def create_stop_quads(spark, path, stop_count=STOP_COUNT):
    """Write a quads table in which each vertex has a type and an undeclared triple."""
    subjects_df = spark.range(stop_count).selectExpr(
        "concat('<urn:stop:', id, '>') AS s"
    )
    stack_expr = (
        f"stack(2, '{RDF_TYPE}', '<urn:Stop>', 'urn:next', '<urn:stop:0>') AS (p, o)"
    )
    declarations_df = make_triples_df(
        spark, [("<urn:Stop>", Role.VERTEX.declared_by, Role.VERTEX.term)]
    )
    triples = subjects_df.selectExpr("s", stack_expr).union(declarations_df)
    encode_quads(assign_graph(triples, CONFIG.graph)).write.parquet(str(path))
    return str(path)


def test_prefiltered_joins_preserve_matches_duplicates_and_null_keys(
    spark, without_broadcasts
):
    rows = [(None, 0), ("7", 7), *[(str(n), n) for n in range(300)]]
    large_df = make_df(spark, rows, "k string, n int")
    batch_df = make_df(
        spark, [(None,), ("7",), ("7",), ("250",), ("other",)], "k string"
    )
    assert to_multiset(joins.pick(large_df, batch_df, "k")) == to_multiset(
        [("7", 7), ("7", 7), ("250", 250)]
    )
    assert to_multiset(joins.bloom_anti_join(large_df, batch_df, "k")) == to_multiset(
        row for row in rows if row[1] not in (7, 250)
    )


def test_refresh_shuffles_store_only_to_diff_versions(
    spark, tmp_path, without_broadcasts
):
    empty_store = QuadStore.open_or_empty(spark, f"{tmp_path}/store")
    location = f"{tmp_path}/tables"
    old_store = empty_store.adopt(create_stop_quads(spark, tmp_path / "earlier"))
    new_store = old_store.adopt(
        create_stop_quads(spark, tmp_path / "later", STOP_COUNT - 1)
    )
    refresh.publish_tables(old_store, StoreConfig(), location)
    with task_totals(spark, tmp_path) as totals:
        tables = refresh.refresh_tables(location, old_store, new_store, StoreConfig())
    expected_delete = (
        CONFIG.graph,
        "delete",
        "vertex",
        f"<urn:stop:{STOP_COUNT - 1}>",
        "<urn:Stop>",
        None,
    )
    assert to_multiset(tables.table(refresh.CHANGES_TABLE)) == to_multiset(
        [expected_delete]
    )
    assert tables.table("vertices").count() == STOP_COUNT - 1
    assert totals["shuffled"] < 5 * STOP_COUNT


def test_chained_prefix_scans_shuffle_each_row_once(
    spark, tmp_path, without_broadcasts
):
    df = spark.range(3000).selectExpr("id % 1000 AS k", "id AS t")
    with task_totals(spark, tmp_path) as totals:
        for name in "abc":
            df = ordering.with_preceding_max(
                df, ["k"], "t", {name: F.col("t")}, bits=30
            )
        actual = to_multiset(df)
    assert actual == to_multiset(
        (t % 1000, t, *[t - 1000 if t >= 1000 else None] * 3) for t in range(3000)
    )
    assert totals["shuffled"] <= 3 * 2 * 3000


def test_skewed_groups_are_split_even_with_null_keys(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_BITS", 4)
    rows = [
        ([None, 1, 1, 2 + t % 50][t % 4], t, t * 37 % 101) for t in range(-400, 400)
    ]

    def get_preceding_max(key, timestamp):
        return max((v for k, t, v in rows if k == key and t < timestamp), default=None)

    events = make_df(spark, rows, "k int, t bigint, v int")
    result = ordering.with_preceding_max(
        events, ["k"], "t", {"best": F.col("v")}, bits=10
    )
    assert to_multiset(result.select("k", "t", "v", "best")) == to_multiset(
        (*r, get_preceding_max(*r[:2])) for r in rows
    )


def build_boundary_deletes(spark):
    """Return deletes for the first and last subjects, so the changes span the full key range."""
    boundary_triples = [
        (f"<urn:stop:{n}>", "urn:next", "<urn:stop:0>") for n in (0, 999)
    ]
    return delete_changes(make_triples_df(spark, boundary_triples))


def test_store_read_does_not_shuffle_unchanged_quads(
    spark, tmp_path, without_broadcasts
):
    store = QuadStore.open(
        spark, f"{tmp_path}/store", create_stop_quads(spark, tmp_path / "seed")
    )
    store = store.apply(build_boundary_deletes(spark).in_graph(CONFIG.graph))
    with task_totals(spark, tmp_path) as totals:
        assert store.quads().count() == 2 * STOP_COUNT - 1
    assert totals["shuffled"] < 100


def test_changes_since_shuffles_only_changed_quads(spark, tmp_path, without_broadcasts):
    store = QuadStore.open(
        spark, f"{tmp_path}/store", create_stop_quads(spark, tmp_path / "seed")
    )
    new_store = store.apply(build_boundary_deletes(spark).in_graph(CONFIG.graph))
    with task_totals(spark, tmp_path) as totals:
        actual = to_multiset(new_store.changes_since(store).select("change", "s"))
    assert actual == to_multiset(
        [("delete", "<urn:stop:0>"), ("delete", "<urn:stop:999>")]
    )
    assert totals["shuffled"] < 100


def test_extract_write_scope_shuffles_only_referenced_terms(
    spark, tmp_path, without_broadcasts
):
    store = QuadStore.open(
        spark, f"{tmp_path}/store", create_stop_quads(spark, tmp_path / "seed")
    )
    terms_df = make_df(spark, [("<urn:stop:7>",)], "term string")
    with task_totals(spark, tmp_path) as totals:
        subgraph = extract_write_scope(store.graph(CONFIG), terms_df)
    assert to_multiset(subgraph.triples.select("s")) == to_multiset(
        [("<urn:stop:7>",)] * 2 + [("<urn:Stop>",)]
    )
    assert totals["shuffled"] < 100


def test_overlay_graph_read_does_not_shuffle_unchanged_triples(
    spark, tmp_path, without_broadcasts
):
    store = QuadStore.open(
        spark, f"{tmp_path}/store", create_stop_quads(spark, tmp_path / "seed")
    )
    graph = OverlayGraph(store.compact().graph(CONFIG), build_boundary_deletes(spark))
    with task_totals(spark, tmp_path) as totals:
        assert graph.triples.count() == 2 * STOP_COUNT - 1
    assert totals["shuffled"] < 100


def test_version_diff_has_bounded_task_size(spark, tmp_path, small_tasks):
    empty_store = QuadStore.open_or_empty(spark, f"{tmp_path}/store")
    old_store = empty_store.adopt(create_stop_quads(spark, tmp_path / "earlier"))
    new_store = old_store.adopt(
        create_stop_quads(spark, tmp_path / "later", STOP_COUNT + 1)
    )
    with task_totals(spark, tmp_path) as totals:
        actual = to_multiset(new_store.changes_since(old_store).select("change", "s"))
    assert actual == to_multiset([("insert", f"<urn:stop:{STOP_COUNT}>")] * 2)
    assert totals["largest_read"] < STOP_COUNT / 2


def test_compaction_has_bounded_task_size(spark, tmp_path, small_tasks):
    store = QuadStore.open(
        spark, f"{tmp_path}/store", create_stop_quads(spark, tmp_path / "seed")
    )
    with task_totals(spark, tmp_path) as totals:
        compacted = store.compact()
    assert to_multiset(compacted.quads()) == to_multiset(store.quads())
    assert totals["largest_read"] < STOP_COUNT / 2


def test_merge_duplicates_does_not_collect_vertex_ids_to_driver(spark, tmp_path):
    vertices = spark.range(50_000).selectExpr("sha2(string(id), 256)", "'t'")
    vertices = vertices.toDF("vertex_id", "vertex_label")
    duplicate_ids = [row.vertex_id for row in vertices.take(2)]
    property_rows = [
        (n, vertex, "name", "string", "x", False, None)
        for n, vertex in enumerate(duplicate_ids)
    ]
    edges = make_df(
        spark,
        [(1, duplicate_ids[0], "to", duplicate_ids[1], None, None, None)],
        "graph_edges",
    )
    graph = TableGraph(
        vertices, edges, make_df(spark, property_rows, "graph_properties")
    )
    with task_totals(spark, tmp_path) as totals:
        _, report = export.merge_duplicates(graph, "t", "name", f"{tmp_path}/merged")
        merged = to_multiset(
            report.where("members > 1").select("vertex_id", "merged_into", "out_edges")
        )
    assert merged == to_multiset(
        (vertex, min(duplicate_ids), 1) for vertex in duplicate_ids
    )
    assert totals["to_driver"] < 50_000 * 64


@pytest.mark.parametrize("limit", ["10m", "-1"])
@pytest.mark.parametrize("cell", ["-0.0D", "-0.0F", "array(-0.0D)"])
def test_deduplicate_wide_rows_matches_distinct(spark, settings, limit, cell):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    rows = [(1, "a"), (None, "a")] * 2 + [(2, "a"), (2, "b"), (3, None), (None, "b")]
    df = make_df(spark, rows, "k int, text string").selectExpr("*", f"{cell} AS cell")
    actual = joins.deduplicate_wide_rows(df, "k")
    expected = df.distinct()
    assert actual.dtypes == expected.dtypes
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))


def test_packed_uuids_do_not_collide_with_similar_terms(spark, tmp_path):
    # Synthetic UUID whose 16 bytes equal the ASCII encoding of the last term in `objects`.
    uuid_str = "3c75726e-3a61-6263-6465-666768696a3e"
    variants = uuid_str, uuid_str.upper(), uuid_str.replace("-", ""), f"{uuid_str}0"
    objects = [*(f"<urn:uuid:{text}>" for text in variants), "<urn:abcdefghij>"]
    triples = make_triples_df(
        spark, [(s, "urn:p", o) for s in ("_:a", "_:b") for o in objects]
    )
    store = QuadStore.create(f"{tmp_path}/store", assign_graph(triples, CONFIG.graph))
    assert to_multiset(profiling.predicate_counts(store)) == to_multiset(
        [("urn:p", 10, 2, 5)]
    )
