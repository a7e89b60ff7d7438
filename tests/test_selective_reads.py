"""Use scan metrics to test how much data selective reads scan in a freshly loaded store."""

from pathlib import Path

import duckdb
import pytest

from quadweave import GraphConfig, QuadStore, TraversalSource
from quadweave.operators import lookups
from quadweave.plans import seeking
from quadweave.plans.seeking import measure_read_cost
from quadweave.writes.changes import delete_changes, insert_changes
from tests.support.rows import to_multiset, make_df, make_store, make_triples_df

VERTICES, TENANTS = 300_000, 200
MAIN_CONFIG = GraphConfig("main")
DECLARATIONS = [
    ("<graph:vertexLabel:thing>", "rdfs:subClassOf", "<graph:Vertex>"),
    ("<graph:vertexProperty:size>", "rdfs:subPropertyOf", "<graph:vertexProperty>"),
    ("<graph:edgeLabel:next>", "rdfs:subPropertyOf", "<graph:edge>"),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Create a store with one large chain graph with random ids and many small tenant graphs."""
    ids_df = spark.range(VERTICES + 10 * TENANTS).selectExpr(
        f"if(id < {VERTICES}, 'main', 'tenant' || id % {TENANTS}) AS g",
        "id",
        "'<graph:vertexId:' || hex(hash(id)) || '>' AS vertex",
        "'<urn:uuid:' || hex(xxhash64(id)) || '>' AS node",
    )
    triples_expr = """stack(4,
        vertex, 'rdf:type', '<graph:vertexLabel:thing>',
        vertex, 'graph:vertexProperty:size', '"' || id || '"^^<xsd:int>',
        vertex, 'graph:edgeLabel:next', node,
        node, 'rdfs:seeAlso', '<graph:vertexId:' || hex(hash(id + 1)) || '>') AS (s, p, o)"""
    declarations_df = make_triples_df(spark, DECLARATIONS).selectExpr(
        "'main' AS g", "*"
    )
    quads = ids_df.selectExpr("g", triples_expr).union(declarations_df)
    return QuadStore.create(str(tmp_path_factory.mktemp("store")), quads.distinct())


def build_requests(spark, count):
    columns = (
        "id AS request_id",
        "hex(hash(id)) AS element_id",
        "array('size') AS prop_keys",
    )
    return spark.range(count).selectExpr(*columns)


def test_tenant_read_prunes_other_graphs(store):
    full_scan_cost = measure_read_cost(store.quads(), store.snapshot.location)
    tenant_cost = measure_read_cost(store.quads_of("tenant7"), store.snapshot.location)
    assert tenant_cost.rows == 40 and full_scan_cost.rows_scanned > 4 * VERTICES - 100
    assert (
        tenant_cost.rows_scanned < 2000
        and tenant_cost.files_opened < full_scan_cost.files_opened / 4
    )


@pytest.mark.parametrize(
    "count, most_scanned", [(10, 15_000), (1000, VERTICES + 10_000)]
)
def test_batch_lookup_reads_at_most_one_page_per_id(spark, store, count, most_scanned):
    vertices_df = lookups.vertices_by_id(
        store.graph(MAIN_CONFIG), build_requests(spark, count)
    )
    cost = measure_read_cost(vertices_df, store.snapshot.location)
    assert cost.rows == count and cost.rows_scanned < most_scanned


def test_traversal_from_few_ids_keeps_reads_selective(spark, store):
    start = TraversalSource(store.graph(MAIN_CONFIG)).V(
        build_requests(spark, 3).select("element_id")
    )
    sizes = start.out().out().values("size", reading="int")
    assert sizes.is_narrow and to_multiset(sizes.to_frame()) == to_multiset(
        [(2,), (3,), (4,)]
    )
    assert (
        0 < measure_read_cost(sizes.rows, store.snapshot.location).rows_scanned < 30_000
    )


def test_subjects_have_bloom_filters(store):
    folder = Path(store.snapshot.tables["quads"].paths[0].removeprefix("file:"))
    largest_file = max(folder.rglob("*.parquet"), key=lambda file: file.stat().st_size)
    probe_sql = f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{largest_file}', 's', 'absent')"
    assert duckdb.sql(probe_sql).fetchall() == [(True,)]


@pytest.mark.parametrize("most_sought", [0, 100], ids=["scanned", "sought"])
def test_lookup_handles_edge_case_subjects_and_applied_changes(
    spark, tmp_path, monkeypatch, most_sought
):
    monkeypatch.setattr(seeking, "MAX_SOUGHT_KEYS", most_sought)
    subjects = [
        "<a>",
        "<a b>",
        "<é'\\>",
        "_:a",
        "_:a b",
        '<<<a> <p> "x y">>',
        "plain",
        "<>",
    ]
    type_triples = [(subject, "rdf:type", DECLARATIONS[0][0]) for subject in subjects]
    deletes_df = make_triples_df(spark, type_triples[:1])
    inserts_df = make_triples_df(spark, type_triples[4:6])
    store = make_store(
        spark, tmp_path, DECLARATIONS + type_triples[:4] + type_triples[5:]
    )
    store = store.apply(
        (delete_changes(deletes_df) + insert_changes(inserts_df)).in_graph(None)
    )
    keys_df = make_df(
        spark, [(subject,) for subject in [*subjects, None]], "vertex string"
    )
    assert to_multiset(
        store.graph(GraphConfig()).around(keys_df).vertices
    ) == to_multiset(zip(subjects[1:]))
