"""Incoming edges and searches by value through the object index: their rows and their cost."""

import pytest
from pyspark.sql import functions as F

from quadweave import GraphConfig, QuadStore, TraversalSource
from quadweave.operators import lookups
from quadweave.plans import seeking
from quadweave.sources.quads import assign_graph, encode_quads
from quadweave.traversal.chains import build_traversal
from quadweave.writes.changes import delete_changes, insert_changes
from tests.support.metering import rows_read
from tests.support.rows import to_multiset, make_df, make_triples_df
from tests.support.tangles import EIGHT, SIZE, TRIPLES, VERTEX, A, C

MULTI = GraphConfig("g")
SIMPLE = GraphConfig("g", multi_edge=False)
VERTEX_COUNT = 200_000


def quads_of(spark, triples, graph="g"):
    return assign_graph(make_triples_df(spark, triples), graph)


def ids(traversal):
    return "".join(sorted(row.vertex_id for row in traversal.to_frame().collect()))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    quads = quads_of(spark, TRIPLES).union(quads_of(spark, [(A, SIZE, '"9"')], None))
    return QuadStore.create(
        str(tmp_path_factory.mktemp("store")), quads, object_index=True
    )


@pytest.fixture(params=[0, 3, 100], ids=["scanned", "partly sought", "sought"])
def any_bound(request, monkeypatch):
    monkeypatch.setattr(seeking, "MAX_SOUGHT_KEYS", request.param)


@pytest.mark.parametrize(
    "config, sources, neighbours",
    [(MULTI, "aab", "aabb"), (SIMPLE, "bc", "bbc")],
    ids=["multi", "simple"],
)
def test_incoming_edges(store, any_bound, config, sources, neighbours):
    start = TraversalSource(store.graph(config)).V("b", "ghost")
    assert (ids(start.in_()), ids(start.both_e("next").other_v())) == (
        sources,
        neighbours,
    )


def test_requested_neighbours(spark, store, any_bound):
    asked = [(1, "b", "in"), (2, "b", "out"), (3, "ghost", "both"), (4, None, "in")]
    rows = [
        dict(zip(("request_id", "element_id", "direction"), each)) for each in asked
    ]
    found = lookups.adjacent_vertices(
        store.graph(MULTI), make_df(spark, rows, "lookups")
    )
    loops = [
        (request, "b", label, 1) for request in (1, 2) for label in ("thing", "other")
    ]
    assert to_multiset(found) == to_multiset([(1, "a", "thing", 2), *loops])


def test_requested_values_and_their_referrers(spark, store, any_bound):
    asked = [(1, "int", "8"), (2, "long", "8"), (3, "string", "9"), (4, "string", None)]
    rows = [
        dict(zip(("request_id", "value_type", "value_text"), each)) for each in asked
    ]
    graph = store.graph(MULTI)
    requests = make_df(spark, rows, "lookups")
    holders = [(1, "a", 1), (1, "b", 3), (1, "c", 1), (2, "c", 1), (3, "b", 1)]
    assert to_multiset(
        lookups.vertices_by_value(graph, requests).drop("resource")
    ) == to_multiset(holders)
    referrers = [(1, "next", 2, 4), (2, "next", 1, 1), (3, "next", 1, 3)]
    assert to_multiset(lookups.referrers_by_value(graph, requests)) == to_multiset(
        referrers
    )


def test_a_view_shows_a_list_node_by_its_entries(spark, store):
    view = store.graph(MULTI).towards(make_df(spark, [("<list>",)], "value string"))
    assert to_multiset(view.vertex_properties.select("vertex", "value", "is_list")) == {
        (C, EIGHT, True): 1
    }


def test_having_compares_terms(spark, store):
    g = TraversalSource(store.graph(MULTI))
    assert ids(g.having("size", F.lit(8).cast("long"), "9")) == "bc"
    assert (
        ids(g.having("size", make_df(spark, [('say "8"\n',), (None,)], "text string")))
        == "c"
    )
    assert ids(g.having("colour", 8)) == ""
    assert ids(build_traversal(g, [["having", "size", "9"], ["in"], ["dedup"]])) == "ab"
    assert (
        ids(TraversalSource(store.graph(MULTI), per_label=True).having("size", 8))
        == "abbc"
    )
    too_long = g.having("size", "x" * 3000)
    assert ids(too_long) == "c" and not too_long.is_narrow


def test_the_index_follows_every_kind_of_write(spark, tmp_path):
    def holders(store):
        found = TraversalSource(store.graph(MULTI)).having("size", "7")
        assert found.is_narrow == store.has_object_index
        return ids(found), found.is_narrow

    seven = {name: [(f"<graph:vertexId:{name}>", SIZE, '"7"')] for name in "abc"}
    store = QuadStore.create(
        str(tmp_path / "store"), quads_of(spark, TRIPLES), object_index=True
    )
    store = store.insert(quads_of(spark, seven["a"] + seven["b"] + TRIPLES[:9]))
    assert holders(store) == ("ab", True)
    went, came = (make_triples_df(spark, seven[name]) for name in "ac")
    store = store.apply((delete_changes(went) + insert_changes(came)).in_graph("g"))
    assert holders(store) == ("bc", True)

    pending = TraversalSource(store.graph(MULTI)).V("a").as_("a").to_vertex("c")
    pending = pending.add_edge("next", target="a")
    assert ids(TraversalSource(pending.graph).V("a").in_()) == "c"

    encode_quads(quads_of(spark, TRIPLES + seven["a"])).write.parquet(
        str(tmp_path / "dump")
    )
    store = store.adopt(str(tmp_path / "dump"))
    assert holders(store) == ("a", False)
    assert holders(store.compact()) == ("a", True)


def test_a_walk_backwards_from_a_value_reads_a_few_pages(spark, tmp_path):
    def vertex(number):
        return f"'<graph:vertexId:' || hex(hash({number})) || '>'"

    triples = f"""stack(4,
        {vertex("id")}, 'rdf:type', '{VERTEX}',
        {vertex("id")}, '{SIZE}', '"' || id || '"^^<xsd:int>',
        {vertex("id")}, 'graph:edgeLabel:next', node,
        node, 'rdfs:seeAlso', {vertex("id + 1")}) AS (s, p, o)"""
    nodes = spark.range(VERTEX_COUNT).selectExpr(
        "id", "'<urn:uuid:' || xxhash64(id) || '>' AS node"
    )
    declarations = [triple for triple in TRIPLES if triple[1].startswith("rdfs:sub")]
    quads = (
        nodes.selectExpr("'g' AS g", triples)
        .union(quads_of(spark, declarations))
        .distinct()
    )
    store = QuadStore.create(str(tmp_path / "store"), quads, object_index=True)

    with rows_read(spark, tmp_path) as read:
        start = TraversalSource(store.graph(MULTI)).having("size", 5000)
        sizes = start.in_().in_().values("size", reading="int")
        assert sizes.is_narrow and to_multiset(sizes.to_frame()) == {(4998,): 1}
    # This counts every job on the way. One scan of a single predicate would read more.
    assert 0 < read.total() < VERTEX_COUNT / 2
