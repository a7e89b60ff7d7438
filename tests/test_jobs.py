"""What jobs publish and queries return on small graphs, against rows written by hand."""

import pyarrow.parquet as pq
import pytest

from quadweave import GraphConfig, Namespaces, QuadStore, StoreConfig, TableGraph
from quadweave.jobs import edit, export, refresh
from quadweave.operators import scans
from quadweave.operators.promotion import Promotion
from quadweave.queries.catalogue import QUERIES
from quadweave.queries.deployment import MAIN
from quadweave.writes.changes import delete_changes, insert_changes
from tests.support.model import ModelGraph
from tests.support.rows import (
    make_arrow_table,
    to_multiset,
    make_df,
    run_in_background,
    get_selected_params,
    make_store,
    make_triples_df,
)
from tests.support.scenarios import make_call, pair

NATIVE_CONFIG = GraphConfig("g", multi_edge=False, namespaces=Namespaces.whole_iris())
LIBRARY_TRIPLES = [
    ("<Thing>", "rdfs:subClassOf", "<graph:Vertex>"),
    ("<by>", "rdfs:subPropertyOf", "<graph:edge>"),
    *((f"<{name}>", "rdf:type", "<Thing>") for name in ("w1", "w2", "a", "b")),
    *((work, "by", author) for work in ("<w1>", "<w2>") for author in ("<a>", "<b>")),
]


def get_published_changes(before, after):
    return to_multiset(after.changes_since(before).drop("g"))


def build_committed_mutations(spark, *calls):
    return make_df(spark, [*calls, make_call(99, "commit", "g")], "mutations")


def test_refreshed_tables_equal_a_new_projection_and_a_rerun_does_nothing(
    spark, tmp_path
):
    role = ("<role>", "rdfs:subPropertyOf", "<graph:edgeProperty>")
    unchanged = [
        role,
        ("<<<w1> <by> <b>>>", "role", '"editor"'),
        ("<a>", "name", '"Ann"'),
    ]
    earlier = make_store(spark, tmp_path / "store", LIBRARY_TRIPLES + unchanged, "g")
    went = make_triples_df(spark, [("<b>", "rdf:type", "<Thing>")])
    came = make_triples_df(
        spark, [("<name>", "rdfs:subPropertyOf", "<graph:vertexProperty>")]
    )
    later = earlier.apply((delete_changes(went) + insert_changes(came)).in_graph("g"))

    layouts = StoreConfig((NATIVE_CONFIG,))
    location = str(tmp_path / "tables")
    refresh.publish_tables(earlier, layouts, location)
    tables = refresh.refresh_tables(location, earlier, later, layouts)
    assert to_multiset(tables.table(refresh.CHANGES_TABLE).drop("g")) == to_multiset(
        [
            ("delete", "vertex", "<b>", "<Thing>", None),
            ("delete", "edge", "<<<w1> <by> <b>>>", "<by>", "<b>"),
            ("delete", "edge", "<<<w2> <by> <b>>>", "<by>", "<b>"),
            ("delete", "edge_property", "<<<w1> <by> <b>>>", "<role>", '"editor"'),
            ("insert", "vertex_property", '<<<a> <name> "Ann">>', "<name>", '"Ann"'),
        ]
    )
    for name, rows in scans.element_tables(later.graphs(layouts)).items():
        assert to_multiset(tables.table(name)) == to_multiset(rows)
    assert (
        refresh.refresh_tables(location, earlier, later, layouts).version
        == tables.version
        == 2
    )
    with pytest.raises(ValueError, match="does not show"):
        refresh.refresh_tables(location, earlier, earlier, layouts)


def test_chains_of_equal_names_merge_into_their_smallest_vertex(spark, tmp_path):
    vertices = [*((name, "lib") for name in "abcde"), ("c", "old"), ("x", "person")]
    names = [
        ("a", "Zip"),
        ("b", "zIP"),
        ("b", "tar"),
        ("c", "tar"),
        ("d", "É"),
        ("e", "é"),
    ]
    properties = [
        (number, owner, "name", None, text, False, [pair("source", owner)])
        for number, (owner, text) in enumerate([*names, ("x", "tar")])
    ]
    graph = TableGraph(
        make_df(spark, vertices, "graph_vertices"),
        make_df(
            spark,
            [(1, "b", "needs", "c"), *[(2, "x", "likes", "c")] * 2],
            "graph_edges",
        ),
        make_df(spark, properties, "graph_properties"),
    )
    _, report = export.merge_duplicates(graph, "lib", "name", str(tmp_path))
    assert to_multiset(report) == to_multiset(
        [
            *((name, "a", 3, 2, 3, 3, 1, 2) for name in "abc"),
            *((name, name, 1, 1, 1, 1, int(name == "x"), 0) for name in "dex"),
        ]
    )


def test_coauthor_edges_are_published_with_their_counts(spark, tmp_path):
    store = make_store(spark, tmp_path, LIBRARY_TRIPLES, "g")
    after = edit.link_co_occurring(store, NATIVE_CONFIG, "by", "with", "works").store
    assert get_published_changes(store, after) == to_multiset(
        [
            ("insert", "<a>", "with", "<b>"),
            ("insert", "<<<a> <with> <b>>>", "works", '"2"^^<xsd:long>'),
            ("insert", "<with>", "rdfs:subPropertyOf", "<graph:edge>"),
            ("insert", "<works>", "rdfs:subPropertyOf", "<graph:edgeProperty>"),
        ]
    )


def test_page_ranks_replace_the_stored_ones(spark, tmp_path):
    pair_of_works = [
        *LIBRARY_TRIPLES[:4],
        ("<w1>", "by", "<w2>"),
        ("<w2>", "by", "<w1>"),
    ]
    store = make_store(
        spark, tmp_path, [*pair_of_works, ("<w1>", "rank", '"stale"')], "g"
    )
    after = edit.store_page_rank(
        store, NATIVE_CONFIG, "Thing", "by", "rank", iterations=1
    ).store
    assert get_published_changes(store, after) == to_multiset(
        [
            ("delete", "<w1>", "rank", '"stale"'),
            *(
                ("insert", work, "rank", '"0.5"^^<xsd:double>')
                for work in ("<w1>", "<w2>")
            ),
            ("insert", "<rank>", "rdfs:subPropertyOf", "<graph:vertexProperty>"),
        ]
    )


def test_roles_that_cannot_be_declared_are_reported(spark, tmp_path):
    roles = make_df(
        spark, [("cites", "edge"), ("cites", "Edge"), (None, "edge")], "slice_roles"
    )
    store = make_store(spark, tmp_path / "store", LIBRARY_TRIPLES, "g")
    after, _ = edit.publish_rdf_as_tables(
        store, NATIVE_CONFIG, roles, str(tmp_path / "slice")
    )
    skipped = after.table("skipped_roles").select("iri", "graph_role")
    assert to_multiset(skipped) == to_multiset([("cites", "Edge"), (None, "edge")])


def vertex(name):
    return f"<graph:vertexId:{name}>"


def edge(number):
    src, label, _ = EDGES[number].split()
    return f"<<{vertex(src)} <graph:edgeLabel:{label}> <urn:uuid:{100 + number}>>>"


def cores_property(text, value_type="int"):
    return pair("cores", text, value_type)


def latency_properties(link):
    return [pair("latency", LATENCIES[link], "double")] if link in LATENCIES else []


VERTICES = [
    (
        "d1",
        "device",
        [cores_property("+08"), pair("load", "0.5", "double"), pair("model", "X 1")],
    ),
    (
        "d2",
        "device",
        [
            cores_property("64", "long"),
            pair("load", "NaN", "double"),
            pair("model", "X 1"),
        ],
    ),
    ("d3", "device", [cores_property("many"), pair("active", "false", "boolean")]),
    (
        "d4",
        "device",
        [cores_property("4"), cores_property("64"), pair("load", "0.1", "float")],
    ),
    ("d5", "device", [cores_property("10"), pair("model", "Y")]),
    ("d6", "device", [pair("model", "Z")]),
    ("north", "site", [pair("name", "b"), pair("name", "a"), pair("region", "r")]),
    ("south", "site", []),
    ("acme", "account", []),
    ("acme", "vendor", []),
    ("land", "country", []),
]
EDGES = [
    "d1 links_to d2",
    "d3 links_to d1",
    "acme owns d2",
    "d2 links_to d2",
    *(f"d{number} hosted_at north" for number in (1, 2, 2, 3, 4, 5)),
    "north within land",
    "north within north",
]
LATENCIES = {"d1 links_to d2": "50.5", "d3 links_to d1": "50", "d2 links_to d2": "1e3"}
EXPECTED_ROWS = {
    "site_capacity": [
        (
            vertex("north"),
            1,
            5,
            150.0,
            64.0,
            vertex("d2"),
            (0.5 + 0.10000000149011612) / 150,
        ),
        (vertex("south"), 2, 0, None, None, None, None),
    ],
    "strongest_devices": [("north", 82.0, 82 / 150), ("south", None, None)],
    "weigh_account_sites": [("acme", "north", 2)],
    "peers_at_risk": [("d3", 1)],
    "outermost_sites": [("north", "land"), ("south", "south")],
    "slow_link_ends": [("d1", 1), ("d2", 3)],
    "relay_devices": [("d1", 2), ("d2", 2)],
    "site_directory": [("north", "site", "a,b", "r"), ("south", "site", None, None)],
    "hosting_bottlenecks": [("acme", 2), ("d2", 2), ("north", 2)],
    "device_rotation": [
        ("north", "standby", "d5"),
        ("north", "standby", "d1"),
        ("north", "replace", "d4"),
    ],
    "tier_large_devices": [("d2",), ("d4",)],
    "label_unhosted_devices": [("d6",)],
    "account_inventory": [("acme", 1, "X 1")],
    "hosting_paths": [("acme", "d2", "north", 2)],
    "link_latency_by_model": [("X 1", 525.25), (None, 50.0)],
    "outage_impact_paths": [
        (
            n,
            "out",
            vertex("d1"),
            edge(0),
            vertex("d2"),
            "device",
            edge(2),
            vertex("acme"),
            label,
        )
        for n in (1, 2)
        for label in ("account", "vendor")
    ],
    "ego_networks": [
        (vertex("south"), None, None, None, None),
        (vertex("d1"), edge(11), "within", vertex("north"), vertex("north")),
        *(
            (vertex("d1"), edge(number), label, vertex(src), vertex(dst))
            for number, (src, label, dst) in enumerate(map(str.split, EDGES[:8]))
            if src != "acme"
        ),
    ],
    "promote_models_to_vertices": [
        (vertex("model%2FX+1"), vertex("north"), "X 1", 2, 2),
        (vertex("model%2FY"), vertex("north"), "Y", 1, 1),
        (vertex("model%2FZ"), None, "Z", 1, None),
    ],
}


@pytest.fixture(scope="module")
def equipment(spark, tmp_path_factory):
    """A folder of tables with a few devices, and requests for two of its vertices."""
    calls = [
        make_call(
            seq, "add_vertex", vertex_id=name, element_label=label, attached=attached
        )
        for seq, (name, label, attached) in enumerate(VERTICES)
    ] + [
        make_call(seq, "add_edge", vertex_id=src, element_label=label, target_id=dst)
        | {"attached": latency_properties(f"{src} {label} {dst}")}
        for seq, (src, label, dst) in enumerate(map(str.split, EDGES), 100)
    ]
    graph = ModelGraph()
    folder = tmp_path_factory.mktemp("equipment")
    graph.run(calls, {made["seq"]: f"<urn:uuid:{made['seq']}>" for made in calls})
    store = make_store(spark, folder / "store", graph.triples, MAIN.graph)
    store.table("quads").write.parquet(str(folder / "quads.parquet"))
    names = [None, "d1", "d1", "south", "unknown"]
    asked = [(number, MAIN.graph, "vertex", name) for number, name in enumerate(names)]
    pq.write_table(make_arrow_table(asked, "lookups"), folder / "lookups.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def results(request, spark, equipment):
    names = get_selected_params(request, "query")
    yield from run_in_background(
        {n: lambda n=n: to_multiset(QUERIES[n](spark, equipment)) for n in names}
    )


@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_rows_written_by_hand(results, query):
    assert results[query].result() == to_multiset(EXPECTED_ROWS[query])


def test_a_second_promotion_changes_nothing(spark, equipment, tmp_path):
    plan = Promotion("device", "model", "hosted_at", "deploys")
    store = QuadStore.open(spark, str(tmp_path), seed=f"{equipment}/quads.parquet")
    once = edit.promote_values(store, MAIN, plan).store
    assert {change for change, *_ in get_published_changes(store, once)} == {"insert"}
    assert not get_published_changes(once, edit.promote_values(once, MAIN, plan).store)
