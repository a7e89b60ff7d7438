"""Test scans, lookups and removals on a small store against hand-computed expected rows."""

import pyarrow.parquet as pq
import pytest

from quadweave import QuadStore
from quadweave.plans.frames import union_all
from quadweave.queries.catalogue import QUERIES
from quadweave.queries.deployment import CATALOG, LIB, MAIN, STAGING
from quadweave.sources.quads import assign_graph
from tests.support.rows import (
    make_arrow_table,
    to_multiset,
    run_in_background,
    get_selected_params,
    make_triples_df,
)
from tests.support.scenarios import make_call


def format_triple(triple):
    s, p, o = triple
    return s, f"<{p}>", o


def quote_triple(triple):
    return f"<<{' '.join(format_triple(triple))}>>"


def node(node_id):
    return f"<urn:uuid:{node_id}>"


def label(name):
    return f"<graph:vertexLabel:{name}>"


def declare_predicates(role, namespace, names):
    return [
        (f"<{namespace}{n}>", "rdfs:subPropertyOf", f"<graph:{role}>")
        for n in names.split()
    ]


UUID = "0A1B2C3D-0000-4000-8000-00000000ABCD"
ACME, DEVICE, NORTH, GONE = (
    f"<graph:vertexId:{n}>" for n in ("acme", "d+1", "north", "gone")
)
OTHER_NORTH = "<http://other.example/north>"
LABELS = [
    (ACME, "account"),
    (DEVICE, "device"),
    (DEVICE, "gateway"),
    (NORTH, "site"),
    (OTHER_NORTH, "site"),
    (node(UUID), "device"),
    (GONE, "undeclared"),
]
DEVICE_LABELS = ("device", "gateway")

OWNS, PARALLEL = ((ACME, "graph:edgeLabel:owns", node(node_id)) for node_id in (1, 2))
HOSTED_AT_EDGE = (DEVICE, "graph:edgeLabel:hosted_at", node(3))
SELF_LOOP_EDGE = (NORTH, "graph:edgeLabel:links_to", node(4))
HIDDEN_EDGES = {
    "source_not_vertex": (GONE, OWNS[1], node(5)),
    "target_not_vertex": (ACME, OWNS[1], node(6)),
    "wrong_mode": (ACME, OWNS[1], NORTH),
    "no_target": (ACME, OWNS[1], node(7)),
}
EDGE_TARGETS = {1: DEVICE, 2: DEVICE, 3: NORTH, 4: NORTH, 5: DEVICE, 6: GONE}

REGION, TAGGED_REGION = (
    (ACME, "graph:vertexProperty:region", text) for text in ('"b"', '"a"@en')
)
CORES_PROPERTY = (DEVICE, "graph:vertexProperty:cores", '"+08"^^<xsd:int>')
OVERFLOW_PROPERTY = (DEVICE, "graph:vertexProperty:cores", '"3000000000"^^<xsd:int>')
TAG, EQUAL_TAG = (
    (DEVICE, "graph:vertexProperty:tag", node(node_id)) for node_id in (8, 9)
)
PROPERTIES = [REGION, TAGGED_REGION, CORES_PROPERTY, OVERFLOW_PROPERTY, TAG, EQUAL_TAG]
UNDECLARED_PROPERTY = (DEVICE, "graph:vertexProperty:note", '"x"')

OWNS_EDGE_PROPERTIES = [
    (quote_triple(OWNS), "graph:edgeProperty:share", '"1"'),
    (quote_triple(OWNS), "graph:edgeProperty:share", '"2"'),
    (quote_triple(OWNS), "graph:edgeProperty:note", '"x"'),
]
TAG_META_PROPERTY = (quote_triple(TAG), "graph:metaProperty:since", '"2020"')
ORPHAN_TRIPLES = {
    "edge_node": (node(10), "rdfs:seeAlso", NORTH),
    "list_node": (node(11), "rdf:value", '"y"'),
    "annotation": (
        quote_triple((NORTH, REGION[1], '"r"')),
        TAG_META_PROPERTY[1],
        '"2019"',
    ),
}

CONCEPT, WORK, BROADER, SUBJECT = (
    LIB + n for n in ("Concept", "Work", "broader", "subject")
)
HIERARCHY = [("c2", "c1"), ("c3", "c2"), ("c2", "c3")]

GRAPHS = {
    MAIN.graph: [
        *(
            (label(name), "rdfs:subClassOf", "<graph:Vertex>")
            for name in ("account", "site", *DEVICE_LABELS)
        ),
        *declare_predicates("edge", "graph:edgeLabel:", "owns hosted_at links_to"),
        *declare_predicates(
            "vertexProperty", "graph:vertexProperty:", "region cores tag"
        ),
        *declare_predicates("edgeProperty", "graph:edgeProperty:", "share"),
        *declare_predicates("metaProperty", "graph:metaProperty:", "since"),
        *declare_predicates("variable", "graph:metaProperty:", "owner tier"),
        *((vertex, "rdf:type", label(name)) for vertex, name in LABELS),
        *(OWNS, PARALLEL, HOSTED_AT_EDGE, SELF_LOOP_EDGE, *HIDDEN_EDGES.values()),
        *(
            (node(node_id), "rdfs:seeAlso", target)
            for node_id, target in EDGE_TARGETS.items()
        ),
        *(
            *PROPERTIES,
            UNDECLARED_PROPERTY,
            *OWNS_EDGE_PROPERTIES,
            TAG_META_PROPERTY,
            *ORPHAN_TRIPLES.values(),
        ),
        *((entry[2], "rdf:value", '"x"') for entry in (TAG, EQUAL_TAG)),
        (node(12), "rdf:type", "<graph:Variables>"),
        (node(12), "graph:metaProperty:owner", '"ops"'),
        *((node(12), "graph:metaProperty:tier", text) for text in ('"1"', '"2"')),
    ],
    STAGING.graph: [
        (GONE, "rdf:type", label("device")),
        (node(7), "rdfs:seeAlso", NORTH),
    ],
    CATALOG.graph: [
        *(
            (f"<{name}>", "rdfs:subClassOf", "<graph:Vertex>")
            for name in (CONCEPT, WORK)
        ),
        *declare_predicates("edge", LIB, "broader subject"),
        *((f"<c{number}>", "rdf:type", f"<{CONCEPT}>") for number in (1, 2, 3)),
        *((f"<{child}>", BROADER, f"<{parent}>") for child, parent in HIERARCHY),
        ("_:w", "rdf:type", f"<{WORK}>"),
        *(
            ("_:w", SUBJECT, subject)
            for subject in ("<c2>", "<c3>", "<untyped>", '"c1"')
        ),
    ],
}
REQUESTS = [
    (1, MAIN.graph, "vertex", "d 1", "both", [], None),
    (2, MAIN.graph, "vertex", "north", "both", ["links_to", "links_to", None], None),
    (3, MAIN.graph, "vertex", "acme", "OUT", None, ["region", "region"]),
    (4, MAIN.graph, "vertex", UUID.lower(), "both"),
    (5, CATALOG.graph, "vertex", "c1", "both"),
    (6, MAIN.graph, "edge", f" << {'  '.join(format_triple(OWNS))} >>", "both"),
    (7, MAIN.graph, "edge", quote_triple(OWNS)[:-1], "both"),
    (8, MAIN.graph, "property", quote_triple(TAG)),
    (9, MAIN.graph, "value", None, None, None, None, None, "x"),
    (10, MAIN.graph, "value", None, None, None, None, "int", "8"),
    (11, MAIN.graph, "vertex", "gone", "both"),
]
MUTATION_CALLS = [
    make_call(1, "remove_vertex", MAIN.graph, 1, vertex_id="d 1"),
    make_call(2, "remove_vertex", MAIN.graph, 1, vertex_id="gone"),
    make_call(3, "remove_edge", MAIN.graph, 1, element_id=quote_triple(OWNS)),
    make_call(4, "remove_edge", MAIN.graph, 1, element_id=quote_triple(OWNS)),
    make_call(
        5,
        "remove_edge",
        MAIN.graph,
        1,
        element_id=quote_triple(HIDDEN_EDGES["target_not_vertex"]),
    ),
    make_call(6, "remove_vertex_property", MAIN.graph, 1, element_id=quote_triple(TAG)),
    make_call(7, "commit", MAIN.graph, 1),
    make_call(8, "remove_vertex", MAIN.graph, 2, vertex_id="acme"),
]

EXPECTED_ROWS = {
    "scan_vertices": [
        (ACME, label("account"), "acme", "account", 1),
        *((DEVICE, label(name), "d 1", name, 1) for name in DEVICE_LABELS),
        *((site, label("site"), "north", "site", 2) for site in (NORTH, OTHER_NORTH)),
        (node(UUID), label("device"), UUID.lower(), "device", 1),
    ],
    "scan_edges": [
        *(
            (quote_triple(edge), "owns", "acme", "account", "d 1", name)
            for edge in (OWNS, PARALLEL)
            for name in DEVICE_LABELS
        ),
        *(
            (quote_triple(HOSTED_AT_EDGE), "hosted_at", "d 1", name, "north", "site")
            for name in DEVICE_LABELS
        ),
        (quote_triple(SELF_LOOP_EDGE), "links_to", "north", "site", "north", "site"),
    ],
    "scan_edges_simple": [
        *(
            (
                f"<<<{child}> <{BROADER}> <{parent}>>>",
                BROADER,
                child,
                CONCEPT,
                parent,
                CONCEPT,
            )
            for child, parent in HIERARCHY
        ),
        *(
            (f"<<_:w <{SUBJECT}> <{concept}>>>", SUBJECT, "w", WORK, concept, CONCEPT)
            for concept in ("c2", "c3")
        ),
    ],
    "decode_property_values": [
        (quote_triple(REGION), '"b"', "string", None, None, None, "b"),
        (quote_triple(TAGGED_REGION), '"a"@en', "string", None, None, None, "a"),
        (quote_triple(CORES_PROPERTY), CORES_PROPERTY[2], "int", 8, None, None, None),
        (
            quote_triple(OVERFLOW_PROPERTY),
            OVERFLOW_PROPERTY[2],
            "invalid",
            None,
            None,
            None,
            None,
        ),
        *(
            (quote_triple(entry), '"x"', "string", None, None, None, "x")
            for entry in (TAG, EQUAL_TAG)
        ),
    ],
    "graph_variables": [
        (MAIN.graph, "owner", "ok", '"ops"'),
        (MAIN.graph, "tier", "ambiguous", None),
    ],
    "parse_element_ids": [
        (6, True, *format_triple(OWNS), quote_triple(OWNS)),
        (7, False, None, None, None, None),
        (8, True, *format_triple(TAG), quote_triple(TAG)),
    ],
    "vertices_by_id": [
        *((1, "d 1", name) for name in DEVICE_LABELS),
        (2, "north", "site"),
        (3, "acme", "account"),
        (5, "c1", CONCEPT),
    ],
    "edges_by_id": [
        *[(6, quote_triple(OWNS), "owns", "out", "acme", "account")] * 2,
        *((6, quote_triple(OWNS), "owns", "in", "d 1", name) for name in DEVICE_LABELS),
    ],
    "incident_edges": [
        (1, "out", quote_triple(HOSTED_AT_EDGE), "hosted_at", "north", "site"),
        *(
            (1, "in", quote_triple(edge), "owns", "acme", "account")
            for edge in (OWNS, PARALLEL)
        ),
        *(
            (2, direction, quote_triple(SELF_LOOP_EDGE), "links_to", "north", "site")
            for direction in ("out", "in") * 2
        ),
    ],
    "adjacent_vertices": [
        (1, "north", "site", 1),
        (1, "acme", "account", 2),
        (2, "north", "site", 4),
    ],
    "neighbourhood_simple": [
        (5, "in", f"<<<c2> <{BROADER}> <c1>>>", BROADER, "c2", CONCEPT)
    ],
    "vertex_properties": [
        *(
            (1, quote_triple(prop), "cores", prop[2], False)
            for prop in (CORES_PROPERTY, OVERFLOW_PROPERTY)
        ),
        *((1, quote_triple(entry), "tag", '"x"', True) for entry in (TAG, EQUAL_TAG)),
        *(
            (3, quote_triple(prop), "region", prop[2], False)
            for prop in (REGION, TAGGED_REGION)
        ),
    ],
    "edge_properties": [
        (6, quote_triple(OWNS), "share", text) for text in ('"1"', '"2"')
    ],
    "meta_properties": [(8, "d 1", "tag", '"x"', "since", '"2020"')],
    "vertices_by_value": [(9, DEVICE, "d 1", 2)],
    "referrers_by_value": [(9, "owns", 1, 2)],
    "compact_store": [
        (graph, 2 * len(triples), len(triples)) for graph, triples in GRAPHS.items()
    ],
    "element_triples": [
        *(
            (quote_triple(edge), "out", *format_triple(edge))
            for edge in (OWNS, PARALLEL, HOSTED_AT_EDGE, SELF_LOOP_EDGE)
        ),
        *(
            (quote_triple(edge), "in", edge[2], "<rdfs:seeAlso>", DEVICE)
            for edge in (OWNS, PARALLEL)
        ),
        *(
            (quote_triple(edge), "in", edge[2], "<rdfs:seeAlso>", NORTH)
            for edge in (HOSTED_AT_EDGE, SELF_LOOP_EDGE)
        ),
        *((quote_triple(prop), "key", *format_triple(prop)) for prop in PROPERTIES),
        *(
            (quote_triple(entry), "value", entry[2], "<rdf:value>", '"x"')
            for entry in (TAG, EQUAL_TAG)
        ),
    ],
    "project_store_graph": [
        ("vertex", "acme", None, "account", None),
        *(("vertex", "d 1", None, name, None) for name in DEVICE_LABELS),
        *[("vertex", "north", None, "site", None)] * 2,
        ("vertex", UUID.lower(), None, "device", None),
        *(
            ("edge", quote_triple(edge), "acme", "owns", "d 1")
            for edge in (OWNS, PARALLEL)
        ),
        ("edge", quote_triple(HOSTED_AT_EDGE), "d 1", "hosted_at", "north"),
        ("edge", quote_triple(SELF_LOOP_EDGE), "north", "links_to", "north"),
        *(
            ("vertex_property", quote_triple(p), "acme", "region", p[2])
            for p in (REGION, TAGGED_REGION)
        ),
        *(
            ("vertex_property", quote_triple(p), "d 1", "cores", p[2])
            for p in (CORES_PROPERTY, OVERFLOW_PROPERTY)
        ),
        *(
            ("vertex_property", quote_triple(p), "d 1", "tag", '"x"')
            for p in (TAG, EQUAL_TAG)
        ),
        *(
            ("edge_property", None, quote_triple(OWNS), "share", text)
            for text in ('"1"', '"2"')
        ),
        ("meta_property", None, quote_triple(TAG), "since", '"2020"'),
        ("variable", None, None, "owner", '"ops"'),
        *(("variable", None, None, "tier", text) for text in ('"1"', '"2"')),
    ],
    "audit_hidden_edges": [
        (quote_triple(edge), "owns", reason) for reason, edge in HIDDEN_EDGES.items()
    ],
    "two_hop_group_count": [("a", None, 4, 1)],
    "concept_rollup": [("<c1>", 2, 2, 1), ("<c2>", 1, 1, 1), ("<c3>", 1, 1, 1)],
    "purge_orphan_triples": [
        (*format_triple(triple), kind) for kind, triple in ORPHAN_TRIPLES.items()
    ],
    "remove_vertices": [
        *((DEVICE, "<rdf:type>", label(name), "own") for name in DEVICE_LABELS),
        *(
            (*format_triple(triple), "own")
            for triple in (
                HOSTED_AT_EDGE,
                CORES_PROPERTY,
                OVERFLOW_PROPERTY,
                TAG,
                EQUAL_TAG,
                UNDECLARED_PROPERTY,
            )
        ),
        (*format_triple(TAG_META_PROPERTY), "annotation"),
    ],
    "remove_edges": [
        (quote_triple(OWNS), "out", *format_triple(OWNS)),
        (quote_triple(OWNS), "in", node(1), "<rdfs:seeAlso>", DEVICE),
        *(
            (quote_triple(OWNS), "annotation", *format_triple(annotation))
            for annotation in OWNS_EDGE_PROPERTIES
        ),
    ],
    "remove_vertex_properties": [
        (quote_triple(TAG), "key", *format_triple(TAG)),
        (quote_triple(TAG), "value", node(8), "<rdf:value>", '"x"'),
        (quote_triple(TAG), "annotation", *format_triple(TAG_META_PROPERTY)),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run each selected query against a store in which every quad is duplicated."""
    folder = str(tmp_path_factory.mktemp("stored_graph"))
    query_names = get_selected_params(request, "query")
    graph_dfs = [
        assign_graph(make_triples_df(spark, triples), name)
        for name, triples in GRAPHS.items()
    ]
    quads = QuadStore.create(f"{folder}/store", union_all(*graph_dfs)).table("quads")
    quads.union(quads).coalesce(1).write.parquet(f"{folder}/quads.parquet")
    for table, rows in {"lookups": REQUESTS, "mutations": MUTATION_CALLS}.items():
        pq.write_table(make_arrow_table(rows, table), f"{folder}/{table}.parquet")
    yield from run_in_background(
        {n: lambda n=n: to_multiset(QUERIES[n](spark, folder)) for n in query_names}
    )


@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_query_returns_expected_rows(results, query):
    assert results[query].result() == to_multiset(EXPECTED_ROWS[query])
