"""Test queries on a small synthetic table graph against hand-computed expected rows."""

import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from quadweave.queries.catalogue import QUERIES
from tests.support.rows import (
    make_arrow_table,
    to_multiset,
    run_in_background,
    get_selected_params,
)
from tests.support.scenarios import pair

HUB = "person-0"
VERTICES = [
    *((name, "person") for name in ("ann", "bob", "cy", "dee", HUB)),
    *((f"p{number}", "package") for number in range(1, 6)),
    ("ann", "admin"),
    ("eve", "Person"),
    ("ghost", "~hidden"),
    ("lone", None),
    ("org", "org"),
    ("p4", "archived"),
    ("t1", "topic"),
]
WEIGHTED_FOLLOWS = [
    ("ann", "bob", 0.5),
    ("ann", "bob", 2.0),
    ("ann", HUB, 4.0),
    ("ann", "ghost", 1.0),
    ("bob", HUB, 0.0),
    ("bob", "ann", math.inf),
    ("cy", "cy", None),
    ("cy", "eve", -3.0),
    ("eve", "ann", math.nan),
]
EDGE_TARGETS = {
    "stars": {"ann": "p1 p1", "bob": "p1 p2", HUB: "p1 p2 p3"},
    "maintains": {"bob": "p1", "cy": "p2"},
    "member_of": {"ann": "org", "bob": "org", "cy": "org"},
    "depends_on": {"p1": "p2 p2", "p2": "p3", "p3": "p1 p3 p4"},
    "tagged": {"p1": "t1", "p2": "t1", "p4": "t1", "p5": "t1"},
    "reports_to": {"ann": "bob org", "bob": HUB, "cy": "cy"},
    "~illegal": {"dee": "ann"},
}
CREATED_AT_OVERRIDES = {("p3", "p4"): None, ("p5", "t1"): datetime(2026, 1, 1)}
# Each set-cardinality property is encoded as key=text or key=text=type.
SET_PROPERTIES = {
    "ann": "karma=100=int country=Ånderlö email=ann@mail.example",
    "bob": "karma=1000=int country=Kethmar email=bob@mail.example",
    "cy": "karma=500=int country=Kethmar suspended=1=boolean",
    "dee": "karma=999=long country=Velquoria email=dee@mail.example suspended=false=boolean",
    "org": "email=org@mail.example",
    "p1": "name=lib-core name=lib-core=string downloads=9=long downloads=5=int "
    "license=closed license=open description=upstreams description=Stream",
    "p2": "name=Libx downloads=1000000=long license=open deprecated=true=boolean",
    "p3": "name=libtoken=token downloads=2e6=double license=open deprecated=true",
    "p4": "deprecated=1=boolean",
}
CITY_PROPERTIES = [
    ("ann", "Oslo", [pair("from", "2023", "int")]),
    ("ann", "Oslo", [pair("from", "2024", "int"), pair("to", "2025", "int")]),
    ("bob", "Oslo", [pair("from", "2022", "int"), pair("to", "2024", "int")]),
    ("bob", "Rome", [pair("from", "2020", "long")]),
]

EMPTY_WEIGHT_STATS = (0, None, None, None, None)
# These queries return many rows, so only compare those whose first column is in EXPECTED_ROWS.
PARTIALLY_CHECKED_QUERIES = ("value_maps", "vertex_degrees", "edge_stats_by_labels")
EXPECTED_ROWS = {
    "filter_by_properties": [("active_people", "ann"), ("outlier_packages", "p1")],
    "search_by_text": [
        ("p1", predicate, 1) for predicate in ("starts", "ends", "contains", "lacks")
    ],
    "value_maps": [
        ("ann", "karma", "admin,person", 1, '"100"^^<xsd:int>'),
        ("ann", "country", "admin,person", 1, '"Ånderlö"'),
        ("ann", "email", "admin,person", 1, '"ann@mail.example"'),
        ("ann", "city", "admin,person", 2, '"Oslo" "Oslo"'),
        ("lone", None, "vertex", 0, None),
    ],
    "property_as_of": [
        (2022, "Oslo", 1),
        (2023, "Oslo", 2),
        (2024, "Oslo", 1),
        (2025, "Oslo", 1),
    ],
    "vertex_degrees": [
        ("cy", "follows", 2, 1, 3, 2),
        ("cy", "maintains", 1, 0, 1, 1),
        ("cy", "member_of", 1, 0, 1, 1),
        ("cy", "reports_to", 1, 1, 2, 1),
        ("dee", None, 0, 0, 0, 0),
        ("p2", "stars", 0, 2, 2, 2),
        ("p2", "maintains", 0, 1, 1, 1),
        ("p2", "depends_on", 1, 2, 3, 2),
        ("p2", "tagged", 1, 0, 1, 1),
    ],
    "edge_stats_by_labels": [
        ("admin", "follows", "person", 3, 2, 3, 6.5, 0.5, 4.0, 6.5 / 3),
        ("admin", "stars", "package", 2, 1, *EMPTY_WEIGHT_STATS),
        ("admin", "member_of", "org", 1, 1, *EMPTY_WEIGHT_STATS),
        ("admin", "reports_to", "org", 1, 1, *EMPTY_WEIGHT_STATS),
        ("admin", "reports_to", "person", 1, 1, *EMPTY_WEIGHT_STATS),
        ("Person", "follows", "admin", 1, 1, *EMPTY_WEIGHT_STATS),
        ("Person", "follows", "person", 1, 1, *EMPTY_WEIGHT_STATS),
    ],
    "top_packages_per_topic": [
        ("t1", 1, "p1", 3),
        ("t1", 2, "p2", 2),
        ("t1", 3, "p4", 0),
    ],
    "rank_vertices": [
        ("p2", 1, 1, 1_000_000, 1, 1e6),
        ("p1", 2, 1, 9, 1, 9.0),
        *((f"p{rank}", rank, 1, None, 0, None) for rank in (3, 4, 5)),
    ],
    "distinct_two_hop_reach": [
        ("ann", 4, 1, 0),
        ("bob", 3, 1, 0),
        ("cy", 3, 2, 1),
        ("eve", 3, 2, 2),
    ],
    "contact_fallback": [
        ("p1", "bob@mail.example", "maintainer"),
        ("p2", "org@mail.example", "org"),
        *((package, None, "none") for package in ("p3", "p4", "p5")),
    ],
    "union_optional_walk": [("t1", 6, 2, 4), ("p3", 1, 0, 1)],
    "where_not_filter": [("p2", 1, True, True), ("p3", 1, True, False)],
    "match_colleague_pattern": [("ann", "bob", "org", "p1")],
    "recommend_packages": [
        ("ann", 1, "p2", 2),
        ("ann", 2, "p3", 1),
        ("bob", 1, "p3", 1),
    ],
    "extract_subgraph": [
        ("bob", 1, 5, 1, 0),
        ("cy", 1, 3, 1, 0),
        ("p1", 1, 7, 3, 2),
        ("p2", 1, 4, 2, 3),
        ("p3", 1, 4, 2, 2),
        ("p4", 2, 1, 1, 0),
        ("t1", 1, 0, 0, 3),
    ],
    "simple_paths": [
        ("p1", "p2", None, None, 1, 2),
        ("p3", "p1", "p2", None, 2, 2),
        ("p3", "p4", None, None, 1, 1),
        ("p2", "p3", "p4", None, 2, 1),
        ("p1", "p2", "p3", "p4", 3, 2),
    ],
    "cyclic_paths": [("p3", None, None, None, 1), ("p1", "p2", "p3", None, 3)],
    "repeat_until_root": [
        ("ann", HUB, 2),
        ("ann", "org", 1),
        ("bob", HUB, 1),
        ("cy", None, None),
    ],
    "dependency_closure": [
        *(("p1", *dependency) for dependency in [("p2", 1), ("p3", 2), ("p4", 3)]),
        *(("p2", *dependency) for dependency in [("p3", 1), ("p1", 2), ("p4", 2)]),
        *(("p3", *dependency) for dependency in [("p1", 1), ("p4", 1), ("p2", 2)]),
    ],
    "shortest_paths": [
        (HUB, 0, 0.0),
        ("bob", 1, 0.0),
        ("ann", 1, 0.5),
        ("eve", 2, 1.5),
        ("cy", 3, 2.5),
    ],
    "connected_components": [
        *((name, "ann", 3) for name in ("ann", "bob", HUB)),
        *((name, name, 1) for name in ("cy", "dee")),
    ],
    "triangle_counts": [
        *((name, 2, 1, 1.0) for name in ("ann", "bob", HUB)),
        *((name, 0, 0, 0.0) for name in ("cy", "dee")),
    ],
    "approx_similar_vertices": [("p1", "p2", 2, 2 / 3)],
}


def edge_rows():
    edges = [(src, "follows", dst, weight) for src, dst, weight in WEIGHTED_FOLLOWS]
    for label, targets in EDGE_TARGETS.items():
        edges += [
            (src, label, dst, None) for src in targets for dst in targets[src].split()
        ]
    return [
        (
            edge_id,
            src,
            label,
            dst,
            weight,
            CREATED_AT_OVERRIDES.get((src, dst), datetime(2025, 1, 1)),
        )
        for edge_id, (src, label, dst, weight) in enumerate(edges)
    ]


def property_rows():
    def make_set_row(vertex, key, text, value_type=None):
        return vertex, key, value_type, text, False, None

    rows = [
        (vertex, "city", None, city, True, period)
        for vertex, city, period in CITY_PROPERTIES
    ]
    for vertex, values in SET_PROPERTIES.items():
        rows += [make_set_row(vertex, *value.split("=")) for value in values.split()]
    return [(property_id, *row) for property_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run each selected query in the background on tables with every row duplicated."""
    data_dir = str(tmp_path_factory.mktemp("table_graph"))
    names = get_selected_params(request, "query")
    tables = {"vertices": VERTICES, "edges": edge_rows(), "properties": property_rows()}
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows * 2, f"graph_{table}"),
            f"{data_dir}/graph_{table}.parquet",
        )
    yield from run_in_background(
        {n: lambda n=n: QUERIES[n](spark, data_dir).collect() for n in names}
    )


@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_query_returns_expected_rows(results, query):
    expected_keys = {row[0] for row in EXPECTED_ROWS[query]}
    rows = [
        row
        for row in results[query].result()
        if query not in PARTIALLY_CHECKED_QUERIES or row[0] in expected_keys
    ]
    assert to_multiset(rows) == to_multiset(EXPECTED_ROWS[query])
