"""Traversal queries on a small store of equipment and works, against rows worked out by hand."""

import pytest

from quadweave import QuadStore
from quadweave.plans.frames import union_all
from quadweave.queries.catalogue import QUERIES
from quadweave.queries.deployment import CATALOG, LIB, MAIN
from quadweave.sources.quads import assign_graph
from tests.support.model import ModelGraph
from tests.support.rows import (
    to_multiset,
    run_in_background,
    get_selected_params,
    make_triples_df,
)
from tests.support.scenarios import make_call, pair

BIG, LONGEST = 2**53, 2**63 - 1
JULY_2024 = 1_719_792_000


def make_device_properties(model=None, cores=None, memory=None, active=None):
    cells = [
        ("model", model, None),
        ("cores", cores, "int"),
        ("memory", memory, "long"),
    ]
    cells.append(("active", active, "boolean"))
    return [pair(key, str(text), kind) for key, text, kind in cells if text is not None]


# (id, label, properties) and (source, label, target, properties).
EQUIPMENT = [
    ("acme", "account", []),
    ("north", "site", []),
    ("annex", "site", [pair("region", "b"), pair("region", "a")]),
    ("d1", "device", make_device_properties("m", 32, LONGEST, "true")),
    ("d2", "device", make_device_properties("m", 32, LONGEST, "true")),
    ("d3", "device", make_device_properties("n", 4, BIG + 1, "false")),
    ("d4", "device", make_device_properties(cores="many")),
    (
        "old",
        "device",
        make_device_properties(memory=BIG) + make_device_properties(memory=LONGEST),
    ),
    ("old", "retired", []),
    ("annex", "within", "north", [pair("since", str(JULY_2024 - 1), "long")]),
    *(
        (d, "hosted_at", "annex", [pair("since", "5", "int")])
        for d in ("d1", "d2", "d3", "d4")
    ),
    *(
        ("acme", "owns", d, [pair("since", str(JULY_2024), "long")])
        for d in ("d1", "d1", "d3")
    ),
]
WORKS = [
    *((name, LIB + "Author", []) for name in ("ann", "bob", "cy")),
    (
        "w1",
        LIB + "Work",
        [pair(LIB + "year", "2001", "int"), pair(LIB + "year", "1999", "int")],
    ),
    ("w2", LIB + "Work", [pair(LIB + "year", "2000", "int")]),
    ("w3", LIB + "Work", []),
    *((work, LIB + "author", "ann", []) for work in ("w1", "w2")),
    *((work, LIB + "author", "bob", []) for work in ("w1", "w3")),
    *((a, LIB + "cites", b, []) for a, b in (("w2", "w1"), ("w3", "w1"), ("w3", "w2"))),
]


def vertex(name):
    return f"<graph:vertexId:{name}>"


def number(key, value, kind="int"):
    return key, f'"{value}"^^<xsd:{kind}>', value, None, None


def make_active_row(value):
    return "active", f'"{str(value).lower()}"^^<xsd:boolean>', None, None, value


def text_property_row(key, term):
    return key, term, None, None, None


def equipment_property_rows(model, cores, memory, active):
    sizes = number("cores", cores), number("memory", memory, "long")
    return [text_property_row("model", f'"{model}"'), *sizes, make_active_row(active)]


def wide_row(label, name, **cells):
    columns = "name model region cores memory load active installed tags".split()
    return label, vertex(name), name, *map(cells.get, columns)


PROPERTY_MAPS = {
    (1, 3, vertex("acme")): [text_property_row(None, None)],
    (2, 2, vertex("d1")): equipment_property_rows("m", 32, LONGEST, True),
    (3, 1, vertex("d3")): equipment_property_rows("n", 4, BIG + 1, False),
    (4, 1, vertex("d4")): [text_property_row("cores", '"many"^^<xsd:int>')],
    (5, 1, vertex("old")): [
        number("memory", BIG, "long"),
        number("memory", LONGEST, "long"),
    ],
}
EXPECTED_ROWS = {
    "rank_property_maps": [
        (*group, *cells) for group, rows in PROPERTY_MAPS.items() for cells in rows
    ],
    "spare_memory_totals": [
        ("m", 2, 2, 2, LONGEST, str(2 * LONGEST), str(2 * LONGEST)),
        ("n", 1, 1, 0, BIG + 1, str(BIG + 1), None),
        (None, 4, 0, 0, None, None, None),
    ],
    "author_bibliographies": [
        ("<ann>", 2, 2, 1, 2000, "<w2> <w1>"),
        ("<bob>", 2, 1, 1, 1999, "<w1> <w3>"),
        ("<cy>", 0, 0, 0, None, None),
    ],
    "device_rotation": [("annex", "standby", "d2"), ("annex", "replace", "d3")],
    "outermost_sites": [("annex", "north"), ("north", "north")],
    "run_traversal_chain": [("a", 2)],
    "enclosing_sites": [("annex", "north")],
    "devices_to_answer_for": [("acme", 2), ("annex", 2)],
    "link_accounts_to_sites": [("acme", "annex")],
    "expire_old_edges": [
        ("within", 1, 0, 3),
        ("hosted_at", 4, 4, 0),
        ("owns", 3, 3, 0),
    ],
    "materialize_coauthor_edges": [(f"<<<ann> <{LIB}coauthor> <bob>>>", 1)],
    "export_wide_tables": [
        wide_row("account", "acme"),
        wide_row("site", "north"),
        wide_row("site", "annex", region="a"),
        wide_row("device", "d1", model="m", cores=32, memory=LONGEST, active=True),
        wide_row("device", "d2", model="m", cores=32, memory=LONGEST, active=True),
        wide_row("device", "d3", model="n", cores=4, memory=BIG + 1, active=False),
        wide_row("device", "d4"),
        wide_row("device", "old", memory=BIG),
    ],
    "property_schema_profile": [
        ("device", "model", "xsd:string", 3, 3, 0, 1, 0.6),
        ("device", "cores", "xsd:int", 4, 4, 0, 1, 0.8),
        ("device", "memory", "xsd:long", 4, 5, 0, 2, 0.8),
        ("device", "active", "xsd:boolean", 3, 3, 0, 1, 0.6),
        ("retired", "memory", "xsd:long", 1, 2, 0, 2, 1.0),
        ("site", "region", "xsd:string", 1, 2, 0, 2, 0.5),
    ],
}


def quads_of(spark, elements, config):
    def as_call(seq, element):
        fields = dict(zip(("vertex_id", "element_label", "target_id"), element[:-1]))
        op = "add_edge" if "target_id" in fields else "add_vertex"
        return make_call(seq, op, config.graph, **fields, attached=element[-1])

    model = ModelGraph([], config)
    model.run([as_call(*numbered) for numbered in enumerate(elements)])
    return assign_graph(make_triples_df(spark, model.triples), config.graph)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("equipment"))
    names = get_selected_params(request, "query")
    quads = union_all(quads_of(spark, EQUIPMENT, MAIN), quads_of(spark, WORKS, CATALOG))
    table = QuadStore.create(f"{folder}/store", quads).table("quads")
    table.union(table).coalesce(1).write.parquet(f"{folder}/quads.parquet")
    yield from run_in_background(
        {n: lambda n=n: to_multiset(QUERIES[n](spark, folder)) for n in names}
    )


@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_rows_written_by_hand(results, query):
    assert results[query].result() == to_multiset(EXPECTED_ROWS[query])
