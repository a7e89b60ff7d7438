"""Tests for map, record, list and exact numeric values in traversals."""

import datetime
import functools
from decimal import Decimal

import pytest

from quadweave import TableGraph, TraversalSource
from quadweave.traversal import Named
from quadweave.traversal import predicates as P
from quadweave.traversal.chains import build_traversal
from tests.support.rows import (
    to_multiset,
    make_df,
    run_in_background,
    get_selected_params,
)

DOUBLE_PRECISION_LIMIT = 2**53
MAX_LONG = 2**63 - 1
EDGES = [("hub", "feeds", name) for name in "abcc"]
PROPERTIES = [
    ("a", "cores", "int", "8"),
    ("b", "cores", "int", "8"),
    ("c", "cores", "int", "16"),
    ("c", "cores", "int", "2"),
    ("a", "name", None, "x"),
    ("b", "name", None, "y"),
    ("a", "tag", None, "old", True),
    ("a", "tag", None, "old", True),
    ("a", "slots", "int", "8"),
    ("b", "slots", "long", "8"),
    ("c", "slots", None, "8"),
    ("a", "bytes", "long", str(DOUBLE_PRECISION_LIMIT)),
    ("b", "bytes", "long", str(DOUBLE_PRECISION_LIMIT + 1)),
    *((name, "most", "long", str(MAX_LONG)) for name in "abc"),
    ("a", "price", "decimal", "0.1"),
    ("b", "price", "decimal", "-2.20"),
    ("c", "price", "long", str(DOUBLE_PRECISION_LIMIT + 1)),
    ("a", "load", "double", "0.5"),
    ("b", "load", "int", "2"),
    ("a", "since", "date", "2020-02-29"),
]


def feeds(t):
    return t.out("feeds")


# (traversal, expected results) pairs. Lists are compared as multisets, tuples in order.
CASES = {
    "maps_keep_their_types": (
        lambda g: g.V("c").value_map("cores"),
        [{"cores": [2, 16]}],
    ),
    "mixed_maps_are_text": (
        lambda g: g.V("a").value_map("cores", "name"),
        [{"cores": ["8"], "name": ["x"]}],
    ),
    "equal_entries": (
        lambda g: g.V("a").union(
            lambda t: t.value_map("tag"), lambda t: t.value_map("tag", distinct=True)
        ),
        [{"tag": ["old", "old"]}, {"tag": ["old"]}],
    ),
    "maps_differ_by_datatype": (
        lambda g: g.V().value_map("slots").dedup().count(),
        [4],
    ),
    "map_entries": (
        lambda g: g.V("a", "hub").value_map("name", "tag").unfold(),
        [("name", ["x"]), ("tag", ["old", "old"])],
    ),
    "empty_map_kept": (
        lambda g: g.V("hub").value_map().unfold(keep_empty=True),
        [(None, None)],
    ),
    "key_of_a_map": (lambda g: g.V().value_map().select("name").unfold(), ["x", "y"]),
    "maps_that_have": (lambda g: g.V().value_map().has("cores", P.gt(8)).count(), [1]),
    "maps_by_a_key": (
        lambda g: g.V().value_map("name").order("name", True),
        ({"name": ["y"]}, {"name": ["x"]}, {}, {}),
    ),
    "maps_as_groups": (
        lambda g: g.V().value_map("cores").group_count().order("count", True).limit(1),
        (({"cores": [8]}, 2),),
    ),
    "math_on_a_map": (lambda g: g.V("c").value_map().math("it['cores'][1] / 2"), [8.0]),
    "injected_maps": (
        lambda g: g.inject({"k": 1, "l": 2}, {"l": 2, "k": 1}).dedup().count(),
        [1],
    ),
    "nested_types": (
        lambda g: g.V("a").project(n="cores", m=lambda t: t.element_map("since")),
        [(8, ("a", "device", {"since": [datetime.date(2020, 2, 29)]}))],
    ),
    "groups_by_count": (
        lambda g: g.V().group_count("cores").order("count", True).then("key"),
        ((8, 2), (2, 1), (None, 1)),
    ),
    "groups_that_have": (
        lambda g: g.V().group_count("cores").has_not("count", 1),
        [(8, 2)],
    ),
    "keys_show_their_datatypes": (
        lambda g: feeds(g.V()).group_count("slots"),
        [('"8"^^<xsd:int>', 1), ('"8"^^<xsd:long>', 1), ('"8"', 2)],
    ),
    "keys_merge_by_a_reading": (
        lambda g: feeds(g.V()).group_count(("slots", "whole")),
        [(8, 2), (None, 2)],
    ),
    "field": (
        lambda g: g.V("a", "hub").project(x="name", n="cores").select("x"),
        ["x", None],
    ),
    "fields_and_places": (
        lambda g: g.V("b").as_("v").project(x="name", n="cores").select("n", "v"),
        [(8, "b")],
    ),
    "record_entries": (
        lambda g: g.V("a").project(x="name", n=lambda t: t.in_().count()).unfold(),
        [("x", "x"), ("n", "1")],
    ),
    "distinct_by_field": (
        lambda g: g.V()
        .project(v=None, n="cores")
        .order("v", True)
        .dedup(by="n")
        .select("v"),
        ("hub", "c", "b"),
    ),
    "remembered_values": (
        lambda g: g.V("a", "b").as_("n", "name").in_().project(v=None, n=Named("n")),
        [("hub", "x"), ("hub", "y")],
    ),
    "first_of_an_order": (
        lambda g: g.V("hub").project(last=lambda t: feeds(t).order(descending=True)),
        ["c"],
    ),
    "summaries": (
        lambda g: feeds(g.V()).summarize(
            "cores",
            n=lambda t: t.count(),
            ids=lambda t: t.order(descending=True).fold(),
        ),
        [(8, 2, ["b", "a"]), (2, 2, ["c", "c"])],
    ),
    "stats": (lambda g: feeds(g.V()).values("cores").stats(), [(6, 52, 2, 16, 52 / 6)]),
    "ranks": (
        lambda g: feeds(g.V())
        .order(descending=True)
        .rank("n")
        .as_("v")
        .select("v", "n"),
        (("c", 1), ("c", 1), ("b", 3), ("a", 4)),
    ),
    "ranks_per_element": (
        lambda g: g.V().local(
            lambda t: t.values("cores").order().rank("n").select("n")
        ),
        [1, 1, 1, 2],
    ),
    "skip_per_element": (
        lambda g: g.V().local(lambda t: t.values("cores").order().skip(1)),
        [16],
    ),
    "fold_keeps_the_order": (
        lambda g: g.V("hub").local(lambda t: feeds(t).order("name", True).fold()),
        [["b", "a", "c", "c"]],
    ),
    "fold_of_a_slice": (
        lambda g: g.V().values("cores").order(descending=True).limit(3).fold(),
        [[16, 8, 8]],
    ),
    "unfold_keeps_the_order": (
        lambda g: g.inject([3, 1, 2]).local(lambda t: t.unfold().tail(2)),
        [1, 2],
    ),
    "exact_sum": (
        lambda g: g.V().values("bytes").sum(),
        [2 * DOUBLE_PRECISION_LIMIT + 1],
    ),
    "sum_beyond_a_long": (
        lambda g: feeds(g.V()).values("most").sum(),
        [Decimal(4 * MAX_LONG)],
    ),
    "plain_sum_beyond_a_long": (
        lambda g: g.V()
        .values("most", reading="long")
        .sum()
        .is_(P.eq(3 * MAX_LONG))
        .term(),
        [f'"{3 * MAX_LONG}"^^<xsd:integer>'],
    ),
    "decimal_sum": (
        lambda g: g.V().values("price").sum().term(),
        [f'"{DOUBLE_PRECISION_LIMIT - 2}.9"^^<xsd:decimal>'],
    ),
    "floating_sum": (
        lambda g: g.V().values("load").sum().term(),
        ['"2.5"^^<xsd:double>'],
    ),
    "sum_of_no_numbers": (lambda g: g.V().values("name").sum(), []),
    "exact_math": (
        lambda g: g.V("b").values("bytes").math("it + 1", "exact"),
        [DOUBLE_PRECISION_LIMIT + 2],
    ),
    "no_rounding_on_output": (
        lambda g: g.V("b").values("bytes", "price"),
        [str(DOUBLE_PRECISION_LIMIT + 1), "-2.20"],
    ),
    "among_longs": (
        lambda g: g.V().values("bytes").among(g.V("a").values("bytes")),
        [DOUBLE_PRECISION_LIMIT],
    ),
    "among_doubles": (
        lambda g: g.V()
        .values("bytes", reading="long")
        .not_among(g.inject(float(DOUBLE_PRECISION_LIMIT), 0.5)),
        [DOUBLE_PRECISION_LIMIT + 1],
    ),
    "numbers_are_not_text": (
        lambda g: g.V().values("slots").among(g.inject(8.0)).count(),
        [2],
    ),
    "mixed_options": (
        lambda g: g.V().values("cores", "name").is_(P.within(2, "x")),
        ["2", "x"],
    ),
    "mixed_exclusions": (
        lambda g: g.V().values("cores", "name").is_(P.without(8, "x", 2.0)),
        ["16", "y"],
    ),
    "longs_beside_fractions": (
        lambda g: g.V().has("bytes", P.within(DOUBLE_PRECISION_LIMIT + 1, 0.5)),
        ["b"],
    ),
    "compare_with_remembered": (
        lambda g: g.V("a")
        .as_("own", "bytes")
        .in_()
        .out()
        .values("bytes")
        .where(P.gt("own")),
        [DOUBLE_PRECISION_LIMIT + 1],
    ),
    "aggregate_in_a_chain": (
        lambda g: build_traversal(
            g,
            [
                ["V", "a", "b"],
                ["aggregate", "seen"],
                ["in"],
                ["out"],
                ["where", {"test": ["within", "seen"]}],
            ],
        ),
        ["a", "b"] * 2,
    ),
    "aggregate_adds_up": (
        lambda g: g.V("a")
        .aggregate("x")
        .union(lambda t: t.in_().aggregate("x", feeds))
        .cap("x"),
        ["a", "a", "b", "c", "c"],
    ),
    "aggregate_in_a_sub_traversal": (
        lambda g: g.V("a")
        .aggregate("x")
        .in_()
        .local(lambda t: feeds(t).not_among("x").count()),
        [3],
    ),
}

VALUE_TRAVERSALS = {
    "typed": lambda t: t.values("slots"),
    "plain": lambda t: t.id(),
    "map": lambda t: t.value_map("name", "cores"),
    "record": lambda t: t.element_map("slots"),
    "list": lambda t: t.local(lambda sub: sub.values("name", "slots").fold()),
}
# (step, expected row count) pairs for an input of four values, two of which are equal.
STEP_CASES = {
    "limit": (lambda t: t.limit(3), 3),
    "range": (lambda t: t.order(descending=True).range(1, 3), 2),
    "skip": (lambda t: t.skip(1), 3),
    "tail": (lambda t: t.order().tail(1), 1),
    "sample": (lambda t: t.sample(2), 2),
    "dedup": (lambda t: t.dedup(), 3),
    "group_count": (lambda t: t.group_count(), 3),
    "among": (lambda t: t.among(t), 4),
    "where": (lambda t: t.as_("x").where(lambda sub: sub.same_as("x"), using=["x"]), 4),
    "fold": (lambda t: t.order(descending=True).limit(4).fold().unfold(), 4),
    "path": (lambda t: t.with_path().path(), 4),
}


@pytest.fixture(scope="module")
def g(spark):
    return TraversalSource(
        TableGraph(
            make_df(
                spark,
                [(name, "device") for name in ("a", "b", "c", "hub")],
                "graph_vertices",
            ),
            make_df(spark, [(i, *edge) for i, edge in enumerate(EDGES)], "graph_edges"),
            make_df(
                spark,
                [(i, *row) for i, row in enumerate(PROPERTIES)],
                "graph_properties",
            ),
        )
    )


@pytest.fixture(scope="module")
def results(request, g):
    def run_case(name):
        rows = CASES[name][0](g).to_frame().collect()
        return [row[0] if len(row) == 1 else tuple(row) for row in rows]

    def count_rows(value_type, step):
        return len(
            STEP_CASES[step][0](VALUE_TRAVERSALS[value_type](feeds(g.V())))
            .to_frame()
            .collect()
        )

    tasks = {
        name: functools.partial(run_case, name)
        for name in get_selected_params(request, "case")
    }
    tasks |= {
        pair: functools.partial(count_rows, *pair)
        for pair in get_selected_params(request, "pairing")
    }
    yield from run_in_background(tasks)


@pytest.mark.parametrize("case", CASES)
def test_traversal_returns_expected_values(results, case):
    actual = results[case].result()
    expected = CASES[case][1]
    if isinstance(expected, tuple):
        assert tuple(actual) == expected
    else:
        assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize(
    "pairing", [(v, s) for v in VALUE_TRAVERSALS for s in STEP_CASES], ids="-".join
)
def test_steps_support_all_value_types(results, pairing):
    assert results[pairing].result() == STEP_CASES[pairing[1]][1]


def test_variant_and_term_output_preserve_mixed_types(g):
    value_maps = g.V("a").value_map("cores", "name", "load")
    as_json = value_maps.to_frame("variant").selectExpr("to_json(value)").first()[0]
    assert as_json == '{"cores":[8],"load":[0.5],"name":["x"]}'
    assert value_maps.to_frame("term").first()[0]["cores"] == ['"8"^^<xsd:int>']


@pytest.mark.parametrize(
    "build, error",
    [
        (lambda g: g.V().project(x="name").select("y"), KeyError),
        (lambda g: g.V().among("nothing"), KeyError),
        (lambda g: g.V().element_map().unfold(), TypeError),
        (lambda g: g.V().has("cores", P.between(1, "x")), TypeError),
    ],
)
def test_invalid_traversal_raises(g, build, error):
    with pytest.raises(error):
        build(g)
