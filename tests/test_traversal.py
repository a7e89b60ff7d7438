"""Test traversal steps on a small graph represented both as tables and as triples."""

import functools

import pytest

from quadweave import GraphConfig, TableGraph, TraversalSource
from quadweave.traversal import predicates as P
from quadweave.traversal.chains import build_traversal
from tests.support.rows import make_df
from tests.support.scenarios import pair

CONFIG = GraphConfig("g")
VERTICES = [
    ("ann", "person"),
    ("bob", "person"),
    ("bob", "admin"),
    ("cy d", "person"),
    ("lib", "tool"),
]
EDGES = [
    ("ann", "knows", "bob", 0.5),
    ("ann", "knows", "bob", 2.0),
    ("bob", "knows", "cy d", None),
    ("cy d", "knows", "ann", 1.0),
    ("ann", "uses", "lib", None),
    ("bob", "uses", "lib", None),
]
PROPERTIES = [
    ("ann", "age", "int", "30", False, None),
    ("bob", "age", "long", "9", False, None),
    ("cy d", "age", "int", "old", False, None),
    ("ann", "city", None, "Oslo", True, [pair("from", "2010", "int")]),
    ("ann", "city", None, "Lima", True, [pair("from", "2020", "int")]),
    ("bob", "city", None, "Oslo", False, None),
    ("lib", "score", "double", "NaN", False, None),
]


def knows(t):
    return t.out("knows")


def uses(t):
    return t.out("uses")


def age(t):
    return t.values("age", reading="whole")


# Case name -> (traversal builder, expected results). Order matters for tuples but not for lists.
CASES = {
    "ids": (lambda g: g.V("ann", "ann", "nobody"), ["ann", "ann"]),
    "two_hops": (lambda g: g.V("ann").out().out(), ["cy d", "cy d", "lib", "lib"]),
    "both": (lambda g: g.V("bob").both("knows"), ["ann", "ann", "cy d"]),
    "label_twice": (lambda g: g.V("lib").in_("uses", "uses"), ["ann", "bob"] * 2),
    "other_end": (lambda g: g.V("cy d").both_e().other_v(), ["ann", "bob"]),
    "both_ends": (
        lambda g: g.E().has_label("uses").both_v(),
        ["ann", "bob", "lib", "lib"],
    ),
    "edge_filter": (
        lambda g: g.V().in_e().has("weight", P.gte(1)).out_v(),
        ["ann", "cy d"],
    ),
    "edge_values": (
        lambda g: g.V("ann").out_e().values("weight", reading="double").sum(),
        [2.5],
    ),
    "range": (lambda g: g.V().has("age", P.between(9, 30)), ["bob"]),
    "negative_test": (lambda g: g.V().has("age", P.without(9)), ["ann"]),
    "not_a_number": (lambda g: g.V().has("score", P.gt(0)), []),
    "text": (
        lambda g: g.V().has("city", P.matching("^L")).has("city", "Oslo"),
        ["ann"],
    ),
    "absence": (lambda g: g.labelled("person").has_not("city"), ["cy d"]),
    "labels": (
        lambda g: g.V().has_id("bob", "lib").label(),
        ["person", "admin", "tool"],
    ),
    "meta": (
        lambda g: g.V().properties("city").has("from", P.lt(2015)).value(),
        ["Oslo"],
    ),
    "owners": (
        lambda g: g.V().properties().properties().element().element(),
        ["ann", "ann"],
    ),
    "edge_owners": (
        lambda g: g.E().properties().has_value(2).element().in_v(),
        ["bob"],
    ),
    "keys": (lambda g: g.V("ann").properties().has_key("age").key(), ["age"]),
    "value_map": (
        lambda g: g.V("ann", "lib").value_map("city"),
        [{"city": ["Lima", "Oslo"]}, {}],
    ),
    "element_map": (
        lambda g: g.V("cy d").element_map(),
        [("cy d", "person", {"age": ["old"]})],
    ),
    "dedup": (lambda g: g.V().out().dedup(), ["ann", "bob", "cy d", "lib"]),
    "count": (lambda g: g.V().out().out().count(), [8]),
    "count_of_nothing": (lambda g: g.V("lib").out().count(), [0]),
    "mean_of_walks": (lambda g: age(knows(g.V())).mean(), [16.0]),
    "extremes": (
        lambda g: age(g.V()).union(lambda t: t.min(), lambda t: t.max()),
        [9, 30],
    ),
    "group_count": (
        lambda g: knows(g.V()).group_count("city"),
        [("Oslo", 2), ("Lima", 1), (None, 1)],
    ),
    "group": (lambda g: g.V("ann", "bob").group(uses, age, "sum"), [("lib", 39)]),
    "order": (
        lambda g: g.V().order(age, descending=True).then(None),
        ("ann", "bob", "cy d", "lib"),
    ),
    "typed_extremes": (
        lambda g: g.V().values("age").union(lambda t: t.min(), lambda t: t.max()),
        [9, 30],
    ),
    "typed_sum": (lambda g: knows(g.V()).values("age").sum(), [48.0]),
    "typed_order": (lambda g: g.V().order("age"), ("bob", "ann", "cy d", "lib")),
    "typed_order_down": (
        lambda g: g.V().order("age", True).limit(3),
        ("ann", "bob", "cy d"),
    ),
    "typed_tail": (lambda g: g.V().has("age").order("age", True).tail(1), ("cy d",)),
    "order_by_text": (
        lambda g: g.V().order(("age", "text")),
        ("ann", "bob", "cy d", "lib"),
    ),
    "typed_group": (
        lambda g: g.V().group(lambda t: t.constant("all"), "age", "max"),
        [("all", 30)],
    ),
    "typed_mean": (
        lambda g: g.E().group(lambda t: t.label(), "weight", "mean"),
        [("knows", 3.5 / 3), ("uses", None)],
    ),
    "typed_fields": (
        lambda g: g.V("ann").project(a="age", c="city", s="score"),
        [(30, "Lima", None)],
    ),
    "mixed_types_are_text": (lambda g: g.V().values("age"), ["30", "9", "old"]),
    "typed_math": (lambda g: g.V().values("age").math("it / 3"), [10.0, 3.0, None]),
    "typed_tests": (
        lambda g: g.V().values("age").is_(P.gt(1)).among(g.inject(9.0)),
        [9],
    ),
    "typed_fallback": (
        lambda g: g.V("ann", "lib").coalesce(
            lambda t: t.values("age"), lambda t: t.constant(0)
        ),
        [30, 0],
    ),
    "typed_fold": (
        lambda g: g.V("lib").local(lambda t: t.in_().values("age").fold()),
        [[9, 30]],
    ),
    "value_rows": (
        lambda g: g.V("ann", "bob").value_rows("age"),
        [("ann", "age", 30), ("bob", "age", 9)],
    ),
    "tally": (
        lambda g: g.V("ann").out().tally("n").as_("v").select("v", "n"),
        [("bob", 2), ("lib", 1)],
    ),
    "limit_splits_equals": (lambda g: g.V().out().order().limit(2), ("ann", "bob")),
    "slice": (lambda g: g.V().out().order().range(2, 5), ("bob", "cy d", "lib")),
    "skip_and_tail": (
        lambda g: g.V().out().order().skip(1).tail(3),
        ("cy d", "lib", "lib"),
    ),
    "sample": (lambda g: g.V().out().sample(4).count(), [4]),
    "local_limit": (
        lambda g: g.V().local(lambda t: t.out().order().limit(1)),
        ["bob", "cy d", "ann"],
    ),
    "coalesce": (lambda g: g.V().coalesce(uses, knows), ["lib", "lib", "ann"]),
    "optional": (lambda g: knows(g.V()).optional(uses), ["lib", "lib", "lib", "cy d"]),
    "choose": (
        lambda g: g.V().choose(lambda t: t.has_label("admin"), uses),
        ["ann", "lib", "cy d", "lib"],
    ),
    "where_count": (
        lambda g: g.V().where(lambda t: t.out().count().is_(P.lt(2))),
        ["cy d", "lib"],
    ),
    "and_not": (lambda g: g.V().and_(knows, lambda t: t.not_(uses)), ["cy d"]),
    "or": (
        lambda g: g.V().or_(uses, lambda t: t.has_label("tool")),
        ["ann", "bob", "lib"],
    ),
    "shared_tool": (
        lambda g: knows(g.V().as_("a")).where(
            lambda t: uses(t).in_("uses").same_as("a"), using=["a"]
        ),
        ["bob", "bob"],
    ),
    "select": (
        lambda g: uses(g.V().as_("a"))
        .in_("uses")
        .other_than("a")
        .as_("b")
        .select("a", "b"),
        [("ann", "bob"), ("bob", "ann")],
    ),
    "back": (lambda g: uses(g.V().as_("a")).select("a"), ["ann", "bob"]),
    "among": (
        lambda g: g.V().among(g.V("ann").out()).not_among(g.labelled("tool")),
        ["bob"],
    ),
    "math": (
        lambda g: g.V("ann").project(a=age, n=lambda t: t.out().count()).math("a / n"),
        [10.0],
    ),
    "fold": (
        lambda g: g.V("ann", "lib").local(lambda t: t.out().fold()),
        [["bob", "bob", "lib"], []],
    ),
    "unfold": (lambda g: g.inject([1, 2], [2]).unfold(), [1, 2, 2]),
    "repeat_times": (lambda g: g.V("ann").repeat(knows, times=4), ["bob"] * 4),
    "repeat_until": (lambda g: g.V("bob").repeat(knows, until=uses), ["ann"]),
    "repeat_once": (
        lambda g: g.V("ann").repeat(knows, emit=True, once=True),
        ["bob", "cy d", "ann"],
    ),
    "repeat_times_is_unbounded": (
        lambda g: g.V("bob").repeat(knows, 2, max_depth=1),
        ["ann"],
    ),
    "repeat_once_is_unbounded": (
        lambda g: g.V("ann").repeat(knows, emit=True, once=True, max_depth=1).count(),
        [3],
    ),
    "repeat_until_or_times": (
        lambda g: g.V("ann", "bob").repeat(knows, times=1, until=uses),
        ["bob", "bob", "cy d"],
    ),
    "path_in_a_chain": (
        lambda g: build_traversal(
            g, [["V", "cy d"], ["out"], ["values", "age"], ["path"]]
        ),
        [["cy d", "ann", "30"]],
    ),
    "simple_path": (
        lambda g: g.V("cy d")
        .with_path()
        .both("knows")
        .both("knows")
        .simple_path()
        .path()
        .dedup(),
        [["cy d", "ann", "bob"], ["cy d", "bob", "ann"]],
    ),
    "cyclic_path": (
        lambda g: g.V("lib").with_path().in_().optional(uses).cyclic_path().path(),
        [["lib", "ann", "lib"], ["lib", "bob", "lib"]],
    ),
    "match": (
        lambda g: g.match(
            ("a", "knows", "b"), ("a", "uses", "t"), ("b", "uses", "t")
        ).select("b", "t"),
        [("bob", "lib")],
    ),
    "subgraph": (
        lambda g: TraversalSource(g.E().has_label("uses").subgraph())
        .V()
        .has("age")
        .out(),
        ["lib", "lib"],
    ),
    "per_label": (
        lambda g: TraversalSource(g.graph, per_label=True).V("cy d").in_(),
        [("bob", "person"), ("bob", "admin")],
    ),
    "chain": (
        lambda g: build_traversal(
            g,
            [
                ["V"],
                [
                    "not",
                    {
                        "steps": [
                            ["has", "age", {"test": ["gt", 10, {"reading": "whole"}]}]
                        ]
                    },
                ],
                ["among", {"steps": [["labelled", "person"]]}],
                [
                    "project",
                    {"id": None, "fans": {"steps": [["in", "knows"], ["count"]]}},
                ],
            ],
        ),
        [("bob", 2), ("cy d", 1)],
    ),
}


@pytest.fixture(scope="module")
def tables(spark):
    return TableGraph(
        make_df(spark, VERTICES, "graph_vertices"),
        make_df(spark, [(i, *edge) for i, edge in enumerate(EDGES)], "graph_edges"),
        make_df(
            spark, [(i, *row) for i, row in enumerate(PROPERTIES)], "graph_properties"
        ),
    )


@pytest.mark.parametrize(
    "build, error",
    [
        (lambda g: g.V().out_v(), TypeError),
        (lambda g: g.V().union(knows, age), TypeError),
        (lambda g: g.V().drop(), TypeError),
        (lambda g: g.V().select("unnamed"), KeyError),
        (lambda g: g.V().path(), ValueError),
        (lambda g: g.V().fold(), ValueError),
        (lambda g: g.V().repeat(knows, emit=True, max_depth=2), RuntimeError),
        (lambda g: g.match(("a", "knows", "b"), ("c", "uses", "d")), ValueError),
        (lambda g: build_traversal(g, [["V"], ["_merged"]]), ValueError),
        (lambda g: build_traversal(g, [["V"], ["to_frame"], ["collect"]]), ValueError),
    ],
)
def test_invalid_traversal_raises(tables, build, error):
    with pytest.raises(error):
        build(TraversalSource(tables))


# Case name -> (step chain ending in a write, expected change in element count per label or key).
WRITE_CASES = {
    "add_vertex": ([["inject", "dee", "ann"], ["add_vertex", "person"]], {"person": 1}),
    "add_edge": (
        [
            ["V", "ann"],
            ["as", "a"],
            ["out", "knows"],
            ["add_edge", "known by", {"target": "a"}],
        ],
        {"known by": 2},
    ),
    "add_vertex_with_properties": (
        [
            ["V"],
            ["values", "city"],
            ["add_vertex", "town"],
            ["set_property", "title", {"steps": []}],
            ["set_property", "open", True],
        ],
        {"town": 2, "title": 2, "open": 2},
    ),
    "add_weighted_edge": (
        [
            ["V", "ann", "lib"],
            ["add_edge", "is", {"properties": {"weight": 1.0}}],
            ["set_property", "years", {"steps": [["out_v"], ["values", "age"]]}],
        ],
        {"is": 2, "weight": 2, "years": 1},
    ),
    "set_value": (
        [["V"], ["set_property", "city", {"steps": [["out"], ["count"]]}, "single"]],
        {"city": 1, "from": -2},
    ),
    "set_edge_property": ([["E"], ["set_property", "weight", 1.5]], {"weight": 3}),
    "drop_vertex": (
        [["V", "cy d"], ["drop"]],
        {"person": -1, "knows": -2, "age": -1, "weight": -1},
    ),
    "drop_meta_properties": (
        [["V"], ["properties"], ["properties"], ["drop"]],
        {"from": -2},
    ),
}
