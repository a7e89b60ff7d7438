"""Test list and map steps, compound predicates, sack accumulators, switches and loop counters."""

import functools
import random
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
EDGES = [("a", "next", "b"), ("b", "next", "c"), ("c", "next", "a"), ("c", "next", "d")]
PROPERTIES = [
    ("a", "name", None, "Ann"),
    ("b", "name", None, "Bob"),
    ("c", "name", None, "Cy"),
    ("a", "age", "int", "30"),
    ("b", "age", "long", "4"),
    ("c", "age", "double", "30.0"),
    ("d", "age", None, "old"),
    *(
        ("a", "mark", dtype, text, True)
        for dtype, text in [("int", "9"), ("int", "9"), (None, "x")]
    ),
    ("a", "mark", "long", "10"),
    ("b", "mark", "long", "9"),
    ("a", "bytes", "long", str(DOUBLE_PRECISION_LIMIT)),
    ("a", "bytes", "long", str(DOUBLE_PRECISION_LIMIT + 1)),
    ("b", "bytes", "long", str(DOUBLE_PRECISION_LIMIT + 1)),
    ("a", "price", "decimal", "0.1"),
    ("a", "price", "decimal", "0.2"),
]


def onward(t):
    return t.out("next")


def listed(key):
    return lambda t: t.values(key).fold()


def marks(g):
    return g.V("a").local(listed("mark"))


def count_values_by_key(key):
    return (
        lambda t: t.union(onward, lambda x: x).values(key).group_count().fold().to_map()
    )


# Case name -> (traversal builder, expected results in any order).
CASES = {
    "sizes": (lambda g: g.V("a", "d").value_map("name", "mark").size(), [2, 0]),
    "size_of_a_record": (lambda g: g.V("d").element_map().size(), [3]),
    "keys": (
        lambda g: g.V("b").value_map().pluck("key"),
        [["age", "bytes", "mark", "name"]],
    ),
    "numbers_first_when_descending": (
        lambda g: marks(g).order_items(descending=True).dedup_items(),
        [["10", "9", "x"]],
    ),
    "filtered_items_keep_their_type": (
        lambda g: marks(g).filter_items(P.lt(10)),
        [[9, 9]],
    ),
    "filtered_map": (
        lambda g: g.V("b").value_map().filter_items(P.lt(10), "value").slice_items(-1),
        [{"mark": [9]}],
    ),
    "last_item": (
        lambda g: g.V("a", "d").local(listed("bytes")).item(-1),
        [DOUBLE_PRECISION_LIMIT + 1, None],
    ),
    "indexed": (lambda g: g.inject(["p", "q"]).index().unfold(), [(0, "p"), (1, "q")]),
    "exact_total": (
        lambda g: g.V("a", "d").local(listed("bytes")).reduce_items("sum"),
        [2 * DOUBLE_PRECISION_LIMIT + 1, None],
    ),
    "decimal_total": (
        lambda g: g.V("a").local(listed("price")).reduce_items("sum").term(),
        ['"0.3"^^<xsd:decimal>'],
    ),
    "max_prefers_numbers": (lambda g: marks(g).reduce_items("max"), [10]),
    "mean_takes_numbers": (lambda g: marks(g).reduce_items("mean"), [28 / 3]),
    "numbers_meet_by_size": (lambda g: marks(g).intersect([10.0, 11.0]), [[10]]),
    "sets_are_exact": (
        lambda g: g.V("a").local(listed("bytes")).difference([DOUBLE_PRECISION_LIMIT]),
        [[DOUBLE_PRECISION_LIMIT + 1]],
    ),
    "nothing_to_take_away": (
        lambda g: marks(g).difference([]).conjoin("-"),
        ["9-10-x"],
    ),
    "combined": (
        lambda g: g.inject([1, 2]).combine(lambda t: t.slice_items(1)),
        [[1, 2, 2]],
    ),
    "merged_maps": (
        lambda g: g.inject({"k": 1, "l": 2}).merge({"l": 0, "m": 3}),
        [{"k": 1, "l": 0, "m": 3}],
    ),
    "changed_entries": (
        lambda g: g.inject({"k": 1, "l": 2}).difference({"k": 1, "l": 0}),
        [{"l": 2}],
    ),
    "groups_as_a_map": (
        lambda g: g.V("a").local(count_values_by_key("bytes")),
        [{DOUBLE_PRECISION_LIMIT: 1, DOUBLE_PRECISION_LIMIT + 1: 2}],
    ),
    "keys_of_mixed_types_stay_apart": (
        lambda g: g.V("a").local(count_values_by_key("mark")).filter_items(9, "key"),
        [{'"9"^^<xsd:int>': 2, '"9"^^<xsd:long>': 1}],
    ),
    "typed_key": (
        lambda g: g.V("a").with_path().local(count_values_by_key("mark")).select("x"),
        [1],
    ),
    "either": (lambda g: g.V().has("age", P.lt(5) | "old"), ["b", "d"]),
    "unreadable_values_pass_no_negation": (
        lambda g: g.V().has("age", ~(P.gt(1) & P.lt(5))),
        ["a", "c"],
    ),
    "selected_by_key": (
        lambda g: onward(g.V("c").as_("x")).as_("y").select("x", "y", by="name"),
        [("Cy", "Ann"), ("Cy", None)],
    ),
    "selected_by_steps": (
        lambda g: onward(g.V("c").as_("x")).select("x", by=lambda t: t.both().count()),
        [3, 3],
    ),
    "compared_by_key": (
        lambda g: onward(g.V().as_("x")).where(P.lt("x") | P.eq("x"), by="age"),
        ["b", "a"],
    ),
    "neither_place": (
        lambda g: onward(g.V("b").as_("x"))
        .as_("y")
        .both()
        .where(P.neq("x") & P.neq("y")),
        ["a", "d"],
    ),
    "first_case_wins": (
        lambda g: g.V().switch(
            "age",
            (P.lt(10), lambda t: t.constant("young")),
            (P.lt(99), lambda t: t.values("name")),
            otherwise=lambda t: t.id(),
        ),
        ["Ann", "young", "Cy", "d"],
    ),
    "path_by_name": (
        lambda g: onward(g.V("c").with_path()).path(vertices="name"),
        [["Cy", "Ann"], ["Cy", "d"]],
    ),
    "exact_sack": (
        lambda g: onward(g.V("a").with_sack("s", DOUBLE_PRECISION_LIMIT))
        .sack("s", "sum", "bytes")
        .select("s"),
        [Decimal(2 * DOUBLE_PRECISION_LIMIT + 1)],
    ),
    "totals_do_not_keep_a_cycle_going": (
        lambda g: (
            g.V("a")
            .with_sack("s", 1.0)
            .repeat(
                lambda t: onward(t).sack("s", "product", "age"),
                emit=True,
                once=True,
                from_start=True,
                loops="n",
            )
            .project(v=None, n=Named("n"), s=Named("s"))
        ),
        [("a", 0, 1.0), ("b", 1, 4.0), ("c", 2, 120.0), ("d", 3, 120.0)],
    ),
    "until_before_the_first_step": (
        lambda g: g.V("b", "c")
        .repeat(onward, until=lambda t: t.has_id("c"), from_start=True, loops="n")
        .select("n"),
        [0, 1],
    ),
    "chosen_copies_and_the_last_level": (
        lambda g: g.V("a").repeat(onward, times=3, emit=lambda t: t.has_id("b", "d")),
        ["b", "d", "a"],
    ),
    "until_a_loop_count": (
        lambda g: g.V("a").repeat(
            onward, until=lambda t: t.select("n").is_(2), loops="n", using=["n"]
        ),
        ["c"],
    ),
    "as_data": (
        lambda g: build_traversal(
            g,
            [
                ["V"],
                ["has", "age", {"test": ["not", {"test": ["gt", 5]}]}],
                ["as", "x"],
                ["out"],
                [
                    "switch",
                    {"named": ["x", "name"]},
                    ["Bob", {"steps": [["path"], ["size"]]}],
                    {"otherwise": {"steps": [["constant", 0]]}},
                ],
            ],
        ),
        [2],
    ),
}


@pytest.fixture(scope="module")
def g(spark, tmp_path_factory):
    tables = {
        "graph_vertices": [(name, "person") for name in "abcd"],
        "graph_edges": [(i, *edge) for i, edge in enumerate(EDGES)],
        "graph_properties": [(i, *row) for i, row in enumerate(PROPERTIES)],
    }
    data_dir = tmp_path_factory.mktemp("people")
    for name, rows in tables.items():
        make_df(spark, rows, name).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return TraversalSource(TableGraph.read(spark, str(data_dir)))


@pytest.fixture(scope="module")
def results(request, g):
    def run_case(name):
        return [
            row[0] if len(row) == 1 else row
            for row in CASES[name][0](g).to_frame().collect()
        ]

    yield from run_in_background(
        {
            n: functools.partial(run_case, n)
            for n in get_selected_params(request, "case")
        }
    )


@pytest.mark.parametrize("case", CASES)
def test_traversal_returns_expected_results(results, case):
    assert to_multiset(results[case].result()) == to_multiset(CASES[case][1])


def test_list_steps_match_python_reference_on_random_input(spark, g):
    rng = random.Random(3)

    def make_random_list():
        return rng.choices([None, 0, 1, 2, 3, 4], k=rng.randint(0, 7))

    def compute_expected(left, right):
        distinct = list(dict.fromkeys(left))
        return (
            [item for item in distinct if item in right],
            [item for item in distinct if item not in right],
            list(dict.fromkeys(left + right)),
            sorted(left, key=lambda item: 1 if item is None else -item),
            left[1:-2],
        )

    rows = [(make_random_list(), make_random_list()) for _ in range(200)] + [
        (None, [1]),
        ([1], None),
    ]
    pairs_df = make_df(spark, rows, "own array<int>, other array<int>").selectExpr(
        "struct(*)"
    )
    traversal = g.inject(pairs_df).as_("own", "own").as_("other", "other")
    steps = {
        "both": lambda t: t.intersect(Named("other")),
        "only": lambda t: t.difference(Named("other")),
        "either": lambda t: t.merge(Named("other")),
        "falling": lambda t: t.order_items(descending=True),
        "middle": lambda t: t.slice_items(1, -2),
    }
    for name, step in steps.items():
        traversal = step(traversal.select("own")).as_(name)
    assert (
        "Exchange" not in traversal.rows._jdf.queryExecution().executedPlan().toString()
    )
    expected = (compute_expected(left or [], right or []) for left, right in rows)
    assert to_multiset(traversal.select(*steps).to_frame()) == to_multiset(expected)


def test_difference_of_large_struct_arrays_avoids_pairwise_comparison(spark, g):
    def struct_array_sql(first, last):
        return f"transform(sequence({first}, {last}), n -> struct(n AS n))"

    lists = (
        g.inject(0)
        .math(struct_array_sql(2, 100_001))
        .as_("later")
        .math(struct_array_sql(1, 100_000))
    )
    assert lists.difference(Named("later")).pluck("n").to_frame().collect() == [([1],)]


@pytest.mark.parametrize(
    "build, error",
    [
        (lambda g: g.V().size(), TypeError),
        (lambda g: g.inject([1]).to_map(), ValueError),
        (lambda g: g.inject([1]).reduce_items("median"), ValueError),
        (lambda g: g.V().sack("total"), KeyError),
        (lambda g: g.V().as_("x").where(P.between("x", "x"), by="age"), ValueError),
        (
            lambda g: g.V().repeat(lambda t: t.as_("x"), 2, emit=True, from_start=True),
            TypeError,
        ),
    ],
)
def test_invalid_traversal_raises(g, build, error):
    with pytest.raises(error):
        build(g)
