"""Test correlated, negated and optional pattern clauses against brute-force enumeration."""

import functools
import itertools
import random

import pytest

from quadweave import TableGraph, TraversalSource
from quadweave.traversal import Named, patterns
from quadweave.traversal import predicates as P
from quadweave.traversal.chains import build_traversal
from quadweave.traversal.patterns import (
    Compare,
    Has,
    Labelled,
    Link,
    Not,
    Optional,
    Value,
)
from tests.support.rows import (
    to_multiset,
    make_df,
    run_in_background,
    get_selected_params,
)

rng = random.Random(29)
VERTEX_NAMES = [f"v{n}" for n in range(9)]
LABELS = {name: rng.choice(["red", "blue"]) for name in VERTEX_NAMES}
EDGES = [
    (rng.choice(VERTEX_NAMES), label, rng.choice(VERTEX_NAMES), number % 3.0)
    for number, label in enumerate("xy" * 14)
]
EDGES += [
    (*ends[:1], "x", *ends[1:], 1.0)
    for v in VERTEX_NAMES[2:]
    for ends in ((v, "v0"), ("v0", v))
]
SIZES = {(rng.choice(VERTEX_NAMES), rng.randrange(4)) for _ in range(10)}

PATTERNS = {
    "correlated": ["axb", "byc", "cxa"],
    "negated": ["axb", Not("bxa")],
    "negated_path": ["ayb", Not(("a", "x", "_c"), ("_c", "y", "_d"), ("_d", "x", "b"))],
    "twice_negated": [Labelled("a", "red"), Not("ayb", Not(Has("b", "size")))],
    "optional": ["axb", Optional("byc", "cxa", Optional(Value("c", "size", "n")))],
    "after_an_optional": [
        Optional("ayb"),
        Not("bxa"),
        Optional(Value("b", "size", "n", "int")),
    ],
    "existential": [("a", "x", "_b"), ("_b", "x", "c"), Compare("a", "neq", "c")],
    "shared_value": [Value("a", "size", "n"), Value("b", "size", "n"), Not("axb")],
    "greater_value": [
        "axb",
        Value("a", "size", "_m"),
        Value("b", "size", "n"),
        Compare("n", "gt", "_m"),
    ],
    "edge_properties": [Link("a", "x", "b", {"weight": 2.0}), Has("a", "size")],
}


def is_clause_satisfied(clause, binding):
    match clause:
        case Link(source, label, target, properties):
            weights = [
                w
                for *edge, w in EDGES
                if edge == [binding[source], label, binding[target]]
            ]
            return any(properties.get("weight", weight) == weight for weight in weights)
        case Value(vertex, _, variable):
            return (binding[vertex], binding[variable]) in SIZES
        case Has(vertex):
            return any(owner == binding[vertex] for owner, _ in SIZES)
        case Labelled(vertex, label):
            return LABELS[binding[vertex]] == label
        case Compare(left, operator, right):
            return P.COMPARISONS[operator](binding[left], binding[right])
    return not extend_binding(clause.clauses, binding)


def extend_binding(clauses, binding):
    bindings = [binding]
    for clause in map(patterns.as_clause, clauses):
        names = patterns.variables([clause])
        if isinstance(clause, Optional):
            null_binding = dict.fromkeys(names)
            bindings = [
                e
                for b in bindings
                for e in extend_binding(clause.clauses, b) or [null_binding | b]
            ]
            continue
        unbound = (
            []
            if isinstance(clause, Not)
            else [n for n in names if bindings and n not in bindings[0]]
        )
        assignments = list(
            itertools.product([*VERTEX_NAMES, *range(4)], repeat=len(unbound))
        )
        candidates = (
            b | dict(zip(unbound, assignment))
            for b in bindings
            for assignment in assignments
        )
        bindings = [b for b in candidates if is_clause_satisfied(clause, b)]
    return bindings


@pytest.fixture(scope="module")
def g(spark):
    sizes = [
        (n, owner, "size", "int", str(size))
        for n, (owner, size) in enumerate(sorted(SIZES))
    ]
    return TraversalSource(
        TableGraph(
            make_df(spark, LABELS.items(), "graph_vertices"),
            make_df(spark, [(n, *edge) for n, edge in enumerate(EDGES)], "graph_edges"),
            make_df(spark, sizes, "graph_properties"),
        )
    )


@pytest.fixture(scope="module")
def results(request, g):
    def run_pattern(name):
        matched = g.V().out("y").as_("a").match(*PATTERNS[name])
        bindings = matched.project(
            **{variable: Named(variable) for variable in matched.marks}
        )
        return [row.asDict() for row in bindings.to_frame().collect()]

    with pytest.MonkeyPatch.context() as patch:
        # Lower the threshold so even this small graph's hub makes bindings pick different variables.
        patch.setattr(patterns, "FEW_CANDIDATES", 1)
        yield from run_in_background(
            {
                n: functools.partial(run_pattern, n)
                for n in get_selected_params(request, "name")
            }
        )


@pytest.mark.parametrize("name", PATTERNS)
def test_match_emits_each_traverser_once_per_binding(results, name):
    expected = []
    for start in (target for _, label, target, _ in EDGES if label == "y"):
        bindings = extend_binding(PATTERNS[name], {"a": start})
        expected += to_multiset(
            {k: v for k, v in b.items() if not k.startswith("_")} for b in bindings
        )
    assert expected and to_multiset(results[name].result()) == to_multiset(expected)


def test_match_accepts_declarative_clause_specs(g):
    clause_specs = [
        {"has": ["a", "size", {"test": ["gte", 2]}]},
        {"not": [["a", "y", "a"]]},
        {"optional": [["a", "y", "b"], {"labelled": ["b", "red"]}]},
    ]
    reference_clauses = [Not("aya"), Optional("ayb", Labelled("b", "red"))]
    large_vertices = {owner for owner, size in SIZES if size >= 2}
    expected = [
        (b["a"], b["b"])
        for a in large_vertices
        for b in extend_binding(reference_clauses, {"a": a})
    ]
    for start_steps in ([["V"]], []):
        result_df = build_traversal(
            g, [*start_steps, ["match", *clause_specs], ["select", "a", "b"]]
        ).to_frame()
        assert expected and to_multiset(result_df) == to_multiset(expected)


def test_path_between_bound_endpoints_expands_from_non_hub_side(spark):
    """Expanding from the hub would produce ten billion (dependent, maintainer) pairs."""
    edge_exprs = (
        "'p' || id, 'needs', 'hub'",
        "'m' || id, 'keeps', 'hub'",
        "'o' || id, 'keeps', 'p' || id",
    )
    links = spark.range(100_000).selectExpr(f"stack(3, {', '.join(edge_exprs)})")
    links = links.union(spark.sql("SELECT 'o7', 'follows', 'm9'")).toDF(
        "src", "edge_label", "dst"
    )
    edges = links.selectExpr("xxhash64(*) AS edge_id", "*")
    vertices = edges.selectExpr(
        "explode(array(src, dst)) AS vertex_id", "'v' AS vertex_label"
    )
    graph = TableGraph(vertices, edges, make_df(spark, [], "graph_properties"))
    contact_clause = Optional(
        ("c", "keeps", "d"), ("_o", "follows", "c"), ("_o", "keeps", "p")
    )
    matches_df = patterns.match_pattern(graph, [("p", "needs", "d"), contact_clause])
    assert matches_df.count() == 100_000 and matches_df.dropna().collect() == [
        ("p7", "hub", "m9")
    ]
