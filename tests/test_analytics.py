"""Test graph algorithms on topologies the sample tables lack: long chains, dense graphs, hubs."""

import itertools
import random
from collections import Counter

import pytest

from quadweave import TableGraph
from quadweave.analytics import (
    communities,
    learning,
    paths,
    reachability,
    similarity,
    two_hops,
)
from quadweave.analytics.neighbourhoods import to_undirected
from quadweave.analytics.page_rank import page_rank
from quadweave.plans.scratch import LoopState, materialize
from quadweave.traversal.patterns import match_pattern
from tests.support import brute_force
from tests.support.rows import to_multiset, make_df, make_links_df, make_vertices_df


def chain(length):
    return [(f"c{n + 1:05d}", f"c{n:05d}") for n in range(length)]


def random_links(num_vertices, num_links, seed=0):
    rng = random.Random(seed)
    return {
        tuple(f"v{rng.randrange(num_vertices)}" for _ in "ab") for _ in range(num_links)
    }


@pytest.fixture
def saves(monkeypatch):
    """Spy on `LoopState.save` and return a list with one entry per call."""
    calls, original_save = [], LoopState.save
    monkeypatch.setattr(
        LoopState,
        "save",
        lambda *args, **kwargs: calls.append(None) or original_save(*args, **kwargs),
    )
    return calls


def test_shortest_paths_converge_quickly_on_long_bidirectional_chain(spark, saves):
    rng, links = random.Random(0), chain(500)
    weighted_edges = [
        (*endpoints, rng.choice([0.0, 0.1, 0.7]))
        for endpoints in [*links, *map(reversed, links)]
    ]
    weighted_edges.append(("c00020", "c00000", 1000.0))
    edges_df = make_df(spark, weighted_edges, "src string, dst string, cost double")
    result_df = reachability.shortest_paths(
        edges_df, make_vertices_df(spark, ["c00000"])
    ).drop("dst")
    costs = brute_force.shortest_distances_to("c00000", weighted_edges)
    hops = brute_force.hop_counts_to("c00000", [edge[:2] for edge in weighted_edges])
    assert to_multiset(result_df) == to_multiset(
        (vertex, hops[vertex], float(costs[vertex])) for vertex in hops
    )
    assert len(saves) < 30


@pytest.mark.parametrize(
    "links", [chain(100), random_links(60, 200), []], ids=["chain", "dense", "none"]
)
def test_transitive_closure(spark, saves, links):
    assert to_multiset(
        reachability.transitive_closure(make_links_df(spark, links))
    ) == to_multiset(
        (src, dst, hops)
        for dst in {dst for _, dst in links}
        for src, hops in brute_force.hop_counts_to(dst, links).items()
        if hops
    )
    assert len(saves) < 10


def test_connected_components_with_long_chain_hub_and_isolated_vertex(spark):
    links = [
        *chain(3000),
        *((f"s{n}", "hub") for n in range(1500)),
        *random_links(400, 190),
    ]
    vertices = {*itertools.chain(*links), "alone"}
    result_df = communities.connected_components(
        make_vertices_df(spark, vertices), to_undirected(make_links_df(spark, links))
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.find_components(brute_force.build_adjacency(vertices, links))
    )


@pytest.mark.parametrize("max_hops", [1, 3, 5])
def test_short_cycles(spark, max_hops):
    links = random_links(8, 30)
    expected = [
        (path, hops)
        for hops in range(1, max_hops + 1)
        for path in itertools.permutations({src for src, _ in links}, hops)
        if path[0] == min(path) and set(zip(path, path[1:] + path[:1])) <= links
    ]
    assert to_multiset(
        paths.find_short_cycles(make_links_df(spark, links), max_hops)
    ) == to_multiset(expected)


@pytest.mark.parametrize("threshold, min_shared", [(0.2, 2), (1 / 3, 1)])
def test_finds_all_similar_pairs_when_one_source_links_to_every_target(
    spark, threshold, min_shared
):
    links = random_links(80, 400) | {("everyone", f"v{n}") for n in range(80)}
    result_df = similarity.find_similar_targets(
        make_links_df(spark, links), threshold, min_shared
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.similar_targets(links, threshold, min_shared)
    )


@pytest.mark.parametrize(
    "links", [[], [("a", "b"), ("b", "c"), ("c", "b")]], ids=["all", "none"]
)
def test_page_rank_when_all_or_no_vertices_are_dangling(spark, links):
    ranks_df = page_rank(
        make_vertices_df(spark, "abc"), make_links_df(spark, links), iterations=3
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        brute_force.compute_page_ranks("abc", links, 3)
    )


def make_graph(spark, edges_df):
    """Build a TableGraph from (src, edge_label, dst) rows, with every endpoint as a vertex."""
    vertices_df = edges_df.selectExpr(
        "explode(array(src, dst)) AS vertex_id", "'v' AS vertex_label"
    )
    edges_df = edges_df.selectExpr("xxhash64(*) AS edge_id", "*")
    return TableGraph(vertices_df, edges_df, make_df(spark, [], "graph_properties"))


@pytest.mark.parametrize(
    "pattern", ["axb bxc cya ayc", "axa bya bxa", "axb axc bxd cxd dyd"]
)
def test_match_pattern(spark, pattern):
    edges = {
        (s, label, d) for label in "xy" for s, d in random_links(6, 25, seed=label)
    }
    conditions = pattern.split()
    variables = list(dict.fromkeys(name for s, _, t in conditions for name in (s, t)))
    assignments = itertools.product([f"v{n}" for n in range(6)], repeat=len(variables))
    bindings = (dict(zip(variables, assignment)) for assignment in assignments)
    expected = [
        [*b.values()]
        for b in bindings
        if all((b[s], p, b[t]) in edges for s, p, t in conditions)
    ]
    graph = make_graph(
        spark, make_df(spark, edges, "src string, edge_label string, dst string")
    )
    assert expected and to_multiset(match_pattern(graph, conditions)) == to_multiset(
        expected
    )


def test_cyclic_pattern_matches_without_expanding_hub(spark):
    spokes_df = spark.range(100_000).selectExpr("string(id) AS src", "'hub' AS dst")
    links_df = spokes_df.union(spokes_df.select("dst", "src")).union(
        make_links_df(spark, [("1", "2")])
    )
    graph = make_graph(spark, links_df.selectExpr("*", "'x' AS edge_label"))
    triangles_df = match_pattern(graph, ["axb", "bxc", "cxa"])
    assert to_multiset(triangles_df) == to_multiset(
        [("1", "2", "hub"), ("2", "hub", "1"), ("hub", "1", "2")]
    )


@pytest.mark.parametrize("hub_degree", [0, 8])
def test_two_hop_results_are_exact_without_expanding_hubs(spark, hub_degree):
    links, likes = random_links(30, 200), random_links(30, 250, seed=1)
    follows, liked = (
        {a: {d for s, d in edges if s == a} for a, _ in edges}
        for edges in (links, likes)
    )
    expected_reach, expected_recommendations = [], []
    for src, neighbours in follows.items():
        targets = [dst for via in neighbours for dst in follows.get(via, ())]
        expected_reach.append(
            (
                src,
                len(targets),
                len({*targets} - {src}),
                len({*targets} - {src} - neighbours),
            )
        )
        candidates = [
            liked.get(via, set()) - liked.get(src, set()) for via in neighbours - {src}
        ]
        scores = Counter(itertools.chain(*candidates))
        top_items = sorted(scores, key=lambda item: (-scores[item], item))[:8]
        expected_recommendations += [
            (src, rank, item, scores[item])
            for rank, item in enumerate(top_items, start=1)
        ]

    links, likes = make_links_df(spark, links), make_links_df(spark, likes)
    assert to_multiset(
        two_hops.compute_two_hop_reach(links, hub_degree)
    ) == to_multiset(expected_reach)
    assert to_multiset(two_hops.recommend(links, likes, 8, hub_degree)) == to_multiset(
        expected_recommendations
    )


def test_counts_ten_billion_walks_through_hub_without_enumerating_them(spark):
    spokes_df = spark.range(100_000).selectExpr(
        "format_string('v%06d', id) AS src", "'hub' AS dst"
    )
    links_df = spokes_df.union(spokes_df.select("dst", "src"))
    reach_df = two_hops.compute_two_hop_reach(links_df).drop("src").distinct()
    assert to_multiset(reach_df) == to_multiset(
        [(100_000, 99_999, 99_999), (100_000, 0, 0)]
    )
    recommendations_df = (
        two_hops.recommend(links_df, links_df, 2).groupBy("dst", "score").count()
    )
    assert to_multiset(recommendations_df) == to_multiset(
        [("v000000", 1, 100_000), ("v000001", 1, 100_000), ("hub", 100_000, 1)]
    )


def test_counts_walks_through_three_shared_hubs_without_enumerating_them(spark):
    hubs_expr = "explode(array('hub1', 'hub2', 'hub3')) AS dst"
    spokes_df = spark.range(60_000).selectExpr(
        "format_string('v%06d', id) AS src", hubs_expr
    )
    links_df = spokes_df.union(spokes_df.select("dst", "src"))
    reach_df = two_hops.compute_two_hop_reach(links_df).drop("src").distinct()
    assert to_multiset(reach_df) == to_multiset(
        [(180_000, 59_999, 59_999), (180_000, 2, 2)]
    )
    recommendations_df = (
        two_hops.recommend(links_df, links_df, 1).groupBy("dst", "score").count()
    )
    assert to_multiset(recommendations_df) == to_multiset(
        [("v000000", 3, 60_000), ("hub1", 60_000, 3)]
    )


def test_many_distinct_hub_sets_do_not_materialize_a_row_per_target(spark, monkeypatch):
    rng, materialized_dfs = random.Random(8), []
    targets = [f"t{n}" for n in range(80_000)]
    hub_targets = {f"hub{n}": set(rng.sample(targets, 1100)) for n in range(60)}
    follows = {f"s{n}": rng.sample(sorted(hub_targets), 3) for n in range(600)}
    links = [
        (src, dst)
        for adjacency in (hub_targets, follows)
        for src, neighbours in adjacency.items()
        for dst in neighbours
    ]

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(two_hops, "materialize", materialize_spy)
    reach_df = two_hops.compute_two_hop_reach(make_links_df(spark, links)).where(
        "src LIKE 's%'"
    )
    reachable = {
        src: set().union(*map(hub_targets.get, hubs)) for src, hubs in follows.items()
    }
    assert to_multiset(reach_df.select("src", "reached")) == to_multiset(
        (src, len(dsts)) for src, dsts in reachable.items()
    )
    assert max(df.count() for df in materialized_dfs) == len(links)


def test_link_scores_are_independent_of_hub_threshold(spark):
    links_df = make_links_df(spark, random_links(60, 330))
    vertices_df = make_vertices_df(spark, [f"v{n}" for n in range(55)])
    baseline, *with_hubs = (
        to_multiset(learning.predict_links(vertices_df, links_df, 3, n))
        for n in (1000, 6, 0)
    )
    assert with_hubs == [baseline, baseline]


def test_classifier_learns_from_rarest_of_many_features(spark):
    names = [f"v{n}" for n in range(30)]
    edges = [(name, f"common{n}", "sink") for name in names for n in range(210)]
    edges += [(name, "telling", "sink") for name in names[::3]]
    graph = make_graph(
        spark, make_df(spark, edges, "src string, edge_label string, dst string")
    )
    examples = [(name, name in names[::3]) for name in names[:24]]
    examples = make_df(spark, examples, "vertex string, verdict boolean")
    scored_df = learning.classify_vertices(
        graph, make_vertices_df(spark, names), examples
    )
    scores = dict(scored_df.collect())
    assert [name for name in names if scores[name] > 0.5] == names[::3]


@pytest.mark.parametrize("hub_degree", [0, 1000])
def test_predict_links_returns_all_candidates_when_fewer_than_limit(spark, hub_degree):
    links_df = make_links_df(
        spark, [("a", "a"), ("a", "b"), ("c", "a"), ("c", "outsider")]
    )
    result_df = learning.predict_links(
        make_vertices_df(spark, "abcd"), links_df, 10, hub_degree
    )
    assert to_multiset(result_df.select("src", "dst")) == to_multiset(
        map(tuple, ["ac", "ad", "cb", "cd"])
    )
