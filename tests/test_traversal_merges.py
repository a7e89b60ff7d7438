"""Test that vertex and edge upserts behave as if the calls ran sequentially."""

import pytest

from quadweave import TraversalSource
from quadweave.jobs.grouping import GroupingPlan, group_by_value
from quadweave.traversal import Named
from tests.support.model import ModelGraph
from tests.support.rows import to_multiset, make_df, make_store
from tests.support.scenarios import make_call, pair
from tests.test_traversal_writes import (
    MULTI,
    diff_graph_elements,
    parametrize_edge_modes,
    create_people_store,
)


def create_residents_store(spark, base_dir):
    """Create a store with two people sharing a name and town, and a third whose town is a vertex."""
    vertices = [
        ("ann", "person", {"name": "Ann", "town": "Ely"}),
        ("twin", "person", {"name": "Ann", "town": "Ely", "seen": "never"}),
        ("bob", "person", {"name": "Bob", "town": "Rye"}),
        ("rye", "town", {"name": "Rye"}),
    ]
    model = ModelGraph([], MULTI)
    for seq, (vertex, label, properties) in enumerate(vertices):
        fields = {
            "element_label": label,
            "attached": [pair(*entry) for entry in properties.items()],
        }
        model.run([make_call(seq, "add_vertex", "g", vertex_id=vertex, **fields)])
    return make_store(spark, base_dir / "store", model.triples, "g")


def test_merge_vertex_creates_on_first_call_and_matches_on_later_calls(spark, tmp_path):
    store = create_residents_store(spark, tmp_path)
    rows = [
        ("Ann", "Ely", "1"),
        ("Ann", "Rye", "3"),
        ("Ann", "Rye", "2"),
        ("Ann", "Rye", "4"),
    ]
    rows += [("Cy", "Ely", "5"), (None, "Ely", "6")]
    visits_df = make_df(spark, rows, "name string, town string, day string").selectExpr(
        "struct(*)"
    )
    visits = (
        TraversalSource(store.graph(MULTI)).inject(visits_df).order("day").as_("visit")
    )
    name, town, day = (Named("visit", field) for field in ("name", "town", "day"))
    merged = visits.merge_vertex(
        "person", {"name": name, "town": town}, {"new": day}, {"seen": day}
    )
    assert to_multiset(
        merged.project(name="name", town="town", new="new", seen="seen").to_frame()
    ) == to_multiset(
        [("Ann", "Ely", None, "1")] * 2
        + [("Ann", "Rye", "2", "4")] * 3
        + [("Cy", "Ely", "5", None)]
    )
    added, removed = diff_graph_elements(store, store.apply(merged))
    assert added["vertex", None, "person", None, None, None] == 2
    assert removed == to_multiset(
        [("vertex_property", "twin", "seen", '"never"', None, None)]
    )


@parametrize_edge_modes
def test_merge_edge_upserts_without_duplicates(spark, tmp_path, config):
    store = create_people_store(spark, tmp_path, config)
    ann = TraversalSource(store.graph(config)).V("ann").as_("ann")
    targets = ann.to_vertex("bob", "ann", "ann")
    merged = targets.merge_edge(
        "knows", "ann", on_create={"new": "yes"}, on_match={"since": "now"}
    )
    assert to_multiset(merged.in_v().to_frame()) == to_multiset(
        [("bob",), ("ann",), ("ann",)]
    )
    assert diff_graph_elements(store, store.apply(merged), config) == (
        to_multiset(
            [
                ("edge", "ann", "knows", "ann", None, None),
                ("edge_property", "ann", "knows", "ann", "new", '"yes"'),
                ("edge_property", "ann", "knows", "ann", "since", '"now"'),
                ("edge_property", "ann", "knows", "bob", "since", '"now"'),
            ]
        ),
        to_multiset(
            [("edge_property", "ann", "knows", "bob", "since", '"2020"^^<xsd:int>')]
        ),
    )


def test_group_by_value_reuses_existing_groups_and_is_idempotent(spark, tmp_path):
    store = create_residents_store(spark, tmp_path)
    plan = GroupingPlan("town", "town", "lives_in")
    grouped_store = group_by_value(store, MULTI, plan)
    assert diff_graph_elements(store, grouped_store)[0] == to_multiset(
        [
            ("vertex", None, "town", None, None, None),
            ("vertex_property", None, "name", '"Ely"', None, None),
            ("edge", "ann", "lives_in", None, None, None),
            ("edge", "twin", "lives_in", None, None, None),
            ("edge", "bob", "lives_in", "rye", None, None),
        ]
    )
    assert (
        group_by_value(grouped_store, MULTI, plan)
        .changes_since(grouped_store)
        .isEmpty()
    )


def test_merge_vertex_rejects_updates_to_match_keys(spark, tmp_path):
    traversal = TraversalSource(
        create_residents_store(spark, tmp_path).graph(MULTI)
    ).inject(0)
    with pytest.raises(ValueError, match="keys to match"):
        traversal.merge_vertex("person", {"name": "Ann"}, on_match={"name": "Anne"})
