"""Tests for traversals that continue after a write step."""

import pytest

from quadweave import GraphConfig, QuadStore, TraversalSource
from quadweave.jobs import edit
from quadweave.jobs.reification import Reification, reify_edges
from quadweave.traversal import Named
from tests.support.model import ModelGraph
from tests.support.rows import to_multiset, make_store
from tests.support.scenarios import make_call, pair

MULTI = GraphConfig("g")
SIMPLE = GraphConfig("g", multi_edge=False)
parametrize_edge_modes = pytest.mark.parametrize(
    "config", [MULTI, SIMPLE], ids=["multi", "simple"]
)


def create_people_store(spark, base_dir, config=MULTI):
    """Create a store with "knows" edges from ann to bob and cy."""
    model = ModelGraph([], config)
    edge_properties = [pair("since", "2020", "int")]
    names = ("ann", "bob", "cy")
    calls = [
        ("add_vertex", {"vertex_id": name, "element_label": "person"}) for name in names
    ]
    edge_fields = {"vertex_id": "ann", "element_label": "knows"}
    calls.append(
        ("add_edge", {**edge_fields, "target_id": "bob", "attached": edge_properties})
    )
    calls.append(("add_edge", {**edge_fields, "target_id": "cy"}))
    model.run(
        [make_call(seq, op, "g", **fields) for seq, (op, fields) in enumerate(calls)]
    )
    return make_store(spark, base_dir / "store", model.triples, "g")


def diff_graph_elements(before, after, config=MULTI):
    """Return (added, removed) elements per the reference model, with generated vertex IDs as None."""

    def get_elements(store):
        model = ModelGraph(to_multiset(store.triples("g")), config)
        model.minted = {s for s, _, _ in model.triples if s.startswith("<urn:uuid:")}
        return model.content()

    old = get_elements(before)
    new = get_elements(after)
    return new - old, old - new


@parametrize_edge_modes
def test_chain_creates_vertex_edge_and_meta_property_in_one_commit(
    spark, tmp_path, config
):
    store = create_people_store(spark, tmp_path, config)
    chain = [
        ["new_vertex", "pet"],
        ["as", "pet"],
        ["add_property", "name", "Rex", "list"],
        ["set_property", "given", 2024],
        ["to_vertex", "bob", "nobody"],
        ["add_edge", "keeps", {"target": "pet"}],
        ["set_property", "hours", {"steps": [["out_v"], ["both_e"], ["count"]]}],
        ["out_v"],
        ["out", "keeps"],
        ["properties", "name"],
        ["value_map"],
    ]
    result_df = edit.run_chain(store, config, chain, str(tmp_path / "result")).table(
        "result"
    )
    assert result_df.collect() == [({"given": [2024]},)]

    updated_store = QuadStore.open(spark, store.snapshot.location)
    assert updated_store.version == store.version + 1
    assert diff_graph_elements(store, updated_store, config) == (
        to_multiset(
            [
                ("vertex", None, "pet", None, None, None),
                ("vertex_property", None, "name", '"Rex"', None, None),
                ("meta_property", None, "name", '"Rex"', "given", '"2024"^^<xsd:int>'),
                ("edge", "bob", "keeps", None, None, None),
                ("edge_property", "bob", "keeps", None, "hours", '"2"^^<xsd:long>'),
            ]
        ),
        to_multiset([]),
    )


def test_duplicate_traversers_create_distinct_vertices_isolated_from_source(
    spark, tmp_path
):
    g = TraversalSource(create_people_store(spark, tmp_path).graph(MULTI))
    notes = (
        g.V().in_("knows").as_("about").new_vertex("note", {"about": Named("about")})
    )
    assert to_multiset(notes.dedup().values("about").to_frame()) == to_multiset(
        [("ann",)] * 2
    )
    assert g.labelled("note").to_frame().isEmpty()


def test_later_steps_exclude_dropped_elements(spark, tmp_path):
    store = create_people_store(spark, tmp_path)
    friends = TraversalSource(store.graph(MULTI)).V("ann").as_("ann").out()
    after_drop = friends.side_effect(lambda t: t.has_id("cy").drop())
    assert to_multiset(
        after_drop.select("ann").dedup().out().to_frame()
    ) == to_multiset([("bob",)])
    new_edges = after_drop.add_edge("likes", target="ann")
    assert to_multiset(new_edges.out_v().to_frame()) == to_multiset([("bob",)])
    added, removed = diff_graph_elements(store, store.apply(new_edges.drop()))
    assert not added
    assert {row[:3] for row in removed} == {
        ("vertex", "cy", "person"),
        ("edge", "ann", "knows"),
    }


def test_coalesce_upserts_vertices_and_sort_order_determines_last_write(
    spark, tmp_path
):
    g = TraversalSource(create_people_store(spark, tmp_path).graph(MULTI))
    names = g.inject("bob", "dee", "dee")
    upserted = names.coalesce(lambda t: t.to_vertex(), lambda t: t.add_vertex("guest"))
    assert to_multiset(upserted.label().to_frame()) == to_multiset(
        [("person",), ("guest",), ("guest",)]
    )
    ordered = upserted.as_("guest").order(descending=True).to_vertex("ann")
    updated = ordered.set_property("last", Named("guest"), "single")
    assert updated.dedup().values("last").to_frame().collect() == [("bob",)]


def test_collection_properties_round_trip_with_declared_types(spark, tmp_path):
    value_types = {"friends": "array<string>", "years": "map<string, array<int>>"}
    g = TraversalSource(
        create_people_store(spark, tmp_path).graph(
            GraphConfig("g", value_types=value_types)
        )
    )
    properties = {
        "friends": lambda t: t.out().order(descending=True).fold(),
        "years": lambda t: t.out_e().has("since").value_map(),
    }
    projected = (
        g.V("ann")
        .new_vertex("card", properties)
        .project(friends="friends", years="years")
    )
    assert projected.to_frame().collect() == [(["cy", "bob"], {"since": [2020]})]


def test_rejects_write_in_filter_and_apply_without_writes(spark, tmp_path):
    g = TraversalSource(create_people_store(spark, tmp_path).graph(MULTI))
    with pytest.raises(ValueError, match="cannot write"):
        g.V().where(lambda t: t.new_vertex())
    with pytest.raises(ValueError, match="no step that writes"):
        QuadStore.open(spark, str(tmp_path / "store")).apply(g.V())


def test_reify_edges_creates_vertices_and_is_idempotent(spark, tmp_path):
    store = create_people_store(spark, tmp_path)
    plan = Reification("knows", "bond", "has", "with", "origin", "bonds")
    updated_store, report_df = reify_edges(store, MULTI, plan)
    ann, bob, cy = (f"<graph:vertexId:{name}>" for name in ("ann", "bob", "cy"))
    since_property = "<graph:vertexProperty:since>", '"2020"^^<xsd:int>'
    assert (
        updated_store.version == store.version + 1
        and report_df.select("vertex").distinct().count() == 2
    )
    assert to_multiset(report_df.drop("vertex", "moved_from")) == to_multiset(
        [(ann, bob, *since_property, 2), (ann, cy, None, None, 2)]
    )
    assert {row[2] for row in diff_graph_elements(store, updated_store)[1]} == {"knows"}
    rerun_store, report_df = reify_edges(updated_store, MULTI, plan)
    assert report_df.isEmpty() and rerun_store.changes_since(updated_store).isEmpty()
