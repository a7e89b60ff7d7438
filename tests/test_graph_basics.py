"""The everyday reads and writes of a stored graph, one small case at a time."""

import itertools

import pytest

from quadweave import GraphConfig, StoredGraph
from quadweave.graphs import extracts, stored
from quadweave.jobs import edit
from quadweave.operators import scans
from quadweave.plans.scratch import GrowingTable
from quadweave.queries.deployment import MAIN, stored_graph, create_working_store
from quadweave.sources.tables import read_table
from tests.support.model import get_committed_calls, get_graph_triples
from tests.support.odd_tables import TENANT
from tests.support.rows import to_multiset, make_df
from tests.support.scenarios import pair


def test_a_variable_without_a_single_answer_is_an_error(spark, odd_dir):
    with pytest.raises(ValueError, match="several"):
        stored_graph(spark, odd_dir, GraphConfig(TENANT)).variable("source")


def content(graph):
    return to_multiset(scans.graph_content(graph))


def test_a_large_schema_is_joined_with_the_same_result(spark, odd_dir, monkeypatch):
    inlined = stored_graph(spark, odd_dir)
    expected = content(inlined)
    monkeypatch.setattr(stored, "MAX_INLINED_DECLARATIONS", 3)
    assert content(StoredGraph(inlined.triples, MAIN)) == expected


def test_graph_and_predicates_are_filtered_in_the_scan(spark, odd_dir, capsys):
    stored_graph(spark, odd_dir).edges_labelled("owns").explain("formatted")
    pushed = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert pushed and all(
        f"EqualTo(g,{MAIN.graph})" in line and "EqualTo(p," in line for line in pushed
    )
    assert any("EqualTo(p,graph:edgeLabel:owns)" in line for line in pushed)


def test_a_small_batch_picks_its_triples_before_any_shuffle(
    spark, odd_dir, monkeypatch, capsys
):
    graph = stored_graph(spark, odd_dir)
    add = GrowingTable.add
    monkeypatch.setattr(
        GrowingTable, "add", lambda table, part: part.explain() or add(table, part)
    )
    named = make_df(spark, [("<graph:vertexId:a>",)], "term string")
    extracts.extract_write_scope(graph, named)
    extracts.FilteredGraph(graph, named.toDF("id")).edge_starts.explain()
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert [plan.index("Exchange hash") < plan.index("LeftSemi") for plan in plans] == [
        True
    ] * 4


def test_purging_changes_nothing_that_readers_see(spark, odd_dir):
    store = create_working_store(spark, odd_dir)
    purged, deleted = edit.purge_orphans(store, MAIN)
    assert deleted.count() and content(purged.graph(MAIN)) == content(store.graph(MAIN))
