"""Loads and exports: round trips, folders of files, and what goes to quarantine."""

import datetime
import json

import pytest

from quadweave import GraphConfig, Namespaces, TableGraph
from quadweave.jobs import edit, export
from quadweave.operators import scans
from quadweave.queries.deployment import (
    CATALOG,
    MAIN,
    stored_graph,
    create_working_store,
)
from quadweave.sources.adjacency import count_adjacency, format_adjacency
from tests.support.rows import to_multiset
from tests.support.scenarios import pair

CONFIG = GraphConfig(
    "g", namespaces=Namespaces(vertex_id="http://x/id/", edge_label="http://x/e#")
)


def content(store, config=CONFIG):
    return to_multiset(scans.graph_content(store.graph(config)))


def rows(kind, *cells):
    return [(kind, *row, *[None] * (5 - len(row))) for row in cells]


def test_a_hub_is_exported_in_short_lines(spark, data_dir):
    graph = stored_graph(spark, f"{data_dir}/sf0.001")
    lines = format_adjacency(graph, elements_per_line=10)
    vertices = [json.loads(row.line) for row in lines.collect()]
    assert (
        max(len(vertex["edges"]) + len(vertex["properties"]) for vertex in vertices)
        < 30
    )
    assert to_multiset(count_adjacency(lines)) == to_multiset(
        count_adjacency(format_adjacency(graph))
    )


def test_converting_there_and_back_keeps_the_edges(spark, odd_dir, tmp_path):
    catalog = stored_graph(spark, odd_dir, CATALOG)
    as_multi = GraphConfig("m", namespaces=CATALOG.namespaces)
    multi = export.convert_to_multi(catalog, "m", f"{tmp_path}/multi").store
    assert content(multi, as_multi) == to_multiset(scans.graph_content(catalog))
    simple = export.convert_to_simple(
        multi.graph(as_multi), CATALOG.graph, f"{tmp_path}/simple"
    )
    assert to_multiset(simple.store.graph(CATALOG).edges) == to_multiset(catalog.edges)


def test_a_second_upsert_finds_nothing_to_do(spark, odd_dir):
    source = TableGraph.read(spark, odd_dir)
    once, _ = edit.upsert_vertices(create_working_store(spark, odd_dir), MAIN, source)
    twice, report = edit.upsert_vertices(once, MAIN, source)
    assert {row.action for row in report.collect()} == {"unchanged"}
    assert twice.changes_since(once).count() == 0
