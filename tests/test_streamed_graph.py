"""Test the streaming projection of triples into graph elements against the batch projection."""

import itertools
import random
import uuid

import pyarrow.parquet as pq
import pytest

from quadweave import GraphConfig, TraversalSource
from quadweave.graphs.stored import StoredGraph
from quadweave.operators import scans
from quadweave.plans.scratch import materialize
from quadweave.sources.quads import assign_graph, encode_quads
from quadweave.streaming.elements import SaltFactors, StreamedGraph, project_graph
from quadweave.streaming.feeds import await_any_and_stop_all, read_file_stream
from tests.support.metering import rows_read
from tests.support.rows import to_multiset, make_triples_df
from tests.support.tangles import (
    NEXT,
    SIZE,
    TRIPLES,
    VERTEX,
    node,
    format_quoted_triple,
)

MULTI = GraphConfig("g")
SIMPLE = GraphConfig("g", multi_edge=False)


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "elements")


@pytest.fixture
def land(spark, tmp_path, settings):
    """Provide a function that writes triples as one file and returns a stream over all files."""
    file_counter = itertools.count()
    folder = tmp_path / "feed"
    folder.mkdir()
    settings({"spark.sql.shuffle.partitions": "2"})

    def write_triples(triples, graph="g"):
        quads_df = encode_quads(assign_graph(make_triples_df(spark, triples), graph))
        # Spark ignores "_"-prefixed files; write then rename so streams never see a partial file.
        pq.write_table(quads_df.toArrow(), folder / "_landing")
        (folder / "_landing").rename(folder / f"{next(file_counter)}.parquet")
        return read_file_stream(spark, str(folder), "quads")

    return write_triples


@pytest.mark.parametrize(
    "config, edges", [(MULTI, 4), (SIMPLE, 3)], ids=["multi", "simple"]
)
def test_streamed_graph_matches_batch_after_each_restart(
    spark, land, location, config, edges
):
    shuffled_triples = random.Random(edges).sample(TRIPLES * 2, 2 * len(TRIPLES))
    land([("<graph:vertexId:ghost>", "rdf:type", VERTEX)], "another graph")
    for start, end in itertools.pairwise([0, len(TRIPLES), len(shuffled_triples)]):
        project_graph(
            land(shuffled_triples[start:end]),
            location,
            config,
            salts=SaltFactors(5, 3, 2),
        )
        graph = StreamedGraph(spark, location, config)
        batch_graph = StoredGraph(
            materialize(make_triples_df(spark, shuffled_triples[:end])), config
        )
        expected = to_multiset(scans.elements_by_id(scans.element_tables(batch_graph)))
        assert to_multiset(scans.elements_by_id(graph.element_tables())) == expected

    assert to_multiset(scans.element_counts(graph)) == to_multiset(
        [
            ("vertex", "thing", 4),
            ("vertex", "other", 1),
            ("edge", "next", edges),
            ("vertex_property", "size", 11),
            ("edge_property", "note", 1),
            ("meta_property", "note", 2),
        ]
    )
    sources = TraversalSource(graph).V("b").in_().to_frame()
    assert to_multiset(sources) == to_multiset(
        zip("aab" if config.multi_edge else "bc")
    )


def test_micro_batch_with_random_keys_does_not_rescan_history(
    spark, land, location, tmp_path
):
    def generate_triples(indices):
        for index in indices:
            vertex, edge = (
                node(uuid.uuid5(uuid.NAMESPACE_OID, f"{k}{index}")) for k in "ve"
            )
            yield from [(vertex, "rdf:type", VERTEX), (vertex, SIZE, f'"{index}"')]
            yield from [(vertex, NEXT, edge), (edge, "rdfs:seeAlso", vertex)]
            yield format_quoted_triple(vertex, NEXT, edge), "k:note", '"loop"'

    declarations = [triple for triple in TRIPLES if triple[1].startswith("rdfs:sub")]
    project_graph(
        land([*declarations, *generate_triples(range(2000))]), location, MULTI
    )
    stream_df = land([*declarations, *generate_triples(range(1995, 2005))])
    with rows_read(spark, tmp_path) as read_counts:
        project_graph(stream_df, location, MULTI)
    counts = scans.element_counts(StreamedGraph(spark, location, MULTI))
    assert (
        to_multiset(counts.select("n")) == {(2005,): 4}
        and 0 < read_counts.total() < 500
    )


def test_chained_streaming_queries_propagate_data_and_stop_together(
    spark, land, location
):
    def process_and_count_edges():
        for query in queries:
            query.processAllAvailable()
        return StreamedGraph(spark, location, MULTI).edges.count()

    queries = project_graph(land([]), location, MULTI, interval="200 milliseconds")
    try:
        assert process_and_count_edges() == 0
        land(TRIPLES)
        assert process_and_count_edges() == 4
    finally:
        queries[2].stop()
        await_any_and_stop_all(queries)
    assert not any(query.isActive for query in queries)


def count_state_updates(query):
    """Return the number of state store rows updated by a finished streaming query."""
    operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    return sum(op.numRowsUpdated for op in operators)


def test_only_one_stage_keeps_vertex_state(spark, land, location):
    declarations = [triple for triple in TRIPLES if triple[1].startswith("rdfs:sub")]
    type_triples = [(f"<v:{n}>", "rdf:type", VERTEX) for n in range(1000)]
    edge_triples = [("<v:0>", NEXT, "<n:0>"), ("<n:0>", "rdfs:seeAlso", "<v:1>")]
    edge_triples += [("<v:0>", NEXT, "<n:1>"), ("<n:1>", "rdfs:seeAlso", "<v:unknown>")]
    stream_df = land(declarations + type_triples + edge_triples)
    roles_query, _, completed_query, _ = project_graph(
        stream_df, location, MULTI, salts=SaltFactors(5, 3, 2)
    )
    assert to_multiset(StreamedGraph(spark, location, MULTI).edges.select("dst")) == {
        ("<v:1>",): 1
    }
    assert (
        count_state_updates(roles_query) < 1200
        and count_state_updates(completed_query) < 20
    )
