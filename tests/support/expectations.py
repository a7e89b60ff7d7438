"""Assertions for queries whose expected results are not defined in SQL. Each takes (rows, folder)."""

import base64
import datetime
import decimal
import json
import math
import random
import re
import struct
from collections import Counter, defaultdict

import pytest

from quadweave.queries.deployment import CATALOG, LIB, MAIN
from tests.support import brute_force, model
from tests.support.brute_force import ReferenceTableGraph
from tests.support.model import ModelGraph, is_valid_name, format_quoted_triple
from tests.support.rows import to_multiset, read_records
from tests.support.scenarios import make_call, pair


def _stored(folder, config=MAIN):
    return ModelGraph(
        model.get_graph_triples(read_records(folder, "quads"), config.graph), config
    )


def _replay_calls(folder, *ops):
    graph = _stored(folder)
    calls = model.get_committed_calls(
        read_records(folder, "mutations"), MAIN.graph, *ops
    )
    return graph, list(zip(calls, graph.run(calls)))


def _group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def apply_mutation_log(rows, folder):
    assert to_multiset(rows) == _replay_calls(folder)[0].content()


stream_mutation_log = apply_mutation_log


def apply_mutation_log_simple(rows, folder):
    graph = _stored(folder, CATALOG)
    before = graph.triples
    graph.run(
        model.get_committed_calls(
            read_records(folder, "catalog_mutations"), CATALOG.graph
        )
    )

    def mask_generated_uuid(match):
        return "<urn:uuid:fresh>" if match[0] in graph.minted else match[0]

    changes = {"insert": graph.triples - before, "delete": before - graph.triples}
    assert to_multiset(rows) == to_multiset(
        (
            change,
            *[
                re.sub("<urn:uuid:[^<>]*>", mask_generated_uuid, term)
                for term in (s, f"<{p}>", o)
            ],
        )
        for change, triples in changes.items()
        for s, p, o in triples
    )


def diff_store_versions(rows, folder):
    def read_quads(table):
        graphs = _group_rows(read_records(folder, table), "g")
        return {
            (g, s, f"<{p}>", o)
            for g in graphs
            for s, p, o in model.get_graph_triples(graphs[g], g)
        }

    old = read_quads("quads")
    new = read_quads("quads_later")
    assert to_multiset(rows) == to_multiset(
        (q[0], "insert" if q in new else "delete", *q[1:]) for q in old ^ new
    )


def materialize_inferred_triples(rows, folder):
    before = closure = _stored(folder, CATALOG).triples
    while True:
        graph = ModelGraph(closure, CATALOG)

        def get_parents(term, predicate):
            return [
                o
                for o in graph.objects(term, predicate)
                if re.match("<(?!<|graph:)", o)
            ]

        type_triples = [triple for triple in closure if triple[1] == "rdf:type"]
        inferred = {
            (s, p, parent)
            for s, p, o in type_triples
            for parent in get_parents(o, "rdfs:subClassOf")
        }
        for s, p, o in closure:
            inferred |= {
                (s, parent[1:-1], o)
                for parent in get_parents(f"<{p}>", "rdfs:subPropertyOf")
            }
        if inferred <= closure:
            break
        closure = closure | inferred

    def is_visible(s, p, o):
        return bool(graph.targets(s, p, o)) or (
            p == "rdf:type" and o in graph.labels(s)
        )

    assert to_multiset(rows) == to_multiset(
        (s, f"<{p}>", o, is_visible(s, p, o)) for s, p, o in closure - before
    )


def add_vertices(rows, folder):
    graph, results = _replay_calls(folder, "add_vertex")
    assert to_multiset(rows) == to_multiset(
        (
            call["seq"],
            status,
            None if call["vertex_id"] is None else vertex[1:-1],
            call["element_label"] or "vertex",
            sum(len(graph.values(*triple)) for triple in graph.about(vertex)),
        )
        for call, (vertex, status) in results
    )


def add_edges(rows, folder):
    graph, results = _replay_calls(folder, "add_edge")
    parallel_counts = Counter(
        (s, p, target) for s, p, o in graph.triples for target in graph.targets(s, p, o)
    )

    def summarize_edge(edge):
        if edge is None:
            return None, None, None
        edge_key = (*edge[:2], *graph.targets(*edge))
        return (
            format_quoted_triple(*edge)[:-39],
            len(graph.about(format_quoted_triple(*edge))),
            parallel_counts[edge_key],
        )

    expected = [
        (call["seq"], status, *summarize_edge(edge)) for call, (edge, status) in results
    ]
    assert to_multiset(
        (*r[:2], r.edge_id and r.edge_id[:-39], *r[3:]) for r in rows
    ) == to_multiset(expected)
    node_uuids = [row.edge_id[-39:-3] for row in rows if row.edge_id]
    assert len(set(node_uuids)) == len(node_uuids) and all(
        map(model.UUID.fullmatch, node_uuids)
    )


def write_vertex_properties(rows, folder):
    graph, results = _replay_calls(folder, "set_vertex_property")
    assert to_multiset(rows) == to_multiset(
        (
            graph.vertex_id(s),
            model.decode(f"<{p}>", "any"),
            value,
            value != o,
            key and model.decode(f"<{key}>", "any"),
            meta_value,
        )
        for s, p in {triple[:2] for _, triple in results if triple}
        for o in graph.objects(s, p)
        for value in graph.values(s, p, o)
        for _, key, meta_value in graph.about(
            format_quoted_triple(s, p, o), "metaProperty"
        )
        or [[None] * 3]
    )


def convert_simple_to_multi(rows, folder):
    graph = _stored(folder, CATALOG)
    edges = [triple for triple in graph.triples if graph.targets(*triple)]
    expected = [
        (
            format_quoted_triple(s, p, o),
            f"<<{s} <{p}> <urn:uuid:",
            len(graph.about(format_quoted_triple(s, p, o))),
        )
        for s, p, o in edges
    ]
    assert to_multiset(
        (old_id, new_id[:-39], count) for old_id, new_id, count in rows
    ) == to_multiset(expected)
    assert len({row.new_edge_id[-39:] for row in rows}) == len(rows)


def citation_page_rank(rows, folder):
    graph = _stored(folder, CATALOG)
    works = {s for s, _, _ in graph.triples if f"<{LIB}Work>" in graph.labels(s)}
    citations = {
        (s, o) for s, p, o in graph.triples if p == f"{LIB}cites" and {s, o} <= works
    }
    assert len(rows) == len(works)
    assert dict(rows) == pytest.approx(
        brute_force.compute_page_ranks(works, citations), rel=1e-10
    )


def _parse_adjacency_calls(text):
    """Parse one JSON line into write calls. Raise ValueError if the line is invalid."""

    def get_field(record, name, *types, required=True):
        value = record.get(name) if isinstance(record, dict) else NotImplemented
        if type(value) not in types and (required or value is not None):
            raise ValueError(name)
        if name in ("label", "key") and value is not None and not is_valid_name(value):
            raise ValueError(name)
        return value

    def get_list(record, name):
        return get_field(record, name, list, required=False) or []

    def parse_property(item):
        value_type = get_field(item, "type", str, required=False)
        return pair(
            get_field(item, "key", str), get_field(item, "value", str), value_type
        )

    vertex = json.loads(text or "")
    vertex_fields = {"vertex_id": str(get_field(vertex, "id", str, int))}
    yield "add_vertex", vertex_fields | {
        "element_label": get_field(vertex, "label", str, required=False)
    }
    for item in get_list(vertex, "properties"):
        cardinality = "list" if get_field(item, "list", bool, required=False) else "set"
        meta = [parse_property(entry) for entry in get_list(item, "meta")]
        yield "set_vertex_property", vertex_fields | parse_property(item) | {
            "card": cardinality,
            "attached": meta,
        }
    for item in get_list(vertex, "edges"):
        edge = {"element_label": get_field(item, "label", str)}
        edge["attached"] = [
            parse_property(entry) for entry in get_list(item, "properties")
        ]
        yield "add_edge", vertex_fields | edge | {
            "target_id": str(get_field(item, "to", str, int))
        }


def load_adjacency_json(rows, folder):
    writes = []
    for line in sorted(
        read_records(folder, "adjacency_lines"), key=lambda row: row["line_id"]
    ):
        try:
            writes += list(_parse_adjacency_calls(line["line"]))
        except ValueError:
            continue
    # Write vertices first so edge endpoints exist, and list entries last so no write deletes them.
    writes.sort(
        key=lambda write: (write[0] != "add_vertex", write[1].get("card") == "list")
    )
    graph = ModelGraph()
    graph.run([make_call(seq, op, **fields) for seq, (op, fields) in enumerate(writes)])
    assert to_multiset(rows) == graph.content()


def double_text(number):
    if not math.isfinite(number):
        return {"nan": "NaN", "inf": "INF", "-inf": "-INF"}[repr(number)]
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    mantissa, exponent = f"{decimal.Decimal(repr(number)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def encode_typed_values(rows, folder):
    def encode_vector(vector):
        if all(x is not None and not math.isnan(x) for x in vector):
            return base64.b64encode(struct.pack(f">{len(vector)}f", *vector)).decode()
        return None

    columns = {
        "weight": ("double", double_text),
        "created_at": (
            "dateTime",
            lambda timestamp: timestamp.isoformat(timespec="microseconds") + "Z",
        ),
        "channel": ("string", str),
        "label": ("int", str),
        "embedding": ("base64Binary", encode_vector),
    }
    cells = {
        (
            row.get("edge_id", row.get("vec_id")),
            name,
            f"xsd:{datatype}",
            serialize(row[name]),
        )
        for row in read_records(folder, "graph_edges")
        + read_records(folder, "embeddings")
        for name, (datatype, serialize) in columns.items()
        if row.get(name) is not None
    }
    assert to_multiset(rows) == to_multiset(
        cell for cell in cells if cell[-1] is not None
    )


def approx_store_statistics(rows, folder):
    quads = _group_rows(read_records(folder, "quads"), "p")
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (p, len(group)) for p, group in quads.items()
    )
    for p, _, subject_estimate, object_estimate in rows:
        distinct_subjects = {model.term(q["s"], q["s_kind"]) for q in quads[p]}
        distinct_objects = {
            model.term(q["o"], q["o_kind"], q["o_dt"], q["o_lang"]) for q in quads[p]
        }
        assert subject_estimate == pytest.approx(
            len(distinct_subjects), rel=0.05, abs=2
        )
        assert object_estimate == pytest.approx(len(distinct_objects), rel=0.05, abs=2)


def approx_hub_resources(rows, folder):
    quads = read_records(folder, "quads")
    iri_counts = Counter(
        q[column] for q in quads for column in "so" if q[f"{column}_kind"] == "iri"
    )
    total = iri_counts.total()
    assert to_multiset(rows) == to_multiset(
        item for item in iri_counts.items() if item[1] * 1000 >= total
    )


def sample_neighbours(rows, folder):
    edges = _group_rows(ReferenceTableGraph(folder).edges.values(), "src")
    samples, positions = _group_rows(rows, "src"), []
    assert samples.keys() == edges.keys()
    for src, sample in samples.items():
        out_edges = sorted((edge["edge_id"], edge["dst"]) for edge in edges[src])
        ranks = {out_edges.index((row.edge_id, row.dst)) for row in sample}
        assert sorted(row.slot for row in sample) == list(
            range(1, min(5, len(out_edges)) + 1)
        )
        assert len(ranks) == len(sample) and {row.out_degree for row in sample} == {
            len(out_edges)
        }
        positions += [
            (rank + 0.5) / len(out_edges) for rank in ranks if len(out_edges) > 5
        ]
    assert abs(sum(positions) / len(positions) - 0.5) <= 2 / math.sqrt(len(positions))


def shortest_paths(rows, folder):
    def get_edge_cost(weight):
        return weight if weight is not None and 0 <= weight < math.inf else 1.0

    graph = ReferenceTableGraph(folder)
    weighted_edges = [
        (edge["src"], edge["dst"], get_edge_cost(edge["weight"]))
        for edge in graph.rows("follows")
    ]
    costs = brute_force.shortest_distances_to("person-0", weighted_edges)
    hops = brute_force.hop_counts_to("person-0", graph.links("follows"))
    assert to_multiset(rows) == to_multiset(
        (vertex, hops[vertex], float(costs[vertex])) for vertex in hops
    )


def connected_components(rows, folder):
    assert to_multiset(rows) == to_multiset(
        brute_force.find_components(ReferenceTableGraph(folder).friends())
    )


def neighbour_vote_communities(rows, folder):
    assert to_multiset(rows) == to_multiset(
        brute_force.propagate_labels(ReferenceTableGraph(folder).friends(), 10)
    )


def approx_reach(rows, folder):
    graph = ReferenceTableGraph(folder)
    in_neighbours = defaultdict(set)
    for src, dst in graph.links("follows"):
        in_neighbours[dst].add(src)
    assert sorted(row.vertex_id for row in rows) == sorted(graph.labelled("person"))
    for person, follower_count, estimate in rows:
        reached = {person}
        for _ in range(4):
            reached = reached.union(*(in_neighbours[vertex] for vertex in reached))
        assert follower_count == len(in_neighbours[person] - {person})
        assert estimate == pytest.approx(len(reached), rel=0.1, abs=1)


def approx_similar_vertices(rows, folder):
    graph = ReferenceTableGraph(folder)
    packages = graph.labelled("package")
    stars = [link for link in graph.links("stars") if link[1] in packages]
    assert to_multiset(rows) == to_multiset(brute_force.similar_targets(stars, 0.2, 2))


def classify_bot_accounts(rows, folder):
    labelled_reviews = [
        row
        for row in read_records(folder, "account_reviews")
        if row["is_bot"] is not None
    ]
    labels = {row["vertex_id"]: row["is_bot"] for row in labelled_reviews}
    cutoff = datetime.datetime(2026, 1, 11)
    splits = {
        r["vertex_id"]: "train" if r["reviewed_at"] < cutoff else "test"
        for r in labelled_reviews
    }
    people = ReferenceTableGraph(folder).labelled("person")
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (p, splits.get(p, "unlabelled")) for p in people
    )
    assert all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.split == "test"]
    bot_scores, non_bot_scores = (
        [r.score for r in held_out if labels[r.vertex_id] is is_bot]
        for is_bot in (True, False)
    )
    if min(len(bot_scores), len(non_bot_scores)) >= 15:
        assert brute_force.roc_auc(bot_scores, non_bot_scores) >= 0.75


def predict_links(rows, folder):
    graph = ReferenceTableGraph(folder)
    cutoff = datetime.datetime(2025, 10, 1)
    dated_edges = [edge for edge in graph.rows("follows") if edge["created_at"]]
    people = graph.labelled("person")
    suggestions = _group_rows(sorted(rows), "person_id")
    train_edges = _group_rows(
        [edge for edge in dated_edges if edge["created_at"] < cutoff], "src"
    )
    assert suggestions.keys() == train_edges.keys() & people
    candidates = {
        p: people - {p} - {edge["dst"] for edge in train_edges[p]} for p in suggestions
    }
    for person, ranked in suggestions.items():
        assert [row.place for row in ranked] == list(
            range(1, min(10, len(candidates[person])) + 1)
        )
        assert len({row.suggested_id for row in ranked} & candidates[person]) == len(
            ranked
        )
        assert [row.score for row in ranked] == sorted(
            (row.score for row in ranked), reverse=True
        )
    held_out = {
        (e["src"], e["dst"])
        for e in dated_edges
        if e["dst"] in candidates.get(e["src"], ())
    }
    if len(held_out) >= 300:
        hits = held_out & {(row.person_id, row.suggested_id) for row in rows}
        assert len(hits) >= 0.25 * len(held_out)


def vertex_embeddings(rows, folder):
    adjacency = {
        vertex: neighbours
        for vertex, neighbours in ReferenceTableGraph(folder).friends().items()
        if neighbours
    }
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (v, dim) for v in adjacency for dim in range(16)
    )
    vectors = {
        v: [r.coordinate for r in group]
        for v, group in _group_rows(sorted(rows), 0).items()
    }

    def dot(a, b):
        return sum(x * y for x, y in zip(vectors[a], vectors[b]))

    assert all(dot(vertex, vertex) == pytest.approx(1) for vertex in adjacency)
    if len(adjacency) >= 1000:
        rng = random.Random(0)
        vertices = sorted(adjacency)
        positive_pairs = rng.sample(
            sorted((a, b) for a in adjacency for b in adjacency[a]), 1000
        )
        random_pairs = [rng.sample(vertices, 2) for _ in range(1000)]
        negative_scores = [dot(a, b) for a, b in random_pairs if b not in adjacency[a]]
        assert (
            brute_force.roc_auc(
                [dot(*edge) for edge in positive_pairs], negative_scores
            )
            >= 0.85
        )


def audit_sample(rows, folder):
    graph = _stored(folder)
    site_devices = defaultdict(set)
    for device, label, node in graph.triples:
        if label == "graph:edgeLabel:hosted_at":
            for site in graph.targets(device, label, node):
                if "<graph:vertexLabel:site>" in graph.labels(site):
                    site_devices[site].add(device)
    to_id = graph.vertex_id
    assert to_multiset(rows) <= to_multiset(
        (to_id(site), to_id(d)) for site in site_devices for d in site_devices[site]
    )
    sample_sizes = Counter(
        to_id(site)
        for site in site_devices
        for _ in range(min(len(site_devices[site]), 2))
    )
    assert Counter(row.site_id for row in rows) == sample_sizes


def refresh_graph_tables(rows, folder):
    def read_elements(table):
        graphs = _group_rows(read_records(folder, table), "g")
        configs = {g: CATALOG if g == CATALOG.graph else MAIN for g in graphs}
        models = {
            g: ModelGraph(model.get_graph_triples(graphs[g], g), configs[g])
            for g in graphs
        }
        return {(g, *element) for g in graphs for element in models[g].elements()}

    old = read_elements("quads")
    new = read_elements("quads_later")
    assert to_multiset(rows) == to_multiset(
        (e[0], "insert" if e in new else "delete", *e[1:]) for e in old ^ new
    )


def reify_author_edges(rows, folder):
    graph = _stored(folder, CATALOG)
    edges = [t for t in graph.triples if t[1] == LIB + "author" and graph.targets(*t)]
    credit_counts = Counter(work for work, _, _ in edges)
    expected = []
    for work, label, author in edges:
        old_id = format_quoted_triple(work, label, author)
        moved_properties = [
            (f"<{p}>", o, old_id) for _, p, o in graph.about(old_id, "edgeProperty")
        ]
        expected += [
            (work, author, *cells, credit_counts[work])
            for cells in moved_properties or [(None,) * 3]
        ]
    assert to_multiset((*row[:2], *row[3:]) for row in rows) == to_multiset(expected)
    edge_by_credit = {row.credit: (row.work, row.author) for row in rows}
    assert len(edge_by_credit) == len({row[:3] for row in rows}) == len(edges)
    assert all(
        model.UUID.fullmatch(credit.removeprefix("<urn:uuid:")[:-1])
        for credit in edge_by_credit
    )


def store_collection_values(rows, folder):
    def to_record(item):
        return (None, *map((item or {}).get, ("prop_key", "value_type", "value_text")))

    items_by_key = {}
    for row in read_records(folder, "embeddings"):
        if row["embedding"] is not None:
            items_by_key["embedding", row["vec_id"]] = [
                (x, None, None, None) for x in row["embedding"]
            ]
    for row in read_records(folder, "lookups"):
        if (keys := row["prop_keys"]) is not None:
            items_by_key["prop_keys", row["request_id"]] = [
                (None, None, None, key) for key in keys
            ]
    for row in read_records(folder, "mutations"):
        if row["attached"] is not None:
            items_by_key["attached", row["seq"]] = records = list(
                map(to_record, row["attached"])
            )
            last_values = {key: text for _, key, _, text in records if key is not None}
            items_by_key["attached_map", row["seq"]] = [
                (None, k, None, last_values[k]) for k in sorted(last_values)
            ]
    expected = [
        (*key, position, len(items), *cells)
        for key, items in items_by_key.items()
        for position, cells in [*enumerate(items, 1)] or [(0, (None,) * 4)]
    ]
    # Compare by repr, which preserves full precision and distinguishes -0.0 from 0.0.
    assert Counter(repr(tuple(row)) for row in rows) == Counter(map(repr, expected))


def serve_selective_reads(rows, folder):
    def count_labels_and_values(graph, request):
        vertex = graph.vertex(request["element_id"])
        names = request["prop_keys"]
        keys = {
            model.encode(n, graph.names.vertex_property)
            for n in names or ()
            if n is not None
        }
        matching_triples = (
            triple for triple in graph.about(vertex) if not names or triple[1] in keys
        )
        return len(graph.labels(vertex)), sum(
            len(graph.values(*triple)) for triple in matching_triples
        )

    graphs = _group_rows(read_records(folder, "quads"), "g")
    sizes = {g: len(model.get_graph_triples(quads, g)) for g, quads in graphs.items()}
    largest_tenant = min(
        (g for g in sizes if "/tenant/" in str(g)), key=lambda g: (-sizes[g], g)
    )
    expected = {
        ("everything", None): sum(sizes.values()),
        ("whole graph", largest_tenant): sizes[largest_tenant],
    }
    for config in (MAIN, CATALOG):
        graph, requests_by_graph = _stored(folder, config), _group_rows(
            read_records(folder, "lookups"), "g"
        )
        requests_by_id = _group_rows(
            _group_rows(requests_by_graph[config.graph], "element_kind")["vertex"],
            "element_id",
        )
        ranked_ids = sorted(
            requests_by_id,
            key=lambda vid: (-len(requests_by_id[vid]), vid is not None, vid),
        )
        for name, batch in {
            "all requested ids": ranked_ids,
            "popular ids": ranked_ids[:20],
        }.items():
            counts = [
                count_labels_and_values(graph, request)
                for vid in batch
                if vid is not None
                for request in requests_by_id[vid]
            ]
            expected[f"labels of {name}", config.graph] = sum(
                labels for labels, _ in counts
            )
            expected[f"properties of {name}", config.graph] = sum(
                values for _, values in counts
            )
    assert {(row.read, row.g): row.rows for row in rows} == expected
    assert all(row.share_scanned < 0.5 for row in rows if row.read == "whole graph")
