"""Tests for SimHash near-duplicate clustering against a brute-force all-pairs comparison."""

import itertools
import random

import pytest
import xxhash

from quadweave.llm.components import find_connected_components
from quadweave.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    group_fingerprints,
)
from tests.llm.corpora import (
    ascii_lower,
    make_docs_df,
    make_edge_case_rows,
    prose,
    split_on_whitespace,
)
from tests.support.rows import to_multiset, make_df


def signed(number):
    return number - (number >> 63 << 64)


def reference_fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def classes(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def cluster_by_hamming_distance(nodes, radius):
    pairs = itertools.combinations(set(nodes), 2)
    return classes(
        nodes, ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius)
    )


def partition(rows):
    groups = {}
    for node, component in rows:
        groups.setdefault(component, set()).add(node)
    return set(map(frozenset, groups.values()))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    rows = make_edge_case_rows(long_words=5000)
    for group in range(8):
        words = prose(rng, 400).split()
        for variant in range(8):
            rows.append((100 - 10 * group - variant, " ".join(words).title()))
            words[rng.randrange(400)] = "edit"
    return [*rows, (None, rows[-1][1]), (500, rows[-1][1].upper())]


def test_fingerprints_and_components_match_brute_force(spark, corpus):
    fingerprints = [reference_fingerprint(text) for _, text in corpus]
    clusters = cluster_by_hamming_distance(fingerprints, 4)
    ids = [doc_id for doc_id, _ in corpus]
    assert len(set(clusters.values())) < len(clusters)

    def get_component_id(fingerprint):
        members = [
            i
            for i, other in zip(ids, fingerprints)
            if other in clusters[fingerprint] and i is not None
        ]
        return min(members, default=None)

    expected = [
        (doc_id, fp, get_component_id(fp)) for doc_id, fp in zip(ids, fingerprints)
    ]
    assert to_multiset(
        find_near_duplicates(make_docs_df(spark, corpus))
    ) == to_multiset(expected)

    docs_df = make_docs_df(spark, corpus)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = [
        (row.doc_id, clusters[reference_fingerprint(row.text)])
        for row in deduplicated_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        {(get_component_id(fp), clusters[fp]) for fp in fingerprints}
    )


@pytest.mark.parametrize("radius", [0, 3, 4])
def test_clustering_is_exact_at_hamming_radius_boundary(spark, radius):
    rng = random.Random(radius)
    nodes = [0, 2**63, 2**64 - 1]
    for cluster_size, bit_flips in [(2, radius), (2, radius + 1)] * 100 + [(300, 4)]:
        nodes.append(centre := rng.getrandbits(64))
        for _ in range(cluster_size - 1):
            nodes.append(
                centre ^ sum(1 << bit for bit in rng.sample(range(64), bit_flips))
            )
    nodes = list(map(signed, nodes))
    components_df = group_fingerprints(
        make_df(spark, zip(nodes), "node bigint"), radius
    )
    expected = set(cluster_by_hamming_distance(nodes, radius).values())
    assert partition(components_df.select("node", "component").collect()) == expected


def test_connected_components_merge_long_chains_across_blocks(spark):
    rng = random.Random(1)
    nodes = [signed(rng.getrandbits(64)) for _ in range(300)]
    edges = [edge for edge in itertools.pairwise(nodes) if rng.random() < 0.98]
    components_df = find_connected_components(
        make_df(spark, edges * 2, "node bigint, other bigint"), links_per_task=40
    )
    rows = components_df.collect()
    assert partition(rows) == set(classes(set(itertools.chain(*edges)), edges).values())
    assert len(rows) == len(set(itertools.chain(*edges)))


def test_keeps_one_copy_of_duplicate_rows_with_shuffle_join(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(2)
    repeated_row, null_id_row, single_row = (
        (doc_id, prose(rng, 30)) for doc_id in (1, None, 2)
    )
    docs_df = make_docs_df(
        spark,
        [*[repeated_row, null_id_row] * 2000, single_row, *[(3, single_row[1])] * 2],
    )
    assert to_multiset(
        drop_near_duplicates(docs_df).select("doc_id", "text")
    ) == to_multiset([repeated_row, null_id_row, single_row])


def test_plan_has_no_aggregate_without_duplicate_rows(spark):
    deduplicated_df = drop_near_duplicates(
        make_docs_df(spark, [(2, "a copy"), (1, "A copy")])
    )
    assert (
        "Aggregate"
        not in deduplicated_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(1, "A copy")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_docs_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []
