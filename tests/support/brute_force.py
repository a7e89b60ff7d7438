"""Pure-Python reference implementations of graph algorithms."""

import heapq
import math
from collections import Counter, defaultdict

from tests.support.model import is_valid_name
from tests.support.rows import read_records


class ReferenceTableGraph:
    """In-memory graph built from the valid vertex and edge rows in a folder of tables."""

    def __init__(self, folder):
        self.labels = defaultdict(set)
        for row in read_records(folder, "graph_vertices"):
            label = "vertex" if row["vertex_label"] is None else row["vertex_label"]
            if is_valid_name(label):
                self.labels[row["vertex_id"]].add(label)
        self.edges = {
            row["edge_id"]: row
            for row in read_records(folder, "graph_edges")
            if is_valid_name(row["edge_label"])
            and {row["src"], row["dst"]} <= self.labels.keys()
        }

    def labelled(self, label):
        return {vertex for vertex, labels in self.labels.items() if label in labels}

    def rows(self, label):
        return [row for row in self.edges.values() if row["edge_label"] == label]

    def links(self, label):
        return {(row["src"], row["dst"]) for row in self.rows(label)}

    def friends(self):
        """Return the undirected adjacency sets of `person` vertices over `follows` edges."""
        return build_adjacency(self.labelled("person"), self.links("follows"))


def build_adjacency(vertices, edges):
    adjacency = {vertex: set() for vertex in vertices}
    for a, b in edges:
        if a != b and a in adjacency and b in adjacency:
            adjacency[a].add(b)
            adjacency[b].add(a)
    return adjacency


def shortest_distances_to(target, weighted_edges):
    """Return the shortest distance to `target` from each vertex that can reach it.

    Runs Dijkstra's algorithm in reverse over (src, dst, weight) edges.
    """
    in_edges = defaultdict(list)
    for src, dst, weight in weighted_edges:
        in_edges[dst].append((src, weight))
    distances, queue = {}, [(0, target)]
    while queue:
        distance, vertex = heapq.heappop(queue)
        if vertex not in distances:
            distances[vertex] = distance
            for source, weight in in_edges[vertex]:
                heapq.heappush(queue, (distance + weight, source))
    return distances


def hop_counts_to(target, edges):
    return shortest_distances_to(target, [(src, dst, 1) for src, dst in edges])


def _with_group_sizes(groups):
    sizes = Counter(groups.values())
    return [(vertex, group, sizes[group]) for vertex, group in groups.items()]


def find_components(adjacency):
    components = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            vertex = stack.pop()
            if vertex not in components:
                components[vertex] = start
                stack += adjacency[vertex]
    return _with_group_sizes(components)


def propagate_labels(adjacency, iterations):
    labels = {vertex: vertex for vertex in adjacency}
    for _ in range(iterations):
        votes = {
            v: Counter(labels[voter] for voter in [v, *adjacency[v]]) for v in adjacency
        }
        labels = {
            v: min((-n, label) for label, n in votes[v].items())[1] for v in adjacency
        }
    return _with_group_sizes(labels)


def compute_page_ranks(vertices, edges, iterations=20):
    out_degree = Counter(src for src, _ in edges)
    ranks = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(iterations):
        dangling_mass = math.fsum(
            rank for vertex, rank in ranks.items() if not out_degree[vertex]
        )
        next_ranks = dict.fromkeys(
            vertices, (0.15 + 0.85 * dangling_mass) / len(vertices)
        )
        for src, dst in edges:
            next_ranks[dst] += 0.85 * ranks[src] / out_degree[src]
        ranks = next_ranks
    return ranks


def similar_targets(edges, threshold, min_shared):
    sources = defaultdict(set)
    for src, dst in edges:
        sources[dst].add(src)
    pairs = (
        (
            a,
            b,
            len(sources_a & sources_b),
            len(sources_a & sources_b) / len(sources_a | sources_b),
        )
        for a, sources_a in sources.items()
        for b, sources_b in sources.items()
        if a < b
    )
    return [pair for pair in pairs if pair[2] >= min_shared and pair[3] >= threshold]


def roc_auc(positives, negatives):
    """Return the probability that a positive scores above a negative, counting ties as half."""
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return concordant_pairs / len(positives) / len(negatives)
