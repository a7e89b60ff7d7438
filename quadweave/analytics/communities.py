"""Connected components, communities and triangles over `to_undirected` (vertex, other) rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.analytics.neighbourhoods import (
    has_higher_degree_order,
    to_undirected,
    with_degrees,
)
from quadweave.plans.frames import tally
from quadweave.plans.joins import join
from quadweave.plans.scratch import LoopState, materialize

_MERGE_RADIUS = 3
_ITERATIONS_PER_PASS = 5


def _index_vertices(
    vertices: DataFrame, neighbours: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return an order-preserving (name, vertex) numeric index and the re-keyed neighbours.

    Numeric keys are much faster to shuffle, hash and compare than the original ids.
    """
    sorted_vertices = materialize(vertices).toDF("name").orderBy("name")
    vertex_index = materialize(
        sorted_vertices.withColumn("vertex", F.monotonically_increasing_id())
    )
    partly_indexed = join(neighbours.toDF("name", "other_name"), vertex_index, "name")
    indexed = join(
        partly_indexed, vertex_index.toDF("other_name", "other"), "other_name"
    )
    return vertex_index, indexed.select("vertex", "other")


def connected_components(vertices: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return (vertex, component, members), identifying each component by its smallest vertex.

    Each vertex is merged into the nearby vertex with the smallest hash until no links remain
    (randomised contraction, Boegeholz et al. 2020). The graph shrinks by a constant factor per
    iteration, so even a long chain takes a logarithmic number of iterations. Hashing a 64-bit
    integer is collision-free, so the hash can serve as the id of the merged vertex.
    """
    vertex_index, neighbours = _index_vertices(vertices, neighbours)
    loop = LoopState(vertices.sparkSession)
    mappings = []
    neighbours, metrics = loop.save(neighbours)
    while metrics["rows"]:
        adjacency = neighbours.union(
            neighbours.selectExpr("vertex", "vertex AS other").distinct()
        )
        mapping = adjacency.groupBy("vertex").agg(F.min(F.xxhash64("other")))
        for _ in range(_MERGE_RADIUS - 1):
            messages = join(adjacency, mapping.toDF("other", "group"), "other")
            mapping = messages.groupBy("vertex").agg(F.min("group").alias("group"))
        mappings.append(materialize(mapping))
        contracted = join(
            neighbours.where("vertex < other"),
            mappings[-1].toDF("vertex", "src"),
            "vertex",
        )
        contracted = join(contracted, mappings[-1].toDF("other", "dst"), "other")
        neighbours, metrics = loop.save(to_undirected(contracted.select("src", "dst")))

    groups = None
    for mapping in [*reversed(mappings), vertex_index.toDF("vertex", "group")]:
        if groups is not None:
            mapping = join(mapping, groups.toDF("group", "final"), "group", "left")
            mapping = mapping.select(
                "vertex", F.coalesce("final", "group").alias("group")
            )
        groups = mapping
    groups = materialize(groups)
    components = groups.groupBy("group").agg(
        F.min("vertex").alias("component"), F.count("*").alias("members")
    )
    return join(groups, components, "group").drop("group")


def propagate_labels(
    vertices: DataFrame, neighbours: DataFrame, iterations: int
) -> DataFrame:
    """Return (vertex, community, members) after `iterations` of synchronous label propagation.

    Each vertex starts in its own community, then adopts the most frequent label among itself and
    its neighbours, breaking ties by the smallest label. Votes are counted per label first, so the
    aggregation for a hub is distributed across tasks.
    """
    vertex_index, neighbours = _index_vertices(vertices, neighbours)
    communities = vertex_index.selectExpr("vertex", "vertex AS choice")
    adjacency = materialize(neighbours.union(communities))
    top_label = F.min(F.struct(-F.col("count"), "choice"))["choice"].alias("choice")
    loop = LoopState(vertices.sparkSession)
    for iteration in range(1, iterations + 1):
        votes = join(adjacency, communities.toDF("other", "choice"), "other")
        communities = (
            votes.groupBy("vertex", "choice").count().groupBy("vertex").agg(top_label)
        )
        if iteration % _ITERATIONS_PER_PASS == 0 or iteration == iterations:
            communities, _ = loop.save(communities)
    sizes = communities.groupBy("choice").agg(F.count("*").alias("members"))
    community_lookup = sizes.join(vertex_index.toDF("community", "choice"), "choice")
    assignments = join(
        communities.join(vertex_index, "vertex"), community_lookup, "choice"
    )
    return assignments.selectExpr("name AS vertex", "community", "members")


def find_triangles(neighbours: DataFrame) -> DataFrame:
    """Return one (vertex, other, third) row per triangle. `neighbours` should be materialized.

    Each adjacency list holds only neighbours of higher degree. With m links, no list is longer
    than sqrt(2m), and hubs have the shortest lists. Each triangle is found exactly once, by
    intersecting the lists of its two lower-degree vertices.
    """
    oriented = with_degrees(neighbours).where(
        has_higher_degree_order("other", "other_degree", "vertex", "degree")
    )
    adjacency_lists = materialize(
        oriented.groupBy("vertex").agg(F.collect_list("other").alias("higher"))
    )
    exploded = adjacency_lists.withColumn("other", F.explode("higher"))
    return join(
        exploded, adjacency_lists.toDF("other", "other_higher"), "other"
    ).select(
        "vertex",
        "other",
        F.explode(F.array_intersect("higher", "other_higher")).alias("third"),
    )


def triangle_counts(vertices: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return (vertex, neighbours, triangles, clustering) for every vertex."""
    neighbours = materialize(neighbours)
    triangle_vertices = find_triangles(neighbours).selectExpr(
        "explode(array(*)) AS vertex"
    )
    count_inputs = {
        "itself": vertices,
        "neighbours": neighbours,
        "triangles": triangle_vertices,
    }
    pair_count = F.col("neighbours") / 2 * (F.col("neighbours") - 1)
    clustering = F.when(pair_count > 0, F.col("triangles") / pair_count).otherwise(0.0)
    return (
        tally(["vertex"], count_inputs)
        .drop("itself")
        .withColumn("clustering", clustering)
    )
