"""Enumeration of bounded-length paths and cycles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.analytics.neighbourhoods import (
    count_parallel_edges,
    has_higher_degree_order,
    with_degrees,
    drop_self_loops,
)
from quadweave.graphs.base import to_incidence_rows, within
from quadweave.plans.frames import union_all
from quadweave.plans.joins import fan_out_join
from quadweave.plans.scratch import materialize, materialize_all


def simple_paths(edges: DataFrame, targets: DataFrame, max_hops: int) -> DataFrame:
    """Return (path, hops, walks) for paths of up to `max_hops` edges to a `vertex` in `targets`.

    A path is an array of distinct vertices, and `walks` is the number of edge sequences along it.
    Paths are extended backwards from the targets, so every partial path is also a result.
    """
    links, targets = materialize_all(
        count_parallel_edges(drop_self_loops(edges)), targets
    )
    frontier = within(links, targets, "dst").selectExpr(
        "array(src, dst) AS path", "parallel AS walks"
    )
    frontiers = []
    for hops in range(1, max_hops):
        frontier = materialize(frontier) if hops > 1 else frontier
        frontiers.append(frontier)
        frontier = (
            fan_out_join(links, frontier.withColumn("dst", F.col("path")[0]), "dst")
            .where(~F.array_contains("path", F.col("src")))
            .selectExpr("array_prepend(path, src) AS path", "parallel * walks AS walks")
        )
    return union_all(*frontiers, frontier).selectExpr(
        "path", "size(path) - 1 AS hops", "walks"
    )


def find_short_cycles(links: DataFrame, max_hops: int) -> DataFrame:
    """Return (path, hops) for each directed cycle of up to `max_hops` links, smallest vertex first.

    Each cycle is found by a bidirectional search from its highest-degree vertex that visits only
    lower-degree vertices, so no search expands through a hub.
    """
    links = materialize(links)
    adjacency = materialize(with_degrees(to_incidence_rows(drop_self_loops(links))))
    frontier = adjacency.where(
        has_higher_degree_order("vertex", "degree", "other", "other_degree")
    ).selectExpr(
        "side",
        "vertex AS top",
        "degree AS top_degree",
        "other AS vertex",
        "array(other) AS way",
    )
    frontiers = [frontier]
    for _ in range(1, (max_hops + 1) // 2):
        frontier = materialize(
            fan_out_join(frontier, adjacency, ["side", "vertex"])
            .where(
                has_higher_degree_order("top", "top_degree", "other", "other_degree")
            )
            .withColumns(
                {"vertex": F.col("other"), "way": F.array_append("way", F.col("other"))}
            )
            .select(frontier.columns)
        )
        frontiers.append(frontier)

    half_paths = union_all(*frontiers)
    forward_paths = half_paths.where("side = 'out'").selectExpr(
        "top", "vertex", "way AS there"
    )
    backward_paths = half_paths.where("side = 'in'").selectExpr(
        "top", "vertex", "reverse(way) AS back"
    )
    cycles = (
        fan_out_join(forward_paths, backward_paths, ["top", "vertex"])
        .where("size(there) - size(back) IN (0, 1)")
        .selectExpr("concat(array(top), there, slice(back, 2, size(back))) AS path")
        .where(f"size(path) <= {max_hops} AND size(array_distinct(path)) = size(path)")
    )
    start_position = F.array_position("path", F.array_min("path")).cast("int")
    rotated = cycles.select(
        F.slice(F.concat("path", "path"), start_position, F.size("path")).alias("path")
    )
    self_loops = links.where("src = dst").select(F.array("src"))
    return rotated.union(self_loops).withColumn("hops", F.size("path"))


def path_to_columns(column_names: Sequence[str]) -> list[Column]:
    """Split `path` into one column per vertex, padding shorter paths with nulls."""
    return [F.get("path", index).alias(name) for index, name in enumerate(column_names)]
