"""Reachability and shortest paths. Supports cycles and handles long chains in few iterations."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.analytics.neighbourhoods import compute_in_degrees, drop_self_loops
from quadweave.analytics.two_hops import two_hops
from quadweave.functions.columns import is_true
from quadweave.graphs.base import within
from quadweave.plans.frames import union_all
from quadweave.plans.joins import anti_join, join
from quadweave.plans.ordering import top_per_group
from quadweave.plans.scratch import (
    LoopState,
    materialize,
    materialize_all,
    materialize_with_metrics,
)

_STEPS_PER_PASS = 4
_PASSES_BEFORE_DOUBLING = 4
_MAX_SHORTCUTS_PER_VERTEX = 2
# Floating-point sums depend on order, so differences this small do not count as improvements.
_RELATIVE_TOLERANCE = 1e-12


def transitive_closure(links: DataFrame) -> DataFrame:
    """Return (src, dst, hops) with the minimum hop count for each reachable pair with src != dst.

    Each iteration extends the frontier, the pairs at the current maximum depth. A small frontier,
    as in chains and trees, is joined with the whole closure so far, which doubles the depth. A
    large one advances by one hop, since doubling would produce many duplicates in dense regions.
    """
    loop = LoopState(links.sparkSession)
    closure, metrics = loop.save(
        drop_self_loops(links).selectExpr("src", "dst", "1 AS hops")
    )
    link_count = frontier_size = metrics["rows"]
    depth, hops = 1, F.col("hops")
    while frontier_size:
        stride = depth if frontier_size <= 2 * link_count else 1
        extended = two_hops(
            closure.where(hops == depth).drop("hops"), closure.where(hops <= stride)
        )
        candidates = closure.union(
            drop_self_loops(extended).select("src", "dst", hops + depth)
        )
        depth += stride
        closure, metrics = loop.save(
            candidates.groupBy("src", "dst").agg(F.min(hops).alias("hops")),
            farthest=F.count_if(hops == depth),
        )
        frontier_size = metrics["farthest"]
    return closure


class _PathOperations:
    """Operations on (src, dst) DataFrames with one column per length metric."""

    def __init__(self, links: DataFrame):
        self._types = {
            name: dtype for name, dtype in links.dtypes if name not in ("src", "dst")
        }
        self.lengths = list(self._types)
        self.least = [F.min(name).alias(name) for name in self.lengths]

    def empty(self, vertices: DataFrame) -> DataFrame:
        """Return the zero-length path from each vertex to itself."""
        zero_exprs = [
            f"cast(0 AS {dtype}) AS {name}" for name, dtype in self._types.items()
        ]
        return (
            vertices.toDF("src").distinct().selectExpr("src", "src AS dst", *zero_exprs)
        )

    def joined(
        self, left: DataFrame, right: DataFrame, *passthrough_cols: str
    ) -> DataFrame:
        """Concatenate paths where `left.dst` equals `right.src`, summing their lengths."""
        right = right.selectExpr(
            "src AS via", "dst", *[f"{n} AS rest_{n}" for n in self.lengths]
        )
        sum_exprs = [f"{name} + rest_{name} AS {name}" for name in self.lengths]
        pairs = join(left.withColumnRenamed("dst", "via"), right, "via")
        return pairs.selectExpr("src", "dst", *sum_exprs, *passthrough_cols)

    def shortest(self, paths: DataFrame) -> DataFrame:
        """Return the minimum of each length column per (src, dst) pair."""
        return paths.groupBy("src", "dst").agg(*self.least)

    def few_per_vertex(self, paths: DataFrame) -> DataFrame:
        """Keep up to `_MAX_SHORTCUTS_PER_VERTEX` shortest paths per `src`, excluding self-loops."""
        sort_cols = [*self.lengths, "dst"]
        top_paths = top_per_group(
            drop_self_loops(paths), ["src"], sort_cols, _MAX_SHORTCUTS_PER_VERTEX
        )
        return top_paths.select("src", "dst", *self.lengths)


def _is_shorter(length: str) -> Column:
    previous_min = F.min(F.when(~F.col("has_moved"), F.col(length)))
    return ~is_true(F.min(length) >= previous_min * (1 - _RELATIVE_TOLERANCE))


def compute_shortest_distances(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Return (src, dst, ...) for each `src` that can reach a `dst` in `targets`, including itself.

    Every column of `links` other than src and dst is a non-negative length. Each is minimised
    independently, so the totals may come from different paths.

    Distance updates propagate backwards from the targets, with several relaxation steps per
    checkpoint. Slow convergence indicates long chains, so shortcuts of doubling length are then
    added. Shortcuts are real paths and only speed up convergence; the single-link steps determine
    termination.
    """
    path_ops = _PathOperations(links)
    targets = targets.select("vertex")
    # Zero-length self-loops carry existing distances through a pass without branching the plan.
    links_with_self_loops = drop_self_loops(links).unionByName(
        path_ops.empty(links.select("src").union(targets))
    )
    steps, step_metrics = materialize_with_metrics(
        links_with_self_loops.withColumn("has_moved", F.expr("src <> dst"))
    )
    is_improved = F.greatest(F.lit(False), *map(_is_shorter, path_ops.lengths)).alias(
        "is_open"
    )

    loop = LoopState(links.sparkSession)
    shortcut_loop = LoopState(links.sparkSession)
    distances = path_ops.empty(targets).withColumn("is_open", F.lit(True))
    shortcuts = steps
    for doubling_level in itertools.count(-_PASSES_BEFORE_DOUBLING):
        frontier = distances.where("is_open")
        if doubling_level >= 0:
            should_reset = doubling_level % step_metrics["rows"].bit_length() == 0
            shortcut_candidates = (
                steps
                if should_reset
                else path_ops.shortest(path_ops.joined(shortcuts, shortcuts))
            )
            shortcuts, _ = shortcut_loop.save(
                path_ops.few_per_vertex(shortcut_candidates)
            )
            frontier = union_all(frontier, path_ops.joined(shortcuts, distances))
        for _ in range(_STEPS_PER_PASS - 1):
            frontier = path_ops.shortest(path_ops.joined(steps, frontier))
        candidates = union_all(
            path_ops.joined(steps, frontier, "has_moved"),
            distances.withColumn("has_moved", F.lit(False)),
        )
        distances, metrics = loop.save(
            candidates.groupBy("src", "dst").agg(*path_ops.least, is_improved),
            open=F.count_if("is_open"),
        )
        if not metrics["open"]:
            return distances.drop("is_open")


def shortest_paths(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return (src, dst, hops, cost) with the minimum hop count and total `cost` to each target."""
    links = edges.groupBy("src", "dst").agg(
        F.lit(1).alias("hops"), F.min("cost").alias("cost")
    )
    return compute_shortest_distances(*materialize_all(links, targets))


def find_roots(links: DataFrame) -> DataFrame:
    """Return (src, dst, hops) from each source to each reachable root (a vertex of out-degree 0).

    A vertex that only leads into cycles reaches no root and has one row with null `dst` and `hops`.
    """
    links = materialize(links.withColumn("hops", F.lit(1)))
    sources = links.select("src").distinct()
    roots = anti_join(links.selectExpr("dst AS src"), sources, "src").toDF("vertex")
    root_distances = drop_self_loops(compute_shortest_distances(links, roots))
    return union_all(root_distances, anti_join(sources, root_distances, "src"))


def roll_up_hierarchy(
    nodes: DataFrame, parents: DataFrame, items: DataFrame
) -> DataFrame:
    """Return (vertex, descendants, depth, items) for each of the `nodes` in a hierarchy.

    `parents` links each node to its parents, and `items` links each item to its nodes. An item is
    counted once per node it rolls up to, even if multiple paths lead there.
    """
    nodes, items = materialize_all(nodes, items)
    self_loops = nodes.selectExpr("vertex AS src", "vertex AS dst", "0 AS hops")
    ancestors = transitive_closure(parents).union(self_loops)
    subtree_stats = ancestors.groupBy(F.col("dst").alias("vertex")).agg(
        F.count_if(F.col("hops") > 0).alias("descendants"), F.max("hops").alias("depth")
    )
    item_counts = compute_in_degrees(
        two_hops(items, ancestors).select("src", "dst").distinct(), "items"
    )
    return (
        within(subtree_stats, nodes, "vertex")
        .join(item_counts, "vertex", "left")
        .fillna(0, "items")
    )


def estimate_audience(
    vertices: DataFrame, links: DataFrame, hops: int, precision: int = 11
) -> DataFrame:
    """Return (vertex, followers, audience): in-degree and approximate reach within `hops`.

    The audience of a vertex is the set of vertices that can reach it. Each vertex keeps a
    HyperLogLog sketch of its audience and merges in its in-neighbours' sketches once per hop
    (HyperANF, Boldi et al. 2011). With 2**11 registers the standard error is 2.3 percent.
    """
    vertices, links = materialize_all(vertices, drop_self_loops(links))
    all_vertices = vertices.union(links.select("src")).distinct()
    links_with_self_loops = links.union(all_vertices.select("vertex", "vertex"))
    sketches = links_with_self_loops.groupBy("dst").agg(
        F.hll_sketch_agg(F.xxhash64("src"), precision)
    )
    for _ in range(hops - 1):
        messages = join(links_with_self_loops, sketches.toDF("src", "sketch"), "src")
        sketches = messages.groupBy("dst").agg(F.hll_union_agg("sketch"))
    audiences = sketches.toDF("vertex", "sketch").select(
        "vertex", F.hll_sketch_estimate("sketch").alias("audience")
    )
    with_followers = vertices.join(
        compute_in_degrees(links, "followers"), "vertex", "left"
    )
    return with_followers.fillna(0, "followers").join(audiences, "vertex")
