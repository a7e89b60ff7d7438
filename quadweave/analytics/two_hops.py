"""Two-hop neighbourhood metrics for each vertex."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.analytics.neighbourhoods import count_parallel_edges, drop_self_loops
from quadweave.graphs.base import PropertyGraph, within
from quadweave.plans.frames import replicate_rows, tally, union_all
from quadweave.plans.joins import anti_join, fan_out_join, join, mark_join, semi_join
from quadweave.plans.ordering import top_per_group, with_global_row_number
from quadweave.plans.scratch import materialize, materialize_all
from quadweave.vocabulary import Role

HUB_DEGREE_THRESHOLD = 1000

_BITMAPS_PER_TASK = 50_000


def two_hops(first: DataFrame, second: DataFrame) -> DataFrame:
    """Join `first` to `second` into (src, via, dst) paths. Both inputs must be materialized."""
    return fan_out_join(
        first.withColumnRenamed("dst", "via"),
        second.withColumnRenamed("src", "via"),
        "via",
    )


def _hub_set_aggregates(name: str) -> list[Column]:
    """Return aggregates for a hash of the set of `via` hubs and the hub with the largest degree."""
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "via")) for seed in (1, 2)]
    largest_hub = F.max(F.struct(F.col("count").alias("degree"), "via"))
    return [F.concat_ws(" ", *hashes).alias(name), largest_hub.alias("widest")]


def _join_top_k(
    items: DataFrame, requests: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Join each request to the top `depth` items of its `queue`, without a full-group join."""
    ranked = with_global_row_number(items, ["queue", *order])
    bounds = ranked.groupBy("queue").agg(
        F.min("place").alias("start"), F.count("*").alias("size")
    )
    capped = join(requests, bounds, "queue").withColumn(
        "depth", F.least("depth", "size")
    )
    cols = [name for name in requests.columns if name not in ("queue", "depth")]
    lookups = replicate_rows(capped, "depth", "step").selectExpr(
        *cols, "start + step - 1 AS place"
    )
    return join(lookups, ranked, "place").drop("place", "queue")


class TwoHopPairs:
    """Skew-aware two-hop join of the materialized edge tables `first` and `second`.

    Joining through a hub produces the cross product of its incoming and outgoing edges, so `listed`
    contains only the paths through non-hub vertices. Sources are grouped by the set of hubs they
    link to (`circle`), and targets by the set of hubs that link to them (`audience`). Reachability
    through hubs is computed per source group and target group, or from bitmaps when only the
    cardinality is needed. The targets of a source group's largest hub (`widest`) are counted or
    looked up rather than enumerated. Results are exact for any `hub_degree`.
    """

    def __init__(
        self,
        first: DataFrame,
        second: DataFrame,
        hub_degree: int = HUB_DEGREE_THRESHOLD,
    ):
        self._second = second.withColumnRenamed("src", "via")
        hubs = self._second.groupBy("via").count().where(F.col("count") > hub_degree)
        self._starts = None
        if not hubs.isEmpty():
            hubs = materialize(hubs)
            self._gather_circles(
                join(first.selectExpr("src", "dst AS via"), hubs, "via")
            )
            by_target = join(self._second, hubs, "via").groupBy(
                self._second.drop("via").columns
            )
            self._targets = materialize(by_target.agg(*_hub_set_aggregates("audience")))
            first = materialize(
                anti_join(first, hubs.withColumnRenamed("via", "dst"), "dst")
            )
        self.listed = two_hops(first.select("src", "dst"), second.select("src", "dst"))

    def _gather_circles(self, edges_to_hubs: DataFrame) -> None:
        """Compute each source's group and largest hub, and each group's remaining hubs."""
        sources = edges_to_hubs.groupBy("src").agg(*_hub_set_aggregates("circle"))
        self._starts = materialize(sources.select("src", "circle", "widest.*"))
        members = join(
            edges_to_hubs.selectExpr("src", "via AS hub"), self._starts, "src"
        )
        other_hubs = members.where("hub <> via").selectExpr(
            "circle", "via AS widest", "hub AS via"
        )
        self._other_hubs = materialize(other_hubs.distinct())

    def _links_of_hubs(self, targets: DataFrame) -> DataFrame:
        hubs = self._other_hubs.select("via").union(self._starts.select("via"))
        return join(
            semi_join(self._second.select("via", "dst"), hubs, "via"), targets, "dst"
        )

    @cached_property
    def _beside(self) -> DataFrame:
        """Target groups reached by each source group's other hubs, with `size` and `via_hub`."""
        edges = self._links_of_hubs(self._targets.select("dst", "audience"))
        group_sizes = materialize(
            edges.groupBy("via", "audience").agg(F.count("*").alias("size"))
        )
        reached = fan_out_join(self._other_hubs, group_sizes, "via").drop("via")
        hub_counts = (
            reached.groupBy(reached.columns).count().withColumnRenamed("widest", "via")
        )
        flagged = mark_join(
            hub_counts, group_sizes, ["via", "audience"], "is_behind_widest"
        )
        via_hub = F.expr("count + int(is_behind_widest)")
        return materialize(flagged.withColumn("via_hub", via_hub).drop("via", "count"))

    @cached_property
    def _bitmaps(self) -> tuple[DataFrame, DataFrame]:
        """Each target's `bucket` and `bit`, and the merged bitmap per source group and bucket.

        Targets are numbered in hub order, so one hub's targets span few buckets. A source group
        has rows only for the buckets of its other hubs. `gained` counts the targets in the bucket
        that the group's largest hub does not reach.
        """
        ranked = with_global_row_number(self._targets, ["widest", "audience", "dst"])
        position = F.bitmap_bucket_number("place"), F.bitmap_bit_position("place").cast(
            "int"
        )
        target_bits = materialize(
            ranked.select("dst", *position).toDF("dst", "bucket", "bit")
        )
        per_hub = self._links_of_hubs(target_bits).groupBy("via", "bucket")
        per_hub = materialize(per_hub.agg(F.bitmap_construct_agg("bit").alias("bits")))
        group_bitmaps = fan_out_join(
            self._other_hubs, per_hub, "via", _BITMAPS_PER_TASK
        )
        largest_hub_bitmaps = per_hub.toDF("widest", "bucket", "own")
        group_bitmaps = join(
            group_bitmaps, largest_hub_bitmaps, ["widest", "bucket"], "left"
        )
        exploded = group_bitmaps.withColumn("bits", F.explode(F.array("bits", "own")))
        merged = exploded.groupBy("circle", "bucket").agg(
            F.bitmap_or_agg("bits").alias("bits"),
            F.max(F.bitmap_count("own")).alias("known"),
        )
        extra_count = F.bitmap_count("bits") - F.zeroifnull("known")
        return target_bits, materialize(
            merged.withColumn("gained", extra_count).drop("known")
        )

    def _with_widest(self, pairs: DataFrame) -> DataFrame:
        enriched = join(pairs, self._starts, "src", "left")
        return mark_join(enriched, self._second, ["via", "dst"], "is_behind_widest")

    def mark(self, pairs: DataFrame) -> DataFrame:
        """Add `via_hub`: the number of hubs of `src` that link to `dst`."""
        if self._starts is None:
            return pairs.selectExpr("*", "0L AS via_hub")
        target_groups = self._targets.select("dst", "audience")
        enriched = join(self._with_widest(pairs), target_groups, "dst", "left")
        hub_counts = self._beside.select("circle", "audience", "via_hub")
        joined = join(enriched, hub_counts, ["circle", "audience"], "left")
        return joined.selectExpr(
            *pairs.columns, "nvl(via_hub, int(is_behind_widest)) AS via_hub"
        )

    def mark_reached(self, pairs: DataFrame) -> DataFrame:
        """Add `is_behind_hub`: whether any hub of `src` links to `dst`."""
        if self._starts is None:
            return pairs.withColumn("is_behind_hub", F.lit(False))
        target_bits, group_bitmaps = self._bitmaps
        enriched = join(self._with_widest(pairs), target_bits, "dst", "left")
        byte = "int(conv(hex(substr(bits, int(bit DIV 8) + 1, 1)), 16, 10))"
        is_reachable = (
            f"is_behind_widest OR bit_get({byte}, bit % 8) <=> 1 AS is_behind_hub"
        )
        with_bitmaps = join(enriched, group_bitmaps, ["circle", "bucket"], "left")
        return with_bitmaps.selectExpr(*pairs.columns, is_reachable)

    def reach_behind_hubs(self) -> DataFrame:
        """Return (src, targets): the number of distinct targets that `src` reaches through hubs."""
        if self._starts is None:
            return self.listed.limit(0).selectExpr("src", "0L AS targets")
        extra_counts = (
            self._bitmaps[1].groupBy("circle").agg(F.sum("gained").alias("gained"))
        )
        joined = join(self._starts, extra_counts, "circle", "left")
        return joined.selectExpr("src", "degree + zeroifnull(gained) AS targets")

    def behind_hubs(self) -> DataFrame:
        """Return (src, via_hub, targets) deltas that sum to the target count per `via_hub` > 0."""
        if self._starts is None:
            return self.listed.limit(0).selectExpr(
                "src", "0L AS via_hub", "0L AS targets"
            )
        deltas = "stack(2, via_hub, size, 1L, -size * int(is_behind_widest)) AS (via_hub, targets)"
        grouped = self._beside.selectExpr("circle", deltas).groupBy("circle", "via_hub")
        adjustments = join(
            self._starts, grouped.agg(F.sum("targets").alias("targets")), "circle"
        )
        base_counts = self._starts.selectExpr(
            "src", "1L AS via_hub", "degree AS targets"
        )
        return base_counts.union(adjustments.select(base_counts.columns))

    def first_behind_hubs(
        self, order: Sequence[str], count: int, spare: DataFrame
    ) -> DataFrame:
        """Return (src, dst) for the top `count` targets by `order` that are reached through hubs.

        The limit for a source grows by one for each of its rows in `spare`. It applies separately
        to the largest hub and to each `via_hub` value among the targets of the other hubs.
        """
        if self._starts is None:
            return self.listed.limit(0)
        limit = (count + F.zeroifnull("count")).alias("depth")
        sources = self._starts.join(spare.groupBy("src").count(), "src", "left")
        sources = materialize(sources.select("src", "circle", "via", limit))
        max_limits = sources.groupBy("circle").agg(F.max("depth").alias("depth"))
        limits = join(self._beside, max_limits, "circle")
        level_key = F.concat_ws(" ", "circle", "via_hub")
        top_targets = _join_top_k(
            self._targets.drop("widest").withColumnRenamed("audience", "queue"),
            limits.select(
                level_key.alias("level"), F.col("audience").alias("queue"), "depth"
            ),
            order,
        )
        hub_key = F.concat(F.lit("behind "), "via")
        candidates = union_all(
            semi_join(self._second, sources, "via")
            .withColumn("queue", hub_key)
            .drop("via"),
            top_targets.withColumnRenamed("level", "queue"),
        )
        levels = self._beside.select("circle", "via_hub").distinct()
        requests = sources.select("src", hub_key.alias("queue"), "depth")
        requests = requests.union(
            join(sources, levels, "circle").select("src", level_key, "depth")
        )
        return _join_top_k(materialize(candidates), requests, order).select(
            "src", "dst"
        )


def compute_two_hop_reach(
    edges: DataFrame, hub_degree: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Count, per `src`, two-hop walks, other vertices reached, and non-neighbours reached."""
    edge_counts = materialize(count_parallel_edges(edges))
    pairs = TwoHopPairs(edge_counts, edge_counts, hub_degree)
    out_degrees = (
        edge_counts.groupBy("src").agg(F.sum("parallel")).toDF("dst", "onward")
    )
    by_pair = union_all(
        pairs.listed,
        join(edge_counts, out_degrees, "dst", "left"),
        out_degrees.selectExpr("dst AS src", "dst"),
    ).groupBy("src", "dst")
    pair_stats = by_pair.agg(
        F.expr("count(via) > 0 AS is_listed"),
        F.expr("count(parallel) > 0 OR src = dst AS is_known"),
        F.expr("coalesce(sum(parallel * onward), 0) AS walks"),
    )

    def build_count_sql(is_excluded: str) -> str:
        """Build SQL that counts hub targets plus non-hub-only targets, omitting excluded ones."""
        delta = f"if({is_excluded}, -int(is_behind_hub), int(is_listed AND NOT is_behind_hub))"
        return f"coalesce(sum(targets), 0) + sum({delta})"

    by_source = union_all(
        pairs.mark_reached(pair_stats), pairs.reach_behind_hubs()
    ).groupBy("src")
    return by_source.agg(
        F.sum("walks").alias("walks"),
        F.expr(build_count_sql("src = dst")).alias("reached"),
        F.expr(build_count_sql("is_known")).alias("newly_reached"),
    )


def recommend(
    trusts: DataFrame,
    likes: DataFrame,
    count: int,
    hub_degree: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return the top `count` recommendations per vertex as (src, place, dst, score).

    An item's score is the number of trusted neighbours that like it. Items the vertex already
    likes are excluded. Ties are broken by ascending `dst`, so among the items liked only by hubs,
    only the first few need to be considered.
    """
    trusts, likes = materialize_all(drop_self_loops(trusts), likes)
    pairs = TwoHopPairs(trusts, likes, hub_degree)
    sources = {
        "votes": pairs.listed,
        "own": likes,
        "offered": pairs.first_behind_hubs(["dst"], count, spare=likes),
    }
    candidates = pairs.mark(tally(["src", "dst"], sources).where("own = 0"))
    scored = candidates.selectExpr("src", "dst", "votes + via_hub AS score")
    top_k = top_per_group(scored, ["src"], [F.desc("score"), "dst"], count)
    return top_k.select("src", "place", "dst", "score")


def two_hop_group_count(
    graph: PropertyGraph,
    start_label: str,
    first_label: str,
    second_label: str,
    key: str,
) -> DataFrame:
    """Count the walks along two edge labels as (start_group, end_group, walks, starts).

    A vertex's group is its minimum literal value of `key`. A walk counts once per combination of
    labels on its second and third vertex. The second hop is pre-aggregated by group before the
    join, so walks through a hub are counted by multiplication rather than enumerated.
    """
    groups = graph.values(key, "literal").groupBy("vertex").agg(F.min("value"))
    label_counts = graph.labels.groupBy("vertex").count()

    def get_edges(label: str) -> DataFrame:
        edges = graph.edge_candidates.where(
            graph.is_named(Role.EDGE, F.col("label"), label)
        )
        return join(edges, label_counts.toDF("dst", "labels"), "dst")

    second_hop_counts = (
        join(get_edges(second_label), groups.toDF("dst", "end_group"), "dst", "left")
        .groupBy(F.col("src").alias("via"), "end_group")
        .agg(F.sum("labels").alias("onward"))
    )
    first_hop = within(get_edges(first_label), graph.labelled(start_label), "src")
    walks_per_source = (
        join(first_hop.withColumnRenamed("dst", "via"), second_hop_counts, "via")
        .groupBy("src", "end_group")
        .agg(F.sum(F.col("labels") * F.col("onward")).alias("walks"))
    )
    return (
        join(walks_per_source, groups.toDF("src", "start_group"), "src", "left")
        .groupBy("start_group", "end_group")
        .agg(F.sum("walks").alias("walks"), F.count("*").alias("starts"))
    )


def count_co_occurrences(edges: DataFrame) -> DataFrame:
    """Count the common in-neighbours of each vertex pair as (src, dst, shared), with src < dst."""
    edges = materialize(edges)
    pairs = two_hops(edges.selectExpr("dst AS src", "src AS dst"), edges).where(
        "src < dst"
    )
    return pairs.groupBy("src", "dst").agg(F.count("*").alias("shared"))
