"""Jaccard similarity join on vertex neighbourhoods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadweave.plans.joins import fan_out_join, join, semi_join
from quadweave.plans.scratch import materialize

# Relax pruning bounds by this factor so that rounding errors never drop a qualifying pair.
_TOLERANCE_FACTOR = 1 - 1e-9


def find_similar_targets(
    links: DataFrame, threshold: float, min_shared: int = 2
) -> DataFrame:
    """Return (a, b, shared, similarity) with a < b for targets with similar sets of sources.

    A pair needs at least `min_shared` common sources and a Jaccard similarity of at least
    `threshold`. Prefix filtering (Xiao et al. 2008) finds every such pair without an all-pairs
    comparison: with sources sorted by ascending frequency, the first source shared by two similar
    targets must be followed by enough others in both sets. Frequent sources sort last, so a source
    that links to every target generates no candidate pairs.
    """
    links_with_stats = materialize(_with_prefix_filter_stats(materialize(links)))

    def can_reach_overlap(remaining: Column, min_overlap: Column) -> Column:
        return remaining >= F.greatest(
            F.lit(min_shared), min_overlap * _TOLERANCE_FACTOR
        )

    overlap_ratio = threshold / (1 + threshold)
    remaining = F.col("remaining")
    size = F.col("size")
    shared_source_links = links_with_stats.where(F.col("spread") > 1).select(
        "src", "dst", "size", "remaining"
    )
    index_prefixes = shared_source_links.where(
        can_reach_overlap(remaining, 2 * overlap_ratio * size)
    )
    probe_prefixes = shared_source_links.where(
        can_reach_overlap(remaining, threshold * size)
    )
    min_overlap = overlap_ratio * (size + F.col("other_size"))
    candidates = materialize(
        fan_out_join(
            index_prefixes,
            probe_prefixes.toDF("src", "other", "other_size", "other_remaining"),
            "src",
        )
        .where("size < other_size OR (size = other_size AND dst < other)")
        .where(can_reach_overlap(F.least(remaining, "other_remaining"), min_overlap))
        .select("dst", "size", "other", "other_size")
        .distinct()
    )

    sources = links_with_stats.select("src", "dst")
    candidate_sources = fan_out_join(candidates, sources, "dst")
    common_sources = semi_join(
        candidate_sources, sources.toDF("src", "other"), ["src", "other"]
    )
    pairs = common_sources.groupBy(candidates.columns).agg(F.count("*").alias("shared"))
    return pairs.selectExpr(
        "least(dst, other) AS a",
        "greatest(dst, other) AS b",
        "shared",
        "shared / (size + other_size - shared) AS similarity",
    ).where((F.col("shared") >= min_shared) & (F.col("similarity") >= threshold))


def _with_prefix_filter_stats(links: DataFrame) -> DataFrame:
    """Add `spread` (source out-degree), `size` (target in-degree) and `remaining` to each link.

    `remaining` counts the target's sources that are at least as frequent as this one. Sources are
    pre-aggregated by `spread`, which keeps the window partition of a hub target small.
    """
    with_out_degree = join(
        links, links.groupBy("src").agg(F.count("*").alias("spread")), "src"
    )
    target_window = Window.partitionBy("dst")
    prefix_stats = (
        with_out_degree.groupBy("dst", "spread")
        .count()
        .select(
            "dst",
            "spread",
            F.sum("count").over(target_window).alias("size"),
            F.sum("count")
            .over(target_window.orderBy(F.desc("spread")))
            .alias("remaining"),
        )
    )
    return join(with_out_degree, prefix_stats, ["dst", "spread"])
