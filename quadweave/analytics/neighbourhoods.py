"""One-hop neighbourhood metrics: degrees, edge statistics and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.graphs.base import PropertyGraph, to_incidence_rows
from quadweave.operators.scans import with_label
from quadweave.plans.joins import join
from quadweave.plans.ordering import top_per_group
from quadweave.vocabulary import Role


def drop_self_loops(links: DataFrame) -> DataFrame:
    """Keep only links between different vertices."""
    return links.where("src <> dst")


def to_undirected(links: DataFrame) -> DataFrame:
    """Return distinct (vertex, other) rows in both directions per link, excluding self-loops."""
    return (
        to_incidence_rows(drop_self_loops(links)).select("vertex", "other").distinct()
    )


def count_parallel_edges(edges: DataFrame) -> DataFrame:
    """Return (src, dst, parallel) with the number of edges for each distinct (src, dst) pair."""
    return edges.groupBy("src", "dst").agg(F.count("*").alias("parallel"))


def compute_in_degrees(links: DataFrame, output_col: str) -> DataFrame:
    """Return the in-degree, as `output_col`, of each `vertex` with incoming links."""
    return links.groupBy("dst").count().toDF("vertex", output_col)


def with_degrees(neighbours: DataFrame) -> DataFrame:
    """Add `degree` and `other_degree` to (vertex, other) rows listing links in both directions."""
    degrees = neighbours.groupBy("vertex").count()
    with_vertex_degree = join(neighbours, degrees.toDF("vertex", "degree"), "vertex")
    return join(with_vertex_degree, degrees.toDF("other", "other_degree"), "other")


def has_higher_degree_order(
    vertex: str, degree: str, other: str, other_degree: str
) -> Column:
    """Return whether `vertex` sorts after `other` by degree, breaking ties by vertex id."""
    tie_breaker = f"{degree} = {other_degree} AND {vertex} > {other}"
    return F.expr(f"{degree} > {other_degree} OR ({tie_breaker})")


def compute_degrees(graph: PropertyGraph) -> DataFrame:
    """Compute out-, in- and total degree and distinct neighbour count per vertex and edge label.

    An isolated vertex has one row with a null label.
    """
    per_neighbour = (
        to_incidence_rows(graph.edges_labelled())
        .groupBy("vertex", "label", "other")
        .agg(
            F.count_if(F.col("side") == "out").alias("out"), F.count("*").alias("both")
        )
    )
    per_label = per_neighbour.groupBy("vertex", "label").agg(
        F.sum("out").alias("out_degree"),
        F.sum(F.col("both") - F.col("out")).alias("in_degree"),
        F.sum("both").alias("both_degree"),
        F.count("*").alias("neighbours"),
    )
    count_cols = per_label.columns[2:]
    degrees = join(graph.vertices, per_label, "vertex", "left").fillna(0, count_cols)
    return degrees.select(
        graph.naming.decode_vertex("vertex").alias("vertex_id"),
        graph.naming.decode(Role.EDGE, "label").alias("edge_label"),
        *count_cols,
    )


def compute_edge_statistics(graph: PropertyGraph, edges: DataFrame) -> DataFrame:
    """Compute edge counts and `weight` statistics by source label, edge label and target label.

    `edges` may be unvalidated: the label joins drop rows with an endpoint that is not a vertex.
    """
    per_target = (
        with_label(graph, edges, "src", "src_label")
        .groupBy("src_label", "label", "dst")
        .agg(
            F.count("*").alias("edges"),
            F.count("weight").alias("weighted"),
            F.sum("weight").alias("weight_sum"),
            F.min("weight").alias("weight_min"),
            F.max("weight").alias("weight_max"),
        )
    )
    edge_label = graph.naming.decode(Role.EDGE, "label").alias("edge_label")
    return (
        with_label(graph, per_target, "dst", "dst_label")
        .groupBy("src_label", edge_label, "dst_label")
        .agg(
            F.sum("edges").alias("edges"),
            F.count("*").alias("targets"),
            F.sum("weighted").alias("weighted"),
            F.sum("weight_sum").alias("weight_sum"),
            F.min("weight_min").alias("weight_min"),
            F.max("weight_max").alias("weight_max"),
        )
        .withColumn("weight_mean", F.try_divide("weight_sum", "weighted"))
    )


def get_top_neighbours(links: DataFrame, scores: DataFrame, top_k: int) -> DataFrame:
    """Return (dst, place, src, score) for each target's `top_k` highest-scoring sources.

    `scores` has (vertex, score) rows. Missing scores default to 0. Ties go to the smaller vertex.
    """
    scored = join(links, scores.toDF("src", "score"), "src", "left").fillna(0, "score")
    top_sources = top_per_group(scored, ["dst"], [F.desc("score"), "src"], top_k)
    return top_sources.select("dst", "place", "src", "score")


def sample_edges(edges: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Uniformly sample up to `sample_size` edges per `src`, adding `place` and `out_degree`.

    Edges are ordered by a hash of their id, so sampling is deterministic across retries and reruns.
    """
    sampled = top_per_group(
        edges, ["src"], [F.xxhash64(F.lit(seed), "edge"), "edge"], sample_size
    )
    return sampled.join(
        edges.groupBy("src").agg(F.count("*").alias("out_degree")), "src"
    )
