"""Graph machine learning: vertex classification, link prediction and vertex embeddings."""

import json
import warnings

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadweave.analytics.neighbourhoods import compute_in_degrees, drop_self_loops
from quadweave.analytics.two_hops import HUB_DEGREE_THRESHOLD, TwoHopPairs
from quadweave.functions import values
from quadweave.graphs.base import PropertyGraph, to_incidence_rows, within
from quadweave.plans.frames import replicate_rows, tally, union_all
from quadweave.plans.joins import join, semi_join
from quadweave.plans.ordering import top_per_group, with_global_row_number
from quadweave.plans.scratch import (
    materialize,
    materialize_all,
    materialize_with_metrics,
)

FEATURE_BUCKETS = 1 << 20
_MAX_ITERATIONS = 200


def build_vertex_features(graph: PropertyGraph) -> DataFrame:
    """Return log-scaled (vertex, feature, amount) rows for all edge labels and property keys.

    Per label, the features are the out-degree, in-degree and number of mutual neighbours. Per key,
    they are the property count and the maximum numeric or boolean value.
    """

    def build_feature_array(name_col: str, **amounts: Column) -> Column:
        entries = [
            F.struct(
                F.concat(F.lit(f"{prefix} "), name_col),
                amount.cast("double").alias("amount"),
            )
            for prefix, amount in amounts.items()
        ]
        return F.array(*entries).alias("features")

    edge_features = (
        to_incidence_rows(graph.edges_labelled())
        .groupBy("vertex", "label", "other")
        .agg(*[F.count_if(F.col("side") == side).alias(side) for side in ("out", "in")])
        .withColumn("mutual", F.least("out", "in") > 0)
        .groupBy("vertex", "label")
        .agg(
            build_feature_array(
                "label", out=F.sum("out"), into=F.sum("in"), mutual=F.count_if("mutual")
            )
        )
    )
    numeric_value = F.coalesce(
        values.finite(values.read_as("value", "number")),
        values.read_as("value", "boolean").cast("double"),
    )
    property_features = graph.vertex_properties.groupBy("vertex", "key").agg(
        build_feature_array("key", count=F.count("*"), greatest=F.max(numeric_value))
    )
    return (
        union_all(edge_features, property_features)
        .select("vertex", F.inline("features").alias("feature", "amount"))
        .where("amount <> 0")
        .withColumn("amount", F.signum("amount") * F.log1p(F.abs("amount")))
    )


def _to_sparse_vector(size: int, entries: Column) -> Column:
    """Convert sorted (index, amount) entries to a sparse ML vector, via JSON to stay in the JVM."""
    fields = {"type": F.lit(0), "size": F.lit(size)}
    fields |= {"indices": entries["index"], "values": entries["amount"]}
    vector = F.struct(*[field.alias(name) for name, field in fields.items()]).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def classify_vertices(
    graph: PropertyGraph, vertices: DataFrame, examples: DataFrame
) -> DataFrame:
    """Return (vertex, score) with the positive-class probability for each of `vertices`.

    `examples` has a `vertex` and a boolean `verdict` label. The model is a logistic regression on
    their features from `build_vertex_features`, hashed into `FEATURE_BUCKETS` buckets. With no
    features or fewer than two classes, every score is 0.5. Warns if the fit does not converge.
    """
    bucket = F.pmod(F.xxhash64("feature"), F.lit(FEATURE_BUCKETS)).alias("bucket")
    hashed_features = (
        build_vertex_features(graph)
        .groupBy("vertex", bucket)
        .agg(F.sum("amount").alias("amount"))
    )
    features, examples = materialize_all(
        hashed_features, within(examples, vertices, "vertex")
    )
    active_buckets = within(features, examples, "vertex").select("bucket").distinct()
    index = F.row_number().over(Window.orderBy("bucket")) - 1
    active_buckets, metrics = materialize_with_metrics(
        active_buckets.withColumn("index", index)
    )
    if not metrics["rows"] or examples.select("verdict").distinct().count() < 2:
        return vertices.select("vertex", F.lit(0.5).alias("score"))

    entries = F.sort_array(F.collect_list(F.struct("index", "amount"))).alias("entries")
    vertex_entries = (
        join(features, active_buckets, "bucket").groupBy("vertex").agg(entries)
    )
    dataset = materialize(
        vertices.join(vertex_entries, "vertex", "left")
        .join(examples, "vertex", "left")
        .withColumn("entries", F.coalesce("entries", F.array()))
    )
    vector = _to_sparse_vector(metrics["rows"], F.col("entries")).alias("features")
    training_data = dataset.select(vector, F.expr("double(verdict) AS label")).dropna(
        subset="label"
    )
    model = LogisticRegression(regParam=0.01, maxIter=_MAX_ITERATIONS, tol=1e-5).fit(
        training_data
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        warnings.warn(
            f"the fit did not converge in {_MAX_ITERATIONS} iterations", stacklevel=2
        )

    weights = F.from_json(
        F.lit(json.dumps(list(model.coefficients.toArray()))), "array<double>"
    )
    margin = F.aggregate(
        "entries",
        F.lit(model.intercept),
        lambda acc, x: acc + x.amount * weights[x["index"]],
    )
    return dataset.select("vertex", F.round(1 / (1 + F.exp(-margin)), 6).alias("score"))


def _estimate_link_probabilities(
    pairs: DataFrame, hub_pair_counts: DataFrame
) -> DataFrame:
    """Return (reverse, level, share): the fraction of linked pairs in each evidence bucket.

    Pairs connected only through hubs are missing from `pairs`, so their count is derived by
    subtracting the enumerated pairs from `hub_pair_counts`. The probability never decreases with
    more evidence, and is 0 with no evidence.
    """
    enumerated_pairs = drop_self_loops(pairs)
    pair_counts = union_all(
        enumerated_pairs.selectExpr(
            "reverse", "paths + via_hub AS paths", "1 AS pairs", "linked"
        ),
        pairs.selectExpr("0 AS reverse", "via_hub AS paths", "-1 AS pairs"),
        hub_pair_counts.selectExpr(
            "0 AS reverse", "via_hub AS paths", "targets AS pairs"
        ),
    )
    link_rate = F.expr(
        "if(reverse + level > 0, nvl(sum(linked), 0) / (sum(pairs) + 1), 0d) AS share"
    )
    link_rates = pair_counts.groupBy(
        "reverse", _path_count_bucket(F.col("paths")).alias("level")
    ).agg(link_rate)
    cumulative_window = Window.orderBy("level")
    max_without_reverse = F.max(F.when(F.col("reverse") == 0, F.col("share"))).over(
        cumulative_window
    )
    monotonic_rate = F.when(F.col("reverse") == 0, max_without_reverse).otherwise(
        F.max("share").over(cumulative_window)
    )
    return link_rates.withColumn("share", monotonic_rate)


def _path_count_bucket(path_count: Column) -> Column:
    return F.ceil(F.log2(1 + path_count))


def predict_links(
    vertices: DataFrame,
    links: DataFrame,
    top_k: int,
    hub_degree: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return (src, place, dst, score): `top_k` new targets for each of `vertices` with a link.

    A pair's features are whether the reverse link exists and the number of two-hop paths between
    its vertices. The link probability is the fraction of such pairs that are already linked,
    combined with a popularity prior for the target. Short lists are backfilled with popular
    vertices, up to `top_k` where possible.
    """
    vertices, all_links = materialize_all(vertices, links)
    links = drop_self_loops(all_links)
    vertex_count = max(vertices.count(), 1)
    popularity = vertices.join(
        compute_in_degrees(links, "sources"), "vertex", "left"
    ).fillna(0, "sources")
    ranked_targets = with_global_row_number(
        popularity, [F.desc("sources"), "vertex"]
    ).selectExpr(
        "vertex AS dst",
        "place AS rank",
        f"sources / (sources + {vertex_count}) AS prior",
    )
    ranked_targets = materialize(ranked_targets)

    sources = within(all_links.groupBy("src").count(), vertices, "src")
    backfill_limits = sources.withColumn(
        "count", F.least(F.col("count") + top_k + 1, F.lit(vertex_count))
    )
    two_hop_pairs = TwoHopPairs(links, join(links, ranked_targets, "dst"), hub_degree)
    signals = {
        "linked": links,
        "reverse": links.selectExpr("dst AS src", "src AS dst"),
        "paths": two_hop_pairs.listed,
        "itself": sources.selectExpr("src", "src AS dst"),
        "popular": join(
            replicate_rows(backfill_limits, "count", "rank"), ranked_targets, "rank"
        ),
        "popular_behind_hub": two_hop_pairs.first_behind_hubs(
            ["rank"], top_k + 1, spare=links
        ),
    }
    pair_features = two_hop_pairs.mark(
        semi_join(tally(["src", "dst"], signals), sources, "src")
    )
    pairs = materialize(join(pair_features, ranked_targets, "dst"))

    probabilities = _estimate_link_probabilities(
        pairs, semi_join(two_hop_pairs.behind_hubs(), sources, "src")
    )
    unlinked_pairs = drop_self_loops(pairs).where("linked = 0")
    scored = unlinked_pairs.withColumn(
        "level", _path_count_bucket(F.col("paths") + F.col("via_hub"))
    )
    scored = join(scored, probabilities, ["reverse", "level"])
    scored = scored.selectExpr("src", "dst", "1 - (1 - share) * (1 - prior) AS score")
    predictions = top_per_group(scored, ["src"], [F.desc("score"), "dst"], top_k)
    return predictions.select("src", "place", "dst", "score")


def embed_vertices(
    neighbours: DataFrame, dimensions: int = 16, iterations: int = 3, seed: int = 0
) -> DataFrame:
    """Return (vertex, embedding) unit vectors that are similar for (vertex, other) neighbours.

    Each vertex starts with a random unit vector, which is repeatedly replaced by the normalised
    mean over itself and its neighbours: a random projection of its neighbourhood (Chen et al. 2019).
    """
    neighbours = materialize(neighbours)
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    vertices = neighbours.select("vertex").distinct()
    adjacency = neighbours.union(vertices.select("vertex", "vertex"))

    def normalise(vectors: DataFrame) -> DataFrame:
        norm_expr = f"sqrt({' + '.join(f'{c} * {c}' for c in dim_cols)}) AS length"
        unit_exprs = [
            f"coalesce(try_divide({c}, length), {dimensions**-0.5}d) AS {c}"
            for c in dim_cols
        ]
        return vectors.selectExpr("*", norm_expr).selectExpr("vertex", *unit_exprs)

    random_exprs = [f"double(xxhash64({seed}, '{c}', vertex)) AS {c}" for c in dim_cols]
    embeddings = normalise(vertices.selectExpr("vertex", *random_exprs))
    sum_exprs = [F.expr(f"sum({c}) AS {c}") for c in dim_cols]
    for _ in range(iterations):
        messages = join(
            adjacency, embeddings.withColumnRenamed("vertex", "other"), "other"
        )
        embeddings = normalise(messages.groupBy("vertex").agg(*sum_exprs))
    return embeddings.select("vertex", F.array(*dim_cols).alias("embedding"))
