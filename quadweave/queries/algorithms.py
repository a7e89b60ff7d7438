"""Graph algorithm queries: path finding, reachability, community detection and machine learning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadweave.analytics import communities, learning, paths, reachability, similarity
from quadweave.analytics.neighbourhoods import to_undirected
from quadweave.graphs.tabular import TableGraph
from quadweave.queries.deployment import CATALOG, LIB, stored_graph
from quadweave.sources.tables import read_table

PATH_TARGET = "person-0"
# Verdicts and edges on or after these dates are held out as test sets for model evaluation.
VERDICT_TEST_START = "TIMESTAMP_NTZ '2026-01-11'"
EDGE_TEST_START = "TIMESTAMP_NTZ '2025-10-01'"


def _load_social_graph(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load the person vertices and the undirected `follows` edges between them."""
    graph = TableGraph.read(spark, folder)
    return graph.labelled("person"), to_undirected(
        graph.links("follows", "person", "person")
    )


def simple_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find dependency paths of up to three hops that end at a deprecated vertex."""
    graph = TableGraph.read(spark, folder)
    paths_df = paths.simple_paths(
        graph.edges_labelled("depends_on"), graph.flagged("deprecated"), 3
    )
    return paths_df.select(
        *paths.path_to_columns(["v0", "v1", "v2", "v3"]), "hops", "walks"
    )


def cyclic_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find dependency cycles of up to four edges."""
    cycles = paths.find_short_cycles(
        TableGraph.read(spark, folder).links("depends_on"), 4
    )
    return cycles.select(*paths.path_to_columns(["v1", "v2", "v3", "v4"]), "hops")


def repeat_until_root(spark: SparkSession, folder: str) -> DataFrame:
    """Find the roots of each person's reporting hierarchy and the hop count to each."""
    links = TableGraph.read(spark, folder).links("reports_to")
    return reachability.find_roots(links).toDF("vertex_id", "root_id", "hops")


def concept_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the descendant concepts and works at any depth for each catalog concept."""
    graph = stored_graph(spark, folder, CATALOG)
    rolled_up = reachability.roll_up_hierarchy(
        graph.labelled(LIB + "Concept"),
        graph.links(LIB + "broader"),
        graph.links(LIB + "subject"),
    )
    return rolled_up.toDF("concept", "descendants", "depth", "works")


def dependency_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the direct and transitive dependencies of every vertex."""
    return reachability.transitive_closure(
        TableGraph.read(spark, folder).links("depends_on")
    )


def shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute `follows` distances to `PATH_TARGET`. Null or negative weights default to 1."""
    graph = TableGraph.read(spark, folder)
    follows = graph.counting_edge_rows.where("edge_label = 'follows'")
    edges = follows.selectExpr("src", "dst", "if(weight >= 0, weight, 1d) AS cost")
    target = graph.vertices.where(F.col("vertex") == PATH_TARGET)
    return reachability.shortest_paths(edges, target).selectExpr(
        "src AS vertex_id", "hops", "cost"
    )


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the undirected `follows` graph."""
    components = communities.connected_components(*_load_social_graph(spark, folder))
    return components.withColumnRenamed("vertex", "vertex_id")


def neighbour_vote_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each person a community using ten iterations of label propagation."""
    assignments = communities.propagate_labels(
        *_load_social_graph(spark, folder), iterations=10
    )
    return assignments.withColumnRenamed("vertex", "vertex_id")


def triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's triangle count and local clustering coefficient."""
    counts = communities.triangle_counts(*_load_social_graph(spark, folder))
    return counts.withColumnRenamed("vertex", "vertex_id")


def approx_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count each person's followers and estimate their audience size within four hops."""
    graph = TableGraph.read(spark, folder)
    audiences = reachability.estimate_audience(
        graph.labelled("person"), graph.links("follows"), 4
    )
    return audiences.withColumnRenamed("vertex", "vertex_id")


def approx_similar_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Find package pairs that share at least two stargazers and have a similarity of at least 0.2."""
    graph = TableGraph.read(spark, folder)
    stars = graph.links("stars", target="package")
    pairs = similarity.find_similar_targets(stars, threshold=0.2, min_shared=2)
    return pairs.toDF("package_a", "package_b", "shared", "similarity")


def classify_bot_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Score each person's bot likelihood, training only on moderator verdicts before the cutoff."""
    graph = TableGraph.read(spark, folder)
    labelled_reviews = read_table(spark, folder, "account_reviews").dropna(
        subset="is_bot"
    )
    verdicts = labelled_reviews.selectExpr(
        "vertex_id AS vertex",
        "is_bot AS verdict",
        f"if(reviewed_at < {VERDICT_TEST_START}, 'train', 'test') AS split",
    )
    train_df = verdicts.where("split = 'train'").drop("split")
    scores = learning.classify_vertices(graph, graph.labelled("person"), train_df)
    return scores.join(verdicts, "vertex", "left").selectExpr(
        "vertex AS vertex_id", "coalesce(split, 'unlabelled') AS split", "score"
    )


def predict_links(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the top ten people each follower will follow, training on edges before the cutoff."""
    graph = TableGraph.read(spark, folder)
    train_edges = graph.counting_edge_rows.where(f"created_at < {EDGE_TEST_START}")
    follows = (
        train_edges.where("edge_label = 'follows'").select("src", "dst").distinct()
    )
    suggestions = learning.predict_links(graph.labelled("person"), follows, 10)
    return suggestions.toDF("person_id", "place", "suggested_id", "score")


def vertex_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each connected person in 16 dimensions so that neighbours have similar vectors."""
    _, neighbours = _load_social_graph(spark, folder)
    embeddings = learning.embed_vertices(neighbours, dimensions=16)
    return embeddings.selectExpr(
        "vertex AS vertex_id", "posexplode(embedding) AS (dim, coordinate)"
    )
