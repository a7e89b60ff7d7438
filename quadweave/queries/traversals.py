"""Queries that traverse the stored main graph or the table graph of people and packages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadweave.analytics import neighbourhoods, periods, two_hops
from quadweave.graphs.base import within
from quadweave.graphs.extracts import extract_by_names
from quadweave.graphs.subgraph import build_table_subgraph
from quadweave.graphs.tabular import TableGraph
from quadweave.jobs import edit, export
from quadweave.operators import scans, wide
from quadweave.plans.frames import tally, union_all
from quadweave.plans.joins import anti_join
from quadweave.plans.ordering import with_global_row_number
from quadweave.plans.scratch import new_scratch_path
from quadweave.queries.deployment import MAIN, stored_graph, create_working_store
from quadweave.traversal import Traversal, TraversalSource
from quadweave.traversal import predicates as P
from quadweave.traversal.patterns import match_pattern
from quadweave.vocabulary import Role

PAGE_SIZE = 100

# Count the account-owned devices with at least two cores, grouped by hosting region.
HOSTED_DEVICES_CHAIN = [
    ["labelled", "account"],
    ["out", "owns"],
    ["has", "cores", {"test": ["gte", 2]}],
    ["dedup"],
    ["out", "hosted_at"],
    ["group_count", ["region", "text"]],
]

COLLEAGUE_PATTERN = (
    ("fan", "follows", "maintainer"),
    ("fan", "member_of", "org"),
    ("maintainer", "member_of", "org"),
    ("maintainer", "maintains", "package"),
    ("fan", "stars", "package"),
)


def _traversal_source(spark: SparkSession, folder: str) -> TraversalSource:
    return TraversalSource(TableGraph.read(spark, folder))


def two_hop_group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count walks from account to device to site, grouped by account region and site region."""
    names_by_role = {Role.EDGE: ["owns", "hosted_at"], Role.VERTEX_PROPERTY: ["region"]}
    graph = extract_by_names(stored_graph(spark, folder), names_by_role)
    counts = two_hops.two_hop_group_count(
        graph, "account", "owns", "hosted_at", "region"
    )
    return counts.toDF("account_region", "site_region", "walks", "accounts")


def run_traversal_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Run a declarative chain of steps on the main graph and return the persisted result."""
    store = create_working_store(spark, folder)
    output_path = new_scratch_path(spark, "traversal")
    output = edit.run_chain(store, MAIN, HOSTED_DEVICES_CHAIN, output_path)
    return output.table("result").toDF("site_region", "devices")


def filter_by_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Filter people and packages by property ranges, set membership, presence and absence."""
    g = _traversal_source(spark, folder)
    filters = {
        "active_people": g.labelled("person")
        .has("karma", P.between(100, 1000, reading="whole"))
        .has("country", P.within("Velquoria", "Kethmar", "Ånderlö"))
        .has("email")
        .has_not("suspended"),
        "outlier_packages": g.labelled("package")
        .has("downloads", P.outside(10, 1_000_000, reading="whole"))
        .has("license", P.without("closed", "share-alike")),
    }
    filtered_dfs = [
        traversal.to_frame().select(F.lit(name).alias("filter_name"), "vertex_id")
        for name, traversal in filters.items()
    ]
    return union_all(*filtered_dfs)


def search_by_text(spark: SparkSession, folder: str) -> DataFrame:
    """Find packages whose name or description matches prefix, suffix or substring predicates."""
    predicates = {
        "starts": ("name", P.starting_with("lib", reading="string")),
        "ends": ("name", P.ending_with("-core", reading="string")),
        "contains": ("description", P.containing("stream", reading="string")),
        "lacks": ("description", P.not_containing("stream", reading="string")),
    }
    graph = TableGraph.read(spark, folder)
    texts = within(
        graph.properties("name", "description"), graph.labelled("package"), "vertex"
    )
    match_cols = [
        F.when((F.col("key") == key) & predicate.on_term("value"), name)
        for name, (key, predicate) in predicates.items()
    ]
    matches = texts.select("vertex", F.explode(F.array(*match_cols))).toDF(
        "vertex_id", "test_name"
    )
    return matches.dropna().groupBy(matches.columns).agg(F.count("*").alias("matches"))


def value_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Collect property values into one row per vertex and key."""
    return wide.collect_property_values(TableGraph.read(spark, folder))


def property_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Count people per city and year from 2015 to 2025, using city property validity periods."""
    graph = TableGraph.read(spark, folder)
    city_periods = within(
        periods.get_validity_periods(graph, "city", "from", "to"),
        graph.labelled("person"),
        "vertex",
    )
    return periods.count_vertices_over_time(city_periods, 2015, 2025).toDF(
        "year", "city", "people"
    )


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the out-degree, in-degree and total degree of every vertex, by edge label."""
    return neighbourhoods.compute_degrees(TableGraph.read(spark, folder))


def edge_stats_by_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate edges by source label, edge label and target label, with weight statistics."""
    graph = TableGraph.read(spark, folder)
    return neighbourhoods.compute_edge_statistics(
        graph, graph.candidates_with("weight")
    )


def top_packages_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most starred packages for each topic."""
    graph = TableGraph.read(spark, folder)
    candidates = graph.links("tagged", source="package", target="topic")
    star_counts = neighbourhoods.compute_in_degrees(graph.links("stars"), "score")
    top_packages = neighbourhoods.get_top_neighbours(candidates, star_counts, 3)
    return top_packages.toDF("topic_id", "place", "package_id", "stargazers")


def rank_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all packages globally by downloads and assign page numbers for pagination."""
    graph = TableGraph.read(spark, folder)
    downloads = graph.values("downloads", "whole").groupBy("vertex").agg(F.max("value"))
    packages = (
        graph.labelled("package")
        .join(downloads.toDF("vertex", "downloads"), "vertex", "left")
        .join(
            neighbourhoods.compute_in_degrees(graph.links("maintains"), "maintainers"),
            "vertex",
            "left",
        )
    )
    return with_global_row_number(
        packages, [F.desc_nulls_last("downloads"), "vertex"]
    ).selectExpr(
        "vertex AS package_id",
        "place",
        f"(place - 1) DIV {PAGE_SIZE} + 1 AS page",
        "downloads",
        "coalesce(maintainers, 0) AS maintainers",
        "downloads / maintainers AS per_maintainer",
    )


def sample_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic uniform sample of up to five outgoing edges per vertex."""
    sampled = neighbourhoods.sample_edges(
        TableGraph.read(spark, folder).edges_labelled(), 5
    )
    return sampled.selectExpr(
        "src", "place AS slot", "out_degree", "edge AS edge_id", "dst"
    )


def distinct_two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct vertices each follower reaches in two hops, plus the raw walk count."""
    follows = TableGraph.read(spark, folder).edges_labelled("follows")
    return two_hops.compute_two_hop_reach(follows).withColumnRenamed("src", "vertex_id")


def contact_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return each package's maintainer emails, falling back to their organisations' emails."""

    def get_emails(contacts: Traversal, branch: str) -> Traversal:
        return contacts.values("email", reading="text").tag("branch", branch)

    packages = _traversal_source(spark, folder).labelled("package").as_("package_id")
    emails = packages.coalesce(
        lambda package: get_emails(package.in_("maintains"), "maintainer"),
        lambda package: get_emails(package.in_("maintains").out("member_of"), "org"),
        lambda package: package.constant(None).tag("branch", "none"),
    )
    return (
        emails.as_("email")
        .select("package_id", "email", "branch")
        .to_counts()
        .drop("count")
    )


def union_optional_walk(spark: SparkSession, folder: str) -> DataFrame:
    """Count walks from people to starred or maintained packages, or to their topics if tagged."""
    people = _traversal_source(spark, folder).labelled("person").as_("person")
    packages = people.union(
        lambda person: person.out("stars").tag("via", "stars"),
        lambda person: person.out("maintains").tag("via", "maintains"),
    )
    endpoints = packages.optional(lambda package: package.out("tagged")).as_("end_id")
    walks = endpoints.select("end_id", "person", "via").to_counts("walks")
    return walks.groupBy("end_id").agg(
        F.expr("sum(if(via = 'stars', walks, 0)) AS via_stars"),
        F.expr("sum(if(via = 'maintains', walks, 0)) AS via_maintains"),
        F.count_distinct("person").alias("people"),
    )


def where_not_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Find non-archived packages that have dependents but are deprecated or unmaintained."""
    graph = TableGraph.read(spark, folder)
    maintains = anti_join(
        graph.links("maintains"), graph.flagged("suspended").toDF("src"), "src"
    )
    dependencies = neighbourhoods.drop_self_loops(graph.links("depends_on"))
    dfs_to_count = {
        "package": graph.labelled("package"),
        "archived": graph.labelled("archived"),
        "dependents": dependencies.selectExpr("dst AS vertex"),
        "maintainers": maintains.selectExpr("dst AS vertex"),
        "deprecations": graph.flagged("deprecated"),
    }
    in_use = tally(["vertex"], dfs_to_count).where(
        "package > 0 AND archived = 0 AND dependents > 0"
    )
    return in_use.selectExpr(
        "vertex AS package_id",
        "dependents",
        "maintainers = 0 AS unmaintained",
        "deprecations > 0 AS deprecated",
    ).where("unmaintained OR deprecated")


def match_colleague_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Find people who follow a colleague and star a package that the colleague maintains."""
    bindings = match_pattern(TableGraph.read(spark, folder), COLLEAGUE_PATTERN)
    return bindings.where("fan <> maintainer")


def recommend_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend up to five packages per person that their followees starred but they have not."""
    graph = TableGraph.read(spark, folder)
    follows = graph.links("follows", source="person")
    stars = graph.links("stars", target="package")
    recommendations = two_hops.recommend(follows, stars, 5)
    return recommendations.toDF("person_id", "place", "package_id", "score")


def extract_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Export the subgraph induced by package edges created in 2025 and summarise its vertices."""
    graph = TableGraph.read(spark, folder)
    filtered_edges = graph.counting_edge_rows.where(
        "edge_label IN ('depends_on', 'maintains', 'tagged') "
        "AND created_at >= TIMESTAMP_NTZ '2025-01-01' AND created_at < TIMESTAMP_NTZ '2026-01-01'"
    )
    subgraph = export.export_table_graph(
        build_table_subgraph(graph, filtered_edges), new_scratch_path(spark, "graph")
    )
    return scans.vertex_summary(subgraph).selectExpr(
        "vertex AS vertex_id", "labels", "properties", "out_edges", "in_edges"
    )
