"""Queries that combine maps, records, aggregates, patterns and writes in a single traversal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadweave.functions import values
from quadweave.graphs.tabular import TableGraph
from quadweave.jobs.reification import Reification, reify_edges
from quadweave.queries.deployment import (
    CATALOG,
    LIB,
    load_filtered_source,
    create_working_store,
)
from quadweave.traversal import Traversal, TraversalSource
from quadweave.traversal.patterns import Link, Not, Optional, Value

AUTHOR = LIB + "author"
CITES = LIB + "cites"
YEAR = LIB + "year"
CONFIGURATION_KEYS = ["model", "cores", "memory", "active"]

CREDITS = Reification(
    edge_label=AUTHOR,
    vertex_label=LIB + "Credit",
    to_label=LIB + "credit",
    from_label=LIB + "agent",
    origin_key=LIB + "movedFrom",
    count_key=LIB + "credits",
)

LICENSE_CONFLICT = (
    Link("package", "depends_on", "dependency"),
    Value("dependency", "license", "license", "text"),
    Not(Value("package", "license", "license", "text")),
    Not(
        Link("_insider", "maintains", "package"),
        Link("_insider", "maintains", "dependency"),
    ),
    Optional(
        Link("contact", "maintains", "dependency"),
        Link("_maintainer", "follows", "contact"),
        Link("_maintainer", "maintains", "package"),
        Optional(Value("contact", "email", "email", "text")),
    ),
)


def rank_property_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each combination of model, cores, memory and active status by vertex count."""
    vertices = load_filtered_source(spark, folder, [], CONFIGURATION_KEYS).V()
    maps = vertices.as_("vertex").value_map(
        *CONFIGURATION_KEYS, reading="term", distinct=True
    )
    counts = maps.summarize(
        vertices=lambda group: group.count(),
        first_vertex=lambda group: group.select("vertex").term().min(),
    )
    ranked = (
        counts.order("vertices", descending=True).then("first_vertex").rank("place")
    )
    ranked = ranked.as_("vertices", "vertices").as_("first_vertex", "first_vertex")
    entries = ranked.select("key").unfold(keep_empty=True).as_("prop_key", "key")
    exploded = entries.select("value").unfold(keep_empty=True).as_("value")
    rows = exploded.select("place", "vertices", "first_vertex", "prop_key", "value")
    types = {
        "long_value": "whole",
        "double_value": "double",
        "boolean_value": "boolean",
    }
    return rows.to_frame().withColumns(
        {c: values.read_as("value", t) for c, t in types.items()}
    )


def author_bibliographies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each author's works by citations, excluding self-citations, with total and h-index."""

    def count_citations(work: Traversal) -> Traversal:
        return work.in_(CITES).dedup().count()

    def count_self_citations(work: Traversal) -> Traversal:
        return work.match(
            Link("citer", CITES, "work"), Link("citer", AUTHOR, "author")
        ).count()

    def rank_works(author: Traversal) -> Traversal:
        works = (
            author.as_("author")
            .in_(AUTHOR)
            .dedup()
            .as_("work")
            .as_("year", (YEAR, "int"))
        )
        counts = works.as_("citers", count_citations).as_(
            "own", count_self_citations, using=["author", "work"]
        )
        records = counts.term().math(
            "struct(it AS term, year AS year, citers - own AS count)"
        )
        return records.order("count", True).then("year", True).then("term").fold()

    g = load_filtered_source(spark, folder, [AUTHOR, CITES], [YEAR], CATALOG)
    authors = g.labelled(LIB + "Author").as_("ranked", rank_works).term().as_("author")
    authors_df = authors.select("author", "ranked").to_frame()
    return authors_df.selectExpr(
        "author",
        "bigint(size(ranked)) AS works",
        "aggregate(ranked, 0L, (total, work) -> total + work.count) AS citations",
        "bigint(size(filter(ranked, (work, ahead) -> work.count > ahead))) AS h_index",
        "get(ranked, 0).year AS top_year",
        "if(size(ranked) > 0, array_join(ranked.term, ' '), null) AS bibliography",
    )


def spare_memory_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum in-service memory per model, and the portion with a retired spare of the same size."""

    def memory_sizes(vertices: Traversal) -> Traversal:
        return vertices.values("memory", reading="whole")

    vertices = load_filtered_source(spark, folder, [], ["model", "memory"]).V()
    with_spares = vertices.aggregate(
        "spares", lambda v: memory_sizes(v.has_label("retired"))
    )
    per_model = with_spares.not_(lambda v: v.has_label("retired")).summarize(
        ("model", "literal"),
        vertices=lambda group: group.count(),
        sizes=lambda group: memory_sizes(group).stats(),
        covered=lambda group: memory_sizes(group).among("spares").stats(),
    )
    return per_model.to_frame().select(
        F.col("key").alias("model"),
        "vertices",
        F.zeroifnull("sizes.count").alias("sizes"),
        F.zeroifnull("covered.count").alias("covered"),
        F.col("sizes.max").alias("largest"),
        F.col("sizes.sum").cast("string").alias("total"),
        F.col("covered.sum").cast("string").alias("covered_total"),
    )


def match_license_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find dependencies with a different license and no shared maintainer, with any contacts."""
    packages = (
        TraversalSource(TableGraph.read(spark, folder))
        .labelled("package")
        .has("license")
    )
    conflicts = packages.match(*LICENSE_CONFLICT)
    return conflicts.select(
        "package", "dependency", "license", "contact", "email"
    ).to_frame()


def reify_author_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Reify each author edge in the catalog as a credit vertex and return the stored credits."""
    _, report = reify_edges(create_working_store(spark, folder), CATALOG, CREDITS)
    return report.toDF(
        "work", "author", "credit", "prop_key", "value", "moved_from", "credits"
    )
