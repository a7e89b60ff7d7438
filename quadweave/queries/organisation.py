"""Organisational queries that use collection steps, running totals and upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadweave.graphs.tabular import TableGraph
from quadweave.jobs.grouping import GroupingPlan, group_by_value
from quadweave.queries.deployment import MAIN, create_working_store
from quadweave.traversal import Named, Traversal, TraversalSource
from quadweave.traversal import predicates as P

ESCALATION_LEVELS = 3
REGIONS = GroupingPlan(key="region", group_label="region", edge_label="located_in")


def _people(spark: SparkSession, folder: str) -> Traversal:
    return (
        TraversalSource(TableGraph.read(spark, folder)).labelled("person").as_("person")
    )


def skill_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """For each person-manager pair, list the shared skills and those only the person has."""

    def collect_skills(person: Traversal) -> Traversal:
        return person.values("skill", reading="text").fold()

    pairs = (
        _people(spark, folder)
        .as_("own", collect_skills)
        .out("reports_to")
        .as_("manager")
    )
    own_skills = (
        pairs.dedup("person", "manager").as_("theirs", collect_skills).select("own")
    )
    shared = own_skills.intersect(Named("theirs")).conjoin(",").as_("shared")
    uncovered = (
        shared.select("own").difference(Named("theirs")).conjoin(",").as_("uncovered")
    )
    return uncovered.select("person", "manager", "shared", "uncovered").to_frame()


def license_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Count each maintainer's distinct licenses and list the top three by package count."""

    def count_packages_by_license(person: Traversal) -> Traversal:
        licenses = (
            person.out("maintains").as_("package").values("license", reading="text")
        )
        return (
            licenses.as_("license")
            .dedup("package", "license")
            .group_count()
            .fold()
            .to_map()
        )

    portfolios = (
        _people(spark, folder).local(count_packages_by_license).as_("portfolio")
    )
    with_counts = portfolios.size().is_(P.gt(0)).as_("licenses").select("portfolio")
    with_totals = (
        with_counts.reduce_items("sum", "value")
        .math("bigint(it)", "exact")
        .as_("grants")
    )
    top_licenses = (
        with_totals.select("portfolio")
        .order_items("value", descending=True)
        .slice_items(0, 3)
    )
    with_names = top_licenses.conjoin(",", "key").as_("main_licenses")
    return with_names.select("person", "licenses", "grants", "main_licenses").to_frame()


def escalation_routes(spark: SparkSession, folder: str) -> DataFrame:
    """List reporting paths of up to three levels, with names and cumulative karma."""

    def step_to_manager(person: Traversal) -> Traversal:
        return (
            person.out("reports_to")
            .simple_path()
            .sack("karma", "sum", ("karma", "whole"))
        )

    people = _people(spark, folder).with_path().with_sack("karma")
    routes = people.repeat(
        step_to_manager, times=ESCALATION_LEVELS, emit=True, loops="level"
    ).as_("contact")
    named_routes = routes.path(vertices="name").conjoin(" > ").as_("route")
    counts = named_routes.select(
        "person", "contact", "level", "karma", "route"
    ).to_counts("walks")
    return counts.withColumn("karma", F.col("karma").cast("string"))


def outranked_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Find people with more karma than one of their managers, with both karma values."""
    karma = "karma", "whole"
    managers = (
        _people(spark, folder)
        .out("reports_to")
        .as_("manager")
        .dedup("person", "manager")
    )
    outranked = managers.where(P.lt("person"), by=karma).project(
        person=Named("person"),
        manager=None,
        karma=Named("person", karma),
        manager_karma=karma,
    )
    return outranked.to_frame()


def merge_region_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a vertex per region, link its members to it and return the stored member counts."""
    store = group_by_value(create_working_store(spark, folder), MAIN, REGIONS)
    regions = TraversalSource(store.graph(MAIN)).labelled(REGIONS.group_label)
    return regions.project(
        region=(REGIONS.name_key, "term"),
        members=lambda v: v.in_(REGIONS.edge_label).count(),
    ).to_frame()
