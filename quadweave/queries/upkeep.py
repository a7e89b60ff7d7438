"""Traversal queries for planning equipment audits and maintenance in the main graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadweave.queries.deployment import (
    MAIN,
    load_filtered_source,
    create_working_store,
)
from quadweave.traversal import Named, Traversal, TraversalSource
from quadweave.traversal import predicates as P

SLOW_LATENCY_THRESHOLD = 50
LARGE_DEVICE_CORES = 16
STANDBY_DEVICES = 2
AUDIT_SAMPLES_PER_SITE = 2


def _hosted_devices(site: Traversal) -> Traversal:
    return site.in_("hosted_at").dedup()


def outermost_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Map each site to its root ancestors in the `within` hierarchy, for cost rollups.

    A site with no parent is its own root.
    """

    def parent(site: Traversal) -> Traversal:
        return site.out("within")

    sites = (
        load_filtered_source(spark, folder, ["within"], [])
        .labelled("site")
        .as_("site_id")
    )
    roots = sites.choose(
        parent,
        lambda child: child.repeat(
            parent, until=lambda site: site.not_(parent), once=True
        ),
    )
    return roots.as_("outermost_id").select("site_id", "outermost_id").to_frame()


def slow_link_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each vertex is an endpoint of a slow link, to identify common causes."""
    links = (
        load_filtered_source(spark, folder, ["links_to"], ["latency"])
        .E()
        .has_label("links_to")
    )

    def is_slow(link: Traversal) -> Traversal:
        return link.values("latency", reading="double").is_(
            P.inside(SLOW_LATENCY_THRESHOLD, float("inf"))
        )

    return links.where(is_slow).both_v().to_counts("ends")


def relay_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return devices with inbound and outbound links, and the number of peers an outage affects."""
    devices = load_filtered_source(spark, folder, ["links_to"], []).labelled("device")
    relays = devices.and_(lambda d: d.in_("links_to"), lambda d: d.out("links_to"))
    peer_counts = relays.project(
        device_id=None, peers=lambda d: d.both("links_to").dedup().count()
    )
    return peer_counts.to_frame()


def site_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's first label and sorted names and regions, for a lookup service."""
    sites = load_filtered_source(spark, folder, [], ["name", "region"]).labelled("site")
    csv_columns = [
        F.array_join(F.col("properties")[key], ",") for key in ("name", "region")
    ]
    entries = sites.element_map("name", "region", reading="text").to_frame()
    return entries.select("id", "label", *csv_columns).toDF(
        "site_id", "label", "names", "regions"
    )


def hosting_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each vertex appears on an account -> equipment -> hosting site path."""
    accounts = load_filtered_source(spark, folder, ["owns", "hosted_at"], []).labelled(
        "account"
    )
    paths = accounts.with_path().out("owns").out("hosted_at").path()
    return paths.unfold().to_counts("visits").toDF("vertex_id", "visits")


def device_rotation(spark: SparkSession, folder: str) -> DataFrame:
    """Select each site's standby devices and the device to replace, ranked by core count.

    The standbys directly follow the top-ranked device, and the lowest-ranked one is replaced.
    Only devices with a finite core count are ranked, and each gets at most one duty.
    """

    def rank_by_cores(site: Traversal) -> Traversal:
        is_finite = P.inside(float("-inf"), float("inf"))
        cores = (
            _hosted_devices(site)
            .as_("device_id")
            .values("cores", reading="number")
            .is_(is_finite)
        )
        return cores.order().dedup("device_id").order(descending=True)

    def assign_duties(site: Traversal) -> Traversal:
        candidates = (
            rank_by_cores(site)
            .skip(1)
            .union(
                lambda remaining: remaining.limit(STANDBY_DEVICES).tag(
                    "duty", "standby"
                ),
                lambda remaining: remaining.tail(1).tag("duty", "replace"),
            )
        )
        return candidates.order(Named("duty")).dedup("device_id")

    sites = (
        load_filtered_source(spark, folder, ["hosted_at"], ["cores"])
        .labelled("site")
        .as_("site_id")
    )
    return sites.local(assign_duties).select("site_id", "duty", "device_id").to_frame()


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of two devices per site for auditing."""
    sites = (
        load_filtered_source(spark, folder, ["hosted_at"], [])
        .labelled("site")
        .as_("site_id")
    )
    sampled = sites.local(
        lambda site: _hosted_devices(site).sample(AUDIT_SAMPLES_PER_SITE)
    )
    return sampled.as_("device_id").select("site_id", "device_id").to_frame()


def tier_large_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the tier of high-core-count devices with `large`, and read that tier back."""
    store = create_working_store(spark, folder)
    devices = TraversalSource(store.graph(MAIN)).labelled("device")
    large_devices = devices.has("cores", P.gte(LARGE_DEVICE_CORES))
    store = store.apply(
        large_devices.set_property("tier", "large", cardinality="single")
    )
    return TraversalSource(store.graph(MAIN)).V().has("tier", "large").to_frame()


def label_unhosted_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Add the label `unhosted` to devices with no hosting site, and read them back."""
    store = create_working_store(spark, folder)
    devices = TraversalSource(store.graph(MAIN)).labelled("device")
    store = store.apply(
        devices.not_(lambda device: device.out("hosted_at")).add_vertex("unhosted")
    )
    return TraversalSource(store.graph(MAIN)).labelled("unhosted").to_frame()
