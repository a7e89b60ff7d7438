"""Traversal queries over the devices, sites and accounts in the main graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadweave.functions import values
from quadweave.graphs.extracts import extract_by_names
from quadweave.jobs.published import report_net_change
from quadweave.plans.joins import join
from quadweave.plans.ordering import with_global_row_number
from quadweave.queries.deployment import (
    MAIN,
    with_predicate_term_text,
    load_filtered_source,
    stored_graph,
    create_working_store,
)
from quadweave.sources.quads import is_in_graph
from quadweave.sources.tables import read_table
from quadweave.traversal import Traversal, TraversalSource
from quadweave.traversal import predicates as P
from quadweave.traversal.chains import build_traversal
from quadweave.vocabulary import Role

SLOWEST_LINKS_LIMIT = 100
TOP_DEVICES_LIMIT = 3

# Add an edge from each account to the sites that host its equipment, weighted by walk count.
PRESENCE_CHAIN = [
    ["labelled", "account"],
    ["as", "account"],
    ["out", "owns"],
    ["out", "hosted_at"],
    ["tally", "walks"],
    [
        "add_edge",
        "relies_on",
        {"source": "account", "properties": {"weight": {"named": "walks"}}},
    ],
]


def _traversal_source(spark: SparkSession, folder: str) -> TraversalSource:
    return TraversalSource(stored_graph(spark, folder))


def _model(device: Traversal) -> Traversal:
    return device.values("model", reading="text")


def _latency(link: Traversal) -> Traversal:
    return link.values("latency", reading="double").is_(
        P.inside(float("-inf"), float("inf"))
    )


def link_latency_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean outgoing link latency per device model, to identify slow hardware."""
    g = load_filtered_source(spark, folder, ["links_to"], ["model", "latency"])
    links = g.E().has_label("links_to")
    mean_latencies = links.group(lambda link: _model(link.out_v()), _latency, "mean")
    return mean_latencies.to_frame().toDF("model", "mean_latency")


def slowest_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 highest link latencies with the endpoints of each link."""
    links = _traversal_source(spark, folder).E().has_label("links_to").as_("edge_id")
    slowest = (
        _latency(links).as_("latency").order(descending=True).limit(SLOWEST_LINKS_LIMIT)
    )
    endpoints = (
        slowest.select("edge_id")
        .out_v()
        .as_("src_id")
        .select("edge_id")
        .in_v()
        .as_("dst_id")
    )
    return endpoints.select("edge_id", "src_id", "dst_id", "latency").to_frame()


def enclosing_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each site with all of its ancestors along `within` edges, at any depth."""
    sites = _traversal_source(spark, folder).labelled("site").as_("site_id")
    ancestors = sites.repeat(lambda site: site.out("within"), emit=True, once=True)
    return ancestors.as_("enclosing_id").select("site_id", "enclosing_id").to_frame()


def hosting_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each simple path from account to owned device to hosting site, with its walk count."""
    accounts = _traversal_source(spark, folder).labelled("account").with_path()
    paths = (
        accounts.out("owns").out("hosted_at").simple_path().path().to_counts("walks")
    )
    return paths.selectExpr(
        "value[0] AS account_id",
        "value[1] AS device_id",
        "value[2] AS site_id",
        "walks",
    )


def devices_to_answer_for(spark: SparkSession, folder: str) -> DataFrame:
    """Count devices per responsible vertex: the owner if active, otherwise the hosting site."""
    responsible_vertices = (
        _traversal_source(spark, folder)
        .labelled("device")
        .choose(
            lambda device: device.has("active", True),
            lambda device: device.in_("owns"),
            lambda device: device.out("hosted_at"),
        )
    )
    return responsible_vertices.to_counts("devices")


def account_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's number of owned assets and their sorted, distinct models."""
    inventory = (
        load_filtered_source(spark, folder, ["owns"], ["model"])
        .labelled("account")
        .project(
            account_id=None,
            owned=lambda account: account.out("owns").dedup().count(),
            models=lambda account: _model(account.out("owns")).dedup().fold(),
        )
    )
    return inventory.to_frame().withColumn("models", F.array_join("models", ","))


def link_accounts_to_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Write an edge from each account to every site hosting its devices and return the edges."""
    store = create_working_store(spark, folder)
    accounts = TraversalSource(store.graph(MAIN)).labelled("account").as_("account")
    sites = accounts.out("owns").out("hosted_at").as_("site").dedup("account", "site")
    store = store.apply(sites.add_edge("present_at", source="account"))
    stored_edges = TraversalSource(store.graph(MAIN)).E().has_label("present_at")
    return stored_edges.to_frame().selectExpr(
        "src_id AS account_id", "dst_id AS site_id"
    )


def weigh_account_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Write account-to-site `relies_on` edges weighted by walk count and return the edges."""
    store = create_working_store(spark, folder)
    store = store.apply(
        build_traversal(TraversalSource(store.graph(MAIN)), PRESENCE_CHAIN)
    )
    names_by_role = {Role.EDGE: ["relies_on"], Role.EDGE_PROPERTY: ["weight"]}
    accounts = (
        TraversalSource(extract_by_names(store.graph(MAIN), names_by_role))
        .V()
        .as_("account_id")
    )
    edges = accounts.out_e("relies_on").as_("edge").in_v().as_("site_id").select("edge")
    weights = edges.values("weight", reading="long").as_("weight")
    return weights.select("account_id", "site_id", "weight").to_frame()


def site_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hosted cores and load per site, and rank the sites by total cores."""
    graph = load_filtered_source(spark, folder, ["hosted_at"], ["cores", "load"]).graph

    def metric_col(key: str):
        matches_key = graph.is_named(Role.VERTEX_PROPERTY, F.col("key"), key)
        return F.when(
            matches_key, values.finite(values.read_as("value", "primitive"))
        ).alias(key)

    metrics = graph.properties("cores", "load").select(
        "vertex", metric_col("cores"), metric_col("load")
    )
    per_device = metrics.groupBy(F.col("vertex").alias("src")).agg(
        F.sum("cores").alias("cores"),
        F.max("cores").alias("most"),
        F.sum("load").alias("load"),
    )
    hosted_devices = join(graph.links("hosted_at"), per_device, "src", "left")
    per_site = hosted_devices.groupBy(F.col("dst").alias("site")).agg(
        F.expr("count(*) AS devices"),
        F.expr("sum(cores) AS cores_total"),
        F.expr("max(most) AS cores_max"),
        F.expr("min(if(most IS NULL, null, struct(-most, src))).src AS biggest_device"),
        F.expr("try_divide(sum(load), sum(cores)) AS load_per_core"),
    )
    sites = (
        graph.labelled("site")
        .toDF("site")
        .join(per_site, "site", "left")
        .fillna(0, "devices")
    )
    ranked = with_global_row_number(sites, [F.desc_nulls_last("cores_total"), "site"])
    return ranked.select("site", "place", *per_site.columns[1:])


def strongest_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the cores of each site's top three devices by cores, with their share of its total."""

    def hosted_devices(site: Traversal) -> Traversal:
        return site.in_("hosted_at").dedup().has("cores")

    def top_devices(site: Traversal) -> Traversal:
        return (
            hosted_devices(site)
            .order("cores", descending=True)
            .limit(TOP_DEVICES_LIMIT)
        )

    sites = load_filtered_source(spark, folder, ["hosted_at"], ["cores"]).labelled(
        "site"
    )
    cores = sites.project(
        site_id=None,
        top=lambda site: top_devices(site).values("cores").sum(),
        total=lambda site: hosted_devices(site).values("cores").sum(),
    )
    return cores.math(
        "struct(site_id, top AS cores, try_divide(top, total) AS share)"
    ).to_frame()


def peers_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Find inactive or unowned devices linked to the requested vertices, with their link counts."""
    requests = read_table(spark, folder, "lookups").where(is_in_graph(MAIN.graph))
    requested_ids = requests.where("element_kind = 'vertex'").select("element_id")
    g = load_filtered_source(spark, folder, ["links_to", "owns"], ["active"])
    peers = (
        g.V(requested_ids)
        .dedup()
        .both_e("links_to")
        .other_v()
        .among(g.labelled("device"))
    )
    at_risk = peers.or_(
        lambda peer: peer.has("active", False),
        lambda peer: peer.not_(lambda device: device.in_e("owns")),
    )
    return at_risk.to_counts("links")


def drop_inactive_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Delete inactive devices that have no owner and return the net change."""
    store = create_working_store(spark, folder)
    inactive = (
        TraversalSource(store.graph(MAIN)).labelled("device").has("active", False)
    )
    changes = inactive.not_(lambda device: device.in_("owns")).drop()
    return with_predicate_term_text(
        report_net_change(store, store.apply(changes)).report
    )
