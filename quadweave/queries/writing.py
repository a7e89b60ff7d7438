"""Queries that modify the store and report the changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadweave.graphs.tabular import TableGraph
from quadweave.jobs import edit, export, write_log
from quadweave.jobs.published import report_net_change
from quadweave.operators import scans
from quadweave.operators.promotion import Promotion
from quadweave.plans.frames import tally
from quadweave.plans.joins import mark_join
from quadweave.plans.scratch import new_scratch_path
from quadweave.queries.deployment import (
    CATALOG,
    LAYOUTS,
    LIB,
    MAIN,
    STAGING,
    with_predicate_term_text,
    create_working_store,
)
from quadweave.sources.tables import read_table, table_path
from quadweave.store import QuadStore
from quadweave.writes.calls import get_rejected_calls

# The start of July 2024 in epoch seconds.
EDGE_EXPIRY_CUTOFF = 1_719_792_000


def _load_store_and_log(
    spark: SparkSession, folder: str
) -> tuple[QuadStore, DataFrame]:
    return create_working_store(spark, folder), read_table(spark, folder, "mutations")


def content_after_log(store: QuadStore) -> DataFrame:
    """Return the main graph's content, masking vertex ids generated by the log with null."""
    content = scans.graph_content(store.graph(MAIN))
    if write_log.APPLIED_CALLS not in store.snapshot.tables:
        return content
    minting_calls = store.table(write_log.APPLIED_CALLS).where("mints_vertex")
    minted_ids = minting_calls.select(
        MAIN.namespaces.decode_vertex("node").alias("vertex_id")
    )
    flagged = mark_join(content, minted_ids, "vertex_id", "is_minted")
    masked_id = F.when(~F.col("is_minted"), F.col("vertex_id"))
    return flagged.withColumn("vertex_id", masked_id).select(content.columns)


def validate_mutations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected write log calls, each with its first rejection reason."""
    return get_rejected_calls(read_table(spark, folder, "mutations"))


def apply_mutation_log(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all committed calls on the main graph and return the resulting content."""
    return content_after_log(
        write_log.apply_log(*_load_store_and_log(spark, folder), MAIN)
    )


def apply_mutation_log_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the catalog's log and return the net change, with generated IRIs masked."""
    store = create_working_store(spark, folder)
    log = read_table(spark, folder, "catalog_mutations")
    store, net_change = report_net_change(
        store, write_log.apply_log(store, log, CATALOG)
    )
    return with_predicate_term_text(
        write_log.hide_minted(store, net_change, "<urn:uuid:fresh>")
    )


def diff_store_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish two full dumps as versions of one store and return their diff."""
    store = QuadStore.open_or_empty(spark, new_scratch_path(spark, "store"))
    store = store.adopt(table_path(folder, "quads")).adopt(
        table_path(folder, "quads_later")
    )
    return with_predicate_term_text(export.diff_versions(store, 1, 2))


def add_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Add the log's vertices to the main graph, generating missing ids and rejecting duplicates."""
    return write_log.add_vertices(*_load_store_and_log(spark, folder), MAIN).report


def add_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Add the log's edges to the main graph, rejecting those with a missing endpoint."""
    return write_log.add_edges(*_load_store_and_log(spark, folder), MAIN).report


def add_edges_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the log's edges into the catalog, only setting properties on existing edges."""
    return with_predicate_term_text(
        write_log.add_edges(*_load_store_and_log(spark, folder), CATALOG).report
    )


def write_vertex_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the log's single, set and list cardinality writes and return the keys' final values."""
    return write_log.write_vertex_properties(
        *_load_store_and_log(spark, folder), MAIN
    ).report


def upsert_edge_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the log's edge property upserts and removals and return the net change."""
    published = write_log.write_edge_properties(
        *_load_store_and_log(spark, folder), MAIN
    )
    return with_predicate_term_text(published.report)


def upsert_meta_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the log's meta-property upserts and removals and return the net change."""
    published = write_log.write_meta_properties(
        *_load_store_and_log(spark, folder), MAIN
    )
    return with_predicate_term_text(published.report)


def update_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Set and remove variables in every graph the log references and return their final state."""
    return write_log.write_variables(
        *_load_store_and_log(spark, folder), LAYOUTS
    ).report


def remove_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the log's vertex removals and return the deleted triples."""
    return with_predicate_term_text(
        write_log.remove_vertices(*_load_store_and_log(spark, folder), MAIN).report
    )


def remove_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the log's edge removals and return the deleted triples."""
    return with_predicate_term_text(
        write_log.remove_edges(*_load_store_and_log(spark, folder), MAIN).report
    )


def remove_vertex_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the log's property value and list entry removals and return the deleted triples."""
    published = write_log.remove_vertex_properties(
        *_load_store_and_log(spark, folder), MAIN
    )
    return with_predicate_term_text(published.report)


def merge_staging_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staging graph into the main graph and return the net change."""
    return with_predicate_term_text(
        edit.merge_graph(create_working_store(spark, folder), MAIN, STAGING).report
    )


def upsert_vertices_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the table graph's vertices into the main graph, overwriting their property values."""
    source = TableGraph.read(spark, folder)
    return edit.upsert_vertices(
        create_working_store(spark, folder), MAIN, source
    ).report


def merge_duplicate_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate packages by name and report the size of the vertex each vertex merged into."""
    graph = TableGraph.read(spark, folder)
    return export.merge_duplicates(
        graph, "package", "name", new_scratch_path(spark, "graph")
    )[1]


def purge_orphan_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Delete and return the main graph's triples orphaned by removals and incomplete writes."""
    return with_predicate_term_text(
        edit.purge_orphans(create_working_store(spark, folder), MAIN).report
    )


def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the store, cluster it by predicate, and count rows per graph before and after."""
    store = create_working_store(spark, folder)
    return tally(
        ["g"], {"rows_before": store.quads(), "rows_after": store.compact().quads()}
    )


def expire_old_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the main graph's edges dated before July 2024 and return counts per label."""
    return edit.expire_edges(
        create_working_store(spark, folder), MAIN, "since", EDGE_EXPIRY_CUTOFF
    ).report


def materialize_coauthor_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Store an edge between each pair of catalog coauthors, weighted by their shared work count."""
    published = edit.link_co_occurring(
        create_working_store(spark, folder),
        CATALOG,
        LIB + "author",
        LIB + "coauthor",
        LIB + "works",
    )
    return published.report.withColumnRenamed("shared", "works")


def promote_models_to_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Promote device models to vertices and add weighted edges from the sites that host them."""
    promotion = Promotion(
        "device", "model", "hosted_at", "deploys", count_key="devices"
    )
    published = edit.promote_values(
        create_working_store(spark, folder), MAIN, promotion
    )
    return published.report.toDF("model", "site", "name", "devices", "weight")


def materialize_inferred_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Store triples inferred from the catalog's hierarchies and report their reader visibility."""
    return with_predicate_term_text(
        edit.infer_triples(create_working_store(spark, folder), CATALOG).report
    )


def citation_page_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Run PageRank on the catalog's citations and store each work's rank as a vertex property."""
    store = create_working_store(spark, folder)
    return edit.store_page_rank(
        store, CATALOG, LIB + "Work", LIB + "cites", LIB + "rank"
    ).report
