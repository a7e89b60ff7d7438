"""Profile the predicates, property keys and hubs of a store."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadweave.functions import terms
from quadweave.graphs.base import PropertyGraph
from quadweave.graphs.stored import GraphFamily
from quadweave.plans.frames import distinct_rows, union_all
from quadweave.plans.joins import join, semi_join
from quadweave.plans.scratch import materialize, materialize_with_metrics
from quadweave.store import QuadStore
from quadweave.vocabulary import PREDICATE_ROLES, SUB_PROPERTY_OF, UUID_PREFIX, Role

_BUCKETS_PER_HUB = 32
_LOWER_CASE_UUID = (
    rf"\A<{UUID_PREFIX}[0-9a-f]{{8}}(?:-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}>\z"
)


def profile_predicates(graphs: GraphFamily) -> DataFrame:
    """Return the roles and triple counts of every predicate that each `graph` uses or declares."""
    declarations = graphs.declarations.where(
        (F.col("p") == SUB_PROPERTY_OF) & terms.is_iri("s")
    )
    predicate_rows = union_all(
        graphs.triples,
        declarations.select(
            "graph", terms.iri_of("s").alias("p"), F.col("o").alias("role")
        ),
    )
    role_cols = [
        F.when(F.bool_or(F.col("role") == role.term), role.value)
        for role in sorted(PREDICATE_ROLES, key=lambda role: role.value)
    ]
    return predicate_rows.groupBy("graph", "p").agg(
        F.when(F.count("role") > 0, F.concat_ws(",", *role_cols))
        .otherwise("foreign")
        .alias("roles"),
        F.count("s").alias("triples"),
        F.count_if(terms.is_quoted("s")).alias("annotations"),
        F.count_if(terms.is_literal("o")).alias("literals"),
    )


def property_schema(graph: PropertyGraph) -> DataFrame:
    """Return vertex counts, value counts and coverage per vertex label, key and datatype."""
    labels = graph.labels.withColumn(
        "label", graph.naming.decode(Role.VERTEX, "label")
    ).distinct()
    counts_per_vertex = graph.vertex_properties.groupBy(
        "vertex",
        graph.naming.decode(Role.VERTEX_PROPERTY, "key").alias("prop_key"),
        F.coalesce(terms.datatype("value"), terms.kind("value")).alias("datatype"),
    ).agg(F.count("*").alias("properties"), F.count_if("is_list").alias("list_entries"))
    profile = (
        join(counts_per_vertex, labels, "vertex")
        .groupBy("label", "prop_key", "datatype")
        .agg(
            F.count("*").alias("vertices"),
            F.sum("properties").alias("properties"),
            F.sum("list_entries").alias("list_entries"),
            F.max("properties").alias("max_per_vertex"),
        )
    )
    with_label_counts = join(profile, labels.groupBy("label").count(), "label")
    return with_label_counts.withColumn(
        "coverage", F.col("vertices") / F.col("count")
    ).drop("count")


def predicate_counts(store: QuadStore) -> DataFrame:
    """Return exact counts of `triples`, distinct `subjects` and distinct `objects` per predicate.

    The store writes each predicate's subjects in ranges, so they can be counted without a shuffle.
    They are only shuffled for predicates with overlapping ranges, as with several graphs or writes.
    """
    quads = store.quads()
    range_counts = materialize(_count_subjects_by_range(store))
    overlapping = range_counts.where("overlapping")
    partial_counts = [
        range_counts.selectExpr(
            "p", "triples", "if(overlapping, 0, subjects) AS subjects"
        ),
        _count_distinct_terms(quads, "o").toDF("p", "objects"),
    ]
    if not overlapping.isEmpty():
        partial_counts.append(
            _count_distinct_terms(semi_join(quads, overlapping, "p"), "s").toDF(
                "p", "subjects"
            )
        )
    totals = [F.sum(name).alias(name) for name in ("triples", "subjects", "objects")]
    return union_all(*partial_counts).groupBy("p").agg(*totals).fillna(0)


def _count_subjects_by_range(store: QuadStore) -> DataFrame:
    """Count `triples` and `subjects` per predicate. `subjects` is invalid if `overlapping` is set.

    Each batch of a file yields one range. A subject shared by adjacent ranges is counted once.
    """

    def compute_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aggregations = [
            ("s", "min"),
            ("s", "max"),
            ("s", "count_distinct"),
            ([], "count_all"),
        ]
        for batch in batches:
            stats = (
                pa.table(batch)
                .group_by(["split", "p"], use_threads=False)
                .aggregate(aggregations)
            )
            batch_ranges = stats.select(
                ["p", "s_min", "s_max", "s_count_distinct", "count_all"]
            )
            yield from batch_ranges.to_batches()

    # Spark cannot identify a row's input file once the row has been joined with changes.
    split_cols = (
        [F.lit(0)]
        if store.has_changes
        else [F.input_file_name(), F.input_file_block_start()]
    )
    subjects = store.quads().select(F.xxhash64(*split_cols).alias("split"), "p", "s")
    ranges = subjects.mapInArrow(
        compute_ranges,
        "p string, s_min string, s_max string, s_count_distinct long, count_all long",
    )
    previous_max = F.lag("s_max").over(
        Window.partitionBy("p").orderBy("s_min", "s_max")
    )
    boundary_duplicates = F.count_if(F.col("s_min") == F.col("before"))
    return (
        ranges.withColumn("before", previous_max)
        .groupBy("p")
        .agg(
            F.sum("count_all").alias("triples"),
            (F.sum("s_count_distinct") - boundary_duplicates).alias("subjects"),
            (F.count_if(F.col("s_min") < F.col("before")) > 0).alias("overlapping"),
        )
    )


def _count_distinct_terms(quads: DataFrame, term_col: str) -> DataFrame:
    """Count the distinct terms in `term_col` per predicate.

    Each batch is deduplicated first, which reduces skew from hubs in bounded memory. Lowercase
    UUIDs, which include all generated nodes, are then packed into 16 bytes for the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(["p", term_col], use_threads=False)
            yield from groups.aggregate([]).to_batches()

    pairs = quads.select("p", term_col).mapInArrow(
        deduplicate_batches, f"p string, {term_col} string"
    )
    is_packed = terms.is_uuid(term_col) & F.col(term_col).rlike(_LOWER_CASE_UUID)
    hex_digits = F.replace(terms.uuid_of(term_col), F.lit("-"))
    flagged_pairs = pairs.dropna(subset=term_col).withColumn("is_packed", is_packed)
    binary_term = F.when(F.col("is_packed"), F.unhex(hex_digits)).otherwise(
        F.col(term_col).cast("binary")
    )
    return (
        distinct_rows(flagged_pairs.withColumn(term_col, binary_term))
        .groupBy("p")
        .agg(F.count(term_col))
    )


def predicate_statistics(quads: DataFrame, precision: int = 15) -> DataFrame:
    """Return the exact row count and approximate distinct subject and object counts per predicate.

    Only one HyperLogLog sketch per predicate and task is shuffled. With 2**15 registers, the
    standard error is about 0.6 percent, and small counts are exact.
    """

    def estimate_distinct(term_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(term_col), precision))

    return quads.groupBy("p").agg(
        F.count("*").alias("row_count"),
        estimate_distinct("s").alias("subjects"),
        estimate_distinct("o").alias("objects"),
    )


def find_hub_resources(quads: DataFrame, share: float = 0.001) -> DataFrame:
    """Return (iri, mentions) for IRIs making up at least `share` of all IRI subjects and objects.

    To avoid shuffling every IRI, the first pass counts hash buckets. A hub's bucket must also reach
    the threshold, so the second pass computes exact counts for just the few IRIs in those buckets.
    """
    num_buckets = math.ceil(_BUCKETS_PER_HUB / share)
    mentions = (
        quads.select(F.explode(F.array("s", "o")).alias("term"))
        .where(terms.is_iri("term"))
        .withColumn("bucket", F.pmod(F.xxhash64("term"), num_buckets))
    )
    bucket_counts, metrics = materialize_with_metrics(
        mentions.groupBy("bucket").count(), mentions=F.sum("count")
    )
    meets_threshold = F.col("count") >= share * (metrics["mentions"] or 0) * (1 - 1e-12)
    candidates = (
        semi_join(mentions, bucket_counts.where(meets_threshold), "bucket")
        .groupBy("term")
        .count()
    )
    return (
        candidates.where(meets_threshold)
        .select(terms.iri_of("term"), "count")
        .toDF("iri", "mentions")
    )
