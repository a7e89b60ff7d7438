"""Shared training utilities: corpus-wide feature counts and bounded sampling of labelled texts."""

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.llm.documents import doc_id, text
from quadweave.llm.tasks import Batches, map_batches
from quadweave.llm.texts import slice_text_batches
from quadweave.plans.joins import semi_join
from quadweave.plans.scratch import materialize

FeatureExtractor = Callable[[pa.Array], Iterable[np.ndarray]]

_MAX_TEXT_FRACTION = 0.25


def feature_counts(
    labelled_df: DataFrame, extractor: FeatureExtractor, n_features: int
) -> DataFrame:
    """Count features per label over (label, text) rows and return (cell, times).

    `cell` is the flat index label * `n_features` + feature. `extractor` returns arrays of feature
    indices for a batch of texts. Counts are pre-aggregated per partition, then summed by Spark.
    """

    def count_partition(batches: Batches) -> Batches:
        counts_by_label = defaultdict(lambda: np.zeros(n_features, np.int64))
        for batch in slice_text_batches(batches):
            labels = batch["label"].to_numpy()
            for label in set(labels.tolist()):
                for feature_ids in extractor(batch["text"].filter(labels == label)):
                    np.add.at(counts_by_label[label], feature_ids, 1)
        for label, counts in counts_by_label.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": label * n_features + nonzero, "times": counts[nonzero]}
            )

    partial_counts = map_batches(
        labelled_df.select("label", "text"),
        count_partition,
        "cell bigint, times bigint",
    )
    return partial_counts.groupBy("cell").agg(F.sum("times").alias("times"))


def collect_count_matrix(counts: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Collect the output of `feature_counts` into a label-by-feature matrix."""
    cells, matrix = counts.toArrow(), np.zeros(shape)
    matrix.put(cells["cell"].to_numpy(), cells["times"].to_numpy())
    return matrix


def count_features(
    labelled_df: DataFrame, extractor: FeatureExtractor, shape: tuple[int, int]
) -> np.ndarray:
    """Return `feature_counts` as a matrix, collecting at most one count per cell to the driver."""
    return collect_count_matrix(feature_counts(labelled_df, extractor, shape[1]), shape)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic random sample of whole texts as (draw, label, text), within limits.

    `labels` has `doc_id` and `label`. Labels other than 0 or 1, labels without a document and
    conflicting labels for the same id are ignored. Rows are deduplicated, and texts larger than a
    quarter of `max_bytes` are dropped. `draw` is a unique sort key for the sample.
    """
    docs = docs.select(doc_id(), text())
    valid_labels = labels.select(doc_id(), F.col("label").try_cast("double")).where(
        "label IN (0, 1)"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    sampled_labels = (
        semi_join(consistent_labels, docs, "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    sample = docs.join(F.broadcast(sampled_labels), "doc_id").select(
        F.xxhash64("doc_id", "text").alias("draw"),
        F.col("label").cast("int"),
        "text",
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"),
    )
    sample = sample.where(F.col("bytes") <= max_bytes * _MAX_TEXT_FRACTION)
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    sample = materialize(
        sample.repartition(num_partitions, "draw").dropDuplicates(["draw"])
    )

    sizes = sample.select("draw", "bytes").orderBy("draw").limit(max_rows).collect()
    cumulative_bytes = itertools.accumulate(row["bytes"] for row in sizes)
    keys_in_budget = [
        row["draw"] for row, total in zip(sizes, cumulative_bytes) if total <= max_bytes
    ]
    return sample.where(F.col("draw") <= max(keys_in_budget, default=0)).drop("bytes")
