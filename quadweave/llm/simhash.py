"""Near-duplicate detection by meet-in-the-middle search on SimHash fingerprints (Charikar 2002).

Two fingerprints are within a Hamming radius if and only if some bit-flipped variant lies within
half that radius of both. Each fingerprint therefore emits all such variants, and a shuffle brings
equal variants together.

At radius 4 there are 2,081 variants per fingerprint. To keep the shuffle small, variants are
partitioned by cell: their 64 bits XOR-folded into a short key. A fingerprint's variants fall into
few cells, and those in the same cell are shuffled as one row (a bundle) that the reducer expands.
"""

import functools
import itertools
import math
import operator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.llm.arrays import concat_ranges, run_offsets, value_counts
from quadweave.llm.components import find_connected_components
from quadweave.llm.documents import (
    ROW_KEY,
    to_keyed_rows,
    row_key_columns,
    select_texts,
)
from quadweave.llm.tasks import Batches, map_batches, map_small_groups
from quadweave.llm.texts import as_bytes
from quadweave.plans.frames import spread, compute_task_count
from quadweave.plans.joins import join
from quadweave.plans.scratch import materialize, materialize_with_metrics

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_VARIANTS_PER_CELL = 250_000
_FINGERPRINTS_PER_TASK = 20_000
# Use enough cells to balance tasks and to avoid skew from a large group of near-duplicates.
_MIN_CELL_BITS = 12


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed long: the bitwise majority of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(_SEED)
    )
    bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8)).reshape(-1, BITS)
    return int(
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).view("<i8")[0]
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                fingerprint(text, shingle_words) for text in as_bytes(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "node", pa.array(fingerprints, pa.int64())
            )

    schema = "doc_id bigint, row_id bigint, row_hash bigint, node bigint"
    return materialize(
        map_batches(select_texts(docs, *row_key_columns()), fingerprint_batches, schema)
    )


class _HammingBall:
    """The XOR masks that generate all variants within half of `radius`, sorted by cell."""

    def __init__(self, radius: int, n_fingerprints: int):
        bit_combinations = itertools.chain.from_iterable(
            itertools.combinations(range(BITS), count)
            for count in range(math.ceil(radius / 2) + 1)
        )
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
        )
        n_cells = n_fingerprints * len(masks) // _VARIANTS_PER_CELL
        self._radius = radius
        self._cell_bits = max(n_cells.bit_length(), _MIN_CELL_BITS)
        self._flips = masks[np.argsort(self._cell(masks))]
        self._bundles = run_offsets(self._cell(self._flips))
        self._moves = self._cell(self._flips[self._bundles[:-1]])

    def _cell(self, values: np.ndarray) -> np.ndarray:
        """XOR-fold values into cells. This is linear: cell(node ^ mask) == cell(node) ^ cell(mask)."""
        parts = (values >> shift for shift in range(0, BITS, self._cell_bits))
        return functools.reduce(operator.xor, parts).view(np.int64) & (
            (1 << self._cell_bits) - 1
        )

    def emit(self, batches: Batches) -> Batches:
        """Emit one (cell, node) row for each bundle of variants of each fingerprint."""
        for batch in batches:
            nodes = batch["node"].to_numpy()
            for cell_masks in np.array_split(
                self._moves, math.ceil(len(self._moves) / BITS)
            ):
                cells = cell_masks[:, None] ^ self._cell(nodes.view(np.uint64))
                yield pa.record_batch(
                    {"cell": cells.ravel(), "node": np.tile(nodes, len(cell_masks))}
                )

    def _collisions(self, cell: int, nodes: np.ndarray) -> np.ndarray:
        """Return the verified edges between the fingerprints in a cell, as an array of shape (2, n).

        Fingerprints that share a variant are paired only with the one nearest to that variant. It
        is within the radius of all the others if any two of them are, so connectivity is preserved.
        """
        bundle_ids = np.searchsorted(self._moves, self._cell(nodes) ^ cell)
        sizes = np.diff(self._bundles)[bundle_ids]
        node_indices = np.repeat(np.arange(len(nodes)), sizes)
        variants = nodes.take(node_indices) ^ self._flips.take(
            concat_ranges(self._bundles[bundle_ids], sizes)
        )

        # Prefilter on 32-bit hashes, which sort faster and leave few variants to compare in full.
        hashes = ((variants * np.uint64(0x9E3779B97F4A7C15)) >> 32).astype(np.uint32)
        sorted_hashes = np.sort(hashes)
        may_collide = np.zeros(1 << 16, bool)
        may_collide[
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]] >> 16
        ] = True
        candidates = np.flatnonzero(may_collide.take(hashes >> 16))
        node_indices = node_indices[candidates]
        variants = variants[candidates]

        order = np.lexsort((np.bitwise_count(variants ^ nodes[node_indices]), variants))
        node_indices = node_indices[order]
        group_offsets = run_offsets(variants[order])
        nearest = np.repeat(node_indices[group_offsets[:-1]], np.diff(group_offsets))
        pairs, _ = value_counts(
            (nearest * len(nodes) + node_indices)[nearest != node_indices]
        )
        edges = nodes[np.stack(np.divmod(pairs, len(nodes)))]
        return edges[:, np.bitwise_count(edges[0] ^ edges[1]) <= self._radius]

    def link(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the edges (node, other) found in a batch of complete cells."""
        cells = batch["cell"].to_numpy()
        nodes = batch["node"].to_numpy().view(np.uint64)
        edges_by_cell = [
            self._collisions(cells[start], np.sort(nodes[start:end]))
            for start, end in itertools.pairwise(run_offsets(cells))
        ]
        edges = np.concatenate(edges_by_cell, axis=1).view(np.int64)
        return pa.record_batch({"node": edges.min(axis=0), "other": edges.max(axis=0)})


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add a `component` column identifying each row's connected component of near-duplicates.

    Fingerprints are read from the bigint column `node` and are deduplicated before the search.
    """
    nodes, metrics = materialize_with_metrics(fingerprints.select("node").distinct())
    ball = _HammingBall(max_distance, metrics["rows"])
    bundles = map_batches(spread(nodes), ball.emit, "cell bigint, node bigint")
    n_tasks = compute_task_count(
        nodes.sparkSession, metrics["rows"] / _FINGERPRINTS_PER_TASK
    )
    edges = map_small_groups(
        bundles, "cell", ball.link, "node bigint, other bigint", n_tasks
    )
    grouped = join(fingerprints, find_connected_components(edges), "node", "left")
    return grouped.withColumn("component", F.coalesce("component", "node"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), naming each component by its smallest doc_id.

    Fingerprints are connected if they differ in at most `max_distance` bits. Words are split on
    ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` is a single shingle,
    and a text with no words has fingerprint 0, which is matched like any other. Rows with a null id
    still connect other rows, and `component_id` is null only if every id in the component is null.
    """
    grouped = materialize(
        group_fingerprints(_compute_fingerprints(docs, shingle_words), max_distance)
    )
    component_ids = grouped.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    joined = join(grouped, component_ids, "component")
    return joined.select("doc_id", F.col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row of `docs` per near-duplicate component, with all its columns.

    The row with the smallest id is kept, with nulls last and ties broken by a hash of the text.
    Among rows with the same id and text, an arbitrary one is kept. Only those rows go through
    `dropDuplicates`, where each task emits one per key, so heavily duplicated rows cause no skew.
    """
    grouped = group_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    key_counts = grouped.groupBy(
        "component", F.isnull("doc_id").alias("lacks_id"), *ROW_KEY
    ).count()
    min_key = F.min(F.struct("lacks_id", *ROW_KEY, "count")).alias("first")
    representatives = key_counts.groupBy("component").agg(min_key)
    is_duplicated = F.col("count") > 1
    keys_to_keep, metrics = materialize_with_metrics(
        representatives.select("first.*"), repeated=F.count_if(is_duplicated)
    )

    deduplicated = join(
        to_keyed_rows(docs), keys_to_keep.where(~is_duplicated), ROW_KEY, "left_semi"
    )
    if metrics["repeated"]:
        exact_duplicates = join(
            to_keyed_rows(docs), keys_to_keep.where(is_duplicated), ROW_KEY, "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(ROW_KEY))
    return deduplicated.select("row.*")
