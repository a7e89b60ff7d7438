"""An overlay view of a stored graph with uncommitted changes applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.graphs.stored import StoredGraph
from quadweave.plans.frames import is_broadcastable, union_all
from quadweave.plans.joins import join, bloom_anti_join, batch_range_filter
from quadweave.plans.scratch import materialize_with_metrics
from quadweave.sources.quads import TRIPLE, TripleFilter
from quadweave.vocabulary import RDF_TYPE, SUB_CLASS_OF
from quadweave.writes.changes import ChangeSet


def _apply_changes(triples: DataFrame, change_rows: DataFrame) -> DataFrame:
    unchanged = join(triples, change_rows, TRIPLE, "left_anti")
    return unchanged.unionByName(change_rows.where("change = 'insert'").select(TRIPLE))


class OverlayGraph(StoredGraph):
    """A base graph, which may itself be an overlay, with uncommitted changes applied on read.

    The net change is materialized in an intermediate table, so the base graph is not copied and
    readers of the store do not see the changes. Stacked overlays are compacted, so a read merges
    only that one table regardless of the number of preceding writes.
    """

    def __init__(self, graph: StoredGraph, changes: ChangeSet):
        is_overlay = isinstance(graph, OverlayGraph)
        self._published = published = graph._published if is_overlay else graph
        layers = [graph._rows.withColumn("layer", F.lit(0))] if is_overlay else []
        for layer, frames in enumerate((changes.deletes, changes.inserts), 1):
            change_exprs = (
                f"if({layer} = 1, 'delete', 'insert') AS change",
                f"{layer} AS layer",
            )
            layers += [frame.selectExpr(*TRIPLE, *change_exprs) for frame in frames]
        latest = (
            union_all(*layers)
            .groupBy(TRIPLE)
            .agg(F.max_by("change", "layer").alias("change"))
        )
        may_remove_vertex = (F.col("change") == "delete") & F.col("p").isin(
            RDF_TYPE, SUB_CLASS_OF
        )
        self._rows, metrics = materialize_with_metrics(
            latest.sortWithinPartitions("p"), ends=F.count_if(may_remove_vertex)
        )
        self.has_lost_vertices: bool = metrics["ends"] > 0
        seek = published.seek and self._seek
        super().__init__(
            self._merged, published.config, False, seek, published.seeks_objects
        )

    def _merged(self) -> DataFrame:
        triples = self._published.triples
        if is_broadcastable(self._rows):
            return _apply_changes(triples, self._rows)
        range_filter = batch_range_filter(self._rows, "s", per="p")
        unchanged = bloom_anti_join(
            triples, self._rows, TRIPLE, ["s", "p"], range_filter
        )
        return unchanged.unionByName(
            self._rows.where("change = 'insert'").select(TRIPLE)
        )

    def _seek(self, triple_filter: TripleFilter) -> DataFrame:
        return _apply_changes(
            self._published.seek(triple_filter),
            self._rows.where(triple_filter.among_triples()),
        )

    @property
    def changes(self) -> ChangeSet:
        """The net changes to publish for the store to match this graph."""
        return ChangeSet.of(self._rows).in_graph(self.config.graph)
