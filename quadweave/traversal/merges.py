"""Upsert steps that match existing elements and create missing ones, for idempotent loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.functions import pairs, terms
from quadweave.plans.frames import union_all
from quadweave.plans.joins import anti_join, fan_out_join, join, semi_join
from quadweave.plans.ordering import top_per_group
from quadweave.plans.scratch import materialize, materialize_all
from quadweave.traversal.edits import MutationSteps, Properties, create_vertices
from quadweave.traversal.moves import edge_struct
from quadweave.traversal.traversers import TraverserKind
from quadweave.vocabulary import Role
from quadweave.writes import additions


class _MergeResolution(NamedTuple):
    """A merge's inserts, updates and output traversers. In each, `node` identifies the target."""

    creating: DataFrame
    updates: DataFrame
    arrivals: DataFrame


class MergeSteps(MutationSteps):
    """Upsert steps that behave as if their calls ran sequentially in traversal order.

    The first call with no match creates the element with `on_create`. All other calls match it and
    apply `on_match`, overwriting the existing values of each key. Values are evaluated before any
    write.
    """

    def _merge_calls(
        self,
        role: Role,
        on_create: Properties,
        on_match: Properties,
        **match_values: Any,
    ) -> DataFrame:
        """Return the rows with `match_values` as terms, plus `attached` and `updates` entries."""
        updates_df = self._with_attached(role, on_match).withColumnRenamed(
            "attached", "updates"
        )
        return self._with(updates_df)._with_attached(role, on_create, **match_values)

    def _resolved(
        self, calls: DataFrame, existing_df: DataFrame, keys: Sequence[str]
    ) -> _MergeResolution:
        """Resolve each call to an existing or new `node`, aggregating calls before the join."""
        matched_df = materialize(
            semi_join(existing_df.select(*keys, "node"), calls, keys)
        )
        inserts_df = materialize(
            top_per_group(anti_join(calls, matched_df, keys), keys, ["seq"], 1)
        )
        targets_df = union_all(matched_df, inserts_df.select(*keys, "node"))

        updates_df = anti_join(calls, inserts_df, "seq").select(
            *keys, "seq", F.inline("updates")
        )
        latest_updates_df = updates_df.groupBy(*keys, "key").agg(
            F.max("seq").alias("seq"), F.max_by("value", "seq").alias("value")
        )
        traversers_df = calls.groupBy("it", *self._carried, *keys).agg(
            F.sum("bulk").alias("bulk")
        )
        output_df = fan_out_join(materialize(traversers_df), targets_df, keys)
        return _MergeResolution(
            inserts_df, join(latest_updates_df, targets_df, keys), output_df
        )

    def _holders(
        self, label: str, col_to_key: Mapping[str, str], calls: DataFrame
    ) -> DataFrame:
        """Return candidate vertices with `label` as `node`, one row per matching value combination.

        Properties are joined on the vertex rather than to the calls, so a frequent value does not
        cause a many-to-many join.
        """
        candidates_df = self.graph.labelled(label)
        for index, (col_name, key) in enumerate(col_to_key.items()):
            values_df = self.graph.properties(key).select(
                "vertex", F.col("value").alias(col_name)
            )
            values_df = semi_join(values_df, calls, col_name).distinct()
            if index:
                candidates_df = fan_out_join(
                    *materialize_all(candidates_df, values_df), "vertex"
                )
            else:
                candidates_df = join(candidates_df, values_df, "vertex")
        return candidates_df.withColumnRenamed("vertex", "node")

    def merge_vertex(
        self,
        label: str,
        match: Mapping[str, Any],
        on_create: Properties = None,
        on_match: Properties = None,
    ) -> Self:
        """Move to every vertex with `label` and all `match` values, creating one if none exists.

        Values are compared by term equality. Traversers with a missing match value are dropped.
        """
        if not match or match.keys() & {*(on_create or ()), *(on_match or ())}:
            raise ValueError(
                "a merge needs keys to match, and cannot write other values to them"
            )
        role = Role.VERTEX_PROPERTY
        encoded_label = self._encoded(Role.VERTEX, label)
        col_to_key = {f"sought_{index}": key for index, key in enumerate(match)}
        match_values = {c: match[key] for c, key in col_to_key.items()}
        entries = [
            pairs.make_entry(self._encoded(role, key), F.col(c))
            for c, key in col_to_key.items()
        ]
        df = self._merge_calls(role, on_create, on_match, **match_values).dropna(
            subset=list(col_to_key)
        )
        calls = self._calls(
            df.withColumn("attached", F.concat("attached", F.array(*entries)))
        )

        resolution = self._resolved(
            calls, self._holders(label, col_to_key, calls), list(col_to_key)
        )
        updated = self._after(create_vertices(resolution.creating, encoded_label))
        if on_match:
            updates_df = materialize(
                resolution.updates.selectExpr("node AS vertex", "key", "value")
            )
            updated = updated._after(
                additions.replace_values(updated._stored, updates_df).changes
            )
        updated = updated._with(updated.rows, is_narrow=False)
        return updated._onto_vertices(resolution.arrivals, F.col("node"))

    def merge_edge(
        self,
        label: str,
        source: str | None = None,
        target: str | None = None,
        on_create: Properties = None,
        on_match: Properties = None,
    ) -> Self:
        """Move to every edge with `label` between two endpoints, creating one if none exists.

        `source` and `target` are specified as in `add_edge`.
        """
        graph = self._stored
        merge_keys = ["src", "label", "dst"]
        df = self._merge_calls(Role.EDGE_PROPERTY, on_create, on_match)
        calls = self._edge_calls(df, label, source, target)
        resolution = self._resolved(calls, graph.edges_labelled(label), merge_keys)

        upserts_df = resolution.creating.select("seq", *merge_keys, "node", "attached")
        if on_match:
            update_col = F.array(pairs.make_entry(F.col("key"), F.col("value"))).alias(
                "attached"
            )
            upserts_df = union_all(
                upserts_df,
                resolution.updates.select("seq", *merge_keys, "node", update_col),
            )
            upserts_df = materialize(upserts_df)
        is_insert_only = not on_match and (graph.config.multi_edge or not on_create)
        updated = self._after(additions.write_edges(graph, upserts_df, is_insert_only))
        edges_df = resolution.arrivals.withColumn(
            "edge", terms.quoted("src", "label", "node")
        )
        return updated._moved(edges_df, edge_struct(), TraverserKind.EDGE)
