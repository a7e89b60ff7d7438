"""Streaming ingestion of N-Quads-star lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadweave.plans.frames import union_all
from quadweave.sources.nquads import broken_lines, parse_statements
from quadweave.sources.quads import QUAD
from quadweave.sources.snapshots import Snapshot
from quadweave.store import QuadStore
from quadweave.streaming.feeds import (
    CommitMetadata,
    deduplicate_stream,
    start_foreach_batch_query,
)


def _aggregate_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(QUAD).agg(
        F.min("first_landed_at").alias("first_landed_at"),
        F.sum("deliveries").alias("deliveries"),
    )


def _parse_events(lines: DataFrame) -> DataFrame:
    statements = parse_statements(lines, "landed_at")
    events_by_kind = {
        "first": deduplicate_stream(statements.select(QUAD)),
        "delivery": statements,
        "broken": broken_lines(lines),
    }
    return union_all(
        *[df.withColumn("kind", F.lit(kind)) for kind, df in events_by_kind.items()]
    )


def _ingest_batch(events: DataFrame, snapshot: Snapshot, notes: CommitMetadata) -> None:
    statements = events.where("kind = 'delivery'")
    deliveries = statements.selectExpr(
        *QUAD, "landed_at AS first_landed_at", "1 AS deliveries"
    )
    malformed_lines = events.where("kind = 'broken'").drop("kind", "landed_at", *QUAD)
    appends = {
        "deliveries": _aggregate_deliveries(deliveries),
        "broken_lines": malformed_lines,
    }
    store = QuadStore.open_or_empty(snapshot.spark, snapshot.location)
    is_sole_writer = (
        store.version == 0 or snapshot.notes.get("own_edit") == store.last_edit
    )
    quads = events.where("kind = 'first'") if is_sole_writer else appends["deliveries"]
    notes = {**notes, "own_edit": store.version + 1 if is_sole_writer else None}
    store.insert(
        quads.select(QUAD), appends=appends, notes=notes, are_new=is_sole_writer
    )


def ingest_statements(
    lines: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Parse a stream of dump lines and insert the deduplicated quads into the store at `location`.

    Malformed lines are quarantined in the `broken_lines` side table. Streaming state identifies new
    quads, so statements are looked up in the store only if another job has also modified it.
    """
    return start_foreach_batch_query(
        _parse_events(lines), location, _ingest_batch, interval, has_state=True
    )


def read_deliveries(store: QuadStore) -> DataFrame:
    """Return each ingested quad with its first arrival time and delivery count."""
    return _aggregate_deliveries(store.table("deliveries"))
