"""Write log monitoring: call counts by hour, operation and transaction outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadweave.plans.frames import union_all
from quadweave.plans.joins import (
    join,
    anti_join_batch,
    prune_to_batch_ranges,
    semi_join,
)
from quadweave.plans.scratch import materialize_all
from quadweave.sources.snapshots import Snapshot
from quadweave.streaming.feeds import CommitMetadata, start_foreach_batch_query
from quadweave.writes.calls import get_call_rows, get_transaction_outcomes

_GROUP_KEYS = ["hour_start", "op"]
_OUTCOMES = {"committed": "true", "rolled_back": "false", "unfinished": "null"}
# Avoid date_trunc, which would convert through the session time zone.
_HOUR_START = "make_timestamp_ntz(year(issued_at), month(issued_at), day(issued_at), hour(issued_at), 0, 0)"


def _build_outcome_deltas(
    calls: DataFrame, tx_outcomes: DataFrame, sign: int
) -> DataFrame:
    """Return one row per call, with `sign` in the column for its outcome and 0 in the others."""
    outcome = F.max("is_committed").alias("outcome")
    outcome_per_tx = (
        semi_join(tx_outcomes, calls, "tx_id").groupBy("tx_id").agg(outcome)
    )
    delta_exprs = [
        f"if(outcome <=> {state}, {sign}L, 0L) AS {name}"
        for name, state in _OUTCOMES.items()
    ]
    return join(calls, outcome_per_tx, "tx_id", "left").selectExpr(
        *_GROUP_KEYS, *delta_exprs
    )


def _update_activity(
    batch: DataFrame, snapshot: Snapshot, notes: CommitMetadata
) -> None:
    batch_calls = get_call_rows(batch).selectExpr(
        "seq", "tx_id", f"{_HOUR_START} AS hour_start", "op"
    )
    old_calls = snapshot.table("calls", like=batch_calls)
    unseen_calls = anti_join_batch(
        batch_calls, prune_to_batch_ranges(old_calls, batch_calls, "seq"), "seq"
    )
    new_calls, new_outcomes = materialize_all(
        unseen_calls.distinct(), get_transaction_outcomes(batch)
    )
    old_outcomes = prune_to_batch_ranges(
        snapshot.table("transaction_ends", like=new_outcomes), batch, "tx_id"
    )

    affected_calls = semi_join(
        prune_to_batch_ranges(old_calls, new_outcomes, "tx_id"), new_outcomes, "tx_id"
    )
    increments = _build_outcome_deltas(
        new_calls.unionByName(affected_calls), old_outcomes.union(new_outcomes), 1
    )
    counts = union_all(
        snapshot.table("activity", increments),
        increments,
        _build_outcome_deltas(affected_calls, old_outcomes, -1),
    )
    snapshot.publish(
        {
            "activity": counts.groupBy(_GROUP_KEYS).agg(
                *[F.sum(name).alias(name) for name in _OUTCOMES]
            )
        },
        appends={"calls": new_calls, "transaction_ends": new_outcomes},
        notes=notes,
    )


def monitor_writes(
    log: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `activity` table: (hour_start, op, committed, rolled_back, unfinished).

    Each batch counts its new calls and reclassifies earlier calls whose transaction ends in the
    batch. History is read only for the `seq` and `tx_id` ranges that the batch covers.
    """
    return start_foreach_batch_query(log, location, _update_activity, interval)
