"""Result type for jobs that publish a store version."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from quadweave.store import QuadStore


class PublishResult(NamedTuple):
    """The store version published by a job, together with the job's report."""

    store: QuadStore
    report: DataFrame


def report_net_change(before: QuadStore, after: QuadStore) -> PublishResult:
    """Report the triples inserted into or deleted from a single graph as (change, s, p, o)."""
    return PublishResult(after, after.changes_since(before).drop("g"))
