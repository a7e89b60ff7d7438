"""Test streaming jobs across restarts with late, duplicate and out-of-order rows."""

import datetime
import functools
import itertools
import os
import random
import shutil
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quadweave import GraphConfig, Namespaces, QuadStore, Snapshot
from quadweave.streaming import activity, statements
from quadweave.streaming.feeds import read_file_stream, start_foreach_batch_query
from quadweave.writes.changes import delete_changes
from tests.support.metering import rows_read
from tests.support.model import get_graph_triples
from tests.support.rows import make_arrow_table, to_multiset
from tests.support.scenarios import make_call

CONFIG = GraphConfig("g")
NATIVE_CONFIG = GraphConfig("g", multi_edge=False, namespaces=Namespaces.whole_iris())


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "published")


@pytest.fixture
def deliver(spark, tmp_path, location):
    """Write one input file, run a job from its checkpoint to completion and return the snapshot."""
    file_counter = itertools.count()
    (tmp_path / "feed").mkdir()

    def run(start_query, table, *rows):
        pq.write_table(
            make_arrow_table(rows, table),
            tmp_path / "feed" / f"{next(file_counter)}.parquet",
        )
        start_query(
            read_file_stream(spark, str(tmp_path / "feed"), table)
        ).awaitTermination()
        return Snapshot.latest(spark, location)

    return run


def test_batch_published_before_failure_is_not_reprocessed(deliver, location):
    def process_batch(batch, snapshot, notes):
        snapshot.publish(appends={"rows": batch}, notes=notes)
        if snapshot.version == 0:
            raise OSError("stopped")

    def start_query(stream_df):
        return start_foreach_batch_query(stream_df, location, process_batch)

    with pytest.raises(StreamingQueryException):
        deliver(start_query, "slice_roles", ("a", None))
    final_snapshot = deliver(start_query, "slice_roles", ("b", None))
    assert to_multiset(final_snapshot.table("rows")) == to_multiset(
        [("a", None), ("b", None)]
    )


def test_statements_are_deduplicated_across_files(deliver, location):
    def start_query(stream_df):
        return statements.ingest_statements(stream_df, location)

    early = datetime.datetime(2026, 1, 1)
    late = datetime.datetime(2026, 1, 9)
    deliver(
        start_query,
        "dump_lines",
        (1, "a", late, '<s> <p> "x" .'),
        (2, "a", late, "<s> <p>"),
    )
    snapshot = deliver(
        start_query, "dump_lines", (3, "b", early, '<s> <p> "\\u0078"^^<xsd:string>.')
    )
    assert snapshot.table("quads").count() == 1
    assert to_multiset(statements.read_deliveries(QuadStore(snapshot))) == to_multiset(
        [(None, "<s>", "p", '"x"', early, 2)]
    )
    assert to_multiset(snapshot.table("broken_lines")) == to_multiset(
        [(2, "a", "<s> <p>")]
    )


def test_ingestion_scans_store_only_after_external_write(
    spark, deliver, location, tmp_path
):
    def ingest(subject_ids):
        subjects = (
            uuid.uuid5(uuid.NAMESPACE_OID, str(subject_id))
            for subject_id in subject_ids
        )
        lines = [
            (0, "a", datetime.datetime(2026, 1, 1), f"<{s}> <p> <o> .")
            for s in subjects
        ]
        start_query = functools.partial(statements.ingest_statements, location=location)
        return QuadStore(deliver(start_query, "dump_lines", *lines))

    ingest(range(2000))
    with rows_read(spark, tmp_path) as read_metrics:
        store = ingest(range(1995, 2005))
    assert store.table("quads").count() == 2005 and 0 < read_metrics.total() < 500
    store.apply(delete_changes(store.quads()))
    assert ingest(range(2000, 2010)).quads().count() == 10


def test_call_counts_update_on_commit_and_rollback(deliver, location):
    def ingest(*rows):
        snapshot = deliver(
            lambda stream_df: activity.monitor_writes(stream_df, location),
            "mutations",
            *rows,
        )
        return to_multiset(snapshot.table("activity"))

    hour = datetime.datetime(2026, 3, 8, 2)
    first = make_call(150, "touch", "g")
    second = make_call(151, "touch", "g")
    assert ingest(first, first) == to_multiset([(hour, "touch", 0, 0, 1)])
    assert ingest(first, make_call(200, "rollback", "g")) == to_multiset(
        [(hour, "touch", 0, 1, 0)]
    )
    assert ingest(second, make_call(201, "commit", "g")) == to_multiset(
        [(hour, "touch", 2, 0, 0)]
    )
