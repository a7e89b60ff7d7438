"""Collect Spark input and shuffle metrics from a temporary event log."""

import contextlib
import json
import tempfile
from collections import Counter
from pathlib import Path


@contextlib.contextmanager
def _capture_events(spark, folder):
    """Yield a list that is populated on exit with the listener events of the block's jobs."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_dir = Path(tempfile.mkdtemp(dir=folder))
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "metered",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    events = []
    sc.listenerBus().waitUntilEmpty(120_000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "metered").open() as lines:
        events += [
            json.loads(line) for line in lines if line.startswith('{"Event":"Spark')
        ]


@contextlib.contextmanager
def rows_read(spark, folder):
    """Yield a counter that is populated on exit with the input row count per micro-batch ID."""
    rows_by_batch, batch_by_stage = Counter(), {}
    with _capture_events(spark, folder) as events:
        yield rows_by_batch
    for event in events:
        if event["Event"] == "SparkListenerJobStart":
            batch_id = int(event["Properties"].get("streaming.sql.batchId", -1))
            batch_by_stage |= dict.fromkeys(event["Stage IDs"], batch_id)
        elif "Task Metrics" in event:
            row_count = event["Task Metrics"]["Input Metrics"]["Records Read"]
            rows_by_batch[batch_by_stage.get(event["Stage ID"])] += row_count


@contextlib.contextmanager
def task_totals(spark, folder):
    """Yield a counter that is populated on exit with aggregated task metrics.

    - `shuffled`: shuffle records written.
    - `largest_read`: maximum shuffle records read by a single task.
    - `to_driver`: result bytes sent to the driver.
    - `bytes_moved`: bytes shuffled, spilled to disk or written as output.
    """
    totals = Counter()
    with _capture_events(spark, folder) as events:
        yield totals
    for metrics in (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ):
        totals["shuffled"] += metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        totals["bytes_moved"] += metrics["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
        totals["bytes_moved"] += metrics["Disk Bytes Spilled"]
        totals["bytes_moved"] += metrics["Output Metrics"]["Bytes Written"]
        totals["to_driver"] += metrics["Result Size"]
        shuffle_records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
        totals["largest_read"] = max(totals["largest_read"], shuffle_records_read)
