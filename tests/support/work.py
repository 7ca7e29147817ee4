"""Count the rows that Spark reads and shuffles in a block of code, using a dedicated event log."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

_SQL_EVENT = "org.apache.spark.sql.execution.ui.SparkListenerSQL"
_PLAN_EVENTS = f"{_SQL_EVENT}ExecutionStart", f"{_SQL_EVENT}AdaptiveExecutionUpdate"


@dataclass
class WorkMetrics:
    """Aggregated task metrics, populated when the ``work_done`` block exits."""

    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def work_done(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Collect metrics for all tasks that finish inside the ``with`` block."""
    jvm = spark._jvm
    scala_context = spark.sparkContext._jsc.sc()
    totals = WorkMetrics()
    conf = (
        scala_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    conf.set("spark.eventLog.excludedPatterns", ",".join(_PLAN_EVENTS))
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        scala_context.listenerBus().waitUntilEmpty()
        scala_context.addSparkListener(listener)
        try:
            yield totals
            scala_context.listenerBus().waitUntilEmpty(120_000)
        finally:
            scala_context.removeSparkListener(listener)
            listener.stop()
        with open(f"{log_dir}/events") as event_log:
            for task_event in (
                json.loads(line)
                for line in event_log
                if line.startswith('{"Event":"SparkListenerTaskEnd"')
            ):
                if metrics := task_event.get("Task Metrics"):
                    totals.rows_read += metrics["Input Metrics"]["Records Read"]
                    totals.rows_shuffled += metrics["Shuffle Write Metrics"][
                        "Shuffle Records Written"
                    ]
