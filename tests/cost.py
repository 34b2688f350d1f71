"""Measure task I/O and shuffle metrics for Spark jobs using a dedicated event log."""

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class TaskMetrics(NamedTuple):
    shuffled_rows: int
    written_rows: int
    written_bytes: int
    rows_read_by_sorting_tasks: int
    scanned_rows: int


def measure_task_metrics(spark: SparkSession, action: Callable[[], Any]) -> TaskMetrics:
    """Run `action` and return metrics summed over all tasks that ran during it."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    task_end_events = [event for event in events if "Task Metrics" in event]
    task_metrics = [event["Task Metrics"] for event in task_end_events]
    return TaskMetrics(
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
        sum(task["Output Metrics"]["Records Written"] for task in task_metrics),
        sum(task["Output Metrics"]["Bytes Written"] for task in task_metrics),
        sum(
            _rows_read(event["Task Metrics"])
            for event in task_end_events
            if _has_sort(event["Task Info"])
        ),
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
    )


def _rows_read(metrics: dict) -> int:
    shuffle_rows = metrics["Shuffle Read Metrics"]["Total Records Read"]
    return metrics["Input Metrics"]["Records Read"] + shuffle_rows


def _has_sort(task_info: dict) -> bool:
    """Return whether a task ran a planned sort or fell back to sort-based aggregation."""
    metric_names = {metric["Name"] for metric in task_info["Accumulables"]}
    return bool(metric_names & {"sort time", "number of sort fallback tasks"})
