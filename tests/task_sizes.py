"""Collect task input and shuffle metrics from the event log of a Spark session run in a subprocess."""

from __future__ import annotations

import json
import multiprocessing
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ProcessPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from orderloom import build_session


class TaskMetrics(NamedTuple):
    """Metrics per label: max shuffle rows read by one task, total rows and bytes shuffled, and total rows scanned."""

    largest_task: Counter
    shuffled: Counter
    shuffled_bytes: Counter
    scanned: Counter
    result: Any


@contextmanager
def labelled(spark: SparkSession, label: str) -> Iterator[None]:
    """Attribute the metrics of tasks submitted from this thread to ``label``."""
    spark.sparkContext.setLocalProperty("label", label)
    yield
    spark.sparkContext.setLocalProperty("label", None)


def _run_with_metrics(
    work: Callable[[SparkSession, Path], Any], folder: Path, settings: Mapping[str, str]
) -> TaskMetrics:
    (folder / "events").mkdir()
    log_conf = {
        "enabled": "true",
        "dir": str(folder / "events"),
        "compress": "false",
        "rolling.enabled": "false",
    }
    log_conf = {f"spark.eventLog.{name}": value for name, value in log_conf.items()}
    with build_session(
        "measured", "local[*]", {**settings, **log_conf, "spark.driver.memory": "4g"}
    ) as spark:
        metrics = TaskMetrics(
            Counter(), Counter(), Counter(), Counter(), work(spark, folder)
        )
        stage_labels = {}
    for event in map(
        json.loads, next((folder / "events").glob("local-*")).read_bytes().splitlines()
    ):
        if event["Event"] == "SparkListenerStageSubmitted":
            stage_labels[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "label"
            )
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            label = stage_labels[event["Stage ID"]]
            task_metrics = event["Task Metrics"]
            records_read = task_metrics["Shuffle Read Metrics"]["Total Records Read"]
            metrics.largest_task[label] = max(metrics.largest_task[label], records_read)
            metrics.shuffled[label] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.shuffled_bytes[label] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics.scanned[label] += task_metrics["Input Metrics"]["Records Read"]
    return metrics


def measure(
    work: Callable[[SparkSession, Path], Any], folder: Path, settings: Mapping[str, str]
) -> TaskMetrics:
    """Run ``work(spark, folder)`` in a subprocess and aggregate task metrics for its ``labelled`` blocks."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(_run_with_metrics, work, folder, settings).result()
