"""Measure the rows Spark reads and writes, using an event log recorded only while a block of code runs."""

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class PlanRowMetrics:
    """Output row counts for physical plan nodes."""

    def __init__(self):
        self._descriptions, self._totals = {}, Counter()

    def read(self, path: str) -> int:
        """Return the number of rows scanned from files whose path contains `path`."""
        return self._rows("FileScan", path)

    def written(self, path: str) -> int:
        """Return the number of rows written to directories whose path contains `path`."""
        return self._rows("Execute InsertInto", path)

    def note(self, event: dict) -> None:
        """Update the metrics from a single event log entry."""
        if "sparkPlanInfo" in event:
            self._note_plan(event["sparkPlanInfo"])
        for update in event.get("Task Info", {}).get("Accumulables", []):
            if update["ID"] in self._descriptions:
                self._totals[update["ID"]] += int(update["Update"])
        for accumulator_id, value in event.get("accumUpdates", []):
            self._totals[accumulator_id] = value

    def _note_plan(self, node: dict) -> None:
        for metric in node["metrics"]:
            if metric["name"] == "number of output rows":
                self._descriptions[metric["accumulatorId"]] = node["simpleString"]
        for child in node["children"]:
            self._note_plan(child)

    def _rows(self, node_prefix: str, path: str) -> int:
        nodes = self._descriptions.items()
        return sum(
            self._totals[accumulator_id]
            for accumulator_id, description in nodes
            if description.startswith(node_prefix) and path in description
        )


@contextmanager
def measure_work(spark: SparkSession, folder: Path) -> Iterator[PlanRowMetrics]:
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = f"events-{uuid.uuid4().hex}"
    metrics = PlanRowMetrics()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / log_name).open(encoding="utf-8") as event_log:
        for line in event_log:
            metrics.note(json.loads(line))
