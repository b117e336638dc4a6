"""Sessionise a stream of readings into extreme weather incidents, so operators can be notified once per incident."""

import math
from bisect import bisect_left
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.functions.times import DAY, period_number
from meteolake.operators.balance import lookup_join
from meteolake.operators.frames import collect_distinct_dates
from meteolake.operators.keyed import combine
from meteolake.operators.rows import nan_to_null
from meteolake.rules import (
    DEFAULT_THRESHOLDS,
    EXTREME_COUNT_COLUMNS,
    EXTREME_MEASURES,
    Thresholds,
)
from meteolake.schemas import BIGINT, TIME, schema_of
from meteolake.sources.scratch import materialise
from meteolake.sources.tables import DatePartitioning, Table
from meteolake.streaming.batches import MicroBatch, run_stream

SESSION_GAP = timedelta(hours=2)

_COUNT_COLUMNS = ["readings", *EXTREME_COUNT_COLUMNS.values()]
_SCHEMA = schema_of(
    city_id=BIGINT,
    started_at=TIME,
    ended_at=TIME,
    **dict.fromkeys(_COUNT_COLUMNS, BIGINT),
)
_MERGE_AGGREGATES = {
    "started_at": F.min,
    "ended_at": F.max,
    **dict.fromkeys(_COUNT_COLUMNS, F.sum),
}
# Progress metadata key for the maximum number of date boundaries crossed by any session in the table.
_LONGEST_SESSION_KEY = "longest_session_days"


class IncidentsTable:
    """A persisted table of sessions, each grouping a city's consecutive extreme readings at most `gap` apart.

    Sessions are never finalised. A late reading can extend one or merge two, and the result replaces the originals.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap: timedelta = SESSION_GAP,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        self.root = root
        self.gap = gap
        self.thresholds = thresholds
        self.table = Table(
            spark,
            f"{root}/incidents",
            _SCHEMA,
            DatePartitioning("end_date", "ended_at"),
        )

    def follow(self, readings: DataFrame, every: timedelta | None = None) -> None:
        """Merge each micro-batch of a fact stream into the table."""
        keyed = readings.select("city_id", "reading_time", *EXTREME_MEASURES).dropna(
            subset=["city_id", "reading_time"]
        )
        extreme_readings = nan_to_null(keyed).filter(
            self.thresholds.any_breached(EXTREME_MEASURES)
        )
        run_stream(
            extreme_readings,
            f"{self.root}/streams/incidents",
            self._fold,
            every,
            self.table,
        )

    def read(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return self.table.read()

    def _fold(self, batch: MicroBatch) -> None:
        max_span_days = self.table.head().progress.get(_LONGEST_SESSION_KEY, 0)
        existing = self.table.read_days(
            self._days_in_reach(
                collect_distinct_dates(batch.rows, "reading_time"), max_span_days
            )
        )
        candidates = lookup_join(
            existing, batch.rows.select("city_id").distinct(), ["city_id"], "left_semi"
        )
        spans = candidates.withColumn("new", F.lit(False)).unionByName(
            self._spans(batch.rows)
        )
        is_affected = F.max("new").over(Window.partitionBy("city_id", "session"))
        affected = materialise(
            self._number_sessions(spans)
            .withColumn("touched", is_affected)
            .filter("touched"),
            "spans",
        )

        sessions = combine(affected, ["city_id", "session"], _MERGE_AGGREGATES).drop(
            "session"
        )
        affected_dates = collect_distinct_dates(affected, "ended_at")
        replaced_keys = affected.filter(~F.col("new")).select("city_id", "started_at")
        unchanged = lookup_join(
            self.table.read_days(affected_dates),
            replaced_keys,
            replaced_keys.columns,
            "left_anti",
        )
        (batch_span_days,) = sessions.agg(
            F.max(F.datediff("ended_at", "started_at"))
        ).first()
        progress = {
            **batch.receipt,
            _LONGEST_SESSION_KEY: max(max_span_days, batch_span_days or 0),
        }
        self.table.replace_days(
            unchanged.unionByName(sessions), affected_dates, progress
        )

    def _days_in_reach(self, batch_dates: list[date], max_span_days: int) -> list[date]:
        """Return the end-date partitions that may hold a session within the gap of a reading on any of `batch_dates`."""
        gap_days = math.ceil(self.gap / DAY)
        ordinals = [day.toordinal() for day in batch_dates]

        def may_overlap(end: int) -> bool:
            return bisect_left(ordinals, end - max_span_days - gap_days) < bisect_left(
                ordinals, end + gap_days + 1
            )

        return [day for day in self.table.days() if may_overlap(day.toordinal())]

    def _spans(self, extreme_readings: DataFrame) -> DataFrame:
        # Readings in the same gap-sized time bucket always share a session, so they can be aggregated without a sort.
        spans = extreme_readings.groupBy(
            "city_id", period_number(F.col("reading_time"), self.gap).alias("period")
        ).agg(
            F.min("reading_time").alias("started_at"),
            F.max("reading_time").alias("ended_at"),
            F.count("*").alias("readings"),
            *self.thresholds.extreme_counts(),
        )
        return spans.drop("period").withColumn("new", F.lit(True))

    def _number_sessions(self, spans: DataFrame) -> DataFrame:
        # Regardless of reading volume, a city has at most one stored and one new span per gap-sized time bucket.
        city_window = Window.partitionBy("city_id").orderBy("started_at", "new")
        max_previous_end = F.max("ended_at").over(
            city_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = spans.withColumn(
            "opens", F.col("started_at") - max_previous_end > self.gap
        )
        return flagged.withColumn("session", F.count_if("opens").over(city_window))
