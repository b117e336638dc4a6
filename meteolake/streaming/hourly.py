"""Hourly aggregates per country from a stream of readings."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.times import hour_start
from meteolake.operators.balance import lookup_join
from meteolake.operators.keyed import combine
from meteolake.operators.rows import nan_to_null
from meteolake.rules import DEFAULT_THRESHOLDS, EXTREME_MEASURES, Thresholds
from meteolake.schemas import BIGINT, DOUBLE, INT, STRING, TIME, schema_of
from meteolake.sources.tables import DatePartitioning, MergeOnReadTable
from meteolake.streaming.batches import MicroBatch, run_stream
from meteolake.warehouse.store import Warehouse

_KEY = ["country", "hour_start"]

_SCHEMA = schema_of(
    country=STRING,
    hour_start=TIME,
    readings=BIGINT,
    extreme_readings=BIGINT,
    temp_sum=DOUBLE,
    temp_count=BIGINT,
    max_wind=DOUBLE,
    min_visibility=INT,
)
_MERGE_AGGREGATES = {
    "readings": F.sum,
    "extreme_readings": F.sum,
    "temp_sum": F.sum,
    "temp_count": F.sum,
    "max_wind": F.max,
    "min_visibility": F.min,
}


class HourlyWeatherTable:
    """A table of aggregates per country and UTC hour. Late readings update the hour of their event time."""

    def __init__(
        self, warehouse: Warehouse, thresholds: Thresholds = DEFAULT_THRESHOLDS
    ):
        self.warehouse = warehouse
        self.thresholds = thresholds
        merge = partial(combine, keys=_KEY, combiners=_MERGE_AGGREGATES)
        layout = DatePartitioning("day", "hour_start")
        self.table = MergeOnReadTable(
            warehouse.spark, f"{warehouse.root}/hourly_weather", _SCHEMA, merge, layout
        )

    def follow(self, readings: DataFrame, every: timedelta | None = None) -> None:
        """Aggregate each micro-batch of facts into the table, looking up each city's country at processing time."""
        valid_df = readings.select("city_id", "reading_time", *EXTREME_MEASURES).dropna(
            subset="reading_time"
        )
        run_stream(
            nan_to_null(valid_df),
            f"{self.warehouse.root}/streams/hourly",
            self._fold,
            every,
            self.table,
        )

    def read(self) -> DataFrame:
        """Return the aggregates so far, including the current incomplete hour."""
        avg_temp = F.try_divide("temp_sum", "temp_count").alias("avg_temp")
        return self.table.read().select(
            *_KEY,
            "readings",
            "extreme_readings",
            avg_temp,
            "max_wind",
            "min_visibility",
        )

    def _fold(self, batch: MicroBatch) -> None:
        enriched_df = lookup_join(
            batch.rows,
            self.warehouse.cities.read().select("city_id", "country").dropna(),
            ["city_id"],
        )
        hourly_df = enriched_df.groupBy(
            "country", hour_start(F.col("reading_time")).alias("hour_start")
        ).agg(
            F.count("*").alias("readings"),
            F.count_if(self.thresholds.any_breached(EXTREME_MEASURES)).alias(
                "extreme_readings"
            ),
            F.sum("temperature").alias("temp_sum"),
            F.count("temperature").alias("temp_count"),
            F.max("wind_speed").alias("max_wind"),
            F.min("visibility").alias("min_visibility"),
        )
        self.table.add(hourly_df, batch.receipt)
