"""Deduplicate readings into observations. The service returns the same observation until a new one is available."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.times import HOUR, from_epoch, period_number
from meteolake.operators.keyed import max_row_per_key

OBSERVATION_KEY = ["city_id", "reading_time"]

# Longer gaps between observations are treated as missing data.
MAX_OBSERVATION_GAP = timedelta(hours=6)


def observations(
    facts: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per city and observation time, with its latest poll's `columns` and `aggregates` over all its polls."""
    order_by = ["updated_at", "reading_id"]
    polls = facts.dropna(subset=OBSERVATION_KEY).select(
        *OBSERVATION_KEY, *order_by, *columns
    )
    return max_row_per_key(polls, OBSERVATION_KEY, order_by, **aggregates).drop(
        *order_by
    )


def aggregate_by_city_hour(facts: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute `aggregates` per city and UTC hour, identified by `hour_start` and `hour` (hours since the epoch)."""
    hour = period_number(F.col("reading_time"), HOUR).alias("hour")
    grouped = facts.dropna(subset=OBSERVATION_KEY).groupBy("city_id", hour)
    hourly = grouped.agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return hourly.withColumn("hour_start", from_epoch(F.col("hour"), "HOUR"))
