"""Per-city temperature time-series analyses. Input facts must already have NaN replaced with null."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.times import (
    DAY,
    HOUR,
    from_epoch,
    period_number,
    seconds_between,
)
from meteolake.operators.sequences import compute_rolling_stats, with_next_row
from meteolake.timeseries.observations import MAX_OBSERVATION_GAP, observations

# Prevents rounding noise from being flagged when a stuck sensor has zero standard deviation.
_ANOMALY_MARGIN = 0.001


def _get_temperature_observations(facts: DataFrame) -> DataFrame:
    return observations(facts, ["temperature"]).dropna(subset="temperature")


def compute_polling_bias(
    facts: DataFrame, max_gap: timedelta = MAX_OBSERVATION_GAP
) -> DataFrame:
    """Compute each city's per-poll, per-observation and time-weighted mean temperatures."""
    valid_facts = facts.dropna(subset="temperature")
    observed = observations(
        valid_facts, ["temperature"], polls=F.count("*"), poll_sum=F.sum("temperature")
    )
    with_next = with_next_row(
        observed,
        ["city_id"],
        "reading_time",
        ["temperature", "polls", "poll_sum"],
        max_gap,
    )
    gap_seconds = seconds_between(F.col("reading_time"), F.col("next.reading_time"))

    # An observation with no successor within `max_gap` is weighted by `max_gap`. The city's last one gets no weight.
    cap = max_gap.total_seconds()
    temperature = F.col("temperature")
    capped_count = F.count_if(gap_seconds.isNull()) - 1
    capped_sum = F.sum(F.when(gap_seconds.isNull(), temperature)) - F.max_by(
        temperature, "reading_time"
    )
    weight = F.coalesce(gap_seconds, F.lit(0.0))
    weighted_mean = F.try_divide(
        F.sum(weight * temperature) + cap * capped_sum,
        F.sum(weight) + cap * capped_count,
    )
    return with_next.groupBy("city_id").agg(
        F.sum("polls").alias("polls"),
        F.count("*").alias("observations"),
        (F.sum("poll_sum") / F.sum("polls")).alias("poll_mean"),
        F.avg(temperature).alias("observation_mean"),
        weighted_mean.alias("time_weighted_mean"),
    )


def detect_anomalies(
    facts: DataFrame,
    window: timedelta = DAY,
    z_threshold: float = 3,
    min_samples: int = 6,
) -> DataFrame:
    """Flag as `anomaly` temperatures over `z_threshold` standard deviations from the city's mean in the prior `window`."""
    with_stats = compute_rolling_stats(
        _get_temperature_observations(facts),
        ["city_id"],
        "reading_time",
        "temperature",
        window,
    )
    deviation = F.abs(F.col("temperature") - F.col("window_mean"))
    is_anomaly = (F.col("window_count") >= min_samples) & (
        deviation > z_threshold * F.col("window_std") + _ANOMALY_MARGIN
    )
    return with_stats.withColumn("anomaly", F.coalesce(is_anomaly, F.lit(False)))


def resample_hourly(
    facts: DataFrame, max_gap: timedelta = MAX_OBSERVATION_GAP
) -> DataFrame:
    """Resample each city's temperature hourly, filling gaps of up to `max_gap` with linearly `interpolated` values."""
    with_next = with_next_row(
        _get_temperature_observations(facts),
        ["city_id"],
        "reading_time",
        ["temperature"],
        max_gap,
    )
    start = F.col("reading_time")
    end = F.col("next.reading_time")
    hour = F.col("hour_start")
    fill_end = F.coalesce(end, start)
    hour_range = F.sequence(period_number(start, HOUR), period_number(fill_end, HOUR))
    hourly = with_next.withColumn("hour", F.explode(hour_range))
    hourly = hourly.withColumn("hour_start", from_epoch(F.col("hour"), "HOUR"))

    delta = F.col("next.temperature") - F.col("temperature")
    interpolated = F.col("temperature") + delta * seconds_between(
        start, hour
    ) / seconds_between(start, end)
    return hourly.filter((hour == start) | ((hour > start) & (hour < fill_end))).select(
        "city_id",
        hour,
        F.when(hour == start, F.col("temperature"))
        .otherwise(interpolated)
        .alias("temperature"),
        (hour != start).alias("interpolated"),
    )
