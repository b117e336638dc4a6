"""Queries that run the time-series analyses on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession

from meteolake.rules import DEFAULT_THRESHOLDS, Thresholds
from meteolake.sources.dataset import read_table
from meteolake.timeseries import alert_history, changes, temperature
from meteolake.warehouse.envelopes import read_valid_envelopes
from meteolake.warehouse.star import StarSchema, read_facts, read_readings


def repeat_poll_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how repeated and irregular polling biases each city's mean temperature."""
    return temperature.compute_polling_bias(read_facts(spark, data_dir))


def rolling_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag temperature anomalies against a rolling window of each city's previous 24 hours."""
    return temperature.detect_anomalies(read_facts(spark, data_dir))


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperatures to hourly intervals, interpolating across gaps of up to six hours."""
    return temperature.resample_hourly(read_facts(spark, data_dir))


def risk_by_local_hour(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarise alert threshold breaches by city and local hour, for delivery planning."""
    return alert_history.risk_by_hour(
        read_facts(spark, data_dir), read_table(spark, data_dir, "dim_city"), thresholds
    )


def alert_episodes(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Group consecutive breaches into episodes, each with its start, end, peak value and the time it cleared."""
    return alert_history.find_alert_episodes(read_facts(spark, data_dir), thresholds)


def alerts_at_day_end(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the alerts open as of each midnight, using only the readings fetched by then."""
    return alert_history.get_end_of_day_alerts(
        read_readings(spark, data_dir), thresholds
    )


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weather condition transition probabilities per country."""
    return changes.transitions(StarSchema.read(spark, data_dir))


def city_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the name, location and timezone offset history that the SCD Type 1 city dimension overwrites."""
    return changes.build_attribute_history(read_valid_envelopes(spark, data_dir))
