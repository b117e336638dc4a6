"""Entry points that run the data quality checks on the tables in a data folder."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from meteolake.quality import delivery, faults, integrity
from meteolake.quality.coverage import CoverageTable
from meteolake.quality.gaps import GAP_LIMIT, find_polling_gaps
from meteolake.quality.profile import profile_fields
from meteolake.sources.dataset import read_table, read_tables
from meteolake.warehouse.envelopes import read_valid_envelopes
from meteolake.warehouse.star import StarSchema, read_facts
from meteolake.warehouse.store import Warehouse


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and null keys, orphaned foreign keys, invalid timestamps, unused cities and duplicate names."""
    return integrity.audit_integrity(StarSchema.read(spark, data_dir))


def raw_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per city and day that are loaded, pending, missing from the raw table or mismatched."""
    facts = read_table(spark, data_dir, "fact_weather_readings")
    return integrity.reconcile(read_valid_envelopes(spark, data_dir), facts)


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cities with out-of-range values, and how many of those values breach a threshold and raise false alarms."""
    return faults.count_out_of_range(read_facts(spark, data_dir))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a city's temperature sensor was stuck at a constant value."""
    return faults.find_stuck_sensor_runs(read_facts(spark, data_dir))


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the raw documents, including their types and when they were first seen."""
    return profile_fields(read_table(spark, data_dir, "raw_envelopes"))


def polls_lost_before_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the successful polls that were overwritten in staging before a sync could replicate them."""
    return delivery.count_poll_outcomes(
        *read_tables(spark, data_dir, "weather_responses", "raw_envelopes")
    )


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observation-to-fetch and fetch-to-raw latency per sync hour."""
    return delivery.lag_by_sync_hour(read_valid_envelopes(spark, data_dir))


def polling_gaps(
    spark: SparkSession, data_dir: str, max_gap: timedelta = GAP_LIMIT
) -> DataFrame:
    """Find polling outages, and cities whose current conditions are stale or missing."""
    return find_polling_gaps(
        *read_tables(spark, data_dir, "fact_weather_readings", "dim_city"), max_gap
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct cities and observations per day, per week and overall."""
    coverage = CoverageTable(Warehouse.copy_of(spark, data_dir))
    coverage.refresh()
    return coverage.read()
