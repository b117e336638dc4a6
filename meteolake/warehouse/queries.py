"""Warehouse jobs that run on the tables in a data directory. Each job modifies only its own copy of the warehouse."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators.balance import lookup_join
from meteolake.operators.frames import collect_distinct_dates, count_rows
from meteolake.operators.rows import nan_to_null
from meteolake.schemas import (
    DIM_CITY,
    DIM_CONDITION,
    EMITTED_AT,
    FACT_KEY,
    FACTS,
    READING_COLUMNS,
)
from meteolake.sources.dataset import find_table, read_table, table_path
from meteolake.sources.envelope_files import read_envelope_files, write_envelope_files
from meteolake.sources.scratch import materialise, scratch_folder
from meteolake.sources.tables import Table
from meteolake.sync.replication import raw_table
from meteolake.warehouse import envelopes
from meteolake.warehouse.archive import (
    ARCHIVED,
    archive_loaded,
    archive_table,
    with_archive_status,
)
from meteolake.warehouse.compaction import compact
from meteolake.warehouse.daily_summary import DailySummary
from meteolake.warehouse.dimensions import upserted
from meteolake.warehouse.envelopes import read_valid_envelopes
from meteolake.warehouse.load import (
    build_table_report,
    catch_up,
    get_facts_to_append,
    load,
    load_and_count,
    quarantine,
)
from meteolake.warehouse.star import STAR_TABLES, StarSchema, read_readings
from meteolake.warehouse.store import Warehouse


def extract_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the typed city attributes of every valid envelope."""
    return read_valid_envelopes(spark, data_dir).select(DIM_CITY.names)


def extract_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first weather condition of every valid envelope."""
    return read_valid_envelopes(spark, data_dir).select(DIM_CONDITION.names)


def extract_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timestamps, keys and measures of every valid envelope."""
    return read_valid_envelopes(spark, data_dir).select(READING_COLUMNS)


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of every city in the raw table, showing which cities were renamed or moved."""
    return envelopes.get_dimension_versions(
        read_valid_envelopes(spark, data_dir), DIM_CITY
    )


def distinct_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of every weather condition in the raw table, such as its day and night icons."""
    return envelopes.get_dimension_versions(
        read_valid_envelopes(spark, data_dir), DIM_CONDITION
    )


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected envelopes to separate tables, and return the rejects with their rejection reasons."""
    return quarantine(
        read_table(spark, data_dir, "raw_envelopes"),
        scratch_folder(spark, "quarantine"),
    )["rejects"]


def _upsert_with_actions(dimension: Table, data_dir: str) -> DataFrame:
    incoming = envelopes.get_latest_versions(
        read_valid_envelopes(dimension.spark, data_dir), dimension.schema
    )
    merged = materialise(upserted(dimension.read(), incoming), "upserted")
    dimension.replace(merged)
    return merged


def dim_city_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the city dimension from the raw table, and return it with the action taken on each row."""
    return _upsert_with_actions(Warehouse.copy_of(spark, data_dir).cities, data_dir)


def dim_condition_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the condition dimension from the raw table, and return it with the action taken on each row."""
    return _upsert_with_actions(Warehouse.copy_of(spark, data_dir).conditions, data_dir)


def new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw readings with no match in the fact table. Duplicates are kept, and null keys never match."""
    incoming = materialise(
        envelopes.extract_convertible_readings(
            read_table(spark, data_dir, "raw_envelopes")
        ),
        "incoming",
    )
    date_filter = (
        F.col("updated_at")
        .cast("date")
        .isin(collect_distinct_dates(incoming, "updated_at"))
    )
    existing_keys = (
        read_table(spark, data_dir, "fact_weather_readings")
        .filter(date_filter)
        .select(FACT_KEY)
        .distinct()
    )
    return lookup_join(incoming, existing_keys, FACT_KEY, "left_anti").select(
        incoming.columns
    )


def _append_raw_readings(warehouse: Warehouse, data_dir: str) -> DataFrame:
    readings = read_valid_envelopes(warehouse.spark, data_dir).select(
        *READING_COLUMNS, *envelopes.EMIT_ORDER
    )
    return warehouse.facts.append(
        get_facts_to_append(warehouse, materialise(readings, "readings"))
    )


def fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and append new raw readings, and return the full fact table with an `appended` flag."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    existing = nan_to_null(warehouse.facts.read()).withColumn("appended", F.lit(False))
    return existing.unionByName(
        _append_raw_readings(warehouse, data_dir).withColumn("appended", F.lit(True))
    )


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from the raw table delivered as JSON Lines files, and return its facts."""
    root = scratch_folder(spark, "lake")
    raw = find_table(spark, data_dir, "raw_envelopes")
    if raw is not None:
        write_envelope_files(raw, f"{root}/landing")
    warehouse = Warehouse(spark, root)
    load(warehouse, read_envelope_files(spark, f"{root}/landing"))
    return warehouse.facts.read()


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table into the existing warehouse, and report before, after and changed row counts per table."""
    return load_and_count(
        Warehouse.copy_of(spark, data_dir), find_table(spark, data_dir, "raw_envelopes")
    )


class _SimulatedFailure(Exception):
    """Raised to deliberately interrupt a load."""


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: backfill by day, fail midway through the last batch, and restart from persisted state.

    Returns each city's total fact count, the number of facts the batches appended, and its latest fetch time.
    """
    interrupted = Warehouse.copy_of(spark, data_dir)
    raw = raw_table(spark, interrupted.root).start_from(
        table_path(data_dir, "raw_envelopes")
    )
    (last_day,) = raw.read().select(F.max(EMITTED_AT).cast("date")).first()

    def fail_on_last_batch(day: date) -> None:
        if day == last_day:
            raise _SimulatedFailure

    initial_commit = interrupted.facts.head()
    with suppress(_SimulatedFailure):
        catch_up(interrupted, raw, before_facts=fail_on_last_batch)
    restarted = Warehouse(spark, interrupted.root)
    catch_up(restarted, raw)

    facts = restarted.facts
    per_city = facts.read().groupBy("city_id")
    totals = per_city.agg(
        F.count("*").alias("facts"), F.max("updated_at").alias("newest_update")
    )
    appended = (
        facts.read_appended(initial_commit, facts.head())
        .groupBy("city_id")
        .agg(F.count("*").alias("appended"))
    )
    cities = (
        restarted.cities.read()
        .join(totals, "city_id", "left")
        .join(appended, "city_id", "left")
    )
    return cities.fillna(0, ["facts", "appended"]).select(
        "city_id", "city_name", "timezone_offset", "facts", "appended", "newest_update"
    )


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the fact table to one row per city and fetch time, partitioned by day, and return the rewritten table."""
    return compact(Warehouse.copy_of(spark, data_dir)).withColumn(
        "update_date", F.col("updated_at").cast("date")
    )


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise existing facts per city and day, load the raw readings, and refresh the summary incrementally."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    summary = DailySummary(warehouse)
    summary.refresh()
    _append_raw_readings(warehouse, data_dir)
    summary.refresh()
    return summary.read()


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive loaded envelopes that hold no sync cursor, and return every envelope's location and archive status."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    raw = raw_table(spark, warehouse.root).start_from(
        table_path(data_dir, "raw_envelopes")
    )
    archive = archive_table(spark, warehouse.root)
    archive_loaded(raw, archive, warehouse)
    archived = archive.read().withColumns(
        {"status": F.lit(ARCHIVED), "stored_in": F.lit("archive")}
    )
    return (
        with_archive_status(raw.read(), warehouse)
        .withColumn("stored_in", F.lit("raw"))
        .unionByName(archived)
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current row counts of the raw table and each warehouse table."""
    table_names = ("raw_envelopes", *STAR_TABLES)
    return build_table_report(
        {
            name: count_rows(row_count=read_table(spark, data_dir, name))
            for name in table_names
        }
    )


def warehouse_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse's reporting readiness and row counts. Missing tables log a warning instead of raising."""
    return StarSchema.find(spark, data_dir).readiness()


def enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every stored reading to its city and weather condition. Readings missing either match are dropped."""
    weather_columns = F.col("condition_main").alias("weather_main"), F.col(
        "condition_desc"
    ).alias("weather_desc")
    return read_readings(spark, data_dir).select(
        *FACTS.names, "city_name", "country", *weather_columns
    )
