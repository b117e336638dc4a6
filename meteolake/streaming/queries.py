"""Queries that replay a data directory's tables through the streaming jobs, restarting each job between deliveries."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.dashboard.watch import refresh_watch, get_watch_tables
from meteolake.documents import with_parsed_fields
from meteolake.functions.times import epoch_seconds
from meteolake.ingest.staging import staging_table
from meteolake.rules import DEFAULT_THRESHOLDS
from meteolake.schemas import EMITTED_AT, ENVELOPE_ID, FACT_KEY, PAYLOAD, RAW_ENVELOPES
from meteolake.sources.dataset import read_table, table_path
from meteolake.sources.scratch import scratch_folder
from meteolake.streaming.current import CurrentConditionsTable
from meteolake.streaming.deliveries import DeliveriesTable
from meteolake.streaming.hourly import HourlyWeatherTable
from meteolake.streaming.incidents import SESSION_GAP, IncidentsTable
from meteolake.streaming.loading import (
    append_to_raw,
    keep_staging_current,
    keep_warehouse_loaded,
)
from meteolake.streaming.replay import (
    Feed,
    build_unordered_feed,
    build_ordered_feed,
    replay,
)
from meteolake.sync.queries import SYNC_TIME
from meteolake.sync.replication import raw_table
from meteolake.warehouse.load import load
from meteolake.warehouse.store import Warehouse


def _build_response_feed(spark: SparkSession, data_dir: str) -> Feed:
    return build_unordered_feed(
        read_table(spark, data_dir, "weather_responses"), "response_id"
    )


def _build_reading_feed(spark: SparkSession, data_dir: str) -> Feed:
    return build_unordered_feed(
        read_table(spark, data_dir, "fact_weather_readings"), "reading_id"
    )


def _build_envelope_feed(spark: SparkSession, data_dir: str) -> Feed:
    return build_ordered_feed(
        read_table(spark, data_dir, "raw_envelopes"), epoch_seconds(F.col(EMITTED_AT))
    )


def stream_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order responses into staging and return each final document's JSON keys and selected values."""
    root = scratch_folder(spark, "lake")
    staging = staging_table(spark, root).start_from(
        table_path(data_dir, "staged_documents")
    )
    replay(partial(keep_staging_current, root), _build_response_feed(spark, data_dir))
    value_columns = ["city_name", "temperature", "wind_gust", "visibility"]
    fields = F.array_join(F.sort_array(F.json_object_keys("doc")), ",").alias("fields")
    return with_parsed_fields(staging.read(), "doc", value_columns).select(
        "id", "updated_at", fields, *value_columns
    )


def stream_raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one envelope per valid response to a new raw table and return its rows with each document's key."""
    root = scratch_folder(spark, "lake")
    replay(partial(append_to_raw, root), _build_response_feed(spark, data_dir))
    return with_parsed_fields(raw_table(spark, root).read(), PAYLOAD, FACT_KEY).select(
        *RAW_ENVELOPES.names, *FACT_KEY
    )


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load envelopes into the warehouse in emit-time order and return the appended facts."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    start_commit = warehouse.facts.head()
    replay(
        partial(keep_warehouse_loaded, warehouse.root),
        _build_envelope_feed(spark, data_dir),
    )
    return warehouse.facts.read_appended(start_commit, warehouse.facts.head())


def stream_sync_to_warehouse(
    spark: SparkSession, data_dir: str, synced_at: datetime = SYNC_TIME
) -> DataFrame:
    """Stream responses into the raw table, running a batch load before the stream starts and after each delivery.

    Returns the appended facts, with a `streamed` flag marking those that came from the stream.
    """
    warehouse = Warehouse.copy_of(spark, data_dir)
    facts = warehouse.facts
    raw = raw_table(spark, warehouse.root).start_from(
        table_path(data_dir, "raw_envelopes")
    )

    def sync_and_load(responses: DataFrame) -> None:
        append_to_raw(warehouse.root, responses, synced_at=synced_at)
        load(warehouse, raw)

    warehouse.index_adopted_facts()
    start_commit = facts.head()
    load(warehouse, raw)
    pre_stream_commit = facts.head()
    replay(
        sync_and_load,
        build_ordered_feed(
            read_table(spark, data_dir, "weather_responses"), F.col("response_id")
        ),
    )
    streamed = facts.read_appended(pre_stream_commit, facts.head()).withColumn(
        "streamed", F.lit(True)
    )
    return (
        facts.read_appended(start_commit, pre_stream_commit)
        .withColumn("streamed", F.lit(False))
        .unionByName(streamed)
    )


def stream_load_to_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an envelope stream, refreshing conditions and alerts after each batch, and return the current conditions."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    job = partial(keep_warehouse_loaded, warehouse.root, watch=DEFAULT_THRESHOLDS)
    replay(job, _build_envelope_feed(spark, data_dir))
    return (get_watch_tables(warehouse).read() or refresh_watch(warehouse))[
        "current_conditions"
    ]


def stream_current_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain current conditions from out-of-order readings and return the alerts still open at the end."""
    current = CurrentConditionsTable(Warehouse.copy_of(spark, data_dir))
    replay(current.follow, _build_reading_feed(spark, data_dir))
    return current.alerts().select(
        "city_name", "rule_order", "rule", "value", "reading_time"
    )


def stream_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly aggregates per country from out-of-order readings and return the final result."""
    hourly = HourlyWeatherTable(Warehouse.copy_of(spark, data_dir))
    replay(hourly.follow, _build_reading_feed(spark, data_dir))
    return hourly.read()


def stream_extreme_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionise out-of-order extreme readings and return one incident per city and session."""
    incidents = IncidentsTable(spark, scratch_folder(spark, "lake"), gap)
    replay(incidents.follow, _build_reading_feed(spark, data_dir))
    return incidents.read()


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match out-of-order poll and envelope streams to find which polls reached the raw table within an hour."""
    deliveries = DeliveriesTable(spark, scratch_folder(spark, "lake"))
    envelope_feed = build_unordered_feed(
        read_table(spark, data_dir, "raw_envelopes"), ENVELOPE_ID
    )
    replay(deliveries.follow, _build_response_feed(spark, data_dir), envelope_feed)
    return deliveries.read()
