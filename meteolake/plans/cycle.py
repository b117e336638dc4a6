"""One full pipeline cycle: ingest, sync, load, alerts.

Stages communicate only through the tables under one root folder, so each can be rerun independently. The cycle is
idempotent: rerunning it with the same responses adds no facts and produces the same alerts.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meteolake.dashboard.alerts import open_alerts
from meteolake.functions.times import utc_now
from meteolake.ingest.jobs import run_ingest
from meteolake.ingest.staging import staging_table
from meteolake.rules import ALERT_MEASURES, DEFAULT_THRESHOLDS, Thresholds
from meteolake.schemas import DOUBLE, INT, STRING, TIME, schema_of
from meteolake.sources.scratch import tidy
from meteolake.sources.tables import Table
from meteolake.sync.replication import full_refresh, raw_table
from meteolake.warehouse.current import refresh_current_star
from meteolake.warehouse.load import load
from meteolake.warehouse.newest import get_latest_from_candidates
from meteolake.warehouse.store import Warehouse

ALERTS = schema_of(
    city_name=STRING,
    rule_order=INT,
    rule=STRING,
    value=DOUBLE,
    message=STRING,
    reading_time=TIME,
    updated_at=TIME,
)


def alert_table(spark: SparkSession, root: str) -> Table:
    """Return the table under `root` that holds the open alerts as of the last cycle."""
    return Table(spark, f"{root}/alerts", ALERTS)


def run_sync_stage(
    spark: SparkSession, root: str, synced_at: datetime | None = None
) -> None:
    """Overwrite the raw table with the staged documents (full refresh)."""
    full_refresh(
        raw_table(spark, root),
        staging_table(spark, root).read(),
        synced_at or utc_now(),
    )


def run_load_stage(spark: SparkSession, root: str) -> None:
    """Incrementally load the raw table into the warehouse."""
    load(Warehouse(spark, root), raw_table(spark, root))


@tidy()
def alert_stage(
    spark: SparkSession, root: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Overwrite the alert table with the current open alerts, reading only new facts, and return the written rows."""
    latest_readings = get_latest_from_candidates(
        refresh_current_star(Warehouse(spark, root)).readings(), ALERT_MEASURES
    )
    return alert_table(spark, root).replace(open_alerts(latest_readings, thresholds))


@tidy()
def run_cycle(
    root: str,
    location_lists: DataFrame,
    geocode_responses: DataFrame,
    weather_responses: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run all four stages on the landed responses and return the open alerts."""
    spark = location_lists.sparkSession
    run_ingest(root, location_lists, geocode_responses, weather_responses)
    run_sync_stage(spark, root)
    run_load_stage(spark, root)
    return alert_stage(spark, root, thresholds)
