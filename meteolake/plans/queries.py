"""End-to-end pipelines over the tables in a data folder. Each modifies only its own copy of the tables."""

from pyspark.sql import DataFrame, SparkSession

from meteolake.dashboard.watch import refresh_watch
from meteolake.ingest.jobs import INGEST_INPUTS
from meteolake.ingest.staging import staging_table
from meteolake.plans.cycle import run_cycle
from meteolake.plans.deployments import publish_deployment_alerts
from meteolake.reports.standard import compute_city_statistics, select_statistics_report
from meteolake.rules import DEFAULT_THRESHOLDS, Thresholds
from meteolake.sources.dataset import find_table, read_tables, table_path
from meteolake.sources.scratch import scratch_folder
from meteolake.warehouse.load import load
from meteolake.warehouse.star import StarSchema
from meteolake.warehouse.store import Warehouse


def load_to_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table into the warehouse, then summarise each city's temperatures over the full history."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    load(warehouse, find_table(spark, data_dir, "raw_envelopes"))
    return select_statistics_report(
        compute_city_statistics(warehouse.star().readings()), "temperature_summary"
    )


def poll_to_alerts_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the landed responses through staging, the raw table and the warehouse, and return the open alerts."""
    root = Warehouse.copy_of(spark, data_dir).root
    staging_table(spark, root).start_from(table_path(data_dir, "staged_documents"))
    alerts = run_cycle(root, *read_tables(spark, data_dir, *INGEST_INPUTS))
    return alerts.select("city_name", "rule", "value", "updated_at")


def alert_changes(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return alerts opened, changed or cleared by loading the raw table, so operators are notified only of changes."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    refresh_watch(warehouse, thresholds)
    load(warehouse, find_table(spark, data_dir, "raw_envelopes"))
    return refresh_watch(warehouse, thresholds)["alert_changes"]


def deployment_alerts(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report which of each deployment's locations have alerts, are clear or are unmonitored."""
    folder = scratch_folder(spark, "deployments")
    inputs = read_tables(spark, data_dir, *INGEST_INPUTS)
    return publish_deployment_alerts(
        folder, StarSchema.read(spark, data_dir), *inputs, thresholds
    )
