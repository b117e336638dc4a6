"""The command line, through which a scheduler runs the jobs on a lake: the root folder of all stored tables."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from meteolake.catalogue import get_all_queries
from meteolake.dashboard.job import refresh_dashboard
from meteolake.dashboard.watch import refresh_watch
from meteolake.functions.times import utc_now
from meteolake.ingest.jobs import run_ingest
from meteolake.ingest.polling import (
    WeatherService,
    landed_geocodes,
    landed_weather,
    poll_locations,
)
from meteolake.ingest.staging import staging_table
from meteolake.plans.cycle import alert_stage, run_cycle
from meteolake.plans.deployments import publish_deployment_alerts
from meteolake.quality.coverage import CoverageTable
from meteolake.reports.job import run_analysis
from meteolake.rules import ALERT_MEASURES, DEFAULT_THRESHOLDS, Thresholds
from meteolake.schemas import FACTS, LOCATION_LISTS, RAW_ENVELOPES, WEATHER_RESPONSES
from meteolake.session import build_session
from meteolake.sources.dataset import table_path
from meteolake.sources.envelope_files import read_envelope_files
from meteolake.sources.scratch import tidy
from meteolake.sources.web import Client, key_from_environment
from meteolake.streaming import loading
from meteolake.streaming.batches import read_inbox
from meteolake.streaming.current import CurrentConditionsTable
from meteolake.streaming.deliveries import DeliveriesTable
from meteolake.streaming.hourly import HourlyWeatherTable
from meteolake.streaming.incidents import IncidentsTable
from meteolake.sync import replication
from meteolake.warehouse import compaction
from meteolake.warehouse import load as loader
from meteolake.warehouse.archive import archive_loaded, archive_table
from meteolake.warehouse.current import refresh_current_star
from meteolake.warehouse.daily_summary import DailySummary
from meteolake.warehouse.store import Warehouse

log = logging.getLogger(__name__)

Options = argparse.Namespace

# The inboxes that each streaming job reads, and what arrives in them.
_INBOX_SCHEMAS = {
    "responses": WEATHER_RESPONSES,
    "envelopes": RAW_ENVELOPES,
    "readings": FACTS,
}
_STREAM_INBOXES = {
    "staging": ["responses"],
    "raw": ["responses"],
    "load": ["envelopes"],
    "watch": ["envelopes"],
    "current": ["readings"],
    "hourly": ["readings"],
    "incidents": ["readings"],
    "deliveries": ["responses", "envelopes"],
}


def adopt(spark: SparkSession, options: Options) -> None:
    """Start a new lake from the tables of a data folder. They are referred to, not copied, and never changed."""
    Warehouse.copy_of(spark, options.data_dir, options.lake).index_adopted_facts()
    tables = {
        "geocode_responses": landed_geocodes,
        "weather_responses": landed_weather,
        "staged_documents": staging_table,
        "raw_envelopes": replication.raw_table,
    }
    for name, table in tables.items():
        table(spark, options.lake).start_from(table_path(options.data_dir, name))


def poll(spark: SparkSession, options: Options) -> None:
    """Ask the geocoder and the weather service about every listed place, and land their answers."""
    client = Client(key_from_environment(options.key_variable), tasks=options.tasks)
    service = WeatherService(options.geocoder_url, options.weather_url, client)
    outcomes = poll_locations(
        options.lake, _read_location_lists(spark, options), service
    )
    log.info(
        "List entries by outcome: %s",
        dict(outcomes.groupBy("outcome").count().collect()),
    )


def ingest(spark: SparkSession, options: Options) -> None:
    """Merge the landed responses for the listed places into staging."""
    run_ingest(options.lake, *_read_ingest_inputs(spark, options))


def sync(spark: SparkSession, options: Options) -> None:
    """Replicate staging to the raw table."""
    raw = replication.raw_table(spark, options.lake)
    staged = staging_table(spark, options.lake).read()
    if options.mode == "overwrite":
        replication.full_refresh(raw, staged, utc_now())
    elif options.mode == "append":
        replication.incremental_append(raw, staged, utc_now())
    else:
        replication.append_deduped(
            raw, replication.unkeyed_table(spark, options.lake), staged, utc_now()
        )


def load(spark: SparkSession, options: Options) -> None:
    """Load what is new in the raw table, or a folder of envelope files, into the warehouse."""
    raw = (
        read_envelope_files(spark, options.files)
        if options.files
        else replication.raw_table(spark, options.lake)
    )
    (loader.catch_up if options.by_day else loader.load)(
        Warehouse(spark, options.lake), raw
    )


def archive(spark: SparkSession, options: Options) -> None:
    """Move the envelopes that no load or sync needs any more out of the raw table."""
    lake = options.lake
    archive_loaded(
        replication.raw_table(spark, lake),
        archive_table(spark, lake),
        Warehouse(spark, lake),
    )


def compact(spark: SparkSession, options: Options) -> None:
    """Merge the folders of the fact table's days that have several."""
    warehouse = Warehouse(spark, options.lake)
    if options.repair:
        compaction.compact(warehouse)
    else:
        warehouse.facts.merge_folders()


def summarise(spark: SparkSession, options: Options) -> None:
    """Bring the daily summary and the coverage sketches up to date with the fact table."""
    warehouse = Warehouse(spark, options.lake)
    DailySummary(warehouse).refresh()
    CoverageTable(warehouse).refresh()


def analyse(spark: SparkSession, options: Options) -> None:
    """Publish the standard reports under <lake>/reports."""
    run_analysis(
        Warehouse(spark, options.lake).star(),
        f"{options.lake}/reports",
        _build_thresholds(options),
    )


def dashboard(spark: SparkSession, options: Options) -> None:
    """Publish the dashboard's panels under <lake>/dashboard."""
    refresh_dashboard(
        Warehouse(spark, options.lake).star(),
        f"{options.lake}/dashboard",
        _build_thresholds(options),
    )


def alerts(spark: SparkSession, options: Options) -> None:
    """Store the open alerts."""
    alert_stage(spark, options.lake, _build_thresholds(options))


def watch(spark: SparkSession, options: Options) -> None:
    """Publish current conditions, open alerts and their changes since the last run under <lake>/watch."""
    refresh_watch(Warehouse(spark, options.lake), _build_thresholds(options))


def deployments(spark: SparkSession, options: Options) -> None:
    """Publish the state of every listed place under <lake>/deployments."""
    folder = f"{options.lake}/deployments"
    star = refresh_current_star(Warehouse(spark, options.lake))
    publish_deployment_alerts(
        folder, star, *_read_ingest_inputs(spark, options), _build_thresholds(options)
    )


def cycle(spark: SparkSession, options: Options) -> None:
    """Run ingest, an overwriting sync, the load and the alerts in turn."""
    run_cycle(
        options.lake, *_read_ingest_inputs(spark, options), _build_thresholds(options)
    )


def stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the Parquet files that arrive in its inbox folders."""
    lake = options.lake
    warehouse = Warehouse(spark, options.lake)
    every = timedelta(seconds=options.every) if options.every else None
    inputs = [
        read_inbox(
            spark,
            getattr(options, inbox),
            _INBOX_SCHEMAS[inbox],
            options.files_per_batch,
        )
        for inbox in _STREAM_INBOXES[options.job]
    ]
    match options.job:
        case "staging":
            loading.keep_staging_current(lake, *inputs, every)
        case "raw":
            loading.append_to_raw(lake, *inputs, every)
        case "load":
            loading.keep_warehouse_loaded(lake, *inputs, every)
        case "watch":
            loading.keep_warehouse_loaded(
                lake, *inputs, every, _build_thresholds(options)
            )
        case "current":
            CurrentConditionsTable(warehouse).follow(*inputs, every)
        case "hourly":
            HourlyWeatherTable(warehouse, _build_thresholds(options)).follow(
                *inputs, every
            )
        case "incidents":
            IncidentsTable(spark, lake, thresholds=_build_thresholds(options)).follow(
                *inputs, every
            )
        case "deliveries":
            DeliveriesTable(spark, lake).follow(*inputs, every)


def query(spark: SparkSession, options: Options) -> None:
    """Run a query on a data folder, and write its result to a new Parquet folder or show its first rows."""
    result = get_all_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _read_location_lists(spark: SparkSession, options: Options) -> DataFrame:
    return spark.read.schema(LOCATION_LISTS).parquet(options.lists)


def _read_ingest_inputs(
    spark: SparkSession, options: Options
) -> tuple[DataFrame, DataFrame, DataFrame]:
    weather = landed_weather(spark, options.lake)
    responses = weather.read_from(options.since) if options.since else weather.read()
    return (
        _read_location_lists(spark, options),
        landed_geocodes(spark, options.lake).read(),
        responses,
    )


def _build_thresholds(options: Options) -> Thresholds:
    return Thresholds(
        **{measure: getattr(options, f"{measure}_limit") for measure in ALERT_MEASURES}
    )


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, described by its function's docstring."""
    lake, lists, since, limits, streaming = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument("--lake", required=True, help="root folder of the stored tables")
    lists.add_argument("--lists", required=True, help="Parquet table of location lists")
    since.add_argument(
        "--since",
        type=date.fromisoformat,
        help="only use weather responses from this date on",
    )
    for measure in ALERT_MEASURES:
        flag = f"--{measure.replace('_', '-')}-limit"
        default = getattr(DEFAULT_THRESHOLDS, measure)
        limits.add_argument(
            flag, type=float, default=default, help=f"default {default}"
        )
    streaming.add_argument(
        "--every",
        type=float,
        help="keep running, with this many seconds between batches",
    )
    streaming.add_argument("--files-per-batch", type=int)

    parser = argparse.ArgumentParser(prog="meteolake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__, parents=shared
        )
        added.set_defaults(run=job)
        return added

    command(adopt, lake).add_argument("--data-dir", required=True)
    polling = command(poll, lake, lists)
    polling.add_argument("--geocoder-url", required=True)
    polling.add_argument("--weather-url", required=True)
    polling.add_argument(
        "--key-variable",
        required=True,
        help="executor environment variable with the access key",
    )
    polling.add_argument(
        "--tasks",
        type=int,
        default=Client.tasks,
        help="how many tasks call the service",
    )
    command(ingest, lake, lists, since)
    command(sync, lake).add_argument(
        "--mode", choices=["overwrite", "append", "deduplicate"], default="overwrite"
    )
    loading_options = command(load, lake)
    loading_options.add_argument("--files", help="folder of JSON-lines envelopes")
    loading_options.add_argument(
        "--by-day", action="store_true", help="catch up in one batch per day of syncing"
    )
    command(archive, lake)
    command(compact, lake).add_argument(
        "--repair", action="store_true", help="rewrite all facts, one row per key"
    )
    command(summarise, lake)
    for job in (analyse, dashboard, alerts, watch):
        command(job, lake, limits)
    for job in (deployments, cycle):
        command(job, lake, lists, since, limits)

    stream_jobs = command(stream).add_subparsers(dest="job", required=True)
    for name, inboxes in _STREAM_INBOXES.items():
        stream_job = stream_jobs.add_parser(name, parents=[lake, streaming, limits])
        for inbox in inboxes:
            stream_job.add_argument(
                f"--{inbox}", required=True, help=f"inbox folder of {inbox}"
            )

    names = command(query).add_subparsers(dest="name", required=True, metavar="name")
    for name, function in get_all_queries().items():
        named = names.add_parser(
            name, help=function.__doc__.splitlines()[0], description=function.__doc__
        )
        named.add_argument("--data-dir", required=True)
        named.add_argument("--output")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in a session with the recommended settings."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meteolake").setLevel(logging.INFO)
    with tidy():
        options.run(build_session(f"meteolake-{options.run.__name__}"), options)
