import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from meteolake.dashboard.watch import get_watch_tables
from meteolake.ingest.staging import staging_table
from meteolake.operators import balance
from meteolake.rules import DEFAULT_THRESHOLDS
from meteolake.schemas import PAYLOAD
from meteolake.sources.dataset import TABLES
from meteolake.sources.tables import CommitLog
from meteolake.streaming import batches
from meteolake.streaming.batches import read_inbox, run_stream
from meteolake.streaming.current import CurrentConditionsTable
from meteolake.streaming.deliveries import DeliveriesTable
from meteolake.streaming.hourly import HourlyWeatherTable
from meteolake.streaming.incidents import IncidentsTable
from meteolake.streaming.loading import (
    append_to_raw,
    keep_staging_current,
    keep_warehouse_loaded,
)
from meteolake.sync.replication import raw_table
from meteolake.warehouse.store import Warehouse
from tests.comparing import rows
from tests.samples import (
    CONDITIONS,
    EDGE_CASE_JSON,
    at,
    city,
    make_document,
    envelope,
    parse_json_exact,
    make_fact,
    make_dataframe,
    response,
)


class Inbox:
    """A streaming source directory that receives one Parquet file per delivery."""

    def __init__(self, spark, folder, table: str):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.table = table

    def deliver(self, *records):
        if records:
            make_dataframe(self.spark, self.table, list(records)).coalesce(
                1
            ).write.parquet(self.folder, mode="append")
        return read_inbox(
            self.spark, self.folder, TABLES[self.table], files_per_batch=1
        )


@pytest.fixture
def readings(spark, tmp_path):
    return Inbox(spark, tmp_path / "readings", "fact_weather_readings")


@pytest.fixture
def responses(spark, tmp_path):
    return Inbox(spark, tmp_path / "responses", "weather_responses")


@pytest.fixture
def envelopes(spark, tmp_path):
    return Inbox(spark, tmp_path / "envelopes", "raw_envelopes")


@pytest.fixture
def warehouse(spark, root) -> Warehouse:
    """A warehouse with one city and no facts."""
    seeded_warehouse = Warehouse(spark, root)
    seeded_warehouse.cities.replace(make_dataframe(spark, "dim_city", [city(1)]))
    seeded_warehouse.conditions.replace(
        make_dataframe(spark, "dim_weather_condition", CONDITIONS)
    )
    return seeded_warehouse


def run_and_stop_before_commit(monkeypatch, job, *streams) -> None:
    """Run a job and interrupt it after it processes a batch but before it records the batch in the commit log."""

    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CommitLog, "note", interrupt)
        job(*streams)


def hot(hour: float) -> dict:
    return make_fact(1, at(hour), temperature=40.0)


def test_batches_are_processed_sequentially_and_exactly_once(root, readings):
    processed_batches = []
    for city_id in (1, 2, 3):
        stream = readings.deliver(make_fact(city_id))
    for _ in range(2):
        run_stream(
            stream,
            root,
            lambda batch: processed_batches.append(rows(batch.rows, "city_id")),
        )
    assert processed_batches == [[(1,)], [(2,)], [(3,)]]


def test_continuous_job_processes_batches_while_running(spark, root, readings):
    incidents = IncidentsTable(spark, root)
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            incidents.follow, readings.deliver(), timedelta(milliseconds=200)
        )
        readings.deliver(hot(0))
        deadline = time.monotonic() + 120
        while not (
            incidents.table.exists() or job.done() or time.monotonic() > deadline
        ):
            time.sleep(0.2)
        still_running = not job.done()
        for query in spark.streams.active:
            query.stop()
    job.result()
    assert still_running
    assert incidents.read().count() == 1


def test_late_reading_merges_incidents_and_replay_is_idempotent(
    spark, root, readings, monkeypatch
):
    incidents = IncidentsTable(spark, root)
    incidents.follow(readings.deliver(hot(-50), hot(22), hot(26), hot(28.5)))
    assert incidents.read().count() == 4
    run_and_stop_before_commit(monkeypatch, incidents.follow, readings.deliver(hot(24)))
    IncidentsTable(spark, root).follow(readings.deliver())
    assert rows(incidents.read(), "started_at", "ended_at", "readings") == [
        (at(-50), at(-50), 1),
        (at(22), at(26), 3),
        (at(28.5), at(28.5), 1),
    ]


def test_late_readings_update_hourly_aggregate_exactly_once(
    warehouse, readings, monkeypatch
):
    monkeypatch.setattr(balance, "BROADCAST_BYTES", 0)
    hourly = HourlyWeatherTable(warehouse)
    hourly.follow(readings.deliver(make_fact(1, at(2), temperature=10.0), hot(5000)))
    run_and_stop_before_commit(monkeypatch, hourly.follow, readings.deliver(hot(2.5)))
    hourly.follow(readings.deliver())
    assert rows(hourly.read(), "hour_start", "readings", "avg_temp") == [
        (at(2), 2, 25.0),
        (at(5000), 1, 40.0),
    ]


def test_rows_are_emitted_without_waiting_for_later_batch_or_timeout(
    spark, root, readings, settings
):
    settings("spark.sql.streaming.noDataMicroBatches.enabled", False)
    IncidentsTable(spark, root).follow(readings.deliver(hot(0)))
    assert IncidentsTable(spark, root).read().count() == 1


@pytest.mark.parametrize("entries_expire", [False, True])
def test_rows_are_processed_once_across_sink_log_compaction(
    root, readings, settings, monkeypatch, entries_expire
):
    monkeypatch.setattr(batches, "_POLL_SECONDS", 600)
    settings("spark.sql.streaming.fileSink.log.compactInterval", 2)
    if entries_expire:
        settings("spark.sql.streaming.minBatchesToRetain", 1)
        settings("spark.sql.streaming.fileSink.log.cleanupDelay", 0)
    processed_batches = []
    for city_ids in ([1], [2, 3, 4, 5]):
        for city_id in city_ids:
            stream = readings.deliver(make_fact(city_id))
        run_stream(
            stream,
            root,
            lambda batch: processed_batches.append(
                [city_id for (city_id,) in rows(batch.rows, "city_id")]
            ),
        )
    assert processed_batches == (
        [[1], [2, 3, 4], [5]] if entries_expire else [[1], [2], [3], [4], [5]]
    )


def test_epoch_timestamp_does_not_trigger_scan_of_unrelated_sessions(
    spark, root, readings, work
):
    incidents = IncidentsTable(spark, root)
    incidents.follow(readings.deliver(*[hot(hour) for hour in range(0, 240, 24)]))
    with work() as metrics:
        incidents.follow(
            readings.deliver(
                make_fact(1, datetime(1970, 1, 1), temperature=40.0), hot(2400)
            )
        )
    assert (
        metrics.read("incidents/data"),
        metrics.written("incidents/data"),
        incidents.read().count(),
    ) == (0, 2, 12)


def test_current_conditions_reflect_cities_added_or_renamed_later(
    spark, warehouse, readings
):
    current = CurrentConditionsTable(warehouse)
    current.follow(readings.deliver(hot(0), make_fact(2, wind_speed=12.0)))
    assert rows(current.alerts(), "city_name") == [("Arvo",)]
    warehouse.cities.replace(
        make_dataframe(spark, "dim_city", [city(1, "Renamed"), city(2, "Added")])
    )
    assert rows(current.alerts(), "city_name", "rule") == [
        ("Added", "wind_speed"),
        ("Renamed", "temperature"),
    ]


def test_watch_tables_apply_renames_and_ignore_stale_fetches(spark, root, envelopes):
    def make_poll_envelope(hour, name):
        return envelope(
            make_document(
                1, at(hour), name=name, weather=[{"id": 100}], main={"temp": 30 + hour}
            )
        )

    states = []
    for delivery in (
        make_poll_envelope(2, "First"),
        make_poll_envelope(6, "Second"),
        make_poll_envelope(4, "Stale"),
    ):
        keep_warehouse_loaded(
            root, envelopes.deliver(delivery), watch=DEFAULT_THRESHOLDS
        )
        tables = get_watch_tables(Warehouse(spark, root)).read()
        states.append(
            (
                *rows(tables["current_conditions"], "city_name", "temperature"),
                tables["open_alerts"].count(),
            )
        )
    assert states == [
        (("First", 32.0), 0),
        (("Second", 36.0), 1),
        (("Second", 36.0), 1),
    ]


def test_streaming_upsert_preserves_edge_case_values_and_writes_only_updated_documents(
    spark, root, responses, work
):
    stream = responses.deliver(
        response(EDGE_CASE_JSON),
        *[response(make_document(city_id)) for city_id in range(2, 9)]
    )
    append_to_raw(root, stream)
    keep_staging_current(root, stream)
    with work() as metrics:
        keep_staging_current(
            root, responses.deliver(response(make_document(1, name="Arvo"), at(1)))
        )
    assert metrics.written("staged_documents/data") == 1

    staged = dict(rows(staging_table(spark, root).read(), "id", "doc"))
    original = {
        **parse_json_exact(EDGE_CASE_JSON),
        "updatedAt": "2024-03-10T00:00:00.000000Z",
    }
    assert len(staged) == 8
    assert parse_json_exact(staged[1]) == {
        **original,
        "name": "Arvo",
        "updatedAt": "2024-03-10T01:00:00.000000Z",
    }
    assert original in [
        parse_json_exact(payload)
        for (payload,) in rows(raw_table(spark, root).read(), PAYLOAD)
    ]


def test_late_envelope_is_matched_without_rewriting_date_partition(
    spark, root, responses, envelopes, work
):
    deliveries = DeliveriesTable(spark, root)
    deliveries.follow(
        responses.deliver(*[response(make_document(city_id)) for city_id in range(20)]),
        envelopes.deliver(),
    )
    with work() as metrics:
        deliveries.follow(
            responses.deliver(),
            envelopes.deliver(envelope(make_document(3, at()), at(1))),
        )
    assert metrics.written("deliveries/data") == 2
    assert rows(deliveries.read().groupBy("on_time").count()) == [
        (False, 19),
        (True, 1),
    ]


def test_alert_is_cleared_only_by_newer_reading(warehouse, readings):
    current = CurrentConditionsTable(warehouse)
    states = []
    for reading in (
        hot(5),
        make_fact(1, at(4), temperature=20.0, humidity=50),
        make_fact(1, at(6), temperature=21.0),
    ):
        current.follow(readings.deliver(reading))
        states.append(
            (current.alerts().count(), *rows(current.read(), "temperature", "humidity"))
        )
    assert states == [(1, (40.0, None)), (1, (40.0, 50)), (0, (21.0, 50))]


def test_poll_matches_envelope_regardless_of_arrival_order(
    spark, root, responses, envelopes
):
    deliveries = DeliveriesTable(spark, root)
    deliveries.follow(
        responses.deliver(response(make_document(1))),
        envelopes.deliver(envelope(make_document(2, at()), at(1))),
    )
    assert rows(deliveries.read(), "city_id", "on_time") == [(1, False)]
    deliveries.follow(
        responses.deliver(response(make_document(2)), response(make_document(3))),
        envelopes.deliver(
            envelope(make_document(1, at()), at(0)),
            envelope(make_document(3, at()), at(1, microseconds=1)),
        ),
    )
    assert rows(deliveries.read(), "city_id", "delivered_at") == [
        (1, at(0)),
        (2, at(1)),
        (3, None),
    ]


def test_warehouse_loads_from_raw_stream_across_restarts(
    spark, root, responses, monkeypatch
):
    def load_warehouse():
        keep_warehouse_loaded(
            root,
            read_inbox(
                spark, raw_table(spark, root).stream_folder, TABLES["raw_envelopes"]
            ),
        )

    first_response = response(
        make_document(1, name="Arvo", weather=[{"id": 100}]), at(1)
    )
    append_to_raw(
        root,
        responses.deliver(
            first_response, response(None), response(make_document(2, visibility="far"))
        ),
    )
    run_and_stop_before_commit(monkeypatch, load_warehouse)
    append_to_raw(
        root,
        responses.deliver(
            first_response, response(make_document(1, name="Arvo"), at(-9000))
        ),
    )
    append_to_raw(root, responses.deliver())
    load_warehouse()

    warehouse = Warehouse(spark, root)
    assert raw_table(spark, root).read().count() == 4
    assert rows(warehouse.facts.read(), "updated_at") == [(at(-9000),), (at(1),)]
    assert rows(warehouse.star().readings(), "city_name") == [("Arvo",)]
    assert rows(warehouse.rejects.read(), "bad_column") == [("visibility",)]
