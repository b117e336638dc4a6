from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meteolake.dashboard.watch import refresh_watch
from meteolake.plans.cycle import alert_stage
from meteolake.rules import Thresholds
from meteolake.schemas import PAYLOAD
from meteolake.sync.replication import raw_table
from meteolake.warehouse import compaction, queries
from meteolake.warehouse.archive import (
    archive_loaded,
    archive_table,
    with_archive_status,
)
from meteolake.warehouse.daily_summary import DailySummary
from meteolake.warehouse.load import catch_up, load, load_and_count
from meteolake.warehouse.store import Warehouse
from tests.comparing import rows
from tests.samples import (
    CONDITIONS,
    at,
    city,
    make_document,
    envelope,
    to_epoch_seconds,
    make_fact,
    make_dataframe,
    star,
    write_dataset,
)


@pytest.fixture
def warehouse(spark, root) -> Warehouse:
    return Warehouse(spark, root)


def make_poll_envelope(city_id, hour, emitted=99, **fields) -> dict:
    return envelope(
        make_document(
            city_id,
            at(hour),
            dt=to_epoch_seconds(at(hour)),
            weather=[{"id": 100}],
            **fields,
        ),
        at(emitted),
    )


def append_raw_envelopes(warehouse: Warehouse, *envelopes: dict):
    """Append envelopes to the raw table under the warehouse root and return the table."""
    raw = raw_table(warehouse.spark, warehouse.root)
    raw.append(make_dataframe(warehouse.spark, "raw_envelopes", list(envelopes)))
    return raw


@pytest.fixture
def adopted(spark, root, tmp_path) -> Warehouse:
    """Return a warehouse seeded with 50 high-temperature readings for one city and one reading for an unknown city."""
    facts = [make_fact(1, at(-hour), temperature=36.0) for hour in range(50)] + [
        make_fact(2, wind_speed=12.0)
    ]
    tables = {
        "fact_weather_readings": facts,
        "dim_city": [city(1)],
        "dim_weather_condition": CONDITIONS,
    }
    return Warehouse.copy_of(spark, write_dataset(tmp_path / "data", **tables), root)


def read_all_tables(warehouse: Warehouse) -> dict:
    return {name: rows(table.read()) for name, table in warehouse.tables.items()}


def test_load_creates_all_tables_and_is_idempotent(spark, warehouse):
    # The last two documents are deliberately corrupted for the test.
    records = [
        make_poll_envelope(1, 1, name="Old"),
        *[make_poll_envelope(1, 2, name="New")] * 2,
        envelope("{"),
        make_poll_envelope(2, 1, visibility="far"),
    ]
    raw_df = make_dataframe(spark, "raw_envelopes", records)
    load(warehouse, raw_df)
    snapshot = read_all_tables(warehouse)
    assert rows(warehouse.star().readings(), "city_name", "updated_at") == [
        ("New", at(1)),
        ("New", at(2)),
    ]
    assert rows(warehouse.rejects.read(), "reason", "bad_column", PAYLOAD) == [
        ("bad_json", None, "{"),
        ("bad_value", "visibility", records[-1][PAYLOAD]),
    ]
    assert all(
        before == after and not changed
        for _, before, after, changed in rows(load_and_count(warehouse, raw_df))
    )
    assert read_all_tables(warehouse) == snapshot


def test_fact_files_are_sorted_by_city(spark, warehouse):
    warehouse.facts.append(
        make_dataframe(
            spark, "fact_weather_readings", [make_fact(i * 7 % 20) for i in range(20)]
        )
    )
    (file_path,) = warehouse.facts.read().inputFiles()
    assert pq.read_table(file_path)["city_id"].to_pylist() == list(range(20))


def test_load_without_raw_table_warns_and_writes_nothing(warehouse, caplog):
    load(warehouse, None)
    assert "no raw table" in caplog.text
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize(
    "query", [queries.warehouse_load, queries.warehouse_first_load]
)
def test_load_queries_handle_missing_raw_table(spark, tmp_path, caplog, query):
    result_df = query(spark, write_dataset(tmp_path, raw_envelopes=None))
    assert "no raw table" in caplog.text
    assert all(row[1:] == (0, 0, 0) for row in rows(result_df))


def test_fact_load_is_insert_only_and_accepts_late_readings(spark, warehouse):
    load(
        warehouse,
        make_dataframe(
            spark, "raw_envelopes", [make_poll_envelope(1, 1, main={"temp": 1})]
        ),
    )
    load(
        warehouse,
        make_dataframe(
            spark,
            "raw_envelopes",
            [
                make_poll_envelope(1, 1, main={"temp": 2}),
                make_poll_envelope(1, -9000, main={"temp": 3}),
            ],
        ),
    )
    assert rows(warehouse.facts.read(), "updated_at", "temperature") == [
        (at(-9000), 3.0),
        (at(1), 1.0),
    ]


def test_facts_are_not_written_when_dimension_write_fails(
    spark, warehouse, monkeypatch
):
    def fail_write(_):
        raise OSError("disk full")

    monkeypatch.setattr(warehouse.cities, "replace", fail_write)
    with pytest.raises(OSError):
        load(
            warehouse,
            make_dataframe(spark, "raw_envelopes", [make_poll_envelope(1, 1)]),
        )
    assert not warehouse.facts.exists()


def test_resumed_catch_up_matches_uninterrupted_run(spark, warehouse, tmp_path):
    raw = append_raw_envelopes(
        warehouse,
        make_poll_envelope(1, 5, 6, name="Newer"),
        make_poll_envelope(1, 4, 30, name="Later"),
        make_poll_envelope(2, 29, 30),
    )
    attempted_days = []

    def interrupt_on_second_call(day):
        attempted_days.append(day)
        if len(attempted_days) == 2:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        catch_up(warehouse, raw, interrupt_on_second_call)
    assert rows(warehouse.star().readings(), "city_name", "updated_at") == [
        ("Later", at(5))
    ]
    catch_up(Warehouse(spark, warehouse.root), raw, interrupt_on_second_call)
    assert attempted_days == [at(0).date(), at(24).date(), at(24).date()]

    uninterrupted = Warehouse(spark, str(tmp_path / "unbroken"))
    catch_up(uninterrupted, raw)
    assert read_all_tables(warehouse) == read_all_tables(uninterrupted)


@pytest.mark.parametrize("job", [catch_up, load])
def test_late_arriving_envelopes_are_loaded_regardless_of_emit_time(
    warehouse, work, job
):
    job(
        warehouse, append_raw_envelopes(warehouse, make_poll_envelope(1, 1, emitted=30))
    )
    raw = append_raw_envelopes(
        warehouse,
        make_poll_envelope(2, 1, emitted=30),
        make_poll_envelope(3, 1, emitted=2),
        make_poll_envelope(1, 1, emitted=2),
    )
    with work() as metrics:
        job(warehouse, raw)
    assert rows(warehouse.facts.read(), "city_id") == [(1,), (2,), (3,)]
    assert metrics.read("raw_envelopes/data") == 3

    heads_before = [table.head() for table in warehouse.tables.values()]
    job(warehouse, raw)
    assert [table.head() for table in warehouse.tables.values()] == heads_before


def test_recreated_raw_table_is_not_treated_as_already_loaded(
    spark, warehouse, tmp_path
):
    load(warehouse, append_raw_envelopes(warehouse, make_poll_envelope(1, 1)))
    load(
        warehouse,
        append_raw_envelopes(
            Warehouse(spark, str(tmp_path / "anew")), make_poll_envelope(2, 1)
        ),
    )
    assert rows(warehouse.facts.read(), "city_id") == [(1,), (2,)]


def test_catch_up_scans_existing_facts_once(adopted, work):
    raw = append_raw_envelopes(
        adopted,
        make_poll_envelope(1, 0, emitted=1),
        make_poll_envelope(1, 25, emitted=25),
        make_poll_envelope(1, 49, emitted=49),
    )
    with work() as metrics:
        catch_up(adopted, raw)
    assert (
        metrics.read("fact_weather_readings.parquet"),
        adopted.facts.read().count(),
    ) == (51, 53)


def test_incremental_alerts_read_only_new_facts_and_reflect_new_and_renamed_cities(
    spark, adopted, work
):
    assert rows(alert_stage(spark, adopted.root), "city_name") == [("Arvo",)]
    load(
        adopted,
        append_raw_envelopes(
            adopted,
            make_poll_envelope(1, 1, name="Renamed"),
            make_poll_envelope(2, 1, name="Added"),
        ),
    )
    with work() as metrics:
        alerts_df = alert_stage(spark, adopted.root)
    assert rows(alerts_df, "city_name", "rule") == [
        ("Added", "wind_speed"),
        ("Renamed", "temperature"),
    ]
    assert metrics.read("fact_weather_readings") == 2


def test_refresh_watch_reports_only_changed_alerts(adopted):
    def refresh_changes(**thresholds):
        return rows(
            refresh_watch(adopted, Thresholds(**thresholds))["alert_changes"],
            "change",
            "old_value",
            "new_value",
        )

    assert [refresh_changes(), refresh_changes()] == [[("opened", None, 36.0)], []]
    load(
        adopted,
        append_raw_envelopes(
            adopted, make_poll_envelope(1, 1, name="Arvo", main={"temp": 37})
        ),
    )
    assert [refresh_changes(), refresh_changes(temperature=40)] == [
        [("changed", 36.0, 37.0)],
        [("cleared", 37.0, 37.0)],
    ]


def test_interrupted_archiving_does_not_lose_or_duplicate_rows(
    spark, adopted, monkeypatch
):
    # The truncated document is deliberately corrupted for the test.
    old_envelope = make_poll_envelope(1, -2)
    raw = append_raw_envelopes(
        adopted,
        old_envelope,
        old_envelope,
        make_poll_envelope(1, -1),
        make_poll_envelope(2, 5),
        envelope("{"),
    )
    archive = archive_table(spark, adopted.root)

    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(raw, "thin", interrupt)
        archive_loaded(raw, archive, adopted)
    append_raw_envelopes(adopted, old_envelope)
    archive_loaded(raw, archive, adopted)
    assert rows(archive.read(), PAYLOAD) == [(old_envelope[PAYLOAD],)] * 3
    assert rows(with_archive_status(raw.read(), adopted), "status") == [
        ("cursor",),
        ("invalid",),
        ("unloaded",),
    ]

    heads_before = raw.head(), archive.head()
    archive_loaded(raw, archive, adopted)
    assert (raw.head(), archive.head()) == heads_before


def test_load_after_archiving_reads_only_new_envelopes_and_keeps_latest_condition(
    spark, warehouse, work
):
    def make_condition_envelope(
        city_id: int, hour: int, condition_id: int, icon: str
    ) -> dict:
        return envelope(
            make_document(
                city_id, at(hour), weather=[{"id": condition_id, "icon": icon}]
            )
        )

    raw = append_raw_envelopes(
        warehouse,
        make_condition_envelope(1, 1, 100, "old"),
        make_condition_envelope(2, 2, 100, "new"),
        make_condition_envelope(2, 3, 131, "rain"),
    )
    load(warehouse, raw)
    archive_loaded(raw, archive_table(spark, warehouse.root), warehouse)
    append_raw_envelopes(warehouse, make_condition_envelope(3, 4, 131, "rain"))
    with work() as metrics:
        load(warehouse, raw)
    assert rows(warehouse.conditions.read(), "condition_id", "icon") == [
        (100, "new"),
        (131, "rain"),
    ]
    assert (
        raw.read().count(),
        warehouse.facts.read().count(),
        metrics.read("raw_envelopes"),
    ) == (3, 4, 1)


def test_daily_summary_writes_only_affected_city_days(spark, warehouse, work):
    summary = DailySummary(warehouse)
    warehouse.facts.append(
        make_dataframe(
            spark,
            "fact_weather_readings",
            [make_fact(city_id) for city_id in range(30)],
        )
    )
    summary.refresh()
    warehouse.facts.append(
        make_dataframe(
            spark, "fact_weather_readings", [make_fact(1, at(1)), make_fact(1, at(2))]
        )
    )
    with work() as metrics:
        summary.refresh()
    assert (
        metrics.read("fact_weather"),
        metrics.read("daily_summary/"),
        metrics.written("daily_summary/"),
    ) == (2, 0, 1)


def test_interrupted_compaction_does_not_lose_rows(spark, warehouse, monkeypatch):
    records = [
        make_fact(temperature=1.0),
        make_fact(temperature=2.0),
        make_fact(None),
        make_fact(time=None),
        make_fact(time=at(30)),
    ]
    original_rows = rows(make_dataframe(spark, "fact_weather_readings", records))
    Warehouse.copy_of(
        spark,
        write_dataset(Path(f"{warehouse.root}-data"), fact_weather_readings=records),
        warehouse.root,
    )

    def interrupt(_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(compaction, "removed_facts", interrupt)
        compaction.compact(warehouse)
    assert rows(warehouse.facts.read()) == original_rows

    for _ in range(2):
        assert rows(compaction.compact(warehouse)) == [
            original_rows[0],
            original_rows[4],
        ]
        assert rows(compaction.removed_facts(warehouse).read()) == original_rows[1:4]
    partition_dirs = sorted(Path(path).name for path in warehouse.facts.head().paths)
    assert partition_dirs == ["update_date=2024-03-10", "update_date=2024-03-11"]


def test_daily_summary_rewrites_only_affected_days_without_double_counting(
    spark, warehouse
):
    initial_facts = [
        make_fact(1, at(1), temperature=10.0),
        make_fact(1, at(1), temperature=10.0),
        make_fact(2, at(1)),
        make_fact(1, at(25)),
    ]
    warehouse.facts.append(
        make_dataframe(spark, "fact_weather_readings", initial_facts)
    )
    summary = DailySummary(warehouse)
    summary.refresh()
    unaffected_files = summary.table.read_days([at(25).date()]).inputFiles()

    def read_first_day():
        return rows(
            summary.read().filter("reading_date = '2024-03-10'"),
            "city_id",
            "readings",
            "new_readings",
            "avg_temp",
        )

    for _ in range(2):
        load(
            warehouse,
            make_dataframe(
                spark, "raw_envelopes", [make_poll_envelope(1, 2, main={"temp": 40})]
            ),
        )
        summary.refresh()
        assert read_first_day() == [(1, 3, 1, 20.0), (2, 1, 0, None)]
    assert summary.table.read_days([at(25).date()]).inputFiles() == unaffected_files

    compaction.compact(warehouse)
    summary.refresh()
    assert read_first_day() == [(1, 2, 0, 25.0), (2, 1, 0, None)]


def test_readiness_logs_missing_tables_instead_of_failing(spark, tmp_path, caplog):
    data_dir = write_dataset(tmp_path, dim_city=[city(1)], dim_weather_condition=None)
    assert rows(queries.warehouse_readiness(spark, data_dir)) == [(1, 0, 0, False)]
    assert "dim_weather_condition" in caplog.text


def test_tables_can_be_queried_with_sql(spark):
    star(spark, [make_fact(), make_fact(city_id=99)]).create_views()
    counts_df = spark.sql(
        "SELECT (SELECT count(*) FROM fact_weather_readings), count(city_name) FROM readings"
    )
    assert rows(counts_df) == [(2, 1)]
