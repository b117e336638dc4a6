"""End-to-end tests that run the jobs through the CLI, as a scheduler would."""

import pytest

from meteolake.commands import build_parser
from meteolake.plans.cycle import alert_table
from meteolake.sources.dataset import table_path
from meteolake.sources.tables import AtomicTableSet
from meteolake.streaming.incidents import IncidentsTable
from meteolake.warehouse.daily_summary import DailySummary
from meteolake.warehouse.store import Warehouse
from tests.comparing import rows
from tests.samples import (
    at,
    make_document,
    to_epoch_seconds,
    make_fact,
    make_dataframe,
    geocode,
    response,
    write_dataset,
)


@pytest.fixture
def run(spark):
    def run_command(command: str) -> None:
        args = build_parser().parse_args(command.split())
        args.run(spark, args)

    return run_command


@pytest.fixture
def lists(run, root, tmp_path) -> str:
    """Initialise a lake containing only landed responses and return the path to its location lists."""
    body = make_document(
        1,
        name="Arvo",
        dt=to_epoch_seconds(at()),
        weather=[{"id": 100}],
        main={"temp": 36.0},
    )
    data_dir = write_dataset(
        tmp_path / "data",
        location_lists=[{"list_id": 1, "city_list": "Arvo"}],
        geocode_responses=[geocode("Arvo")],
        weather_responses=[response(body), response(make_document(2), at(-48))],
        **dict.fromkeys(
            [
                "staged_documents",
                "raw_envelopes",
                "dim_city",
                "dim_weather_condition",
                "fact_weather_readings",
            ]
        ),
    )
    run(f"adopt --lake {root} --data-dir {data_dir}")
    return table_path(data_dir, "location_lists")


def test_cycle_is_idempotent(spark, run, root, lists):
    for _ in range(2):
        run(f"cycle --lake {root} --lists {lists}")
        assert Warehouse(spark, root).facts.read().count() == 2
        assert rows(alert_table(spark, root).read(), "city_name", "rule", "value") == [
            ("Arvo", "temperature", 36.0)
        ]
    run(f"alerts --lake {root} --temperature-limit 40")
    assert alert_table(spark, root).read().isEmpty()


def test_each_stage_runs_standalone_from_stored_tables(spark, run, root, lists):
    stages = [
        f"ingest --lists {lists} --since 2024-03-10",
        "sync --mode append",
        "load --by-day",
        "archive",
        "compact",
        "compact --repair",
        f"deployments --lists {lists}",
        "summarise",
    ]
    for stage in [*stages, "analyse", "dashboard", "watch"]:
        run(f"{stage} --lake {root}")
    assert rows(DailySummary(Warehouse(spark, root)).read(), "city_id", "avg_temp") == [
        (1, 36.0)
    ]
    assert rows(
        AtomicTableSet(spark, f"{root}/reports").read()["city_overview"], "city_name"
    ) == [("Arvo",)]
    assert rows(
        AtomicTableSet(spark, f"{root}/dashboard").read()["cards"], "status"
    ) == [("red",)]
    assert rows(
        AtomicTableSet(spark, f"{root}/watch").read()["alert_changes"], "change"
    ) == [("opened",)]
    assert rows(AtomicTableSet(spark, f"{root}/deployments").read()["places"]) == [
        (1, "Arvo", 1, "alert", "temperature")
    ]


def test_batch_load_stores_streamed_envelopes(spark, run, root, tmp_path):
    make_dataframe(
        spark, "weather_responses", [response(make_document(7))]
    ).write.parquet(str(tmp_path / "inbox"))
    run(f"stream raw --lake {root} --responses {tmp_path}/inbox")
    run(f"load --lake {root}")
    assert rows(Warehouse(spark, root).facts.read(), "city_id") == [(7,)]


def test_streaming_job_reads_input_directory(spark, run, root, tmp_path):
    make_dataframe(
        spark, "fact_weather_readings", [make_fact(wind_speed=12.0)]
    ).write.parquet(str(tmp_path / "inbox"))
    run(f"stream incidents --lake {root} --readings {tmp_path}/inbox")
    assert rows(IncidentsTable(spark, root).read(), "high_wind") == [(1,)]


def test_query_command_writes_result(spark, run, root, awkward_dir):
    run(f"query city_overview --data-dir {awkward_dir} --output {root}")
    assert spark.read.parquet(root).count() == 13
