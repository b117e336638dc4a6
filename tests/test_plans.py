"""Test physical plan properties that matter at scale but are not visible in results on small datasets."""

import re

import pytest

from meteolake.catalogue import get_all_queries
from meteolake.operators import balance
from tests.comparing import assert_meets_specification, explain_plan


@pytest.fixture
def plan_of(spark, awkward_dir):
    return lambda name, mode="formatted": explain_plan(
        get_all_queries()[name](spark, awkward_dir), mode
    )


def test_extreme_weather_filters_are_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(temperature,35.0\).*LessThan\(visibility,3000\)",
        plan_of("extreme_events"),
    )


def test_report_prunes_columns_and_shuffles_once(plan_of):
    plan = plan_of("temperature_summary")
    assert (
        "ReadSchema: struct<city_id:bigint,condition_id:bigint,temperature:double>"
        in plan
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("analysis_run", 3),
        ("dashboard_refresh", 5),
        ("temperature_series", 2),
        ("operational_alerts", 1),
        ("stream_hourly_weather", 1),
    ],
)
def test_jobs_avoid_redundant_fact_table_scans(
    spark, awkward_dir, many_tasks, work, name, scans
):
    with work() as metrics:
        get_all_queries()[name](spark, awkward_dir).collect()
    assert 900 <= metrics.read("fact_weather_readings.parquet") <= 900 * scans


def test_top_ten_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("worst_cities_by_day"))


def test_documents_are_parsed_once_in_the_jvm(plan_of):
    plan = plan_of("extract_readings")
    assert sum("from_json" in node for node in plan.split("\n\n")) == 1
    assert "Python" not in plan


def test_parser_codegen_stays_below_jit_method_size_limit(plan_of, settings):
    settings("spark.sql.adaptive.enabled", False)
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", plan_of("extract_readings", "codegen")
                ),
            )
        )
        < 8000
    )


@pytest.mark.parametrize(
    "name", ["rolling_temperature_anomalies", "hourly_resample", "repeat_poll_bias"]
)
def test_windows_are_partitioned_by_time_block(plan_of, name):
    windows = re.findall(r"windowspecdefinition\(([^)]*)", plan_of(name))
    assert windows
    assert all("_block" in window for window in windows)


@pytest.mark.parametrize(
    "name",
    [
        "current_conditions",
        "fetch_all_locations",
        "new_readings",
        "fact_append",
        "distinct_conditions",
        "dashboard_feed",
        "raw_archive",
        "staging_upsert",
        "neighbour_temperature_check",
    ],
)
def test_results_are_unchanged_without_broadcast_joins(
    spark, awkward_dir, monkeypatch, settings, name
):
    monkeypatch.setattr(balance, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 2)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_meets_specification(
        name, get_all_queries()[name](spark, awkward_dir), awkward_dir
    )
