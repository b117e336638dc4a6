"""Test the reports and dashboard against hand-calculated results."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meteolake.dashboard import alerts, panels, series
from meteolake.dashboard.job import refresh_dashboard
from meteolake.dashboard.queries import dashboard_refresh
from meteolake.reports import queries, standard
from meteolake.reports.distributions import QUANTILES
from meteolake.reports.job import run_analysis
from meteolake.rules import ALERT_MEASURES, Thresholds
from meteolake.warehouse.newest import get_current_values, get_latest_non_null
from tests.comparing import rows, run_sql
from tests.samples import NAN, at, city, make_fact, star, write_dataset


def test_statistics_group_by_city_name_and_skip_null_values_and_names(spark):
    cities = [city(1), city(2), city(3, "Lone"), city(4, None)]
    temperatures = [(1, 10.0), (2, 20.0), (2, None), (2, NAN), (3, 0.125), (4, 5.0)]
    readings = star(
        spark,
        [make_fact(city_id, temperature=value) for city_id, value in temperatures],
        cities,
    ).readings()
    assert rows(
        standard.select_statistics_report(
            standard.compute_city_statistics(readings), "temperature_summary"
        )
    ) == [
        ("Arvo", 2, 15.0, 10.0, 20.0, 7.07),
        ("Lone", 1, 0.12, 0.12, 0.12, None),
    ]
    assert standard.compute_city_statistics(readings, by=["city_id"]).count() == 4


def test_current_values_use_latest_non_null_value_per_column(spark):
    facts = [
        make_fact(time=None, humidity=50),
        make_fact(time=at(10), temperature=20.0, wind_speed=12.0),
        make_fact(time=at(11), temperature=21.0, wind_speed=NAN),
        make_fact(time=at(12), temperature=99.0, condition_id=None),
    ]
    current = get_current_values(
        star(spark, facts).readings(),
        ["reading_time", "temperature", "wind_speed", "humidity"],
    )
    assert rows(current) == [("Arvo", at(11), 21.0, 12.0, 50)]


def test_thresholds_are_exclusive_and_configurable(spark):
    facts = [
        make_fact(1, temperature=35.0, wind_speed=10.0, visibility=3000, humidity=85),
        make_fact(2, temperature=36.25, wind_speed=10.25, visibility=2999, humidity=86),
    ]
    warehouse = star(spark, facts, [city(1, "On"), city(2, "Over")])
    latest = get_latest_non_null(warehouse.readings(), ALERT_MEASURES)
    assert rows(alerts.open_alerts(latest), "city_name", "rule_order", "message") == [
        ("Over", 1, "High temperature (36.2°C). Risk of vehicle overheating."),
        ("Over", 2, "High wind speed (10.25 m/s). Caution for large vehicles."),
        ("Over", 3, "Low visibility (3.0 km). Reduced driving safety."),
        ("Over", 4, "High humidity (86%). Risk of road fog."),
    ]
    lenient_thresholds = Thresholds(
        temperature=40, wind_speed=20, visibility=100, humidity=99
    )
    assert rows(alerts.summary(alerts.open_alerts(latest, lenient_thresholds))) == [
        (0, 0, True)
    ]
    assert rows(standard.count_extremes(warehouse, Thresholds(temperature=30))) == [
        (2, 1, 1)
    ]


@pytest.mark.parametrize(
    ("temperatures", "expected"), [([30.0, 10.0, -5.0], [25.0, 75.0]), ([0.0], [None])]
)
def test_shares_exclude_negative_temperatures_and_are_null_for_zero_total(
    spark, temperatures, expected
):
    current = spark.createDataFrame(
        [("", value, "") for value in temperatures],
        ["city_name", "temperature", "condition_desc"],
    )
    assert [share for (share,) in rows(panels.shares(current), "share_pct")] == expected


@pytest.mark.parametrize(("readings", "shown"), [(3, 0), (4, 4)])
def test_trend_requires_more_than_three_readings(spark, readings, shown):
    assert (
        series.build_temperature_trend(
            star(spark, [make_fact() for _ in range(readings)]).readings()
        ).count()
        == shown
    )


@pytest.mark.parametrize("job", [run_analysis, refresh_dashboard])
def test_publishes_nothing_when_no_readings_match_dimensions(spark, root, caplog, job):
    assert job(star(spark, [make_fact(city_id=99)]), root) == {}
    assert "No reading matches" in caplog.text
    assert not Path(root).exists()


@pytest.mark.parametrize("query", [queries.analysis_run, dashboard_refresh])
def test_missing_table_logs_warning_and_returns_no_rows(spark, tmp_path, caplog, query):
    assert rows(query(spark, write_dataset(tmp_path, dim_city=None))) == []
    assert "Missing warehouse tables: dim_city" in caplog.text


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_root, awkward_dir, empty_dir
):
    sorted_values_sql = """
        SELECT city_name, rule, list(value ORDER BY value)
        FROM rule_checks(readings) WHERE city_name NOT NULL GROUP BY ALL
    """
    for data_dir in (data_root / "sf0.01", awkward_dir, empty_dir):
        groups = {
            (name, measure): values
            for name, measure, values in run_sql(data_dir, sorted_values_sql)
        }
        estimates = queries.approx_measure_percentiles(spark, data_dir).collect()
        assert len(estimates) == len(groups)
        for row in estimates:
            values = groups[row.city_name, row.measure]
            assert row.value_count == len(values)
            for name, quantile in QUANTILES.items():
                lowest_rank = bisect_left(values, row[name]) + 1
                highest_rank = bisect_right(values, row[name])
                tolerance = 0.005 * len(values) + 1
                assert lowest_rank <= highest_rank
                assert (
                    lowest_rank - tolerance
                    <= quantile * len(values)
                    <= highest_rank + tolerance
                )
