"""Tests for the data quality, time-series and spatial analyses against hand-computed results."""

import json
import math
from datetime import timedelta

import pytest

from meteolake.operators import proximity
from meteolake.quality.coverage import CoverageTable
from meteolake.quality.faults import find_stuck_sensor_runs
from meteolake.quality.gaps import find_polling_gaps
from meteolake.quality.profile import profile_fields
from meteolake.quality.queries import approx_distinct_coverage
from meteolake.spatial import sensors
from meteolake.spatial.network import Network
from meteolake.spatial.queries import (
    alert_regions,
    distance_to_green_city,
    neighbour_temperature_check,
)
from meteolake.timeseries.alert_history import (
    get_end_of_day_alerts,
    find_alert_episodes,
)
from meteolake.timeseries.temperature import resample_hourly, compute_polling_bias
from meteolake.warehouse.store import Warehouse
from tests.comparing import assert_meets_specification, assert_same_rows, rows, run_sql
from tests.samples import (
    at,
    city,
    envelope,
    make_fact,
    make_dataframe,
    star,
    write_dataset,
)


def temperatures(spark, values_by_hour: dict):
    return make_dataframe(
        spark,
        "fact_weather_readings",
        [
            make_fact(1, at(hour), temperature=value)
            for hour, value in values_by_hour.items()
        ],
    )


def test_profile_handles_deep_nesting_and_json_syntax_in_strings(spark):
    nested = json.loads('{"a":' * 40 + "null" + "}" * 40)
    text = json.dumps(
        {"1h": -2e-3, 'k":1': '": 5, \\' * 20000, "list": [[1, 2], ["3"]], **nested},
        indent=1,
    )
    actual = rows(
        profile_fields(make_dataframe(spark, "raw_envelopes", [envelope(text)] * 2)),
        "path",
        "json_type",
        "documents",
    )
    assert [row for row in actual if row[1] != "object"] == [
        ("1h", "number", 2),
        (".".join("a" * 40), "null", 2),
        ('k":1', "string", 2),
        ("list", "array", 2),
        ("list[]", "array", 2),
        ("list[][]", "number", 2),
        ("list[][]", "string", 2),
    ]


def test_stuck_sensor_requires_minimum_count_and_duration(spark):
    short_run = {minute / 60: 1.0 for minute in range(30)}
    sparse_run = {10: 2.0, 30: 2.0}
    stuck_run = dict.fromkeys(range(40, 53), 3.0)
    assert rows(
        find_stuck_sensor_runs(temperatures(spark, short_run | sparse_run | stuck_run))
    ) == [(1, 3.0, at(40), at(52), None, 13)]


def test_polling_gaps_must_strictly_exceed_threshold(spark):
    star_schema = star(
        spark,
        [make_fact(1, at(hour)) for hour in (0, 2, 4.5)] + [make_fact(9, at(7))],
        [city(1), city(2)],
    )
    assert rows(
        find_polling_gaps(star_schema.facts, star_schema.cities, timedelta(hours=2))
    ) == [
        (1, "outage", at(2), at(4.5), 9000.0),
        (1, "stale", at(4.5), at(7), 9000.0),
        (2, "never", None, None, None),
    ]


def test_coverage_estimates_are_close_to_exact_counts(
    spark, data_root, awkward_dir, empty_dir
):
    exact_counts_sql = """
        SELECT level, CASE level WHEN 'all' THEN min(updated_at) ELSE period END::DATE, count(*),
            count(DISTINCT city_id), count(DISTINCT (city_id, reading_time))
        FROM (
            SELECT *, CASE WHEN level <> 'all' THEN date_trunc(level, updated_at) END AS period
            FROM facts, (VALUES ('day'), ('week'), ('all')) AS levels (level)
            WHERE city_id NOT NULL AND reading_time NOT NULL AND updated_at NOT NULL
        )
        GROUP BY level, period ORDER BY ALL
    """
    for data_dir in (data_root / "sf0.1", awkward_dir, empty_dir):
        for actual, expected in zip(
            rows(approx_distinct_coverage(spark, data_dir)),
            run_sql(data_dir, exact_counts_sql),
            strict=True,
        ):
            assert actual[:3] == expected[:3]
            assert actual[3:] == pytest.approx(expected[3:], rel=0.03)


def test_incremental_coverage_refresh_does_not_double_count_cities(spark, root):
    warehouse = Warehouse(spark, root)
    for batch in (
        [make_fact(1), make_fact(2)],
        [make_fact(1), make_fact(3, updated_at=at(24))],
        [],
    ):
        warehouse.facts.append(make_dataframe(spark, "fact_weather_readings", batch))
        CoverageTable(warehouse).refresh()
    assert rows(
        CoverageTable(warehouse).read().filter("level <> 'week'").drop("period_start")
    ) == [
        ("all", 4, 3, 3),
        ("day", 1, 1, 1),
        ("day", 3, 2, 2),
    ]


def test_repeated_polls_bias_only_the_unweighted_mean(spark):
    facts = temperatures(spark, {0: 10.0, 2: 30.0, 50: 0.0}).union(
        temperatures(spark, {0: 10.0})
    )
    assert_same_rows(
        rows(compute_polling_bias(facts)),
        [(1, 4, 3, 12.5, 40 / 3, (2 * 10 + 6 * 30) / 8)],
    )


def test_hourly_resampling_interpolates_only_short_gaps(spark):
    resampled = resample_hourly(
        temperatures(spark, {0.5: 0.0, 3: 5.0, 9.5: 1.0, 10: 2.0})
    )
    assert_same_rows(
        rows(resampled),
        [
            (1, at(1), 1.0, True),
            (1, at(2), 3.0, True),
            (1, at(3), 5.0, False),
            (1, at(10), 2.0, False),
        ],
    )


def test_alert_episode_spans_gaps_and_days_until_cleared(spark):
    episodes = find_alert_episodes(
        temperatures(spark, {0: 36.0, 1: None, 100: 39.0, 101: 35.0, 102: 37.0})
    )
    assert rows(episodes) == [
        (1, "temperature", at(0), at(100), at(101), 2, 39.0),
        (1, "temperature", at(102), at(102), None, 1, 37.0),
    ]


def test_alert_stays_active_until_clearing_reading_is_fetched(spark):
    facts = [
        make_fact(1, at(1), temperature=36.0),
        make_fact(2, at(25)),
        make_fact(1, at(2), updated_at=at(72), temperature=20.0),
    ]
    readings = star(spark, facts, [city(1), city(2, None)]).readings()
    assert rows(get_end_of_day_alerts(readings), "as_of", "value") == [
        (at(24), 36.0),
        (at(48), 36.0),
    ]


def test_city_network_deduplicates_identical_coordinates(spark):
    cities = [city(city_id) for city_id in range(500)] + [city(500, longitude=0.1)]
    assert Network.of(make_dataframe(spark, "dim_city", cities)).tiles.count() == 2


def test_neighbour_medians_are_exact_above_in_memory_sort_limit(
    spark, awkward_dir, many_tasks, monkeypatch
):
    monkeypatch.setattr(sensors, "CITIES_SORTED_IN_MEMORY", 3)
    query_name = neighbour_temperature_check.__name__
    assert_meets_specification(
        query_name, neighbour_temperature_check(spark, awkward_dir), awkward_dir
    )


@pytest.mark.parametrize("query", [neighbour_temperature_check, distance_to_green_city])
def test_neighbours_are_found_across_tile_boundaries(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(proximity, "POINTS_PER_TILE", 2)
    assert_meets_specification(query.__name__, query(spark, awkward_dir), awkward_dir)


def test_dense_city_grid_does_not_materialise_all_pairs(spark, tmp_path, work):
    # A 50 x 100 grid of cities, 111 m apart. All but the first exceed the temperature threshold.
    city_ids = range(5000)
    data_dir = write_dataset(
        tmp_path,
        dim_city=[
            city(
                city_id, latitude=city_id // 100 / 1000, longitude=city_id % 100 / 1000
            )
            for city_id in city_ids
        ],
        fact_weather_readings=[
            make_fact(city_id, temperature=40.0 if city_id else 20.0)
            for city_id in city_ids
        ],
    )
    with work() as metrics:
        checks = rows(
            neighbour_temperature_check(spark, data_dir),
            "neighbours",
            "neighbour_median",
            "suspect",
        )
        distances = dict(
            rows(distance_to_green_city(spark, data_dir), "city_id", "distance_km")
        )
    assert checks == [(4999, 40.0, False)] * 4999 + [(4999, 40.0, True)]
    assert distances == pytest.approx(
        {
            city_id: math.hypot(*divmod(city_id, 100)) * 0.111195
            for city_id in city_ids[1:]
        },
        rel=1e-4,
    )
    assert metrics.written("/") < len(city_ids) ** 2 / 10


def test_graph_queries_handle_long_paths(spark, tmp_path):
    # A city every 22 km along a quarter of the equator. All but the first exceed the temperature threshold.
    city_ids = range(450)
    data_dir = write_dataset(
        tmp_path,
        dim_city=[city(city_id, longitude=city_id * 0.2) for city_id in city_ids],
        fact_weather_readings=[
            make_fact(city_id, temperature=40.0 if city_id else 20.0)
            for city_id in city_ids
        ],
    )
    assert set(rows(alert_regions(spark, data_dir), "region_id", "region_size")) == {
        (1, 449)
    }
    distances = dict(
        rows(distance_to_green_city(spark, data_dir), "city_id", "distance_km")
    )
    assert distances == pytest.approx(
        {city_id: city_id * 22.238985 for city_id in city_ids[1:]}
    )
