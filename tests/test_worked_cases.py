"""Test queries on small inputs against hand-computed results rather than a reference implementation."""

from datetime import date

import pytest

from meteolake.catalogue import get_all_queries
from tests.comparing import assert_same_rows, rows
from tests.samples import (
    CONDITIONS,
    NAN,
    at,
    city,
    make_document,
    envelope,
    to_epoch_seconds,
    make_fact,
    write_dataset,
)

SUNDAY = date(2024, 3, 10)
MONDAY = date(2024, 3, 11)


@pytest.fixture
def result(spark, tmp_path):
    def run_query(
        name: str,
        facts: list[dict] = (),
        cities: list[dict] = (city(1),),
        raw: list[dict] = (),
    ) -> list[tuple]:
        tables = {
            "fact_weather_readings": list(facts),
            "dim_city": list(cities),
            "raw_envelopes": list(raw),
        }
        return rows(
            get_all_queries()[name](
                spark,
                write_dataset(tmp_path, dim_weather_condition=CONDITIONS, **tables),
            )
        )

    return run_query


def test_rollup_distinguishes_null_country_from_subtotal(result):
    facts = [
        make_fact(1, temperature=36.0),
        make_fact(1, temperature=20.0, wind_speed=11.0),
        make_fact(2, at(24), temperature=10.0),
    ]
    assert_same_rows(
        result("country_day_rollup", facts, [city(1), city(2, country=None)]),
        [
            ("country_day", "XA", SUNDAY, 2, 1, 2, 1, 28.0),
            ("country_day", None, MONDAY, 1, 1, 0, 0, 10.0),
            ("country", "XA", None, 2, 1, 2, 1, 28.0),
            ("country", None, None, 1, 1, 0, 0, 10.0),
            ("day", None, SUNDAY, 2, 1, 2, 1, 28.0),
            ("day", None, MONDAY, 1, 1, 0, 0, 10.0),
            ("all", None, None, 3, 2, 2, 1, 22.0),
        ],
    )


def test_local_day_ends_at_midnight_in_city_timezone(result):
    facts = [
        make_fact(1, at(20), temperature=10.0, visibility=900, condition_id=131),
        make_fact(1, at(21.5), temperature=20.0, wind_speed=4.0),
        make_fact(1, at(22), temperature=NAN, condition_id=131),
    ]
    assert result("local_day_summary", facts, [city(1, timezone_offset=7200)]) == [
        (1, SUNDAY, 2, 15.0, 10.0, 20.0, 4.0, 900, "open sky"),
        (1, MONDAY, 1, None, None, None, None, None, "rain/SNOW's 2nd névé"),
    ]


def test_wind_rose_assigns_nearest_sector_and_excludes_calm_readings(result):
    winds = [
        (338, 2.0, None),
        (360, 4.0, 9.0),
        (22, 12.0, 15.0),
        (23, 10.0, None),
        (90, 0.0, 1.0),
        (361, 5.0, None),
    ]
    facts = [
        make_fact(wind_deg=bearing, wind_speed=speed, wind_gust=gust)
        for bearing, speed, gust in winds
    ]
    assert result("wind_rose", facts) == [
        (1, "N", 3, 0.75, 1, 6.0, 15.0),
        (1, "NE", 1, 0.25, 0, 10.0, None),
    ]


def test_downsampling_keeps_endpoints_and_earliest_tied_extremes(result):
    facts = [
        make_fact(1, at(hour), temperature=value)
        for hour, value in enumerate([1.0, 9.0, 5.0, 9.0, 1.0, None])
    ]
    assert [row[2:] for row in result("series_downsample", facts)] == [
        (at(0), 1.0, True, False, True, False),
        (at(1), 9.0, False, False, False, True),
        (at(4), 1.0, False, True, False, False),
    ]


def test_transitions_skip_unknown_conditions_and_long_gaps(result):
    observations = [(0, 100), (1, 100), (2, 190), (3, 100), (9, 131), (15.5, 100)]
    assert_same_rows(
        result(
            "condition_transitions",
            [
                make_fact(1, at(hour), condition_id=condition_id)
                for hour, condition_id in observations
            ],
        ),
        [("XA", "Clear", "Clear", 2, 2 / 3), ("XA", "Clear", "Rain", 1, 1 / 3)],
    )


def test_replication_lag_uses_first_delivery_of_each_document(result):
    documents = [
        make_document(1, at(hour), dt=to_epoch_seconds(at(hour)) - age_seconds)
        for hour, age_seconds in [(3, 60), (4, 10), (4.5, 30), (4.75, 20)]
    ]
    raw = [
        *(envelope(document, at(5)) for document in documents),
        envelope(documents[0], at(9)),
    ]
    assert result("replication_lag", raw=raw) == [
        (at(5), 4, 1, 1800.0, 7200.0, 7200.0, 20.0)
    ]


def test_reverting_to_previous_city_name_creates_new_version(result):
    raw = [
        envelope(make_document(1, at(hour), name=name), at(9 - hour))
        for hour, name in enumerate("AABA")
    ]
    assert [
        (*row[1:3], *row[-3:]) for row in result("city_attribute_history", raw=raw)
    ] == [
        (1, "A", at(0), at(2), 2),
        (2, "B", at(2), at(3), 1),
        (3, "A", at(3), None, 1),
    ]


def test_gust_imputation_falls_back_to_global_regression_for_city_with_few_samples(
    result,
):
    # At wind speeds 2 and 4, the mean gusts across all cities are (5 * 5 + 11) / 6 = 6 and (5 * 9 + 27) / 6 = 12.
    readings = [(1, 2.0, 5.0), (1, 4.0, 9.0)] * 5 + [
        (2, 2.0, 11.0),
        (2, 4.0, 27.0),
        (1, 10.0, None),
        (2, 10.0, NAN),
    ]
    actual = result(
        "gust_imputation",
        [
            make_fact(city_id, wind_speed=speed, wind_gust=gust)
            for city_id, speed, gust in readings
        ],
    )
    expected = [(1, 10.0, "city", 1.0, 2.0, 21.0), (2, 10.0, "global", 0.0, 3.0, 30.0)]
    assert_same_rows([row[1:] for row in actual], expected)


def test_only_implausible_values_breaching_alert_threshold_are_false_alarms(result):
    facts = [
        make_fact(1, at(1), temperature=293.0),
        make_fact(1, at(2), temperature=-100.0),
        make_fact(1, at(3), temperature=60.0),
    ]
    assert result(
        "implausible_values", [*facts, make_fact(wind_speed=-1.0, humidity=100)]
    ) == [
        (1, "temperature", 2, 1, -100.0, 293.0, at(2)),
        (1, "wind_speed", 1, 0, -1.0, -1.0, at(0)),
    ]
