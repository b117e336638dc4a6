import json
import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteolake.functions import conversions, labels, times
from meteolake.functions.geo import great_circle_km
from meteolake.functions.identifiers import deterministic_id
from meteolake.functions.strict_json import (
    parse_with_schema,
    parse_as_strings,
    parse_value,
    upsert_member,
)
from meteolake.schemas import STRING, schema_of
from tests.samples import at


def apply_column_function(spark, func, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(func(F.col("value"))).collect()]


def assert_maps(spark, func, cases: dict, data_type="string") -> None:
    assert (
        dict(zip(cases, apply_column_function(spark, func, cases, data_type))) == cases
    )


def test_to_double_accepts_only_finite_decimal_numbers(spark):
    invalid_cases = dict.fromkeys(
        [
            "",
            "damp",
            "12d",
            "0x1p3",
            "NaN",
            "Infinity",
            "1e999",
            "true",
            "[1]",
            "1\n",
            None,
        ]
    )
    assert_maps(
        spark,
        conversions.to_double,
        {"12": 12.0, "-0.5": -0.5, "1.0E3": 1000.0, **invalid_cases},
    )


def test_integer_casts_round_half_away_from_zero_and_return_null_on_overflow(spark):
    cases = {
        "12.5": 13,
        "-12.5": -13,
        "12.49": 12,
        "1e2": 100,
        "2147483647.4": 2**31 - 1,
        "2147483647.5": None,
    }
    assert_maps(spark, conversions.to_int, cases)
    assert_maps(
        spark,
        conversions.to_bigint,
        {str(2**63 - 1): 2**63 - 1, str(2**63): None, "1e999": None, "1e-999": 0},
    )


def test_epoch_to_time_accepts_only_years_1970_to_9999(spark):
    cases = {
        "0": datetime(1970, 1, 1),
        "1710037800": at(2.5),
        "-1": None,
        "1710037800000": None,
    }
    assert_maps(
        spark,
        conversions.epoch_to_time,
        {**cases, "253402300799": datetime(9999, 12, 31, 23, 59, 59)},
    )


def test_equivalent_iso_strings_parse_to_same_timestamp(spark):
    equivalent_inputs = [
        "2024-03-10T02:30:00Z",
        "2024-03-10 02:30:00.000",
        "2024-03-10T08:00:00+05:30",
        "2024-03-09T23:30-0300",
    ]
    invalid_inputs = [
        "2024",
        "2024-03-10",
        "2024-02-30T00:00:00Z",
        "2024-03-10T02:30:00 CET",
        "now",
        "",
    ]
    invalid_inputs += ["0000-01-01T00:00:00Z", "9999-12-31T23:00:00-05:00"]
    assert_maps(
        spark,
        conversions.iso_to_time,
        {**dict.fromkeys(equivalent_inputs, at(2.5)), **dict.fromkeys(invalid_inputs)},
    )


def test_time_functions_ignore_dst_gap_in_session_time_zone(spark):
    before_1970 = datetime(1969, 12, 31, 23, 59, 59, 500000)
    assert_maps(
        spark,
        times.hour_start,
        {at(2.5): at(2), before_1970: datetime(1969, 12, 31, 23)},
        "timestamp_ntz",
    )
    assert_maps(
        spark,
        times.epoch_seconds,
        {at(2.5): 1710037800, before_1970: -1},
        "timestamp_ntz",
    )
    assert_maps(
        spark,
        labels.utc_minute,
        {at(2.51): "2024-03-10 02:30 UTC", None: None},
        "timestamp_ntz",
    )
    iso_cases = {
        at(2): "2024-03-10T02:00:00.000000Z",
        at(2, microseconds=412100): "2024-03-10T02:00:00.412100Z",
    }
    assert_maps(spark, times.iso_text, iso_cases, "timestamp_ntz")


def test_time_literals_and_current_time_are_utc(spark):
    aware_time = at(4).replace(tzinfo=timezone(timedelta(hours=2)))
    literal, now = (
        spark.range(1)
        .select(times.time_literal(aware_time), times.current_time())
        .first()
    )
    assert literal == at(2)
    assert abs(now - times.utc_now()) < timedelta(minutes=5)


def test_labels_and_rounding_match_python_and_numpy(spark):
    rng = random.Random(0)
    values = [0.25, 0.35, -0.04, 0.125, 1.015, 12345678.65, float("inf")]
    values += [rng.randrange(-9999, 99999) / 1000 for _ in range(3000)]
    assert apply_column_function(spark, labels.celsius, values, "double") == [
        f"{value:.1f}°C" for value in values
    ]
    assert apply_column_function(
        spark, lambda value: labels.format_full_precision(value, ""), values, "double"
    ) == list(map(str, values))
    assert (
        apply_column_function(
            spark, lambda value: labels.round_half_even(value, 2), values, "double"
        )
        == np.round(values, 2).tolist()
    )


def test_title_case_matches_python(spark):
    texts = [
        "rain/SNOW's",
        "névé  drift",
        "thunder, 2cm hail",
        "on-and-off",
        "(mist)",
        "ΟΜΊΧΛΗ",
        "",
    ]
    assert_maps(
        spark, labels.title_case, {None: None, **{text: text.title() for text in texts}}
    )


# Synthetic, intentionally malformed JSON.
INVALID_JSON_TEXTS = [
    None,
    "",
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"_seal": 0}',
    '{"a": 1}]}',
    "{'a': 1}",
    '{"a": 1,}',
    '{"b": NaN, "a": 1}',
    '{"b": 01, "a": 1}',
    '{"b": "raw\ttab", "a": 1}',
]


def test_parse_value_requires_exactly_one_valid_json_value(spark):
    cases = {
        **dict.fromkeys(INVALID_JSON_TEXTS),
        ' {"a": 1}\n': '{"a":1}',
        "[]": "[]",
        "null": "null",
    }
    assert_maps(spark, lambda text: F.to_json(parse_value(text)), cases)


def test_parse_as_strings_preserves_other_fields_on_type_mismatch(spark):
    schema = schema_of(a=STRING, inner=schema_of(b=STRING))
    cases = {
        **dict.fromkeys([*INVALID_JSON_TEXTS, '[{"a": 1}]', "null", '""']),
        '{"inner": 5, "a": 1}': "1",
        '{"a": "x"}': "x",
    }
    assert_maps(spark, lambda text: parse_as_strings(text, schema)["a"], cases)
    assert_maps(
        spark,
        lambda text: parse_with_schema(text, schema)["a"],
        {**cases, '{"inner": 5, "a": 1}': None},
    )


def test_upsert_member_preserves_other_values(spark):
    mixed_fields = {
        "stamp": "old",
        "Stamp": 1,
        "none": None,
        "big": 2**70,
        "text": 'é"\n',
        "deep": [{"x": None}, 0.1],
    }
    documents = [
        json.dumps(mixed_fields),
        ' \n{ "a": {"b": 1.50} } ',
        '{"st\\u0061mp": null}',
        '{"a": {"stamp": 1}}',
    ]
    updated = apply_column_function(
        spark, lambda text: upsert_member(text, "stamp", F.lit('"new"}')), documents
    )
    for before, after in zip(documents, updated):
        assert json.loads(after) == {**json.loads(before), "stamp": '"new"}'}
        assert len(json.loads(after, object_pairs_hook=list)) == len(json.loads(after))


def test_distance_wraps_around_antimeridian(spark):
    def make_point(longitude):
        return F.struct(
            F.lit(0.0).alias("latitude"), F.lit(longitude).alias("longitude")
        )

    (distance,) = (
        spark.range(1)
        .select(great_circle_km(make_point(179.9), make_point(-179.9)))
        .first()
    )
    assert distance == pytest.approx(22.239, abs=1e-3)


def test_ids_are_deterministic_and_avoid_concatenation_collisions(spark):
    pairs = [(1, 23), (1, 23), (12, 3)]
    first_id, repeated_id, other_id = (
        spark.range(1)
        .select([deterministic_id(F.lit(a), F.lit(b)) for a, b in pairs])
        .first()
    )
    assert first_id == repeated_id != other_id
