"""Tests for per-document validation. The invalid inputs are intentional and synthetic."""

import json

import pytest

from meteolake.documents import FIELDS
from meteolake.schemas import PAYLOAD
from meteolake.warehouse.envelopes import parse_envelopes
from tests.samples import at, envelope, make_dataframe

KEY_FIELDS_JSON = '"id": 7, "updatedAt": "2024-03-10T02:30:00Z"'

VALIDATION_CASES = {
    f"{{{KEY_FIELDS_JSON}}}": (None, None),
    f'{{{KEY_FIELDS_JSON}, "main": {{"temp": "NaN"}}, "weather": [], "wind": null, "clouds": 5}}': (
        None,
        None,
    ),
    f'{{{KEY_FIELDS_JSON}, "Visibility": "fair", "weather": [{{"id": 1}}, {{"id": "x"}}], "_seal": "x"}}': (
        None,
        None,
    ),
    f"[{{{KEY_FIELDS_JSON}}}]": ("bad_json", None),
    f"{{{KEY_FIELDS_JSON}}} and more": ("bad_json", None),
    '{"ID": 7, "visibility": "far"}': ("missing_id", None),
    '{"id": "x", "updatedAt": null}': ("missing_updated_at", None),
    '{"id": "x", "updatedAt": "soon"}': ("bad_value", "city_id"),
    '{"id": 7, "updatedAt": "soon"}': ("bad_value", "updated_at"),
    f'{{{KEY_FIELDS_JSON}, "dt": 1710037800000}}': ("bad_value", "reading_time"),
    f'{{{KEY_FIELDS_JSON}, "visibility": 2147483648}}': ("bad_value", "visibility"),
    f'{{{KEY_FIELDS_JSON}, "visibility": ""}}': ("bad_value", "visibility"),
    f'{{{KEY_FIELDS_JSON}, "visibility": "NaN"}}': ("bad_value", "visibility"),
    f'{{{KEY_FIELDS_JSON}, "wind": {{"gust": -1e999}}}}': ("bad_value", "wind_gust"),
    f'{{{KEY_FIELDS_JSON}, "wind": {{"gust": "Infinity"}}}}': (
        "bad_value",
        "wind_gust",
    ),
    f'{{{KEY_FIELDS_JSON}, "main": {{"temp": true, "temp_max": [1]}}}}': (
        "bad_value",
        "temp_max",
    ),
}


def parse_payloads(spark, payloads) -> dict:
    parsed = parse_envelopes(
        make_dataframe(spark, "raw_envelopes", [envelope(text) for text in payloads])
    )
    return {row[PAYLOAD]: row for row in parsed.collect()}


def test_validation_reports_reason_and_bad_column(spark):
    assert {
        text: (row.reason, row.bad_column)
        for text, row in parse_payloads(spark, VALIDATION_CASES).items()
    } == VALIDATION_CASES


@pytest.mark.parametrize(
    "spell", [lambda number: number, str], ids=["plain numbers", "quoted numbers"]
)
def test_every_column_is_extracted_from_its_json_path(spark, spell):
    main = {
        "temp": 0.1,
        "feels_like": -2,
        "temp_min": 3e-7,
        "temp_max": 4.5,
        "humidity": 5,
        "pressure": 6,
    }
    document = {
        "id": spell(2**62 + 1),
        "name": "Ünnø",
        "sys": {"country": "XA"},
        "coord": {"lat": spell(-8.3141592), "lon": spell(179.0)},
        "timezone": spell(-3600),
        "dt": spell(1710037800),
        "updatedAt": "2024-03-10 04:00:00.000001+01:00",
        "weather": [
            {
                "id": spell(100),
                "main": "Clear",
                "description": "open sky",
                "icon": "k0d",
            },
            {"id": 101},
        ],
        "main": {
            name: spell(value)
            for name, value in {**main, "sea_level": 7, "grnd_level": 8}.items()
        },
        "wind": {"speed": spell(9.5), "deg": spell(10), "gust": spell(11.5)},
        "visibility": spell(12),
        "clouds": {"all": spell(13)},
    }
    (row,) = parse_payloads(spark, [json.dumps(document)]).values()
    assert [row[name] for name in FIELDS] == [
        *(
            2**62 + 1,
            "Ünnø",
            "XA",
            -8.3141592,
            179.0,
            -3600,
            at(2.5),
            at(3, microseconds=1),
        ),
        *(100, "Clear", "open sky", "k0d"),
        *(0.1, -2.0, 3e-7, 4.5, 5, 6, 7, 8, 9.5, 10, 11.5, 12, 13),
    ]
