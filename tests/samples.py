"""Test data builders. All locations, documents and errors here are synthetic."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from meteolake.schemas import EMITTED_AT, ENVELOPE_ID, PAYLOAD
from meteolake.sources.dataset import TABLES, table_path
from meteolake.warehouse.star import StarSchema

NAN = float("nan")

# A document with values that native types cannot represent, deep nesting, and JSON delimiters inside strings.
EDGE_CASE_JSON = (
    '{"id": 1, "updatedAt": "old", "wind": {"gust": 1e999}, "tiny": 1e-999, "half": "\\ud83d x", "_seal": "x",\n'
    ' "big" : 123456789012345678901234567890123456789012, "\\ud83d,": [[[[{"a\\"}": " ],"}, 2]], []], {}] }'
)

_id_counter = count(1)


def at(hours: float = 0, **kwargs: float) -> datetime:
    """Return a time offset from 2024-03-10 00:00. The test session's time zone skips 02:00-03:00 that day (DST)."""
    return datetime(2024, 3, 10) + timedelta(hours=hours, **kwargs)


def to_epoch_seconds(time: datetime) -> int:
    return int((time - datetime(1970, 1, 1)).total_seconds())


def make_document(city_id, fetched_at: datetime | None = None, **fields) -> str:
    timestamp_field = (
        {"updatedAt": fetched_at.isoformat(timespec="microseconds") + "Z"}
        if fetched_at
        else {}
    )
    return json.dumps({"id": city_id, **timestamp_field, **fields})


def parse_json_exact(text: str):
    return json.loads(text, parse_float=Decimal)


def envelope(text: str | None, emitted_at: datetime = at(12)) -> dict:
    return {
        ENVELOPE_ID: f"envelope-{next(_id_counter):06}",
        EMITTED_AT: emitted_at,
        PAYLOAD: text,
    }


def response(
    body: str | None,
    fetched_at: datetime = at(),
    status_code: int | None = 200,
    **overrides,
) -> dict:
    metadata = {
        "response_id": next(_id_counter),
        "lat": 1.5,
        "lon": 2.5,
        "fetched_at": fetched_at,
    }
    return {**metadata, "status_code": status_code, "body": body, **overrides}


def geocode(city: str, lat: float = 1.5, lon: float = 2.5, **overrides) -> dict:
    return response(json.dumps([{"lat": lat, "lon": lon}]), city=city) | overrides


def make_staged_record(city_id: int, fetched_at: datetime, **fields) -> dict:
    text = make_document(city_id, fetched_at, _id=f"key-{city_id}", **fields)
    return {"id": city_id, "updated_at": fetched_at, "doc": text}


def make_fact(
    city_id: int | None = 1, time: datetime | None = at(), **overrides
) -> dict:
    keys = {
        "reading_id": f"reading-{next(_id_counter):06}",
        "city_id": city_id,
        "condition_id": 100,
    }
    return {**keys, "reading_time": time, "updated_at": time, **overrides}


def city(
    city_id: int,
    name: str | None = "Arvo",
    latitude: float | None = 0.0,
    longitude: float | None = 0.0,
    **overrides,
) -> dict:
    location = {"latitude": latitude, "longitude": longitude, "country": "XA"}
    return {"city_id": city_id, "city_name": name, **location, **overrides}


CONDITIONS = [
    {"condition_id": 100, "main": "Clear", "description": "open sky", "icon": "k0d"},
    {
        "condition_id": 131,
        "main": "Rain",
        "description": "rain/SNOW's 2nd névé",
        "icon": "k3d",
    },
    {"condition_id": 133, "main": "Rain", "description": "open sky", "icon": None},
    {"condition_id": 190, "main": None, "description": None, "icon": "k9d"},
]


def make_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(TABLES[table_name]))


def make_dataframe(
    spark: SparkSession, table_name: str, records: list[dict]
) -> DataFrame:
    """Create a DataFrame from records using an input table's schema. Missing columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records), TABLES[table_name]
    )


def star(
    spark: SparkSession, facts: list[dict], cities: list[dict] | None = None
) -> StarSchema:
    return StarSchema(
        make_dataframe(spark, "fact_weather_readings", facts),
        make_dataframe(spark, "dim_city", cities or [city(1)]),
        make_dataframe(spark, "dim_weather_condition", CONDITIONS),
    )


def write_dataset(data_dir: Path, **tables: list[dict] | None) -> str:
    """Write the tables as Parquet and return the directory. Omitted tables are empty; those set to None are skipped."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        if tables.get(name, []) is not None:
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])), table_path(data_dir, name)
            )
    return str(data_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables with many ties, nulls, duplicates and boundary values.

    The data is skewed: city 1 has over a third of the rows.
    """
    rng = random.Random(seed)
    choice = rng.choice
    cities = [
        city(1, "Arvo", 10.0, 179.95, timezone_offset=43200),
        city(2, "Arvo", 10.0, -179.95, timezone_offset=-43200, country=None),
        city(3, "arvo ", 10.0, -179.95, timezone_offset=19800),
        city(4, None, 10.1, -179.8),
        city(5, None, 10.1, -179.6, country="XB"),
        city(6, "", 89.95, 0.0),
        city(7, "Ünnø", 89.95, 180.0),
        city(8, "Pole", 90.0, -60.0),
        city(2**60 + 1, "Far", 10.0, 179.75),
        city(10, "Nowhere", None, None),
        city(11, "Off the map", 95.0, 0.0),
        city(12, "Silent", 10.0, 179.55),
        city(13, "Beyond", 10.0, 179.35),
    ]
    city_ids = (
        [1] * 8
        + [row["city_id"] for row in cities if row["city_name"] != "Silent"]
        + [99]
    )
    condition_ids = [100, 100, 100, 131, 131, 133, 190, 199, None]

    def random_time() -> datetime:
        return at(rng.randrange(-30, 60), minutes=choice([0, 0, 0, 30]))

    def random_fact() -> dict:
        time = random_time()
        return make_fact(
            choice([*city_ids, None]),
            choice(
                [time] * 20
                + [
                    None,
                    datetime(1970, 1, 1),
                    datetime(1969, 12, 31, 23, 59, 59, 500000),
                ]
            ),
            updated_at=choice(
                [
                    time,
                    time,
                    time + timedelta(microseconds=1),
                    time + timedelta(hours=25),
                    None,
                ]
            ),
            condition_id=choice(condition_ids),
            temperature=choice(
                [
                    None,
                    NAN,
                    -0.04,
                    0.25,
                    0.35,
                    20.0,
                    20.0,
                    35.0,
                    35.01,
                    rng.randrange(-999, 3400) / 100,
                ]
            ),
            feels_like=choice([None, NAN, 1234.56]),
            humidity=choice([None, 40, 85, 86, 255]),
            pressure=choice([None, 1000, 1013]),
            wind_speed=choice([None, NAN, -1.0, 0.0, 3.0, 3.0, 7.5, 7.5, 10.0, 10.25]),
            wind_deg=choice([None, -1, 0, 22, 23, 337, 338, 360, 361]),
            wind_gust=choice(
                [None, NAN, rng.randrange(200) / 10, rng.randrange(200) / 10]
            ),
            visibility=choice([None, 250, 2950, 3000, 10000]),
            cloud_coverage=choice([None, 0, 100]),
        )

    def random_fields(time: datetime) -> dict:
        main = {
            "temp": choice([21.5, "36.6", "NaN", None, 1e1]),
            "humidity": choice([50, "86", 85.5, -2.5] * 3 + ["damp"]),
        }
        candidates = {
            "name": choice(["Arvo"] * 4 + ['Ar"vö\n', None]),
            "coord": choice([{"lat": 10, "lon": "179.95"}] * 4 + [None]),
            "timezone": choice([3600] * 12 + [2**31]),
            "dt": choice(
                [to_epoch_seconds(time)] * 9 + [0, -1, to_epoch_seconds(time) * 1000]
            ),
            "weather": choice(
                [
                    [],
                    [
                        {
                            "id": choice(condition_ids),
                            "main": choice(["Rain", None]),
                            "icon": choice("dn"),
                        },
                        7,
                    ],
                ]
            ),
            "main": choice([main] * 5 + [5, [main]]),
            "wind": choice(
                [{"speed": 11, "gust": 14.5}, {"speed": 2}, None] * 4
                + [{"speed": {"value": 1}}]
            ),
            "visibility": choice([900, 10000, None]),
            "Visibility": "fair",
            "extra": {
                "deep": [[1, '2": 3', None], {"deeper": {"flag": True}}, -4.5e-3]
            },
        }
        return {key: value for key, value in candidates.items() if rng.random() < 0.85}

    def maybe_corrupt(text: str) -> str | None:
        return choice(
            [text] * 40
            + [
                None,
                "",
                text[:-1],
                f"[{text}]",
                f"{text} x",
                text * 2,
                text.replace('"', "'"),
            ]
        )

    def random_city_id():
        city_id = choice(city_ids)
        return choice([city_id] * 20 + [str(city_id), None, "unknown"])

    def random_envelope() -> dict:
        time, city_id = random_time(), random_city_id()
        time_strings = [
            f"{time.isoformat()}Z",
            f"{time}.000",
            f"{(time + timedelta(hours=5.5)).isoformat()}+05:30",
        ]
        keys = {
            "_id": choice([f"key-{city_id}"] * 9 + [None]),
            "updatedAt": choice(time_strings * 6 + [None, "soon"]),
        }
        return envelope(
            maybe_corrupt(make_document(city_id, **keys, **random_fields(time))),
            time + timedelta(hours=choice([-1, 0, 1, 1.5])),
        )

    def random_response() -> dict:
        time = random_time()
        status = choice([200] * 10 + [None, 429])
        return response(
            maybe_corrupt(
                make_document(
                    random_city_id(), choice([None, at(-99)]), **random_fields(time)
                )
            ),
            time,
            status,
            lat=choice(latitudes),
        )

    def with_duplicates(records: list[dict]) -> list[dict]:
        return records + rng.choices(records, k=20) + [records[0]] * (len(records) // 2)

    latitudes = [1.5, 2.5, 3.5, 4.5, 5.5]
    return {
        "location_lists": [
            {"list_id": list_id, "city_list": names}
            for list_id, names in enumerate(
                [
                    None,
                    "",
                    "Arvo, Ünnø\t, arvo,,Arvo\n,",
                    "Gone,Empty,Cut,Flat,Far Off,Who",
                ]
            )
        ],
        "geocode_responses": with_duplicates(
            [
                *(
                    geocode(name, lat)
                    for name, lat in zip(
                        ["Lagos", "Arvo", "Ünnø", "Gone", "Unlisted"], latitudes
                    )
                ),
                geocode("Gone", status_code=None),
                geocode("Far Off", 77),
                geocode("Empty", body="[]"),
                geocode("Cut", body='[{"lat": 1.5, "lon": 2.5}'),
                geocode("Flat", body='[{"lat": 1.5}, {"lat": 1.5, "lon": 2.5}]'),
                geocode("", body='{"lat": 1.5, "lon": 2.5}'),
            ]
        ),
        "weather_responses": with_duplicates([random_response() for _ in range(250)]),
        "staged_documents": [
            make_staged_record(city_id, at(hours), **random_fields(at()))
            for city_id, hours in [(1, 59), (2, 99), (3, 0), (50, 2)]
        ],
        "raw_envelopes": with_duplicates([random_envelope() for _ in range(500)]),
        "dim_city": cities,
        "dim_weather_condition": CONDITIONS,
        "fact_weather_readings": [random_fact() for _ in range(900)],
    }
