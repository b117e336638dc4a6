"""Schemas of the stored tables.

Timestamps are UTC, stored without a time zone. Units are degrees Celsius, %, hPa, m/s, degrees and metres.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LOCATION_LISTS = schema_of(list_id=BIGINT, city_list=STRING)

GEOCODE_RESPONSES = schema_of(
    response_id=BIGINT, city=STRING, fetched_at=TIME, status_code=INT, body=STRING
)

WEATHER_RESPONSES = schema_of(
    response_id=BIGINT,
    lat=DOUBLE,
    lon=DOUBLE,
    fetched_at=TIME,
    status_code=INT,
    body=STRING,
)

STAGED_DOCUMENTS = schema_of(id=BIGINT, updated_at=TIME, doc=STRING)

# Raw envelope column names, as written by replication tools such as Airbyte.
ENVELOPE_ID = "_airbyte_ab_id"
EMITTED_AT = "_airbyte_emitted_at"
PAYLOAD = "_airbyte_data"

RAW_ENVELOPES = schema_of(**{ENVELOPE_ID: STRING, EMITTED_AT: TIME, PAYLOAD: STRING})

DIM_CITY = schema_of(
    city_id=BIGINT,
    city_name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    country=STRING,
    timezone_offset=INT,
)

DIM_CONDITION = schema_of(
    condition_id=BIGINT, main=STRING, description=STRING, icon=STRING
)

FACTS = schema_of(
    reading_id=STRING,
    reading_time=TIME,
    updated_at=TIME,
    city_id=BIGINT,
    condition_id=BIGINT,
    temperature=DOUBLE,
    feels_like=DOUBLE,
    temp_min=DOUBLE,
    temp_max=DOUBLE,
    humidity=INT,
    pressure=INT,
    sea_level=INT,
    ground_level=INT,
    wind_speed=DOUBLE,
    wind_deg=INT,
    wind_gust=DOUBLE,
    visibility=INT,
    cloud_coverage=INT,
)

# The natural key is city and fetch time, so polling the same observation twice produces two readings.
FACT_KEY = ["city_id", "updated_at"]

# Fact columns derived from the source document: all except the surrogate key.
READING_COLUMNS = FACTS.names[1:]
