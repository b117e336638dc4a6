"""Readers for input tables, each stored as a file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from meteolake import schemas
from meteolake.sources import files

TABLES = {
    "location_lists": schemas.LOCATION_LISTS,
    "geocode_responses": schemas.GEOCODE_RESPONSES,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "staged_documents": schemas.STAGED_DOCUMENTS,
    "raw_envelopes": schemas.RAW_ENVELOPES,
    "dim_city": schemas.DIM_CITY,
    "dim_weather_condition": schemas.DIM_CONDITION,
    "fact_weather_readings": schemas.FACTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def find_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read a table with its declared schema, or return None if it does not exist."""
    return (
        read_table(spark, data_dir, name)
        if files.exists(spark, table_path(data_dir, name))
        else None
    )
