"""Poll the live geocoding and weather APIs for every configured location."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.ingest.fetch import get_fetch_outcomes
from meteolake.ingest.locations import (
    get_first_geocode_matches,
    explode_location_lists,
    get_distinct_coordinates,
)
from meteolake.schemas import GEOCODE_RESPONSES, WEATHER_RESPONSES
from meteolake.sources.tables import DatePartitioning, Table
from meteolake.sources.web import Client, fetch_responses

_FETCH_DATE_LAYOUT = DatePartitioning("fetch_date", "fetched_at")


@dataclass(frozen=True)
class WeatherService:
    """The geocoding and weather endpoints, and the client used to poll them."""

    geocoder_url: str
    weather_url: str
    client: Client


def landed_geocodes(spark: SparkSession, root: str) -> Table:
    """Return the landing table of all raw geocoding responses."""
    return Table(
        spark, f"{root}/geocode_responses", GEOCODE_RESPONSES, _FETCH_DATE_LAYOUT
    )


def landed_weather(spark: SparkSession, root: str) -> Table:
    """Return the landing table of all raw weather responses."""
    return Table(
        spark, f"{root}/weather_responses", WEATHER_RESPONSES, _FETCH_DATE_LAYOUT
    )


def poll_locations(
    root: str, location_lists: DataFrame, service: WeatherService
) -> DataFrame:
    """Poll each name and coordinate pair once, land all responses, and return this poll's outcome per list entry."""
    spark = location_lists.sparkSession
    names = explode_location_lists(location_lists).select("city").distinct()
    geocode_params = {"q": F.col("city"), "limit": F.lit(1)}
    geocode_responses = landed_geocodes(spark, root).append(
        fetch_responses(names, service.client, service.geocoder_url, geocode_params)
    )

    coordinates = get_distinct_coordinates(get_first_geocode_matches(geocode_responses))
    weather_params = {
        "lat": F.col("lat"),
        "lon": F.col("lon"),
        "units": F.lit("metric"),
    }
    weather_responses = landed_weather(spark, root).append(
        fetch_responses(
            coordinates, service.client, service.weather_url, weather_params
        )
    )
    return get_fetch_outcomes(location_lists, geocode_responses, weather_responses)
