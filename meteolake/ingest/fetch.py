"""Join each configured location to its latest landed weather response."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.documents import with_parsed_fields
from meteolake.ingest.locations import get_first_geocode_matches, explode_location_lists
from meteolake.ingest.responses import HTTP_OK, RESPONSE_ORDER
from meteolake.operators.balance import lookup_join, materialise_unless_small
from meteolake.operators.keyed import max_row_per_key


def get_latest_documents(weather_responses: DataFrame) -> DataFrame:
    """Return the latest response per coordinate pair if it has a valid document, with no fallback to older ones."""
    latest_responses = max_row_per_key(
        weather_responses, ["lat", "lon"], RESPONSE_ORDER
    )
    parsed = with_parsed_fields(
        latest_responses.filter(F.col("status_code") == HTTP_OK),
        "body",
        ["temperature", "description"],
    )
    return parsed.filter("is_object").select(
        "lat",
        "lon",
        F.col("fetched_at").alias("updated_at"),
        "temperature",
        "description",
        "body",
    )


def get_fetch_outcomes(
    location_lists: DataFrame,
    geocode_responses: DataFrame,
    weather_responses: DataFrame,
) -> DataFrame:
    """Return one row per list entry with its coordinates and latest document, or the step at which it failed."""
    coordinates = materialise_unless_small(
        get_first_geocode_matches(geocode_responses).select("city", "lat", "lon"),
        "places",
    )
    documents = materialise_unless_small(
        get_latest_documents(weather_responses), "documents"
    )
    # Rebalance to avoid skew: one list may contain a large share of all entries.
    geocoded_entries = lookup_join(
        explode_location_lists(location_lists).hint("rebalance", "list_id", "position"),
        coordinates,
        ["city"],
        "left",
    )
    outcome = (
        F.when(F.col("lat").isNull(), "geocode_failed")
        .when(F.col("updated_at").isNull(), "weather_failed")
        .otherwise("ok")
    )
    entries_with_weather = lookup_join(
        geocoded_entries, documents, ["lat", "lon"], "left"
    )
    return entries_with_weather.select(
        "list_id", "position", "city", outcome.alias("outcome"), *documents.columns
    )
