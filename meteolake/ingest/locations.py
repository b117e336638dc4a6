"""Resolve configured location names to coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.conversions import to_double
from meteolake.functions.strict_json import json_number, parse_value
from meteolake.ingest.responses import HTTP_OK, RESPONSE_ORDER
from meteolake.operators.keyed import max_row_per_key
from meteolake.operators.rows import add_optimiser_barrier

# The location to poll when a deployment has no list configured.
DEFAULT_LOCATION_LIST = "Lagos"

# Matches leading and trailing Unicode whitespace; `trim` only removes plain spaces.
_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def explode_location_lists(
    location_lists: DataFrame, default: str = DEFAULT_LOCATION_LIST
) -> DataFrame:
    """Explode comma-separated lists into trimmed names with zero-based positions, keeping blanks and duplicates."""
    names = F.split(F.coalesce("city_list", F.lit(default)), ",")
    entries = location_lists.select(
        "list_id", F.posexplode(names).alias("position", "city")
    )
    return entries.withColumn("city", F.regexp_replace("city", _TRIM_PATTERN, ""))


def get_first_geocode_matches(geocode_responses: DataFrame) -> DataFrame:
    """Return the first candidate's coordinates from each name's latest response, or a failure `outcome`."""
    latest_responses = max_row_per_key(geocode_responses, ["city"], RESPONSE_ORDER)
    parsed = add_optimiser_barrier(
        latest_responses.withColumn(
            "candidates", parse_value(F.col("body")).try_cast("array<variant>")
        )
    )
    first_candidate = F.get("candidates", 0)
    lat, lon = (
        to_double(
            json_number(F.try_variant_get(first_candidate, f"$.{axis}", "variant"))
        )
        for axis in ("lat", "lon")
    )
    outcome = (
        F.when(~F.col("status_code").eqNullSafe(HTTP_OK), "http_error")
        .when(F.size("candidates") == 0, "no_match")
        .when(lat.isNull() | lon.isNull(), "bad_body")
        .otherwise("ok")
    )
    return parsed.select(
        "city",
        outcome.alias("outcome"),
        F.when(outcome == "ok", lat).alias("lat"),
        F.when(outcome == "ok", lon).alias("lon"),
        "response_id",
        "status_code",
    )


def resolve_names(location_lists: DataFrame, geocode_responses: DataFrame) -> DataFrame:
    """Join each distinct configured name to its first geocode match. Names with no response are marked `not_asked`."""
    names = explode_location_lists(location_lists).select("city").distinct()
    return names.join(
        get_first_geocode_matches(geocode_responses), "city", "left"
    ).fillna({"outcome": "not_asked"})


def get_distinct_coordinates(resolved_names: DataFrame) -> DataFrame:
    """Return the distinct coordinates to poll."""
    return (
        resolved_names.filter(F.col("outcome") == "ok").select("lat", "lon").distinct()
    )
