"""Queries that run the ingest steps on the tables in a data directory. All writes go to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.documents import with_parsed_fields
from meteolake.functions.strict_json import member_value
from meteolake.ingest.fetch import get_latest_documents, get_fetch_outcomes
from meteolake.ingest.jobs import (
    INGEST_INPUTS,
    route_responses,
    run_ingest,
    upsert_staging,
)
from meteolake.ingest.locations import (
    get_first_geocode_matches,
    explode_location_lists,
    resolve_names,
    get_distinct_coordinates,
)
from meteolake.ingest.responses import accepted, validate_responses, stamp
from meteolake.ingest.staging import explode_staged_fields, staging_table
from meteolake.sources.dataset import read_table, read_tables, table_path
from meteolake.sources.scratch import scratch_folder


def location_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each deployment's list into the location names to poll."""
    return explode_location_lists(read_table(spark, data_dir, "location_lists"))


def geocode_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each location name to the geocoder's first candidate, or report the failure reason."""
    return get_first_geocode_matches(read_table(spark, data_dir, "geocode_responses"))


def observation_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather document for each distinct coordinate pair resolved from the location lists."""
    location_lists, geocode_responses, weather_responses = read_tables(
        spark, data_dir, *INGEST_INPUTS
    )
    coordinates = get_distinct_coordinates(
        resolve_names(location_lists, geocode_responses)
    )
    return coordinates.join(
        get_latest_documents(weather_responses), ["lat", "lon"]
    ).select("lat", "lon", "updated_at", "body")


def fetch_all_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current temperature and weather for every configured location, or the step that failed."""
    return get_fetch_outcomes(*read_tables(spark, data_dir, *INGEST_INPUTS)).drop(
        "body"
    )


def ingest_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fetch timestamp to each valid response's document, for use as the sync cursor and the fact key."""
    return stamp(
        accepted(validate_responses(read_table(spark, data_dir, "weather_responses")))
    )


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write timestamped documents and failed responses to separate tables, and report each response's outcome."""
    routed = route_responses(
        read_table(spark, data_dir, "weather_responses"),
        scratch_folder(spark, "routed"),
    )
    outcomes = routed["documents"].unionByName(
        routed["failures"], allowMissingColumns=True
    )
    return outcomes.select(
        "response_id",
        F.col("reason").isNull().alias("accepted"),
        "stage",
        "reason",
        "city_id",
        "updated_at",
        "doc",
    )


def staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valid responses into staging, and report the source version of each field in each document."""
    staging = staging_table(spark, scratch_folder(spark, "lake")).start_from(
        table_path(data_dir, "staged_documents")
    )
    merged = upsert_staging(
        staging,
        accepted(validate_responses(read_table(spark, data_dir, "weather_responses"))),
    )
    return (
        explode_staged_fields(merged)
        .withColumn("value", member_value(F.col("member")))
        .select(
            "id",
            "field",
            "value",
            (F.col("value") == "null").alias("is_null"),
            "supplied_at",
            "response_id",
            "carried",
        )
    )


def ingest_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingest, and report the merge action and selected merged values for each staged city."""
    root = scratch_folder(spark, "lake")
    staging = staging_table(spark, root).start_from(
        table_path(data_dir, "staged_documents")
    )
    existing_ids = staging.read().select("id", F.lit(True).alias("was_staged"))
    response_counts = run_ingest(root, *read_tables(spark, data_dir, *INGEST_INPUTS))

    measures = ["temperature", "wind_gust", "visibility"]
    cities = (
        with_parsed_fields(staging.read(), "doc", measures)
        .join(existing_ids, "id", "left")
        .join(response_counts, "id", "left")
    )
    action = (
        F.when(F.col("was_staged").isNull(), "inserted")
        .when(F.col("responses").isNull(), "untouched")
        .otherwise("updated")
    )
    return cities.select(
        "id", "updated_at", action.alias("action"), "responses", *measures
    ).fillna({"responses": 0})
