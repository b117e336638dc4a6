"""Ingest jobs that run this package's transformations and persist the results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.ingest.locations import resolve_names, get_distinct_coordinates
from meteolake.ingest.responses import (
    accepted,
    filter_failed_responses,
    validate_responses,
    stamp,
)
from meteolake.ingest.staging import contenders, merge_responses, staging_table
from meteolake.operators.balance import lookup_join, materialise_unless_small
from meteolake.schemas import BIGINT, DOUBLE, INT, STRING, TIME, schema_of
from meteolake.session import run_concurrently
from meteolake.sources.scratch import materialise, tidy
from meteolake.sources.tables import MergeOnReadTable, AtomicTableSet, Table

INGEST_INPUTS = ("location_lists", "geocode_responses", "weather_responses")

FAILURE_LOG_SCHEMA = schema_of(
    stage=STRING,
    reason=STRING,
    city=STRING,
    response_id=BIGINT,
    lat=DOUBLE,
    lon=DOUBLE,
    fetched_at=TIME,
    status_code=INT,
    body=STRING,
)


def get_failure_log(spark: SparkSession, root: str) -> Table:
    """Return the table of location names and responses that failed in the last ingest run under `root`."""
    return Table(spark, f"{root}/ingest_failures", FAILURE_LOG_SCHEMA)


@tidy()
def route_responses(responses: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Deduplicate responses, then publish valid ones as timestamped `documents` and the rest as `failures`."""
    validated_responses = materialise(
        validate_responses(responses).distinct(), "screened"
    )
    tables = {
        "documents": stamp(accepted(validated_responses)),
        "failures": filter_failed_responses(validated_responses),
    }
    return AtomicTableSet(responses.sparkSession, folder).publish(tables)


@tidy()
def upsert_staging(
    staging: MergeOnReadTable, accepted_responses: DataFrame
) -> DataFrame:
    """Upsert responses into the staging table, creating it if needed, and return the written contents."""
    return staging.replace(
        merge_responses(
            staging, materialise(contenders(accepted_responses), "contenders")
        )
    )


def run_ingest(
    root: str,
    location_lists: DataFrame,
    geocode_responses: DataFrame,
    weather_responses: DataFrame,
) -> DataFrame:
    """Merge the responses for all configured locations into staging. Failed records are logged and skipped.

    Returns the number of distinct accepted `responses` for each city `id`.
    """
    spark = location_lists.sparkSession
    resolved_names = materialise(
        resolve_names(location_lists, geocode_responses), "names"
    )
    coordinates = materialise_unless_small(
        get_distinct_coordinates(resolved_names), "places"
    )
    geocode_failures = resolved_names.filter(F.col("outcome") != "ok").select(
        F.lit("geocode").alias("stage"),
        F.col("outcome").alias("reason"),
        "city",
        "response_id",
        "status_code",
    )
    matched_responses = lookup_join(
        weather_responses, coordinates, ["lat", "lon"], "left_semi"
    )
    validated_responses = materialise(validate_responses(matched_responses), "screened")

    failures = (
        filter_failed_responses(validated_responses)
        .distinct()
        .unionByName(geocode_failures, allowMissingColumns=True)
    )
    responses_by_city = accepted(validated_responses).groupBy(
        F.col("city_id").alias("id")
    )
    run_concurrently(
        spark,
        [
            partial(
                upsert_staging,
                staging_table(spark, root),
                accepted(validated_responses),
            ),
            partial(get_failure_log(spark, root).replace, failures),
        ],
    )
    return responses_by_city.agg(F.count_distinct("response_id").alias("responses"))
