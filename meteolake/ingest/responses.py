"""Validate weather responses and add the fetch timestamp to the valid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.documents import UPDATED_AT_KEY, with_parsed_fields
from meteolake.functions.strict_json import upsert_member
from meteolake.functions.times import iso_text

# The only HTTP status for which the response body is used.
HTTP_OK = 200

RESPONSE_ORDER = ["fetched_at", "response_id"]


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add `city_id` to valid responses, and the failure `stage` and `reason` to invalid ones."""
    reason = (
        F.when(F.col("status_code").isNull(), "no_answer")
        .when(F.col("status_code") != HTTP_OK, "http_error")
        .when(~F.col("is_object"), "bad_json")
        .when(F.col("city_id").isNull(), "bad_id")
    )
    return with_parsed_fields(responses, "body", ["city_id"]).select(
        *responses.columns,
        F.when(reason.isNull(), F.col("city_id")).alias("city_id"),
        F.when(reason == "bad_id", "upsert")
        .when(reason.isNotNull(), "fetch")
        .alias("stage"),
        reason.alias("reason"),
    )


def accepted(validated_responses: DataFrame) -> DataFrame:
    """Return the responses that passed validation."""
    return validated_responses.filter(F.col("reason").isNull()).drop("stage", "reason")


def filter_failed_responses(validated_responses: DataFrame) -> DataFrame:
    """Return the responses that failed validation."""
    return validated_responses.filter(F.col("reason").isNotNull()).drop("city_id")


def stamp(accepted_responses: DataFrame) -> DataFrame:
    """Return each accepted response's document with the fetch timestamp added, overwriting any existing one."""
    doc = upsert_member(
        F.col("body"), UPDATED_AT_KEY, iso_text(F.col("fetched_at"))
    ).alias("doc")
    return accepted_responses.select(
        "response_id", "city_id", F.col("fetched_at").alias("updated_at"), doc
    )
