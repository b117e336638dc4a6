"""Validate raw envelopes and extract fact and dimension rows for the star schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteolake.documents import FIELDS, with_parsed_fields
from meteolake.functions.identifiers import deterministic_id
from meteolake.operators.balance import is_broadcastable, lookup_join
from meteolake.operators.keyed import max_row_per_key, min_row_per_key
from meteolake.schemas import (
    EMITTED_AT,
    ENVELOPE_ID,
    FACT_KEY,
    PAYLOAD,
    READING_COLUMNS,
    STRING,
    TIME,
    schema_of,
)
from meteolake.sources.dataset import read_table
from meteolake.sources.scratch import materialise

REJECTS = schema_of(
    **{ENVELOPE_ID: STRING, EMITTED_AT: TIME, PAYLOAD: STRING},
    reason=STRING,
    bad_column=STRING
)

EMIT_ORDER = [EMITTED_AT, ENVELOPE_ID]
FETCH_ORDER = ["updated_at", ENVELOPE_ID]


def parse_envelopes(raw: DataFrame) -> DataFrame:
    """Add all typed document columns, plus the rejection `reason` and first `bad_column` for invalid envelopes."""

    def is_missing(column: str) -> Column:
        return F.col(column).isNull() & (
            F.find_in_set(F.lit(column), "unconvertible") == 0
        )

    reason = (
        F.when(~F.col("is_object"), "bad_json")
        .when(is_missing("city_id"), "missing_id")
        .when(is_missing("updated_at"), "missing_updated_at")
        .when(F.col("unconvertible") != "", "bad_value")
    )
    bad_column = F.when(
        reason == "bad_value", F.substring_index("unconvertible", ",", 1)
    )
    parsed = with_parsed_fields(raw, PAYLOAD)
    return parsed.select(
        *raw.columns, *FIELDS, reason.alias("reason"), bad_column.alias("bad_column")
    )


def parse_for_loading(raw: DataFrame) -> DataFrame:
    """Like `parse_envelopes`, but keep the raw payload only for rejects, since it dominates row size."""
    return parse_envelopes(raw).withColumn(
        PAYLOAD, F.when(F.col("reason").isNotNull(), F.col(PAYLOAD))
    )


def valid(parsed: DataFrame) -> DataFrame:
    """Return the parsed envelopes that passed validation."""
    return parsed.filter(F.col("reason").isNull())


def get_rejected_envelopes(parsed: DataFrame) -> DataFrame:
    """Return the parsed envelopes that failed validation, with their raw payload."""
    return parsed.filter(F.col("reason").isNotNull()).select(REJECTS.names)


def read_valid_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the raw envelopes in `data_dir`, keeping only the valid ones."""
    return valid(parse_envelopes(read_table(spark, data_dir, "raw_envelopes")))


def extract_convertible_readings(raw: DataFrame) -> DataFrame:
    """Extract readings from envelopes with no type conversion errors, even if the city or fetch time is missing."""
    parsed = with_parsed_fields(raw, PAYLOAD)
    return parsed.filter(F.col("is_object") & (F.col("unconvertible") == "")).select(
        ENVELOPE_ID, *READING_COLUMNS
    )


def get_dimension_versions(envelopes: DataFrame, dim_schema: StructType) -> DataFrame:
    """Return the distinct dimension rows in valid envelopes, each with the number of `versions` of its key."""
    versions = materialise(envelopes.select(dim_schema.names).distinct(), "versions")
    # Wrap the key in a struct to make the join null-safe, so rows with a null key are counted together.
    keyed = versions.withColumn("_key", F.struct(dim_schema.names[0]))
    return lookup_join(
        keyed, keyed.groupBy("_key").agg(F.count("*").alias("versions")), ["_key"]
    ).drop("_key")


def get_latest_versions(envelopes: DataFrame, dim_schema: StructType) -> DataFrame:
    """Return the most recently fetched dimension row per key from valid envelopes, with its `FETCH_ORDER` columns."""
    key = dim_schema.names[0]
    versions = envelopes.filter(F.col(key).isNotNull()).select(
        *dim_schema.names, *FETCH_ORDER
    )
    return max_row_per_key(versions, [key], FETCH_ORDER)


def deduplicate_readings(envelopes: DataFrame, columns: list[str]) -> DataFrame:
    """Deduplicate valid envelopes by fact key, returning `columns` and the emit time of the earliest emitted."""
    return min_row_per_key(
        envelopes.select(*columns, *EMIT_ORDER), FACT_KEY, EMIT_ORDER
    ).drop(ENVELOPE_ID)


def get_new_facts(envelopes: DataFrame, existing_facts: DataFrame) -> DataFrame:
    """Return one fact row for each reading in valid envelopes whose key is not in `existing_facts`."""
    existing_keys = existing_facts.select(FACT_KEY)
    incoming_keys = envelopes.select(FACT_KEY).distinct()
    if is_broadcastable(incoming_keys):
        # Common case of a small batch and a large table: semi-join first so only matching keys are shuffled.
        existing_keys = lookup_join(existing_keys, incoming_keys, FACT_KEY, "left_semi")
    # Deduplicate both sides to one row per key before the anti-join.
    new_rows = deduplicate_readings(envelopes, READING_COLUMNS).join(
        existing_keys.distinct(), FACT_KEY, "left_anti"
    )
    return new_rows.select(
        deterministic_id(*map(F.col, FACT_KEY)).alias("reading_id"), *READING_COLUMNS
    )
