"""Sync modes for replicating staging to the raw table: full refresh, incremental append and deduplicated append."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.documents import UPDATED_AT_KEY, with_parsed_fields
from meteolake.functions.conversions import iso_to_time
from meteolake.functions.identifiers import deterministic_id
from meteolake.functions.strict_json import parse_with_schema
from meteolake.functions.times import time_literal
from meteolake.operators.balance import repartition_if_small
from meteolake.operators.keyed import combine, max_row_per_key
from meteolake.operators.rows import add_optimiser_barrier
from meteolake.schemas import (
    BIGINT,
    EMITTED_AT,
    ENVELOPE_ID,
    FACT_KEY,
    PAYLOAD,
    RAW_ENVELOPES,
    STRING,
    TIME,
    schema_of,
)
from meteolake.session import run_concurrently
from meteolake.sources.scratch import materialise
from meteolake.sources.tables import Table

# How often syncs are expected to run.
SYNC_INTERVAL = timedelta(hours=1)


def raw_table(spark: SparkSession, root: str) -> Table:
    """Return the raw envelope table under `root`."""
    return Table(spark, f"{root}/raw_envelopes", RAW_ENVELOPES)


def unkeyed_table(spark: SparkSession, root: str) -> Table:
    """Return the table where deduplicating syncs quarantine envelopes with a missing key or cursor."""
    return Table(spark, f"{root}/unkeyed_envelopes", RAW_ENVELOPES)


def envelope_columns(envelope_id: Column, emitted_at: Column) -> list[Column]:
    """Return the envelope id, emit time and payload columns, using `doc` unchanged as the payload."""
    return [
        envelope_id.alias(ENVELOPE_ID),
        emitted_at.alias(EMITTED_AT),
        F.col("doc").alias(PAYLOAD),
    ]


def wrap_in_envelopes(
    staged: DataFrame, synced_at: datetime, *extra_columns: str
) -> DataFrame:
    """Return one envelope per staged document, preceded by any `extra_columns`. Ids are stable across task retries."""
    emitted_at = time_literal(synced_at)
    return staged.select(
        *extra_columns,
        *envelope_columns(
            deterministic_id(emitted_at, F.col("id"), F.col("updated_at")), emitted_at
        ),
    )


def extract_replicated_keys(envelopes: DataFrame) -> DataFrame:
    """Return the city id, fetch time and emit time of each envelope with a complete key, even if otherwise invalid."""
    return (
        with_parsed_fields(envelopes, PAYLOAD, FACT_KEY)
        .select(*FACT_KEY, EMITTED_AT)
        .dropna(subset=FACT_KEY)
    )


def full_refresh(raw: Table, staged: DataFrame, synced_at: datetime) -> DataFrame:
    """Overwrite the raw table with the staged documents and return the written rows."""
    return raw.replace(wrap_in_envelopes(staged, synced_at))


def get_current_cursors(raw: Table) -> DataFrame:
    """Return each city `id` with its `previous_cursor`, the city's latest fetch time in the raw table.

    Cursors are persisted, so a sync parses only the envelopes added since the previous one. They are stored inside
    the raw table's directory, so losing that directory also resets them and the next sync copies everything.
    """
    cursor_table = Table(
        raw.spark, f"{raw.path}/cursors", schema_of(id=BIGINT, previous_cursor=TIME)
    )
    if changes := raw.news_for(cursor_table):
        new_keys = (
            extract_replicated_keys(changes.rows)
            .select(FACT_KEY)
            .toDF(*cursor_table.schema.names)
        )
        candidates = (
            new_keys if changes.whole else new_keys.unionByName(cursor_table.read())
        )
        cursor_table.replace(
            combine(candidates, ["id"], {"previous_cursor": F.max}), changes.progress
        )
    return cursor_table.read()


def incremental_append(raw: Table, staged: DataFrame, synced_at: datetime) -> DataFrame:
    """Append documents newer than their city's cursor, or whose city has none. Existing envelopes are unchanged.

    Returns the appended envelopes with the city `id`, its `updated_at` and its `previous_cursor`.
    """
    with_cursors = staged.join(get_current_cursors(raw), "id", "left")
    updated = with_cursors.filter(
        F.col("previous_cursor").isNull()
        | (F.col("updated_at") > F.col("previous_cursor"))
    )
    changes = materialise(
        wrap_in_envelopes(updated, synced_at, "id", "updated_at", "previous_cursor"),
        "changes",
    )
    raw.append(changes)
    return changes


def append_deduped(
    raw: Table,
    unkeyed: Table,
    staged: DataFrame,
    synced_at: datetime,
    key: str = "_id",
    cursor: str = UPDATED_AT_KEY,
) -> DataFrame:
    """Append the staged documents and deduplicate by `key`, keeping the latest `cursor`. Both are top-level JSON fields.

    Envelopes missing either field are quarantined in `unkeyed`. Returns the retained envelopes with their key as
    `document_id`, their cursor as `updated_at`, and the number of distinct cursor values per key as `versions`.
    """
    envelopes = repartition_if_small(raw.read()).unionByName(
        wrap_in_envelopes(staged, synced_at)
    )
    schema = schema_of(**{key: STRING, cursor: STRING})
    parsed = add_optimiser_barrier(
        envelopes.withColumn("_document", parse_with_schema(F.col(PAYLOAD), schema))
    )
    document = F.col("_document")
    keyed = parsed.withColumns(
        {"document_id": document[key], "updated_at": iso_to_time(document[cursor])}
    )
    is_valid = F.col("document_id").isNotNull() & F.col("updated_at").isNotNull()

    candidates = materialise(keyed.drop("_document"), "keyed")
    # Each task shuffles only its latest payload per key; the version count reads just the key and cursor columns.
    latest = max_row_per_key(
        candidates.filter(is_valid),
        ["document_id"],
        ["updated_at", EMITTED_AT, PAYLOAD],
    )
    versions = (
        candidates.filter(is_valid)
        .groupBy("document_id")
        .agg(F.count_distinct("updated_at").alias("versions"))
    )
    latest_with_versions = latest.join(versions, "document_id")
    quarantine_unkeyed = partial(
        unkeyed.append_unseen, candidates.filter(~is_valid), ENVELOPE_ID
    )
    deduped, _ = run_concurrently(
        raw.spark,
        [partial(materialise, latest_with_versions, "kept"), quarantine_unkeyed],
    )
    raw.replace(deduped)
    return deduped
