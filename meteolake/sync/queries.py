"""Queries that run the sync modes on a data directory's tables. Each modifies its own copy of the raw table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meteolake.schemas import EMITTED_AT, PAYLOAD
from meteolake.sources.dataset import read_table, table_path
from meteolake.sources.scratch import scratch_folder
from meteolake.sources.tables import Table
from meteolake.sync.replication import (
    append_deduped,
    full_refresh,
    incremental_append,
    raw_table,
    unkeyed_table,
    wrap_in_envelopes,
)

# A fixed default keeps results reproducible. Scheduled syncs pass their actual run time.
SYNC_TIME = datetime(2024, 3, 15)


def _clone_raw_table(spark: SparkSession, data_dir: str) -> Table:
    return raw_table(spark, scratch_folder(spark, "lake")).start_from(
        table_path(data_dir, "raw_envelopes")
    )


def raw_envelope(
    spark: SparkSession, data_dir: str, synced_at: datetime = SYNC_TIME
) -> DataFrame:
    """Return the envelopes a sync would emit for the staged documents, without writing them."""
    return wrap_in_envelopes(read_table(spark, data_dir, "staged_documents"), synced_at)


def sync_full_refresh(
    spark: SparkSession, data_dir: str, synced_at: datetime = SYNC_TIME
) -> DataFrame:
    """Overwrite the raw table with one envelope per staged document and return the written rows."""
    return full_refresh(
        _clone_raw_table(spark, data_dir),
        read_table(spark, data_dir, "staged_documents"),
        synced_at,
    )


def sync_incremental_append(
    spark: SparkSession, data_dir: str, synced_at: datetime = SYNC_TIME
) -> DataFrame:
    """Append the staged documents that are newer than their city's cursor in the raw table and return them."""
    return incremental_append(
        _clone_raw_table(spark, data_dir),
        read_table(spark, data_dir, "staged_documents"),
        synced_at,
    )


def sync_append_deduped(
    spark: SparkSession, data_dir: str, synced_at: datetime = SYNC_TIME
) -> DataFrame:
    """Sync and deduplicate the raw table, returning the latest envelope for each document."""
    unkeyed = unkeyed_table(spark, scratch_folder(spark, "lake"))
    staged = read_table(spark, data_dir, "staged_documents")
    deduped = append_deduped(
        _clone_raw_table(spark, data_dir), unkeyed, staged, synced_at
    )
    return deduped.select("document_id", "updated_at", "versions", EMITTED_AT, PAYLOAD)
