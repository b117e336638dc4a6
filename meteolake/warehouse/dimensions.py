"""SCD Type 1 dimensions: a new version of a key overwrites its row, so historical facts get the new attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.keyed import max_row_per_key
from meteolake.sources.tables import Table
from meteolake.warehouse.envelopes import FETCH_ORDER


def _join_old_and_new(existing: DataFrame, incoming: DataFrame, how: str) -> DataFrame:
    key = existing.columns[0]
    row_struct = F.struct(*existing.columns)
    return existing.select(key, row_struct.alias("old")).join(
        incoming.select(key, row_struct.alias("new")), key, how
    )


def upserted(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the upserted dimension with the `action` taken on each row. The key is the first column of both inputs."""
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
    )
    merged = _join_old_and_new(existing, incoming, "full").select(
        F.coalesce(new, old).alias("row"), action.otherwise("changed").alias("action")
    )
    return merged.select("row.*", "action")


def find_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows whose key exists in both dimension snapshots but whose values differ."""
    return _join_old_and_new(before, after, "inner").filter(
        F.col("old") != F.col("new")
    )


def upsert(dimension: Table, incoming: DataFrame) -> None:
    """Upsert rows, one per key, into a dimension table, creating the table if it does not exist."""
    dimension.replace(upserted(dimension.read(), incoming))


def upsert_unless_stale(dimension: Table, incoming: DataFrame) -> None:
    """Like `upsert`, but skip a row if a previous call saw a later `FETCH_ORDER` for its key."""
    key = dimension.schema.names[0]
    fetches = incoming.select(key, *FETCH_ORDER)
    state_table = Table(
        dimension.spark, f"{dimension.path}/newest_fetches", fetches.schema
    )
    latest_fetches = state_table.replace(
        max_row_per_key(state_table.read().unionByName(fetches), [key], FETCH_ORDER)
    )
    upsert(dimension, incoming.join(latest_fetches, fetches.columns, "left_semi"))
