"""Incrementally maintain the subset of facts needed for current conditions, so a refresh reads only new facts.

Facts are stored per city id and condition id, and joined to the dimensions at read time. A city or condition that is
added or renamed later therefore appears immediately, with its full history.
"""

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators.rows import nan_to_null
from meteolake.schemas import FACTS, READING_COLUMNS
from meteolake.sources.tables import MergeOnReadTable
from meteolake.warehouse.newest import get_latest_candidates
from meteolake.warehouse.star import StarSchema
from meteolake.warehouse.store import Warehouse


def newest_facts(facts: DataFrame) -> DataFrame:
    """Return the facts that may supply a current value, regardless of the contents of the dimension tables."""
    return get_latest_candidates(
        nan_to_null(facts), READING_COLUMNS, ["city_id", "condition_id"]
    ).select(FACTS.names)


def latest_facts_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return a merge-on-read table that merges its rows with `newest_facts`."""
    return MergeOnReadTable(spark, path, FACTS, newest_facts)


def refresh_current_star(warehouse: Warehouse) -> StarSchema:
    """Incrementally refresh and return a reduced star schema with the same current values as the full warehouse."""
    table = latest_facts_table(warehouse.spark, f"{warehouse.root}/newest_facts")
    if changes := warehouse.facts.news_for(table):
        (table.replace if changes.whole else table.add)(
            newest_facts(changes.rows), changes.progress
        )
    return StarSchema(
        table.read_parts(), warehouse.cities.read(), warehouse.conditions.read()
    )
