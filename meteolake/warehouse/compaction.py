"""Compact the fact table, removing duplicates and null-key rows left by earlier loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.balance import lookup_join, materialise_unless_small
from meteolake.operators.rows import nan_to_null
from meteolake.schemas import FACT_KEY, FACTS
from meteolake.sources.scratch import tidy
from meteolake.sources.tables import Table
from meteolake.warehouse.store import Warehouse


def removed_facts(warehouse: Warehouse) -> Table:
    """Return the table of fact rows removed by compaction."""
    return Table(warehouse.spark, f"{warehouse.root}/removed_facts", FACTS)


@tidy()
def compact(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the fact table, keeping the lowest `reading_id` per key, and return the written rows.

    Removed rows are saved to `removed_facts` before the rewrite is committed, so an interruption cannot lose data.
    The rewrite also consolidates each date partition into a single directory.
    """
    facts = warehouse.facts.read()
    # Duplicates are rare, so detect them from the keys alone to avoid sorting full rows.
    grouped = facts.dropna(subset=FACT_KEY).groupBy(FACT_KEY)
    duplicate_keys = grouped.agg(
        F.min("reading_id").alias("kept_id"), F.count("*").alias("copies")
    ).filter("copies > 1")
    joined = lookup_join(
        facts,
        materialise_unless_small(duplicate_keys, "repeated-keys"),
        FACT_KEY,
        "left",
    )

    has_key = F.col("city_id").isNotNull() & F.col("updated_at").isNotNull()
    is_retained = has_key & (F.col("reading_id") == F.coalesce("kept_id", "reading_id"))
    removed_facts(warehouse).append_unseen(joined.filter(~is_retained), "reading_id")
    return warehouse.facts.replace(nan_to_null(joined.filter(is_retained)))
