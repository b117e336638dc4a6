"""Summary table per city and day, refreshed incrementally from rows appended to the fact table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.keyed import combine
from meteolake.operators.rows import nan_to_null
from meteolake.schemas import BIGINT, DATE, DOUBLE, schema_of
from meteolake.sources.tables import DatePartitioning, MergeOnReadTable
from meteolake.warehouse.store import Warehouse

_KEY = ["city_id", "reading_date"]

# Store the mean as a sum and a count so it can be updated without rescanning old readings.
_SCHEMA = schema_of(
    city_id=BIGINT,
    reading_date=DATE,
    readings=BIGINT,
    new_readings=BIGINT,
    temp_sum=DOUBLE,
    temp_count=BIGINT,
    min_temp=DOUBLE,
    max_temp=DOUBLE,
    max_wind=DOUBLE,
)
_MERGE_AGGREGATES = {
    "readings": F.sum,
    "new_readings": F.sum,
    "temp_sum": F.sum,
    "temp_count": F.sum,
    "min_temp": F.min,
    "max_temp": F.max,
    "max_wind": F.max,
}


def _summarise(facts: DataFrame, new: bool) -> DataFrame:
    dated_facts = (
        nan_to_null(facts)
        .withColumn("reading_date", F.col("reading_time").cast("date"))
        .dropna(subset=_KEY)
    )
    return dated_facts.groupBy(_KEY).agg(
        F.count("*").alias("readings"),
        F.count_if(F.lit(new)).alias("new_readings"),
        F.sum("temperature").alias("temp_sum"),
        F.count("temperature").alias("temp_count"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.max("wind_speed").alias("max_wind"),
    )


class DailySummary:
    """Daily summary of a warehouse. Each commit records the fact table version it covers."""

    def __init__(self, warehouse: Warehouse):
        self.facts = warehouse.facts
        merge = partial(combine, keys=_KEY, combiners=_MERGE_AGGREGATES)
        partitioning = DatePartitioning("day", "reading_date")
        self.table = MergeOnReadTable(
            warehouse.spark,
            f"{warehouse.root}/daily_summary",
            _SCHEMA,
            merge,
            partitioning,
        )

    def refresh(self) -> None:
        """Aggregate the facts appended since the last refresh, writing one row per affected city and day.

        The first refresh, and the first after a compaction, rebuilds the summary from the full fact table.
        """
        changes = self.facts.news_for(self.table)
        if changes and changes.whole:
            self.table.replace(_summarise(changes.rows, new=False), changes.progress)
        elif changes:
            self.table.add(_summarise(changes.rows, new=True), changes.progress)

    def read(self) -> DataFrame:
        """Return the daily metrics. `new_readings` counts readings added incrementally since the last full rebuild."""
        avg_temp = F.try_divide("temp_sum", "temp_count").alias("avg_temp")
        return self.table.read().select(
            *_KEY,
            "readings",
            "new_readings",
            avg_temp,
            "min_temp",
            "max_temp",
            "max_wind",
        )
