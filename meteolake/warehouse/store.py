"""Storage layer for the warehouse tables."""

from collections.abc import Collection
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from meteolake.schemas import (
    BIGINT,
    DIM_CITY,
    DIM_CONDITION,
    EMITTED_AT,
    FACT_KEY,
    FACTS,
    TIME,
    schema_of,
)
from meteolake.sources.dataset import table_path
from meteolake.sources.scratch import scratch_folder
from meteolake.sources.tables import DatePartitioning, Table
from meteolake.warehouse.envelopes import REJECTS
from meteolake.warehouse.star import STAR_TABLES, StarSchema

# The fetch time is part of the key, so a load only scans the date partitions its batch touches. Rows are sorted by
# city within each partition, so reports benefit from map-side aggregation even when there are many cities.
_FACT_PARTITIONING = DatePartitioning(
    "update_date", "updated_at", sorted_by=tuple(FACT_KEY)
)
_KEY_SCHEMA = schema_of(city_id=BIGINT, updated_at=TIME)


class Warehouse:
    """The fact table, both dimensions and the rejects table under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.facts = Table(
            spark, f"{root}/fact_weather_readings", FACTS, _FACT_PARTITIONING
        )
        self.cities = Table(spark, f"{root}/dim_city", DIM_CITY)
        self.conditions = Table(spark, f"{root}/dim_weather_condition", DIM_CONDITION)
        self.rejects = Table(
            spark, f"{root}/rejects", REJECTS, DatePartitioning("sync_date", EMITTED_AT)
        )
        self.tables = {
            **dict(zip(STAR_TABLES, (self.facts, self.cities, self.conditions))),
            "rejects": self.rejects,
        }
        self._adopted_keys = Table(
            spark,
            f"{self.facts.path}/adopted_keys",
            _KEY_SCHEMA,
            DatePartitioning("day", "updated_at"),
        )

    @classmethod
    def copy_of(
        cls, spark: SparkSession, data_dir: str, root: str | None = None
    ) -> Self:
        """Create a warehouse initialised from the tables in `data_dir`. `root` defaults to a scratch directory."""
        warehouse = cls(spark, root or scratch_folder(spark, "lake"))
        for name in STAR_TABLES:
            warehouse.tables[name].start_from(table_path(data_dir, name))
        return warehouse

    def index_adopted_facts(self) -> None:
        """Build a one-time, date-partitioned key index of imported facts so later loads need not scan them."""
        imported_facts = self.facts.read_adopted()
        if imported_facts is not None and not self._adopted_keys.exists():
            self._adopted_keys.append(imported_facts.select(FACT_KEY).dropna())

    def fact_keys(self, days: Collection[date]) -> DataFrame:
        """Return the keys of the facts fetched on the given days."""
        if not self._adopted_keys.exists() or self.facts.read_adopted() is None:
            return self.facts.read_days(days).select(FACT_KEY)
        return (
            self.facts.read_days(days, adopted=False)
            .select(FACT_KEY)
            .union(self._adopted_keys.read_days(days))
        )

    def star(self) -> StarSchema:
        """Return a snapshot of the star schema that is unaffected by later loads.

        Loads commit dimensions before facts and this method reads the facts first, so referential integrity holds
        even during a concurrent load.
        """
        return StarSchema.of_found(
            self.spark, {name: self.tables[name].find() for name in STAR_TABLES}
        )
