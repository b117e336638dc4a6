"""A snapshot of the star schema and the dimension joins shared by all reports."""

import logging
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators.balance import lookup_join
from meteolake.operators.frames import empty_frame, count_rows
from meteolake.operators.rows import nan_to_null
from meteolake.sources.dataset import TABLES, find_table, read_table, read_tables
from meteolake.sources.scratch import materialise

log = logging.getLogger(__name__)

STAR_TABLES = ("fact_weather_readings", "dim_city", "dim_weather_condition")

# Sort key that orders readings by recency. The last column is unique and acts as the tiebreaker.
READING_ORDER = ["reading_time", "updated_at", "city_id", "reading_id"]


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table in `data_dir` with NaN replaced by null, for analyses that need no dimensions."""
    return nan_to_null(read_table(spark, data_dir, "fact_weather_readings"))


@dataclass(frozen=True)
class StarSchema:
    """The fact table and both dimensions. Tables listed in `missing` do not exist and default to empty DataFrames."""

    facts: DataFrame
    cities: DataFrame
    conditions: DataFrame
    missing: tuple[str, ...] = ()

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the star schema from `data_dir`. All tables must exist."""
        return cls(*read_tables(spark, data_dir, *STAR_TABLES))

    @classmethod
    def find(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the star schema from `data_dir`, allowing missing tables."""
        return cls.of_found(
            spark, {name: find_table(spark, data_dir, name) for name in STAR_TABLES}
        )

    @classmethod
    def of_found(cls, spark: SparkSession, tables: dict[str, DataFrame | None]) -> Self:
        """Build a star schema from tables keyed by name, logging a warning for any that are None."""
        missing = tuple(name for name in STAR_TABLES if tables[name] is None)
        if missing:
            log.warning(
                "Missing warehouse tables: %s. Run the load first.", ", ".join(missing)
            )
        dfs = [
            empty_frame(spark, TABLES[name]) if name in missing else tables[name]
            for name in STAR_TABLES
        ]
        return cls(*dfs, missing)

    def narrowed(self, predicate: Column) -> Self:
        """Return a copy with filtered facts. The filter applies to untransformed facts to allow predicate pushdown."""
        return replace(self, facts=self.facts.filter(predicate))

    def with_city(self, df: DataFrame) -> DataFrame:
        """Inner join to the city dimension on `city_id`."""
        return lookup_join(df, self.cities, ["city_id"])

    def with_condition(self, df: DataFrame) -> DataFrame:
        """Inner join to the conditions on `condition_id`, adding `condition_main`, `condition_desc` and `icon`."""
        renames = {"main": "condition_main", "description": "condition_desc"}
        return lookup_join(
            df, self.conditions.withColumnsRenamed(renames), ["condition_id"]
        )

    def readings(self) -> DataFrame:
        """Return the facts inner joined to both dimensions, with NaN replaced by null."""
        return nan_to_null(self.with_condition(self.with_city(self.facts)))

    def readiness(self, group_counts: DataFrame | None = None) -> DataFrame:
        """Return one row with the counts of missing tables, readings and cities, and a `ready` flag for reporting.

        A job that already groups all readings can pass the result as `group_counts`, with group sizes in `rows`.
        """
        group_counts = (
            self.readings().withColumn("rows", F.lit(1))
            if group_counts is None
            else group_counts
        )
        reading_count = group_counts.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("readings")
        )
        city_count = (
            count_rows(cities=self.cities.filter(F.lit(not self.missing)))
            .scalar()
            .alias("cities")
        )
        missing_tables = F.lit(len(self.missing)).alias("missing_tables")
        return reading_count.select(
            missing_tables,
            "readings",
            city_count,
            (F.col("readings") > 0).alias("ready"),
        )

    def check_readiness(self, group_counts: DataFrame) -> DataFrame | None:
        """Log the row counts and return the materialised `readiness`, or warn and return None if not ready."""
        readiness = materialise(self.readiness(group_counts), "readiness")
        status = readiness.first()
        if status.ready:
            log.info(
                "Reporting on %d readings and %d cities.",
                status.readings,
                status.cities,
            )
            return readiness
        if not self.missing:
            log.warning(
                "No reading matches both dimensions. Run the ingest, a sync and the load first."
            )
        return None

    def create_views(self) -> None:
        """Register the three tables as temp views under their own names, and their join as `readings`."""
        dfs = (self.facts, self.cities, self.conditions, self.readings())
        for name, df in zip((*STAR_TABLES, "readings"), dfs):
            df.createOrReplaceTempView(name)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the facts in `data_dir` joined to both dimensions."""
    return StarSchema.read(spark, data_dir).readings()
