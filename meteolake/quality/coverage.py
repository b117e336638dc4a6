"""Approximate distinct counts of polled cities and observations, computed from small daily sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from meteolake.operators.keyed import combine
from meteolake.operators.rows import explode_variants
from meteolake.schemas import BIGINT, DATE, schema_of
from meteolake.sources.tables import Table
from meteolake.warehouse.store import Warehouse

# A sketch has 2^15 buckets: at most 32 KB, with a standard error of 0.6 %.
_HLL_LG_CONFIG_K = 15

_SCHEMA = schema_of(
    day=DATE, readings=BIGINT, cities=BinaryType(), observations=BinaryType()
)
_MERGE_AGGREGATES = {
    "readings": F.sum,
    "cities": F.hll_union_agg,
    "observations": F.hll_union_agg,
}


def _build_daily_sketches(facts: DataFrame) -> DataFrame:
    valid_facts = facts.dropna(subset=["city_id", "reading_time", "updated_at"])
    return valid_facts.groupBy(F.col("updated_at").cast("date").alias("day")).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg("city_id", _HLL_LG_CONFIG_K).alias("cities"),
        F.hll_sketch_agg(F.xxhash64("city_id", "reading_time"), _HLL_LG_CONFIG_K).alias(
            "observations"
        ),
    )


class CoverageTable:
    """A table with one row per fetch date: the reading count and HyperLogLog sketches of cities and observations."""

    def __init__(self, warehouse: Warehouse):
        self.facts = warehouse.facts
        self.table = Table(
            warehouse.spark, f"{warehouse.root}/coverage_sketches", _SCHEMA
        )

    def refresh(self) -> None:
        """Merge the facts appended since the last refresh into the daily sketches."""
        if changes := self.facts.news_for(self.table):
            daily_sketches = _build_daily_sketches(changes.rows)
            if not changes.whole:
                daily_sketches = combine(
                    daily_sketches.unionByName(self.table.read()),
                    ["day"],
                    _MERGE_AGGREGATES,
                )
            self.table.replace(daily_sketches, changes.progress)

    def read(self) -> DataFrame:
        """Return daily, weekly and overall reading counts and distinct city and observation estimates, without scanning facts."""
        periods = {
            "day": F.col("day"),
            "week": F.date_sub("day", F.weekday("day")),
            "all": F.lit(None).cast("date"),
        }
        per_level = explode_variants(
            {"level": F.lit(level), "period": start} for level, start in periods.items()
        )
        merged = combine(
            self.table.read().select("*", per_level),
            ["level", "period"],
            {"day": F.min, **_MERGE_AGGREGATES},
        )
        estimates = [
            F.hll_sketch_estimate(name).alias(name)
            for name in ("cities", "observations")
        ]
        return merged.select(
            "level",
            F.coalesce("period", "day").alias("period_start"),
            "readings",
            *estimates,
        )
