"""Checks for the key and referential integrity constraints that the warehouse relies on but Parquet does not enforce."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.operators.balance import lookup_join
from meteolake.operators.keyed import max_row_per_key, min_row_per_key
from meteolake.operators.rows import nan_to_null
from meteolake.schemas import FACT_KEY, READING_COLUMNS
from meteolake.sources.scratch import materialise
from meteolake.warehouse.envelopes import EMIT_ORDER
from meteolake.warehouse.star import StarSchema


def _count_violations(df: DataFrame, **checks: Column) -> DataFrame:
    """Return one row per check with the sum of its per-row violation counts."""
    totals = [
        F.coalesce(F.sum(violations.cast("long")), F.lit(0)).alias(name)
        for name, violations in checks.items()
    ]
    return df.agg(*totals).unpivot([], None, "check_name", "violations")


def audit_integrity(star: StarSchema) -> DataFrame:
    """Run nine independent integrity checks and return the number of `violations` for each."""
    has_invalid_time = F.col("reading_time").isNull() | (
        F.col("reading_time") > F.col("updated_at")
    )
    foreign_key_counts = star.facts.groupBy("city_id", "condition_id").agg(
        F.count("*").alias("count"),
        F.count_if(F.col("city_id").isNull() | F.col("updated_at").isNull()).alias(
            "keyless"
        ),
        F.count_if(has_invalid_time).alias("untimely"),
    )
    resolved = foreign_key_counts = materialise(foreign_key_counts, "references")
    for key, dimension in (("city_id", star.cities), ("condition_id", star.conditions)):
        resolved = lookup_join(
            resolved,
            dimension.select(key, F.lit(True).alias(f"{key}_known")),
            [key],
            "left",
        )

    def count_rows_where(condition: Column) -> Column:
        return F.when(condition, F.col("count"))

    def count_orphaned_rows(key: str) -> Column:
        return count_rows_where(F.col(key).isNotNull() & F.col(f"{key}_known").isNull())

    distinct_readings = (
        nan_to_null(star.facts).dropna(subset=FACT_KEY).groupBy(READING_COLUMNS).count()
    )
    key_counts = distinct_readings.groupBy(FACT_KEY).agg(
        F.sum("count").alias("count"), F.count("*").alias("variants")
    )
    name_counts = star.cities.dropna(subset="city_name").groupBy("city_name").count()
    results = [
        _count_violations(
            resolved,
            null_key=F.col("keyless"),
            bad_reading_time=F.col("untimely"),
            unknown_city=count_orphaned_rows("city_id"),
            no_condition=count_rows_where(F.col("condition_id").isNull()),
            unknown_condition=count_orphaned_rows("condition_id"),
        ),
        _count_violations(
            key_counts,
            repeated_key=F.col("count") - 1,
            conflicting_key=F.col("variants") > 1,
        ),
        _count_violations(
            star.cities.join(foreign_key_counts, "city_id", "left_anti"),
            unused_city=F.lit(1),
        ),
        _count_violations(
            name_counts, shared_name=count_rows_where(F.col("count") > 1)
        ),
    ]
    return reduce(DataFrame.unionByName, results)


def reconcile(envelopes: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the keys found only in valid envelopes, only in the facts, or in both, per city and fetch date.

    A key in both is `same` if its latest envelope and first fact (by id) match on every value, otherwise `differing`.
    """
    values = F.struct([name for name in READING_COLUMNS if name not in FACT_KEY])
    latest_envelopes = max_row_per_key(
        envelopes.select(*FACT_KEY, *EMIT_ORDER, values.alias("sent")),
        FACT_KEY,
        EMIT_ORDER,
    )
    keyed_facts = (
        nan_to_null(facts)
        .dropna(subset=FACT_KEY)
        .select(*FACT_KEY, "reading_id", values.alias("stored"))
    )
    joined = latest_envelopes.join(
        min_row_per_key(keyed_facts, FACT_KEY, ["reading_id"]), FACT_KEY, "full"
    )
    return joined.groupBy(
        "city_id", F.col("updated_at").cast("date").alias("update_date")
    ).agg(
        F.count_if(F.col("stored").isNull()).alias("only_raw"),
        F.count_if(F.col("sent").isNull()).alias("only_fact"),
        F.count_if(F.col("sent") == F.col("stored")).alias("same"),
        F.count_if(F.col("sent") != F.col("stored")).alias("differing"),
    )
