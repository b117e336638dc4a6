"""Helpers for empty DataFrames, temporary column names and small summaries of large DataFrames."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser knows is empty."""
    return (
        spark.range(0)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def unused_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def count_rows(**dfs: DataFrame) -> DataFrame:
    """Return a single row with each DataFrame's row count, in a column named after its keyword argument."""
    counts = {name: df.agg(F.count("*").alias(name)) for name, df in dfs.items()}
    first, *others = counts
    return counts[first].select(
        "*", *[counts[name].scalar().alias(name) for name in others]
    )


def collect_distinct_dates(df: DataFrame, time_col: str) -> list[date]:
    """Collect a column's distinct non-null dates, sorted. The result is bounded by date range, not row count."""
    dates = df.select(F.col(time_col).cast("date")).dropna().distinct()
    return sorted(day for (day,) in dates.collect())
