"""Row-level transformations that require no shuffle."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named_struct(columns: Mapping[str, Column]) -> Column:
    """Build a struct from a mapping of field names to columns."""
    return F.struct([column.alias(name) for name, column in columns.items()])


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per variant. All variants must have the same column names."""
    return F.inline(F.array([named_struct(columns) for columns in variants]))


def add_optimiser_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, ensuring that every column is evaluated exactly once.

    Catalyst inlines a projected expression into each filter that references it, which can parse one document a dozen
    times, and fuses adjacent operators into methods too large for the JVM to compile. A generator blocks both.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns. Spark orders NaN above every number, so it would breach thresholds."""
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.replace(float("nan"), None, double_cols)
