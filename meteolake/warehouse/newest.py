"""Compute the latest non-null value of each column for each city name.

This differs from taking the latest row. A null in the latest reading falls back to an older reading, so one result
row can combine values from several readings, and from different cities that share a name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.keyed import max_row_per_key
from meteolake.warehouse.star import READING_ORDER


def get_latest_candidates(
    readings: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("city_name",)
) -> DataFrame:
    """Return the candidates for latest non-null values: the latest reading per `keys` and null pattern in `columns`.

    This reduces any history to a few flat rows per key in a single pass. `rows` holds the size of each row's group.
    """
    null_mask = sum(
        F.col(name).isNull().cast("long") * 2**bit for bit, name in enumerate(columns)
    ).alias("_nulls")
    with_null_mask = readings.select(
        *dict.fromkeys([*keys, *READING_ORDER, *columns]), null_mask
    )
    order_by = [name for name in READING_ORDER if name not in keys]
    return max_row_per_key(
        with_null_mask, [*keys, "_nulls"], order_by, rows=F.count("*")
    ).drop("_nulls")


def get_latest_from_candidates(
    candidates: DataFrame,
    columns: Sequence[str],
    *extra_keys: str,
    by: str = "city_name"
) -> DataFrame:
    """Return each column's latest non-null `value` per group, in a struct with its `READING_ORDER` as `source`.

    The structs sort by recency, so partial aggregates can be merged with `max`.
    """
    source = F.struct(*READING_ORDER).alias("source")
    aggregates = [
        F.max(
            F.when(
                F.col(name).isNotNull(), F.struct(source, F.col(name).alias("value"))
            )
        ).alias(name)
        for name in columns
    ]
    return (
        candidates.filter(F.col(by).isNotNull())
        .groupBy(*extra_keys, by)
        .agg(*aggregates)
    )


def get_latest_non_null(
    readings: DataFrame, columns: Sequence[str], by: str = "city_name"
) -> DataFrame:
    """Apply `get_latest_from_candidates` to a full history of readings in a single scan."""
    return get_latest_from_candidates(
        get_latest_candidates(readings, columns, [by]), columns, by=by
    )


def drop_sources(latest: DataFrame, by: str = "city_name") -> DataFrame:
    """Replace each struct column with its `value` field, dropping `source`."""
    return latest.withColumns(
        {name: F.col(name)["value"] for name in latest.columns if name != by}
    )


def get_current_values(
    readings: DataFrame, columns: Sequence[str], by: str = "city_name"
) -> DataFrame:
    """Return each column's latest non-null value per city name. Pass `by="city_id"` to separate same-named cities."""
    return drop_sources(get_latest_non_null(readings, columns, by), by)
