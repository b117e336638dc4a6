"""Reductions to one row per key.

All are aggregates, so each task partially aggregates its rows before the shuffle, and a hot key shuffles no more data
than any other key. In `order_by` columns, null sorts below every value.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An aggregate function that can also merge its own partial results, such as `F.sum` or `F.max`.
Combiner = Callable[[str], Column]


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    selected = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_picked"), *agg_exprs
    )
    return selected.select(*keys, "_picked.*", *aggregates).select(
        *df.columns, *aggregates
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the full row with the maximum `order_by` for each key, plus any `aggregates` over all the key's rows."""
    return _select_row_per_key(df, keys, order_by, F.max, aggregates)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the full row with the minimum `order_by` for each key, plus any `aggregates` over all the key's rows."""
    return _select_row_per_key(df, keys, order_by, F.min, aggregates)


def combine(
    parts: DataFrame, keys: Sequence[str], combiners: Mapping[str, Combiner]
) -> DataFrame:
    """Merge partial aggregates into one row per key, applying each column's combiner and preserving its name."""
    return parts.groupBy(*keys).agg(
        *[combiner(name).alias(name) for name, combiner in combiners.items()]
    )
