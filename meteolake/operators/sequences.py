"""Time series operators that never process a whole series in a single task.

Each series is partitioned into time blocks that are processed independently; each operator handles block boundaries
in its own way. Timestamps must be non-null and unique within a series.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.times import DAY, period_number
from meteolake.operators.keyed import Combiner, combine
from meteolake.operators.rows import explode_variants

_LOOKAHEADS_PER_BLOCK = 4


def with_next_row(
    series: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    max_gap: timedelta,
) -> DataFrame:
    """Select the key, time and value columns, plus `next`: the next row's time and values, if within `max_gap`.

    Rows at the start of a block are replicated to the previous block, whose last row may need them.
    """
    block = _LOOKAHEADS_PER_BLOCK * max_gap
    row_block = period_number(F.col(time_col), block)
    lookback_block = period_number(F.col(time_col) - max_gap, block)
    replicated = series.select(
        *keys,
        time_col,
        *value_cols,
        F.explode(F.sequence(lookback_block, row_block)).alias("_block"),
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    with_next = replicated.withColumn(
        "next", F.lead(F.struct(time_col, *value_cols)).over(block_window)
    )
    is_within_gap = F.col("next")[time_col] - F.col(time_col) <= max_gap
    return (
        with_next.filter(F.col("_block") == row_block)
        .withColumn("next", F.when(is_within_gap, F.col("next")))
        .drop("_block")
    )


def runs(
    series: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state: Column,
    aggregations: Mapping[str, Combiner] | None = None,
    block: timedelta = DAY,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same `state` (gaps and islands).

    The result has `keys`, `state`, `first_time`, `last_time`, `next_time` (the start of the next run, if any), `rows`,
    and each column in `aggregations` reduced by its function, which must also merge partial results, like `F.max`.
    Only the first and last run of each block go through a window over the whole series.
    """
    aggregations = aggregations or {}
    partial_runs = series.select(
        *keys,
        *aggregations,
        period_number(F.col(time_col), block).alias("_block"),
        state.alias("state"),
        F.col(time_col).alias("first_time"),
        F.col(time_col).alias("last_time"),
        F.lit(None).cast("timestamp_ntz").alias("next_time"),
        F.lit(1).alias("rows"),
    )
    block_runs = _merge_adjacent_runs(partial_runs, keys, aggregations)
    # Move boundary runs to a shared null block so they can merge across blocks. Interior runs are already complete.
    is_interior = (F.col("_run") > 1) & F.col("next_time").isNotNull()
    regrouped = block_runs.withColumn("_block", F.when(is_interior, F.col("_block")))
    return _merge_adjacent_runs(regrouped, keys, aggregations).drop("_block", "_run")


def _merge_adjacent_runs(
    partial_runs: DataFrame, keys: Sequence[str], aggregations: Mapping[str, Combiner]
) -> DataFrame:
    """Merge each partial run into the previous one if that has the same state and is not known to have ended."""
    block_window = Window.partitionBy(*keys, "_block").orderBy("first_time")
    previous = F.lag(F.struct("state", "next_time")).over(block_window)
    is_continuation = (
        previous.isNotNull()
        & previous["next_time"].isNull()
        & previous["state"].eqNullSafe(F.col("state"))
    )
    numbered = partial_runs.withColumn("_starts", ~is_continuation).withColumn(
        "_run", F.count_if("_starts").over(block_window)
    )
    combiners = {
        "first_time": F.min,
        "last_time": F.max,
        "next_time": F.max,
        "rows": F.sum,
        **aggregations,
    }
    merged = combine(numbered, [*keys, "_block", "_run", "state"], combiners)
    return merged.withColumn(
        "next_time", F.coalesce("next_time", F.lead("first_time").over(block_window))
    )


def compute_rolling_stats(
    series: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    window_size: timedelta,
) -> DataFrame:
    """Select the given columns, plus `window_count`, `window_mean` and `window_std` over `[time - window_size, time)`.

    Spark recomputes a sliding frame for every row, which is quadratic for a dense series. With blocks the size of the
    window, each window is a suffix of the previous block plus a prefix of the current one. Both are expanding frames,
    one backwards and one forwards, and pooling their moments avoids the catastrophic cancellation of subtracting sums.
    """
    replicated = series.select(
        *keys,
        time_col,
        value_col,
        explode_variants(
            [
                {"_own": F.lit(True), "_at": F.col(time_col)},
                {"_own": F.lit(False), "_at": F.col(time_col) + window_size},
            ]
        ),
    )
    block_window = Window.partitionBy(*keys, "_block")
    head_window = block_window.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    tail_window = block_window.orderBy(F.desc("_at"), "_own").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def compute_moments(condition: Column, window) -> Column:
        values = F.when(condition, F.col(value_col))
        return F.struct(
            F.count(values).over(window).alias("count"),
            F.coalesce(F.avg(values).over(window), F.lit(0.0)).alias("mean"),
            F.coalesce(F.var_pop(values).over(window), F.lit(0.0)).alias("variance"),
        )

    with_moments = replicated.withColumn(
        "_block", period_number(F.col("_at"), window_size)
    ).withColumns(
        {
            "_head": compute_moments(F.col("_own"), head_window),
            "_tail": compute_moments(~F.col("_own"), tail_window),
        }
    )
    head, tail = F.col("_head"), F.col("_tail")
    count = head["count"] + tail["count"]
    sum_squares_within = (
        head["count"] * head["variance"] + tail["count"] * tail["variance"]
    )
    sum_squares_between = (
        (head["mean"] - tail["mean"]) ** 2 * head["count"] * tail["count"] / count
    )
    return with_moments.filter("_own").select(
        *keys,
        time_col,
        value_col,
        count.alias("window_count"),
        F.try_divide(
            head["count"] * head["mean"] + tail["count"] * tail["mean"], count
        ).alias("window_mean"),
        F.when(
            count > 1, F.sqrt((sum_squares_within + sum_squares_between) / (count - 1))
        ).alias("window_std"),
    )
