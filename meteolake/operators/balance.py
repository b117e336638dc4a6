"""Broadcast, repartitioning and salting strategies chosen by data size and key skew."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.operators.frames import unused_column_name
from meteolake.sources.scratch import materialise

# Broadcast threshold, measured as compressed Parquet. The in-memory size is several times larger.
BROADCAST_BYTES = 32 * 2**20
# Join keys are hashed into KEY_SLOTS slots. All keys in a slot are salted if any of them exceeds ROWS_PER_TASK rows.
ROWS_PER_TASK = 2_000_000
KEY_SLOTS = 2**18

# Below the minimum, a task is not worth its overhead. Above the per-core threshold, Spark splits the input itself.
_MIN_BYTES_PER_TASK = 64 * 2**10
_LARGE_INPUT_BYTES_PER_CORE = 16 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which is the file size for a stored table and pessimistic after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the broadcast threshold."""
    return estimate_size_bytes(df) <= BROADCAST_BYTES


def materialise_unless_small(df: DataFrame, label: str) -> DataFrame:
    """Materialise a derived DataFrame to get an accurate size, unless its estimate already allows a broadcast."""
    return df if is_broadcastable(df) else materialise(df, label)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough. Otherwise the join falls back to a shuffle."""
    return F.broadcast(df) if is_broadcastable(df) else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across the cores before expensive per-row work. A large input is never shuffled.

    Documents compress so well that a file too small for Spark to split can take one core a long time to parse.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        size_bytes < num_cores * _LARGE_INPUT_BYTES_PER_CORE
        and len(df.inputFiles()) < num_partitions
    ):
        return df.repartition(num_partitions)
    return df


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table that has few rows per key. Supports `inner`, `left`, `left_semi` and `left_anti`.

    A small lookup table is broadcast. Otherwise the join shuffles, and keys with more than `ROWS_PER_TASK` rows are
    salted: their rows are spread over as many salt values as needed, and their lookup rows are replicated for each.
    """
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)

    salt_col = unused_column_name("salt", rows, lookup)
    tasks_col = unused_column_name("tasks", rows, lookup)
    add_salt_count = _build_salt_count_adder(
        rows, keys, tasks_col, unused_column_name("slot", rows, lookup)
    )
    salted = (
        add_salt_count(rows)
        .withColumn(salt_col, F.pmod(_row_hash(rows), tasks_col))
        .drop(tasks_col)
    )
    replicated = (
        add_salt_count(lookup)
        .withColumn(salt_col, F.explode(F.sequence(F.lit(0), F.col(tasks_col) - 1)))
        .drop(tasks_col)
    )
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def _row_hash(rows: DataFrame) -> Column:
    """Hash each row's values and partition id. Unlike a random salt, the result is deterministic across task retries.

    Maps and variants are excluded because they cannot be hashed, and floating-point columns because their summation
    order may change on a retry.
    """
    stable_cols = [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if not re.search(r"\b(map|variant|double|float)\b(?!:)", dtype)
    ]
    return F.xxhash64(F.spark_partition_id(), *stable_cols)


def _build_salt_count_adder(
    rows: DataFrame, keys: Sequence[str], tasks: str, slot_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds each key's salt count to either side of a join, in the column named by `tasks`.

    Computing the counts takes one pass over the key columns of `rows`. They are broadcast per hash slot, not per key,
    which bounds the broadcast size regardless of the number of hot keys.
    """
    # Equal keys only hash to the same value if they have the same type on both sides.
    schema = rows.schema.toNullable()
    key_slot = F.pmod(
        F.xxhash64(*[F.col(key).try_cast(schema[key].dataType) for key in keys]),
        KEY_SLOTS,
    )
    hot_keys = (
        rows.groupBy(*keys)
        .agg(F.ceil(F.count("*") / ROWS_PER_TASK).alias(tasks))
        .filter(F.col(tasks) > 1)
    )
    hot_slots = materialise(
        hot_keys.groupBy(key_slot.alias(slot_col)).agg(F.max(tasks).alias(tasks)),
        "hot-keys",
    )
    return (
        lambda df: df.join(F.broadcast(hot_slots), key_slot == F.col(slot_col), "left")
        .drop(slot_col)
        .fillna({tasks: 1})
    )
