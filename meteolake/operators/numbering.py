"""Gapless row numbers within groups of any size, or over a whole table.

`row_number()` sorts each group in one task. Here the rows are range-partitioned into sorted files instead, so a large
group spans many tasks. A row's number is then its index in its file plus its group's row count in earlier files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.balance import broadcast_if_small, materialise_unless_small
from meteolake.sources.scratch import materialise

# Spark part file names contain the task's partition id and a per-task file counter.
_PART_FILE_PATTERN = r"^part-(\d+)-.*[-.]c(\d+)\."


def file_sort_keys(file_name: Column) -> list[Column]:
    """Return sort keys that put the part files of a single write in row order."""
    return [
        F.regexp_extract(file_name, _PART_FILE_PATTERN, group_index).cast("long")
        for group_index in (1, 2)
    ]


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, and `group_size`. Null is a valid group key.

    Rows that tie on `order_by` stay in one partition, so it should end with a nearly unique column.
    """
    return number_rows_in_sorted_files(
        materialise(df.orderBy(*group_cols, *order_by), "sorted"), group_cols
    )


def number_rows_in_sorted_files(
    sorted_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Like `number_rows`, for a Parquet folder produced by a single write of rows sorted by `group_cols` first."""
    rows = sorted_df.select(
        "*",
        F.struct(F.col("_metadata.file_name").alias("_file"), *group_cols).alias(
            "_slice"
        ),
        F.col("_metadata.row_index").alias("_index"),
    )
    slice_stats = rows.groupBy("_slice").agg(
        F.count("*").alias("rows"), F.max("_index").alias("last_index")
    )

    # These windows process only one row per file in each group.
    group_window = Window.partitionBy([F.col("_slice")[name] for name in group_cols])
    offsets = slice_stats.select(
        "_slice",
        (
            F.sum("rows").over(
                group_window.orderBy(*file_sort_keys(F.col("_slice._file")))
            )
            - F.col("last_index")
        ).alias("_offset"),
        F.sum("rows").over(group_window).alias("group_size"),
    )
    with_offsets = rows.join(
        broadcast_if_small(materialise_unless_small(offsets, "offsets")), "_slice"
    )
    return with_offsets.withColumn("position", F.col("_index") + F.col("_offset")).drop(
        "_slice", "_index", "_offset"
    )
