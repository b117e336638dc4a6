"""Replay stored tables through a streaming job to backfill it or test checkpoint recovery."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.operators.balance import repartition_if_small
from meteolake.session import run_concurrently
from meteolake.sources.scratch import scratch_folder
from meteolake.streaming.batches import read_inbox

NUM_DELIVERIES = 3


@dataclass(frozen=True)
class Feed:
    """Rows to replay, with an expression that assigns each row a zero-based delivery index."""

    rows: DataFrame
    delivery: Column


def build_unordered_feed(df: DataFrame, key: str) -> Feed:
    """Hash-partition rows by `key`, so every delivery spans the full time range and most rows arrive late."""
    return Feed(df, F.pmod(F.xxhash64(key), F.lit(NUM_DELIVERIES)))


def build_ordered_feed(df: DataFrame, sort_key: Column) -> Feed:
    """Range-partition rows into similar-sized deliveries by a non-null numeric `sort_key`, keeping ties together."""
    (bounds,) = df.select(
        F.percentile_approx(
            sort_key, [i / NUM_DELIVERIES for i in range(1, NUM_DELIVERIES)]
        )
    ).first()
    return Feed(
        df, sum(((sort_key > bound).cast("int") for bound in bounds or []), F.lit(0))
    )


def replay(job: Callable[..., None], *feeds: Feed) -> None:
    """Write each feed once, partitioned by delivery, then run `job` on streams that expose one more partition per run.

    The job stops after processing the available input, so every run after the first resumes from its checkpoint.
    """
    spark = feeds[0].rows.sparkSession
    feeds_by_path = {scratch_folder(spark, "inbox"): feed for feed in feeds}

    def write_feed(path: str, feed: Feed) -> None:
        repartition_if_small(feed.rows).withColumn(
            "delivery", feed.delivery
        ).write.parquet(path, partitionBy="delivery")

    run_concurrently(
        spark, [partial(write_feed, *entry) for entry in feeds_by_path.items()]
    )
    for index in range(NUM_DELIVERIES):
        job(
            *[
                read_inbox(spark, f"{path}/delivery=[0-{index}]", feed.rows.schema)
                for path, feed in feeds_by_path.items()
            ]
        )
