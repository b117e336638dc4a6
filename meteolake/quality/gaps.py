"""Polling outage detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.times import period_number, seconds_between

GAP_LIMIT = timedelta(hours=6)


def find_polling_gaps(
    facts: DataFrame, cities: DataFrame, max_gap: timedelta = GAP_LIMIT
) -> DataFrame:
    """Find polling gaps longer than `max_gap` for each known city, classified by `kind`.

    An `outage` is a gap between two polls. A `stale` gap runs from a city's last poll to the latest poll of any city.
    A city with no polls is reported as `never`, with null timestamps.
    """
    polls = facts.filter(F.col("updated_at").isNotNull())
    latest_poll_time = polls.agg(F.max("updated_at")).scalar()
    # A gap longer than `max_gap` cannot fit in one bucket, so only each bucket's first and last polls need sorting.
    buckets = polls.groupBy("city_id", period_number(F.col("updated_at"), max_gap)).agg(
        F.min("updated_at").alias("first_poll"), F.max("updated_at").alias("gap_start")
    )
    next_poll = F.lead("first_poll").over(
        Window.partitionBy("city_id").orderBy("first_poll")
    )
    city_buckets = cities.select("city_id").join(
        buckets.withColumn("next_poll", next_poll), "city_id", "left"
    )

    start = F.col("gap_start")
    end = F.when(start.isNotNull(), F.coalesce("next_poll", latest_poll_time))
    kind = (
        F.when(start.isNull(), "never")
        .when(F.col("next_poll").isNull(), "stale")
        .otherwise("outage")
    )
    gaps = city_buckets.select(
        "city_id", kind.alias("kind"), start, end.alias("gap_end")
    ).withColumn("gap_seconds", seconds_between(start, F.col("gap_end")))
    return gaps.filter(start.isNull() | (F.col("gap_end") - start > max_gap))
