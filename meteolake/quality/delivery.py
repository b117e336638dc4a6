"""Completeness and latency metrics for the replication of polls to the raw table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.times import hour_start, seconds_between
from meteolake.ingest.responses import accepted, validate_responses
from meteolake.operators.balance import lookup_join, materialise_unless_small
from meteolake.operators.numbering import number_rows
from meteolake.operators.rows import explode_variants
from meteolake.schemas import EMITTED_AT, FACT_KEY
from meteolake.sources.scratch import materialise
from meteolake.sync.replication import SYNC_INTERVAL, extract_replicated_keys
from meteolake.warehouse.envelopes import deduplicate_readings


def count_poll_outcomes(responses: DataFrame, raw: DataFrame) -> DataFrame:
    """Count each city's successful polls by outcome: `replicated`, `lost` or `pending`.

    Staging keeps only a city's current document, so an unreplicated poll is lost once a later one is replicated.
    """
    polled_keys = accepted(validate_responses(responses)).select(
        "response_id", "city_id", F.col("fetched_at").alias("updated_at")
    )
    all_keys = polled_keys.unionByName(
        extract_replicated_keys(raw), allowMissingColumns=True
    )
    presence_flags = all_keys.groupBy(FACT_KEY).agg(
        (F.count("response_id") > 0).alias("polled"),
        (F.count(EMITTED_AT) > 0).alias("in_raw"),
    )
    keys = materialise(presence_flags, "keys")

    cursors = (
        keys.filter("in_raw")
        .groupBy("city_id")
        .agg(F.max("updated_at").alias("cursor"))
    )
    polls = lookup_join(
        keys.filter("polled"),
        materialise_unless_small(cursors, "cursors"),
        ["city_id"],
        "left",
    )
    outcome_counts = polls.groupBy("city_id").agg(
        F.count("*").alias("polls"),
        F.count_if("in_raw").alias("replicated"),
        F.count_if(~F.col("in_raw") & (F.col("updated_at") < F.col("cursor"))).alias(
            "lost"
        ),
    )
    return outcome_counts.withColumn(
        "pending", F.col("polls") - F.col("replicated") - F.col("lost")
    )


def lag_by_sync_hour(
    envelopes: DataFrame, sync_interval: timedelta = SYNC_INTERVAL
) -> DataFrame:
    """Compute exact percentiles of fetch-to-raw lag and observation-to-fetch age, in seconds, per sync hour.

    An initial sync can skew most documents into one hour, so this uses a distributed sort rather than Spark's
    `percentile`, which holds all values of a group in one task's memory.
    """
    durations = {
        "lag": seconds_between(F.col("updated_at"), F.col(EMITTED_AT)),
        "age": seconds_between(F.col("reading_time"), F.col("updated_at")),
    }
    latencies = deduplicate_readings(envelopes, [*FACT_KEY, "reading_time"]).select(
        hour_start(F.col(EMITTED_AT)).alias("sync_hour"),
        explode_variants(
            {"kind": F.lit(kind), "seconds": seconds}
            for kind, seconds in durations.items()
        ),
        F.hash(*FACT_KEY).alias("tiebreak"),
    )
    ranked = number_rows(
        latencies.dropna(subset="seconds"),
        ["sync_hour", "kind"],
        ["seconds", "tiebreak"],
    )

    def compute_percentile(kind: str, percent: int) -> Column:
        is_target_rank = F.col("position") == F.ceil(
            F.col("group_size") * percent / 100
        )
        return F.max(F.when((F.col("kind") == kind) & is_target_rank, F.col("seconds")))

    is_lag = F.col("kind") == "lag"
    return ranked.groupBy("sync_hour").agg(
        F.count_if(is_lag).alias("documents"),
        F.count_if(is_lag & (F.col("seconds") > sync_interval.total_seconds())).alias(
            "late"
        ),
        compute_percentile("lag", 50).alias("median_lag"),
        compute_percentile("lag", 95).alias("p95_lag"),
        compute_percentile("lag", 100).alias("max_lag"),
        compute_percentile("age", 50).alias("median_age"),
    )
