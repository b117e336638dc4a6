"""Weather condition transitions and city attribute history."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.keyed import max_row_per_key
from meteolake.operators.numbering import number_rows
from meteolake.operators.sequences import runs, with_next_row
from meteolake.schemas import DIM_CITY, ENVELOPE_ID, FACT_KEY
from meteolake.timeseries.observations import MAX_OBSERVATION_GAP, observations
from meteolake.warehouse.star import StarSchema

# Unlike observation times, fetch times can be microseconds apart, so they are partitioned into small time buckets.
_POLL_BLOCK = timedelta(minutes=10)


def transitions(
    star: StarSchema, max_gap: timedelta = MAX_OBSERVATION_GAP
) -> DataFrame:
    """Compute condition transition counts and probabilities per country from each city's consecutive observations."""
    enriched = star.with_condition(
        star.with_city(observations(star.facts, ["condition_id"]))
    )
    valid_observations = enriched.dropna(subset=["country", "condition_main"])
    with_next = with_next_row(
        valid_observations,
        ["city_id", "country"],
        "reading_time",
        ["condition_main"],
        max_gap,
    )
    counts = (
        with_next.filter(F.col("next").isNotNull())
        .groupBy(
            "country",
            F.col("condition_main").alias("from_main"),
            F.col("next.condition_main").alias("to_main"),
        )
        .agg(F.count("*").alias("transitions"))
    )
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("country", "from_main")
    )
    return counts.withColumn("probability", F.col("transitions") / total_outgoing)


def build_attribute_history(envelopes: DataFrame) -> DataFrame:
    """Build SCD Type 2 city history from valid envelopes. A version is valid from its first poll until the next starts."""
    polls = max_row_per_key(
        envelopes.select(*DIM_CITY.names, "updated_at", ENVELOPE_ID),
        FACT_KEY,
        [ENVELOPE_ID],
    )
    versions = runs(
        polls,
        ["city_id"],
        "updated_at",
        F.struct(DIM_CITY.names[1:]),
        block=_POLL_BLOCK,
    )
    return number_rows(versions, ["city_id"], ["first_time"]).select(
        "city_id",
        F.col("position").cast("int").alias("version"),
        "state.*",
        F.col("first_time").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        F.col("rows").alias("polls"),
    )
