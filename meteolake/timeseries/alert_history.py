"""Historical alert analysis: when thresholds were breached, for how long, and which alerts were visible at the time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.dashboard.alerts import open_alerts
from meteolake.functions.times import local_time
from meteolake.operators.balance import lookup_join
from meteolake.operators.rows import explode_variants
from meteolake.operators.sequences import runs
from meteolake.rules import (
    ALERT_MEASURES,
    DEFAULT_THRESHOLDS,
    LOWER_IS_WORSE,
    Thresholds,
    severity,
)
from meteolake.sources.scratch import materialise
from meteolake.timeseries.observations import OBSERVATION_KEY, observations
from meteolake.warehouse.newest import get_latest_from_candidates, get_latest_candidates

_BREACH_COUNT_COLUMNS = {
    "temperature": "hot",
    "wind_speed": "windy",
    "visibility": "low_visibility",
    "humidity": "humid",
}


def risk_by_hour(
    facts: DataFrame, cities: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count each threshold's breaches per city and local hour, with the fraction of observations that breach any."""
    with_timezone = lookup_join(
        observations(facts, ALERT_MEASURES),
        cities.select("city_id", "timezone_offset"),
        ["city_id"],
    )
    local_hour = F.hour(local_time(F.col("reading_time"), F.col("timezone_offset")))
    return with_timezone.groupBy("city_id", local_hour.alias("local_hour")).agg(
        F.count("*").alias("observations"),
        *[
            F.count_if(thresholds.breached(measure)).alias(name)
            for measure, name in _BREACH_COUNT_COLUMNS.items()
        ],
        (F.count_if(thresholds.any_breached(ALERT_MEASURES)) / F.count("*")).alias(
            "risk_share"
        ),
    )


def find_alert_episodes(
    facts: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per run of consecutive breaches for each city and rule, with its peak and the time it cleared.

    An observation with a null measure neither extends nor ends an episode.
    """
    city_day_window = Window.partitionBy("city_id", "day").orderBy("reading_time")
    preceding_window = city_day_window.rowsBetween(Window.unboundedPreceding, -1)

    def null_if_redundant(measure: str) -> Column:
        # Most values are non-breaching and follow another non-breaching value, so they neither extend nor end an episode.
        previous = F.last(measure, ignorenulls=True).over(preceding_window)
        previous_within_threshold = thresholds.breached(measure, previous).eqNullSafe(
            False
        )
        return F.when(
            thresholds.breached(measure) | ~previous_within_threshold, F.col(measure)
        ).alias(measure)

    observed = observations(facts, ALERT_MEASURES).withColumn(
        "day", F.col("reading_time").cast("date")
    )
    relevant_values = observed.select(
        *OBSERVATION_KEY, *map(null_if_redundant, ALERT_MEASURES)
    )
    per_rule = explode_variants(
        {
            "rule": F.lit(measure),
            "severity": severity(measure, F.col(measure)),
            "breach": thresholds.breached(measure),
        }
        for measure in ALERT_MEASURES
    )
    series = relevant_values.select(*OBSERVATION_KEY, per_rule).dropna(
        subset="severity"
    )
    state_runs = runs(
        series,
        ["city_id", "rule"],
        "reading_time",
        F.col("breach"),
        {"severity": F.max},
    )
    return state_runs.filter("state").select(
        "city_id",
        "rule",
        F.col("first_time").alias("started_at"),
        F.col("last_time").alias("last_breach_at"),
        F.col("next_time").alias("cleared_at"),
        F.col("rows").alias("observations"),
        F.when(F.col("rule").isin(*LOWER_IS_WORSE), -F.col("severity"))
        .otherwise(F.col("severity"))
        .alias("peak"),
    )


def get_end_of_day_alerts(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the alerts open as of the midnight ending each polling day, using only the readings fetched by then.

    Readings are reduced to one row per city name and fetch date. A running maximum gives the latest known values at
    the end of each day, and the resulting alerts are forward-filled until the city name's next row.
    """
    dated = readings.withColumn("day", F.col("updated_at").cast("date")).dropna(
        subset="day"
    )
    candidates = materialise(
        get_latest_candidates(dated, ALERT_MEASURES, ["day", "city_name"]),
        "sources-by-day",
    )

    # There is one entry per date, so both the collected array and the broadcast stay small.
    polled_days = candidates.agg(F.sort_array(F.collect_set("day")).alias("days"))
    calendar = F.broadcast(
        polled_days.select(
            F.posexplode("days").alias("number", "day"), F.size("days").alias("end")
        )
    )

    city_window = Window.partitionBy("city_name").orderBy("number")
    snapshots = (
        get_latest_from_candidates(candidates, ALERT_MEASURES, "day")
        .join(calendar, "day")
        .select(
            "city_name",
            F.col("number").alias("since"),
            F.coalesce(F.lead("number").over(city_window), "end").alias("until"),
            *[
                F.max(measure).over(city_window).alias(measure)
                for measure in ALERT_MEASURES
            ],
        )
    )
    daily_alerts = open_alerts(snapshots, thresholds).withColumn(
        "number", F.explode(F.sequence("since", F.col("until") - 1))
    )
    as_of = F.date_add("day", 1).cast("timestamp_ntz").alias("as_of")
    return daily_alerts.join(calendar, "number").select(
        as_of, "city_name", "rule", "value", "reading_time"
    )
