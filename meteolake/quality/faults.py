"""Sensor fault detection based on each city's own readings. Reports and alerts do not filter out faulty values."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.operators.rows import explode_variants
from meteolake.operators.sequences import runs
from meteolake.rules import ALERT_MEASURES, DEFAULT_THRESHOLDS, Thresholds
from meteolake.timeseries.observations import observations

# Physically plausible range per measure. Values outside it are faults, e.g. kelvins, humidity 255 or wind speed -1.
PLAUSIBLE_RANGES = {
    "temperature": (-90, 60),
    "humidity": (0, 100),
    "pressure": (850, 1100),
    "wind_speed": (0, 120),
    "visibility": (0, 100_000),
    "cloud_coverage": (0, 100),
}


def null_if_implausible(measure: str) -> Column:
    """Return the measure column with out-of-range values replaced by null."""
    return F.when(F.col(measure).between(*PLAUSIBLE_RANGES[measure]), F.col(measure))


def count_out_of_range(
    facts: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count out-of-range readings per city and measure, and those that also breach a threshold (`false_alarms`)."""
    per_measure = explode_variants(
        {
            "measure": F.lit(measure),
            "value": F.when(
                null_if_implausible(measure).isNull(), F.col(measure).cast("double")
            ),
            "alarm": (
                thresholds.breached(measure)
                if measure in ALERT_MEASURES
                else F.lit(False)
            ),
        }
        for measure in PLAUSIBLE_RANGES
    )
    faults = facts.select("city_id", "updated_at", per_measure).dropna(
        subset=["city_id", "value"]
    )
    return faults.groupBy("city_id", "measure").agg(
        F.count("*").alias("readings"),
        F.count_if("alarm").alias("false_alarms"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.max("updated_at").alias("last_fetched"),
    )


def find_stuck_sensor_runs(
    facts: DataFrame,
    min_observations: int = 12,
    min_duration: timedelta = timedelta(hours=12),
) -> DataFrame:
    """Find each city's runs of constant temperature that span at least `min_observations` and `min_duration`."""
    temperatures = observations(facts, ["temperature"]).dropna(subset="temperature")
    constant_runs = runs(
        temperatures, ["city_id"], "reading_time", F.col("temperature")
    )
    is_stuck = (F.col("rows") >= min_observations) & (
        F.col("last_time") - F.col("first_time") >= min_duration
    )
    return constant_runs.filter(is_stuck).select(
        "city_id",
        F.col("state").alias("temperature"),
        F.col("first_time").alias("stuck_from"),
        F.col("last_time").alias("stuck_until"),
        F.col("next_time").alias("recovered_at"),
        F.col("rows").alias("observations"),
    )
