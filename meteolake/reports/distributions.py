"""Distribution reports for wind direction and measure percentiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.rows import explode_variants
from meteolake.rules import ALERT_MEASURES, DEFAULT_THRESHOLDS, Thresholds

COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def wind_by_direction(
    facts: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate wind statistics by city and compass sector, excluding calm readings and invalid bearings."""
    valid = facts.filter(
        F.col("city_id").isNotNull()
        & F.col("wind_deg").between(0, 360)
        & (F.col("wind_speed") > 0)
    )
    sector_index = F.round(F.col("wind_deg") / (360 / len(COMPASS_SECTORS))).cast(
        "int"
    ) % len(COMPASS_SECTORS)
    sectors = valid.groupBy(
        "city_id", F.get(F.lit(list(COMPASS_SECTORS)), sector_index).alias("sector")
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(thresholds.breached("wind_speed")).alias("high_wind"),
        F.avg("wind_speed").alias("avg_wind"),
        F.max("wind_gust").alias("max_gust"),
    )
    share = F.col("readings") / F.sum("readings").over(Window.partitionBy("city_id"))
    return sectors.select(
        "city_id",
        "sector",
        "readings",
        share.alias("share"),
        "high_wind",
        "avg_wind",
        "max_gust",
    )


def estimate_measure_percentiles(
    readings: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate quantiles of each alert measure per city name using mergeable, bounded-size sketches.

    Each estimate is an observed value whose rank error is at most `relative_error` times the number of values.
    """
    quantiles = list(QUANTILES.values())
    accuracy = round(1 / relative_error)
    sketches = [
        F.struct(
            F.count(measure).alias("value_count"),
            F.percentile_approx(
                F.col(measure).cast("double"), quantiles, accuracy
            ).alias("at"),
        ).alias(measure)
        for measure in ALERT_MEASURES
    ]
    per_city = (
        readings.filter(F.col("city_name").isNotNull())
        .groupBy("city_name")
        .agg(*sketches)
    )
    per_measure = explode_variants(
        {"measure": F.lit(measure), "sketch": F.col(measure)}
        for measure in ALERT_MEASURES
    )
    quantile_columns = [
        F.col("sketch.at")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    unpivoted = per_city.select("city_name", per_measure).filter(
        F.col("sketch.value_count") > 0
    )
    return unpivoted.select(
        "city_name", "measure", "sketch.value_count", *quantile_columns
    )
