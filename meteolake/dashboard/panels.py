"""Dashboard panels for current conditions, with one row per city name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.labels import celsius, kilometres, title_case, utc_minute
from meteolake.rules import DEFAULT_THRESHOLDS, STATUS_MEASURES, Thresholds

FEED_COLUMNS = [
    "reading_time",
    "updated_at",
    "city_name",
    "country",
    "latitude",
    "longitude",
    "condition_main",
    "condition_desc",
    "icon",
    "temperature",
    "feels_like",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_deg",
    "wind_gust",
    "visibility",
    "cloud_coverage",
]

CURRENT_COLUMNS = [name for name in FEED_COLUMNS if name != "city_name"]


def status(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return `red` if the temperature or wind threshold is breached, otherwise `green`."""
    return (
        F.when(thresholds.any_breached(STATUS_MEASURES), "red")
        .otherwise("green")
        .alias("status")
    )


def cards(current: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Build each city's status card, with labels formatted for display."""
    return current.select(
        "city_name",
        status(thresholds),
        "country",
        celsius(F.col("temperature")).alias("temperature_label"),
        celsius(F.col("feels_like")).alias("feels_like_label"),
        title_case(F.col("condition_desc")).alias("condition_label"),
        "humidity",
        "wind_speed",
        kilometres(F.col("visibility")).alias("visibility_label"),
        "cloud_coverage",
        utc_minute(F.col("reading_time")).alias("updated_label"),
    )


def build_comparison_data(
    current: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the data for two charts: temperature against its threshold, and humidity with wind speed."""
    label = celsius(F.col("temperature")).alias("label")
    threshold = F.lit(float(thresholds.temperature)).alias("threshold")
    return current.select(
        "city_name", "temperature", label, threshold, "humidity", "wind_speed"
    )


def shares(current: DataFrame) -> DataFrame:
    """Compute each city's percentage of the temperature total, excluding negative values, which a pie chart cannot show.

    `current` is scanned twice, so it should be materialised.
    """
    non_negative = current.filter(F.col("temperature") >= 0).select(
        "city_name", "temperature", "condition_desc"
    )
    total = non_negative.agg(F.sum("temperature")).scalar()
    return non_negative.withColumn(
        "share_pct", F.try_divide(100 * F.col("temperature"), total)
    )
