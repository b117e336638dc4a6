"""Dashboard panels for historical data: the feed, the trend chart and the readings table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.dashboard.panels import FEED_COLUMNS
from meteolake.operators.numbering import number_rows, number_rows_in_sorted_files
from meteolake.sources.scratch import materialise
from meteolake.warehouse.star import READING_ORDER

# A trend is only shown if the total reading count across all cities exceeds this threshold.
TREND_COUNT_THRESHOLD = 3

# Columns of the readings table, mapped to their display names.
DISPLAY_NAMES = {
    "reading_time": "Time",
    "city_name": "City",
    "temperature": "Temp (°C)",
    "feels_like": "Feels Like",
    "humidity": "Humidity %",
    "pressure": "Pressure hPa",
    "wind_speed": "Wind m/s",
    "visibility": "Visibility m",
    "cloud_coverage": "Cloud %",
    "condition_desc": "Condition",
}


def _newest_first() -> list[Column]:
    return [F.desc_nulls_last(name) for name in READING_ORDER]


def feed(readings: DataFrame) -> DataFrame:
    """Return all readings with location and condition details, and a newest-first `position` per city name."""
    numbered = number_rows(
        readings.select("reading_id", "city_id", *FEED_COLUMNS),
        ["city_name"],
        _newest_first(),
    )
    return numbered.select("reading_id", "position", *FEED_COLUMNS)


def build_temperature_trend(readings: DataFrame) -> DataFrame:
    """Return temperatures with an oldest-first `position` per city name, or no rows if there are too few readings."""
    oldest_first = [F.asc_nulls_last(name) for name in READING_ORDER]
    points = readings.select("city_name", "temperature", *READING_ORDER)
    sorted_points = materialise(points.orderBy("city_name", *oldest_first), "sorted")
    has_enough_rows = (
        len(sorted_points.take(TREND_COUNT_THRESHOLD + 1)) > TREND_COUNT_THRESHOLD
    )
    numbered = number_rows_in_sorted_files(sorted_points, ["city_name"]).filter(
        F.lit(has_enough_rows)
    )
    return numbered.select(
        "reading_id", "city_name", "position", "reading_time", "temperature"
    )


def build_downsampled_trend(readings: DataFrame) -> DataFrame:
    """Downsample to the first, last, min and max reading per city name and UTC day, preserving a line chart's shape."""
    points = readings.select(
        "city_name", "reading_time", "reading_id", "temperature"
    ).dropna()
    point = F.struct("reading_time", "reading_id", "temperature").alias("point")
    agg_exprs = {
        "is_first": F.min(point),
        "is_last": F.max(point),
        "is_min": F.min(F.struct("temperature", point))["point"],
        "is_max": F.min(F.struct(-F.col("temperature"), point))["point"],
    }
    daily_groups = points.groupBy("city_name", F.col("reading_time").cast("date"))
    daily_points = daily_groups.agg(
        *[expr.alias(flag) for flag, expr in agg_exprs.items()]
    )
    downsampled = daily_points.withColumn(
        "point", F.explode(F.array_distinct(F.array(*agg_exprs)))
    )
    flag_cols = [
        (F.col(flag)["reading_id"] == F.col("point.reading_id")).alias(flag)
        for flag in agg_exprs
    ]
    return downsampled.select(
        "point.reading_id",
        "city_name",
        "point.reading_time",
        "point.temperature",
        *flag_cols,
    )


def build_display_table(readings: DataFrame) -> DataFrame:
    """Sort readings newest first and apply display names. Reading the output files in name order preserves the sort."""
    return readings.orderBy(_newest_first()).select(
        [F.col(name).alias(label) for name, label in DISPLAY_NAMES.items()]
    )


def add_row_positions(stored_table: DataFrame) -> DataFrame:
    """Add a file-order `position` to the written output of `build_display_table` and restore the original column names."""
    renamed_cols = [
        F.col(f"`{label}`").alias(name) for name, label in DISPLAY_NAMES.items()
    ]
    return number_rows_in_sorted_files(stored_table).select("position", *renamed_cols)
