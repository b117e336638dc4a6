"""The seven standard reports.

They group by city name, so namesakes merge and nameless cities are left out. Every figure skips nulls, and takes
implausible values as they are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.labels import round_half_even
from meteolake.rules import DEFAULT_THRESHOLDS, EXTREME_MEASURES, Thresholds
from meteolake.warehouse.newest import get_current_values
from meteolake.warehouse.star import StarSchema

# The reports that are columns of `city_statistics`.
STATISTICS_REPORTS = {
    "temperature_summary": ("readings", "avg_temp", "min_temp", "max_temp", "std_dev"),
    "wind_analysis": ("avg_wind", "max_wind", "avg_gust"),
    "humidity_pressure": ("avg_humidity", "avg_pressure", "avg_visibility"),
}
LATEST_COLUMNS = [
    "temperature",
    "feels_like",
    "humidity",
    "condition_desc",
    "wind_speed",
    "reading_time",
]


def _statistics_by_name() -> dict[str, Column]:
    return {
        "readings": F.count("temperature"),
        "avg_temp": round_half_even(F.avg("temperature"), 2),
        "min_temp": round_half_even(F.min("temperature"), 2),
        "max_temp": round_half_even(F.max("temperature"), 2),
        "std_dev": round_half_even(F.stddev_samp("temperature"), 2),
        "avg_wind": round_half_even(F.avg("wind_speed"), 2),
        "max_wind": round_half_even(F.max("wind_speed"), 2),
        "avg_gust": round_half_even(F.avg("wind_gust"), 2),
        "avg_humidity": round_half_even(F.avg("humidity"), 1),
        "avg_pressure": round_half_even(F.avg("pressure"), 1),
        "avg_visibility": round_half_even(F.avg("visibility"), 1),
    }


def statistics_columns() -> list[Column]:
    """The aggregates of `city_statistics`."""
    return [figure.alias(name) for name, figure in _statistics_by_name().items()]


def compute_city_statistics(
    readings: DataFrame, by: Sequence[str] = ("city_name",)
) -> DataFrame:
    """Temperature, wind, humidity and pressure statistics in one pass. Group `by` city_id to keep namesakes apart."""
    return readings.dropna(subset=list(by)).groupBy(*by).agg(*statistics_columns())


def select_statistics_report(statistics: DataFrame, report: str) -> DataFrame:
    """One of the `STATISTICS_REPORTS`. The figures of the other two are pruned from the plan."""
    return statistics.select("city_name", *STATISTICS_REPORTS[report])


def build_city_overview(cities: DataFrame) -> DataFrame:
    """Every city with its country and coordinates, whether or not it has readings."""
    return cities.select("city_name", "country", "latitude", "longitude")


def build_condition_breakdown(readings: DataFrame) -> DataFrame:
    """How often each description occurs in each city, with its `position` from the most frequent down.

    If the readings have a column `rows`, each stands for that many.
    """
    rows = F.col("rows") if "rows" in readings.columns else F.lit(1)
    described = readings.select(
        "city_name", F.col("condition_desc").alias("weather_desc"), rows.alias("rows")
    ).dropna()
    counts = described.groupBy("city_name", "weather_desc").agg(
        F.sum("rows").alias("count")
    )
    # The window sees a city's counts, at most one per condition.
    ranking = Window.partitionBy("city_name").orderBy(F.desc("count"), "weather_desc")
    return counts.withColumn("position", F.row_number().over(ranking))


def get_latest_conditions(readings: DataFrame) -> DataFrame:
    """Each city's most recent known temperature, humidity, description and wind."""
    return get_current_values(readings, LATEST_COLUMNS).withColumnRenamed(
        "condition_desc", "weather_desc"
    )


def _filter_extreme_candidates(
    star: StarSchema, thresholds: Thresholds, measures: Sequence[str] = EXTREME_MEASURES
) -> DataFrame:
    # On stored values the condition reaches the scan. It lets NaN through, so callers test the limits again.
    return star.narrowed(thresholds.any_breached(measures)).readings()


def find_extremes(
    star: StarSchema, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """One row per reading and extreme-weather limit that it breaches."""
    readings = _filter_extreme_candidates(star, thresholds)
    events = thresholds.breaches(
        readings, EXTREME_MEASURES, "reading_id", "city_name", "reading_time"
    )
    return events.select("reading_id", "rule", "city_name", "value", "reading_time")


def find_extremes_for_measure(
    star: StarSchema, measure: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """The readings that breach the limit of one measure."""
    readings = _filter_extreme_candidates(star, thresholds, [measure])
    return readings.filter(thresholds.breached(measure)).select(
        "city_name", measure, "reading_time"
    )


def count_extremes(
    star: StarSchema, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """One row that counts the readings breaching each extreme-weather limit."""
    return _filter_extreme_candidates(star, thresholds).agg(
        *thresholds.extreme_counts()
    )
