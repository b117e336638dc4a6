"""Entry points that run reports against the warehouse tables in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators.frames import empty_frame
from meteolake.reports import daily, distributions, standard
from meteolake.reports.job import run_analysis
from meteolake.rules import DEFAULT_THRESHOLDS, Thresholds
from meteolake.sources.dataset import read_table
from meteolake.sources.scratch import scratch_folder
from meteolake.warehouse.star import StarSchema, read_facts, read_readings


def analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all standard reports and return the temperature, wind and humidity reports joined on city name."""
    star = StarSchema.find(spark, data_dir)
    reports = run_analysis(star, scratch_folder(spark, "reports"))
    if not reports:
        return empty_frame(
            spark, standard.compute_city_statistics(star.readings()).schema
        )
    return reduce(
        lambda left, right: left.join(right, "city_name"),
        map(reports.get, standard.STATISTICS_REPORTS),
    )


def city_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all monitored cities with their country and coordinates."""
    return standard.build_city_overview(read_table(spark, data_dir, "dim_city"))


def temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, minimum, maximum and sample standard deviation of temperature per city."""
    return standard.select_statistics_report(
        standard.compute_city_statistics(read_readings(spark, data_dir)),
        "temperature_summary",
    )


def wind_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean wind speed, maximum wind speed and mean gust speed per city."""
    return standard.select_statistics_report(
        standard.compute_city_statistics(read_readings(spark, data_dir)),
        "wind_analysis",
    )


def humidity_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean humidity, pressure and visibility per city."""
    return standard.select_statistics_report(
        standard.compute_city_statistics(read_readings(spark, data_dir)),
        "humidity_pressure",
    )


def conditions_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather descriptions per city and rank them by frequency."""
    return standard.build_condition_breakdown(read_readings(spark, data_dir))


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null temperature, humidity, description and wind speed per city."""
    return standard.get_latest_conditions(read_readings(spark, data_dir))


def extreme_events(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """List all readings with high temperature, high wind or low visibility, with one row per breached rule."""
    return standard.find_extremes(StarSchema.read(spark, data_dir), thresholds)


def high_temperature_events(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """List readings above the temperature threshold, with their city and time."""
    return standard.find_extremes_for_measure(
        StarSchema.read(spark, data_dir), "temperature", thresholds
    )


def high_wind_events(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """List readings above the wind speed threshold, with their city and time."""
    return standard.find_extremes_for_measure(
        StarSchema.read(spark, data_dir), "wind_speed", thresholds
    )


def low_visibility_events(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """List readings below the visibility threshold, with their city and time."""
    return standard.find_extremes_for_measure(
        StarSchema.read(spark, data_dir), "visibility", thresholds
    )


def extreme_counts(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count high-temperature, high-wind and low-visibility readings across the full history."""
    return standard.count_extremes(StarSchema.read(spark, data_dir), thresholds)


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise weather by city and local date, including the most frequent condition."""
    return daily.summarise_by_local_day(read_readings(spark, data_dir))


def country_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up extreme-weather counts by country and day, with subtotals for each and a grand total."""
    return daily.rollup_extremes_by_country_day(read_readings(spark, data_dir))


def worst_cities_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten cities per day for highest temperature, highest wind speed and lowest visibility."""
    return daily.rank_worst_cities(read_readings(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind statistics by city and compass direction to show where dangerous winds come from."""
    return distributions.wind_by_direction(read_facts(spark, data_dir))


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the alert measures per city, for comparison with the fixed thresholds."""
    return distributions.estimate_measure_percentiles(read_readings(spark, data_dir))
