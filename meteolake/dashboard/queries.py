"""Dashboard panel queries over the warehouse tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meteolake.dashboard import alerts, panels, series
from meteolake.dashboard.job import refresh_dashboard
from meteolake.operators.frames import empty_frame
from meteolake.rules import (
    ALERT_MEASURES,
    DEFAULT_THRESHOLDS,
    STATUS_MEASURES,
    Thresholds,
)
from meteolake.sources.scratch import materialise, scratch_folder
from meteolake.warehouse.newest import get_current_values, get_latest_non_null
from meteolake.warehouse.star import StarSchema, read_readings


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all panels from a single warehouse snapshot and return the published status cards."""
    star = StarSchema.find(spark, data_dir)
    published = refresh_dashboard(star, scratch_folder(spark, "dashboard"))
    if not published:
        return empty_frame(
            spark,
            panels.cards(
                get_current_values(star.readings(), panels.CURRENT_COLUMNS)
            ).schema,
        )
    return published["cards"]


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of every feed column for each city."""
    return get_current_values(
        read_readings(spark, data_dir), panels.CURRENT_COLUMNS
    ).select(panels.FEED_COLUMNS)


def city_status(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mark each city red if it currently breaches the temperature or wind threshold, and green otherwise."""
    current = get_current_values(read_readings(spark, data_dir), STATUS_MEASURES)
    return current.select("city_name", panels.status(thresholds))


def kpi_cards(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each city's status card without refreshing the other panels."""
    return panels.cards(
        get_current_values(read_readings(spark, data_dir), panels.CURRENT_COLUMNS),
        thresholds,
    )


def current_comparison(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compare cities by current temperature against its threshold, and by humidity and wind speed."""
    current = get_current_values(
        read_readings(spark, data_dir), ["temperature", "humidity", "wind_speed"]
    )
    return panels.build_comparison_data(current, thresholds)


def temperature_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's percentage of the summed current temperatures, with its current weather condition."""
    current = get_current_values(
        read_readings(spark, data_dir), ["temperature", "condition_desc"]
    )
    return panels.shares(materialise(current, "current"))


def operational_alerts(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return temperature, wind, visibility and humidity alerts based on each city's current conditions."""
    latest = get_latest_non_null(read_readings(spark, data_dir), ALERT_MEASURES)
    return alerts.open_alerts(latest, thresholds).select(alerts.PANEL_COLUMNS)


def alert_summary(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the number of open alerts and whether all cities are clear."""
    return alerts.summary(operational_alerts(spark, data_dir, thresholds))


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all readings with location and condition details, numbered newest first within each city."""
    return series.feed(read_readings(spark, data_dir))


def temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's temperatures, numbered chronologically for the trend chart."""
    return series.build_temperature_trend(read_readings(spark, data_dir))


def series_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each city's temperature series to the first, last, minimum and maximum reading per day."""
    return series.build_downsampled_trend(read_readings(spark, data_dir))


def readings_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all readings newest first with display column names, and return the written rows with their positions."""
    output_dir = output_dir or scratch_folder(spark, "readings-table")
    table = series.build_display_table(read_readings(spark, data_dir))
    table.write.parquet(output_dir)
    return series.add_row_positions(spark.read.schema(table.schema).parquet(output_dir))
