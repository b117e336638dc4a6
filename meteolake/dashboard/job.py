"""Job that refreshes the data for all dashboard panels."""

from pyspark.sql import DataFrame

from meteolake.dashboard import alerts, panels, series
from meteolake.rules import ALERT_MEASURES, DEFAULT_THRESHOLDS, Thresholds
from meteolake.session import run_concurrently
from meteolake.sources.scratch import materialise, tidy
from meteolake.sources.tables import AtomicTableSet
from meteolake.warehouse.newest import (
    get_latest_from_candidates,
    get_latest_candidates,
    drop_sources,
)
from meteolake.warehouse.star import StarSchema


@tidy()
def refresh_dashboard(
    star: StarSchema, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> dict[str, DataFrame]:
    """Atomically refresh all panels from a single warehouse snapshot and return the published tables.

    If a table is missing or the join yields no readings, warn, keep the existing panels and return an empty dict.
    """
    spark = star.facts.sparkSession
    readings = star.readings()
    candidates, trend = run_concurrently(
        spark,
        [
            lambda: materialise(
                get_latest_candidates(readings, panels.CURRENT_COLUMNS), "sources"
            ),
            lambda: series.build_temperature_trend(readings),
        ],
    )
    if star.check_readiness(candidates) is None:
        return {}
    latest = materialise(
        get_latest_from_candidates(candidates, panels.CURRENT_COLUMNS), "newest"
    )
    current = drop_sources(latest)
    open_alerts = alerts.open_alerts(
        latest.select("city_name", *ALERT_MEASURES), thresholds
    )
    panel_tables = {
        "cards": panels.cards(current, thresholds),
        "current_comparison": panels.build_comparison_data(current, thresholds),
        "temperature_share": panels.shares(current),
        "operational_alerts": open_alerts.select(alerts.PANEL_COLUMNS),
        "alert_summary": alerts.summary(open_alerts),
        "temperature_series": trend,
        "readings_table": series.build_display_table(readings),
    }
    return AtomicTableSet(spark, folder).publish(panel_tables)
