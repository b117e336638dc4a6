"""Monitor a warehouse's current conditions, open alerts and alert changes since the last refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.dashboard.alerts import open_alerts
from meteolake.dashboard.panels import CURRENT_COLUMNS, FEED_COLUMNS
from meteolake.operators.rows import explode_variants
from meteolake.rules import ALERT_MEASURES, DEFAULT_THRESHOLDS, Thresholds
from meteolake.sources.scratch import materialise, tidy
from meteolake.sources.tables import AtomicTableSet
from meteolake.warehouse.current import refresh_current_star
from meteolake.warehouse.newest import get_latest_from_candidates, drop_sources
from meteolake.warehouse.store import Warehouse


def get_watch_tables(warehouse: Warehouse) -> AtomicTableSet:
    """Return the table set holding `current_conditions`, `open_alerts` and `alert_changes` from the last refresh."""
    return AtomicTableSet(warehouse.spark, f"{warehouse.root}/watch")


@tidy()
def refresh_watch(
    warehouse: Warehouse, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> dict[str, DataFrame]:
    """Atomically refresh the tables in `get_watch_tables`, reading only new facts, and return the published tables.

    On the first refresh, every alert is reported as opened.
    """
    watch_tables = get_watch_tables(warehouse)
    latest = materialise(
        get_latest_from_candidates(
            refresh_current_star(warehouse).readings(), CURRENT_COLUMNS
        ),
        "newest",
    )
    current = {
        "current_conditions": drop_sources(latest).select(FEED_COLUMNS),
        "open_alerts": open_alerts(
            latest.select("city_name", *ALERT_MEASURES), thresholds
        ),
    }
    previous = watch_tables.read() or {
        name: table.limit(0) for name, table in current.items()
    }
    return watch_tables.publish(
        {
            **current,
            "alert_changes": _detect_alert_changes(
                _evaluate_alert_rules(previous, "old"),
                _evaluate_alert_rules(current, "new"),
            ),
        }
    )


def _evaluate_alert_rules(snapshot: dict[str, DataFrame], prefix: str) -> DataFrame:
    """Return `<prefix>_value` and a `<prefix>` alert flag per city name and rule, under the snapshot's own thresholds."""
    rule_cols = [
        {"rule": F.lit(name), f"{prefix}_value": F.col(name).cast("double")}
        for name in ALERT_MEASURES
    ]
    values = snapshot["current_conditions"].select(
        "city_name", explode_variants(rule_cols)
    )
    alert_flags = snapshot["open_alerts"].select(
        "city_name", "rule", F.lit(True).alias(prefix)
    )
    return values.join(alert_flags, ["city_name", "rule"], "left")


def _detect_alert_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    was_open = F.col("old").isNotNull()
    is_open = F.col("new").isNotNull()
    change_type = (
        F.when(is_open & ~was_open, "opened")
        .when(was_open & ~is_open, "cleared")
        .when(is_open & (F.col("old_value") != F.col("new_value")), "changed")
    )
    joined = previous.join(current, ["city_name", "rule"], "full").withColumn(
        "change", change_type
    )
    return joined.dropna(subset="change").select(
        "city_name", "rule", "change", "old_value", "new_value"
    )
