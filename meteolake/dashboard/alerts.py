"""Road operations alerts. Alerts are derived from the latest non-null values, so cleared alerts produce no rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.labels import format_full_precision, celsius, kilometres
from meteolake.operators.rows import explode_variants
from meteolake.rules import ALERT_MEASURES, DEFAULT_THRESHOLDS, Thresholds

# Message parts for each measure: (title, value formatter, risk description).
ALERT_MESSAGE_PARTS = {
    "temperature": ("High temperature", celsius, "Risk of vehicle overheating."),
    "wind_speed": (
        "High wind speed",
        lambda speed: format_full_precision(speed, " m/s"),
        "Caution for large vehicles.",
    ),
    "visibility": ("Low visibility", kilometres, "Reduced driving safety."),
    "humidity": (
        "High humidity",
        lambda pct: F.concat(pct.cast("string"), F.lit("%")),
        "Risk of road fog.",
    ),
}

PANEL_COLUMNS = ["city_name", "rule_order", "rule", "value", "message"]


def open_alerts(
    latest: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per threshold breached by a measure's latest non-null value, as computed by `warehouse.newest`.

    Each row has the non-measure columns of `latest`, plus `rule_order`, `rule`, `value`, `message`, and the
    `reading_time` and `updated_at` of the source reading.
    """

    def build_alert(rule_order: int, measure: str) -> dict[str, Column]:
        value = F.col(measure)["value"]
        source = F.col(measure)["source"]
        title, format_value, risk = ALERT_MESSAGE_PARTS[measure]
        details = F.struct(
            F.lit(rule_order).alias("rule_order"),
            F.lit(measure).alias("rule"),
            value.cast("double").alias("value"),
            F.concat(
                F.lit(f"{title} ("), format_value(value), F.lit(f"). {risk}")
            ).alias("message"),
            source["reading_time"].alias("reading_time"),
            source["updated_at"].alias("updated_at"),
        )
        return {"alert": F.when(thresholds.breached(measure, value), details)}

    passthrough_cols = [name for name in latest.columns if name not in ALERT_MEASURES]
    checks = latest.select(
        *passthrough_cols,
        explode_variants(
            build_alert(*rule) for rule in enumerate(ALERT_MEASURES, start=1)
        ),
    )
    return checks.filter(F.col("alert").isNotNull()).select(
        *passthrough_cols, "alert.*"
    )


def summary(alerts: DataFrame) -> DataFrame:
    """Return a single row with the open alert count, alerting city count and all-clear flag, even for empty input."""
    counts = alerts.agg(
        F.count("*").alias("alert_count"),
        F.count_distinct("city_name").alias("cities_alerting"),
    )
    return counts.withColumn("all_clear", F.col("alert_count") == 0)
