"""The job that publishes all standard reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.reports import standard
from meteolake.rules import DEFAULT_THRESHOLDS, EXTREME_COUNT_COLUMNS, Thresholds
from meteolake.sources.scratch import materialise_all, tidy
from meteolake.sources.tables import AtomicTableSet
from meteolake.warehouse.newest import get_latest_candidates
from meteolake.warehouse.star import StarSchema


@tidy()
def run_analysis(
    star: StarSchema, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> dict[str, DataFrame]:
    """Publish the standard reports and warehouse size metrics, and return the published tables.

    The fact table is scanned three times: twice for the aggregates that feed most reports, and once for extreme
    events. If a table is missing or the join yields no readings, warn and return an empty dict without publishing.
    """
    spark = star.facts.sparkSession
    readings = star.readings()
    agg_exprs = [
        F.count("*").alias("rows"),
        *thresholds.extreme_counts(),
        *standard.statistics_columns(),
    ]
    city_stats, latest_candidates = materialise_all(
        per_name=readings.groupBy("city_name").agg(*agg_exprs),
        sources=get_latest_candidates(
            readings, standard.LATEST_COLUMNS, ["city_name", "condition_desc"]
        ),
    )
    readiness = star.check_readiness(city_stats)
    if readiness is None:
        return {}
    named_city_stats = city_stats.dropna(subset="city_name")
    reports = {
        "warehouse_readiness": readiness,
        "city_overview": standard.build_city_overview(star.cities),
        **{
            name: standard.select_statistics_report(named_city_stats, name)
            for name in standard.STATISTICS_REPORTS
        },
        "conditions_breakdown": standard.build_condition_breakdown(latest_candidates),
        "latest_readings": standard.get_latest_conditions(latest_candidates),
        "extreme_counts": city_stats.agg(
            *[F.sum(name).alias(name) for name in EXTREME_COUNT_COLUMNS.values()]
        ),
        "extreme_events": standard.find_extremes(star, thresholds),
    }
    return AtomicTableSet(spark, folder).publish(reports)
