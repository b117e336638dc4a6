"""Daily spatial analysis of severe weather: connected regions and distances to unaffected cities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.balance import lookup_join
from meteolake.operators.components import cluster_by_distance
from meteolake.operators.propagation import propagate_labels_within_radius
from meteolake.rules import (
    DEFAULT_THRESHOLDS,
    EXTREME_MEASURES,
    STATUS_MEASURES,
    Thresholds,
)
from meteolake.sources.scratch import materialise
from meteolake.spatial.network import NEIGHBOUR_RADIUS_KM, Network, get_city_points
from meteolake.timeseries.observations import OBSERVATION_KEY


def _worst_by_day(facts: DataFrame) -> DataFrame:
    reading_date = F.col("reading_time").cast("date").alias("reading_date")
    by_city_day = facts.dropna(subset=OBSERVATION_KEY).groupBy("city_id", reading_date)
    return by_city_day.agg(
        F.max("temperature").alias("temperature"),
        F.max("wind_speed").alias("wind_speed"),
        F.min("visibility").alias("visibility"),
    )


def find_connected_regions(
    facts: DataFrame,
    cities: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """For each UTC day and rule, find the connected components of neighbouring cities that breach the rule.

    Returns one row per day, rule and city, with `region_id` (the region's minimum city id) and `region_size`.
    """
    city_days = lookup_join(
        _worst_by_day(facts), get_city_points(cities), ["city_id"]
    ).withColumnRenamed("city_id", "id")
    breaches = thresholds.breaches(
        city_days, EXTREME_MEASURES, "reading_date", "id", "point"
    ).drop("value")
    rule_number = F.array_position(F.lit(list(EXTREME_MEASURES)), F.col("rule"))
    nodes = breaches.withColumn(
        "layer", F.unix_date("reading_date") * len(EXTREME_MEASURES) + rule_number
    )

    components = materialise(
        cluster_by_distance(materialise(nodes, "hits"), radius_km), "regions"
    )
    region_sizes = components.groupBy("layer", "group").agg(
        F.count("*").alias("region_size")
    )
    return lookup_join(components, region_sizes, ["layer", "group"]).select(
        "reading_date",
        "rule",
        F.col("id").alias("city_id"),
        F.col("group").alias("region_id"),
        "region_size",
    )


def find_shortest_paths_to_green(
    facts: DataFrame, network: Network, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """For each UTC day, return the shortest-path distance from each red-status city to a city that stayed green.

    Paths may pass through any city, including those with no readings that day. The distance is null if no path exists.
    """
    statuses = network.with_site(_worst_by_day(facts)).select(
        "reading_date",
        "city_id",
        F.unix_date("reading_date").cast("long").alias("layer"),
        F.col("site").alias("node"),
        thresholds.any_breached(STATUS_MEASURES).eqNullSafe(True).alias("red"),
    )
    statuses = materialise(statuses, "statuses")
    red_df = statuses.filter("red")
    green_df = lookup_join(
        statuses.filter(~F.col("red")),
        red_df.select("layer").distinct(),
        ["layer"],
        "left_semi",
    )
    source_nodes = green_df.groupBy("layer", "node").agg(F.lit(0.0).alias("label"))
    distances = propagate_labels_within_radius(
        network.tiles, network.radius_km, source_nodes
    )
    return lookup_join(red_df, distances, ["layer", "node"], "left").select(
        "reading_date", "city_id", F.col("label").alias("distance_km")
    )
