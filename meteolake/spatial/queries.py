"""Entry points that run the spatial analyses on the warehouse tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meteolake.sources.dataset import read_table
from meteolake.spatial.network import NEIGHBOUR_RADIUS_KM, Network
from meteolake.spatial.regions import (
    find_connected_regions,
    find_shortest_paths_to_green,
)
from meteolake.spatial.sensors import compare_with_neighbours
from meteolake.warehouse.star import read_facts


def _read_network(spark: SparkSession, data_dir: str, radius_km: float) -> Network:
    return Network.of(read_table(spark, data_dir, "dim_city"), radius_km)


def neighbour_temperature_check(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    tolerance: float = 5,
) -> DataFrame:
    """Flag hours in which a city's temperature differs from its neighbours' median by more than `tolerance` degrees."""
    return compare_with_neighbours(
        read_facts(spark, data_dir),
        _read_network(spark, data_dir, radius_km),
        tolerance,
    )


def alert_regions(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Cluster nearby cities with the same extreme weather on the same day into connected regions."""
    return find_connected_regions(
        read_facts(spark, data_dir), read_table(spark, data_dir, "dim_city"), radius_km
    )


def distance_to_green_city(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """For each day, compute the shortest-path distance from each red-status city to a city that stayed green."""
    return find_shortest_paths_to_green(
        read_facts(spark, data_dir), _read_network(spark, data_dir, radius_km)
    )
