"""The network of neighbouring cities."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.balance import lookup_join
from meteolake.operators.proximity import tiles_with_halos
from meteolake.sources.scratch import materialise

NEIGHBOUR_RADIUS_KM = 25


def get_city_points(cities: DataFrame) -> DataFrame:
    """Return the `city_id` and `point` of each city with a valid latitude and longitude."""
    valid_cities = cities.filter(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    return valid_cities.select(
        "city_id", F.struct("latitude", "longitude").alias("point")
    )


@dataclass(frozen=True)
class Network:
    """Cities with valid coordinates, partitioned into tiles so that each task can search for neighbours locally.

    Cities with identical coordinates are deduplicated into one site, identified by their minimum city id. Only sites
    are compared, so cities that share a default position add no extra comparisons.
    """

    # Maps each `city_id` to its `site`.
    cities: DataFrame
    # The output of `proximity.tiles_with_halos`, with sites as nodes.
    tiles: DataFrame
    radius_km: float

    @classmethod
    def of(cls, cities: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM) -> Self:
        """Build a network from a city dimension, treating cities at most `radius_km` apart as neighbours."""
        city_points = get_city_points(cities)
        sites = materialise(
            city_points.groupBy("point").agg(F.min("city_id").alias("node")), "sites"
        )
        city_sites = lookup_join(city_points, sites, ["point"]).select(
            "city_id", F.col("node").alias("site")
        )
        return cls(
            materialise(city_sites, "city-sites"),
            tiles_with_halos(sites, radius_km),
            radius_km,
        )

    def with_site(self, df: DataFrame) -> DataFrame:
        """Add `site` by joining on `city_id`, dropping rows whose city is not in the network."""
        return lookup_join(df, self.cities, ["city_id"])
