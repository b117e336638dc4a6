"""Detect suspect sensors by comparing each city with its neighbours."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.times import from_epoch
from meteolake.operators.balance import lookup_join
from meteolake.operators.numbering import number_rows
from meteolake.operators.proximity import (
    pairwise_distances_km,
    to_radians,
    find_pairs_within_radius,
)
from meteolake.session import register_module_by_value
from meteolake.sources.scratch import materialise_all
from meteolake.spatial.network import Network
from meteolake.timeseries.observations import aggregate_by_city_hour

register_module_by_value(__name__)

# Tiles with up to this many cities, including the halo, are sorted in one task. Larger tiles use a distributed sort.
CITIES_SORTED_IN_MEMORY = 100_000

_POOL_KEY = ["site", "hour"]
_HOURS_PER_DAY = 24
_DISTANCE_BATCH_SIZE = 2**20


def compare_with_neighbours(
    facts: DataFrame, network: Network, tolerance: float = 5
) -> DataFrame:
    """Compare each city's hourly mean temperature with the exact median of its neighbours, if at least two reported.

    The temperatures within a site's radius are pooled and sorted once for all cities at that site. Each city needs the
    leave-one-out median of the pool, and removing one value shifts the median by at most one position.
    """
    hourly = aggregate_by_city_hour(
        facts.dropna(subset="temperature"), temperature=F.avg("temperature")
    )
    days, oversized = materialise_all(
        city_days=network.with_site(_pack_days(hourly)),
        crowded=_find_oversized_tiles(network),
    )
    tiled_days = lookup_join(
        days, network.tiles.withColumnRenamed("node", "site"), ["site"]
    )
    middle_values = _middle_values_in_memory(
        lookup_join(tiled_days, oversized, ["tile"], "left_anti"), network.radius_km
    )
    if not oversized.isEmpty():
        pairs = find_pairs_within_radius(
            lookup_join(network.tiles, oversized, ["tile"], "left_semi"),
            network.radius_km,
        )
        pools = lookup_join(
            days.withColumnRenamed("site", "target"),
            pairs.withColumnRenamed("source", "site"),
            ["target"],
        )
        middle_values = middle_values.unionByName(_middle_values_by_sort(pools))

    def get_neighbour_value(index: Column) -> Column:
        value = F.get("middle", index)
        return F.when(value < F.col("temperature"), value).otherwise(
            F.get("middle", index + 1)
        )

    neighbour_count = F.col("pooled") - 1
    median = (
        get_neighbour_value(F.lit(0))
        + get_neighbour_value((1 - neighbour_count % 2).cast("int"))
    ) / 2
    return (
        _unpack_days(days)
        .join(middle_values, _POOL_KEY)
        .select(
            "city_id",
            from_epoch(F.col("hour"), "HOUR").alias("hour_start"),
            "temperature",
            neighbour_count.alias("neighbours"),
            median.alias("neighbour_median"),
            (F.abs(F.col("temperature") - median) > tolerance).alias("suspect"),
        )
    )


def _pack_days(hourly: DataFrame) -> DataFrame:
    """Pack hourly values into a `temperatures` array per city and `day`, to shuffle one row per neighbour, not 24."""
    hour_of_day = F.pmod("hour", F.lit(_HOURS_PER_DAY))
    slots = [
        F.max(F.when(hour_of_day == slot, F.col("temperature")))
        for slot in range(_HOURS_PER_DAY)
    ]
    day = F.floor(F.col("hour") / _HOURS_PER_DAY).alias("day")
    return hourly.groupBy("city_id", day).agg(F.array(slots).alias("temperatures"))


def _hour_of_slot() -> Column:
    return (F.col("day") * _HOURS_PER_DAY + F.col("slot")).alias("hour")


def _unpack_days(days: DataFrame) -> DataFrame:
    exploded_df = days.select(
        "city_id",
        "site",
        "day",
        F.posexplode("temperatures").alias("slot", "temperature"),
    )
    return exploded_df.select("city_id", "site", _hour_of_slot(), "temperature").dropna(
        subset="temperature"
    )


def _find_oversized_tiles(network: Network) -> DataFrame:
    site_sizes = network.cities.groupBy(F.col("site").alias("node")).count()
    tile_sizes = (
        lookup_join(network.tiles, site_sizes, ["node"])
        .groupBy("tile")
        .agg(F.sum("count").alias("cities"))
    )
    return tile_sizes.filter(F.col("cities") > CITIES_SORTED_IN_MEMORY).select("tile")


def _middle_values_in_memory(tiled_days: DataFrame, radius_km: float) -> DataFrame:
    """For pools of three or more, return the size (`pooled`) and three `middle` values from rank `pooled // 2` on."""

    def process_tile(cities: pa.Table) -> pa.Table:
        return pa.concat_tables(_middle_values_for_tile(cities, radius_km))

    by_tile_day = tiled_days.drop("city_id").groupBy("tile", "day")
    return by_tile_day.applyInArrow(
        process_tile, "site long, hour long, pooled long, middle array<double>"
    )


def _middle_values_for_tile(cities: pa.Table, radius_km: float) -> Iterator[pa.Table]:
    """Yield the middle values for one tile and day. Each hour is sorted once, then filtered by distance per site."""
    sites = cities["site"].to_numpy()
    points = to_radians(cities["point"])
    by_hour = (
        cities["temperatures"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, _HOURS_PER_DAY)
        .T
    )
    sort_orders = [
        np.argsort(values)[: np.count_nonzero(~np.isnan(values))] for values in by_hour
    ]
    site_idx = np.unique(sites, return_index=True)[1]
    core_idx = site_idx[cities["resident"].to_numpy()[site_idx]]
    first_hour = cities["day"][0].as_py() * _HOURS_PER_DAY

    for batch_idx in np.array_split(
        core_idx, len(core_idx) * len(sites) // _DISTANCE_BATCH_SIZE + 1
    ):
        within_radius = pairwise_distances_km(points[:, batch_idx], points) <= radius_km
        for hour, (values, sort_order) in enumerate(
            zip(by_hour, sort_orders), start=first_hour
        ):
            pool_idx, ranks = np.nonzero(within_radius.take(sort_order, axis=1))
            pool_sizes = np.bincount(pool_idx, minlength=len(batch_idx))
            valid_mask = pool_sizes >= 3
            middle_offsets = (np.cumsum(pool_sizes) - pool_sizes + pool_sizes // 2 - 1)[
                valid_mask
            ]
            middle_values = values[
                sort_order[ranks[middle_offsets[:, None] + np.arange(3)]]
            ]
            middle_array = pa.ListArray.from_arrays(
                3 * np.arange(len(middle_values) + 1), middle_values.ravel()
            )
            columns = [
                sites[batch_idx][valid_mask],
                np.full(len(middle_values), hour),
                pool_sizes[valid_mask],
                middle_array,
            ]
            yield pa.table(columns, [*_POOL_KEY, "pooled", "middle"])


def _middle_values_by_sort(pools: DataFrame) -> DataFrame:
    """Compute the same result as `_middle_values_in_memory` with a distributed sort, for pools of any size."""
    ranked_df = number_rows(_unpack_days(pools), _POOL_KEY, ["temperature", "city_id"])
    pool_size = F.col("group_size")
    middle_df = ranked_df.filter(
        (pool_size >= 3) & (F.col("position") - F.floor(pool_size / 2)).between(0, 2)
    )
    middle_values = F.sort_array(F.collect_list("temperature"))
    return middle_df.groupBy(*_POOL_KEY, pool_size.alias("pooled")).agg(
        middle_values.alias("middle")
    )
