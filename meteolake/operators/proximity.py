"""Spatial partitioning that co-locates nearby points without a cross join and without materialising the pairs."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.geo import (
    EARTH_RADIUS_KM,
    cube,
    great_circle_km,
    to_cartesian_km,
)
from meteolake.operators.balance import lookup_join, materialise_unless_small
from meteolake.operators.numbering import number_rows
from meteolake.session import register_module_by_value
from meteolake.sources.scratch import materialise

register_module_by_value(__name__)

POINTS_PER_TILE = 1024

# Each tile lies within one cube of the largest size, whose rows are sorted by successively finer cubes and then split.
_CUBE_SIDES_KM = (4096, 1024, 256, 64, 16)
# Widens the search slightly so that rounding errors never drop a pair at exactly the radius.
_TOLERANCE_FACTOR = 1.000001


def assign_tiles(
    rows: DataFrame, limit: int, key_cols: Sequence[str], kept_apart: Sequence[str] = ()
) -> DataFrame:
    """Add a `tile` column that groups rows with nearby `point` values into tiles of at most `limit` rows.

    `key_cols` must uniquely identify a row. Rows that differ in `kept_apart` share tiles as rarely as possible.
    """
    area, *finer_cubes = (cube(F.col("point"), side_km) for side_km in _CUBE_SIDES_KM)
    if rows.count() <= limit:
        return rows.withColumn("tile", F.xxhash64(area))
    numbered = number_rows(
        rows.withColumn("area", area), ["area"], [*kept_apart, *finer_cubes, *key_cols]
    )
    tile = F.xxhash64("area", F.floor((F.col("position") - 1) / limit))
    return materialise(numbered.select(*rows.columns, tile.alias("tile")), "tiles")


def tiles_with_halos(points: DataFrame, radius_km: float) -> DataFrame:
    """Materialise each `node` and its `point` as a `resident` of one `tile` and as a halo node of nearby tiles.

    A tile and its halo include all nodes within `radius_km` of its residents. They are found by joining on a grid of
    cubes as wide as the search diameter, so each resident's search overlaps at most eight cubes.
    """
    side_km = 2 * radius_km * _TOLERANCE_FACTOR
    tiled_points = assign_tiles(points, POINTS_PER_TILE, ["node"])
    corner = F.array(
        [F.floor(axis / side_km - 0.5) for axis in to_cartesian_km(F.col("point"))]
    )
    offsets = F.lit([list(offset) for offset in product((0, 1), repeat=3)])
    with_offsets = tiled_points.select(
        "tile", corner.alias("corner"), F.explode(offsets).alias("step")
    )
    search_cubes = with_offsets.select(
        "tile", F.zip_with("corner", "step", lambda a, b: a + b).alias("cube")
    ).distinct()
    indexed_points = tiled_points.withColumnRenamed("tile", "home").withColumn(
        "cube", cube(F.col("point"), side_km)
    )
    members = lookup_join(
        indexed_points,
        materialise_unless_small(search_cubes, "searched-cubes"),
        ["cube"],
    )
    is_resident = (F.col("home") == F.col("tile")).alias("resident")
    return materialise(
        members.select("tile", "node", "point", is_resident), "tiles-with-halos"
    )


def split_large_halos(tiles: DataFrame) -> DataFrame:
    """Bound tile size by salting large halos. Each resulting tile has all the residents and part of the halo."""
    num_splits = F.greatest(
        F.ceil(F.count_if(~F.col("resident")) / POINTS_PER_TILE), F.lit(1)
    )
    with_counts = lookup_join(
        tiles,
        materialise_unless_small(
            tiles.groupBy("tile").agg(num_splits.alias("shares")), "shares"
        ),
        ["tile"],
    )
    all_salts = F.sequence(F.lit(0), F.col("shares") - 1)
    node_salt = F.array(F.pmod(F.xxhash64("node"), "shares"))
    salted = with_counts.withColumn(
        "share", F.explode(F.when(F.col("resident"), all_salts).otherwise(node_salt))
    )
    return materialise(
        salted.withColumn("tile", F.xxhash64("tile", "share")).select(tiles.columns),
        "split-tiles",
    )


def find_pairs_within_radius(tiles: DataFrame, radius_km: float) -> DataFrame:
    """Return all (`source`, `target`) pairs within `radius_km`, including self-pairs, with their `length` in km."""
    residents = tiles.filter("resident").select(
        "tile", F.col("node").alias("source"), F.col("point").alias("start")
    )
    candidate_pairs = lookup_join(tiles, residents, ["tile"]).withColumn(
        "length", great_circle_km(F.col("start"), F.col("point"))
    )
    return candidate_pairs.filter(F.col("length") <= radius_km).select(
        "source", F.col("node").alias("target"), "length"
    )


def to_radians(points: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of points to a 2 x N array of latitudes and longitudes in radians."""
    return np.radians([axis.to_numpy() for axis in points.flatten()])


def pairwise_distances_km(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the `great_circle_km` distance matrix between two `to_radians` arrays, for use inside a task."""
    sin_half_dlat, sin_half_dlon = np.sin(
        (targets[:, None, :] - sources[:, :, None]) / 2
    )
    haversine = (
        sin_half_dlat * sin_half_dlat
        + np.cos(sources[0])[:, None]
        * np.cos(targets[0])
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
