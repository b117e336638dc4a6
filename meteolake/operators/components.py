"""Connected components of points under a distance threshold, without enumerating all nearby pairs.

Space is divided into grid cells small enough that all points in a cell are within the radius of each other. Each cell
is then a single graph node, regardless of its point count, and only needs edges to its neighbouring cells.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.geo import chord_km, cube, great_circle_km
from meteolake.operators.balance import lookup_join
from meteolake.operators.propagation import propagate_labels
from meteolake.operators.rows import explode_variants
from meteolake.sources.scratch import materialise

POINTS_PER_BUCKET = 256

# Points within the radius are at most this many cells apart along each axis.
_CELL_SEARCH_RADIUS = 2


def cluster_by_distance(points: DataFrame, radius_km: float) -> DataFrame:
    """Add `group`: the minimum `id` reachable from a row's `point` within its `layer`, in hops of at most `radius_km`.

    `points` is scanned several times, so it should be materialised.
    """
    # Keep the cell diagonal just under the radius, so that rounding never puts out-of-range points in the same cell.
    cell_size = chord_km(radius_km) / math.sqrt(3) * 0.999999
    cell_points = points.withColumn("cube", cube(F.col("point"), cell_size))
    cell_points = cell_points.withColumn(
        "node", F.concat_ws(":", "layer", F.col("cube").cast("array<string>"))
    )
    cells = cell_points.groupBy("node", "layer", "cube").agg(
        F.min("id").alias("label"),
        F.min_by("point", "id").alias("point"),
        F.ceil(F.count("*") / POINTS_PER_BUCKET).alias("buckets"),
    )
    cells = materialise(cells, "cells")
    with_bucket_counts = lookup_join(
        cell_points, cells.select("node", "buckets"), ["node"]
    )
    buckets = with_bucket_counts.groupBy(
        "node", F.pmod(F.xxhash64("point"), "buckets").alias("bucket")
    )
    buckets = buckets.agg(F.collect_set("point").alias("points"))

    def label_components(edges: DataFrame) -> DataFrame:
        initial_labels = cells.select(
            F.lit(0).cast("long").alias("layer"), "node", "label"
        )
        return propagate_labels(edges, initial_labels, kept_apart=["layer"]).drop(
            "layer"
        )

    # Most cells have one bucket. For dense cells, comparing only the first buckets nearly always finds an edge or an
    # indirect path; only neighbours still in different components need all their bucket pairs compared.
    adjacent_cells = _find_adjacent_cells(cells)
    first_bucket_pairs = adjacent_cells.withColumns(
        {"source_bucket": F.lit(0), "target_bucket": F.lit(0)}
    )
    edges = materialise(
        _build_cell_edges(first_bucket_pairs, buckets, radius_km), "cell-links"
    )
    components = label_components(edges)
    if not cells.filter("buckets > 1").isEmpty():
        extra_edges = _build_cell_edges(
            _expand_unmerged_bucket_pairs(adjacent_cells, components),
            buckets,
            radius_km,
        )
        components = label_components(
            edges.unionByName(materialise(extra_edges, "cell-links"))
        )
    return lookup_join(cell_points, components, ["node"]).select(
        *points.columns, F.col("label").alias("group")
    )


def _find_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Return the unique pairs of same-layer cells that may hold nearby points, using grid blocks as the join key."""
    block_width = 2 * _CELL_SEARCH_RADIUS
    sources = cells.select(
        "layer",
        "cube",
        "point",
        F.col("node").alias("source"),
        F.col("buckets").alias("source_buckets"),
    )
    targets = cells.select(
        "layer",
        F.col("cube").alias("home"),
        F.col("node").alias("target"),
        F.col("buckets").alias("target_buckets"),
    )
    for index, axis in enumerate("xyz"):
        first_block = F.floor(
            (F.col("cube")[index] - _CELL_SEARCH_RADIUS) / block_width
        )
        sources = sources.withColumn(
            axis, F.explode(F.array(first_block, first_block + 1))
        )
        targets = targets.withColumn(axis, F.floor(F.col("home")[index] / block_width))
    cell_distance = F.greatest(
        *[F.abs(F.col("cube")[index] - F.col("home")[index]) for index in range(3)]
    )
    candidate_pairs = sources.join(targets, ["layer", *"xyz"])
    return candidate_pairs.filter(
        (F.col("source") < F.col("target")) & (cell_distance <= _CELL_SEARCH_RADIUS)
    )


def _expand_unmerged_bucket_pairs(
    adjacent_cells: DataFrame, components: DataFrame
) -> DataFrame:
    """Return all bucket pairs of adjacent cells in different components, where either cell has multiple buckets."""
    pairs = adjacent_cells.filter("source_buckets > 1 OR target_buckets > 1")
    for side in ("source", "target"):
        pairs = pairs.join(components.toDF(side, f"{side}_group"), side)
    pairs = pairs.filter("source_group <> target_group")
    for side in ("source", "target"):
        pairs = pairs.withColumn(
            f"{side}_bucket",
            F.explode(F.sequence(F.lit(0), F.col(f"{side}_buckets") - 1)),
        )
    return pairs


def _build_cell_edges(
    pairs: DataFrame, buckets: DataFrame, radius_km: float
) -> DataFrame:
    """Build bidirectional zero-length edges between cells whose paired buckets have points within `radius_km`."""
    for side in ("source", "target"):
        pairs = pairs.join(
            buckets.toDF(side, f"{side}_bucket", f"{side}_points"),
            [side, f"{side}_bucket"],
        )
    within_radius = F.exists(
        "source_points",
        lambda left: F.exists(
            "target_points", lambda right: great_circle_km(left, right) <= radius_km
        ),
    )
    source, target = F.col("source"), F.col("target")
    both_directions = explode_variants(
        [{"source": source, "target": target}, {"source": target, "target": source}]
    )
    return (
        pairs.filter(within_radius)
        .select("layer", "point", F.lit(0).alias("length"), both_directions)
        .distinct()
    )
