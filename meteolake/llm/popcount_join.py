"""Link 64-bit fingerprints within a small Hamming distance using a range join on per-segment popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments. Flipping a bit changes one
coordinate by one, so the Manhattan distance between two points is a lower bound on the fingerprints' Hamming distance.

Points within distance d differ along at most d axes. The axes are therefore split into blocks, with one grid for each
combination of d blocks. A grid's cells are unbounded along those axes and one unit wide along all others, so any two
points within distance d share a cell in at least one grid. Candidate pairs in a cell are pruned by the lower bound and
then verified against the exact Hamming distance.
"""

import math
from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.components import reduce_to_stars
from meteolake.operators.balance import lookup_join
from meteolake.sources.scratch import materialise

# Popcounts of wider segments concentrate around their mean, which would put too many unrelated points in one cell.
NUM_SEGMENTS = 32
POINTS_PER_BUCKET = 1024
POINTS_PER_TASK = 100_000

_LOW_BITS_MASK = 0x5555555555555555
# Probability that two random 2-bit segments have the same popcount.
_EQUAL_POPCOUNT_PROBABILITY = 3 / 8


def embed_fingerprint(fingerprint: Column) -> Column:
    """Replace each 2-bit segment of the fingerprint with its popcount."""
    low = fingerprint.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS_MASK)
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def manhattan_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Manhattan distances between embedded points as the Hamming distances of their unary-encoded counts."""
    left, right = (
        point | point >> np.uint64(1) & np.uint64(_LOW_BITS_MASK)
        for point in (left, right)
    )
    return np.bitwise_count(left ^ right)


def build_grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return one bitmask per grid that extracts the cell key from an embedded point.

    More blocks mean more grids but sparser cells. The block count is chosen to minimise shuffled rows plus expected
    random collisions, and only affects performance.
    """
    if not 0 <= max_distance < NUM_SEGMENTS:
        raise ValueError(f"The distance must be between 0 and {NUM_SEGMENTS - 1}")

    def estimate_cost_per_point(num_blocks: int) -> float:
        expected_collisions = num_points * _EQUAL_POPCOUNT_PROBABILITY ** (
            NUM_SEGMENTS * (1 - max_distance / num_blocks)
        )
        return math.comb(num_blocks, max_distance) * (1 + expected_collisions)

    num_blocks = min(
        range(max_distance + 1, NUM_SEGMENTS + 1), key=estimate_cost_per_point
    )
    masks = [
        sum(
            0b11 << 2 * axis
            for axis in range(NUM_SEGMENTS)
            if axis % num_blocks not in unbounded_blocks
        )
        for unbounded_blocks in combinations(range(num_blocks), max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    points_per_bucket: int = POINTS_PER_BUCKET,
) -> DataFrame:
    """Return edges (`one`, `other`) that form the same connected components as all pairs within `max_distance`.

    `fingerprints` must be materialised and unique on `fingerprint`. Matching pairs are reduced within each task, which
    emits at most one edge per point. Skewed cells are split into buckets, and each pair of buckets is compared in its
    own tile.
    """
    num_points = fingerprints.count()
    masks = build_grid_masks(num_points, max_distance)
    embedded = fingerprints.select(
        "fingerprint", embed_fingerprint(F.col("fingerprint")).alias("point")
    )
    cell_keys = F.array(
        [
            F.xxhash64(F.lit(grid_id), F.col("point").bitwiseAND(mask))
            for grid_id, mask in enumerate(masks)
        ]
    )
    cell_points = embedded.withColumn("cell", F.explode(cell_keys))

    bucket_counts = cell_points.groupBy("cell").agg(
        F.ceil(F.count("*") / points_per_bucket).alias("buckets")
    )
    skewed_cells = materialise(
        bucket_counts.filter(F.col("buckets") > 1), "crowded-cells"
    )
    cell_points = lookup_join(cell_points, skewed_cells, ["cell"], "left").fillna(
        {"buckets": 1}
    )
    replicated = cell_points.withColumn(
        "visited", F.explode(F.sequence(F.lit(0).cast("long"), F.col("buckets") - 1))
    )
    bucket_id = F.pmod(F.xxhash64("fingerprint"), "buckets")
    tiled = replicated.withColumn(
        "tile",
        F.xxhash64(
            "cell", F.least(bucket_id, "visited"), F.greatest(bucket_id, "visited")
        ),
    )

    def find_local_edges(table: pa.Table) -> pa.Table:
        columns = (
            column.to_numpy()
            for column in table.drop_columns("task").sort_by("tile").columns
        )
        nodes, roots = reduce_to_stars(_find_close_pairs(*columns, max_distance))
        return pa.table({"one": roots[nodes != roots], "other": nodes[nodes != roots]})

    estimated_shuffle_rows = num_points * len(masks) + points_per_bucket * (
        skewed_cells.agg(F.sum(F.col("buckets") ** 2)).first()[0] or 0
    )
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    task_id = F.pmod(
        "tile",
        F.lit(
            max(4 * num_partitions, math.ceil(estimated_shuffle_rows / POINTS_PER_TASK))
        ),
    ).alias("task")
    task_groups = tiled.select(task_id, "tile", "point", "fingerprint").groupBy("task")
    return task_groups.applyInArrow(find_local_edges, "one long, other long").distinct()


def _find_close_pairs(
    tiles: np.ndarray, points: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the pairs within `max_distance` in each run of equal `tiles`, comparing rows at offset 1, 2, and so on."""
    points = points.view(np.uint64)
    bits = fingerprints.view(np.uint64)
    rows = np.arange(len(tiles))
    for offset in count(1):
        rows = rows[rows + offset < len(tiles)]
        rows = rows[tiles[rows] == tiles[rows + offset]]
        if not len(rows):
            return
        candidates = rows[
            manhattan_distance(points[rows], points[rows + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= max_distance
        ]
        yield np.stack([fingerprints[matches], fingerprints[matches + offset]])
