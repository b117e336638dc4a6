"""Minimum-label propagation over a geographic graph, used for shortest paths and connected components.

Advancing one edge per shuffle would take as many shuffles as the longest path has edges. Instead, the graph is
partitioned into spatial tiles of bounded size. In each iteration, every tile converges locally and sends its updated
boundary labels to neighbouring tiles, so the iteration count depends on the tile boundaries a path crosses rather than
on its edge count. Tiling affects only performance: iteration continues until no label changes.
"""

import heapq
from collections.abc import Callable, Sequence
from functools import cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.balance import lookup_join, materialise_unless_small
from meteolake.operators.proximity import (
    assign_tiles,
    pairwise_distances_km,
    to_radians,
    split_large_halos,
)
from meteolake.session import register_module_by_value
from meteolake.sources.scratch import materialise

register_module_by_value(__name__)

# Per-task limits on the number of edges and on the number of label layers held for their endpoints.
LINKS_PER_TILE = 100_000
LAYERS_PER_TASK = 16

PASSES_BETWEEN_MERGES = 8

# Maps a node's index within its tile to the target indices and lengths of its outgoing edges.
OutgoingEdges = Callable[[int], tuple[np.ndarray, np.ndarray]]
# Maps a tile's rows to its nodes and their outgoing edges.
GraphReader = Callable[[pa.Table], tuple[pa.Array, OutgoingEdges]]


def propagate_labels(
    links: DataFrame, labels: DataFrame, kept_apart: Sequence[str] = ()
) -> DataFrame:
    """For each node, compute the minimum over all labelled nodes of their label plus the path length from them.

    `links` has `source`, `target`, a non-negative `length` and the source's `point`. `labels` has `layer`, `node` and
    `label`; each integer layer is an independent problem on the same graph. The result has the same columns as
    `labels`. If some columns of `links` partition it into disconnected subgraphs, passing them as `kept_apart`
    improves the tiling. Both DataFrames are read several times, so they should be cheap to compute.
    """
    tiled_edges = assign_tiles(links, LINKS_PER_TILE, ["source", "target"], kept_apart)
    endpoints = tiled_edges.select(
        "tile", F.explode(F.array("source", "target")).alias("node"), "source"
    )
    members = endpoints.groupBy("node", "tile").agg(
        F.max(F.col("node") == F.col("source")).alias("sends")
    )
    tiles = tiled_edges.select("tile", "source", "target", "length")
    return _propagate_until_converged(
        tiles,
        _read_edge_list_graph,
        materialise_unless_small(members, "tile-members"),
        labels,
    )


def propagate_labels_within_radius(
    tiles_with_halos: DataFrame, radius_km: float, labels: DataFrame
) -> DataFrame:
    """Like `propagate_labels`, with an edge between any two points within `radius_km`. Edges exist only inside tasks."""
    tiles = split_large_halos(tiles_with_halos)
    members = tiles.select("node", "tile", F.col("resident").alias("sends"))
    return _propagate_until_converged(
        tiles, partial(_read_radius_graph, radius_km=radius_km), members, labels
    )


def _propagate_until_converged(
    tiles: DataFrame, read_graph: GraphReader, members: DataFrame, labels: DataFrame
) -> DataFrame:
    updates = labels.withColumn("origin", F.lit(None).cast("long"))
    tile_labels = None
    for iteration in count(1):
        # A tile has already converged on the labels it produced, so they do not reactivate it.
        is_fresh = (F.col("sends") & ~F.col("origin").eqNullSafe(F.col("tile"))).cast(
            "int"
        )
        messages = lookup_join(updates, members, ["node"]).select(
            "tile", "layer", "node", "label", is_fresh.alias("fresh")
        )
        # This is the only write per iteration. If no row is fresh, partition pruning lets the check skip every file.
        messages = materialise(messages, "labels", partition_by="fresh")
        tile_labels = (
            messages.drop("fresh")
            if tile_labels is None
            else tile_labels.unionByName(messages.drop("fresh"))
        )
        if messages.filter("fresh = 1").isEmpty():
            return _min_label_per_node(labels.unionByName(tile_labels.drop("tile")))
        if iteration % PASSES_BETWEEN_MERGES == 0:
            tile_labels = materialise(
                _min_label_per_node(tile_labels, "tile"), "labels"
            )
        updates = _relax_active_tiles(
            tiles,
            read_graph,
            tile_labels,
            messages.filter("fresh = 1").select("tile", "layer").distinct(),
        )


def _min_label_per_node(labels: DataFrame, *group_cols: str) -> DataFrame:
    return labels.groupBy(*group_cols, "layer", "node").agg(
        F.min("label").alias("label")
    )


def _relax_active_tiles(
    tiles: DataFrame,
    read_graph: GraphReader,
    tile_labels: DataFrame,
    active_tiles: DataFrame,
) -> DataFrame:
    """Relax the edges of each active tile and return the labels that decreased, with that tile as their `origin`."""
    batch = F.floor(F.col("layer") / LAYERS_PER_TASK).alias("batch")
    task_tiles = active_tiles.select("tile", batch).distinct().join(tiles, "tile")
    task_labels = lookup_join(
        tile_labels, active_tiles, ["tile", "layer"], "left_semi"
    ).select("tile", batch, "layer", "node", "label")
    output_schema = tile_labels.select(
        "layer", "node", "label", F.col("tile").alias("origin")
    ).schema

    def relax_tile(key: tuple, labels: pa.Table, tile: pa.Table) -> pa.Table:
        nodes, get_outgoing_edges = read_graph(tile)
        layers, layer_indices = np.unique(
            labels["layer"].to_numpy(), return_inverse=True
        )
        values = labels["label"].to_numpy()
        unreached = np.inf if values.dtype.kind == "f" else np.iinfo(values.dtype).max
        initial = np.full((len(layers), len(nodes)), unreached, values.dtype)
        np.minimum.at(
            initial,
            (layer_indices, pc.index_in(labels["node"], nodes).to_numpy()),
            values,
        )
        relaxed = np.array(
            [
                _run_multi_source_dijkstra(
                    layer.copy(), layer < unreached, get_outgoing_edges
                )
                for layer in initial
            ]
        )
        layer_indices, node_indices = np.nonzero(relaxed < initial)
        updates = [
            layers[layer_indices],
            nodes.take(node_indices),
            relaxed[layer_indices, node_indices],
            np.full(len(layer_indices), key[0].as_py()),
        ]
        return pa.table(updates, ["layer", "node", "label", "origin"])

    # Both sides derive from the same table, so rename the grouping keys to avoid ambiguous column references.
    grouped_tiles = task_tiles.withColumnsRenamed(
        {"tile": "own_tile", "batch": "own_batch"}
    ).groupBy("own_tile", "own_batch")
    return (
        task_labels.groupBy("tile", "batch")
        .cogroup(grouped_tiles)
        .applyInArrow(relax_tile, output_schema)
    )


def _read_edge_list_graph(links: pa.Table) -> tuple[pa.Array, OutgoingEdges]:
    endpoints = pa.concat_arrays(
        [links[name].combine_chunks() for name in ("source", "target")]
    ).dictionary_encode()
    sources, targets = endpoints.indices.to_numpy().reshape(2, -1)
    order = np.argsort(sources)
    offsets = sources[order].searchsorted(np.arange(len(endpoints.dictionary) + 1))
    targets, lengths = targets[order], links["length"].to_numpy()[order]
    return endpoints.dictionary, lambda i: (
        targets[offsets[i] : offsets[i + 1]],
        lengths[offsets[i] : offsets[i + 1]],
    )


def _read_radius_graph(
    members: pa.Table, radius_km: float
) -> tuple[pa.Array, OutgoingEdges]:
    points = to_radians(members["point"])

    @cache
    def get_outgoing_edges(node_index: int) -> tuple[np.ndarray, np.ndarray]:
        (distances,) = pairwise_distances_km(points[:, [node_index]], points)
        return np.flatnonzero(distances <= radius_km), distances[distances <= radius_km]

    return members["node"].combine_chunks(), get_outgoing_edges


def _run_multi_source_dijkstra(
    min_labels: np.ndarray, is_labelled: np.ndarray, get_outgoing_edges: OutgoingEdges
) -> np.ndarray:
    """Run Dijkstra's algorithm with every labelled node as a source."""
    queue = sorted(
        zip(min_labels[is_labelled].tolist(), np.flatnonzero(is_labelled).tolist())
    )
    while queue:
        label, node = heapq.heappop(queue)
        if label > min_labels[node]:
            continue
        targets, lengths = get_outgoing_edges(node)
        candidates = min_labels[node] + lengths
        is_improved = candidates < min_labels[targets]
        for candidate, target in zip(
            candidates[is_improved].tolist(), targets[is_improved].tolist()
        ):
            min_labels[target] = min(min_labels[target], candidate)
            heapq.heappush(queue, (candidate, target))
    return min_labels
