"""Connected components of a graph of any size, by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.chunks import Columns, map_batches
from meteolake.operators.balance import lookup_join
from meteolake.sources.scratch import materialise

# Maximum number of edges a task buffers before reducing them.
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the edge list (`one`, `other`) with the `root` of its connected component.

    Each iteration maps every node to the node with the lowest seeded hash among itself and its neighbours, then merges
    nodes with the same target. This removes a constant fraction of the nodes, so even a path graph takes a logarithmic
    number of iterations. Once at most `links_per_task` edges remain, a single task resolves them. Every iteration is
    materialised in shared scratch storage.
    """
    edges = materialise(edges.select("one", "other"), "links")
    node_mappings = []
    for iteration in count():
        if edges.count() <= links_per_task:
            break
        node_mappings.append(
            materialise(_find_min_neighbours(edges, iteration), "moves")
        )
        edges = materialise(_merge_nodes(edges, node_mappings[-1]), "links")

    roots = materialise(
        map_batches(
            edges.repartition(1), _resolve_local_components, "node long, root long"
        ),
        "roots",
    )
    for node_mapping in reversed(node_mappings):
        mapping_with_roots = lookup_join(
            node_mapping, roots.withColumnRenamed("node", "to"), ["to"], "left"
        )
        roots = materialise(
            mapping_with_roots.select("node", F.coalesce("root", "to").alias("root")),
            "roots",
        )
    return roots


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    priorities = [
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("lot"), F.col(endpoint).alias("to")
        )
        for endpoint in ("one", "other")
    ]
    candidates = edges.select(
        F.explode(F.array("one", "other")).alias("node"),
        F.least(*priorities).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["to"].alias("to"))


def _merge_nodes(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    for endpoint in ("one", "other"):
        edges = lookup_join(
            edges, node_mapping.toDF(endpoint, f"{endpoint}_to"), [endpoint]
        )
    contracted_edges = edges.select(
        F.least("one_to", "other_to").alias("one"),
        F.greatest("one_to", "other_to").alias("other"),
    )
    return contracted_edges.filter(F.col("one") != F.col("other")).distinct()


def _resolve_local_components(chunks: Iterator[list[pa.Array]]) -> Iterator[Columns]:
    yield reduce_to_stars(
        np.stack([column.to_numpy() for column in columns]) for columns in chunks
    )


def reduce_to_stars(batches: Iterable[np.ndarray]) -> np.ndarray:
    """Reduce edge batches of shape `(2, n)` to one edge from each node to the smallest node in its component."""
    edge_buffer = [np.empty((2, 0), np.int64)]
    num_new_edges = 0
    for edges in batches:
        edge_buffer.append(edges)
        num_new_edges += edges.shape[1]
        if num_new_edges > EDGES_PER_TASK:
            edge_buffer = [_build_star_edges(np.hstack(edge_buffer))]
            num_new_edges = 0
    return _build_star_edges(np.hstack(edge_buffer))


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parents]])
