"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    when,
)

from lossrun.llm.batches import Columns, map_batches
from lossrun.sources.scratch import materialize

_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (node, root) edges, return the smallest node in each node's component as its ``root``.

    The root itself has no row. In every iteration, tasks first contract their local edges to stars,
    leaving each node with at most one neighbour per task. Each node then hooks to its smallest
    neighbour and shortcuts to that neighbour's parent, and its other edges move to the parents
    (Liu and Tarjan, 2019). This halves all path lengths. Each iteration is materialized.
    """
    edges = materialize(edges)
    while True:
        stars = map_batches(
            edges.select("node", "root"), _shrink_to_stars, "node long, root long"
        )
        adjacency = materialize(
            stars.groupBy("node").agg(collect_set("root").alias("roots"))
        )
        min_root = array_min("roots")
        node_edges = adjacency.select(
            "node", min_root.alias("parent"), explode("roots").alias("root")
        )
        root_parents = adjacency.select(
            col("node").alias("root"), min_root.alias("above")
        )
        is_hook = col("root") == col("parent")
        edges = materialize(
            node_edges.join(root_parents, "root", "left").select(
                when(is_hook, col("node")).otherwise(col("parent")).alias("node"),
                coalesce("above", "root").alias("root"),
                (~is_hook | isnotnull("above")).alias("moved"),
            )
        )
        if edges.where("moved").isEmpty():
            return edges.drop("moved")


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def _shrink_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = np.stack(pa.concat_batches(chunk).columns)
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[
            local_connected_components(
                len(nodes), *node_indices.reshape(endpoints.shape)
            )
        ]
        yield {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
