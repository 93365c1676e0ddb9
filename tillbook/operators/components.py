"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the longest chain, and no step collects a node's neighbours
in a single task. Between iterations, each task also merges components locally using its own edges.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.scratch import checkpoint

EDGE_SCHEMA = "node bigint, leader bigint"

_EDGES_IN_MEMORY = 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `leader`, the minimum node of its component. Leaders get no row.

    `edges` has the bigint columns `node` and `leader`, where `leader` is the smaller of the two.
    """
    edges = checkpoint(_merge_within_tasks(edges.distinct()))
    while not _is_star_forest(edges):
        edges = checkpoint(_large_star(edges).distinct())
        edges = checkpoint(_merge_within_tasks(_small_star(edges).distinct()))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("leader").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "leader")
    joined = lookup_join(edges, min_neighbours, ["leader"], "left")
    return joined.select("node", F.coalesce("least", "leader").alias("leader"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges), ["node"])
    node = F.when(F.col("leader") == F.col("least"), F.col("node")).otherwise(
        F.col("leader")
    )
    return joined.select(node.alias("node"), F.col("least").alias("leader"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple leaders and no leader has a leader of its own."""
    endpoints = edges.select("node", F.lit(1).alias("led")).unionByName(
        edges.select(F.col("leader").alias("node"), F.lit(0).alias("led"))
    )
    unconverged = (F.max("led") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def reduce_to_stars(pairs: np.ndarray) -> np.ndarray:
    """Reduce node pairs to a minimal set of (node, leader) edges with the same connectivity."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(root, np.maximum(*edges.T), np.minimum(*edges.T))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return np.column_stack([nodes, nodes[root]])[nodes != nodes[root]]


def merge_links(links: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce arrays of node pairs to fewer edges within a task, using a bounded buffer."""
    buffer, count = [], 0
    for pairs in links:
        buffer.append(pairs)
        count += len(pairs)
        if count >= _EDGES_IN_MEMORY:
            buffer = [reduce_to_stars(np.concatenate(buffer))]
            count = len(buffer[0])
            if count >= _EDGES_IN_MEMORY // 2:
                yield _to_edge_batch(buffer.pop())
                count = 0
    if count:
        yield _to_edge_batch(reduce_to_stars(np.concatenate(buffer)))


def _to_edge_batch(stars: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": stars[:, 0], "leader": stars[:, 1]})


def _merge_within_tasks(edges: DataFrame) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_links(np.column_stack(batch.columns) for batch in batches)

    return edges.select("node", "leader").mapInArrow(merge_partition, EDGE_SCHEMA)
