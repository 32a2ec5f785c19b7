"""Iterative union-find over an edge list, without collecting any component into a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from actigrid.llm.frames import join_aggregate
from actigrid.sources.scratch import stage

LINKS_SCHEMA = "node long, parent long"
HELD_LINKS = 1 << 21


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its root, the smallest node in its connected component.

    Input and output rows have a ``node`` and a smaller ``parent``. Each iteration does one step of
    pointer jumping, repartitions by node and runs union-find within each partition. Partitioning
    by node keeps large components distributed across tasks.
    """
    edges = stage(edges, "links")
    while not _is_star_forest(edges):
        partitioned = (
            _jump_pointers(edges).repartition("node").sortWithinPartitions("node")
        )
        edges = stage(
            partitioned.mapInArrow(_union_partition_links, LINKS_SCHEMA), "links"
        )
    return edges


def union_links(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Run union-find in memory, linking each non-root node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = merge(np.arange(len(nodes)), *np.split(endpoints, 2))
    is_child = nodes[parents] != nodes
    return pa.table({"node": nodes[is_child], "parent": nodes[parents][is_child]})


def merge(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a fully compressed forest, keeping each parent the minimum of its component."""
    left, right = parents[left], parents[right]
    while (roots_differ := left != right).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
    return parents


def _union_partition_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on edges sorted by node, buffering about ``HELD_LINKS`` at a time.

    The last node's edge carries over to the next buffer so that all its edges are still merged.
    """

    def union_buffer(buffer: list[pa.RecordBatch]) -> pa.Table:
        return union_links(
            *(np.concatenate([chunk[i] for chunk in buffer]) for i in range(2))
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= HELD_LINKS:
            edges = union_buffer(buffer)
            yield from edges[:-1].to_batches()
            buffer = edges[-1:].to_batches()
    if buffer:
        yield from union_buffer(buffer).to_batches()


def _jump_pointers(edges: DataFrame) -> DataFrame:
    grandparents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
    joined = join_aggregate(edges, grandparents, "parent", "left")
    return joined.select("node", coalesce("above", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter((col("is_child") == 1) & (col("n") > 1)).isEmpty()
