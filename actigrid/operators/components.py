"""Find connected components in a graph whose nodes are the days of a recording.

Uses alternating large-star and small-star contraction (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014), so a chain of any length converges in logarithmically many iterations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, least, struct, when

from actigrid.sources.scratch import checkpoint


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node directly to its root, the smallest node in its component.

    Input and output are distinct ``series_id``, ``node``, ``parent`` rows with ``parent < node``.
    """
    edges = checkpoint(edges)
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = array(
        struct(col("node").alias("centre"), col("parent").alias("other")),
        struct(col("parent").alias("centre"), col("node").alias("other")),
    )
    return edges.select("series_id", inline(both_directions))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("series_id", "centre")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return degrees.filter(
        (col("least") < col("centre")) & (col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of the node and its neighbours."""
    min_node = least(
        "centre", F.min("other").over(Window.partitionBy("series_id", "centre"))
    )
    return (
        _symmetrize_edges(edges)
        .withColumn("parent", min_node)
        .filter(col("other") > col("centre"))
        .select("series_id", col("other").alias("node"), "parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parent = F.min("parent").over(Window.partitionBy("series_id", "node"))
    node = when(col("parent") == min_parent, col("node")).otherwise(col("parent"))
    return edges.select(
        "series_id", node.alias("node"), min_parent.alias("parent")
    ).distinct()
