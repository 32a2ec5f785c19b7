"""Measure how many similarity links in a dataset are missed at k-means cell boundaries.

Recall depends on the vector distribution, so tune ``CosineDedupConfig.overlap`` by measuring it.
The selected queries are compared by brute force, tile by tile, with every row that has the same
label. The cost is the number of queries times the number of rows, so size the query set accordingly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    greatest,
    inline,
    lit,
    pmod,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from actigrid.functions.numeric import coalesce_zero
from actigrid.llm.embedding_dedup import CosineDedupConfig
from actigrid.llm.frames import index_range, join_aggregate
from actigrid.llm.spherical_cells import rescale_rows
from actigrid.llm.vectors import as_matrix, is_finite_vector, row_blocks
from actigrid.sources.scratch import stage

_COUNT_COLUMNS = ("n_queries", "n_found", "n_true")


def measure_recall(
    df: DataFrame,
    groups: DataFrame,
    is_query: Column,
    config: CosineDedupConfig = CosineDedupConfig(),
) -> DataFrame:
    """Return one row with ``n_queries``, link counts ``n_found`` and ``n_true``, and ``recall``.

    ``groups`` is the output of ``group_similar_vectors`` for ``df``, and ``is_query`` is a predicate
    on ``vec_id``. Nulls, invalid vectors, ties at the threshold and duplicate rows are handled as in
    that function, and other columns are ignored. Recall is 1 when there are no true links,
    including for empty input.
    """
    vector = col("embedding")
    is_valid = (
        col("label").isNotNull()
        & is_finite_vector(vector)
        & exists(vector, lambda x: x != 0)
    )
    blocking_key = struct("label", size(vector).alias("width")).alias("kind")
    counts = count("*").alias("copies"), count_if(is_query).alias("asked")
    nodes = stage(
        df.filter(is_valid).groupBy(blocking_key, vector).agg(*counts), "nodes"
    )

    def count_links(tile_pair: pa.Table) -> pa.Table:
        return pa.table({"n_true": [_count_links(tile_pair, config.threshold)]})

    tile_pairs = _assign_tile_pairs(nodes, config.tile_values).groupBy(
        "kind", "query_tile", "row_tile"
    )
    true_counts = tile_pairs.applyInArrow(count_links, "n_true long")
    self_link_correction = nodes.select((-col("asked")).alias("n_true"))
    found_counts = groups.filter(is_query).selectExpr(
        "1 as n_queries", "n_links as n_found"
    )
    partials = true_counts.union(self_link_correction).unionByName(
        found_counts, allowMissingColumns=True
    )
    totals = partials.agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    )
    return totals.withColumn(
        "recall", coalesce(try_divide("n_found", "n_true"), lit(1.0))
    )


def _assign_tile_pairs(nodes: DataFrame, tile_values: int) -> DataFrame:
    """Pair each query tile with every row tile that has the same label and vector dimension."""
    is_query = col("asked") > 0

    def count_tiles(n_nodes: Column) -> Column:
        return ceil(n_nodes * col("kind.width") / tile_values).cast("int")

    def hash_to_tile(n_tiles_col: str) -> Column:
        return pmod(F.hash("embedding"), greatest(n_tiles_col, lit(1)))

    def build_assignment(
        query_tile: Column, row_tile: Column, as_query: bool
    ) -> Column:
        tiles = query_tile.alias("query_tile"), row_tile.alias("row_tile")
        return struct(*tiles, lit(as_query).alias("as_query"))

    tile_counts = nodes.groupBy("kind").agg(
        count_tiles(count_if(is_query)).alias("query_tiles"),
        count_tiles(count("*")).alias("row_tiles"),
    )
    row_tile_ids = index_range(when(is_query, col("row_tiles")))
    query_tile_ids = index_range(col("query_tiles"))
    assignments = concat(
        transform(
            row_tile_ids,
            lambda tile: build_assignment(
                hash_to_tile("query_tiles"), tile, as_query=True
            ),
        ),
        transform(
            query_tile_ids,
            lambda tile: build_assignment(
                tile, hash_to_tile("row_tiles"), as_query=False
            ),
        ),
    )
    return join_aggregate(nodes, tile_counts, "kind").select(
        *nodes.columns, inline(assignments)
    )


def _count_links(tile_pair: pa.Table, threshold: float) -> int:
    embeddings = tile_pair["embedding"].combine_chunks()
    vectors = rescale_rows(as_matrix(embeddings, len(embeddings[0])))
    norms = np.linalg.norm(vectors, axis=1)
    is_query = tile_pair["as_query"].to_numpy()
    query_indices = np.flatnonzero(is_query)
    row_indices = np.flatnonzero(~is_query)
    query_counts = tile_pair["asked"].to_numpy()
    row_counts = tile_pair["copies"].to_numpy()[row_indices]
    row_vectors_t, n_links = vectors[row_indices].T, 0
    for block in row_blocks(len(query_indices), len(row_indices)):
        block_indices = query_indices[block]
        is_linked = (
            vectors[block_indices]
            @ row_vectors_t
            / np.outer(norms[block_indices], norms[row_indices])
            >= threshold
        )
        n_links += int(query_counts[block_indices] @ (is_linked @ row_counts))
    return n_links
