"""Group near-duplicate embeddings using k-means cells, blocked cosine similarity and union-find.

Identical vectors with the same label are collapsed into one *node*. Spherical k-means assigns each
node to its nearest cell and to any cell whose boundary is close, so similar pairs are rarely
separated. Nodes that share a label and a cell are compared by matrix multiplication (Abbas et al.,
2023). A pair is counted only in its first shared cell. Pairs are never materialized: each task
emits a link count and one union-find parent per node.

Large cells are split into tiles of bounded size, which are compared pairwise in separate tasks.
Dense clusters of near-duplicates skip this step. Nodes within half the threshold angle of their
centroid, the cell's *core*, are all linked by the triangle inequality and only need to be counted.
They are compared only with the *rim*, the nodes close enough to the centroid to link to the core.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from actigrid.llm.batches import limit_batch_size
from actigrid.llm.frames import pack_columns, index_range, join_aggregate
from actigrid.llm.spherical_cells import fit_centroids, assign_cells, rescale_rows
from actigrid.llm.union_find import find_roots, merge
from actigrid.llm.vectors import as_matrix, is_finite_vector, row_blocks
from actigrid.sources.scratch import stage, stage_result

_CELL_KEY = ["label", "width", "cell"]
# Angular tolerance, well above cosine rounding error, that keeps every bound conservative.
_EPSILON = 1e-6


@dataclass(frozen=True)
class CosineDedupConfig:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    A vector is also assigned to cells within ``overlap`` times half the threshold angle. At 1, no
    links are missed but vectors are replicated to many cells; the default misses a few per thousand
    pairs right at the threshold in 64 dimensions. ``cells`` defaults to the square root of the
    largest label's size. Centroids are fitted on a sample of at most ``sample_values`` vector
    elements, and each tile holds about ``tile_values`` elements.
    """

    threshold: float = 0.98
    overlap: float = 1 / 3
    cells: int | None = None
    sample_values: int = 1 << 23
    tile_values: int = 1 << 18

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 <= self.overlap <= 1):
            raise ValueError(
                "threshold must be between 0 and 1, and overlap from 0 to 1"
            )
        if (
            min(
                self.sample_values,
                self.tile_values,
                1 if self.cells is None else self.cells,
            )
            < 1
        ):
            raise ValueError("Cells, samples and tiles need positive sizes")

    @property
    def angle(self) -> float:
        return math.acos(self.threshold)


def group_similar_vectors(
    rows: DataFrame, config: CosineDedupConfig = CosineDedupConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id, embedding, label`` row.

    Only rows with the same label and vector dimension are compared, in double precision; the
    threshold is inclusive. ``n_links`` counts the other directly linked rows, ``component_id`` is
    the minimum id in the connected component, and ``kept`` is true if the row has that id.

    Rows are never linked if the label is null, or if the vector is null, empty, zero or contains a
    null or non-finite element. Duplicate rows link to each other and get identical results. A null
    id is kept only if all ids in its group are null. Other columns are ignored. Empty input gives
    empty output.
    """
    component_id = col("least.vec_id")
    is_kept = col("vec_id").eqNullSafe(component_id).alias("kept")
    groups = _assign_groups(rows, config)
    return groups.select(
        "vec_id", "n_links", component_id.alias("component_id"), is_kept
    )


def deduplicate_vectors(
    rows: DataFrame, config: CosineDedupConfig = CosineDedupConfig()
) -> DataFrame:
    """Keep exactly one row with the minimum id per group, preserving all columns.

    Groups are defined as in ``group_similar_vectors``. Exact duplicates are kept once, and ties are
    broken by content, so the result is deterministic.
    """
    representatives = (
        _assign_groups(rows, config)
        .filter(col("own") == col("least.own"))
        .select("own")
    )
    row_number = F.row_number().over(
        Window.partitionBy("own").orderBy(xxhash64(to_json("row")))
    )
    ranked = rows.select(pack_columns(rows), _row_key().alias("own")).withColumn(
        "copy", row_number
    )
    return (
        ranked.filter(col("copy") == 1)
        .join(representatives, "own", "left_semi")
        .select("row.*")
    )


def _assign_groups(rows: DataFrame, config: CosineDedupConfig) -> DataFrame:
    """Return each row's ``vec_id``, row key (``own``), ``n_links`` and group representative.

    The representative's id and row key are in the ``least`` struct.
    """
    spark = rows.sparkSession
    vector = col("embedding")
    is_valid = (
        col("label").isNotNull()
        & is_finite_vector(vector)
        & exists(vector, lambda x: x != 0)
    )
    node_key = when(is_valid, _hash_key("label", vector)).alias("key")

    def compute_groups() -> DataFrame:
        keyed_vectors = rows.filter(is_valid).select(
            node_key, "label", vector.alias("vector")
        )
        nodes = stage_result(
            spark, "nodes", lambda: _build_nodes_with_cells(keyed_vectors, config)
        )
        links = stage(_find_links(nodes, config), "found")
        roots = find_roots(
            links.select("node", "parent").filter(col("parent") < col("node"))
        )
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("others"))
        node_groups = (
            nodes.join(degrees, "node", "left")
            .join(roots, "node", "left")
            .select(
                "key",
                coalesce("parent", "node").alias("group"),
                (coalesce("others", lit(0)) + col("copies") - 1).alias("n_links"),
            )
        )
        keyed_rows = stage(
            rows.select("vec_id", node_key, _row_key().alias("own")), "named"
        )
        return _with_group_representative(keyed_rows, node_groups)

    limit_batch_size(spark)
    return stage_result(spark, "groups", compute_groups)


def _hash_key(*columns: Column | str) -> Column:
    """Return a 128-bit hash key over the given columns."""
    return struct(
        *(xxhash64(lit(salt), *columns).alias(salt) for salt in ("high", "low"))
    )


def _row_key() -> Column:
    return _hash_key(col("vec_id").isNull(), "vec_id", "label", "embedding")


def _build_nodes_with_cells(
    keyed_vectors: DataFrame, config: CosineDedupConfig
) -> DataFrame:
    """Build one node per distinct vector and label, with an id, ``copies`` count and cells."""
    first_aggs = (first(name).alias(name) for name in ("label", "vector"))
    nodes = stage(
        keyed_vectors.groupBy("key").agg(*first_aggs, count("*").alias("copies")),
        "distinct",
    )
    max_label_size = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    n_cells = config.cells or math.ceil(math.sqrt(max_label_size))
    # Separating centroids by twice the threshold angle keeps core nodes out of other cells.
    min_separation = 2 * config.angle + 4 * _EPSILON
    centroids = fit_centroids(nodes, n_cells, min_separation, config.sample_values)
    margin = config.overlap * config.angle / 2 + _EPSILON
    assigned = nodes.withColumn("place", assign_cells(col("vector"), centroids, margin))
    node_id = monotonically_increasing_id().alias("node")
    return assigned.select(
        *nodes.columns, node_id, size("vector").alias("width"), "place.*"
    )


def _find_links(nodes: DataFrame, config: CosineDedupConfig) -> DataFrame:
    """Return rows of ``node``, a ``parent`` in the same group, and a partial ``n_links`` count."""
    half_angle = config.angle / 2
    cosine = col("cosine")
    cell = col("cell")
    in_core = (cell == col("home")) & (cosine > math.cos(max(half_angle - _EPSILON, 0)))
    in_rim = ~in_core & (cosine >= math.cos(3 * half_angle + _EPSILON))
    exploded_cells = inline(arrays_zip("cells", "cosines")).alias("cell", "cosine")
    members = nodes.select("*", exploded_cells).withColumns(
        {"core": in_core, "rim": in_rim}
    )

    def count_tiles(condition: Column) -> Column:
        return ceil(count_if(condition) * col("width") / config.tile_values).cast("int")

    is_core = col("core")
    tile_plans = members.groupBy(*_CELL_KEY).agg(
        count_tiles(~is_core).alias("outer_tiles"),
        count_tiles(is_core).alias("core_tiles"),
        count_tiles(col("rim")).alias("rim_tiles"),
        F.min(when(is_core, col("node"))).alias("parent"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
    )
    # Most cells fit in one tile and have no core, so they need no tiling plan.
    tile_plans = stage(tile_plans.filter("outer_tiles > 1 or core_tiles > 0"), "plans")
    members_with_plan = members.join(tile_plans, _CELL_KEY, "left")
    core_links = members_with_plan.filter(is_core).selectExpr(
        "node", "parent", "core_copies - copies as n_links"
    )

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        return _compare(tile_pair, config.threshold)

    tile_pairs = _assign_tile_pairs(members_with_plan).groupBy(
        *_CELL_KEY, "low", "high"
    )
    return core_links.unionByName(
        tile_pairs.applyInArrow(compare_tiles, core_links.schema)
    )


def _assign_tile_pairs(members_with_plan: DataFrame) -> DataFrame:
    """Replicate each node to its tile pairs, where ``low`` is the left tile and ``high`` the right.

    Non-core tiles are paired with each other and with themselves. Core tiles have negative ids and
    are paired with rim tiles.
    """
    outer_tiles = coalesce("outer_tiles", lit(1))
    core_tiles = col("core_tiles")
    rim_tiles = col("rim_tiles")
    is_core = col("core")

    def hash_to_tile(n_tiles: Column) -> Column:
        return pmod(xxhash64("node"), greatest(n_tiles, lit(1))).cast("int")

    def build_pairs(tile: Column, other_tiles: Column) -> Column:
        return transform(
            other_tiles,
            lambda other: struct(
                least(tile, other).alias("low"),
                greatest(tile, other).alias("high"),
                (tile <= other).alias("left"),
                (tile >= other).alias("right"),
            ),
        )

    core_tile_ids = transform(
        index_range(when(col("rim"), core_tiles)), lambda tile: -1 - tile
    )
    tile_pairs = concat(
        build_pairs(
            hash_to_tile(outer_tiles), index_range(when(~is_core, outer_tiles))
        ),
        build_pairs(
            -1 - hash_to_tile(core_tiles), index_range(when(is_core, rim_tiles))
        ),
        build_pairs(hash_to_tile(rim_tiles), core_tile_ids),
    )
    earlier_cells = F.filter("cells", lambda cell: cell < col("cell")).alias("earlier")
    return members_with_plan.select(
        *_CELL_KEY, "node", "copies", "vector", earlier_cells, inline(tile_pairs)
    )


def _compare(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Link nodes in the left and right tiles by cosine similarity, one row block at a time."""
    tile_pair = tile_pair.sort_by("node")
    vectors = rescale_rows(
        as_matrix(tile_pair["vector"].combine_chunks(), tile_pair["width"][0].as_py())
    )
    norms = np.linalg.norm(vectors, axis=1)
    nodes = tile_pair["node"].to_numpy()
    copies = tile_pair["copies"].to_numpy()
    all_left, right = (
        np.flatnonzero(tile_pair[side].to_numpy()) for side in ("left", "right")
    )
    is_self_pair = tile_pair["low"][0] == tile_pair["high"][0]
    right_matrix = vectors[right].T
    earlier_cells = _membership_matrix(tile_pair["earlier"].combine_chunks())
    parents = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for block in row_blocks(len(all_left), len(right)):
        left = all_left[block]
        linked = (
            vectors[left] @ right_matrix / np.outer(norms[left], norms[right])
            >= threshold
        )
        if is_self_pair:
            linked &= left[:, None] < right
        left = left[linked.any(axis=1)]
        linked = linked[linked.any(axis=1)]
        linked &= earlier_cells[left] @ earlier_cells[right].T == 0
        n_links[left] += linked @ copies[right]
        n_links[right] += copies[left] @ linked
        row_indices, col_indices = np.nonzero(
            linked & (parents[left, None] != parents[right])
        )
        parents = merge(parents, left[row_indices], right[col_indices])
    links = pa.table({"node": nodes, "parent": nodes[parents], "n_links": n_links})
    return links.filter(n_links > 0)


def _membership_matrix(cells: pa.ListArray) -> np.ndarray:
    """Multi-hot encode the cell lists; two rows have a nonzero dot product if they share a cell."""
    unique_cells, col_indices = np.unique(
        cells.flatten().to_numpy(), return_inverse=True
    )
    matrix = np.zeros((len(cells), len(unique_cells)), np.float32)
    matrix[pc.list_parent_indices(cells).to_numpy(), col_indices] = 1
    return matrix


def _with_group_representative(
    keyed_rows: DataFrame, node_groups: DataFrame
) -> DataFrame:
    sort_key = struct(col("vec_id").isNull().alias("nameless"), "vec_id", "own")
    members = stage(join_aggregate(keyed_rows, node_groups, "key"), "members")
    representatives = members.groupBy("group").agg(F.min(sort_key).alias("least"))
    singletons = keyed_rows.filter(col("key").isNull()).withColumns(
        {"least": sort_key, "n_links": lit(0)}
    )
    return (
        join_aggregate(members, representatives, "group")
        .drop("group")
        .unionByName(singletons)
        .drop("key")
    )
