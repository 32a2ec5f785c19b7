"""Partition the unit sphere into overlapping cells using spherical k-means."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod, size, struct, xxhash64

from actigrid.llm.vectors import as_matrix, row_blocks

_SAMPLES_PER_CELL = 32
_MIN_SAMPLES_PER_CELL = 4
_MAX_ITERATIONS = 12


def fit_centroids(
    vectors: DataFrame, n_cells: int, min_angle: float, max_sample_values: int
) -> np.ndarray:
    """Fit up to ``n_cells`` unit centroids that are at least ``min_angle`` apart.

    Expects distinct, non-zero vectors. Fitting uses a hash-based sample of the vectors with the
    most common dimension, capped at ``max_sample_values`` elements in total. The minimum angle
    keeps a cluster of near-duplicates in one cell instead of replicating it across many.
    """
    vector_dim = size("vector")
    vector_hash = xxhash64("vector")
    dim_counts = vectors.groupBy(vector_dim.alias("width")).count()
    count, dim = dim_counts.agg(F.max(struct("count", "width"))).first()[0] or (0, 1)
    if not count:
        return np.ones((1, 1))
    max_samples = max(max_sample_values // dim, 1)
    n_cells = min(n_cells, math.ceil(max_samples / _MIN_SAMPLES_PER_CELL))
    n_samples = min(n_cells * _SAMPLES_PER_CELL, max_samples)
    # Prefilter to shrink the sort, oversampling by many standard deviations to leave enough rows.
    prefilter = (vector_dim == dim) & (
        pmod(vector_hash, lit(count)) < 2 * n_samples + 100
    )
    sample = (
        vectors.select("vector")
        .filter(prefilter)
        .orderBy(vector_hash)
        .limit(n_samples)
        .toArrow()
    )
    unit_vectors = normalize_rows(as_matrix(sample["vector"].combine_chunks(), dim))
    return _drop_close_centroids(
        _run_spherical_kmeans(
            unit_vectors, _drop_close_centroids(unit_vectors[:n_cells], min_angle)
        ),
        min_angle,
    )


def assign_cells(vector: Column, centroids: np.ndarray, margin: float) -> Column:
    """Return a struct of the nearest cell (``home``), all assigned ``cells`` and their ``cosines``.

    ``cells`` is sorted ascending and contains the home cell plus every cell whose boundary with it
    is within the angle ``margin`` of the vector. A vector whose dimension differs from that of the
    centroids is assigned only to cell -1.
    """
    dim = centroids.shape[1]

    def assign_block(vectors: pa.Array) -> pa.StructArray:
        dim_matches = pc.list_value_length(vectors).to_numpy() == dim
        cosines = normalize_rows(as_matrix(vectors, dim)) @ centroids.T
        home_cells = cosines.argmax(axis=1)
        cosine_gaps = cosines.max(axis=1, keepdims=True) - cosines
        rows, cells = np.nonzero(cosine_gaps <= 2 * math.sin(margin))
        distances = np.linalg.norm(
            centroids[home_cells[rows]] - centroids[cells], axis=1
        )
        in_margin = dim_matches[rows] & (
            cosine_gaps[rows, cells] <= distances * math.sin(margin)
        )
        rows, cells = (
            x[in_margin | (cells == home_cells[rows])] for x in (rows, cells)
        )
        offsets = np.searchsorted(rows, np.arange(len(home_cells) + 1)).astype(np.int32)
        columns = (
            np.where(dim_matches[rows], x, -1) for x in (cells, cosines[rows, cells])
        )
        lists = (pa.ListArray.from_arrays(offsets, values) for values in columns)
        names = ["home", "cells", "cosines"]
        return pa.StructArray.from_arrays(
            [np.where(dim_matches, home_cells, -1), *lists], names
        )

    @arrow_udf("home long, cells array<long>, cosines array<double>")
    def assign_cells_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            blocks = row_blocks(len(batch), 8 * max(centroids.shape))
            yield pa.concat_arrays([assign_block(batch[block]) for block in blocks])

    return assign_cells_udf(vector)


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to keep its squares in range without rounding error."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    matrix = rescale_rows(matrix)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _run_spherical_kmeans(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Alternate between assigning vectors by cosine similarity and recomputing unit centroids."""
    labels = None
    for _ in range(_MAX_ITERATIONS):
        blocks = row_blocks(len(unit_vectors), len(centroids))
        new_labels = np.concatenate(
            [(unit_vectors[block] @ centroids.T).argmax(axis=1) for block in blocks]
        )
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, unit_vectors)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids
        )
    return centroids


def _drop_close_centroids(centroids: np.ndarray, min_angle: float) -> np.ndarray:
    keep_mask = np.zeros(len(centroids), bool)
    max_cosine = math.cos(min(min_angle, math.pi))
    for block in row_blocks(len(centroids), len(centroids)):
        for i, too_close in enumerate(
            centroids[block] @ centroids.T > max_cosine, block.start
        ):
            keep_mask[i] = not (too_close & keep_mask).any()
    return centroids[keep_mask]
