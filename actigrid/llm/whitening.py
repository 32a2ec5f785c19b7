"""Whiten embeddings using an exact covariance matrix derived from variances.

Vectors are quantized to integers by flooring to a grid. Squared deviations from the mean are summed
for each dimension and for each pairwise sum of dimensions. The polarization identity then gives
``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``. Integer arithmetic avoids the catastrophic
cancellation this would cause in floating point and makes results independent of partitioning and
row order. Only the sums, one per pair of dimensions, are collected to the driver for ``eigh``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    concat,
    floor,
    lit,
    size,
    transform,
)

from actigrid.llm.batches import limit_batch_size
from actigrid.llm.frames import pack_columns
from actigrid.llm.vectors import as_lists, as_matrix, is_finite_vector, row_blocks
from actigrid.sources.scratch import scratch_scope, stage

MAX_DIMENSIONS = 4096
GRID = 256

_ADDED_COLUMNS = ("whitened", "deviation")
_LIMB_BITS = 32
_DEVIATION_PRECISION = 38


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """The result of ``fit_whitening`` on ``n`` distinct quantized vectors that sum to ``sums``.

    The columns of ``components`` are unit eigenvectors of ``covariance``, sorted by descending
    ``variances``. ``identity_error`` is the maximum absolute element-wise difference between the
    identity matrix and the covariance of all the training vectors after whitening.
    """

    grid: int
    n: int
    sums: np.ndarray
    covariance: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.covariance)


@scratch_scope()
def fit_whitening(
    df: DataFrame,
    n_components: int | None = None,
    vector_col: str = "embedding",
    grid: int = GRID,
) -> WhiteningModel:
    """Fit the top ``n_components`` (default: all) on vectors quantized as ``floor(grid * x)``.

    Quantized vectors are deduplicated so that duplicates do not bias the fit. Null vectors and
    those with null or non-finite elements are excluded. Short and empty vectors are zero-padded,
    and values are clamped to the range of a long. Zero-variance directions cannot be whitened and
    are dropped, so an empty DataFrame or a single vector yields no components. Each component's
    largest-magnitude element is positive. Tied variances get an arbitrary but deterministic basis.
    """
    if grid < 1 or n_components is not None and n_components < 1:
        raise ValueError("grid and n_components must be positive")
    limit_batch_size(df.sparkSession)
    valid_df = df.filter(is_finite_vector(col(vector_col)))
    dim = valid_df.agg(F.max(size(vector_col))).first()[0] or 0
    if dim > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors may have {MAX_DIMENSIONS} entries, but one has {dim}"
        )
    padded = concat(
        _quantize(vector_col, grid), array_repeat(lit(0), dim - size(vector_col))
    )
    points = stage(valid_df.select(padded.alias("point")).distinct(), "points")
    n = points.count()

    sums = _compute_exact_sums(
        points, dim, dim, lambda x: _upcast_if_overflow(x, len(x), 1).sum(axis=0)
    )
    covariance = _compute_covariance(points, _ExactMean(n, sums))
    variances, components = (x[..., ::-1] for x in np.linalg.eigh(covariance))
    rank = np.count_nonzero(
        variances > variances.max(initial=0) * dim * np.finfo(float).eps
    )
    variances, components = (
        x[..., :rank][..., :n_components] for x in (variances, components)
    )
    signs = [np.sign(column[np.abs(column).argmax()]) for column in components.T]
    model = WhiteningModel(grid, n, sums, covariance, variances, components * signs)
    return replace(model, identity_error=_identity_error(points, model))


def whiten(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Add the columns ``whitened``, an array with one value per component, and ``deviation``.

    ``deviation`` is the squared distance from the mean, scaled by ``n`` squared to make it an exact
    integer, or null if it exceeds 38 digits. Rows whose vector is null or has null or non-finite
    elements are dropped. Vectors are truncated or zero-padded to the model's dimension. Rows with
    null IDs and duplicate rows are preserved. Other columns pass through unless an added column
    of the same name replaces them. Empty input produces empty output.
    """
    mean = _ExactMean(model.n, model.sums)
    dim = len(model.sums)
    projection = model.components / np.sqrt(model.variances)

    def whiten_block(points: pa.Array) -> pa.StructArray:
        offsets = mean.offsets(as_matrix(points, dim, np.int64))
        exact_deviations = [
            x if x < 10**_DEVIATION_PRECISION else None
            for x in mean.deviations(offsets)
        ]
        whitened = as_lists(mean.centred(offsets) @ projection)
        deviations = pa.array(exact_deviations, pa.decimal128(_DEVIATION_PRECISION))
        return pa.StructArray.from_arrays([whitened, deviations], _ADDED_COLUMNS)

    @arrow_udf(f"whitened array<double>, deviation decimal({_DEVIATION_PRECISION}, 0)")
    def whiten_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays(
                [whiten_block(batch[block]) for block in row_blocks(len(batch), dim)]
            )

    limit_batch_size(df.sparkSession)
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for every reference.
    result_col = whiten_udf.asNondeterministic()(
        _quantize(vector_col, model.grid)
    ).alias("added")
    valid_df = df.filter(is_finite_vector(col(vector_col)))
    return valid_df.select(pack_columns(df, _ADDED_COLUMNS), result_col).select(
        "row.*", "added.*"
    )


class _ExactMean:
    """The mean ``sums / n``, stored exactly as a quotient and remainder: ``whole + rest / n``."""

    def __init__(self, n: int, sums: np.ndarray):
        self.n = max(n, 1)
        self.whole, self.rest = (sums // self.n).astype(np.int64), (
            sums % self.n
        ).astype(np.int64)

    def offsets(self, points: np.ndarray) -> np.ndarray:
        """Subtract the integer part of the mean, giving small integers regardless of ``n``."""
        return _upcast_if_overflow(points, 2, 1) - _upcast_if_overflow(self.whole, 2, 1)

    def centred(self, offsets: np.ndarray) -> np.ndarray:
        return offsets.astype(np.float64) - self.rest / self.n

    def deviations(self, offsets: np.ndarray) -> np.ndarray:
        """Return the row-wise sum of ``(n * offset - rest) ** 2``, computed in expanded form."""
        offsets = _upcast_if_overflow(offsets, self.n * len(self.rest), 2)
        remainder = self.rest.astype(object)
        squares = (offsets * offsets).sum(axis=1).astype(object)
        products = (offsets * self.rest).sum(axis=1).astype(object)
        return self.n**2 * squares - 2 * self.n * products + sum(remainder * remainder)


def _quantize(vector_col: str, grid: int) -> Column:
    return transform(vector_col, lambda x: floor(x.cast("double") * grid))


def _upcast_if_overflow(values: np.ndarray, n_terms: int, power: int) -> np.ndarray:
    """Upcast to Python integers if summing ``n_terms`` values raised to ``power`` may overflow."""
    max_abs = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    return values if n_terms * max_abs**power < 2**63 else values.astype(object)


def _compute_covariance(points: DataFrame, mean: _ExactMean) -> np.ndarray:
    dim, n = len(mean.rest), mean.n
    rows, cols = np.triu_indices(dim, 1)

    def sum_squares(block: np.ndarray) -> np.ndarray:
        offsets = np.ascontiguousarray(
            _upcast_if_overflow(mean.offsets(block), 4 * len(block), 2).T
        )
        totals = [np.einsum("ij,ij->i", offsets, offsets)]
        for i in range(dim - 1):
            pair_sums = offsets[i] + offsets[i + 1 :]
            totals.append(np.einsum("ij,ij->i", pair_sums, pair_sums))
        return np.concatenate(totals)

    # Correcting for the fractional part of the mean gives each variance scaled by n squared.
    remainders = np.concatenate([mean.rest, mean.rest[rows] + mean.rest[cols]]).astype(
        object
    )
    scaled_vars = (
        n * _compute_exact_sums(points, dim, len(remainders), sum_squares)
        - remainders * remainders
    )
    dim_vars = scaled_vars[:dim]
    pair_vars = scaled_vars[dim:]
    covariance = np.diag((dim_vars / n**2).astype(np.float64))
    off_diagonal = (pair_vars - dim_vars[rows] - dim_vars[cols]) / (2 * n**2)
    covariance[rows, cols] = covariance[cols, rows] = off_diagonal
    return covariance


def _compute_exact_sums(
    points: DataFrame,
    dim: int,
    n_totals: int,
    aggregate_block: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum the results of ``aggregate_block`` over all blocks as arbitrary-precision integers.

    Each task splits its partial sums into fixed-width limbs that Spark can sum as longs.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_totals, object)
        for block in _iter_matrix_blocks(batches, dim):
            totals += aggregate_block(block).astype(object)
        signs = np.sign(totals)
        remaining = np.abs(totals)
        shift = 0
        while len(idx := np.flatnonzero(remaining)):
            limb = (signs[idx] * (remaining[idx] % 2**_LIMB_BITS)).astype(np.int64)
            yield pa.record_batch(
                {"total": idx, "place": np.full_like(idx, shift), "digit": limb}
            )
            remaining = remaining >> _LIMB_BITS
            shift = shift + _LIMB_BITS

    partial_sums = points.mapInArrow(
        sum_partition, "total long, place long, digit long"
    )
    limb_sums = partial_sums.groupBy("total", "place").sum("digit").toArrow()
    idx, shifts, values = (column.to_numpy() for column in limb_sums.columns)
    totals = np.zeros(n_totals, object)
    np.add.at(totals, idx, values.astype(object) << shifts.astype(object))
    return totals


def _identity_error(points: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    Whitened points have zero mean, so their covariance is the mean of their outer products.
    """
    mean = _ExactMean(model.n, model.sums)
    n_components = len(model.variances)
    projection = model.components / np.sqrt(model.variances)

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_components, n_components))
        for block in _iter_matrix_blocks(batches, len(projection)):
            whitened = mean.centred(mean.offsets(block)) @ projection
            gram += whitened.T @ whitened
        rows, cols = np.triu_indices(n_components)
        yield pa.record_batch(
            {"first": rows, "second": cols, "total": gram[rows, cols]}
        )

    partial_sums = points.mapInArrow(
        compute_gram_matrix, "first long, second long, total double"
    )
    identity = (col("first") == col("second")).cast("int")
    error = F.abs(F.sum("total") / mean.n - identity).alias("error")
    return (
        partial_sums.groupBy("first", "second")
        .agg(error)
        .agg(F.max("error"))
        .first()[0]
        or 0.0
    )


def _iter_matrix_blocks(
    batches: Iterator[pa.RecordBatch], dim: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in row_blocks(len(batch), dim):
            yield as_matrix(batch["point"][block], dim, np.int64)
