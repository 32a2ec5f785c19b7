"""Tests for whitening against a NumPy reference, and covariance against exact rational arithmetic."""

import math
from dataclasses import asdict
from fractions import Fraction

import numpy as np
import pytest

from actigrid.llm import queries
from actigrid.llm.whitening import fit_whitening, whiten
from actigrid.llm.whitening_store import load_whitening, save_whitening
from actigrid.sources.readers import create_literal_table
from tests.llm.corpora import (
    collect_canonical_rows,
    sort_rows,
    with_conflicting_columns,
)

INVALID_VECTORS = [None, [1.0, None, 2.0], [math.nan, 0.0, 0.0], [0.0, -math.inf, 0.0]]


def create_embeddings_df(spark, vectors):
    rows = [(n or None, vector) for n, vector in enumerate(vectors)]
    return create_literal_table(spark, rows, "vec_id long, embedding array<double>")


def quantize_vectors(vectors, n_dims):
    return [
        tuple(math.floor(256 * c) for c in [*v, *[0] * (n_dims - len(v))])
        for v in vectors
    ]


def compute_scaled_offsets(points):
    """Return n * (point - mean) as Python integers, with n and the mean taken over distinct points."""
    distinct = np.array(list(set(points)), object)
    return len(distinct) * np.array(points, object) - distinct.sum(axis=0)


def test_query_matches_numpy_reference(spark, sample_study):
    rows = queries.read_embeddings(spark, sample_study).orderBy("vec_id").collect()
    points = quantize_vectors([row.embedding for row in rows], 64)
    distinct = np.array(list(set(points)))
    variances, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (points - distinct.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(variances[:-5:-1])
    )

    result = queries.whitened_embeddings(spark, sample_study)
    expected_dtypes = "bigint int bigint bigint double double double".split()
    assert [dtype for _, dtype in result.dtypes[:7]] == expected_dtypes
    table = result.orderBy("vec_id", "component").toArrow()
    actual = {
        name: table[name].to_numpy().reshape(-1, 4) for name in result.columns[:7]
    }
    signs = np.sign(actual["whitened"][0] / expected[0])
    np.testing.assert_allclose(actual["whitened"], expected * signs, atol=1e-9)
    assert np.allclose(
        actual["explained"], variances[:-5:-1] / variances.sum(), rtol=1e-12
    )
    assert (
        actual["deviation"].T == (compute_scaled_offsets(points) ** 2).sum(axis=1)
    ).all()
    assert (actual["n"] == len(distinct)).all() and (
        actual["component"] == [1, 2, 3, 4]
    ).all()
    assert 0 < actual["identity_error"].max() < 1e-12


@pytest.mark.parametrize(("middle", "spread"), [(0, 1), (-1e12, 0.1), (0, 1e13)])
def test_covariance_is_exact_with_large_mean_and_beyond_int64_range(
    spark, middle, spread
):
    vectors = (
        np.random.default_rng(0).normal(middle, spread, (60, 3)).cumsum(axis=1).tolist()
    )
    embeddings = create_embeddings_df(spark, vectors + vectors[:1] * 30)
    model = fit_whitening(embeddings)
    points = quantize_vectors(vectors, 3)
    offsets = compute_scaled_offsets(points)
    expected = [
        [float(Fraction(total, 60**3)) for total in row] for row in offsets.T @ offsets
    ]
    assert model.covariance.tolist() == expected

    actual = whiten(embeddings, model).orderBy("vec_id").collect()[:60]
    assert [row.deviation for row in actual] == (offsets**2).sum(axis=1).tolist()
    covariance = np.cov(np.transpose([row.whitened for row in actual]), bias=True)
    assert max(np.abs(covariance - np.eye(3)).max(), model.identity_error) < 1e-10


def test_handles_edge_case_rows_and_zero_variance_component(spark):
    valid_vectors = [
        [1.0, 1.0, 0.0],
        [1.0, 1.0, -0.0],
        [1.001, 1.0],
        [],
        [-1.0, -1.0, 2.0],
        [3.0] * 3,
    ]
    embeddings = with_conflicting_columns(
        create_embeddings_df(spark, valid_vectors + INVALID_VECTORS)
    )
    model = fit_whitening(embeddings, n_components=4)
    assert (model.n, len(model.variances)) == (
        4,
        2,
    ) and model.explained.sum() == pytest.approx(1)
    result = whiten(embeddings.withColumn("whitened", embeddings.vec_id), model)
    assert result.columns == [*embeddings.columns, "whitened", "deviation"]
    deviations = (compute_scaled_offsets(quantize_vectors(valid_vectors, 3)) ** 2).sum(
        axis=1
    )
    actual = [
        (vec_id, int(x))
        for vec_id, x in collect_canonical_rows(result, "vec_id", "deviation")
    ]
    assert actual == sort_rows((n or None, x) for n, x in enumerate(deviations))


def test_handles_equal_variances_and_extreme_doubles(spark):
    embeddings = create_embeddings_df(
        spark, [[x, y] for x in (-1e308, 1e308) for y in (-1e308, 1e308)]
    )
    model = fit_whitening(embeddings)
    assert model.explained.tolist() == [0.5, 0.5] and model.identity_error < 1e-12
    actual = whiten(embeddings, model).collect()
    assert [np.dot(row.whitened, row.whitened) for row in actual] == pytest.approx(
        [2] * 4
    )
    assert {row.deviation for row in actual} == {None}


@pytest.mark.parametrize("vectors", [[], [[]], [[0.5, 2.0]] * 3])
def test_empty_or_constant_input_returns_no_components(spark, vectors):
    embeddings = create_embeddings_df(spark, vectors + INVALID_VECTORS[: len(vectors)])
    result = whiten(embeddings, fit_whitening(embeddings))
    assert collect_canonical_rows(result, "whitened", "deviation") == [([], 0)] * len(
        vectors
    )


@pytest.mark.parametrize("n_vectors", [0, 40])
def test_loaded_model_matches_fitted_model_on_unseen_vectors(
    spark, tmp_path, n_vectors
):
    vectors = np.random.default_rng(0).uniform(0, 1e16, size=(45, 3)).tolist()
    model = fit_whitening(
        create_embeddings_df(spark, vectors[:n_vectors]), n_components=2
    )
    save_whitening(spark, model, str(tmp_path))
    loaded = load_whitening(spark, str(tmp_path))
    np.testing.assert_equal(asdict(loaded), asdict(model))
    held_out = create_embeddings_df(spark, vectors[40:])
    assert collect_canonical_rows(whiten(held_out, loaded)) == collect_canonical_rows(
        whiten(held_out, model)
    )
