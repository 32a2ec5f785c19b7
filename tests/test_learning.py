"""Test model accuracy on held-out recordings and similarity search against brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor

from actigrid.learning import clusters, hidden_states, neighbours
from actigrid.learning.clusters import cluster_days, refine_clusters
from actigrid.learning.neighbours import find_similar_days
from actigrid.operators.clock import timeline
from actigrid.sources.readers import create_literal_table
from actigrid.sources.schemas import CANDIDATES_SCHEMA, EVENTS
from tests.helpers import run_reference_sql, collect_sorted_rows

SAMPLE_KEY = ["series_id", "step"]


@pytest.fixture(scope="module")
def truth(sample_study):
    return (
        run_reference_sql("labelled_samples", sample_study)
        .to_pandas()
        .set_index(SAMPLE_KEY)
        .sort_index()
    )


def to_pandas_by_sample(df):
    return df.toArrow().to_pandas().set_index(SAMPLE_KEY).sort_index()


def compute_roc_auc(is_positive, scores):
    n = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n * (n + 1) / 2) / (
        n * (len(scores) - n)
    )


def create_profiles_df(spark, series_ids, vectors):
    rows = zip(
        series_ids, range(len(vectors)), np.asarray(vectors, dtype=float).tolist()
    )
    return create_literal_table(
        spark, rows, "series_id string, day_index long, activities array<double>"
    )


def test_similar_days_has_high_recall(spark):
    rng = np.random.default_rng(0)
    vectors = rng.random((1_500, 4)) @ rng.random((4, 24))
    vectors += rng.normal(0, 0.05, vectors.shape)
    vectors[::3] = vectors[0]
    series_ids = np.where(np.arange(1_500) < 500, 0, rng.integers(1, 60, 1_500)).astype(
        str
    )
    matches = (
        find_similar_days(create_profiles_df(spark, series_ids, vectors), tile_days=128)
        .toArrow()
        .to_pandas()
    )

    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    distances[series_ids[:, None] == series_ids] = np.inf
    assert (
        matches.groupby("day_index").other_day_index.nunique().tolist() == [3] * 1_500
    )
    np.testing.assert_allclose(
        matches.distance, distances[matches.day_index, matches.other_day_index]
    )
    third_nearest = np.sort(distances)[matches.day_index, 2]
    assert (matches.distance <= third_nearest + 1e-9).mean() >= 0.95


def test_similar_days_expands_search_when_other_series_are_rare(spark):
    vectors = np.outer(np.arange(700), np.ones(24))
    matches = find_similar_days(
        create_profiles_df(spark, ["a"] * 698 + ["b"] * 2, vectors), recall=0
    )
    counts = (
        matches.groupBy("series_id", "day_index")
        .count()
        .groupBy("series_id", "count")
        .count()
    )
    assert sorted(counts.collect()) == [("a", 2, 698), ("b", 3, 2)]


def test_compared_pairs_grow_subquadratically(spark, monkeypatch):
    pair_counts = []

    def search_spy(days, targets, cells, *args, search=neighbours._search):
        probes = days.select(cells.alias("cells")).select(
            explode("cells").alias("cell")
        )
        pairs = probes.join(targets.groupBy("cell").count(), "cell").agg(F.sum("count"))
        pair_counts[-1] += pairs.first()[0] or 0
        return search(days, targets, cells, *args)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    rng = np.random.default_rng(0)
    basis = rng.random((6, 24))
    for n_days in (1_000, 9_000):
        vectors = rng.random((n_days, 6)) @ basis + rng.normal(0, 0.05, (n_days, 24))
        pair_counts.append(0)
        profiles = create_profiles_df(spark, np.arange(n_days).astype(str), vectors)
        matches = (
            find_similar_days(profiles).where("day_index < 500").toArrow().to_pandas()
        )
        third_nearest = np.array(
            [np.sort(np.linalg.norm(vectors - v, axis=1))[3] for v in vectors[:500]]
        )
        assert (
            matches.distance <= third_nearest[matches.day_index] + 1e-9
        ).mean() >= 0.95
    assert pair_counts[1] / pair_counts[0] < 9**1.65 and pair_counts[1] < 0.1 * 9_000**2


def test_clustering_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="had not settled"):
        refine_clusters(
            create_profiles_df(spark, "aaaa", [[0], [1], [10], [20]]),
            [[5.0]],
            n_clusters=3,
        )


def test_hmm_fit_is_independent_of_block_size_and_warns_if_not_converged(spark):
    rng = np.random.default_rng(0)
    signal = rng.normal(
        np.repeat(rng.integers(0, 2, 40), 5)[:, None], 1, (200, 3)
    ).tolist()
    rows = [
        ("train", "a", n, *values, n in (0, 90, 101)) for n, values in enumerate(signal)
    ]
    observation_ddl = ", ".join(
        f"{name} double" for name in hidden_states.OBSERVATION_COLUMNS
    )
    schema = f"source string, series_id string, minute_index long, {observation_ddl}, after_gap boolean"
    minutes = create_literal_table(spark, rows, schema)
    fits = []
    for block_size in (3, 1_000):
        with_blocks = minutes.withColumn(
            "block", floor(col("minute_index") / block_size)
        )
        with pytest.warns(UserWarning, match="still improving"):
            fits.append(
                hidden_states.fit_activity_states(with_blocks, 2, 2, tolerance=0)
            )
    np.testing.assert_allclose(fits[0].transitions, fits[1].transitions, rtol=1e-9)
    np.testing.assert_allclose(fits[0].means, fits[1].means, rtol=1e-9)


def test_clustering_converges(spark):
    vectors = np.random.default_rng(0).random((400, 24))
    rows = collect_sorted_rows(
        cluster_days(create_profiles_df(spark, ["a"] * 400, vectors))
    )
    cluster_ids = np.array([row[2] for row in rows])
    actual_distances = [row[3] for row in rows]
    assert list(dict.fromkeys(cluster_ids)) == [0, 1, 2, 3]
    centroids = np.array(
        [vectors[cluster_ids == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    np.testing.assert_allclose(actual_distances, distances[np.arange(400), cluster_ids])
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.99


def test_cluster_count_is_capped_at_distinct_profile_count(spark):
    assignments = cluster_days(
        create_profiles_df(spark, "aaabb", [[0.3], [0.1], [0.1], [0.3], [0.1]])
    )
    assert [row[2] for row in collect_sorted_rows(assignments)] == [0, 1, 1, 0, 1]


def test_empty_cluster_is_reinitialized(spark):
    days = create_profiles_df(spark, "aaaa", [[0], [1], [10], [20]])
    _, refined_clusters = refine_clusters(days, [[5.0], [500.0], [900.0]], n_clusters=3)
    assert [cluster["mean"] for cluster in refined_clusters] == [[0.5], [10], [20]]


def test_hidden_states_and_transitions_are_recovered(spark):
    rng = np.random.default_rng(0)
    transitions = np.array([[0.95, 0.05, 0], [0, 0.9, 0.1], [0.2, 0, 0.8]])
    means = np.array([[-3, -6, 0.2], [0, -4, 0.5], [2, -2, 1.5]])
    states = [0]
    while len(states) < 6_000:
        states.append(rng.choice(3, p=transitions[states[-1]]))
    signal = rng.normal(means[states], 0.8).astype(object)
    signal[::50] = None
    rows = [
        ("train", "a", n // 720, n, *values, n == 0) for n, values in enumerate(signal)
    ]
    observation_ddl = ", ".join(
        f"{name} double" for name in hidden_states.OBSERVATION_COLUMNS
    )
    minutes = create_literal_table(
        spark,
        rows,
        f"source string, series_id string, block long, minute_index long, {observation_ddl}, "
        "after_gap boolean",
    )
    model = hidden_states.fit_activity_states(minutes, n_states=3)
    np.testing.assert_allclose(model.means, means, atol=0.1)
    np.testing.assert_allclose(model.transitions, transitions, atol=0.03)
    decoded = collect_sorted_rows(
        hidden_states.assign_states(model, minutes), "minute_index", "state"
    )
    assert np.mean([state == states[minute] for minute, state in decoded]) >= 0.97
