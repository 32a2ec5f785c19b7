"""Test that sketches stay within their error bounds and model fits are optimal."""

from functools import cache

import numpy as np
import pandas as pd
import pytest
from actigrid.queries import activity, quality
from tests.helpers import run_reference_sql


@pytest.fixture(scope="module", params=["awkward_study", "sample_study"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def samples(folder):
    return run_reference_sql("placed_samples", folder).to_pandas()


def test_approx_distinct_angles_is_within_five_percent(spark, folder, samples):
    dates = samples.event_start.dt.strftime("%Y-%m-%d")
    rollup_input = pd.concat(
        [samples.assign(day_text=dates), samples.assign(day_text="all")]
    )
    exact_counts = rollup_input.groupby(["series_id", "day_text"]).anglez.agg(
        ["count", "nunique"]
    )
    rows = sorted(quality.approx_distinct_angles(spark, folder).collect())
    assert [row[:2] for row in rows] == list(exact_counts.index)
    for row, (n_readings, n_distinct) in zip(rows, exact_counts.to_numpy()):
        assert row.n_readings == n_readings
        assert abs(row.estimate - n_distinct) <= max(0.05 * n_distinct, 2)


def test_daily_rhythm_matches_least_squares_fit(spark, folder, samples):
    expected = {}
    for series_id, group in samples.query("is_valid and enmo.notna()").groupby(
        "series_id"
    ):
        if (group.slot // 720).nunique() >= 12:
            angle = 2 * np.pi * group.slot / 17_280
            design = np.column_stack(
                [np.ones(len(group)), np.cos(angle), np.sin(angle)]
            )
            weights, (rss,), *_ = np.linalg.lstsq(
                design, np.log1p(group.enmo).clip(0, 5)
            )
            fit = (
                len(group),
                *weights,
                np.hypot(*weights[1:]),
                np.sqrt(rss / len(group)),
            )
            expected[series_id] = pytest.approx(fit, abs=1e-8)
    fits = activity.fit_daily_rhythm(spark, folder).collect()
    assert expected and {row[0]: row[1:] for row in fits} == expected


def test_change_points_minimize_segmentation_cost(spark, folder, samples):
    def compute_phase_cost(levels):
        return np.var(levels) * len(levels) + 0.01

    @cache
    def compute_min_cost(levels):
        splits = range(1, len(levels) + 1)
        return min(
            (
                compute_phase_cost(levels[:n]) + compute_min_cost(levels[n:])
                for n in splits
            ),
            default=0,
        )

    non_null = samples.dropna(subset="enmo")
    levels = (
        np.log1p(non_null.enmo)
        .groupby([non_null.series_id, non_null.day_index, non_null.slot // 180])
        .mean()
    )
    rows = activity.activity_change_points(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == list(levels.index.droplevel(2).unique())
    for series_id, day_index, n_quarters, cost, phase_starts in rows:
        day_levels = levels[series_id, day_index]
        first_start, *change_points = (
            day_levels.index.get_loc(int(start)) for start in phase_starts.split(",")
        )
        assert (first_start, n_quarters) == (0, len(day_levels))
        assert cost == pytest.approx(compute_min_cost(tuple(day_levels)))
        assert cost == pytest.approx(
            sum(map(compute_phase_cost, np.split(day_levels.to_numpy(), change_points)))
        )
