"""Test candidate event suppression, matching and calibration against brute-force references."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from actigrid.learning.calibration import calibrate_candidate_scores
from actigrid.operators.suppression import suppress_candidates
from actigrid.queries.sleep import rule_detector_precision
from actigrid.sources.readers import create_literal_table
from actigrid.sources.schemas import CANDIDATES_SCHEMA, EVENTS
from actigrid.study import Study
from tests.helpers import make_annotation_rows, collect_sorted_rows


@pytest.fixture(params=["awkward_study", "sample_study"])
def study(request, spark):
    return Study(spark, request.getfixturevalue(request.param))


def sort_by_score_desc(candidates):
    scored = [row for row in candidates.collect() if row.score is not None]
    return sorted(scored, key=lambda row: (-row.score, row.row_id))


def get_ground_truth_steps(annotations):
    steps = defaultdict(list)
    for row in set(annotations.collect()):
        if row.step is not None:
            steps[row.series_id, row.event].append(row.step)
    return dict(steps)


def greedy_suppression(candidates, radius):
    selected_by_key = defaultdict(list)
    for row in sort_by_score_desc(candidates):
        selected = selected_by_key[row.series_id, row.event]
        if all(abs(row.step - other.step) > radius for other in selected):
            selected.append(row)
    return sorted(tuple(row) for rows in selected_by_key.values() for row in rows)


def greedy_average_precision(ranked_candidates, ground_truth, event, tolerance):
    unmatched = {
        key: list(steps) for key, steps in ground_truth.items() if key[1] == event
    }
    n_true_events = sum(map(len, unmatched.values()))
    outcomes = []
    for row in ranked_candidates:
        if (steps := unmatched.get((row.series_id, row.event))) is not None:
            matches = sorted(
                (abs(s - row.step), s) for s in steps if abs(s - row.step) <= tolerance
            )
            if matches:
                steps.remove(matches[0][1])
            outcomes.append((row.score, bool(matches)))
    precision_sum = 0
    for score in (score for score, hit in outcomes if hit):
        hits_at_threshold = [
            hit for other_score, hit in outcomes if other_score >= score
        ]
        precision_sum += sum(hits_at_threshold) / len(hits_at_threshold)
    n_matched = sum(hit for _, hit in outcomes)
    return (
        event,
        tolerance,
        n_true_events,
        len(outcomes),
        n_matched,
        pytest.approx(precision_sum / n_true_events),
    )


def test_suppression_matches_greedy_reference(study):
    candidates = study.table("event_candidates")
    assert collect_sorted_rows(suppress_candidates(candidates)) == greedy_suppression(
        candidates, 360
    )


@pytest.mark.parametrize("shape", ["rising", "falling", "level", "random"])
def test_suppression_resolves_chains_across_tiles(spark, shape):
    rng = random.Random(shape)
    steps = sorted(rng.choices(range(400), k=1_500))
    score_fns = {
        "rising": lambda step: step / 400,
        "falling": lambda step: 1 - step / 400,
        "level": lambda _: 0.5,
        "random": lambda _: rng.random(),
    }
    rows = [
        (n, "a", step, "onset", score_fns[shape](step)) for n, step in enumerate(steps)
    ]
    candidates = create_literal_table(spark, rows, CANDIDATES_SCHEMA)
    selected = suppress_candidates(candidates, radius=3, tile_steps=90)
    assert collect_sorted_rows(selected) == greedy_suppression(candidates, 3)


def test_suppression_matches_greedy_reference_on_small_random_series(spark):
    rng = random.Random(0)
    positions = [(str(n), rng.randrange(90)) for n in range(300) for _ in range(n % 60)]
    rows = [
        (n, *position, "onset", rng.randint(1, 6) / 6)
        for n, position in enumerate(positions)
    ]
    candidates = create_literal_table(spark, rows, CANDIDATES_SCHEMA)
    for radius, tile_steps in [(0, 5), (2, 1), (4, 11)]:
        selected = suppress_candidates(candidates, radius, tile_steps)
        assert collect_sorted_rows(selected) == greedy_suppression(candidates, radius)


def test_suppression_job_count_does_not_scale_with_chain_length(spark):
    def count_jobs(n_tiles):
        rows = [(step, "a", step, "onset", 0.5) for step in range(0, 100 * n_tiles, 2)]
        candidates = create_literal_table(spark, rows, CANDIDATES_SCHEMA)
        spark.sparkContext.setJobGroup(f"chain of {n_tiles}", "")
        selected = suppress_candidates(candidates, radius=3, tile_steps=100).collect()
        spark.sparkContext.setJobGroup("", "")
        assert sorted(map(tuple, selected)) == rows[::2]
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"chain of {n_tiles}")
        )

    assert count_jobs(30) <= count_jobs(3) + 1


def test_calibration_matches_isotonic_regression(study):
    candidates = study.table("event_candidates")
    annotations = study.annotations()
    ground_truth = get_ground_truth_steps(annotations)
    hits = defaultdict(list)
    for row in sort_by_score_desc(candidates):
        if steps := ground_truth.get((row.series_id, row.event)):
            hits[row.event, row.score].append(
                any(abs(s - row.step) <= 120 for s in steps)
            )

    expected = []
    for event in EVENTS:
        keys = sorted(key for key in hits if key[0] == event)
        # The first fitted value is the minimum prefix mean. Repeat on the remaining scores.
        while keys:
            n = n_hits = 0
            prefixes = []
            for end, key in enumerate(keys, 1):
                n = n + len(hits[key])
                n_hits = n_hits + sum(hits[key])
                prefixes.append((n_hits / n, end))
            hit_rate, end = min(prefixes)
            expected += [
                (*k, len(hits[k]), sum(hits[k]), pytest.approx(hit_rate))
                for k in keys[:end]
            ]
            keys = keys[end:]
    assert (
        collect_sorted_rows(calibrate_candidate_scores(candidates, annotations))
        == expected
    )
