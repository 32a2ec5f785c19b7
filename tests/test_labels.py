"""Test annotation cleaning, sleep states and proximity scores against hand-computed values."""

from datetime import datetime

import pytest
from actigrid.operators.annotations import clean_annotations
from actigrid.operators.blocks import BLOCK_STEPS
from actigrid.operators.labels import label_samples
from actigrid.operators.samples import prepare_samples
from tests.helpers import (
    create_annotations_df,
    make_annotation_rows,
    make_sample_rows,
    collect_sorted_rows,
    create_samples_df,
)

TWO_MISSING_NIGHTS = [(7200, 12960), (None, None), (None, None), (59040, 64800)]
SPARSE_STEPS = range(0, 800 * BLOCK_STEPS, BLOCK_STEPS)


def make_august_datetime(day, *time_parts):
    return datetime(2023, 8, day, *time_parts)


@pytest.fixture(scope="module")
def labels(spark):
    """Return labelled rows indexed by series ID and step."""
    cases = {
        "missing nights": (range(0, 70_000, 40), TWO_MISSING_NIGHTS),
        "one event": (range(2_000), [(1000,)]),
        "close events": (range(2_000), [(1000, 1005)]),
        "same step": (range(20), [(10, 10)]),
        "in a gap": ([0, 1, 2, 8, 9], [(1, 5)]),
        "sparse": (SPARSE_STEPS, [(SPARSE_STEPS[400],)]),
        "unannotated": (range(3), []),
    }
    samples = [
        row
        for name, (steps, _) in cases.items()
        for row in make_sample_rows(steps, series_id=name)
    ]
    events = [
        row
        for name, (_, nights) in cases.items()
        for row in make_annotation_rows(*nights, series_id=name)
    ]
    intervals = clean_annotations(create_annotations_df(spark, events))
    labelled = label_samples(
        prepare_samples(create_samples_df(spark, samples)), intervals
    )
    by_series = {name: {} for name in cases}
    for row in labelled.collect():
        assert row.step not in by_series[row.series_id]
        by_series[row.series_id][row.step] = row
    return by_series


def test_missing_nights_merge_into_unknown_interval_between_awake_intervals(spark):
    intervals = clean_annotations(
        create_annotations_df(spark, make_annotation_rows(*TWO_MISSING_NIGHTS))
    )
    assert collect_sorted_rows(
        intervals, "step2", "event_start", "event_end", "target", "length"
    ) == [
        (
            7200,
            make_august_datetime(14, 22),
            make_august_datetime(15, 5, 59, 55),
            0,
            5040,
        ),
        (12960, make_august_datetime(15, 6), make_august_datetime(15, 8), 1, 1440),
        (14400, None, None, -1, None),
        (
            57600,
            make_august_datetime(17, 19, 59, 55),
            make_august_datetime(17, 21, 59, 55),
            1,
            1440,
        ),
        (
            59040,
            make_august_datetime(17, 22),
            make_august_datetime(18, 5, 59, 55),
            0,
            5040,
        ),
        (64800, make_august_datetime(18, 6), make_august_datetime(18, 8), 1, 1440),
    ]


def test_first_onset_without_step_is_retained_with_null_position(spark):
    intervals = clean_annotations(
        create_annotations_df(spark, make_annotation_rows((None, 5_000)))
    )
    assert collect_sorted_rows(intervals, "event", "target", "step2") == [
        ("onset", 0, None),
        ("wakeup", 1, 5_000),
    ]


def test_state_is_forward_filled_between_interval_starts(labels):
    expected = {
        7160: -1,
        7200: 0,
        12920: 0,
        12960: 1,
        14400: -1,
        57560: -1,
        57600: 1,
        69960: 1,
    }
    assert {
        step: labels["missing nights"][step].target for step in expected
    } == expected


def test_score_decreases_by_band_on_both_sides_of_event(labels):
    expected = {
        639: None,
        640: 1,
        699: 1,
        700: 2,
        987: 9,
        988: 10,
        998: 10,
        999: 11,
        1000: 11,
    }
    expected |= {1001: 11, 1002: 10, 1012: 10, 1013: 9, 1360: 1, 1361: None}
    assert {step: labels["one event"][step].target_sw for step in expected} == expected


def test_score_sums_distinct_bands(labels):
    expected = {990: 19, 995: 10, 1000: 21, 1001: 21, 1002: 20, 1010: 10}
    assert {
        step: labels["close events"][step].target_sw for step in expected
    } == expected


def test_later_event_takes_precedence_at_same_step(labels):
    row = labels["same step"][10]
    assert (row.target, row.target_sw, row.event_end) == (
        1,
        11,
        make_august_datetime(14, 14, 0, 50),
    )


def test_event_in_a_gap_is_ignored(labels):
    assert [labels["in a gap"][step].target for step in (0, 1, 2, 8, 9)] == [
        -1,
        0,
        0,
        0,
        0,
    ]


def test_distance_is_measured_in_samples_across_blocks(labels):
    expected = {39: None, 40: 1, 399: 11, 400: 11, 413: 9, 760: 1, 761: None}
    assert {
        n: labels["sparse"][SPARSE_STEPS[n]].target_sw for n in expected
    } == expected


def test_recording_without_annotations_is_labelled_unknown(labels):
    assert {(row.target, row.target_sw) for row in labels["unannotated"].values()} == {
        (-1, None)
    }
