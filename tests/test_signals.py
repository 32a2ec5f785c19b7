"""Test resampling, imputation and tuning against hand-computed values."""

import pytest

from actigrid.cadence import Cadence
from actigrid.functions.bands import Bands
from actigrid.operators.blocks import BLOCK_STEPS
from actigrid.operators.imputation import impute_recordings, find_missing_steps
from actigrid.queries import features, sleep
from tests.helpers import (
    make_annotation_rows,
    make_sample_rows,
    collect_sorted_rows,
    create_samples_df,
)
from tests.studies import write_study


def test_resampling_supports_custom_rate_and_bands(spark, tmp_path):
    angles = [4.0, 1.0, 3.0, 2.0, None, None, 7.0, 9.0]
    samples = make_sample_rows([0, 1, 2, 3, 4, 8, 9, 17], angles)
    with_duplicate = samples + samples[:1]
    study = write_study(
        tmp_path,
        wrist_samples=with_duplicate,
        sleep_annotations=make_annotation_rows((5, 13)),
    )
    resampled = features.resample_recordings(spark, study, 20, Bands([1], [3], 5))
    assert collect_sorted_rows(
        resampled, "step", "anglez", "slot", "anglez_numrepeat", "target", "target_sw"
    ) == [
        (0, 2.0, 2160, 0, -1, 3),
        (1, None, 2161, -1, 0, 5),
        (2, 7.0, 2162, 0, 0, 3),
        (4, 9.0, 2164, 0, 0, None),
    ]


@pytest.mark.parametrize("seconds", [0, 2, 12, 35])
def test_resampling_rejects_invalid_interval(spark, awkward_study, seconds):
    with pytest.raises(ValueError, match="must"):
        features.resample_recordings(spark, awkward_study, seconds)


def test_imputation_uses_first_applicable_rule(spark):
    # Six steps per day. Angle 7 repeats a day apart (steps 3 and 9), so it is treated as filler.
    rows = make_sample_rows([0, 2, 3, 7, 9, 11], [0.0, 4.0, 7.0, 8.0, 7.0, None])
    imputed = impute_recordings(
        create_samples_df(spark, rows * 2), max_bridge=2, cadence=Cadence(6)
    )
    expected_by_step = {
        0: (0.0, "measured"),
        1: (2.0, "interpolated"),
        2: (4.0, "measured"),
    }
    expected_by_step |= {6: (0.0, "profile"), 7: (8.0, "measured"), 8: (4.0, "profile")}
    expected = [
        (step, *expected_by_step.get(step, (None, "none"))) for step in range(12)
    ]
    result = collect_sorted_rows(
        imputed, "step", "anglez", "anglez_source", "enmo_source"
    )
    assert [row[:3] for row in result] == expected
    assert [result[step][3] for step in (5, 9, 11)] == ["profile", "none", "measured"]


def test_interpolates_max_gap_across_block_boundary_but_not_wider_gap(spark):
    steps = [BLOCK_STEPS - 179, BLOCK_STEPS + 1, BLOCK_STEPS + 182]
    imputed = impute_recordings(
        create_samples_df(spark, make_sample_rows(steps, [-90.0, 90.0, 0.0]))
    )
    angles = [angle for _, angle in collect_sorted_rows(imputed, "step", "anglez")]
    assert angles == [*range(-90, 91), *[None] * 180, 0]


def test_missing_steps_in_long_gap_are_distributed_across_partitions(spark):
    missing = find_missing_steps(
        create_samples_df(spark, make_sample_rows([3, 100 * BLOCK_STEPS]))
    )
    partition_sizes = (
        missing.selectExpr("spark_partition_id() as task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == 100 * BLOCK_STEPS - 4
    assert max(size for _, size in partition_sizes) < 30 * BLOCK_STEPS


def test_tuning_supports_custom_grid_and_breaks_ties_by_lower_threshold(
    spark, tmp_path
):
    # Four still samples span a block boundary, with movement before and after.
    steps = range(BLOCK_STEPS - 4, BLOCK_STEPS + 4)
    samples = make_sample_rows(steps, [0.0, 20.0, 20.5, 21.0, 21.5, 22.0, 40.0, 60.0])
    annotations = make_annotation_rows((None, steps[0]), (steps[2], steps[6]))[1:]
    study = write_study(tmp_path, wrist_samples=samples, sleep_annotations=annotations)
    assert collect_sorted_rows(
        sleep.tune_stillness_rule(spark, study, [3, 1, 0.5, 1], [5, 4])
    ) == [
        (0.5, 4, 0, 0, 4, 4, 0.0, False),
        (0.5, 5, 0, 0, 4, 4, 0.0, False),
        (1.0, 4, 4, 0, 4, 0, 1.0, True),
        (1.0, 5, 0, 0, 4, 4, 0.0, False),
        (3.0, 4, 4, 0, 4, 0, 1.0, False),
        (3.0, 5, 0, 0, 4, 4, 0.0, False),
    ]


def test_tuning_selects_no_best_setting_for_empty_input(spark, tmp_path):
    settings = collect_sorted_rows(
        sleep.tune_stillness_rule(spark, write_study(tmp_path))
    )
    assert [row[2:] for row in settings] == [(0, 0, 0, 0, None, False)] * 24
