"""Test that the annotation history supports point-in-time reconstruction of the log."""

from datetime import timedelta

from pyspark.sql import functions as F

from actigrid.plans.history import annotation_versions
from actigrid.sources.readers import create_literal_table
from actigrid.sources.schemas import EDITS_SCHEMA
from tests.helpers import (
    NOON,
    create_annotations_df,
    make_annotation_rows,
    collect_sorted_rows,
    format_timestamp,
)


def test_versions_skip_no_op_edits_within_and_across_hours(spark):
    def to_timestamp(minute):
        return NOON + timedelta(minutes=minute)

    # Each entry is (minute, step, withdrawn). Later entries get higher edit IDs.
    edit_specs = [
        (0, 5, False),
        (1, 9, False),
        (1, 6, False),
        (2, None, False),
        (59, 7, True),
    ]
    edit_specs += [
        (60, 8, True),
        (61, None, False),
        (300, None, False),
        (900, 5, False),
    ]
    edits = [
        (
            edit_id,
            to_timestamp(minute),
            withdrawn,
            "a",
            1,
            "onset",
            step,
            format_timestamp(step),
            None,
        )
        for edit_id, (minute, step, withdrawn) in enumerate(edit_specs)
    ]
    original = create_annotations_df(spark, make_annotation_rows((5,)) * 2)
    versions = annotation_versions(
        original, create_literal_table(spark, edits * 2, EDITS_SCHEMA)
    )
    assert collect_sorted_rows(
        versions, "version", "step", "edit_id", "valid_from", "valid_to"
    ) == [
        (1, 5, None, None, to_timestamp(1)),
        (2, 6, 2, to_timestamp(1), to_timestamp(2)),
        (3, None, 3, to_timestamp(2), to_timestamp(59)),
        (4, None, 6, to_timestamp(61), to_timestamp(900)),
        (5, 5, 8, to_timestamp(900), None),
    ]
