"""Tests for table storage: written output and behavior on job failure or rerun."""

import csv
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from actigrid.operators.samples import normalize_timestamps
from actigrid.plans.export import FeatureExport
from actigrid.queries import sleep
from actigrid.sources import files, schemas
from actigrid.sources.readers import create_literal_table, scan_samples
from actigrid.sources.scratch import (
    checkpoint,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
    stage,
    stage_result,
)
from actigrid.sources.writers import COMPLETE_MARKER, read_table
from tests.helpers import (
    assert_same_rows,
    make_annotation_rows,
    make_sample_rows,
    collect_sorted_rows,
    create_samples_df,
)

SERIES_ID = "00000000000a"


class SimulatedFailure(Exception):
    pass


def fail_before_commit(monkeypatch, job):
    """Run a job, injecting a failure between writing its rows and writing the commit marker."""

    def fail_on_commit_marker(spark, path, create_marker=files.create_marker):
        if path.endswith(COMPLETE_MARKER) or "/finished/" in path:
            raise SimulatedFailure
        create_marker(spark, path)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(files, "create_marker", fail_on_commit_marker)
        job()


def create_uploads_df(spark, *uploads):
    """Create an uploads DataFrame from (arrival ID, arrival day, step, angle) tuples."""
    rows = [
        (
            arrival_id,
            datetime(2023, 9, day),
            *make_sample_rows([step], [angle], SERIES_ID)[0],
        )
        for arrival_id, day, step, angle in uploads
    ]
    return create_literal_table(spark, rows, schemas.UPLOADS_SCHEMA)


def test_scan_error_names_missing_column(spark, tmp_path):
    create_samples_df(spark, make_sample_rows([0])).drop("enmo").write.parquet(
        str(tmp_path / "samples")
    )
    with pytest.raises(ValueError, match=r"lacks the columns \['enmo'\]"):
        scan_samples(spark, str(tmp_path / "samples"))


def test_scan_casts_narrow_numeric_and_timestamp_columns(spark, tmp_path):
    samples = create_samples_df(spark, make_sample_rows([0, 1], [1.5, None]))
    column_types = {"step": "int", "timestamp": "timestamp_ntz", "anglez": "float"}
    source_df = samples.withColumns(
        {name: col(name).cast(dtype) for name, dtype in column_types.items()}
    )
    source_df.write.parquet(str(tmp_path / "samples"))
    converted_df = scan_samples(spark, str(tmp_path / "samples"))
    actual, expected = map(normalize_timestamps, (converted_df, samples))
    assert_same_rows(actual.drop("offset_minutes"), expected.drop("offset_minutes"))


def test_submission_file_contains_detected_events_in_order(
    spark, sample_study, tmp_path
):
    events = sleep.detect_sleep_windows(spark, sample_study, str(tmp_path))
    csv_rows = []
    for path in sorted(tmp_path.glob("submission/*/*.csv")):
        header, *rows = csv.reader(path.read_text().splitlines())
        assert header == schemas.CANDIDATES_SCHEMA.names
        csv_rows += [
            (int(row_id), series_id, int(step), event, float(score))
            for row_id, series_id, step, event, score in rows
        ]
    assert csv_rows and csv_rows == collect_sorted_rows(
        events, *schemas.CANDIDATES_SCHEMA.names
    )


def test_scratch_folders_are_unique_and_under_checkpoint_folder(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second and first.startswith(get_checkpoint_folder(spark))


def test_scratch_scope_cleans_up_staged_tables_and_checkpoints(spark):
    root = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    initial_paths = set(root.iterdir())
    with scratch_scope():
        result = stage_result(
            spark, "result", lambda: checkpoint(stage(spark.range(3), "step"))
        )
        assert len(set(root.iterdir()) - initial_paths) == 1 and result.count() == 3
    assert set(root.iterdir()) == initial_paths
