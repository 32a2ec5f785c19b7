"""Test atomic publishing: readers see a complete old or new table if a rerun is interrupted."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error
from actigrid.sources import files
from actigrid.sources.writers import (
    is_published,
    publish,
    published_path,
    read_table,
    list_active_versions,
    list_superseded_versions,
    withdraw_version,
    write_table,
)
from tests.helpers import collect_sorted_rows

FILE_OPERATIONS = [
    *(
        (files, name)
        for name in ("exists", "list_names", "glob", "create_marker", "rename")
    ),
    (DataFrameWriter, "parquet"),
]


class SimulatedKill(BaseException):
    """Simulate a process kill by bypassing cleanup in `except Exception` handlers."""


def inject_file_failures(monkeypatch, job, error_type):
    """Rerun a job, injecting a failure before and after each file operation in turn."""
    for failure_point in count():
        point_counter = count()

        def with_failure(operation):
            def wrapper(*args):
                if next(point_counter) == failure_point:
                    raise error_type
                result = operation(*args)
                if next(point_counter) == failure_point:
                    raise error_type
                return result

            return wrapper

        try:
            with monkeypatch.context() as patch:
                for target, name in FILE_OPERATIONS:
                    patch.setattr(target, name, with_failure(getattr(target, name)))
                job(failure_point)
        except error_type:
            yield failure_point
        else:
            return


def test_tables_in_one_version_are_published_atomically(spark, tmp_path):
    def write_pair(n_rows, path):
        spark.range(n_rows).write.parquet(f"{path}/first")
        if n_rows == 2:
            raise SimulatedKill
        spark.range(n_rows).write.parquet(f"{path}/second")

    publish(spark, str(tmp_path), "pair", lambda path: write_pair(1, path))
    with pytest.raises(SimulatedKill):
        publish(spark, str(tmp_path), "pair", lambda path: write_pair(2, path))
    path = published_path(spark, str(tmp_path), "pair")
    assert [
        spark.read.parquet(f"{path}/{name}").count() for name in ("first", "second")
    ] == [1, 1]


def test_reader_keeps_snapshot_when_table_is_rebuilt_from_itself(spark, tmp_path):
    location = str(tmp_path), "numbers"
    assert (
        not is_published(spark, *location)
        and list_superseded_versions(spark, *location) == []
    )
    with pytest.raises(FileNotFoundError, match="no complete version"):
        read_table(spark, *location)
    old_df = write_table(spark.range(3), *location)
    old_path = published_path(spark, *location)
    write_table(old_df.select((col("id") + 10).alias("id")), *location)
    assert collect_sorted_rows(old_df) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(read_table(spark, *location)) == [(10,), (11,), (12,)]
    assert list_superseded_versions(spark, *location) == [old_path]


def test_interrupted_withdrawal_always_leaves_readable_version(
    spark, tmp_path, monkeypatch
):
    location = str(tmp_path), "numbers"
    for n_rows in (1, 2):
        write_table(spark.range(n_rows), *location)
    good_version, bad_version = list_active_versions(spark, *location)
    failures = inject_file_failures(
        monkeypatch,
        lambda _: withdraw_version(spark, *location, bad_version),
        SimulatedKill,
    )
    visible_versions = [Path(published_path(spark, *location)).name for _ in failures]
    assert visible_versions == sorted(visible_versions, reverse=True) and set(
        visible_versions
    ) == {bad_version, good_version}
    assert (
        read_table(spark, *location).count() == 1
        and list_superseded_versions(spark, *location) == []
    )
    with pytest.raises(ValueError, match="no version to take the place"):
        withdraw_version(spark, *location, good_version)
    with pytest.raises(FileNotFoundError, match="no complete version"):
        withdraw_version(spark, *location, "..")
    write_table(spark.range(3), *location)
    assert read_table(spark, *location).count() == 3
    assert [Path(path).name for path in list_superseded_versions(spark, *location)] == [
        good_version,
        bad_version,
    ]


def test_concurrent_writes_are_isolated(spark, tmp_path):
    def write_with_concurrent_publish(path):
        write_table(spark.range(2), str(tmp_path), "numbers")
        spark.range(5).write.parquet(path)

    publish(spark, str(tmp_path), "numbers", write_with_concurrent_publish)
    assert read_table(spark, str(tmp_path), "numbers").count() in (2, 5)


def test_failed_rerun_preserves_old_table_and_removes_partial_output(spark, tmp_path):
    location = str(tmp_path), "numbers"
    write_table(spark.range(3), *location)
    paths_before = set(Path(*location).iterdir())
    failing_df = spark.range(1, numPartitions=1).select(
        raise_error("midway").cast("long")
    )
    with pytest.raises(Exception, match="midway"):
        write_table(failing_df.toDF("id"), *location)
    assert set(Path(*location).iterdir()) == paths_before
    assert read_table(spark, *location).count() == 3
    assert write_table(spark.range(5), *location).count() == 5
