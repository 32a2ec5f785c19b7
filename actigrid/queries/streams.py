"""Streaming jobs, backfilled from a study's stored tables.

Each job replays a table in micro-batches. Reusing a stopped run's ``output`` folder resumes that
run; the default is a scratch folder that is deleted when the Spark application exits. To process
live data, pass a ``stream_folder`` source to the functions in ``actigrid.streaming.jobs``.
"""

from pyspark.sql import DataFrame, SparkSession

from actigrid.sources.scratch import create_scratch_folder
from actigrid.streaming import jobs
from actigrid.streaming.runner import replay_table
from actigrid.study import TABLE_SCHEMAS, Study


def stream_upsert_samples(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the stream of uploads into a validated sample table."""
    return jobs.upsert_samples(
        *_prepare_backfill(spark, folder, "late_samples", output)
    )


def stream_window_activity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate each wearer's activity over 30-minute sliding windows."""
    return jobs.window_activity(
        *_prepare_backfill(spark, folder, "wrist_samples", output)
    )


def stream_repeated_readings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect disguised missing data, including readings only identified as copies by later data."""
    return jobs.repeated_readings(
        *_prepare_backfill(spark, folder, "wrist_samples", output)
    )


def stream_movement_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Group samples of vigorous movement into activity sessions."""
    return jobs.movement_sessions(
        *_prepare_backfill(spark, folder, "wrist_samples", output)
    )


def stream_interval_activity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate the samples in each cleaned sleep and wake interval."""
    samples, output = _prepare_backfill(spark, folder, "wrist_samples", output)
    return jobs.interval_activity(samples, Study(spark, folder).intervals(), output)


def stream_night_pairs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Match onsets with wakeups as they arrive, and report nights that are still unmatched."""
    return jobs.night_pairs(
        *_prepare_backfill(spark, folder, "sleep_annotations", output)
    )


def stream_daily_movement(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute each wearer's daily angle change, including changes across micro-batch boundaries."""
    return jobs.daily_movement(
        *_prepare_backfill(spark, folder, "wrist_samples", output)
    )


def _prepare_backfill(
    spark: SparkSession, folder: str, table: str, output: str | None
) -> tuple[DataFrame, str]:
    """Return a stream that replays the table, and the job's output folder."""
    output = output or create_scratch_folder(spark, "stream")
    return (
        replay_table(
            spark, Study(spark, folder).path(table), TABLE_SCHEMAS[table], output
        ),
        output,
    )
