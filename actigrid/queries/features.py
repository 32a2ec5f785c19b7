"""Queries for the feature table and its intermediate stages.

Jobs that write take an ``output`` folder. It defaults to a scratch folder that is deleted when
the Spark application exits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from actigrid.cadence import DAYS_PER_WEEK, Cadence
from actigrid.functions.bands import Bands
from actigrid.operators import (
    clock,
    grid,
    imputation,
    labels,
    repeats,
    resampling,
    reshape,
    scaling,
)
from actigrid.operators.blocks import build_block_index
from actigrid.operators.grid import GRID_KEY
from actigrid.operators.samples import deduplicate_samples
from actigrid.plans import backfill, export, features, sequences
from actigrid.settings import FeatureOptions, JobSettings
from actigrid.sources.buckets import SERIES_BUCKETS
from actigrid.sources.schemas import SAMPLE_KEY, SCALED_COLUMNS
from actigrid.sources.scratch import create_scratch_folder, scratch_scope
from actigrid.study import Study

MID_MONTH_DAYS = (14, 15, 16)


def build_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the model-ready feature table for all scored recordings and days."""
    study = Study(spark, folder)
    settings = JobSettings(
        samples_path=study.path("wrist_samples"),
        annotations_path=study.path("sleep_annotations"),
        output_folder=output or create_scratch_folder(spark, "features"),
    )
    return features.run_feature_job(spark, settings)


def publish_audited_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish bucketed features only if they account for every sample, and return the audit."""
    study = Study(spark, folder)
    settings = JobSettings(
        samples_path=study.path("wrist_samples"),
        annotations_path=study.path("sleep_annotations"),
        output_folder=output or create_scratch_folder(spark, "features"),
        buckets=SERIES_BUCKETS,
        audit=True,
    )
    features.run_feature_job(spark, settings)
    return features.read_audit(spark, settings.output_folder)


def build_unscored_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the feature table for the unscored recordings, for use in inference."""
    settings = JobSettings(
        samples_path=Study(spark, folder).path("unscored_samples"),
        output_folder=output or create_scratch_folder(spark, "features"),
    )
    return features.run_feature_job(spark, settings)


def build_features_for_days(
    spark: SparkSession, folder: str, days: Sequence[int] = MID_MONTH_DAYS
) -> DataFrame:
    """Build features for the given days of the month, comparing only those days with each other."""
    study = Study(spark, folder)
    options = FeatureOptions(days=days)
    return features.build_features(
        study.table("wrist_samples"), study.annotations(), options
    )


def preview_features(
    spark: SparkSession,
    folder: str,
    series_id: str | None = None,
    days: Sequence[int] = MID_MONTH_DAYS,
    n_rows: int = 5,
) -> DataFrame:
    """Preview a recording's features on ``days``, defaulting to the first that has those days."""
    study = Study(spark, folder)
    samples = study.table("wrist_samples")
    series_id = series_id or features.first_series_on(samples, days)
    series_ids = [series_id] if series_id else []
    df = features.build_features(
        samples, study.annotations(), FeatureOptions(days=days), series_ids
    )
    return features.ordered_preview(df, n_rows)


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twelve scaled model inputs and targets for every row of the padded grid."""
    study = Study(spark, folder)
    df = features.build_features(study.table("wrist_samples"), study.annotations())
    return df.select(*GRID_KEY, *SCALED_COLUMNS)


def export_features_resumable(
    spark: SparkSession, folder: str, output: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Export the features, stopping after one batch and then resuming; return daily totals."""
    study = Study(spark, folder)
    output = output or create_scratch_folder(spark, "export")
    job = export.FeatureExport(
        study.table("wrist_samples"), study.annotations(), output
    )
    job.run(n_batches, stop_after=1)
    job.run(n_batches - 1)
    return export.daily_control_totals(job.read())


def export_day_sequences(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one array per day and feature for sequence models; return control totals."""
    study = Study(spark, folder)
    output = output or create_scratch_folder(spark, "sequences")
    with scratch_scope():
        df = features.build_ranged_features(
            study.table("wrist_samples"), study.annotations()
        )
        sequences_df = sequences.write_sequences(sequences.day_sequences(df), output)
    return sequences.sequence_control_totals(sequences_df)


def backfill_daily_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return point-in-time model inputs as of the end of each day."""
    output = output or create_scratch_folder(spark, "daily-features")
    return backfill.write_daily_features(Study(spark, folder).samples(), output)


def resample_recordings(
    spark: SparkSession,
    folder: str,
    step_seconds: int = 60,
    bands: Bands = resampling.MINUTE_BANDS,
) -> DataFrame:
    """Downsample the recordings and compute grid positions, labels and repeats at the new rate."""
    study = Study(spark, folder)
    cadence = Cadence.every(step_seconds)
    return resampling.resample_recordings(
        study.samples(), study.intervals(), cadence, bands
    )


def impute_recordings(
    spark: SparkSession,
    folder: str,
    max_bridge: int = imputation.MAX_INTERPOLATION_STEPS,
) -> DataFrame:
    """Impute missing steps, null readings and filler data, and record each value's source."""
    return imputation.impute_recordings(Study(spark, folder).samples(), max_bridge)


def clean_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Convert onsets and wakeups to labelled intervals, filling in missing bounds and steps."""
    return Study(spark, folder).intervals()


def sample_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sample's row index, day, time-of-day slot and weekday."""
    return _build_indexed_timeline(spark, folder, ["event_start"]).select(
        *SAMPLE_KEY,
        "event_start",
        "row_index",
        "slot",
        "day_index",
        "dayofweek",
        (col("dayofweek") % DAYS_PER_WEEK).alias("wrapped_weekday"),
    )


def label_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sample's slot, weekday, sleep state and sleep event proximity score."""
    study = Study(spark, folder)
    return labels.label_samples(
        study.samples(), study.intervals(), columns=["event_start"]
    ).select(
        *SAMPLE_KEY,
        "event_start",
        "slot",
        "dayofweek",
        "event_end",
        "target",
        "target_sw",
    )


def proximity_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distance bands used in the proximity score for each sample near an event."""
    study = Study(spark, folder)
    return labels.proximity_bands(study.samples(), study.intervals())


def pad_to_whole_days(spark: SparkSession, folder: str) -> DataFrame:
    """Pad recordings to whole days; add a presence mask, movement and cumulative days observed."""
    grid_df = grid.build_whole_day_grid(_build_indexed_timeline(spark, folder))
    columns = [
        "index",
        "is_pad",
        "step",
        "event_start",
        "anglez",
        "enmo",
        "mask",
        "diff_anglez",
    ]
    return repeats.with_slot_running_count(
        repeats.partition_by_slot(grid_df, columns)
    ).select(
        *GRID_KEY,
        "index",
        "is_pad",
        "step",
        "event_start",
        "anglez",
        "enmo",
        "mask",
        "diff_anglez",
        "anglez_counter",
    )


def grid_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date parts and day labels for every row of the padded grid."""
    return grid.with_calendar(_build_grid(spark, folder, "event_start")).select(
        *GRID_KEY, "day", "month", "year", "time_label", "mask_label", "delta_label"
    )


def cross_day_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Flag readings that recur at the same time on other days, a sign of disguised missing data."""
    grid_df = repeats.partition_by_slot(
        _build_grid(spark, folder), ["is_pad", "anglez", "mask", "diff_anglez"]
    )
    return repeats.cross_day_repeats(grid_df).select(
        *GRID_KEY,
        "anglez_numrepeat",
        "anglez_daycounter",
        "anglez_nancounter",
        "anglez_nanexist",
        "maybe_not_nan",
        "valid",
        "anglez_valid",
    )


def slot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each wearer's baseline movement per time-of-day slot, excluding filler data."""
    return repeats.slot_profile(_build_grid(spark, folder))


def acceleration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each sample's acceleration into planar and z-axis components."""
    samples = deduplicate_samples(
        Study(spark, folder).table("wrist_samples").drop("timestamp")
    )
    return scaling.acceleration_components(samples).select(*SAMPLE_KEY, "axay", "az")


def pivot_days(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot angle and presence into slot-by-day matrices, with one week per row."""
    return reshape.pivot_days(_build_grid(spark, folder))


def pivot_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot repeat counts into a slot-by-day matrix, with one week per row."""
    return reshape.pivot_repeats(_build_grid(spark, folder))


def unpivot_days(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the repeat count matrix and add a running count of repeated days per slot."""
    return reshape.unpivot_days(pivot_repeats(spark, folder))


def align_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sample with the readings from the same slot on every day of its week."""
    return reshape.align_days(_build_grid(spark, folder))


def _build_indexed_timeline(
    spark: SparkSession, folder: str, columns: Sequence[str] | None = None
) -> DataFrame:
    samples = Study(spark, folder).samples()
    return clock.timeline(samples, build_block_index(samples), columns=columns)


def _build_grid(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    """Build the whole-day grid with ``anglez`` and any ``extra_columns``."""
    samples = Study(spark, folder).samples()
    return grid.build_whole_day_grid(
        clock.timeline(samples, columns=["anglez", *extra_columns])
    )
