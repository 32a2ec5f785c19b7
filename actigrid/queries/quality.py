"""Data quality queries: input audits, non-wear detection and distribution statistics."""

from pyspark.sql import DataFrame, SparkSession

from actigrid.plans import audits, statistics, wear
from actigrid.plans.features import build_features
from actigrid.study import Study


def recording_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each recording starts at step 0 and has no gaps or duplicate rows."""
    return audits.recording_audit(Study(spark, folder).table("wrist_samples"))


def distinct_days(spark: SparkSession, folder: str) -> DataFrame:
    """List the calendar days of each recording, with their labels and sample counts."""
    return audits.distinct_days(Study(spark, folder).table("wrist_samples"))


def timeline_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps, DST transitions and clock jumps that misalign steps and timestamps."""
    return audits.timeline_breaks(Study(spark, folder).table("wrist_samples"))


def annotation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find nights with incomplete or inconsistent annotations."""
    return audits.annotation_audit(Study(spark, folder).annotations())


def annotation_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which cleaned annotations match a sample, and why the others are unmatched."""
    study = Study(spark, folder)
    return audits.annotation_match_audit(
        study.table("wrist_samples"), study.intervals()
    )


def missing_night_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive unscored nights."""
    return audits.missing_night_runs(Study(spark, folder).annotations())


def nonwear_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find non-wear episodes of at least 15 minutes."""
    return wear.nonwear_episodes(Study(spark, folder).samples())


def daily_wear_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid, repeated, null, padded and missing slots of each recording day."""
    return wear.daily_wear_summary(Study(spark, folder).samples())


def repeat_source_days(spark: SparkSession, folder: str) -> DataFrame:
    """Trace repeated readings to the day on which they first appeared."""
    return wear.repeat_source_days(Study(spark, folder).samples())


def copied_day_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the days of a recording that share copied readings, directly or transitively."""
    return wear.copied_day_groups(Study(spark, folder).samples())


def label_wear_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Cube sample counts by series, state and quality to show class balance and labelled filler."""
    study = Study(spark, folder)
    return wear.label_wear_totals(study.samples(), study.intervals())


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the ranges, nulls and class separation of the final features by sleep state."""
    return statistics.feature_summary(_build_study_features(Study(spark, folder)))


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute correlations of the final features with each other and with both targets."""
    return statistics.feature_correlations(_build_study_features(Study(spark, folder)))


def reading_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in the distribution of readings between scored and unscored recordings."""
    study = Study(spark, folder)
    return statistics.reading_drift(
        study.table("wrist_samples"), study.table("unscored_samples")
    )


def approx_reading_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of ``anglez`` and ``enmo`` for choosing thresholds and clipping limits."""
    return statistics.approx_reading_quantiles(Study(spark, folder).samples())


def approx_distinct_angles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of angles, a cheap check for stuck sensors and copied days."""
    return statistics.approx_distinct_angles(
        Study(spark, folder).table("wrist_samples")
    )


def frequent_angles(spark: SparkSession, folder: str) -> DataFrame:
    """Find unusually frequent angle values, such as those from stuck sensors."""
    return statistics.frequent_angles(Study(spark, folder).table("wrist_samples"))


def _build_study_features(study: Study) -> DataFrame:
    return build_features(study.table("wrist_samples"), study.annotations())
