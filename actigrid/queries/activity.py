"""Activity queries at minute, day and study level."""

from pyspark.sql import DataFrame, SparkSession

from actigrid.operators import rolling
from actigrid.plans import activity
from actigrid.study import Study


def epoch_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample the readings to epochs of 1, 15 and 30 minutes."""
    return activity.epoch_summaries(Study(spark, folder).samples())


def rolling_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth each sample's movement over centred windows of 1, 15 and 30 minutes."""
    return rolling.rolling_movement(Study(spark, folder).samples())


def cohort_daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate activity and sleep by weekday and quarter hour, weighting wearers equally."""
    study = Study(spark, folder)
    return activity.cohort_daily_profile(study.samples(), study.intervals())


def day_activity_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return 24 hourly activity values for each day with sufficient wear time."""
    return activity.hourly_activity(
        activity.day_profiles(Study(spark, folder).samples())
    )


def rest_activity_rhythm(spark: SparkSession, folder: str) -> DataFrame:
    """Compute interdaily stability, fragmentation, and least and most active periods per wearer."""
    return activity.rest_activity_rhythm(
        activity.day_profiles(Study(spark, folder).samples())
    )


def fit_daily_rhythm(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the mean level, amplitude and phase of each wearer's 24-hour activity rhythm."""
    return activity.fit_daily_rhythm(Study(spark, folder).samples())


def movement_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each wearer's ten movements that most exceed the time-of-day baseline."""
    return activity.movement_outliers(Study(spark, folder).samples())


def activity_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Split each recording day into segments of steady activity."""
    return activity.activity_change_points(Study(spark, folder).samples())
