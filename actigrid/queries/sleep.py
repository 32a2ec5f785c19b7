"""Sleep queries over annotations, rule-based detections and an external detector's candidates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from actigrid.operators import periods, suppression
from actigrid.operators.samples import filter_series
from actigrid.plans import detection, evaluation, review, sleep, tuning
from actigrid.sources.scratch import create_scratch_folder
from actigrid.sources.writers import write_submission
from actigrid.study import Study


def label_samples_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Label samples from the latest preceding annotation; flag those past its interval's end."""
    study = Study(spark, folder)
    return sleep.label_samples_asof(study.samples(), study.intervals())


def state_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Run-length encode the per-sample sleep labels into single-state segments."""
    study = Study(spark, folder)
    return sleep.state_segments(study.samples(), study.intervals())


def nightly_sleep(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sleep duration and timing of each annotated night."""
    return sleep.nightly_sleep(Study(spark, folder).annotations())


def night_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise movement during each annotated night."""
    return sleep.night_movement(
        Study(spark, folder).samples(), nightly_sleep(spark, folder)
    )


def night_sleep_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute still and restless minutes, awakenings and sleep efficiency per annotated night."""
    return sleep.night_sleep_quality(
        Study(spark, folder).samples(), nightly_sleep(spark, folder)
    )


def sleep_habits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each wearer's typical sleep duration, consistency, weekend shift and study rank."""
    return sleep.sleep_habits(nightly_sleep(spark, folder))


def sleep_regularity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each wearer is in the same sleep state 24 hours later."""
    study = Study(spark, folder)
    return sleep.sleep_regularity(study.samples(), study.intervals())


def event_aligned_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean movement over the 30 minutes before and after onset and wakeup events."""
    study = Study(spark, folder)
    return sleep.event_aligned_movement(study.samples(), study.annotations())


def review_annotation_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Score each annotated event against the wrist signal and find the best-fitting step."""
    study = Study(spark, folder)
    return review.review_annotation_timing(study.samples(), study.annotations())


def still_bouts(spark: SparkSession, folder: str) -> DataFrame:
    """Find bouts of sustained stillness that suggest sleep, excluding filler data."""
    bouts = detection.still_bouts(Study(spark, folder).samples())
    return bouts.select(
        "series_id", "first_step", "last_step", "start_time", "mean_enmo"
    )


def tune_stillness_rule(
    spark: SparkSession,
    folder: str,
    movement_thresholds: Sequence[float] = tuning.MOVEMENT_THRESHOLDS,
    min_samples: Sequence[int] = tuning.MIN_SAMPLES,
) -> DataFrame:
    """Grid search the stillness rule's parameters against the annotations and mark the best."""
    study = Study(spark, folder)
    samples = study.samples()
    intervals = study.intervals()
    return tuning.tune_stillness_rule(
        samples, intervals, movement_thresholds, min_samples
    )


def detect_sleep_windows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect each unscored night's onset and wakeup with the stillness rule; write a submission."""
    bouts = detection.still_bouts(Study(spark, folder).unscored_samples())
    events = detection.detect_sleep_windows(bouts)
    write_submission(events, output or create_scratch_folder(spark, "sleep-windows"))
    return events


def smooth_sleep_states(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth noisy per-minute stillness into the most stable sleep/wake sequence that fits it."""
    return detection.smooth_sleep_states(Study(spark, folder).samples())


def candidate_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance from each candidate event to the nearest annotated event."""
    study = Study(spark, folder)
    errors = evaluation.candidate_errors(
        study.table("event_candidates"), study.annotations()
    )
    return errors.select("row_id", "night", "error_steps", "worth")


def suppress_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply non-maximum suppression to candidate events within 30 minutes of each other."""
    return suppression.suppress_candidates(
        Study(spark, folder).table("event_candidates")
    )


def assemble_sleep_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Build the highest-scoring sequence of sleep periods from each recording's candidates."""
    return periods.assemble_periods(Study(spark, folder).table("event_candidates"))


def event_average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average precision of the candidate events at each proximity band's tolerance."""
    study = Study(spark, folder)
    return evaluation.event_average_precision(
        study.table("event_candidates"), study.annotations()
    )


def rule_detector_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stillness rule's average precision on scored recordings as a model baseline."""
    study = Study(spark, folder)
    samples = study.samples()
    events = detection.detect_sleep_windows(detection.still_bouts(samples))
    ground_truth = filter_series(
        study.annotations(), samples.select("series_id").distinct()
    )
    return evaluation.event_average_precision(events, ground_truth)
