"""Clean onset and wakeup annotations and convert them to labelled intervals.

Consecutive unscored nights are converted to two hours awake, a single unknown interval, and two
hours awake before the next scored onset.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, when

from actigrid.cadence import DEFAULT_CADENCE, Cadence
from actigrid.functions.bands import PEAK_WEIGHT
from actigrid.functions.numeric import truncating_div
from actigrid.functions.times import add_seconds, seconds_between, parse_local_timestamp
from actigrid.operators.nights import with_running_extrema
from actigrid.sources.schemas import (
    ANNOTATION_KEY,
    ASLEEP,
    AWAKE,
    EVENTS,
    ONSET,
    UNKNOWN,
    WAKEUP,
)

# Assumed length of an interval that has only one known bound.
IMPUTED_HOURS = 2

# Maps each length column to its (start, end) columns, for the current and previous intervals.
_INTERVAL_COLUMNS = {
    "length": ("event_start", "event_end"),
    "previous_length": ("previous_start", "previous_end"),
}


def deduplicate_annotations(annotations: DataFrame) -> DataFrame:
    """Cast ``step`` to long and drop duplicate annotations."""
    step = col("step").cast("long").alias("step")
    return annotations.select(*ANNOTATION_KEY, step, "timestamp").distinct()


def get_scored_events(annotations: DataFrame) -> DataFrame:
    """Return the onset and wakeup events that have a scored step, without imputation."""
    return deduplicate_annotations(annotations).filter(
        col("step").isNotNull() & col("event").isin(*EVENTS)
    )


def annotation_sort_key() -> Column:
    """Return a key that sorts a recording's annotations by night, with onsets first."""
    return struct("night", (col("event") != ONSET).alias("after_onset"), "event")


def clean_annotations(
    annotations: DataFrame,
    cadence: Cadence = DEFAULT_CADENCE,
    imputed_hours: int = IMPUTED_HOURS,
) -> DataFrame:
    """Return one labelled interval per retained annotation, effective from ``step2``."""
    return (
        deduplicate_annotations(annotations)
        .transform(event_intervals, cadence)
        .transform(impute_interval_bounds, imputed_hours)
        .transform(encode_sleep_state)
        .transform(interval_steps, cadence)
        .transform(impute_event_steps)
        .transform(prune_unknown_events)
        .select(
            *ANNOTATION_KEY,
            "event_start",
            "event_end",
            "target",
            "length",
            "step2",
            lit(PEAK_WEIGHT).alias("target_sw"),
        )
    )


def event_intervals(
    annotations: DataFrame, cadence: Cadence = DEFAULT_CADENCE
) -> DataFrame:
    """Convert events to intervals that end one step before the next event's start, if known.

    Also adds the previous interval's bounds and the previous and next steps, so that downstream
    transforms do not need to look at other rows.
    """
    event_struct = struct(annotation_sort_key().alias("order"), "step", "event_start")
    parsed_df = annotations.withColumn(
        "event_start", parse_local_timestamp("timestamp")
    )
    previous_end = add_seconds("event_start", -cadence.step_seconds)
    return with_running_extrema(
        parsed_df, annotation_sort_key(), event_struct, event_struct
    ).select(
        *parsed_df.columns,
        add_seconds("after.event_start", -cadence.step_seconds).alias("event_end"),
        col("before.event_start").alias("previous_start"),
        when(col("before").isNotNull(), previous_end).alias("previous_end"),
        col("before.step").alias("previous_step"),
        col("after.step").alias("next_step"),
    )


def impute_interval_bounds(
    intervals: DataFrame, hours: int = IMPUTED_HOURS
) -> DataFrame:
    """Impute a missing start or end at a fixed offset of ``hours`` from the known bound."""
    bounds = {}
    for start, end in _INTERVAL_COLUMNS.values():
        bounds[start] = coalesce(start, add_seconds(end, -3600 * hours))
        bounds[end] = coalesce(end, add_seconds(start, 3600 * hours))
    return intervals.withColumns(bounds)


def encode_sleep_state(intervals: DataFrame) -> DataFrame:
    """Add ``target``: unknown if both bounds are null, asleep for onsets, otherwise awake."""
    unbounded = col("event_start").isNull() & col("event_end").isNull()
    state = (
        when(unbounded, UNKNOWN).when(col("event") == ONSET, ASLEEP).otherwise(AWAKE)
    )
    return intervals.withColumn("target", state)


def interval_steps(
    intervals: DataFrame, cadence: Cadence = DEFAULT_CADENCE
) -> DataFrame:
    """Add ``length`` and ``previous_length`` in steps, truncating durations to whole hours."""
    lengths = {}
    for name, (start, end) in _INTERVAL_COLUMNS.items():
        hours = truncating_div(seconds_between(start, end), 3600)
        lengths[name] = truncating_div(hours * 3600, cadence.step_seconds)
    return intervals.withColumns(lengths)


def impute_event_steps(intervals: DataFrame) -> DataFrame:
    """Add ``step2``, imputing null steps from the previous row (onsets) or next row (wakeups).

    Only scored steps are used for imputation, so a missing step between unscored events stays null.
    """
    onset_step = col("previous_step") + col("previous_length")
    wakeup_step = col("next_step") - col("length")
    event = col("event")
    imputed = when(event == ONSET, onset_step).when(event == WAKEUP, wakeup_step)
    return intervals.withColumn("step2", coalesce("step", imputed))


def prune_unknown_events(intervals: DataFrame) -> DataFrame:
    """Drop unknown events unless the previous interval has a known length."""
    return intervals.filter(
        (col("target") != UNKNOWN) | col("previous_length").isNotNull()
    )


def get_effective_events(intervals: DataFrame) -> DataFrame:
    """Return the last annotated interval per series and non-null ``step2``, renamed to ``step``."""
    latest_first = Window.partitionBy("series_id", "step2").orderBy(
        annotation_sort_key().desc()
    )
    return (
        intervals.filter(col("step2").isNotNull())
        .withColumn("place", row_number().over(latest_first))
        .filter(col("place") == 1)
        .select(*ANNOTATION_KEY, col("step2").alias("step"), "event_end", "target")
    )
