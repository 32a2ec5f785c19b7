"""Data quality audits that check the inputs against the feature job's assumptions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    max_by,
    min_by,
    row_number,
    when,
)

from actigrid.cadence import SECONDS_PER_STEP
from actigrid.functions.calendar import day_labels
from actigrid.functions.presence import count_present, presence_bitmap, word_index
from actigrid.functions.times import parse_utc_timestamp, seconds_between
from actigrid.operators import runs
from actigrid.operators.annotations import annotation_sort_key
from actigrid.operators.blocks import (
    partition_by_block,
    summarize_blocks,
    with_previous_sample,
)
from actigrid.operators.nights import night_block, with_running_extrema
from actigrid.operators.samples import deduplicate_samples, normalize_timestamps
from actigrid.sources.schemas import ANNOTATION_KEY, EVENTS, ONSET, SAMPLE_KEY, WAKEUP


def recording_audit(raw_samples: DataFrame) -> DataFrame:
    """Report the range and completeness of each recording.

    A recording is ``regular`` if it starts at step 0 and has no gaps or duplicate steps.
    """
    word_stats = (
        normalize_timestamps(raw_samples)
        .groupBy("series_id", word_index("step").alias("word"))
        .agg(
            count("*").alias("n_rows"),
            presence_bitmap().alias("present"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
            min_by("event_start", "step").alias("start_time"),
            max_by("event_start", "step").alias("end_time"),
            presence_bitmap(where=col("anglez").isNull()).alias("no_anglez"),
            presence_bitmap(where=col("enmo").isNull()).alias("no_enmo"),
        )
    )
    n_rows = F.sum("n_rows")
    n_samples = count_present("present")
    first_step = F.min("first_step")
    last_step = F.max("last_step")
    n_missing = last_step - first_step + 1 - n_samples
    return word_stats.groupBy("series_id").agg(
        n_rows.alias("n_rows"),
        n_samples.alias("n_samples"),
        first_step.alias("first_step"),
        last_step.alias("last_step"),
        min_by("start_time", "word").alias("start_time"),
        max_by("end_time", "word").alias("end_time"),
        n_missing.alias("missing_steps"),
        count_present("no_anglez").alias("null_anglez"),
        count_present("no_enmo").alias("null_enmo"),
        ((first_step == 0) & (n_missing == 0) & (n_rows == n_samples)).alias("regular"),
    )


def distinct_days(raw_samples: DataFrame) -> DataFrame:
    """Return each recording's calendar days, numbered by date, with labels and sample counts."""
    date = col("event_start").cast("date").alias("calendar_date")
    daily_counts = (
        normalize_timestamps(raw_samples)
        .groupBy("series_id", date, word_index("step"))
        .agg(presence_bitmap().alias("present"))
        .groupBy("series_id", "calendar_date")
        .agg(count_present("present").alias("n_samples"))
    )
    date_window = Window.partitionBy("series_id").orderBy("calendar_date")
    return daily_counts.select(
        "series_id",
        "calendar_date",
        (row_number().over(date_window) - 1).cast("long").alias("day_number"),
        *(label.alias(name) for name, label in day_labels("calendar_date").items()),
        "n_samples",
    )


def timeline_breaks(raw_samples: DataFrame) -> DataFrame:
    """Return samples that follow a gap, a UTC offset change or a clock jump in UTC."""
    samples = normalize_timestamps(raw_samples.select(*SAMPLE_KEY, "timestamp"))
    blocks = summarize_blocks(samples, carry=["event_start", "offset_minutes"])
    step_diff = col("step") - col("previous_step")
    offset_change = col("offset_minutes") - col("previous_offset_minutes")
    elapsed_seconds = (
        seconds_between("previous_event_start", "event_start") - offset_change * 60
    )
    return (
        with_previous_sample(partition_by_block(samples), blocks)
        .select(
            *SAMPLE_KEY,
            "previous_step",
            (step_diff - 1).alias("missing_steps"),
            offset_change.alias("offset_change_minutes"),
            (elapsed_seconds - step_diff * SECONDS_PER_STEP).alias("jump_seconds"),
        )
        .filter("missing_steps != 0 or offset_change_minutes != 0 or jump_seconds != 0")
    )


def annotation_audit(annotations: DataFrame) -> DataFrame:
    """Report incomplete or inconsistent annotations, with one row per night and issue."""
    is_partial = col("step").isNull() != col("timestamp").isNull()
    nights = annotations.groupBy("series_id", "night").agg(
        (count("*") > count_distinct("event")).alias("repeated_row"),
        bool_or(~col("event").isin(*EVENTS)).alias("unknown_event"),
        bool_or(is_partial).alias("half_filled"),
        *_event_aggregates(ONSET),
        *_event_aggregates(WAKEUP),
    )
    onset = col("onset_step")
    wakeup = col("wakeup_step")
    has_both_events = col("has_onset") & col("has_wakeup")
    elapsed_seconds = seconds_between("onset_instant", "wakeup_instant")
    checks = {
        "repeated_row": col("repeated_row"),
        "unknown_event": col("unknown_event"),
        "row_missing": ~has_both_events,
        "half_filled": col("half_filled"),
        "one_sided": has_both_events & (onset.isNull() != wakeup.isNull()),
        "not_positive": wakeup <= onset,
        "clock_mismatch": elapsed_seconds != (wakeup - onset) * SECONDS_PER_STEP,
        "overlap": onset <= col("before"),
    }
    issues = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    nights_with_extrema = with_running_extrema(nights, col("night"), wakeup, onset)
    return nights_with_extrema.select(
        "series_id", "night", explode(issues).alias("issue")
    )


def annotation_match_audit(raw_samples: DataFrame, intervals: DataFrame) -> DataFrame:
    """Report whether each repaired annotation matches a sample, and the reason if it does not."""
    step2 = col("step2")
    step_ranges = raw_samples.groupBy("series_id").agg(
        F.min("step").alias("first_step"), F.max("step").alias("last_step")
    )
    lookup_keys = intervals.select("series_id", step2.alias("step"))
    matches = deduplicate_samples(
        raw_samples.join(lookup_keys, SAMPLE_KEY, "left_semi")
    ).select(
        "series_id", col("step").alias("step2"), col("event_start").alias("sample_time")
    )
    max_sort_key = F.max(annotation_sort_key()).over(
        Window.partitionBy("series_id", "step2")
    )
    status = (
        when(col("first_step").isNull(), "no_series")
        .when(step2.isNull(), "no_step")
        .when(~step2.between(col("first_step"), col("last_step")), "outside")
        .when(col("sample_time").isNull(), "in_gap")
        .when(col("shadowed"), "shadowed")
        .otherwise("attached")
    )
    return (
        intervals.withColumn("shadowed", annotation_sort_key() < max_sort_key)
        .join(step_ranges, "series_id", "left")
        .join(matches, ["series_id", "step2"], "left")
        .select(
            *ANNOTATION_KEY,
            "step2",
            status.alias("status"),
            seconds_between("sample_time", "event_start").alias("clock_error_seconds"),
        )
    )


def missing_night_runs(annotations: DataFrame) -> DataFrame:
    """Find runs of consecutive nights with only null steps, and the scored steps that bound them."""
    nights = annotations.groupBy("series_id", "night").agg(
        F.min("step").cast("long").alias("least"),
        F.max("step").cast("long").alias("greatest"),
    )
    night = col("night")
    unscored_nights = (
        with_running_extrema(nights, night, col("greatest"), col("least"))
        .filter(col("least").isNull())
        .withColumns({"block": night_block(), "first": night, "last": night})
    )
    boundary_aggs = {"before": F.max("before"), "after": F.min("after")}
    return runs.merge_runs(unscored_nights, runs.within(1), boundary_aggs).selectExpr(
        "series_id",
        "first as first_night",
        "last as last_night",
        "last - first + 1 as n_nights",
        "before as step_before",
        "after as step_after",
    )


def _event_aggregates(event: str) -> list[Column]:
    is_event = col("event") == event
    return [
        bool_or(is_event).alias(f"has_{event}"),
        F.max(when(is_event, col("step").cast("long"))).alias(f"{event}_step"),
        F.max(when(is_event, parse_utc_timestamp("timestamp"))).alias(
            f"{event}_instant"
        ),
    ]
