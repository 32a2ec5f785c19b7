"""Sleep metrics from scorer annotations: nightly summaries, sleep states and movement."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    median,
    stddev_pop,
    try_divide,
    weekday,
    when,
)

from actigrid.cadence import SECONDS_PER_DAY, STEPS_PER_DAY, STEPS_PER_MINUTE
from actigrid.functions.times import add_seconds, second_of_day, parse_local_timestamp
from actigrid.operators import runs
from actigrid.operators.annotations import get_effective_events, get_scored_events
from actigrid.operators.asof import join_events_asof
from actigrid.operators.blocks import BLOCK_KEY, blocks_within, deduplicate_by_block
from actigrid.operators.clock import timeline
from actigrid.operators.labels import label_samples, label_sleep_state
from actigrid.operators.ranking import with_running_totals
from actigrid.operators.repeats import PHASE_KEY, deduplicate_by_phase
from actigrid.operators.screening import screened_timeline
from actigrid.operators.spans import aggregate_over_spans
from actigrid.plans.detection import minute_states
from actigrid.sources.schemas import ASLEEP, AWAKE, ONSET, SAMPLE_KEY, UNKNOWN, WAKEUP
from actigrid.sources.scratch import stage

# A change of angle above this many degrees counts as turning over.
TURN_DEGREES = 5
# Friday and Saturday, counting Monday as 0.
WEEKEND_NIGHTS = (4, 5)


def nightly_sleep(annotations: DataFrame) -> DataFrame:
    """Compute sleep duration and timing for nights with a fully scored onset and a later wakeup.

    Duration is derived from steps, so daylight saving time does not affect it. Nights are assigned
    to dates using noon-to-noon days.
    """

    def max_for_event(event: str, value: Column) -> Column:
        return F.max(when(col("event") == event, value))

    step = col("step").cast("long")
    local_time = parse_local_timestamp("timestamp")
    nights = (
        annotations.dropna(subset=["step", "timestamp"])
        .groupBy("series_id", "night")
        .agg(
            max_for_event(ONSET, step).alias("onset_step"),
            max_for_event(WAKEUP, step).alias("wakeup_step"),
            max_for_event(ONSET, local_time).alias("onset_time"),
            max_for_event(WAKEUP, local_time).alias("wakeup_time"),
        )
        .filter(col("wakeup_step") > col("onset_step"))
    )
    sleep_minutes = (col("wakeup_step") - col("onset_step")) / STEPS_PER_MINUTE
    shifted_onset = add_seconds("onset_time", -SECONDS_PER_DAY // 2)
    return nights.withColumns(
        {
            "sleep_minutes": sleep_minutes,
            "night_date": shifted_onset.cast("date"),
            "midpoint_minutes": second_of_day(shifted_onset) / 60 + sleep_minutes / 2,
            "weekend": weekday(shifted_onset).isin(*WEEKEND_NIGHTS),
        }
    )


def sleep_habits(nights: DataFrame) -> DataFrame:
    """Summarize each wearer's sleep duration and timing.

    Wearers are ranked by median duration, longest first; ties share a rank.
    """
    midpoint = col("midpoint_minutes")
    is_weekend = col("weekend")
    weekend_shift = avg(when(is_weekend, midpoint)) - avg(when(~is_weekend, midpoint))
    wearer_stats = nights.groupBy("series_id").agg(
        count("*").alias("n_nights"),
        median(col("wakeup_step") - col("onset_step")).alias("median_steps"),
        avg(midpoint).alias("mean_midpoint"),
        stddev_pop(midpoint).alias("sd_midpoint"),
        weekend_shift.alias("weekend_shift"),
    )
    duration_counts = with_running_totals(
        wearer_stats.groupBy("median_steps").count(),
        [desc("median_steps")],
        {"as_long": col("count")},
    )
    return wearer_stats.join(duration_counts, "median_steps", "left").select(
        "series_id",
        "n_nights",
        (col("median_steps") / STEPS_PER_MINUTE).alias("median_minutes"),
        "mean_midpoint",
        "sd_midpoint",
        "weekend_shift",
        (col("as_long") - col("count") + 1).alias("length_rank"),
    )


def night_movement(samples: DataFrame, nights: DataFrame) -> DataFrame:
    """Aggregate movement from onset up to wakeup for each night that has samples."""
    movement = when(col("is_valid"), col("diff_anglez"))
    enmo = when(col("is_valid"), col("enmo"))
    aggregates = {
        "n_samples": count("*"),
        "n_valid": count(movement),
        "n_turns": count_if(movement > TURN_DEGREES),
        "n_enmo": count(enmo),
        "total_movement": F.sum(movement),
        "total_enmo": F.sum(enmo),
    }
    totals = aggregate_over_spans(
        screened_timeline(samples), _as_spans(nights), aggregates, samples
    )
    return totals.filter(col("n_samples") > 0).select(
        "series_id",
        "night",
        "n_samples",
        "n_valid",
        "n_turns",
        try_divide("total_movement", "n_valid").alias("mean_movement"),
        try_divide("total_enmo", "n_enmo").alias("mean_enmo"),
    )


def night_sleep_quality(
    samples: DataFrame, nights: DataFrame, min_awakening_minutes: int = 3
) -> DataFrame:
    """Compute still and restless minutes, awakenings and sleep efficiency per night with wear time.

    An awakening is a run of at least ``min_awakening_minutes`` consecutive restless minutes.
    Minutes and runs are attributed to the night in which they start.
    """
    minutes = stage(minute_states(samples), "minutes")
    minute = col("minute_index")
    state = col("raw_state")
    restless_minutes = minutes.filter(state == AWAKE).withColumns(
        {"first": minute, "last": minute}
    )
    awakenings = (
        runs.merge_runs(restless_minutes, runs.within(1), {})
        .filter(col("last") - col("first") + 1 >= min_awakening_minutes)
        .select(
            "series_id", col("first").alias("minute_index"), lit(True).alias("awakens")
        )
    )
    minutes_and_awakenings = (
        minutes.drop("block")
        .unionByName(awakenings, allowMissingColumns=True)
        .withColumn("step", minute * STEPS_PER_MINUTE)
    )
    aggregates = {
        "still_minutes": count_if(state == ASLEEP),
        "restless_minutes": count_if(state == AWAKE),
        "n_awakenings": count("awakens"),
    }
    wear_time = col("still_minutes") + col("restless_minutes")
    totals = aggregate_over_spans(
        minutes_and_awakenings, _as_spans(nights), aggregates, minutes
    )
    return totals.filter(wear_time > 0).withColumn(
        "efficiency", col("still_minutes") / wear_time
    )


def label_samples_asof(samples: DataFrame, intervals: DataFrame) -> DataFrame:
    """Label each sample with an as-of join to the latest interval at or before its step.

    Intervals that start inside a gap in the samples are included.
    """
    is_expired = col("event_start") > col("latest.event_end")
    deduplicated = deduplicate_by_block(samples.select(*SAMPLE_KEY, "event_start"))
    return join_events_asof(
        deduplicated, get_effective_events(intervals), samples
    ).select(
        *SAMPLE_KEY,
        "latest.night",
        "latest.event",
        coalesce("latest.target", lit(UNKNOWN)).alias("target"),
        (col("step") - col("latest.step")).alias("steps_since"),
        coalesce(is_expired, lit(False)).alias("expired"),
    )


def state_segments(samples: DataFrame, intervals: DataFrame) -> DataFrame:
    """Group consecutive samples with the same sleep state into segments.

    A recording with N annotation marks has at most N + 1 segments.
    """
    labelled = label_samples(samples, intervals)
    segment_window = Window.partitionBy("series_id").orderBy("first_step")
    return runs.sample_runs(labelled, runs.same("target"), "target").select(
        "series_id",
        "first_step",
        "last_step",
        "target",
        lag("target").over(segment_window).alias("previous_target"),
        "n_samples",
        "mean_enmo",
    )


def sleep_regularity(samples: DataFrame, intervals: DataFrame) -> DataFrame:
    """Compute each wearer's Sleep Regularity Index, from -100 to 100.

    The index measures how often known sleep states exactly 24 hours apart match.
    """
    phase_window = Window.partitionBy(*PHASE_KEY).orderBy("step")
    state = when(col("target") != UNKNOWN, col("target"))
    is_one_day_apart = col("step") - lag("step").over(phase_window) == STEPS_PER_DAY
    is_same_state = when(is_one_day_apart, state == lag(state).over(phase_window))
    return (
        deduplicate_by_phase(
            label_sleep_state(samples.select(*SAMPLE_KEY), samples, intervals)
        )
        .withColumn("agrees", is_same_state)
        .groupBy("series_id")
        .agg(count("agrees").alias("n_pairs"), count_if("agrees").alias("n_same"))
        .withColumn("regularity", 200 * try_divide("n_same", "n_pairs") - 100)
    )


def event_aligned_movement(
    samples: DataFrame, annotations: DataFrame, radius: int = 30 * STEPS_PER_MINUTE
) -> DataFrame:
    """Average movement by step offset from scored onsets and wakeups, across all recordings.

    Events at the same step are aggregated into a weight, and each event is joined only to the
    blocks within ``radius`` steps of it.
    """
    events = (
        get_scored_events(annotations)
        .groupBy("series_id", "event", col("step").alias("event_step"))
        .agg(count("*").alias("weight"))
        .withColumn("block", explode(blocks_within("event_step", radius)))
    )
    distance = col("step") - col("event_step")
    weight = col("weight")

    def weighted_mean(col_name: str) -> Column:
        value = col(col_name)
        return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))

    return (
        timeline(samples, columns=["anglez", "enmo"])
        .join(events, BLOCK_KEY)
        .filter(F.abs(distance) <= radius)
        .groupBy("event", distance.cast("int").alias("distance"))
        .agg(
            F.sum(weight).alias("n_pairs"),
            weighted_mean("diff_anglez").alias("mean_movement"),
            weighted_mean("enmo").alias("mean_enmo"),
        )
    )


def _as_spans(nights: DataFrame) -> DataFrame:
    return nights.selectExpr(
        "series_id", "night", "onset_step as start", "wakeup_step as end"
    )
