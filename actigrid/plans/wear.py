"""Detect wear and non-wear periods, and trace filler data to its source days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    lag,
    lead,
    sequence,
    when,
)

from actigrid.cadence import STEPS_PER_DAY, STEPS_PER_HOUR, STEPS_PER_MINUTE
from actigrid.functions.numeric import coalesce_zero
from actigrid.operators import runs
from actigrid.operators.clock import with_clock_from_samples
from actigrid.operators.components import find_component_roots
from actigrid.operators.labels import label_sleep_state
from actigrid.operators.repeats import PHASE_KEY, deduplicate_by_phase, flag_repeats
from actigrid.operators.screening import screened_samples
from actigrid.sources.schemas import ASLEEP, AWAKE
from actigrid.sources.scratch import checkpoint

# Fewer identical readings than this may be a coincidence rather than filler data.
MIN_COPIED_STEPS = 15 * STEPS_PER_MINUTE


def nonwear_episodes(
    samples: DataFrame, min_samples: int = MIN_COPIED_STEPS
) -> DataFrame:
    """Find long runs of repeated readings. Null readings and gaps neither end nor extend a run."""
    readings = flag_repeats(samples.filter(col("anglez").isNotNull()))
    return (
        runs.sample_runs(readings, runs.same("is_repeat"), "is_repeat")
        .filter(col("is_repeat") & (col("n_samples") >= min_samples))
        .select(
            "series_id",
            "first_step",
            "last_step",
            "start_time",
            "end_time",
            "n_samples",
        )
    )


def daily_wear_summary(samples: DataFrame) -> DataFrame:
    """Count slots by status for every day a recording spans, including days without samples."""
    count_exprs = {
        "n_valid": count_if("is_valid"),
        "n_repeated": count_if(col("anglez").isNotNull() & ~col("is_valid")),
        "n_null": count_if(col("anglez").isNull()),
    }
    daily_counts = (
        screened_samples(samples)
        .groupBy("series_id", col("day_index").alias("sampled_day"))
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min("slot").alias("slots_before"),
            (STEPS_PER_DAY - 1 - F.max("slot")).alias("slots_after"),
        )
    )
    series_window = Window.partitionBy("series_id").orderBy("sampled_day")
    day = col("sampled_day")
    next_day = lead(day).over(series_window)
    leading_pad = when(lag(day).over(series_window).isNull(), col("slots_before"))
    trailing_pad = when(next_day.isNull(), col("slots_after"))
    count_columns = [*count_exprs, "n_pad"]
    return (
        daily_counts.withColumns(
            {
                "n_pad": coalesce_zero(leading_pad) + coalesce_zero(trailing_pad),
                "covered": sequence(day, coalesce(next_day - 1, day)),
            }
        )
        .withColumn("day_index", explode("covered"))
        .select(
            "series_id",
            "day_index",
            *(
                coalesce_zero(when(col("day_index") == day, col(c))).alias(c)
                for c in count_columns
            ),
        )
        .withColumns(
            {
                "n_missing": STEPS_PER_DAY - sum(map(col, count_columns)),
                "wear_hours": col("n_valid") / STEPS_PER_HOUR,
            }
        )
    )


def count_by_source_day(samples: DataFrame) -> DataFrame:
    """Count each day's samples by ``source_day``, the first day with that reading in that slot.

    Null readings are attributed to their own day, so every day with samples has a row.
    """
    reading_window = Window.partitionBy(*PHASE_KEY, "anglez").orderBy("day_index")
    day = col("day_index")
    source_day = when(col("anglez").isNull(), day).otherwise(
        first(day).over(reading_window)
    )
    timeline = with_clock_from_samples(samples, samples)
    return (
        deduplicate_by_phase(
            timeline.select("series_id", "step", "anglez", "day_index", "slot")
        )
        .withColumns(
            {"source_day": source_day, "seen_day": lag(day).over(reading_window)}
        )
        .filter(~day.eqNullSafe(col("seen_day")))
        .groupBy("series_id", "day_index", "source_day")
        .agg(
            count("*").alias("n_slots"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
        )
    )


def repeat_source_days(samples: DataFrame) -> DataFrame:
    """Count each day's repeated readings by the earlier day on which they first appeared."""
    return count_by_source_day(samples).filter(col("source_day") < col("day_index"))


def copied_day_groups(
    samples: DataFrame, min_slots: int = MIN_COPIED_STEPS
) -> DataFrame:
    """Group days into connected components, linking days that share copied readings."""
    source_counts = checkpoint(
        count_by_source_day(samples).withColumnRenamed("day_index", "node")
    )
    edges = source_counts.filter(
        (col("source_day") < col("node")) & (col("n_slots") >= min_slots)
    )
    roots = find_component_roots(
        edges.select("series_id", "node", col("source_day").alias("parent"))
    )
    return (
        source_counts.select("series_id", "node")
        .distinct()
        .join(roots, ["series_id", "node"], "left")
        .select(
            "series_id",
            col("node").alias("day_index"),
            coalesce("parent", "node").alias("group_day"),
        )
        .withColumn(
            "group_size", count("*").over(Window.partitionBy("series_id", "group_day"))
        )
    )


def label_wear_totals(samples: DataFrame, intervals: DataFrame) -> DataFrame:
    """Count samples by recording, sleep state and reading quality, labelling subtotals ``all``."""
    target = col("target")
    state = (
        when(target == ASLEEP, "asleep")
        .when(target == AWAKE, "awake")
        .otherwise("unknown")
    )
    quality = (
        when(col("is_valid"), "valid")
        .when(col("is_repeat"), "repeated")
        .otherwise("absent")
    )
    counts = (
        label_sleep_state(flag_repeats(samples.drop("event_start")), samples, intervals)
        .groupBy("series_id", state.alias("state"), quality.alias("quality"))
        .count()
    )
    counts = checkpoint(counts)
    dimensions = ["series_id", "state", "quality"]
    return (
        counts.withColumn("counted_series", col("series_id"))
        .cube(*dimensions)
        .agg(
            F.sum("count").alias("n_samples"),
            count_distinct("counted_series").alias("n_series"),
        )
        .fillna("all", dimensions)
        .withColumn("share", col("n_samples") / counts.agg(F.sum("count")).scalar())
    )
