"""Daily activity metrics: epoch summaries, daily profiles and circadian rhythm."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    avg,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    cos,
    count,
    covar_pop,
    explode,
    expr,
    lead,
    lit,
    log1p,
    map_from_entries,
    pandas_udf,
    posexplode,
    row_number,
    sequence,
    sin,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    var_pop,
    weekday,
    when,
)

from actigrid.cadence import (
    HOURS_PER_DAY,
    STEPS_PER_DAY,
    STEPS_PER_HOUR,
    STEPS_PER_MINUTE,
)
from actigrid.functions.numeric import floor_div, coalesce_zero
from actigrid.functions.presence import presence_bitmap
from actigrid.functions.signal import log_activity
from actigrid.functions.times import second_of_day
from actigrid.operators.clock import timeline
from actigrid.operators.labels import label_sleep_state
from actigrid.operators.repeats import PHASE_KEY, flag_repeats
from actigrid.operators.screening import screened_samples
from actigrid.sources.schemas import ASLEEP, UNKNOWN

DAY_KEY = ["series_id", "day_index"]

# Steps in 1, 15 and 30 minutes.
EPOCH_WIDTHS = (12, 180, 360)
# Minimum number of hours of the day with valid samples for a daily profile or rhythm fit.
MIN_WORN_HOURS = 12
# Hourly activity with variance below this threshold is treated as constant.
MIN_VARIANCE = 1e-15


def epoch_summaries(
    samples: DataFrame, widths: Sequence[int] = EPOCH_WIDTHS
) -> DataFrame:
    """Summarize readings per epoch at each width, pre-aggregating once at the GCD of the widths."""
    base_width = math.gcd(*widths)
    base_epochs = (
        timeline(samples, columns=["anglez", "enmo"])
        .groupBy(*DAY_KEY, (col("slot") - col("slot") % base_width).alias("first_slot"))
        .agg(
            count("*").alias("n_samples"),
            F.sum("diff_anglez").alias("total_movement"),
            F.sum("anglez").alias("total_anglez"),
            count("anglez").alias("n_anglez"),
            F.sum("enmo").alias("total_enmo"),
            count("enmo").alias("n_enmo"),
            F.max("enmo").alias("max_enmo"),
        )
    )
    return (
        base_epochs.withColumn("width", explode(lit(list(widths))))
        .groupBy(
            "series_id",
            "width",
            "day_index",
            expr("first_slot div width").alias("epoch"),
        )
        .agg(
            F.sum("n_samples").alias("n_samples"),
            (F.sum("total_movement") / F.sum("n_samples")).alias("mean_movement"),
            try_divide(F.sum("total_anglez"), F.sum("n_anglez")).alias("mean_anglez"),
            try_divide(F.sum("total_enmo"), F.sum("n_enmo")).alias("mean_enmo"),
            F.max("max_enmo").alias("max_enmo"),
        )
    )


def cohort_daily_profile(samples: DataFrame, intervals: DataFrame) -> DataFrame:
    """Average activity and sleep by local weekday and quarter hour, weighting wearers equally."""
    worn_samples = flag_repeats(samples).where(_is_worn())
    asleep = when(col("target") != UNKNOWN, (col("target") == ASLEEP).cast("double"))
    return (
        label_sleep_state(worn_samples, samples, intervals)
        .groupBy(
            "series_id",
            weekday("event_start").alias("weekday"),
            floor_div(second_of_day("event_start"), 15 * 60)
            .cast("int")
            .alias("quarter_hour"),
        )
        .agg(
            count("*").alias("n_samples"),
            avg("enmo").alias("mean_enmo"),
            avg(asleep).alias("asleep_share"),
        )
        .groupBy("weekday", "quarter_hour")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            count("*").alias("n_series"),
            avg("mean_enmo").alias("mean_enmo"),
            avg("asleep_share").alias("asleep_share"),
        )
    )


def day_profiles(samples: DataFrame) -> DataFrame:
    """Return 24 hourly ``activities`` and sample ``counts`` for each day with enough wear time.

    Hours without valid samples are imputed with the mean of the day's other hours.
    """
    hourly_stats = (
        screened_samples(samples)
        .where(_is_worn())
        .groupBy(*DAY_KEY, floor_div("slot", STEPS_PER_HOUR).cast("int").alias("hour"))
        .agg(count("*").alias("n"), avg(log_activity("enmo")).alias("activity"))
    )
    by_hour = map_from_entries(collect_list(struct("hour", struct("n", "activity"))))
    all_hours = transform(
        sequence(lit(0), lit(HOURS_PER_DAY - 1)), lambda x: try_element_at("by_hour", x)
    )
    counts = transform(all_hours, lambda x: coalesce_zero(x["n"]))
    activities = transform(all_hours, lambda x: coalesce(x["activity"], "usual"))
    return (
        hourly_stats.groupBy(*DAY_KEY)
        .agg(by_hour.alias("by_hour"), avg("activity").alias("usual"))
        .where(size("by_hour") >= MIN_WORN_HOURS)
        .select(*DAY_KEY, counts.alias("counts"), activities.alias("activities"))
    )


def hourly_activity(profiles: DataFrame) -> DataFrame:
    """Explode the output of ``day_profiles`` into one row per hour."""
    hours = posexplode(arrays_zip("counts", "activities")).alias("hour_of_day", "hour")
    return profiles.select(*DAY_KEY, hours).select(
        *DAY_KEY,
        "hour_of_day",
        col("hour.counts").alias("n_samples"),
        col("hour.activities").alias("activity"),
    )


def rest_activity_rhythm(profiles: DataFrame) -> DataFrame:
    """Compute rest-activity rhythm metrics for each wearer.

    The metrics are interdaily stability, intradaily variability, L5, M10 and relative amplitude.
    """
    day_window = Window.partitionBy("series_id").orderBy("day_index")
    has_next_day = lead("day_index").over(day_window) == col("day_index") + 1
    next_day_first_hour = when(
        has_next_day, lead(col("activities")[0]).over(day_window)
    )
    successors = array_append(
        F.slice("activities", 2, HOURS_PER_DAY - 1), next_day_first_hour
    )
    hours = posexplode(arrays_zip("activities", "successors")).alias(
        "hour_of_day", "hour"
    )
    activity = col("hour.activities")
    squared_diff = (col("hour.successors") - activity) ** 2
    hourly_stats = (
        profiles.withColumn("successors", successors)
        .select("series_id", hours)
        .groupBy("series_id", "hour_of_day")
        .agg(
            count("*").alias("n_days"),
            avg(activity).alias("mean"),
            var_pop(activity).alias("spread"),
            F.sum(squared_diff).alias("total_change"),
            count(squared_diff).alias("n_changes"),
        )
    )
    wearer_stats = hourly_stats.groupBy("series_id").agg(
        F.max("n_days").alias("n_days"),
        var_pop("mean").alias("between_hours"),
        (var_pop("mean") + avg("spread")).alias("variance"),
        (F.sum("total_change") / F.sum("n_changes")).alias("mean_change"),
        sort_array(collect_list(struct("hour_of_day", "mean")))["mean"].alias("means"),
    )
    variance = when(col("variance") >= MIN_VARIANCE, col("variance"))
    l5, m10 = col("l5"), col("m10")
    return wearer_stats.select(
        "series_id",
        "n_days",
        (col("between_hours") / variance).alias("stability"),
        (col("mean_change") / variance).alias("variability"),
        array_min(_circular_rolling_means("means", 5)).alias("l5"),
        array_max(_circular_rolling_means("means", 10)).alias("m10"),
    ).withColumn("amplitude", try_divide(m10 - l5, m10 + l5))


def fit_daily_rhythm(samples: DataFrame) -> DataFrame:
    """Fit a 24-hour sinusoid to each wearer's activity by least squares (the cosinor method).

    Means and covariances come from one aggregation; the normal equations are solved in closed form.
    """
    angle = col("slot") * (2 * math.pi / STEPS_PER_DAY)
    moments = (
        screened_samples(samples)
        .where(_is_worn())
        .withColumns({"c": cos(angle), "s": sin(angle), "y": log_activity("enmo")})
        .groupBy("series_id")
        .agg(
            count("*").alias("n_samples"),
            bit_count(presence_bitmap(floor_div("slot", STEPS_PER_HOUR))).alias(
                "n_hours"
            ),
            *(avg(name).alias(name) for name in ("c", "s", "y")),
            *(
                covar_pop(*pair).alias(pair)
                for pair in ("cc", "cs", "ss", "cy", "sy", "yy")
            ),
        )
        .where(col("n_hours") >= MIN_WORN_HOURS)
    )
    return moments.selectExpr(
        "*",
        "(cy * ss - sy * cs) / (cc * ss - cs * cs) as cos_weight",
        "(sy * cc - cy * cs) / (cc * ss - cs * cs) as sin_weight",
    ).selectExpr(
        "series_id",
        "n_samples",
        "y - cos_weight * c - sin_weight * s as baseline",
        "cos_weight",
        "sin_weight",
        "hypot(cos_weight, sin_weight) as amplitude",
        "sqrt(greatest(yy - cos_weight * cy - sin_weight * sy, 0)) as rmse",
    )


def movement_outliers(samples: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the movements furthest above each wearer's mean valid movement for that time of day.

    Spark applies the ``top_n`` limit within each partition before shuffling by wearer.
    """
    movements = timeline(samples, columns=["anglez"])
    rounded_deviation = F.round("deviation", 6)
    rank_window = Window.partitionBy("series_id").orderBy(
        rounded_deviation.desc(), "step"
    )
    return (
        flag_repeats(movements.select("series_id", "step", "anglez", "diff_anglez"))
        .where("is_valid")
        .withColumnRenamed("diff_anglez", "movement")
        .withColumn("slot_mean", avg("movement").over(Window.partitionBy(*PHASE_KEY)))
        .withColumn("deviation", col("movement") - col("slot_mean"))
        .where(col("deviation") > 0)
        .withColumn("place", row_number().over(rank_window))
        .where((col("place") <= top_n) & (rounded_deviation > 0))
        .select("series_id", "place", "step", "movement", "slot_mean", "deviation")
    )


def activity_change_points(samples: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Segment each day's quarter hours, minimizing squared error plus a per-segment penalty."""

    @pandas_udf("cost double, starts array<int>")
    def segment_days(daily_levels: pd.Series) -> pd.DataFrame:
        segmentations = [
            _find_optimal_segmentation(levels, penalty) for levels in daily_levels
        ]
        return pd.DataFrame(segmentations, columns=["cost", "starts"])

    quarters = col("quarters")
    segment_starts = transform(
        "split.starts", lambda x: quarters[x]["quarter"].cast("string")
    )
    return (
        timeline(samples, columns=["enmo"])
        .where(col("enmo").isNotNull())
        .groupBy(*DAY_KEY, floor_div("slot", 15 * STEPS_PER_MINUTE).alias("quarter"))
        .agg(avg(log1p("enmo")).alias("level"))
        .groupBy(*DAY_KEY)
        .agg(sort_array(collect_list(struct("quarter", "level"))).alias("quarters"))
        .withColumn("split", segment_days(quarters["level"]))
        .select(
            *DAY_KEY,
            size(quarters).alias("n_quarters"),
            "split.cost",
            array_join(segment_starts, ",").alias("phase_starts"),
        )
    )


def _is_worn() -> Column:
    return col("is_valid") & col("enmo").isNotNull()


def _circular_rolling_means(hourly_col: str, hours: int) -> Column:
    """Return the rolling mean starting at each hour of the day, wrapping past midnight."""
    two_days = concat(hourly_col, hourly_col)

    def compute_window_mean(start: Column) -> Column:
        return (
            aggregate(F.slice(two_days, start, hours), lit(0.0), lambda acc, x: acc + x)
            / hours
        )

    return transform(sequence(lit(1), lit(HOURS_PER_DAY)), compute_window_mean)


def _find_optimal_segmentation(
    levels: np.ndarray, penalty: float
) -> tuple[float, list[int]]:
    """Run optimal partitioning on one day and return the minimum cost and segment start indices."""
    prefix_sums = np.concatenate([[0], np.cumsum(levels)])
    prefix_sq = np.concatenate([[0], np.cumsum(np.square(levels))])
    min_costs = np.zeros(len(levels) + 1)
    segment_starts = [[]]
    for end in range(1, len(levels) + 1):
        sizes = np.arange(end, 0, -1)
        sse = (
            prefix_sq[end]
            - prefix_sq[:end]
            - (prefix_sums[end] - prefix_sums[:end]) ** 2 / sizes
        )
        start = int(np.argmin(min_costs[:end] + sse))
        min_costs[end] = min_costs[start] + sse[start] + penalty
        segment_starts.append([*segment_starts[start], start])
    return min_costs[-1], segment_starts[-1]
