"""Compare each reading with those taken at the same time on other days.

Non-wear time is filled with data copied from another day, so a reading that repeats exactly is
treated as missing, including its first occurrence. Each window partition holds one row per day of
one recording, and all windows share a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lit,
    pmod,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from actigrid.cadence import DEFAULT_CADENCE, Cadence
from actigrid.functions.numeric import (
    ColumnOrName,
    floor_div,
    is_finite,
    truncating_div,
)
from actigrid.operators.packing import shuffle_packed

# Number of lanes per recording. A lane is a range of adjacent times of day, shuffled together so
# that they pack well and hourly or daily totals are still pre-aggregated before the next shuffle.
LANES_PER_DAY = 72
# Days of one recording that are stored together: 241,920 rows at the default cadence.
RANGE_DAYS = 14

RANGE_KEY = ["series_id", "day_range"]
LANE_KEY = ["series_id", "lane"]
SLOT_KEY = [*LANE_KEY, "slot"]
PHASE_KEY = [*LANE_KEY, "phase"]


def phase_of(step: ColumnOrName, cadence: Cadence = DEFAULT_CADENCE) -> Column:
    """Return the step modulo the steps per day. Unlike the slot, this needs no timestamp."""
    return pmod(step, lit(cadence.steps_per_day))


def deduplicate_by_phase(
    samples: DataFrame, cadence: Cadence = DEFAULT_CADENCE
) -> DataFrame:
    """Add the ``PHASE_KEY``, shuffle once for all windows over it, and drop duplicate rows."""
    return _partition_by_phase(samples, cadence).distinct()


def flag_repeats(samples: DataFrame, cadence: Cadence = DEFAULT_CADENCE) -> DataFrame:
    """Deduplicate samples and flag each finite reading as either ``is_repeat`` or ``is_valid``."""
    reading_window = Window.partitionBy(*PHASE_KEY, "anglez").orderBy("step")
    full_window = reading_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    recurs = col("recurs")
    return (
        _partition_by_phase(samples, cadence)
        .withColumns(
            {
                "seen_step": lag("step").over(reading_window),
                "recurs": F.min("step").over(full_window)
                < F.max("step").over(full_window),
            }
        )
        .filter(~col("step").eqNullSafe(col("seen_step")))
        .withColumns(
            {
                "is_repeat": is_finite("anglez") & recurs,
                "is_valid": is_finite("anglez") & ~recurs,
            }
        )
        .drop("seen_step", "recurs")
    )


def with_lane(grid: DataFrame, cadence: Cadence = DEFAULT_CADENCE) -> DataFrame:
    """Add the slot's ``lane`` if it is missing, to complete the ``SLOT_KEY``."""
    return (
        grid
        if "lane" in grid.columns
        else grid.withColumn("lane", _lane_of("slot", cadence))
    )


def partition_by_slot(
    grid: DataFrame,
    columns: Sequence[str] | None = None,
    cadence: Cadence = DEFAULT_CADENCE,
) -> DataFrame:
    """Add ``lane`` and shuffle a whole-day grid once for all the operators below.

    To reduce the shuffle size, pass the ``columns`` needed besides recording, day and slot.
    """
    df = (
        grid
        if columns is None
        else grid.select("series_id", "day_index", "slot", *columns)
    )
    return shuffle_packed(with_lane(df, cadence), LANE_KEY, ["day_index", "slot"])


def partition_by_day_range(grid: DataFrame) -> DataFrame:
    """Add ``day_range`` and repartition by it, regrouping days split by ``partition_by_slot``."""
    df = with_lane(grid).withColumn("day_range", floor_div("day_index", RANGE_DAYS))
    return shuffle_packed(df, RANGE_KEY, ["lane", "day_index", "slot"]).drop("lane")


def cumulative_days_window() -> WindowSpec:
    return _across_days_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def all_days_window() -> WindowSpec:
    """Return a window over all days, ordered like ``cumulative_days_window`` to share one pass."""
    return _across_days_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_slot_running_count(grid: DataFrame) -> DataFrame:
    """Add ``anglez_counter``: running count of days with a reading in this slot; 0 on padding."""
    return with_lane(grid).withColumn("anglez_counter", _days_observed())


def with_repeat_counts(grid: DataFrame) -> DataFrame:
    """Add ``anglez_numrepeat``: other days with this reading in this slot; -1 without a reading."""
    n_occurrences = F.sum("mask").over(Window.partitionBy(*SLOT_KEY, "anglez"))
    has_reading = (col("mask") == 1) & is_finite("anglez")
    n_repeats = when(has_reading, n_occurrences - 1).otherwise(-1)
    return with_lane(grid).withColumn("anglez_numrepeat", n_repeats)


def with_validity_flags(grid: DataFrame) -> DataFrame:
    """Flag repeated and valid readings, and add ``anglez_valid``: the movement if valid, else 0."""
    is_valid = col("anglez_numrepeat") == 0
    return grid.withColumns(
        {
            "anglez_nanexist": col("anglez_numrepeat") > 0,
            "maybe_not_nan": is_valid,
            "valid": is_valid.cast("int"),
            "anglez_valid": when(is_valid, col("diff_anglez")).otherwise(0.0),
        }
    )


def with_slot_totals(grid: DataFrame) -> DataFrame:
    """Add per-slot aggregates across days, in one pass.

    ``anglez_daycounter`` counts the days with a reading (0 on rows without one), and
    ``anglez_nancounter`` is a running count of repeated days. ``anglez_counter`` is added unless
    ``with_slot_running_count`` already computed it, before days were filtered. The remaining
    columns aggregate the slot's valid movement.
    """
    has_counter = "anglez_counter" in grid.columns
    return with_lane(grid).withColumns(
        {
            "anglez_counter": (
                col("anglez_counter") if has_counter else _days_observed()
            ),
            "anglez_daycounter": col("mask") * F.sum("mask").over(all_days_window()),
            "anglez_nancounter": count_if("anglez_nanexist").over(
                cumulative_days_window()
            ),
            **{
                name: agg.over(all_days_window())
                for name, agg in _movement_aggregates().items()
            },
        }
    )


def with_cross_day_aggregates(grid: DataFrame) -> DataFrame:
    """Add the ``cross_day_repeats`` columns that need all days of a slot in one partition."""
    return with_slot_totals(with_validity_flags(with_repeat_counts(grid)))


def with_slot_features(agg_df: DataFrame) -> DataFrame:
    """Derive the row-level features: validity flags, the slot profile and the deviation from it."""
    deviation = col("anglez_valid") - col("anglez_daymean") * col("valid")
    return _with_movement_stats(with_validity_flags(agg_df)).withColumn(
        "anglez_dev", deviation
    )


def cross_day_repeats(grid: DataFrame) -> DataFrame:
    """Add repeat counts, validity flags and slot totals to a whole-day grid."""
    return with_slot_features(with_cross_day_aggregates(grid))


def slot_profile(grid: DataFrame) -> DataFrame:
    """Return the count, sum, mean and stddev of valid movement per recording and slot."""
    flagged_df = with_validity_flags(
        with_repeat_counts(partition_by_slot(grid, ["anglez", "mask", "diff_anglez"]))
    )
    aggregates = (agg.alias(name) for name, agg in _movement_aggregates().items())
    return _with_movement_stats(
        flagged_df.groupBy(*SLOT_KEY).agg(*aggregates).drop("lane")
    )


def _lane_of(slot: ColumnOrName, cadence: Cadence) -> Column:
    return truncating_div(slot, max(cadence.steps_per_day // LANES_PER_DAY, 1))


def _partition_by_phase(samples: DataFrame, cadence: Cadence) -> DataFrame:
    keyed_df = samples.withColumn("lane", _lane_of(phase_of("step", cadence), cadence))
    shuffled_df = shuffle_packed(keyed_df, LANE_KEY, ["step"], thin_copies=True)
    return shuffled_df.withColumn("phase", phase_of("step", cadence))


def _across_days_window() -> WindowSpec:
    return Window.partitionBy(*SLOT_KEY).orderBy("day_index")


def _days_observed() -> Column:
    return when(col("is_pad"), 0).otherwise(
        F.sum("mask").over(cumulative_days_window())
    )


def _movement_aggregates() -> dict[str, Column]:
    return {
        "valid_sum": F.sum("valid"),
        "anglez_sum": F.sum("anglez_valid"),
        "variance": var_pop(when(col("maybe_not_nan"), col("anglez_valid"))),
    }


def _with_movement_stats(totals: DataFrame) -> DataFrame:
    """Add the mean, sum of squared deviations and population standard deviation.

    All three are null for slots with no valid reading.
    """
    return totals.withColumns(
        {
            "anglez_daymean": try_divide("anglez_sum", "valid_sum"),
            "anglez_dev_sqr": col("variance") * col("valid_sum"),
            "anglez_daystd": sqrt("variance"),
        }
    ).drop("variance")
