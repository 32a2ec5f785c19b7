"""Pad recordings to whole days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofmonth, explode, sequence, when

from actigrid.cadence import DEFAULT_CADENCE, Cadence
from actigrid.functions.calendar import calendar_parts, day_labels
from actigrid.functions.numeric import coalesce_zero
from actigrid.operators.clock import grid_position

GRID_KEY = ["series_id", "day_index", "slot"]

_ZERO_FILL_COLUMNS = (
    "step",
    "anglez",
    "enmo",
    "mask",
    "diff_anglez",
    "dayofweek",
    "target",
    "target_sw",
)
_NULL_PADDED_COLUMNS = (*_ZERO_FILL_COLUMNS, "event_start", "event_end")


def build_whole_day_grid(
    timeline: DataFrame, cadence: Cadence = DEFAULT_CADENCE
) -> DataFrame:
    """Add a presence mask to a timeline, pad it to whole days and zero-fill missing values."""
    return zero_fill(pad_to_whole_days(with_presence_mask(timeline), cadence))


def with_presence_mask(df: DataFrame) -> DataFrame:
    return df.withColumn("mask", col("anglez").isNotNull().cast("int"))


def pad_to_whole_days(
    timeline: DataFrame, cadence: Cadence = DEFAULT_CADENCE
) -> DataFrame:
    """Add padding rows from midnight to the first sample and from the last sample to midnight.

    Padding is exploded from the first and last samples, so it inherits their ``calendar_date`` and
    the input is read only once. Gaps within a recording are not filled. Adds ``is_pad`` and, if the
    timeline has ``row_index``, ``index``: the zero-based position in the padded recording.
    """
    step = col("step")
    slot = col("slot")
    shift = col("shift")
    last_slot = cadence.steps_per_day - 1
    min_shift = when(step == col("series_first_step"), -slot).otherwise(0)
    max_shift = when(step == col("series_last_step"), last_slot - slot).otherwise(0)
    null_padded_columns = [
        name for name in _NULL_PADDED_COLUMNS if name in timeline.columns
    ]
    columns = {
        "is_pad": shift != 0,
        "slot": slot + shift,
        **{name: when(shift == 0, col(name)) for name in null_padded_columns},
    }
    if "event_start" in timeline.columns:
        columns["calendar_date"] = col("event_start").cast("date")
    if "row_index" in timeline.columns:
        leading_padding = (
            grid_position("series_first_step", cadence) % cadence.steps_per_day
        )
        columns["index"] = leading_padding + col("row_index") + shift
    exploded = timeline.withColumn("shift", explode(sequence(min_shift, max_shift)))
    return exploded.withColumns(columns).drop("shift", "row_index")


def zero_fill(grid: DataFrame) -> DataFrame:
    """Fill null readings and labels with 0. This labels padding as asleep, so check ``is_pad``."""
    return grid.withColumns(
        {
            name: coalesce_zero(name)
            for name in _ZERO_FILL_COLUMNS
            if name in grid.columns
        }
    )


def with_calendar(grid: DataFrame) -> DataFrame:
    """Add ``day``, ``month``, ``year`` and the three day labels."""
    return grid.withColumns(
        {**calendar_parts("calendar_date"), **day_labels("calendar_date")}
    )


def is_on_days(time_column: str, days: Sequence[int]) -> Column:
    return dayofmonth(time_column).isin(list(days))


def filter_days(
    df: DataFrame, days: Sequence[int], time_column: str = "calendar_date"
) -> DataFrame:
    """Keep rows on the given days of any month."""
    return df.filter(is_on_days(time_column, days))
