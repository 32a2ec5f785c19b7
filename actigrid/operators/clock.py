"""Map samples to their recording's grid of days and time-of-day slots.

The grid is anchored at the wall-clock time of the first step and advances by step only, so gaps,
daylight saving time and clock jumps do not affect a sample's position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod

from actigrid.cadence import DAYS_PER_WEEK, DEFAULT_CADENCE, Cadence
from actigrid.functions.numeric import (
    ColumnOrName,
    as_column,
    floor_div,
    truncating_div,
)
from actigrid.functions.signal import angle_change
from actigrid.operators.blocks import (
    partition_by_block,
    join_block_summaries,
    summarize_blocks,
    with_previous_sample,
)
from actigrid.sources.schemas import SAMPLE_KEY


def grid_position(step: ColumnOrName, cadence: Cadence = DEFAULT_CADENCE) -> Column:
    """Return the steps since midnight on the recording's first day. Requires a block summary."""
    return as_column(step) + truncating_div("start_second", cadence.step_seconds)


def night_of(step: ColumnOrName, cadence: Cadence = DEFAULT_CADENCE) -> Column:
    """Return the index of the noon-to-noon night that contains ``step``."""
    half_day = cadence.steps_per_day // 2
    return floor_div(grid_position(step, cadence) + half_day, cadence.steps_per_day)


def with_clock(df: DataFrame, cadence: Cadence = DEFAULT_CADENCE) -> DataFrame:
    """Add ``slot``, ``day_index`` and ``dayofweek`` to rows with a block summary.

    ``dayofweek`` is the starting weekday (Monday is 0) plus the day within the recording's week.
    It does not wrap around, so it ranges from 0 to 12.
    """
    position = grid_position("step", cadence)
    day_index = floor_div(position, cadence.steps_per_day)
    return df.withColumns(
        {
            "slot": pmod(position, lit(cadence.steps_per_day)),
            "day_index": day_index,
            "dayofweek": (col("start_weekday") + day_index % DAYS_PER_WEEK).cast("int"),
        }
    )


def with_movement(df: DataFrame) -> DataFrame:
    """Add ``diff_anglez``, the angle change between samples, to ``with_previous_sample`` output."""
    return df.withColumn("diff_anglez", angle_change("anglez", "previous_anglez"))


def with_clock_from_samples(
    df: DataFrame, samples: DataFrame, cadence: Cadence = DEFAULT_CADENCE
) -> DataFrame:
    """Apply ``with_clock`` without sorting ``df``. ``samples`` must be its full source dataset."""
    return with_clock(
        join_block_summaries(df, summarize_blocks(samples, carry=())), cadence
    )


def timeline(
    samples: DataFrame,
    blocks: DataFrame | None = None,
    cadence: Cadence = DEFAULT_CADENCE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return deduplicated samples with grid position and movement, in block and step order.

    Pass the output of ``build_block_index`` as ``blocks`` to also add ``row_index``. List the
    required non-key ``columns`` to reduce the shuffle size; movement requires ``anglez``.
    """
    projected = samples if columns is None else samples.select(*SAMPLE_KEY, *columns)
    lagged = with_previous_sample(
        partition_by_block(projected),
        summarize_blocks(samples) if blocks is None else blocks,
    )
    timeline_df = with_clock(lagged, cadence)
    return with_movement(timeline_df) if "anglez" in projected.columns else timeline_df
