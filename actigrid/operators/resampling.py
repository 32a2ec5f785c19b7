"""Downsample recordings and their annotation steps to a lower sampling rate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_set,
    get,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
)

from actigrid.cadence import DEFAULT_CADENCE, Cadence
from actigrid.functions.bands import Bands
from actigrid.functions.numeric import floor_div
from actigrid.operators.grid import with_presence_mask
from actigrid.operators.labels import label_samples
from actigrid.operators.repeats import with_repeat_counts
from actigrid.sources.schemas import SAMPLE_KEY
from actigrid.sources.scratch import stage

# Bands for one sample per minute. Like the default bands, they extend 30 minutes from an event.
MINUTE_BANDS = Bands(
    ends=(1, 3, 5, 10, 15, 20, 25, 30), worths=(10, 9, 8, 6, 4, 3, 2, 1)
)


def downsample(
    samples: DataFrame, cadence: Cadence, source_cadence: Cadence = DEFAULT_CADENCE
) -> DataFrame:
    """Aggregate to one sample per non-empty step of the slower ``cadence``, in one shuffle.

    Each output sample has the first timestamp, the mean ``enmo`` and the lower median ``anglez``.
    The lower median is an observed value, so copied non-wear data still repeats exactly. Nulls
    are ignored.
    """
    new_step = floor_div("step", _downsampling_factor(cadence, source_cadence)).alias(
        "step"
    )
    unique_samples = sort_array(
        collect_set(struct("step", "event_start", "anglez", "enmo"))
    )
    angles, enmo_values = (
        array_compact(f"members.{name}") for name in ("anglez", "enmo")
    )
    enmo_sum = aggregate(enmo_values, lit(0.0), lambda acc, x: acc + x)
    return (
        samples.groupBy("series_id", new_step)
        .agg(unique_samples.alias("members"))
        .select(
            *SAMPLE_KEY,
            col("members")[0]["event_start"].alias("event_start"),
            get(sort_array(angles), shiftright(size(angles) - 1, 1)).alias("anglez"),
            try_divide(enmo_sum, size(enmo_values)).alias("enmo"),
        )
    )


def resample_recordings(
    samples: DataFrame,
    intervals: DataFrame,
    cadence: Cadence,
    bands: Bands,
    source_cadence: Cadence = DEFAULT_CADENCE,
) -> DataFrame:
    """Downsample, then add grid positions, labels and repeat counts as for native samples.

    ``intervals`` are in ``source_cadence`` steps, and ``bands`` are in downsampled steps.
    """
    downsampled_df = stage(downsample(samples, cadence, source_cadence), "resampled")
    new_step = floor_div("step2", _downsampling_factor(cadence, source_cadence))
    labelled_df = label_samples(
        downsampled_df, intervals.withColumn("step2", new_step), cadence, bands
    )
    return with_repeat_counts(with_presence_mask(labelled_df)).select(
        *downsampled_df.columns,
        "day_index",
        "slot",
        "anglez_numrepeat",
        "target",
        "target_sw",
    )


def _downsampling_factor(cadence: Cadence, source_cadence: Cadence) -> int:
    factor, remainder = divmod(cadence.step_seconds, source_cadence.step_seconds)
    if remainder:
        raise ValueError(
            f"A new step must last a multiple of {source_cadence.step_seconds} seconds"
        )
    return factor
