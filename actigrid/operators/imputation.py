"""Impute gaps in recordings and record the source of each value.

Missing steps are found from presence bitmaps and unioned with the samples as rows with null
readings. The result is shuffled twice: by time of day, to detect repeated filler data and compute
the daily profile, and by block, to interpolate. Long recordings and gaps are split across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from actigrid.cadence import DEFAULT_CADENCE, STEPS_PER_MINUTE, Cadence
from actigrid.functions.numeric import is_finite, coalesce_zero
from actigrid.functions.presence import (
    STEPS_PER_WORD,
    step_bitmask,
    count_present,
    presence_bitmap,
    word_index,
)
from actigrid.operators.blocks import BLOCK_KEY, BLOCK_STEPS, block_of, with_block
from actigrid.operators.packing import shuffle_packed
from actigrid.operators.repeats import PHASE_KEY, flag_repeats
from actigrid.operators.rolling import with_margins
from actigrid.sources.schemas import SAMPLE_KEY

READING_COLUMNS = ("anglez", "enmo")
MAX_INTERPOLATION_STEPS = 15 * STEPS_PER_MINUTE


def impute_recordings(
    samples: DataFrame,
    max_bridge: int = MAX_INTERPOLATION_STEPS,
    cadence: Cadence = DEFAULT_CADENCE,
) -> DataFrame:
    """Return one row per step from a recording's first to last, with each reading and its source.

    A reading is *valid* if it is finite and its sample is not a repeat. Each step uses the first
    available source: ``measured``, its own valid reading; ``interpolated``, linear interpolation
    between valid readings at most ``max_bridge`` steps apart; ``profile``, the mean valid reading
    at that time of day; or ``none``. Imputed values are never used to impute other values.
    """
    if max_bridge < 0:
        raise ValueError(f"max_bridge must not be negative, got {max_bridge}")
    readings = samples.select(*SAMPLE_KEY, *READING_COLUMNS)
    all_steps = readings.unionByName(
        find_missing_steps(samples), allowMissingColumns=True
    )
    valid_readings = {
        x: when(is_finite(x) & ~col("is_repeat"), col(x)) for x in READING_COLUMNS
    }
    profiles = {
        f"{x}_profile": avg(x).over(Window.partitionBy(*PHASE_KEY))
        for x in READING_COLUMNS
    }
    profiled = (
        flag_repeats(all_steps, cadence)
        .withColumns(valid_readings)
        .withColumns(profiles)
    )
    neighbours = {
        f"{name}_{side}": _nearest_reading(name, window_function)
        for name in READING_COLUMNS
        for side, window_function in (("before", "lag"), ("after", "lead"))
    }
    # Keep the profile only where the reading is missing, to reduce the shuffle size.
    fallback_profiles = (
        when(col(x).isNull(), col(name)).alias(name)
        for x, name in zip(READING_COLUMNS, profiles)
    )
    projected = profiled.select(*SAMPLE_KEY, *READING_COLUMNS, *fallback_profiles)
    return (
        shuffle_packed(
            with_margins(projected, "step", max_bridge, BLOCK_STEPS),
            BLOCK_KEY,
            ["step"],
        )
        .withColumns(neighbours)
        .filter(~col("is_lent"))
        .select(
            *SAMPLE_KEY,
            *(
                column
                for x in READING_COLUMNS
                for column in _imputed_columns(x, max_bridge)
            ),
        )
    )


def find_missing_steps(samples: DataFrame) -> DataFrame:
    """Return the steps missing between each recording's first and last, without sorting samples.

    Each block covers the steps since the last sample preceding it. These ranges are split into
    block-sized chunks and repartitioned before being exploded into individual steps.
    """
    bitmaps = (
        with_block(samples)
        .groupBy(*BLOCK_KEY, word_index("step").alias("word"))
        .agg(presence_bitmap("step").alias("bits"), *_bounds("step", "step"))
    )
    blocks = bitmaps.groupBy(*BLOCK_KEY).agg(
        map_from_entries(collect_list(struct("word", "bits"))).alias("words"),
        count_present("bits").alias("n_samples"),
        *_bounds("first", "last"),
    )
    first, last, part, word = map(col, ("first", "last", "part", "word"))
    previous_last_step = lag("last").over(
        Window.partitionBy("series_id").orderBy("block")
    )
    # These few rows explode into many, so set the partition count to prevent AQE coalescing.
    n_partitions = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        blocks.withColumn("first", coalesce(previous_last_step + 1, first))
        .filter(col("n_samples") <= last - first)
        .withColumn("part", explode(sequence(block_of(first), "block")))
        .repartition(n_partitions, "series_id", "part")
        .withColumn(
            "word", explode(_group_indices(part, BLOCK_STEPS // STEPS_PER_WORD))
        )
        .select(
            "series_id",
            first,
            last,
            word,
            coalesce_zero(col("words")[word]).alias("bits"),
        )
        .withColumn("step", explode(_group_indices(word, STEPS_PER_WORD)))
        .filter(
            col("step").between(first, last)
            & (step_bitmask("step").bitwiseAND(col("bits")) == 0)
        )
        .select(*SAMPLE_KEY)
    )


def _bounds(first_column: str, last_column: str) -> list[Column]:
    return [F.min(first_column).alias("first"), F.max(last_column).alias("last")]


def _group_indices(group: Column, size: int) -> Column:
    return sequence(group * size, (group + 1) * size - 1)


def _nearest_reading(name: str, window_function: str) -> Column:
    """Return ``step`` and ``value`` of the nearest non-null reading, using ``lag`` or ``lead``."""
    reading_sql = (
        f"if({name} is null, null, named_struct('step', step, 'value', {name}))"
    )
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("step")
    return expr(f"{window_function}({reading_sql}) ignore nulls").over(block_window)


def _imputed_columns(name: str, max_bridge: int) -> list[Column]:
    before = col(f"{name}_before")
    after = col(f"{name}_after")
    gap_steps = after["step"] - before["step"]
    delta = (
        (after["value"] - before["value"]) * (col("step") - before["step"]) / gap_steps
    )
    values_by_source = {
        "measured": col(name),
        "interpolated": when(gap_steps <= max_bridge, before["value"] + delta),
        "profile": col(f"{name}_profile"),
    }
    sources = (
        when(value.isNotNull(), source) for source, value in values_by_source.items()
    )
    return [
        coalesce(*values_by_source.values()).alias(name),
        coalesce(*sources, lit("none")).alias(f"{name}_source"),
    ]
