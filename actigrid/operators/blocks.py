"""Process a recording in step order without moving it into a single partition.

A recording is split into *blocks* of steps, and window functions run within each block. Context
from other blocks (the previous sample, the preceding row count, the recording's start time) is
computed on a summary with one row per block and joined back on the window's partition key. Only
that summary, two rows per day, is ever sorted per recording.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    bit_count,
    bit_or,
    col,
    collect_list,
    dense_rank,
    lag,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    max_by,
    min_by,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
)

from actigrid.functions.numeric import ColumnOrName, as_column, floor_div, coalesce_zero
from actigrid.functions.presence import (
    STEPS_PER_WORD,
    step_bitmask,
    lower_steps_mask,
    count_present,
    presence_bitmap,
    word_index,
)
from actigrid.functions.times import second_of_day
from actigrid.operators.packing import shuffle_packed
from actigrid.sources.scratch import stage

# Twelve hours at the default cadence, and a whole number of presence bitmap words.
BLOCK_STEPS = 135 * STEPS_PER_WORD

BLOCK_KEY = ["series_id", "block"]


def block_of(step: ColumnOrName) -> Column:
    return floor_div(step, BLOCK_STEPS)


def with_block(df: DataFrame) -> DataFrame:
    """Add ``block`` if missing. Redefining it would make Spark lose track of the partitioning."""
    return df if "block" in df.columns else df.withColumn("block", block_of("step"))


def partition_by_block(samples: DataFrame) -> DataFrame:
    """Add ``block`` and shuffle once for all per-block windows, with partial deduplication."""
    return shuffle_packed(with_block(samples), BLOCK_KEY, ["step"], thin_copies=True)


def blocks_within(
    step: ColumnOrName, radius: int, block_size: int = BLOCK_STEPS
) -> Column:
    """Return an array of the blocks that contain a step within ``radius`` of ``step``."""
    step = as_column(step)
    return sequence(
        floor_div(step - radius, block_size), floor_div(step + radius, block_size)
    )


def summarize_blocks(
    samples: DataFrame, carry: Sequence[str] = ("anglez",)
) -> DataFrame:
    """Return one row per non-empty block, using a single pass with map-side aggregation.

    ``before`` holds the step and the ``carry`` columns of the last sample preceding the block.
    ``start_second``, ``start_weekday``, ``series_first_step`` and ``series_last_step`` describe
    the whole recording.
    """
    boundaries = (
        _as_spans(samples, carry).groupBy(*BLOCK_KEY).agg(*_boundary_aggregates(carry))
    )
    return boundaries.select(*BLOCK_KEY, *_block_context_columns(carry))


def build_block_index(
    samples: DataFrame, carry: Sequence[str] = ("anglez",)
) -> DataFrame:
    """Return the ``summarize_blocks`` columns plus those needed to compute sample row indices.

    Adds ``rows_before`` and ``presence``, which holds the block's first step, last step and, only
    if it has gaps, its bitmap words. Duplicate rows set the same bit, so counts are exact without
    shuffling the samples. The result is staged because it is read several times.
    """
    return build_block_index_from_bitmaps(build_presence_bitmaps(samples, carry), carry)


def build_presence_bitmaps(
    samples: DataFrame,
    carry: Sequence[str] = ("anglez",),
    extra_keys: Sequence[Column] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate boundary values, presence ``bits`` and any ``extra_aggs`` per bitmap word.

    Words split by ``extra_keys`` must be merged with ``merge_presence_bitmaps`` before indexing.
    """
    return (
        _as_spans(samples, carry)
        .groupBy(*BLOCK_KEY, word_index("step").alias("word"), *extra_keys)
        .agg(
            *_boundary_aggregates(carry),
            presence_bitmap("step").alias("bits"),
            *extra_aggs,
        )
    )


def merge_presence_bitmaps(
    partial_bitmaps: DataFrame, carry: Sequence[str] = ("anglez",)
) -> DataFrame:
    grouped = partial_bitmaps.repartition(*BLOCK_KEY).groupBy(*BLOCK_KEY, "word")
    return grouped.agg(*_boundary_aggregates(carry), bit_or("bits").alias("bits"))


def build_block_index_from_bitmaps(
    bitmaps: DataFrame, carry: Sequence[str] = ("anglez",)
) -> DataFrame:
    """Build the block index from the output of ``build_presence_bitmaps``."""
    block_stats = bitmaps.groupBy(*BLOCK_KEY).agg(
        *_boundary_aggregates(carry),
        count_present("bits").alias("n_samples"),
        map_from_entries(collect_list(struct("word", "bits"))).alias("words"),
    )
    preceding_window = _across_blocks_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_gaps = col("n_samples") <= col("last_step") - col("first_step")
    presence = struct(
        "first_step", "last_step", when(has_gaps, col("words")).alias("words")
    )
    block_index = block_stats.select(
        *BLOCK_KEY,
        *_block_context_columns(carry),
        presence.alias("presence"),
        coalesce_zero(F.sum("n_samples").over(preceding_window)).alias("rows_before"),
    )
    return stage(block_index, "blocks")


def row_index_at(step: Column) -> Column:
    """Return the row index of ``step`` from a ``build_block_index`` row, or null if absent."""
    first, last, words = (
        col("presence")[name] for name in ("first_step", "last_step", "words")
    )
    bits = try_element_at(words, word_index(step))
    lower_words = map_values(map_filter(words, lambda word, _: word < word_index(step)))
    lower_bits = array_append(lower_words, bits.bitwiseAND(lower_steps_mask(step)))
    n_preceding = aggregate(lower_bits, lit(0), lambda acc, x: acc + bit_count(x))
    offset = when(words.isNull() & step.between(first, last), step - first).when(
        bits.bitwiseAND(step_bitmask(step)) != 0, n_preceding
    )
    return col("rows_before") + offset


def join_block_summaries(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each row to its block summary, avoiding a shuffle of the rows where possible.

    The summary is staged first so that Spark knows its size. A small summary is broadcast; a large
    one is joined on the block key, which spreads long recordings across partitions.
    """
    return with_block(df).join(stage(blocks, "blocks"), BLOCK_KEY, "left")


def deduplicate_by_block(samples: DataFrame) -> DataFrame:
    """Deduplicate samples, leaving them partitioned by block and sorted by step."""
    return (
        partition_by_block(samples)
        .withColumn(
            "is_copy", col("step").eqNullSafe(lag("step").over(_within_block_window()))
        )
        .filter(~col("is_copy"))
        .drop("is_copy")
    )


def with_previous_sample(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Deduplicate samples and add the block summary and previous sample in a single shuffle.

    Adds ``previous_step`` and ``previous_<name>`` for each ``carry`` column. If ``blocks`` comes
    from ``build_block_index``, also adds ``row_index``, the zero-based position in the recording.
    Input from ``partition_by_block`` is not shuffled again.
    """
    lag_columns = [
        name for name in blocks.schema["before"].dataType.names if name in df.columns
    ]
    lagged = (
        (df if "block" in df.columns else partition_by_block(df))
        .withColumns(
            {
                **{
                    f"previous_{name}": lag(name).over(_within_block_window())
                    for name in lag_columns
                },
                "place_in_block": dense_rank().over(_within_block_window()),
            }
        )
        .filter(~col("step").eqNullSafe(col("previous_step")))
        .join(blocks, BLOCK_KEY, "left")
    )
    is_first_in_block = col("previous_step").isNull()
    columns = {
        f"previous_{name}": when(is_first_in_block, col("before")[name]).otherwise(
            col(f"previous_{name}")
        )
        for name in lag_columns
    }
    if "rows_before" in blocks.columns:
        columns["row_index"] = col("rows_before") + col("place_in_block") - 1
    return lagged.withColumns(columns).drop(
        "before", "place_in_block", "rows_before", "presence"
    )


def _within_block_window() -> WindowSpec:
    return Window.partitionBy(*BLOCK_KEY).orderBy("step")


def _across_blocks_window() -> WindowSpec:
    """Return a per-recording window for tables with one row per block. Do not use on samples."""
    return Window.partitionBy("series_id").orderBy("block")


def _as_spans(samples: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Convert rows to one-step spans, the input and output format of ``_boundary_aggregates``."""
    return samples.drop("block").select(
        "*",
        block_of("step").alias("block"),
        col("step").alias("first_step"),
        col("step").alias("last_step"),
        col("event_start").alias("first_time"),
        *(col(name).alias(f"last_{name}") for name in carry),
    )


def _boundary_aggregates(carry: Sequence[str]) -> list[Column]:
    return [
        F.min("first_step").alias("first_step"),
        F.max("last_step").alias("last_step"),
        min_by("first_time", "first_step").alias("first_time"),
        *(max_by(f"last_{name}", "last_step").alias(f"last_{name}") for name in carry),
    ]


def _block_context_columns(carry: Sequence[str]) -> list[Column]:
    series_window = _across_blocks_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start_time = F.first("first_time").over(series_window)
    previous_fields = (
        lag(f"last_{name}").over(_across_blocks_window()).alias(name)
        for name in ("step", *carry)
    )
    return [
        struct(*previous_fields).alias("before"),
        second_of_day(start_time).alias("start_second"),
        weekday(start_time).alias("start_weekday"),
        F.min("first_step").over(series_window).alias("series_first_step"),
        F.max("last_step").over(series_window).alias("series_last_step"),
    ]
