"""As-of join that matches each row to its preceding and following events at any distance.

Events and block boundaries split a recording into *segments*, within which the surrounding events
are constant. Each row is range-joined to the few segments in its block, which avoids sorting the
rows or joining them to every event in the recording.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, last, lead, least, struct, when

from actigrid.operators.blocks import BLOCK_STEPS, with_block
from actigrid.operators.packing import repartition_unless_broadcast
from actigrid.sources.scratch import stage


def join_events_asof(
    df: DataFrame,
    events: DataFrame,
    blocks: DataFrame | None = None,
    keys: Sequence[str] = ("series_id",),
    are_samples: bool = False,
) -> DataFrame:
    """Add the event structs ``latest`` (at or before the row's step) and ``next`` (after it).

    Events must have a unique ``step`` per key. ``df`` is scanned a second time to list its blocks
    unless ``blocks``, a cheaper table with the same blocks or steps, is provided. Set
    ``are_samples`` when rows densely fill their blocks, so they are packed if a shuffle is needed.
    """
    segments = _build_event_segments(events, df if blocks is None else blocks, keys)
    block_key = [*keys, "block"]
    blocked_df = with_block(df)
    if "block" not in df.columns:
        # Stage the segments so Spark can broadcast them if small and avoid shuffling rows by block.
        segments = stage(segments, "stretches")
        if are_samples:
            blocked_df = repartition_unless_broadcast(
                blocked_df, segments, block_key, ["step"]
            )
    segments = segments.withColumnsRenamed(
        {name: f"stretch_{name}" for name in block_key}
    )
    join_conditions = [
        *(col(name) == col(f"stretch_{name}") for name in block_key),
        col("step").between(col("stretch_start"), col("stretch_end")),
    ]
    joined = blocked_df.join(segments, join_conditions, "left")
    return joined.select(*df.columns, "latest", "next")


def nearest_event() -> Column:
    """Return the closer of the events added by ``join_events_asof``, or the earlier on a tie."""
    step = col("step")
    next_is_closer = col("next.step") - step < step - col("latest.step")
    return when(next_is_closer, col("next")).otherwise(coalesce("latest", "next"))


def _build_event_segments(
    events: DataFrame, blocks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    fields = [name for name in events.columns if name not in keys]
    event_starts = with_block(events).select(
        *keys, "block", col("step").alias("stretch_start"), struct(*fields).alias("own")
    )
    block_starts = with_block(blocks).select(
        *keys, "block", (col("block") * BLOCK_STEPS).alias("stretch_start")
    )
    # An event at a block's first step sorts after the block start, whose segment is then empty.
    series_window = Window.partitionBy(*keys)
    asc_window = series_window.orderBy("stretch_start", "is_event")
    desc_window = series_window.orderBy(desc("stretch_start"), desc("is_event"))
    block_end = (col("block") + 1) * BLOCK_STEPS
    return (
        event_starts.unionByName(block_starts.distinct(), allowMissingColumns=True)
        .withColumn("is_event", col("own").isNotNull())
        .select(
            *keys,
            "block",
            "stretch_start",
            (least(lead("stretch_start").over(asc_window), block_end) - 1).alias(
                "stretch_end"
            ),
            last("own", ignorenulls=True).over(asc_window).alias("latest"),
            last("own", ignorenulls=True)
            .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("next"),
        )
    )
