"""Compare annotated onsets and wakeups with the wrist signal to find misplaced labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, log1p, sqrt, struct, try_divide, when

from actigrid.cadence import STEPS_PER_MINUTE
from actigrid.functions.numeric import coalesce_zero
from actigrid.operators.annotations import get_scored_events
from actigrid.operators.blocks import (
    BLOCK_KEY,
    blocks_within,
    summarize_blocks,
    with_previous_sample,
)
from actigrid.operators.clock import with_movement
from actigrid.operators.repeats import flag_repeats
from actigrid.sources.schemas import ANNOTATION_KEY, ONSET, SAMPLE_KEY
from actigrid.sources.scratch import stage

SEARCH_RADIUS_STEPS = 30 * STEPS_PER_MINUTE

_WINDOW_KEY = ["series_id", "event", "event_step"]


def review_annotation_timing(
    samples: DataFrame, annotations: DataFrame, radius: int = SEARCH_RADIUS_STEPS
) -> DataFrame:
    """Compute ``evidence`` and ``best_step`` for each scored event in a recording with samples.

    Each candidate step splits the valid samples within ``radius`` steps of the event in two. Its
    evidence is the decrease in mean log movement across the split (the increase for a wakeup),
    down-weighted near the window edges. Ties are broken by distance to the annotated step, then
    by the lower step.

    Events at the same step share a search window, which is joined only to the blocks it overlaps.
    """
    blocks = stage(summarize_blocks(samples), "blocks")
    events = get_scored_events(annotations).withColumnRenamed("step", "event_step")
    windows = events.select(*_WINDOW_KEY).distinct()
    windows = windows.withColumn("block", explode(blocks_within("event_step", radius)))
    window_samples = (
        with_movement(
            with_previous_sample(
                flag_repeats(samples.select(*SAMPLE_KEY, "anglez")), blocks
            )
        )
        .filter("is_valid")
        .join(windows, BLOCK_KEY)
        .filter(F.abs(col("step") - col("event_step")) <= radius)
        .select(*_WINDOW_KEY, "step", log1p("diff_anglez").alias("level"))
    )
    matched_events = events.join(
        blocks.select("series_id").distinct(), "series_id", "left_semi"
    )
    return matched_events.join(
        _find_best_splits(window_samples), _WINDOW_KEY, "left"
    ).select(
        *ANNOTATION_KEY,
        col("event_step").alias("step"),
        coalesce_zero("n_samples").alias("n_samples"),
        "evidence",
        col("best.step").alias("best_step"),
        col("best.evidence").alias("best_evidence"),
    )


def _find_best_splits(window_samples: DataFrame) -> DataFrame:
    """Find each window's best split, using running totals to score every sample in one pass."""
    step_window = Window.partitionBy(*_WINDOW_KEY).orderBy("step")
    preceding_frame = step_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = step_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count, total = F.count("*"), F.sum("level")
    sample_evidence = _split_evidence(
        *(
            x.over(frame)
            for frame in (preceding_frame, full_frame)
            for x in (count, total)
        )
    )

    step = col("step")
    event_step = col("event_step")
    evidence = col("evidence")
    pre_event = when(step < event_step, col("level"))
    sort_keys = (-F.round(evidence, 6)).alias("rank"), F.abs(step - event_step).alias(
        "distance"
    )
    return (
        window_samples.withColumn("evidence", sample_evidence)
        .groupBy(*_WINDOW_KEY)
        .agg(
            count.alias("n_samples"),
            _split_evidence(F.count(pre_event), F.sum(pre_event), count, total).alias(
                "evidence"
            ),
            F.min(when(evidence.isNotNull(), struct(*sort_keys, step, evidence))).alias(
                "best"
            ),
        )
    )


def _split_evidence(
    n_before: Column, sum_before: Column, n: Column, total: Column
) -> Column:
    """Return the weighted difference in means across a split, or null if either side is empty."""
    n_after = n - n_before
    diff = try_divide(sum_before, n_before) - try_divide(total - sum_before, n_after)
    return sqrt(n_before * n_after / n) * when(col("event") == ONSET, diff).otherwise(
        -diff
    )
