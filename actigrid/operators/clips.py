"""Read selected step ranges of selected recordings using predicate pushdown.

Filtering by recording alone could scan years of data to extract a few hours. Samples are stored
in step order, so also pushing down a step filter lets the scan skip the rest of the recording.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, struct

from actigrid.operators.asof import join_events_asof
from actigrid.sources.buckets import make_series_filter
from actigrid.sources.scratch import stage

# Maximum number of range predicates. The scan evaluates each one against every row it reads.
MAX_SCAN_RANGES = 48
# Number of ranges to use for many clips. Ranges that span many clips prune little data, and a long
# predicate is slow because the JVM does not JIT-compile methods of that size.
SHARED_RANGES = 2


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``series_id, start, end`` spans, where ``end`` is exclusive.

    Spans that are empty, reversed or contain a null are dropped.
    """
    start = col("start").cast("long")
    end = col("end").cast("long")
    series_window = Window.partitionBy("series_id").orderBy("start")
    previous_max_end = F.max("end").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.filter(col("series_id").isNotNull() & (start < end))
        .groupBy("series_id", start.alias("start"))
        .agg(F.max(end).alias("end"))
        .withColumn("apart", col("start") > previous_max_end)
        .withColumn("span", count_if("apart").over(series_window))
        .groupBy("series_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def spans_around(events: DataFrame, radius: int) -> DataFrame:
    """Return the span of steps within ``radius`` of each event's ``step``."""
    step = col("step")
    return events.select(
        "series_id", (step - radius).alias("start"), (step + radius + 1).alias("end")
    )


def extract_clips(samples: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the rows inside any span, with ``clip_start`` set to the start of the merged span.

    Supports any number of spans of any length. Input duplicates are preserved, and overlapping
    spans do not add more. Each row is joined only against the spans in its own block.
    """
    clips = stage(merge_spans(spans), "clips")
    candidates = make_series_filter(clips, exact=False)(
        samples.filter(_build_pushdown_filter(clips))
    )
    bounds = clips.unpivot("series_id", ["start", "end"], "bound", "step")
    joined = join_events_asof(candidates, bounds, are_samples=True)
    clip_samples = joined.filter(col("latest.bound") == "start")
    return clip_samples.withColumn("clip_start", col("latest.step")).drop(
        "latest", "next"
    )


def _build_pushdown_filter(clips: DataFrame) -> Column:
    """Build a scan predicate that covers all clips with at most ``MAX_SCAN_RANGES`` ranges.

    With few clips, each gets its own range. With many, clips adjacent in storage order share one.
    """
    start_key, end_key = (struct("series_id", bound) for bound in ("start", "end"))
    n_ranges = (
        MAX_SCAN_RANGES if clips.count() <= 2 * MAX_SCAN_RANGES else SHARED_RANGES
    )
    partitioned = clips.repartitionByRange(n_ranges, "series_id", "start")
    grouped = partitioned.withColumn("range", spark_partition_id()).groupBy("range")
    ranges = grouped.agg(F.min(start_key), F.max(end_key)).collect()
    return reduce(or_, (_in_range(*low, *high) for _, low, high in ranges), lit(False))


def _in_range(first_id: str, start: int, last_id: str, end: int) -> Column:
    series_id = col("series_id")
    step = col("step")
    in_first = (series_id == first_id) & (step >= start)
    in_last = (series_id == last_id) & (step < end)
    if first_id == last_id:
        return in_first & (step < end)
    return in_first | (series_id > first_id) & (series_id < last_id) | in_last
