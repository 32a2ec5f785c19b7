"""Compute per-group prefix sums in pseudo-random order, without sorting a group in one task."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from actigrid.sources.scratch import stage


class QueueOffsets(NamedTuple):
    """The input ``rows`` with their offsets in ``ahead``, and the ``total`` amount per queue."""

    rows: DataFrame
    totals: DataFrame


def compute_queue_offsets(df: DataFrame) -> QueueOffsets:
    """Compute the exclusive prefix sum of ``amount`` per ``queue``, ordered by ``ticket``.

    All three columns must be non-null. ``ticket`` is a 64-bit hash whose leading bits split each
    queue into about sqrt(n) buckets (``cell``), where n is the total row count. Each window sorts
    either one bucket's rows or one queue's buckets, so tasks stay small even if all rows are
    skewed into a single queue.
    """
    bucket_bits = max(1, df.count().bit_length() // 2)
    df = df.withColumn("cell", shiftright("ticket", 64 - bucket_bits))
    bucket_totals = stage(
        df.groupBy("queue", "cell").agg(F.sum("amount").alias("amount")), "cells"
    )

    def sum_preceding(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("amount").over(running_window) - col("amount")

    offset_in_queue = sum_preceding(Window.partitionBy("queue").orderBy("cell"))
    offset_in_bucket = sum_preceding(
        Window.partitionBy("queue", "cell").orderBy("ticket")
    )
    bucket_offsets = bucket_totals.select(
        "queue", "cell", offset_in_queue.alias("cell_start")
    )
    with_offsets = df.withColumn("ahead", offset_in_bucket).join(
        bucket_offsets, ["queue", "cell"]
    )
    with_offsets = with_offsets.withColumn("ahead", col("ahead") + col("cell_start"))
    totals = bucket_totals.groupBy("queue").agg(F.sum("amount").alias("total"))
    return QueueOffsets(with_offsets.drop("cell", "cell_start"), totals)
