"""Compute running extrema over a recording's night log without moving it into one partition."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, greatest, least, struct

from actigrid.functions.numeric import floor_div
from actigrid.operators.blocks import BLOCK_KEY

NIGHTS_PER_BLOCK = 1_000


def night_block() -> Column:
    return floor_div("night", NIGHTS_PER_BLOCK)


def with_running_extrema(
    df: DataFrame, order_by: Column, max_expr: Column, min_expr: Column
) -> DataFrame:
    """Add ``before``, the maximum over preceding rows, and ``after``, the minimum over later rows.

    ``max_expr`` and ``min_expr`` are the values to aggregate, and ``order_by`` must increase with
    ``night``. Pass structs whose first field is the sort key to get the previous and next rows.
    Only one row per block of nights is sorted per recording.
    """
    blocked_df = df.withColumns(
        {
            "block": night_block(),
            "position": order_by,
            "earlier": max_expr,
            "later": min_expr,
        }
    )
    series_window = Window.partitionBy("series_id")
    block_window = Window.partitionBy(*BLOCK_KEY)
    cross_block_extrema = (
        blocked_df.groupBy(*BLOCK_KEY)
        .agg(F.max("earlier").alias("earlier"), F.min("later").alias("later"))
        .select(
            *BLOCK_KEY,
            struct(*_running_extrema(series_window, "block")).alias("outside"),
        )
    )
    preceding_max, following_min = _running_extrema(block_window, "position")
    return blocked_df.join(cross_block_extrema, BLOCK_KEY, "left").select(
        *df.columns,
        greatest("outside.before", preceding_max).alias("before"),
        least("outside.after", following_min).alias("after"),
    )


def _running_extrema(window: WindowSpec, order_by: str) -> tuple[Column, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        F.max("earlier").over(preceding_window.orderBy(order_by)).alias("before"),
        F.min("later").over(preceding_window.orderBy(desc(order_by))).alias("after"),
    )
