"""Compute global running totals and row numbers without a single-partition sort."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from actigrid.functions.numeric import ColumnOrName
from actigrid.sources.readers import create_literal_table
from actigrid.sources.scratch import checkpoint


def with_running_totals(
    df: DataFrame,
    order_cols: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
    key_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a running total of each measure per key, including the current row.

    Rows are range-partitioned, and each partition is offset by the totals of the preceding ones.
    The partitioning is checkpointed because a retry could otherwise pick different boundaries.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*key_cols, *order_cols).withColumn(
            "range", spark_partition_id()
        )
    )
    range_key = [*key_cols, "range"]
    offset_cols = {name: f"{name}_start" for name in measures}
    totals = partitioned_df.groupBy(*range_key).agg(
        *(F.sum(measure).alias(offset_cols[name]) for name, measure in measures.items())
    )
    cumulative_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = (
        (col(offset_cols[name]) + F.sum(measure).over(cumulative_window)).alias(name)
        for name, measure in measures.items()
    )
    offsets = _compute_partition_offsets(totals, len(key_cols))
    return partitioned_df.join(offsets, range_key, "left").select(
        *df.columns, *running_totals
    )


def with_row_ids(df: DataFrame, order_cols: Sequence[ColumnOrName]) -> DataFrame:
    """Add a consecutive, zero-based ``row_id``."""
    numbered_df = with_running_totals(df, order_cols, {"row_id": lit(1)})
    return numbered_df.select((col("row_id") - 1).alias("row_id"), *df.columns)


def _compute_partition_offsets(totals: DataFrame, n_keys: int) -> DataFrame:
    """Accumulate partition totals into starting offsets on the driver.

    Assumes low key cardinality, so only about one row per partition is collected.
    """
    cumulative = defaultdict(lambda: [0] * (len(totals.columns) - n_keys - 1))
    offsets = []
    for row in sorted(totals.collect(), key=lambda row: row["range"]):
        key, amounts = row[:n_keys], row[n_keys + 1 :]
        offsets.append((*key, row["range"], *cumulative[key]))
        cumulative[key] = [
            total + amount for total, amount in zip(cumulative[key], amounts)
        ]
    return create_literal_table(totals.sparkSession, offsets, totals.schema)
