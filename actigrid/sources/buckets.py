"""Bucket tables by recording so that reads can use partition pruning.

Series IDs are random, so even a few span nearly the whole ID range and range filters prune
nothing. A bucketed table is partitioned by a hash of the ID instead. Partition folders are named
like ``bucket_of_1024=17``, so the bucket count can be inferred from a plain scan.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

SERIES_BUCKETS = 1024
# Maximum number of IDs pushed down as an IN list. The rest are covered by a range predicate.
MAX_PUSHDOWN_IDS = 1000

_BUCKET_COLUMN_PATTERN = re.compile(r"bucket_of_([1-9]\d*)")


def bucket_of(n_buckets: int) -> Column:
    return pmod(xxhash64("series_id"), lit(n_buckets)).cast("int")


def bucket_column_name(n_buckets: int) -> str:
    if n_buckets < 1:
        raise ValueError(f"A table needs at least one bucket, got {n_buckets}")
    return f"bucket_of_{n_buckets}"


def find_bucket_columns(df: DataFrame) -> dict[str, int]:
    """Map each bucket column in ``df`` to its bucket count."""
    return {
        match[0]: int(match[1])
        for match in map(_BUCKET_COLUMN_PATTERN.fullmatch, df.columns)
        if match
    }


def partition_by_bucket(
    df: DataFrame, n_buckets: int, sort_columns: Sequence[str]
) -> DataFrame:
    """Add the bucket column, then rebalance and sort for a write partitioned by that column.

    Spark splits a bucket skewed by a long recording across several tasks and files.
    """
    column = bucket_column_name(n_buckets)
    rebalanced = df.withColumn(column, bucket_of(n_buckets)).hint("rebalance", column)
    return rebalanced.sortWithinPartitions(column, *sort_columns)


def prune_buckets(df: DataFrame, series: DataFrame) -> DataFrame:
    """Filter ``df`` to the buckets of the recordings in ``series``; a no-op if not bucketed."""
    for column, n_buckets in find_bucket_columns(df).items():
        bucket_ids = series.agg(collect_set(bucket_of(n_buckets))).first()[0]
        df = df.filter(col(column).isin(bucket_ids))
    return df


def make_series_filter(
    series: DataFrame, exact: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for the recordings in ``series``, which can be any size and is read repeatedly.

    A semi-join selects the matching rows. On its own it would need a full scan, so two implied
    predicates are pushed down: one on the buckets, which prunes partitions, and one on the IDs,
    which skips row groups in any Parquet table. Callers that join the result anyway can pass
    ``exact=False`` to skip the semi-join, which might shuffle a whole recording to one task.
    """
    series_id = col("series_id")
    ids = series.select(series_id.cast("string")).dropna().distinct()
    pushdown_ids = [
        row.series_id
        for row in ids.orderBy(series_id).limit(MAX_PUSHDOWN_IDS).collect()
    ]
    remaining_range = ids.filter(series_id > max(pushdown_ids, default=None)).agg(
        F.min(series_id), F.max(series_id)
    )
    pushdown_predicate = series_id.isin(pushdown_ids) | series_id.between(
        *remaining_range.first()
    )

    def apply_filter(df: DataFrame) -> DataFrame:
        pruned = prune_buckets(df, ids).filter(pushdown_predicate)
        filtered = pruned.join(ids, "series_id", "left_semi") if exact else pruned
        return filtered.select(*df.columns)

    return apply_filter
