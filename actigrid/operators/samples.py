"""Prepare raw samples for the other operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, raise_error, when

from actigrid.functions.times import (
    TIMESTAMP_PATTERN,
    offset_minutes,
    parse_local_timestamp,
)
from actigrid.operators.blocks import deduplicate_by_block
from actigrid.sources.buckets import (
    find_bucket_columns,
    make_series_filter,
    prune_buckets,
)
from actigrid.sources.readers import create_literal_table
from actigrid.sources.schemas import SAMPLE_KEY
from actigrid.sources.scratch import stage


def prepare_samples(raw_samples: DataFrame) -> DataFrame:
    """Replace ``timestamp`` with the parsed local time ``event_start`` and drop bucket columns.

    An unparseable timestamp fails the job, because it could misalign an entire recording.
    """
    if "timestamp" not in raw_samples.columns:
        return raw_samples
    event_start = _raise_if_unparsed(parse_local_timestamp("timestamp"))
    bucket_cols = find_bucket_columns(raw_samples)
    return raw_samples.withColumn("event_start", event_start).drop(
        "timestamp", *bucket_cols
    )


def normalize_timestamps(raw_samples: DataFrame) -> DataFrame:
    """Apply ``prepare_samples`` and add ``offset_minutes``. Requires the exact timestamp format."""
    if "timestamp" not in raw_samples.columns:
        return raw_samples
    offset = when(
        col("timestamp").rlike(TIMESTAMP_PATTERN), offset_minutes("timestamp")
    )
    return prepare_samples(
        raw_samples.withColumn("offset_minutes", _raise_if_unparsed(offset))
    )


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Return one row per sample, with parsed timestamps. Duplicates are combined map-side."""
    prepared_df = prepare_samples(samples)
    return deduplicate_by_block(prepared_df).select(*prepared_df.columns)


def filter_series(df: DataFrame, series: Sequence[str] | DataFrame) -> DataFrame:
    """Filter to the given recordings: a list of ids, or a DataFrame with a ``series_id`` column.

    In both cases, the scan prunes buckets and row groups that contain none of them.
    """
    if isinstance(series, DataFrame):
        return make_series_filter(
            stage(series.select("series_id").distinct(), "series")
        )(df)
    ids_df = create_literal_table(df.sparkSession, zip(series), "series_id string")
    return prune_buckets(df, ids_df).filter(col("series_id").isin(list(series)))


def _raise_if_unparsed(parsed: Column) -> Column:
    error_message = format_string(
        "Cannot read the timestamp '%s' of series %s at step %s",
        "timestamp",
        *SAMPLE_KEY
    )
    return coalesce(parsed, raise_error(error_message))
