"""Streaming jobs. Each processes all available input and returns its updated output table.

A job stores its checkpoint and tables under ``folder`` and resumes when called again with the same
folder. Late rows are never dropped, and results do not depend on batching, order or restarts.
Stateful jobs accept ``state_partitions``; see ``process_available_batches``.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    explode,
    lit,
    max_by,
    pmod,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from actigrid.cadence import SECONDS_PER_DAY, STEPS_PER_HOUR, STEPS_PER_MINUTE
from actigrid.functions.numeric import floor_div, is_finite, coalesce_zero
from actigrid.functions.times import (
    from_epoch_seconds,
    parse_utc_timestamp,
    parse_epoch_seconds,
    seconds_between,
    parse_local_timestamp,
)
from actigrid.operators import runs
from actigrid.operators.annotations import get_effective_events
from actigrid.operators.asof import join_events_asof
from actigrid.operators.blocks import BLOCK_KEY
from actigrid.operators.repeats import PHASE_KEY, deduplicate_by_phase, phase_of
from actigrid.operators.samples import prepare_samples
from actigrid.plans.ingest import failing_uploads
from actigrid.plans.maintenance import UPLOAD_VERSION, latest_versions, winning_uploads
from actigrid.sources.batches import BatchedTable
from actigrid.sources.buckets import (
    bucket_column_name,
    find_bucket_columns,
    partition_by_bucket,
    prune_buckets,
)
from actigrid.sources.schemas import (
    ANNOTATION_KEY,
    EVENTS,
    ONSET,
    SAMPLE_KEY,
    UPLOADS_SCHEMA,
    WAKEUP,
)
from actigrid.sources.scratch import checkpoint, stage
from actigrid.streaming.runner import process_available_batches
from actigrid.streaming.state import deduplicate_stream, compute_step_changes

HISTORY_BUCKETS = 256

_ENMO_TOTALS_SCHEMA = "n_samples long, n_enmo long, total_enmo double"
_QUARANTINE_SCHEMA = (
    StructType([*UPLOADS_SCHEMA]).add("verdict", "string").add("n_broken", "integer")
)
_HOUR_KEY = ["series_id", "hour"]


def upsert_samples(uploads: DataFrame, folder: str) -> DataFrame:
    """Upsert the latest valid upload of each sample and quarantine invalid uploads."""
    spark = uploads.sparkSession
    table = BatchedTable(spark, f"{folder}/samples", uploads.schema)
    quarantine = BatchedTable(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.append(failing_uploads(batch), batch_id)
        table.append(winning_uploads(batch), batch_id)

    process_available_batches(uploads, folder, write_batch)
    return latest_versions(table.read(), SAMPLE_KEY, UPLOAD_VERSION).select(
        *SAMPLE_KEY,
        "arrival_id",
        parse_local_timestamp("timestamp").alias("event_start"),
        "anglez",
        "enmo",
        seconds_between(parse_utc_timestamp("timestamp"), "received_at").alias(
            "delay_seconds"
        ),
    )


def read_quarantined_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uploads quarantined by ``upsert_samples``, deduplicated, with their verdicts."""
    quarantined = BatchedTable(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA).read()
    return quarantined.drop("batch").dropDuplicates(["arrival_id"])


def window_activity(
    samples: DataFrame,
    folder: str,
    length_minutes: int = 30,
    slide_minutes: int = 15,
    state_partitions: int | None = None,
) -> DataFrame:
    """Compute each wearer's sample count, mean and peak activity over sliding UTC windows."""
    aggregates = [*_enmo_aggregates(), F.max("max_enmo").alias("max_enmo")]
    table = BatchedTable(
        samples.sparkSession,
        f"{folder}/totals",
        f"series_id string, window_start timestamp_ntz, {_ENMO_TOTALS_SCHEMA}, max_enmo double",
    )
    # Pre-aggregate samples by pane, so only the panes are expanded into overlapping windows.
    second = col("second")
    pane = second - pmod(second, lit(60 * math.gcd(length_minutes, slide_minutes)))
    window = F.window(
        "pane_start", f"{length_minutes} minutes", f"{slide_minutes} minutes"
    )

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy("series_id", "window_start").agg(*aggregates)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        panes = (
            batch.select("*", *_enmo_partials(), col("enmo").alias("max_enmo"))
            .groupBy("series_id", pane.alias("pane"))
            .agg(*aggregates)
            .withColumn("pane_start", from_epoch_seconds("pane"))
        )
        table.append(
            merge_partials(panes.withColumn("window_start", window["start"])), batch_id
        )

    process_available_batches(
        _deduplicate_with_event_time(samples), folder, write_batch, state_partitions
    )
    windows = merge_partials(table.read())
    return windows.select(
        "series_id", "window_start", "n_samples", _mean_enmo(), "max_enmo"
    )


def repeated_readings(
    samples: DataFrame, folder: str, buckets: int = HISTORY_BUCKETS
) -> DataFrame:
    """Find samples whose reading repeats a whole number of days apart.

    Any reading may be repeated later, so the full history is retained. It is stored in a Parquet
    table, at a few bytes per reading, rather than in streaming state. Each batch is compared with
    prior readings for the same recordings and hours of the day (see ``lookup_prior_readings``),
    and also updates the rows of earlier occurrences. The history is bucketed by recording, and
    the number of ``buckets`` is fixed once the first readings are written.
    """
    spark = samples.sparkSession
    hour = floor_div(phase_of("step"), STEPS_PER_HOUR).alias("hour")
    readings = samples.filter(is_finite("anglez")).select(*SAMPLE_KEY, "anglez", hour)
    history = BatchedTable(spark, f"{folder}/readings", readings.schema)
    coverage = BatchedTable(
        spark, f"{folder}/hours", readings.select(*_HOUR_KEY).schema
    )
    repeats = BatchedTable(
        spark,
        f"{folder}/repeats",
        "series_id string, step long, anglez double, anglez_numrepeat long, first_step long",
    )
    buckets = min(find_bucket_columns(history.read()).values(), default=buckets)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        coverage.append(batch.select(*_HOUR_KEY).distinct(), batch_id)
        prior_readings = lookup_prior_readings(history, coverage, batch_id).withColumn(
            "is_new", lit(False)
        )
        candidates = (
            batch.drop("hour")
            .withColumn("is_new", lit(True))
            .unionByName(prior_readings)
        )
        repeats.append(_find_updated_repeats(candidates), batch_id)
        bucketed = partition_by_bucket(batch, buckets, ["hour", *SAMPLE_KEY])
        history.append(bucketed, batch_id, [bucket_column_name(buckets)])

    process_available_batches(readings, folder, write_batch)
    return _get_latest_records(repeats, SAMPLE_KEY)


def lookup_prior_readings(
    history: BatchedTable, coverage: BatchedTable, batch_id: int
) -> DataFrame:
    """Return the stored readings that match a batch on recording and hour of the day.

    ``coverage`` is an index with one row per batch, recording and hour, 1/720 the size of the
    history. It is used to prune the scan to the matching earlier batches, buckets and hours.
    """
    batch_coverage = coverage.read([batch_id])
    prior_coverage = coverage.read().filter(col("batch") < batch_id)
    overlap = stage(
        prior_coverage.join(batch_coverage, _HOUR_KEY, "left_semi"), "shared"
    )
    batch_ids, hours = overlap.agg(collect_set("batch"), collect_set("hour")).first()
    pruned_history = prune_buckets(history.read(batch_ids), overlap).filter(
        col("hour").isin(hours)
    )
    return pruned_history.join(batch_coverage, _HOUR_KEY, "left_semi").select(
        *SAMPLE_KEY, "anglez"
    )


def movement_sessions(
    samples: DataFrame,
    folder: str,
    min_enmo: float = 0.1,
    gap_seconds: int = 60,
    state_partitions: int | None = None,
) -> DataFrame:
    """Sessionize high-activity samples that are at most ``gap_seconds`` apart in UTC.

    Sessions are never finalized, since a late sample can merge two of them. They are split at
    midnight for storage, which keeps merges within a day, and merged across days on read.
    """
    spans = _deduplicate_with_event_time(
        samples.filter(col("enmo") >= min_enmo)
    ).select(
        "series_id",
        floor_div("second", SECONDS_PER_DAY).alias("block"),
        col("second").alias("first"),
        col("second").alias("last"),
        lit(1).cast("long").alias("n_samples"),
        col("enmo").alias("peak_enmo"),
    )
    within_gap = runs.within(gap_seconds)
    aggregates = {"n_samples": F.sum("n_samples"), "peak_enmo": F.max("peak_enmo")}

    def merge_spans(df: DataFrame) -> DataFrame:
        # Spans that start within one gap belong to the same session. Pre-aggregating them bounds
        # each day's window partition, even if a stuck clock gives many samples the same timestamp.
        combined = df.groupBy(*BLOCK_KEY, floor_div("first", gap_seconds)).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        return runs.merge_in_blocks(combined, within_gap, aggregates).drop("run")

    sessions = _aggregate_incrementally(spans, folder, merge_spans, state_partitions)
    return runs.merge_runs(sessions, within_gap, aggregates).select(
        "series_id",
        from_epoch_seconds("first").alias("first_time"),
        from_epoch_seconds("last").alias("last_time"),
        *aggregates,
    )


def interval_activity(
    samples: DataFrame,
    intervals: DataFrame,
    folder: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate samples by interval, using an as-of join to a static table of cleaned intervals."""
    events = checkpoint(get_effective_events(intervals).drop("event_end"))
    key = [*ANNOTATION_KEY, "target"]
    table = BatchedTable(
        samples.sparkSession,
        f"{folder}/totals",
        f"series_id string, night long, event string, target int, {_ENMO_TOTALS_SCHEMA}, last_step long",
    )

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*key).agg(
            *_enmo_aggregates(), F.max("last_step").alias("last_step")
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Cache the batch: the join reads it twice, but its stateful operator must run only once.
        batch.persist()
        try:
            matched = join_events_asof(batch, events).filter(col("latest").isNotNull())
            partials = matched.select(
                "series_id",
                "latest.*",
                *_enmo_partials(),
                col("step").alias("last_step"),
            )
            table.append(merge_partials(partials), batch_id)
        finally:
            batch.unpersist()

    deduplicated = deduplicate_stream(samples.select(*SAMPLE_KEY, "enmo"))
    process_available_batches(deduplicated, folder, write_batch, state_partitions)
    return merge_partials(table.read()).select(
        *key, "n_samples", "last_step", _mean_enmo()
    )


def night_pairs(
    annotations: DataFrame, folder: str, state_partitions: int | None = None
) -> DataFrame:
    """Pair each night's onset and wakeup so far, and report if they form a valid sleep period."""

    def max_event_step(event: str) -> Column:
        return F.max(when(col("event") == event, col("step").cast("long")))

    onset = max_event_step(ONSET)
    wakeup = max_event_step(WAKEUP)
    has_both = bool_or(col("event") == ONSET) & bool_or(col("event") == WAKEUP)
    status = (
        when(~has_both, "waiting")
        .when(wakeup > onset, "complete")
        .when(wakeup <= onset, "invalid")
        .otherwise("unscored")
    )
    key = ["series_id", "night"]
    nights = (
        annotations.filter(col("event").isin(*EVENTS))
        .groupBy(*key)
        .agg(
            onset.alias("onset_step"),
            wakeup.alias("wakeup_step"),
            status.alias("status"),
            when(wakeup > onset, (wakeup - onset) / STEPS_PER_MINUTE).alias(
                "sleep_minutes"
            ),
        )
    )
    table = BatchedTable(annotations.sparkSession, f"{folder}/nights", nights.schema)
    process_available_batches(nights, folder, table.append, state_partitions)
    return _get_latest_records(table, key)


def daily_movement(
    samples: DataFrame, folder: str, state_partitions: int | None = None
) -> DataFrame:
    """Sum each wearer's angle changes between adjacent steps by local date.

    When an adjacent sample arrives late, the pair's change is added to the stored total.
    """
    partials = compute_step_changes(prepare_samples(samples)).select(
        "series_id",
        "calendar_date",
        col("is_new").cast("long").alias("n_samples"),
        col("change").isNotNull().cast("long").alias("n_changes"),
        coalesce_zero("change").alias("total_change"),
        col("step").alias("last_step"),
        col("anglez").alias("last_anglez"),
    )

    def merge_partials(df: DataFrame) -> DataFrame:
        return df.groupBy("series_id", "calendar_date").agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_samples", "n_changes", "total_change")
            ),
            F.max("last_step").alias("last_step"),
            max_by("last_anglez", "last_step").alias("last_anglez"),
        )

    return _aggregate_incrementally(partials, folder, merge_partials, state_partitions)


def _find_updated_repeats(readings: DataFrame) -> DataFrame:
    """Return all samples in repeat groups that contain a new row. A group has one step per day."""
    steps = col("steps")
    reading_window = Window.partitionBy(*PHASE_KEY, "anglez")
    is_repeated = F.min("step").over(reading_window) < F.max("step").over(
        reading_window
    )
    return (
        deduplicate_by_phase(readings)
        .withColumn("changed", is_repeated & bool_or("is_new").over(reading_window))
        .filter("changed")
        .groupBy(*PHASE_KEY, "anglez")
        .agg(collect_set("step").alias("steps"), F.min("step").alias("first_step"))
        .withColumn("anglez_numrepeat", size(steps).cast("long") - 1)
        .withColumn("step", explode(steps))
    )


def _deduplicate_with_event_time(samples: DataFrame) -> DataFrame:
    """Deduplicate samples, keeping ``enmo`` and the event time in epoch seconds as ``second``."""
    second = parse_epoch_seconds("timestamp").alias("second")
    return deduplicate_stream(samples.select(*SAMPLE_KEY, second, "enmo"))


def _aggregate_incrementally(
    partials: DataFrame,
    folder: str,
    merge: Callable[[DataFrame], DataFrame],
    state_partitions: int | None,
) -> DataFrame:
    """Write per-batch aggregates and merge them on read. ``merge`` must accept its own output."""
    table = BatchedTable(partials.sparkSession, f"{folder}/totals", partials.schema)
    process_available_batches(
        partials,
        folder,
        lambda batch, batch_id: table.append(merge(batch), batch_id),
        state_partitions,
    )
    return merge(table.read()).select(*partials.columns)


def _get_latest_records(table: BatchedTable, key: list[str]) -> DataFrame:
    """Return each key's record from the latest batch that contains the key."""
    df = table.read()
    values = struct(*df.drop("batch", *key).columns)
    return (
        df.groupBy(*key)
        .agg(max_by(values, "batch").alias("last"))
        .select(*key, "last.*")
    )


def _enmo_partials() -> list[Column]:
    return [
        lit(1).cast("long").alias("n_samples"),
        col("enmo").isNotNull().cast("long").alias("n_enmo"),
        col("enmo").alias("total_enmo"),
    ]


def _enmo_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_samples", "n_enmo", "total_enmo")]


def _mean_enmo() -> Column:
    return try_divide("total_enmo", "n_enmo").alias("mean_enmo")
