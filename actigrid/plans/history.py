"""Annotation version history (SCD Type 2) for reproducing the labels of past training runs.

Each annotation's edits are sorted within hourly partitions. Values needed from other hours come
from a summary with one row per hour, which spreads a heavily edited annotation across many tasks.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from actigrid.functions.numeric import floor_div, coalesce_zero
from actigrid.functions.times import to_epoch_seconds, parse_local_timestamp
from actigrid.plans.maintenance import latest_versions
from actigrid.sources.schemas import ANNOTATION_KEY, ANNOTATIONS_SCHEMA
from actigrid.sources.scratch import scratch_scope, stage
from actigrid.sources.writers import read_table, write_table

HISTORY_TABLE = "annotation_history"

_HOUR_KEY = [*ANNOTATION_KEY, "hour"]
_INITIAL_EDIT_SENTINEL = -(2**62)


def annotation_versions(annotations: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row per successive non-withdrawn annotation state, numbered by ``version``.

    A version is valid from ``valid_from`` (inclusive, null for the original row) to ``valid_to``
    (exclusive, null if current). Among edits with the same timestamp, the highest edit id takes
    precedence. No-op edits do not create a version.
    """
    changes = stage(
        _drop_unchanged_states(stage(_build_states(annotations, edits), "states")),
        "changes",
    )
    hourly_summary = changes.groupBy(*_HOUR_KEY).agg(
        count("state").alias("n_versions"), F.min("edited_at").alias("first_change")
    )
    preceding_window = _across_hours_window().rowsBetween(Window.unboundedPreceding, -1)
    boundaries = hourly_summary.select(
        *_HOUR_KEY,
        coalesce_zero(F.sum("n_versions").over(preceding_window)).alias(
            "versions_before"
        ),
        lead("first_change").over(_across_hours_window()).alias("change_after"),
    )
    version = col("versions_before") + count("state").over(_within_hour_window())
    valid_to = coalesce(lead("edited_at").over(_within_hour_window()), "change_after")
    return (
        changes.join(boundaries, _HOUR_KEY)
        .withColumns({"version": version.cast("int"), "valid_to": valid_to})
        .filter(col("state").isNotNull())
        .select(
            *ANNOTATION_KEY,
            "version",
            "state.*",
            parse_local_timestamp("state.timestamp").alias("event_start"),
            "edit_id",
            col("edited_at").alias("valid_from"),
            "valid_to",
        )
    )


@scratch_scope()
def write_history(annotations: DataFrame, edits: DataFrame, folder: str) -> DataFrame:
    """Overwrite the history table with ``annotation_versions`` and return the stored table."""
    return write_table(annotation_versions(annotations, edits), folder, HISTORY_TABLE)


def annotations_as_of(spark: SparkSession, folder: str, as_of: datetime) -> DataFrame:
    """Return a point-in-time annotation snapshot for the feature job. Naive datetimes are UTC."""
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(UTC).replace(tzinfo=None)
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    started = col("valid_from").isNull() | (col("valid_from") <= as_of_ts)
    not_ended = col("valid_to").isNull() | (col("valid_to") > as_of_ts)
    return (
        read_table(spark, folder, HISTORY_TABLE)
        .filter(started & not_ended)
        .to(ANNOTATIONS_SCHEMA)
    )


def _build_states(annotations: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each annotation's ``state`` initially and at each edit time; null if withdrawn."""
    originals = annotations.withColumn("withdrawn", lit(False))
    state_struct = struct(col("step").cast("long").alias("step"), "timestamp")
    hour = floor_div(to_epoch_seconds("edited_at"), 3600)
    states = originals.unionByName(edits, allowMissingColumns=True).select(
        *ANNOTATION_KEY,
        coalesce(hour, lit(_INITIAL_EDIT_SENTINEL)).alias("hour"),
        "edited_at",
        "edit_id",
        when(~col("withdrawn"), state_struct).alias("state"),
    )
    return latest_versions(states, [*ANNOTATION_KEY, "edited_at"], ["edit_id"])


def _drop_unchanged_states(states: DataFrame) -> DataFrame:
    """Drop rows whose state equals the annotation's previous state."""
    last_state = F.max(struct("edited_at", "state"))["state"].alias("closing")
    hourly_summary = states.groupBy(*_HOUR_KEY).agg(last_state)
    boundaries = hourly_summary.select(
        *_HOUR_KEY, lag("closing").over(_across_hours_window()).alias("opening")
    )
    is_first_in_hour = row_number().over(_within_hour_window()) == 1
    previous_state = when(is_first_in_hour, col("opening")).otherwise(
        lag("state").over(_within_hour_window())
    )
    lagged = states.join(boundaries, _HOUR_KEY).withColumn("previous", previous_state)
    return lagged.filter(~col("state").eqNullSafe(col("previous"))).select(
        *states.columns
    )


def _within_hour_window() -> WindowSpec:
    return Window.partitionBy(*_HOUR_KEY).orderBy("edited_at")


def _across_hours_window() -> WindowSpec:
    return Window.partitionBy(*ANNOTATION_KEY).orderBy("hour")
