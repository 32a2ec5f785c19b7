"""Label samples with their sleep state and their proximity to a sleep event.

An interval annotates the sample at its step; intervals with no matching sample are ignored.
Annotations are resolved against the block index, and each lists the annotations near it. A sample's
labels then depend only on its two surrounding annotations, so no window over the samples is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    least,
    lit,
    when,
)

from actigrid.cadence import DEFAULT_CADENCE, Cadence
from actigrid.functions.bands import DEFAULT_BANDS, Bands
from actigrid.operators.annotations import get_effective_events
from actigrid.operators.asof import join_events_asof
from actigrid.operators.blocks import (
    BLOCK_KEY,
    partition_by_block,
    build_block_index,
    row_index_at,
    with_previous_sample,
    with_block,
)
from actigrid.operators.clock import timeline
from actigrid.sources.schemas import SAMPLE_KEY, UNKNOWN


def attach_annotations(
    df: DataFrame, block_index: DataFrame, intervals: DataFrame, radius: int = 0
) -> DataFrame:
    """Add the ``latest`` and ``next`` annotations, given the block index of all samples.

    An annotation's ``nearby`` field lists the row indices of annotations within ``radius`` samples.
    """
    nearby_window = (
        Window.partitionBy("series_id")
        .orderBy("row_index")
        .rangeBetween(-radius, radius)
    )
    annotations = (
        with_block(get_effective_events(intervals))
        .join(block_index, BLOCK_KEY)
        .select(
            *SAMPLE_KEY,
            "target",
            "event_end",
            row_index_at(col("step")).alias("row_index"),
        )
        .filter(col("row_index").isNotNull())
        .withColumn("nearby", collect_list("row_index").over(nearby_window))
    )
    return join_events_asof(df, annotations, block_index)


def label_sleep_state(
    df: DataFrame, samples: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Add ``target`` to ``df``, which may be unsorted. ``samples`` is its full source dataset."""
    annotated = attach_annotations(df, build_block_index(samples, carry=()), intervals)
    return annotated.select(*df.columns, _sleep_state().alias("target"))


def with_labels(
    df: DataFrame,
    block_index: DataFrame,
    intervals: DataFrame | None,
    bands: Bands = DEFAULT_BANDS,
) -> DataFrame:
    """Add ``target``, ``event_end`` and ``target_sw`` to samples indexed using ``block_index``.

    ``event_end`` is set on annotated samples and ``target_sw`` near them; elsewhere both are null.
    If ``intervals`` is None, every sample's state is unknown.
    """
    if intervals is None:
        return df.withColumns(
            {
                "event_end": lit(None).cast("timestamp_ntz"),
                "target": lit(UNKNOWN),
                "target_sw": lit(None).cast("int"),
            }
        )
    is_annotated = col("latest.step") == col("step")
    return _with_bands(df, block_index, intervals, bands).select(
        *df.columns,
        when(is_annotated, col("latest.event_end")).alias("event_end"),
        _sleep_state().alias("target"),
        when(col("occupied") > 0, bands.score("occupied")).alias("target_sw"),
    )


def label_samples(
    samples: DataFrame,
    intervals: DataFrame | None,
    cadence: Cadence = DEFAULT_CADENCE,
    bands: Bands = DEFAULT_BANDS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Build the samples' ``timeline`` with row indices and apply ``with_labels``."""
    block_index = build_block_index(samples)
    return with_labels(
        timeline(samples, block_index, cadence, columns), block_index, intervals, bands
    )


def proximity_bands(
    samples: DataFrame, intervals: DataFrame, bands: Bands = DEFAULT_BANDS
) -> DataFrame:
    """Return ``target_sw`` and the peak and band terms it sums, for each sample near an event."""
    block_index = build_block_index(samples, carry=())
    indexed = with_previous_sample(
        partition_by_block(samples.select(*SAMPLE_KEY)), block_index
    )
    return (
        _with_bands(indexed, block_index, intervals, bands)
        .filter(_is_near_event(bands))
        .select(
            *SAMPLE_KEY,
            *bands.terms("occupied"),
            bands.score("occupied").alias("target_sw"),
        )
    )


def _sleep_state() -> Column:
    """Forward-fill the latest annotation's state without limit; ``UNKNOWN`` before the first."""
    return coalesce("latest.target", lit(UNKNOWN))


def _is_near_event(bands: Bands) -> Column:
    index = col("row_index")
    distance = least(index - col("latest.row_index"), col("next.row_index") - index)
    return distance <= bands.reach


def _with_bands(
    df: DataFrame, block_index: DataFrame, intervals: DataFrame, bands: Bands
) -> DataFrame:
    """Add the ``occupied`` bands. A row's two surrounding annotations list all those in range."""
    nearby = concat(
        coalesce("latest.nearby", array()), coalesce("next.nearby", array())
    )
    occupied = when(_is_near_event(bands), bands.occupied(nearby, col("row_index")))
    annotated = attach_annotations(df, block_index, intervals, bands.reach)
    return annotated.withColumn("occupied", occupied)
