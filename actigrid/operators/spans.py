"""Aggregate rows over spans of steps that may overlap and have any length.

The span boundaries split a recording into disjoint segments, and each row is counted in one
segment. A span's total is the difference between the running totals at its two boundaries, which
avoids duplicating a row for every span that contains it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by

from actigrid.functions.numeric import coalesce_zero
from actigrid.operators.asof import join_events_asof
from actigrid.sources.schemas import SAMPLE_KEY

# Running totals are decimals, because subtracting two large doubles would lose precision.
_EXACT_DECIMAL_TYPE = "decimal(28, 12)"


def aggregate_over_spans(
    df: DataFrame,
    spans: DataFrame,
    measures: Mapping[str, Column],
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Compute ``measures`` for each span, from ``start`` (inclusive) to ``end`` (exclusive).

    The other span columns, including ``series_id``, form the grouping key. Measures must be counts
    or sums, and are 0 for empty spans. See ``join_events_asof`` for ``blocks``.
    """
    key_cols = [name for name in spans.columns if name not in ("start", "end")]
    bounds = spans.unpivot(key_cols, ["start", "end"], "bound", "step")
    segments = (
        join_events_asof(df, bounds.select(*SAMPLE_KEY).distinct(), blocks)
        .filter(col("latest.step").isNotNull())
        .groupBy("series_id", col("latest.step").alias("step"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    window = (
        Window.partitionBy("series_id")
        .orderBy("step")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {
        name: coalesce_zero(F.sum(col(name).cast(_EXACT_DECIMAL_TYPE)).over(window))
        for name in measures
    }

    def compute_span_total(name: str) -> Column:
        span_total = max_by(name, "step") - min_by(name, "step")
        return span_total.cast(segments.schema[name].dataType).alias(name)

    return (
        bounds.unionByName(segments, allowMissingColumns=True)
        .withColumns(running_totals)
        .filter(col("bound").isNotNull())
        .groupBy(*key_cols)
        .agg(*map(compute_span_total, measures))
    )
