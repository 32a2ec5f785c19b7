"""Exact top-N ranking for arbitrarily large N, without a single-partition sort."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    when,
)

from actigrid.llm.frames import nested_literal
from actigrid.sources.scratch import stage

# The approximate cutoff score has a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def rank_top_n(df: DataFrame, is_eligible: Column, top_n: int) -> DataFrame:
    """Add ``rank``, 1 to ``top_n``, to eligible rows by ``score`` descending, ``tie`` ascending.

    All other rows get a null rank. An approximate quantile with bounded error filters out nearly
    all of them before the shuffle. Candidates are range-partitioned and sorted, and each
    partition's ranks are offset by the row count of the preceding partitions. ``df`` is scanned
    three times; ``is_eligible`` must not be null.
    """
    score = col("score")
    eligible_rows = df.filter(is_eligible)
    quantile = max(
        1 - top_n / max(eligible_rows.count(), 1) - 2 / _QUANTILE_ACCURACY, 0.0
    )
    cutoff = eligible_rows.agg(
        percentile_approx(score, quantile, _QUANTILE_ACCURACY)
    ).first()[0]
    is_candidate = is_eligible & (score >= (cutoff or 0))

    sort_keys = score.desc(), col("tie")
    partitioned = (
        df.filter(is_candidate)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    id_columns = {
        "range": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    candidates = stage(partitioned.withColumns(id_columns), "contenders")
    partition_stats = sorted(
        candidates.groupBy("range").agg(F.min("serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1].range + 1 if partition_stats else 0)
    for (partition_id, min_id, _), n_preceding in zip(
        partition_stats, accumulate((n for *_, n in partition_stats), initial=0)
    ):
        offsets[partition_id] = n_preceding + 1 - min_id

    rank = col("serial") + get(nested_literal(offsets, "array<long>"), col("range"))
    ranked = candidates.withColumn("rank", when(rank <= top_n, rank)).drop(*id_columns)
    return ranked.unionByName(df.filter(~is_candidate), allowMissingColumns=True)
