"""Prefix filtering to prune candidate pairs before comparing them (Xiao et al., 2008).

Pages built from the same template share MinHash bands without being near duplicates. Their rare
shingles distinguish them, so shingles are sorted by ascending frequency. The overlap of two sets
is bounded by the number of shingles either has left from their first shared shingle, and a match
requires that bound to meet the threshold. Each text is therefore indexed only by its *prefix*, the
shingles early enough in that order, and can only match texts that share a prefix shingle. The
filter produces no false negatives.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    row_number,
    xxhash64,
)

from actigrid.functions.numeric import truncating_div
from actigrid.llm.frames import join_aggregate
from actigrid.sources.scratch import stage_result


def find_candidate_nodes(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each ``node`` that may match across groups, with its prefix shingles' ``leaders``.

    Expects a materialised table with ``node``, ``group``, the ``buckets`` used for candidate
    generation, and the set's ``size`` and ``shingles``. Two nodes in different groups are
    guaranteed to share a leader if they share a bucket and their Jaccard similarity is at least
    ``threshold_pct`` percent. A leader is the smallest node containing a shingle and serves only
    as a blocking key. Many shingles map to the same leader, which keeps key cardinality low.
    """
    prefixes = stage_result(
        shingle_sets.sparkSession,
        "prefixes",
        lambda: _select_prefix_shingles(shingle_sets, threshold_pct),
    )
    entries = prefixes.withColumn("bucket", explode("buckets")).drop("buckets")
    entries = entries.withColumn("entry", xxhash64("bucket", "shingle"))
    entry_stats = entries.groupBy("entry").agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("greatest_reach"),
        (F.min("group") < F.max("group")).alias("is_shared"),
    )
    eligible_stats = entry_stats.filter("is_shared and least_size <= greatest_reach")
    candidates = join_aggregate(entries, eligible_stats, "entry").filter(
        "least_size <= reach and size <= greatest_reach"
    )
    return candidates.groupBy("node").agg(collect_set("leader").alias("leaders"))


def _select_prefix_shingles(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return prefix shingles shared across groups, with ``reach``, the largest matchable set size.

    Shingles unique to one group are treated as the rarest. They occupy the first positions in the
    ordering but are otherwise ignored.
    """
    node_shingles = shingle_sets.select(
        "node", "group", explode("shingles").alias("shingle")
    )
    counts = node_shingles.groupBy("shingle").agg(
        count("*").alias("n"),
        F.min("node").alias("leader"),
        (F.min("group") < F.max("group")).alias("is_shared"),
    )
    shared = join_aggregate(
        node_shingles.drop("group"), counts.filter("is_shared"), "shingle"
    )
    remaining = row_number().over(
        Window.partitionBy("node").orderBy(desc("n"), "shingle")
    )
    max_size_sum = truncating_div(
        col("remaining").cast("long") * (100 + threshold_pct), threshold_pct
    )
    return (
        shared.withColumn("remaining", remaining)
        .join(shingle_sets.drop("shingles"), "node")
        .withColumn("reach", max_size_sum - col("size"))
        .filter(100 * col("reach") >= threshold_pct * col("size"))
        .drop("n", "is_shared", "remaining")
    )
