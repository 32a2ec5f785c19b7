"""Tests that shard loads are bounded, slots are contiguous, and adding a shard moves few rows."""

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict, deque

import pytest
import xxhash
from pyspark.sql.functions import col, lit, when, xxhash64

from actigrid.llm import queries
from actigrid.llm.sharding import HashRing, assign_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_canonical_rows,
    create_documents_df,
    sort_rows,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.llm.test_simhash import SPARK_SEED, to_signed_int64


def compute_shard_loads(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in range(n_shards)]


@pytest.mark.parametrize("slack", [0, 0.1, 100])
def test_assignment_skips_only_full_shards(spark, slack):
    ring = HashRing(7, virtual_nodes=3, slack=slack)
    key = when(col("id") % 3 > 0, col("id")).alias("doc_id")
    keys_df = (
        spark.range(3_000).select("id", key).withColumn("point", xxhash64("doc_id"))
    )
    rows = assign_shards(keys_df, ring, tie_break=["id"]).collect()
    load = compute_shard_loads(rows, 7)
    capacity = ring.capacities(3_000)
    assert sum(load) == 3_000 and all(n <= limit for n, limit in zip(load, capacity))
    for row in rows:
        start_node = bisect_left(ring.nodes, (row.point,))
        probe_order = [
            shard for _, shard in ring.nodes[start_node:] + ring.nodes[:start_node]
        ]
        assert all(
            load[shard] == capacity[shard]
            for shard in probe_order[: probe_order.index(row.shard)]
        )


@pytest.mark.parametrize("slack", [0, 0.05])
def test_shards_and_slots_match_sequential_assignment(spark, slack):
    ring = HashRing(5, virtual_nodes=4, slack=slack)
    keys = range(-300, 703)

    def hash_key(key, seed=SPARK_SEED):
        return to_signed_int64(
            xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), seed)
        )

    priority_seed = xxhash.xxh64_intdigest(b"ticket", SPARK_SEED)
    start_nodes = (
        bisect_left(ring.nodes, (hash_key(key),)) % len(ring.nodes) for key in keys
    )
    queue = deque(
        sorted(
            (start_node, hash_key(key, priority_seed), key)
            for start_node, key in zip(start_nodes, keys)
        )
    )
    capacity = ring.capacities(len(keys))
    load = Counter()
    expected = []
    while queue:
        node, priority, key = queue.popleft()
        _, shard = ring.nodes[node % len(ring.nodes)]
        if load[shard] < capacity[shard]:
            expected.append((key, shard, load[shard]))
            load[shard] += 1
        else:
            queue.append((node + 1, priority, key))
    keys_df = spark.range(keys.start, keys.stop).toDF("doc_id")
    assert collect_canonical_rows(assign_shards(keys_df, ring)) == sort_rows(expected)


def test_adding_shard_reassigns_few_rows(spark):
    keys_df = spark.range(20_000).select(col("id").alias("doc_id"))
    before, after = (
        set(
            collect_canonical_rows(
                assign_shards(keys_df, HashRing(n)), "doc_id", "shard"
            )
        )
        for n in (24, 25)
    )
    assert len(after - before) < 2.5 * 20_000 / 25


def test_edge_case_assignment_is_independent_of_partitioning(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    result = assign_shards(
        docs.withColumn("shard", lit("old")), HashRing(4), tie_break=["text"]
    )
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert collect_canonical_rows(
        result.drop("shard", "slot")
    ) == collect_canonical_rows(docs)
    assert Counter(compute_shard_loads(result.collect(), 4)) == {4: 2, 3: 2}
    assert collect_canonical_rows(
        assign_shards(docs.repartition(5), HashRing(4), tie_break=["text"])
    ) == collect_canonical_rows(result)


def test_query_balances_shards_and_records_sizes_and_checksums(spark, sample_study):
    result = queries.shard_assignments(spark, sample_study)
    assert "Python" not in get_executed_plan(
        result
    ) and "SinglePartition" not in get_executed_plan(result)
    load = compute_shard_loads(result.collect(), 24)
    assert max(load) - min(load) <= 1
    assert collect_canonical_rows(result.drop("shard", "slot")) == sort_rows(
        (
            doc.doc_id,
            len(doc.text.encode()) + 8,
            zlib.crc32(doc.text.encode()),
            "rows",
            None,
        )
        for doc in queries.read_documents(spark, sample_study).collect()
    )
