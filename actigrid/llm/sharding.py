"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a 64-bit hash ring. A key maps to the first node clockwise,
or overflows to the next node if that shard is full. All keys in an *arc*, the hash range preceding
a node, follow the same probe sequence. Overflow is therefore computed from per-arc row counts,
whose number depends only on the ring size, and a row's offset within its arc determines its shard.
Rows are processed using only built-in SQL functions.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, shiftright, xxhash64

from actigrid.llm.frames import literal_table, pack_columns
from actigrid.llm.queues import compute_queue_offsets

MAX_NODES = 1 << 18
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class HashRing:
    """A hash ring that caps each shard at ``1 + slack`` times the mean load, rounded up.

    With zero slack, shard row counts differ by at most one. Higher slack reassigns fewer rows when
    the data or the number of shards changes.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "shards and virtual_nodes must be positive, and slack not negative"
            )
        if self.shards * self.virtual_nodes > MAX_NODES:
            raise ValueError(
                f"A ring has at most {MAX_NODES} nodes; use fewer for each shard"
            )

    @cached_property
    def nodes(self) -> list[tuple[int, int]]:
        """Virtual nodes as sorted (hash, shard) pairs. Each hash is independent of other shards."""
        names = (
            (s, f"{s}/{n}")
            for s in range(self.shards)
            for n in range(self.virtual_nodes)
        )
        return sorted(
            (
                int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], signed=True),
                shard,
            )
            for shard, name in names
        )

    def capacities(self, n_rows: int) -> list[int]:
        if self.slack:
            return [math.ceil((1 + self.slack) * n_rows / self.shards)] * self.shards
        per_shard, remainder = divmod(n_rows, self.shards)
        return [per_shard + (shard < remainder) for shard in range(self.shards)]

    def route(
        self, arc_counts: Mapping[int, int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (arc, start offset, length, shard, first slot) for each contiguous run of rows.

        Every arc probes its primary node before any arc overflows, so few keys are displaced.
        """
        capacity = self.capacities(sum(arc_counts.values()))
        load = [0] * self.shards
        offsets, hops = dict.fromkeys(sorted(arc_counts), 0), 0
        while offsets:
            for arc, offset in offsets.items():
                _, shard = self.nodes[(arc + hops) % len(self.nodes)]
                if length := min(
                    arc_counts[arc] - offset, capacity[shard] - load[shard]
                ):
                    yield arc, offset, length, shard, load[shard]
                    offsets[arc] += length
                    load[shard] += length
            offsets, hops = {
                arc: n for arc, n in offsets.items() if n < arc_counts[arc]
            }, hops + 1


def assign_shards(
    df: DataFrame, ring: HashRing, key: str = "doc_id", tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    The load bound always holds: null keys are hashed like any other key, and rows with the same
    key overflow normally. The ``tie_break`` columns order those rows and spread a hot key across
    tasks. Duplicate rows each get their own slot. All other columns pass through, including null
    or arbitrarily long texts; existing ``shard`` and ``slot`` columns are overwritten. Empty input
    produces empty output.
    """
    spark = df.sparkSession
    hashed = df.select(
        pack_columns(df, ("shard", "slot")),
        xxhash64(key).alias("point"),
        xxhash64(lit("ticket"), key, *tie_break).alias("ticket"),
        lit(1).alias("amount"),
    )
    arc_offsets = compute_queue_offsets(_with_arcs(hashed, ring))
    # Each run exhausts an arc or fills a shard, so there are at most nodes + shards runs.
    runs = literal_table(
        spark,
        ring.route(dict(arc_offsets.totals.collect())),
        "queue int, first long, length long, shard int, first_slot long",
    )
    offset_in_run = col("ahead") - col("first")
    routed = arc_offsets.rows.join(broadcast(runs), "queue")
    routed = routed.filter((offset_in_run >= 0) & (offset_in_run < col("length")))
    return routed.select(
        "row.*", "shard", (col("first_slot") + offset_in_run).alias("slot")
    )


def _with_arcs(df: DataFrame, ring: HashRing) -> DataFrame:
    """Set ``queue`` to the arc containing ``point``, using an equi-join on the leading bits."""
    shift = 64 - len(ring.nodes).bit_length()
    ends = [node_hash for node_hash, _ in ring.nodes]
    arcs = zip([_LOWEST, *(end + 1 for end in ends)], [*ends, _HIGHEST])
    bucketed_arcs = (
        (bucket, low, high, arc % len(ends))
        for arc, (low, high) in enumerate(arcs)
        for bucket in range(low >> shift, (high >> shift) + 1)
    )
    arc_lookup = literal_table(
        df.sparkSession, bucketed_arcs, "sector long, low long, high long, queue int"
    )
    bucketed_rows = df.withColumn("sector", shiftright("point", shift))
    candidates = bucketed_rows.join(broadcast(arc_lookup), "sector")
    is_in_arc = col("point").between(col("low"), col("high"))
    return candidates.filter(is_in_arc).select("row", "queue", "ticket", "amount")
