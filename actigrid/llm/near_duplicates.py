"""Group near-duplicate documents: SuperMinHash, LSH banding, exact verification and union-find.

Identical texts are deduplicated into one *node*. Nodes that match on a signature band share a
bucket. Its smallest node is the *leader* and the rest are *followers*. Candidate pairs are never
materialized. Instead,

1. every follower is compared with its leaders, which is linear and finds nearly every group, and
2. where a leader's followers still span several groups, an exact prefix filter prunes most of them
   and assigns the rest to finer buckets. There, nodes outside the largest group are compared with
   the others, each pair in only one bucket, so that no link within an LSH bucket is missed.

Both steps compare full shingle sets, in tiles of bounded size. A very large group of near
duplicates is spread over many tasks, and its members are not compared pairwise. Neither are
documents that only share a template.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from actigrid.llm import batches, superminhash
from actigrid.llm.frames import (
    digest,
    document_key,
    pack_columns,
    index_range,
    join_aggregate,
)
from actigrid.llm.prefix_filter import find_candidate_nodes
from actigrid.llm.union_find import LINKS_SCHEMA, find_roots, merge
from actigrid.sources.scratch import stage, stage_result

# Fixed cost per text, added to its shingle count so that the texts per tile are bounded too.
_TEXT_OVERHEAD = 256


@dataclass(frozen=True)
class NearDedupConfig:
    """Texts are linked if their ``shingle_words``-grams reach ``percent`` Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6
    tile_shingles: int = 1 << 17

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_rows, self.tile_shingles) < 1:
            raise ValueError("Shingles, bands and tiles need positive sizes")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")
        if self.bands * self.band_rows > superminhash.MAX_SLOTS:
            raise ValueError(f"A signature has at most {superminhash.MAX_SLOTS} slots")

    @property
    def miss_chance(self) -> float:
        """Approximate LSH false negative rate at the similarity threshold; 3e-6 by default."""
        return (1 - (self.percent / 100) ** self.band_rows) ** self.bands


def group_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true if it
    equals the row's id. Texts are never truncated. A null text or one without words has no shingles
    and is never linked. Duplicate rows get identical results. Links are between texts, so rows that
    only share an id are not linked; a null id is kept only if all ids in its group are null. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    groups = _assign_groups(docs, config)
    component_id = col("least.doc_id")
    is_representative = col("doc_id").eqNullSafe(component_id).alias("kept")
    return groups.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_representative
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping all columns of a row with the minimum id.

    Groups are those of ``group_near_duplicates``. Ties are broken deterministically by content.
    """
    representative_keys = (
        _assign_groups(docs, config)
        .filter(col("key") == col("least.key"))
        .select("key")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(to_json("row")))
    )
    rows = docs.select(pack_columns(docs), document_key().alias("key")).withColumn(
        "copy", row_number
    )
    return (
        rows.filter(col("copy") == 1)
        .join(representative_keys, "key", "left_semi")
        .select("row.*")
    )


def _assign_groups(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``n_shingles`` and group representative, ``least``."""

    def compute() -> DataFrame:
        signatures = stage(_compute_signatures(docs, config), "signed")
        nodes = stage(_build_nodes(signatures), "nodes")
        followers = stage(_assign_bucket_leaders(nodes), "followers")
        texts = stage(_fetch_candidate_texts(docs, nodes, followers), "texts")
        roots = find_roots(_verify(_leader_tiles(followers, config), texts, config))
        unresolved_nodes = _find_unresolved_nodes(
            stage(_with_group(followers, roots), "followers")
        )
        candidates = _assign_prefix_buckets(
            unresolved_nodes.join(texts, "node"), config
        )
        minority_tiles = _minority_group_tiles(candidates, config)
        merged_roots = find_roots(_verify(minority_tiles, texts, config))
        grouped = _with_group(_with_group(nodes, roots), merged_roots, "group")
        return _with_group_representative(signatures, grouped.select("digest", "group"))

    batches.limit_batch_size(docs.sparkSession)
    return stage_result(docs.sparkSession, "groups", compute)


def _compute_signatures(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    n_bands = config.bands
    n_slots = config.bands * config.band_rows

    def hash_batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.iter_with_memory_release(stream):
            for chunk in batches.iter_chunk_slices(batch["text"]):
                shingle_sets = superminhash.build_shingle_sets(
                    batch["text"][chunk], config.shingle_words
                )
                keys = superminhash.band_keys(
                    superminhash.compute_signatures(shingle_sets, n_slots), n_bands
                )
                offsets = np.arange(len(keys) + 1, dtype=np.int32) * n_bands
                rows = batch[chunk].drop_columns("text")
                rows = rows.append_column("n_shingles", pa.array(shingle_sets.sizes))
                yield rows.append_column(
                    "buckets", pa.ListArray.from_arrays(offsets, keys.ravel())
                )

    rows = docs.select(
        col("doc_id").cast("long"),
        document_key().alias("key"),
        digest("text").alias("digest"),
        batches.sanitize_text("text").alias("text"),
    )
    schema = (
        "doc_id long, key binary, digest binary, n_shingles long, buckets array<long>"
    )
    return rows.mapInArrow(hash_batches, schema)


def _build_nodes(signed: DataFrame) -> DataFrame:
    """Assign a node id to each distinct text. Ids are arbitrary, and stable only once staged."""
    distinct = signed.filter(col("n_shingles") > 0).dropDuplicates(["digest"])
    return distinct.select(
        "digest",
        "key",
        monotonically_increasing_id().alias("node"),
        (col("n_shingles") + _TEXT_OVERHEAD).alias("load"),
        "buckets",
    )


def _assign_bucket_leaders(nodes: DataFrame) -> DataFrame:
    """Pair each follower with its bucket's leader, the smallest text in the bucket.

    That text has the fewest shingles beyond those all members share, so it matches the most.
    """
    members = nodes.select("node", "load", explode("buckets").alias("bucket"))
    sort_key = shiftleft("load", 32) + shiftrightunsigned(xxhash64("node"), 32)
    leader = min_by("node", sort_key).alias("leader")
    buckets = members.groupBy("bucket").agg(leader, count("*").alias("n"))
    members_with_leader = join_aggregate(
        members, buckets.filter(col("n") > 1), "bucket"
    )
    followers = (
        members_with_leader.filter(col("node") != col("leader"))
        .select("leader", "node")
        .distinct()
    )
    return followers.join(nodes.select("node", "load"), "node")


def _fetch_candidate_texts(
    docs: DataFrame, nodes: DataFrame, followers: DataFrame
) -> DataFrame:
    """Fetch the text of each node that shares a bucket, from one of its source rows."""
    candidate_nodes = followers.select(
        explode(array("leader", "node")).alias("node")
    ).distinct()
    keys = nodes.join(candidate_nodes, "node").select("key", "node")
    texts = docs.select(
        document_key().alias("key"), batches.sanitize_text("text").alias("text")
    )
    return texts.join(keys, "key").select("node", "text").dropDuplicates(["node"])


def _with_group(rows: DataFrame, roots: DataFrame, join_key: str = "node") -> DataFrame:
    """Set ``group`` to the union-find root of the ``join_key`` column."""
    joined = rows.join(roots.withColumnRenamed("node", join_key), join_key, "left")
    return joined.withColumn("group", coalesce("parent", join_key)).drop("parent")


def _find_unresolved_nodes(followers: DataFrame) -> DataFrame:
    """Find nodes that share leaders with other groups, with those leaders as their ``buckets``."""
    leaders = followers.groupBy("leader").agg(
        (F.min("group") < F.max("group")).alias("is_mixed")
    )
    unresolved = join_aggregate(
        followers, leaders.filter("is_mixed"), "leader"
    ).groupBy("node")
    return unresolved.agg(
        F.min("group").alias("group"), collect_set("leader").alias("buckets")
    )


def _assign_prefix_buckets(
    unresolved_nodes: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return one row per node and prefix filter ``leader``, with the node's ``earlier`` leaders."""

    def shingle_batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.iter_with_memory_release(stream):
            for rows in (
                batch[chunk] for chunk in batches.iter_chunk_slices(batch["text"])
            ):
                shingle_sets = superminhash.build_shingle_sets(
                    rows["text"], config.shingle_words
                )
                offsets = np.cumsum([0, *shingle_sets.sizes], dtype=np.int32)
                shingles = pa.ListArray.from_arrays(
                    offsets, shingle_sets.hashes.view(np.int64)
                )
                rows = rows.drop_columns("text").append_column(
                    "size", pa.array(shingle_sets.sizes)
                )
                yield rows.append_column("shingles", shingles)

    def compute() -> DataFrame:
        schema = "node long, group long, buckets array<long>, size long, shingles array<long>"
        shingle_sets = stage(
            unresolved_nodes.mapInArrow(shingle_batches, schema), "sets"
        )
        nodes = find_candidate_nodes(shingle_sets, config.percent).join(
            shingle_sets.drop("shingles"), "node"
        )
        earlier_leaders = F.filter(
            "leaders", lambda other: other < col("leader")
        ).alias("earlier")
        load = (col("size") + _TEXT_OVERHEAD).alias("load")
        assignments = nodes.withColumn("leader", explode("leaders"))
        return assignments.select("leader", "node", "group", load, earlier_leaders)

    return stage_result(unresolved_nodes.sparkSession, "contenders", compute)


def _n_tiles(load: Column, config: NearDedupConfig) -> Column:
    return ceil(load / config.tile_shingles).cast("int")


def _leader_tiles(followers: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Plan tiles that compare each leader, as the only probe, with its followers."""
    plans = followers.groupBy("leader").agg(
        lit(1).alias("probe_tiles"),
        _n_tiles(F.sum("load"), config).alias("other_tiles"),
    )
    plans = stage(plans, "plans")
    leaders = plans.withColumn("node", col("leader"))
    members = followers.drop("load").join(plans, "leader").unionByName(leaders)
    is_probe = col("node") == col("leader")
    role_columns = {
        "is_probe": is_probe,
        "leads": is_probe,
        "earlier": array().cast("array<long>"),
    }
    return members.withColumns({"group": col("node"), **role_columns})


def _minority_group_tiles(followers: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Plan tiles that probe all of a leader's followers with those outside its largest group."""
    groups = followers.groupBy("leader", "group").agg(F.sum("load").alias("load"))
    plans = groups.groupBy("leader").agg(
        F.max(struct("load", "group"))["group"].alias("largest"),
        _n_tiles(F.sum("load") - F.max("load"), config).alias("probe_tiles"),
        _n_tiles(F.max("load"), config).alias("other_tiles"),
    )
    members = join_aggregate(followers, plans.filter(col("probe_tiles") > 0), "leader")
    is_probe = col("group") != col("largest")
    return members.withColumns({"is_probe": is_probe, "leads": lit(False)})


def _verify(members: DataFrame, texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Find links between groups by comparing each probe tile with itself and all later tiles."""
    n_probe_tiles = col("probe_tiles")
    n_other_tiles = col("other_tiles")
    tile = col("tile")
    node_hash = xxhash64("node")
    assigned_tile = when(col("is_probe"), pmod(node_hash, n_probe_tiles)).otherwise(
        n_probe_tiles + pmod(node_hash, n_other_tiles)
    )
    partner_tiles = index_range(
        when(col("is_probe"), n_probe_tiles + n_other_tiles).otherwise(n_probe_tiles)
    )
    assignments = members.withColumn("tile", assigned_tile).withColumn(
        "partner", explode(partner_tiles)
    )
    is_leader_self_pair = col("leads") & (tile == col("partner"))
    tile_pairs = assignments.filter(~is_leader_self_pair).select(
        "leader",
        least(tile, "partner").alias("low"),
        greatest(tile, "partner").alias("high"),
        (tile <= col("partner")).alias("probes"),
        (tile >= col("partner")).alias("probed"),
        "node",
        "group",
        "earlier",
    )

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        return _find_linked_groups(tile_pair, config)

    pairs_with_text = tile_pairs.join(texts, "node")
    return pairs_with_text.groupBy("leader", "low", "high").applyInArrow(
        compare_tiles, LINKS_SCHEMA
    )


def _find_linked_groups(tile_pair: pa.Table, config: NearDedupConfig) -> pa.Table:
    """Link similar pairs, skipping those already in one group or sharing an earlier leader."""
    shingle_sets = superminhash.build_shingle_sets(
        tile_pair["text"].combine_chunks(), config.shingle_words
    )
    shingles = np.split(shingle_sets.codes, np.cumsum(shingle_sets.sizes)[:-1])
    groups, group_indices = np.unique(
        tile_pair["group"].to_numpy(), return_inverse=True
    )
    earlier_leaders = list(map(set, tile_pair["earlier"].to_pylist()))
    is_pending = np.array(tile_pair["probed"])
    parents = np.arange(len(groups))
    shingle_mask = np.zeros(len(shingle_sets.codes), bool)
    for probe in np.flatnonzero(tile_pair["probes"].to_numpy()):
        is_pending[probe] = False
        unlinked = np.flatnonzero(
            is_pending & (parents[group_indices] != parents[group_indices[probe]])
        )
        if candidates := [
            other
            for other in unlinked
            if earlier_leaders[probe].isdisjoint(earlier_leaders[other])
        ]:
            overlaps = _common(
                shingles[probe], [shingles[other] for other in candidates], shingle_mask
            )
            union_sizes = (
                shingle_sets.sizes[candidates] + shingle_sets.sizes[probe] - overlaps
            )
            linked = group_indices[candidates][
                100 * overlaps >= config.percent * union_sizes
            ]
            parents = merge(parents, linked, np.full_like(linked, group_indices[probe]))
    return pa.table({"node": groups, "parent": groups[parents]}).filter(
        groups[parents] < groups
    )


def _common(own: np.ndarray, others: list[np.ndarray], held: np.ndarray) -> np.ndarray:
    """Return the intersection size of the full shingle set ``own`` with each set in ``others``.

    ``held`` is a reusable boolean mask. It must be all false on entry and is reset on return.
    """
    sizes = np.fromiter(map(len, others), np.int64)
    held[own] = True
    overlaps = np.add.reduceat(
        held[np.concatenate(others)], np.cumsum(sizes) - sizes, dtype=np.int64
    )
    held[own] = False
    return overlaps


def _with_group_representative(signed: DataFrame, groups: DataFrame) -> DataFrame:
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    rows = signed.drop("buckets")
    members = stage(
        rows.filter(col("n_shingles") > 0).join(groups, "digest"), "members"
    )
    representatives = members.groupBy("group").agg(F.min(sort_key).alias("least"))
    empty_docs = rows.filter(col("n_shingles") == 0).withColumn("least", sort_key)
    grouped_docs = join_aggregate(members, representatives, "group").drop("group")
    return grouped_docs.unionByName(empty_docs).drop("digest")
