"""Byte-level BPE encoding and decoding with a fixed vocabulary of ranked tokens.

Token ids are stored in ``binary`` columns as little-endian unsigned 32-bit integers, the format
that training data loaders read.
"""

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length, lit

from actigrid.llm import batches
from actigrid.llm.pretokens import PreTokenizer

# Pre-tokenization regex used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_RANKS = 64**3
ID_BYTES = 4
_REMEMBERED_BYTES = 100 << 20
_CACHE_ENTRY_BYTES = 190
_NO_RANK = -1


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line holds a base64 token and its rank (token id)."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class RankQueue:
    """Bucket priority queue of positions, keyed by merge rank and indexed by a three-level bitmap.

    Leaf bit ``r`` is set when bucket ``r`` is in use, and each higher level has one bit per 64-bit
    word below it. Finding the lowest rank takes constant time regardless of pre-token length.
    """

    def __init__(self):
        self.buckets: dict[int, list[int]] = {}
        self.root = 0
        self.branches = [0] * 64
        self.leaves = [0] * 64**2
        self.unsorted: set[int] = set()

    def bucket(self, rank: int) -> list[int]:
        """Get or create the bucket for ``rank`` so the caller can append positions to it."""
        self.unsorted.add(rank)
        if (bucket := self.buckets.get(rank)) is None:
            bucket = self.buckets[rank] = []
            self.leaves[rank >> 6] |= 1 << (rank & 63)
            self.branches[rank >> 12] |= 1 << (rank >> 6 & 63)
            self.root |= 1 << (rank >> 12)
        return bucket

    def lowest(self) -> tuple[int, list[int]] | None:
        """Return the lowest non-empty rank and its bucket, sorted to pop leftmost first."""
        while self.root:
            branch = _lowest_set_bit(self.root)
            leaf = branch << 6 | _lowest_set_bit(self.branches[branch])
            rank = leaf << 6 | _lowest_set_bit(self.leaves[leaf])
            if bucket := self.buckets[rank]:
                if rank in self.unsorted:
                    self.unsorted.remove(rank)
                    bucket.sort(reverse=True)
                return rank, bucket
            del self.buckets[rank]
            self.leaves[leaf] ^= 1 << (rank & 63)
            if not self.leaves[leaf]:
                self.branches[branch] ^= 1 << (leaf & 63)
                if not self.branches[branch]:
                    self.root ^= 1 << branch
        return None


class Encoder:
    """BPE encoder with a memory-bounded cache of token ids per pre-token."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = PreTokenizer(pattern)
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.pair_ranks = np.array(
            [ranks.get(n.to_bytes(2), _NO_RANK) for n in range(1 << 16)]
        )
        self.known: dict[str, bytearray] = defaultdict(bytearray)
        self.known_bytes = 0

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        if self.known_bytes > _REMEMBERED_BYTES:
            self.known, self.known_bytes = defaultdict(bytearray), 0
        # Look up each pre-token once. A cache miss inserts an empty buffer, which is filled below.
        n_cached = len(self.known)
        lookup_ids = self.known.__getitem__
        encoded = [list(map(lookup_ids, self.split(text))) for text in texts]
        if n_misses := len(self.known) - n_cached:
            misses = list(islice(reversed(self.known), n_misses))
            merged = self._merge([pretoken.encode() for pretoken in misses])
            for buffer, ids in zip(reversed(self.known.values()), merged):
                buffer += ids
            self.known_bytes += _CACHE_ENTRY_BYTES * n_misses + sum(
                map(len, chain(misses, merged))
            )
        return list(map(b"".join, encoded))

    def _merge(self, pretokens: list[bytes]) -> list[bytes]:
        """Return the packed ids of each pre-token. Inputs are concatenated to share one queue."""
        data = b"".join(pretokens)
        offsets = np.cumsum([0, *map(len, pretokens)])
        byte_values = np.frombuffer(data, np.uint8).astype(np.int32)
        merge_ranks = self.pair_ranks[byte_values << 8 | np.roll(byte_values, -1)]
        merge_ranks[offsets[1:] - 1] = _NO_RANK
        is_interior = np.ones(len(data) + 1, bool)
        is_interior[offsets] = False
        ids = _to_compact_array(self.byte_ids[byte_values])
        self._join_parts(
            data,
            is_interior.tobytes(),
            ids,
            _to_compact_array(merge_ranks),
            _build_rank_queue(merge_ranks),
        )

        ids = np.array(ids)
        packed = ids[ids != _NO_RANK].astype("<u4").tobytes()
        packed_offsets = ID_BYTES * np.searchsorted(
            np.flatnonzero(ids != _NO_RANK), offsets
        )
        merged = (packed[start:end] for start, end in pairwise(packed_offsets.tolist()))
        # A pre-token in the vocabulary encodes as that token, even if no merges produce it.
        return [
            merged_ids if token_id is None else token_id.to_bytes(ID_BYTES, "little")
            for merged_ids, token_id in zip(merged, map(self.ranks.get, pretokens))
        ]

    def _join_parts(
        self,
        data: bytes,
        is_interior: bytes,
        ids: array,
        merge_ranks: array,
        queue: RankQueue,
    ) -> None:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair can be merged.

        Tokens form a linked list indexed by start offset, with their ids in ``ids``.
        ``merge_ranks`` holds the rank of merging each token with the next; a queue entry with a
        different rank is stale.
        """
        get_rank = self.ranks.get
        get_bucket = queue.bucket
        next_pos, prev_pos = (
            _to_compact_array(np.arange(len(data) + 1) + step) for step in (1, -1)
        )
        while entry := queue.lowest():
            rank, bucket = entry
            has_lower_rank = False
            while bucket and not has_lower_rank:
                start = bucket.pop()
                if merge_ranks[start] != rank:
                    continue
                mid = next_pos[start]
                end = next_pos[start] = next_pos[mid]
                prev_pos[end], ids[start] = start, rank
                merge_ranks[start] = merge_ranks[mid] = ids[mid] = _NO_RANK
                if is_interior[end]:
                    right_rank = merge_ranks[start] = get_rank(
                        data[start : next_pos[end]], _NO_RANK
                    )
                    if right_rank != _NO_RANK:
                        get_bucket(right_rank).append(start)
                        has_lower_rank = right_rank < rank
                if is_interior[start]:
                    prev_start = prev_pos[start]
                    left_rank = merge_ranks[prev_start] = get_rank(
                        data[prev_start:end], _NO_RANK
                    )
                    if left_rank != _NO_RANK:
                        get_bucket(left_rank).append(prev_start)
                        has_lower_rank = has_lower_rank or left_rank < rank


def encode_documents(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize the full ``text`` and add ``token_ids`` and ``n_tokens``, without a shuffle.

    Each pattern match is encoded independently, with no special tokens. Null or empty text yields
    no tokens. Encoding time is roughly linear in pre-token length, and rank ties merge leftmost
    first. All rows and columns are preserved, including nulls and duplicates, but existing output
    columns are overwritten. Empty input gives empty output. Letters and digits follow Unicode 16.0.
    """
    # Validate the pattern on the driver so that it fails fast instead of in every task.
    PreTokenizer(pattern)
    ranks_broadcast = _broadcast_ranks(docs, ranks)

    @arrow_udf("binary")
    def encode(batch_iter: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks_broadcast.value, pattern)
        for texts in batches.iter_with_memory_release(batch_iter):
            encoded = (
                encoder.encode(texts[chunk].to_pylist())
                for chunk in batches.iter_chunk_slices(texts)
            )
            yield pa.array(chain.from_iterable(encoded), pa.binary(), size=len(texts))
        del encoder
        batches.release_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every use of the ids.
    encoded_df = docs.withColumn(
        "token_ids", encode.asNondeterministic()(batches.sanitize_text("text"))
    )
    return encoded_df.withColumn(
        "n_tokens", (length("token_ids") / ID_BYTES).cast("long")
    )


def decode_documents(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` to bytes, adding or overwriting ``decoded``. Null is treated as empty.

    The output stays binary because a truncated sequence may end mid-character. An out-of-vocabulary
    id fails the job. Sequences of any length are decoded fully and deterministically. All rows and
    columns are preserved, including nulls and duplicates. Empty input gives empty output.
    """
    ranks_broadcast = _broadcast_ranks(encoded_df, ranks)

    @arrow_udf("binary")
    def decode(batch_iter: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_to_token = {rank: token for token, rank in ranks_broadcast.value.items()}
        vocab = pa.array(map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary())
        for packed_ids in batches.iter_with_memory_release(batch_iter):
            data, offsets = batches.raw_bytes(packed_ids)
            tokens = vocab.take(np.minimum(data.view("<u4"), len(vocab) - 1))
            if tokens.null_count or (offsets % ID_BYTES).any():
                raise ValueError("token_ids must be 32-bit ids of this vocabulary")
            yield pc.binary_join(
                pa.LargeListArray.from_arrays(offsets // ID_BYTES, tokens), b""
            )

    return encoded_df.withColumn("decoded", decode(coalesce("token_ids", lit(b""))))


def _to_compact_array(values: np.ndarray) -> array:
    """Convert to a C int array for CPU cache locality.

    Indexing is nearly as fast as a list's, with a tenth of the memory.
    """
    return array("i", values.astype(np.intc).tobytes())


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _build_rank_queue(ranks: np.ndarray) -> RankQueue:
    """Build a queue of all positions that have a merge rank."""
    queue, positions = RankQueue(), np.argsort(ranks)
    unique_ranks, first_indices = np.unique(ranks[positions], return_index=True)
    for rank, rank_positions in zip(
        unique_ranks.tolist(), np.split(positions, first_indices[1:])
    ):
        if rank != _NO_RANK:
            queue.bucket(rank).extend(rank_positions.tolist())
    return queue


def _broadcast_ranks(rows: DataFrame, ranks: Mapping[bytes, int]) -> Broadcast:
    """Validate the vocabulary, which also bounds its size, and broadcast it to the executors."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if len(set(ranks.values()).intersection(range(MAX_RANKS))) != len(ranks):
        raise ValueError(f"Ranks must be distinct and from 0 to {MAX_RANKS - 1}")
    batches.limit_batch_size(rows.sparkSession)
    return rows.sparkSession.sparkContext.broadcast(dict(ranks))
