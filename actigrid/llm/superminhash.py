"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017), one chunk of texts at a time."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from actigrid.llm.batches import dense_codes, split_words, tuple_codes

MAX_SLOTS = 256
_EMPTY_SLOT = np.iinfo(np.uint64).max
_LOW_32_MASK = 0xFFFFFFFF
# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class ShingleSets(NamedTuple):
    """The distinct shingles of each text in a chunk, grouped by text.

    ``codes`` are collision-free IDs local to the chunk. ``hashes`` are comparable across chunks.
    """

    owners: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Build ASCII-lowercased shingles of ``shingle_size`` words. A shorter text is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    ends = np.cumsum(words.counts)[words.owners]
    remaining = ends - np.arange(len(ends))
    starts = np.flatnonzero(
        remaining >= np.minimum(shingle_size, words.counts)[words.owners]
    )
    # Code 0 is reserved for padding short texts.
    padded = np.concatenate([words.codes + 1, np.zeros(shingle_size, np.int64)])
    columns = [
        np.where(remaining[starts] > i, padded[starts + i], 0)
        for i in range(shingle_size)
    ]
    codes = dense_codes(tuple_codes(columns))

    vocab = [
        b"",
        *words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
    ]
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)
    shingle_hashes = np.zeros(len(starts), np.uint64)
    for column in columns:
        shingle_hashes = _mix_bits(shingle_hashes ^ word_hashes[column])
    hash_by_code = np.empty_like(shingle_hashes)
    hash_by_code[codes] = shingle_hashes

    packed_pairs = np.sort(words.owners[starts] << 32 | codes)
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
    text_ids = packed_pairs >> 32
    codes = packed_pairs & _LOW_32_MASK
    return ShingleSets(
        text_ids,
        codes,
        hash_by_code[codes],
        np.bincount(text_ids, minlength=len(texts)),
    )


def draw_slot_and_value(
    hashes: np.ndarray, rank: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index in ``[rank, n_slots)`` and value at ``rank``.

    The value is ``rank`` plus a uniform fraction, stored as fixed point in units of 2**-32.
    """
    bits = _mix_bits(hashes + np.uint64((rank + 1) * _GAMMA % 2**64))
    swap_idx = rank + ((bits >> 32) * (n_slots - rank) >> 32).astype(np.int64)
    return swap_idx, bits & _LOW_32_MASK | rank << 32


def compute_signatures(sets: ShingleSets, n_slots: int) -> np.ndarray:
    """Return a signature matrix with one row of ``n_slots`` minimum hash values per set.

    Each element generates its own permutation of the slots and a candidate value in ``[j, j + 1)``
    for the slot at rank ``j``. No element produces two low values, so slots are negatively
    correlated and the fraction of matching slots estimates Jaccard similarity with lower variance
    than standard MinHash. All elements are processed one rank at a time. A set stops early once
    all its slots are filled, because later ranks cannot produce a smaller value.
    """
    signatures = np.full((len(sets.sizes), n_slots), _EMPTY_SLOT, np.uint64)
    text_ids, hashes, elements = sets.owners, sets.hashes, np.arange(len(sets.owners))
    # Entry [i, e] is i XOR the slot at index i of element e's permutation; zeros are the identity.
    permutations = np.zeros((n_slots, len(elements)), np.uint8)
    unfilled = sets.sizes > 0
    for rank in range(n_slots):
        if not len(elements):
            break
        swap_idx, values = draw_slot_and_value(hashes, rank, n_slots)
        slots = permutations[swap_idx, elements] ^ swap_idx if rank else swap_idx
        np.minimum.at(signatures.reshape(-1), text_ids * n_slots + slots, values)
        unfilled[unfilled] = (signatures[unfilled] == _EMPTY_SLOT).any(axis=1)
        active = np.flatnonzero(unfilled[text_ids])
        text_ids, hashes, elements, swap_idx = (
            x[active] for x in (text_ids, hashes, elements, swap_idx)
        )
        permutations[swap_idx, elements] = (
            permutations[rank, elements] ^ rank ^ swap_idx
        )
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of a signature, together with its band index, to a signed 64-bit key."""
    banded = signatures.reshape(
        len(signatures), n_bands, signatures.shape[1] // n_bands
    )
    keys = _mix_bits(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(banded.shape[2]):
        keys = _mix_bits(keys ^ banded[:, :, row])
    return keys.view(np.int64)


def _mix_bits(bits: np.ndarray) -> np.ndarray:
    bits = (bits ^ bits >> 30) * np.uint64(_MIX_1)
    bits = (bits ^ bits >> 27) * np.uint64(_MIX_2)
    return bits ^ bits >> 31
