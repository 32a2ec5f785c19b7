"""Byte-level prediction by partial matching (PPM; Cleary and Witten, 1984; escape method C).

A *gram* is a symbol and its ``order`` preceding symbols, packed into an integer at nine bits each
with the predicted symbol in the lowest bits. The alphabet is the 256 byte values plus a boundary
symbol, which marks the end of a text and pads the context before its start.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from actigrid.llm.batches import raw_bytes

SYMBOL_BITS = 9
BOUNDARY = 256
ALPHABET_SIZE = 257
MAX_ORDER = 6


def suffix_mask(order: int) -> int:
    """Return the bitmask for a gram's predicted symbol and its last ``order`` context symbols."""
    return (1 << SYMBOL_BITS * (order + 1)) - 1


def text_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one gram per byte and end-of-text marker, and the start offset of each text."""
    data, offsets = raw_bytes(texts)
    symbols = np.insert(data.astype(np.int64), offsets[1:], BOUNDARY)
    starts = offsets[:-1] + np.arange(len(texts))
    grams, lagged = symbols.copy(), symbols
    for lag in range(1, order + 1):
        lagged = np.roll(lagged, 1)
        lagged[starts] = BOUNDARY
        grams |= lagged << SYMBOL_BITS * lag
    return grams, starts


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each key."""
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order][group_starts], np.add.reduceat(counts[order], group_starts)


class Level(NamedTuple):
    """One level of the context trie. Grams are sorted, so each node's edges are contiguous."""

    grams: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray, order: int) -> "Level":
        seen = counts > 0
        return cls(*sum_by_key(grams[seen] & suffix_mask(order), counts[seen]))

    def count(self, grams: np.ndarray) -> np.ndarray:
        return _look_up(self.grams, self.counts, grams)

    def node_sum(self, edge_values: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Sum ``edge_values`` over each gram's context node, returning 0 for unseen contexts."""
        return _look_up(
            *sum_by_key(self.grams >> SYMBOL_BITS, edge_values), grams >> SYMBOL_BITS
        )


def log_probabilities(trie: list[Level], grams: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each gram's symbol given its context.

    ``trie[k]`` holds the counts for order ``k``. Coding starts at the longest context. If the
    symbol is unseen there, the model codes an escape, weighted by the number of distinct symbols,
    and backs off to the next shorter context, excluding the symbols already ruled out. Below
    order 0, it uses a uniform distribution over the remaining symbols.
    """
    probs = np.ones(len(grams))
    pending = np.arange(len(grams))
    excluded_count = excluded_symbols = np.zeros(len(grams), np.int64)
    for order in reversed(range(len(trie))):
        level = trie[order]
        suffixes = grams[pending] & suffix_mask(order)
        count = level.count(suffixes)
        n_symbols = level.node_sum(np.ones_like(level.counts), suffixes)
        total = level.node_sum(level.counts, suffixes) - excluded_count
        escapes = np.where(n_symbols < ALPHABET_SIZE, n_symbols - excluded_symbols, 0)
        step_probs = np.where(count > 0, count, escapes) / np.maximum(
            total + escapes, 1
        )
        probs[pending] *= np.where(total > 0, step_probs, 1)
        escaped = count == 0
        pending = pending[escaped]
        excluded_symbols = n_symbols[escaped]
        if order:
            lower_order_counts = trie[order - 1].count(
                level.grams & suffix_mask(order - 1)
            )
            excluded_count = level.node_sum(lower_order_counts, suffixes[escaped])
    probs[pending] /= ALPHABET_SIZE - excluded_symbols
    return np.log10(probs)


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    indices = np.searchsorted(keys, query_keys)
    return np.where(
        np.append(keys, -1)[indices] == query_keys, np.append(values, 0)[indices], 0
    )
