"""Text helpers for Python workers: size-bounded batches and integer-encoded words and shingles."""

import ctypes
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8

from actigrid.llm.frames import coalesce_empty

BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS, which a reused worker's allocators would otherwise retain."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available, and only needed, with glibc.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def iter_with_memory_release(batches: Iterator) -> Iterator:
    """Yield a task's batches, releasing memory before the first and after each one."""
    release_memory()
    for batch in batches:
        yield batch
        release_memory()


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python: replace null with an empty string, invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce_empty(text))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Group whole texts into slices of about ``CHUNK_BYTES`` to keep intermediate arrays small."""
    sizes = pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens in order: ``vocabulary[codes[i]]`` is in text ``owners[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def total(self, vocabulary_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum values over each text's tokens, given one value per vocabulary entry."""
        values = np.asarray(vocabulary_values, dtype=np.float64)
        return np.bincount(self.owners, values[self.codes], len(self.counts))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
    codes = encoded.indices.to_numpy().astype(np.int64)
    return TokenizedTexts(
        encoded.dictionary,
        codes,
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def window_starts(words: TokenizedTexts, width: int) -> np.ndarray:
    """Return the start indices of all ``width``-word windows that lie within a single text."""
    end_text_indices = words.owners[width - 1 :]
    return np.flatnonzero(words.owners[: len(end_text_indices)] == end_text_indices)


def dense_codes(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as consecutive integers starting at 0."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def tuple_codes(columns: list[np.ndarray]) -> np.ndarray:
    """Encode each row of non-negative columns as a single collision-free integer."""
    codes = columns[0]
    for column in columns[1:]:
        base = int(column.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * base >= 1 << 63:
            codes = dense_codes(codes)
        codes = codes * base + column
    return codes


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes, and their start offsets followed by the end offset."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
