"""Select documents that resemble a target corpus by importance resampling on hashed n-grams.

The corpus and the target are each modeled as a bag of hashed word n-grams (Xie et al., 2023). A
document's weight is its log-likelihood ratio under the two models. Adding Gumbel noise and taking
the top k samples without replacement in proportion to that ratio. Logarithms are stored as
fixed-point integers (thousandths), so sums are exact and independent of summation order.

Tokenization is vectorized per batch: texts are concatenated with a sentinel, a single regex
extracts all words, and the sentinel offsets identify n-grams that cross document boundaries.
The corpus is read twice, to count features and to compute weights, and only candidates for the
sample are shuffled.
"""

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    floor,
    left,
    lit,
    ln,
    sha2,
    struct,
    xxhash64,
)

from actigrid.llm import batches
from actigrid.llm.frames import coalesce_empty, pack_columns
from actigrid.llm.ranks import rank_top_n
from actigrid.sources.scratch import stage

MAX_BUCKETS = 1 << 22
FIXED_POINT_SCALE = 1000

# This byte never occurs in valid UTF-8.
_SENTINEL = b"\xff"
# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_BYTES = rb"0-9a-z\x80-\xfe"
_TOKEN_PATTERN = re.compile(b"[%s]+|%s" % (_WORD_BYTES, _SENTINEL))
_WORD_END_PATTERN = re.compile(b"[%s]*" % _WORD_BYTES)
_WEIGHT_COLUMNS = ("n_words", "n_features", "weight")
_ADDED_COLUMNS = (*_WEIGHT_COLUMNS, "score", "rank")


@dataclass(frozen=True)
class NgramConfig:
    """Hash space-joined n-grams of 1 to ``max_words`` words with CRC-32 modulo ``buckets``."""

    max_words: int = 3
    buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or not 0 < self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"max_words must be positive, and buckets from 1 to {MAX_BUCKETS}"
            )


@dataclass(frozen=True)
class SamplingConfig:
    """Sample ``percent`` of the documents with at least ``min_words`` words, rounded down."""

    percent: int = 5
    min_words: int = 20
    seed: int = 42

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError("percent must be from 0 to 100")

    def noise(self, doc_id: Column) -> Column:
        """Return Gumbel noise derived only from the seed and id, so runs are reproducible."""
        key = concat(lit(f"{self.seed}:"), coalesce_empty(doc_id.cast("string")))
        uniform = (
            conv(left(sha2(key, 256), lit(8)), 16, 10).cast("long") + 0.5
        ) / 2**32
        return floor(-FIXED_POINT_SCALE * ln(-ln(uniform)))


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    sampling_config: SamplingConfig = SamplingConfig(),
    ngram_config: NgramConfig = NgramConfig(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return each row's ``keep`` columns (all by default) with ``weight``, ``score`` and ``rank``.

    ``rank`` numbers the sampled rows from 1 by descending score and is null for other rows. Ties
    are broken by ascending ``doc_id`` (nulls last), then by content. ``n_words`` and
    ``n_features`` are also added.

    Texts are never truncated. Null texts and texts without words, in either table, have no
    features and a weight of 0. Duplicate rows are counted separately and ranked consecutively.
    With an empty target, rare n-grams get the highest weights. Input columns that share a name
    with an added column are replaced. Empty input returns no rows.
    """
    row = pack_columns(docs if keep is None else docs.select(*keep), _ADDED_COLUMNS)
    return _score_and_rank(docs, row, target, sampling_config, ngram_config).select(
        "row.*", *_ADDED_COLUMNS
    )


def resample_documents(
    docs: DataFrame,
    target: DataFrame,
    sampling_config: SamplingConfig = SamplingConfig(),
    ngram_config: NgramConfig = NgramConfig(),
) -> DataFrame:
    """Return the rows sampled by ``rank_by_importance``, with their original columns unchanged."""
    ranked = _score_and_rank(
        docs, pack_columns(docs), target, sampling_config, ngram_config
    )
    return ranked.filter(col("rank").isNotNull()).select("row.*")


def count_features(
    docs: DataFrame, ngram_config: NgramConfig = NgramConfig()
) -> np.ndarray:
    """Count features per hash bucket across all texts. Each task emits one partial histogram."""

    def count_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ngram_config.buckets, np.int64)
        for batch in batch_iter:
            for _, _, buckets in hashed_ngrams(batch["text"], ngram_config):
                counts += np.bincount(buckets, minlength=ngram_config.buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    batches.limit_batch_size(docs.sparkSession)
    texts = docs.select(batches.sanitize_text("text").alias("text"))
    totals = (
        texts.mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(ngram_config.buckets, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Compute each bucket's target-to-corpus log probability ratio, with add-one smoothing."""
    corpus_counts = corpus_counts + 1
    target_counts = target_counts + 1
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return np.array(
        [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def hashed_ngrams(
    texts: pa.Array, ngram_config: NgramConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield all n-grams of a batch in chunks of ``(n, document indices, buckets)``."""
    crcs = lengths = doc_indices = np.zeros(0, np.int64)
    for chunk in _iter_word_hashes(texts):
        n_overlap = min(len(doc_indices), ngram_config.max_words - 1)
        crcs, lengths, doc_indices = (
            np.concatenate([old[len(old) - n_overlap :], new])
            for old, new in zip((crcs, lengths, doc_indices), chunk)
        )
        ngram_crcs, combiner = crcs, _CrcCombiner(lengths)
        for n in range(1, min(ngram_config.max_words, len(doc_indices)) + 1):
            if n > 1:
                ngram_crcs = (
                    combiner.over_blank_and_words(ngram_crcs[:-1], n - 1)
                    ^ crcs[n - 1 :]
                )
            is_valid = doc_indices[: len(ngram_crcs)] == doc_indices[n - 1 :]
            is_valid[: max(n_overlap - n + 1, 0)] = False
            yield n, doc_indices[n - 1 :][is_valid], ngram_crcs[
                is_valid
            ] % ngram_config.buckets


def _iter_word_hashes(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the CRC, length and document index of every word, in chunks to bound memory use."""
    joined = _SENTINEL.join(
        texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ).lower()
    start = doc_offset = 0
    while start < len(joined):
        end = _WORD_END_PATTERN.match(joined, start + batches.CHUNK_BYTES).end()
        tokens = _TOKEN_PATTERN.findall(joined, start, end)
        crcs, lengths = (
            np.fromiter(map(f, tokens), np.int64) for f in (zlib.crc32, len)
        )
        is_sentinel = (lengths == 1) & (crcs == zlib.crc32(_SENTINEL))
        sentinel_indices = np.flatnonzero(is_sentinel)
        word_indices = np.flatnonzero(~is_sentinel)
        if len(word_indices):
            yield crcs[word_indices], lengths[
                word_indices
            ], doc_offset + np.searchsorted(sentinel_indices, word_indices)
        start = end
        doc_offset = doc_offset + len(sentinel_indices)


class _CrcCombiner:
    """Combines CRCs without materializing the concatenated strings.

    ``crc(a + b)`` is ``crc(b)`` XOR a function of ``crc(a)`` that depends only on the length of
    ``b``. That function is linear in the bits, so it is precomputed as per-byte lookup tables for
    each length.
    """

    def __init__(self, lengths: np.ndarray):
        encoded_lengths = pa.array(lengths).dictionary_encode()
        self.offsets = encoded_lengths.indices.to_numpy().astype(np.int64) << 8
        zero_words = [
            bytes(length) for length in encoded_lengths.dictionary.to_pylist()
        ]
        start_crcs = [
            zlib.crc32(b" ", crc) for crc in (0, *(1 << bit for bit in range(32)))
        ]
        end_crcs = np.array(
            [[zlib.crc32(word, crc) for crc in start_crcs] for word in zero_words]
        )
        basis_images = (end_crcs[:, 1:] ^ end_crcs[:, :1]).T.reshape(4, 8, -1, 1)
        tables = np.zeros((4, len(zero_words), 1), np.int64)
        tables[0, :, 0] = end_crcs[:, 0] ^ list(map(zlib.crc32, zero_words))
        for bit in range(8):
            tables = np.concatenate([tables, tables ^ basis_images[:, bit]], axis=2)
        self.tables = tables.reshape(4, -1)

    def over_blank_and_words(self, crcs: np.ndarray, first_word: int) -> np.ndarray:
        shifted_crcs = np.zeros_like(crcs)
        offsets = self.offsets[first_word:]
        for byte_index, table in enumerate(self.tables):
            shifted_crcs ^= table.take(offsets | crcs >> 8 * byte_index & 0xFF)
        return shifted_crcs


def _compute_weights(log_ratios: np.ndarray, ngram_config: NgramConfig) -> Column:
    @arrow_udf(", ".join(f"{name} long" for name in _WEIGHT_COLUMNS))
    def weights_udf(batch_iter: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batch_iter:
            counts = np.zeros((ngram_config.max_words, len(texts)), np.int64)
            weights = np.zeros(len(texts), np.int64)
            for n, doc_indices, buckets in hashed_ngrams(texts, ngram_config):
                counts[n - 1] += np.bincount(doc_indices, minlength=len(texts))
                weights += np.bincount(
                    doc_indices, log_ratios[buckets], len(texts)
                ).astype(np.int64)
            yield pa.StructArray.from_arrays(
                [counts[0], counts.sum(axis=0), weights], _WEIGHT_COLUMNS
            )

    return weights_udf(batches.sanitize_text("text"))


def _score_and_rank(
    docs: DataFrame,
    row: Column,
    target: DataFrame,
    sampling_config: SamplingConfig,
    ngram_config: NgramConfig,
) -> DataFrame:
    log_ratios = bucket_log_ratios(
        count_features(docs, ngram_config), count_features(target, ngram_config)
    )
    doc_id = col("doc_id")
    tiebreaker = struct(
        doc_id.isNull().alias("nameless"), doc_id, xxhash64("text").alias("content")
    )
    weighted = docs.select(
        row,
        tiebreaker.alias("tie"),
        _compute_weights(log_ratios, ngram_config).alias("weighed"),
    )
    score = col("weighed.weight") + sampling_config.noise(col("tie.doc_id"))
    scored = stage(
        weighted.select("row", "tie", "weighed.*", score.alias("score")), "scored"
    )
    is_eligible = col("n_words") >= sampling_config.min_words
    return rank_top_n(
        scored,
        is_eligible,
        scored.filter(is_eligible).count() * sampling_config.percent // 100,
    )
