"""Test importance weights and resampling against a brute-force Python implementation."""

import hashlib
import math
import re
import zlib
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from actigrid.llm import batches, queries
from actigrid.llm.importance import (
    SamplingConfig,
    NgramConfig,
    hashed_ngrams,
    rank_by_importance,
    resample_documents,
)
from actigrid.llm.ranks import rank_top_n
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_canonical_rows,
    create_documents_df,
    lower_ascii,
    sort_rows,
    prose,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def buckets(text, features=NgramConfig()):
    tokens = words(text)
    sizes = range(1, features.max_words + 1)
    ngrams = (
        " ".join(tokens[i : i + n]) for n in sizes for i in range(len(tokens) - n + 1)
    )
    return [zlib.crc32(ngram.encode()) % features.buckets for ngram in ngrams]


def brute_force_importance(rows, targets, percent=5):
    source_buckets = [buckets(row[1]) for row in rows]
    source_counts, target_counts = (
        Counter(b for doc in corpus for b in doc)
        for corpus in (source_buckets, map(buckets, targets))
    )
    ratios = (
        (target_counts[b] + 1)
        * (source_counts.total() + 1e4)
        / ((source_counts[b] + 1) * (target_counts.total() + 1e4))
        for b in source_counts
    )
    log_ratios = {
        b: math.floor(1000 * math.log(ratio)) for b, ratio in zip(source_counts, ratios)
    }
    result, eligible = [], []
    for (doc_id, text, *_), doc_buckets in zip(rows, source_buckets):
        digest = hashlib.sha256(
            f"42:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        weight = sum(map(log_ratios.get, doc_buckets))
        result.append([doc_id, len(doc_buckets), weight, weight + gumbel_noise, None])
        eligible += result[-1:] * (len(words(text)) >= 20)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1):
        row[4] = rank
    return sort_rows(map(tuple, result))


@settings(deadline=None)
@given(
    st.lists(st.text("aZ9 _\x00\nÿÉ😀", max_size=30)),
    st.integers(1, 4),
    st.integers(1, 40),
)
def test_ngrams_span_chunk_boundaries_but_not_documents(texts, max_words, chunk_bytes):
    config = NgramConfig(max_words, 1009)
    with patch.object(batches, "CHUNK_BYTES", chunk_bytes):
        chunks = hashed_ngrams(pa.array(texts, pa.string()), config)
        actual = Counter(pair for _, *columns in chunks for pair in zip(*columns))
    assert actual == Counter(
        (i, b) for i, text in enumerate(texts) for b in buckets(text, config)
    )


def test_query_matches_brute_force(spark, sample_study):
    targets = spark.read.parquet(f"{sample_study}/benchmark.parquet").collect()
    docs = queries.read_documents(spark, sample_study).collect()
    result = queries.importance_ranks(spark, sample_study)
    assert result.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
    assert collect_canonical_rows(result) == brute_force_importance(
        docs, [row.text for row in targets]
    )


@pytest.mark.parametrize(
    ("targets", "percent"), [([None, "", prose("twice")], 100), ([], 50)]
)
def test_handles_edge_case_rows(spark, targets, percent):
    rows = [*EDGE_CASE_ROWS, (20, "x" * 1_500_000 + " " + prose(1, 30))]
    docs = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "rank", lit("old")
    )
    result = rank_by_importance(
        docs, create_documents_df(spark, targets), SamplingConfig(percent)
    )
    assert collect_canonical_rows(result, *RESULT_COLUMNS) == brute_force_importance(
        rows, targets, percent
    )
    assert set(result.columns) == {*docs.columns, *RESULT_COLUMNS, "n_words"}


def test_empty_input_returns_no_rows(spark):
    assert rank_by_importance(
        create_documents_df(spark, []), create_documents_df(spark, ["a target"])
    ).isEmpty()


def test_resampling_selects_unseen_documents_from_target_distribution(spark):
    def make_target_text(seed):
        return prose(seed).replace("a", "ø").replace("e", "y")

    texts = [make_target_text(n) if n % 10 == 0 else prose(n) for n in range(200)]
    docs = with_conflicting_columns(create_documents_df(spark, texts))
    sampled = resample_documents(
        docs,
        create_documents_df(spark, map(make_target_text, range(500, 700))),
        SamplingConfig(10),
    )
    assert collect_canonical_rows(sampled) == collect_canonical_rows(
        docs.filter("doc_id % 10 = 0")
    )


def test_ranks_tied_scores_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(9_000).selectExpr("id as tie", "id % 3 as score")
    ranked = rank_top_n(df, col("tie") % 2 == 0, 2_000)
    top_ids = sorted(range(0, 9_000, 2), key=lambda n: -(n % 3))[:2_000]
    ranks = {n: rank for rank, n in enumerate(top_ids, 1)}
    assert collect_canonical_rows(ranked, "tie", "rank") == sort_rows(
        (n, ranks.get(n)) for n in range(9_000)
    )
