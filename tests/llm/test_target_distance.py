"""Tests that KL divergence matches a reference and separates on-target from off-target samples."""

import math
from collections import Counter

import pytest

from actigrid.llm.importance import SamplingConfig, NgramConfig, resample_documents
from actigrid.llm.target_distance import measure_sample_divergence
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_importance import buckets

FEATURES = NgramConfig(buckets=1009)


def compute_kl_divergence(targets, texts):
    def estimate_distribution(corpus):
        counts = Counter(
            bucket for text in corpus for bucket in buckets(text, FEATURES)
        )
        total = counts.total() + FEATURES.buckets
        return [(counts[bucket] + 1) / total for bucket in range(FEATURES.buckets)]

    return sum(
        p * math.log(p / q)
        for p, q in zip(estimate_distribution(targets), estimate_distribution(texts))
    )


def test_divergence_matches_reference_on_edge_case_rows_and_empty_sample(spark):
    targets = [None, "", prose("twice")]
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    result = measure_sample_divergence(
        docs,
        create_documents_df(spark, []),
        create_documents_df(spark, targets),
        FEATURES,
    )
    assert result.corpus == pytest.approx(
        compute_kl_divergence(targets, [row[1] for row in EDGE_CASE_ROWS])
    )
    assert result.drawn == pytest.approx(compute_kl_divergence(targets, []))


def test_resampling_reduces_divergence_and_off_target_sample_increases_it(spark):
    def make_target_text(seed):
        return prose(seed).replace("a", "ø").replace("e", "y")

    docs = create_documents_df(
        spark, [make_target_text(n) if n % 10 == 0 else prose(n) for n in range(400)]
    )
    target = create_documents_df(spark, map(make_target_text, range(500, 700)))
    resampled = measure_sample_divergence(
        docs, resample_documents(docs, target, SamplingConfig(10)), target, FEATURES
    )
    off_target = measure_sample_divergence(
        docs, docs.filter("doc_id % 10 = 1"), target, FEATURES
    )
    assert resampled.reduction > 0 > off_target.reduction
