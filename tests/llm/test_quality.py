"""Tests for quality metrics against reference counts, and predictions against held-out labels."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col, expr, lit

from actigrid.llm import queries
from actigrid.llm.quality import (
    RULES,
    assess_quality,
    fit_label_model,
    filter_by_quality,
)
from actigrid.sources.readers import create_literal_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_canonical_rows,
    create_documents_df,
    sort_rows,
    prose,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_chars = sum(map(len, words))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        n_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_on_edge_case_rows(spark):
    half_repeated = " ".join(["a b c"] * 10 + [f"w{n}" for n in range(30)])
    extra_texts = [
        "a b",
        "c a b",
        "a a a a",
        "x\n\n \nx\nx \n\n \nx\r",
        "<#> $%&|* é#",
        half_repeated,
        half_repeated + " a",
    ]
    rows = [*(row[:2] for row in EDGE_CASE_ROWS), *enumerate(extra_texts, 20)]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result = assess_quality(docs.withColumn("kept", lit("replaced")))
    assert result.columns[: len(docs.columns)] == docs.columns
    assert collect_canonical_rows(result, *BASE_COLUMNS, "base_failed") == sort_rows(
        compute_quality_metrics(*row) for row in rows
    )
    assert result.filter("base_failed and kept").isEmpty()


def test_accuracies_are_recovered_without_labels(spark):
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.99, 0.95, 0.9, 0.97, 0.5])
    specificity = np.array([0.8, 0.9, 0.6, 0.7, 0.5])
    is_good = rng.random((20_000, 1)) < 0.75
    is_correct = rng.random((20_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((20_000, 5)) < 0.8)
    votes_df = create_literal_table(
        spark, votes.tolist(), "a int, b int, c int, d int, e int"
    )
    model = fit_label_model(votes_df)
    np.testing.assert_allclose(
        np.hstack(model), [0.75, *sensitivity, *specificity], atol=0.03
    )
    with pytest.warns(UserWarning, match="had not settled"):
        fit_label_model(votes_df, max_rounds=2)


def test_filter_tolerates_one_rule_violation_but_rejects_multiple(spark):
    # Synthetic low-quality documents.
    bad_texts = [
        prose(n).replace(" ", separator)
        for n in range(4)
        for separator in ("### ", " | ")
    ]
    bad_texts += [prose(n).upper().replace(" ", "!! ") for n in range(4)]
    unpunctuated = prose("poem").replace(".", "")
    good_texts = [*map(prose, range(60)), unpunctuated, unpunctuated]
    docs = with_conflicting_columns(
        create_documents_df(spark, good_texts + bad_texts)
    ).withColumn("kept", lit(False))
    assert collect_canonical_rows(filter_by_quality(docs)) == collect_canonical_rows(
        docs.filter(col("doc_id") < len(good_texts))
    )
    assert collect_canonical_rows(
        assess_quality(docs).filter("doc_id = 60"), "objections"
    ) == [(["open_lines"],)]


def test_filter_keeps_all_rows_of_clean_corpus(spark):
    docs = create_documents_df(spark, [prose(n, 50 + 7 * n, 5 + n) for n in range(80)])
    assert filter_by_quality(docs).count() == 80


def test_query_matches_reference_metrics_and_labels(spark, sample_study):
    result = queries.quality_verdicts(spark, sample_study)
    docs = queries.read_documents(spark, sample_study).collect()
    assert collect_canonical_rows(result, *BASE_COLUMNS, "base_failed") == sort_rows(
        compute_quality_metrics(*doc[:2]) for doc in docs
    )
    labels = spark.read.parquet(f"{sample_study}/labels.parquet")
    labeled_rows = (
        result.filter("not base_failed")
        .drop("quality")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in labeled_rows if row.quality]) >= 0.99
    assert np.mean([row.kept for row in labeled_rows if not row.quality]) <= 0.05


def plain_vote(rule, value):
    if value is None or not rule.good[0] <= value <= rule.good[1]:
        return (
            0
            if value is None or rule.tolerable[0] <= value <= rule.tolerable[1]
            else -1
        )
    return 1


def compute_reference_posteriors(vote_matrix):
    """Estimate P(good) per document by expectation-maximisation, with a prior pseudocount of 20."""
    p_good, p_bad = [0.0] * len(vote_matrix), [0.0] * len(vote_matrix)

    def compute_likelihoods(weights, label, prior):
        accuracies = [
            (sum(w for w, v in zip(weights, votes) if v == label) + 20 * prior)
            / (sum(w for w, v in zip(weights, votes) if v) + 20)
            for votes in zip(*vote_matrix)
        ]
        return [
            math.prod(
                p if v == label else 1 - p for p, v in zip(accuracies, votes) if v
            )
            for votes in vote_matrix
        ]

    for _ in range(300):
        class_prior = (sum(p_good) + 20 * 0.9) / (sum(p_good) + sum(p_bad) + 20)
        likelihoods = zip(
            compute_likelihoods(p_good, 1, 0.99), compute_likelihoods(p_bad, -1, 0.3)
        )
        p_good = [
            class_prior * good / (class_prior * good + (1 - class_prior) * bad)
            for good, bad in likelihoods
        ]
        p_bad = [1 - posterior for posterior in p_good]
    return p_good


def test_quality_scores_and_predictions_match_reference_posteriors(spark, sample_study):
    result = assess_quality(
        queries.read_documents(spark, sample_study), keep=["doc_id"]
    )
    rows = result.withColumn(
        "measures", array(*(expr(r.measure) for r in RULES))
    ).collect()
    expected = compute_reference_posteriors(
        [list(map(plain_vote, RULES, row.measures)) for row in rows]
    )
    assert [row.quality for row in rows] == pytest.approx(expected, abs=1e-5)
    expected_kept = [
        posterior >= 0.5 and not row.base_failed
        for row, posterior in zip(rows, expected)
    ]
    assert [row.kept for row in rows] == expected_kept
