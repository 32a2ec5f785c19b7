"""Tests that distributed PPM scores match a textbook in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, shiftleft

from actigrid.llm import lm_scoring, ppm, queries
from actigrid.llm.lm_scoring import score_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lower_ascii,
    prose,
    with_conflicting_columns,
    split_words,
)

END_SYMBOL = 256


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def make_ngrams(text, order):
    symbols = (END_SYMBOL,) * order + (
        *" ".join(tokenize(text)[:-1]).encode(),
        END_SYMBOL,
    )
    return [(symbols[i - order : i], symbols[i]) for i in range(order, len(symbols))]


def make_reference_scorer(train_texts, order):
    context_counts = defaultdict(Counter)
    for (context, symbol), n in Counter(
        ngram for t in train_texts for ngram in make_ngrams(t, order)
    ).items():
        for start in range(order + 1):
            context_counts[context[start:]][symbol] += n

    @cache
    def compute_probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                s: n
                for s, n in context_counts[context[start:]].items()
                if s not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
                excluded |= set(counts)
        return escape_prob / (257 - len(excluded))

    return lambda text: sum(
        math.log10(compute_probability(*ngram)) for ngram in make_ngrams(text, order)
    )


def make_baseline_scorer(train_texts):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    n_tokens = counts.total()

    def compute_baseline_metrics(text):
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((c + 0.5) / (n_tokens + 0.5 * (len(counts) + 1)))
            for c in token_counts
        )
        return len(token_counts), sum(c > 0 for c in token_counts), n_tokens, score

    return compute_baseline_metrics


def assert_close(actual, expected):
    def sort_rows(rows):
        return sorted(rows, key=lambda row: (repr(row[:4]), row[-1]))

    assert sort_rows(map(tuple, actual)) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


@pytest.mark.parametrize(
    ("order", "held"), [(2, [5, 21]), (5, [0, 3, 5, 7, 22]), (4, None)]
)
def test_scores_match_reference(spark, order, held):
    rows = [
        *(row[:2] for row in EDGE_CASE_ROWS),
        *((n, prose(n)) for n in range(20, 30)),
    ]
    held_out_flags = [held is None or doc_id in held for doc_id, _ in rows]
    train_texts = [text for (_, text), flag in zip(rows, held_out_flags) if not flag]
    scorer = make_reference_scorer(train_texts, order)
    baseline = make_baseline_scorer(train_texts)
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    held_out = lit(True) if held is None else col("doc_id").isin(held)
    scores = score_documents(docs, held_out, order, block_bytes=20_000).drop(
        "bits_per_byte"
    )
    expected = [
        (i, flag, *baseline(text), scorer(text))
        for (i, text), flag in zip(rows, held_out_flags)
    ]
    assert_close(scores.collect(), expected)


@pytest.mark.parametrize("order", [2, 3, 4, 6])
def test_splitting_skewed_context_preserves_scores(spark, order):
    rng = random.Random(order)

    def generate_word():
        return "".join(rng.choices("abcdefghi", k=3)) + "th" + rng.choice("aei")

    rows = [(n, " ".join(generate_word() for _ in range(100))) for n in range(12)]
    rows.append((12, "zzthz aaathq zq th"))
    scorer = make_reference_scorer([text for n, text in rows if n < 9], order)
    held_out = col("doc_id") >= 9
    scores = score_documents(
        create_documents_df(spark, rows), held_out, order, twig_grams=2**order
    )
    expected = {doc_id: scorer(text) for doc_id, text in rows}
    assert dict(scores.select("doc_id", "score").collect()) == pytest.approx(expected)


def test_large_trie_branch_is_split_across_partitions(spark):
    row_id, bits = col("id"), ppm.SYMBOL_BITS
    prefix = shiftleft(row_id % 200, bits) + floor(row_id / 200) % 200
    gram = shiftleft(prefix, 3 * bits) + floor(row_id / 200**2)
    counts = spark.range(5 * 200**2).select(gram.alias("gram"), lit(1).alias("count"))
    partitioned = lm_scoring._partition_contexts(counts, 4, 5_000)
    assert partitioned.select("branch").distinct().count() == 1
    assert partitioned.filter("depth = 4").count() == counts.count()
    assert partitioned.groupBy("twig").count().agg(F.max("count")).first()[0] < 7_000


@pytest.mark.parametrize("training", [b"abracadabra abra", bytes(range(256)) * 2, b""])
def test_probabilities_sum_to_one_in_every_context(training):
    grams, counts = np.unique(
        ppm.text_grams(pa.array([training]), 3)[0], return_counts=True
    )
    trie = [ppm.Level.of(grams, counts, order) for order in range(4)]
    for gram in ppm.text_grams(pa.array(["abrax cad"]), 3)[0]:
        continuations = (gram >> ppm.SYMBOL_BITS << ppm.SYMBOL_BITS) + np.arange(
            ppm.ALPHABET_SIZE
        )
        assert (
            10 ** ppm.log_probabilities(trie, continuations)
        ).sum() == pytest.approx(1)


def test_query_matches_reference_and_compresses_held_out_documents(spark, sample_study):
    docs = queries.read_documents(spark, sample_study).collect()
    is_held_out = {
        doc.doc_id: zlib.crc32(str(doc.doc_id).encode()) % 5 == 1 for doc in docs
    }
    train_texts = [doc.text for doc in docs if not is_held_out[doc.doc_id]]
    scorer = make_reference_scorer(train_texts, 4)
    baseline = make_baseline_scorer(train_texts)
    scores = queries.language_model_scores(spark, sample_study).collect()
    expected = [
        (doc.doc_id, is_held_out[doc.doc_id], *baseline(doc.text), scorer(doc.text))
        for doc in docs
    ]
    assert_close([row[:7] for row in scores], expected)
    assert np.median([row.bits_per_byte for row in scores if row.held_out]) < 3
