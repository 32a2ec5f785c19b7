"""Tests for SimHash fingerprints and Hamming search against pure-Python references."""

import hashlib
import random
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import pytest
import xxhash
from pyspark.sql.functions import col, lit, xxhash64

from actigrid.llm.queries import read_documents
from actigrid.llm.revisions import compare_revisions
from actigrid.llm.simhash import (
    KEY_BLOCKS,
    RADIUS,
    fingerprint_documents,
    search_fingerprints,
    table_masks,
    table_matches,
)
from actigrid.sources.readers import create_literal_table
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_canonical_rows,
    create_documents_df,
    apply_random_edits,
    sort_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_near_duplicates import make_shingles

SPARK_SEED = 42


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    bit_weights = [0] * 64
    for word in set(split_words((text or "").lower())):
        word_hash = xxhash.xxh64_intdigest(word.encode(), SPARK_SEED)
        for bit in range(64):
            bit_weights[bit] += min(len(word), 15) * (1 if word_hash >> bit & 1 else -1)
    return to_signed_int64(
        sum(1 << bit for bit, weight in enumerate(bit_weights) if weight > 0)
    )


def test_fingerprints_match_reference(spark):
    rows = [*EDGE_CASE_ROWS, (9, "tie two", "a")]
    result = fingerprint_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), ["doc_id", "hash"]
    )
    assert collect_canonical_rows(result) == sort_rows(
        (doc_id, "hash", reference_simhash(text)) for doc_id, text, _ in rows
    )


def test_hamming_distance_increases_with_edit_count(spark):
    text = prose(0, 600)
    texts = [
        text,
        apply_random_edits(text, 0, 2),
        apply_random_edits(text, 0, 150),
        prose(1, 600),
    ]
    original, *others = (
        fingerprint
        for _, fingerprint in collect_sorted_rows(
            fingerprint_documents(create_documents_df(spark, texts))
        )
    )
    minor_edit_dist, major_edit_dist, unrelated_dist = (
        distance(original, other) for other in others
    )
    assert minor_edit_dist <= 4 < major_edit_dist < unrelated_dist


@pytest.mark.parametrize(
    ("radius", "key_blocks"), [(0, 1), (3, 3), (7, 2), (RADIUS, KEY_BLOCKS)]
)
def test_search_returns_exactly_the_fingerprints_within_radius(
    spark, radius, key_blocks
):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0, 2**64 - 1]
    corpus = [
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
        for centre in centres * 25
    ]
    corpus_df = create_literal_table(
        spark, [(fingerprint,) for fingerprint in [*corpus, None]], "fingerprint long"
    )
    expected = {
        (a, b, distance(a, b))
        for a in corpus
        for b in corpus
        if distance(a, b) <= radius
    }
    assert collect_sorted_rows(
        search_fingerprints(corpus_df, corpus_df, radius, key_blocks)
    ) == sorted(expected)


def test_random_collision_rate_is_below_one_in_100_000(spark):
    queries, corpus = (
        spark.range(*id_range).select(xxhash64("id").alias("fingerprint"))
        for id_range in ((-5_000, 0), (0, 20_000))
    )
    n_collisions = table_matches(
        queries, corpus, table_masks(RADIUS, KEY_BLOCKS)
    ).count()
    assert 0 < n_collisions < 5_000 * 20_000 / 100_000


def test_default_radius_achieves_90_percent_near_duplicate_recall(spark, sample_study):
    docs = read_documents(spark, str(Path(sample_study).with_name("sf0.1")))
    texts_by_shingle = defaultdict(set)
    for text in {doc.text for doc in docs.collect()}:
        words = split_words(text.lower())
        for shingle_hash in sorted(map(hash, zip(*(words[i:] for i in range(5)))))[:10]:
            texts_by_shingle[shingle_hash].add(text)
    candidate_pairs = {
        pair
        for texts in texts_by_shingle.values()
        for pair in combinations(sorted(texts), 2)
    }
    shingles = {text: make_shingles(text, 5) for text in set().union(*candidate_pairs)}
    duplicate_pairs = [
        (a, b)
        for a, b in candidate_pairs
        if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])
    ]
    queries, corpus = (
        fingerprint_documents(create_documents_df(spark, texts))
        for texts in zip(*duplicate_pairs)
    )
    matches = set(
        collect_canonical_rows(
            search_fingerprints(queries, corpus), "query", "fingerprint"
        )
    )
    assert len(duplicate_pairs) > 40
    assert sum(
        (reference_simhash(a), reference_simhash(b)) in matches
        for a, b in duplicate_pairs
    ) >= 0.9 * len(duplicate_pairs)


def test_compare_revisions_matches_reference_on_edge_case_rows(spark):
    base_rows = [row[:2] for row in EDGE_CASE_ROWS] + [
        (10, apply_random_edits(prose("twice"), 0, 1))
    ]
    rows = [
        (*row, row[1] and row[1][::2], *base_rows[(row[0] or 0) % len(base_rows)])
        for row in base_rows
    ]
    fingerprints = {text: reference_simhash(text) for row in rows for text in row[1:3]}
    expected = [
        (
            doc_id,
            len(text or ""),
            hashlib.sha256((revised or "").encode()).hexdigest(),
            *(f"{fingerprints[version] % 2**64:016x}" for version in (text, revised)),
            *(
                1 - distance(fingerprints[text], fingerprints[version]) / 64
                for version in (revised, next_text)
            ),
            (
                sum(
                    distance(fingerprints[text], fingerprints[other]) <= RADIUS
                    for _, other in base_rows
                )
                - 1
                if doc_id in (0, 6)
                else None
            ),
        )
        for doc_id, text, revised, _, next_text in rows
    ]
    schema = "doc_id long, text string, edited string, next_id long, next_text string"
    docs = with_conflicting_columns(create_literal_table(spark, rows, schema))
    assert collect_canonical_rows(
        compare_revisions(docs, col("doc_id").isin(0, 6))
    ) == sort_rows(expected)
    assert compare_revisions(docs.limit(0), lit(True)).isEmpty()


def test_rejects_too_many_hash_tables():
    assert len(table_masks(3, 3)) == 20
    with pytest.raises(ValueError, match="tables"):
        table_masks(20, 10)


def test_empty_input_returns_no_rows(spark):
    fingerprints = fingerprint_documents(create_documents_df(spark, []))
    assert (
        fingerprints.collect()
        == search_fingerprints(fingerprints, fingerprints).collect()
        == []
    )
