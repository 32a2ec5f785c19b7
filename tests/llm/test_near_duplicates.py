"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from actigrid.llm import near_duplicates, queries, superminhash, union_find
from actigrid.llm.near_duplicates import (
    NearDedupConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from actigrid.llm.union_find import LINKS_SCHEMA, find_roots
from actigrid.sources.readers import create_literal_table
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_canonical_rows,
    create_documents_df,
    apply_random_edits,
    lower_ascii,
    sort_rows,
    prose,
    with_conflicting_columns,
    split_words,
)


def make_shingles(text, width):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicate_groups(rows, width):
    shingle_sets = [make_shingles(row[1], width) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    min_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return sort_rows(
        (r[0], len(s), min_id, r[0] == min_id)
        for r, s, min_id in zip(rows, shingle_sets, min_ids)
    )


def test_signatures_match_reference_without_early_stopping():
    n_slots = 32
    shingle_sets = superminhash.build_shingle_sets(
        pa.array([prose(n, n) for n in (1, 2, 0, 9, 40, 300)]), 2
    )
    expected = np.full((6, n_slots), np.iinfo(np.uint64).max, np.uint64)
    draws = [
        superminhash.draw_slot_and_value(shingle_sets.hashes, rank, n_slots)
        for rank in range(n_slots)
    ]
    for shingle_idx, doc_idx in enumerate(shingle_sets.owners):
        order = list(range(n_slots))
        for rank, (swap_indices, values) in enumerate(draws):
            order[rank], order[swap_indices[shingle_idx]] = (
                order[swap_indices[shingle_idx]],
                order[rank],
            )
            expected[doc_idx, order[rank]] = min(
                expected[doc_idx, order[rank]], values[shingle_idx]
            )
    np.testing.assert_array_equal(
        superminhash.compute_signatures(shingle_sets, n_slots), expected
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    word_ranges = (range(0, 45), range(15, 60))
    texts = [
        " ".join(f"{pair}-{n}" for n in word_range)
        for pair in range(500)
        for word_range in word_ranges
    ]
    signatures = superminhash.compute_signatures(
        superminhash.build_shingle_sets(pa.array(texts), 1), 252
    )
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / 252


def test_groups_match_brute_force_on_chains_clusters_and_edge_cases(spark):
    chain = [prose("chain", 120)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    cluster = [
        apply_random_edits(prose("crowd", 120), seed, seed % 4) for seed in range(120)
    ]
    texts = [*chain, *cluster, *map(prose, range(20))]
    random.Random(0).shuffle(texts)
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 100))
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result = group_near_duplicates(docs, NearDedupConfig(tile_shingles=10_000))
    assert collect_canonical_rows(result) == brute_force_duplicate_groups(rows, 5)


def test_threshold_is_inclusive_and_exact(spark):
    def make_text(prefix, start, end):
        return " ".join(f"{prefix}{n}" for n in range(start, end))

    texts = [
        make_text("a", 0, 90),
        make_text("a", 10, 100),
        make_text("b", 0, 90),
        make_text("b", 10, 101),
    ]
    result = group_near_duplicates(
        create_documents_df(spark, texts), NearDedupConfig(shingle_words=1)
    )
    assert collect_sorted_rows(result, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    member_counts = []

    def verify_spy(members, *args, verify=near_duplicates._verify):
        member_counts.append(members.count())
        return verify(members, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    docs = create_documents_df(
        spark,
        [apply_random_edits(prose("crowd", 200), seed, 1) for seed in range(1_000)],
    )
    assert collect_sorted_rows(
        group_near_duplicates(docs).select("component_id").distinct()
    ) == [(0,)]
    assert member_counts[0] < 10 * 1_000 and member_counts[1] == 0


@pytest.fixture
def comparisons(spark, monkeypatch):
    """Return an accumulator that counts full shingle-set comparisons on the executors."""
    counter = spark.sparkContext.accumulator(0)

    def common_spy(shingles, candidates, buffer, common=near_duplicates._common):
        counter.add(len(candidates))
        return common(shingles, candidates, buffer)

    monkeypatch.setattr(near_duplicates, "_common", common_spy)
    return counter


def test_templated_documents_scale_linearly_without_missing_duplicates(
    spark, comparisons
):
    template = prose("template", 170)
    comparison_counts = []
    for size in (500, 2_000):
        pages = [f"{template} {prose(seed, 30)}" for seed in range(size)]
        copies = [f"{page} one more" for page in pages[:50]]
        result = group_near_duplicates(
            create_documents_df(spark, pages + copies), NearDedupConfig(shingle_words=2)
        )
        assert collect_sorted_rows(result, "doc_id", "component_id") == [
            (n, n % size) for n in range(size + 50)
        ]
        comparison_counts.append(comparisons.value - sum(comparison_counts))
    assert comparison_counts[1] < min(
        5 * comparison_counts[0], NearDedupConfig().bands * 2_000
    )


def test_prefix_filter_worst_case_compares_pairs_once_and_matches_brute_force(
    spark, comparisons
):
    rng = random.Random(0)
    word_lists = [rng.sample(range(100), rng.randint(78, 85)) for _ in range(300)]
    rows = [
        (doc_id, " ".join(map(str, words))) for doc_id, words in enumerate(word_lists)
    ]
    config = NearDedupConfig(shingle_words=1, tile_shingles=30_000)
    expected = brute_force_duplicate_groups(rows, 1)
    assert 10 < sum(not kept for *_, kept in expected) < 200
    assert (
        collect_canonical_rows(
            group_near_duplicates(create_documents_df(spark, rows), config)
        )
        == expected
    )
    assert comparisons.value <= 300 * 299 / 2 + config.bands * 300


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    duplicate_indices = {4, 7, 11}
    expected = [
        row for i, row in enumerate(EDGE_CASE_ROWS) if i not in duplicate_indices
    ]
    assert collect_canonical_rows(drop_near_duplicates(docs)) == collect_canonical_rows(
        with_conflicting_columns(create_documents_df(spark, expected))
    )


def test_union_find_resolves_long_shuffled_path(spark):
    path = random.Random(0).sample(range(600), 600)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (901, 900),
        (901, 900),
    ]
    roots = find_roots(create_literal_table(spark, edges, LINKS_SCHEMA))
    assert collect_sorted_rows(roots) == [
        *((node, 0) for node in range(1, 600)),
        (901, 900),
    ]


def test_union_find_converges_with_small_edge_buffer(spark, monkeypatch):
    monkeypatch.setattr(union_find, "HELD_LINKS", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    edges = [(9, parent) for parent in range(5)] + [(8, 7)]
    roots = find_roots(create_literal_table(session, edges, LINKS_SCHEMA))
    assert collect_sorted_rows(roots) == [
        *((node, 0) for node in range(1, 5)),
        (8, 7),
        (9, 0),
    ]


def test_query_matches_reference_sql(spark, sample_study):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_study}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.near_duplicate_groups(spark, sample_study), expected)


def test_config_validation():
    assert NearDedupConfig().miss_chance < 1e-5
    with pytest.raises(ValueError, match="at most 256 slots"):
        NearDedupConfig(bands=100)
