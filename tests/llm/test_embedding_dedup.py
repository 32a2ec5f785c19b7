"""Test embedding deduplication against a brute-force pairwise comparison."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from actigrid.llm import embedding_dedup, queries
from actigrid.llm.embedding_dedup import (
    CosineDedupConfig,
    deduplicate_vectors,
    group_similar_vectors,
)
from actigrid.llm.link_recall import measure_recall
from actigrid.sources.readers import create_literal_table
from tests.llm.corpora import (
    collect_canonical_rows,
    sort_rows,
    with_conflicting_columns,
)


def create_embeddings_df(spark, rows):
    return create_literal_table(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )


def create_embeddings_df_from_arrays(spark, vectors, labels):
    return create_embeddings_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, angles):
    """Rotate each unit vector by the corresponding angle in a random direction."""
    directions = rng.normal(size=vectors.shape)
    directions = normalize_vectors(
        directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * np.cos(angles)[:, None] + directions * np.sin(angles)[:, None]


def brute_force_deduplicate(vectors, labels):
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots, prev_roots = np.arange(len(vectors)), None
    while not np.array_equal(roots, prev_roots):
        roots, prev_roots = np.where(adjacency, roots, len(vectors)).min(axis=1), roots
    nodes = zip(adjacency.sum(axis=1).tolist(), roots.tolist())
    return sort_rows(
        (n, n_links - 1, root, n == root) for n, (n_links, root) in enumerate(nodes)
    )


@pytest.mark.parametrize("width", [3, 16])
def test_full_overlap_finds_every_link_once_across_cells_and_tiles(spark, width):
    rng = np.random.default_rng(width)
    base_vectors = normalize_vectors(rng.normal(size=(200, width)))
    cluster = rotate_vectors(rng, base_vectors[[0] * 400], rng.exponential(0.1, 400))
    neighbors = rotate_vectors(rng, base_vectors, rng.uniform(0.15, 0.25, 200))
    vectors = np.concatenate(
        [base_vectors, cluster, 3 * neighbors, cluster[:50], cluster[:50]]
    )
    labels = rng.choice([0, 0, 0, 1], len(vectors))
    config = CosineDedupConfig(overlap=1, tile_values=40 * width)
    result = group_similar_vectors(
        create_embeddings_df_from_arrays(spark, vectors, labels), config
    )
    assert collect_canonical_rows(result) == brute_force_deduplicate(vectors, labels)


def test_default_config_has_high_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(3_000, 64)))
    angles = math.acos(0.98) + np.repeat([-1e-9, 1e-9], [2_500, 500])
    vectors = np.concatenate([base_vectors, rotate_vectors(rng, base_vectors, angles)])
    duplicates = group_similar_vectors(
        create_embeddings_df_from_arrays(spark, vectors, np.zeros(6_000, int))
    ).filter("not kept")
    links = set(collect_canonical_rows(duplicates, "component_id", "vec_id", "n_links"))
    assert links <= {(n, n + 3_000, 1) for n in range(2_500)}
    assert len(links) / 2_500 >= 0.99


def test_counts_links_in_dense_cluster_without_comparing_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    n_comparisons = spark.sparkContext.accumulator(0)
    base_vectors = normalize_vectors(rng.normal(size=(1_000, 32)))
    vectors = np.concatenate(
        [
            rotate_vectors(rng, base_vectors[[0] * 3_000], np.full(3_000, 0.07)),
            base_vectors,
        ]
    )

    def count_and_compare(batch, threshold, compare=embedding_dedup._compare):
        n_comparisons.add(
            math.prod(sum(batch[side].to_pylist()) for side in ("left", "right"))
        )
        return compare(batch, threshold)

    monkeypatch.setattr(embedding_dedup, "_compare", count_and_compare)
    labels = np.zeros(len(vectors), int)
    result = group_similar_vectors(
        create_embeddings_df_from_arrays(spark, vectors, labels)
    )
    assert collect_canonical_rows(result) == brute_force_deduplicate(vectors, labels)
    assert 0 < n_comparisons.value < 3_000**2 / 10


def test_handles_edge_case_rows(spark):
    axis = [1.0, 0.0, 0.0, 0.0]
    at_threshold = [49.0, 9.0, 3.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    cases = [
        (1, axis, 0, 4, 1),
        (1, axis, 0, 4, 1),
        (None, [1e300, -0.0, 0.0, 0.0], 0, 4, 1),
        (3, [2.0**-1070, 0.0, 0.0, 0.0], 0, 4, 1),
        (4, [1.0, 0.0, 0.0, -0.01], 0, 4, 1),
        (5, axis, 1, 1, 5),
        (6, at_threshold, 1, 1, 5),
        (7, axis, None, 0, 7),
        (8, axis, None, 0, 8),
        (None, axis, 2, 0, None),
        (9, axis[:3], 0, 0, 9),
        (10, [0.0] * 20_000 + [1.0], 0, 1, 10),
        (11, [0.0] * 20_000 + [2.0], 0, 1, 10),
        *((n, vector, 0, 0, n) for n, vector in enumerate(invalid_vectors, 20)),
    ]
    df = with_conflicting_columns(
        create_embeddings_df(spark, [case[:3] for case in cases])
    )
    expected = [(n, n_links, root, n == root) for n, _, _, n_links, root in cases]
    assert collect_canonical_rows(group_similar_vectors(df)) == sort_rows(expected)
    deduplicated = deduplicate_vectors(df)
    assert deduplicated.columns == df.columns
    assert collect_canonical_rows(deduplicated, "vec_id") == sort_rows(
        {(root,) for *_, root in cases}
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(create_embeddings_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_study, tmp_path):
    embeddings = queries.read_embeddings(spark, sample_study)
    perturb_expr = (
        "transform(embedding, (x, at) -> float(x + if(at = 0, vec_id % 5 / 10, 0)))"
    )
    copies = embeddings.selectExpr("-1 - vec_id", perturb_expr, "label").filter(
        "vec_id % 5 != 2"
    )
    embeddings.union(copies).write.parquet(str(tmp_path / "embeddings.parquet"))
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/*/*.parquet").create_view("embeddings")
        expected = connection.sql(queries.CLOSE_VECTOR_GROUPS_SQL).fetchall()
    assert sum(not kept for *_, kept in expected) > 100
    assert collect_canonical_rows(
        queries.close_vector_groups(spark, str(tmp_path))
    ) == sort_rows(expected)


def test_recall_reflects_links_missed_without_cell_overlap(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.normal(size=(600, 16)))
    vectors = np.concatenate(
        [
            base_vectors,
            rotate_vectors(rng, base_vectors, np.full(600, 0.19)),
            base_vectors[:90],
        ]
    )
    labels = np.arange(len(vectors)) % 2
    df = create_embeddings_df_from_arrays(spark, vectors, labels)
    config = CosineDedupConfig(overlap=0, tile_values=16 * 100)
    groups = group_similar_vectors(df, config)
    metrics = measure_recall(df, groups, col("vec_id") % 3 == 0, config).first()
    n_found, n_true = (
        sum(n_links for vec_id, n_links, *_ in result if vec_id % 3 == 0)
        for result in (
            collect_canonical_rows(groups),
            brute_force_deduplicate(vectors, labels),
        )
    )
    assert n_found < n_true and metrics == (430, n_found, n_true, n_found / n_true)


def test_recall_handles_edge_case_rows_and_empty_input(spark):
    invalid = [(2, None, 0), (3, [], 0), (4, [0.0, 0.0], 0), (5, [math.nan, 1.0], 0)]
    isolated = [(6, [1.0, 2.0], None), (7, [1.0, 2.0], 1), (8, [1.0, 2.0, 0.0], 0)]
    linked = [(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (None, [1e300, 2e300], 0)]
    df = with_conflicting_columns(
        create_embeddings_df(spark, invalid + isolated + linked)
    )
    groups = group_similar_vectors(df)
    sample_all = lit(True)
    assert measure_recall(df, groups, sample_all).first() == (10, 6, 6, 1)
    assert measure_recall(df.limit(0), groups.limit(0), sample_all).first() == (
        0,
        0,
        0,
        1,
    )
