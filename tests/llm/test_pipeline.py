"""Tests that pipeline stages are applied in sequence and every job handles empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from actigrid.llm import bpe, queries
from actigrid.sources.files import list_names
from actigrid.sources.readers import create_literal_table
from actigrid.sources.scratch import get_checkpoint_folder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    with_conflicting_columns,
    split_words,
)

STAGES = dict(corpus_pipeline.STAGES)
JOBS = [
    queries.near_duplicate_groups,
    queries.source_mix,
    queries.license_matches,
    queries.page_texts,
    queries.token_digests,
    queries.language_model_scores,
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.shard_assignments,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in (
        ("documents", queries.DOCUMENTS_SCHEMA),
        ("pages", queries.PAGES_SCHEMA),
    ):
        create_literal_table(spark, [], schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 7),
        ("line_dedup", 13),
        ("near_dedup", 11),
        ("bpe_encoding", 14),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, n_rows):
    result = STAGES[name](
        spark, with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)), ""
    )
    assert len(result.collect()) == n_rows
    assert (
        name == "bpe_encoding" or result.dtypes == create_documents_df(spark, []).dtypes
    )


def test_mix_upsamples_edge_case_word_count_by_50_percent(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    rows = corpus_pipeline.mix(spark, docs, "").collect()
    n_input_words = sum(len(split_words(text)) for _, text, _ in EDGE_CASE_ROWS)
    assert sum(len(split_words(row.text)) for row in rows) == pytest.approx(
        1.5 * n_input_words, abs=1
    )
    assert all(row.n_chars == len(row.text) for row in rows)


def test_encoded_output_reflects_every_stage(spark, tmp_path):
    clean_texts = [prose(n, 100) for n in range(30)]
    passage = prose("passage", 60)
    low_quality, rewrapped = (
        prose("junk").replace(" ", " ### "),
        clean_texts[0].replace("\n", " ") + " More.",
    )
    texts = [*clean_texts, low_quality, "Too short.", rewrapped, clean_texts[1]]
    texts[2:4] = [f"{clean_texts[2]}\n{passage}", f"{passage}\n{clean_texts[3]}"]
    rows = [(n, text, "ab"[n % 2]) for n, text in enumerate(texts)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    existing_checkpoints = set(list_names(spark, get_checkpoint_folder(spark)))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        len(set(list_names(spark, get_checkpoint_folder(spark))) - existing_checkpoints)
        == 1
    )
    result = bpe.decode_documents(encoded, queries.read_vocabulary()).collect()

    expected = [*texts[:3], *clean_texts[3:]]
    assert {row.doc_id for row in result} == set(range(30))
    words_per_source = Counter()
    for row in result:
        assert row.round_trip and row.decoded.decode() in expected[row.doc_id]
        words_per_source[row.source] += len(row.decoded.split())
    assert words_per_source == pytest.approx(
        {"a": 2 * 1_560, "b": 1.5 * 3_060 - 2 * 1_560}, abs=3
    )
