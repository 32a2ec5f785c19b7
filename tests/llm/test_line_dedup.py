"""Test that duplicate passages are removed at any offset and all other text is preserved."""

import random
import struct
from collections import Counter
from itertools import combinations_with_replacement, groupby

import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from actigrid.llm import line_dedup, queries
from actigrid.llm.line_dedup import deduplicate_chunks
from tests.helpers import collect_plan_metrics, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_canonical_rows,
    create_documents_df,
    sort_rows,
    prose,
    with_conflicting_columns,
    split_words,
)

SPARK_SEED = 42


def rolling_hash(lines):
    state = SPARK_SEED
    for line in lines:
        line_hash = struct.pack("<Q", xxhash.xxh64_intdigest(line.encode(), SPARK_SEED))
        state = xxhash.xxh64_intdigest(line_hash, state)
    return (state + 2**63) % 2**64


def find_long_spans(lines, endpoints):
    word_counts = [len(split_words(line)) for line in lines]
    pairs = combinations_with_replacement((i for i in endpoints if word_counts[i]), 2)
    return [
        (first, last)
        for first, last in pairs
        if sum(word_counts[first : last + 1]) > 50
    ]


def find_duplicate_passage_lines(texts):
    """Yield each text's line indices within previously seen long passages, without chunking."""
    seen = set()
    for lines in (text.split("\n") for text in texts):
        duplicate_indices = set()
        for first, last in find_long_spans(lines, range(len(lines))):
            if (passage := tuple(lines[first : last + 1])) in seen:
                duplicate_indices.update(range(first, last + 1))
            seen.add(passage)
        yield duplicate_indices


def find_chunk_spans(lines, line_counts):
    nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
    groups = groupby(nonblank_indices, lambda i: line_counts[lines[i]] > 1)
    for run in (list(group) for is_repeated, group in groups if is_repeated):
        run_lines = [lines[i] for i in run]
        hashes = [
            rolling_hash(run_lines[max(n - 1, 0) : n + 1]) for n in range(len(run))
        ]
        boundaries = [
            n + 1
            for n in range(1, len(run) - 2)
            if hashes[n - 1] > hashes[n] < hashes[n + 1]
        ]
        for start, end in zip([0, *boundaries], [*boundaries, len(run)]):
            if end - start > 1:
                yield run[start], run[end - 1]
        yield from find_long_spans(lines, run)


def reference_dedup_pass(rows):
    line_counts = Counter(line for _, text in rows for line in text.split("\n"))
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for first, last in sorted(set(find_chunk_spans(lines, line_counts))):
            if (chunk := tuple(lines[first : last + 1])) in seen:
                removed.update(range(first, last + 1))
            seen.add(chunk)
        retained_lines = (line for i, line in enumerate(lines) if i not in removed)
        yield doc_id, "\n".join(retained_lines), sorted(removed)


def run_line_dedup(spark, texts):
    result = deduplicate_chunks(create_documents_df(spark, texts))
    return [text for _, text in collect_sorted_rows(result, "doc_id", "text")]


def test_keeps_only_first_occurrence_of_passage_at_any_offset(spark):
    for passage in (prose("many lines", 200, 7), prose("one long line", 51, 51)):
        unique_parts = [
            (prose(f"head {n}", 6 * n, 6), prose(f"tail {n}", 12, 6))
            for n in range(1, 30)
        ]
        texts = [f"{head}\n{passage}\n{tail}" for head, tail in unique_parts]
        assert run_line_dedup(spark, texts) == [
            texts[0],
            *map("\n".join, unique_parts[1:]),
        ]


def test_removes_long_passage_next_to_footer_or_quoted_from_duplicated_document(spark):
    texts = ["own\nCommon footer."]
    for n in range(20):
        adjacent_passage, quoted_passage = (
            prose(f"{kind} {n}", 60 + n, 30 - n) for kind in ("beside", "held")
        )
        texts += [
            f"first {n}\n{adjacent_passage}\nend {n}",
            f"second {n}\n{adjacent_passage}\nCommon footer.",
        ]
        texts += [f"head {n}\n{quoted_passage}\ntail {n}"] * 2 + [
            f"quote {n}\n{quoted_passage}\nunquote {n}"
        ]
    deduplicated = run_line_dedup(spark, texts)
    assert deduplicated[1::5] == texts[1::5] and deduplicated[3::5] == texts[3::5]
    assert deduplicated[2::5] == [f"second {n}\nCommon footer." for n in range(20)]
    assert deduplicated[5::5] == [f"quote {n}\nunquote {n}" for n in range(20)]


def test_removes_every_line_of_long_duplicate_passages(spark):
    rng = random.Random(1)
    line_pool = [
        prose(n, rng.choice([0, 1, 2, 9, 25, 25, 50, 51]), 60) for n in range(120)
    ]
    texts = ["word\n" * 130, "\n".join(line_pool[:5] * 4)]
    for _ in range(80):
        starts = rng.sample(range(120), 3)
        lines = [line for i in starts for line in line_pool[i : i + rng.randint(1, 25)]]
        texts.append("\n".join(line or rng.choice(["", " ", "\n"]) for line in lines))
    result = deduplicate_chunks(create_documents_df(spark, texts))
    actual = collect_sorted_rows(result, "doc_id", "text", "removed_lines")
    for (_, _, removed), duplicate_indices in zip(
        actual, find_duplicate_passage_lines(texts), strict=True
    ):
        assert duplicate_indices <= set(removed)
    assert actual == list(reference_dedup_pass(list(enumerate(texts))))


def test_preserves_short_blank_and_reordered_lines(spark):
    fifty_word_line = prose("fifty", 50, 50)
    texts = [f"Yes.\n\n\nown {n}\n{fifty_word_line}\nmore {n}\n" for n in range(3)]
    texts += ["a\nb", "b\na", "a\nb "]
    assert run_line_dedup(spark, texts) == texts


def test_hash_collisions_do_not_cause_false_duplicates(spark, monkeypatch):
    monkeypatch.setattr(line_dedup.F, "xxhash64", lambda *_: lit(0).cast("long"))
    assert run_line_dedup(spark, ["a\nb", "c\nd", "a\nb"]) == ["a\nb", "c\nd", ""]


def test_overlapping_passages_match_reference_implementation(spark):
    rng = random.Random(0)
    line_choices = (
        ["", " ", f"line {n}", f"line {n}", prose(n, 60, 60)] for n in range(150)
    )
    line_pool = list(map(rng.choice, line_choices))
    rows = []
    for doc_id in range(60):
        starts = rng.sample(range(150), 3)
        parts = [
            [*line_pool[i : i + rng.randint(1, 15)], f"own {doc_id} {i}"]
            for i in starts
        ]
        rows.append((doc_id, "\n".join(line for part in parts for line in part)))
    result = deduplicate_chunks(create_documents_df(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "text", "removed_lines") == list(
        reference_dedup_pass(rows)
    )


def test_shuffles_text_once_regardless_of_selected_columns(spark, sample_study):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = queries.read_documents(session, sample_study)
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0]
    shuffle_sizes = collect_plan_metrics(
        deduplicate_chunks(docs).drop("n_chars"), "Exchange", "dataSize"
    )
    assert sum(size > n_bytes / 2 for size in shuffle_sizes) == 1


def test_handles_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[-1][1]
    rows = [*EDGE_CASE_ROWS, (30, f"New start\n{long_text}", "a")]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result = deduplicate_chunks(docs.withColumn("removed_lines", lit("replaced")))
    assert result.columns == [*docs.columns, "removed_lines"]
    expected_changes = {(None, prose("twice")): "", rows[-1][:2]: "New start"}
    expected = [
        (doc_id, expected_changes.get((doc_id, text), text)) for doc_id, text, _ in rows
    ]
    assert collect_canonical_rows(result, "doc_id", "text") == sort_rows(expected)


def test_query_matches_reference_implementation(spark, sample_study):
    rows = collect_sorted_rows(
        queries.read_documents(spark, sample_study), "doc_id", "text"
    )
    expected = [(*row, len(row[2])) for row in reference_dedup_pass(rows)]
    assert any(row[3] for row in expected)
    assert (
        collect_sorted_rows(queries.deduplicated_lines(spark, sample_study)) == expected
    )
