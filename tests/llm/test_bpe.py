"""Test that BPE encoding matches tiktoken and that decoding restores the input."""

import hashlib
import heapq
import random
import unicodedata

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, explode, lit

from actigrid.llm import bpe, queries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_canonical_rows,
    create_documents_df,
    sort_rows,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

ALL_UNICODE_CHARS = "".join(
    chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return queries.read_vocabulary()


def make_reference_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_reference_encoder(ranks)


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks)


def test_rank_queue_matches_heapq_order():
    rng = random.Random(0)
    queue = bpe.RankQueue()
    heap = []
    sample_ranks = [
        0,
        63,
        64,
        4095,
        4096,
        bpe.MAX_RANKS - 1,
        *rng.sample(range(50_000), 30),
    ]

    def push():
        rank = rng.choice(sample_ranks)
        position = rng.randrange(100)
        queue.bucket(rank).append(position)
        heapq.heappush(heap, (rank, position))

    for _ in range(500):
        push()
    while min_entry := queue.lowest():
        assert (min_entry[0], min_entry[1].pop()) == heapq.heappop(heap)
        if rng.random() < 0.7:
            push()
    assert not heap and not any(queue.leaves) and not queue.buckets


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.text(st.characters(codec="utf-8") | st.sampled_from(" \n'sat")))
def test_encoding_matches_tiktoken(encoder, expected_ids, text):
    assert encoder.encode([text]) == [expected_ids(text)]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    expected = make_reference_encoder(BYTE_RANKS, kind)(ALL_UNICODE_CHARS)
    assert bpe.Encoder(BYTE_RANKS, kind).encode([ALL_UNICODE_CHARS]) == [expected]


def test_splitting_of_new_unicode_letters_and_digits_matches_tiktoken(
    encoder, expected_ids
):
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", ALL_UNICODE_CHARS)
    new_chars = [char for char in alphanumerics if unicodedata.category(char) == "Cn"]
    texts = [f"a{c}'s 1{c}2 é{c}!" for c in ["՘", *new_chars[::7]]]
    assert encoder.encode(texts) == list(map(expected_ids, texts))


def test_rejects_pattern_with_capturing_groups(spark):
    with pytest.raises(ValueError, match="capturing groups"):
        bpe.encode_documents(create_documents_df(spark, ["a"]), BYTE_RANKS, "(a)")


def test_pre_token_cache_eviction_does_not_change_output(
    encoder, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 1_000)
    for text in map(prose, range(5)):
        assert (
            encoder.encode([text]) == [expected_ids(text)] and len(encoder.known) < 100
        )


@pytest.mark.parametrize("seed", range(5))
def test_merge_can_enable_lower_rank_merge(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)
    )
    random_ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    text = " ".join("".join(rng.choices("ab", k=length)) for length in range(1, 200))
    assert bpe.Encoder(random_ranks).encode([text]) == [
        make_reference_encoder(random_ranks)(text)
    ]


def test_edge_case_rows_and_long_pre_tokens_round_trip(spark, ranks, expected_ids):
    letters = "".join(random.Random(0).choices("etaoinsh", k=30_000))
    extra_texts = ["a" * 30_000, letters, " " * 5_001 + "x", "<|endoftext|>"]
    rows = [*(row[:2] for row in EDGE_CASE_ROWS), *enumerate(extra_texts, 20)]
    docs = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "token_ids", lit(1)
    )
    result = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks)
    assert result.columns == [*docs.columns, "n_tokens", "decoded"]
    assert collect_canonical_rows(
        result, "doc_id", "token_ids", "n_tokens", "decoded"
    ) == sort_rows(
        (doc_id, ids := expected_ids(text), len(ids) // 4, (text or "").encode())
        for doc_id, text in rows
    )


def test_null_and_empty_ids_decode_to_empty_bytes(spark):
    ids = explode(array(lit(None), lit(b""), lit(b"a\0\0\0"), lit(b"a\0\0\0")))
    encoded = spark.range(1).select(ids.alias("token_ids"))
    assert (
        collect_canonical_rows(bpe.decode_documents(encoded, BYTE_RANKS), "decoded")
        == [(b"",)] * 2 + [(b"a",)] * 2
    )
    assert bpe.decode_documents(encoded.limit(0), BYTE_RANKS).isEmpty()


def test_rejects_unknown_ids_and_incomplete_vocabularies(spark):
    encoded = spark.range(1).select(lit(b"\x00\x01\x00\x00").alias("token_ids"))
    with pytest.raises(Exception, match="ids of this vocabulary"):
        bpe.decode_documents(encoded, BYTE_RANKS).collect()
    with pytest.raises(ValueError, match="each of the 256 bytes"):
        bpe.decode_documents(encoded, {b"a": 0})


def test_query_returns_digests_and_encodes_each_text_once(
    spark, sample_study, expected_ids
):
    def sha256_hex(data):
        return hashlib.sha256(data).hexdigest()

    result = queries.token_digests(spark, sample_study)
    assert get_executed_plan(result).count(
        "[encode("
    ) == 1 and "Exchange" not in get_executed_plan(result)
    assert collect_canonical_rows(result) == sort_rows(
        (
            doc.doc_id,
            len(ids := expected_ids(doc.text)) // 4,
            sha256_hex(ids),
            sha256_hex(doc.text.encode()),
        )
        for doc in queries.read_documents(spark, sample_study).collect()
    )
