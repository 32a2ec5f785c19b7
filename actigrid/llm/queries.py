"""Queries that run the corpus operators on a folder of Parquet tables with production settings."""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from actigrid.llm import bpe
from actigrid.llm.embedding_dedup import group_similar_vectors
from actigrid.llm.extraction import extract_main_text, fit_token_weights
from actigrid.llm.frames import count_words, nested_literal, coalesce_empty
from actigrid.llm.importance import rank_by_importance
from actigrid.llm.licenses import scan_licenses
from actigrid.llm.line_dedup import deduplicate_chunks
from actigrid.llm.lm_scoring import score_documents
from actigrid.llm.mixing import MixConfig, mix_sources
from actigrid.llm.near_duplicates import NearDedupConfig, group_near_duplicates
from actigrid.llm.page_layouts import generate_labelled_pages
from actigrid.llm.quality import assess_quality
from actigrid.llm.sharding import HashRing, assign_shards
from actigrid.llm.whitening import fit_whitening, whiten
from actigrid.sources.readers import read_parquet
from actigrid.sources.scratch import scratch_scope, stage

DOCUMENTS_SCHEMA = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("source", StringType()),
        StructField("n_chars", LongType()),
    ]
)
PAGES_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("url", StringType()),
        StructField("html", StringType()),
    ]
)
N_SHARDS = 24
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2, shards=N_SHARDS)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
NEAR_DUPLICATE_GROUPS_SQL = (
    files(__package__) / "sql/near_duplicate_groups.sql"
).read_text()
CLOSE_VECTOR_GROUPS_SQL = (
    files(__package__) / "sql/close_vector_groups.sql"
).read_text()


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, f"{folder}/documents.parquet", DOCUMENTS_SCHEMA)


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read embeddings, preserving the stored vector precision and label type."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return embeddings.select(col("vec_id").cast("long"), "embedding", "label")


def read_vocabulary(tokenizer_folder: str | None = None) -> dict[bytes, int]:
    """Read the multilingual BPE ranks from ``tokenizer_folder`` (default: ``$TOKENIZER_DIR``)."""
    folder = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Name the folder that holds {VOCABULARY_FILE}, or set TOKENIZER_DIR"
        )
    return bpe.read_ranks(Path(folder, VOCABULARY_FILE))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by word bigrams and flag the one to keep in each group."""
    return group_near_duplicates(
        read_documents(spark, folder), NearDedupConfig(shingle_words=2)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Assign word spans from each document to shards of the training mix."""
    docs = read_documents(spark, folder)
    sizes = stage(
        docs.select("doc_id", "source", count_words("text").alias("size")), "sizes"
    )
    mixed = mix_sources(sizes, MIX_CONFIG, col("size"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "spans"
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main text, using weights trained on synthetic page layouts."""
    pages = read_parquet(spark, f"{folder}/pages.parquet", PAGES_SCHEMA)
    with scratch_scope():
        weights = fit_token_weights(generate_labelled_pages(pages))
    texts = extract_main_text(pages, weights)
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    ranks = read_vocabulary(tokenizer_folder)
    encoded = bpe.encode_documents(
        read_documents(spark, folder).select("doc_id", "text"), ranks
    )
    return bpe.decode_documents(encoded.drop("text"), ranks).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under language models trained on 80% of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_documents(spark, folder), held_out)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document passes the quality filter and which rules it fails."""
    return assess_quality(read_documents(spark, folder), keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
        "objections",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages across the corpus and report the lines removed from each document."""
    cleaned = deduplicate_chunks(read_documents(spark, folder).select("doc_id", "text"))
    return cleaned.withColumn("n_removed_lines", size("removed_lines").cast("long"))


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with its size and checksum for the shard index.

    The balancing policy, ``law``, is ``rows``: shard row counts differ by at most one. Assignments
    therefore depend on the other rows, so ``grown_shard``, the shard in a larger ring, cannot be
    guaranteed and is null.
    """
    text = coalesce_empty("text")
    entries = read_documents(spark, folder).select(
        "doc_id",
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    assignments = assign_shards(
        stage(entries, "entries"), HashRing(N_SHARDS), tie_break=entries.columns[1:]
    )
    return assignments.select(
        *entries.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def close_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag the one to keep in each group."""
    return group_similar_vectors(read_embeddings(spark, folder))


def importance_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Weight documents by similarity to the benchmark and rank a 5% importance sample."""
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    ranked = rank_by_importance(read_documents(spark, folder), target, keep=["doc_id"])
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def whitened_embeddings(
    spark: SparkSession, folder: str, n_components: int = 4
) -> DataFrame:
    """Project each embedding onto the top whitened components and include fit diagnostics.

    At roughly ten million vectors or more, ``deviation`` overflows a long and becomes null;
    ``wide_deviation`` still holds the value.
    """
    embeddings = read_embeddings(spark, folder)
    model = fit_whitening(embeddings, n_components)
    values = posexplode("whitened").alias("place", "whitened")
    return (
        whiten(embeddings, model)
        .select("vec_id", "deviation", values)
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.n).cast("long").alias("n"),
            col("deviation").try_cast("long").alias("deviation"),
            "whitened",
            get(
                nested_literal(model.explained.tolist(), "array<double>"), "place"
            ).alias("explained"),
            lit(model.identity_error).alias("identity_error"),
            col("deviation").alias("wide_deviation"),
        )
    )
