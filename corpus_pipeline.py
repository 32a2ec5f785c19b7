"""Convert raw documents to token ids: filter, clean, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the columns of ``DOCUMENTS_SCHEMA``; extra input columns are dropped. Null ids,
languages and sources pass through, texts are read in full, and empty input produces empty output.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from actigrid.llm.bpe import decode_documents, encode_documents
from actigrid.llm.frames import WORD_PATTERN, coalesce_empty
from actigrid.llm.line_dedup import deduplicate_chunks
from actigrid.llm.mixing import build_mixed_documents
from actigrid.llm.near_duplicates import drop_near_duplicates
from actigrid.llm.quality import filter_by_quality
from actigrid.llm.queries import (
    DOCUMENTS_SCHEMA,
    MIX_CONFIG,
    read_documents,
    read_vocabulary,
)
from actigrid.sources.scratch import stage_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null, empty and very short texts.

    Duplicate rows and identical texts are kept or dropped together. A text that scores exactly on
    the decision boundary is kept.
    """
    return filter_by_quality(docs.select(*DOCUMENTS_SCHEMA.names))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in a document with a lower id, and drop documents left without words.

    Null and empty texts are kept. Duplicate rows produce identical results.
    """
    cleaned = deduplicate_chunks(docs.select(*DOCUMENTS_SCHEMA.names))
    return _recompute_n_chars(
        cleaned.filter((size("removed_lines") == 0) | col("text").rlike(WORD_PATTERN))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group of near-duplicates sharing 80% of their five-word shingles.

    Duplicate rows are kept once. Null and empty texts never match other documents and are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENTS_SCHEMA.names))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero, one or two times.

    Documents at either boundary of a source's quota are truncated. Texts without words are never
    sampled, null is treated as its own source, and duplicate rows count separately. Documents are
    ordered by a seeded hash of id and size, so only duplicates tie and results are deterministic.
    """
    return _recompute_n_chars(
        build_mixed_documents(
            docs.select(*DOCUMENTS_SCHEMA.names), replace(MIX_CONFIG, shards=1)
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``; a null text has no tokens.

    ``round_trip`` indicates whether decoding the ids reproduces the text byte for byte.
    Merges of equal rank are applied leftmost first, and duplicate rows get identical token ids.
    """
    ranks = read_vocabulary()
    decoded = decode_documents(
        encode_documents(docs.select(*DOCUMENTS_SCHEMA.names), ranks), ranks
    )
    round_trip = col("decoded") == coalesce_empty("text").cast("binary")
    return decoded.withColumn("round_trip", round_trip).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mix", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared scratch folder and released once the
    next stage has consumed it.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_documents(spark, sf_dir)
        *upstream, (name, transform) = stages
        return stage_result(
            spark, name, lambda: transform(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENTS_SCHEMA.names
    )
