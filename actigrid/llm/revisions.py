"""Compare documents with their revisions using SimHash. Uses only built-in SQL functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    lower,
    lpad,
    max_by,
    min_by,
    posexplode,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from actigrid.llm.frames import coalesce_empty
from actigrid.llm.simhash import (
    RADIUS,
    count_neighbours,
    fingerprint_documents,
    hamming_similarity,
)
from actigrid.sources.scratch import stage


def compare_revisions(
    docs: DataFrame, is_query: Column, radius: int = RADIUS
) -> DataFrame:
    """Return the original and edited fingerprints and similarity scores for each input row.

    Expects the columns ``doc_id, text, edited, next_id, next_text``. ``near_edited`` is the
    similarity between a text and its revision. As a baseline, ``near_next`` is its similarity to
    the row identified by ``next_id`` and ``next_text``, or null if there is no such row. Rows
    matching ``is_query``, a predicate on ``doc_id``, also get ``n_within_radius``, the number of
    other rows within Hamming distance ``radius``.

    Texts are not truncated, and nulls are treated as empty. Identical texts get identical
    fingerprints. Null ids and duplicate rows are preserved, and other columns are ignored. Empty
    input produces empty output.
    """
    fingerprints = stage(_fingerprint_revision_pairs(docs), "prints")
    counts = stage(
        count_neighbours(fingerprints.filter(is_query), fingerprints, radius), "counts"
    )
    next_lookup = fingerprints.selectExpr(
        "own as next", "fingerprint as following"
    ).distinct()
    fingerprint = col("fingerprint")
    return (
        fingerprints.join(stage(next_lookup, "others").hint("merge"), "next", "left")
        .join(counts.hint("merge"), "fingerprint", "left")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            _to_hex("fingerprint").alias("fingerprint"),
            _to_hex("edited").alias("edited_fingerprint"),
            hamming_similarity(fingerprint, col("edited")).alias("near_edited"),
            hamming_similarity(fingerprint, col("following")).alias("near_next"),
            when(is_query, col("n_found") - 1).alias("n_within_radius"),
        )
    )


def _fingerprint_revision_pairs(docs: DataFrame) -> DataFrame:
    def build_join_key(id_col: str, text_col: str) -> Column:
        return struct(
            col(id_col).alias("id"), xxhash64(coalesce_empty(text_col)).alias("content")
        )

    metadata = {
        "doc_id": col("doc_id"),
        "n_chars": length(coalesce_empty("text")).cast("long"),
        "edited_sha256": sha2(coalesce_empty("edited"), 256),
        "own": build_join_key("doc_id", "text"),
        "next": build_join_key("next_id", "next_text"),
    }
    exploded_texts = posexplode(array("text", "edited")).alias("version", "text")
    versions = docs.withColumns(metadata).select(*metadata, exploded_texts)
    fingerprints = fingerprint_documents(versions, [*metadata, "version"])
    paired = fingerprints.groupBy(*metadata).agg(
        min_by("fingerprint", "version").alias("fingerprint"),
        max_by("fingerprint", "version").alias("edited"),
        F.sum("version").alias("copies"),
    )
    return paired.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def _to_hex(col_name: str) -> Column:
    return lower(lpad(F.hex(col_name), 16, "0"))
