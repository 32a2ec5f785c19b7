"""SimHash fingerprints (Charikar, 2002) and Hamming search with permuted block tables (Manku, Jain
and Das Sarma, 2007). Uses only built-in SQL functions.
"""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    bit_count,
    coalesce,
    col,
    count_if,
    explode,
    get,
    getbit,
    least,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    xxhash64,
)

from actigrid.llm.frames import WORD_PATTERN, nested_literal, coalesce_empty
from actigrid.sources.scratch import stage

BITS = 64
MAX_TABLES = 1024
# A radius of 6 covers almost all near duplicates, and keys of 4 out of 10 blocks rarely collide.
RADIUS, KEY_BLOCKS = 6, 4
_MAX_WEIGHT = 15


def fingerprint_documents(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the 64-bit ``fingerprint`` of ``text`` for each input row.

    Each bit is a weighted majority vote over the hashes of the distinct lowercased words. A word's
    weight is its length, capped at 15: long words tend to be rare and discriminative, and using
    length keeps a fingerprint independent of the rest of the corpus.

    Tied bits are 0, so a null text or one with no words has fingerprint 0. Texts are not truncated.
    Null ids and duplicate rows are preserved, and other columns are ignored. Empty input produces
    empty output.
    """
    text = coalesce_empty("text")
    words = array_distinct(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0))
    aliases = [f"kept_{i}" for i in range(len(keep))]
    tokenized = docs.select(
        *(col(name).alias(alias) for name, alias in zip(keep, aliases)),
        xxhash64(text).alias("text_hash"),
        words.alias("words"),
    )
    terms = tokenized.select(
        *aliases, "text_hash", posexplode_outer("words").alias("place", "word")
    )
    terms = terms.withColumns(
        {
            "hash": xxhash64("word"),
            "weight": least(length(coalesce_empty("word")), lit(_MAX_WEIGHT)).cast(
                "long"
            ),
        }
    )
    # Map-side partial aggregation sums the weights, so only one row per text is shuffled.
    bit_weights = [
        F.sum(getbit("hash", lit(bit)) * col("weight")) for bit in range(BITS)
    ]
    totals = terms.groupBy(*aliases, "text_hash").agg(
        array(*bit_weights).alias("ayes"),
        F.sum("weight").alias("votes"),
        count_if(coalesce("place", lit(0)) == 0).cast("int").alias("copies"),
    )
    fingerprint = aggregate(
        reverse("ayes"),
        lit(0).cast("long"),
        lambda acc, weight: shiftleft(acc, 1).bitwiseOR(
            (2 * weight > col("votes")).cast("long")
        ),
    )
    return totals.select(
        *(col(alias).alias(name) for name, alias in zip(keep, aliases)),
        explode(array_repeat(fingerprint, col("copies"))).alias("fingerprint"),
    )


def hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def search_fingerprints(
    queries: DataFrame,
    corpus: DataFrame,
    radius: int = RADIUS,
    key_blocks: int = KEY_BLOCKS,
) -> DataFrame:
    """Return all distinct (``query``, ``fingerprint``) pairs within Hamming distance ``radius``.

    Both inputs need a ``fingerprint`` column; join the result back to them to identify documents.
    Fingerprints are deduplicated, nulls never match, and ``distance`` 0 is included.

    The bits are split into ``radius + key_blocks`` blocks. Two fingerprints within the radius match
    on at least ``key_blocks`` of them, so one table per combination of blocks makes the search
    exact. More key blocks mean more tables but fewer false positives. A pair can match in several
    tables and is emitted only by the table keyed on its lowest matching blocks.
    """
    masks = table_masks(radius, key_blocks)
    skipped_masks = nested_literal(
        [~mask % (1 << (mask % 2**BITS).bit_length()) for mask in masks], "array<long>"
    )
    query = col("query")
    fingerprint = col("fingerprint")
    candidates = table_matches(queries, corpus, masks).withColumn(
        "skipped", get(skipped_masks, col("table"))
    )
    matches = candidates.withColumn(
        "distance", hamming_distance(query, fingerprint)
    ).filter(f"distance <= {radius}")
    for block_mask in table_masks(radius + key_blocks - 1, 1):
        block_differs = query.bitwiseXOR(fingerprint).bitwiseAND(block_mask) != 0
        matches = matches.filter(
            block_differs | (col("skipped").bitwiseAND(block_mask) == 0)
        )
    return matches.select(query, fingerprint, "distance")


def count_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    radius: int = RADIUS,
    key_blocks: int = KEY_BLOCKS,
) -> DataFrame:
    """Count corpus rows within ``radius`` of each distinct query ``fingerprint`` as ``n_found``.

    Duplicates are aggregated before the search. Null and unmatched queries are omitted.
    """
    counts = stage(corpus.groupBy("fingerprint").count(), "copies")
    matches = search_fingerprints(queries, counts, radius, key_blocks)
    by_query = matches.join(counts.hint("merge"), "fingerprint").groupBy("query")
    return by_query.agg(F.sum("count")).toDF("fingerprint", "n_found")


def table_matches(
    queries: DataFrame, corpus: DataFrame, masks: Sequence[int]
) -> DataFrame:
    """Return the distinct (``query``, ``fingerprint``) pairs that share a key in each ``table``.

    Both sides scale with the data, so neither is broadcast. A shuffle hash join builds on the
    queries, which are expected to be the smaller side, and streams the corpus without sorting it.
    """
    all_masks = nested_literal(list(masks), "array<long>")

    def build_entries(
        df: DataFrame, value_col: str, table_col: str
    ) -> tuple[DataFrame, Column]:
        distinct = df.select(col("fingerprint").alias(value_col)).dropna().distinct()
        table_ids = explode(sequence(lit(0), lit(len(masks) - 1))).alias(table_col)
        key = coalesce(
            col(value_col).bitwiseAND(get(all_masks, col(table_col))), lit(0)
        )
        return distinct.select(value_col, table_ids), key

    query_entries, query_key = build_entries(queries, "query", "table")
    corpus_entries, corpus_key = build_entries(corpus, "fingerprint", "filed_in")
    join_condition = (col("table") == col("filed_in")) & (query_key == corpus_key)
    return (
        query_entries.hint("shuffle_hash")
        .join(corpus_entries, join_condition)
        .drop("filed_in")
    )


def table_masks(radius: int, key_blocks: int) -> list[int]:
    """Return each table's key bitmask as a signed 64-bit integer."""
    n_blocks = radius + key_blocks
    if (
        radius < 0
        or key_blocks < 1
        or n_blocks > BITS
        or math.comb(n_blocks, radius) > MAX_TABLES
    ):
        raise ValueError(
            f"radius and key_blocks must make from 1 to {MAX_TABLES} tables"
        )
    boundaries = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [
        (1 << high) - (1 << low) for low, high in zip(boundaries, boundaries[1:])
    ]
    masks = map(sum, combinations(block_masks, key_blocks))
    return [mask - (mask >> BITS - 1 << BITS) for mask in masks]
