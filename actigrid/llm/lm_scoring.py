"""Score documents with a byte-level PPM model that is trained on the corpus itself.

The model grows with the corpus, so it is never broadcast, pruned or collected in one place:

1. Documents are hash-partitioned into *blocks*, and each block counts its n-grams and words.
2. The counts are summed. The context trie is partitioned by the last two bytes of a context
   (``branch``), and large branches are split into subpartitions (``twig``). Each task computes the
   n-gram probabilities of one subpartition at a time.
3. Each block is joined with only the n-gram and word values it needs, and is scored locally.

A word unigram model is trained in the same pass as a baseline for the byte model.
"""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from actigrid.llm import batches, ppm
from actigrid.sources.scratch import stage, stage_result

# End-of-text token for the unigram model. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""
_PSEUDO_COUNT = 0.5
_ROW_OVERHEAD_BYTES = 64
_COUNTS_SCHEMA = "block int, gram long, word string, count long"
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
    "score double, n_bytes long"
)


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 4,
    block_bytes: int = 16 << 20,
    twig_grams: int = 1 << 16,
) -> DataFrame:
    """Train on all rows that are not ``held_out``, and return one row of scores per input row.

    Each text is scored in full, as its words with A-Z lower-cased, joined by spaces, plus an end
    marker. ``score`` is its log10 probability under PPM with contexts of up to ``order`` bytes, and
    ``bits_per_byte`` the code length per symbol. ``base_score`` is its log10 probability under a
    unigram model with add-half smoothing. ``n_tokens`` counts words and the end marker, ``n_known``
    counts those seen in training, and ``train_tokens`` is the total number of training tokens.

    A null or empty text is just an end marker. Rows with a null id and duplicate rows are trained
    on and scored like any other; a null ``held_out`` is false. Without training rows all symbols
    are equally likely. Rows are not ranked, so identical texts get identical scores. Other columns
    are ignored, and empty input returns an empty DataFrame.

    ``block_bytes`` and ``twig_grams`` control how much of the corpus and of the model a task holds
    in memory at once. They do not affect the results.
    """
    if not 2 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be from 2 to {ppm.MAX_ORDER}")
    if min(block_bytes, twig_grams) < 1:
        raise ValueError("Blocks and twigs need positive sizes")
    spark = docs.sparkSession
    batches.limit_batch_size(spark)
    rows = docs.select(
        col("doc_id").cast("long"),
        (lit(False) if held_out is None else held_out.eqNullSafe(True)).alias(
            "held_out"
        ),
        batches.sanitize_text("text").alias("text"),
    )
    n_bytes = (
        rows.agg(F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    n_blocks = max(
        math.ceil(n_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    rows = rows.withColumn("block", pmod(F.hash("doc_id", "text"), lit(n_blocks)))
    train_tokens = vocab_size = 0

    def build_block_lookups() -> DataFrame:
        nonlocal train_tokens, vocab_size
        block_counts = stage(
            _count_grams_and_words(rows.repartitionById(n_blocks, "block"), order),
            "tallies",
        )
        counts = stage(
            block_counts.groupBy("gram", "word").agg(F.sum("count").alias("count")),
            "counts",
        )
        words = counts.filter(col("word").isNotNull() & (col("count") > 0))
        train_tokens, vocab_size = (
            words.agg(F.sum("count"), count("*")).na.fill(0).first()
        )
        words = words.select("word", col("count").cast("double").alias("value"))
        grams = counts.filter(col("gram").isNotNull())
        grams = stage(_compute_gram_log_probs(grams, order, twig_grams), "grams")
        gram_lookups = block_counts.select("block", "gram").join(grams, "gram")
        word_lookups = block_counts.select("block", "word").join(words, "word")
        return gram_lookups.unionByName(word_lookups, allowMissingColumns=True)

    def score_blocks() -> DataFrame:
        lookups = stage_result(spark, "answers", build_block_lookups)
        blocks = rows.unionByName(lookups, allowMissingColumns=True)
        blocks = blocks.repartitionById(n_blocks, "block").drop("block")
        smoothed_total = train_tokens + _PSEUDO_COUNT * (vocab_size + 1)
        return _score_blocks(
            blocks.sortWithinPartitions(col("text").isNotNull()), order, smoothed_total
        )

    scores = stage_result(spark, "scores", score_blocks)
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-col("score") * math.log2(10) / col("n_bytes")).alias("bits_per_byte"),
    )


def _tokenize(texts: pa.Array) -> tuple[batches.TokenizedTexts, pa.Array]:
    """Return words plus end tokens for the unigram model, and normalized texts for PPM."""
    words = batches.split_words(pc.ascii_lower(texts))
    offsets = np.concatenate([[0], np.cumsum(words.counts)])
    word_lists = pa.LargeListArray.from_arrays(
        offsets, words.vocabulary.take(words.codes)
    )
    tokens = batches.TokenizedTexts(
        pa.concat_arrays([words.vocabulary, pa.array([_END_TOKEN], texts.type)]),
        np.append(words.codes, np.full(len(texts), len(words.vocabulary))),
        np.append(words.owners, np.arange(len(texts))),
        words.counts + 1,
    )
    return tokens, pc.binary_join(word_lists, pa.scalar(" ", texts.type))


def _count_grams_and_words(blocks: DataFrame, order: int) -> DataFrame:
    """Return each block's distinct n-grams and words, with their counts in its training rows."""

    def count_chunk(texts: pa.Array, weight: int) -> tuple[pa.Table, pa.Table]:
        tokens, normalized = _tokenize(texts)
        grams, gram_counts = np.unique(
            ppm.text_grams(normalized, order)[0], return_counts=True
        )
        return (
            pa.table({"gram": grams, "count": gram_counts * weight}),
            pa.table(
                {"word": tokens.vocabulary, "count": np.bincount(tokens.codes) * weight}
            ),
        )

    def merge_counts(tables: list[pa.Table], key: str) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(key, use_threads=False)
        return groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    def count_partition(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, words = [], []
        for batch in stream:
            for mask, weight in (
                (batch["held_out"], 0),
                (pc.invert(batch["held_out"]), 1),
            ):
                texts = batch["text"].filter(mask)
                for chunk in batches.iter_chunk_slices(texts):
                    chunk_grams, chunk_words = count_chunk(texts[chunk], weight)
                    grams.append(chunk_grams)
                    words.append(chunk_words)
            grams = [merge_counts(grams, "gram")]
            words = [merge_counts(words, "word")]
        if grams:
            counts = pa.concat_tables(grams + words, promote_options="default")
            counts = counts.append_column(
                "block", pa.repeat(batch["block"][0], len(counts))
            )
            yield from counts.select(["block", "gram", "word", "count"]).to_batches(
                1 << 16
            )

    return blocks.mapInArrow(count_partition, _COUNTS_SCHEMA)


def _compute_gram_log_probs(
    counts: DataFrame, order: int, twig_grams: int
) -> DataFrame:
    """Compute the log10 probability of every n-gram.

    Every branch needs orders 0 and 1 of the trie, so they are collected (at most 257**2 edges).
    """
    bigrams = counts.groupBy(col("gram").bitwiseAND(ppm.suffix_mask(1))).agg(
        F.sum("count")
    )
    bigram_counts = np.array(bigrams.collect(), np.int64).reshape(-1, 2).T
    shared_levels = [ppm.Level.of(*bigram_counts, depth) for depth in (0, 1)]

    def compute_log_probs(partition: pa.Table) -> pa.Table:
        grams, gram_counts, depths = (
            partition[name].to_numpy() for name in ("gram", "count", "depth")
        )
        is_full_order = depths == order
        trie = list(shared_levels)
        for depth in range(2, order + 1):
            edge_mask = is_full_order if is_full_order.all() else depths == depth
            trie.append(ppm.Level.of(grams[edge_mask], gram_counts[edge_mask], depth))
        return pa.table(
            {
                "gram": grams[is_full_order],
                "value": ppm.log_probabilities(trie, grams[is_full_order]),
            }
        )

    partitions = _partition_contexts(counts, order, twig_grams).groupBy(
        "branch", "twig"
    )
    return partitions.applyInArrow(compute_log_probs, "gram long, value double")


def _partition_contexts(counts: DataFrame, order: int, twig_grams: int) -> DataFrame:
    """Hash each ``branch``'s longest contexts into subpartitions of about ``twig_grams`` n-grams.

    An unsplit branch can aggregate its shorter contexts locally. Subpartitions of a split branch
    share them, so each gets a copy of those it escapes (backs off) to, as rows of lower ``depth``.
    Each context has at most 257 edges.
    """
    context = shiftright("gram", ppm.SYMBOL_BITS)
    grams = counts.select(
        context.bitwiseAND(ppm.suffix_mask(1)).alias("branch"), "gram", "count"
    )
    branch_sizes = grams.groupBy("branch").agg(
        ceil(count("*") / twig_grams).alias("n_twigs")
    )
    # Safe to broadcast: there are at most 257**2 branches.
    large_branches = broadcast(stage(branch_sizes.filter(col("n_twigs") > 1), "large"))
    subpartition_id = pmod(xxhash64(context), coalesce("n_twigs", lit(1))).alias("twig")
    full_order_grams = grams.join(large_branches, "branch", "left").select(
        *grams.columns, subpartition_id
    )

    depths = explode(lit(list(range(2, order))).cast("array<int>")).alias("depth")
    masks = array(*(lit(ppm.suffix_mask(depth)).cast("long") for depth in range(order)))
    lower_order_grams = (
        grams.join(large_branches, "branch")
        .select(*grams.columns, subpartition_id, depths)
        .withColumn("gram", col("gram").bitwiseAND(get(masks, col("depth"))))
        .withColumn("context", context)
    )
    edges = lower_order_grams.groupBy("depth", "context", "gram").agg(
        F.sum("count").alias("count")
    )
    required_contexts = lower_order_grams.select(
        "branch", "twig", "depth", "context"
    ).distinct()
    shared_edges = required_contexts.join(edges, ["depth", "context"]).drop("context")
    return full_order_grams.withColumn("depth", lit(order)).unionByName(shared_edges)


def _score_blocks(blocks: DataFrame, order: int, smoothed_total: float) -> DataFrame:
    """Score one block per partition. Its n-gram and word lookup rows must precede its texts."""

    def look_up(lookup_table: pa.Table, key_column: str, keys: pa.Array) -> np.ndarray:
        return (
            lookup_table["value"]
            .take(pc.index_in(keys, lookup_table[key_column]))
            .fill_null(0)
            .to_numpy()
        )

    def score_texts(gram_log_probs: pa.Table, texts: pa.Array) -> np.ndarray:
        grams, starts = ppm.text_grams(texts, order)
        return np.add.reduceat(look_up(gram_log_probs, "gram", pa.array(grams)), starts)

    def score_partition(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_batches = []
        for batch in stream:
            lookup_batches.append(batch.select(["gram", "word", "value"]))
            if batch["text"].null_count < len(batch):
                break
        else:
            return
        lookup_table = pa.Table.from_batches(lookup_batches)
        gram_log_probs = (
            lookup_table.select(["gram", "value"]).drop_null().combine_chunks()
        )
        word_counts = (
            lookup_table.select(["word", "value"]).drop_null().combine_chunks()
        )
        for docs in chain([batch.filter(batch["text"].is_valid())], stream):
            tokens, normalized = _tokenize(docs["text"])
            counts = look_up(word_counts, "word", tokens.vocabulary)
            chunk_scores = [
                score_texts(gram_log_probs, normalized[chunk])
                for chunk in batches.iter_chunk_slices(normalized)
            ]
            scores = {
                "doc_id": docs["doc_id"],
                "held_out": docs["held_out"],
                "n_tokens": tokens.counts,
                "n_known": tokens.total(counts > 0).astype(np.int64),
                "base_score": tokens.total(
                    np.log10((counts + _PSEUDO_COUNT) / smoothed_total)
                ),
                "score": np.concatenate(chunk_scores),
                "n_bytes": pc.binary_length(normalized).to_numpy().astype(np.int64) + 1,
            }
            yield pa.RecordBatch.from_pydict(scores)

    return blocks.mapInArrow(score_partition, _SCORES_SCHEMA)
