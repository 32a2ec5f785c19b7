"""Deduplicate passages using content-defined chunking of lines. Built-in SQL only.

A line that is unique in the corpus cannot be part of a duplicate passage, so only the *runs* of
recurring lines between unique lines are chunked. A rolling hash is computed over each run's line
hashes, and a chunk ends at every local minimum. A boundary therefore depends only on the four
surrounding lines, and the interior of a passage is chunked identically wherever it occurs. Minima
are never adjacent, so chunks have at least two lines, and three on average.

The ends of a run are also boundaries, so copies with different recurring neighbours are chunked
differently at their edges. To handle this, long passages are also matched by hashing overlapping
line spans, independently of boundaries, and added as chunks in both the original and the copy.

Hashes only generate candidates; duplicates are confirmed by grouping on the exact chunk bytes.
The texts are shuffled once, and chunk extraction and removal both reuse that shuffle.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from actigrid.llm.frames import (
    WORD_PATTERN,
    count_words,
    document_key,
    bind_once,
    pack_columns,
    index_range,
    join_aggregate,
)
from actigrid.sources.scratch import stage, stage_result

_ADDED_COLUMNS = ("removed_lines",)
_WINDOW = 2
_PIECE_LINES = 16


def deduplicate_chunks(docs: DataFrame, word_threshold: int = 50) -> DataFrame:
    """Keep the first occurrence of each chunk, by ``doc_id`` and line, and remove the others.

    Returns every row with ``text`` deduplicated and zero-based line numbers in ``removed_lines``.
    A passage of whole lines with more than ``word_threshold`` words is always removed if it occurs
    earlier, regardless of context. A single line is removed on its own only if it exceeds that
    threshold, as an unwrapped paragraph might. Lines are split on line feeds. Blank lines do not
    affect boundaries and are removed only inside a chunk. At least one copy of every line that
    contains a word is kept.

    Null and empty texts are unchanged, texts are never truncated, and a full duplicate of another
    text becomes empty. Null ids sort last, and equal ids are ordered by content. Rows with the same
    id and text are treated as one document and get the same result. Other columns pass through,
    except an existing ``removed_lines``. Empty input returns no rows.
    """
    keyed_docs = docs.select(
        pack_columns(docs, _ADDED_COLUMNS), document_key().alias("key")
    )
    repeats = stage_result(
        docs.sparkSession, "repeats", lambda: _find_repeats(keyed_docs, word_threshold)
    )
    chunks = _extract_candidate_chunks(
        _prevent_column_pruning(keyed_docs.join(repeats, "key"))
    )
    annotated = _prevent_column_pruning(
        keyed_docs.join(_find_duplicate_chunks(chunks), "key", "left")
    )
    removed_lines = col("removed_lines")
    text = col("row.text")
    retained_lines = bind_once(
        _split_lines(text),
        lambda lines: transform(
            array_except(index_range(size(lines)), removed_lines),
            lambda pos: get(lines, pos),
        ),
    )
    text = when(removed_lines.isNull(), text).otherwise(
        array_join(retained_lines, "\n")
    )
    deduplicated = annotated.withColumn("row", col("row").withField("text", text))
    return deduplicated.select(
        "row.*", coalesce(removed_lines, array()).alias("removed_lines")
    )


def _prevent_column_pruning(df: DataFrame) -> DataFrame:
    """Prevent pruning of ``row`` fields. Joins reuse a shuffle only if they read the same fields."""
    return df.withColumn("row", bind_once(col("row"), lambda row: row))


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def _corpus_position() -> Column:
    is_null_id = col("doc_id").isNull().alias("nameless")
    return struct(is_null_id, "doc_id", "key", "first", "last").alias("place")


def _find_repeats(docs: DataFrame, word_threshold: int) -> DataFrame:
    """Return each text's ``recurring`` lines and its long candidate duplicate ``passages``."""
    recurring = stage_result(
        docs.sparkSession, "recurring", lambda: _find_recurring_lines(docs)
    )
    passages = _find_shared_passages(
        stage(_hash_long_spans(recurring, word_threshold), "spans")
    )
    joined = recurring.join(passages, "key", "left")
    return joined.select(
        "key", "recurring", coalesce("passages", array()).alias("passages")
    )


def _find_recurring_lines(docs: DataFrame) -> DataFrame:
    """Return each text's ``recurring`` lines in order.

    Each entry has its ``rank`` among non-blank lines, its line number ``at``, its ``hash``, its
    number of ``words``, and ``gap``, a hash of the preceding blank lines.
    """

    def build_line_structs(lines: Column, nonblank_positions: Column) -> Column:
        def build_line_struct(pos: Column, rank: Column) -> Column:
            gap_start = coalesce(get(nonblank_positions, rank - 1) + 1, pos)
            gap_hash = xxhash64(F.slice(lines, gap_start + 1, pos - gap_start))
            return struct(
                pos.alias("at"), get(lines, pos).alias("text"), gap_hash.alias("gap")
            )

        return transform(nonblank_positions, build_line_struct)

    def get_nonblank_lines(lines: Column) -> Column:
        nonblank_positions = F.filter(
            index_range(size(lines)), lambda pos: get(lines, pos).rlike(WORD_PATTERN)
        )
        return bind_once(
            nonblank_positions, lambda positions: build_line_structs(lines, positions)
        )

    exploded = posexplode(
        bind_once(_split_lines("row.text"), get_nonblank_lines)
    ).alias("rank", "line")
    lines = docs.select("key", "row.doc_id", exploded).select(
        "key", "doc_id", "rank", "line.*"
    )
    lines = lines.withColumns({"hash": xxhash64("text"), "words": count_words("text")})
    lines = stage(lines.drop("text"), "lines")
    duplicate_hashes = (
        lines.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    recurring = sort_array(collect_set(struct("rank", "at", "hash", "words", "gap")))
    lines_by_doc = join_aggregate(lines, duplicate_hashes, "hash").groupBy(
        "key", "doc_id"
    )
    return lines_by_doc.agg(recurring.alias("recurring"))


def _hash_long_spans(recurring: DataFrame, word_threshold: int) -> DataFrame:
    """Return ``hash`` and ``place`` of the shortest long spans starting and ending at each line.

    A span is long if it exceeds ``word_threshold`` words. The spans inside a long passage cover it
    completely; starting spans alone would miss short trailing lines. A long line is also paired
    with the previous line if blank lines separate them.
    """
    lines = recurring.select(
        "key", "doc_id", posexplode("recurring").alias("index", "line")
    )
    run_id = col("line.rank") - col("index")
    lines = lines.select("key", "doc_id", "line.*", run_id.alias("run"))
    run_window = Window.partitionBy("key", "run")
    n_words = col("words")
    lines = lines.withColumn("through", F.sum(n_words).over(run_window.orderBy("rank")))
    lines = lines.withColumn("before", col("through") - n_words)

    def aggregate_span(frame: WindowSpec) -> Column:
        hashes, gaps = (collect_list(name).over(frame) for name in ("hash", "gap"))
        return struct(
            F.min("at").over(frame).alias("first"),
            F.max("at").over(frame).alias("last"),
            F.sum(n_words).over(frame).alias("words"),
            xxhash64(hashes, F.slice(gaps, 2, word_threshold + 1)).alias("hash"),
        )

    starting_span = aggregate_span(
        run_window.orderBy("before").rangeBetween(0, word_threshold)
    )
    ending_span = aggregate_span(
        run_window.orderBy("through").rangeBetween(-word_threshold, 0)
    )
    pair_span = aggregate_span(run_window.orderBy("through").rowsBetween(-1, 0))
    lines = lines.withColumns(
        {"starting": starting_span, "ending": ending_span, "pair": pair_span}
    )
    has_gap = col("pair.last") - col("pair.first") > 1
    # An ending span that needs its last line to exceed the threshold duplicates the starting span
    # of its first line, so skip it.
    long_spans = array(
        when(col("starting.words") > word_threshold, col("starting")),
        when(col("ending.words") - n_words > word_threshold, col("ending")),
        when(has_gap & (n_words > word_threshold), col("pair")),
    )
    return lines.select("key", "doc_id", inline(array_compact(long_spans))).select(
        "hash", _corpus_position()
    )


def _find_shared_passages(spans: DataFrame) -> DataFrame:
    """Merge duplicate spans into ``passages``, emitted for both the copy and the first occurrence.

    Overlapping spans copied from the same source range are merged to avoid comparing their bytes
    once per line. Merging is limited to fixed-size blocks of the source, which bounds the data
    extracted from a text regardless of how many others quote it.
    """
    origins = spans.groupBy("hash").agg(
        F.min("place").alias("origin"), count("*").alias("n")
    )
    occurrences = join_aggregate(spans, origins.filter(col("n") > 1).drop("n"), "hash")
    duplicates = occurrences.filter(col("place") > col("origin")).select(
        "place.key",
        "place.first",
        "place.last",
        col("origin.key").alias("holder"),
        (col("origin.first") - col("place.first")).alias("shift"),
        floor(col("origin.first") / _PIECE_LINES).alias("piece"),
    )
    first = col("first")
    last = col("last")
    shift = col("shift")
    group_cols = ["key", "holder", "shift", "piece"]
    span_window = Window.partitionBy(*group_cols).orderBy(first, last)
    prev_max_end = F.max(last).over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    duplicates = duplicates.withColumn("apart", first > prev_max_end + 1)
    duplicates = duplicates.withColumn("passage", count_if("apart").over(span_window))
    bounds = F.min(first).alias("first"), F.max(last).alias("last")
    copy_and_origin = array(
        struct("key", _span(first, last).alias("span")),
        struct(
            col("holder").alias("key"), _span(first + shift, last + shift).alias("span")
        ),
    )
    merged = (
        duplicates.groupBy(*group_cols, "passage")
        .agg(*bounds)
        .select(inline(copy_and_origin))
    )
    return merged.groupBy("key").agg(collect_set("span").alias("passages"))


def _chunk_spans(recurring: Column) -> Column:
    """Return the ``first`` and ``last`` line numbers of each multi-line chunk."""

    def in_same_run(index: Column, offset: int) -> Column:
        rank, other_rank = (get(recurring, i)["rank"] for i in (index, index + offset))
        return other_rank.eqNullSafe(rank + offset)

    def rolling_hash(index: Column) -> Column:
        line_hashes = (
            when(in_same_run(index, offset), get(recurring, index + offset)["hash"])
            for offset in range(1 - _WINDOW, 1)
        )
        return xxhash64(*line_hashes)

    def find_chunk_ends(rolling_hashes: Column) -> Column:
        def is_chunk_end(index: Column) -> Column:
            prev_hash, curr_hash, next_hash = (
                get(rolling_hashes, index + offset) for offset in (-1, 0, 1)
            )
            is_interior = in_same_run(index, -1) & in_same_run(index, 2)
            return ~in_same_run(index, 1) | (
                is_interior & (curr_hash < prev_hash) & (curr_hash < next_hash)
            )

        return F.filter(indices, is_chunk_end)

    def build_spans(chunk_ends: Column) -> Column:
        def build_span(last: Column, chunk_index: Column) -> Column:
            first = coalesce(get(chunk_ends, chunk_index - 1) + 1, lit(0))
            return _span(get(recurring, first)["at"], get(recurring, last)["at"])

        return F.filter(
            transform(chunk_ends, build_span), lambda s: s["last"] > s["first"]
        )

    indices = index_range(size(recurring))
    return bind_once(
        bind_once(transform(indices, rolling_hash), find_chunk_ends), build_spans
    )


def _span(first: Column, last: Column) -> Column:
    return struct(first.alias("first"), last.alias("last"))


def _extract_candidate_chunks(docs: DataFrame) -> DataFrame:
    """Return each candidate ``chunk`` with its corpus position, ``place``."""
    recurring = col("recurring")

    def extract_chunks(lines: Column) -> Column:
        def with_text(span: Column) -> Column:
            span_lines = F.slice(
                lines, span["first"] + 1, span["last"] - span["first"] + 1
            )
            return span.withField("chunk", array_join(span_lines, "\n"))

        return transform(array_union(_chunk_spans(recurring), "passages"), with_text)

    chunks = docs.select(
        "key", "row.doc_id", inline(bind_once(_split_lines("row.text"), extract_chunks))
    )
    return chunks.select("chunk", _corpus_position())


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return each text's ``removed_lines``: the lines of chunks that occur earlier in the corpus.

    Every task emits a row for a very common chunk, so a salted two-stage aggregation limits skew.
    """
    n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = spark_partition_id() % math.isqrt(n_partitions)
    partials = chunks.withColumn("team", salt).groupBy("chunk", "team")
    partials = partials.agg(F.min("place").alias("origin"), count("*").alias("n"))
    origins = partials.groupBy("chunk").agg(
        F.min("origin").alias("origin"), F.sum("n").alias("n")
    )
    # A second join key makes both sides read directly from a shuffle, so Spark can split the skewed
    # partition of a hot chunk.
    join_inputs = (chunks, origins.filter(col("n") > 1))
    chunks, repeated = (
        df.withColumn("size", octet_length("chunk")) for df in join_inputs
    )
    occurrences = chunks.join(repeated, ["size", "chunk"])
    duplicates = occurrences.filter(col("place") > col("origin")).select("place.*")
    lines = duplicates.select("key", explode(sequence("first", "last")).alias("at"))
    return lines.groupBy("key").agg(
        sort_array(collect_set("at")).alias("removed_lines")
    )
