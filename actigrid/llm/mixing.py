"""Mix sources to target weights by Sainte-Laguë apportionment. Built-in SQL functions only.

1. Each source gets a target word count: its weighted share of the budget, capped by its size.
2. The budget is split into equal blocks, allocated to the highest quotients ``target / (2k + 1)``.
3. A source's blocks are distributed across shards in integer quotas that differ by at most one.
4. Its documents are concatenated in a seeded order into a circular sequence, and its blocks are
   read from a seeded starting block. Each additional pass repeats the source for another epoch.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from actigrid.llm.frames import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    count_words,
    nested_literal,
    pack_columns,
    index_range,
)
from actigrid.llm.queues import compute_queue_offsets
from actigrid.operators.ranking import with_row_ids, with_running_totals
from actigrid.sources.scratch import stage

_ADDED_COLUMNS = ("size", "source_size", "target", "taken", "spans")
_SMALLEST_SOURCE_BLOCKS = 500


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence that is
    cycled over the sources in code-point order, nulls last. The mix has ``budget`` times the
    corpus's word count, and includes no source more than ``max_epochs`` times. ``block_words``
    defaults to the largest size that gives the smallest target 500 blocks, so every source is
    within about 0.2% of its target.
    """

    weights: Mapping[str, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    shards: int = 1
    block_words: int | None = None
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.budget < 0:
            raise ValueError(
                "Weights must be given, and neither they nor the budget be negative"
            )
        if any(
            n is not None and n < 1
            for n in (self.max_epochs, self.shards, self.block_words)
        ):
            raise ValueError("max_epochs, shards and block_words must be positive")


def mix_sources(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``spans`` to every row.

    ``spans`` lists the sampled ranges, each as a ``shard``, a zero-based ``first_word`` and
    ``n_words``; ``taken`` is their total length. A document is split only at shard quota
    boundaries. ``size`` defaults to the word count of ``text``, but can be another measure, such as
    a token count.

    A null source is treated as a separate source. A null or empty text has size 0 and is never
    sampled. Null ids and duplicate rows are handled like any others; rows with the same id and size
    are adjacent in the sampling order. Input columns with the added names are replaced, and empty
    input returns an empty DataFrame.
    """
    size = count_words("text") if size is None else coalesce(size.cast("long"), lit(0))
    rows = docs.select(
        pack_columns(docs, _ADDED_COLUMNS),
        struct("source").alias("queue"),
        size.alias("amount"),
        "doc_id",
    )
    sort_key = xxhash64(lit(config.seed), "doc_id", "amount")
    queues = compute_queue_offsets(rows.withColumn("ticket", sort_key).drop("doc_id"))
    mixed = queues.rows.join(plan_sources(queues.totals, config), "queue")
    sampled_size = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span["n_words"]
    )
    return mixed.withColumn("spans", _compute_shard_spans(config)).select(
        "row.*",
        col("amount").alias("size"),
        col("total").alias("source_size"),
        "target",
        sampled_size.alias("taken"),
        "spans",
    )


def build_mixed_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row for each span from ``mix_sources``, with its ``text`` and ``shard``.

    An unsplit document keeps its exact text. Other columns pass through, except for ``shard``.
    """
    rows = docs.select(
        "doc_id", "source", pack_columns(docs, ("shard",)).alias("document")
    )
    mixed = mix_sources(rows, config, count_words("document.text"))
    spans = mixed.select("document", "size", inline("spans"))
    words = regexp_extract_all(
        "document.text",
        lit(f"{WHITESPACE_PATTERN}*+{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
        0,
    )
    span_text = array_join(F.slice(words, col("first_word") + 1, col("n_words")), "")
    text = when(col("n_words") == col("size"), col("document.text")).otherwise(
        span_text
    )
    sliced_docs = spans.withColumn("document", col("document").withField("text", text))
    return sliced_docs.select("document.*", "shard")


def plan_sources(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, ``blocks`` and ``block_words`` from its ``total``."""
    sources = stage(
        _with_targets(_with_weights(sizes, config.weights), config), "targets"
    )
    target = col("target")
    budget, min_target = sources.agg(
        F.sum(target), F.min(when(target > 0, target))
    ).first()
    block_words = config.block_words or max(
        1, int((min_target or 0) // _SMALLEST_SOURCE_BLOCKS)
    )
    max_blocks = _div(col("total") * config.max_epochs, lit(block_words))
    allocations = apportion(
        sources, "queue", target, max_blocks, round((budget or 0) / block_words)
    )
    cumulative_allocations = with_running_totals(
        allocations, ["queue"], {"dealt": col("seats")}
    )
    plan = cumulative_allocations.select(
        "queue",
        "total",
        "target",
        col("seats").alias("blocks"),
        lit(block_words).cast("long").alias("block_words"),
        # Continue the round-robin from where the previous source stopped to balance the shards.
        ((col("dealt") - col("seats")) % config.shards).alias("first_shard"),
    )
    return stage(plan, "plan")


def apportion(
    parties: DataFrame, key: str, votes: Column, limit: Column, seats: int
) -> DataFrame:
    """Add a ``seats`` column, allocating seats to the highest quotients ``votes / (2k + 1)``.

    No party exceeds its limit, and ties go to the lower key. Rounding ``votes / divisor`` gives the
    same allocation for some house size (total seat count), which is within half a seat per party of
    the intended size. Two divisors therefore bound each allocation to within a few seats, and only
    those seats are ranked.
    """
    n_parties, total_votes = parties.agg(count("*"), F.sum(votes)).first()

    def estimate_seats(house_size: float) -> Column:
        return least(
            floor(votes * (max(house_size, 0) / (total_votes or 1)) + 0.5), limit
        )

    def sum_column(column: Column) -> int:
        return parties.agg(F.sum(column)).first()[0] or 0

    seats, upper_bound = (
        min(seats, sum_column(when(votes > 0, limit))),
        seats + n_parties,
    )
    while (shortfall := seats - sum_column(estimate_seats(upper_bound))) > 0:
        upper_bound += max(shortfall, upper_bound - seats)
    min_seats = estimate_seats(seats - n_parties)
    candidates = parties.select(
        key,
        votes.alias("votes"),
        min_seats.alias("sure"),
        estimate_seats(upper_bound).alias("most"),
    )
    candidates = candidates.withColumn(
        "nth", explode(index_range(col("most") - col("sure")))
    )
    quotient = col("votes") / (2 * (col("sure") + col("nth")) + 1)
    ranked = with_row_ids(
        candidates.select(key, quotient.alias("quotient")), [desc("quotient"), key]
    )
    selected = ranked.filter(col("row_id") < seats - sum_column(min_seats))
    extra_seats = selected.groupBy(key).agg(count("*").alias("extra"))
    allocations = parties.join(extra_seats, key, "left")
    return allocations.withColumn("seats", min_seats + coalesce("extra", lit(0))).drop(
        "extra"
    )


def _with_weights(
    sizes: DataFrame, weights: Mapping[str, float] | Sequence[float]
) -> DataFrame:
    source = col("queue.source")
    if isinstance(weights, Mapping):
        weight = try_element_at(
            nested_literal(dict(weights), "map<string,double>"), source
        )
        return sizes.withColumn("weight", coalesce(weight, lit(0.0)))
    ranked = with_row_ids(sizes, [source.asc_nulls_last()])
    weight_index = (col("row_id") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", get(nested_literal(list(weights), "array<double>"), weight_index)
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap.

    Sources reach their caps in order of cap / weight. Assuming that all sources before a given one
    are capped gives a rate of words per unit weight for the rest; the true rate is the maximum.
    """
    cap = col("total") * config.max_epochs
    weight = col("weight")
    total_words, total_weight = sources.agg(F.sum("total"), F.sum(weight)).first()
    budget = config.budget * (total_words or 0)
    ordered = with_running_totals(
        sources.filter(weight > 0),
        [try_divide(cap, weight), "queue"],
        {"caps": cap, "weights": weight},
    )
    remaining_budget = lit(budget) - (col("caps") - cap)
    uncapped_weight = greatest(
        lit(total_weight or 0) - (col("weights") - weight), weight
    )
    rate = ordered.agg(F.max(remaining_budget / uncapped_weight)).first()[0] or 0.0
    return sources.select("queue", "total", least(weight * rate, cap).alias("target"))


def _compute_shard_spans(config: MixConfig) -> Column:
    """Intersect a document's word range in each epoch of its source with the shards' quotas."""
    size, source_size, block_words, n_blocks = map(
        col, ("amount", "total", "block_words", "blocks")
    )
    quota = _div(n_blocks, lit(config.shards))
    remainder = n_blocks % config.shards
    n_starts = greatest(_div(source_size, block_words), lit(1))
    start_offset = pmod(xxhash64(lit(config.seed), "queue"), n_starts) * block_words

    def get_shard_start(shard_index: Column) -> Column:
        return (shard_index * quota + least(shard_index, remainder)) * block_words

    def get_shard_index(word_offset: Column) -> Column:
        block_index = _div(word_offset, block_words)
        in_larger_shard = block_index < remainder * (quota + 1)
        return when(in_larger_shard, _div(block_index, quota + 1)).otherwise(
            _div(block_index - remainder, quota)
        )

    def build_epoch_spans(epoch: Column) -> Column:
        doc_start = col("ahead") + epoch * source_size - start_offset
        low = greatest(doc_start, lit(0))
        high = least(doc_start + size, n_blocks * block_words)

        def build_span(shard_index: Column) -> Column:
            span_start = greatest(low, get_shard_start(shard_index))
            return struct(
                ((col("first_shard") + shard_index) % config.shards)
                .cast("int")
                .alias("shard"),
                (span_start - doc_start).alias("first_word"),
                (least(high, get_shard_start(shard_index + 1)) - span_start).alias(
                    "n_words"
                ),
            )

        shard_indices = when(
            low < high, sequence(get_shard_index(low), get_shard_index(high - 1))
        )
        return transform(shard_indices.otherwise(array()), build_span)

    return flatten(
        transform(sequence(lit(0), lit(config.max_epochs)), build_epoch_spans)
    )


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
