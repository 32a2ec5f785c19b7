"""Detect license notices with windowed MinHash LSH and exact containment. Built-in SQL only.

Texts and templates are tokenized into lowercase alphanumeric words, so layout, comment markers
and punctuation are ignored. Both are split into overlapping windows of shingles. A template is a
candidate for a text if any of their windows collide in an LSH band. The text's shingles are then
joined with the template's, and a running count gives the containment of every span, so the cost
is linear in the text length regardless of the license length. Both indexes scale only with the
templates and are broadcast, so no text is shuffled.
"""

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from actigrid.llm.frames import (
    document_key,
    nested_literal,
    literal_table,
    coalesce_empty,
    index_range,
)
from actigrid.llm.license_notices import LICENSE_TEMPLATES

SHINGLE_WORDS = 3
WINDOW = 4
STRIDE = 2
MAX_TEMPLATE_CHARS = 200_000
_MAX_TWO_ROW_BANDS = 24
_HASH_BITS = 31
_HASH_MASK = 2**_HASH_BITS - 1
_PAIR_KEY = ["key", "template"]
_SHINGLE_COLUMNS = [f"word_{i}" for i in range(SHINGLE_WORDS)]
_MATCHES_SCHEMA = "array<struct<license:string,containment:double,first_word:int>>"


@dataclass(frozen=True)
class Scan:
    """Scan settings. A passage matches if it contains ``percent`` of a template's distinct shingles.

    LSH bands are chosen so that a notice with that share of its shingles intact has a false
    negative probability of at most ``miss_chance``. A verbatim quotation of seven words is never
    missed.
    """

    percent: int = 80
    miss_chance: float = 1e-4

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.miss_chance < 1):
            raise ValueError(
                "percent must be from 1 to 100, and miss_chance between 0 and 1"
            )

    def least_similarity(self, n_shingles: int) -> float:
        """Return the Jaccard similarity that at least one window pair must reach in a match.

        Missing shingles split the template into runs, the longest of which is at least the mean
        length. Some text window contains that entire run, or ``WINDOW - STRIDE + 1`` of its shingles.
        """
        n_present = math.ceil(n_shingles * self.percent / 100)
        run_length = math.ceil(n_present / (n_shingles - n_present + 1))
        n_common = min(run_length, WINDOW - STRIDE + 1)
        return n_common / (WINDOW + min(n_shingles, WINDOW) - n_common)

    def banding(self, n_shingles: int) -> tuple[int, int]:
        """Return ``(rows per band, band count)``, using two rows unless that needs too many bands."""

        def count_bands(n_rows: int) -> int:
            collision_prob = self.least_similarity(n_shingles) ** n_rows
            return math.ceil(math.log(self.miss_chance) / math.log(1 - collision_prob))

        return (
            (2, count_bands(2))
            if count_bands(2) <= _MAX_TWO_ROW_BANDS
            else (1, count_bands(1))
        )

    def sure_windows(self, n_shingles: int) -> int:
        """Count the disjoint window pairs guaranteed to reach ``least_similarity`` in a match.

        Each pair is an independent trial for every band, so long templates need fewer bands.
        """
        n_missing = n_shingles * (100 - self.percent) // 100
        run_length = WINDOW - STRIDE + 1
        n_intact = n_shingles - (run_length - 1) - run_length * n_missing
        return max(n_intact // (2 * WINDOW), 1)


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    config: Scan = Scan(),
) -> DataFrame:
    """Return ``doc_id``, the best ``license``, its ``containment`` and ``matches`` per input row.

    Matches are ranked by number of shared shingles, then by containment. A full license text, even
    with the copyright holder filled in, therefore outranks a sentence shared with another license.
    A match contained in a better one is dropped, because license texts mention other licenses
    without declaring them.

    ``matches`` lists each detected license, best first with ties broken by name, along with its
    ``containment`` and the zero-based ``first_word`` of its earliest best match. Texts are never
    truncated. A null, empty or unlicensed text has no matches, a null license and containment 0.
    Rows with null ids and duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows.
    """
    tokenized = docs.select(
        document_key().alias("key"), "doc_id", _tokenize("text").alias("words")
    )
    templates, bands = _build_templates(docs.sparkSession, notices, config)
    candidates = _retrieve_candidates(
        tokenized.drop("doc_id"), templates, bands, config
    )
    verified = _drop_dominated_matches(
        _verify(
            _find_shingle_occurrences(tokenized, candidates, templates, config), config
        )
    )
    verified = verified.join(
        broadcast(templates.select("template", "license")), "template"
    )
    sort_keys = (-col("common")).alias("extent"), (-col("containment")).alias("rank")
    sortable_match = struct(*sort_keys, "license", "first_word")
    best_per_license = verified.groupBy("key", "license").agg(
        F.min(sortable_match).alias("best")
    )
    matches = transform(
        sort_array(collect_list("best")),
        lambda match: struct(match["license"], -match["rank"], match["first_word"]),
    )
    doc_matches = best_per_license.groupBy("key").agg(
        matches.cast(_MATCHES_SCHEMA).alias("matches")
    )
    best_match = get("matches", 0)
    return (
        tokenized.drop("words")
        .join(doc_matches, "key", "left")
        .select(
            "doc_id",
            best_match["license"].alias("license"),
            coalesce(best_match["containment"], lit(0.0)).alias("containment"),
            coalesce("matches", nested_literal([], _MATCHES_SCHEMA)).alias("matches"),
        )
    )


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(lower(coalesce_empty(text_col)), lit(r"[\p{L}\p{N}]+"), 0)


def _n_shingles(words_col: Column | str) -> Column:
    return F.size(words_col) - (SHINGLE_WORDS - 1)


def _shingles(words_col: str) -> Column:
    return transform(
        index_range(_n_shingles(words_col)),
        lambda pos: array_join(F.slice(words_col, pos + 1, SHINGLE_WORDS), " "),
    )


def _build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]], config: Scan
) -> tuple[DataFrame, list[dict]]:
    """Return the templates with their band ranges, and the hash parameters of all bands."""
    license_texts = [(name, text) for name, texts in notices.items() for text in texts]
    if not 0 < sum(len(text) for _, text in license_texts) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"One scan takes from 1 to {MAX_TEMPLATE_CHARS} characters of templates"
        )
    template_rows = (
        (template_id, *entry) for template_id, entry in enumerate(license_texts)
    )
    templates = literal_table(
        spark, template_rows, "template int, license string, text string"
    )
    templates = templates.select(
        "template", "license", _tokenize("text").alias("words")
    )
    distinct_count = F.size(array_distinct(_shingles("words")))
    shingle_counts = templates.select(
        "template", _n_shingles("words"), distinct_count
    ).collect()
    sizes = {template_id: size for template_id, size, _ in shingle_counts}
    if min(sizes.values()) < 1:
        raise ValueError(f"A template needs at least {SHINGLE_WORDS} words")

    lsh_params = {
        template_id: config.banding(size) for template_id, size in sizes.items()
    }
    band_counts = [
        max((n for r, n in lsh_params.values() if r == n_rows), default=0)
        for n_rows in (1, 2)
    ]
    random_bits = random.Random(0).getrandbits
    bands = [
        {
            "rows": n_rows,
            "a": random_bits(_HASH_BITS) | 1,
            "b": random_bits(_HASH_BITS) | 1,
        }
        for n_rows, count in zip((1, 2), band_counts)
        for _ in range(count)
    ]

    def get_template_params(
        template_id: int, n_shingles: int, n_distinct: int
    ) -> tuple[int, ...]:
        n_rows, n_bands = lsh_params[template_id]
        n_bands = math.ceil(n_bands / config.sure_windows(n_distinct))
        span_length = 2 * n_shingles - math.ceil(n_shingles * config.percent / 100)
        return (
            template_id,
            band_counts[0] * (n_rows - 1),
            n_bands,
            n_distinct,
            span_length,
        )

    schema = "template int, first_band int, n_bands int, size int, stretch int"
    template_params = literal_table(
        spark, (get_template_params(*row) for row in shingle_counts), schema
    )
    return templates.join(broadcast(template_params), "template"), bands


def _banded_windows(df: DataFrame, stride: int, bands: list[dict]) -> DataFrame:
    """Return one row per band and window of ``words``, with ``start``, ``band`` and ``minima``."""
    n_shingles = _n_shingles("words")
    limit = least(n_shingles, greatest(n_shingles - WINDOW + stride, lit(1)))
    windows = df.withColumn("start", explode(index_range(limit, stride)))
    # Windows that extend past the end repeat the last shingle, which does not affect the MinHash.
    positions = [
        least(col("start") + offset, n_shingles - 1) for offset in range(WINDOW)
    ]
    hashes = {
        f"hash_{i}": xxhash64(
            *(get("words", pos + offset) for offset in range(SHINGLE_WORDS))
        ).bitwiseAND(_HASH_MASK)
        for i, pos in enumerate(positions)
    }
    hash_params = nested_literal(bands, "array<struct<rows:int,a:long,b:long>>")
    banded = windows.withColumns(hashes).select(
        "*", posexplode(hash_params).alias("band", "of")
    )

    def minhash(coefficient: str) -> Column:
        permuted = (col(name) * col(f"of.{coefficient}") for name in hashes)
        return least(*(value.bitwiseAND(_HASH_MASK) for value in permuted))

    low_bits = when(col("of.rows") == 2, minhash("b")).otherwise(col("band"))
    # Make the join key non-nullable, or Spark evaluates it again to filter nulls before the join.
    band_key = coalesce(shiftleft(minhash("a"), _HASH_BITS) + low_bits, lit(0))
    return banded.select(*df.columns, "start", "band", band_key.alias("minima"))


def _retrieve_candidates(
    docs: DataFrame, templates: DataFrame, bands: list[dict], config: Scan
) -> DataFrame:
    """Return distinct colliding text-template pairs where the text is long enough to match."""
    in_band_range = (col("band") - col("first_band")).between(0, col("n_bands") - 1)
    template_bands = _banded_windows(templates, 1, bands).filter(in_band_range)
    lsh_index = template_bands.select("minima", "template", "size").distinct()
    hits = _banded_windows(docs, STRIDE, bands).join(broadcast(lsh_index), "minima")
    hits = hits.filter(
        100 * _n_shingles("words").cast("long") >= config.percent * col("size")
    )
    return hits.select(*_PAIR_KEY).distinct()


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per shingle, with position ``at`` and one column per word."""
    exploded = df.withColumn("at", explode(index_range(_n_shingles("words"))))
    word_cols = {
        name: get("words", col("at") + offset)
        for offset, name in enumerate(_SHINGLE_COLUMNS)
    }
    return exploded.withColumns(word_cols).drop("words")


def _find_shingle_occurrences(
    docs: DataFrame, candidates: DataFrame, templates: DataFrame, config: Scan
) -> DataFrame:
    """Locate candidate templates' shingles in each text, dropping pairs with too few occurrences."""
    shingles = _explode_shingles(templates).groupBy(
        "template", "size", "stretch", *_SHINGLE_COLUMNS
    )
    shingle_index = shingles.agg(F.min("at").alias("shingle"))
    return (
        _explode_shingles(docs)
        .join(broadcast(shingle_index), _SHINGLE_COLUMNS)
        .join(candidates.hint("shuffle_hash"), _PAIR_KEY, "left_semi")
        .withColumn("n_places", F.count("*").over(Window.partitionBy(*_PAIR_KEY)))
        .filter(100 * col("n_places") >= config.percent * col("size"))
        .select(*_PAIR_KEY, "size", "stretch", "shingle", "at")
    )


def _verify(occurrences: DataFrame, config: Scan) -> DataFrame:
    """Return spans that meet the containment threshold and would lose shingles by starting later.

    A span exceeds the template length only by the number of shingles allowed to be missing, so a
    short notice must be contiguous and scattered fragments do not add up to a match. As the span
    slides forward, an occurrence is counted from when it becomes the first of its shingle in the
    span until it leaves the span.
    """
    pos = col("at")
    n_common = col("common")
    last_word = col("last_word")
    prev_pos = lag(pos).over(Window.partitionBy(*_PAIR_KEY, "shingle").orderBy(pos))
    deltas = array(
        struct(col("counted_from").alias("first_word"), lit(1).alias("change")),
        struct(pos.alias("first_word"), lit(-1).alias("change")),
    )
    pair_window = Window.partitionBy(*_PAIR_KEY).orderBy("first_word", desc("change"))
    preceding = pair_window.rowsBetween(Window.unboundedPreceding, -1)
    is_superseded = (lead(pos).over(pair_window) <= last_word) & (
        lead(n_common).over(pair_window) >= n_common
    )
    return (
        occurrences.withColumn(
            "counted_from", greatest(prev_pos, pos - col("stretch")) + 1
        )
        .select(*_PAIR_KEY, "size", pos, inline(deltas))
        .withColumns(
            {
                "common": F.sum("change").over(preceding),
                "last_word": F.max(pos).over(preceding),
            }
        )
        .filter((col("change") < 0) & (100 * n_common >= config.percent * col("size")))
        .withColumn("goes_on", is_superseded)
        .filter("goes_on is not true")
        .select(
            *_PAIR_KEY,
            "first_word",
            last_word,
            n_common,
            (n_common / col("size")).alias("containment"),
        )
    )


def _drop_dominated_matches(matches: DataFrame) -> DataFrame:
    """Drop a match if the last-ending match that starts at or before it has a higher score."""
    score = struct("common", "containment")
    end_and_score = struct("last_word", score.alias("merit"))
    doc_window = Window.partitionBy("key").orderBy("first_word", end_and_score.desc())
    enclosing = F.max(end_and_score).over(
        doc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        matches.withColumn("outer", enclosing)
        .filter(col("outer.merit") <= score)
        .drop("outer")
    )
