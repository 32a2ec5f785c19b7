"""Extract the main text of web pages as a maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, and a linear scan finds the span with the highest
sum. A word's score is its probability of being main text. The tags between two blocks are scored by
the log probability that the main text continues across them. Both probabilities are learned from
labelled pages by logistic regression on features (traits) such as enclosing elements, the words in
their class names, and link density.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from actigrid.llm import batches
from actigrid.llm.frames import distinct_sample
from actigrid.llm.token_traits import Page
from actigrid.sources.scratch import scratch_scope, stage

# Tag penalty, in words, per unit of negative log probability that the main text continues.
TAG_COST = 3.0
# Blocks in the best span below this fraction of its mean probability are dropped as insets.
INSET_RATIO = 0.2
# A page has no main text if the mean probability of its best span is below this threshold.
MIN_PROBABILITY = 0.05
_MIN_PAGES = 3
_PAGES_PER_TASK = 250
_L2_PENALTY = 0.02
_EXAMPLE_SCHEMA = pa.schema(
    {
        "page": pa.int64(),
        "of": pa.string(),
        "traits": pa.list_(pa.string()),
        "is_main": pa.bool_(),
    }
)


@dataclass(frozen=True)
class TokenWeights:
    """Per-feature coefficients for the log odds that words and tags belong to the main text."""

    words: Mapping[str, float] = field(default_factory=dict)
    tags: Mapping[str, float] = field(default_factory=dict)

    def knows(self, feature: str) -> bool:
        return feature in self.words or feature in self.tags


@scratch_scope()
def fit_token_weights(labelled_df: DataFrame, max_pages: int = 2000) -> TokenWeights:
    """Fit weights on pages' ``html`` and their main ``text``, which has one block per line.

    At most ``max_pages`` distinct pages are sampled deterministically by hash. Spark counts each
    feature combination, and the regression is fitted on those counts. Nulls are treated as empty,
    and empty input gives a model that always predicts 0.5. Use ``generate_labelled_pages`` to build
    training data from any crawl.
    """

    def build_examples(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            if rows := [
                row
                for page in batch.to_pylist()
                for row in _iter_training_examples(**page)
            ]:
                yield pa.record_batch(list(zip(*rows)), schema=_EXAMPLE_SCHEMA)

    batches.limit_batch_size(labelled_df.sparkSession)
    pages = labelled_df.select(
        *(batches.sanitize_text(name).alias(name) for name in ("html", "text"))
    )
    sample = distinct_sample(pages, max_pages).withColumn("page", xxhash64("html"))
    sample = sample.repartition(math.ceil(max_pages / _PAGES_PER_TASK))
    examples = stage(
        sample.mapInArrow(build_examples, from_arrow_schema(_EXAMPLE_SCHEMA)), "tokens"
    )
    pages_by_feature = (
        examples.select("page", explode("traits").alias("trait"))
        .distinct()
        .groupBy("trait")
    )
    frequent_features = (
        pages_by_feature.count()
        .where(col("count") >= _MIN_PAGES)
        .toArrow()["trait"]
        .sort()
    )
    patterns = examples.groupBy(
        "of", array_join(sort_array("traits"), "\n").alias("traits")
    )
    counts = patterns.agg(
        count("*").alias("n"), count_if("is_main").alias("n_main")
    ).toArrow()
    counts_by_type = (
        counts.filter(pc.field("of") == token_type) for token_type in ("word", "tag")
    )
    return TokenWeights(
        *(
            _fit_logistic_regression(table.sort_by("traits"), frequent_features)
            for table in counts_by_type
        )
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add ``text``: the blocks in the highest-scoring span of the full ``html``, joined by spaces.

    Character references are decoded and whitespace is collapsed. Low-scoring insets within the
    span, such as an advert between two paragraphs, are dropped. Ties go to the first span. Null,
    empty and textless pages yield an empty string; malformed and very long pages are parsed in
    linear time. All rows and columns are preserved, including nulls and duplicates, but an existing
    ``text`` column is overwritten. Empty input gives empty output.
    """

    @arrow_udf("string")
    def extract(batch_iter: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batch_iter:
            yield pa.array(
                [extract_page_text(page, weights) for page in batch.to_pylist()],
                batch.type,
            )

    batches.limit_batch_size(pages.sparkSession)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every use of the text.
    return pages.withColumn(
        "text", extract.asNondeterministic()(batches.sanitize_text("html"))
    )


def extract_page_text(html: str, weights: TokenWeights) -> str:
    page = Page(html, weights.knows)
    probs = [
        _predict_probability(weights.words, features) for features in page.word_traits()
    ]
    # Pre-aggregate word scores per block so that a span never splits a block.
    scores = [0.0] * (2 * len(probs))
    scores[0::2] = (prob * block.n_words for prob, block in zip(probs, page.blocks))
    scores[1:-1:2] = (
        TAG_COST * math.log(_predict_probability(weights.tags, features))
        for features in page.tag_traits()
    )
    start, end = find_max_subarray(scores)

    span = slice(start // 2, (end + 1) // 2)
    mean_prob = sum(scores[start:end:2]) / max(
        sum(block.n_words for block in page.blocks[span]), 1
    )
    threshold = INSET_RATIO * mean_prob if mean_prob >= MIN_PROBABILITY else math.inf
    scored_blocks = zip(page.blocks[span], probs[span])
    return " ".join(block.text for block, prob in scored_blocks if prob >= threshold)


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum slice, or ``(0, 0)`` if no sum is positive."""
    best_sum = 0.0
    best_bounds = (0, 0)
    running_sum = 0.0
    start = 0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, i
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            best_bounds = (start, i + 1)
    return best_bounds


def _predict_probability(
    weights: Mapping[str, float], features: Iterable[str]
) -> float:
    log_odds = math.fsum(filter(None, map(weights.get, features)))
    return 1 / (1 + math.exp(min(-log_odds, 50)))


def _iter_training_examples(
    page: int, html: str, text: str
) -> Iterator[tuple[int, str, list[str], bool]]:
    """Yield a word example per block, and tag examples within and at both ends of the main text."""
    parsed_page = Page(html)
    main_lines = set(text.split("\n"))
    labels = [block.text in main_lines for block in parsed_page.blocks]
    main_indices = [i for i, is_main in enumerate(labels) if is_main]
    for features, is_main in zip(parsed_page.word_traits(), labels):
        yield page, "word", features, is_main
    for i, features in enumerate(parsed_page.tag_traits()):
        if main_indices and main_indices[0] - 1 <= i <= main_indices[-1]:
            yield page, "tag", features, main_indices[0] <= i < main_indices[-1]


def _fit_logistic_regression(
    pattern_counts: pa.Table, features: pa.Array, n_steps: int = 14
) -> dict[str, float]:
    """Fit an L2-regularized logistic regression using Newton's method."""
    feature_lists = pc.split_pattern(pattern_counts["traits"].combine_chunks(), "\n")
    feature_indices = pc.index_in(feature_lists.flatten(), features)
    row_indices = (
        pc.list_parent_indices(feature_lists)
        .filter(feature_indices.is_valid())
        .to_numpy()
    )
    col_indices = feature_indices.drop_null().to_numpy().astype(np.int64)
    n = pattern_counts["n"].to_numpy()
    n_main = pattern_counts["n_main"].to_numpy()

    def sum_by_pattern(feature_values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, feature_values[col_indices], len(n))

    def sum_by_feature(pattern_values: np.ndarray) -> np.ndarray:
        return np.bincount(col_indices, pattern_values[row_indices], len(features))

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = sum_by_pattern(weights)
        return (
            n @ np.logaddexp(0, log_odds)
            - n_main @ log_odds
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(len(features))
    for _ in range(n_steps):
        probs = (1 + np.tanh(sum_by_pattern(weights) / 2)) / 2
        variances = n * probs * (1 - probs)
        step = _solve_conjugate_gradient(
            lambda x: sum_by_feature(variances * sum_by_pattern(x)) + _L2_PENALTY * x,
            sum_by_feature(variances) + _L2_PENALTY,
            sum_by_feature(n * probs - n_main) + _L2_PENALTY * weights,
        )
        weights = min(
            (weights - step / 2**n_halvings for n_halvings in range(6)),
            key=compute_loss,
        )
    return {
        feature: weight
        for feature, weight in zip(features.to_pylist(), weights.tolist())
        if weight
    }


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` by Jacobi-preconditioned conjugate gradients."""
    x = np.zeros_like(rhs)
    direction = np.zeros_like(rhs)
    rho = 1.0
    for _ in range(25):
        rho, prev_rho = rhs @ (rhs / diagonal), rho
        if rho < 1e-12:
            break
        direction = rhs / diagonal + rho / prev_rho * direction
        product = matvec(direction)
        step_size = rho / (direction @ product)
        x = x + step_size * direction
        rhs = rhs - step_size * product
    return x
