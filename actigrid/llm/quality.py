"""Score document quality with weak supervision, learning rule accuracies from the corpus.

Each labelling rule votes good or junk, or abstains. Expectation-maximisation (Dawid and Skene,
1979) estimates each rule's per-class accuracy from the agreement between rules, without labelled
data. A text's score is its posterior probability of being good, so a single unreliable rule does
not reject it, as it would if every rule had to pass.
"""

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, count, exp, expr, lit, when

from actigrid.llm.batches import limit_batch_size
from actigrid.llm.frames import pack_columns
from actigrid.llm.text_signals import SIGNALS, text_signals
from actigrid.sources.scratch import stage

GOOD, ABSTAIN, JUNK = 1, 0, -1
MAX_RULES = 12
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_VERDICT_COLUMNS = ("base_failed", "kept", "quality", "objections")


@dataclass(frozen=True)
class LabellingRule:
    """A rule that votes good if ``measure`` is within ``good``, and junk if outside ``tolerable``.

    ``measure`` is a SQL expression over the signals. The rule abstains if the value falls between
    the two ranges' bounds or is null.
    """

    name: str
    measure: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        value = expr(self.measure)
        vote = when(value.between(*self.good), GOOD)
        return vote.when(~value.between(*self.tolerable), JUNK).otherwise(ABSTAIN)


RULES = (
    LabellingRule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    LabellingRule(
        "punctuation", "try_divide(n_punctuation, word_chars)", (0, 0.07), (0, 0.1)
    ),
    LabellingRule("digits", "try_divide(n_digits, word_chars)", (0, 0.05), (0, 0.25)),
    LabellingRule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        (0, 0.1),
        (0, 0.2),
    ),
    LabellingRule("word_length", "try_divide(word_chars, n_words)", (3.5, 7), (3, 10)),
    LabellingRule(
        "capitals", "try_divide(n_capital_words, n_words)", (0, 0.1), (0, 0.3)
    ),
    LabellingRule(
        "repeated_phrases", "try_divide(n_repeat_words, n_words)", (0, 0.15), (0, 0.4)
    ),
    LabellingRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.4)
    ),
    LabellingRule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        (0.8, 1),
        (0.65, 1),
    ),
    LabellingRule(
        "open_lines", "try_divide(n_open_lines, n_lines)", (0, 0.2), (0, 0.8)
    ),
)


class LabelModel(NamedTuple):
    """The class prior for good texts and each rule's per-class accuracy, excluding abstentions."""

    good_share: float
    on_good: np.ndarray
    on_junk: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of good, and log-likelihood ratios for good and junk votes."""
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(self.on_good / (1 - self.on_junk)),
            np.log((1 - self.on_good) / self.on_junk),
        )

    def quality(self, votes: Sequence[Column]) -> Column:
        prior, good_weights, junk_weights = self.weights()
        evidence = (
            when(vote == GOOD, good).when(vote == JUNK, junk).otherwise(0.0)
            for vote, good, junk in zip(
                votes, good_weights.tolist(), junk_weights.tolist(), strict=True
            )
        )
        return 1 / (1 + exp(-sum(evidence, lit(prior))))


# Priors with a pseudo-count of 20 texts: most texts are good and pass any given rule, while junk
# is varied enough that each rule has low recall on it.
_PRIOR_TEXTS = 20
_PRIOR_GOOD_SHARE = 0.9
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_JUNK = 0.3


def fit_label_model(votes: DataFrame, max_rounds: int = 5000) -> LabelModel:
    """Estimate rule accuracies from a DataFrame with one vote column per rule.

    Spark counts the rows for each vote pattern. These counts are sufficient statistics, and there
    are at most ``3 ** MAX_RULES`` patterns regardless of input size.
    """
    n_rules = len(votes.columns)
    if not 0 < n_rules <= MAX_RULES:
        raise ValueError(f"A label model takes from 1 to {MAX_RULES} rules")
    pattern_counts = votes.groupBy(*votes.columns).agg(count("*")).toArrow()
    *patterns, counts = (column.to_numpy() for column in pattern_counts.columns)
    good_votes = np.equal(patterns, GOOD)
    junk_votes = np.equal(patterns, JUNK)

    def estimate_rate(successes, trials, prior):
        return (successes + _PRIOR_TEXTS * prior) / (trials + _PRIOR_TEXTS)

    def maximise(good_counts: np.ndarray, junk_counts: np.ndarray) -> LabelModel:
        return LabelModel(
            estimate_rate(
                good_counts.sum(),
                good_counts.sum() + junk_counts.sum(),
                _PRIOR_GOOD_SHARE,
            ),
            estimate_rate(
                good_votes @ good_counts,
                (good_votes | junk_votes) @ good_counts,
                _PRIOR_ON_GOOD,
            ),
            estimate_rate(
                junk_votes @ junk_counts,
                (good_votes | junk_votes) @ junk_counts,
                _PRIOR_ON_JUNK,
            ),
        )

    model = maximise(np.zeros(len(counts)), np.zeros(len(counts)))
    for _ in range(max_rounds):
        prior, good_weights, junk_weights = model.weights()
        posterior = 1 / (
            1 + np.exp(-(prior + good_weights @ good_votes + junk_weights @ junk_votes))
        )
        previous = model
        model = maximise(counts * posterior, counts * (1 - posterior))
        if np.allclose(np.hstack(previous), np.hstack(model), rtol=0, atol=1e-9):
            return model
    warnings.warn(
        f"The label model had not settled after {max_rounds} rounds", stacklevel=2
    )
    return model


def assess_quality(
    docs: DataFrame,
    keep: Sequence[str] | None = None,
    rules: Sequence[LabellingRule] = RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return each row's ``keep`` columns (all by default), ``SIGNALS`` and quality results.

    ``quality`` is the probability that the text is good, and ``objections`` lists the rules that
    voted junk. ``base_failed`` flags texts that are too short or too repetitive. ``kept`` is true
    for the remaining texts whose quality is at least ``min_quality``.

    Texts are not truncated. For null or empty texts, all rules abstain and the base checks fail.
    Null ids and duplicate rows are processed normally, and identical texts get identical results.
    Existing columns with the output names are overwritten. Empty input produces empty output.
    """
    passthrough = docs if keep is None else docs.select(*keep)
    scored = _apply_quality_rules(
        docs,
        pack_columns(passthrough, (*SIGNALS, *_VERDICT_COLUMNS)),
        rules,
        min_quality,
    )
    return scored.select("row.*", *SIGNALS, *_VERDICT_COLUMNS)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[LabellingRule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with their columns unchanged."""
    return (
        _apply_quality_rules(docs, pack_columns(docs), rules, min_quality)
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    docs: DataFrame,
    row_struct: Column,
    rules: Sequence[LabellingRule],
    min_quality: float,
) -> DataFrame:
    limit_batch_size(docs.sparkSession)
    with_signals = stage(
        docs.select(row_struct, text_signals("text").alias("signals")), "signals"
    )
    vote_exprs = {f"vote_{i}": rule.vote() for i, rule in enumerate(rules)}
    with_votes = with_signals.select("row", "signals.*").withColumns(vote_exprs)
    votes = list(map(col, vote_exprs))
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    failed_rules = (when(vote == JUNK, rule.name) for vote, rule in zip(votes, rules))
    scored = with_votes.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | is_repetitive,
            "quality": fit_label_model(with_votes.select(*votes)).quality(votes),
            "objections": array_compact(array(*failed_rules)),
        }
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_quality)
    )
