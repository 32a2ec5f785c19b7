"""Measure whether a document sample is closer to the target distribution than the corpus is.

Importance resampling always returns a sample, even if nothing in the corpus resembles the target.
The reduction in Kullback-Leibler (KL) divergence over hashed n-grams shows whether sampling helped
and predicts downstream model performance (Xie et al., 2023). Only bucket counts are collected to
the driver.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from actigrid.llm.importance import NgramConfig, count_features


class Divergences(NamedTuple):
    """KL divergence of the target from the ``corpus`` and from the sample (``drawn``), in nats."""

    corpus: float
    drawn: float

    @property
    def reduction(self) -> float:
        """KL reduction, positive if the sample is closer to the target than the corpus is."""
        return self.corpus - self.drawn


def measure_sample_divergence(
    corpus: DataFrame,
    sample: DataFrame,
    target: DataFrame,
    config: NgramConfig = NgramConfig(),
) -> Divergences:
    """Compute the KL divergence of the target's ``text`` from that of the corpus and the sample.

    Counts use add-one smoothing, as the importance weights do. Texts are not truncated, null and
    empty texts contribute no features, and duplicate rows are all counted. Other columns are
    ignored. A DataFrame with no features, such as an empty one, is treated as a uniform
    distribution over the buckets.
    """
    target_probs, *candidate_probs = (
        _smoothed_probabilities(count_features(df, config))
        for df in (target, corpus, sample)
    )
    return Divergences(
        *(
            float(target_probs @ np.log(target_probs / probs))
            for probs in candidate_probs
        )
    )


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    return (counts + 1) / (counts.sum() + len(counts))
