"""Learn activity states with a Gaussian hidden Markov model over per-minute features.

Baum-Welch runs on segments of a few hours and gives the same result as one pass over each full
recording. Each segment is first reduced to a small transfer matrix. Chaining these matrices gives
the forward and backward messages at each segment boundary, from which the segments compute and
emit only their expected counts. Viterbi decoding then runs over each full recording.
"""

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    struct,
    var_pop,
)

from actigrid.cadence import MINUTES_PER_DAY, STEPS_PER_MINUTE
from actigrid.functions.numeric import floor_div, coalesce_zero
from actigrid.learning.epochs import signal_summary
from actigrid.operators.blocks import BLOCK_KEY
from actigrid.operators.clock import timeline
from actigrid.operators.decoding import viterbi_decode
from actigrid.sources.readers import create_literal_table
from actigrid.sources.scratch import held

OBSERVATION_COLUMNS = ("log_movement", "log_enmo", "enmo_spread")

# Variance floor that keeps a state from collapsing onto a stuck sensor's constant readings.
MIN_VARIANCE = 0.01

_MINUTES_PER_TASK = 500_000
_SEGMENTS_PER_BATCH = 256
_SEGMENT_KEY = ["source", *BLOCK_KEY]


@dataclass(frozen=True)
class HiddenMarkovModel:
    """State occupancy shares, transitions and Gaussian emissions over ``OBSERVATION_COLUMNS``."""

    shares: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters as a DataFrame with one row per state."""
        params = (self.shares, self.transitions, self.means, self.variances)
        return create_literal_table(
            spark,
            zip(range(len(self.shares)), *(param.tolist() for param in params)),
            "state int, share double, transitions array<double>, "
            "means array<double>, variances array<double>",
        )


def compute_minute_features(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``OBSERVATION_COLUMNS`` for each minute with samples; null for missing readings."""
    minute = col("minute_index")
    after_gap = F.min("previous_step") < (minute - 1) * STEPS_PER_MINUTE
    minute_dfs = (
        timeline(samples, columns=["anglez", "enmo"])
        .withColumn("minute_index", floor_div("step", STEPS_PER_MINUTE))
        .groupBy(*BLOCK_KEY, minute)
        .agg(*signal_summary(), coalesce(after_gap, lit(True)).alias("after_gap"))
        .select(
            lit(name).alias("source"),
            *BLOCK_KEY,
            minute,
            *OBSERVATION_COLUMNS,
            "after_gap",
        )
        for name, samples in sources.items()
    )
    return reduce(DataFrame.unionByName, minute_dfs)


def fit_activity_states(
    minutes: DataFrame,
    n_states: int = 4,
    max_iterations: int = 20,
    tolerance: float = 5e-3,
) -> HiddenMarkovModel:
    """Fit the model until the log likelihood per minute improves by less than ``tolerance``.

    State 0 is the least active. Warns if the fit has not converged after ``max_iterations``.
    """
    model = _initialize_model(minutes, n_states)
    log_likelihood = -np.inf
    with held(_build_segments(minutes)) as segments:
        for _ in range(max_iterations):
            previous_log_likelihood = log_likelihood
            model, log_likelihood = _baum_welch_step(model, segments)
            if log_likelihood - previous_log_likelihood < tolerance:
                break
        else:
            message = f"The fit was still improving after {max_iterations} rounds"
            warnings.warn(message, stacklevel=2)
    order = np.argsort(model.means[:, 0])
    transitions = model.transitions[np.ix_(order, order)]
    return HiddenMarkovModel(
        model.shares[order], transitions, model.means[order], model.variances[order]
    )


def assign_states(model: HiddenMarkovModel, minutes: DataFrame) -> DataFrame:
    """Return each minute's Viterbi-decoded ``state`` and its learned transition probabilities."""

    def emission_cost(means: np.ndarray, variances: np.ndarray) -> Column:
        terms = zip(
            OBSERVATION_COLUMNS,
            means.tolist(),
            variances.tolist(),
            np.log(variances).tolist(),
        )
        return (
            sum(
                coalesce_zero((col(x) - m) ** 2 / v + log_v) for x, m, v, log_v in terms
            )
            / 2
        )

    decoded = viterbi_decode(
        minutes.drop("block"),
        "minute_index",
        array(*map(emission_cost, model.means, model.variances)),
        -np.log(model.transitions),
        MINUTES_PER_DAY,
        keys=["source", "series_id"],
        restarts=col("after_gap"),
    )
    next_state_probs = (
        lit(probs.tolist())[col("state")].alias(f"p_next_{state}")
        for state, probs in enumerate(model.transitions.T)
    )
    return decoded.select(
        "source",
        "series_id",
        "minute_index",
        "state",
        *OBSERVATION_COLUMNS,
        *next_state_probs,
    )


def _build_segments(minutes: DataFrame) -> DataFrame:
    """Pack each segment's ``values``, partitioned so iterations shuffle only boundary messages."""
    n_cores = minutes.sparkSession.sparkContext.defaultParallelism
    values = array(
        *(coalesce(name, lit(np.nan)) for name in OBSERVATION_COLUMNS),
        col("after_gap").cast("double"),
    )
    sorted_minutes = sort_array(
        collect_list(struct("minute_index", values.alias("values")))
    )
    return (
        minutes.repartition(
            max(n_cores, minutes.count() // _MINUTES_PER_TASK), *_SEGMENT_KEY
        )
        .groupBy(*_SEGMENT_KEY)
        .agg(flatten(sorted_minutes["values"]).alias("values"))
    )


def _initialize_model(minutes: DataFrame, n_states: int) -> HiddenMarkovModel:
    """Initialize deterministically, with sticky states evenly spaced from low to high activity."""
    moments = minutes.agg(
        *(
            coalesce_zero(f(name))
            for f in (avg, var_pop)
            for name in OBSERVATION_COLUMNS
        )
    )
    mean, variance = np.reshape(moments.first(), (2, -1))
    z_scores = np.outer(
        np.linspace(-1.2, 1.2, n_states),
        [n != "enmo_spread" for n in OBSERVATION_COLUMNS],
    )
    return HiddenMarkovModel(
        shares=np.full(n_states, 1 / n_states),
        transitions=0.9 * np.eye(n_states) + 0.1 / n_states,
        means=mean + z_scores * np.sqrt(variance),
        variances=np.tile(np.maximum(variance / n_states, MIN_VARIANCE), (n_states, 1)),
    )


def _baum_welch_step(
    model: HiddenMarkovModel, segments: DataFrame
) -> tuple[HiddenMarkovModel, float]:
    """Run one iteration; return the new model and the input model's log likelihood per minute."""
    n_states, n_features = model.means.shape

    def run_e_step(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _iter_segment_batches(pdfs):
            initial_forward = np.stack(batch["ahead"])
            final_backward = np.stack(batch["behind"])
            counts = _SegmentBatch(model, batch["values"]).expected_counts(
                initial_forward, final_backward
            )
            yield pd.DataFrame(
                {"cell": np.arange(counts.size), "amount": counts.ravel()}
            )

    with_messages = segments.join(
        _compute_boundary_messages(model, segments).hint("shuffle_hash"), _SEGMENT_KEY
    )
    totals = (
        with_messages.mapInPandas(run_e_step, "cell long, amount double")
        .groupBy("cell")
        .sum("amount")
    )
    counts = np.zeros((n_states, 2 + n_states + 3 * n_features))
    for flat_index, total in totals.collect():
        counts.flat[flat_index] = total
    log_likelihood = counts[0, 0]
    state_counts = counts[:, 1]
    transition_counts = counts[:, 2 : 2 + n_states]
    weights, sums, sums_of_squares = np.hsplit(counts[:, 2 + n_states :], 3)
    # A pseudocount of one minute per state keeps unused states defined and all transitions nonzero.
    means = (sums + model.means) / (weights + 1)
    variances = (sums_of_squares + model.variances + model.means**2) / (
        weights + 1
    ) - means**2
    transition_counts = transition_counts + 1 / n_states
    updated_model = HiddenMarkovModel(
        shares=(state_counts + 1) / (state_counts + 1).sum(),
        transitions=transition_counts / transition_counts.sum(axis=1, keepdims=True),
        means=means,
        variances=np.maximum(variances, MIN_VARIANCE),
    )
    return updated_model, log_likelihood / max(state_counts.sum(), 1)


def _compute_boundary_messages(
    model: HiddenMarkovModel, segments: DataFrame
) -> DataFrame:
    """Compute each segment's incoming forward (``ahead``) and backward (``behind``) messages."""
    n_states = len(model.shares)

    def compute_transfer_matrices(
        pdfs: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in _iter_segment_batches(pdfs):
            matrices = (
                _SegmentBatch(model, batch["values"])
                .crossings()
                .reshape(len(batch), -1)
            )
            yield batch[_SEGMENT_KEY].assign(crossing=list(matrices))

    def propagate_messages(recording: pd.DataFrame) -> pd.DataFrame:
        recording = recording.sort_values("block")
        matrices = np.stack(recording["crossing"]).reshape(-1, n_states, n_states)
        forward_messages = [model.shares]
        backward_messages = [np.ones(n_states)]
        for previous_matrix, next_matrix in zip(matrices[:-1], matrices[:0:-1]):
            forward = forward_messages[-1] @ previous_matrix
            backward = next_matrix @ backward_messages[-1]
            forward_messages.append(forward / forward.sum())
            backward_messages.append(backward / backward.sum())
        return recording[_SEGMENT_KEY].assign(
            ahead=forward_messages, behind=backward_messages[::-1]
        )

    key_schema = "source string, series_id string, block long"
    return (
        segments.mapInPandas(
            compute_transfer_matrices, f"{key_schema}, crossing array<double>"
        )
        .groupBy("source", "series_id")
        .applyInPandas(
            propagate_messages,
            f"{key_schema}, ahead array<double>, behind array<double>",
        )
    )


def _iter_segment_batches(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in pdfs:
        for start in range(0, len(pdf), _SEGMENTS_PER_BATCH):
            yield pdf.iloc[start : start + _SEGMENTS_PER_BATCH]


class _SegmentBatch:
    """Padded segments, indexed by (minute, segment, state) to vectorize across segments."""

    def __init__(self, model: HiddenMarkovModel, segments: pd.Series) -> None:
        width = len(OBSERVATION_COLUMNS) + 1
        padded = np.full(
            (max(map(len, segments)) // width, len(segments), width), np.nan
        )
        for i, segment in enumerate(segments):
            padded[: len(segment) // width, i] = np.reshape(segment, (-1, width))
        self.is_minute = ~np.isnan(padded[..., -1:])
        self.follows = padded[..., -1:] == 0
        self.seen = ~np.isnan(padded[..., :-1])
        self.values = np.nan_to_num(padded[..., :-1])

        emission_terms = (
            self.values[..., None, :] - model.means
        ) ** 2 / model.variances
        emission_terms += np.log(2 * np.pi * model.variances)
        log_emissions = -0.5 * (self.seen[..., None, :] * emission_terms).sum(axis=-1)
        self.log_scale = log_emissions.max(axis=-1, keepdims=True)
        # Joint probability of a minute's state and observations given the previous state. A gap
        # resets to the state prior, and padding after a short segment uses the identity matrix.
        transitions = np.where(self.follows[..., None], model.transitions, model.shares)
        transitions = np.where(
            self.is_minute[..., None], transitions, np.eye(len(model.shares))
        )
        self.moves = transitions * np.exp(log_emissions - self.log_scale)[..., None, :]

    def crossings(self) -> np.ndarray:
        """Return each segment's transfer matrix (preceding state to last state), up to scale."""
        product = self.moves[0]
        for step_matrices in self.moves[1:]:
            product = product @ step_matrices
            product /= product.sum(axis=(1, 2), keepdims=True)
        return product

    def expected_counts(
        self, initial_forward: np.ndarray, final_backward: np.ndarray
    ) -> np.ndarray:
        """Run forward-backward and return the sufficient statistics, one row per state.

        Columns are the batch log likelihood, expected minutes, expected transition counts, and
        each feature's weight, weighted sum and weighted sum of squares.
        """
        forward = np.empty((len(self.moves) + 1, *initial_forward.shape))
        backward = np.empty_like(forward)
        scale = np.empty_like(self.log_scale)
        forward[0] = initial_forward
        for t, step_matrices in enumerate(self.moves):
            joint = (forward[t, :, None] @ step_matrices)[:, 0]
            scale[t] = joint.sum(axis=-1, keepdims=True)
            forward[t + 1] = joint / scale[t]
        backward[-1] = final_backward / (final_backward * forward[-1]).sum(
            axis=-1, keepdims=True
        )
        for t in reversed(range(len(self.moves))):
            backward[t] = (self.moves[t] @ backward[t + 1, ..., None])[..., 0] / scale[
                t
            ]

        posteriors = forward[1:] * backward[1:] * self.is_minute
        scaled_backward = backward[1:] / scale * self.follows
        moments = np.concatenate([self.seen, self.values, self.values**2], axis=-1)
        return np.column_stack(
            [
                np.full(
                    initial_forward.shape[1], (np.log(scale) + self.log_scale).sum()
                ),
                posteriors.sum(axis=(0, 1)),
                np.einsum(
                    "tsa,tsab,tsb->ab", forward[:-1], self.moves, scaled_backward
                ),
                np.einsum("tsa,tsv->av", posteriors, moments),
            ]
        )
