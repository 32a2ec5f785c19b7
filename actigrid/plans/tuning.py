"""Tune the stillness rule's thresholds by grid search against the scorers' labels."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from actigrid.functions.numeric import coalesce_zero
from actigrid.operators import runs
from actigrid.operators.blocks import BLOCK_KEY, build_block_index, with_previous_sample
from actigrid.operators.clock import with_movement
from actigrid.operators.labels import with_labels
from actigrid.operators.repeats import flag_repeats
from actigrid.sources.schemas import ASLEEP, AWAKE, SAMPLE_KEY

# Default grid: stillness thresholds in degrees (exclusive) and minimum bout lengths in samples.
MOVEMENT_THRESHOLDS = (0.125, 0.25, 0.5, 1, 2, 5)
MIN_SAMPLES = (12, 60, 180, 360)

_CONFUSION_COLUMNS = ("true_asleep", "false_asleep", "true_awake", "false_awake")


def tune_stillness_rule(
    samples: DataFrame,
    intervals: DataFrame,
    max_movements: Sequence[float] = MOVEMENT_THRESHOLDS,
    min_samples: Sequence[int] = MIN_SAMPLES,
) -> DataFrame:
    """Compute the confusion matrix and Cohen's ``kappa`` for each parameter pair in a single pass.

    Only valid samples labelled asleep or awake are evaluated; those in a bout are predicted asleep.
    ``best`` flags the highest kappa, rounded to six decimals; ties go to the lower thresholds.
    """
    thresholds = sorted(set(map(float, max_movements)))
    lengths = sorted(set(min_samples))
    if not thresholds or not lengths:
        raise ValueError("Give at least one value for each of the two thresholds")
    # An infinite threshold puts every valid sample in a run, giving label totals in the same pass.
    still_runs = _find_still_runs(
        samples, intervals, sorted({*thresholds, math.inf}), lengths[0]
    )
    grid_counts = array(
        *(_confusion_counts(*params) for params in product(thresholds, lengths))
    )
    results = still_runs.agg(grid_counts.alias("settings")).select(inline("settings"))
    rank_window = Window.orderBy(
        F.round("kappa", 6).desc(), "max_movement", "min_samples"
    )
    is_best = col("kappa").isNotNull() & (row_number().over(rank_window) == 1)
    return results.withColumn("kappa", _cohens_kappa()).withColumn("best", is_best)


def _find_still_runs(
    samples: DataFrame, intervals: DataFrame, thresholds: list[float], min_length: int
) -> DataFrame:
    """Find runs of valid samples below each threshold, with their asleep and awake label counts.

    Runs shorter than ``min_length`` can never be bouts, so they are dropped unless their threshold
    (the ``limit`` column) is infinite.
    """
    blocks = build_block_index(samples)
    lagged = with_previous_sample(
        flag_repeats(samples.select(*SAMPLE_KEY, "anglez")), blocks
    )
    spans = (
        with_labels(with_movement(lagged), blocks, intervals)
        .filter("is_valid")
        .withColumn("limit", explode(lit(thresholds)))
        .filter(col("diff_anglez") < col("limit"))
        .select(
            *BLOCK_KEY,
            "limit",
            col("step").alias("first"),
            col("step").alias("last"),
            (col("target") == ASLEEP).cast("int").alias("n_asleep"),
            (col("target") == AWAKE).cast("int").alias("n_awake"),
        )
    )
    aggregates = {name: F.sum(name) for name in ("n_asleep", "n_awake")}
    run_filter = (col("limit") == math.inf) | (
        col("last") - col("first") + 1 >= min_length
    )
    return runs.merge_runs(
        spans, runs.within(1), aggregates, apart=["limit"], wanted=run_filter
    )


def _confusion_counts(threshold: float, min_length: int) -> Column:
    """Aggregate ``_find_still_runs`` output into one parameter pair and its confusion matrix."""
    is_bout = (col("limit") == threshold) & (
        col("last") - col("first") + 1 >= min_length
    )
    is_unbounded = col("limit") == math.inf

    def sum_if(col_name: str, condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col(col_name))))

    return struct(
        lit(threshold).alias("max_movement"),
        lit(min_length).alias("min_samples"),
        sum_if("n_asleep", is_bout).alias("true_asleep"),
        sum_if("n_awake", is_bout).alias("false_asleep"),
        (sum_if("n_awake", is_unbounded) - sum_if("n_awake", is_bout)).alias(
            "true_awake"
        ),
        (sum_if("n_asleep", is_unbounded) - sum_if("n_asleep", is_bout)).alias(
            "false_awake"
        ),
    )


def _cohens_kappa() -> Column:
    """Return Cohen's kappa, or null when the expected chance agreement is 1.

    Counts are cast to double because their products could overflow a long.
    """
    true_asleep, false_asleep, true_awake, false_awake = (
        col(x).cast("double") for x in _CONFUSION_COLUMNS
    )
    chance_false_asleep = (true_asleep + false_asleep) * (true_awake + false_asleep)
    chance_false_awake = (true_awake + false_awake) * (true_asleep + false_awake)
    excess_agreement = 2 * (true_asleep * true_awake - false_asleep * false_awake)
    return try_divide(excess_agreement, chance_false_asleep + chance_false_awake)
