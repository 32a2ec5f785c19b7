"""Test that the generic blockwise operators match a single pass over the full dataset."""

import random
from itertools import accumulate, groupby, pairwise, product

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    format_string,
    lit,
    sequence,
    when,
)
from actigrid.operators.asof import join_events_asof, nearest_event
from actigrid.operators.blocks import BLOCK_STEPS
from actigrid.operators.clock import timeline
from actigrid.operators.components import find_component_roots
from actigrid.operators.decoding import viterbi_decode
from actigrid.operators.ranking import with_running_totals
from actigrid.operators.repeats import flag_repeats
from actigrid.operators.samples import filter_series, prepare_samples
from actigrid.queries.sleep import smooth_sleep_states
from actigrid.sources.readers import create_literal_table
from tests.helpers import (
    run_reference_sql,
    collect_plan_metrics,
    make_sample_rows,
    collect_sorted_rows,
    create_samples_df,
)


def viterbi(costs, transition_costs):
    """Return the minimum-cost path, breaking ties by the higher state at the first difference."""
    states = range(len(transition_costs))
    costs_to_go = [list(costs[-1])]
    for row in reversed(costs[:-1]):
        next_costs = costs_to_go[-1]
        costs_to_go.append(
            [
                row[a] + min(transition_costs[a][b] + next_costs[b] for b in states)
                for a in states
            ]
        )
    path = []
    for next_costs in reversed(costs_to_go):
        entry_costs = transition_costs[path[-1]] if path else [0 for _ in states]
        path.append(min(reversed(states), key=lambda b: entry_costs[b] + next_costs[b]))
    return path


@pytest.mark.parametrize("operator", [timeline, flag_repeats])
def test_deduplicates_before_shuffle_without_writing_parquet(
    spark, monkeypatch, operator
):
    monkeypatch.delattr(DataFrameWriter, "parquet")
    n_copies = when(col("step") == 0, 100_000).otherwise(1)
    samples = create_samples_df(spark, make_sample_rows(range(5)))
    duplicated = samples.withColumn("copy", explode(sequence(lit(1), n_copies))).drop(
        "copy"
    )
    result = operator(prepare_samples(duplicated))
    assert (
        max(collect_plan_metrics(result, "Exchange", "shuffleRecordsWritten"))
        == result.count()
        == 5
    )


@pytest.mark.parametrize("n_chosen", [0, 3, 1_005])
def test_filter_series_accepts_id_table_of_any_size(spark, n_chosen):
    df = spark.range(2_000).withColumn("series_id", col("id").cast("string"))
    filtered = filter_series(df, df.where(col("id") < n_chosen))
    assert collect_sorted_rows(filtered) == [(n, str(n)) for n in range(n_chosen)]


def test_filter_series_with_id_table_prunes_scan(spark, tmp_path):
    ids = spark.range(0, 9_000, numPartitions=3).select(format_string("%04d", "id"))
    ids.toDF("series_id").write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    filtered = filter_series(df, df.where(col("series_id").between("3000", "4999")))
    assert max(collect_plan_metrics(filtered, "Scan parquet", "numOutputRows")) == 3_000


def test_asof_join_finds_latest_next_and_nearest_events(spark):
    events = [-5, 100, 110, BLOCK_STEPS, 2 * BLOCK_STEPS - 1, 10**15]
    steps = [
        0,
        99,
        100,
        105,
        106,
        BLOCK_STEPS - 1,
        BLOCK_STEPS,
        9 * BLOCK_STEPS,
        10**15 + 1,
    ]
    samples_df, events_df = (
        create_literal_table(
            spark, [("a", step) for step in step_values], "series_id string, step long"
        )
        for step_values in (steps, events)
    )
    joined = join_events_asof(samples_df, events_df).select(
        "step", "latest.step", "next.step", nearest_event()["step"]
    )
    assert sorted(joined.collect()) == [
        (
            step,
            max(event for event in events if event <= step),
            min((event for event in events if event > step), default=None),
            min(events, key=lambda event: abs(event - step)),
        )
        for step in steps
    ]


def test_running_totals_span_range_partitions_and_reset_per_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbers = session.range(500).withColumn("key", col("id") % 2)
    totals = with_running_totals(numbers, [desc("id")], {"total": col("id")}, ["key"])
    assert collect_sorted_rows(totals, "id", "total") == [
        (n, sum(range(n, 500, 2))) for n in range(500)
    ]


def test_connected_components_resolve_long_chains_per_series(spark):
    chain = random.Random(0).sample(range(80), 80)
    edges = [("a", max(pair), min(pair)) for pair in pairwise(chain)]
    edges += [("b", 9, 4), ("b", 9, 7), ("b", 3, 2)]
    edges_df = create_literal_table(
        spark, edges, "series_id string, node long, parent long"
    )
    expected = [("a", node, 0) for node in range(1, 80)] + [
        ("b", 3, 2),
        ("b", 7, 4),
        ("b", 9, 4),
    ]
    assert collect_sorted_rows(find_component_roots(edges_df)) == expected


def test_viterbi_tie_breaking_matches_exhaustive_search(spark):
    sequences = list(product([0, 1], repeat=8))
    rows = [(str(raw), i, state) for raw in sequences for i, state in enumerate(raw)]
    minutes = create_literal_table(
        spark, rows, "series_id string, minute long, raw int"
    )
    costs = array(col("raw"), 1 - col("raw")).cast("array<double>")
    decoded = viterbi_decode(minutes, "minute", costs, 1 - np.eye(2), block_size=3)

    def compute_path_cost(raw, path):
        return sum(a != b for a, b in [*zip(raw, path), *pairwise(path)])

    best_paths = {
        raw: min(reversed(sequences), key=lambda path: compute_path_cost(raw, path))
        for raw in sequences
    }
    expected = [
        (str(raw), i, state)
        for raw in sequences
        for i, state in enumerate(best_paths[raw])
    ]
    assert collect_sorted_rows(decoded, "series_id", "minute", "state") == expected


def test_viterbi_supports_arbitrary_states_and_restarts(spark):
    rng = np.random.default_rng(0)
    costs = rng.random((90, 3))
    transition_costs = rng.random((3, 3)) * (1 - np.eye(3))
    rows = [("a", 3 * i, row) for i, row in enumerate(costs.tolist())]
    minutes = create_literal_table(
        spark, rows, "series_id string, minute long, costs array<double>"
    )
    decoded = viterbi_decode(
        minutes,
        "minute",
        col("costs"),
        transition_costs,
        17,
        restarts=col("minute") % 30 == 0,
    )
    expected = [
        state
        for segment in np.split(costs, 9)
        for state in viterbi(segment, transition_costs)
    ]
    assert [
        state for _, state in collect_sorted_rows(decoded, "minute", "state")
    ] == expected


@pytest.mark.parametrize("study", ["awkward_study", "sample_study"])
def test_smoothed_states_match_sequential_viterbi_per_recording(request, spark, study):
    folder = request.getfixturevalue(study)
    valid_samples = (
        run_reference_sql("placed_samples", folder).to_pandas().query("is_valid")
    )
    expected = []
    for series_id, samples in valid_samples.groupby("series_id"):
        raw = (samples.groupby(samples.step // 12).movement.max() >= 2).astype(int)
        path = viterbi([(state, 1 - state) for state in raw], [[0, 15], [15, 0]])
        expected += [(series_id, *row) for row in zip(raw.index, raw, path)]
    assert collect_sorted_rows(smooth_sleep_states(spark, folder)) == expected
