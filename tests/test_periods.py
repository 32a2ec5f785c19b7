"""Test that tiled sleep period assembly finds the global optimum for each recording."""

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from actigrid.operators.periods import PeriodLimits, assemble_periods
from actigrid.queries.sleep import assemble_sleep_periods
from actigrid.sources.readers import create_literal_table
from actigrid.sources.schemas import CANDIDATES_SCHEMA, EVENTS
from actigrid.study import Study
from tests.helpers import collect_sorted_rows


def compute_support(*endpoints):
    scores = (
        Decimal(str(endpoint.score)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
        for endpoint in endpoints
    )
    return sum(scores) - 1


def brute_force_periods(candidates, limits=PeriodLimits()):
    """Yield the non-overlapping periods with maximum total support, breaking ties by ID list."""
    events = defaultdict(lambda: defaultdict(list))
    for row in candidates.filter("score is not null").collect():
        events[row.series_id][row.event].append(row)
    for series_id, series_events in sorted(events.items()):
        solutions = [(0, [], [], float("inf"))]
        for onset in sorted(series_events["onset"], key=lambda row: -row.step):
            for wakeup in series_events["wakeup"]:
                support = compute_support(onset, wakeup)
                if (
                    limits.shortest <= wakeup.step - onset.step <= limits.longest
                    and support > 0
                ):
                    loss, ids, periods, _ = min(
                        s for s in solutions if s[3] > wakeup.step
                    )
                    period = (
                        onset.row_id,
                        wakeup.row_id,
                        onset.step,
                        wakeup.step,
                        float(support),
                    )
                    ids = [*period[:2], *ids]
                    periods = [period, *periods]
                    solutions.append((loss - support, ids, periods, onset.step))
        yield from (
            (series_id, n, *period) for n, period in enumerate(min(solutions)[2], 1)
        )


@pytest.mark.parametrize("study", ["awkward_study", "sample_study"])
def test_sleep_periods_match_brute_force(spark, request, study):
    folder = request.getfixturevalue(study)
    expected = list(brute_force_periods(Study(spark, folder).table("event_candidates")))
    assert (
        expected
        and collect_sorted_rows(assemble_sleep_periods(spark, folder)) == expected
    )


@pytest.mark.parametrize("tile_steps", [8, 21])
def test_tie_breaking_is_consistent_across_tiles(spark, tile_steps):
    rng = random.Random(tile_steps)
    limits = PeriodLimits(2, 8, tile_steps)
    scores = [None, 0.25, 0.5, 0.75, 0.7499996, 0.75, 1.0]
    rows = [
        (
            row_id,
            str(rng.randrange(150)),
            rng.randrange(-8, 56),
            event,
            rng.choice(scores),
        )
        for row_id, event in enumerate(rng.choices([*EVENTS * 5, "Onset"], k=5_000))
    ]
    candidates = create_literal_table(spark, rows, CANDIDATES_SCHEMA)
    expected = list(brute_force_periods(candidates, limits))
    assert collect_sorted_rows(assemble_periods(candidates, limits)) == expected

    selected_ids = {row_id for period in expected for row_id in period[2:4]}
    selected = create_literal_table(
        spark, [row for row in rows if row[0] in selected_ids], CANDIDATES_SCHEMA
    )
    assert (
        collect_sorted_rows(assemble_periods(selected, PeriodLimits(2, 8))) == expected
    )


def test_last_candidate_can_determine_selection_across_all_tiles(spark):
    # Two interleaved chains of equally scored periods; one has a higher final wakeup score.
    rows = [
        (
            2 * n + endpoint,
            series_id,
            2 * n + 3 * endpoint,
            event,
            0.9 if (n, endpoint) == (best_period, 1) else 0.6,
        )
        for series_id, best_period in (("a", 8), ("b", 9))
        for n in range(10)
        for endpoint, event in enumerate(EVENTS)
    ]
    candidates = create_literal_table(spark, rows, CANDIDATES_SCHEMA)
    limits = PeriodLimits(3, 3, 4)
    candidates = candidates.withColumn("row_id", -candidates.row_id)
    periods = collect_sorted_rows(assemble_periods(candidates, limits))
    assert periods == list(brute_force_periods(candidates, limits))
    assert [row[4] for row in periods if row[1] == 1] == [0, 2]
