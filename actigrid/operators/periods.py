"""Select the best-supported sleep periods per recording from unpaired onset and wakeup candidates.

This is weighted interval scheduling: a period's value depends on all later periods, and its
feasibility on all earlier ones. Each recording is split into tiles, which are solved independently
using *messages* from their two neighbours. The next tile sends the cost it would incur if a period
ended at each of its first wakeups, and the previous tile sends the step where its last period ends.
Tiles whose messages change are solved again until convergence, which gives exactly the same result
as one sequential pass. A choice rarely affects more than a few nights, so this takes two or three
iterations.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct
from pyspark.sql.pandas.types import from_arrow_schema

from actigrid.cadence import STEPS_PER_DAY, STEPS_PER_MINUTE
from actigrid.functions.numeric import floor_div, is_finite, coalesce_zero
from actigrid.sources.schemas import EVENTS, ONSET, WAKEUP
from actigrid.sources.scratch import stage

# Scores are scaled to integer millionths so that totals are exact.
_SCORE_SCALE = 1_000_000
_TILE_KEY = ["series_id", "tile"]
_SENTINEL_ID = np.iinfo(np.int64).max
# ``event`` values for a selected period, and for the message that a tile is occupied up to a step.
_PERIOD, _TAKEN = "period", "taken"
_MESSAGE_COLUMNS = [*_TILE_KEY, "event", "step", "row_id", "worth", "cost", "rival"]
_TILE_RESULT_SCHEMA = pa.schema(
    (name, pa.string() if name in ("series_id", "event") else pa.int64())
    for name in (*_MESSAGE_COLUMNS, "sender", "wakeup_step", "wakeup_row_id")
)


@dataclass(frozen=True)
class PeriodLimits:
    """Minimum and maximum period length, and tile length, all in steps."""

    shortest: int = 30 * STEPS_PER_MINUTE
    longest: int = STEPS_PER_DAY
    tile_steps: int = 64 * STEPS_PER_DAY

    def __post_init__(self) -> None:
        if not 0 < self.shortest <= self.longest <= self.tile_steps:
            raise ValueError(
                "Lengths must satisfy 0 < shortest <= longest <= tile_steps"
            )


def assemble_periods(
    candidates: DataFrame, limits: PeriodLimits = PeriodLimits()
) -> DataFrame:
    """Select the non-overlapping periods with the highest total ``support``, numbered by recording.

    A period's support is the sum of its two scores, rounded to six decimals, minus 1, and must be
    positive. Ties between solutions are broken by the lower ``row_id`` at the first difference.
    """
    periods = _solve_until_converged(
        stage(_top_candidates_per_step(candidates, limits), "points"), limits
    )
    window = Window.partitionBy("series_id").orderBy("tile")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    counts = periods.groupBy(*_TILE_KEY).count()
    offsets = counts.select(
        *_TILE_KEY, coalesce_zero(F.sum("count").over(window)).alias("before")
    )
    rank_in_tile = row_number().over(Window.partitionBy(*_TILE_KEY).orderBy("step"))
    return periods.join(offsets, _TILE_KEY).select(
        "series_id",
        (col("before") + rank_in_tile).alias("period"),
        col("row_id").alias("onset_row_id"),
        "wakeup_row_id",
        col("step").alias("onset_step"),
        "wakeup_step",
        (col("worth") / _SCORE_SCALE).alias("support"),
    )


def _top_candidates_per_step(candidates: DataFrame, limits: PeriodLimits) -> DataFrame:
    """Keep the top-scoring onset and wakeup at each step.

    No other candidate can be selected, so a tile needs at most two rows per step.
    """
    scaled_score = (col("score").cast("decimal(18, 6)") * _SCORE_SCALE).cast("long")
    best = F.min(struct((-scaled_score).alias("rank"), "row_id"))
    return (
        candidates.where(is_finite("score") & col("event").isin(*EVENTS))
        .groupBy(
            "series_id",
            floor_div("step", limits.tile_steps).alias("tile"),
            "event",
            "step",
        )
        .agg(best["row_id"].alias("row_id"), (-best["rank"]).alias("worth"))
        .withColumns({"cost": lit(0).cast("long"), "rival": lit(_SENTINEL_ID)})
    )


def _solve_until_converged(points: DataFrame, limits: PeriodLimits) -> DataFrame:
    """Solve tiles until their incoming messages stop changing, and return the selected periods."""

    def solve_group(tile: pa.Table) -> pa.Table:
        return _solve_tile(tile, limits)

    def solve_tiles(df: DataFrame) -> DataFrame:
        return df.groupBy(*_TILE_KEY).applyInArrow(
            solve_group, from_arrow_schema(_TILE_RESULT_SCHEMA)
        )

    prev_messages = points.limit(0)
    results = stage(solve_tiles(points), "outcome")
    while True:
        messages = results.where(col("event") != _PERIOD).select(*_MESSAGE_COLUMNS)
        changes = (
            messages.unionByName(prev_messages)
            .groupBy(*_MESSAGE_COLUMNS)
            .count()
            .where(col("count") == 1)
        )
        pending = stage(changes.select(*_TILE_KEY).distinct(), "pending")
        if pending.isEmpty():
            return results.where(col("event") == _PERIOD)
        senders = pending.withColumnRenamed("tile", "sender")
        unchanged_df = results.join(senders, senders.columns, "left_anti")
        updated_df = solve_tiles(
            points.unionByName(messages).join(pending, _TILE_KEY, "left_semi")
        )
        prev_messages = messages
        results = stage(unchanged_df.unionByName(updated_df), "outcome")


class _Points(NamedTuple):
    """A tile's rows for one event type, sorted by step."""

    step: np.ndarray
    row_id: np.ndarray
    worth: np.ndarray
    cost: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, event: str) -> "_Points":
        event_rows = table.filter(pc.equal(table["event"], event)).sort_by("step")
        return cls(*(event_rows[name].to_numpy() for name in cls._fields))

    def row(self, index: int) -> dict[str, int]:
        return {name: int(values[index]) for name, values in self._asdict().items()}

    def first_after(self, steps: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(self.step, steps, side="right")


def _solve_tile(table: pa.Table, limits: PeriodLimits) -> pa.Table:
    """Return a tile's selected periods and its messages to both neighbours."""
    tile = table["tile"][0].as_py()
    start = tile * limits.tile_steps
    onsets, wakeups, occupied = (
        _Points.of(table, event) for event in (ONSET, WAKEUP, _TAKEN)
    )
    totals, first_pairs = _best_from_each_onset(
        onsets, wakeups, pc.min(table["rival"]).as_py(), limits
    )
    next_onset = onsets.first_after(wakeups.step)

    # A tie with the previous tile is only possible if this tile's total is positive.
    tiebreak_id = (
        int(onsets.row_id[first_pairs[0][0]]) if totals[0] > 0 else _SENTINEL_ID
    )
    results = [
        wakeups.row(i)
        | {"tile": tile - 1, "event": WAKEUP, "rival": tiebreak_id}
        | {"cost": int(totals[0] - totals[next_onset[i]])}
        for i in range(wakeups.first_after(start + limits.longest - 1))
    ]
    last_end = int(occupied.step.max(initial=start - 1))
    while pair := first_pairs[onsets.first_after(last_end)]:
        onset = onsets.row(pair[0])
        wakeup = wakeups.row(pair[1])
        last_end = wakeup["step"]
        support = onset["worth"] + wakeup["worth"] - _SCORE_SCALE
        period = {
            "wakeup_step": last_end,
            "wakeup_row_id": wakeup["row_id"],
            "worth": support,
        }
        results.append(onset | period | {"tile": tile, "event": _PERIOD})
    if last_end >= start + limits.tile_steps:
        results.append(
            {"tile": tile + 1, "event": _TAKEN, "step": last_end, "rival": _SENTINEL_ID}
        )
    sender = {"series_id": table["series_id"][0].as_py(), "sender": tile}
    return pa.Table.from_pylist([row | sender for row in results], _TILE_RESULT_SCHEMA)


def _best_from_each_onset(
    onsets: _Points, wakeups: _Points, tiebreak_id: int, limits: PeriodLimits
) -> tuple[np.ndarray, list[tuple[int, int] | None]]:
    """Return the total and first period of the optimal solution for each suffix of the onsets.

    Totals are relative to the solution that uses only later tiles, whose first ``row_id`` is
    ``tiebreak_id``. Where that solution is optimal, the first period is ``None``.
    """
    totals = np.zeros(len(onsets.step) + 1, np.int64)
    first_pairs = [None] * len(totals)
    first_onset_id = tiebreak_id
    next_onset = onsets.first_after(wakeups.step)
    lows = wakeups.first_after(onsets.step + limits.shortest - 1)
    highs = wakeups.first_after(onsets.step + limits.longest)
    for i in reversed(range(len(onsets.step))):
        totals[i], first_pairs[i] = totals[i + 1], first_pairs[i + 1]
        threshold = _SCORE_SCALE - onsets.worth[i]
        ends = lows[i] + np.flatnonzero(wakeups.worth[lows[i] : highs[i]] > threshold)
        gains = (
            wakeups.worth[ends]
            - threshold
            - wakeups.cost[ends]
            + totals[next_onset[ends]]
        )
        best = gains.max(initial=-1)
        if (-best, onsets.row_id[i]) <= (-totals[i], first_onset_id):
            ends = ends[gains == best]
            totals[i], first_onset_id = best, onsets.row_id[i]
            first_pairs[i] = i, ends[wakeups.row_id[ends].argmin()]
    return totals, first_pairs
