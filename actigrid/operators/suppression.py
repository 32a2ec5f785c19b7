"""Greedy non-maximum suppression of candidate events, exact for chains of any length.

A candidate is kept unless a higher-ranked kept candidate is within the radius, so a decision can
depend on candidates arbitrarily far away. However, the result can be verified locally: it is the
only sequence in which neighbours are more than the radius apart, and every candidate between two
neighbours is within the radius of one that outranks it. Each tile of steps therefore reports its
possible exit states for each entry state. These summaries determine all boundary states, after
which each tile is resolved independently, for two passes in total.

The state at a boundary is the distance back to the last kept candidate, or 0 if that exceeds twice
the radius and so cannot affect the result.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    inline,
    pandas_udf,
    row_number,
    sequence,
    sort_array,
    struct,
)

from actigrid.cadence import STEPS_PER_MINUTE
from actigrid.functions.numeric import floor_div
from actigrid.sources.schemas import CANDIDATES_SCHEMA
from actigrid.sources.scratch import stage

# A tile holds at most one candidate per step, so its width bounds its size.
TILE_STEPS = 2**18

_EVENT_KEY = ["series_id", "event"]
_TILE_KEY = [*_EVENT_KEY, "tile"]
_BOUNDARY_SCHEMA = "series_id string, event string, tile long, ends array<int>"
_NO_CANDIDATE = -1


def suppress_candidates(
    candidates: DataFrame,
    radius: int = 30 * STEPS_PER_MINUTE,
    tile_steps: int = TILE_STEPS,
) -> DataFrame:
    """Keep scored candidates, highest score first, unless a kept one is within ``radius``."""
    width = max(tile_steps, 2 * radius)
    tiles = stage(_build_tiles(candidates, radius, width), "tiles")
    member_cols = ("members.place", "members.score", "members.row_id")

    @pandas_udf("array<binary>")
    def summarize_tiles(
        offsets: pd.Series, scores: pd.Series, ids: pd.Series
    ) -> pd.Series:
        rows = zip(offsets, scores, ids)
        return pd.Series(
            [_Tile(*tile, radius, width).summary() for tile in rows], dtype=object
        )

    @pandas_udf("array<boolean>")
    def compute_keep_mask(
        offsets: pd.Series, scores: pd.Series, ids: pd.Series, states: pd.Series
    ) -> pd.Series:
        rows = zip(offsets, scores, ids, states)
        return pd.Series(
            [_Tile(*t, radius, width).kept(*pair) for *t, pair in rows], dtype=object
        )

    boundary_states = (
        tiles.select(*_TILE_KEY, summarize_tiles(*member_cols).alias("summary"))
        .groupBy(*_EVENT_KEY)
        .applyInPandas(_resolve_boundary_states, _BOUNDARY_SCHEMA)
    )
    return (
        tiles.join(boundary_states, _TILE_KEY)
        .withColumn("kept", compute_keep_mask(*member_cols, "ends"))
        .select(*_EVENT_KEY, inline(arrays_zip("members", "kept")))
        .where("kept")
        .select(*_EVENT_KEY, "members.*")
        .select(*CANDIDATES_SCHEMA.names)
    )


def _build_tiles(candidates: DataFrame, radius: int, width: int) -> DataFrame:
    """Collect the top candidate per step into tiles, each with a lookback of twice the radius."""
    rank_window = Window.partitionBy(*_EVENT_KEY, "step").orderBy(
        desc("score"), "row_id"
    )
    step = col("step")
    tile_ids = sequence(floor_div(step, width), floor_div(step + 2 * radius, width))
    member = struct(
        (step - col("tile") * width).alias("place"), "step", "score", "row_id"
    )
    return (
        candidates.where(col("score").isNotNull())
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") == 1)
        .withColumn("tile", explode(tile_ids))
        .groupBy(*_TILE_KEY)
        .agg(sort_array(collect_list(member)).alias("members"))
    )


class _Tile:
    """Candidates in step order, with offsets from the tile start. Lookback offsets are negative."""

    def __init__(
        self,
        offsets: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        radius: int,
        width: int,
    ) -> None:
        self.places = offsets
        self.radius = radius
        self.width = width
        self.weakness = np.argsort(np.lexsort((ids, -scores)))
        lookback = np.flatnonzero(offsets < 0).tolist()
        self.entries = {0: _NO_CANDIDATE} | {
            -int(offsets[last]): last for last in lookback
        }

    def summary(self) -> list[bytes]:
        """Encode each reachable exit state as four bytes plus a bitmask of its entry states."""
        entry_masks = defaultdict(
            int, {last: 1 << state for state, last in self.entries.items()}
        )
        masks_by_exit = defaultdict(int)
        for last, successors, exit_state in self._explore(entry_masks):
            for successor in successors:
                entry_masks[successor] |= entry_masks[last]
            if exit_state is not None:
                masks_by_exit[exit_state] |= entry_masks[last]
        n_bytes = self.radius // 4 + 1
        return [
            state.to_bytes(4) + mask.to_bytes(n_bytes)
            for state, mask in masks_by_exit.items()
        ]

    def kept(self, entry_state: int, target_exit_state: int) -> np.ndarray:
        """Return a mask of the tile's own candidates on the path between two boundary states."""
        predecessors: dict[int, int | None] = {self.entries[entry_state]: None}
        for last, successors, exit_state in self._explore(predecessors):
            if exit_state == target_exit_state:
                break
            predecessors.update(dict.fromkeys(successors, last))
        keep_mask = np.zeros(len(self.places), bool)
        while predecessors[last] is not None:
            keep_mask[last], last = True, predecessors[last]
        return keep_mask

    def _explore(self, reachable: dict) -> Iterator[tuple[int, list[int], int | None]]:
        """Yield each reachable candidate in step order, with its successors and exit state.

        The caller may add to ``reachable`` during iteration.
        """
        for last in range(_NO_CANDIDATE, len(self.places)):
            if last in reachable:
                yield last, *self._after(last)

    def _after(self, last: int) -> tuple[list[int], int | None]:
        """Return candidates that can be kept next, and the exit state if the tile can end here."""
        offsets, radius = self.places, self.radius
        if last == _NO_CANDIDATE:
            # Candidates more than one radius before the boundary were covered by earlier tiles.
            first_eligible = uncovered = np.searchsorted(offsets, -radius)
            state = 0
        else:
            first_eligible = np.searchsorted(
                offsets, offsets[last] + radius, side="right"
            )
            higher_ranked = np.flatnonzero(
                self.weakness[last:first_eligible] < self.weakness[last]
            )
            uncovered = (
                last + higher_ranked[0] if len(higher_ranked) else first_eligible
            )
            state = self.width - int(offsets[last])
        exit_state = state if state <= 2 * radius else 0
        if uncovered == len(offsets):
            return [], exit_state
        # A successor must be within the radius of the first uncovered candidate and outrank all
        # uncovered candidates before it.
        nearby = np.arange(
            uncovered, np.searchsorted(offsets, offsets[uncovered] + radius, "right")
        )
        is_running_best = self.weakness[nearby] == np.minimum.accumulate(
            self.weakness[nearby]
        )
        successors = nearby[
            is_running_best & (nearby >= first_eligible) & (offsets[nearby] >= 0)
        ]
        return successors.tolist(), (
            exit_state if offsets[uncovered] >= self.width - radius else None
        )


def _resolve_boundary_states(tiles: pd.DataFrame) -> pd.DataFrame:
    """Return each tile's entry and exit state on the unique path through all tiles."""
    tiles = tiles.sort_values("tile")
    reachable, tile_transitions = 1, []
    for summary in tiles["summary"]:
        transitions = {
            int.from_bytes(b[:4]): int.from_bytes(b[4:]) & reachable for b in summary
        }
        reachable = sum(
            1 << state for state, entry_mask in transitions.items() if entry_mask
        )
        tile_transitions.append(transitions)
    states = [0]
    for transitions in reversed(tile_transitions):
        states.insert(0, transitions[states[0]].bit_length() - 1)
    return tiles[_TILE_KEY].assign(ends=list(map(list, zip(states, states[1:]))))
