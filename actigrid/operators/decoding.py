"""Find a recording's minimum-cost state sequence with block-parallel Viterbi decoding.

For each block, the minimum cost is computed for every pair of entry and final states. These small
matrices, one per day, determine the boundary states, and each block is then decoded independently.
The result is the same as a single Viterbi pass over the recording.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    collect_list,
    flatten,
    inline,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from actigrid.functions.numeric import floor_div
from actigrid.sources.scratch import stage

# Number of blocks decoded in each vectorized batch.
_BLOCKS_PER_BATCH = 256


def viterbi_decode(
    df: DataFrame,
    order_by: str,
    emission_costs: Column,
    transition_costs: np.ndarray,
    block_size: int,
    keys: Sequence[str] = ("series_id",),
    restarts: Column | None = None,
) -> DataFrame:
    """Add ``state``, the minimum-cost path through each key's rows sorted by ``order_by``.

    ``emission_costs`` is an array of a row's cost in each state. ``transition_costs[a, b]`` applies
    when state ``b`` follows ``a``, except where ``restarts`` is true. Ties go to the higher state.
    """
    n_states = len(transition_costs)
    block_key = [*keys, "block"]
    other_columns = [name for name in df.columns if name not in (*keys, order_by)]
    transition_weight = (
        lit(1.0) if restarts is None else when(restarts, 0.0).otherwise(1.0)
    )
    row_struct = struct(
        order_by,
        *other_columns,
        array_append(emission_costs, transition_weight).alias("terms")
    )
    packed = stage(
        df.groupBy(*keys, floor_div(order_by, block_size).alias("block")).agg(
            sort_array(collect_list(row_struct)).alias("members")
        ),
        "blocks",
    )
    cost_terms = flatten("members.terms")

    @pandas_udf("array<double>")
    def compute_boundary_costs(blocks: pd.Series) -> pd.Series:
        batches = _iter_block_batches(blocks, transition_costs)
        return pd.Series(
            [row for _, batch in batches for row in batch.border_costs()], dtype=object
        )

    @pandas_udf("array<int>")
    def decode(
        blocks: pd.Series, entry_states: pd.Series, final_states: pd.Series
    ) -> pd.Series:
        paths = []
        for batch_slice, batch in _iter_block_batches(blocks, transition_costs):
            paths += batch.decode(
                entry_states.to_numpy()[batch_slice],
                final_states.to_numpy()[batch_slice],
            )
        return pd.Series(paths, dtype=object)

    def resolve_boundary_states(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        states = _decode_boundary_states(
            np.stack(blocks["through"]).reshape(-1, n_states, n_states)
        )
        return blocks[block_key].assign(entry=states[:-1], final=states[1:])

    boundary_schema = packed.selectExpr(*block_key, "0 as entry", "0 as final").schema
    boundary_states = (
        packed.select(*block_key, compute_boundary_costs(cost_terms).alias("through"))
        .groupBy(*keys)
        .applyInPandas(resolve_boundary_states, boundary_schema)
    )
    # Stage the boundary states so Spark can broadcast them if small and avoid reshuffling blocks.
    return (
        packed.join(stage(boundary_states, "borders"), block_key, "left")
        .withColumn("state", decode(cost_terms, "entry", "final"))
        .select(*keys, inline(arrays_zip("members", "state")))
        .select(*keys, "members.*", "state")
        .select(*df.columns, "state")
    )


class _BlockBatch:
    """A batch of blocks, indexed by row, block and state for vectorized decoding."""

    def __init__(self, blocks: pd.Series, transition_costs: np.ndarray) -> None:
        terms_per_row = len(transition_costs) + 1
        self.lengths = np.array([len(block) // terms_per_row for block in blocks])
        cost_terms = np.zeros((self.lengths.max(), len(blocks), terms_per_row))
        for i, block in enumerate(blocks):
            cost_terms[: self.lengths[i], i] = np.reshape(block, (-1, terms_per_row))
        # Transition plus emission cost of each row, indexed by previous and current state.
        self.moves = (
            cost_terms[..., -1, None, None] * transition_costs
            + cost_terms[..., None, :-1]
        )

    def border_costs(self) -> np.ndarray:
        """Return each block's minimum cost for every pair of entry and final states."""
        costs_by_final_state = [
            self._costs_to_go(state)[0] for state in range(self.moves.shape[-1])
        ]
        return np.stack(costs_by_final_state, axis=2).reshape(len(self.lengths), -1)

    def decode(
        self, entry_states: np.ndarray, final_states: np.ndarray
    ) -> list[np.ndarray]:
        cost_to_go = self._costs_to_go(final_states)
        paths = np.empty(self.moves.shape[:2], dtype=np.int32)
        block_indices = np.arange(len(self.lengths))
        states = entry_states
        for row, costs in enumerate(self.moves):
            states = paths[row] = _last_argmin(
                costs[block_indices, states] + cost_to_go[row + 1]
            )
        return [paths[:length, i].copy() for i, length in enumerate(self.lengths)]

    def _costs_to_go(self, final_states: np.ndarray | int) -> np.ndarray:
        """Return the minimum cost to end a block in ``final_states``, by row and previous state."""
        cost_to_go = np.full((len(self.moves) + 1, *self.moves.shape[1:3]), np.inf)
        cost_to_go[-1, np.arange(len(self.lengths)), final_states] = 0
        for row in reversed(range(len(self.moves))):
            min_costs = (self.moves[row] + cost_to_go[row + 1, :, None]).min(axis=2)
            cost_to_go[row] = np.where(
                (row < self.lengths)[:, None], min_costs, cost_to_go[row + 1]
            )
        return cost_to_go


def _iter_block_batches(
    blocks: pd.Series, transition_costs: np.ndarray
) -> Iterator[tuple[slice, _BlockBatch]]:
    for start in range(0, len(blocks), _BLOCKS_PER_BATCH):
        batch_slice = slice(start, start + _BLOCKS_PER_BATCH)
        yield batch_slice, _BlockBatch(blocks.iloc[batch_slice], transition_costs)


def _decode_boundary_states(boundary_costs: np.ndarray) -> np.ndarray:
    """Return the first block's entry state and each block's final state on the optimal path."""
    cost_to_go = np.zeros((len(boundary_costs) + 1, boundary_costs.shape[1]))
    for block in reversed(range(len(boundary_costs))):
        cost_to_go[block] = (boundary_costs[block] + cost_to_go[block + 1]).min(axis=1)
    states = [_last_argmin(cost_to_go[0])]
    for block, cost_matrix in enumerate(boundary_costs):
        states.append(_last_argmin(cost_matrix[states[-1]] + cost_to_go[block + 1]))
    return np.array(states, dtype=np.int32)


def _last_argmin(costs: np.ndarray) -> np.ndarray:
    return costs.shape[-1] - 1 - costs[..., ::-1].argmin(axis=-1)
