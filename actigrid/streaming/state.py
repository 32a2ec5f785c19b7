"""Stateful streaming operators that track seen samples with one bit each.

``dropDuplicates`` without a watermark would retain one state row per sample indefinitely. These
operators use one bitmap of about a kilobyte per block of steps. Each block's rows are passed to
and from the stateful function as arrays, and are partially deduplicated before the shuffle.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    date_from_unix_date,
    explode,
    inline,
    sequence,
    unix_date,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from actigrid.operators.blocks import BLOCK_KEY, BLOCK_STEPS, block_of, with_block


def deduplicate_stream(samples: DataFrame) -> DataFrame:
    """Emit each sample once, regardless of duplicate or late deliveries.

    Columns other than ``series_id`` must be numeric.
    """
    return _apply_stateful_by_block(
        with_block(samples), _drop_seen, "seen binary", _value_types(samples)
    )


def compute_step_changes(samples: DataFrame) -> DataFrame:
    """Emit each sample once as ``is_new``, and once with its ``change`` from the previous step.

    The change is emitted in the batch that completes the pair. A reading is kept in state only
    until both neighbours arrive. Each block's last step is also replicated to the next block.
    """
    step = col("step")
    block_samples = samples.select(
        "series_id",
        explode(sequence(block_of(step), block_of(step + 1))).alias("block"),
        "step",
        unix_date(col("event_start").cast("date")).alias("day"),
        "anglez",
    )
    output_types = {
        **_value_types(block_samples),
        "is_new": "boolean",
        "change": "double",
    }
    changes = _apply_stateful_by_block(
        block_samples, _pair_neighbours, "seen binary, waiting binary", output_types
    )
    return changes.withColumn("calendar_date", date_from_unix_date("day")).drop("day")


def _apply_stateful_by_block(
    df: DataFrame,
    update_state: Callable,
    state_schema: str,
    output_types: Mapping[str, str],
) -> DataFrame:
    """Apply a stateful function per block and explode its arrays of ``output_types`` into rows."""
    return (
        df.mapInArrow(_pack_blocks, _packed_schema(_value_types(df)))
        .groupBy(*BLOCK_KEY)
        .applyInPandasWithState(
            update_state,
            _packed_schema(output_types),
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select("series_id", inline(arrays_zip(*output_types)))
    )


def _value_types(df: DataFrame) -> dict[str, str]:
    return {name: dtype for name, dtype in df.dtypes if name not in BLOCK_KEY}


def _packed_schema(types: Mapping[str, str]) -> str:
    array_fields = ", ".join(f"{name} array<{dtype}>" for name, dtype in types.items())
    return f"series_id string, block long, {array_fields}"


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        value_columns = [name for name in batch.column_names if name not in BLOCK_KEY]
        distinct = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([])
        )
        blocks = distinct.group_by(BLOCK_KEY, use_threads=False)
        packed = blocks.aggregate([(name, "list") for name in value_columns])
        yield from packed.rename_columns([*BLOCK_KEY, *value_columns]).to_batches()


def _unpack(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
    return {
        name: np.concatenate(pdf[name].tolist())
        for name in pdf
        if name not in BLOCK_KEY
    }


def _pack(key: tuple, **arrays: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame([dict(zip(BLOCK_KEY, key), **arrays)])


def _load_seen_mask(state: GroupState, size: int) -> np.ndarray:
    if not state.exists:
        return np.zeros(size, dtype=bool)
    return np.unpackbits(
        np.frombuffer(state.get[0], dtype=np.uint8), count=size
    ).astype(bool)


def _drop_seen(
    key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen = _load_seen_mask(state, BLOCK_STEPS)
    for columns in map(_unpack, pdf_iter):
        offsets, row_indices = np.unique(
            columns["step"] % BLOCK_STEPS, return_index=True
        )
        unseen_indices = row_indices[~seen[offsets]]
        seen[offsets] = True
        yield _pack(
            key, **{name: values[unseen_indices] for name, values in columns.items()}
        )
    state.update((np.packbits(seen).tobytes(),))


def _has_missing_neighbour(seen: np.ndarray) -> np.ndarray:
    padded = np.concatenate([[True], seen, [True]])
    return seen & ~(padded[:-2] & padded[2:])


def _pair_neighbours(
    key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    _, block = key
    overlap_step = block * BLOCK_STEPS - 1
    previously_seen = _load_seen_mask(state, BLOCK_STEPS + 1)
    readings = np.zeros((BLOCK_STEPS + 1, 2))
    if state.exists:
        readings[_has_missing_neighbour(previously_seen)] = np.frombuffer(
            state.get[1]
        ).reshape(-1, 2)
    days, angles = readings.T
    seen = previously_seen.copy()
    for columns in map(_unpack, pdf_iter):
        offsets = columns["step"] - overlap_step
        seen[offsets], days[offsets], angles[offsets] = (
            True,
            columns["day"],
            columns["anglez"],
        )
    state.update(
        (np.packbits(seen).tobytes(), readings[_has_missing_neighbour(seen)].tobytes())
    )

    is_new = seen & ~previously_seen
    is_new_pair = seen[1:] & seen[:-1] & (is_new[1:] | is_new[:-1])
    changes = np.where(is_new_pair, np.abs(np.diff(angles)), np.nan)
    offsets = np.flatnonzero(is_new[1:] | is_new_pair) + 1
    yield _pack(
        key,
        step=overlap_step + offsets,
        day=days[offsets].astype(np.int32),
        anglez=angles[offsets],
        is_new=is_new[offsets],
        change=changes[offsets - 1],
    )
