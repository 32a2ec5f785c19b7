"""Shuffle adjacent rows together, packed into one array per column.

A row-wise shuffle repeats the key and interleaves the columns, which compresses poorly. In arrays,
constant or linearly increasing columns compress to almost nothing, so only the readings take up
space. Rows are packed in streaming chunks, so no task has to sort its entire input.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, get, lit, sequence
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Approximate number of rows a task buffers at a time, and maximum number of rows per pack.
CHUNK_ROWS = 250_000
PACK_ROWS = 2_048
# Target bytes of stored input per post-shuffle task: about a million samples.
INPUT_BYTES_PER_TASK = 6 * 2**20
# The target applies up to this many columns. Wider tables get fewer rows per task to avoid spills.
NARROW_COLUMNS = 8

_MAX_TASKS_PER_CORE = 128


def shuffle_packed(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    thin_copies: bool = False,
) -> DataFrame:
    """Repartition by ``key_cols``, packing rows into arrays for the shuffle.

    ``order_cols`` are integer columns that should sort similar rows next to each other.

    With ``thin_copies``, duplicates within a chunk are dropped before the shuffle so they cannot
    overload one task; some duplicates remain. Spark cannot prune packed columns, so pass only the
    columns that are needed.
    """
    fields = [field for field in df.schema.toNullable() if field.name not in key_cols]
    units = {LongType: lit(1), TimestampNTZType: expr("INTERVAL '0.000001' SECOND")}
    stride_units = {
        x.name: units[type(x.dataType)] for x in fields if type(x.dataType) in units
    }
    schema = StructType(
        [
            *(StructField(name, df.schema[name].dataType) for name in key_cols),
            *(StructField(field.name, ArrayType(field.dataType)) for field in fields),
            *(StructField(f"{name} stride", LongType()) for name in stride_units),
        ]
    )
    value_cols = [field.name for field in fields]
    packed_df = map_chunks(
        df,
        _make_packer(key_cols, order_cols, value_cols, list(stride_units), thin_copies),
        schema,
    )
    positions = explode(sequence(lit(0), F.size(value_cols[0]) - 1)).alias(
        "place in pack"
    )

    def unpack_column(name: str) -> Column:
        value = F.col(name) if name in key_cols else get(name, F.col("place in pack"))
        if name in stride_units:
            value += stride_units[name] * (
                F.col(f"{name} stride") * F.col("place in pack")
            )
        return value.alias(name)

    shuffled_df = _repartition_packs(packed_df, key_cols, len(df.columns))
    return shuffled_df.select("*", positions).select(*map(unpack_column, df.columns))


def repartition_unless_broadcast(
    df: DataFrame,
    stored_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Apply ``shuffle_packed`` to ``df`` unless Spark will broadcast ``stored_df``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        df
        if _estimate_input_bytes(stored_df) <= threshold
        else shuffle_packed(df, key_cols, order_cols)
    )


def map_chunks(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition in non-empty chunks of about ``CHUNK_ROWS`` rows."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            n_rows += batch.num_rows
            if n_rows >= CHUNK_ROWS:
                yield from func(pa.Table.from_batches(buffer)).to_batches()
                buffer, n_rows = [], 0
        if n_rows:
            yield from func(pa.Table.from_batches(buffer)).to_batches()

    return df.mapInArrow(map_partition, schema)


def _repartition_packs(
    packed_df: DataFrame, key_cols: Sequence[str], n_columns: int
) -> DataFrame:
    """Repartition by key, sizing large inputs explicitly because packs expand when unpacked."""
    spark = packed_df.sparkSession
    size = (
        _estimate_input_bytes(packed_df)
        * max(n_columns, NARROW_COLUMNS)
        // NARROW_COLUMNS
    )
    n_tasks = size // INPUT_BYTES_PER_TASK
    n_cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_tasks <= min(n_cores, shuffle_partitions):
        return packed_df.repartition(*key_cols)
    # Cap the partition count, because a filter may leave only a small part of a large table.
    return packed_df.repartition(
        min(n_tasks, max(shuffle_partitions, n_cores * _MAX_TASKS_PER_CORE)), *key_cols
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest stored table in the query plan."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    tables = (
        source.relation()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return max((table.sizeInBytes() for table in tables), default=0)


def _make_packer(
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    stride_cols: Sequence[str],
    thin_copies: bool,
) -> Callable[[pa.Table], pa.Table]:
    """Build the function that packs a chunk of rows into arrays.

    The helpers are nested so they are pickled by value, as executors may lack this package.
    """

    def dictionary_encode(column: pa.ChunkedArray) -> np.ndarray:
        return (
            column.combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )

    def rows_equal(left: pa.Table, right: pa.Table) -> np.ndarray:
        equal = np.ones(left.num_rows, bool)
        for a, b in zip(left.columns, right.columns):
            if pa.types.is_nested(a.type) or pa.types.is_null(a.type):
                equal &= np.array([x == y for x, y in zip(a, b)], bool)
            else:
                both_nan = pc.and_(pc.not_equal(a, a), pc.not_equal(b, b))
                both_null = pc.and_(a.is_null(), b.is_null())
                equal &= pc.coalesce(
                    pc.or_(pc.equal(a, b), both_nan), both_null
                ).to_numpy()
        return equal

    def detrend(values: pa.Array, positions: np.ndarray) -> tuple[pa.Array, int]:
        """Remove the median row-to-row stride from the values, unless that risks overflow."""
        int_values = values.view(pa.int64())
        non_null = int_values.drop_null().to_numpy()
        if len(non_null) < 2 or non_null.min() < -(2**61) or non_null.max() > 2**61:
            return values, 0
        stride = int(np.median(np.diff(non_null)[:: len(non_null) // 997 | 1]))
        if not 0 < stride < 2**40:
            return values, 0
        return (
            pc.subtract(int_values, pa.array(positions * stride)).view(values.type),
            stride,
        )

    def pack(chunk: pa.Table) -> pa.Table:
        chunk = chunk.combine_chunks()
        key_codes = [dictionary_encode(chunk[name]) for name in key_cols]
        sort_keys = [chunk[name].fill_null(0).to_numpy() for name in order_cols]
        indices = np.lexsort([*key_codes, *sort_keys][::-1])

        def flag_changes(columns: list[np.ndarray]) -> np.ndarray:
            return np.r_[
                True, np.any([np.diff(col[indices]) != 0 for col in columns], axis=0)
            ]

        if thin_copies and len(
            ties := np.flatnonzero(~flag_changes([*key_codes, *sort_keys]))
        ):
            is_duplicate = rows_equal(
                chunk.take(indices[ties]), chunk.take(indices[ties - 1])
            )
            indices = np.delete(indices, ties[is_duplicate])
        row_idx = np.arange(len(indices))
        positions = (
            row_idx - np.maximum.accumulate(row_idx * flag_changes(key_codes))
        ) % PACK_ROWS
        starts = np.flatnonzero(positions == 0)
        offsets = pa.array(np.r_[starts, len(indices)], pa.int32())
        columns = {name: chunk[name].take(indices[starts]) for name in key_cols}
        strides = {}
        for name in value_cols:
            values = chunk[name].take(indices).combine_chunks()
            if name in stride_cols:
                values, stride = detrend(values, positions)
                strides[f"{name} stride"] = np.full(len(starts), stride, np.int64)
            columns[name] = pa.ListArray.from_arrays(offsets, values)
        return pa.table(columns | strides)

    return pack
