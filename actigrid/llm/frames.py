"""Column expressions and DataFrame helpers shared by the corpus operators. All use built-in SQL."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    from_json,
    inline,
    lit,
    regexp_count,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from actigrid.sources.scratch import stage

# Whitespace is space, tab, LF, VT, FF or CR; a word is a run of any other characters.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def count_words(text: Column | str) -> Column:
    return regexp_count(coalesce_empty(text), lit(WORD_PATTERN)).cast("long")


def digest(text: Column | str) -> Column:
    """Return the text's SHA-256 hash, truncated to a 128-bit key. Null is treated as empty."""
    return coalesce(unhex(substring(sha2(coalesce_empty(text), 256), 1, 32)), lit(b""))


def document_key() -> Column:
    """Return a non-null key shared only by rows with the same ``doc_id`` and ``text``."""
    return digest(concat_ws(":", coalesce_empty(col("doc_id").cast("string")), "text"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return transform(array(value), lambda x: func(x))[0]


def index_range(stop: Column, step: int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array column; empty unless ``stop`` is positive."""
    return when(stop > 0, sequence(lit(0), stop - 1, lit(step))).otherwise(array())


def pack_columns(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """Pack the input columns into a ``row`` struct to avoid name collisions with temporary columns.

    Unpack them with ``select("row.*")``. Use ``exclude`` to omit columns the operator will replace.
    """
    column_names = (name for name in df.columns if name.lower() not in exclude)
    return struct(
        *(col("`" + name.replace("`", "``") + "`") for name in column_names)
    ).alias("row")


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, letting Spark split hot keys across tasks.

    Spark splits skewed partitions only if both sides come directly from a shuffle, so the aggregate
    is materialized first. That also tells Spark whether it is small enough to broadcast.
    """
    return df.join(stage(agg_df, "summary"), join_key, how)


def distinct_sample(df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` distinct rows with the lowest hashes. Only the hashes are sorted."""
    hashed_df = df.select(pack_columns(df)).withColumn("draw", xxhash64("row"))
    max_hash = (
        hashed_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(size)
        .agg(F.max("draw"))
        .first()[0]
    )
    return (
        hashed_df.filter(col("draw") <= lit(max_hash))
        .dropDuplicates(["draw"])
        .select("row.*")
    )


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, passed to Spark as a single JSON string."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from literal rows, for settings whose size is independent of the data."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    values = nested_literal(records, f"array<{struct_type.simpleString()}>")
    return spark.range(1, numPartitions=1).select(inline(values))
