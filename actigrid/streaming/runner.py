"""Create file source streams and write their micro-batches to stored tables."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from actigrid.sources import files
from actigrid.sources.readers import conform_to_schema, create_literal_table
from actigrid.sources.scratch import is_local, scratch_scope
from actigrid.sources.writers import is_published, publish, published_path

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_FILE_PATH_COLUMN = "_metadata.file_path"
_MAX_FILE_AGE = "36500d"
_BATCH_SIZE_TOLERANCE = 1.25
_SMALL_FILE_ROWS = 50_000
_MAX_BATCH_FILES = 10_000


def stream_folder(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, regardless of file age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay_table(
    spark: SparkSession, path: str, schema: StructType, folder: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table in roughly ``batches`` micro-batches, for the job in ``folder``.

    The table is streamed in place, so the job's checkpoint tracks processed files and later runs
    read only new ones. A stream cannot split a file across batches, so files that exceed the batch
    size on the first run are copied once into smaller files, which are read instead from then on.
    Files are read with their stored types and converted to ``schema`` in the stream.
    """
    source_df = spark.read.parquet(path)
    if not is_published(spark, folder, "inbox"):
        publish(
            spark, folder, "inbox", partial(_split_large_files, spark, path, batches)
        )
    inbox = published_path(spark, folder, "inbox")
    large_files = [row.value for row in spark.read.text(f"{inbox}/files").collect()]
    split_files = (
        spark.read.schema(source_df.schema).parquet(f"{inbox}/pieces").inputFiles()
    )

    def open_stream(source_path: str, n_files: int) -> DataFrame:
        files_per_batch = max(min(n_files // batches, _MAX_BATCH_FILES), 1)
        return stream_folder(spark, source_path, source_df.schema, files_per_batch)

    source_stream = open_stream(
        _to_stream_path(spark, path), len(source_df.inputFiles()) - len(large_files)
    )
    unsplit = source_stream.filter(~col(_FILE_PATH_COLUMN).isin(large_files))
    return conform_to_schema(
        unsplit.unionByName(open_stream(f"{inbox}/pieces", len(split_files))),
        schema,
        path,
    )


def process_available_batches(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    state_partitions: int | None = None,
) -> None:
    """Call ``write_batch`` on each unprocessed micro-batch, blocking until none remain.

    Progress and state are saved in ``folder/checkpoint``, so the next call resumes from there.
    An interrupted batch is replayed with the same id. Each batch's scratch data is released as
    soon as the batch is written.

    ``state_partitions`` cannot be changed after the first run, so size it for the expected state
    growth. It defaults to the session's shuffle partitions.
    """
    writer = (
        stream.writeStream.foreachBatch(scratch_scope()(write_batch))
        .outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
    )
    with _default_state_settings(stream.sparkSession, state_partitions):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _split_large_files(
    spark: SparkSession, path: str, batches: int, inbox: str
) -> None:
    """List the few files that exceed the batch size in ``files``, and split them into ``pieces``."""
    file_sizes = (
        spark.read.format("binaryFile").load(path).select(_FILE_PATH_COLUMN, "length")
    )
    max_bytes = file_sizes.agg(
        F.sum("length") / batches * _BATCH_SIZE_TOLERANCE
    ).first()[0]
    large_files = [
        row.file_path for row in file_sizes.filter(col("length") > max_bytes).collect()
    ]
    df = spark.read.parquet(path).filter(col(_FILE_PATH_COLUMN).isin(large_files))
    rows_per_batch = max(math.ceil(df.count() / batches), 1)
    files_per_batch = min(
        rows_per_batch // _SMALL_FILE_ROWS, spark.sparkContext.defaultParallelism
    )
    writer = df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / max(files_per_batch, 1))
    )
    writer.parquet(f"{inbox}/pieces")
    create_literal_table(spark, zip(large_files), "value string").write.text(
        f"{inbox}/files"
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since a file stream requires a folder or a glob."""
    parent, slash, name = path.rpartition("/")
    return path if files.is_folder(spark, path) else f"{parent}{slash}{{{name}}}"


@contextmanager
def _default_state_settings(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them on start.

    There is no watermark, so state is never evicted and is stored on disk rather than the heap.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local(spark):
        defaults[_SHUFFLE_PARTITIONS_SETTING] = spark.sparkContext.defaultParallelism
    settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    if partitions is not None:
        settings[_SHUFFLE_PARTITIONS_SETTING] = partitions
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
