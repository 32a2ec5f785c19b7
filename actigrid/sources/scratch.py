"""Store intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from actigrid.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[files.TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)
_active_writers: dict[SparkSession, tuple[int, str]] = {}
_writers_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder. The setting is optional only in local mode."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir
            or files.TemporaryFolder.create(
                spark, tempfile.gettempdir(), "actigrid"
            ).path
        )
    return configured_dir or context.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all scratch data created in this context on exit. It must not be read afterwards."""
    folders: list[files.TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.release()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, kept until the current scope (or else the application) ends."""
    return _register_in_scope(
        files.TemporaryFolder.create(spark, get_checkpoint_folder(spark), purpose)
    ).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitions and their row order."""
    get_checkpoint_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    path = checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    _register_in_scope(files.TemporaryFolder(rows.sparkSession, path))
    return checkpointed


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context, for workloads that scan them repeatedly.

    Partitions and their row order are preserved, so a join on the partition key does not shuffle
    them. Partitions lost with an executor are recomputed.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def stage(rows: DataFrame, name: str, options: Mapping | None = None) -> DataFrame:
    """Materialize ``rows`` as scratch Parquet, for compression, size statistics and column pruning."""
    return _materialize(
        rows, f"{create_scratch_folder(rows.sparkSession, 'stage')}/{name}", options
    )


def stage_result(
    spark: SparkSession, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute`` and release its intermediate scratch data."""
    path = f"{create_scratch_folder(spark, 'stage')}/{name}"
    with scratch_scope():
        return _materialize(compute(), path)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping | None = None,
) -> None:
    """Write ``rows`` as Parquet and clean up their shuffle files."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.options(**(options or {})).partitionBy(*partition_by).parquet(path)


def _register_in_scope(folder: files.TemporaryFolder) -> files.TemporaryFolder:
    if (folders := _scope.get()) is not None:
        folders.append(folder)
    return folder


def _materialize(
    rows: DataFrame, path: str, options: Mapping | None = None
) -> DataFrame:
    write_parquet(rows, path, options=options)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup of shuffle files, which are not needed once a table is written.

    The setting is shared across threads, so the first writer saves it and the last restores it.
    """
    with _writers_lock:
        n_writers, original_value = _active_writers.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING),
        )
        _active_writers[spark] = n_writers + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _writers_lock:
            n_writers, original_value = _active_writers.pop(spark)
            if n_writers > 1:
                _active_writers[spark] = n_writers - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)
