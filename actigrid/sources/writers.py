"""Publish versioned results atomically, so that readers never see a partial write.

Each run writes a new version, ``<folder>/<name>/v<number>-<id>``, and commits it with an empty
marker file. Readers use the latest version that has the marker. Nothing is renamed or overwritten,
so an interrupted run leaves either the old or the new result intact, even on an object store, and
jobs still reading the old version are unaffected. The table owner is responsible for expiring the
versions returned by ``list_superseded_versions``. A bad version is withdrawn with a second marker,
which rolls readers back to the previous version.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from actigrid.sources import files, schemas
from actigrid.sources.scratch import write_parquet

COMPLETE_MARKER = "_COMPLETE"
WITHDRAWN_MARKER = "_WITHDRAWN"

# Parquet v2 pages delta-encode steps and timestamps, which makes them very compact.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
# Use pages that span several days, so values that repeat daily for a slot are stored only once.
DAILY_PARQUET_OPTIONS = {
    **PARQUET_OPTIONS,
    "parquet.page.row.count.limit": 2**17,
    "parquet.block.size": 2**26,
}

_VERSION_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{12}")


def publish(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` to create a new version of ``folder/name``, commit it, and return its path.

    ``write`` may create several tables under the given path; they are committed atomically.
    Concurrent runs each write their own version, and readers see exactly one complete version.
    """
    next_version = 1 + max(_version_numbers(spark, f"{folder}/{name}"), default=0)
    path = f"{folder}/{name}/v{next_version:08d}-{uuid.uuid4().hex[:12]}"
    with files.discarded_on_error(spark, path):
        write(path)
    files.create_marker(spark, f"{path}/{COMPLETE_MARKER}")
    return path


def is_published(spark: SparkSession, folder: str, name: str) -> bool:
    return _current_version(spark, f"{folder}/{name}") is not None


def list_complete_versions(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Return the names of the complete versions, oldest first. Versions are immutable."""
    table_path = f"{folder}/{name}"
    return [
        v
        for v in _list_versions(spark, table_path)
        if files.exists(spark, f"{table_path}/{v}/{COMPLETE_MARKER}")
    ]


def list_active_versions(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Return the complete versions that have not been withdrawn. Readers use the last one."""
    table_path = f"{folder}/{name}"
    return [
        v
        for v in _list_versions(spark, table_path)
        if _is_active_version(spark, f"{table_path}/{v}")
    ]


def withdraw_version(spark: SparkSession, folder: str, name: str, version: str) -> None:
    """Hide a version from readers unless they request it explicitly. This is idempotent.

    Another active version must exist so that the table stays readable. Withdraw one at a time.
    """
    path = published_path(spark, folder, name, version)
    active_versions = list_active_versions(spark, folder, name)
    if active_versions == [version]:
        raise ValueError(
            f"{folder}/{name} has no version to take the place of {version}"
        )
    if version in active_versions:
        files.create_marker(spark, f"{path}/{WITHDRAWN_MARKER}")


def published_path(
    spark: SparkSession, folder: str, name: str, version: str | None = None
) -> str:
    """Return a complete version's path for any tool to read. Defaults to the latest active one."""
    if version is not None and version not in list_complete_versions(
        spark, folder, name
    ):
        raise FileNotFoundError(f"{folder}/{name} has no complete version {version!r}")
    version = version or _current_version(spark, f"{folder}/{name}")
    if version is None:
        raise FileNotFoundError(f"{folder}/{name} has no complete version")
    return f"{folder}/{name}/{version}"


def list_superseded_versions(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Return paths of versions before the current one, complete or not. New readers skip them."""
    table_path = f"{folder}/{name}"
    current = _current_version(spark, table_path) or ""
    return [
        f"{table_path}/{version}"
        for version in _list_versions(spark, table_path)
        if version < current
    ]


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    options: Mapping | None = None,
) -> DataFrame:
    """Publish ``df`` as the Parquet table ``folder/name`` and read the new version back."""
    write = partial(write_parquet, df, partition_by=partition_by, options=options)
    path = publish(df.sparkSession, folder, name, write)
    return _read_version(df.sparkSession, path, df.schema)


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the current version of a table. Partitioned tables need ``schema`` for exact types."""
    return _read_version(spark, published_path(spark, folder, name), schema)


def write_submission(events: DataFrame, folder: str) -> None:
    """Publish numbered events as ``folder/submission``: CSV with a header, in ``row_id`` order."""
    submission = events.select(*schemas.CANDIDATES_SCHEMA.names).orderBy("row_id")
    publish(
        events.sparkSession,
        folder,
        "submission",
        submission.write.option("header", True).csv,
    )


def _read_version(
    spark: SparkSession, path: str, schema: StructType | None
) -> DataFrame:
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _list_versions(spark: SparkSession, table_path: str) -> list[str]:
    return list(filter(_VERSION_PATTERN.fullmatch, files.list_names(spark, table_path)))


def _current_version(spark: SparkSession, table_path: str) -> str | None:
    newest_first = reversed(_list_versions(spark, table_path))
    return next(
        (
            version
            for version in newest_first
            if _is_active_version(spark, f"{table_path}/{version}")
        ),
        None,
    )


def _is_active_version(spark: SparkSession, path: str) -> bool:
    is_complete = files.exists(spark, f"{path}/{COMPLETE_MARKER}")
    return is_complete and not files.exists(spark, f"{path}/{WITHDRAWN_MARKER}")


def _version_numbers(spark: SparkSession, table_path: str) -> list[int]:
    """Return the existing version numbers. Raise if the folder contains unmanaged data."""
    visible_names = (
        name
        for name in files.list_names(spark, table_path)
        if not name.startswith((".", "_"))
    )
    matches = list(map(_VERSION_PATTERN.fullmatch, visible_names))
    if not all(matches):
        raise FileExistsError(
            f"{table_path} holds data that was not written by this library"
        )
    return [int(match[1]) for match in matches]
