"""File utilities that work on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    file_system, path = _resolve_path(spark, f"{escaped_folder}/{pattern}")
    return [entry.getPath().toString() for entry in file_system.globStatus(path) or ()]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never see a partial write."""
    file_system, marker = _resolve_path(spark, path)
    file_system.create(marker, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    file_system, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not rename {source} to {target}")


def move_aside_if_exists(spark: SparkSession, folder: str, name: str) -> str:
    """Return ``folder/name`` after moving any output of an interrupted run to a hidden path."""
    path = f"{folder}/{name}"
    if exists(spark, path):
        rename(spark, path, f"{folder}/.{name}.unfinished-{uuid.uuid4().hex}")
    return path


@contextmanager
def discarded_on_error(spark: SparkSession, path: str) -> Iterator[None]:
    """Delete ``path`` if the ``with`` block raises. The path must not already exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    try:
        yield
    except Exception:
        file_system.delete(hadoop_path, True)
        raise


class TemporaryFolder:
    """A folder created by this run and deleted on release or when the application exits."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._hadoop_path = _resolve_path(spark, path)
        self._file_system.deleteOnExit(self._hadoop_path)

    @classmethod
    def create(cls, spark: SparkSession, parent: str, prefix: str) -> "TemporaryFolder":
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        file_system, hadoop_path = _resolve_path(spark, path)
        if file_system.exists(hadoop_path):
            raise FileExistsError(path)
        file_system.mkdirs(hadoop_path)
        return cls(spark, path)

    def release(self) -> None:
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
        self._file_system.delete(self._hadoop_path, True)
