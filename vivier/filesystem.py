"""Path and directory utilities for any file system that Spark supports.

PySpark has no file system API, so this module calls Hadoop's through the JVM gateway. All such
calls are confined to this module.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute, percent-encoded URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    fs, hadoop_path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = [
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    ]
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def stored_bytes(df: DataFrame) -> int | None:
    """Sum a table's folder sizes as an upper bound on its size; return None if it has no files."""
    folders = {unquote(file.rpartition("/")[0]) for file in df.inputFiles()}
    return (
        sum(folder_bytes(df.sparkSession, folder) for folder in folders)
        if folders
        else None
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique temporary folder that is deleted when the Spark application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def folder_for_block(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique temporary folder and delete it when the context exits."""
    path = create_temp_folder(spark, parent, prefix)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
