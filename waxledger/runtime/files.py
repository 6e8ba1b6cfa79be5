"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from datetime import datetime
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

_rename_lock = Lock()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the file name of the last glob match in sort order, or None if nothing matches."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def list_glob_matches(
    spark: SparkSession, pattern: str, modified_before: datetime
) -> list[str]:
    """List the paths matching a glob pattern, last modified at or before ``modified_before``."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    cutoff_ms = modified_before.timestamp() * 1000
    matches = fs.globStatus(hadoop_path) or ()
    return [
        status.getPath().toString()
        for status in matches
        if status.getModificationTime() <= cutoff_ms
    ]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raise ``FileExistsError`` instead of overwriting a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    with _rename_lock:
        renamed = not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)
    if not renamed:
        fs.delete(temp_path, False)
        raise FileExistsError(path)
