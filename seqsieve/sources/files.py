"""Path and small-file helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the qualified paths matching a Hadoop glob or literal path, in reverse name order."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    for status in reversed(file_system.globStatus(path) or []):
        yield status.getPath().toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path with a scheme. The path need not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def stored_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of the files at or under ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> str:
    """Create a small file, which must not already exist, and return its qualified path."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return file_system.makeQualified(path).toString()


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
