"""Path utilities for any file system that Spark can access (local, HDFS, S3 and so on)."""

from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    """The recursive file count and total size of a path."""

    files: int
    bytes: int


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def get_storage_usage(spark: SparkSession, path: str) -> StorageUsage:
    """Return the recursive file count and total size in bytes of a path."""
    fs, hadoop_path = resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return StorageUsage(summary.getFileCount(), summary.getLength())


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory, excluding dotfiles. Return an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return [name for name in names if not name.startswith(".")]


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Read the lines of a small text file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode().splitlines()


def modified_ms(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, resolve_path(spark, new_path)[1]
    ):
        raise OSError(f"Could not rename {path} to {new_path}")


def to_literal_glob(path: str) -> str:
    """Return a glob that matches only this path.

    Spark's streaming file source rejects a plain path unless it is an existing directory. With a glob, it also accepts
    a single file or a directory that does not exist yet.
    """
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"
