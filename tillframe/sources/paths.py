"""Helpers built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(base: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = get_fs_and_path(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file."""
    filesystem, path = get_fs_and_path(spark, location)
    return filesystem.isFile(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    filesystem, path = get_fs_and_path(spark, location)
    filesystem.createNewFile(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within the same file system."""
    (filesystem, source_path), (_, target_path) = get_fs_and_path(
        spark, source
    ), get_fs_and_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def escape_glob(location: str) -> str:
    """Escape Hadoop glob metacharacters so the location is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's immediate subfolders."""
    filesystem, path = get_fs_and_path(spark, folder)
    entries = filesystem.listStatus(path)
    return [entry.getPath().getName() for entry in entries if entry.isDirectory()]


def list_committed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of subfolders with a ``_SUCCESS`` marker from a committed Spark write."""
    filesystem, pattern = get_fs_and_path(
        spark, join(escape_glob(folder), "*", "_SUCCESS")
    )
    return [
        marker.getPath().getParent().getName()
        for marker in filesystem.globStatus(pattern)
    ]


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert a location to a fully qualified URI that PyArrow can open on an executor."""
    filesystem, path = get_fs_and_path(spark, location)
    uri = filesystem.makeQualified(path).toUri().toASCIIString()
    return re.sub(r"\As3a:", "s3:", uri)
