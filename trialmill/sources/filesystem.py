"""Listing and small-file utilities for any Hadoop-compatible file system."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_owned_folders: set[str] = set()


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its path."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, glob_path = _resolve(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or ()
    )


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file into a folder. Raise ``OSError`` if the destination file exists or the rename fails."""
    fs, source = _resolve(spark, path)
    _, target = _resolve(spark, f"{make_folder(spark, folder)}/{source.getName()}")
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Cannot move {path} into {folder}.")


def allocate_owned_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Return a unique folder path, registered so that ``remove_if_owned`` can delete it later in this run."""
    folder = qualify_path(spark, f"{parent}/{prefix}_{uuid.uuid4().hex[:16]}")
    _owned_folders.add(folder)
    return folder


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a folder only if ``allocate_owned_folder`` registered it in this run. Return whether it was deleted."""
    if folder not in _owned_folders:
        return False
    _owned_folders.remove(folder)
    fs, hadoop_path = _resolve(spark, folder)
    return fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()
