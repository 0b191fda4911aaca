"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    (fs, hadoop_path), (other_fs, other_hadoop_path) = _get_fs_and_path(
        spark, path
    ), _get_fs_and_path(spark, other_path)
    return fs.makeQualified(hadoop_path).equals(
        other_fs.makeQualified(other_hadoop_path)
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files in a folder recursively."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")
