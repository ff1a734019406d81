"""Helpers for small files, such as reports and model settings, on any Hadoop file system."""

import json
import re
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _list_statuses(spark: SparkSession, folder: str, pattern: str):
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.isDirectory(path):
        return []
    return file_system.listStatus(
        path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in `location`, since Spark readers treat paths as patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isFile(path)


def get_modification_time(spark: SparkSession, location: str) -> int:
    """Return the modification time of a file or directory, in epoch milliseconds."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getFileStatus(path).getModificationTime()


def set_modification_time(spark: SparkSession, location: str, mtime_ms: int) -> None:
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.setTimes(path, mtime_ms, -1)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the entries in `folder` that match a glob pattern."""
    return sorted(
        entry.getPath().getName() for entry in _list_statuses(spark, folder, pattern)
    )


def has_entry(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether `folder` is a directory with an entry that matches a glob pattern."""
    return len(_list_statuses(spark, folder, pattern)) > 0


def count_matching(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths under `folder` that match a glob pattern, which may span several levels."""
    file_system, path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return len(file_system.globStatus(path))


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return `location` as a URI with the scheme and host of the file system it resolves to."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def to_absolute_path(spark: SparkSession, location: str) -> str:
    """Qualify `location` like `to_qualified_uri`, but without percent-encoding."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def rename(spark: SparkSession, location: str, target: str) -> None:
    """Rename a file or directory, failing if `target` already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if exists(spark, target) or not file_system.rename(
        path, _get_filesystem_and_path(spark, target)[1]
    ):
        raise OSError(f"cannot rename {location} to {target}")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    write_text(
        spark, location, json.dumps(document, indent=2, ensure_ascii=False) + "\n"
    )


def read_json(spark: SparkSession, location: str) -> Any:
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))
