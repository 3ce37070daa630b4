"""Helpers for paths and small control files on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

_TABLE_PART_PATTERN = re.compile(r"part-\d+|\w+=")


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def file_sizes(
    spark: SparkSession, pattern: str, skip_suffixes: tuple[str, ...] = ()
) -> Iterator[int]:
    """Yield the size in bytes of each file matching a path or glob, or in a matching folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    for match in fs.globStatus(hadoop_path) or ():
        for status in fs.listStatus(match.getPath()):
            if not status.getPath().getName().endswith(skip_suffixes):
                yield status.getLen()


def check_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise if the folder has non-hidden entries other than part files or partition folders."""
    unexpected = [
        name
        for name in list_names(spark, folder)
        if not _TABLE_PART_PATTERN.match(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{folder} is not a table's folder: it holds {unexpected[0]}"
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file in place, overwriting any existing file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file in place, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Create a file atomically by renaming a temporary file. Fails if the target exists."""
    temp_path = join(folder, f".draft-{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    move(spark, temp_path, join(folder, name))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. Fails if ``target`` already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def remove_tree(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Intended only for folders created by this process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
