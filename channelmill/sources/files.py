"""Helpers for listings, renames and small marker files on any Hadoop-compatible file system."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory in a listing."""

    name: str
    size: int


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and fully qualified Path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a directory non-recursively, returning an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        FileEntry(s.getPath().getName(), s.getLen())
        for s in file_system.listStatus(hadoop_path)
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    file_system, target_path = resolve_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def move_all(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move each source to its target in parallel."""
    with ThreadPoolExecutor() as pool:
        list(pool.map(partial(move, spark), targets.keys(), targets.values()))


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite the `target` file with `source` in a single rename."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, target_path = resolve_path(spark, target)
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        target_path.toUri(), file_system.getConf()
    )
    file_context.rename(resolve_path(spark, source)[1], target_path, rename_options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, returning None if it does not exist."""
    return read_head(spark, path, 2**31 - 1).decode() if exists(spark, path) else None


def read_head(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to `size` bytes from the start of a file."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()
