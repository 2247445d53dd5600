"""Write a DataFrame as a single ordered text file, for consumers that cannot read a directory."""

import os
import re
import shutil
from itertools import accumulate
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import json_literal
from channelmill.sources import files
from channelmill.sources.outputs import draft_beside
from channelmill.sources.scratch import stage_in_order

_PART_NAME_PATTERN = re.compile(r"part-(\d+)-")

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_NUMBER_BITS = 33


def write_single_file(
    lines: DataFrame, path: str, first_line: str, line_sep: str
) -> DataFrame:
    """Write `first_line` and then a single-column DataFrame to the file at `path`, in row order.

    The lines are computed once. Tasks write their partitions in parallel to a staging directory
    next to the target, and each part file is checked against its expected size. The parts are then
    concatenated, and the result replaces the target in one rename. An existing file is replaced
    only if it is empty or starts with the same line. Returns the file's lines, numbered from 0.
    """
    spark = lines.sparkSession
    header = first_line + line_sep
    file_system, target = files.resolve_path(spark, path)
    is_mounted = target.toUri().getScheme() == "file"
    if not (
        is_mounted
        or file_system.hasPathCapability(target, "fs.capability.paths.concat")
    ):
        raise ValueError(
            f"{path} is on storage that cannot join files; export to a folder instead"
        )
    if file_system.exists(target) and not _starts_with_header(
        spark, path, header.encode()
    ):
        raise ValueError(f"will not replace {path}: it is no earlier export")

    lines = stage_in_order(lines.toDF("line"))
    size = F.sum(F.octet_length("line") + len(line_sep.encode()))
    lines_with_part = lines.withColumn("part", F.spark_partition_id())
    partition_stats = sorted(
        lines_with_part.groupBy("part").agg(F.count("*"), size).collect()
    )
    with draft_beside(spark, path) as staging_path:
        write_part_files(lines, staging_path, line_sep)
        parts = _list_part_files(spark, staging_path)
        if [part.size for part in parts] != [size for _, _, size in partition_stats]:
            raise OSError(
                f"parts of {path} were lost; can every executor reach its folder?"
            )
        if is_mounted:
            concat_parts_on_mount(spark, staging_path, header, parts, path)
        else:
            concat_parts_natively(spark, file_system, staging_path, header, parts, path)

    counts = {part: count for part, count, _ in partition_stats}
    offsets = accumulate(
        (counts.get(part, 0) for part in range(max(counts, default=0))), initial=1
    )
    line_no = (
        json_literal(list(offsets), "array<bigint>")[F.col("part")]
        + row_index_in_partition()
    )
    numbered_lines = lines_with_part.select(line_no.alias("line_no"), "line")
    return numbered_lines.union(spark.range(1).select("id", F.lit(first_line)))


def write_part_files(lines: DataFrame, folder: str, line_sep: str) -> None:
    """Append one text file per partition to `folder`, without writing a `_SUCCESS` marker."""
    options = {
        "maxRecordsPerFile": 0,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    lines.write.mode("append").options(**options).text(folder, "none", line_sep)


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return F.monotonically_increasing_id() % 2**_ROW_NUMBER_BITS


def concat_parts_on_mount(
    spark: SparkSession,
    staging_path: str,
    header: str,
    parts: list[files.FileEntry],
    path: str,
) -> None:
    """Concatenate parts on a mounted file system. Each task copies one to its own byte range."""
    folder, target = (
        Path(files.resolve_path(spark, p)[1].toUri().getPath())
        for p in (staging_path, path)
    )
    merged_path = folder / "whole"
    header_size = merged_path.write_bytes(header.encode())
    names = [part.name for part in parts]
    offsets = list(accumulate((part.size for part in parts), initial=header_size))

    def copy_part(part: Row) -> None:
        with open(folder / names[part.id], "rb") as source, open(
            merged_path, "r+b"
        ) as sink:
            sink.seek(offsets[part.id])
            shutil.copyfileobj(source, sink)
            sink.flush()
            os.fsync(sink.fileno())

    if parts:
        spark.range(len(parts), numPartitions=len(parts)).foreach(copy_part)
    merged_path.replace(target)


def concat_parts_natively(
    spark: SparkSession,
    file_system: JavaObject,
    staging_path: str,
    header: str,
    parts: list[files.FileEntry],
    path: str,
) -> None:
    """Concatenate parts with the file system's native concat, which moves no data on HDFS."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    new_array = spark.sparkContext._gateway.new_array
    merged_path = files.resolve_path(spark, f"{staging_path}/whole")[1]
    file_system.create(merged_path).close()
    files.write_text(spark, f"{staging_path}/head", header)
    sources = new_array(hadoop.Path, 1 + len(parts))
    for i, name in enumerate(["head", *(part.name for part in parts)]):
        sources[i] = hadoop.Path(merged_path.getParent(), name)
    file_system.concat(merged_path, sources)
    files.replace_file(spark, f"{staging_path}/whole", path)


def _starts_with_header(spark: SparkSession, path: str, header: bytes) -> bool:
    file_system, hadoop_path = files.resolve_path(spark, path)
    return file_system.isFile(hadoop_path) and files.read_head(
        spark, path, len(header)
    ) in (header, b"")


def _list_part_files(spark: SparkSession, folder: str) -> list[files.FileEntry]:
    parts_by_index = {
        int(match[1]): entry
        for entry in files.list_folder(spark, folder)
        if entry.size and (match := _PART_NAME_PATTERN.match(entry.name))
    }
    return [entry for _, entry in sorted(parts_by_index.items())]
