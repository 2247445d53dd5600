"""Safely overwrite an output directory without losing the last good version or unrelated data.

A job writes to a staging directory next to its target, which replaces the target only once the
write is complete. The previous output is archived under `.replaced` in the same parent directory,
where `restore_version` can recover it until its owner expires it. Each output records its kind in
a marker file and can only be replaced by an output of the same kind.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from channelmill.sources import files

KIND_MARKER = "_OUTPUT_KIND"


@contextmanager
def replacing(spark: SparkSession, path: str, kind: str) -> Iterator[str]:
    """Yield a staging path to write to, and publish it as `path` if the block succeeds.

    The old directory is moved out and the staging directory moved in, each in one rename, so `path`
    never holds partial output. If the second rename fails, the old directory is restored.
    """
    finalize_replacement(spark, path)
    _check_output_kind(spark, path, kind)
    with draft_beside(spark, path) as staging_path:
        yield staging_path
        files.write_text(spark, f"{staging_path}/{KIND_MARKER}", kind)
        _swap_in(spark, staging_path, path)


def restore_version(spark: SparkSession, path: str, version: str | None = None) -> str:
    """Roll an output back to the given archived version, defaulting to the most recent one.

    The version is published the same way as a staged write, so a failure leaves one complete
    output. The current output is archived in turn, so restoring again undoes the rollback.
    Returns the name of the restored version.
    """
    finalize_replacement(spark, path)
    kinds = list_restorable_versions(spark, path)
    version = version or max(kinds, default=None)
    if version not in kinds:
        raise ValueError(
            f"{path} has no such earlier version; it has {', '.join(kinds) or 'none'}"
        )
    _check_output_kind(spark, path, kinds[version])
    _swap_in(spark, f"{_get_archive_path(spark, path)}/{version}", path)
    return version


def list_restorable_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each archived version's name, which starts with its archive timestamp, to its kind."""
    kinds = {
        folder.rpartition("/")[2]: files.read_text(spark, f"{folder}/{KIND_MARKER}")
        for folder in list_archived_versions(spark, path)
    }
    return {name: kind for name, kind in kinds.items() if kind}


def finalize_replacement(spark: SparkSession, path: str) -> None:
    """Finalize a replacement, even an interrupted one, by archiving or restoring the old output."""
    outgoing_path = _get_outgoing_path(spark, path)
    if not files.exists(spark, outgoing_path):
        return
    if files.exists(spark, path):
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}-{uuid.uuid4().hex[:8]}"
        files.move(spark, outgoing_path, f"{_get_archive_path(spark, path)}/{version}")
    else:
        files.move(spark, outgoing_path, path)


def resolve_readable_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or the old output's temporary path if a swap is between its two renames."""
    outgoing_path = _get_outgoing_path(spark, path)
    return (
        outgoing_path
        if files.exists(spark, outgoing_path) and not files.exists(spark, path)
        else path
    )


def list_archived_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of archived versions that have not been expired, oldest first."""
    archive_path = _get_archive_path(spark, path)
    return sorted(
        f"{archive_path}/{entry.name}"
        for entry in files.list_folder(spark, archive_path)
    )


@contextmanager
def draft_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique hidden staging path next to `path`, and clean it up on exit."""
    file_system, target = files.resolve_path(spark, path)
    staging_path = f"{target.getParent()}/.draft-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        file_system.delete(files.resolve_path(spark, staging_path)[1], True)


def claim(spark: SparkSession, path: str, kind: str) -> None:
    """Write the kind marker for a directory updated in place. Raise if it holds unrelated data."""
    if not _check_output_kind(spark, path, kind):
        files.write_text(spark, f"{path}/{KIND_MARKER}", kind)


def check_no_overlap(
    spark: SparkSession, output_path: str, input_paths: Iterable[str]
) -> None:
    """Raise if the output path equals, is nested under or contains an input path."""
    target, *sources = (
        f"{files.resolve_path(spark, path)[1]}/" for path in (output_path, *input_paths)
    )
    for source in sources:
        if target.startswith(source) or source.startswith(target):
            raise ValueError(
                f"will not write to {output_path}: it overlaps the input {source}"
            )


def _swap_in(spark: SparkSession, source_path: str, path: str) -> None:
    try:
        if files.exists(spark, path):
            files.move(spark, path, _get_outgoing_path(spark, path))
        files.move(spark, source_path, path)
    finally:
        finalize_replacement(spark, path)


def _get_outgoing_path(spark: SparkSession, path: str) -> str:
    target = files.resolve_path(spark, path)[1]
    return f"{target.getParent()}/.outgoing-{target.getName()}"


def _get_archive_path(spark: SparkSession, path: str) -> str:
    target = files.resolve_path(spark, path)[1]
    return f"{target.getParent()}/.replaced/{target.getName()}"


def _check_output_kind(spark: SparkSession, path: str, kind: str) -> bool:
    """Return whether an output of this kind exists. Raise if `path` holds any other data."""
    if not files.exists(spark, path):
        return False
    if files.read_text(spark, f"{path}/{KIND_MARKER}") == kind:
        return True
    if files.list_folder(spark, path):
        raise ValueError(
            f"will not replace {path}: it is no earlier output of this kind ({kind})"
        )
    return False
